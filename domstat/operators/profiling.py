"""Data-quality profiles of the raw registry rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from domstat.functions import extract_year, parse_double, parse_int, year_text_form

# Unicode white space, tabs and no-break spaces included.
BLANK_PATTERN = r"(?U)^\s*$"


def column_completeness(raw: DataFrame) -> DataFrame:
    """Per column: rows, NULL values, and blank texts or NaN doubles.

    All counts come from one aggregation pass; the single result row is
    then unpivoted into one row per column.
    """
    aggs = [F.count(F.lit(1)).alias("_n")]
    specs = []
    for f in raw.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            blank = F.count_if(c.rlike(BLANK_PATTERN))
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            blank = F.count_if(F.isnan(c))
        else:
            blank = F.lit(0).cast("bigint")
        aggs += [F.count_if(c.isNull()).alias(f"_null_{f.name}"), blank.alias(f"_blank_{f.name}")]
        specs.append(f.name)
    wide = raw.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(name).alias("column_name"),
                    F.col("_n").alias("n_rows"),
                    F.col(f"_null_{name}").cast("bigint").alias("n_null"),
                    F.col(f"_blank_{name}").cast("bigint").alias("n_blank"),
                )
                for name in specs
            ]
        )
    )
    return wide.select(rows.alias("r")).select("r.*")


def coordinate_anomalies(raw: DataFrame) -> DataFrame:
    """Rows per coordinate problem: missing, zero, or out of range."""
    lat, lon = F.col("latitude"), F.col("longitude")
    kind = (
        F.when(lat.isNull() | lon.isNull() | F.isnan(lat) | F.isnan(lon), F.lit("missing"))
        .when((lat == 0) & (lon == 0), F.lit("zero"))
        .when((lat < -90) | (lat > 90) | (lon < -180) | (lon > 180), F.lit("out_of_range"))
    )
    return (
        raw.select(kind.alias("kind"))
        .where(F.col("kind").isNotNull())
        .groupBy("kind")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def year_text_forms(raw: DataFrame, max_year: int = 2024) -> DataFrame:
    """Rows per way of writing the construction year."""
    return (
        raw.select(year_text_form(F.col("maintenance_year"), max_year).alias("form"))
        .groupBy("form")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def unparseable_values(raw: DataFrame, k: int = 20, max_year: int = 2024) -> DataFrame:
    """Per parsed column, the k most frequent raw texts that fail to parse.

    The four columns are stacked into (column_name, raw_value) pairs of
    failing texts only, counted with map-side combining, and cut to the
    top k per column; Spark evaluates the per-column limit before the
    final shuffle (a window group limit), so only k candidates per column
    and partition move.
    """
    sq = parse_double(F.col("square"))
    fails = {
        "maintenance_year": extract_year(F.col("maintenance_year"), max_year).isNull(),
        "square": sq.isNull() | F.isnan(sq),
        "population": parse_int(F.col("population")).isNull(),
        "communal_service_id": parse_int(F.col("communal_service_id")).isNull(),
    }
    stacked = raw.select(
        F.explode(
            F.array(
                *[
                    F.when(
                        F.col(c).isNotNull() & cond,
                        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")),
                    )
                    for c, cond in fails.items()
                ]
            )
        ).alias("f")
    ).where(F.col("f").isNotNull())
    counts = stacked.groupBy(F.col("f.column_name").alias("column_name"), F.col("f.raw_value").alias("raw_value")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    w = Window.partitionBy("column_name").orderBy(F.desc("n_rows"), F.asc("raw_value"))
    return counts.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k).drop("_rn")


def _with_parsed(body: str) -> str:
    from domstat.operators.cleaning import PARSED_RECORDS_SQL

    return "WITH " + PARSED_RECORDS_SQL + ", " + body


# DuckDB SQL stating the profiles over a view ``house_records``.
COLUMN_COMPLETENESS_SQL = (
    "SELECT name AS column_name, n AS n_rows, n_null, n_blank FROM (SELECT count(*)::BIGINT AS n, "
    + ", ".join(
        f"count_if({c} IS NULL)::BIGINT AS {c}_null, "
        + (
            f"count_if(regexp_full_match({c}, '[\\s\\x{{0b}}\\x{{a0}}\\x{{1680}}\\x{{2000}}-\\x{{200a}}\\x{{2028}}\\x{{2029}}\\x{{202f}}\\x{{205f}}\\x{{3000}}\\x{{85}}]*'))::BIGINT AS {c}_blank"
            if c not in ("house_id", "latitude", "longitude")
            else (f"count_if(isnan({c}))::BIGINT AS {c}_blank" if c != "house_id" else f"0::BIGINT AS {c}_blank")
        )
        for c in [
            "house_id", "latitude", "longitude", "population", "square", "region", "locality_name",
            "address", "full_address", "communal_service_id", "description", "maintenance_year",
        ]
    )
    + " FROM house_records) t, LATERAL (VALUES "
    + ", ".join(
        f"('{c}', {c}_null, {c}_blank)"
        for c in [
            "house_id", "latitude", "longitude", "population", "square", "region", "locality_name",
            "address", "full_address", "communal_service_id", "description", "maintenance_year",
        ]
    )
    + ") v(name, n_null, n_blank)"
)

COORDINATE_ANOMALIES_SQL = """
SELECT kind, count(*)::BIGINT AS n_rows FROM (
  SELECT CASE
    WHEN latitude IS NULL OR longitude IS NULL OR isnan(latitude) OR isnan(longitude) THEN 'missing'
    WHEN latitude = 0 AND longitude = 0 THEN 'zero'
    WHEN latitude < -90 OR latitude > 90 OR longitude < -180 OR longitude > 180 THEN 'out_of_range'
  END AS kind FROM house_records) WHERE kind IS NOT NULL GROUP BY kind
"""

YEAR_TEXT_FORMS_SQL = _with_parsed(
    "f AS (SELECT CASE WHEN raw_year IS NULL THEN 'null' WHEN starts_with(raw_year, 'до') THEN 'open_ended' "
    "WHEN first_year IS NULL THEN 'no_match' WHEN first_year > 2024 THEN 'too_late' "
    "WHEN regexp_full_match(raw_year, '[0-9]{4}') THEN 'plain' ELSE 'embedded' END AS form FROM parsed_records) "
    "SELECT form, count(*)::BIGINT AS n_rows FROM f GROUP BY form"
)

UNPARSEABLE_VALUES_SQL = _with_parsed(
    "f AS ("
    "SELECT 'maintenance_year' AS column_name, raw_year AS raw_value FROM parsed_records "
    "WHERE raw_year IS NOT NULL AND (first_year IS NULL OR first_year > 2024) UNION ALL "
    "SELECT 'square', raw_square FROM parsed_records WHERE raw_square IS NOT NULL AND (sq IS NULL OR isnan(sq)) "
    "UNION ALL SELECT 'population', raw_population FROM parsed_records "
    "WHERE raw_population IS NOT NULL AND pop IS NULL UNION ALL "
    "SELECT 'communal_service_id', raw_service_id FROM parsed_records "
    "WHERE raw_service_id IS NOT NULL AND service_id IS NULL), "
    "g AS (SELECT column_name, raw_value, count(*)::BIGINT AS n_rows FROM f GROUP BY 1, 2), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n_rows DESC, raw_value) AS rn FROM g) "
    "SELECT column_name, raw_value, n_rows FROM r WHERE rn <= 20"
)
