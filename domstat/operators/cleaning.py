"""Turning raw registry rows into typed buildings.

Everything here is a narrow transformation (projections and filters): no
shuffle, no Python evaluation, so a whole cleaning chain compiles into one
whole-stage-codegen span right behind the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from domstat.functions import extract_year, is_open_ended, parse_double, parse_int
from domstat.schema import CLEAN_COLUMNS, CLEAN_SCHEMA, PARSED_COLUMNS, RAW_COLUMNS


def _double_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]


def is_complete(df: DataFrame, cols: Iterable[str] | None = None) -> Column:
    """True for rows with no NULL in ``cols`` and no NaN in their float columns."""
    cols = list(cols) if cols is not None else df.columns
    floats = set(_double_columns(df))
    conds = [F.col(c).isNotNull() for c in cols] + [~F.isnan(F.col(c)) for c in cols if c in floats]
    return _all(conds) if conds else F.lit(True)


def _all(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows with NULL or NaN in any column (a missing description counts)."""
    return df.dropna(how="any")


def parse_fields(df: DataFrame, max_year: int = 2024) -> DataFrame:
    """Replace the four text-encoded columns by their parsed values.

    The result keeps every row; unparseable values become NULL.  Other
    columns are left untouched.
    """
    return df.withColumns(
        {
            "maintenance_year": extract_year(F.col("maintenance_year"), max_year).cast("bigint"),
            "square": parse_double(F.col("square")),
            "population": parse_int(F.col("population")),
            "communal_service_id": parse_int(F.col("communal_service_id")),
        }
    )


def drop_invalid(df: DataFrame, cols: Iterable[str] = tuple(PARSED_COLUMNS)) -> DataFrame:
    """Drop rows whose parsed values are NULL or NaN in any of ``cols``."""
    return df.dropna(how="any", subset=list(cols))


def conform(df: DataFrame, schema: T.StructType = CLEAN_SCHEMA) -> DataFrame:
    """Select the served columns by name, in served order and types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def clean_buildings(raw: DataFrame, max_year: int = 2024) -> DataFrame:
    """Typed buildings from raw registry rows.

    Drops incomplete rows, recovers the year from text, parses area,
    residents and service id, drops rows where any of them failed, and
    returns the twelve served columns.  Repeated rows are kept.
    """
    missing = [c for c in RAW_COLUMNS if c not in raw.columns]
    if missing:
        raise ValueError(f"raw rows lack columns: {missing}")
    raw = raw.select(RAW_COLUMNS)
    return conform(drop_invalid(parse_fields(drop_incomplete(raw), max_year)))


def parse_raw_fields(raw: DataFrame, max_year: int = 2024) -> DataFrame:
    """Parsed year, area, residents and service id of every raw row, none dropped."""
    return raw.select(
        F.col("house_id").cast("bigint").alias("house_id"),
        extract_year(F.col("maintenance_year"), max_year).cast("bigint").alias("year"),
        parse_double(F.col("square")).alias("square"),
        parse_int(F.col("population")).alias("population"),
        parse_int(F.col("communal_service_id")).alias("communal_service_id"),
        is_open_ended(F.col("maintenance_year")).alias("open_ended"),
    )


# Order in which a dropped row's first failing rule is reported.
REJECT_REASONS = ["missing_value", "year", "service_id", "square", "population"]


def reject_reason(raw: DataFrame, max_year: int = 2024) -> Column:
    """The first cleaning rule a raw row fails, NULL for rows that survive."""
    sq = parse_double(F.col("square"))
    return (
        F.when(~is_complete(raw, RAW_COLUMNS), F.lit("missing_value"))
        .when(extract_year(F.col("maintenance_year"), max_year).isNull(), F.lit("year"))
        .when(parse_int(F.col("communal_service_id")).isNull(), F.lit("service_id"))
        .when(sq.isNull() | F.isnan(sq), F.lit("square"))
        .when(parse_int(F.col("population")).isNull(), F.lit("population"))
    )


def reject_report(raw: DataFrame, max_year: int = 2024) -> DataFrame:
    """Every raw row that cleaning drops, with the first rule it fails."""
    return (
        raw.withColumn("reason", reject_reason(raw, max_year))
        .where(F.col("reason").isNotNull())
        .select(
            "house_id",
            "reason",
            "maintenance_year",
            "square",
            "population",
            "communal_service_id",
        )
    )


def repair_number(c: Column) -> Column:
    """Number text without white space, a leading approximation sign or a trailing unit, and with decimal points.

    The units are square metres and people.  Text that already parses keeps its value.
    """
    bare = F.regexp_replace(c, r"(?U)\s+", "")
    return F.translate(F.regexp_replace(bare, r"^≈|(м2|чел\.)$", ""), ",", ".")


def recover_rejected_rows(raw: DataFrame, max_year: int = 2024) -> DataFrame:
    """Typed buildings from the raw rows that cleaning drops only for how their numbers are written."""
    dropped = raw.where(reject_reason(raw, max_year).isNotNull())
    repaired = {c: repair_number(F.col(c)) for c in ("square", "population", "communal_service_id")}
    return clean_buildings(dropped.withColumns(repaired), max_year)


def apply_scalar(
    df: DataFrame,
    col: str,
    fn: Callable,
    return_type: T.DataType | str = "string",
    output: str | None = None,
) -> DataFrame:
    """Apply a user-supplied per-value cleaning function to one column.

    ``fn`` receives one Python value (``None`` for NULL) and returns the
    cleaned value (``None`` becomes NULL).  It runs as an Arrow-batched
    Python UDF, so values travel between the JVM and Python workers in
    columnar batches; prefer the built-in column functions where they can
    express the rule.
    """
    udf = F.udf(fn, return_type, useArrow=True)
    return df.withColumn(output or col, udf(F.col(col)))


__all__ = [
    "CLEAN_COLUMNS",
    "REJECT_REASONS",
    "apply_scalar",
    "clean_buildings",
    "conform",
    "drop_incomplete",
    "drop_invalid",
    "is_complete",
    "parse_fields",
    "parse_raw_fields",
    "recover_rejected_rows",
    "reject_reason",
    "reject_report",
]


# DuckDB SQL over a view ``house_records`` giving the same rows as
# clean_buildings; used by the tests as an independent statement of the rules.
PARSED_RECORDS_SQL = r"""
parsed_records AS (
  SELECT
    house_id, latitude, longitude, region, locality_name, address, full_address, description,
    maintenance_year AS raw_year, square AS raw_square, population AS raw_population,
    communal_service_id AS raw_service_id,
    house_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
      AND NOT isnan(latitude) AND NOT isnan(longitude)
      AND population IS NOT NULL AND square IS NOT NULL AND region IS NOT NULL
      AND locality_name IS NOT NULL AND address IS NOT NULL AND full_address IS NOT NULL
      AND communal_service_id IS NOT NULL AND description IS NOT NULL
      AND maintenance_year IS NOT NULL AS complete,
    CASE WHEN NOT starts_with(maintenance_year, 'до') THEN
      TRY_CAST(NULLIF(regexp_extract(maintenance_year,
        '(?:^|[^\p{L}\p{N}_])(1[5-9][0-9]{2}|20[0-2][0-9])(?:$|[^\p{L}\p{N}_])', 1), '') AS BIGINT)
    END AS first_year,
    CASE WHEN regexp_full_match(replace(square, ' ', ''),
        '\s*[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)\s*')
      THEN TRY_CAST(regexp_replace(replace(square, ' ', ''), '^\s+|\s+$', '', 'g') AS DOUBLE)
    END AS sq,
    CASE WHEN regexp_full_match(replace(population, ' ', ''), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*')
      THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(regexp_replace(replace(population, ' ', ''),
             '^\s+|\s+$', '', 'g'), '^([+-]?[0-9]*)', 1), '[0-9]')
           THEN regexp_extract(regexp_replace(replace(population, ' ', ''), '^\s+|\s+$', '', 'g'),
             '^([+-]?[0-9]*)', 1) ELSE '0' END AS INTEGER)::BIGINT
    END AS pop,
    CASE WHEN regexp_full_match(replace(communal_service_id, ' ', ''), '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*')
      THEN TRY_CAST(CASE WHEN regexp_matches(regexp_extract(regexp_replace(replace(communal_service_id, ' ', ''),
             '^\s+|\s+$', '', 'g'), '^([+-]?[0-9]*)', 1), '[0-9]')
           THEN regexp_extract(regexp_replace(replace(communal_service_id, ' ', ''), '^\s+|\s+$', '', 'g'),
             '^([+-]?[0-9]*)', 1) ELSE '0' END AS INTEGER)::BIGINT
    END AS service_id
  FROM house_records
),
clean AS (
  SELECT house_id, latitude, longitude, sq AS square, pop AS population, region, locality_name,
         address, full_address, service_id AS communal_service_id, description,
         first_year AS maintenance_year
  FROM parsed_records
  WHERE complete AND first_year <= 2024 AND service_id IS NOT NULL
    AND sq IS NOT NULL AND NOT isnan(sq) AND pop IS NOT NULL
)
"""

CLEAN_BUILDINGS_SQL = "WITH " + PARSED_RECORDS_SQL + " SELECT * FROM clean"

PARSE_RAW_FIELDS_SQL = (
    "WITH "
    + PARSED_RECORDS_SQL
    + """ SELECT house_id, CASE WHEN first_year <= 2024 THEN first_year END AS year, sq AS square,
  pop AS population, service_id AS communal_service_id, starts_with(raw_year, 'до') AS open_ended
  FROM parsed_records"""
)

ROW_COUNTS_SQL = (
    "WITH "
    + PARSED_RECORDS_SQL
    + " SELECT count(*)::BIGINT AS raw_rows, count_if(complete)::BIGINT AS complete_rows FROM parsed_records"
)

REJECT_REPORT_SQL = (
    "WITH "
    + PARSED_RECORDS_SQL
    + """ SELECT house_id,
  CASE WHEN NOT complete THEN 'missing_value'
       WHEN first_year IS NULL OR first_year > 2024 THEN 'year'
       WHEN service_id IS NULL THEN 'service_id'
       WHEN sq IS NULL OR isnan(sq) THEN 'square'
       WHEN pop IS NULL THEN 'population' END AS reason,
  raw_year AS maintenance_year, raw_square AS square, raw_population AS population,
  raw_service_id AS communal_service_id
  FROM parsed_records
  WHERE NOT coalesce(complete AND first_year <= 2024 AND service_id IS NOT NULL
    AND sq IS NOT NULL AND NOT isnan(sq) AND pop IS NOT NULL, false)"""
)

# Rows that are clean after the repair of their numbers, less those that were clean before.
_REPAIR_SQL = ", ".join(
    rf"""replace(regexp_replace(regexp_replace(regexp_replace({c},
    '[\s\x0B\x{{85}}\x{{A0}}\x{{1680}}\x{{2000}}-\x{{200A}}\x{{2028}}\x{{2029}}\x{{202F}}\x{{205F}}\x{{3000}}]', '', 'g'),
    '^≈', ''), '(м2|чел\.)$', ''), ',', '.') AS {c}"""
    for c in ("square", "population", "communal_service_id")
)
RECOVERED_ROWS_SQL = (
    f"WITH repaired AS (SELECT * REPLACE ({_REPAIR_SQL}) FROM house_records), {PARSED_RECORDS_SQL}, "
    + PARSED_RECORDS_SQL.replace("house_records", "repaired")
    .replace("parsed_records", "parsed_repaired")
    .replace("clean AS", "clean_repaired AS")
    + " SELECT * FROM clean_repaired EXCEPT ALL SELECT * FROM clean"
)


def clean_columns_of(df: DataFrame, max_year: int = 2024) -> tuple[list[Column], Column]:
    """Cleaned served columns of raw-shaped rows, and whether the row survives.

    For rows that are not dropped, but only marked: used where a raw
    record must be validated in place (for example inside a change feed).
    """
    year = extract_year(F.col("maintenance_year"), max_year).cast("bigint")
    square = parse_double(F.col("square"))
    population = parse_int(F.col("population"))
    service = parse_int(F.col("communal_service_id"))
    ok = (
        is_complete(df, RAW_COLUMNS)
        & year.isNotNull()
        & service.isNotNull()
        & square.isNotNull()
        & ~F.isnan(square)
        & population.isNotNull()
    )
    values = {
        "square": square,
        "population": population,
        "communal_service_id": service,
        "maintenance_year": year,
    }
    cols = [
        (values[f.name] if f.name in values else F.col(f.name)).cast(f.dataType).alias(f.name)
        for f in CLEAN_SCHEMA.fields
    ]
    return cols, F.coalesce(ok, F.lit(False))
