"""Reports over the clean buildings table.

Every aggregate here is decomposable (count, sum, min, max, mean, a
value-count map for exact medians, a quantile sketch for approximate ones),
so Spark combines rows map-side before the shuffle and a region holding a
large share of the rows never lands whole in one task.  Top-k reports end
in ``orderBy(...).limit(k)``, which Spark plans as a per-partition top-k
(``TakeOrderedAndProject``) instead of a full sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from domstat.functions import period_label, period_of, round_half_even
from domstat.operators.cleaning import is_complete
from domstat.schema import CLEAN_COLUMNS

# Accuracy of Spark's quantile sketch: rank error at most 1/accuracy.
QUANTILE_ACCURACY = 10_000


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def row_counts(raw: DataFrame) -> DataFrame:
    """Raw rows and rows complete in every column, in one pass."""
    return raw.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(is_complete(raw)).alias("complete_rows"),
    )


def mean_year(df: DataFrame, col: str = "maintenance_year") -> DataFrame:
    """Mean year rounded half to even; NULL on empty input."""
    return df.agg(round_half_even(F.avg(col)).alias("mean_year"))


def lower_median(col: str) -> Column:
    """Exact lower median of a column: the least v with at least half the rows at most v.

    Spark aggregates it from per-value counts, combined map-side, so its
    memory follows the number of distinct values (a few hundred years).
    """
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY `{col}`)")


def median_year(df: DataFrame, col: str = "maintenance_year", relative_error: float = 0.01) -> DataFrame:
    """Median year, a value from the data.

    With ``relative_error > 0`` it comes from Spark's quantile sketch at
    a rank error of at most 1/10000 (well inside ``relative_error``); with
    ``relative_error == 0`` it is the exact lower median.
    """
    if relative_error < 0:
        raise ValueError("relative_error must not be negative")
    if relative_error == 0:
        return median_year_exact(df, col)
    accuracy = max(QUANTILE_ACCURACY, int(1 / relative_error))
    return df.agg(F.percentile_approx(col, 0.5, accuracy).cast("bigint").alias("median_year"))


def median_year_exact(df: DataFrame, col: str = "maintenance_year") -> DataFrame:
    """Exact lower median year (1950, 1960, 1970, 1980 give 1960)."""
    return df.agg(lower_median(col).cast("bigint").alias("median_year"))


def count_by(df: DataFrame, keys: str | Sequence[str] = "region") -> DataFrame:
    """Rows per group."""
    return df.groupBy(*_keys(keys)).agg(F.count(F.lit(1)).alias("count"))


def top_groups(df: DataFrame, keys: str | Sequence[str] = "region", k: int = 10) -> DataFrame:
    """The k most frequent groups, ties broken by the keys ascending."""
    ks = _keys(keys)
    return count_by(df, ks).orderBy(F.desc("count"), *[F.asc(c) for c in ks]).limit(k)


def top_regions(df: DataFrame, k: int = 10) -> DataFrame:
    """The k regions with the most buildings."""
    return top_groups(df, "region", k)


def top_localities(df: DataFrame, k: int = 10) -> DataFrame:
    """The k towns with the most buildings; a town is (region, locality_name)."""
    return top_groups(df, ["region", "locality_name"], k)


def top_by_sum(df: DataFrame, key: str, col: str, out: str, k: int = 10) -> DataFrame:
    """The k groups with the greatest sum of ``col``, ties by key ascending."""
    return (
        df.groupBy(key)
        .agg(F.sum(col).cast("bigint").alias(out))
        .orderBy(F.desc(out), F.asc(key))
        .limit(k)
    )


def top_regions_by_residents(df: DataFrame, k: int = 10) -> DataFrame:
    """The k regions whose buildings house the most residents."""
    return top_by_sum(df, "region", "population", "residents", k)


def count_regions_and_periods(df: DataFrame) -> DataFrame:
    """Distinct regions and distinct construction periods, in one row."""
    return df.agg(
        F.count_distinct("region").alias("n_regions"),
        F.count_distinct(period_of(F.col("maintenance_year"))).alias("n_periods"),
    )


def count_groups(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Number of groups of ``key``; a NULL key forms a group of its own."""
    return df.select(*_keys(key)).distinct().agg(F.count(F.lit(1)).alias("n_groups"))


def min_max_by(df: DataFrame, key: str = "region", col: str = "square") -> DataFrame:
    """Smallest and largest value per group."""
    return df.groupBy(key).agg(F.min(col).alias(f"min_{col}"), F.max(col).alias(f"max_{col}"))


def region_area_range(df: DataFrame) -> DataFrame:
    """Smallest and largest floor area per region."""
    return min_max_by(df, "region", "square")


def extreme_rows(df: DataFrame, key: str = "region", col: str = "square") -> DataFrame:
    """Rows whose value is their group's least or greatest, ties kept.

    ``extreme`` is ``min``, ``max`` or ``both`` (least equals greatest).
    The per-group extremes are aggregated map-side, then the rows are found
    by an equi-join on (key, value): a hot group does not skew the join,
    because only its extreme values are join keys.
    """
    mm = min_max_by(df, key, col)
    lo, hi = F.col(f"min_{col}"), F.col(f"max_{col}")
    extremes = mm.select(
        F.col(key).alias("_k"),
        F.explode(
            F.when(lo == hi, F.array(F.struct(lo.alias("v"), F.lit("both").alias("extreme")))).otherwise(
                F.array(
                    F.struct(lo.alias("v"), F.lit("min").alias("extreme")),
                    F.struct(hi.alias("v"), F.lit("max").alias("extreme")),
                )
            )
        ).alias("e"),
    ).select("_k", F.col("e.v").alias("_v"), F.col("e.extreme").alias("extreme"))
    joined = df.join(extremes, (df[key] == extremes["_k"]) & (df[col] == extremes["_v"]), "inner")
    return joined.select(*df.columns, "extreme")


def label_periods(df: DataFrame) -> DataFrame:
    """Each building with its construction period and the period's label."""
    period = period_of(F.col("maintenance_year"))
    return df.select(
        "house_id",
        "maintenance_year",
        period.alias("period"),
        period_label(period).alias("period_str"),
    )


def period_histogram(df: DataFrame) -> DataFrame:
    """Buildings per construction period, in period order."""
    return (
        df.groupBy(period_of(F.col("maintenance_year")).alias("period"))
        .agg(F.count(F.lit(1)).alias("count"))
        .select("period", period_label(F.col("period")).alias("period_str"), "count")
        .orderBy("period")
    )


def period_by_region(df: DataFrame) -> DataFrame:
    """Buildings per (region, construction period label)."""
    return (
        df.groupBy("region", period_of(F.col("maintenance_year")).alias("period"))
        .agg(F.count(F.lit(1)).alias("count"))
        .select("region", period_label(F.col("period")).alias("period_str"), "count")
    )


def year_histogram(df: DataFrame) -> DataFrame:
    """Buildings per construction year, in year order."""
    return count_by(df, "maintenance_year").orderBy("maintenance_year")


def region_summary(df: DataFrame) -> DataFrame:
    """One row per region: count, mean and lower-median year, area range, residents."""
    return df.groupBy("region").agg(
        F.count(F.lit(1)).alias("n_buildings"),
        round_half_even(F.avg("maintenance_year")).alias("mean_year"),
        lower_median("maintenance_year").cast("bigint").alias("median_year"),
        F.min("square").alias("min_square"),
        F.max("square").alias("max_square"),
        F.sum("population").cast("bigint").alias("total_population"),
    )


def area_anomalies(df: DataFrame) -> DataFrame:
    """Per region, buildings with zero, negative or infinite floor area."""
    sq = F.col("square")
    inf = F.lit(float("inf"))
    return (
        df.groupBy("region")
        .agg(
            F.count_if(sq == 0).alias("n_zero"),
            F.count_if(sq < 0).alias("n_negative"),
            F.count_if((sq == inf) | (sq == -inf)).alias("n_infinite"),
        )
        .where((F.col("n_zero") + F.col("n_negative") + F.col("n_infinite")) > 0)
    )


def filter_above(df: DataFrame, col: str = "square", threshold: float = 60) -> DataFrame:
    """Rows strictly above the threshold (exactly the threshold is out)."""
    return df.where(F.col(col) > threshold)


def top_rows(df: DataFrame, by: str = "square", above: float | None = 60, k: int = 25) -> DataFrame:
    """The k rows with the largest ``by`` (optionally above a threshold).

    Ties go to the smaller ``house_id``, then to the other served columns
    ascending, so the result is deterministic.
    """
    rows = filter_above(df, by, above) if above is not None else df
    rest = [c for c in df.columns if c not in (by, "house_id")]
    order = [F.desc(by), F.asc("house_id"), *[F.asc(c) for c in rest]]
    return rows.orderBy(*order).limit(k)


def sort_by(df: DataFrame, cols: str | Sequence[str]) -> DataFrame:
    """Full ascending sort."""
    return df.orderBy(*_keys(cols))


def preview(df: DataFrame, n: int = 10, order_by: str | Sequence[str] | None = None) -> DataFrame:
    """A handful of rows for a manual look; ordered only if ``order_by`` is given."""
    if order_by is not None:
        df = df.orderBy(*_keys(order_by))
    return df.limit(n)


def buildings_per_region(df: DataFrame) -> DataFrame:
    """Buildings in every region."""
    return count_by(df, "region")


def buildings_per_locality(df: DataFrame) -> DataFrame:
    """Buildings per town, keyed by (region, locality_name)."""
    return count_by(df, ["region", "locality_name"])


def distinct_rows(df: DataFrame) -> DataFrame:
    """Each distinct row once (all columns compared)."""
    return df.dropDuplicates()


def duplicate_house_ids(df: DataFrame) -> DataFrame:
    """Ids with two or more rows, and how many distinct versions they have."""
    return (
        df.groupBy("house_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct(F.struct(*[c for c in CLEAN_COLUMNS if c in df.columns])).alias("n_versions"),
        )
        .where(F.col("n_rows") >= 2)
    )


# DuckDB SQL stating the reports over a view ``house_records``; the tests
# compare each report with its statement.
def _over_clean(body: str) -> str:
    from domstat.operators.cleaning import PARSED_RECORDS_SQL

    return "WITH " + PARSED_RECORDS_SQL + ", " + body


_PERIOD = "CASE WHEN maintenance_year >= 1900 THEN (maintenance_year // 10) * 10 WHEN maintenance_year >= 1500 THEN 1500 ELSE maintenance_year END"
_LABEL = (
    "CASE WHEN period = 1500 THEN '16-19 вв' WHEN period >= 1900 THEN CAST(period AS VARCHAR) || '-е' "
    "ELSE CAST(period AS VARCHAR) || '-е гг.' END"
)

MEAN_YEAR_SQL = _over_clean("r AS (SELECT 1) SELECT CAST(round_even(avg(maintenance_year), 0) AS BIGINT) AS mean_year FROM clean")
MEDIAN_YEAR_EXACT_SQL = _over_clean(
    "r AS (SELECT 1) SELECT CAST(quantile_disc(maintenance_year, 0.5) AS BIGINT) AS median_year FROM clean"
)
TOP_REGIONS_SQL = _over_clean(
    "r AS (SELECT region, count(*)::BIGINT AS count FROM clean GROUP BY region) "
    "SELECT region, count FROM r ORDER BY count DESC, region LIMIT 10"
)
TOP_LOCALITIES_SQL = _over_clean(
    "r AS (SELECT region, locality_name, count(*)::BIGINT AS count FROM clean GROUP BY region, locality_name) "
    "SELECT * FROM r ORDER BY count DESC, region, locality_name LIMIT 10"
)
TOP_REGIONS_BY_RESIDENTS_SQL = _over_clean(
    "r AS (SELECT region, sum(population)::BIGINT AS residents FROM clean GROUP BY region) "
    "SELECT * FROM r ORDER BY residents DESC, region LIMIT 10"
)
REGION_AREA_RANGE_SQL = _over_clean(
    "r AS (SELECT 1) SELECT region, min(square) AS min_square, max(square) AS max_square FROM clean GROUP BY region"
)
EXTREME_AREA_BUILDINGS_SQL = _over_clean(
    "mm AS (SELECT region AS r, min(square) AS lo, max(square) AS hi FROM clean GROUP BY region) "
    "SELECT c.*, CASE WHEN lo = hi THEN 'both' WHEN c.square = lo THEN 'min' ELSE 'max' END AS extreme "
    "FROM clean c JOIN mm ON c.region = mm.r WHERE c.square = lo OR c.square = hi"
)
COUNT_REGIONS_AND_PERIODS_SQL = _over_clean(
    f"p AS (SELECT region, {_PERIOD} AS period FROM clean) "
    "SELECT count(DISTINCT region)::BIGINT AS n_regions, count(DISTINCT period)::BIGINT AS n_periods FROM p"
)
BUILDINGS_BY_PERIOD_SQL = _over_clean(
    f"p AS (SELECT CAST({_PERIOD} AS INTEGER) AS period FROM clean), "
    "g AS (SELECT period, count(*)::BIGINT AS count FROM p GROUP BY period) "
    f"SELECT period, {_LABEL} AS period_str, count FROM g ORDER BY period"
)
LABEL_PERIODS_SQL = _over_clean(
    f"p AS (SELECT house_id, maintenance_year, CAST({_PERIOD} AS INTEGER) AS period FROM clean) "
    f"SELECT house_id, maintenance_year, period, {_LABEL} AS period_str FROM p"
)
PERIOD_BY_REGION_SQL = _over_clean(
    f"p AS (SELECT region, CAST({_PERIOD} AS INTEGER) AS period FROM clean), "
    "g AS (SELECT region, period, count(*)::BIGINT AS count FROM p GROUP BY region, period) "
    f"SELECT region, {_LABEL} AS period_str, count FROM g"
)
YEAR_HISTOGRAM_SQL = _over_clean(
    "r AS (SELECT 1) SELECT maintenance_year, count(*)::BIGINT AS count FROM clean "
    "GROUP BY maintenance_year ORDER BY maintenance_year"
)
BUILDINGS_PER_REGION_SQL = _over_clean(
    "r AS (SELECT 1) SELECT region, count(*)::BIGINT AS count FROM clean GROUP BY region"
)
BUILDINGS_PER_LOCALITY_SQL = _over_clean(
    "r AS (SELECT 1) SELECT region, locality_name, count(*)::BIGINT AS count FROM clean GROUP BY region, locality_name"
)
REGION_SUMMARY_SQL = _over_clean(
    "r AS (SELECT 1) SELECT region, count(*)::BIGINT AS n_buildings, "
    "CAST(round_even(avg(maintenance_year), 0) AS BIGINT) AS mean_year, "
    "CAST(quantile_disc(maintenance_year, 0.5) AS BIGINT) AS median_year, "
    "min(square) AS min_square, max(square) AS max_square, sum(population)::BIGINT AS total_population "
    "FROM clean GROUP BY region"
)
AREA_ANOMALIES_SQL = _over_clean(
    "g AS (SELECT region, count_if(square = 0)::BIGINT AS n_zero, count_if(square < 0)::BIGINT AS n_negative, "
    "count_if(isinf(square))::BIGINT AS n_infinite FROM clean GROUP BY region) "
    "SELECT * FROM g WHERE n_zero + n_negative + n_infinite > 0"
)
DUPLICATE_HOUSE_IDS_SQL = _over_clean(
    "g AS (SELECT house_id, count(*)::BIGINT AS n_rows, "
    "count(DISTINCT (latitude, longitude, square, population, region, locality_name, address, full_address, "
    "communal_service_id, description, maintenance_year))::BIGINT AS n_versions FROM clean GROUP BY house_id) "
    "SELECT * FROM g WHERE n_rows >= 2"
)
DISTINCT_CLEAN_ROWS_SQL = _over_clean("r AS (SELECT 1) SELECT DISTINCT * FROM clean")
LARGEST_BUILDINGS_OVER_60_SQL = _over_clean(
    "r AS (SELECT 1) SELECT * FROM clean WHERE square > 60 ORDER BY square DESC, house_id, latitude, longitude, "
    "population, region, locality_name, address, full_address, communal_service_id, description, "
    "maintenance_year LIMIT 25"
)
