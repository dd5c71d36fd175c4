"""Approximate answers from mergeable sketches and samples.

Each sketch is built per partition and merged, so memory per task is
bounded by the sketch size, not by the data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domstat.operators.reports import QUANTILE_ACCURACY

LOCALITY_KEY = ["region", "locality_name"]


def approx_distinct_localities(clean: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Estimated number of distinct towns (HyperLogLog++)."""
    return clean.agg(
        F.approx_count_distinct(F.struct(*LOCALITY_KEY), rsd=relative_sd).cast("bigint").alias("n_localities")
    )


def approx_area_quantiles_by_region(
    clean: DataFrame, probabilities: Sequence[float] = (0.25, 0.5, 0.75), accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Approximate area quartiles per region from a quantile sketch."""
    q = F.percentile_approx("square", list(probabilities), accuracy)
    names = [f"q{int(round(p * 100))}" for p in probabilities]
    return (
        clean.groupBy("region")
        .agg(q.alias("_q"))
        .select("region", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
    )


def approx_year_deciles(clean: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate deciles of the construction year, one row per probability."""
    ps = [round(i / 10, 1) for i in range(1, 10)]
    q = F.percentile_approx("maintenance_year", ps, accuracy)
    return clean.agg(q.alias("_q")).select(
        F.posexplode(F.col("_q")).alias("_i", "year")
    ).select((F.lit(ps)[F.col("_i")]).cast("double").alias("p"), F.col("year").cast("bigint").alias("year"))


def approx_top_localities(clean: DataFrame, k: int = 10, max_items_tracked: int = 10_000) -> DataFrame:
    """The k most frequent towns with estimated counts, in bounded memory.

    Uses Spark's frequent-items sketch (``approx_top_k``): each task keeps
    at most ``max_items_tracked`` counters, and counts are over-estimated
    by at most about ``n / max_items_tracked``.
    """
    # the pair travels as its JSON text, an exact and reversible key
    packed = clean.select(F.to_json(F.struct(*LOCALITY_KEY)).alias("_k"))
    top = packed.agg(
        F.expr(f"approx_top_k(_k, {int(k)}, {int(max_items_tracked)})").alias("_top")
    ).select(F.explode("_top").alias("_e"))
    schema = "struct<region:string, locality_name:string>"
    return top.select(
        F.from_json(F.col("_e.item"), schema).alias("_p"), F.col("_e.count").cast("bigint").alias("est_count")
    ).select("_p.region", "_p.locality_name", "est_count").orderBy(F.desc("est_count"))


def stratified_sample(
    clean: DataFrame,
    fraction: float = 0.01,
    seed: int = 42,
    key: str = "region",
    fractions: Mapping[str, float] | None = None,
) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    Independent (Bernoulli) sampling keeps about ``fraction`` of every
    region.  ``fractions`` may give other probabilities for some regions;
    they travel inside the expression, not through a join or the driver.
    The draw follows from the seed and the row's values, so the same rows give
    the same sample however they are stored; exact repeats are drawn together.
    """
    if fractions:
        table = F.create_map(*[x for kv in fractions.items() for x in (F.lit(kv[0]), F.lit(float(kv[1])))])
        p = F.coalesce(table[F.col(key)], F.lit(float(fraction)))
    else:
        p = F.lit(float(fraction))
    drawn = F.pmod(F.xxhash64(F.lit(seed), *clean.columns), F.lit(1_000_000_007)) / F.lit(1_000_000_007)
    return clean.where(drawn < p)
