"""Estimating construction years that the registry text does not give.

The estimate comes from the best available source, in this order:

1. the text itself, read leniently: the first four-digit year in range that
   is not part of a longer number, even when glued to letters (``1976г.``)
   or behind a later-than-allowed year (``2025 2009``);
2. other rows of the same building id that have a valid year;
3. the median years of known buildings around it: all of them, its region, its town
   and its street.  Each narrower group moves the estimate towards its own median, the more
   the more buildings it has, so a few odd buildings in a street count for little.

Group medians are exact and
cheap to compute at any scale: a year takes at most a few hundred values,
so each group's value counts are combined map-side.  For "before <year>"
texts the estimate is capped just below the stated year.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from domstat.functions import extract_year, first_year_match, is_open_ended
from domstat.operators.reports import lower_median

# Levels from most to least specific, with the columns that key them.
LEVELS = [
    ("street", ["region", "locality_name", "street"]),
    ("locality", ["region", "locality_name"]),
    ("region", ["region"]),
]
#: A group with so many known buildings counts as much as all wider groups together.
EVEN_WEIGHT = 20

# A year candidate that may touch letters, but not other digits.
LENIENT_YEAR = r"(?<![0-9])(1[5-9][0-9]{2}|20[0-2][0-9])(?![0-9])"


def lenient_year(text: Column, max_year: int = 2024) -> Column:
    """The first candidate year in the text that is at most ``max_year``."""
    found = F.regexp_extract_all(text, F.lit(LENIENT_YEAR), 1)
    years = F.filter(F.transform(found, lambda y: y.cast("int")), lambda y: y <= max_year)
    return F.when(F.size(years) > 0, years[0])


def street_of(address: Column) -> Column:
    """The street part of an address: the text before the first comma."""
    return F.lower(F.trim(F.split(address, ",", 2)[0]))


def _with_street(df: DataFrame) -> DataFrame:
    return df.withColumn("street", street_of(F.col("address")))


def year_models(known: DataFrame) -> dict[str, DataFrame]:
    """Median year and support per group at every level, plus the overall one."""
    known = _with_street(known)
    models = {}
    for name, keys in LEVELS:
        models[name] = known.groupBy(*keys).agg(
            lower_median("maintenance_year").cast("bigint").alias(f"y_{name}"),
            F.count(F.lit(1)).alias(f"n_{name}"),
        )
    models["all"] = known.agg(
        lower_median("maintenance_year").cast("bigint").alias("y_all"), F.count(F.lit(1)).alias("n_all")
    )
    return models


def predict_years(targets: DataFrame, known: DataFrame) -> DataFrame:
    """``targets`` with ``predicted_year``, the narrowest level with known buildings as ``basis``, and their number."""
    models = year_models(known)
    out = _with_street(targets)
    for name, keys in LEVELS:
        out = out.join(models[name], keys, "left")
    # The overall median is one row: a bounded broadcast.
    out = out.join(F.broadcast(models["all"]), how="left")
    pred = F.col("y_all").cast("double")
    for name, _ in reversed(LEVELS):
        year, n = F.col(f"y_{name}"), F.col(f"n_{name}")
        pred = F.when(year.isNull(), pred).otherwise((n * year + EVEN_WEIGHT * pred) / (n + EVEN_WEIGHT))
    pred = F.round(pred).cast("bigint")
    basis = F.coalesce(*[F.when(F.col(f"y_{n}").isNotNull(), F.lit(n)) for n, _ in LEVELS], F.lit("all"))
    support = F.coalesce(*[F.col(f"n_{n}") for n, _ in LEVELS], F.col("n_all"))
    return out.withColumns({"predicted_year": pred, "basis": basis, "support": support})


def impute_missing_year(raw: DataFrame, clean: DataFrame, max_year: int = 2024) -> DataFrame:
    """Registry rows whose year text gives no year, with an estimated year.

    Rows without a building id are estimated from the other sources.
    """
    text = F.col("maintenance_year")
    unreadable = raw.where(extract_year(text, max_year).isNull()).select(
        "house_id", "region", "locality_name", "address", F.col("maintenance_year").alias("year_text")
    )
    same_id = clean.groupBy("house_id").agg(
        lower_median("maintenance_year").cast("bigint").alias("y_same_id"), F.count(F.lit(1)).alias("n_same_id")
    )
    predicted = predict_years(unreadable, clean).join(same_id, "house_id", "left")
    open_ended = is_open_ended(F.col("year_text"))
    from_text = F.when(~open_ended, lenient_year(F.col("year_text"), max_year))
    best = F.coalesce(from_text, F.col("y_same_id"), F.col("predicted_year"))
    basis = (
        F.when(from_text.isNotNull(), F.lit("text"))
        .when(F.col("y_same_id").isNotNull(), F.lit("same_id"))
        .otherwise(F.col("basis"))
    )
    support = (
        F.when(from_text.isNotNull(), F.lit(1))
        .when(F.col("y_same_id").isNotNull(), F.col("n_same_id"))
        .otherwise(F.col("support"))
    )
    bound = F.when(open_ended, first_year_match(F.col("year_text")) - 1)
    capped = F.when(bound.isNotNull(), F.least(best, bound)).otherwise(best)
    return predicted.select(
        "house_id",
        "year_text",
        capped.cast("bigint").alias("predicted_year"),
        basis.alias("basis"),
        support.cast("bigint").alias("support"),
    )


def holdout_error(clean: DataFrame, fraction: float = 0.2, seed: int = 7) -> DataFrame:
    """Mean absolute error of the estimate on hidden years, beside a baseline.

    A random ``fraction`` of the clean rows has its year hidden and
    estimated from the rest; ``baseline_mae`` is the error of always
    guessing the overall median of the rest.
    """
    flagged = clean.withColumn("_hold", F.rand(seed) < fraction)
    known = flagged.where(~F.col("_hold")).drop("_hold")
    hidden = flagged.where(F.col("_hold")).select("region", "locality_name", "address", "maintenance_year")
    predicted = predict_years(hidden, known)
    return predicted.agg(
        F.avg(F.abs(F.col("predicted_year") - F.col("maintenance_year"))).alias("mae"),
        F.avg(F.abs(F.col("y_all") - F.col("maintenance_year"))).alias("baseline_mae"),
        F.count(F.lit(1)).alias("n_hidden"),
    )
