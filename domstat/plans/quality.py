"""Data-quality jobs that keep what cleaning drops."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domstat.operators import cleaning
from domstat.sources import registry, tables


def reject_report(spark: SparkSession, data_dir: str, table: str = "domstat.rejected_records") -> DataFrame:
    """Raw rows that cleaning drops, with the first failing rule, stored as a table."""
    rejected = cleaning.reject_report(registry.house_records(spark, data_dir))
    tables.replace_table(rejected, table, sort_by="house_id")
    return tables.read_table(spark, table)


def recover_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed buildings from rows that cleaning drops only for how their numbers are written."""
    return cleaning.recover_rejected_rows(registry.house_records(spark, data_dir))


def locality_rule() -> Callable[[str | None], str | None]:
    """Example cleaning rule for town names.

    Collapses white space, drops a leading town marker (``г. ``) and
    capitalises the first letter.  Built inside a function so that it
    ships to Python workers by value.
    """

    def normalise(value: str | None) -> str | None:
        if value is None:
            return None
        text = " ".join(value.split())
        if text.startswith("г. "):
            text = text[3:]
        return text[:1].upper() + text[1:]

    return normalise


def custom_cleaning_rule(
    spark: SparkSession,
    data_dir: str,
    column: str = "locality_name",
    rule: Callable[[str | None], str | None] | None = None,
) -> DataFrame:
    """Registry rows with ``rule`` applied to every value of ``column``.

    The original value is kept beside the cleaned one for comparison.
    """
    raw = registry.house_records(spark, data_dir)
    return cleaning.apply_scalar(
        raw.select("house_id", F.col(column).alias(f"raw_{column}"), F.col(column)),
        column,
        rule or locality_rule(),
        "string",
    )
