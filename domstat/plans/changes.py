"""Jobs over the building change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from domstat.operators import changes, cleaning
from domstat.session import checkpoint_dir
from domstat.sources import registry, tables

MERGED_TABLE = "domstat.buildings_merged"


def current_buildings_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest change of every house in the feed."""
    return changes.current_buildings_from_feed(registry.house_changes(spark, data_dir))


def late_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes that arrived more than a day late."""
    return changes.late_changes(registry.house_changes(spark, data_dir))


def house_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity intervals of building versions."""
    return changes.house_change_history(registry.house_changes(spark, data_dir))


def out_of_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes overtaken in arrival by later changes of the same house."""
    return changes.out_of_order_changes(registry.house_changes(spark, data_dir))


def change_activity_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes per day and region named in the record."""
    return changes.change_activity_by_region(registry.house_changes(spark, data_dir))


def change_feed_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentiles of the arrival delay of each source of the feed."""
    return changes.change_feed_lag_percentiles(registry.house_changes(spark, data_dir))


def change_feed_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """What merging the feed does to each house of the clean registry rows."""
    base = cleaning.clean_buildings(registry.house_records(spark, data_dir))
    return changes.change_feed_impact(base, registry.house_changes(spark, data_dir))


def monthly_building_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buildings and residents per region at the end of every month of the feed."""
    checkpoint_dir(spark)
    base = cleaning.clean_buildings(registry.house_records(spark, data_dir))
    return changes.monthly_building_stock(base, registry.house_changes(spark, data_dir))


def service_company_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buildings that the feed moves from one management company to another."""
    base = cleaning.clean_buildings(registry.house_records(spark, data_dir))
    return changes.service_company_transfers(base, registry.house_changes(spark, data_dir))


def merge_change_feed(
    spark: SparkSession,
    base: DataFrame,
    feed: DataFrame,
    table: str = MERGED_TABLE,
    quarantine_table: str | None = None,
) -> DataFrame:
    """Merge ``feed`` into the clean table ``base`` and replace ``table``.

    Invalid changes are stored in ``<table>_quarantine``.  The merge only
    depends on its inputs, so a rerun gives the same table.  The feed is parsed once,
    and merged rows are stored before they are sorted, as that reads them twice.
    """
    good, bad = changes.split_changes(tables.stored_step(changes.judge_changes(feed), "judged-changes"))
    tables.replace_table(bad, quarantine_table or f"{table}_quarantine", sort_by="change_id")
    winners = tables.stored_step(changes.latest_changes(good), "latest-changes")
    tables.replace_table(tables.stored_step(changes.apply_changes(base, winners), "merged-buildings"), table)
    return tables.read_table(spark, table)


def apply_change_feed(spark: SparkSession, data_dir: str, table: str = MERGED_TABLE) -> DataFrame:
    """The clean registry rows with the whole change feed merged in.

    Raw rows are dealt out by building before they are parsed, which the merge needs anyway.
    """
    base = cleaning.clean_buildings(registry.house_records(spark, data_dir).repartition("house_id"))
    return merge_change_feed(spark, base, registry.house_changes(spark, data_dir), table)
