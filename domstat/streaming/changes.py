"""Streaming jobs over the building change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from domstat.operators import changes as ops
from domstat.operators import cleaning
from domstat.session import new_version
from domstat.sources import partitioned, registry
from domstat.sources.tables import read_table
from domstat.streaming import common

# Event-time watermark of the hourly counts.  A change is counted only if it
# arrives at most 24 hours after the end of its hour; with the feed read in
# arrival order (and at most minutes of clock skew) such a change can never
# be behind a 26-hour watermark, while hours older than that are finalised
# and their state released.
WATERMARK_DELAY = "26 hours"

#: The served table that the feed is merged into as it arrives.
CURRENT_TABLE = "domstat.buildings_current"

COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("op", T.StringType()),
        T.StructField("n_changes", T.LongType()),
    ]
)


def hourly_change_counts(
    stream: DataFrame, max_lateness: str = ops.ONE_DAY, watermark_delay: str = WATERMARK_DELAY
) -> DataFrame:
    """Streaming count of changes per UTC hour of ``changed_at`` and op."""
    op = ops.normalise_op(F.col("op"))
    op = F.when(op.isin(*ops.VALID_OPS), op).otherwise(F.lit("unknown"))
    deduped = stream.withWatermark("changed_at", watermark_delay).dropDuplicates(["change_id", "changed_at"])
    windowed = deduped.select(F.window("changed_at", "1 hour").alias("w"), op.alias("op"), "received_at").where(
        F.col("received_at") <= F.col("w.end") + F.expr(max_lateness)
    )
    return windowed.groupBy("w", "op").agg(F.count(F.lit(1)).alias("n_changes")).select(
        F.col("w.start").alias("window_start"), "op", "n_changes"
    )


def feed_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The change feed files of ``data_dir`` as a stream."""
    schema = registry.house_changes(spark, data_dir).schema
    return common.parquet_stream(
        spark, data_dir, schema, f"{registry.HOUSE_CHANGES}.parquet", max_files_per_trigger
    )


def run_hourly_counts(spark: SparkSession, stream: DataFrame, state: str, available_now: bool = True):
    """Start the hourly counts stream; its results collect under ``state``."""
    return common.start_upsert_stream(
        hourly_change_counts(stream), f"{state}/counts", f"{state}/checkpoint", available_now
    )


def hourly_counts_result(spark: SparkSession, state: str) -> DataFrame:
    """Current hourly counts: the latest value written for each (hour, op)."""
    batches = common.read_batches(spark, f"{state}/counts", COUNTS_SCHEMA)
    return common.latest_per_key(batches, ["window_start", "op"])


def changes_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly change counts of the feed in ``data_dir``, computed as a stream."""
    state = common.stream_dir(spark, "changes_per_hour", data_dir, registry.HOUSE_CHANGES)
    common.run_to_end(run_hourly_counts(spark, feed_stream(spark, data_dir), state))
    return hourly_counts_result(spark, state)


def merge_batch(batch: DataFrame, batch_id: int, state: str, table: str) -> None:
    """Merge one micro-batch of the feed into ``table``; its winners and rejects are kept under ``state``."""
    good, bad = ops.valid_changes(batch)
    winners = good.groupBy("house_id").agg(F.max(F.struct("changed_at", "change_id", "op", "row")).alias("m"))
    common.write_batch(winners.select("house_id", "m.*"), f"{state}/winners", batch_id)
    common.write_batch(bad, f"{state}/quarantine", batch_id)
    stored = batch.sparkSession.read.parquet(f"{state}/winners/{common.BATCH_COLUMN}={batch_id}")
    partitioned.merge_changes(stored, table)


def start_merging(
    spark: SparkSession, records: DataFrame, source: str, table: str, rows_per_range: int = partitioned.ROWS_PER_RANGE
) -> str:
    """The state folder of the stream that keeps ``table`` current.

    A table that was started from the same ``source`` goes on where it stopped; else it is
    created from the clean rows of ``records`` and the stream begins anew.
    """
    if partitioned.table_property(spark, table, "source") != source:
        state = f"{source}/{new_version()}"
        width = partitioned.range_width(records.select("house_id"), rows_per_range)
        partitioned.create_keyed(cleaning.clean_buildings(records), table, width, {"source": source, "state": state})
    return partitioned.table_property(spark, table, "state")


def apply_change_feed_stream(
    spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None, table: str = CURRENT_TABLE
) -> DataFrame:
    """Keep ``table`` current: the clean registry rows of ``data_dir`` with its change feed merged in as it arrives."""
    source = common.stream_dir(spark, "apply_change_feed_stream", data_dir, registry.HOUSE_CHANGES, registry.HOUSE_RECORDS)
    state = start_merging(spark, registry.house_records(spark, data_dir), source, table)
    query = common.start_batch_stream(
        feed_stream(spark, data_dir, max_files_per_trigger),
        lambda df, batch_id: merge_batch(df, batch_id, state, table),
        f"{state}/checkpoint",
    )
    common.run_to_end(query)
    return read_table(spark, table)
