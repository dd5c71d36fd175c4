"""Streaming counts over registry rows as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from domstat.operators import cleaning
from domstat.schema import RAW_SCHEMA
from domstat.sources import registry
from domstat.streaming import common

COUNTS_SCHEMA = T.StructType([T.StructField("region", T.StringType()), T.StructField("count", T.LongType())])


def region_counts(stream: DataFrame) -> DataFrame:
    """Running count of clean buildings per region (cleaning is row-local)."""
    return cleaning.clean_buildings(stream).groupBy("region").agg(F.count(F.lit(1)).alias("count"))


def records_stream(
    spark: SparkSession, folder: str, file_glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Registry row files landing in ``folder`` as a stream."""
    return common.parquet_stream(spark, folder, RAW_SCHEMA, file_glob, max_files_per_trigger)


def run_region_counts(stream: DataFrame, state: str, available_now: bool = True):
    """Start the per-region counts; updated counts of each batch go under ``state``."""
    return common.start_upsert_stream(region_counts(stream), f"{state}/counts", f"{state}/checkpoint", available_now)


def region_counts_result(spark: SparkSession, state: str) -> DataFrame:
    """The current count of every region."""
    return common.latest_per_key(common.read_batches(spark, f"{state}/counts", COUNTS_SCHEMA), ["region"])


def stream_region_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-region counts of the registry rows in ``data_dir``, computed as a stream."""
    state = common.stream_dir(spark, "stream_region_counts", data_dir, registry.HOUSE_RECORDS)
    stream = records_stream(spark, data_dir, f"{registry.HOUSE_RECORDS}.parquet")
    common.run_to_end(run_region_counts(stream, state))
    return region_counts_result(spark, state)
