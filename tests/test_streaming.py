"""Streams: split inputs into several landing files, stop and restart, compare with batch."""

from __future__ import annotations

import os
import shutil

import pytest
from compare import data_dir
from pyspark.sql import Window
from pyspark.sql import functions as F
from domstat.plans import changes as change_jobs
from domstat.plans import reports as jobs
from domstat.sources import registry
from domstat.streaming import changes as change_streams
from domstat.streaming import records as record_streams


def land(df, folder, parts, order_by):
    """Write ``df`` as ``parts`` files in ``order_by`` order, one file per write."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(*order_by)))
    for i in range(1, parts + 1):
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(os.path.join(folder, f"part{i:03d}"))


def rows(df):
    return sorted(map(repr, df.collect()))


def test_change_feed_job_rerun_is_stable(spark):
    path = data_dir("sf0.001")
    first = rows(change_jobs.apply_change_feed(spark, path, "domstat.test_merge"))
    second = rows(change_jobs.apply_change_feed(spark, path, "domstat.test_merge"))
    assert first == second


@pytest.mark.parametrize(
    "job",
    [
        change_streams.changes_per_hour,
        change_streams.apply_change_feed_stream,
        record_streams.stream_region_counts,
    ],
)
def test_table_in_a_folder_streams_like_one_in_a_file(spark, tmp_path, job):
    path = data_dir("sf0.001")
    for table in (registry.HOUSE_RECORDS, registry.HOUSE_CHANGES, registry.EXTRACT_LINES):
        spark.read.parquet(f"{path}/{table}.parquet").coalesce(1).write.parquet(f"{tmp_path}/{table}.parquet")
    got = rows(job(spark, str(tmp_path)))
    assert got and got == rows(job(spark, path))


def test_replaced_file_is_read_again(spark, tmp_path):
    for scale in ("sf0.001", "sf0.01"):
        shutil.copyfile(f"{data_dir(scale)}/house_records.parquet", tmp_path / "house_records.parquet")
        got = rows(record_streams.stream_region_counts(spark, str(tmp_path)))
        assert got == rows(jobs.buildings_per_region(spark, data_dir(scale)))
