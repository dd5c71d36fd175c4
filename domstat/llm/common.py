"""Steps that several corpus operators share."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from domstat.session import new_version, state_path

#: Independent blocks that one numbered group is dealt into.
BLOCKS = 1024
#: Largest list of ids that is sent to every task; a longer one is joined by shuffle.
BROADCAST_IDS = 2_000_000
#: Bytes of rows that a Python worker is handed at once; a longer row comes alone.
BATCH_BYTES = "4m"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def vocabulary(file: str) -> str:
    """The path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], file)


def use_small_batches(spark: SparkSession) -> None:
    """Hand Python workers of this session a few megabytes of rows at once, however long the texts are.

    Workers are reused and keep the memory of their largest batch, beside the
    copy that the executor holds.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    What follows no longer depends on the steps before it, and a lost
    executor loses none of it.
    """
    return write_stage(df, name)[0]


def write_stage(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """What ``stage`` returns, and the new folder that holds it, for ``remove_stage``."""
    path = state_path(df.sparkSession, "corpus", f"{name}-{new_version()}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), path


def remove_stage(spark: SparkSession, path: str) -> None:
    """Delete a folder that ``write_stage`` made in this run, once nothing reads it any more."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, upper, upper.lower()))


def rows_named(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id, which may be null, is in ``ids``, where it may repeat.

    A list of ids that is known to be short is sent to the rows; else both are shuffled.
    """
    ids = stage(ids.toDF("doc_id").distinct(), "document-ids")
    wanted = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
    return docs.join(wanted, docs["doc_id"].eqNullSafe(wanted["doc_id"]), "left_semi")


def number_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str, blocks: int = BLOCKS
) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... within each group of ``keys``, without gaps.

    A group is dealt into ``blocks`` by the hash of its ``order`` columns.  Rows
    are numbered inside their block, and each block starts where the ones
    before it end, so a group that holds most rows is spread over many tasks.
    ``df`` is evaluated twice; rows equal in ``order`` are numbered in any order.
    """
    block = F.pmod(F.xxhash64(*order), F.lit(blocks)).cast("int")
    blocked = df.withColumn("_block", block)
    sizes = blocked.groupBy(*keys, "_block").agg(F.count("*").alias("_size"))
    before = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*keys, "_block", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(*keys, "_block").orderBy(*order)
    numbered = blocked.withColumn("_row", F.row_number().over(inside))
    return (
        numbered.join(starts, [*keys, "_block"])
        .withColumn(name, F.col("_start") + F.col("_row") - 1)
        .select(*df.columns, name)
    )
