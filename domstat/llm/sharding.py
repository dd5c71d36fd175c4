"""Stable shards by jump consistent hashing.

The shard of a row follows from its key and the number of shards alone.
There is no ring or table of ranges to keep, and when a shard is added only
the rows that belong into the new one move.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from domstat.llm.common import documents, number_rows

SHARDS = 16


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard, 0 to ``shards`` - 1, of each unsigned 64-bit key.

    Each key jumps ahead to the shard counts at which it would move, until
    the next jump passes ``shards``; the last one reached is its shard.
    """
    state = keys.astype(np.uint64)
    shard = np.zeros(len(state), np.int64)
    moving = np.arange(len(state))
    while len(moving):
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = ((state[moving] >> np.uint64(33)) + np.uint64(1)).astype(np.float64)
        ahead = ((shard[moving] + 1) * (2.0**31 / draw)).astype(np.int64)
        inside = ahead < shards
        moving = moving[inside]
        shard[moving] = ahead[inside]
    return shard.astype(np.int32)


def shard_of(key: Column, shards: int) -> Column:
    """The shard of a key of any type; null keys share one shard."""
    if shards < 1:
        raise ValueError("there must be at least one shard")

    @F.pandas_udf("int")
    def jump(hashes: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashes.to_numpy(np.int64).view(np.uint64), shards))

    return jump(F.xxhash64(key))


def assign_shards(rows: DataFrame, key: str, shards: int = SHARDS) -> DataFrame:
    """Add ``shard``, ``slot`` and ``grown_shard`` to ``rows``.

    ``slot`` numbers the rows of a shard from 0 without gaps.  ``grown_shard``
    is the shard once one more is appended: the same one, or the new one.
    Rows with equal keys share a shard; an empty table stays empty.
    """
    placed = rows.withColumns({"shard": shard_of(F.col(key), shards), "grown_shard": shard_of(F.col(key), shards + 1)})
    return number_rows(placed, ["shard"], [key], "slot")


def write_shards(rows: DataFrame, key: str, path: str, shards: int = SHARDS) -> None:
    """Write ``rows`` under ``path``, one folder per shard; large shards get several files."""
    placed = rows.withColumn("shard", shard_of(F.col(key), shards))
    placed.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard out of 16, its place there, and its shard out of 17.

    ``size`` is the text's UTF-8 length plus 1; a null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    facts = documents(spark, data_dir).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    return assign_shards(facts, "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )
