"""Exact duplicates found through an extendible-hash index on shared files.

A text has a 64-bit key.  A directory maps the leading bits of a key to a
bucket; it doubles until no bucket is overfull.  The entries of a bucket are
formed key by key from the bytes of the texts: equal texts share one entry, and
different texts whose keys collide are chained.  The buckets lie in key order in
shared files, each written by the task that owns its range, and a document
finds its entry by bucket, key and, in a chain, by the text's SHA-256.
"""

from __future__ import annotations

from math import ceil, log2
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from domstat.llm.common import BROADCAST_IDS, ascii_lower, documents, rows_named, stage

#: Keys that a bucket holds before it splits.
BUCKET_KEYS = 100_000
KEY_BITS = 64


class Directory(NamedTuple):
    """The bucket of each value of the leading ``depth`` bits of a key."""

    depth: int
    addresses: DataFrame

    def place(self, rows: DataFrame) -> DataFrame:
        """``rows``, which have a ``key``, with the ``bucket`` of each."""
        address = _address(F.col("key"), self.depth)
        return rows.join(self.addresses, address == F.col("address")).drop("address")


def split_buckets(counts: np.ndarray, capacity: int) -> np.ndarray:
    """The bucket of each directory address, named by the bucket's first address.

    ``counts`` holds the keys at each address of the deepest directory.  The
    directory starts with one bucket and doubles until no bucket holds more than
    ``capacity`` keys or covers more than one address.
    """
    addresses = np.arange(len(counts))
    bucket = np.zeros(len(counts), np.int64)
    width = len(counts)
    overfull = np.full(len(counts), counts.sum() > capacity)
    while width > 1 and overfull.any():
        width //= 2
        bucket[overfull] = addresses[overfull] // width * width
        filled = np.repeat(counts.reshape(-1, width).sum(axis=1), width)
        overfull &= filled > capacity
    return bucket


def build_directory(keyed: DataFrame, capacity: int = BUCKET_KEYS) -> Directory:
    """A directory in which no bucket holds more than ``capacity`` of the keys of ``keyed``.

    Keys are spread evenly, so it has a few addresses for every ``capacity`` keys.
    """
    spark = keyed.sparkSession
    keys = stage(keyed.select("key").distinct(), "text-keys")
    depth, fullest = 0, keys.count()
    while depth == 0 or fullest > capacity:
        depth += max(1, ceil(log2(max(fullest, 1) / capacity)))
        counts = np.zeros(2**depth, np.int64)
        for address, n in keys.groupBy(_address(F.col("key"), depth)).count().collect():
            counts[address] = n
        fullest = counts.max()
    buckets = split_buckets(counts, capacity)
    filled = np.flatnonzero(counts)
    rows = list(zip(filled.tolist(), buckets[filled].tolist(), strict=True))
    addresses = spark.createDataFrame(rows, "address long, bucket long")
    return Directory(depth, F.broadcast(addresses) if len(rows) <= BROADCAST_IDS else addresses)


def build_index(keyed: DataFrame, directory: Directory) -> DataFrame:
    """One entry per distinct text of ``keyed`` (``doc_id``, ``text``, ``key``).

    Columns: bucket, key, text_sha256, keep_id (the largest doc_id) and
    group_size.  Each task passes on one copy of a text, however many it reads.
    """
    placed = directory.place(keyed)
    chains = stage(
        placed.groupBy("bucket", "key")
        .agg(F.collect_set("text").alias("chain"), F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .select("bucket", "key", F.transform("chain", lambda text: F.sha2(text, 256)).alias("chain"), "keep_id", "group_size"),
        "text-chains",
    )
    columns = ["bucket", "key", "text_sha256", "keep_id", "group_size"]
    entries = chains.where(F.size("chain") == 1).withColumn("text_sha256", F.col("chain")[0]).select(columns)
    collided = stage(chains.where(F.size("chain") > 1).select("bucket", "key"), "collided-keys")
    if not collided.isEmpty():
        apart = (
            placed.join(collided, ["bucket", "key"], "left_semi")
            .groupBy("bucket", "key", "text")
            .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
            .withColumn("text_sha256", F.sha2("text", 256))
        )
        entries = entries.unionByName(apart.select(columns))
    return stage(entries.repartitionByRange("bucket", "key").sortWithinPartitions("bucket", "key"), "text-index")


def _address(key: Column, depth: int) -> Column:
    return F.shiftrightunsigned(key, KEY_BITS - depth)


def _normal(text: Column) -> Column:
    return ascii_lower(F.coalesce(text, F.lit("")))


def _keyed(docs: DataFrame, bits: int = KEY_BITS) -> DataFrame:
    key = F.xxhash64("text")
    texts = docs.select("doc_id", _normal(F.col("text")).alias("text"))
    return texts.withColumn("key", key if bits == KEY_BITS else F.shiftleft(key, KEY_BITS - bits))


def find_copies(docs: DataFrame, capacity: int = BUCKET_KEYS, key_bits: int = KEY_BITS) -> DataFrame:
    """For every row of ``docs``: the copy that stays and the size of its group.

    Texts are equal when identical after lower-casing A-Z; null counts as
    empty.  The largest doc_id of a group stays.  Rows that repeat both doc_id
    and text count towards the size and share one decision.  ``key_bits``
    shortens the keys, which makes collisions more frequent.
    """
    keyed = _keyed(docs, key_bits)
    directory = build_directory(keyed, capacity)
    index = build_index(keyed, directory)
    rows = directory.place(keyed.select("doc_id", "key", F.sha2("text", 256).alias("text_sha256")))
    return rows.join(index, ["bucket", "key", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def without_copies(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each distinct text, with all its columns, whatever their names.

    A doc_id that stands on one row decides by itself.  Rows that share a doc_id, or
    have none, are told apart by their texts, and one of equal rows stays.
    """
    keyed = _keyed(docs)
    kept = build_index(keyed, build_directory(keyed)).select("keep_id", "text_sha256")
    shared = stage(docs.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select("doc_id"), "shared-ids")
    if shared.isEmpty():
        return rows_named(docs, kept.select("keep_id"))
    own = kept.join(shared, F.col("keep_id").eqNullSafe(F.col("doc_id")), "left_anti").select("keep_id")
    rows = rows_named(docs, shared).select(
        F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.sha2(_normal(F.col("text")), 256).alias("sha256")
    )
    entry = (F.col("sha256") == F.col("text_sha256")) & F.col("id").eqNullSafe(F.col("keep_id"))
    once = rows.join(kept, entry, "left_semi").dropDuplicates(["id", "sha256"]).select("row.*")
    return rows_named(docs, own).unionByName(once)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact-copy decision for every document."""
    return find_copies(documents(spark, data_dir))


#: The same decisions, stated over the ``documents`` table.
EXACT_COPIES_SQL = """
WITH t AS (
    SELECT doc_id,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents)
SELECT doc_id, max(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       doc_id = max(doc_id) OVER w AS kept, sha256(text) AS text_sha256
FROM t WINDOW w AS (PARTITION BY text)
"""
