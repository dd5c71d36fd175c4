"""Removal of byte strings of a given length that a corpus holds more than once.

In the suffix order of all texts, suffixes that agree in their first bytes stand together.
The smallest position among them is the first copy, and every other one has an earlier match at
least as long: its longest previous factor.  A fingerprint of the bytes names such a group,
so positions are grouped and never sorted by their text.

Consecutive positions mostly repeat together.  The least hash of the short strings in a window
anchors it, wherever the window stands, and positions with one anchor form cells.  A cell whose
whole text repeats is settled at once.  A cell is done with if not even the bytes that all
its windows share occur elsewhere.  The few others, at the edges of a repeated
passage, are cut into finer cells, down to single positions.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domstat.llm.common import BROADCAST_IDS, documents, remove_stage, write_stage

#: Bytes in the strings that are looked for, and in the short ones that anchor them.
LENGTH, ANCHOR = 400, 8
#: Positions in a cell, level by level; the first leaves at least half of a window to all of them.
WIDTHS = (200, 20, 1)
BASE = 0x9E3779B97F4A7C15
CODES = np.random.default_rng(0).integers(0, 2**64, 256, dtype=np.uint64) | np.uint64(1)
PLACE = "at int, lo int, hi int"


@cache
def _powers(base: int, size: int) -> np.ndarray:
    values = np.full(size, base, np.uint64)
    values[0] = 1
    return np.multiply.accumulate(values)


def _spread(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class Fingerprints:
    """64-bit fingerprints of any part of a text, from sums over its beginnings."""

    def __init__(self, text: str) -> None:
        codes = CODES[np.frombuffer(text.encode(), np.uint8)]
        size = 1 << len(codes).bit_length()
        self.length = len(codes)
        self.back = _powers(pow(BASE, -1, 2**64), size)
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * _powers(BASE, size)[: len(codes)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _spread((self.sums[end] - self.sums[start]) * self.back[start])


def anchors(text: Fingerprints) -> np.ndarray:
    """The anchor of the window at each position: the first of the least hashes in it."""
    starts = np.arange(text.length - ANCHOR + 1)
    least, reach, width = text.of(starts, starts + ANCHOR), 1, LENGTH - ANCHOR + 1
    while reach < width:
        step = min(reach, width - reach)
        starts = np.where(least[step:] < least[:-step], starts[step:], starts[:-step])
        least, reach = np.minimum(least[step:], least[:-step]), reach + step
    return starts


def cells(text: Fingerprints, positions: np.ndarray, at: np.ndarray, width: int) -> list[np.ndarray]:
    """Cells of ``positions`` with anchors ``at``: anchor, first and last position, and two fingerprints.

    These are of all bytes under the cell's windows and of the bytes that each
    window of a full cell at this distance from the anchor holds.
    """
    cell = (at - positions) // width
    new = np.flatnonzero((np.diff(at) != 0) | (np.diff(cell) != 0) | (np.diff(positions) != 1)) + 1
    first, last = np.concatenate([[0], new]), np.concatenate([new, [len(at)]]) - 1
    at, lo, hi = at[first], positions[first], positions[last]
    inner = at - cell[first] * width
    return [at, lo, hi, text.of(lo, hi + LENGTH).view(np.int64), text.of(inner, inner - width + 1 + LENGTH).view(np.int64)]


def _frame(found: list[tuple], names: list[str]) -> pd.DataFrame:
    """Rows of (values of a document, arrays of its cells)."""
    sizes = [len(arrays[0]) for _, arrays in found]
    heads = [pd.Series([head[i] for head, _ in found]).repeat(sizes).to_numpy() for i in range(2)]
    return pd.DataFrame(dict(zip(names, [*heads, *map(np.concatenate, zip(*[arrays for _, arrays in found]))])))


def first_cells(docs: DataFrame) -> DataFrame:
    """The widest cells of every whole text of at least ``LENGTH`` bytes."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "row", "at", "lo", "hi", "whole", "inner"]

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for doc_id, row, text in zip(batch["doc_id"], batch["row"], batch["text"]):
                prints = Fingerprints(text)
                at = anchors(prints)
                found.append(((doc_id, row), cells(prints, np.arange(len(at)), at, WIDTHS[0])))
            if found:
                yield _frame(found, names)

    long = docs.where(F.octet_length("text") >= LENGTH).select("doc_id", "row", "text")
    return long.mapInPandas(search, f"doc_id {kind}, row long, {PLACE}, whole long, inner long").withColumn("settled", F.lit(False))


def finer_cells(docs: DataFrame, coarse: DataFrame, width: int) -> DataFrame:
    """The cells of ``coarse`` cut to ``width``."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "row", "at", "lo", "hi", "whole", "inner", "settled"]

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for doc_id, row, text, at, lo, hi, settled in zip(*[batch[c] for c in ("doc_id", "row", "text", "at", "lo", "hi", "settled")]):
                prints = Fingerprints(text)
                for i in range(len(at)):
                    positions = np.arange(lo[i], hi[i] + 1)
                    cut = cells(prints, positions, np.full(len(positions), at[i]), width)
                    found.append(((doc_id, row), [*cut, np.full(len(cut[0]), settled[i])]))
            if found:
                yield _frame(found, names)

    lists = coarse.groupBy("row").agg(F.collect_list(F.struct("at", "lo", "hi", "settled")).alias("cells"))
    texts = named(docs, coarse).dropDuplicates(["row"]).join(lists, "row")
    columns = ["doc_id", "row", "text", *[F.col(f"cells.{c}").alias(c) for c in ("at", "lo", "hi", "settled")]]
    return texts.select(*columns).mapInPandas(search, f"doc_id {kind}, row long, {PLACE}, whole long, inner long, settled boolean")


def named(docs: DataFrame, rows: DataFrame, how: str = "left_semi") -> DataFrame:
    """The rows of ``docs`` whose ``row`` is in ``rows``; a list known to be short is sent to them."""
    rows = rows.select("row").distinct()
    return docs.join(F.broadcast(rows) if rows.count() <= BROADCAST_IDS else rows, "row", how)


def repeated_positions(docs: DataFrame, keep_first: bool) -> DataFrame:
    """``row``, ``lo`` and ``hi`` of stretches of positions whose next ``LENGTH`` bytes also stand elsewhere.

    With ``keep_first``, only of those that have an earlier match.
    """
    spark, found = docs.sparkSession, None
    place = F.struct("doc_id", "row", "lo")
    level = first_cells(docs)
    for i, width in enumerate(WIDTHS):
        level, path = write_stage(level, "repeat-cells")
        if width > 1:
            inner = level.groupBy("inner").agg(F.count("*").alias("n"), (F.min("whole") != F.max("whole")).alias("mixed"))
            # joins read stored counts, as Spark splits a frequent key only where both sides are shuffled for the join
            inner = write_stage(inner.where("n > 1").drop("n"), "repeat-counts")[0]
            level, alive = write_stage(level.join(inner, "inner").drop("inner"), "repeat-candidates")
            remove_stage(spark, path)
        group = level.groupBy("whole").agg(F.count("*").alias("n"), F.min(place).alias("first"))
        group = write_stage(group.where("n > 1").drop("n", *["first"] * (not keep_first)), "repeat-groups")[0]
        copies = level.join(group, "whole").where(place != F.col("first") if keep_first else ~F.col("settled"))
        copies = write_stage(copies.select("row", "lo", "hi"), "repeat-places")[0]
        found = copies if found is None else found.union(copies)
        if width > 1:
            one = F.min(F.struct("doc_id", "row", "at", "lo", "hi")).alias("one")
            known = F.lit(False) if keep_first else (F.count("*") > 1) | F.max("settled")
            edges = level.where("mixed").groupBy("whole").agg(one, known.alias("settled")).select("one.*", "settled")
            edges = write_stage(edges, "repeat-edges")[0]
            remove_stage(spark, alive)
            level = finer_cells(docs, edges, WIDTHS[i + 1])
    return found


def merged(lo: np.ndarray, hi: np.ndarray) -> list[tuple[int, int]]:
    """The maximal stretches of bytes (start, end) under the windows of positions ``lo`` to ``hi``."""
    spans: list[tuple[int, int]] = []
    for start, last in sorted(zip(lo.tolist(), hi.tolist())):
        if spans and start <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(spans[-1][1], last + LENGTH))
        else:
            spans.append((start, last + LENGTH))
    return spans


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        removed, kept = [], []
        for text, lo, hi in zip(batch["text"], batch["lo"], batch["hi"]):
            spans, data = merged(lo, hi), text.encode()
            edges = [0, *[edge for span in spans for edge in span], len(data)]
            kept.append(b"".join(data[i:j] for i, j in zip(edges[::2], edges[1::2])))
            removed.append([{"start": start, "end": end} for start, end in spans])
        yield pd.DataFrame({"doc_id": batch["doc_id"], "removed": removed, "kept": kept})


def remove_repeats(docs: DataFrame, keep_first: bool = True) -> DataFrame:
    """``doc_id``, ``removed`` and ``kept`` of every document.

    A byte is removed if a string of ``LENGTH`` bytes over it also starts elsewhere in the corpus,
    in the same text or another one; with ``keep_first``, only if it does so earlier, by doc_id and
    position.  ``removed`` lists the maximal stretches as ``start`` and ``end``, in
    bytes of UTF-8, and ``kept`` holds the other bytes, which may begin or end inside a character.
    Null texts count as empty and shorter texts stay whole.  Rows that repeat both id and text
    are treated alike: as copies of each other, or both as the first one.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("row", F.xxhash64("doc_id", "text"))
    places = repeated_positions(docs, keep_first)
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, removed array<struct<start:int,end:int>>, kept binary"
    lists = places.groupBy("row").agg(F.collect_list(F.struct("lo", "hi")).alias("places"))
    hit = named(docs, places).join(lists, "row").select("doc_id", "text", "places.lo", "places.hi").mapInPandas(_cut, schema)
    whole = named(docs, places, "left_anti").select(
        "doc_id", F.array().cast("array<struct<start:int,end:int>>").alias("removed"), F.col("text").cast("binary").alias("kept")
    )
    return hit.union(whole)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stands elsewhere in the corpus too, and a digest of the rest.

    All copies go, the first one included.
    """
    spans = F.col("removed")
    removed = F.aggregate(spans, F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return remove_repeats(documents(spark, data_dir), keep_first=False).select(
        "doc_id",
        (F.octet_length("kept") + removed).alias("n_bytes"),
        removed.alias("n_removed"),
        F.size(spans).cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
