"""Packing tokenised documents into fixed-length training sequences.

Only lengths decide how sequences are filled, so a table of how many pieces
have each length is planned on the driver; its size depends on the sequence length
and not on the corpus.  Gaps are closed by one, two or three pieces whose lengths
sum to exactly what is missing; where none do, the best fit goes in.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple
from unicodedata import is_normalized

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from domstat.llm.bpe import byte_characters, forget_newest
from domstat.llm.common import documents, number_rows, stage, use_small_batches, vocabulary

CAPACITY = 2048
#: Id that ends every document.
END = 0
#: Encoded words that a worker remembers at most, but for those of the last few documents.
REMEMBERED = 300_000
#: Encoded words that a worker keeps for the next task.
FREQUENT = 50_000
#: Documents whose words are encoded together.
TOGETHER = 256
#: The character that vocabularies write for each byte.
SHOWN = {byte: char for char, byte in byte_characters().items()}


class Run(NamedTuple):
    """``per_bin`` pieces of one length, side by side at ``offset``, in each of ``bins`` sequences."""

    length: int
    first: int
    per_bin: int
    first_bin: int
    bins: int
    offset: int


class LengthIndex:
    """How many pieces of each length are left, and which sums one to three of them can form."""

    def __init__(self, counts: np.ndarray):
        self.counts = counts.astype(np.int64)
        self.refresh()

    def refresh(self) -> None:
        """Index anew the sums of two lengths; needed when a length has run out."""
        self.there = self.counts > 0
        size = 2 * len(self.there)
        self.pairs = np.fft.irfft(np.fft.rfft(self.there, size) ** 2, size)[: len(self.there)] > 0.5

    def exact(self, gap: int, used: Counter) -> tuple[int, ...] | None:
        """One, two or three lengths, the largest first, that sum to ``gap`` and are available beside ``used``."""

        def available(*lengths: int) -> bool:
            return all(self.counts[x] >= used[x] + lengths.count(x) for x in lengths)

        if available(gap):
            return (gap,)
        if self.pairs[gap]:
            firsts = np.flatnonzero(self.there[1:gap] & self.there[gap - 1 : 0 : -1]) + 1
            for a in firsts[::-1].tolist():
                if available(a, gap - a):
                    return a, gap - a
        firsts = np.flatnonzero(self.there[1:gap] & self.pairs[gap - 1 : 0 : -1]) + 1
        for a in firsts[::-1].tolist():
            rest = gap - a
            seconds = np.flatnonzero(self.there[1:rest] & self.there[rest - 1 : 0 : -1]) + 1
            for b in seconds[::-1].tolist():
                if available(a, b, rest - b):
                    return a, b, rest - b
        return None

    def best_fit(self, gap: int, used: Counter) -> int | None:
        """The largest available length that fits into ``gap``."""
        fits = np.flatnonzero(self.there[: gap + 1])[::-1].tolist()
        return next((x for x in fits if self.counts[x] > used[x]), None)


def plan_sequences(counts: np.ndarray, capacity: int = CAPACITY) -> list[Run]:
    """Fill sequences with ``counts[length]`` pieces of each length up to ``capacity``.

    Each round composes one sequence around the longest piece left and repeats
    it as often as its pieces last, so the rounds depend on the number of
    lengths and not of pieces.
    """
    index, runs, placed, bins_used = LengthIndex(counts), [], np.zeros(capacity + 1, np.int64), 0
    while index.there.any():
        longest = int(np.flatnonzero(index.there)[-1])
        content, gap = Counter({longest: 1}), capacity - longest
        while gap:
            if exact := index.exact(gap, content):
                content.update(exact)
                break
            fit = index.best_fit(gap, content)
            if fit is None:
                break
            content[fit] += 1
            gap -= fit
        bins = min(int(index.counts[x]) // n for x, n in content.items())
        offset = 0
        for length, n in content.items():
            runs.append(Run(length, int(placed[length]), n, bins_used, bins, offset))
            placed[length] += bins * n
            index.counts[length] -= bins * n
            offset += length * n
        bins_used += bins
        index.refresh()
    return runs


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> tuple[Tokenizer, dict[str, bytes]]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a Spark task has one core
    return Tokenizer.from_file(path), {}


def _folded(text: str, special: list[str]) -> str:
    """``text`` in lower case where the vocabulary comes to the same ids for it; else as it is.

    It looks for its ``special`` tokens before it folds, so none may appear by folding.
    """
    low = text.lower()
    if any(low.count(token) != text.count(token) for token in special):
        return text
    if text.isascii() or ("Σ" not in text and is_normalized("NFC", text) and is_normalized("NFC", low)):
        return low
    return text


def _stem(word: str) -> str:
    """``word`` without the full stops and commas after its last letter, which are always tokens of their own."""
    stem = word.rstrip(".,")
    return stem if stem[-1:].lower().isalpha() and is_normalized("NFC", stem) else word


def _encode_units(tokenizer: Tokenizer, units: list[str]) -> Iterator[tuple[str, bytes]]:
    """Each unit with its ids.

    A word of lower-case letters needs no normalising or splitting, the larger
    part of the work, so it goes straight to the vocabulary's merges.
    """
    merge, others = tokenizer.model.tokenize, []
    for unit in units:
        if unit.isalpha() and unit == unit.lower() and is_normalized("NFC", unit):
            shown = unit if unit.isascii() else unit.encode().decode("latin-1").translate(SHOWN)
            yield unit, np.array([t.id for t in merge(shown)], "<u4").tobytes()
        else:
            others.append(unit)
    encoded = tokenizer.encode_batch_fast(others, add_special_tokens=False)
    yield from ((unit, np.array(x.ids, "<u4").tobytes()) for unit, x in zip(others, encoded, strict=True))


def token_ids(texts: list[str], path: str) -> Iterator[bytes]:
    """The ids of each text as little-endian 32-bit integers.

    For vocabularies that ignore case and drop white space: words between
    spaces are encoded on their own, each distinct one once.
    """
    tokenizer, known = _tokenizer(path)
    special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
    for i in range(0, len(texts), TOGETHER):
        parts = [_folded(t, special).replace("\n", " ").split(" ") for t in texts[i : i + TOGETHER]]
        if len(known) >= REMEMBERED:
            forget_newest(known, REMEMBERED // 2)
        new = {word: _stem(word) for word in set().union(*parts) if word not in known}
        ends = {word[len(stem) :] for word, stem in new.items()}
        known.update(_encode_units(tokenizer, [u for u in ends | set(new.values()) if u not in known]))
        known.update((word, known[stem] + known[word[len(stem) :]]) for word, stem in new.items() if word != stem)
        for words in parts:
            yield b"".join(map(known.__getitem__, words))


def cut_documents(docs: DataFrame, path: str, capacity: int = CAPACITY, keep_ids: bool = False) -> DataFrame:
    """Every document as pieces of at most ``capacity`` ids, the last one ``END``.

    Columns: doc_id, piece, start, length, ids_crc32 and, with ``keep_ids``, ids
    (little-endian 32-bit integers).  A null text counts as empty and gives one piece.
    """
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * keep_ids]

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first in range(0, len(batch), TOGETHER):
                part, rows = batch.iloc[first : first + TOGETHER], []
                for doc_id, ids in zip(part["doc_id"], token_ids(part["text"].tolist(), path), strict=True):
                    ids += np.uint32(END).tobytes()
                    for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                        cut_ids = ids[start : start + 4 * capacity]
                        rows.append((doc_id, piece, start // 4, len(cut_ids) // 4, zlib.crc32(cut_ids), *[cut_ids] * keep_ids))
                yield pd.DataFrame(rows, columns=columns)
        forget_newest(_tokenizer(path)[1], FREQUENT)

    use_small_batches(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * keep_ids
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(cut, schema)


def place_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``, whose ``length`` is 1 to ``capacity``.

    Pieces of one length are interchangeable: each takes the place that its
    number among them has in the plan.  ``pieces`` is evaluated three times.
    """
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():
        counts[length] = n
    plan = np.array(sorted(plan_sequences(counts, capacity)), np.int64).reshape(-1, len(Run._fields))
    lengths, firsts, per_bin, first_bins, _, offsets = plan.T
    begins = (lengths << 44) + firsts

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        run = np.searchsorted(begins, (length.to_numpy() << 44) + number.to_numpy(), side="right") - 1
        bin_, inside = np.divmod(number.to_numpy() - firsts[run], per_bin[run])
        return pd.DataFrame({"sequence_id": first_bins[run] + bin_, "offset": offsets[run] + inside * lengths[run]})

    numbered = number_rows(pieces, ["length"], ["doc_id", "piece"], "_number", blocks=64)
    placed = numbered.withColumn("_place", place("length", "_number"))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")


def pack_documents(docs: DataFrame, path: str, capacity: int = CAPACITY, keep_ids: bool = False) -> DataFrame:
    """Tokenise ``docs`` with the vocabulary file ``path`` and pack them into sequences."""
    return place_pieces(stage(cut_documents(docs, path, capacity, keep_ids), "pieces"), capacity)


def sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id`` and ``ids`` (binary) of pieces packed with their ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda ids, part: F.concat(ids, part["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))


def packed_documents(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Where each piece of every document lies in the training sequences.

    Tokens come from the vocabulary file ``path``, ``word_bpe_49k.json`` if none is given.
    """
    return pack_documents(documents(spark, data_dir), path or vocabulary("word_bpe_49k.json"))
