"""Byte-level BPE encoding and decoding that shares the work of common prefixes.

The encoding of a text is settled by the last token of each of its prefixes:
a token may end a prefix exactly when the encoding of what stands before it
ends in a token that it doesn't merge with.  The distinct words of a batch
form a trie.  A depth-first walk carries these last tokens from parent to
child, so a prefix that many words share is encoded once.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domstat.llm.common import documents, vocabulary

#: How byte-level vocabularies split text into words.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A space before a visible character always starts a new word.
CHUNKS = re.compile(r"(?= \S)")
#: Encoded words that a worker remembers at most, but for those of the last few documents.
REMEMBERED = 300_000
#: Documents whose words are collected and encoded together.
TOGETHER = 256
NEVER = 1 << 40
#: Key of a token's id in the tree of reversed tokens, whose other keys are bytes.
ID = -1


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in vocabulary files, as character to byte.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    code points from 256 on, in order.
    """
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BytePairEncoder:
    """Encodes and decodes with the vocabulary, merges and special tokens of one file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        to_byte = byte_characters()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.ids = {bytes(map(to_byte.__getitem__, t)): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self.bytes = {i: t for t, i in self.ids.items()} | {i: t.encode() for t, i in special.items()}
        self.special = {t: np.uint32(i).tobytes() for t, i in special.items()}
        self.specials = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self.tails: dict = {}
        for token, i in self.ids.items():
            node = self.tails
            for byte in reversed(token):
                node = node.setdefault(byte, {})
            node[ID] = i
        self.rank: dict[tuple[int, int], int] = {}
        parts: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = (bytes(map(to_byte.__getitem__, t)) for t in (merge.split(" ") if isinstance(merge, str) else merge))
            pair = self.ids[left], self.ids[right]
            if any(len(t) > 1 and i not in parts for t, i in zip((left, right), pair, strict=True)):
                raise ValueError("a merge is listed before the merges that make its parts")
            self.rank[pair] = rank
            parts.setdefault(self.ids[left + right], (*pair, rank))
        self.ends = {i: self._edge(i, parts, 1) for i in self.ids.values()}
        self.starts = {i: self._edge(i, parts, 0) for i in self.ids.values()}
        self.apart: dict[tuple[int, int], bool] = {}
        self.encoded: dict[str, bytes] = {}

    @staticmethod
    def _edge(token: int, parts: dict, side: int) -> list[tuple[int, int]]:
        """The tokens that stand at one edge of ``token`` as it is built, each with the rank of the merge that ends it."""
        edge = [(token, NEVER)]
        while token in parts:
            *pair, rank = parts[token]
            token = pair[side]
            edge.append((token, rank))
        return edge

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether ``left`` and ``right``, side by side, are the encoding of their joined bytes.

        They are unless tokens at their border merge before either is merged
        inwards.  Merges run by rank and, within a rank, from the left.
        """
        pair = left, right
        if (known := self.apart.get(pair)) is None:
            known = not any(
                (rank := self.rank.get((a, b), NEVER)) < until_a and rank <= until_b
                for a, until_a in self.ends[left]
                for b, until_b in self.starts[right]
                if (a, b) in self.rank
            )
            if len(self.apart) >= 2 * REMEMBERED:
                self.apart.clear()
            self.apart[pair] = known
        return known

    def encode_words(self, words: Iterable[str]) -> Iterator[tuple[str, bytes]]:
        """Each word with its ids as little-endian 32-bit integers.

        Sorted words visit their trie depth-first: what a word shares with the
        one before is the path from the root on which both lie, and the last
        tokens on it are kept.
        """
        tails, apart, stay_apart = self.tails, self.apart, self.stay_apart
        path, last = b"", []
        for text, word in sorted(((w, w.encode("utf-8", "surrogatepass")) for w in words), key=lambda x: x[1]):
            shared, most = 0, min(len(path), len(word))
            while shared < most and path[shared] == word[shared]:
                shared += 1
            del last[shared:]
            for end in range(shared, len(word)):
                node, start, ending = tails, end, None
                while start >= 0 and (node := node.get(word[start])):
                    if ID in node:
                        token = node[ID]
                        pair = (last[start - 1][0], token) if start else None
                        if pair is None or (apart[pair] if pair in apart else stay_apart(*pair)):
                            ending = token, start
                            break
                    start -= 1
                last.append(ending)
            path, end, found = word, len(word), []
            while end:
                token, end = last[end - 1]
                found.append(token)
            yield text, np.array(found[::-1], "<u4").tobytes()

    def encode_all(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text; special tokens written in a text count as such."""
        for i in range(0, len(texts), TOGETHER):
            parts = [self._split(t) for t in texts[i : i + TOGETHER]]
            if len(self.encoded) >= REMEMBERED:
                forget_newest(self.encoded, REMEMBERED // 2)
            self.encoded |= self.special
            new = {c: WORDS.findall(c) for c in set().union(*parts) if c not in self.encoded}
            self.encoded.update(self.encode_words(w for w in set().union(*new.values()) if w not in self.encoded))
            self.encoded.update((c, b"".join(map(self.encoded.__getitem__, words))) for c, words in new.items())
            for chunks in parts:
                yield b"".join(map(self.encoded.__getitem__, chunks))

    def _split(self, text: str) -> list[str]:
        """Pieces of ``text`` that are encoded on their own: special tokens, and runs of words."""
        if self.specials is None or not self.specials.search(text):
            return CHUNKS.split(text)
        return [c for p in self.specials.split(text) for c in ([p] if p in self.special else CHUNKS.split(p))]

    def decode(self, ids: bytes) -> str:
        """The text of ids; bytes that form no character become U+FFFD."""
        return b"".join(map(self.bytes.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def forget_newest(known: dict, keep: int) -> None:
    """Leave the ``keep`` oldest entries; frequent words come up early, so they are among these."""
    for word in list(islice(reversed(known), max(0, len(known) - keep))):
        del known[word]


@lru_cache(maxsize=2)
def encoder(path: str) -> BytePairEncoder:
    """The encoder of a vocabulary file, read once in each worker."""
    return BytePairEncoder(path)


def encode_documents(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) of every text; a null text has no ids."""

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = encoder(path).encode_all(batch["text"].tolist())
            yield pd.DataFrame({"doc_id": batch["doc_id"], "ids": [np.frombuffer(x, "<u4").astype(np.int32) for x in found]})

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInPandas(encode, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode_documents(encoded: DataFrame, path: str) -> DataFrame:
    """``doc_id`` and ``text`` of encoded documents; null ids give an empty text."""

    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        return ids.map(lambda x: "" if x is None else encoder(path).decode(np.asarray(x, "<u4").tobytes()))

    return encoded.select("doc_id", decode("ids").alias("text"))


def encoding_digests(docs: DataFrame, path: str) -> DataFrame:
    """Number of ids, digest of the ids and digest of the text decoded from them.

    Encoding and decoding happen in one pass, so the ids themselves never leave the worker.
    """

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = encoder(path)
        for batch in batches:
            rows = [
                (len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(bpe.decode(ids).encode()).hexdigest())
                for ids in bpe.encode_all(batch["text"].tolist())
            ]
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"]).assign(doc_id=batch["doc_id"].to_numpy())

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts.mapInPandas(digest, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_encodings(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The round trip of every document through a vocabulary file, ``byte_bpe_50k.json`` if none is given."""
    return encoding_digests(documents(spark, data_dir), path or vocabulary("byte_bpe_50k.json"))
