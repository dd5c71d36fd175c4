"""Text quality by gradient-boosted trees over document statistics.

The trees lie flattened in numpy arrays, so a batch of documents walks all of
them at once.  Monotonic constraints hold for statistics that can only speak
against a text: more symbols, repeated words or repeated lines never raise its score.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domstat.llm.common import documents

#: Labelled documents that the trees are fitted on, about.
TRAINING_DOCUMENTS = 8_000
TREES, DEPTH, RATE, BINS, PENALTY = 60, 3, 0.2, 32, 1.0
#: Texts scored lower than this are dropped.
LEAST_SCORE = 0.5

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Statistics the trees look at, with the direction in which each may move the score (0: either).
FEATURES = {
    "log_words": 0,
    "word_length": 0,
    "symbol_share": -1,
    "duplicate_line_share": -1,
    "repeated_word_share": -1,
    "upper_share": 0,
    "digit_share": 0,
    "punctuation_share": 0,
    "distinct_word_share": 0,
}


def repeated_words(words: list[bytes]) -> tuple[int, int]:
    """Words inside a run of three that occurs twice or more, and the number of distinct words."""
    numbers: dict[bytes, int] = {}
    codes = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    if len(codes) < 3:
        return 0, len(numbers)
    pairs = codes[:-1] * len(numbers) + codes[1:]
    if len(numbers) > 2_000_000:  # three codes no longer fit into one number
        pairs = np.unique(pairs, return_inverse=True)[1]
    _, place, times = np.unique(pairs[:-1] * len(numbers) + codes[2:], return_inverse=True, return_counts=True)
    again = np.flatnonzero(times[place] > 1)
    inside = np.zeros(len(codes), bool)
    for shift in range(3):
        inside[again + shift] = True
    return int(inside.sum()), len(numbers)


def statistics(text: str | None) -> tuple[list[int], list[float]]:
    """The counts in ``COUNTS`` and the values of ``FEATURES`` of one whole text; null has no words."""
    text = text or ""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    chars = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    word_chars = len(text) - int(chars[32] + chars[9:14].sum())
    symbols = int(chars[list(b"#*$%&|<>")].sum())
    lines = [line for line in data.split(b"\n") if line.strip()]
    duplicates = len(lines) - len(set(lines))
    repeated, distinct = repeated_words(words)
    n, size = max(len(words), 1), max(word_chars, 1)
    features = [
        np.log1p(len(words)),
        word_chars / n,
        symbols / size,
        duplicates / max(len(lines), 1),
        repeated / n,
        chars[65:91].sum() / size,
        chars[48:58].sum() / size,
        chars[list(b"!?.,;:")].sum() / size,
        distinct / n,
    ]
    return [len(words), word_chars, symbols, duplicates, repeated], features


class Trees(NamedTuple):
    """All nodes of all trees; a leaf leads to itself."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    start: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """The probability of good quality for each row of ``features``."""
        node = np.tile(self.roots, (len(features), 1))
        rows = np.arange(len(features))[:, None]
        for _ in range(DEPTH):
            low = features[rows, self.feature[node]] <= self.threshold[node]
            node = np.where(low, self.left[node], self.right[node])
        return 1 / (1 + np.exp(-self.start - self.value[node].sum(axis=1)))


def fit_trees(features: np.ndarray, good: np.ndarray, directions: list[int]) -> Trees:
    """Boost trees for the log-odds of ``good``, keeping each feature's direction."""
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in features.T]
    binned = np.stack([np.searchsorted(e, column) for e, column in zip(edges, features.T, strict=True)], axis=1)
    nodes: list[list[float]] = []  # feature, threshold, left, right, value
    share = np.clip(good.mean(), 0.01, 0.99)
    start = float(np.log(share / (1 - share)))
    total, roots = np.full(len(good), start), []

    def leaf(value: float) -> int:
        nodes.append([0, np.inf, len(nodes), len(nodes), value])
        return len(nodes) - 1

    def split(rows: np.ndarray, low: float, high: float) -> tuple | None:
        """The split with the largest gain whose two values lie between the bounds in the right order."""
        best = None
        for f, cuts in enumerate(edges):
            if not len(cuts):
                continue
            slope_left = np.bincount(binned[rows, f], slope[rows], len(cuts) + 1).cumsum()
            bend_left = np.bincount(binned[rows, f], bend[rows], len(cuts) + 1).cumsum()
            slope_right, bend_right = slope_left[-1] - slope_left[:-1], bend_left[-1] - bend_left[:-1]
            slope_left, bend_left = slope_left[:-1], bend_left[:-1]
            a = np.clip(-slope_left / (bend_left + PENALTY), low, high)
            b = np.clip(-slope_right / (bend_right + PENALTY), low, high)
            gain = -(slope_left * a + slope_right * b) - ((bend_left + PENALTY) * a**2 + (bend_right + PENALTY) * b**2) / 2
            gain[(directions[f] * (b - a) < 0) | (bend_left < 1) | (bend_right < 1)] = -np.inf
            cut = int(gain.argmax())
            if np.isfinite(gain[cut]) and (best is None or gain[cut] > best[0]):
                best = gain[cut], f, cut, float(a[cut]), float(b[cut])
        return best

    def grow(rows: np.ndarray, depth: int, value: float, low: float, high: float) -> int:
        found = split(rows, low, high) if depth else None
        if found is None:
            node = leaf(RATE * value)
            total[rows] += RATE * value
            return node
        _, f, cut, a, b = found
        node, middle = leaf(0.0), (a + b) / 2
        bounds = {0: (low, high, low, high), 1: (low, middle, middle, high), -1: (middle, high, low, middle)}[directions[f]]
        below = binned[rows, f] <= cut
        left = grow(rows[below], depth - 1, a, *bounds[:2])
        right = grow(rows[~below], depth - 1, b, *bounds[2:])
        nodes[node] = [f, edges[f][cut], left, right, 0.0]
        return node

    for _ in range(TREES):
        chance = 1 / (1 + np.exp(-total))
        slope, bend = chance - good, chance * (1 - chance)
        value = float(-slope.sum() / (bend.sum() + PENALTY))
        roots.append(grow(np.arange(len(good)), DEPTH, value, -np.inf, np.inf))
    feature, threshold, left, right, value = np.array(nodes).T
    return Trees(feature.astype(int), threshold, left.astype(int), right.astype(int), value, np.array(roots), start)


def train(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> Trees | None:
    """Fit trees on the documents whose ``quality`` is labelled 0 or 1; None where there are none.

    About ``most`` labelled documents are drawn by the hash of doc_id, so their
    ids are few enough to be sent to every task; only statistics come back.
    """
    labels = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "quality")
    share = most / max(labels.count(), 1)
    drawn = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < min(share, 1.0) * 1_000_003)

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"quality": batch["quality"], "features": [statistics(t)[1] for t in batch["text"]]})

    texts = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "quality")
    rows = texts.mapInPandas(describe, "quality int, features array<double>").collect()
    if not rows:
        return None
    rows.sort()
    return fit_trees(np.array([r.features for r in rows]), np.array([r.quality for r in rows]), list(FEATURES.values()))


def judge(docs: DataFrame, trees: Trees | None) -> DataFrame:
    """Counts, plain rules, score and verdict for every whole text of ``docs``.

    ``base_failed``: fewer than 50 words, or over half of them in repeated runs
    of three.  ``kept``: the plain rules hold and the trees score it at least
    ``LEAST_SCORE``; without trees the plain rules decide and the score is null.
    """

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            counts, features = zip(*map(statistics, batch["text"]), strict=True)
            out = pd.DataFrame(list(counts), columns=COUNTS, dtype=np.int64)
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            out["base_failed"] = (out["n_words"] < 50) | (100 * out["n_repeat_words"] > 50 * out["n_words"])
            out["score"] = trees.score(np.array(features)) if trees else None
            out["kept"] = ~out["base_failed"] & ((out["score"] >= LEAST_SCORE) if trees else True)
            yield out

    kind = docs.schema["doc_id"].dataType.simpleString()
    columns = ", ".join(f"{c} long" for c in COUNTS)
    return docs.select("doc_id", "text").mapInPandas(
        score, f"doc_id {kind}, {columns}, base_failed boolean, score double, kept boolean"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality verdict on every document, learned from the ``labels`` table."""
    docs = documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")
    return judge(docs, train(docs, labels))
