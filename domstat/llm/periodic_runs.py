"""Stretches of text that repeat themselves word for word, such as loops of generated text.

The text is read word by word.  Each earlier occurrence of a word lies on a diagonal,
its distance back; the diagonal's match grows by one, or starts anew where the word
before it did not match.  A diagonal that a word does not continue ends there, and is
a run if its match was long enough.  Only diagonals that are met take any work.

Few places can lie in a run at all: beyond a run's first period, each word occurs again
within one period.  Places that fail this for every period are never read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A run holds its period at least so many times, and at least so many words.
TIMES, SHORTEST = 4, 6
RUN = "struct<start:long,length:long,period:long>"


def least_match(period: int) -> int:
    """Words of the shortest run of a period that equal the word one period before."""
    return max(SHORTEST, TIMES * period) - period


def candidate_stretches(words: np.ndarray) -> list[tuple[int, int]]:
    """Disjoint stretches (start, end) of word codes; every run lies in one of them."""
    n = len(words)
    order = np.argsort(words, kind="stable")
    again = np.flatnonzero(words[order[1:]] == words[order[:-1]])
    back = np.full(n, n)
    back[order[again + 1]] = order[again + 1] - order[again]
    found, period = [], 1
    while least_match(period // 2 + 1) + period // 2 < n:
        far = np.concatenate([[-1], np.flatnonzero(back > period), [n]])
        long = np.flatnonzero(np.diff(far) > least_match(period // 2 + 1))
        found += zip((far[long] + 1 - period).clip(0).tolist(), far[long + 1].tolist())
        period *= 2
    merged: list[tuple[int, int]] = []
    for start, end in sorted(found):
        if merged and start < merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def stretch_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """The runs (start, length, period) of one stretch of word codes, as they end."""
    n = len(words)
    longest = n // TIMES
    order = np.argsort(words, kind="stable")
    rank = np.empty(n, np.int64)
    rank[order] = np.arange(n)
    oldest = np.searchsorted(words[order], words).tolist()  # where a word's occurrences begin in ``order``
    nearest = dict.fromkeys(oldest, 0)  # how many of them lie too far back by now
    rank = rank.tolist()
    needed = np.array([0] + [least_match(q) for q in range(1, longest + 1)])
    begun, reached = np.zeros(longest + 1, np.int64), np.full(longest + 1, -2)
    active, runs = order[:0], []
    for i in range(n + 1):
        lags = order[:0]
        if i < n:
            first = oldest[i]
            skip = nearest[first]
            while i - order[first + skip] > longest:
                skip += 1
            nearest[first] = skip
            lags = i - order[first + skip : rank[i]]
            begun[lags[reached[lags] != i - 1]] = i
            reached[lags] = i
        ended = active[reached[active] != i]
        if len(ended):
            ended = ended[i - begun[ended] >= needed[ended]]
            shortest: dict[int, int] = {}  # of the diagonals of one run, the period is the smallest
            for lag in sorted(ended.tolist()):
                shortest.setdefault(int(begun[lag]) - lag, lag)
            runs += [(start, i - start, lag) for start, lag in shortest.items()]
        active = lags
    return runs


def word_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) of word codes, by start, then period."""
    return sorted(
        (begin + start, length, period)
        for begin, end in candidate_stretches(words)
        for start, length, period in stretch_runs(words[begin:end])
    )


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """``words`` with each run cut down to its first period."""
    if not runs:
        return words
    dropped = np.zeros(len(words), bool)
    for start, length, period in runs:
        dropped[start + period : start + length] = True
    return [words[i] for i in np.flatnonzero(~dropped).tolist()]


def find_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` of every whole text.

    ``runs`` lists each stretch of words with its smallest period that repeats it at
    least ``TIMES`` times over ``SHORTEST`` words or more and can't be extended, by
    start, then period.  ``collapsed`` is the text with single spaces between words and
    each run cut down to its first period.  A null text has no words; repeated rows
    and null ids stay as they are, and other columns are ignored.
    """

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            runs, texts = [], []
            for text in batch["text"]:
                words = (text or "").encode().split()
                codes: dict[bytes, int] = {}
                numbers = np.array([codes.setdefault(w, len(codes)) for w in words], np.int64)
                found = word_runs(numbers) if len(words) >= SHORTEST else []
                runs.append([dict(zip(("start", "length", "period"), run)) for run in found])
                texts.append(b" ".join(collapse(words, found)).decode())
            yield pd.DataFrame({"doc_id": batch["doc_id"], "runs": runs, "collapsed": texts})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(search, f"doc_id {kind}, runs array<{RUN}>, collapsed string")


def strongest_run(runs: Column) -> Column:
    """The run that repeats its period most often, the first of equal ones; null without runs."""
    return F.aggregate(
        runs,
        F.lit(None).cast(RUN),
        lambda best, run: F.when(
            best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run
        ).otherwise(best),
    )
