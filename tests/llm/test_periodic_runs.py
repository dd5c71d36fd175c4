"""Runs that repeat their period, against a search of every period."""

from __future__ import annotations

import random

import numpy as np

from domstat.llm import periodic_runs


def all_runs(words):
    spans = {}
    for q in range(1, len(words) // 4 + 1):
        ends = [i for i in range(q, len(words)) if words[i] != words[i - q]]
        for start, end in zip([q, *[i + 1 for i in ends]], [*ends, len(words)]):
            if end - start + q >= max(6, 4 * q):
                spans.setdefault((start - q, end - start + q), q)
    return sorted((start, length, q) for (start, length), q in spans.items())


def test_runs_are_those_of_every_period():
    draw = random.Random(4)
    for _ in range(4000):
        n, kinds = draw.randrange(1, 70), draw.choice([1, 2, 3, 5])
        words = [draw.randrange(kinds) for _ in range(n)]
        if draw.random() < 0.6:
            start = draw.randrange(n)
            period = 1 + (n - start) // draw.randrange(3, 9)
            words = [words[min(i, start + (i - start) % period)] for i in range(n)] + words[: draw.randrange(9)]
        assert periodic_runs.word_runs(np.array(words)) == all_runs(words)


def test_runs_of_odd_texts(spark):
    long = " ".join(f"w{i % 3000}" for i in range(40_000))
    texts = ["a b a b a b a b c", "x " * 5, "x\n" * 6 + "é", None, "", long, "a b a b a b a b c"]
    rows = [(i if i < 6 else None, t, 1) for i, t in enumerate(texts)]
    found = periodic_runs.find_runs(spark.createDataFrame(rows, "doc_id long, text string, runs int")).collect()
    got = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in found}
    loop = ([(0, 8, 2)], "a b c")
    assert got == {
        0: loop,
        1: ([], "x x x x x"),
        2: ([(0, 6, 1)], "x é"),
        3: ([], ""),
        4: ([], ""),
        5: ([(0, 40_000, 3000)], " ".join(f"w{i}" for i in range(3000))),
        None: loop,
    }
    assert periodic_runs.find_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
