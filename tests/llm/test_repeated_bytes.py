"""Removal of repeated byte strings, against a comparison of every window."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from domstat.llm import repeated_bytes

LENGTH = repeated_bytes.LENGTH


def remaining(rows, keep_first):
    """The spans and the kept bytes of each row, by looking up the window at every position."""
    places = defaultdict(list)
    texts = [(t or "").encode() for _, t in rows]
    for k in sorted(range(len(rows)), key=lambda k: rows[k][0]):
        for i in range(len(texts[k]) - LENGTH + 1):
            places[texts[k][i : i + LENGTH]].append((k, i))
    gone = [set() for _ in rows]
    for same in places.values():
        for k, i in same[1:] if keep_first else same if len(same) > 1 else []:
            gone[k].update(range(i, i + LENGTH))
    out = []
    for (doc_id, _), data, cut in zip(rows, texts, gone):
        edges = [i for i in range(len(data) + 1) if (i in cut) != (i - 1 in cut)]
        out.append((doc_id, list(zip(edges[::2], edges[1::2])), bytes(b for i, b in enumerate(data) if i not in cut)))
    return sorted(out)


def corpus():
    draw = random.Random(8)
    letters = "abcdefghij étß \n"
    text = lambda n: "".join(draw.choice(letters) for _ in range(n))
    shared = [text(n) for n in (330, 395, 400, 405, 450, 700, 1500)]
    texts = [text(draw.randrange(300)) + draw.choice(shared)[draw.randrange(40) :] + text(draw.randrange(300)) for _ in range(60)]
    texts += [shared[4] + shared[5], shared[4] + "x" + shared[5], text(200) + shared[6][100:900] + shared[6][300:1100]]
    texts += ["a" * 399, "a" * 400, "b" * 401, "b" * 900, "ab" * 700, text(LENGTH), None, "", "short", texts[0]]
    copy = text(900)
    return list(enumerate(texts + [copy[:450] + str(i) + copy[450:] for i in range(8)] + [copy] * 4))


@pytest.mark.parametrize("keep_first", [True, False])
def test_bytes_under_repeated_windows_go(spark, keep_first):
    rows = corpus()
    docs = spark.createDataFrame([(i, t, 0, 1) for i, t in rows], "doc_id long, text string, row int, lo int").repartition(5)
    got = repeated_bytes.remove_repeats(docs, keep_first).collect()
    assert sorted((r.doc_id, [tuple(s) for s in r.removed], bytes(r.kept)) for r in got) == remaining(rows, keep_first)


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    text = "".join(random.Random(1).choice("abcdef") for _ in range(500))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, None)], "doc_id long, text string")
    assert [len(r.kept) for r in repeated_bytes.remove_repeats(docs, keep_first=False).collect()] == [0, 0, 0, 0]
    assert repeated_bytes.remove_repeats(docs.limit(0)).count() == 0
