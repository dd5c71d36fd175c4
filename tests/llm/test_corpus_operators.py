"""Corpus operators on small made-up texts, against plain restatements of their rules."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from compare import data_dir, normalise, sort_key
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from domstat.llm import (
    bpe,
    exact_dedup,
    language_id,
    ngram_join,
    packing,
    personal_data,
    quality_trees,
    revisits,
    sharding,
)
from domstat.llm.common import documents, vocabulary

DRAW = random.Random(5)
VOCABULARY = ["stone", "river", "Light", "over", "under", "seven", "grey", "walks", "and", "the", "of", "morning", "été", "naïve"]


def prose(words: int) -> str:
    return " ".join(DRAW.choice(VOCABULARY) + str(DRAW.randrange(50)) for _ in range(words))


def edited(text: str, times: int) -> str:
    words = text.split(" ")
    for _ in range(times):
        words[DRAW.randrange(len(words))] = f"new{DRAW.randrange(10**6)}"
    return " ".join(words)


def small_corpus() -> list[tuple[int, str | None]]:
    """Families of copies and near-copies, short texts, and texts without words."""
    base = [prose(n) for n in (3, 4, 9, 14, 30, 60, 120, 300)]
    texts = [t for b in base for t in [b, b, b.upper(), *[edited(b, k) for k in (1, 1, 2, 3, 4, 6)]]]
    texts += [prose(DRAW.randrange(1, 200)) for _ in range(40)] + [None, "", " \n\t ", "one", "One", "a b c", "word " * 500]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def corpus():
    return small_corpus()


@pytest.fixture(scope="module")
def docs(spark, corpus):
    # more columns, with names that operators use themselves
    rows = [(i, t, "x", i) for i, t in corpus]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, start int").repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string")


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_exact_copies(docs, corpus):
    groups = defaultdict(list)
    for i, t in corpus:
        groups[lowered(t)].append(i)
    want = [(i, max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g]
    for bits in (64, 3):  # short keys put different texts into chains
        got = exact_dedup.find_copies(docs, capacity=4, key_bits=bits)
        assert sorted(map(tuple, got.collect())) == sorted(want)
    kept = exact_dedup.without_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    # repeated ids, beside columns named like those of the index
    clashing = docs.union(docs).toDF("doc_id", "text", "text_sha256", "bucket")
    kept = exact_dedup.without_copies(clashing)
    assert kept.columns == clashing.columns and kept.count() == len(groups)


def test_directory_doubles_until_every_bucket_fits(docs):
    keyed = docs.select("doc_id", F.xxhash64("text").alias("key"))
    directory = exact_dedup.build_directory(keyed, capacity=4)
    buckets = directory.place(keyed.select("key").distinct()).groupBy("bucket").count()
    sizes = [r["count"] for r in buckets.collect()]
    assert max(sizes) <= 4 and sum(sizes) == keyed.select("key").distinct().count()


def test_copies_go_where_ids_repeat_or_are_missing(spark):
    long = prose(200)
    near = edited(long, 1)
    rows = [(1, "a"), (1, "a"), (2, "b"), (2, "c"), (3, "c"), (None, "d"), (None, "d"), (None, "e"), (4, "e"), (5, long), (5, "f"), (None, near)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = exact_dedup.without_copies(docs)
    want = [(1, "a"), (2, "b"), (3, "c"), (4, "e"), (5, "f"), (5, long), (None, "d"), (None, near)]
    assert Counter(map(tuple, kept.collect())) == Counter(want)
    apart = Counter(map(tuple, ngram_join.without_near_copies(kept).collect()))
    assert apart in [Counter(x for x in want if x[1] != copy) for copy in (long, near)]


def test_exact_copies_match_sql(spark):
    import duckdb

    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{data_dir('sf0.001')}/documents.parquet')")
    want = normalise(con.execute(exact_dedup.EXACT_COPIES_SQL).fetchall())
    got = normalise(exact_dedup.exact_copies(spark, data_dir("sf0.001")).collect())
    assert sorted(got, key=sort_key) == sorted(want, key=sort_key)


def test_buckets_split_until_none_is_overfull():
    counts = np.array([5, 1, 0, 0, 9, 9, 1, 1])
    buckets = exact_dedup.split_buckets(counts, 6)
    assert buckets.tolist() == [0, 0, 0, 0, 4, 5, 6, 6]
    assert exact_dedup.split_buckets(np.array([1, 1]), 6).tolist() == [0, 0]


@pytest.mark.parametrize(("words", "percent"), [(4, 85), (5, 80)])
def test_near_copies(docs, corpus, words, percent):
    sets = {}
    for i, t in corpus:
        w = words_of(lowered(t))
        sets[i] = {tuple(w[k : k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_copies(docs, words, percent).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}


def test_encoding_matches_the_tokenizers_library(spark, docs, corpus):
    path = vocabulary("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    odd = ["a  b\t\n c", "it's<|endoftext|> 12,3%% ###", "é😀中文", "a" * 3000, "   ", "\x1c\x85 x"]
    odd += ["".join(DRAW.choice("aabcdeth in're \n\t.,'1é中😀") for _ in range(40)) for _ in range(2000)]
    own = [np.frombuffer(ids, "<u4").tolist() for ids in bpe.encoder(path).encode_all(odd)]
    assert own == [x.ids for x in library.encode_batch(odd, add_special_tokens=False)]
    encoded = bpe.encode_documents(docs, path)
    decoded = {r.doc_id: r.text for r in bpe.decode_documents(encoded, path).collect()}
    assert decoded == {i: t or "" for i, t in corpus}


def test_special_tokens_in_capitals_are_ordinary_text():
    path = vocabulary("word_bpe_49k.json")
    texts = ["<|ENDOFTEXT|>", "A <|endoftext|> b", "One<|EndOfText|> <|endoftext|>Two", "<|STARTOFTEXT|>, X."]
    own = [np.frombuffer(ids, "<u4").tolist() for ids in packing.token_ids(texts, path)]
    assert own == [x.ids for x in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]


def test_packing(docs, corpus):
    path = vocabulary("word_bpe_49k.json")
    packed = packing.pack_documents(docs, path, capacity=256, keep_ids=True).cache()
    rows = packed.orderBy("sequence_id", "offset").collect()
    ends = Counter()
    texts = defaultdict(bytes)
    for r in rows:
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        texts[r.doc_id] += bytes(r.ids)
    library = Tokenizer.from_file(path)
    for i, t in corpus:
        want = [*library.encode(t or "", add_special_tokens=False).ids, 0]
        assert np.frombuffer(texts[i], "<u4").tolist() == want
    assert max(ends.values()) <= 256
    assert len(ends) <= -(-sum(ends.values()) // 256) + 1
    assert packing.sequences(packed).count() == len(ends)


def test_shards_are_even_and_only_grow_into_the_new_one(spark):
    rows = spark.range(5000).select(F.col("id").alias("doc_id"))
    slots = defaultdict(list)
    for r in sharding.assign_shards(rows, "doc_id", 7).collect():
        assert r.grown_shard in (r.shard, 7)
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) and 600 < len(s) < 830 for s in slots.values()) and len(slots) == 7


def test_personal_data(spark):
    # all numbers and addresses are made up
    texts = [
        "a@b.c._d@e.f x@y mail bob@x.org",
        "1.2.3.4.5.6.7.8 300.1.1.1 001.02.3.4",
        "+1 (555) 123-4567 +44",
        "4111 1111-1111 1111 and 4111-1111-1111-1112",
        "é GB82 WEST 1234 5698 7654 32",
        "passport 123456789 and, far from any such word, the number 123456789",
        "a" * 50_000 + "@",
        None,
    ]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spans = personal_data.personal_data(F.col("text"))
    got = [[(x.kind, x.start, x.end) for x in r.s] for r in frame.select("doc_id", spans.alias("s")).orderBy("doc_id").collect()]
    assert got == [
        [("email", 0, 5), ("email", 5, 12), ("email", 22, 31)],
        [("ip", 0, 7), ("ip", 8, 15), ("ip", 26, 36)],
        [("phone", 0, 17)],
        [("card", 0, 19)],
        [("iban", 2, 29)],
        [("id_number", 9, 18)],
        [],
        [],
    ]
    clean = [r.text for r in personal_data.redact_documents(frame).orderBy("doc_id").collect()]
    assert clean[:3] == ["[EMAIL][EMAIL] x@y mail [EMAIL]", "[IP].[IP] 300.1.1.1 [IP]", "[PHONE] +44"] and clean[7] is None


def test_spans_with_one_start_follow_the_order_of_kinds(spark):
    # made-up numbers and addresses that serve as mailbox names
    texts = ["card 4111111111111111@example.org", "1.2.3.4@example.org 1.2.3.4"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = frame.select("doc_id", personal_data.personal_data(F.col("text")).alias("s")).orderBy("doc_id").collect()
    assert [[(x.kind, x.start, x.end) for x in r.s] for r in found] == [
        [("email", 5, 33), ("card", 5, 21)],
        [("email", 0, 19), ("ip", 0, 7), ("ip", 20, 27)],
    ]


def test_account_numbers_end_where_their_country_says(spark):
    # the usual sample numbers, of no real account
    british, german, norwegian = "GB82 WEST 1234 5698 7654 32", "DE89370400440532013000", "NO93 8601 1117 947"
    after = ["", " Please pay", " EUR 20", " BIC", " 7 days", f" {german}", ". Thanks"]
    texts = [number + rest for number in (british, german, norwegian) for rest in after] + [british + "X", british + "1"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = [r.text for r in personal_data.redact_documents(frame).orderBy("doc_id").collect()]
    assert clean == [("[IBAN]" + rest).replace(german, "[IBAN]") for rest in after] * 3 + texts[-2:]


def test_language_on_held_out_documents(spark):
    langs = {r.doc_id: r.lang for r in documents(spark, data_dir("sf0.01")).select("doc_id", "lang").collect()}
    held = [r for r in language_id.document_languages(spark, data_dir("sf0.01")).collect() if r.held_out]
    assert np.mean([r.lang_pred == langs[r.doc_id] for r in held]) > 0.98
    assert all(0 <= r.score <= 1 for r in held)


def test_texts_without_letters_go_even_if_no_row_has_a_language(spark):
    rows = [(1, "été", None), (2, "12 + 3", None), (3, None, None), (4, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert [r.doc_id for r in language_id.with_language(docs).collect()] == [1]


def test_mixtures_of_languages_are_in_none(spark):
    docs = documents(spark, data_dir("sf0.01"))
    plain = docs.where("lang IS NOT NULL AND length(text) BETWEEN 300 AND 3000").select("doc_id", "text", "lang")
    parts = {r.lang: r.text for r in plain.groupBy("lang").agg(F.min("text").alias("text")).collect()}
    mixed = " ".join(w for words in zip(*[t.split() for t in parts.values()]) for w in words)
    kept = language_id.with_language(plain.union(spark.createDataFrame([(-1, mixed, None)], plain.schema)))
    ids = {r.doc_id for r in kept.collect()}
    assert -1 not in ids and len(ids) >= 0.99 * plain.count()


def test_codewords_lie_apart():
    for n in (2, 3, 4, 12, 60):
        codes = language_id.codewords(n)
        assert min(np.sum(codes[i] != codes[j]) for i in range(n) for j in range(i)) >= max(1, codes.shape[1] // 4)


def test_quality_verdicts_follow_labels_and_directions(spark):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{data_dir('sf0.01')}/labels.parquet").collect()}
    judged = quality_trees.document_quality(spark, data_dir("sf0.01")).collect()
    fair = [r for r in judged if r.doc_id in labels and not r.base_failed]
    assert np.mean([r.kept == bool(labels[r.doc_id]) for r in fair]) > 0.95

    draw = np.random.default_rng(3)
    x = draw.random((2000, 2))
    trees = quality_trees.fit_trees(x, (x[:, 0] + 0.4 * np.sin(9 * x[:, 0]) > draw.random(2000)).astype(int), [1, 0])
    line = np.column_stack([np.linspace(0, 1, 200), np.full(200, 0.5)])
    assert np.all(np.diff(trees.score(line)) >= -1e-12)


def test_text_statistics(corpus):
    for text in [t for _, t in corpus] + ["a b c a b c\n\na b\na b\n#x | <b>\x0b"]:
        w = words_of(text)
        runs = list(zip(w, w[1:], w[2:]))
        times = Counter(runs)
        inside = {i + k for i, r in enumerate(runs) if times[r] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if words_of(x)]
        want = [len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside)]
        assert quality_trees.statistics(text)[0] == want


def test_revisits(spark):
    # made-up crawl records
    rows = [
        (1, "http://www.Example.org/a/?b=2&a=1&utm_source=x", 100, 200, '"v1"', {"Content-Length": "9", "Date": "d1"}),
        (2, "https://example.org/a?a=1&b=2#top", 200, 304, 'W/"v1"', {"date": "d2", "content-length": "0"}),
        (3, "https://example.org/a?a=1&b=2", 300_000, 304, '"v2"', {}),
        (4, "https://example.org/a?a=1&b=2", 300_001, 304, None, None),
        (5, "https://example.org/other", 50, 304, '"v1"', {}),
        (6, "https://example.org/a?a=1&b=2", 100, 304, '"v1"', {}),
        (7, None, 100, 304, '"v1"', {}),
    ]
    schema = "record_id long, url string, at long, status int, etag string, headers map<string,string>"
    records = spark.createDataFrame(rows, schema).withColumns(
        {"captured_at": F.timestamp_seconds("at"), "last_modified": F.lit(None).cast("string"), "digest": F.lit(None).cast("string")}
    )
    got = {r.record_id: (r.outcome, r.page_record_id, r.headers) for r in revisits.resolve_revisits(records).collect()}
    assert {k: v[:2] for k, v in got.items()} == {
        1: ("full", 1),
        2: ("same", 1),
        3: ("changed", None),
        4: ("unchecked", 1),
        5: ("missing", None),
        6: ("missing", None),
        7: ("missing", None),
    }
    assert got[2][2] == {"content-length": "9", "date": "d2"}


def test_revisits_pass_over_errors_redirects_and_parts(spark):
    # made-up crawl records: a page, other answers on the same and the next day, each followed by a revisit
    answers = [(1, 100, 200), (2, 200, 404), (3, 300, 304), (4, 400, 206), (5, 500, 304), (6, 90_000, 503), (7, 180_000, 301), (8, 270_000, 304)]
    nothing = [F.lit(None).cast("string").alias(c) for c in ("etag", "last_modified", "digest")]
    records = spark.createDataFrame(answers, "record_id long, at long, status int").select(
        "*", F.lit("http://example.org/").alias("url"), F.timestamp_seconds("at").alias("captured_at"),
        *nothing, F.create_map().cast("map<string,string>").alias("headers"),
    )
    got = {r.record_id: (r.outcome, r.page_record_id) for r in revisits.resolve_revisits(records).collect()}
    assert got == {i: ("unchecked", 1) if status == 304 else ("full", i) for i, _, status in answers}


def test_pipeline_keeps_clean_documents(spark):
    docs = documents(spark, data_dir("sf0.001"))
    for name, step in corpus_pipeline.STAGES[:-1]:
        kept = step(spark, docs, data_dir("sf0.001"))
        assert kept.columns == docs.columns, name
        assert kept.count() > 0.8 * docs.count(), name
