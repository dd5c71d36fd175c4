"""Near-copies: documents whose sets of word n-grams overlap almost fully.

The universe of n-grams is cut into segments by hash, more of them the larger
the sets compared.  Two sets that differ in at most D n-grams agree on all but D
segments, or come within one n-gram of it where segments are larger.  So equal
segments, and for small sets segments less one n-gram, find every pair that can
pass; exact sets, built from the texts again, decide.

Linked documents form groups.  Members are first compared with the most central
document of a segment; after that, only documents of different groups are paired.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from domstat.llm.common import documents, remove_stage, rows_named, stage, use_small_batches, write_stage
from domstat.operators.components import connected_components

#: Words in an n-gram, and the hundredths of their union that linked sets share at least.
WORDS, PERCENT = 5, 80
#: Sizes in one band, the largest over the smallest; sets that can pass lie in one band or two adjacent ones.
BAND = 1.5
#: Segments beyond those needed, as a share of them; each set leaves out its smallest ones.
SPARE = 0.25
#: Unrelated sets that would share a segment of no n-grams, for the cost of a segment; each n-gram halves them.
CROWD = 400
#: Bits of the sketch that bounds the difference of two sets from below.
BITS = 512
SKETCH = [f"b{i}" for i in range(BITS // 64)]

MIX = np.uint64(0x9E3779B97F4A7C15)


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit values with every bit spread over all others."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


def shingles(text: str | None, words: int = WORDS) -> np.ndarray:
    """The distinct word n-grams of a whole text, as sorted 64-bit hashes.

    Words lie between ASCII white space, A-Z counts as a-z.  A text of fewer
    words is one n-gram; null or blank text has none.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes: only A-Z changes
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    span = min(words, len(codes))
    if not span:
        return codes
    grams = np.full(len(codes) - span + 1, span, np.uint64)
    for i in range(span):
        grams = grams * MIX + codes[i : len(codes) - span + 1 + i]
    return np.unique(mixed(grams))


def most_different(a: int, b: int, percent: int = PERCENT) -> int:
    """The most n-grams in which linked sets of ``a`` and ``b`` can differ."""
    return (100 - percent) * (a + b) // (100 + percent)


@cache
def bands(largest: int) -> list[int]:
    """The smallest size of each band, up to one beyond ``largest``."""
    starts = [1]
    while starts[-1] <= largest:
        starts.append(max(starts[-1] + 1, int(starts[-1] * BAND)))
    return starts


def crowding(grams: int, count: int, left_out: float = 0) -> float:
    """Cost of the unrelated sets that share one of ``count`` segments of ``grams`` n-grams.

    Segments vary in size as a binomial distribution does, and the smallest ones,
    which cost the most, make up the share ``left_out``.
    """
    part, sizes = min(1 / count, 1 - 1e-9), np.arange(63)
    steps = np.maximum(grams - sizes, 0) / (sizes + 1) * part / (1 - part)
    chance = np.exp(grams * np.log1p(-part)) * np.cumprod(np.concatenate([[1.0], steps]))
    kept = np.diff(np.maximum(np.cumsum(chance), left_out), prepend=left_out)
    return CROWD * float((kept / 2.0 ** np.arange(64)).sum()) / (1 - left_out)


@cache
def allocation(band: int, percent: int = PERCENT) -> tuple[int, int]:
    """Segments of a band that must be equal, and segments that may differ by one n-gram.

    With D the largest difference in the band, e equal and d loose segments find
    every pair if e + 2d > D.  A loose segment is larger and so more telling, but costs a
    signature for each n-gram in it; the cheapest of up to 17 mixes is taken.
    """
    largest = bands(1 << 40)[band + 1] - 1
    needed = most_different(largest, largest, percent) + 1

    def cost(loose: int) -> float:
        equal = needed - 2 * loose
        if not loose:
            count = int(equal * (1 + SPARE))
            return equal * (1 + crowding(largest, count, 1 - equal / count))
        count = equal + loose
        return equal * (1 + crowding(largest, count)) + loose * (1 + largest / count) * (1 + 2 * crowding(largest, count))

    loose = min(np.linspace(0, needed // 2, 17).astype(int).tolist(), key=cost)
    return needed - 2 * loose, loose


def signatures(grams: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """The signatures under which a set meets every set it can be linked with."""
    if not len(grams):
        return np.zeros(0, np.int64)
    starts = bands(1 << 40)
    own = int(np.searchsorted(starts, len(grams), side="right")) - 1
    partner = 100 * len(grams) // percent
    found = []
    for band in range(own, own + 1 + (partner >= starts[own + 1])):
        equal, loose = allocation(band, percent)
        count = equal + loose if loose else int(equal * (1 + SPARE))
        segment = (mixed(grams ^ np.uint64(band)) % np.uint64(count)).astype(np.int64)
        order = np.argsort(segment, kind="stable")
        segment, members = segment[order], grams[order]
        edges = np.searchsorted(segment, np.arange(count + 1))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(members)])
        sums = sums[edges[1:]] - sums[edges[:-1]]
        names = mixed((np.arange(count, dtype=np.uint64) + np.uint64(band << 32)) * MIX)
        if loose:
            less_one = segment < loose
            found += [mixed(sums + names), mixed(sums[segment[less_one]] - members[less_one] + names[segment[less_one]])]
        else:
            # Equal segments have equal places in this order, so leaving out the last ones loses no pair.
            ranked = np.lexsort((sums, -np.diff(edges)))
            kept = ranked[: most_different(len(grams), min(partner, starts[band + 1] - 1), percent) + 1]
            found.append(mixed(sums[kept] + names[kept]))
    return np.unique(np.concatenate(found)).view(np.int64)


def describe(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Size, identity, sketch and signatures of each document's set of n-grams."""

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                grams = shingles(text, words)
                same = np.array([grams.sum(), mixed(grams ^ MIX).sum()], np.uint64).view(np.int64)
                odd = np.bincount((grams >> np.uint64(55)).astype(np.int64), minlength=BITS) & 1
                sketch = np.packbits(odd.astype(np.uint8)).view(np.int64)
                rows.append((doc_id, len(grams), *same.tolist(), *sketch.tolist(), signatures(grams, percent)))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "same_a", "same_b", *SKETCH, "signatures"])

    use_small_batches(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    sketch = ", ".join(f"{b} long" for b in SKETCH)
    schema = f"doc_id {kind}, n_shingles long, same_a long, same_b long, {sketch}, signatures array<long>"
    return docs.select("doc_id", "text").mapInPandas(features, schema)


def _may_pass(a: str, b: str, percent: int) -> Column:
    """Whether sizes and sketches allow a link between the columns prefixed ``a`` and ``b``."""
    size_a, size_b = F.col(f"{a}_n_shingles"), F.col(f"{b}_n_shingles")
    apart = sum((F.bit_count(F.col(f"{a}_{x}").bitwiseXOR(F.col(f"{b}_{x}"))) for x in SKETCH), F.lit(0))
    sizes = (100 * size_a >= percent * size_b) & (100 * size_b >= percent * size_a)
    return sizes & ((100 + percent) * apart <= (100 - percent) * (size_a + size_b))


def _prefixed(facts: DataFrame, prefix: str) -> DataFrame:
    return facts.select(*[F.col(c).alias(f"{prefix}_{c}") for c in ("doc_id", "n_shingles", *SKETCH)])


def _linked(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (``a_doc_id``, ``b_doc_id``) that are linked, judged on their exact sets."""

    @F.pandas_udf("boolean")
    def linked(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        last, grams = None, np.zeros(0, np.uint64)
        for left, right in batches:
            found = []
            for a, b in zip(left, right, strict=True):
                if b != last:  # pairs arrive ordered by their second document
                    last, grams = b, shingles(b, words)
                own = shingles(a, words)
                shared = len(np.intersect1d(own, grams, assume_unique=True))
                found.append(100 * shared >= percent * (len(own) + len(grams) - shared))
            yield pd.Series(found, dtype=bool)

    left = texts.select(F.col("doc_id").alias("a_doc_id"), F.col("text").alias("a_text"))
    right = texts.select(F.col("doc_id").alias("b_doc_id"), F.col("text").alias("b_text"))
    both = pairs.join(left, "a_doc_id").join(right, "b_doc_id")
    return both.where(linked("a_text", "b_text")).select(F.col("a_doc_id").alias("src"), F.col("b_doc_id").alias("dst"))


def near_copies(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    Documents link when their sets of ``words``-grams share ``percent`` hundredths of their union;
    ``component_id`` is the smallest doc_id reached by links.  Documents without
    words link with nothing.  Rows that repeat a doc_id are expected to repeat
    its text; a null doc_id is left alone in a component of null.
    """
    described, described_path = write_stage(describe(docs, words, percent), "ngram-sets")
    facts = stage(described.drop("signatures"), "ngram-facts")
    # Documents with the same set are one from here on.
    filled = facts.where("n_shingles > 0 AND doc_id IS NOT NULL")
    sets = stage(filled.groupBy("same_a", "same_b").agg(F.min("doc_id").alias("set_id"), F.count("*").alias("copies")), "ngram-same")
    first = described.join(sets.select(F.col("set_id").alias("doc_id")), "doc_id", "left_semi")
    entries, entries_path = write_stage(first.select("doc_id", F.explode("signatures").alias("signature")), "ngram-entries")
    remove_stage(docs.sparkSession, described_path)  # the signatures are in the entries now
    counts = entries.groupBy("signature").agg(F.count("*").alias("n")).where("n > 1")
    shared = stage(entries.join(stage(counts, "ngram-counts"), "signature").select("signature", "doc_id"), "ngram-shared")
    remove_stage(docs.sparkSession, entries_path)  # by far the largest table here, and most of it met nothing
    texts = stage(rows_named(docs.select("doc_id", "text"), shared.select("doc_id")), "ngram-texts")
    sketches = facts.select("doc_id", "n_shingles", *SKETCH)

    groups = connected_components(_linked(_central_pairs(shared, sketches, percent), texts, words, percent))
    while True:  # large groups come together here, before all pairs that are left are compared
        links = stage(_linked(_drawn_pairs(shared, groups, sketches, percent), texts, words, percent), "ngram-links")
        if links.isEmpty():
            break
        groups = connected_components(_as_links(groups).union(links))
    links = _linked(_pairs_between_groups(shared, groups, sketches, percent), texts, words, percent)
    found = connected_components(_as_links(groups).union(links))

    grouped = sets.join(found, F.col("set_id") == F.col("v"), "left").select(
        "same_a", "same_b", F.coalesce("label", "set_id").alias("group_id")
    )
    component = F.when(F.col("n_shingles") > 0, F.col("group_id"))
    return facts.join(grouped, ["same_a", "same_b"], "left").select(
        "doc_id", "n_shingles", F.coalesce(component, "doc_id").alias("component_id")
    )


def _central_pairs(shared: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Each document with the document at the centre of most of its signatures.

    The centre of a signature is the document that shares the most signatures
    with others: in a family of edited copies, the one the others were made from.
    """
    weights = shared.groupBy("doc_id").agg(F.count("*").alias("weight"))
    weighted = shared.join(weights, "doc_id")
    centres = weighted.groupBy("signature").agg(F.max_by("doc_id", F.struct("weight", "doc_id")).alias("centre"))
    met = shared.join(centres, "signature").where("doc_id <> centre").groupBy("doc_id", "centre").agg(F.count("*").alias("times"))
    best = met.groupBy("doc_id").agg(F.max_by("centre", F.struct("times", "centre")).alias("centre"))
    pairs = best.select(F.col("doc_id").alias("a_doc_id"), F.col("centre").alias("b_doc_id"))
    described = pairs.join(_prefixed(sketches, "a"), "a_doc_id").join(_prefixed(sketches, "b"), "b_doc_id")
    return stage(described.where(_may_pass("a", "b", percent)).select("a_doc_id", "b_doc_id"), "ngram-central")


def _as_links(groups: DataFrame) -> DataFrame:
    return groups.select(F.col("v").alias("src"), F.col("label").alias("dst"))


def _placed(shared: DataFrame, groups: DataFrame) -> tuple[DataFrame, str]:
    """``shared`` with the ``label`` of each document's group, and the folder that holds it."""
    placed = shared.join(groups.toDF("doc_id", "label"), "doc_id", "left")
    return write_stage(placed.withColumn("label", F.coalesce("label", "doc_id")), "ngram-placed")


def _drawn_pairs(shared: DataFrame, groups: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Each document with one member of the largest other group under each of its signatures.

    The member is drawn anew for each signature and each state of the group, so a document
    meets many members of a large group, at one row for each of its signatures.
    """
    placed, path = _placed(shared, groups)
    drawn = F.max_by("doc_id", F.xxhash64("doc_id", "signature", "label")).alias("member")
    sizes = placed.groupBy("signature", "label").agg(F.count("*").alias("size"), drawn)
    largest = sizes.groupBy("signature").agg(F.max(F.struct("size", "label", "member")).alias("main"), F.count("*").alias("labels"))
    largest = stage(largest.where("labels > 1").select("signature", "main.member", F.col("main.label").alias("main")), "ngram-largest")
    pairs = placed.join(largest, "signature").where("label <> main")
    pairs = pairs.select(F.col("doc_id").alias("a_doc_id"), F.col("member").alias("b_doc_id")).distinct()
    described = pairs.join(_prefixed(sketches, "a"), "a_doc_id").join(_prefixed(sketches, "b"), "b_doc_id")
    drawn_pairs = stage(described.where(_may_pass("a", "b", percent)).select("a_doc_id", "b_doc_id"), "ngram-drawn")
    remove_stage(shared.sparkSession, path)
    return drawn_pairs


def _pairs_between_groups(shared: DataFrame, groups: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Pairs that share a signature, may pass, and aren't in one group yet.

    Of each signature's groups the largest is never paired with itself, and
    signatures within one group are not looked at again.
    """
    placed, path = _placed(shared, groups)
    sizes = placed.groupBy("signature", "label").agg(F.count("*").alias("size"))
    mixed_ones = sizes.groupBy("signature").agg(
        F.max_by("label", F.struct("size", "label")).alias("main"), F.count("*").alias("labels")
    )
    open_rows = placed.join(mixed_ones.where("labels > 1").drop("labels"), "signature").join(sketches, "doc_id")
    open_rows, open_path = write_stage(open_rows, "ngram-open")
    remove_stage(shared.sparkSession, path)

    def side(prefix: str) -> DataFrame:
        facts = [F.col(c).alias(f"{prefix}_{c}") for c in ("doc_id", "label", "n_shingles", *SKETCH)]
        return open_rows.select("signature", "main", *facts)

    others = side("a").where("a_label <> main").drop("main")
    apart = (F.col("a_label") != F.col("b_label")) & ((F.col("b_label") == F.col("main")) | (F.col("a_doc_id") < F.col("b_doc_id")))
    same = F.col("x.signature") == F.col("y.signature")
    met = others.alias("x").join(side("b").alias("y"), same & apart & _may_pass("a", "b", percent))
    between = stage(met.select("a_doc_id", "b_doc_id").distinct(), "ngram-between")
    remove_stage(shared.sparkSession, open_path)
    return between


def without_near_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay when one document of each group does: the one with the smallest doc_id.

    Where a doc_id is null or stands on several rows, hashes of doc_id and text take the
    place of all ids, and the smallest hash stays.  Equal rows are expected to be gone.
    """
    unclear = docs.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1 OR doc_id IS NULL")
    if unclear.isEmpty():
        return rows_named(docs, near_copies(docs).where("component_id <=> doc_id").select("doc_id"))
    named = docs.withColumns({"_doc_id": F.col("doc_id"), "doc_id": F.xxhash64("doc_id", "text")})
    kept = rows_named(named, near_copies(named).where("component_id <=> doc_id").select("doc_id"))
    return kept.withColumn("doc_id", F.col("_doc_id")).drop("_doc_id")


def near_document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-copies that each document belongs to: 85 hundredths of the word 4-grams are shared."""
    return near_copies(documents(spark, data_dir), words=4, percent=85)
