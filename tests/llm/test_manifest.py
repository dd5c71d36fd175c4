"""Proofs of single rows against the hash of the whole dataset."""

from __future__ import annotations

from pyspark.sql import functions as F

from domstat.llm import manifest


def proofs(spark, rows):
    docs = spark.createDataFrame(rows, "id long, part string, text string, extra int")
    hashed = docs.withColumn("hash", manifest.row_hash(F.col("id"), F.col("part"), F.col("text")))
    return manifest.prove(hashed, "part", ["id"]).withColumn("folded", manifest.fold(F.col("hash"), F.col("steps")))


def test_every_proof_leads_to_the_root(spark):
    # one part holds most rows, one a single row; ids repeat or are missing, and so are parts and texts
    rows = [(i, "big", f"text {i}", 0) for i in range(200)] + [(7, "b", "alone", 1), (None, None, None, 2), (5, None, "x", 3)]
    rows += [(9, "c", "same", 4), (9, "c", "same", 4), (9, "c", "other", 4), (10, "c", "", 4)]
    got = proofs(spark, rows).collect()
    assert len(got) == len(rows) and len({r.root for r in got}) == 1
    assert all(r.folded == r.root for r in got)
    assert len({r.subroot for r in got}) == 4
    assert next(r for r in got if r.part == "b").subroot == next(r for r in got if r.part == "b").hash
    shuffled = proofs(spark, rows[::-1]).first().root
    assert shuffled == got[0].root
    assert proofs(spark, [(1, "big", "changed", 0), *rows[1:]]).first().root != shuffled


def test_manifest_of_one_row_and_of_none(spark):
    only = proofs(spark, [(1, None, "x", 0)]).first()
    assert only.hash == only.subroot == only.root == only.folded and only.steps == []
    assert proofs(spark, []).count() == 0


def test_values_cannot_run_into_each_other(spark):
    row = spark.range(1).select(
        manifest.row_hash(F.lit("ab"), F.lit("c")).alias("a"),
        manifest.row_hash(F.lit("a"), F.lit("bc")).alias("b"),
        manifest.row_hash(F.lit("-"), F.lit(None)).alias("c"),
        manifest.row_hash(F.lit(None), F.lit("-")).alias("d"),
    ).first()
    assert len(set(row)) == 4
