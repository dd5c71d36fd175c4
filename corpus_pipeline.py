"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the session, the documents that the one before kept and the
data folder, and returns documents with the same columns; the last one returns
the pieces of the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from domstat.llm.common import documents, stage, vocabulary
from domstat.llm.exact_dedup import without_copies
from domstat.llm.language_id import with_language
from domstat.llm.ngram_join import without_near_copies
from domstat.llm.packing import pack_documents
from domstat.llm.personal_data import redact_documents


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold no text in any language."""
    return with_language(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of equal texts."""
    return without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of nearly equal texts."""
    return without_near_copies(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts."""
    return redact_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences, with their ids."""
    return pack_documents(docs, vocabulary("word_bpe_49k.json"), keep_ids=True)


STAGES = [
    ("language", keep_languages),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("personal data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``."""
    docs = documents(spark, sf_dir)
    for name, step in STAGES:
        docs = stage(step(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
