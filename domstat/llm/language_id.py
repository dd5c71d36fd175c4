"""Language identification with error-correcting output codes.

Each language has a codeword of bits.  One binary classifier per bit, over hashed
character n-grams, predicts it.  A text gets the language whose codeword costs
the least, each bit's loss weighted by how reliable its classifier has proved; so
a few wrong bits are corrected, and a text between two codewords is flagged.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domstat.llm.common import documents, use_small_batches

#: Hashed n-gram features; each training text sends this many 32-bit numbers to the driver.
FEATURES = 2048
#: Labelled texts per language that the classifiers are fitted on, about.
PER_LANGUAGE = 400
#: Codeword bits for five languages and more.
BITS = 63
#: A best language that is less likely than this much above the second is flagged.
CLEAR = 0.1
#: Least score of a text that is taken to be in a language.
LIKELY = 0.5
UNDETERMINED = "und"
#: Characters whose n-grams are counted at once; longer texts take several rounds.
ROUND = 1 << 20
#: Texts whose features are held at once.
TOGETHER = 256


def ngram_features(text: str) -> np.ndarray:
    """Square-rooted shares of the hashed 1- to 3-grams of lower-case ``text``, of length 1."""
    counts = np.zeros(FEATURES)
    for start in range(0, len(text), ROUND):
        part = text[max(0, start - 2) : start + ROUND].lower()
        codes = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), np.uint32)
        grams = codes * np.uint32(2654435761)
        counts += np.bincount(grams >> np.uint32(21), minlength=FEATURES)
        for n in (1, 2):
            grams = (grams[:-1] ^ codes[n:]) * np.uint32(2654435761)
            counts += np.bincount(grams >> np.uint32(21), minlength=FEATURES)
    roots = np.sqrt(counts)
    return (roots / max(np.sqrt(counts.sum()), 1.0)).astype(np.float32)


def codewords(languages: int) -> np.ndarray:
    """A row of -1 and 1 for each language.

    Up to four languages get every way to split them in two; more get the
    random code, of 50 drawn with a fixed seed, whose nearest rows are farthest apart.
    """
    if languages <= 4:
        splits = [(1, *rest) for rest in product((1, -1), repeat=languages - 1) if -1 in rest]
        return np.array(splits, np.float32).reshape(-1, languages).T
    draw = np.random.default_rng(7)
    codes = [draw.choice([-1.0, 1.0], (languages, BITS)).astype(np.float32) for _ in range(50)]
    return min(codes, key=lambda code: np.max(code @ code.T - 2 * BITS * np.eye(languages)))


class LanguageModel(NamedTuple):
    """Languages, their codewords, and one linear classifier and weight per bit."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    trust: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """For each row of ``features``, a probability for each language."""
        margins = features @ self.weights + self.bias
        losses = np.logaddexp(0, -4 * margins[:, None, :] * self.codes[None]) @ self.trust
        odds = np.exp(losses.min(axis=1, keepdims=True) - losses)
        return odds / odds.sum(axis=1, keepdims=True)


def _ridge(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least-squares classifiers of the columns of ``y``, with a small penalty."""
    mean, middle = x.mean(axis=0), y.mean(axis=0)
    x = x - mean
    weights = x.T @ np.linalg.solve(x @ x.T + 0.05 * np.eye(len(x)), y - middle)
    return weights.astype(np.float32), (middle - mean @ weights).astype(np.float32)


def fit(features: np.ndarray, labels: np.ndarray) -> LanguageModel:
    """Fit one classifier per codeword bit; a fifth of the rows measures how far each can be trusted."""
    languages, label = np.unique(labels, return_inverse=True)
    codes = codewords(len(languages))
    bits = codes[label]
    held = np.arange(len(label)) % 5 == 4
    if held.any() and codes.shape[1]:
        weights, bias = _ridge(features[~held], bits[~held])
        right = np.mean((features[held] @ weights + bias) * bits[held] > 0, axis=0)
    else:
        right = np.ones(codes.shape[1])
    trust = np.maximum(2 * right - 1, 0.05).astype(np.float32)
    return LanguageModel(languages.tolist(), codes, *_ridge(features, bits), trust)


def train(labelled: DataFrame, per_language: int = PER_LANGUAGE) -> LanguageModel | None:
    """Fit a model on rows of ``doc_id``, ``text`` and ``lang``; None where none are labelled.

    About ``per_language`` texts of each language are drawn by the hash of
    doc_id, and their features, not their texts, are sent to the driver.
    """
    use_small_batches(labelled.sparkSession)
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    shares = {lang: per_language / n for lang, n in labelled.groupBy("lang").count().collect()}
    if not shares:
        return None
    limit = F.create_map(*[F.lit(x) for lang, share in shares.items() for x in (lang, min(share, 1.0))])
    drawn = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < F.element_at(limit, F.col("lang")) * 1_000_003)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"lang": batch["lang"], "features": [ngram_features(t).tobytes() for t in batch["text"]]})

    rows = drawn.select("lang", "text").mapInPandas(count, "lang string, features binary").collect()
    rows.sort()
    if not rows:
        return None
    # rows of one language lie together, so each fifth row holds a fifth of every language
    return fit(np.stack([np.frombuffer(r.features, np.float32) for r in rows]), np.array([r.lang for r in rows]))


def has_letters(texts: pd.Series) -> pd.Series:
    """Whether each text has a letter; null has none."""
    return pd.Series([t is not None and any(map(str.isalpha, t)) for t in texts], dtype=bool)


def languages_of(texts: pd.Series, model: LanguageModel | None) -> pd.DataFrame:
    """``lang_pred``, ``score`` and ``ambiguous`` of each text."""
    known = has_letters(texts).to_numpy() & (model is not None)
    found = pd.DataFrame({"lang_pred": UNDETERMINED, "score": 0.0, "ambiguous": False}, index=range(len(texts)))
    if known.any():
        parts = [texts[known].iloc[i : i + TOGETHER] for i in range(0, int(known.sum()), TOGETHER)]
        likely = np.concatenate([model.probabilities(np.stack([ngram_features(t) for t in part])) for part in parts])
        ranked = np.sort(np.pad(likely, ((0, 0), (1, 0))), axis=1)
        found.loc[known, "lang_pred"] = np.array(model.languages, object)[likely.argmax(axis=1)]
        found.loc[known, "score"] = ranked[:, -1].astype(float)
        found.loc[known, "ambiguous"] = ranked[:, -1] - ranked[:, -2] < CLEAR
    return found


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` for every whole text.

    A text that is null or holds no letter is ``und`` with score 0, and so is
    every text without a model.  Only ``text`` is looked at.
    """

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield languages_of(batch["text"], model).assign(doc_id=batch["doc_id"].to_numpy())

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, lang_pred string, score double, ambiguous boolean"
    return docs.select("doc_id", "text").mapInPandas(predict, schema)


def with_language(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text is in some language, with all their columns.

    The model is fitted on the labelled rows of ``docs``.  Rejected are texts that are null or
    hold no letter, and those for which no language is as likely as all others together.  Without
    any labelled row there is nothing to tell languages by, and all texts with letters stay.
    """
    model = train(docs)

    @F.pandas_udf("boolean")
    def spoken(texts: pd.Series) -> pd.Series:
        return has_letters(texts) if model is None else languages_of(texts, model)["score"] >= LIKELY

    return docs.where(spoken("text"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = identify(docs, train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")
