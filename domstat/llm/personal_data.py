"""Personal data in text: patterns propose, checksums confirm, context adjusts.

A pattern proposes each span.  A checksum or range check confirms it, and
words just before it that speak of such data raise its score.  A span is
reported from a score of 0.7.  All of it is built from Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from domstat.llm.common import documents

SHAPE, CHECKED, CONTEXT, ENOUGH = 40, 30, 30, 70
#: Characters before a span that are searched for context words.
NEARBY = 40

_PART = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
_SPAN = "struct<start:int,rank:int,end:int,kind:string,score:int>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _card(value: Column) -> Column:
    digits = _digits(value)
    return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)


def _iban(value: Column) -> Column:
    """Whether the account number, read as one long number, leaves 1 modulo 97."""
    compact = F.replace(value, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(compact, 5, 64), F.substring(compact, 1, 4))

    def add(rest: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code < 65, (rest * 10 + code - 48) % 97).otherwise((rest * 100 + code - 55) % 97)

    return F.aggregate(F.split(moved, ""), F.lit(0), lambda rest, char: F.when(char == "", rest).otherwise(add(rest, char))) == 1


#: Characters of an account number after country and check digits, for the countries that use them.
IBAN_LENGTHS = {
    11: "NO",
    12: "BE",
    14: "DK FI FK FO GL NL SD",
    15: "MK SI",
    16: "AT BA EE KZ LT LU MN XK",
    17: "CH HR LI LV",
    18: "BG BH CR DE GB GE IE ME RS VA",
    19: "AE GI IL IQ OM SO TL",
    20: "AD CZ ES MD PK RO SA SE SK TN VG",
    21: "AO CV GW LY MZ PT ST",
    22: "DZ IR IS TR",
    23: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    24: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    25: "BR EG PS QA UA",
    26: "JO KW MU YE",
    27: "MT SC",
    28: "LC",
    29: "RU",
}
_IBAN = "|".join(
    rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length}}}" for length, countries in IBAN_LENGTHS.items()
)


class Kind(NamedTuple):
    """A kind of personal data.  ``hint`` is a cheap test that any text with a match passes."""

    name: str
    hint: str
    pattern: str
    check: Callable[[Column], Column]
    context: str


# Each pattern starts where the last match ended or where a run of its characters
# begins, and never gives back what it has read, so its time is in proportion to
# the text however long a run is.  The matches are the leftmost longest ones.
KINDS = [
    Kind(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
        "e-?mail|contact",
    ),
    Kind(
        "ip",
        r"[0-9]\.[0-9]",
        r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda value: value.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$"),
        r"\bip\b|address|host",
    ),
    Kind(
        "card",
        "[0-9](?:[ -]?[0-9]){13}",
        r"(?:\G|(?<![0-9]))[0-9](?:[\x20-]?[0-9])++",
        _card,
        "card|visa|karte|carte|tarjeta",
    ),
    Kind(
        "phone",
        r"\+[0-9]",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: F.length(_digits(value)).between(10, 15),
        "phone|call|tel",
    ),
    Kind(
        "iban",
        "[A-Z]{2}[0-9]{2}",
        rf"(?<![A-Za-z0-9])(?:{_IBAN})(?![A-Za-z0-9])",
        _iban,
        "iban|account|konto|compte|cuenta",
    ),
    Kind(
        "id_number",
        "[0-9]{8}",
        r"(?<![0-9A-Za-z+.-])[0-9]{8,13}+(?![0-9A-Za-z])",
        lambda value: F.lit(False),
        "passport|social security|tax (?:id|number)|account (?:no|number)|driving licen[cs]e|reisepass|passeport|pasaporte",
    ),
]


def _spans(text: Column, rank: int, kind: Kind) -> Column:
    """Spans of one kind in order; ``start`` counts characters from 0, ``end`` is exclusive."""
    gaps = F.transform(F.split(text, kind.pattern, -1), F.length)
    hits = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    none = F.array().cast("array<struct<start:int,value:string>>")

    def place(done: Column, gap: Column, value: Column) -> Column:
        start = done["at"] + gap
        return F.struct(
            (start + F.coalesce(F.length(value), F.lit(0))).alias("at"),
            F.array_append(done["found"], F.struct(start.alias("start"), value.alias("value"))).alias("found"),
        )

    placed = F.aggregate(
        F.zip_with(gaps, hits, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value"))),
        F.struct(F.lit(0).alias("at"), none.alias("found")),
        lambda done, x: place(done, x["gap"], x["value"]),
        lambda done: F.filter(done["found"], lambda x: x["value"].isNotNull()),
    )

    def scored(x: Column) -> Column:
        since = F.greatest(x["start"] - NEARBY, F.lit(0))
        near = F.lower(F.substring(text, since + 1, x["start"] - since)).rlike(kind.context)
        score = SHAPE + F.when(kind.check(x["value"]), CHECKED).otherwise(0) + F.when(near, CONTEXT).otherwise(0)
        # a shape with a failed checksum is no find, whatever stands beside it
        score = score if kind.name == "id_number" else F.when(kind.check(x["value"]), score).otherwise(0)
        return F.struct(
            x["start"].alias("start"),
            F.lit(rank).alias("rank"),
            (x["start"] + F.length(x["value"])).alias("end"),
            F.lit(kind.name).alias("kind"),
            score.alias("score"),
        )

    found = F.filter(F.transform(placed, scored), lambda x: x["score"] >= ENOUGH)
    return F.when(text.rlike(kind.hint), found).otherwise(F.array().cast(f"array<{_SPAN}>"))


def personal_data(text: Column) -> Column:
    """All spans of personal data in ``text``, by start and kind; null counts as empty.

    An array of structs: start, rank (the kind's place in ``KINDS``), end, kind
    and score (0 to 100).  Spans of one kind never overlap; of two kinds they may.
    """
    whole = F.coalesce(text, F.lit(""))
    return F.array_sort(F.flatten(F.array(*[_spans(whole, i, kind) for i, kind in enumerate(KINDS)])))


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets; overlapping spans become one."""

    def cut(done: Column, x: Column) -> Column:
        apart = x["start"] >= done["at"]
        piece = F.concat(
            F.substring(text, done["at"] + 1, x["start"] - done["at"]), F.lit("["), F.upper(x["kind"]), F.lit("]")
        )
        return F.struct(
            F.greatest(done["at"], x["end"]).alias("at"),
            F.when(apart, F.array_append(done["pieces"], piece)).otherwise(done["pieces"]).alias("pieces"),
        )

    joined = F.aggregate(
        spans,
        F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("pieces")),
        cut,
        lambda done: F.concat(F.array_join(done["pieces"], ""), F.substring(text, done["at"] + 1, F.length(text))),
    )
    return F.when(F.size(spans) > 0, joined).otherwise(text)


def redact_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced; other columns stay, null stays null."""
    columns = [F.struct(*docs.columns).alias("doc"), personal_data(F.col("text")).alias("spans")]
    found = docs.select(*columns)
    text = redacted(F.col("doc.text"), F.col("spans"))
    return found.select(*[(text if c == "text" else F.col("doc")[c]).alias(c) for c in docs.columns])


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, digest and list of the personal data in every document."""
    found = documents(spark, data_dir).select("doc_id", personal_data(F.col("text")).alias("found"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("found", lambda x: x["rank"] < 4)
    return found.select(
        "doc_id",
        *[count(kind) for kind in ("email", "ip", "card", "phone")],
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )
