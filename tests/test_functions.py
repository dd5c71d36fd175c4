"""Edge cases of the column functions: years, numbers and periods."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from domstat.functions import (
    extract_year,
    parse_double,
    parse_int,
    period_label,
    period_of,
    round_half_even,
    year_text_form,
)

YEARS = [
    ("1975", 1975),
    ("1975 г.", 1975),
    ("1975г.", None),
    ("г1975", None),
    ("1975_", None),
    ("19750", None),
    ("1975-1980", 1975),
    ("12.05.1987", 1987),
    ("1975.0", 1975),
    ("до 1917", None),
    ("дом 1975", None),
    ("До 1917", 1917),
    (" до 1917", 1917),
    ("1499", None),
    ("1500", 1500),
    ("2024", 2024),
    ("2025", None),
    ("2027 1990", None),
    ("2031 1990", 1990),
    ("", None),
    (None, None),
    ("١٩٧٥ 1980", 1980),
    ("x²1975", None),
]


def one_column(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_extract_year(spark):
    df = one_column(spark, [t for t, _ in YEARS])
    got = [r[0] for r in df.select(extract_year(F.col("v"))).collect()]
    assert got == [y for _, y in YEARS]


def test_extract_year_rejects_unreachable_cap():
    with pytest.raises(ValueError):
        extract_year(F.col("v"), max_year=2030)


NUMBERS = [
    ("1 234", 1234.0, 1234),
    ("187 955.11", 187955.11, 187955),
    ("29159.0", 29159.0, 29159),
    ("12.9", 12.9, 12),
    ("-12.9", -12.9, -12),
    (".5", 0.5, 0),
    ("+7", 7.0, 7),
    ("\t12\n", 12.0, 12),
    ("1e3", 1000.0, None),
    ("2147483647", 2147483647.0, 2147483647),
    ("2147483648", 2147483648.0, None),
    ("-2147483648", -2147483648.0, -2147483648),
    ("2147483647.9999999", 2147483647.9999999, 2147483647),
    ("12,5", None, None),
    ("1 234", None, None),
    ("—", None, None),
    ("", None, None),
    ("NaN", "nan", None),
    ("Infinity", math.inf, None),
    ("-Infinity", -math.inf, None),
    ("12d", None, None),
    ("5 чел.", None, None),
    (None, None, None),
]


def test_parse_numbers(spark):
    df = one_column(spark, [t for t, _, _ in NUMBERS])
    rows = df.select(parse_double(F.col("v")), parse_int(F.col("v"))).collect()
    for (text, want_d, want_i), (got_d, got_i) in zip(NUMBERS, rows):
        if want_d == "nan":
            assert got_d is not None and math.isnan(got_d), text
        else:
            assert got_d == want_d, text
        assert got_i == want_i, text


def test_round_half_even(spark):
    df = one_column(spark, [1970.5, 1971.5, 1970.4, -0.5], "double")
    assert [r[0] for r in df.select(round_half_even(F.col("v"))).collect()] == [1970, 1972, 1970, 0]


def test_periods(spark):
    cases = [(1499, 1499, "1499-е гг."), (1500, 1500, "16-19 вв"), (1899, 1500, "16-19 вв"),
             (1900, 1900, "1900-е"), (1999, 1990, "1990-е"), (2000, 2000, "2000-е"),
             (2024, 2020, "2020-е"), (None, None, None)]
    df = one_column(spark, [c[0] for c in cases], "bigint")
    p = period_of(F.col("v"))
    rows = df.select(p, period_label(p)).collect()
    assert [(r[0], r[1]) for r in rows] == [(c[1], c[2]) for c in cases]


def test_year_text_forms(spark):
    cases = [(None, "null"), ("до 1917", "open_ended"), ("1975", "plain"), ("1975 г.", "embedded"),
             ("2027 1990", "too_late"), ("2025", "too_late"), ("1400", "no_match"), ("н/д", "no_match")]
    df = one_column(spark, [c[0] for c in cases])
    assert [r[0] for r in df.select(year_text_form(F.col("v"))).collect()] == [c[1] for c in cases]
