"""Column functions for registry text: years, numbers and periods."""

from domstat.functions.numbers import parse_double, parse_int, round_half_even, strip_spaces
from domstat.functions.periods import period_label, period_of
from domstat.functions.years import extract_year, first_year_match, is_open_ended, year_text_form

__all__ = [
    "extract_year",
    "first_year_match",
    "is_open_ended",
    "parse_double",
    "parse_int",
    "period_label",
    "period_of",
    "round_half_even",
    "strip_spaces",
    "year_text_form",
]
