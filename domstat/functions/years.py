"""Construction years from free text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that starts with this prefix ("before ...") names no usable year.
OPEN_ENDED_PREFIX = "до"

# A year candidate: four ASCII digits in 1500-2029 whose neighbours are the
# text edge or a character that is neither a letter, a digit nor an
# underscore of any script.
YEAR_PATTERN = r"(?<![\p{L}\p{N}_])(1[5-9][0-9]{2}|20[0-2][0-9])(?![\p{L}\p{N}_])"

# The same rule without look-around, for engines whose regular expressions
# lack it; the year is capture group 1.
YEAR_PATTERN_PORTABLE = r"(?:^|[^\p{L}\p{N}_])(1[5-9][0-9]{2}|20[0-2][0-9])(?:$|[^\p{L}\p{N}_])"

# The pattern cannot produce years after 2029.
PATTERN_MAX_YEAR = 2029


def is_open_ended(c: Column, prefix: str = OPEN_ENDED_PREFIX) -> Column:
    """True when the text starts with ``prefix`` (case-sensitive, untrimmed)."""
    return c.cast("string").startswith(prefix)


def first_year_match(c: Column) -> Column:
    """The first year candidate in the text as an int, NULL if there is none."""
    m = F.regexp_extract(c.cast("string"), YEAR_PATTERN, 1)
    return F.when(m != "", m.cast("int"))


def extract_year(c: Column, max_year: int = 2024, prefix: str = OPEN_ENDED_PREFIX) -> Column:
    """Recover the construction year from free text.

    NULL when the text is NULL or open-ended, when it holds no candidate,
    or when the *first* candidate exceeds ``max_year`` (there is no second
    try: ``"2027 1990"`` gives NULL while ``"2031 1990"`` gives 1990,
    because 2031 is no candidate at all).
    """
    if max_year > PATTERN_MAX_YEAR:
        raise ValueError(f"max_year must be at most {PATTERN_MAX_YEAR}")
    s = c.cast("string")
    y = first_year_match(s)
    return F.when(~is_open_ended(s, prefix) & (y <= max_year), y)


def year_text_form(c: Column, max_year: int = 2024) -> Column:
    """Classify how a year is written.

    One of ``null``, ``open_ended``, ``plain`` (exactly four ASCII digits
    giving a valid year), ``embedded`` (a valid year inside other text),
    ``too_late`` (the first candidate exceeds ``max_year``) or ``no_match``.
    """
    s = c.cast("string")
    y = first_year_match(s)
    return (
        F.when(s.isNull(), F.lit("null"))
        .when(is_open_ended(s), F.lit("open_ended"))
        .when(y.isNull(), F.lit("no_match"))
        .when(y > max_year, F.lit("too_late"))
        .when(s.rlike("^[0-9]{4}$"), F.lit("plain"))
        .otherwise(F.lit("embedded"))
    )
