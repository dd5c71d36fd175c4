"""Numbers from registry text, with the registry's loose formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text accepted as a floating-point number once U+0020 is removed: decimal
# or exponent form, NaN or Infinity, an optional sign, white space around.
DOUBLE_PATTERN = r"^\s*[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)\s*$"

# Text accepted as a whole number once U+0020 is removed: an optional sign
# and digits with an optional fraction, or a fraction alone.
INTEGER_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"

_EDGE_SPACE = r"^\s+|\s+$"


def strip_spaces(c: Column) -> Column:
    """Remove every U+0020 and nothing else (thousands separators)."""
    return F.replace(c.cast("string"), F.lit(" "), F.lit(""))


def _trimmed(c: Column) -> Column:
    return F.regexp_replace(c, _EDGE_SPACE, "")


def parse_double(c: Column) -> Column:
    """Parse a floating-point number; text in any other form gives NULL."""
    s = strip_spaces(c)
    return F.when(s.rlike(DOUBLE_PATTERN), _trimmed(s).try_cast("double"))


def parse_int(c: Column) -> Column:
    """Parse a whole number as bigint, truncating a fraction toward zero.

    Values outside the 32-bit range and text in any other form give NULL.
    The fraction is cut off as text, so no rounding can push a value such
    as ``2147483647.9999999`` over the range.
    """
    s = strip_spaces(c)
    whole = F.regexp_extract(_trimmed(s), r"^([+-]?[0-9]*)", 1)
    whole = F.when(whole.rlike("[0-9]"), whole).otherwise(F.lit("0"))
    return F.when(s.rlike(INTEGER_PATTERN), whole.try_cast("int").cast("bigint"))


def round_half_even(c: Column) -> Column:
    """Nearest whole number as bigint, exact halves going to the even one."""
    return F.bround(c, 0).cast("bigint")
