"""Construction periods and their display labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Period of the years 1500-1899, shown as one bucket.
EARLY_PERIOD = 1500
# Display labels: the early bucket ("16th-19th centuries"), the suffix of a
# decade from 1900 on ("1990s"), and the suffix of a year before 1500.
EARLY_LABEL = "16-19 вв"
DECADE_SUFFIX = "-е"
OLD_YEAR_SUFFIX = "-е гг."


def period_of(year: Column) -> Column:
    """1500 for 1500-1899, the decade start from 1900 on, the year itself below 1500."""
    y = year.cast("bigint")
    return (
        F.when(y >= 1900, (F.floor(y / 10) * 10).cast("int"))
        .when(y >= EARLY_PERIOD, F.lit(EARLY_PERIOD))
        .otherwise(y.cast("int"))
    )


def period_label(period: Column) -> Column:
    """Display label of a period produced by :func:`period_of`."""
    p = period.cast("int")
    return (
        F.when(p == EARLY_PERIOD, F.lit(EARLY_LABEL))
        .when(p >= 1900, F.concat(p.cast("string"), F.lit(DECADE_SUFFIX)))
        .otherwise(F.concat(p.cast("string"), F.lit(OLD_YEAR_SUFFIX)))
    )
