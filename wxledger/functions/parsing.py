"""Reading text cells of station files into typed values.

Station files hold every cell as text.  Numbers come plain (``285``), padded
(``"  -30"``) or with a decimal part (``285.0``); a missing value is an empty
cell, ``NaN`` or ``NA``; stray header lines put column names where numbers
belong.  These helpers map such cells to doubles, dates and flag letters with
built-in expressions only, so they stay inside whole-stage code generation and
never raise under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number after trimming spaces: optional sign, digits, optional fraction.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

# A calendar day written exactly as YYYY-MM-DD; the calendar has no year 0.
DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# The old missing-value sentinel of the source; it still reads as a number.
SENTINEL = -9999.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def measure_value(cell: Column | str) -> Column:
    """The number a text cell holds, or null for empty, NaN-like or other text."""
    trimmed = F.trim(_col(cell))
    return F.when(trimmed.rlike(NUMBER_PATTERN), trimmed.cast("double"))


def strict_date(text: Column | str, pattern: str = "yyyy-MM-dd") -> Column:
    """Parse ``YYYY-MM-DD`` text naming a real Gregorian day; anything else is null.

    The shape is checked first; a safe cast then rejects impossible days (Feb 30,
    month 13).  Other patterns go through the formatter-based parser.
    """
    c = _col(text)
    if pattern == "yyyy-MM-dd":
        return F.when(c.rlike(DATE_PATTERN), c.try_cast("date"))
    return F.try_to_date(c, pattern)


def cell_class(cell: Column | str) -> Column:
    """Classify a measure cell: absent, empty, nan, sentinel, number or other."""
    c = _col(cell)
    trimmed = F.trim(c)
    return (
        F.when(c.isNull(), "absent")
        .when(trimmed == "", "empty")
        .when(F.upper(trimmed).isin("NAN", "NA"), "nan")
        .when(measure_value(c) == SENTINEL, "sentinel")
        .when(measure_value(c).isNotNull(), "number")
        .otherwise("other")
    )


def attribute_part(attributes: Column | str, index: int) -> Column:
    """Part ``index`` (0-based) of an attribute text ``mflag,qflag,sflag,obs_time``.

    Empty parts and parts beyond the end are null.
    """
    parts = F.split(_col(attributes), ",", -1)
    return F.nullif(F.get(parts, F.lit(index)), F.lit(""))


def qflag(attributes: Column | str) -> Column:
    """The quality flag of an attribute text; non-null means a failed check."""
    return attribute_part(attributes, 1)
