"""Scalar column expressions: lenient number parsing, hour of day, the delay
label and safe date construction.

Everything here is a native Spark expression, so it runs inside whole-stage
code generation and never leaves the JVM.  Parsing never fails a job: text
that is not a plain number becomes null, also under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from punctual.schema import DELAY_THRESHOLD_MINUTES

# A plain number after trimming white space: optional sign, digits, optional
# decimal part.  Anything else ('NA', 'NaN', 'n/a', blank, '1e5') is no number.
NUMBER_PATTERN = r"^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def number_text(c: Column | str) -> Column:
    """The text of ``c`` when it spells a plain number (white space around it
    kept), else null.

    A boolean match is about twice as cheap as extracting the number with a
    capture group; the casts below trim the surrounding white space.
    """
    c = _col(c)
    return F.when(c.rlike(NUMBER_PATTERN), c)


def parse_double(c: Column | str) -> Column:
    """Text to double; null for null, blank or unreadable text."""
    return number_text(c).try_cast("double")


def parse_int(c: Column | str) -> Column:
    """Text to int keeping the whole part ('14.00' -> 14, '-3.7' -> -3).

    Numbers beyond the int range give null instead of an overflow error.
    """
    return number_text(c).try_cast("double").try_cast("int")


def is_present(c: Column | str) -> Column:
    """True when the text is neither null nor empty nor only white space."""
    return F.coalesce(~_col(c).rlike(r"^\s*$"), F.lit(False))


def hour_of_day(hhmm: Column | str) -> Column:
    """Hour of an hhmm time as a double: floor(hhmm / 100); 2400 gives 24."""
    return F.floor(_col(hhmm) / 100).cast("double")


def delayed_flag(delay: Column | str, threshold: float = DELAY_THRESHOLD_MINUTES) -> Column:
    """1.0 when the departure delay reaches the threshold, else 0.0 (null stays null)."""
    return (_col(delay) >= F.lit(threshold)).cast("double")


def flight_date(year: Column | str, month: Column | str, day: Column | str) -> Column:
    """The date (year, month, day) when the three parts form a real date, else null.

    The year is a whole number from 1 to 9999; month and day may be
    whole-valued doubles.  A fractional part, an out-of-range part or a day
    past the end of its month (Feb 29 of a common year, April 31) gives null,
    and nothing raises under ANSI mode: each date is only built once its
    parts are known to be valid, the month's length taken from its first day.
    """
    y, m, d = _col(year), _col(month).cast("double"), _col(day).cast("double")
    month_ok = y.between(1, 9999) & (m == F.floor(m)) & m.between(1, 12) & (d == F.floor(d)) & (d >= 1)
    month_int = m.cast("int")
    month_length = F.dayofmonth(F.last_day(F.make_date(y, month_int, F.lit(1))))
    return F.when(month_ok, F.when(d <= month_length, F.make_date(y, month_int, d.cast("int"))))
