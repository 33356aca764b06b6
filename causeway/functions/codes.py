"""Scalar column functions for survey codes and months.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SSUID_WIDTH = 12


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def normalise_ssuid(col="ssuid", width: int = SSUID_WIDTH) -> Column:
    """Trim white space, then left-pad with zeros to ``width`` characters.

    Longer ids are kept as they are (``lpad`` would cut them), so they fail
    the digit check instead of being silently shortened.
    """
    trimmed = F.regexp_replace(_c(col), r"^\s+|\s+$", "")
    return F.when(F.length(trimmed) >= width, trimmed).otherwise(F.lpad(trimmed, width, "0"))


def is_digit_id(col, width: int = SSUID_WIDTH) -> Column:
    """True when the value is exactly ``width`` digits."""
    return F.coalesce(_c(col).rlike(rf"^[0-9]{{{width}}}$"), F.lit(False))


def make_month(year, month) -> Column:
    """First day of the month from year and month numbers; null when the month is not 1-12."""
    y, m = _c(year), _c(month)
    return F.when(m.between(1, 12), F.make_date(y.cast("int"), m.cast("int"), F.lit(1)))


def parse_month(col) -> Column:
    """First day of the month named by text such as ``2004-07``, ``2004-7`` or ``2004-07-01``.

    Leading and trailing white space is ignored. Empty text, other formats and
    impossible dates give null.
    """
    text = F.regexp_replace(_c(col), r"^\s+|\s+$", "")
    pattern = r"^([0-9]{4})-([0-9]{1,2})(-([0-9]{1,2}))?$"
    year = F.regexp_extract(text, pattern, 1)
    month = F.regexp_extract(text, pattern, 2)
    day = F.regexp_extract(text, pattern, 4)
    matched = text.rlike(pattern)
    month_i = F.when(matched, month.cast("int"))
    day_ok = (day == "") | F.try_to_date(
        F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0")), "yyyy-MM-dd"
    ).isNotNull()
    return F.when(
        matched & month_i.between(1, 12) & day_ok,
        F.make_date(year.cast("int"), month_i, F.lit(1)),
    )


def months_since(time, event) -> Column:
    """Signed whole months from ``event`` to ``time`` (both month starts); null propagates."""
    t, e = _c(time), _c(event)
    return ((F.year(t) - F.year(e)) * 12 + F.month(t) - F.month(e)).cast("int")


def days_to_months(time, event, width: int = 30) -> Column:
    """Event time in ``width``-day units, rounded down: ``floor(days / width)``."""
    return F.floor(F.datediff(_c(time), _c(event)) / F.lit(width)).cast("int")


def round_half_even(col, scale: int = 0) -> Column:
    """Round with halves to even."""
    return F.bround(_c(col), scale)


def band_label(col, bands: Sequence[tuple[int, int, str]]) -> Column:
    """Label of the first inclusive ``(lo, hi, label)`` band holding the value, else null."""
    c = _c(col)
    expr = None
    for lo, hi, label in bands:
        cond = c.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr if expr is not None else F.lit(None).cast("string")
