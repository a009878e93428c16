"""Column functions shared by the jobs.

All of these build Catalyst expressions, so they run inside whole-stage
code generation on the executors; none calls back into Python.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# Outer white space in the Unicode sense (tabs, newlines, no-break spaces ...).
_OUTER_SPACE = r"(?U)^\s+|\s+\z"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_text(c: Column | str) -> Column:
    """Strip outer Unicode white space and lower-case; inner white space stays."""
    return F.lower(F.regexp_replace(col_(c).cast("string"), _OUTER_SPACE, ""))


def subsystem_slug(c: Column | str) -> Column:
    """Public id of a subsystem name.

    Spaces and '/' become '_', '&' becomes 'and', then every character that
    is not a Unicode letter, Unicode digit or '_' is deleted.
    """
    replaced = F.replace(F.translate(col_(c), " /", "__"), F.lit("&"), F.lit("and"))
    return F.regexp_replace(replaced, r"[^\p{L}\p{N}_]", "")


def zero_if_missing(c: Column | str) -> Column:
    """Null and NaN count as 0; every other value, negatives included, is kept."""
    c = col_(c)
    return F.when(c.isNull() | F.isnan(c), F.lit(0.0)).otherwise(c)


def nan_to_null(c: Column | str) -> Column:
    c = col_(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def whole_days(start: Column | str, end: Column | str) -> Column:
    """Whole days elapsed from ``start`` to ``end``, floored (negative spans floor down)."""
    micros = F.timestamp_diff("MICROSECOND", col_(start), col_(end))
    return F.floor(micros / F.lit(float(MICROS_PER_DAY)))


def month_start(c: Column | str) -> Column:
    """Midnight of the first day of the month, without a time zone."""
    return F.date_trunc("month", col_(c)).cast("timestamp_ntz")


def strict_ymd(c: Column | str) -> Column:
    """Parse 'yyyy-M-d' text that names a real calendar date; anything else is null.

    The whole text must be a four-digit year, '-', a one- or two-digit month,
    '-', a one- or two-digit day. Spaces, times and other layouts are invalid.
    """
    c = col_(c)
    shaped = c.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$") & (F.substring(c, 1, 4) != "0000")
    return F.when(shaped, F.try_to_date(c, "yyyy-M-d"))


def month_span(start: Column | str, end: Column | str) -> Column:
    """12 x year difference + month difference; the day of month is ignored."""
    start, end = col_(start), col_(end)
    return (F.year(end) - F.year(start)) * 12 + (F.month(end) - F.month(start))


def age_group(c: Column | str) -> Column:
    """Age band code: 0 for (0, 24], 1 for (24, 48], 2 for (48, 72], 3 for (72, 96],
    4 for (96, 200]; -1 for anything else, zero, negatives and null included."""
    c = col_(c)
    bands = [(24, 0), (48, 1), (72, 2), (96, 3), (200, 4)]
    expr = F.when(c.isNull() | (c <= 0) | (c > 200), F.lit(-1))
    for upper, code in bands:
        expr = expr.when(c <= upper, F.lit(code))
    return expr.otherwise(F.lit(-1)).cast("int")


def reliability(count: Column | str) -> Column:
    """Forecast reliability by all rows of a series: >= 30 reliable, >= 10 limited."""
    n = col_(count)
    return F.when(n >= 30, "reliable").when(n >= 10, "limited").otherwise("unreliable")


def sequence_adequacy(train_samples: Column | str) -> Column:
    """Sequence-model grade by training sequences: < 30 unreliable, < 50 limited."""
    n = col_(train_samples)
    return F.when(n < 30, "unreliable").when(n < 50, "limited").otherwise("adequate")


def data_note(tree_train_rows: Column | str) -> Column:
    """Low-data note by tree training rows: < 10 tiny, < 30 low, else normal; null stays null."""
    n = col_(tree_train_rows)
    return F.when(n.isNull(), F.lit(None).cast("string")).when(n < 10, "tiny").when(n < 30, "low").otherwise("normal")


def month_sin(month: Column | str) -> Column:
    return F.sin(F.lit(2 * math.pi) * col_(month) / 12.0)


def month_cos(month: Column | str) -> Column:
    return F.cos(F.lit(2 * math.pi) * col_(month) / 12.0)
