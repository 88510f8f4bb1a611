"""Scalar column expressions used by the feature-table jobs.

All helpers return built-in Spark expressions, so they take part in whole-stage
code generation. Dates are derived arithmetically from epoch values, which
makes them independent of the session time zone.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_MS_PER_DAY = 86_400_000
_US_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 only; tabs and inner spaces stay."""
    return F.trim(_col(c))


def epoch_ms_to_date(c: Column | str) -> Column:
    """UTC calendar date of an epoch-millisecond value (floor, so -1 ms is 1969-12-31)."""
    return F.date_from_unix_date(F.floor(_col(c) / F.lit(_MS_PER_DAY)).cast("int"))


def timestamp_to_date(c: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(c)) / F.lit(_US_PER_DAY)).cast("int"))


def sentinel_to_null(c: Column | str, sentinel: int) -> Column:
    """NULL where the value equals the source's "no date" marker."""
    return F.nullif(_col(c), F.lit(sentinel))


def age_years(birth: Column | str, as_of: dt.date) -> Column:
    """Whole years from a birth date to `as_of`, counted as days / 365 truncated."""
    days = F.datediff(F.lit(as_of), _col(birth))
    return F.when(days.isNotNull(), (days / F.lit(365)).cast("int"))


def presence_flag(c: Column | str) -> Column:
    """1 when the value is present (empty text counts), else 0."""
    return _col(c).isNotNull().cast("int")


def classify_codes(c: Column | str, taxonomy: Iterable[tuple[str, Iterable[str]]], default: str = "") -> Column:
    """Map a stripped code to the first category whose list holds it, else `default`."""
    code = strip_spaces(c)
    expr = None
    for category, codes in taxonomy:
        cond = code.isin(list(codes))
        expr = F.when(cond, F.lit(category)) if expr is None else expr.when(cond, F.lit(category))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def date_key(year: Column | str, month: Column | str, day: Column | str) -> Column:
    """yyyyMMdd integer from date parts."""
    return _col(year) * 10000 + _col(month) * 100 + _col(day)


def date_to_int(c: Column | str) -> Column:
    """yyyyMMdd integer of a date; NULL stays NULL."""
    d = _col(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def zero_fill(c: Column | str) -> Column:
    """Replace a missing count by 0."""
    return F.coalesce(_col(c), F.lit(0))
