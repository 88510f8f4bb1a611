"""Column-level helpers: pure `Column -> Column` expressions that stay JVM-side."""

from omnicx.functions.columns import (
    age_years,
    classify_codes,
    date_key,
    date_to_int,
    epoch_ms_to_date,
    presence_flag,
    sentinel_to_null,
    strip_spaces,
    timestamp_to_date,
    zero_fill,
)

__all__ = [
    "age_years", "classify_codes", "date_key", "date_to_int", "epoch_ms_to_date",
    "presence_flag", "sentinel_to_null", "strip_spaces", "timestamp_to_date", "zero_fill",
]
