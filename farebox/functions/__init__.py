"""Column-level functions: NULL handling, dates, labels and money."""

from farebox.functions.nulls import NULL_TOKENS, nan_as_null, nan_to_null, normalize_nulls, null_if_token
from farebox.functions.scalar import (
    LABEL_SEPARATOR,
    cents,
    dollars,
    exact_money_sum,
    parse_timestamp_ntz,
    pickup_day,
    pickup_month,
    ts_literal,
    zone_label,
)

__all__ = [
    "LABEL_SEPARATOR",
    "NULL_TOKENS",
    "cents",
    "dollars",
    "exact_money_sum",
    "nan_as_null",
    "nan_to_null",
    "normalize_nulls",
    "null_if_token",
    "parse_timestamp_ntz",
    "pickup_day",
    "pickup_month",
    "ts_literal",
    "zone_label",
]
