"""Scalar column functions used across the jobs."""

from riverbank.functions.columns import as_col
from riverbank.functions.documents import is_json_array, is_json_object, is_valid_json, json_document, json_field
from riverbank.functions.scalars import (
    batch_label,
    conditional_label,
    day_difference,
    default_value,
    format_timestamp,
    hour_start,
    item_total,
    load_timestamp,
    month_start,
    parse_date,
    parse_timestamp,
    round_half_up_ratio,
    safe_average,
    to_money,
    trim_whitespace,
    utc_date,
)

__all__ = [
    "as_col",
    "batch_label",
    "conditional_label",
    "day_difference",
    "default_value",
    "format_timestamp",
    "hour_start",
    "is_json_array",
    "is_json_object",
    "is_valid_json",
    "item_total",
    "json_document",
    "json_field",
    "load_timestamp",
    "month_start",
    "parse_date",
    "parse_timestamp",
    "round_half_up_ratio",
    "safe_average",
    "to_money",
    "trim_whitespace",
    "utc_date",
]
