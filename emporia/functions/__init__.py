"""Column expressions: text cleaning, time parsing, money and quality flags."""

from emporia.functions.measures import MONEY, flags, is_valid, money, safe_ratio, sum_money
from emporia.functions.text import (
    blank_to_null,
    clean_place,
    clean_state,
    collapse_spaces,
    is_five_digits,
    normalize_event_type,
    review_text,
    sanitize_name,
    sanitize_names,
    strip_accents,
)
from emporia.functions.timefmt import (
    date_key,
    epoch_millis_to_ts,
    parse_event_time,
    parse_further_event_time,
    seconds_between,
    whole_seconds_between,
    year_month,
)

__all__ = [
    "MONEY", "flags", "is_valid", "money", "safe_ratio", "sum_money",
    "blank_to_null", "clean_place", "clean_state", "collapse_spaces", "is_five_digits",
    "normalize_event_type", "review_text", "sanitize_name", "sanitize_names", "strip_accents",
    "date_key", "epoch_millis_to_ts", "parse_event_time", "parse_further_event_time", "seconds_between",
    "whole_seconds_between", "year_month",
]
