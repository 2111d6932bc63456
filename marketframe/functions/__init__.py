"""Column expressions: percentage change, directions, labels and text formats."""

from marketframe.functions.expressions import (
    MONTH_LABELS,
    all_not_null,
    any_null,
    daily_direction,
    date_parts,
    days_between,
    format_pair_line,
    nulls_for,
    pair_label,
    pct_change,
    plain_decimal_text,
    round_places,
    short_decimal_text,
    strip_commas,
    up_run_length,
    within_threshold,
)

__all__ = [
    "MONTH_LABELS",
    "all_not_null",
    "any_null",
    "daily_direction",
    "date_parts",
    "days_between",
    "format_pair_line",
    "nulls_for",
    "pair_label",
    "pct_change",
    "plain_decimal_text",
    "round_places",
    "short_decimal_text",
    "strip_commas",
    "up_run_length",
    "within_threshold",
]
