"""Column expressions shared by the operators."""

from clickwise.functions.columns import (
    click_flag,
    display_hash,
    hash_below,
    is_click,
    smoothed_ctr_expr,
    utc_date,
    valid_impression,
)

__all__ = [
    "click_flag",
    "display_hash",
    "hash_below",
    "is_click",
    "smoothed_ctr_expr",
    "utc_date",
    "valid_impression",
]
