"""Column expressions: the display hash, click and validity tests, CTR.

All of them are built-in Spark SQL expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A display's hash is read from 8 hex digits, so it lies in [0, 2**32).
HASH_RANGE = 2 ** 32


def display_hash(salt: str, seed: int, key: str | Column = "display_id") -> Column:
    """The first 8 hex digits of md5('<salt>:<seed>:<key>') as an integer.

    It depends only on the key, salt and seed, so a sample or split drawn
    with it has the same members on every cluster layout and on every
    recomputation of a lost partition.
    """
    key_col = F.col(key) if isinstance(key, str) else key
    text = F.concat(F.lit(f"{salt}:{seed}:"), key_col.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def hash_below(salt: str, seed: int, fraction: float,
               key: str | Column = "display_id") -> Column:
    """True when the key's hash falls in the lowest ``fraction`` of its range."""
    return display_hash(salt, seed, key) < F.lit(float(fraction) * HASH_RANGE)


def is_click(column: str = "clicked") -> Column:
    """Only ``clicked = 1`` is a click; NULL and other values are not."""
    return F.coalesce(F.col(column) == 1, F.lit(False))


def click_flag(column: str = "clicked") -> Column:
    """1 for a click, else 0, for sums."""
    return is_click(column).cast("int")


def valid_impression() -> Column:
    """A usable impression names both its display and its ad."""
    return F.col("display_id").isNotNull() & F.col("ad_id").isNotNull()


def smoothed_ctr_expr(clicks: str | Column, views: str | Column, reg: float) -> Column:
    """clicks / (views + reg): shrinks the rate of rarely shown ads toward 0."""
    clicks_col = F.col(clicks) if isinstance(clicks, str) else clicks
    views_col = F.col(views) if isinstance(views, str) else views
    return clicks_col.cast("double") / (views_col.cast("double") + F.lit(float(reg)))


def utc_date(column: str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(
        F.floor(F.unix_micros(F.col(column)) / micros_per_day).cast("int"))
