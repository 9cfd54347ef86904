"""Joins that spread hot keys over many tasks.

A sort-merge join sends every row of one key to one task, so a key that
holds a large share of the rows (a hot ad, a robot viewer) makes one task
do that share of the work.  Adaptive execution splits such partitions
only when both join sides come straight from a shuffle, which is not the
case when one side is an aggregate.  ``salted_join`` handles hot keys
explicitly:

* ``hot_keys`` takes the ceil(1 / share) most frequent key values from
  one partially aggregated count.  Every value holding more than
  ``share`` of the rows is among them (at most 1 / share values can), and
  the table is small by construction and safe to broadcast.
* Rows of the large side with a hot key get a salt, a hash of other
  columns modulo ``buckets``; all other rows get salt 0.
* Rows of the small side with a hot key are repeated once per salt.

The join on (keys, salt) then sends each hot key to ``buckets`` tasks.
The salt is a hash of the row's own columns, so a recomputed partition
gets the same salts.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_SHARE = 0.001
DEFAULT_BUCKETS = 32
SALT = "_salt"
HOT = "_hot"


def hot_keys_from_counts(counts: DataFrame, keys: list[str], count_column: str,
                         share: float = DEFAULT_SHARE) -> DataFrame:
    """The ceil(1/share) most frequent keys of a table of per-key counts:
    a superset of the keys holding more than ``share`` of the rows."""
    if not 0 < share < 1:
        raise ValueError("share must lie in (0, 1)")
    return (counts.orderBy(F.col(count_column).desc(), *keys).limit(math.ceil(1 / share))
            .select(*keys))


def hot_keys(rows: DataFrame, keys: list[str], share: float = DEFAULT_SHARE) -> DataFrame:
    """``hot_keys_from_counts`` over one partially aggregated count of rows."""
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return hot_keys_from_counts(counts, keys, "_n", share)


def salted_join(large: DataFrame, small: DataFrame, keys: list[str], how: str = "inner",
                salt_columns: list[str] | None = None, share: float = DEFAULT_SHARE,
                buckets: int = DEFAULT_BUCKETS, hot: DataFrame | None = None) -> DataFrame:
    """``large.join(small, keys, how)`` with the hot keys of ``large`` spread
    over ``buckets`` tasks.  ``how`` is 'inner' or 'left'; ``salt_columns``
    (default: every column of ``large``) choose the salt of a row.  ``hot``
    may give the hot keys (a table of at most a bounded number of keys)
    when they are known from an earlier count."""
    if how not in ("inner", "left"):
        raise ValueError("salted joins keep the large side: use 'inner' or 'left'")
    hot_table = hot if hot is not None else hot_keys(large, keys, share)
    hot = F.broadcast(hot_table.select(*keys).withColumn(HOT, F.lit(True)))
    columns = salt_columns or large.columns
    salted_large = (large.join(hot, keys, "left")
                    .withColumn(SALT, F.when(F.col(HOT), F.pmod(F.xxhash64(*columns),
                                                                F.lit(buckets)))
                                .otherwise(F.lit(0)).cast("int"))
                    .drop(HOT))
    all_salts = F.array(*[F.lit(i) for i in range(buckets)])
    repeated_small = (small.join(hot, keys, "left")
                      .withColumn(SALT, F.explode(F.when(F.col(HOT), all_salts)
                                                  .otherwise(F.array(F.lit(0)))))
                      .drop(HOT))
    return salted_large.join(repeated_small, [*keys, SALT], how).drop(SALT)
