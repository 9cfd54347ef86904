"""The ads with the highest predicted rating per viewer, without viewers x ads.

A prediction is the product of the viewer's and the ad's factors, so it is at
most the product of their lengths.  Ads are compared longest first, a block at
a time.  A viewer is done as soon as the next ad is too short to reach the last
of the viewer's best ads.  The result is exact, ties included, and shows how many
ads each viewer was compared with.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.sources.sinks import persist_table

# Ads sent to every task at a time.
BLOCK_ADS = 50_000
VIEWERS_AT_ONCE = 256
# Ads compared in one step: few at first, as long as most viewers are not done.
FIRST_STEP, LARGEST_STEP = 64, 4096

STATE = """user_idx int, features array<float>, ads array<bigint>, ratings array<double>,
           compared bigint, done boolean"""


class _Best:
    """The best ``k`` ads of some viewers, as flat arrays sorted by viewer and place."""

    def __init__(self, rows: pa.RecordBatch, k: int):
        self.k, self.size = k, rows.num_rows
        lengths = rows.column(2).value_lengths().to_numpy(zero_copy_only=False)
        self.viewer = np.repeat(np.arange(self.size), lengths)
        self.ad = rows.column(2).flatten().to_numpy()
        self.rating = rows.column(3).flatten().to_numpy()
        self.least = np.full(self.size, -np.inf)
        self._find_least()

    def _find_least(self) -> None:
        full = np.bincount(self.viewer, minlength=self.size) == self.k
        self.least[full] = self.rating[np.searchsorted(self.viewer, np.flatnonzero(full)) + self.k - 1]

    def add(self, viewer: np.ndarray, ad: np.ndarray, rating: np.ndarray) -> None:
        viewer, ad, rating = (np.concatenate(pair) for pair in (
            (self.viewer, viewer), (self.ad, ad), (self.rating, rating)))
        order = np.lexsort((ad, -rating, viewer))
        viewer = viewer[order]
        kept = np.arange(len(viewer)) - np.searchsorted(viewer, viewer) < self.k
        self.viewer, self.ad, self.rating = viewer[kept], ad[order][kept], rating[order][kept]
        self._find_least()


def _compare(ids: np.ndarray, factors: np.ndarray, next_length: float | None, k: int):
    """Rows of STATE with their rated ads of the block, to rows of STATE after it."""
    lengths = np.sqrt((factors ** 2).sum(1))
    by_id = np.argsort(ids)

    def search(rows: pa.RecordBatch) -> pa.RecordBatch:
        best, rank = _Best(rows, k), factors.shape[1]
        viewers = rows.column(1).flatten().to_numpy().reshape(-1, rank).astype(float)
        reach = np.sqrt((viewers ** 2).sum(1)) * (1 + 1e-9)
        rated = np.repeat(np.arange(rows.num_rows),
                          rows.column(6).value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
        places = by_id[np.searchsorted(ids, rows.column(6).flatten().to_numpy(), sorter=by_id)]
        compared = rows.column(4).to_numpy().copy()
        start, step = 0, FIRST_STEP
        while start < len(ids):
            left = np.flatnonzero(reach * lengths[start] >= best.least)
            if not len(left):
                break
            end = min(start + step, len(ids))
            # Term by term, so that equal factors give equal products.
            products = sum(viewers[left, i, None] * factors[start:end, i] for i in range(rank))
            known = (places >= start) & (places < end) & np.isin(rated, left)
            products[np.searchsorted(left, rated[known]), places[known] - start] = -np.inf
            viewer, ad = np.nonzero((products >= best.least[left, None]) & (products > -np.inf))
            best.add(left[viewer], ids[start + ad], products[viewer, ad])
            compared[left] += end - start
            start, step = end, min(2 * step, LARGEST_STEP)
        ends = np.searchsorted(best.viewer, np.arange(rows.num_rows + 1)).astype(np.int32)
        done = (np.full(rows.num_rows, True) if next_length is None
                else reach * next_length < best.least)
        return pa.RecordBatch.from_arrays([
            rows.column(0), rows.column(1), pa.ListArray.from_arrays(ends, pa.array(best.ad)),
            pa.ListArray.from_arrays(ends, pa.array(best.rating)), pa.array(compared),
            pa.array(done)], names=["user_idx", "features", "ads", "ratings", "compared", "done"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, VIEWERS_AT_ONCE):
                yield search(batch.slice(first, VIEWERS_AT_ONCE))
    return run


def best_unrated_ads(users: DataFrame, ads: DataFrame, ratings: DataFrame, k: int = 12,
                     block_ads: int = BLOCK_ADS) -> DataFrame:
    """(user_idx, rank, ad_id, rating, compared): each viewer's ``k`` unrated ads with
    the highest product of factors, ties by smaller id; all of them when fewer.

    ``users`` are (user_idx, features), ``ads`` (ad_id, features), and ``ratings``
    (user_idx, ad_id) name the ads to leave out.  ``compared`` counts the ads that
    the viewer's factors were multiplied with.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = users.sparkSession
    length = F.expr("sqrt(aggregate(features, 0D, (s, x) -> s + double(x) * double(x)))")
    by_length = persist_table(spark, "ads-by-length", ads.select("ad_id", "features",
                                                                 length.alias("length")))
    rated = persist_table(spark, "rated-ads", ratings.select("user_idx", "ad_id").distinct()
                          .join(by_length.select("ad_id", "length"), "ad_id"))
    left = users.select("user_idx", "features", F.expr("cast(array() as array<bigint>)").alias("ads"),
                        F.expr("cast(array() as array<double>)").alias("ratings"),
                        F.lit(0).cast("bigint").alias("compared"), F.lit(False).alias("done"))
    finished, after = [], F.lit(True)
    while True:
        rows = (by_length.where(after).orderBy(F.col("length").desc(), "ad_id")
                .limit(block_ads + 1).collect())
        if not rows:
            break
        block, following = rows[:block_ads], rows[block_ads:]
        last = block[-1]
        later = (F.col("length") < last["length"]) | ((F.col("length") == last["length"])
                                                      & (F.col("ad_id") > last["ad_id"]))
        known = rated.where(after & ~later).groupBy("user_idx").agg(F.collect_list("ad_id").alias("rated"))
        run = _compare(np.array([r["ad_id"] for r in block]),
                       np.array([r["features"] for r in block], float),
                       following[0]["length"] if following else None, k)
        state = persist_table(spark, "best-ads", left.join(known, "user_idx", "left").select(
            *left.columns, "rated").mapInArrow(run, STATE))
        finished.append(state.where("done"))
        left, after = state.where("not done"), later
        if not following or left.isEmpty():
            break
    if not finished:
        return spark.createDataFrame([], "user_idx int, rank int, ad_id bigint, rating double, "
                                         "compared bigint")
    found = finished[0]
    for part in finished[1:]:
        found = found.unionByName(part)
    return (found.select("user_idx", F.posexplode(F.arrays_zip("ads", "ratings")), "compared")
            .select("user_idx", (F.col("pos") + 1).alias("rank"), F.col("col.ads").alias("ad_id"),
                    F.col("col.ratings").alias("rating"), "compared"))
