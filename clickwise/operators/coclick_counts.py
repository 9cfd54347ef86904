"""Counting the common viewers of a block's ads with all other ads, inside tasks.

Python workers load this module, so it needs neither sessions nor Spark ML.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

# Pairs of ads that are counted at once; an ad with more pairs is counted alone.
PAIRS_AT_ONCE = 2_000_000

FOUND = "ad_id bigint, size int, neighbor_id bigint, neighbor_size int, common int"


def _numbers(table: pa.Table, column: str) -> tuple[np.ndarray, np.ndarray]:
    """The numbers in all lists of a column, and the length of each list."""
    lists = pa.concat_arrays(table[column].chunks)
    return lists.flatten().to_numpy(zero_copy_only=False), lists.value_lengths().to_numpy().astype(np.int64)


def _nearest(ads: np.ndarray, neighbors: np.ndarray, common: np.ndarray, sizes: np.ndarray,
             n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each ad's ``n`` neighbours of highest similarity, ties by the smaller neighbour."""
    similarity = common / (sizes[ads] + sizes[neighbors] - common)
    order = np.lexsort((neighbors, -similarity, ads))
    sorted_ads = ads[order]
    kept = order[:n] if len(order) <= n else np.concatenate(
        [order[:n], order[n:][sorted_ads[n:] != sorted_ads[:-n]]])
    return ads[kept], neighbors[kept], common[kept]


def nearest_in_block(n: int, popular: list[int]) -> Callable[[pa.Table], pa.Table]:
    """A function from a block's viewers to the nearest neighbours of its ads.

    A viewer's row has ``own``, the clicked ads of this block, and ``ads``, ``sizes``
    and ``cores`` of all clicked ads.  The ``popular`` ads are in no block; their
    nearest neighbours among the block's ads are found too.
    """
    def run(viewers: pa.Table) -> pa.Table:
        listed, lengths = _numbers(viewers, "ads")
        ids, first, codes = np.unique(listed, return_index=True, return_inverse=True)
        sizes, cores = (_numbers(viewers, column)[0][first].astype(np.int64) for column in ("sizes", "cores"))
        is_popular = np.isin(ids, popular)
        starts = np.cumsum(lengths) - lengths

        own, owned = _numbers(viewers, "own")
        own, viewer = np.searchsorted(ids, own), np.repeat(np.arange(len(owned)), owned)
        order = np.argsort(own, kind="stable")
        own, viewer = own[order], viewer[order]
        # Up to the last click of each ad: clicks, and pairs with the viewers' other ads.
        clicks = np.append(np.flatnonzero(np.diff(own)), len(own) - 1) + 1
        pairs = np.cumsum(lengths[viewer])[clicks - 1]

        found, turned, ad, low, done = [], [], 0, 0, 0
        while ad < len(clicks):
            ad = max(int(np.searchsorted(pairs, done + PAIRS_AT_ONCE, "right")), ad + 1)
            some = lengths[viewer[low:clicks[ad - 1]]]
            shift = starts[viewer[low:clicks[ad - 1]]] - (np.cumsum(some) - some)
            others = codes[np.arange(some.sum()) + np.repeat(shift, some)]
            both = np.repeat(own[low:clicks[ad - 1]] * len(ids), some) + others
            low, done = clicks[ad - 1], pairs[ad - 1]
            both, common = np.unique(both, return_counts=True)
            ads, neighbors = np.divmod(both, len(ids))
            common = common + np.bitwise_count(cores[ads] & cores[neighbors])
            found.append(_nearest(*(x[ads != neighbors] for x in (ads, neighbors, common)), sizes, n))
            turned.append([x[is_popular[neighbors]] for x in (neighbors, ads, common)])
        found.append(_nearest(*map(np.concatenate, zip(*turned)), sizes, n))
        ads, neighbors, common = map(np.concatenate, zip(*found))
        return pa.table({"ad_id": ids[ads], "size": sizes[ads].astype(np.int32), "neighbor_id": ids[neighbors],
                         "neighbor_size": sizes[neighbors].astype(np.int32), "common": common.astype(np.int32)})
    return run
