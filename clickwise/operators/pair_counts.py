"""Adding up pairs of advertisers and publishers in tables of fixed size, inside tasks.

Python workers load this module, so it needs neither sessions nor Spark ML.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

# Pairs that are added up at once, and advertisers whose best pairs are chosen at once.
PAIRS_AT_ONCE, CHOSEN_AT_ONCE = 2_000_000, 256
# Excesses closer than this may be equal after rounding to 6 decimals.
SLACK = 2e-6
# Of the type of the counts: numpy adds other types up 25 times more slowly.
ONE = np.int32(1)

FOUND = "advertiser int, publisher int, common bigint"


def _numbers(lists: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The numbers in all lists, and where each list starts and how long it is."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    values = lists.values.to_numpy(zero_copy_only=False)
    return values, offsets[:-1], np.diff(offsets)


def _add_pairs(counts: np.ndarray, advertisers: pa.Array, publishers: pa.Array) -> None:
    """Count every pair of an advertiser and a publisher from lists of the same viewer."""
    clicked, first, length = _numbers(advertisers)
    clicked = clicked[first[0]:first[-1] + length[-1]].astype(np.int64)
    read, starts, lengths = _numbers(publishers)
    viewer = np.repeat(np.arange(len(length)), length)
    pairs = lengths[viewer]
    ends = np.cumsum(pairs)
    low = 0
    while low < len(clicked):
        done = ends[low - 1] if low else 0
        high = max(int(np.searchsorted(ends, done + PAIRS_AT_ONCE, "right")), low + 1)
        some = pairs[low:high]
        shift = starts[viewer[low:high]] - (ends[low:high] - some - done)
        at = np.arange(ends[high - 1] - done) + np.repeat(shift, some)
        np.add.at(counts.reshape(-1), np.repeat(clicked[low:high] * counts.shape[1], some) + read[at], ONE)
        low = high


def _best_pairs(counts: np.ndarray, audience: np.ndarray, known: np.ndarray, readers: int,
                n: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Each advertiser's ``n`` publishers of the block with the highest excess, and ties."""
    for low in range(0, len(counts), CHOSEN_AT_ONCE):
        common = counts[low:low + CHOSEN_AT_ONCE]
        excess = common - audience[low:low + CHOSEN_AT_ONCE, None] * (known / readers)
        keep = excess > 0
        if excess.shape[1] > n:
            last = np.partition(excess, -n, axis=1)[:, -n]
            keep &= excess >= last[:, None] - SLACK
        rows, columns = np.nonzero(keep)
        yield rows + low, columns, common[rows, columns]


def count_blocks(shape: tuple[int, int], across: int, readers: int, n: int) -> Callable:
    """A function over rows sorted by ``block`` that yields the best pairs of each block.

    Rows with ``totals`` give the sizes of the audiences of the block's advertisers,
    or the readers of its publishers; all others are a viewer's two lists.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, counts, audience, known = None, None, None, None

        def found() -> Iterator[pa.RecordBatch]:
            if block is None:
                return
            down, right = divmod(block, across)
            for rows, columns, common in _best_pairs(counts, audience, known, readers, n):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows + down * shape[0], pa.int32()),
                     pa.array(columns + right * shape[1], pa.int32()), pa.array(common, pa.int64())],
                    ["advertiser", "publisher", "common"])
        for batch in batches:
            blocks = batch.column("block").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(blocks)]
            for low, high in zip(cuts[:-1], cuts[1:]):
                if low == high:
                    continue
                if blocks[low] != block:
                    yield from found()
                    block, counts = int(blocks[low]), np.zeros(shape, np.int32)
                    audience, known = np.zeros(shape[0]), np.zeros(shape[1])
                part = batch.slice(low, high - low)
                totals = part.column("totals").is_valid().to_numpy(zero_copy_only=False)
                for row in part.filter(pa.array(totals)).to_pylist():
                    side, members = (audience, row["advertisers"]) if row["advertisers"] else (known, row["publishers"])
                    side[members] = row["totals"]
                viewers = part.filter(pa.array(~totals))
                if viewers.num_rows:
                    _add_pairs(counts, viewers.column("advertisers"), viewers.column("publishers"))
        yield from found()
    return run
