"""A shuffle of 0 .. n-1 per key, computed number by number."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDS = 6


def permutation_sides(size: int) -> tuple[int, int]:
    """Two sides of similar length whose product is ``size`` or little more."""
    longest = max(math.isqrt(size), 1)
    left = min(range(longest, max(longest // 2, 1) - 1, -1), key=lambda side: -size % side)
    return left, max(-(-size // left), 1)


def keyed_permutation(number: Column, sides: tuple[int, int], *key: Column) -> Column:
    """``number``'s place in the order that ``key`` gives to 0 .. left * right - 1.

    A Feistel network: each half of the number is shifted in turn by a hash of
    the other half and the key, so different numbers get different places.
    """
    def shift(half: Column, other: Column, size: int, turn: Column) -> Column:
        return F.pmod(half + F.pmod(F.xxhash64(other, turn, *key), F.lit(size)), F.lit(size))

    def step(halves: Column, turn: Column) -> Column:
        left = F.when(turn % 2 == 0, shift(halves["a"], halves["b"], sides[0], turn))
        right = F.when(turn % 2 == 1, shift(halves["b"], halves["a"], sides[1], turn))
        return F.struct(F.coalesce(left, halves["a"]).alias("a"),
                        F.coalesce(right, halves["b"]).alias("b"))

    number, width = number.cast("bigint"), F.lit(sides[1]).cast("bigint")
    inside = F.pmod(number, width)
    start = F.struct(((number - inside) / width).cast("bigint").alias("a"), inside.alias("b"))
    mixed = F.aggregate(F.array(*[F.lit(turn) for turn in range(ROUNDS)]), start, step)
    return mixed["a"] * width + mixed["b"]
