"""How strongly to smooth click rates, learned from the log itself.

The ads' click rates are taken to follow a beta distribution with parameters
alpha and beta; an ad with v views and c clicks then has the expected rate
(c + alpha) / (v + alpha + beta).  The likeliest alpha and beta follow from how
many ads have c clicks, v - c other views and v views.  Each of these three
tables has one row per distinct count.  Different counts add up to the rows of
the log at most, so there are fewer than the square root of twice the rows,
and the tables are small enough for the driver at any size of log.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LARGEST_WEIGHT = 1e12
GOLDEN = (math.sqrt(5) - 1) / 2


def _log_rising(start: float, counts: np.ndarray) -> np.ndarray:
    """ln of start * (start + 1) * ... with ``counts`` factors, exact to rounding
    for tiny and huge starts."""
    shift = np.arange(10)
    small = np.log((start + shift) / (start + counts[:, None] + shift)).sum(1)
    start = start + 10
    end = start + counts

    def rest(x):
        return 1 / (12 * x) - 1 / (360 * x ** 3) + 1 / (1260 * x ** 5)

    return (small + counts * math.log(start) + (end - 0.5) * np.log1p(counts / start) - counts
            + rest(end) - rest(start))


def _highest(function, low: float, high: float, steps: int) -> float:
    """Where a function with one peak is highest, by golden-section search."""
    a, b = high - GOLDEN * (high - low), low + GOLDEN * (high - low)
    at_a, at_b = function(a), function(b)
    for _ in range(steps):
        if at_a >= at_b:
            high, b, at_b = b, a, at_a
            a = high - GOLDEN * (high - low)
            at_a = function(a)
        else:
            low, a, at_a = a, b, at_b
            b = low + GOLDEN * (high - low)
            at_b = function(b)
    return (low + high) / 2


def _histogram(counts: DataFrame, value: F.Column) -> tuple[np.ndarray, np.ndarray]:
    rows = counts.groupBy(value.alias("value")).agg(F.count(F.lit(1)).alias("ads")).collect()
    return np.array([r["value"] for r in rows], float), np.array([r["ads"] for r in rows], float)


def fit_click_rates(counts: DataFrame) -> tuple[int, float, float, float] | None:
    """(ads, alpha, beta, log-likelihood) for (views, clicks) per ad; None without ads."""
    tables = [_histogram(counts, value) for value in (
        F.col("clicks"), F.col("views") - F.col("clicks"), F.col("views"))]
    if not len(tables[0][0]):
        return None

    def likelihood(alpha: float, beta: float) -> float:
        parts = [ads @ _log_rising(start, values)
                 for start, (values, ads) in zip((alpha, beta, alpha + beta), tables)]
        return float(parts[0] + parts[1] - parts[2])

    def split(weight: float, balance: float) -> tuple[float, float]:
        share = 1 / (1 + math.exp(-balance))
        return weight * share, weight / (1 + math.exp(balance))

    # For a given alpha + beta the likelihood has one peak in their balance.
    def best_balance(log_weight: float, steps: int = 45) -> float:
        weight = math.exp(log_weight)
        return _highest(lambda balance: likelihood(*split(weight, balance)), -35, 35, steps)

    def profile(log_weight: float) -> float:
        return likelihood(*split(math.exp(log_weight), best_balance(log_weight)))

    grid = np.linspace(math.log(1e-6), math.log(LARGEST_WEIGHT), 43)
    top = int(np.argmax([profile(x) for x in grid]))
    log_weight = _highest(profile, grid[max(top - 1, 0)], grid[min(top + 1, len(grid) - 1)], 30)
    alpha, beta = split(math.exp(log_weight), best_balance(log_weight, 60))
    return int(tables[0][1].sum()), alpha, beta, likelihood(alpha, beta)
