"""Reproducible display sampling and the train / validation split.

A display is the unit of sampling and of the split: all rows of a display
land on the same side.  Membership is a threshold on a salted md5 hash of
the display id (see ``clickwise.functions.display_hash``), evaluated row by
row, so the split needs no shuffle, no key list on the driver and no join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.functions import hash_below, valid_impression

SAMPLE_SALT = "sample"
SPLIT_SALT = "split"
DEFAULT_SEED = 123


def valid_rows(impressions: DataFrame) -> DataFrame:
    """Impressions that name both a display and an ad."""
    return impressions.where(valid_impression())


def in_sample(portion: float, seed: int = DEFAULT_SEED) -> F.Column:
    """Predicate: the row's display is in the sample of ``portion``."""
    if portion >= 1.0:
        return F.lit(True)
    return hash_below(SAMPLE_SALT, seed, portion)


def in_holdout(fraction: float, seed: int = DEFAULT_SEED) -> F.Column:
    """Predicate: the row's display is held out for validation."""
    return hash_below(SPLIT_SALT, seed, fraction)


def _check_fractions(portion: float, fraction: float) -> None:
    if not 0.0 <= portion <= 1.0 or not 0.0 <= fraction <= 1.0:
        raise ValueError("portion and fraction must lie in [0, 1]")


def sampled_rows(impressions: DataFrame, portion: float = 1.0,
                 seed: int = DEFAULT_SEED) -> DataFrame:
    """Valid impressions of the sampled displays."""
    _check_fractions(portion, 0.0)
    return valid_rows(impressions).where(in_sample(portion, seed))


def assign_split(impressions: DataFrame, portion: float = 1.0, fraction: float = 0.2,
                 seed: int = DEFAULT_SEED) -> DataFrame:
    """Valid rows of sampled displays with ``split`` = 'train' or 'valid'."""
    _check_fractions(portion, fraction)
    return (sampled_rows(impressions, portion, seed)
            .withColumn("split", F.when(in_holdout(fraction, seed), "valid")
                        .otherwise("train")))


def split_train_valid(impressions: DataFrame, portion: float = 1.0,
                      fraction: float = 0.2,
                      seed: int = DEFAULT_SEED) -> tuple[DataFrame, DataFrame]:
    """Training and validation rows; no display is cut or on both sides."""
    _check_fractions(portion, fraction)
    rows = sampled_rows(impressions, portion, seed)
    holdout = in_holdout(fraction, seed)
    return rows.where(~holdout), rows.where(holdout)


def sample_displays(impressions: DataFrame, portion: float = 0.25,
                    seed: int = DEFAULT_SEED) -> DataFrame:
    """Distinct non-NULL displays in the sample of ``portion``."""
    _check_fractions(portion, 0.0)
    return (impressions.select("display_id")
            .where(F.col("display_id").isNotNull() & in_sample(portion, seed))
            .distinct())


def holdout_displays(impressions: DataFrame, portion: float = 0.25, fraction: float = 0.2,
                     seed: int = DEFAULT_SEED) -> DataFrame:
    """Sampled displays that are held out for validation."""
    return sample_displays(impressions, portion, seed).where(in_holdout(fraction, seed))


def train_display_keys(impressions: DataFrame, portion: float = 0.25, fraction: float = 0.2,
                       seed: int = DEFAULT_SEED) -> DataFrame:
    """Sampled displays that are not held out: the training display keys."""
    return sample_displays(impressions, portion, seed).where(~in_holdout(fraction, seed))


def restrict_to_displays(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows whose display is in a key table (a semi join: keys never
    duplicate rows, and a NULL key matches nothing)."""
    return rows.join(keys.select("display_id"), "display_id", "left_semi")


def exclude_displays(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows whose display is not in a key table (an anti join: a NULL key
    in the table removes nothing, unlike NOT IN)."""
    return rows.join(keys.select("display_id").where(F.col("display_id").isNotNull()),
                     "display_id", "left_anti")
