"""Matrix factorisation of viewer x ad clicks and the per-ad mean rating.

Every training click whose display has a known viewer is a rating of 1.0
for (viewer, ad); repeated click rows give repeated ratings.  Spark ML's
ALS fits explicit-feedback factors to those ratings.  ALS wants 32-bit
integer ids, so viewers and ads are first numbered densely.

The per-ad score is the mean of the completed viewer x ad matrix: the
observed 1.0 ratings plus a prediction for every viewer with factors who
did not rate the ad.  It is computed without the grid.  With N viewers
with factors, S the sum of their factor vectors, v the ad's factor, c its
rating rows and D its d distinct raters:

    score = (c + S.v - sum over u in D of u.v) / (c + N - d)

which needs one aggregate over the distinct (viewer, ad) rating pairs and
one join, instead of viewers x ads predictions.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwise.functions import is_click
from clickwise.operators.reports import unique_displays
from clickwise.operators.skew import salted_join

DEFAULT_BUCKETS = 1024


def dense_index(keys: DataFrame, key: str, index: str,
                buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Number the distinct values of ``key`` 0 .. n-1 as ``index`` (int).

    Values are spread over hash buckets; each bucket is numbered by value
    and shifted by the sizes of the buckets before it.  The per-bucket
    sizes are one small table (at most ``buckets`` rows), so no step puts
    all values in one partition, and recomputing a lost partition gives
    the same numbers.
    """
    distinct = (keys.select(key).where(F.col(key).isNotNull()).distinct()
                .withColumn("_bucket", F.pmod(F.xxhash64(key), F.lit(buckets))))
    sizes = distinct.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket",
                           F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_bucket").orderBy(key)
    numbered = distinct.withColumn("_rn", F.row_number().over(within) - 1)
    return (numbered.join(F.broadcast(offsets), "_bucket")
            .select(key, (F.col("_offset") + F.col("_rn")).cast("int").alias(index)))


def training_viewers(train: DataFrame, display_log: DataFrame) -> DataFrame:
    """(display_id, uuid) of training displays with a known viewer."""
    displays = train.select("display_id").distinct()
    viewers = (unique_displays(display_log).where(F.col("uuid").isNotNull())
               .select("display_id", "uuid"))
    return viewers.join(displays, "display_id", "left_semi")


def user_index(train: DataFrame, display_log: DataFrame,
               buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """(uuid, user_idx): the viewers of training displays numbered 0 .. n-1."""
    return dense_index(training_viewers(train, display_log), "uuid", "user_idx", buckets)


def user_ad_clicks(train: DataFrame, display_log: DataFrame) -> DataFrame:
    """(uuid, ad_id, display_id) of every training click with a known viewer."""
    clicks = train.where(is_click()).select("display_id", "ad_id")
    viewers = (unique_displays(display_log).where(F.col("uuid").isNotNull())
               .select("display_id", "uuid"))
    return clicks.join(viewers, "display_id").select("uuid", "ad_id", "display_id")


def indexed_ratings(clicks: DataFrame, users: DataFrame, ads: DataFrame) -> DataFrame:
    """(user_idx, ad_idx, rating 1.0) per click; repeated clicks repeat.

    Robot viewers and hot ads own many clicks, so both lookups are salted
    joins that spread those keys over tasks.
    """
    with_users = salted_join(clicks, users, ["uuid"], salt_columns=["display_id", "ad_id"])
    with_ads = salted_join(with_users, ads, ["ad_id"], salt_columns=["display_id", "uuid"])
    return with_ads.select("user_idx", "ad_idx", F.lit(1.0).cast("float").alias("rating"))


def fit_als(ratings: DataFrame, rank: int = 5, iterations: int = 10, reg_param: float = 0.01,
            seed: int = 123, blocks: int = 10) -> ALSModel:
    """Explicit-feedback ALS on (user_idx, ad_idx, rating)."""
    als = ALS(rank=rank, maxIter=iterations, regParam=reg_param, seed=seed,
              userCol="user_idx", itemCol="ad_idx", ratingCol="rating",
              implicitPrefs=False, nonnegative=False, coldStartStrategy="drop",
              numUserBlocks=blocks, numItemBlocks=blocks)
    return als.fit(ratings)


def dot(left: str, right: str, rank: int) -> F.Column:
    """Dot product of two factor arrays of length ``rank``."""
    return sum_terms([F.col(left)[i] * F.col(right)[i] for i in range(rank)]).cast("double")


def ad_mean_rating(ratings: DataFrame, user_factors: DataFrame, ad_factors: DataFrame,
                   rank: int) -> DataFrame:
    """(ad_idx, score): mean completed rating of each ad with factors.

    ``user_factors`` and ``ad_factors`` are (id, features).  The sum of
    all viewer factors is one small aggregate of ``rank`` numbers, used as
    scalar subqueries, so the result stays a lazy plan.
    """
    totals = user_factors.agg(F.count(F.lit(1)).alias("n"),
                              *[F.coalesce(F.sum(F.col("features")[i]), F.lit(0.0))
                                .alias(f"s{i}") for i in range(rank)])
    # Scalar subqueries over one aggregate: Spark merges them into one job.
    n_users = totals.select("n").scalar()
    factor_sums = [totals.select(f"s{i}").scalar() for i in range(rank)]
    distinct_pairs = ratings.groupBy("ad_idx", "user_idx").agg(F.count(F.lit(1)).alias("c"))
    pairs = salted_join(distinct_pairs, user_factors.withColumnRenamed("id", "user_idx"),
                        ["user_idx"], salt_columns=["ad_idx"])
    per_ad = pairs.groupBy("ad_idx").agg(
        F.sum("c").alias("c"), F.count(F.lit(1)).alias("d"),
        *[F.sum(F.col("features")[i]).alias(f"u{i}") for i in range(rank)])
    factors = ad_factors.select(F.col("id").alias("ad_idx"), F.col("features").alias("v"))
    all_dot = sum_terms([factor_sums[i] * F.col("v")[i] for i in range(rank)])
    raters_dot = sum_terms([F.col(f"u{i}") * F.col("v")[i] for i in range(rank)])
    numerator = F.col("c") + all_dot - raters_dot
    denominator = F.col("c") + n_users - F.col("d")
    return (per_ad.join(factors, "ad_idx")
            .select("ad_idx", (numerator / denominator).cast("double").alias("score")))


def sum_terms(terms: list[F.Column]) -> F.Column:
    total = terms[0]
    for term in terms[1:]:
        total = total + term
    return total


def predict_pairs(pairs: DataFrame, user_factors: DataFrame, ad_factors: DataFrame,
                  rank: int) -> DataFrame:
    """(user_idx, ad_idx, rating) for caller-supplied pairs: the unclipped
    dot product of the two factors.  Pairs whose user or ad has no factor
    give no row.  The pairs are an input, never generated here, so the
    cost follows the caller's set rather than users x ads."""
    users = user_factors.select(F.col("id").alias("user_idx"), F.col("features").alias("_u"))
    ads = ad_factors.select(F.col("id").alias("ad_idx"), F.col("features").alias("_v"))
    return (pairs.select("user_idx", "ad_idx").join(users, "user_idx").join(ads, "ad_idx")
            .select("user_idx", "ad_idx", dot("_u", "_v", rank).alias("rating")))


def complete_ratings(observed: DataFrame, predicted: DataFrame) -> DataFrame:
    """Observed ratings (``observed`` = true) followed by predictions."""
    return (observed.select("user_idx", "ad_idx", F.col("rating").cast("double"),
                            F.lit(True).alias("observed"))
            .unionByName(predicted.select("user_idx", "ad_idx",
                                          F.col("rating").cast("double"),
                                          F.lit(False).alias("observed"))))
