"""A logistic click model over ad and display attributes.

The probability of a click depends on which ad it is, on the ad's landing page,
campaign, advertiser, source and publisher, and on the viewer's platform.  Each
value is a category of its own, a missing one too, hashed into a sparse vector.
An ad that was never shown is scored by the attributes it shares with others.

All impressions of one ad on one platform have the same attributes.  They are
counted first, and the model is fitted to the counts: the same result as from
single rows, while each of the fit's passes reads far fewer.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.functions import click_flag
from clickwise.operators.similarity import ATTRIBUTES

PREDICTORS = ["ad_id", *ATTRIBUTES, "platform"]
HASHED_FEATURES = 2 ** 18
# Each category's effect is held back as if by so many impressions.
SHRINKAGE = 5.0


def count_cases(rows: DataFrame, profiles: DataFrame) -> DataFrame:
    """(ad_id, platform, views, clicks, attributes...) per ad and platform.

    ``rows`` have a platform (``platform_ctr.add_platform``); ads without a
    profile keep missing attributes.
    """
    counts = rows.groupBy("ad_id", "platform").agg(F.count(F.lit(1)).alias("views"),
                                                   F.sum(click_flag()).alias("clicks"))
    return counts.join(profiles, "ad_id", "left")


def _with_categories(cases: DataFrame) -> DataFrame:
    return cases.withColumns({f"_{name}": F.coalesce(F.col(name).cast("string"), F.lit("none"))
                              for name in PREDICTORS})


def fit_click_model(cases: DataFrame, shrinkage: float = SHRINKAGE,
                    features: int = HASHED_FEATURES) -> PipelineModel | None:
    """Fit the model to counted cases; None if they do not hold both clicks and
    impressions without one."""
    views, clicks = cases.agg(F.coalesce(F.sum("views"), F.lit(0)),
                              F.coalesce(F.sum("clicks"), F.lit(0))).first()
    if not 0 < clicks < views:
        return None
    outcomes = F.explode(F.array(
        F.struct(F.lit(1.0).alias("label"), F.col("clicks").cast("double").alias("weight")),
        F.struct(F.lit(0.0).alias("label"), (F.col("views") - F.col("clicks")).cast("double")
                 .alias("weight"))))
    rows = (_with_categories(cases).withColumn("_outcome", outcomes)
            .select(*[f"_{name}" for name in PREDICTORS], "_outcome.*").where(F.col("weight") > 0))
    hasher = FeatureHasher(inputCols=[f"_{name}" for name in PREDICTORS], outputCol="_features",
                           numFeatures=features)
    regression = LogisticRegression(
        featuresCol="_features", labelCol="label", weightCol="weight", standardization=False,
        regParam=shrinkage / views, rawPredictionCol="_raw", probabilityCol="_probability",
        predictionCol="_prediction")
    return Pipeline(stages=[hasher, regression]).fit(rows)


def click_probabilities(model: PipelineModel | None, cases: DataFrame,
                        without_model: float = 0.0) -> DataFrame:
    """``cases`` with the ``probability`` of a click; ``without_model`` where no
    model could be fitted."""
    if model is None:
        return cases.withColumn("probability", F.lit(float(without_model)))
    scored = model.transform(_with_categories(cases))
    return scored.select(*cases.columns, vector_to_array("_probability")[1].alias("probability"))


def log_losses(scored: DataFrame) -> tuple[float | None, float | None]:
    """The mean log loss per impression of the cases' probabilities, and that of
    giving every impression the overall click share; None without impressions."""
    def times_log(count: F.Column, probability: F.Column) -> F.Column:
        return F.when(count > 0, count * F.ln(F.greatest(probability, F.lit(1e-300)))).otherwise(0.0)

    clicks, others, chance = F.col("clicks"), F.col("views") - F.col("clicks"), F.col("probability")
    views, clicked, loss = scored.agg(
        F.sum("views"), F.sum("clicks"),
        -F.sum(times_log(clicks, chance) + times_log(others, 1 - chance))).first()
    if not views:
        return None, None
    base = -sum(n / views * math.log(n / views) for n in (clicked, views - clicked) if n)
    return loss / views, base
