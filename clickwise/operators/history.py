"""What the log already told about an ad and a viewer when a display was made.

Features of a click model may only use the past, or the model learns from the
clicks that it should predict.  ``add_totals_before`` adds up what happened
strictly before each moment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwise.functions import click_flag
from clickwise.operators.reports import unique_displays
from clickwise.operators.sampling import valid_rows

VIEWER_COUNTS = ("viewer_displays", "viewer_clicks", "viewer_reads")


def add_totals_before(events: DataFrame, key: str, counts: tuple[str, ...]) -> DataFrame:
    """``events`` with each of ``counts`` replaced by its sum over the key's earlier events.

    Sums run within an hour, on top of those of the earlier hours.  So a key
    with a large share of all events is spread over as many tasks as it has
    hours, and only its hourly sums meet in one.  The sums are NULL where the
    time is.
    """
    timed = (events.withColumn("_hour", F.date_trunc("hour", "event_time"))
             .withColumn("_micros", F.unix_micros("event_time")))
    known = timed.where(F.col("_hour").isNotNull())
    past = Window.partitionBy(key).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = known.groupBy(key, "_hour").agg(*[F.sum(c).alias(c) for c in counts]).select(
        key, "_hour", *[F.coalesce(F.sum(c).over(past), F.lit(0)).alias(f"_past_{c}") for c in counts])
    within = (Window.partitionBy(key, "_hour").orderBy("_micros")
              .rangeBetween(Window.unboundedPreceding, -1))
    sums = timed.select(*[c for c in timed.columns if c not in counts],
                        *[F.coalesce(F.sum(c).over(within), F.lit(0)).alias(c) for c in counts])
    return (sums.join(hours, [key, "_hour"], "left")
            .select(*[c for c in events.columns if c not in counts],
                    *[(F.col(c) + F.col(f"_past_{c}")).cast("bigint").alias(c) for c in counts]))


def click_history_features(impressions: DataFrame, display_log: DataFrame,
                           page_view_log: DataFrame) -> DataFrame:
    """Every valid impression of a logged display with its ad's and viewer's past.

    All counts are of strictly earlier times, so later rows never change
    earlier ones.  The viewer's counts are NULL if the viewer is unknown.  They
    are found per display, before the impressions are joined.
    """
    displays = unique_displays(display_log).select("display_id", "uuid", "event_time")
    rows = valid_rows(impressions).select("display_id", "ad_id", "clicked")
    clicks = rows.groupBy("display_id").agg(F.sum(click_flag()).alias("viewer_clicks"))
    shown = (displays.where(F.col("uuid").isNotNull()).join(clicks, "display_id")
             .select("display_id", "uuid", "event_time", F.lit(1).alias("viewer_displays"),
                     "viewer_clicks", F.lit(0).alias("viewer_reads")))
    reads = page_view_log.where(F.col("uuid").isNotNull()).select(
        F.lit(None).cast("bigint").alias("display_id"), "uuid", F.col("view_time").alias("event_time"),
        F.lit(0).alias("viewer_displays"), F.lit(0).alias("viewer_clicks"), F.lit(1).alias("viewer_reads"))
    viewers = (add_totals_before(shown.unionByName(reads), "uuid", VIEWER_COUNTS)
               .where(F.col("display_id").isNotNull()).select("display_id", *VIEWER_COUNTS))
    past = displays.select("display_id", "event_time").join(viewers, "display_id", "left")
    events = (rows.join(past, "display_id")
              .withColumns({"ad_views": F.lit(1), "ad_clicks": click_flag()}))
    return (add_totals_before(events, "ad_id", ("ad_views", "ad_clicks"))
            .select("display_id", "ad_id", "clicked", "event_time", "ad_views", "ad_clicks", *VIEWER_COUNTS))
