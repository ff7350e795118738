"""Reports that read the impression log as a history: current rows and what was known when an ad was shown."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from impressa.operators.cleaning import clean
from impressa.plans.sql import with_clean
from impressa.sources.tables import impressions_in

USER_HISTORY_CTR_SQL = with_clean("""
, logged AS (
  SELECT user_id, logged_at, sum(count(*)) OVER w AS seen, sum(sum(clicked)) OVER w AS clicks
  FROM clean GROUP BY user_id, logged_at WINDOW w AS (PARTITION BY user_id ORDER BY logged_at))
SELECT c.impression_id, c.user_id, c.shown_at,
       CAST(coalesce(l.seen, 0) AS BIGINT) AS past_impressions,
       CAST(coalesce(l.clicks, 0) AS BIGINT) AS past_clicks,
       l.clicks / l.seen AS past_ctr
FROM clean c ASOF LEFT JOIN logged l ON c.user_id = l.user_id AND c.shown_at > l.logged_at
""")

CTR_BY_USER_HISTORY_SQL = USER_HISTORY_CTR_SQL.replace("SELECT c.impression_id,", ", past AS (SELECT c.clicked, c.impression_id,") + """)
SELECT CASE WHEN past_impressions = 0 THEN 0 ELSE CAST(2 ** floor(log2(past_impressions)) AS BIGINT) END AS past_impressions_from,
       count(*) AS impressions, sum(clicked) AS clicks, sum(clicked) / count(*) AS observed_ctr
FROM past GROUP BY past_impressions_from
"""


def latest_rows(log: DataFrame) -> DataFrame:
    """The row with the latest ``logged_at`` of each impression, whole; ties go to the greatest row.

    A maximum combines before the shuffle, so an impression that was delivered
    very often is one row per task.
    """
    others = [c for c in log.columns if c not in ("impression_id", "logged_at")]
    latest = log.groupBy("impression_id").agg(F.max(F.struct("logged_at", *others)).alias("row"))
    return latest.select("impression_id", "row.*").select(*log.columns)


def with_user_history(rows: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Impressions, clicks and click rate of the same user that were logged before each row was shown.

    ``rows`` has impression_id, user_id, shown_at, logged_at, clicked; ``carry`` names columns to keep. Each row
    enters a user's timeline twice, when shown and when logged, and a running
    total over the timeline answers all rows at once. Timelines are cut by the
    hour, with the totals of earlier hours added, so the busiest user is spread
    over as many groups as there are hours in the log.
    """
    logged = F.struct(F.col("logged_at").alias("at"), F.lit(1).alias("seen"), F.col("clicked").alias("clicks"))
    shown = F.struct(F.col("shown_at").alias("at"), F.lit(0).alias("seen"), F.lit(0).alias("clicks"))
    kept = ["impression_id", "user_id", "shown_at", *carry]
    timeline = rows.select(*kept, F.explode(F.array(shown, logged)).alias("event")).select(
        *kept, "event.*", F.date_trunc("hour", F.col("event.at")).alias("hour")
    )
    earlier = Window.partitionBy("user_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = timeline.groupBy("user_id", "hour").agg(F.sum("seen").alias("seen"), F.sum("clicks").alias("clicks")).select(
        "user_id", "hour", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("seen", "clicks")]
    )
    # At equal times the shown row comes first: only what was logged strictly before counts.
    so_far = Window.partitionBy("user_id", "hour").orderBy("at", "seen").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = timeline.select("*", F.sum("seen").over(so_far).alias("seen_here"), F.sum("clicks").over(so_far).alias("clicks_here"))
    past = counted.where("seen = 0").join(hours, ["user_id", "hour"]).select(
        *kept,
        (F.col("seen_here") + F.col("seen_before")).alias("past_impressions"),
        (F.col("clicks_here") + F.col("clicks_before")).alias("past_clicks"),
    )
    return past.withColumn("past_ctr", F.when(F.col("past_impressions") > 0, F.col("past_clicks") / F.col("past_impressions")))


def ctr_by_history_size(past: DataFrame) -> DataFrame:
    """Click rate by band of past impressions; bands double in width: 0, 1, 2 to 3, 4 to 7 and so on.

    ``past`` has past_impressions and clicked.
    """
    n = F.col("past_impressions")
    band = F.when(n > 0, F.expr("shiftleft(1L, length(bin(past_impressions)) - 1)")).otherwise(F.lit(0).cast("long"))
    bands = past.groupBy(band.alias("past_impressions_from")).agg(F.count("*").alias("impressions"), F.sum("clicked").alias("clicks"))
    return bands.withColumn("observed_ctr", F.col("clicks") / F.col("impressions"))


def latest_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per impression: redelivered copies collapse, late click updates win."""
    return latest_rows(impressions_in(spark, data_dir))


def user_history_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Past click rate of each clean impression's user, from what the log held when the ad was shown."""
    return with_user_history(clean(impressions_in(spark, data_dir)))


def ctr_by_user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Does the click rate change as a user's history grows?"""
    return ctr_by_history_size(with_user_history(clean(impressions_in(spark, data_dir)), carry=("clicked",)))
