"""User-profile reports: measures, percentiles, leaders and run summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from impressa.operators import profiles as prof
from impressa.operators.cleaning import clean
from impressa.operators.features import add_row_features
from impressa.plans.sql import with_clean, with_featured, with_profiles
from impressa.sources.tables import category_views_in, impressions_in

USER_PROFILES_SQL = with_profiles("SELECT * FROM profiles")

AVG_HISTORICAL_CTR_BY_USER_SQL = with_profiles("SELECT user_id, avg_historical_ctr FROM profiles")
OBSERVED_CTR_BY_USER_SQL = with_profiles("SELECT user_id, observed_ctr FROM profiles")
AVG_SESSION_LENGTH_BY_USER_SQL = with_profiles("SELECT user_id, avg_session_length FROM profiles")
IMPRESSIONS_PER_USER_SQL = with_profiles("SELECT user_id, impression_count FROM profiles")
DISTINCT_CATEGORIES_PER_USER_SQL = with_profiles("SELECT user_id, distinct_categories_seen FROM profiles")
PEAK_HOUR_RATIO_BY_USER_SQL = with_profiles("SELECT user_id, peak_hour_ratio FROM profiles")

PROFILE_WITHOUT_PEAK_FLAG_SQL = with_clean("""
SELECT user_id,
       avg(historical_ctr) AS avg_historical_ctr,
       avg(clicked) AS observed_ctr,
       avg(session_length_sec) AS avg_session_length,
       count(*) AS impression_count,
       count(DISTINCT ad_category) AS distinct_categories_seen,
       0e0 AS peak_hour_ratio
FROM clean GROUP BY user_id
""")

ENGAGEMENT_PERCENTILE_SQL = with_profiles("""
SELECT user_id, observed_ctr,
       percent_rank() OVER (ORDER BY observed_ctr DESC) AS engagement_percentile
FROM profiles
""")

RANKED_PROFILES_SQL = with_profiles("""
SELECT *, percent_rank() OVER (ORDER BY observed_ctr DESC) AS engagement_percentile
FROM profiles
""")

MOST_ENGAGED_USERS_SQL = with_profiles("""
SELECT user_id, avg_historical_ctr, observed_ctr, avg_session_length, impression_count,
       distinct_categories_seen, peak_hour_ratio, engagement_percentile
FROM (SELECT *, rank() OVER (ORDER BY observed_ctr DESC) AS r,
             percent_rank() OVER (ORDER BY observed_ctr DESC) AS engagement_percentile
      FROM profiles)
WHERE r <= 100
""")

RUN_SUMMARY_SQL = with_featured("""
SELECT count(*) AS row_count, count(DISTINCT user_id) AS user_count, avg(clicked) AS click_rate
FROM featured
""")

CTR_BY_DEVICE_AND_HOUR_SQL = with_featured("""
SELECT device_tier, hour_of_day, count(*) AS impressions, CAST(sum(clicked) AS BIGINT) AS clicks,
       CAST(sum(clicked) AS BIGINT) / count(*) AS observed_ctr
FROM featured GROUP BY device_tier, hour_of_day
""")

PROFILE_FEATURE_VECTORS_SQL = with_profiles("""
SELECT user_id,
       [avg_historical_ctr, observed_ctr, avg_session_length, CAST(impression_count AS DOUBLE),
        CAST(distinct_categories_seen AS DOUBLE), peak_hour_ratio] AS features
FROM profiles
""")

SCALED_PROFILE_FEATURES_SQL = with_profiles(""", sd AS (
  SELECT stddev_samp(avg_historical_ctr) s1, stddev_samp(observed_ctr) s2,
         stddev_samp(avg_session_length) s3, stddev_samp(impression_count) s4,
         stddev_samp(distinct_categories_seen) s5, stddev_samp(peak_hour_ratio) s6
  FROM profiles)
SELECT user_id,
       [CASE WHEN coalesce(s1, 0) = 0 THEN 0e0 ELSE avg_historical_ctr / s1 END,
        CASE WHEN coalesce(s2, 0) = 0 THEN 0e0 ELSE observed_ctr / s2 END,
        CASE WHEN coalesce(s3, 0) = 0 THEN 0e0 ELSE avg_session_length / s3 END,
        CASE WHEN coalesce(s4, 0) = 0 THEN 0e0 ELSE impression_count / s4 END,
        CASE WHEN coalesce(s5, 0) = 0 THEN 0e0 ELSE distinct_categories_seen / s5 END,
        CASE WHEN coalesce(s6, 0) = 0 THEN 0e0 ELSE peak_hour_ratio / s6 END] AS scaled
FROM profiles, sd
""")


def featured_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned impressions with row features: the input of every profile."""
    return add_row_features(clean(impressions_in(spark, data_dir)))


def profiles_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.build_user_profiles(featured_impressions(spark, data_dir))


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One behavioural profile per user of the cleaned impressions."""
    return profiles_of(spark, data_dir)


def avg_historical_ctr_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean past click rate per user."""
    return prof.user_measures(featured_impressions(spark, data_dir), "avg_historical_ctr")


def observed_ctr_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per impression per user."""
    return prof.user_measures(featured_impressions(spark, data_dir), "observed_ctr")


def avg_session_length_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean capped session length per user."""
    return prof.user_measures(featured_impressions(spark, data_dir), "avg_session_length")


def impressions_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned impressions per user."""
    return prof.user_measures(featured_impressions(spark, data_dir), "impression_count")


def distinct_categories_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct ad categories each user has seen."""
    return prof.user_measures(featured_impressions(spark, data_dir), "distinct_categories_seen")


def approx_distinct_categories_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct fine categories per user; exact in practice for users with few.

    One sketch per user merges across tasks, so no (user, category) pairs are
    shuffled. Categories are hashed first, as sketches skip empty strings.
    """
    category = F.when(F.col("fine_category").isNotNull(), F.xxhash64("fine_category"))
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(category, F.lit(12)))
    return category_views_in(spark, data_dir).groupBy("user_id").agg(F.coalesce(estimate, F.lit(0)).cast("long").alias("approx_categories"))


def peak_hour_ratio_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each user's impressions shown in peak hours."""
    return prof.user_measures(featured_impressions(spark, data_dir), "peak_hour_ratio")


def profile_without_peak_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles built from cleaned rows that carry no peak-hour flag (ratio 0.0)."""
    return prof.build_user_profiles(clean(impressions_in(spark, data_dir)))


def engagement_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's engagement percentile by observed click rate (most engaged at 0)."""
    ranked = prof.engagement_percentile(profiles_of(spark, data_dir).select("user_id", "observed_ctr"))
    return ranked.select("user_id", "observed_ctr", "engagement_percentile")


def approx_engagement_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated engagement percentiles from bucket counts, for very many users."""
    ranked = prof.approx_engagement_percentile(profiles_of(spark, data_dir).select("user_id", "observed_ctr"))
    return ranked.select("user_id", "observed_ctr", "engagement_percentile")


def most_engaged_users(spark: SparkSession, data_dir: str, top: int = 100) -> DataFrame:
    """The users ranked in the top ``top`` by observed click rate, with full profiles."""
    return prof.most_engaged(profiles_of(spark, data_dir), top=top)


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Featured row count, distinct users and overall click rate of an ETL run."""
    return prof.run_summary(featured_impressions(spark, data_dir))


def approx_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact row count and click rate with a sketched distinct user count."""
    return prof.approx_run_summary(featured_impressions(spark, data_dir))


def ctr_by_device_and_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click-through rate by device tier and hour of day."""
    return prof.ctr_by_device_and_hour(clean(impressions_in(spark, data_dir)))
