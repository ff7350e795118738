"""Per-user engagement profiles, engagement percentiles and run summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from impressa.functions.features import device_tier
from impressa.operators.ranking import bucket_code, count_beyond, quantile_splits
from impressa.session import ensure_checkpoint_dir

#: Each measure of a user and the aggregate that gives it, in table order.
MEASURES = {
    "avg_historical_ctr": F.avg,
    "observed_ctr": F.avg,
    "avg_session_length": F.avg,
    "impression_count": F.count,
    "distinct_categories_seen": F.count_distinct,
    "peak_hour_ratio": F.avg,
}
#: The impression column behind each measure.
MEASURED = dict(zip(MEASURES, ("historical_ctr", "clicked", "session_length_sec", None, "ad_category", "is_peak_hour")))
PROFILE_COLUMNS = ("user_id", *MEASURES)


def user_measures(featured: DataFrame, *names: str) -> DataFrame:
    """One row per user with the named measures.

    Partial aggregation leaves one row per user and task before the shuffle,
    however many impressions a user has; the exact category count adds one
    shuffle on (user, category). A measure whose column is missing is 0.0.
    """
    def measure(name: str) -> Column:
        column = MEASURED[name]
        if column is not None and column not in featured.columns:
            return F.lit(0.0).alias(name)
        return MEASURES[name](F.lit(1) if column is None else F.col(column)).alias(name)

    return featured.groupBy("user_id").agg(*map(measure, names))


def build_user_profiles(featured: DataFrame) -> DataFrame:
    """One row per user with every measure; without an is_peak_hour column the peak-hour ratio is 0."""
    return user_measures(featured, *MEASURES)


def engagement_percentile(profile: DataFrame) -> DataFrame:
    """Append engagement_percentile = (r - 1) / (n - 1) by observed_ctr, descending.

    r is 1 plus the number of users with a strictly greater observed_ctr, so
    the most engaged user gets 0.0, equal rates share a value, and a lone user
    gets 0.0. Users are counted per distinct rate first: rates are fractions of
    small numbers, so far fewer rows are ranked than there are users.
    """
    ensure_checkpoint_dir(profile.sparkSession)
    profile = profile.checkpoint(eager=True)
    n = profile.count()
    rates = profile.groupBy("observed_ctr").agg(F.count("*").alias("__users"))
    ranked = count_beyond(rates, "observed_ctr", weight="__users", out="__greater")
    percentile = ranked.select("observed_ctr", (F.col("__greater") / F.lit(float(max(n - 1, 1)))).alias("engagement_percentile"))
    return profile.join(percentile, "observed_ctr", "left").select(*profile.columns, "engagement_percentile")


def approx_engagement_percentile(profile: DataFrame, buckets: int = 400) -> DataFrame:
    """Estimate engagement_percentile from bucket counts alone: no sort, no window.

    Users on a quantile value get their exact percentile. Users inside an
    open range between two quantiles get the percentile of the range's
    midpoint, which is off by at most half the range's share of users
    (about 1 / (2 * buckets) plus the sketch error). Equal rates get equal
    estimates and estimates never increase with the rate.
    """
    value = F.col("observed_ctr")
    ensure_checkpoint_dir(profile.sparkSession)
    profile = profile.checkpoint(eager=True)
    splits, (n,) = quantile_splits(profile, value, buckets, [F.count(F.lit(1))])
    coded = bucket_code(profile, value, splits)
    totals = coded.groupBy("__rank_code").agg(F.count(F.lit(1)).alias("__users"))
    higher = Window.orderBy(F.col("__rank_code").desc()).rowsBetween(Window.unboundedPreceding, -1)
    estimates = totals.select(
        "__rank_code",
        (
            F.coalesce(F.sum("__users").over(higher), F.lit(0))
            + F.when((F.col("__rank_code") % 2) == 0, F.lit(0.0)).otherwise((F.col("__users") - 1) / 2.0)
        ).alias("__greater"),
    )
    denom = float(max(n - 1, 1))
    return (
        coded.join(F.broadcast(estimates), "__rank_code")
        .withColumn(
            "engagement_percentile",
            F.when(F.lit(n) <= 1, F.lit(0.0)).otherwise(F.col("__greater") / F.lit(denom)),
        )
        .drop("__greater", "__rank_code", "__rank_value")
    )


def most_engaged(profile: DataFrame, top: int = 100) -> DataFrame:
    """Users whose engagement rank is at most ``top``, ties at the boundary included.

    The ``top``-th highest observed_ctr is found with a top-k (per-task heaps,
    no full sort); every user at or above it has rank <= top. Percentiles of
    those users need only the counts of the at most ``top`` distinct rates
    above them, plus the total user count.
    """
    ensure_checkpoint_dir(profile.sparkSession)
    # The profile is read three times (count, top-k, leaders): compute it once.
    profile = profile.checkpoint(eager=True)
    n = profile.count()
    cutoff_rows = profile.select("observed_ctr").orderBy(F.col("observed_ctr").desc()).limit(top).collect()
    if not cutoff_rows:
        return engagement_percentile(profile.limit(0))
    cutoff = min(r["observed_ctr"] for r in cutoff_rows)
    leaders = profile.where(F.col("observed_ctr") >= F.lit(cutoff))
    # At most ``top`` distinct rates lie at or above the cutoff.
    rate_counts = leaders.groupBy("observed_ctr").agg(F.count(F.lit(1)).alias("__users"))
    higher = Window.orderBy(F.col("observed_ctr").desc()).rowsBetween(Window.unboundedPreceding, -1)
    greater = rate_counts.select(
        "observed_ctr", F.coalesce(F.sum("__users").over(higher), F.lit(0)).alias("__greater")
    )
    denom = float(max(n - 1, 1))
    return (
        leaders.join(F.broadcast(greater), "observed_ctr")
        .withColumn(
            "engagement_percentile",
            F.when(F.lit(n) <= 1, F.lit(0.0)).otherwise(F.col("__greater") / F.lit(denom)),
        )
        .select(*PROFILE_COLUMNS, "engagement_percentile")
    )


def run_summary(featured: DataFrame) -> DataFrame:
    """One row: row_count, user_count (exact distinct users) and click_rate."""
    return featured.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("user_id").alias("user_count"),
        F.avg("clicked").alias("click_rate"),
    )


def approx_run_summary(featured: DataFrame) -> DataFrame:
    """One row: exact row_count and click_rate, approximate distinct user count.

    One pass with a theta sketch, which is exact up to 32,768 users and within
    about 1% beyond.
    """
    return featured.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.theta_sketch_estimate(F.theta_sketch_agg("user_id", 15)).alias("approx_users"),
        F.avg("clicked").alias("click_rate"),
    )


def ctr_by_device_and_hour(cleaned: DataFrame) -> DataFrame:
    """Impressions, clicks and observed click rate per (device tier, hour of day)."""
    return (
        cleaned.groupBy(device_tier(F.col("device_type")).alias("device_tier"), "hour_of_day")
        .agg(F.count(F.lit(1)).alias("impressions"), F.sum("clicked").cast("long").alias("clicks"))
        .withColumn("observed_ctr", F.col("clicks") / F.col("impressions"))
    )
