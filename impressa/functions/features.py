"""Row features of an impression, as JVM-side column expressions.

Training, streaming and request scoring all build their features from these
functions, so a feature has exactly one definition.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from impressa.schema import PEAK_HOURS, TIER_2_DEVICES, TIER_3_DEVICES, WEEKEND_DAYS


def peak_hour_flag(hour: Column) -> Column:
    """1 when the hour is a peak hour, 0 for any other hour, NULL for a NULL hour."""
    return hour.isin(*PEAK_HOURS).cast("int")


def weekend_flag(day: Column) -> Column:
    """1 for Saturday (5) or Sunday (6), 0 otherwise, NULL for a NULL day."""
    return day.isin(*WEEKEND_DAYS).cast("int")


def device_tier(device: Column) -> Column:
    """3 for flagship devices, 2 for mid-range ones, 1 for anything else.

    Matching is exact: case, white space and unknown values fall to tier 1.
    """
    return (
        F.when(device.isin(*TIER_3_DEVICES), F.lit(3))
        .when(device.isin(*TIER_2_DEVICES), F.lit(2))
        .otherwise(F.lit(1))
    )


def session_length_log(seconds: Column) -> Column:
    """ln(1 + seconds); NULL when seconds <= -1."""
    return F.log1p(seconds)


def row_feature_columns() -> dict[str, Column]:
    """The four row features keyed by output column name."""
    return {
        "is_peak_hour": peak_hour_flag(F.col("hour_of_day")),
        "is_weekend": weekend_flag(F.col("day_of_week")),
        "device_tier": device_tier(F.col("device_type")),
        "session_length_log": session_length_log(F.col("session_length_sec")),
    }


def click_propensity(
    hour: Column,
    day: Column,
    device: Column,
    category: Column,
    historical_ctr: Column,
    session_seconds: Column,
    content: Column,
) -> Column:
    """Rule-based click propensity of an impression, before noise.

    The sum of a base rate, fixed lifts for peak hours, weekends, premium
    devices, playful categories and lock-screen placements, half the user's
    past click rate, and a session-length term capped at 0.05. String tests
    are exact; a NULL string matches nothing.
    """
    def lift(cond: Column, amount: float) -> Column:
        return F.when(cond, F.lit(amount)).otherwise(F.lit(0.0))

    return (
        F.lit(0.05)
        + lift(hour.isin(*PEAK_HOURS), 0.06)
        + lift(day.isin(*WEEKEND_DAYS), 0.02)
        + lift(device == F.lit("flagship_android"), 0.04)
        + lift(device == F.lit("ios"), 0.05)
        + lift(category.isin("gaming", "entertainment"), 0.03)
        + F.lit(0.5) * historical_ctr
        + F.least(F.greatest(session_seconds / F.lit(6000.0), F.lit(0.0)), F.lit(0.05))
        + lift(content == F.lit("lockscreen"), 0.02)
    )
