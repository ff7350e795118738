"""Shared SQL fragments for the oracle statements of the plans."""

# The ETL's cleaning rules over the impressions table, as a CTE body.
CLEAN_IMPRESSIONS_SQL = """
SELECT impression_id, user_id, device_type, os_version, region, hour_of_day, day_of_week,
       ad_category, content_type, historical_ctr,
       CASE WHEN session_length_sec IS NULL OR isnan(session_length_sec) THEN 5e3
            ELSE least(session_length_sec, 5e3) END AS session_length_sec,
       clicked, shown_at, logged_at
FROM impressions
WHERE user_id IS NOT NULL AND device_type IS NOT NULL AND hour_of_day IS NOT NULL
  AND day_of_week IS NOT NULL AND ad_category IS NOT NULL AND historical_ctr IS NOT NULL
  AND NOT isnan(historical_ctr) AND clicked IS NOT NULL
  AND hour_of_day BETWEEN 0 AND 23 AND historical_ctr BETWEEN 0 AND 1
"""

# Row features over a relation named clean.
ROW_FEATURES_SQL = """
SELECT *,
       CAST(hour_of_day IN (8, 9, 18, 19, 20, 21) AS INTEGER) AS is_peak_hour,
       CAST(day_of_week IN (5, 6) AS INTEGER) AS is_weekend,
       CASE WHEN device_type IN ('flagship_android', 'ios') THEN 3
            WHEN device_type = 'mid_android' THEN 2 ELSE 1 END AS device_tier,
       CASE WHEN session_length_sec > -1 THEN ln(1 + session_length_sec) END AS session_length_log
FROM clean
"""

# Per-user profile over a relation named featured.
PROFILE_SQL = """
SELECT user_id,
       avg(historical_ctr) AS avg_historical_ctr,
       avg(clicked) AS observed_ctr,
       avg(session_length_sec) AS avg_session_length,
       count(*) AS impression_count,
       count(DISTINCT ad_category) AS distinct_categories_seen,
       avg(is_peak_hour) AS peak_hour_ratio
FROM featured
GROUP BY user_id
"""


def with_clean(body: str) -> str:
    """Wrap a statement over ``clean`` with the cleaning CTE."""
    return f"WITH clean AS ({CLEAN_IMPRESSIONS_SQL})\n{body}"


def with_featured(body: str) -> str:
    """Wrap a statement over ``featured`` (clean rows plus row features)."""
    return f"WITH clean AS ({CLEAN_IMPRESSIONS_SQL}), featured AS ({ROW_FEATURES_SQL})\n{body}"


def with_profiles(body: str) -> str:
    """Wrap a statement over ``profiles`` (one row per user)."""
    return (
        f"WITH clean AS ({CLEAN_IMPRESSIONS_SQL}), featured AS ({ROW_FEATURES_SQL}), "
        f"profiles AS ({PROFILE_SQL})\n{body}"
    )
