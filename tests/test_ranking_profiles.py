"""Bucketed ranks equal brute force, and profile/percentile rules on small made-up users."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from impressa.operators import ranking
from impressa.operators.profiles import (
    approx_engagement_percentile,
    approx_run_summary,
    build_user_profiles,
    engagement_percentile,
    most_engaged,
)
from impressa.operators.ranking import count_beyond


def _rates(spark, rates):
    """Made-up users with the given click rates."""
    return spark.createDataFrame([(i + 1, r) for i, r in enumerate(rates)], "user_id bigint, observed_ctr double")


def test_percentile_of_tied_rates(spark):
    got = engagement_percentile(_rates(spark, [1.0, 1.0, 0.5, 0.0, 0.0])).orderBy("user_id").collect()
    assert [r.engagement_percentile for r in got] == [0.0, 0.0, 0.5, 0.75, 0.75]
    lone = engagement_percentile(_rates(spark, [0.3])).collect()
    assert lone[0].engagement_percentile == 0.0


def test_count_beyond_matches_brute_force_with_hot_ties(spark):
    rng = random.Random(7)
    # A third of the rows share one value; the rest spread over few values.
    values = [0.0] * 300 + [rng.choice([0.1, 0.2, 0.25, 1 / 3, 2 / 6, 0.5, 1.0, 2.0, -1.0]) for _ in range(600)]
    df = _rates(spark, values)
    ranked = count_beyond(df, "observed_ctr")
    got = {r.user_id: r.beyond for r in ranked.collect()}
    assert len(got) == len(values)
    for i, v in enumerate(values):
        assert got[i + 1] == sum(1 for w in values if w > v)


def test_count_beyond_weighted_partitioned_ascending(spark):
    rows = [("m1", 0.1, 2), ("m1", 0.3, 5), ("m1", 0.2, 1), ("m2", 0.9, 4), ("m2", 0.1, 3), ("m2", None, 9)]
    df = spark.createDataFrame(rows, "model string, score double, w long")
    ranked = count_beyond(df, "score", weight="w", partition_by=["model"], descending=False)
    got = {(r.model, r.score): r.beyond for r in ranked.collect()}
    assert got == {("m1", 0.1): 0, ("m1", 0.2): 2, ("m1", 0.3): 3, ("m2", 0.1): 0, ("m2", 0.9): 3, ("m2", None): None}


def test_percentile_equals_percent_rank(spark, data_root):
    from impressa.plans.profiles import profiles_of

    profile = profiles_of(spark, f"{data_root}/odd")
    ours = engagement_percentile(profile).select("user_id", "engagement_percentile")
    ref = profile.select("user_id", F.percent_rank().over(Window.orderBy(F.desc("observed_ctr"))).alias("p"))
    diff = ours.join(ref, "user_id").where(F.abs(F.col("engagement_percentile") - F.col("p")) > 1e-12)
    assert diff.count() == 0
    assert ours.count() == profile.count()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_percentile_bound_and_monotone(spark, data_root, scale):
    from impressa.plans.profiles import profiles_of

    profile = profiles_of(spark, f"{data_root}/{scale}")
    exact = engagement_percentile(profile).select("user_id", "observed_ctr", F.col("engagement_percentile").alias("p"))
    approx = approx_engagement_percentile(profile).select("user_id", "engagement_percentile")
    both = exact.join(approx, "user_id").collect()
    assert max(abs(r.p - r.engagement_percentile) for r in both) <= 0.01
    by_rate = {}
    for r in both:
        by_rate.setdefault(r.observed_ctr, set()).add(r.engagement_percentile)
    assert all(len(v) == 1 for v in by_rate.values())
    ordered = sorted((k, next(iter(v))) for k, v in by_rate.items())
    assert all(a[1] >= b[1] for a, b in zip(ordered, ordered[1:]))


def test_most_engaged_includes_boundary_ties(spark):
    rates = [1.0] * 3 + [0.5] * 4 + [0.1] * 10
    got = most_engaged(
        _rates(spark, rates).withColumns(
            {
                "avg_historical_ctr": F.lit(0.1),
                "avg_session_length": F.lit(1.0),
                "impression_count": F.lit(1).cast("long"),
                "distinct_categories_seen": F.lit(1).cast("long"),
                "peak_hour_ratio": F.lit(0.0),
            }
        ),
        top=5,
    ).collect()
    assert len(got) == 7
    assert sorted({r.engagement_percentile for r in got}) == [0.0, 3 / 16]


def test_profile_without_peak_flag(spark):
    df = spark.createDataFrame(
        [(1, 0.1, 1, 100.0, "gaming"), (1, 0.3, 0, 50.0, "Gaming"), (2, 0.2, 2, 10.0, "news")],
        "user_id bigint, historical_ctr double, clicked int, session_length_sec double, ad_category string",
    )
    got = {r.user_id: r for r in build_user_profiles(df).collect()}
    assert got[1].distinct_categories_seen == 2 and got[1].peak_hour_ratio == 0.0
    assert got[1].avg_historical_ctr == pytest.approx(0.2) and got[2].observed_ctr == 2.0


def test_approx_run_summary_exact_for_few_users_and_close_otherwise(spark, data_root):
    from impressa.plans.profiles import featured_impressions

    few = spark.createDataFrame([(u % 37, u % 3) for u in range(500)], "user_id bigint, clicked int")
    row = approx_run_summary(few).first()
    assert (row.row_count, row.approx_users) == (500, 37) and row.click_rate == pytest.approx(499 / 500)
    featured = featured_impressions(spark, f"{data_root}/sf0.01")
    exact = featured.select(F.count_distinct("user_id")).first()[0]
    approx = approx_run_summary(featured).first().approx_users
    assert abs(approx - exact) <= 0.05 * exact


def test_large_tables_are_ranked_in_tasks_of_bounded_size(spark, monkeypatch):
    kept, store = [], ranking.stored
    monkeypatch.setattr(ranking, "ROWS_PER_RANGE", 20)
    monkeypatch.setattr(ranking, "stored", lambda df, name: kept.append(store(df, name)) or kept[-1])
    values = [("ab"[i % 2], None if i % 97 == 0 else (i * 37) % 500) for i in range(1000)]
    df = spark.createDataFrame(values, "part string, value int")
    ranked = ranking.count_beyond(df, "value", partition_by=["part"], rows=len(values)).collect()
    expected = [(p, v, None if v is None else sum(q == p and w is not None and w > v for q, w in values)) for p, v in values]
    assert sorted(map(str, expected)) == sorted(str((r.part, r.value, r.beyond)) for r in ranked)
    assert max(Counter(r["__range"] for r in kept[0].collect()).values()) <= 60
