"""Current rows of the log, distinct-category estimates and segments of a stored profile table."""

from pyspark.sql import functions as F

from impressa.plans import history, profiles
from tests.oracle import sf_dir


def test_latest_row_of_each_impression(spark):
    log = spark.createDataFrame(
        [(1, 0, "2024-01-01"), (1, 1, "2024-01-03"), (1, None, "2024-01-02"), (2, None, "2024-01-01"), (2, None, "2024-01-01")],
        "impression_id long, clicked int, logged_at string",
    )
    got = history.latest_rows(log)
    assert sorted(map(tuple, got.collect())) == [(1, 1, "2024-01-03"), (2, None, "2024-01-01")]
    assert got.columns == log.columns and sorted(history.latest_rows(got).collect()) == sorted(got.collect())


def test_category_estimates_stay_within_bounds(spark):
    for scale in ("sf0.01", "odd"):
        exact = spark.read.parquet(f"{sf_dir(scale)}/category_views.parquet").groupBy("user_id").agg(F.countDistinct("fine_category").alias("n"))
        rows = profiles.approx_distinct_categories_per_user(spark, sf_dir(scale)).join(exact, "user_id").collect()
        assert len(rows) == exact.count()
        assert all(abs(r.approx_categories - r.n) <= max(2, 0.1 * r.n) for r in rows)
        few = [r for r in rows if r.n <= 10]
        assert sum(r.approx_categories == r.n for r in few) >= 0.99 * len(few)
