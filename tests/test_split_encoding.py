"""Stratified split quotas and determinism; category encoding and scaling rules."""

import random
import math

from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from impressa.operators.encoding import category_stages, fit_category_labels, standardize_stage
from impressa.operators.split import stratified_split, stratum_quotas


def test_quotas_are_exact_and_proportional():
    q = stratum_quotas({0: 17030, 1: 3734, 2: 5, -1: 5}, 0.2)
    assert sum(q.values()) == math.ceil(0.2 * 20774)
    assert all(abs(q[k] - 0.2 * c) <= 1 for k, c in {0: 17030, 1: 3734, 2: 5, -1: 5}.items())


def test_split_is_exact_and_independent_of_partitioning(spark):
    # Made-up rows with repeated copies and a rare stratum.
    rows = [(i % 37, i % 5 == 0, float(i % 11)) for i in range(1000)] + [(1, True, 1.0)] * 30 + [(2, None, -1.0)] * 3
    df = spark.createDataFrame(rows, "k int, clicked boolean, x double").withColumn("clicked", F.col("clicked").cast("int"))
    df = df.fillna({"clicked": 7})
    a = stratified_split(df, seed=42)
    b = stratified_split(df.repartition(13).orderBy(F.rand(5)), seed=42)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    n = df.count()
    assert a.where("split = 'test'").count() == math.ceil(0.2 * n)
    per = {r.clicked: (r.total, r.test) for r in a.groupBy("clicked").agg(
        F.count("*").alias("total"), F.sum((F.col("split") == "test").cast("int")).alias("test")).collect()}
    assert all(abs(t - 0.2 * c) <= 1 for c, t in per.values())
    other = stratified_split(df, seed=7)
    assert other.exceptAll(a).count() > 0


def test_one_hot_blocks_and_unseen_values(spark):
    fit = spark.createDataFrame([("b",), ("a",), ("c",), ("",), (None,)], "device_type string")
    labels = fit_category_labels(fit, ["device_type"])
    assert labels["device_type"][:4] == ["", "a", "b", "c"] and len(labels["device_type"]) == 5
    from pyspark.ml import Pipeline

    model = Pipeline(stages=category_stages(labels, ["device_type"])).fit(fit)
    apply = spark.createDataFrame([("c",), ("zz",), (None,), ("",)], "device_type string")
    got = [list(r[0]) for r in model.transform(apply).select(vector_to_array("device_type__onehot")).collect()]
    assert got == [[0, 0, 0, 1, 0], [0, 0, 0, 0, 0], [0, 0, 0, 0, 1], [1, 0, 0, 0, 0]]


def test_population_standardisation(spark):
    df = spark.createDataFrame([(1, 5), (3, 5)], "hour_of_day int, day_of_week int")
    stage = standardize_stage(df, ["hour_of_day", "day_of_week"])
    got = [(r.hour_of_day__std, r.day_of_week__std) for r in stage.transform(df).collect()]
    assert got == [(-1.0, 0.0), (1.0, 0.0)]


def test_quotas_stay_within_one_of_each_share():
    rng = random.Random(4)
    for _ in range(300):
        counts = {k: rng.randint(0, 10_000) for k in range(rng.randint(1, 6))}
        quotas = stratum_quotas(counts, 0.2)
        assert sum(quotas.values()) == math.ceil(0.2 * sum(counts.values()))
        assert all(abs(quotas[k] - 0.2 * c) <= 1 for k, c in counts.items())


def test_split_of_no_rows_is_empty(spark):
    assert stratified_split(spark.createDataFrame([], "clicked int, x int")).count() == 0
