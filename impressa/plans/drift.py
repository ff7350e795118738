"""How far the inputs of live scoring requests have moved away from the training data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from impressa.operators.cleaning import clean
from impressa.operators.ranking import count_beyond
from impressa.operators.requests import request_features, validate_requests
from impressa.schema import REQUEST_FIELDS, REQUEST_STRING_FIELDS
from impressa.session import scratch_dir
from impressa.sources.tables import impressions_in, score_requests_in


def _values(rows: DataFrame, in_training: int) -> DataFrame:
    """One row per field value: feature, text or number, and the side it comes from."""
    fields = [
        F.struct(
            F.lit(n).alias("feature"),
            (F.col(n) if n in REQUEST_STRING_FIELDS else F.lit(None).cast("string")).alias("text"),
            (F.lit(None) if n in REQUEST_STRING_FIELDS else F.col(n)).cast("double").alias("number"),
        )
        for n in REQUEST_FIELDS
    ]
    return rows.select(F.inline(F.array(*fields)), F.lit(in_training).alias("in_training"))


def distribution_drift(training: DataFrame, serving: DataFrame) -> DataFrame:
    """Distance between the two sides' distributions of each request field, from 0 to 1.

    Strings: half the summed differences of the values' shares, with NULL as a
    value. Numbers: the largest difference of the shares at or below any value.
    Returns feature, drift, training_rows, serving_rows; drift is NULL if a
    side has no rows.
    """
    spark = training.sparkSession
    path = scratch_dir(spark, "value-counts")
    values = _values(training, 1).unionByName(_values(serving, 0))
    values.groupBy("feature", "text", "number").agg(
        F.sum("in_training").alias("training"), F.sum(1 - F.col("in_training")).alias("serving")
    ).write.parquet(path)
    counts = spark.read.parquet(path)
    sizes = counts.where(F.col("feature") == REQUEST_FIELDS[0]).agg(F.sum("training"), F.sum("serving")).first()
    n_training, n_serving = (int(n or 0) for n in sizes)
    features = spark.createDataFrame([(n,) for n in REQUEST_FIELDS], "feature string")
    if n_training and n_serving:
        gaps = counts.withColumn("gap", F.col("training") / n_training - F.col("serving") / n_serving)
        is_text = F.col("feature").isin(*REQUEST_STRING_FIELDS)
        texts = gaps.where(is_text).groupBy("feature").agg((F.sum(F.abs("gap")) / 2).alias("drift"))
        below = count_beyond(
            gaps.where(~is_text), "number", weight="gap", partition_by=["feature"], descending=False, out="below", rows=counts.count()
        )
        numbers = below.groupBy("feature").agg(F.max(F.abs(F.col("below") + F.col("gap"))).alias("drift"))
        drift = texts.unionByName(numbers).select("feature", F.least("drift", F.lit(1.0)).alias("drift"))
    else:
        drift = features.select("feature", F.lit(None).cast("double").alias("drift"))
    return features.join(drift, "feature", "left").select(
        "feature", "drift", F.lit(n_training).cast("long").alias("training_rows"), F.lit(n_serving).cast("long").alias("serving_rows")
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift of each request field between cleaned impressions and accepted scoring requests."""
    serving = request_features(validate_requests(score_requests_in(spark, data_dir)))
    return distribution_drift(clean(impressions_in(spark, data_dir)), serving)
