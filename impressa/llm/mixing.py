"""Mix sources of text to target weights by repeating or thinning their documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from impressa.llm.common import WORD, read_table, stored, unit_hash


def source_rates(sizes: DataFrame, weights: DataFrame, total: float, max_repeats: float = 3.0) -> DataFrame:
    """Target size and repetition rate of each source.

    ``sizes`` has (source, source_size), ``weights`` (source, weight). Targets
    share ``total`` by weight; a source takes ``max_repeats`` times its size at
    most, and what it can't take is shared again among the others by weight.

    All targets are min(cap, level * weight) for one common level. The level
    rises until the targets add up; each step is one small aggregation, and
    only the level itself comes to the driver.
    """
    capped = stored(
        sizes.join(weights, sizes.source.eqNullSafe(weights.source)).select(
            sizes.source, "source_size", F.col("weight").cast("double").alias("weight"), (F.col("source_size") * F.lit(float(max_repeats))).alias("cap")
        ),
        "source-caps",
    )
    level = 0.0
    while True:
        full = F.col("cap") <= F.lit(level) * F.col("weight")
        taken, open_weight = capped.agg(
            F.coalesce(F.sum(F.when(full, F.col("cap"))), F.lit(0.0)), F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0))
        ).first()
        higher = (total - taken) / open_weight if open_weight else level
        if higher <= level * (1 + 1e-12):
            break
        level = higher
    target = F.least(F.col("cap"), F.lit(level) * F.col("weight"))
    return capped.select(
        "source",
        "source_size",
        target.alias("target"),
        F.when(F.col("source_size") > 0, F.least(target / F.col("source_size"), F.lit(float(max_repeats)))).otherwise(0.0).alias("rate"),
    )


def mix_rates(sized: DataFrame, weights: DataFrame, share: float = 1.0, max_repeats: float = 3.0) -> DataFrame:
    """Rates for a mix that holds ``share`` times all words of ``sized`` (source, size)."""
    sources = stored(sized.groupBy("source").agg(F.sum("size").alias("source_size")), "source-sizes")
    total = sources.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0] * share
    return stored(source_rates(sources, weights, total, max_repeats), "source-rates")


def copies(rate: Column, doc_id: Column, size: Column, seed: int) -> Column:
    """floor(rate) copies, plus one with the probability of the rate's fraction; none of empty texts."""
    extra = unit_hash(doc_id, seed=seed) < rate - F.floor(rate)
    return F.when(size > 0, F.floor(rate) + extra.cast("long")).otherwise(F.lit(0)).cast("long")


def text_size(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def mix_sources(docs: DataFrame, weights: DataFrame, share: float = 1.0, max_repeats: float = 3.0, seed: int = 17) -> DataFrame:
    """How often each document enters the mix.

    ``docs`` has ``doc_id``, ``text``, ``source``; ``weights`` has one row
    (source, weight) per source. The copy drawn by chance depends on seed and
    id alone, so reruns agree.

    Returns doc_id, source, size, source_size, target, copies, one row per
    input row. Size counts words; NULL and empty texts have none and are never
    taken. NULL is a source like any other. Rows that repeat an id share its
    draw. Sources without a weight are left out of the mix and the result.
    """
    sized = stored(docs.select("doc_id", "source", text_size(F.col("text")).alias("size")), "document-sizes")
    rates = mix_rates(sized, weights, share, max_repeats).withColumnRenamed("source", "rate_source")
    return sized.join(rates, sized.source.eqNullSafe(rates.rate_source)).select(
        "doc_id", "source", "size", "source_size", "target", copies(F.col("rate"), F.col("doc_id"), F.col("size"), seed).alias("copies")
    )


def repeat_documents(docs: DataFrame, weights: DataFrame, share: float = 1.0, max_repeats: float = 3.0, seed: int = 17) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as ``mix_sources`` takes it, with its columns as given."""
    rates = mix_rates(docs.select("source", text_size(F.col("text")).alias("size")), weights, share, max_repeats)
    rows = docs.select(F.struct("*").alias("row"))
    taken = copies(F.col("rate"), F.col("row.doc_id"), text_size(F.col("row.text")), seed)
    return (
        rows.join(rates, F.col("row.source").eqNullSafe(rates.source))
        .select("row", taken.cast("int").alias("copies"))
        .where("copies > 0")
        .select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))))
        .select("row.*")
    )


def cycled_weights(docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """Give the sources, sorted by code point with NULL last, the weights in turn."""
    ordered = docs.select("source").distinct().orderBy(F.col("source").asc_nulls_last())
    numbered = ordered.rdd.zipWithIndex().map(lambda pair: (pair[0][0], float(weights[pair[1] % len(weights)])))
    return docs.sparkSession.createDataFrame(numbered, "source string, weight double")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document does the weighted mix of all sources take?"""
    docs = read_table(spark, data_dir, "documents")
    return mix_sources(docs, cycled_weights(docs)).withColumn("taken", F.col("size") * F.col("copies"))

