"""Prepare the ``documents`` table of a data folder for training, stage by stage.

Each stage takes (spark, docs, data_dir) and returns what it keeps; ``run``
writes every stage's result to the shared checkpoint folder and reads it again,
so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from impressa.llm import line_dedup, mixing, quality, sentencepiece_codec, simhash_dedup
from impressa.llm.common import read_table, stored


def drop_poor_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules."""
    # Columns named as those that the verdict adds are put aside meanwhile.
    aside = {c: f"document {c}" for c in docs.columns if c in ("stats", "base_failed", "kept")}
    judged = quality.judge_quality(docs.withColumnsRenamed(aside)).where("kept").drop("stats", "base_failed", "kept")
    return judged.withColumnsRenamed({new: old for old, new in aside.items()}).select(*docs.columns)


def cut_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that many sources share; every document stays."""
    cut = line_dedup.remove_boilerplate(docs)
    return cut.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash_dedup.drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or thin documents until the sources have their target weights."""
    return mixing.repeat_documents(docs, mixing.cycled_weights(docs))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Append the token ids of each text, and the text that they decode to."""
    return sentencepiece_codec.encode_texts(docs, sentencepiece_codec.default_model())


STAGES = [
    ("quality rules", drop_poor_quality),
    ("line dedup", cut_boilerplate),
    ("near duplicates", drop_near_duplicates),
    ("mixing", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the encoded training mix."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
