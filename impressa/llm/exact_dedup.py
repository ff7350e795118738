"""Exact duplicates by progressive refinement: length, then prefix hash, then full hash.

Only small keys are grouped. The whole content is hashed for those texts alone
whose length and prefix occur more than once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from impressa.llm.common import SPACE, read_table, stored


def squeezed(text: Column) -> Column:
    """The text without ASCII white space; NULL counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACE + "+", "")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", prefix_chars: int = 128, carry: tuple[str, ...] = ()) -> DataFrame:
    """Find texts that are equal apart from white space, and the row of each group that stays.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``,
    ``kept``, and the columns named in ``carry``. The row with the longest original text stays, then the smallest
    id. NULL texts equal empty ones. Rows that repeat an id count as members of
    their group, and all rows with the id that stays are kept. NULL ids lose
    every tie. Other columns are ignored; an empty table gives an empty result.
    """
    content = squeezed(F.col(text_col))
    # In a struct, so that no name meets one used here.
    carried = ["carried"] if carry else []
    texts = docs.select(
        F.col(id_col).alias("doc_id"),
        F.char_length(F.coalesce(F.col(text_col), F.lit(""))).cast("long").alias("n_chars"),
        content.alias("content"),
        *(F.struct(*carry).alias(c) for c in carried),
    ).select(
        "doc_id",
        "n_chars",
        F.char_length("content").alias("length"),
        F.hash(F.left("content", F.lit(prefix_chars))).alias("prefix"),
        "content",
        *carried,
    )
    keys = stored(texts.drop("content"), "dedup-keys")
    lengths = stored(keys.groupBy("length").count().where("count > 1").drop("count"), "dedup-lengths")
    prefixes = keys.join(lengths, "length", "left_semi").groupBy("length", "prefix").count().where("count > 1").drop("count")
    prefixes = stored(prefixes, "dedup-prefixes")

    hashed = stored(
        texts.join(prefixes, ["length", "prefix"], "left_semi").select("doc_id", "n_chars", F.sha2("content", 256).alias("digest"), *carried),
        "dedup-digests",
    )
    # Longest original first, then the smallest id; a struct minimum combines before the shuffle.
    best = F.min(F.struct((-F.col("n_chars")).alias("shortness"), F.col("doc_id").isNull().alias("no_id"), F.col("doc_id")))
    # Stored, so that the join isn't tied to the aggregate's shuffle and may split a very large group.
    groups = stored(hashed.groupBy("digest").agg(best.doc_id.alias("keep_id"), F.count("*").alias("group_size")), "dedup-groups")
    repeated = hashed.join(groups, "digest").select("doc_id", "keep_id", "group_size", *carried)
    single = keys.join(prefixes, ["length", "prefix"], "left_anti").select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), *carried)
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    return repeated.unionByName(single).select("doc_id", "keep_id", "group_size", kept, *(F.col("carried")[c].alias(c) for c in carry))


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat another's text, and which copy stays? With the digest of each text."""
    docs = read_table(spark, data_dir, "documents")
    return exact_duplicates(docs.withColumn("text_sha256", F.sha2(squeezed(F.col("text")), 256)), carry=("text_sha256",))
