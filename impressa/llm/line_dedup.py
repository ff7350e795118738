"""Remove boilerplate lines: lines that stand on many different sites.

A HyperLogLog sketch per line estimates on how many sites it stands. Lines
whose estimate lies near the threshold are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from impressa.llm.common import SPACE, read_table, stored

#: Registers per sketch as a power of two; the relative error is about 1.04 / sqrt(2 ** LG_K).
LG_K = 10
BAND = 5 * 1.04 / 2 ** (LG_K / 2)


def _lines(docs: DataFrame) -> DataFrame:
    """One row per line that has a word: document, version, site, position, line hash."""
    return docs.select("doc_id", F.xxhash64("text").alias("version"), "site", F.posexplode(F.split("text", "\n")).alias("position", "line")).select(
        "doc_id", "version", "site", "position", F.xxhash64(F.regexp_replace("line", f"^{SPACE}+|{SPACE}+$", "")).alias("line"), F.col("line").rlike(r"[^\x20\x09-\x0D]").alias("has_word")
    ).where("has_word").drop("has_word")


def boilerplate_lines(docs: DataFrame, min_sites: int) -> DataFrame:
    """Hashes of the lines on ``min_sites`` or more sites, with the smallest document id that has each.

    ``docs`` has doc_id, site, text. Sketches combine before the shuffle, so a
    line in a third of all documents costs one row per task.
    """
    lines = _lines(docs)
    spread = stored(
        lines.groupBy("line")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("site"), F.lit(LG_K))).alias("sites"), F.min("doc_id").alias("first_id"))
        .where(F.col("sites") >= min_sites * (1 - BAND)),
        "line-spread",
    )
    near = F.abs(F.col("sites") - min_sites) <= min_sites * BAND
    exact = (
        lines.join(spread.where(near), "line", "left_semi")
        .groupBy("line", "site").count()
        .groupBy("line").agg(F.count("*").alias("exact_sites"))
    )
    counted = spread.where(near).join(exact, "line").where(F.col("exact_sites") >= min_sites)
    return spread.where(~near).select("line", "first_id").unionByName(counted.select("line", "first_id"))


def remove_boilerplate(docs: DataFrame, site_col: str = "source", min_sites: int | None = None) -> DataFrame:
    """Cut boilerplate lines from ``text``; the document with the smallest id keeps its copy.

    Boilerplate stands on ``min_sites`` sites or more; by default on half of all
    sites, and on two at least.

    Returns the rows and columns given, plus ``n_removed`` unless that name is
    taken. Lines are compared without white space at their ends; lines without
    a word always stay. Documents that lose every line stay with an empty text.
    NULL texts stay NULL, a NULL site counts as one more site, and of rows that
    repeat an id each is cut by its own text. An empty table stays empty.
    """
    slim = docs.select("doc_id", F.coalesce(F.col(site_col).cast("string"), F.lit("\u0000")).alias("site"), "text")
    if min_sites is None:
        min_sites = max(2, -(-slim.select("site").distinct().count() // 2))
    boilerplate = stored(boilerplate_lines(slim, min_sites), "boilerplate-lines")
    cuts = (
        _lines(slim).join(boilerplate, "line").where(~F.col("doc_id").eqNullSafe(F.col("first_id")))
        .groupBy("doc_id", "version").agg(F.sort_array(F.collect_set("position")).alias("cuts"))
    )
    cuts = stored(cuts, "line-cuts").withColumnsRenamed({"doc_id": "cut_id", "version": "cut_version"})
    # The cuts grow with the documents, so they are merged, not broadcast, at every size.
    same = F.col("row.doc_id").eqNullSafe(F.col("cut_id")) & (F.xxhash64("row.text") == F.col("cut_version"))
    rows = docs.select(F.struct("*").alias("row")).join(cuts.hint("merge"), same, "left")
    rows = rows.withColumn("lines", F.split("row.text", "\n"))
    # What stays are the runs between neighbouring cuts: linear in the number of lines.
    bounds = F.concat(F.array(F.lit(-1)), F.col("cuts"), F.array(F.size("lines")))
    runs = F.transform(F.arrays_zip(F.slice("bounds", 1, F.size("bounds") - 1).alias("a"), F.slice("bounds", 2, F.size("bounds") - 1).alias("b")), lambda x: F.slice(F.col("lines"), x.a + 2, x.b - x.a - 1))
    text = F.when(F.col("cuts").isNull(), F.col("row.text")).otherwise(F.array_join(F.flatten(runs), "\n"))
    removed = [] if "n_removed" in docs.columns else [F.coalesce(F.size("cuts"), F.lit(0)).alias("n_removed")]
    kept = [text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns]
    return rows.withColumn("bounds", bounds).select(*kept, *removed)


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that half of the sources or more share."""
    return remove_boilerplate(read_table(spark, data_dir, "documents"))
