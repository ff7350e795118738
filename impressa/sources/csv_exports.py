"""Impression CSV exports stored as text lines, parsed by each file's own header.

Exports arrive as (export_file, line_no, line) rows. Every line is tokenised
on its own with a CSV grammar (comma separated, double-quoted fields may hold
commas and doubled quotes) by JVM regular expressions; line 1 of each file
names the columns, and each data line is typed by that header.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from impressa.functions.parsing import parse_cells
from impressa.schema import EXPORT_FIELDS

# One CSV field: a double-quoted field (doubled quotes inside) or an unquoted run.
# Possessive quantifiers keep matching linear on long values.
CSV_FIELD = r'"(?:[^"]++|"")*+"|[^,"]*+'
CSV_LINE = rf"^(?:{CSV_FIELD})(?:,(?:{CSV_FIELD}))*+$"
CSV_TOKEN = rf",({CSV_FIELD})"


def split_csv_line(line: F.Column) -> F.Column:
    """Fields of one CSV line, unquoted; NULL when the line is not well formed."""
    tokens = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CSV_TOKEN), 1)
    unquoted = F.transform(
        tokens,
        lambda t: F.when(
            t.startswith('"'),
            F.regexp_replace(F.substring(t, F.lit(2), F.length(t) - 2), '""', '"'),
        ).otherwise(t),
    )
    return F.when(line.rlike(CSV_LINE), unquoted)


def parse_export_lines(lines: DataFrame, fields=EXPORT_FIELDS) -> DataFrame:
    """Typed impression rows from export lines (export_file, line_no, line), whose line 1 is the header."""
    headers = lines.where(F.col("line_no") == 1).select("export_file", F.col("line").alias("header"))
    return parse_lines(lines.where(F.col("line_no") > 1).select("export_file", "line_no", "line"), headers, fields)


def parse_lines(lines: DataFrame, headers: DataFrame, fields=EXPORT_FIELDS) -> DataFrame:
    """Typed rows from ``lines``, each by its file's row in ``headers`` (export_file, header).

    A trailing carriage return is dropped. Blank lines, lines with an
    unclosed quote and lines whose field count differs from their file's
    header are skipped; repeated lines are kept. Columns a header lacks are
    NULL; cells that do not parse as their column's type are NULL. Other
    columns of ``lines`` are kept.
    """
    keys = [c for c in lines.columns if c != "line"]
    names = headers.select(
        "export_file", F.transform(split_csv_line(without_return(F.col("header"))), lambda h: F.trim(h)).alias("__header")
    )
    data = (
        lines.withColumn("__text", without_return(F.col("line")))
        .where(F.col("__text") != "")
        .withColumn("__fields", split_csv_line(F.col("__text")))
        .where(F.col("__fields").isNotNull())
    )
    # One header row per file; the join is by file, so a skewed file only
    # skews the data side, which adaptive execution splits.
    joined = data.join(names, "export_file").where(F.size("__fields") == F.size("__header"))
    cells = {}
    for name, _ in fields:
        pos = F.array_position(F.col("__header"), F.lit(name)).cast("int")
        cells[f"__cell_{name}"] = F.when(pos > 0, F.try_element_at(F.col("__fields"), pos))
    raw = joined.select(*keys, *[v.alias(k) for k, v in cells.items()])
    return parse_cells(raw, dict(fields)).select(*keys, *[name for name, _ in fields])


def without_return(line: F.Column) -> F.Column:
    return F.regexp_replace(line, "\r$", "")


def folder_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All lines of the files below ``folder``: export_file (path within the folder), line, at, opens_file.

    ``at`` grows along a file's block; ``opens_file`` marks the block that a file begins with.
    """
    root = re.sub(r"^\w+:(//[^/]*)?", "", folder).rstrip("/") + "/"
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    text = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(folder)
    return text.select(
        F.substr(path, F.instr(path, root) + len(root)).alias("export_file"),
        F.col("value").alias("line"),
        F.monotonically_increasing_id().alias("at"),
        (F.col("_metadata.file_block_start") == 0).alias("opens_file"),
    )
