"""CSV files of impressions: a lossless writer, and a reader for files of any size and column order.

A quoted cell may hold line breaks, so a block of a file doesn't show by itself
where its first record begins. Counting the quotes of each block tells, and the
blocks of one file are then read by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from impressa.schema import IMPRESSION_SCHEMA
from impressa.session import stored
from impressa.sources.csv_exports import CSV_LINE, CSV_TOKEN, without_return

# Options of the writer so that every value survives a round trip:
# RFC 4180 quoting, NULL as an empty cell (an empty string is written as ""),
# no white-space trimming, explicit non-finite spellings, microsecond timestamps.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nanValue": "NaN",
    "positiveInf": "Infinity",
    "negativeInf": "-Infinity",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with one header line and no index column, replacing earlier output."""
    writer = df.write.mode("overwrite").option("emptyValue", '""')
    for k, v in CSV_OPTIONS.items():
        writer = writer.option(k, v)
    writer.csv(path)


def read_records(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """The records of the CSV files at ``path``, headers included, and the files' headers.

    Returns (file, at, record) and (file, at, header); a header's ``at`` is that of
    its record. Line breaks within quotes stay in the record. A record whose
    quotes never close is left out, so that it can't take in the rest of its file.
    """
    text = spark.read.option("lineSep", "\n").text(path)
    lines = text.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"),
        (F.regexp_count("value", F.lit('"')) % 2).alias("odd"),
        F.col("value").alias("line"),
    )
    # Stored, as another read may cut the files into other blocks.
    lines = stored(lines, "csv-lines")
    in_file = Window.partitionBy("file")
    earlier = in_file.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file", "block").agg(F.sum("odd").alias("odds")).select(
        "file", "block", "odds", F.coalesce(F.sum("odds").over(earlier), F.lit(0)).alias("before"), F.sum("odds").over(in_file).alias("total")
    )
    blocks = stored(blocks.where("odds > 0 OR before % 2 = 1"), "csv-blocks")
    single = lines.join(blocks, ["file", "block"], "left_anti").select("file", "at", F.col("line").alias("record"))

    # Lines with an odd number of quotes open and close records in turn.
    so_far = Window.partitionBy("file", "block").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    mixed = lines.join(blocks, ["file", "block"]).withColumn("seen", F.col("before") + F.coalesce(F.sum("odd").over(so_far), F.lit(0)))
    # A line that is a record by itself is its own group; the lines of a longer one share its number.
    part = (F.col("odd") == 1) | (F.col("seen") % 2 == 1)
    number = F.floor(F.col("seen") / 2)
    longer = (
        mixed.where(part & (number < F.floor(F.col("total") / 2)))
        .groupBy("file", number.alias("number"))
        .agg(F.array_sort(F.collect_list(F.struct("block", "at", "line"))).alias("lines"))
        .select("file", F.col("lines")[0]["at"].alias("at"), F.array_join("lines.line", "\n").alias("record"))
    )
    records = single.unionByName(mixed.where(~part).select("file", "at", F.col("line").alias("record"))).unionByName(longer)
    first = lines.where("block = 0").groupBy("file").agg(F.min("at").alias("at"))
    return records, stored(records.join(first, ["file", "at"]).withColumnRenamed("record", "header"), "csv-headers")


def _cells(record: Column) -> Column:
    """The cells of a record: NULL if empty, "" if empty within quotes."""
    tokens = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(CSV_TOKEN), 1)
    inner = lambda t: F.replace(F.substring(t, F.lit(2), F.length(t) - 2), F.lit('""'), F.lit('"'))
    return F.transform(tokens, lambda t: F.when(t.startswith('"'), inner(t)).when(t != "", t))


def read_csv(spark: SparkSession, path: str, schema: T.StructType = IMPRESSION_SCHEMA) -> DataFrame:
    """Read CSV files, each by its own header, and cast each column to its declared type.

    Columns that a header lacks are NULL, as are cells that don't fit their
    type. Empty lines and records that aren't well formed or don't have as many
    cells as their header are skipped. One large file is read by many tasks.
    """
    records, headers = read_records(spark, path)
    names = headers.select("file", F.col("at").alias("header_at"), F.transform(_cells(without_return(F.regexp_replace("header", "^\ufeff", ""))), F.trim).alias("names"))
    text = records.withColumn("record", without_return(F.col("record"))).where((F.col("record") != "") & F.col("record").rlike(CSV_LINE))
    rows = text.select("file", "at", _cells(F.col("record")).alias("cells")).join(names, "file")
    rows = rows.where((F.col("at") != F.col("header_at")) & (F.size("cells") == F.size("names")))
    place = lambda field: F.array_position("names", F.lit(field.name)).cast("int")
    return rows.select(*[F.when(place(f) > 0, F.try_element_at("cells", place(f))).try_cast(f.dataType).alias(f.name) for f in schema.fields])
