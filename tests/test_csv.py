"""CSV export parsing against a brute-force plain-Python parser, and the lossless CSV round trip."""

import csv
import io
import math

from pyspark.sql import functions as F

from pyspark.sql import types as T
from impressa.schema import EXPORT_FIELDS, IMPRESSION_SCHEMA
from impressa.sources.csv_exports import parse_export_lines
from impressa.sources.csv_files import read_csv, write_csv


def _plain_parse(lines_by_file):
    """Plain-Python reading of the same rules, for comparison."""
    out = []
    for name, lines in lines_by_file.items():
        header = next(csv.reader([lines[0].rstrip("\r")]))
        header = [h.strip() for h in header]
        for no, raw in enumerate(lines[1:], start=2):
            text = raw[:-1] if raw.endswith("\r") else raw
            if text == "":
                continue
            if text.count('"') % 2 == 1:
                continue
            fields = next(csv.reader(io.StringIO(text)))
            if len(fields) != len(header):
                continue
            row = {"export_file": name, "line_no": no}
            for col, dtype in EXPORT_FIELDS:
                cell = fields[header.index(col)] if col in header else None
                row[col] = _cell(cell, dtype.simpleString())
            out.append(row)
    return out


def _cell(cell, kind):
    if cell is None or cell == "":
        return None
    if kind == "string":
        return cell
    t = cell.strip()
    if kind == "double":
        if t.lower() in ("nan", "+nan", "-nan"):
            return "NaN"
        if t.lower() in ("inf", "+inf", "infinity", "+infinity"):
            return math.inf
        if t.lower() in ("-inf", "-infinity"):
            return -math.inf
    import re

    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return None
    if kind == "double":
        return float(t)
    from decimal import Decimal

    d = Decimal(t)
    if d != d.to_integral_value():
        return None
    v = int(d)
    lim = 2**31 if kind == "int" else 2**63
    return v if -lim <= v < lim else None


def test_export_lines_match_plain_parser(spark):
    # Made-up export files with odd lines: reordered and partial headers, quoting,
    # bad numbers, carriage returns, blank, truncated and repeated lines.
    files = {
        "a.csv": [
            "hour_of_day,content_type,user_id,os_version,region,session_length_sec,day_of_week,impression_id,clicked,ad_category,device_type,historical_ctr",
            '17,story,300,"v12 ""beta""",east,34.8,3,5100,1,news,ios,0.14',
            "9.0,video,301,v13,east,NaN,0,5101,0,crypto,iOS ,8%\r",
            ",video,user-17,v10,\"east, upper\",inf,4,5102,1.0,travel,ios,0,08",
            "",
            "1.5e1,in_feed,1.5e8,v10,west,-Infinity,4,99999999999999999999,2,finance,ios,1e-2",
            "1.5e1,in_feed,1.5e8,v10,west,-Infinity,4,99999999999999999999,2,finance,ios,1e-2",
            '12,in_feed,300,v1,"unclosed,0,1,2,3,4,5,6,7',
            "12,in_feed,300",
        ],
        "b.csv": [
            "user_id,device_type,hour_of_day,day_of_week,ad_category,content_type,historical_ctr,session_length_sec,clicked\r",
            "7,ios,24,9,Gaming, video ,-0.5,0,-1\r",
            "8,,23,6,,,1,5000.5,true\r",
        ],
    }
    rows = [(f, i + 1, line) for f, lines in files.items() for i, line in enumerate(lines)]
    lines = spark.createDataFrame(rows, "export_file string, line_no int, line string")
    got = [r.asDict() for r in parse_export_lines(lines).collect()]
    want = _plain_parse(files)

    def norm(d):
        return tuple((k, "NaN" if isinstance(v, float) and math.isnan(v) else v) for k, v in sorted(d.items()))

    def key(t):
        return tuple((k, repr(v)) for k, v in t)

    assert sorted(map(norm, got), key=key) == sorted(map(norm, want), key=key)
    assert len(got) == 6


def test_csv_round_trip_keeps_every_value(spark, tmp_path):
    import datetime

    # Made-up rows with empty strings, NULLs, commas, quotes, tabs, non-ASCII and non-finite numbers.
    rows = [
        (1, None, "", "v1,\"x\"", "nørth\tx", -1, 9, "", None, float("nan"), -1e300, 2,
         datetime.datetime(2026, 3, 2, 0, 0, 0, 1), datetime.datetime(2026, 3, 2, 23, 59, 59, 999999)),
        (2, 5, "ios ", "v" * 5000, " west", 99, 7, "Gaming", "video", 0.1 + 0.2, float("inf"), None,
         datetime.datetime(2026, 3, 3), datetime.datetime(2026, 3, 4, 1, 2, 3, 450000)),
        (2, 5, "ios ", "v" * 5000, " west", 99, 7, "Gaming", "video", 0.1 + 0.2, float("inf"), None,
         datetime.datetime(2026, 3, 3), datetime.datetime(2026, 3, 4, 1, 2, 3, 450000)),
    ]
    df = spark.createDataFrame(rows, IMPRESSION_SCHEMA)
    path = str(tmp_path / "csv")
    write_csv(df, path)
    back = read_csv(spark, path)
    assert back.schema == IMPRESSION_SCHEMA
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
    assert back.where(F.col("device_type") == "").count() == 1


def test_blocks_of_one_file_are_read_apart(spark, tmp_path):
    # Made-up files: line breaks, quotes and commas in cells, another column order, a byte order mark,
    # carriage returns, and a quote that never closes.
    texts = ["plain", "", None, 'a "b"\nc,\n\n"', "\n" * 9, "x\r\ny", '"', "line\n" * 40, "ü,"]
    cell = lambda t: "" if t is None else '"' + t.replace('"', '""') + '"'
    rows = [(i, texts[i * i % 9]) for i in range(400)]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.csv").write_text("id,text\n" + "".join(f"{i},{cell(t)}\n" for i, t in rows[:300]), newline="")
    (tmp_path / "in/b.csv").write_text("\ufeffmore,text,id\r\n" + "".join(f"id,{cell(t)},{i}\r\n" for i, t in rows[300:]), newline="")
    (tmp_path / "in/c.csv").write_text('text,id\nlast,400\n\none cell\n"open,401\nnot a row,402\n', newline="")
    schema = T.StructType().add("id", T.IntegerType()).add("text", T.StringType()).add("absent", T.DoubleType())
    want = sorted([(i, t, None) for i, t in rows + [(400, "last")]], key=repr)
    assert sorted(map(tuple, read_csv(spark, f"{tmp_path}/in", schema).collect()), key=repr) == want
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1500")
    try:
        blocks = spark.read.text(f"{tmp_path}/in/a.csv").select("_metadata.file_block_start").distinct().count()
        assert blocks > 10
        assert sorted(map(tuple, read_csv(spark, f"{tmp_path}/in", schema).collect()), key=repr) == want
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
