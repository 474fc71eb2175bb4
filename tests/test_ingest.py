"""CSV landing files to raw tables: made-up files covering the loader's edge cases."""

import csv
import datetime as dt
import io
import os

from pyspark.sql import functions as F

from harbourline.sources.ingest import ingest_files, read_csv_payload
from harbourline.sources.storage import new_run_dir
from harbourline.streaming.ingest import read_ingested, start_landing_ingest

T1 = dt.datetime(2021, 5, 3, 9, 0, 0)
T2 = dt.datetime(2021, 6, 1, 9, 0, 0)


def write(root, rel, data: bytes):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)


def payloads(spark, data: bytes, name="made_up.csv"):
    """What a file of these bytes gives, as lists of (key, value), in the order of its first cells."""
    root = new_run_dir(spark, "test_csv")
    write(root, name, data)
    rows = read_csv_payload(spark, [f"{root}/{name}"], root)
    found = rows.select("src_file", F.map_keys("payload").alias("keys"), F.map_values("payload").alias("vals")).collect()
    assert {r["src_file"] for r in found} <= {name}
    return sorted((list(zip(r["keys"], r["vals"])) for r in found), key=str)


def test_parse_keeps_text_exactly(spark):
    # Made-up file: BOM, empty cell, short line, extra cells, quoted newline.
    text = '\ufeffA,B,C\n1,,x\n2\n3,4,5,42,43\n4,"multi\nline", y \n'
    assert payloads(spark, text.encode()) == [
        [("\ufeffA", "1"), ("B", ""), ("C", "x")],
        [("\ufeffA", "2"), ("B", None), ("C", None)],
        [("\ufeffA", "3"), ("B", "4"), ("C", "5"), ("null", '["42", "43"]')],
        [("\ufeffA", "4"), ("B", "multi\nline"), ("C", " y ")],
    ]


def test_lines_of_all_kinds(spark):
    # Made-up file: repeated names, the header again as data, Windows line ends, stray and doubled quotes, no last line end.
    text = 'A,B,A\r\n1,"say ""hi"", all",2\r\n\r\nA,B,A\r\n3,5" pipe,"x"y\r\n  \r\n4,""'
    assert payloads(spark, text.encode(), "with space+plus.csv") == [
        [("A", "2"), ("B", 'say "hi", all')],
        [("A", "A"), ("B", "B")],
        [("A", "xy"), ("B", '5" pipe')],
        [("A", None), ("B", "")],
        [("A", None), ("B", None)],
    ]


def test_file_in_many_splits(spark):
    """Quoted cells over several lines, blank ones included, wherever a split cuts the file."""
    # Made-up notes.
    rows = [(str(k), "line\n\n" * (k % 4) + f'"{k}", end' + "x" * (k % 90)) for k in range(3000)]
    out = io.StringIO()
    csv.writer(out, lineterminator="\n").writerows([("id", "two\nlines"), *rows])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        found = payloads(spark, out.getvalue().encode())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found == sorted(([("id", k), ("two\nlines", note)] for k, note in rows), key=str)


def test_each_file_under_its_own_header_and_reloads(spark):
    root = new_run_dir(spark, "test_ingest")
    landing = f"{root}/landing"
    # Made-up files in the warehouse's landing layout.
    write(landing, "raw/mapping/lga_codes.csv", b"LGA_CODE,LGA_NAME\n10050,Alpha\n10100,Beta\xff\n")
    write(landing, "raw/mapping/lga_suburbs.csv", b"LGA_NAME,SUBURB_NAME\nAlpha,NORTH\n")
    write(landing, "raw/census/census_2016_g01_lga.csv", b"LGA_CODE_2016,Tot_P_P\n")
    loads = spark.createDataFrame(
        [("raw/mapping/lga_codes.csv", T1), ("raw/mapping/lga_codes.csv", T2),
         ("raw/mapping/lga_suburbs.csv", T1), ("raw/census/census_2016_g01_lga.csv", T1)],
        "src_file string, ingested_at timestamp",
    )
    tables = ingest_files(spark, landing, loads, f"{root}/raw")
    codes = tables.filter(F.col("table_name") == "lga_code_records")
    assert codes.count() == 4
    assert codes.filter(F.col("ingested_at") == F.lit(T2)).count() == 2
    names = sorted(r[0] for r in codes.filter(F.col("ingested_at") == F.lit(T1)).select(F.col("payload")["LGA_NAME"]).collect())
    assert names == ["Alpha", "Beta�"]
    suburb = tables.filter(F.col("table_name") == "suburb_records").first()
    assert suburb["payload"]["SUBURB_NAME"] == "NORTH" and suburb["payload"]["LGA_NAME"] == "Alpha"
    assert tables.filter(F.col("table_name") == "census_g01_records").count() == 0
    assert sorted(r[0] for r in tables.select("table_name").distinct().collect()) == [
        "lga_code_records", "suburb_records"
    ]


def test_stream_loads_each_file_once_across_restarts(spark):
    root = new_run_dir(spark, "test_stream_ingest")
    landing, raw, ckpt = f"{root}/landing", f"{root}/raw", f"{root}/checkpoint"
    # Made-up listing files arriving in two waves.
    write(landing, "raw/listings/full/a.csv", b"id,price\n1,$5\n2,$6\n")
    q = start_landing_ingest(spark, landing, raw, ckpt)
    q.awaitTermination()
    write(landing, "raw/listings/full/b.csv", b"id,price\n3,$7\n")
    q = start_landing_ingest(spark, landing, raw, ckpt)
    q.awaitTermination()
    q = start_landing_ingest(spark, landing, raw, ckpt)
    q.awaitTermination()
    rows = read_ingested(spark, raw)
    assert sorted(r[0] for r in rows.select(F.col("payload")["id"]).collect()) == ["1", "2", "3"]
    per_file = rows.groupBy("src_file").agg(F.count_distinct("ingested_at").alias("n")).collect()
    assert all(r["n"] == 1 for r in per_file)
