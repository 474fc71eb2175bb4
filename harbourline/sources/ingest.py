"""Load headed CSV landing files into append-only raw tables.

Every data line of a landing file becomes one raw row
``(payload map<string,string>, src_file, ingested_at)``: the file's own header
line gives the keys, cell text is kept exactly (untrimmed, empty cells as
empty text), a line shorter than the header gives NULL for the missing keys,
and extra cells are kept under the key ``null`` as a JSON list of text. A
byte-order mark stays part of the first key, and undecodable bytes are
replaced instead of failing the load.

Spark's CSV reader applies one header to all files, reads empty cells as
NULL and drops both the byte-order mark and extra cells, so it cannot keep
those distinctions. Files are therefore read as lines, which Spark splits among
tasks however large a file is, and cut into cells by column functions. A first
pass over the lines finds each file's header, whether it begins with a
byte-order mark and whether quoted cells span lines; only the lines of such
files are sorted to put their records together.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from harbourline.sources.raw import CENSUS_G01, CENSUS_G02, LGA_CODES, LISTINGS, RAW_SCHEMA, RAW_TABLES, SUBURBS
from harbourline.sources.storage import new_run_dir, write_table

log = logging.getLogger(__name__)

# Landing path prefixes of the five datasets, relative to the landing root.
DEFAULT_ROUTES = [
    ("raw/listings/", LISTINGS),
    ("raw/mapping/lga_codes", LGA_CODES),
    ("raw/mapping/lga_suburbs", SUBURBS),
    ("raw/census/census_2016_g01", CENSUS_G01),
    ("raw/census/census_2016_g02", CENSUS_G02),
]

EXTRA_CELLS_KEY = "null"
BYTE_ORDER_MARK = "\ufeff"
# A comma and a cell: quoted, with doubled quotes inside, or plain. Nothing is given back once
# matched, so long cells need no stack.
QUOTED = '"[^"]*+(?:""[^"]*+)*+'
CELL = f',({QUOTED}"[^,]*+|[^,]*+)'
# A line whose last cell begins with a quote that is not closed.
OPEN_CELL = f'^(?:(?:{QUOTED}"[^,]*+|[^",][^,]*+|),)*+{QUOTED}$'


def split_cells(record: Column) -> Column:
    """The cells of one CSV record, unquoted."""
    cells = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(CELL), F.lit(1))
    unquoted = lambda c: F.replace(F.regexp_replace(c, '(?s)^"(.*)"([^"]*)$', "$1$2"), F.lit('""'), F.lit('"'))
    return F.transform(cells, lambda c: F.when(c.startswith('"'), unquoted(c)).otherwise(c))


def _read_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """``path, size, block, at, line``: the files' lines, with the split each belongs to and its order there."""
    meta = F.col("_metadata")
    lines = spark.read.option("lineSep", "\n").text(paths)
    return lines.select(
        meta["file_path"].alias("path"), meta["file_size"].alias("size"), meta["file_block_start"].alias("block"),
        F.monotonically_increasing_id().alias("at"), F.col("value").alias("line"))


def scan_files(lines: DataFrame) -> DataFrame:
    """One row for each file: ``path, header, has_mark, spans_lines``, from its lines.

    ``has_mark`` tells whether it begins with a byte-order mark, which the line
    reader leaves out: the file is then longer than its lines.
    """
    return lines.groupBy("path").agg(
        F.min_by("line", F.struct("block", "at")).alias("header"),
        (F.first("size") - F.sum(F.octet_length("line") + 1) >= 2).alias("has_mark"),
        F.bool_or(F.col("line").rlike(OPEN_CELL)).alias("spans_lines"))


def _single_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """``path, header, has_mark, line`` of all data lines, for files with a record on each line."""
    every = lines.select("path", "line").join(files, "path")
    # Lines equal to the header are all alike: all but one are data.
    headers = every.filter("line = header").groupBy("path", "header", "has_mark").agg(F.count("*").alias("n")).filter("n > 1")
    repeated = headers.select("path", "header", "has_mark", F.explode(F.array_repeat("header", (F.col("n") - 1).cast("int"))).alias("line"))
    return every.filter("line <> header").select("path", "header", "has_mark", "line").unionByName(repeated)


def _spanning_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """The same for files with quoted cells that span lines; their lines are joined to records.

    A line begins a record if an even number of quotes comes before it in its
    file. Quotes are counted within each split, and then over the splits.
    """
    in_block = Window.partitionBy("path", "block").orderBy("at")
    blocks_before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    quotes = F.octet_length("line") - F.octet_length(F.replace("line", F.lit('"'), F.lit("")))
    earlier = lines.groupBy("path", "block").agg(F.sum(quotes).alias("quotes"))
    earlier = earlier.select("path", "block", F.coalesce(F.sum("quotes").over(blocks_before), F.lit(0)).alias("earlier"))
    begins = (F.col("earlier") + F.sum(quotes).over(in_block) - quotes) % 2 == 0
    placed = lines.join(earlier, ["path", "block"]).withColumn("begin", F.when(begins, F.struct("block", "at")))
    # A split may begin with the rest of the last record before it.
    carried = placed.groupBy("path", "block").agg(F.max("begin").alias("begin")).select("path", "block", F.max("begin").over(blocks_before).alias("carried"))
    numbered = placed.join(carried, ["path", "block"]).withColumn("record", F.coalesce(F.max("begin").over(in_block), F.col("carried")))
    parts = F.array_sort(F.collect_list(F.struct("block", "at", "line")))
    records = numbered.groupBy("path", "record").agg(F.array_join(F.transform(parts, lambda part: part["line"]), "\n").alias("line"))
    first = records.groupBy("path").agg(F.min("record").alias("first"), F.min_by("line", "record").alias("header"))
    return records.join(first, "path").filter("record <> first").join(files.select("path", "has_mark"), "path").select("path", "header", "has_mark", "line")


def _payload(cells: Column, header: Column) -> Column:
    """Cells under the names of the header: NULL where a line is short, and cells beyond it as one JSON list."""
    names = F.array_distinct(header)
    # Of repeated names the first gives the place and the last the value.
    last = lambda name: F.size(header) - F.array_position(F.reverse(header), name)
    named = F.map_from_arrays(names, F.transform(names, lambda name: F.get(cells, last(name).cast("int"))))
    as_json = F.transform(F.slice(cells, F.size(header) + 1, F.greatest(F.size(cells) - F.size(header), F.lit(0))), lambda c: F.regexp_extract(F.to_json(F.array(c)), r"(?s)^\[(.*)\]$", 1))
    extra = F.create_map(F.lit(EXTRA_CELLS_KEY), F.concat(F.lit("["), F.array_join(as_json, ", "), F.lit("]")))
    return F.when(F.size(cells) > F.size(header), F.map_concat(F.map_filter(named, lambda k, _: k != EXTRA_CELLS_KEY), extra)).otherwise(named)


def read_csv_payload(spark: SparkSession, paths: list[str], landing_root: str) -> DataFrame:
    """Records of the given CSV files as ``(src_file, payload)``.

    ``src_file`` is the file path relative to ``landing_root``. Blank lines give
    no record. Files must not be compressed. Where a file has cells that span
    lines, all its cells with quotes must be quoted themselves.
    """
    if not paths:
        return spark.createDataFrame([], "src_file string, payload map<string,string>")
    folder = new_run_dir(spark, "csv_files")
    lines = _read_lines(spark, paths)
    files = write_table(scan_files(lines), f"{folder}/files")
    records = _single_lines(lines, files.filter("NOT spans_lines"))
    spanning = files.filter("spans_lines")
    if not spanning.isEmpty():
        # Written first, as the order of lines only holds within one read.
        kept = write_table(lines.join(spanning.select("path"), "path"), f"{folder}/spanning")
        records = records.unionByName(_spanning_lines(kept, spanning))
    text = lambda line: F.make_valid_utf8(F.regexp_replace(line, "\r$", ""))
    header = F.concat(F.when(F.col("has_mark"), BYTE_ORDER_MARK).otherwise(""), text(F.col("header")))
    cells = records.select("path", split_cells(header).alias("header"), text(F.col("line")).alias("line")).filter("line <> ''").withColumn("cells", split_cells(F.col("line")))
    return cells.select(relative_path(_decoded(F.col("path")), landing_root).alias("src_file"), _payload(F.col("cells"), F.col("header")).alias("payload"))


def _decoded(path: Column) -> Column:
    """A file path without percent signs for special characters; a plus sign stands for itself."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def relative_path(path: F.Column, landing_root: str) -> F.Column:
    """Path below the landing root, whatever URI scheme the file source reports."""
    root = landing_root.rstrip("/").split(":", 1)[-1].lstrip("/")
    return F.regexp_extract(path, "^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?/*" + _regex_quote(root) + "/(.*)$", 1)


def _regex_quote(text: str) -> str:
    return "".join("\\" + c if c in r".^$*+?{}[]\|()" else c for c in text)


def route_tables(src_file: F.Column, routes=DEFAULT_ROUTES) -> F.Column:
    """Raw table of a landing file, by the first matching path prefix."""
    table = F.lit(None).cast("string")
    for prefix, name in reversed(routes):
        table = F.when(src_file.startswith(prefix), F.lit(name)).otherwise(table)
    return table


def landing_files(spark: SparkSession, landing_root: str) -> DataFrame:
    """``path, src_file`` of every ``*.csv`` file below the landing root; the files are only listed, not read."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv").load(landing_root)
    return found.select("path", relative_path(F.col("path"), landing_root).alias("src_file"))


def create_raw_tables(spark: SparkSession, raw_root: str) -> None:
    """Create each raw table folder that does not exist yet (an empty, typed table)."""
    for table in RAW_TABLES:
        spark.createDataFrame([], RAW_SCHEMA).write.mode("ignore").parquet(f"{raw_root.rstrip('/')}/table_name={table}")


def read_raw_tables(spark: SparkSession, raw_root: str) -> DataFrame:
    """All raw tables written by this module, with their ``table_name``."""
    return spark.read.schema(RAW_SCHEMA + ", table_name string").parquet(raw_root)


def ingest_files(spark: SparkSession, landing_root: str, loads: DataFrame, raw_root: str,
                 routes=DEFAULT_ROUTES) -> DataFrame:
    """Append the landing files named by a load plan to the raw tables.

    ``loads`` has one row per load: ``src_file`` (relative to the landing root)
    and ``ingested_at``. Every data line of the file is appended once per load
    with that load's timestamp, so a reloaded file doubles its lines. A file
    without data lines only logs a warning. All loads are written by one job,
    which commits as a whole.
    """
    create_raw_tables(spark, raw_root)
    wanted = loads.select("src_file", "ingested_at")
    planned = landing_files(spark, landing_root).join(wanted, "src_file", "left_semi")
    records = read_csv_payload(spark, [r["path"] for r in planned.collect()], landing_root)  # one path for each file
    stamped = records.join(wanted, "src_file")
    rows = stamped.select("payload", "src_file", "ingested_at", route_tables(F.col("src_file"), routes).alias("table_name"))
    rows.filter(F.col("table_name").isNotNull()).write.mode("append").partitionBy("table_name").parquet(raw_root)
    loaded = read_raw_tables(spark, raw_root)
    empty = wanted.select("src_file").distinct().join(loaded.select("src_file"), "src_file", "left_anti")
    for r in empty.collect():  # one row for each empty file
        log.warning("landing file %s has no data rows; skipped", r["src_file"])
    return loaded


def append_bronze(records: DataFrame, raw_root: str, table: str, ingested_at) -> None:
    """Append parsed records ``(src_file, payload)`` to one raw table with one load timestamp.

    Appending the same file again adds its lines again: loads are append-only.
    """
    stamped = records.select("payload", "src_file", F.lit(ingested_at).cast("timestamp").alias("ingested_at"))
    stamped.write.mode("append").parquet(f"{raw_root.rstrip('/')}/table_name={table}")


def ingest_manifest(spark: SparkSession, landing_root: str, manifest: dict[str, str], raw_root: str,
                    ingested_at) -> DataFrame:
    """Create missing raw tables, then load each ``{relative path: table}`` file as one load.

    All files of the manifest share the load timestamp ``ingested_at``; a file
    without data lines only logs a warning.
    """
    loads = spark.createDataFrame([(path, ingested_at) for path in manifest], "src_file string, ingested_at timestamp")
    return ingest_files(spark, landing_root, loads, raw_root, routes=list(manifest.items()))
