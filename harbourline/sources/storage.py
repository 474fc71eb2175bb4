"""Where warehouse tables live, and how they are written and published.

Tables are written as Parquet under the shared folder the cluster names in
``spark.checkpoint.dir``; every run writes into a fresh, uniquely named folder,
so a failed or concurrent run never touches a table another run is reading,
and the library never deletes anything. Writing a table and reading it back
also cuts the lineage of long plans, so a lost executor recomputes from the
written files instead of from the raw tables.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"


def workspace_root(spark: SparkSession) -> str:
    """The shared folder for written tables: ``spark.checkpoint.dir``.

    The setting is read from the session. Only a local session without the
    setting (a test run on one machine) gets a fresh temporary folder, which is
    then set on the session; a cluster session must name a shared folder.
    """
    root = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None) or spark.conf.get(CHECKPOINT_CONF, None)
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="harbourline-")
    spark.conf.set(CHECKPOINT_CONF, root)
    return root


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of one job: ``<root>/harbourline/<name>/<stamp>-<id>``."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{workspace_root(spark)}/harbourline/{name}/{stamp}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet (optionally partitioned) and return a scan of it.

    The scan keeps the written schema, so a table without rows reads back as one.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*[F.col(f"`{c}`") for c in df.columns])


def replace_partitions(df: DataFrame, path: str, column: str) -> None:
    """Replace those partitions of the Parquet table at ``path`` that ``df`` has rows for; ``df`` may read the table itself.

    Spark writes the new files aside and exchanges them once all are complete.
    """
    writer = df.repartition(column).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(column).parquet(path)


def read_if_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``, empty if nothing has been written there yet. Other failures are raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def cache_compactly(df: DataFrame) -> DataFrame:
    """Cache ``df`` in a few partitions for each core.

    A cached result otherwise keeps all partitions of its last shuffle, and
    small ones cost every later step more time than their rows do.
    """
    return df.coalesce(max(16, 2 * df.sparkSession.sparkContext.defaultParallelism)).persist()


def write_by_month(df: DataFrame, path: str, date_col: str, month_col: str = "month") -> DataFrame:
    """Write ``df`` partitioned by the first day of ``date_col``'s month.

    Returns the written table with its original columns: the partition column
    is dropped again, so callers see the same schema they wrote. Reads of the
    table that filter on the month prune whole partitions.
    """
    columns = df.columns
    with_month = df.withColumn(month_col, F.trunc(F.col(date_col), "month"))
    # No shuffle by month: that would give each month (a twelfth of the data)
    # to one task. Every task writes its own rows, sorted by month by the file
    # writer, so it keeps one file open at a time and writes at most one file
    # per month it holds.
    written = write_table(with_month, path, [month_col])
    return written.select(*columns)


def publish(df: DataFrame, name: str, kind: str = "view", path: str | None = None,
            partition_by: list[str] | None = None) -> DataFrame:
    """Publish a result for later steps to read by name.

    ``kind='table'`` writes Parquet at ``path`` (a fresh folder; optionally
    partitioned) and registers a view over the written files; ``kind='view'``
    registers the plan itself as a temporary view, recomputed on each read.
    """
    if kind == "table":
        if path is None:
            raise ValueError("a table needs a path")
        df = write_table(df, path, partition_by)
    elif kind != "view":
        raise ValueError(f"unknown kind {kind!r}")
    df.createOrReplaceTempView(name)
    return df


def publish_table(df: DataFrame, layer: str, name: str) -> DataFrame:
    """Store ``df`` as the catalog table ``layer.name`` and return that table.

    The rows are written to a folder of their own first; only then does the
    table point to it. A run that fails before that leaves the table as it was.
    Any session with the same catalog reads the table by its name.
    """
    spark = df.sparkSession
    root = f"{workspace_root(spark)}/harbourline/tables/{layer}"
    path = new_run_dir(spark, f"tables/{layer}/{name}")
    written = write_table(df, path)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}` LOCATION '{root}'")
    table = f"`{layer}`.`{name}`"
    if spark.catalog.tableExists(table) and spark.table(table).schema == written.schema:
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
        spark.catalog.refreshTable(table)
    else:
        # The table only names its folder, so dropping it leaves the earlier rows on disk.
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.catalog.createTable(table, path, "parquet", written.schema)
    return spark.table(table)


class PartitionedTable:
    """A Parquet table whose partitions a job replaces one by one.

    ``parts`` names the partition columns with their types. Spark replaces only
    partitions it has rows for, so each replaced partition also gets one row
    without values, which readers skip; a partition can thus lose its last row.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, parts: dict[str, str]):
        self.spark = spark
        self.path = path
        self.parts = list(parts)
        self.part_schema = ", ".join(f"{name} {kind}" for name, kind in parts.items())
        self.schema = f"{schema}, filled boolean, {self.part_schema}"

    def within(self, parts: set[tuple]) -> Column:
        """Whether a row lies in one of the given partitions; prunes the scan of a stored table."""
        return F.concat_ws("/", *self.parts).isin(["/".join(str(v) for v in part if v is not None) for part in parts])

    def read(self, parts: set[tuple] | None = None) -> DataFrame:
        """All rows, or those of the given partitions."""
        rows = read_if_written(self.spark, self.path, self.schema)
        if parts is not None:
            rows = rows.filter(self.within(parts))
        return rows.filter("filled").drop("filled")

    def replace(self, rows: DataFrame, parts: set[tuple]) -> None:
        """Replace the given partitions by those of ``rows`` that lie in them."""
        if not parts:
            return
        kept = rows.filter(self.within(parts)).withColumn("filled", F.lit(True))
        # Split large partitions over several tasks, gather small ones.
        kept = kept.hint("rebalance", *[F.col(c) for c in self.parts])
        blank = self.spark.createDataFrame(list(parts), self.part_schema).coalesce(1).withColumn("filled", F.lit(False))
        replacing = kept.unionByName(blank, allowMissingColumns=True).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        replacing.partitionBy(*self.parts).parquet(self.path)

    def replace_differing(self, rows: DataFrame, parts: set[tuple] | None = None) -> set[tuple]:
        """Replace those of the given (default: all) partitions whose rows differ from ``rows``; returns them.

        Partitions are compared by their number of rows and the sum of the rows' 64-bit hashes.
        """
        stored = self.read(parts)
        columns = sorted(stored.columns)
        # A hash passes over NULLs, so where they stand is hashed as well.
        row_hash = F.xxhash64(*columns, *[F.col(c).isNull() for c in columns]).cast("decimal(20,0)")
        both = stored.select(*columns, F.lit(-1).alias("__side")).unionByName(rows.select(*columns, F.lit(1).alias("__side")))
        sums = both.groupBy(*self.parts).agg(F.sum("__side").alias("rows"), F.sum(row_hash * F.col("__side")).alias("hashes"))
        differing = {tuple(r) for r in sums.filter("rows != 0 OR hashes != 0").select(*self.parts).collect()}
        self.replace(rows, differing)
        return differing
