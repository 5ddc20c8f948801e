"""Writing results out: headed CSV exports, month-partitioned tables and relational databases."""

from __future__ import annotations

import logging

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rentgrid.functions import month_start
from rentgrid.sources.store import TableStore

# CSV writer options that keep text exactly: quotes doubled inside quoted fields, '' written as
# "" so it stays apart from NULL (an empty field), and no trimming of outer spaces.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "emptyValue": '""',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Rows per INSERT batch when publishing to a relational database.
JDBC_BATCH_ROWS = 10_000


def write_csv_counted(df: DataFrame, path: str) -> int:
    """Write ``df`` as a headed CSV folder and return the rows written.

    The count is observed while writing (no second pass over the data); the executors write
    their own part files, so nothing is collected.
    """
    observed = Observation("written")
    counted = df.observe(observed, F.count(F.lit(1)).alias("rows"))
    counted.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)
    return int(observed.get["rows"])


def export_csv(spark: SparkSession, tables: Mapping[str, DataFrame], out_dir: str) -> DataFrame:
    """Export each table to ``out_dir/<name>``; one row per table with its row count and status.

    A failing table is reported as 'failed' with a NULL count and does not stop the others.
    """
    report = []
    for name, df in tables.items():
        try:
            report.append((name, write_csv_counted(df, f"{out_dir.rstrip('/')}/{name}"), "ok"))
        except Exception:
            logging.getLogger(__name__).exception("export of %s failed", name)
            report.append((name, None, "failed"))
    return spark.createDataFrame(report, "table_name string, row_count bigint, status string")


def append_table(df: DataFrame, path: str) -> None:
    """Append rows to a text table, binding columns by name and keeping duplicates.

    Cells are stored as text; columns the table has but ``df`` lacks are NULL. Spark's append
    mode only adds files, so earlier rows are never rewritten.
    """
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    exists = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)
    columns = spark.read.parquet(path).columns if exists else df.columns
    missing = [c for c in df.columns if c not in columns]
    if missing:
        raise ValueError(f"columns not in the table: {missing}")
    rows = df.select(*[(F.col(f"`{c}`").cast("string") if c in df.columns else F.lit(None).cast("string")).alias(c)
                       for c in columns])
    rows.write.mode("append").parquet(path)


def write_by_month(store: TableStore, name: str, df: DataFrame, months: Sequence | None = None,
                   date_col: str = "scraped_date") -> DataFrame:
    """Store ``df`` with one folder per month of ``date_col``, and return the whole stored table.

    ``months`` (first days of months; None for rows without a date) limits the write to those months, which lose
    their earlier rows; by default every month is replaced. Writing the same rows again leaves the same table.
    """
    return store.replace_partitions(name, df.withColumn("month", month_start(date_col)), "month", months)


def publish_jdbc(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None,
                 batch_rows: int = JDBC_BATCH_ROWS) -> None:
    """Replace ``table`` (schema and rows) in a relational database, inserting in batches.

    Each task opens its own connection and inserts its partition in batches of ``batch_rows``;
    a failure raises instead of being reported as success.
    """
    (df.write.format("jdbc").mode("overwrite").option("url", url).option("dbtable", table)
     .option("batchsize", batch_rows).options(**dict(properties or {})).save())


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str, lower: int, upper: int,
              partitions: int, properties: Mapping[str, str] | None = None) -> DataFrame:
    """Read a whole table in parallel, one range of ``partition_column`` per task."""
    return (spark.read.format("jdbc").option("url", url).option("dbtable", table)
            .option("partitionColumn", partition_column).option("lowerBound", lower)
            .option("upperBound", upper).option("numPartitions", partitions)
            .options(**dict(properties or {})).load())
