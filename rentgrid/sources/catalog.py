"""Tables published under names of their own, for SQL users, with a data dictionary.

Each table lives in the session's catalog as ``namespace.table`` over Parquet files in the shared storage folder.
Publishing writes to a new folder and then points the name at it, so queries already running keep their files.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentgrid.session import fresh_folder


def publish_table(df: DataFrame, namespace: str, name: str) -> DataFrame:
    """Replace ``namespace.name`` (columns and rows), creating the namespace if it is missing; returns the table."""
    spark = df.sparkSession
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}`")
    path = fresh_folder(spark, "published", namespace, name)
    df.write.format("parquet").mode("overwrite").option("path", path).saveAsTable(f"`{namespace}`.`{name}`")
    return spark.table(f"`{namespace}`.`{name}`")


def data_dictionary(spark: SparkSession, tables: Iterable[tuple[str, str]]) -> DataFrame:
    """One row per column of each named table: its place, type, and the table's rows and the column's NULLs.

    Every table is read once, by name.
    """
    parts = []
    for namespace, name in tables:
        table = spark.table(f"`{namespace}`.`{name}`")
        rows = F.count(F.lit(1))
        columns = F.array(*[F.struct(F.lit(field.name).alias("column_name"), F.lit(i + 1).alias("position"),
                                     F.lit(field.dataType.simpleString()).alias("data_type"), rows.alias("row_count"),
                                     (rows - F.count(F.col(f"`{field.name}`"))).alias("null_count"))
                            for i, field in enumerate(table.schema)])
        parts.append(table.agg(columns.alias("_columns"))
                     .select(F.lit(namespace).alias("namespace"), F.lit(name).alias("table_name"), F.inline("_columns")))
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    return found
