"""Reading CSV files from a folder or object-store prefix with Spark's own CSV source.

Spark's multi-file CSV scan binds columns by position, so files whose headers list the same
columns in another order would silently swap values. ``scan_csv_prefix`` therefore reads the
header line of every file first (one distributed pass that keeps only first lines), groups the
files by identical header, scans each group once and unions the groups by column name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentgrid.operators.joins import checked_broadcast
from rentgrid.sources.landing import _parse_one, normalise_name

# Reader options that keep every cell as the text written: quoted fields may hold commas,
# doubled quotes and line breaks; nothing is trimmed or inferred.
VERBATIM = {"header": "true", "multiLine": "true", "quote": '"', "escape": '"', "inferSchema": "false",
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# What an inferring reader takes for a number (a plain cast would also accept codes such as 12D).
NUMBER_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
# Cells an inferring reader treats as missing, besides the blank cell.
MISSING_TOKENS = ["NA", "N/A", "NaN", "null"]


def read_csv_verbatim(spark: SparkSession, path: str | Sequence[str], multiline: bool = True) -> DataFrame:
    """Every cell as text, blanks as '' (Spark reads a blank cell as NULL, so NULLs become '').

    ``multiline`` allows line breaks inside quoted fields, which makes each file one split;
    turn it off for large files known to have none, so they split across tasks.
    """
    df = spark.read.options(**{**VERBATIM, "multiLine": str(multiline).lower()}).csv(path)
    return df.fillna("")


def read_csv_inferred(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Types inferred per column: blanks and the missing tokens become NULL, then a column is
    bigint or double when every remaining cell casts, else text. The choice is one aggregation
    of ``try_cast`` failures, not a second read of the data per column."""
    text = spark.read.options(**VERBATIM).csv(path)
    cols = [F.col(f"`{c}`") for c in text.columns]
    cleaned = text.select(*[F.when(c.isin(*MISSING_TOKENS), None).otherwise(c).alias(n)
                            for c, n in zip(cols, text.columns)])
    cols = [F.col(f"`{c}`") for c in cleaned.columns]
    fails = cleaned.agg(*[F.count_if(c.isNotNull() & (c.try_cast(t).isNull() | ~c.rlike(NUMBER_TEXT))).alias(f"{t}_{i}")
                          for t in ("bigint", "double") for i, c in enumerate(cols)]).first()
    typed = []
    for i, (c, name) in enumerate(zip(cols, cleaned.columns)):
        kind = "bigint" if fails[f"bigint_{i}"] == 0 else ("double" if fails[f"double_{i}"] == 0 else None)
        typed.append((c.cast(kind) if kind else c).alias(name))
    return cleaned.select(*typed)


def drop_unnamed(df: DataFrame) -> DataFrame:
    """Drop index and blank-named columns (named ``Unnamed...``, blank, or Spark's ``_c<n>``)."""
    keep = [c for c in df.columns if c.strip() and not c.startswith("Unnamed")
            and not (c.startswith("_c") and c[2:].isdigit())]
    return df.select(*[F.col(f"`{c}`") for c in keep])


def normalize_headers(df: DataFrame) -> DataFrame:
    """Strip names, turn spaces into ``_`` and lower-case; two columns may not collide."""
    names = [_column_name(c) for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"normalised column names collide: {sorted(n for n in names if names.count(n) > 1)}")
    return df.toDF(*names)


def csv_files(spark: SparkSession, prefix: str) -> DataFrame:
    """Files under ``prefix`` whose name ends with ``.csv`` (case-sensitive), in name order: the
    ``path`` to read it by, and the ``uri`` that Spark reports for its rows (spaces escaped)."""
    listed = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
              .option("pathGlobFilter", "*.csv").load(prefix)
              .select("path", F.col("_metadata.file_path").alias("uri")))
    return listed.orderBy("path")


def file_headers(spark: SparkSession, paths: Sequence[str]) -> dict[str, list[str]]:
    """The raw header fields of each file, read in one pass that keeps each file's first line."""
    lines = (spark.read.text(list(paths)).select(F.col("_metadata.file_path").alias("path"), "value",
                                                 F.monotonically_increasing_id().alias("_pos")))
    firsts = lines.groupBy("path").agg(F.min_by("value", "_pos").alias("header")).collect()
    headers = {}
    for row in firsts:
        parsed, _ = _parse_one(row["header"])
        headers[row["path"]] = parsed[0] if parsed else []
    return headers


def _column_name(raw: str) -> str:
    return raw.strip().replace(" ", "_").lower()


def _kept_columns(header: Sequence[str]) -> dict[str, int]:
    """Position of each column to keep, by normalised name; of fields with one name the first counts."""
    found: dict[str, int] = {}
    for i, raw in enumerate(header):
        if raw.strip() and not raw.startswith("Unnamed"):
            found.setdefault(_column_name(raw), i)
    return found


def scan_csv_prefix(spark: SparkSession, prefix: str) -> DataFrame:
    """All CSV files under ``prefix`` as text, blank and index columns dropped and the rest named
    as normalised, aligned by name (one scan per distinct header), with each row's source file
    and the file's 1-based load order in name order. Columns that a file lacks are NULL."""
    files = csv_files(spark, prefix).collect()
    if not files:
        raise FileNotFoundError(f"no .csv files under {prefix}")
    headers = file_headers(spark, [file["path"] for file in files])
    groups: dict[tuple, list[str]] = {}
    for file in files:
        groups.setdefault(tuple(headers.get(file["uri"], [])), []).append(file["path"])
    parts = [spark.createDataFrame([], "_uri string")]
    for header, members in groups.items():
        if header:  # an empty file has neither columns nor rows
            df = read_csv_verbatim(spark, members)
            named = [F.col(f"`{df.columns[i]}`").alias(name) for name, i in _kept_columns(header).items()]
            parts.append(df.select(*named, F.col("_metadata.file_path").alias("_uri")))
    out = parts[0]
    for more in parts[1:]:
        out = out.unionByName(more, allowMissingColumns=True)
    # One row per file, broadcast after a size check.
    order = spark.createDataFrame([(file["uri"], file["path"], i + 1) for i, file in enumerate(files)],
                                  "_uri string, source_file string, load_order int")
    return out.join(checked_broadcast(order), "_uri").drop("_uri")


__all__ = ["csv_files", "drop_unnamed", "file_headers", "normalize_headers", "normalise_name", "read_csv_inferred",
           "read_csv_verbatim", "scan_csv_prefix"]
