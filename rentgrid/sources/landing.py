"""The landing area: uploaded objects (name, upload time, size, body text) and their CSV content.

Objects arrive as rows of an object-store listing with contents. Spark splits their bodies into
lines, which a small Arrow-batched helper around Python's C-implemented ``csv`` module reads
(quote-aware: commas, doubled quotes and line breaks inside quoted fields, LF or CRLF record ends),
first for each object's shape, then for the cells that a job needs. Python holds a few thousand
lines at a time, however many or large the objects are. Everything else (header
normalisation, binding by name, selection of the latest upload, load order) is Spark DataFrame
work, so the objects are spread over tasks and no object passes through the driver.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator, Sequence
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, LongType, StringType, StructField, StructType

from rentgrid.sources.tables import LISTING_COLUMNS

LISTING_PREFIX = "landing/listings/"
_MARK = "end"

SHAPE = StructType([
    StructField("header", ArrayType(StringType())), StructField("records", LongType()),
    StructField("fits", BooleanType()), StructField("unterminated", BooleanType()),
])
_CHUNK = 4096
"""Most records that leave Python at once."""


def _records(body: str | Iterator[str] | None) -> Iterator[tuple[list[str], bool]]:
    """Non-empty records of one body, one at a time, each with whether the body ends inside its last field.

    ``body`` is the text or an iterator over what lies between its line feeds. A record appended to the body becomes part of its last field exactly when that field is
    still open; the open field runs to the end of the body. Cells may have any length.
    """
    csv.field_size_limit(sys.maxsize)
    if body is None or isinstance(body, str):
        text = io.StringIO(f"{body or ''}\n{_MARK}", newline="")
    else:
        # A line can hold carriage returns, which end records too.
        text = chain(chain.from_iterable(io.StringIO(f"{line}\n", newline="") for line in body), [_MARK])
    records = csv.reader(text)
    last = next(records)
    for record in records:
        if last:
            yield last, False
        last = record
    if last != [_MARK]:
        yield [*last[:-1], last[-1].removesuffix(f"\n{_MARK}")], True


def _parse_one(body: str | None) -> tuple[list[list[str]], bool]:
    """All non-empty records of one body, and whether the body ends inside a quoted field."""
    found = list(_records(body))
    return [record for record, _ in found], bool(found) and found[-1][1]


def _shape(body: str | Iterator[str] | None) -> tuple[list[str], int, bool, bool]:
    header, count, fits, unterminated = [], 0, True, False
    for i, (record, unterminated) in enumerate(_records(body)):
        if i == 0:
            header = record
        else:
            count, fits = count + 1, fits and len(record) == len(header)
    return header, count, fits, unterminated


def by_line(objects: DataFrame, keep: Sequence[str]) -> DataFrame:
    """The lines of each body in order; an object's ``keep`` columns stand beside its first line alone."""
    lines = objects.select(*keep, F.posexplode(F.split(F.coalesce("body", F.lit("")), "\n")).alias("_no", "_line"))
    first = F.col("_no") == 0
    return lines.select(*[F.when(first, F.col(c)).alias(c) for c in keep], first.alias("_first"), "_line")


def read_objects(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Iterator[str]]]:
    """Each object of ``by_line``: the row of its first line, and all its lines."""
    def numbered() -> Iterator[tuple[int, pa.RecordBatch, str]]:
        number, own = 0, None
        for batch in batches:
            for i, (first, line) in enumerate(zip(batch.column("_first").to_pylist(), batch.column("_line").to_pylist())):
                if first:
                    number, own = number + 1, batch.slice(i, 1)
                yield number, own, line

    for _, lines in groupby(numbered(), itemgetter(0)):
        _, own, line = next(lines)
        yield own, chain([line], map(itemgetter(2), lines))


def is_loadable(name: Column) -> Column:
    """Loaders take objects whose name ends with ``.csv`` (case-sensitive)."""
    return name.endswith(".csv")


def is_listing_upload(name: Column) -> Column:
    return name.startswith(LISTING_PREFIX) & is_loadable(name)


def file_month(name: Column) -> Column:
    """First day of the month named by the ``MM_YYYY`` that begins the last path part, or NULL."""
    base = F.regexp_extract(name, r"([^/]*)$", 1)
    mm, yyyy = F.regexp_extract(base, r"^([0-9]{2})_([0-9]{4})", 1), F.regexp_extract(base, r"^([0-9]{2})_([0-9]{4})", 2)
    return F.when(mm != "", F.try_to_date(F.concat(yyyy, F.lit("-"), mm, F.lit("-01")), "yyyy-MM-dd"))


def normalise_name(raw: Column) -> Column:
    """Header field to column name: strip outer spaces, spaces to ``_``, lower-case."""
    return F.lower(F.replace(F.trim(raw), F.lit(" "), F.lit("_")))


def is_kept_name(raw: Column) -> Column:
    """Blank fields and fields starting with ``Unnamed`` (index columns) are dropped; the
    test is made on the field as written, before its outer spaces are stripped."""
    return (F.trim(raw) != "") & ~raw.startswith("Unnamed")


def with_superseded(landing: DataFrame) -> DataFrame:
    """Adds ``superseded``: a later upload of the same name exists (uploads per name are few)."""
    latest = F.max("uploaded_at").over(Window.partitionBy("object_name"))
    return landing.withColumn("superseded", F.col("uploaded_at") < latest)


def latest_uploads(landing: DataFrame, condition: Column | None = None) -> DataFrame:
    """The latest upload of each object name, optionally of names meeting ``condition``."""
    rows = landing if condition is None else landing.where(condition)
    return with_superseded(rows).where(~F.col("superseded")).drop("superseded")


def shapes(landing: DataFrame) -> DataFrame:
    """Each upload without its body, with ``header`` (raw fields), ``records`` (how many follow it), ``fits`` (all are as
    wide) and ``unterminated`` (the body ends inside quotes)."""
    keep = [c for c in landing.columns if c != "body"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for own, lines in read_objects(batches):
            found = [pa.array([value]) for value in _shape(lines)]
            found[0] = found[0].cast(pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([*own.columns[:len(keep)], *found], names=[*keep, *SHAPE.names])

    return by_line(landing, keep).mapInArrow(read, StructType([*landing.select(*keep).schema.fields, *SHAPE.fields]))


def parsed(landing: DataFrame) -> DataFrame:
    """Each upload with its body and the columns of ``shapes``.

    The records themselves stay in the body until ``records_by_name`` or ``raw_records`` reads them.
    """
    # The bodies stay in Spark and meet their shapes again; copies of an upload have one shape.
    own = {"_name": F.col("object_name"), "_at": F.col("uploaded_at"), "_text": F.xxhash64("body")}
    found = shapes(landing.select(*[c.alias(name) for name, c in own.items()], "body")).dropDuplicates([*own])
    same = [c.eqNullSafe(found[name]) for name, c in own.items()]
    return landing.join(found, same).select(*[landing[c] for c in landing.columns], *SHAPE.names)


def every_position(header: Column) -> Column:
    """The positions of all header fields."""
    return F.transform(header, lambda _, i: i + 1)


def kept_header(header: Column) -> Column:
    """Normalised names of the kept header fields, in header order (NULL for dropped ones)."""
    return F.transform(header, lambda h: F.when(is_kept_name(h), normalise_name(h)))


def raw_records(objects: DataFrame, keep: Sequence[str], positions: Column, keep_empty: bool = False) -> DataFrame:
    """One row per data record: the object's ``keep`` columns, ``record_no`` and its ``cells`` at ``positions``.

    Positions count from 1; a cell at position 0 or past the record's end is NULL. With ``keep_empty``, an object
    without records gives one row of NULLs. Records leave Python in small batches, so memory does not grow with
    the number or size of the uploads.
    """
    n = len(keep)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for own, lines in read_objects(batches):
            wanted = [p - 1 for p in own.column(n)[0].as_py()]
            records, first = islice(_records(lines), 1, None), 1
            while chunk := list(islice(records, _CHUNK)):
                yield rows(own, range(first, first + len(chunk)),
                           [[record[p] if 0 <= p < len(record) else None for p in wanted] for record, _ in chunk])
                first += len(chunk)
            if keep_empty and first == 1:
                yield rows(own, [None], [[None] * len(wanted)])

    def rows(own: pa.RecordBatch, numbers: Sequence[int | None], cells: list[list[str | None]]) -> pa.RecordBatch:
        repeated = [column.take(pa.array([0] * len(numbers))) for column in own.columns[:n]]
        return pa.RecordBatch.from_arrays([*repeated, pa.array(numbers, pa.int32()), pa.array(cells, pa.list_(pa.string()))],
                                          names=[*keep, "record_no", "cells"])

    schema = StructType([*objects.select(*keep).schema.fields, StructField("record_no", IntegerType()),
                         StructField("cells", ArrayType(StringType()))])
    placed = objects.select(*keep, positions.cast("array<int>").alias("_positions"), "body")
    return by_line(placed, [*keep, "_positions"]).mapInArrow(read, schema)


def records_by_name(objects: DataFrame, columns: Sequence[str] = LISTING_COLUMNS, keep_empty: bool = False) -> DataFrame:
    """One row per data record with ``record_no`` and the cells of ``columns`` bound by name.

    Each record is matched to its object's normalised header, never by position; a column the
    object lacks is NULL. ``objects`` must come from ``parsed``. With ``keep_empty``, an object without
    records gives one row of NULLs.
    """
    names = kept_header(F.col("header"))
    positions = F.array(*[F.array_position(names, c) for c in columns])
    return (raw_records(objects, ["object_name", "uploaded_at"], positions, keep_empty)
            .select("object_name", "uploaded_at", "record_no", *[F.get("cells", F.lit(i)).alias(c) for i, c in enumerate(columns)]))
