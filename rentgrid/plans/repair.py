"""Typing of landing records whose cells are written in several notations.

Uploads mix currency signs and thousands separators, day-first dates, ``12345.0`` ids, padded numbers and
tokens for missing values. Each typed column has one reader that accepts all notations of its kind, so a
record is read in a single pass, together with the list of its cells that no reader could take.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentgrid.plans.ingest import MISSING_TOKENS, failing_cells
from rentgrid.plans.silver import CLEAN_LISTING_COLUMNS, LISTING_TYPES
from rentgrid.sources.tables import LISTING_COLUMNS

_INTEGER = r"^-?[0-9]+(\.0+)?\z"
_DECIMAL = r"^-?\$?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]+)?\z"
_DATES = {r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z": "yyyy-M-d", r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z": "d/M/yyyy"}
REQUIRED = ("listing_id", "host_id")


def present(cell: Column) -> Column:
    """The cell without outer spaces, or NULL if it is blank or a token for a missing value."""
    text = F.trim(cell)
    return F.when(~text.isin(*MISSING_TOKENS), text)


def read_cell(text: Column, kind: str) -> Column:
    """The value of a present cell, or NULL if it is not written in a known notation or does not fit ``kind``."""
    if kind == "date":
        (ymd, ymd_format), (dmy, dmy_format) = _DATES.items()
        return F.when(text.rlike(ymd), F.try_to_date(text, ymd_format)).when(text.rlike(dmy), F.try_to_date(text, dmy_format))
    if kind.startswith("decimal"):
        return F.when(text.rlike(_DECIMAL), F.regexp_replace(text, "[$,]", "").try_cast(kind))
    return F.when(text.rlike(_INTEGER), F.substring_index(text, ".", 1).try_cast(kind))


def _reason(kind: str) -> str:
    return "not_date" if kind == "date" else "not_decimal" if kind.startswith("decimal") else "not_integer"


def typed_records(records: DataFrame, keep: Sequence[str] = ("object_name", "record_no")) -> DataFrame:
    """Every record as a silver listing, with the columns that needed repair and the cells that defy it.

    Text columns keep the cell unchanged. ``repaired`` names the raw columns whose cells the strict typing rules
    reject, ascending. ``problems`` holds column, cell and reason of each cell that cannot be read and of each
    missing id.
    """
    typed, problems = [], []
    for raw_name, name in zip(LISTING_COLUMNS, CLEAN_LISTING_COLUMNS):
        kind = LISTING_TYPES.get(raw_name)
        if kind is None:
            typed.append(F.col(raw_name).alias(name))
            continue
        text = present(F.col(raw_name))
        value = read_cell(text, kind)
        typed.append(value.alias(name))
        reason = F.when(text.isNotNull() & value.isNull(), _reason(kind))
        if raw_name in REQUIRED:
            reason = F.when(text.isNull(), "missing_required").otherwise(reason)
        cell = F.struct(F.lit(raw_name).alias("column_name"), F.col(raw_name).alias("value"), reason.alias("reason"))
        problems.append(F.when(reason.isNotNull(), cell))
    repaired = F.array_sort(F.transform(failing_cells(), lambda cell: cell["column_name"]))
    return records.select(*keep, *typed, repaired.alias("repaired"), F.array_compact(F.array(*problems)).alias("problems"))


def readable(typed: DataFrame) -> DataFrame:
    """The records without problems."""
    return typed.where(F.size("problems") == 0).drop("problems")


def unreadable_cells(typed: DataFrame, keep: Sequence[str] = ("object_name", "record_no")) -> DataFrame:
    """One row per cell that keeps its record out: the record's ``keep`` columns, column name, cell text and reason."""
    return typed.select(*keep, F.explode("problems").alias("_p")).select(*keep, "_p.column_name", "_p.value", "_p.reason")
