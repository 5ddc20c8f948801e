"""History tables of hosts, property combinations, suburb spellings and census areas.

Listing-derived histories take calendar months of scrape dates as batches, applied in
ascending order; the timestamp of a batch row is its scrape date at midnight, standing in for
the run time. ``HistoryTable`` persists a history between runs and records which batches it
already contains, so reruns and restarts never duplicate versions.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentgrid.functions import month_start, upper_key
from rentgrid.operators import scd2
from rentgrid.operators.joins import checked_broadcast
from rentgrid.plans.silver import CLEAN_LISTINGS_SQL, MERGE_CENSUS_SQL, SUBURB_LGA_MAPPING_SQL
from rentgrid.sources.store import TableStore

HOST = scd2.Dimension(key=["host_id"], tracked=["host_name", "host_is_superhost"], carried=["scraped_date"],
                      order=["scraped_date", "host_name", "host_is_superhost"], strategy="check")
PROPERTY = scd2.Dimension(key=["property_type", "room_type", "accommodates"], tracked=[],
                          carried=["scraped_date"], order=["scraped_date"], strategy="timestamp")
SUBURB = scd2.Dimension(key=["suburb"], tracked=[], carried=["lga_code", "lga_name", "scraped_date"],
                        order=["scraped_date", "lga_code", "lga_name"], strategy="timestamp")
LGA = scd2.Dimension(key=["lga_code_2016"], tracked=[],
                     carried=["total_population", "median_age", "median_rent", "avg_household_size", "scraped_date"],
                     order=["scraped_date"], strategy="timestamp")

DIMENSIONS = {"host": HOST, "property": PROPERTY, "suburb": SUBURB}


def _batched(rows: DataFrame) -> DataFrame:
    """Rows with a scrape date, with their batch (month) and timestamp (date at midnight)."""
    return (rows.where(F.col("scraped_date").isNotNull())
            .withColumn("batch", month_start("scraped_date"))
            .withColumn("ts", F.col("scraped_date").cast("timestamp_ntz")))


def host_rows(clean: DataFrame) -> DataFrame:
    return _batched(clean.select("host_id", "host_name", "host_is_superhost", "scraped_date"))


def property_rows(clean: DataFrame) -> DataFrame:
    return _batched(clean.select("property_type", "room_type", "accommodates", "scraped_date"))


def suburb_rows(clean: DataFrame, mapping: DataFrame) -> DataFrame:
    """Listing suburbs (raw text) with the title-cased area they map to, matched on
    ``upper(trim(...))``; the mapping is bounded by geography and is broadcast."""
    lookup = mapping.select(upper_key("suburb").alias("_map_key"), "lga_code", "lga_name")
    listed = clean.select("suburb", "scraped_date").withColumn("_key", upper_key("suburb"))
    joined = listed.join(checked_broadcast(lookup), F.col("_key") == F.col("_map_key"), "left")
    return _batched(joined.select("suburb", "lga_code", "lga_name", "scraped_date"))


def lga_rows(census: DataFrame, run_date: dt.date) -> DataFrame:
    """One census run: distinct area rows stamped with the run date."""
    rows = census.select(
        "lga_code_2016", F.col("tot_p_p").alias("total_population"),
        F.col("median_age_persons").alias("median_age"), F.col("median_rent_weekly").alias("median_rent"),
        F.col("average_household_size").alias("avg_household_size")).distinct()
    return (rows.withColumn("scraped_date", F.lit(run_date))
            .withColumn("ts", F.lit(run_date).cast("timestamp_ntz")))


def one_shot(rows: DataFrame, dim: scd2.Dimension) -> DataFrame:
    """History from applying every monthly batch in order, computed in one pass."""
    reps = scd2.representatives(rows, dim, ["batch"])
    return scd2.history_from_batches(reps, dim, "batch")


def source_id(base_dir: str) -> str:
    """Short stable id of an input location, used to keep histories of different inputs apart."""
    return hashlib.sha1(base_dir.rstrip("/").encode()).hexdigest()[:10]


def _by_closing_month(history: DataFrame) -> DataFrame:
    """A history with the month in which each version ended (NULL while open), by which it is stored."""
    return history.withColumn("closed", month_start(F.to_date("valid_to")))


def _values(df: DataFrame, column: str) -> list:
    """The distinct values of a month column; one small value per month reaches the driver."""
    return [r[0] for r in df.select(column).distinct().collect()]


class HistoryTable:
    """A persisted history plus the batches it contains.

    Versions are stored by the month in which they ended, and open ones apart. A new month then writes the open
    versions and those that it ends; files of versions that ended earlier stay as they are, unless late rows change them.

    The rows it was built from are a second table, stored by batch. They are written first, and the history's own
    manifest entry names their version, so a stop between the two writes leaves the earlier pair in force.
    """

    def __init__(self, store: TableStore, name: str, dim: scd2.Dimension):
        self.store, self.name, self.dim = store, name, dim

    def _state(self) -> dict:
        return json.loads(self.store.tag(self.name) or '{"batches": [], "rows": null}')

    def applied(self) -> list[str]:
        return self._state()["batches"]

    def read(self) -> DataFrame | None:
        return self.store.read(self.name).drop("closed") if self.store.exists(self.name) else None

    def _save(self, history: DataFrame, ended: Sequence | None, rows: DataFrame, months: Sequence | None,
              batches: Sequence[str]) -> None:
        """Store the versions that ended in the months ``ended`` and the rows of ``months`` (None: all)."""
        state = self._state()
        # Rebalancing gives each month few files and splits the open versions, the largest part, over tasks.
        self.store.replace_partitions(f"{self.name}_rows", rows.hint("rebalance", F.col("batch")), "batch", months,
                                      base=state["rows"])
        state = {"batches": sorted({*state["batches"], *batches}), "rows": self.store.latest(f"{self.name}_rows").number}
        self.store.replace_partitions(self.name, history.hint("rebalance", F.col("closed")), "closed", ended, json.dumps(state))

    def apply(self, rows: DataFrame, batches: Sequence[str] | None = None, persist_each: bool = True) -> DataFrame:
        """Bring the history up to date with ``rows`` and return it.

        Without ``batches``, ``rows`` are all rows known: late rows and late months change the
        history just as if they had been there from the start. With ``batches``, only those named
        and not yet applied are taken. ``persist_each`` stores the history after each new batch,
        in ascending order, so that a restart resumes at the first one missing; ``rows`` are then
        read once per batch, so pass them through ``by_batch`` if there are many.
        """
        done = set(self.applied())
        if batches is not None or persist_each:
            todo = sorted(b for b in (batches if batches is not None else batch_values(rows)) if b not in done)
            for part in ([b] for b in todo) if persist_each else [todo] if todo else []:
                self._merge(rows.where(F.col("batch").cast("string").isin(part)), part)
        if batches is None:
            # Batches taken one by one just now are complete; only earlier ones can have late rows.
            known = [b for b in batch_values(rows) if b in done or not persist_each]
            if known or not self.store.exists(self.name):
                self._merge(rows.where(F.col("batch").cast("string").isin(known)), known)
        history = self.read()
        return history if history is not None else one_shot(rows.limit(0), self.dim)

    def by_batch(self, rows: DataFrame) -> DataFrame:
        """One row per key and batch of ``rows``, stored by batch, so that taking one batch reads no other."""
        fresh = scd2.representatives(rows, self.dim, ["batch"])
        stored = self.store.replace_partitions(f"{self.name}_fresh", fresh.hint("rebalance", F.col("batch")), "batch")
        return stored.withColumn("batch", F.col("batch").cast("date")).select(*fresh.columns)

    def _follows(self, batches: Sequence[str]) -> bool:
        """Whether ``batches`` is a single batch later than all applied ones, and the history is stored by month."""
        return (len(batches) == 1 and batches[0] > max(self.applied(), default=batches[0])
                and "closed" in self.store.read(self.name).columns)

    def _extend(self, fresh: DataFrame, batch: str) -> None:
        """Apply a batch later than all others: it can only end open versions and start new ones."""
        fresh = fresh.persist()
        ended = _values(fresh.select(month_start(F.to_date(self.dim.ts)).alias("closed")), "closed")
        closed = F.col("closed").cast("date")
        touched = self.store.read(self.name).where(closed.isNull() | closed.isin(ended)).drop("closed")
        self._save(_by_closing_month(scd2.merge_batch(touched, fresh, self.dim)), [None, *ended],
                   fresh, [dt.date.fromisoformat(batch)], [batch])
        fresh.unpersist()

    def _merge(self, rows: DataFrame, batches: Sequence[str]) -> None:
        """Rebuild the history of the keys whose representative row of some batch is new or changed."""
        fresh = scd2.representatives(rows, self.dim, ["batch"])
        if self.store.exists(self.name) and self._follows(batches):
            self._extend(fresh, batches[0])
            return
        if not self.store.exists(self.name):
            known = fresh.persist()
            self._save(_by_closing_month(scd2.history_from_batches(known, self.dim, "batch")), None, known, None, batches)
            known.unpersist()
            return
        before = (self.store.read(f"{self.name}_rows", self._state()["rows"])
                  .withColumn("batch", F.col("batch").cast("date")).select(*fresh.columns))
        known = scd2.representatives(before.unionByName(fresh), self.dim, ["batch"]).persist()
        moved = known.exceptAll(before).persist()
        months = _values(moved, "batch")
        if months:
            changed = moved.select(*[F.col(k).alias(f"_changed_{k}") for k in self.dim.key]).distinct()
            same = [F.col(k).eqNullSafe(F.col(f"_changed_{k}")) for k in self.dim.key]
            rebuilt = _by_closing_month(
                scd2.history_from_batches(known.join(changed, same, "left_semi"), self.dim, "batch")).persist()
            # Versions stored before by whole folders have no month of ending yet; all are then stored anew.
            stored = self.store.read(self.name)
            by_month = "closed" in stored.columns
            history = stored if by_month else _by_closing_month(stored)
            history = history.withColumn("closed", F.col("closed").cast("date")).select(*rebuilt.columns)
            earlier = history.join(changed, same, "left_semi")
            signed = earlier.withColumn("_sign", F.lit(-1)).unionByName(rebuilt.withColumn("_sign", F.lit(1)))
            ended = _values(signed.groupBy(*rebuilt.columns).agg(F.sum("_sign").alias("_sign")).where("_sign <> 0"), "closed")
            rows_by_month = self.store.version(f"{self.name}_rows", self._state()["rows"]).parts is not None
            self._save(history.join(changed, same, "left_anti").unionByName(rebuilt), ended if by_month else None,
                       known, months if rows_by_month else None, batches)
            rebuilt.unpersist()
        moved.unpersist()
        known.unpersist()


def batch_values(rows: DataFrame) -> list[str]:
    """The distinct batch labels (months) present, ascending; one small value per month."""
    return [r[0] for r in rows.select(F.col("batch").cast("string")).distinct().orderBy(1).collect()]


def history_table(spark: SparkSession, name: str, dim: scd2.Dimension, base_dir: str) -> HistoryTable:
    return HistoryTable(TableStore(spark), f"{name}_{source_id(base_dir)}", dim)


def transitions_by_month(host_history: DataFrame) -> DataFrame:
    """Per month, hosts that gained or lost superhost status or changed their name."""
    w = Window.partitionBy("host_id").orderBy("valid_from")
    prev = host_history.select(
        "host_id", "valid_from", "host_name", "host_is_superhost",
        F.lag("host_name").over(w).alias("_prev_name"), F.lag("host_is_superhost").over(w).alias("_prev_flag"),
        F.row_number().over(w).alias("_n"))
    moves = prev.where(F.col("_n") > 1)
    was = F.coalesce(F.col("_prev_flag") == "t", F.lit(False))
    now = F.coalesce(F.col("host_is_superhost") == "t", F.lit(False))
    return moves.groupBy(month_start(F.to_date("valid_from")).alias("month")).agg(
        F.count_if(~was & now).alias("gained"),
        F.count_if(was & ~now).alias("lost"),
        F.count_if(~F.col("host_name").eqNullSafe(F.col("_prev_name"))).alias("renamed"))


def state_as_of(host_history: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Each host's version in force at ``as_of`` (hosts first seen later are absent)."""
    moment = F.lit(as_of).cast("timestamp_ntz")
    live = (F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment))
    return host_history.where(live).select("host_id", "host_name", "host_is_superhost", "valid_from")


def superhost_tenure(host_history: DataFrame, as_of) -> DataFrame:
    """Each host's unbroken spells as superhost (flag exactly ``'t'``) with their length in days.

    A new name does not end a spell. An open spell has no end and counts up to ``as_of`` (a date
    or a date column).
    """
    # A host has at most one version per month, so these windows stay small.
    by_time = Window.partitionBy("host_id").orderBy("valid_from")
    super_now = F.coalesce(F.col("host_is_superhost") == "t", F.lit(False))
    opens = F.col("_super") & ~F.lag("_super", 1, False).over(by_time)
    spells = (host_history.withColumn("_super", super_now).withColumn("_opens", opens.cast("int"))
              .withColumn("spell_no", F.sum("_opens").over(by_time).cast("int")).where("_super")
              .groupBy("host_id", "spell_no")
              .agg(F.to_date(F.min("valid_from")).alias("started"),
                   F.to_date(F.max(F.struct("valid_from", "valid_to"))["valid_to"]).alias("ended")))
    until = F.coalesce("ended", as_of if isinstance(as_of, Column) else F.lit(as_of))
    return spells.select("host_id", "spell_no", F.max("spell_no").over(Window.partitionBy("host_id")).alias("spells"),
                         "started", "ended", F.date_diff(until, "started").alias("days"))


def replay_counts(history: DataFrame, dimension: str, months: DataFrame) -> DataFrame:
    """Versions opened in, open at the end of, and started by the end of each batch month.

    ``months`` holds the batch months (one row each). Later batches only close versions and
    append new ones, so these counts, read from the final history, equal the counts taken right
    after each month was applied. They are running sums of per-month opening and closing
    events, so no version is ever paired with more than its own two months.
    """
    opened = (history.groupBy(month_start(F.to_date("valid_from")).alias("month"))
              .agg(F.count(F.lit(1)).alias("_opened")))
    closed = (history.where(F.col("valid_to").isNotNull())
              .groupBy(month_start(F.to_date("valid_to")).alias("month"))
              .agg(F.count(F.lit(1)).alias("_closed")))
    events = (months.select("month").unionByName(opened.select("month")).unionByName(closed.select("month"))
              .distinct()
              .join(opened, "month", "left").join(closed, "month", "left")
              .fillna(0, ["_opened", "_closed"]))
    # One row per calendar month with events: bounded by the time span, not by the data.
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = events.select("month", F.col("_opened").alias("versions_opened"),
                           F.sum("_opened").over(running).alias("total_versions"),
                           F.sum("_closed").over(running).alias("_closed_by"))
    return (totals.join(months.select("month"), "month", "left_semi")
            .select(F.lit(dimension).alias("dimension"), "month",
                    F.col("versions_opened").cast("bigint").alias("versions_opened"),
                    (F.col("total_versions") - F.col("_closed_by")).cast("bigint").alias("open_after"),
                    F.col("total_versions").cast("bigint").alias("total_versions")))


# Reference SQL (DuckDB). Version ids use the same rule as ``scd2``: md5 of the key parts and
# the start, joined by U+0001, with NULL parts written as U+0000.

def _scd_id_sql(keys: Sequence[str]) -> str:
    parts = ", ".join(f"coalesce(CAST({k} AS VARCHAR), chr(0))" for k in keys)
    return f"md5(concat_ws(chr(1), {parts}, CAST(valid_from AS VARCHAR)))"


def _dated_sql(cols: str, source: str) -> str:
    return (f"SELECT {cols}, scraped_date, CAST(date_trunc('month', scraped_date) AS DATE) AS batch "
            f"FROM ({source}) WHERE scraped_date IS NOT NULL")


def _versions_sql(keys: Sequence[str], values: Sequence[str], reps: str, opens: str = "TRUE") -> str:
    key_list = ", ".join(keys)
    cols = ", ".join([*keys, *values])
    return f"""
SELECT {cols}, {_scd_id_sql(keys)} AS scd_id, valid_from AS updated_at, valid_from,
       lead(valid_from) OVER (PARTITION BY {key_list} ORDER BY valid_from) AS valid_to
FROM (SELECT {cols}, CAST(scraped_date AS TIMESTAMP) AS valid_from FROM ({reps}) WHERE {opens})
"""


def _ranked_sql(keys: Sequence[str], order: Sequence[str], source: str) -> str:
    by = ", ".join(f"{c} DESC NULLS LAST" for c in order)
    return (f"SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {', '.join(keys)}, batch ORDER BY {by}) AS rn "
            f"FROM ({source})) WHERE rn = 1")


_HOST_REPS = _ranked_sql(["host_id"], ["scraped_date", "host_name", "host_is_superhost"],
                         _dated_sql("host_id, host_name, host_is_superhost", CLEAN_LISTINGS_SQL))
_HOST_MARKED = f"""
SELECT *, lag(host_name) OVER w AS prev_name, lag(host_is_superhost) OVER w AS prev_flag,
       row_number() OVER w AS k
FROM ({_HOST_REPS}) WINDOW w AS (PARTITION BY host_id ORDER BY batch)
"""
HOST_HISTORY_SQL = _versions_sql(
    ["host_id"], ["host_name", "host_is_superhost", "scraped_date"], _HOST_MARKED,
    "k = 1 OR host_name IS DISTINCT FROM prev_name OR host_is_superhost IS DISTINCT FROM prev_flag")

PROPERTY_HISTORY_SQL = _versions_sql(
    ["property_type", "room_type", "accommodates"], ["scraped_date"],
    "SELECT property_type, room_type, accommodates, MAX(scraped_date) AS scraped_date FROM ("
    + _dated_sql("property_type, room_type, accommodates", CLEAN_LISTINGS_SQL)
    + ") GROUP BY property_type, room_type, accommodates, batch")

_SUBURB_SOURCE = f"""
SELECT l.suburb, m.lga_code, m.lga_name, l.scraped_date
FROM ({CLEAN_LISTINGS_SQL}) l
LEFT JOIN ({SUBURB_LGA_MAPPING_SQL}) m ON upper(trim(l.suburb, ' ')) = upper(trim(m.suburb, ' '))
"""
SUBURB_HISTORY_SQL = _versions_sql(
    ["suburb"], ["lga_code", "lga_name", "scraped_date"],
    _ranked_sql(["suburb"], ["scraped_date", "lga_code", "lga_name"],
                _dated_sql("suburb, lga_code, lga_name", _SUBURB_SOURCE)))

LGA_HISTORY_SQL = _versions_sql(
    ["lga_code_2016"], ["total_population", "median_age", "median_rent", "avg_household_size", "scraped_date"],
    f"""SELECT DISTINCT lga_code_2016, tot_p_p AS total_population, median_age_persons AS median_age,
               median_rent_weekly AS median_rent, average_household_size AS avg_household_size,
               current_date AS scraped_date
        FROM ({MERGE_CENSUS_SQL})""")

SUPERHOST_TRANSITIONS_BY_MONTH_SQL = f"""
SELECT CAST(date_trunc('month', valid_from) AS DATE) AS month,
       COUNT(*) FILTER (WHERE coalesce(prev_flag = 't', false) = false AND coalesce(host_is_superhost = 't', false)) AS gained,
       COUNT(*) FILTER (WHERE coalesce(prev_flag = 't', false) AND coalesce(host_is_superhost = 't', false) = false) AS lost,
       COUNT(*) FILTER (WHERE host_name IS DISTINCT FROM prev_name) AS renamed
FROM (SELECT *, lag(host_name) OVER w AS prev_name, lag(host_is_superhost) OVER w AS prev_flag,
             row_number() OVER w AS k
      FROM ({HOST_HISTORY_SQL}) WINDOW w AS (PARTITION BY host_id ORDER BY valid_from))
WHERE k > 1 GROUP BY 1
"""

HOST_STATE_AS_OF_SQL = f"""
SELECT host_id, host_name, host_is_superhost, valid_from FROM ({HOST_HISTORY_SQL})
WHERE valid_from <= TIMESTAMP '2020-12-31 00:00:00'
  AND (valid_to IS NULL OR valid_to > TIMESTAMP '2020-12-31 00:00:00')
"""


def _replay_sql(dimension: str, history_sql: str) -> str:
    return f"""
SELECT '{dimension}' AS dimension, m.month,
       COUNT(h.valid_from) FILTER (WHERE h.valid_from >= m.month) AS versions_opened,
       COUNT(h.valid_from) FILTER (WHERE h.valid_to IS NULL OR h.valid_to >= m.month + INTERVAL 1 MONTH) AS open_after,
       COUNT(h.valid_from) AS total_versions
FROM (SELECT DISTINCT CAST(date_trunc('month', scraped_date) AS DATE) AS month
      FROM ({CLEAN_LISTINGS_SQL}) WHERE scraped_date IS NOT NULL) m
LEFT JOIN ({history_sql}) h ON h.valid_from < m.month + INTERVAL 1 MONTH
GROUP BY m.month
"""


SNAPSHOT_REPLAY_ALL_DIMENSIONS_SQL = "\nUNION ALL\n".join(
    _replay_sql(d, q) for d, q in [("host", HOST_HISTORY_SQL), ("property", PROPERTY_HISTORY_SQL),
                                   ("suburb", SUBURB_HISTORY_SQL)])

SUPERHOST_TENURE_SQL = f"""
WITH v AS (SELECT host_id, valid_from, valid_to, COALESCE(host_is_superhost = 't', FALSE) AS super FROM ({HOST_HISTORY_SQL})),
g AS (SELECT *, (SELECT COUNT(*) FROM v o WHERE o.host_id = v.host_id AND NOT o.super AND o.valid_from < v.valid_from) AS breaks
      FROM v WHERE super),
s AS (SELECT host_id, breaks, CAST(MIN(valid_from) AS DATE) AS started,
             CASE WHEN COUNT(*) = COUNT(valid_to) THEN CAST(MAX(valid_to) AS DATE) END AS ended FROM g GROUP BY 1, 2)
SELECT host_id, CAST(row_number() OVER (PARTITION BY host_id ORDER BY started) AS INTEGER) AS spell_no,
       CAST(COUNT(*) OVER (PARTITION BY host_id) AS INTEGER) AS spells, started, ended,
       CAST(COALESCE(ended, (SELECT MAX(scraped_date) FROM ({CLEAN_LISTINGS_SQL}))) - started AS INTEGER) AS days
FROM s
"""
