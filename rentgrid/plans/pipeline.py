"""The whole job in order: audit, silver, gold, history and reports, each stored by name.

Steps run in a fixed order and stop at the first failure, naming the step. Each stored result
carries the run's id, so rerunning the same run after a stop skips the steps already stored;
history tables only ever apply batches they do not contain yet. Every step's output is stored
before the next one reads it, which also cuts the plan lineage between steps.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentgrid.plans import diagnostics, gold, history, reports, silver
from rentgrid.sources.store import TableStore
from rentgrid.sources.tables import RAW_TABLES, load_raw_inputs, table_path


class StepFailed(RuntimeError):
    """A pipeline step failed; ``step`` names it."""

    def __init__(self, step: str, cause: BaseException):
        super().__init__(f"step {step!r} failed: {cause}")
        self.step = step


@dataclass
class Run:
    spark: SparkSession
    base_dir: str
    store: TableStore
    run_id: str
    results: dict


def _history(dimension: str):
    def build(run: Run) -> DataFrame:
        clean = run.results["clean_listings"]
        if dimension == "host":
            rows = history.host_rows(clean)
        elif dimension == "property":
            rows = history.property_rows(clean)
        else:
            rows = history.suburb_rows(clean, run.results["build_suburb_lga_mapping"])
        table = history.HistoryTable(run.store, f"state_{dimension}_history", history.DIMENSIONS[dimension])
        return table.apply(rows, persist_each=False)
    return build


def _lga_history(run: Run) -> DataFrame:
    day = dt.date.fromisoformat(run.run_id.rsplit("@", 1)[-1])
    rows = history.lga_rows(run.results["merge_census"], day).withColumn("batch", F.lit(day))
    table = history.HistoryTable(run.store, "state_lga_history", history.LGA)
    return table.apply(rows, batches=[str(day)], persist_each=False)


def _summary_exact(run: Run) -> DataFrame:
    """The summary before publication, stored once for the reports that round its exact means."""
    name = "state_lga_month_summary"
    if run.store.tag(name) != run.run_id:
        run.store.replace(name, gold.lga_month_summary_exact(run.results["enrich_listings"]), tag=run.run_id)
    return run.store.read(name)


def _summary(run: Run) -> DataFrame:
    return gold.publish_summary(_summary_exact(run))


STEPS: list[tuple[str, Callable[[Run], DataFrame]]] = [
    ("bronze_row_count_audit",
     lambda r: diagnostics.require_all_ok(diagnostics.bronze_row_count_audit(r.spark, r.base_dir))),
    ("clean_listings", lambda r: silver.clean_listings(load_raw_inputs(r.spark, r.base_dir).listings)),
    ("merge_census", lambda r: silver.merge_census(load_raw_inputs(r.spark, r.base_dir).census_g01,
                                                   load_raw_inputs(r.spark, r.base_dir).census_g02)),
    ("build_suburb_lga_mapping", lambda r: silver.build_suburb_lga_mapping(
        load_raw_inputs(r.spark, r.base_dir).suburb_lgas, load_raw_inputs(r.spark, r.base_dir).lga_codes)),
    ("enrich_listings", lambda r: gold.enrich_listings(r.results["clean_listings"],
                                                       r.results["build_suburb_lga_mapping"],
                                                       r.results["merge_census"])),
    ("lga_month_summary", _summary),
    ("host_history", _history("host")),
    ("property_history", _history("property")),
    ("suburb_history", _history("suburb")),
    ("lga_history", _lga_history),
    ("top_bottom_lgas", lambda r: reports.top_bottom_lgas(_summary_exact(r))),
    ("price_age_correlation", lambda r: reports.price_age_correlation(_summary_exact(r))),
    ("best_property_mix", lambda r: reports.best_property_mix(r.results["enrich_listings"])),
    ("host_concentration", lambda r: reports.host_concentration(r.results["enrich_listings"])),
    ("rent_coverage", lambda r: reports.rent_coverage(r.results["enrich_listings"], _summary_exact(r))),
]


def input_version(spark: SparkSession, base_dir: str) -> str:
    """Short id of the raw files' names, sizes and times, so that changed input starts a new run."""
    paths = [table_path(base_dir, name) for name in RAW_TABLES]
    files = spark.read.format("binaryFile").load(paths).select("path", "length", "modificationTime")
    return f"{files.agg(F.bit_xor(F.xxhash64('*'))).first()[0] & (1 << 64) - 1:x}"


def run_all(spark: SparkSession, base_dir: str, store: TableStore, run_date: dt.date | None = None) -> DataFrame:
    """Run every step in order and return one row per stored result with its row count."""
    run = Run(spark, base_dir, store, "", {})
    counts = []
    for name, build in STEPS:
        try:
            if not run.run_id:
                day = (run_date or dt.date.today()).isoformat()
                run.run_id = f"{history.source_id(base_dir)}-{input_version(spark, base_dir)}@{day}"
            if store.tag(name) == run.run_id:
                stored = store.read(name)
            else:
                stored = store.replace(name, build(run), tag=run.run_id)
            run.results[name] = stored
            counts.append((name, stored.count()))
        except Exception as exc:
            raise StepFailed(name, exc) from exc
    run.results["lga_month_summary"].createOrReplaceTempView("lga_month_summary")
    return spark.createDataFrame(counts, "table_name string, row_count bigint")
