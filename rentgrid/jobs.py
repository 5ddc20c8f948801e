"""Runnable jobs: each takes a session and the folder holding the raw tables and returns the
job's result as a DataFrame.

Jobs whose result is a stored layer (silver, gold, history) write it through ``TableStore``
under ``spark.checkpoint.dir`` and return the stored copy; report jobs return lazy DataFrames
that the caller collects, writes or shows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentgrid.plans import (
    activity,
    approx,
    cube,
    diagnostics,
    drift,
    erasure,
    file_load,
    gold,
    history,
    ingest,
    market,
    models,
    pipeline,
    price_moves,
    reconcile,
    repair,
    reports,
    restatement,
    silver,
    star,
    upserts,
)
from rentgrid.session import fresh_folder, job_folder
from rentgrid.sources import catalog, sinks
from rentgrid.sources.store import TableStore
from rentgrid.sources.tables import RAW_TABLES, RawInputs, load_raw_inputs, read_table
from rentgrid.streaming import landing as stream_landing
from rentgrid.streaming import listings as stream_listings


def _store(spark: SparkSession) -> TableStore:
    return TableStore(spark)


# Silver and gold layers.

def clean_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed silver listings (positive prices only), stored as ``silver_listings``."""
    raw = load_raw_inputs(spark, base_dir)
    return _store(spark).replace("silver_listings", silver.clean_listings(raw.listings))


def merge_census(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both census tables merged per area code, stored as ``silver_census``."""
    raw = load_raw_inputs(spark, base_dir)
    return _store(spark).replace("silver_census", silver.merge_census(raw.census_g01, raw.census_g02))


def build_suburb_lga_mapping(spark: SparkSession, base_dir: str) -> DataFrame:
    """Suburb-to-area mapping with title-cased names, stored as ``silver_mapping``."""
    raw = load_raw_inputs(spark, base_dir)
    return _store(spark).replace("silver_mapping", silver.build_suburb_lga_mapping(raw.suburb_lgas, raw.lga_codes))


def enrich_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gold listing facts, stored as ``gold_enriched_listings``."""
    raw = load_raw_inputs(spark, base_dir)
    return _store(spark).replace("gold_enriched_listings", gold.enriched_from_raw(raw))


def lga_month_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Area-by-month summary, published as the session view ``lga_month_summary``."""
    raw = load_raw_inputs(spark, base_dir)
    summary = gold.lga_month_summary(gold.enriched_from_raw(raw))
    summary.createOrReplaceTempView("lga_month_summary")
    return summary


# Reports.

def _enriched_and_summary(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    enriched = gold.enriched_from_raw(load_raw_inputs(spark, base_dir))
    return enriched, gold.lga_month_summary_exact(enriched)


def top_bottom_lgas(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three highest- and three lowest-priced areas with their census profile."""
    _, summary = _enriched_and_summary(spark, base_dir)
    return reports.top_bottom_lgas(summary)


def price_age_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Correlation of area-month mean price with median resident age."""
    _, summary = _enriched_and_summary(spark, base_dir)
    return reports.price_age_correlation(summary)


def best_property_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best property and room type combinations in the five priciest suburbs."""
    enriched, _ = _enriched_and_summary(spark, base_dir)
    return reports.best_property_mix(enriched)


def host_concentration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Multi-listing hosts concentrated in one area versus spread across several."""
    enriched, _ = _enriched_and_summary(spark, base_dir)
    return reports.host_concentration(enriched)


def rent_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of single-listing hosts whose yearly revenue covers the area's yearly rent."""
    enriched, summary = _enriched_and_summary(spark, base_dir)
    return reports.rent_coverage(enriched, summary)


# Lookup and data-quality diagnostics.

def suburb_spelling_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Suburbs written several ways in the raw listings."""
    return diagnostics.suburb_spelling_variants(load_raw_inputs(spark, base_dir).listings)


def unmapped_suburbs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw suburb values that no lookup row matches."""
    raw = load_raw_inputs(spark, base_dir)
    return diagnostics.unmapped_suburbs(raw.listings, raw.suburb_lgas)


def ambiguous_suburb_mappings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Suburb keys that match several mapping rows."""
    raw = load_raw_inputs(spark, base_dir)
    return diagnostics.ambiguous_suburb_mappings(silver.build_suburb_lga_mapping(raw.suburb_lgas, raw.lga_codes))


def census_coverage_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Area codes missing from a census table or from the code list."""
    raw = load_raw_inputs(spark, base_dir)
    return diagnostics.census_coverage_gaps(raw.census_g01, raw.census_g02, raw.lga_codes)


def duplicate_scrape_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw listing rows loaded more than once."""
    return diagnostics.duplicate_scrape_rows(load_raw_inputs(spark, base_dir).listings)


def listing_quality_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule violation counts over raw listings; violating rows go to ``quarantine_listings``."""
    raw = load_raw_inputs(spark, base_dir)
    _store(spark).replace("quarantine_listings", diagnostics.listing_quality_violations(raw.listings, raw.suburb_lgas))
    return diagnostics.listing_quality_checks(raw.listings, raw.suburb_lgas)


def bronze_row_count_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count of each bronze input; fails when any is empty or missing."""
    return diagnostics.require_all_ok(diagnostics.bronze_row_count_audit(spark, base_dir))


# Market analytics.

def lga_price_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Month-over-month change of each area's mean price."""
    _, summary = _enriched_and_summary(spark, base_dir)
    return market.lga_price_trend(summary)


def price_outliers_by_lga_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows priced outside their area-month's interquartile fences."""
    enriched, _ = _enriched_and_summary(spark, base_dir)
    return market.price_outliers_by_lga_month(enriched)


def room_type_mix_by_lga(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each room type per area."""
    enriched, _ = _enriched_and_summary(spark, base_dir)
    return market.room_type_mix_by_lga(enriched)


def review_score_profile_by_lga(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean review sub-scores and unrated share per area."""
    enriched, _ = _enriched_and_summary(spark, base_dir)
    return market.review_score_profile_by_lga(enriched)


def property_type_price_deciles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact price percentiles per property type."""
    return market.property_type_price_deciles(silver.clean_listings(load_raw_inputs(spark, base_dir).listings))


def lga_demographic_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Census profile per area code."""
    raw = load_raw_inputs(spark, base_dir)
    return market.lga_demographic_profile(silver.merge_census(raw.census_g01, raw.census_g02), raw.lga_codes)


def rent_break_even_nights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fully booked nights a year needed to earn the area's yearly rent."""
    _, summary = _enriched_and_summary(spark, base_dir)
    return market.rent_break_even_nights(summary)


def occupancy_revenue_by_lga_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Booked nights, occupancy and revenue estimates per area and month."""
    enriched, _ = _enriched_and_summary(spark, base_dir)
    return market.occupancy_revenue_by_lga_month(enriched)


def lga_listing_density(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active listings per thousand residents per area and month."""
    enriched, _ = _enriched_and_summary(spark, base_dir)
    return market.lga_listing_density(enriched)


def review_velocity_by_lga_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviews gained per listing and month in each area."""
    enriched, _ = _enriched_and_summary(spark, base_dir)
    return market.review_velocity_by_lga_month(enriched)


def census_weighted_area_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Area-month summary rolled up to regions, weighted by population."""
    summary = gold.lga_month_summary(gold.enriched_from_raw(load_raw_inputs(spark, base_dir)))
    return market.census_weighted_area_rollup(summary, read_table(spark, base_dir, "lga_regions"))


def scrape_distribution_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each scraped column's values have moved since the month before."""
    return drift.scrape_distribution_drift(read_table(spark, base_dir, "listings_raw"))


def market_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every subtotal by place, month and room type, with distinct hosts and medians."""
    return cube.market_cube(_clean(spark, base_dir), _mapping(spark, base_dir), read_table(spark, base_dir, "lga_regions"))


def _facts_by_area(spark: SparkSession, base_dir: str) -> DataFrame:
    return price_moves.facts_by_area(_clean(spark, base_dir), _mapping(spark, base_dir))


def price_change_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Percentiles of listing price changes per area."""
    return price_moves.price_change_distribution(_facts_by_area(spark, base_dir))


def listing_price_volatility(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of listings repriced, and by how much, per area and month."""
    return price_moves.listing_price_volatility(_facts_by_area(spark, base_dir))


def matched_price_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chained monthly price index per area from listings seen in neighbouring months."""
    return price_moves.matched_price_index(_facts_by_area(spark, base_dir))


def price_against_comparables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each listing's monthly price against similar listings of its suburb."""
    return price_moves.price_against_comparables(_clean(spark, base_dir))


# Listing and host activity.

def _clean(spark: SparkSession, base_dir: str) -> DataFrame:
    return silver.clean_listings(load_raw_inputs(spark, base_dir).listings)


def listing_month_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly listing facts, stored as ``gold_listing_month_fact``."""
    return _store(spark).replace("gold_listing_month_fact", activity.listing_month_fact(_clean(spark, base_dir)))


def latest_listing_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each listing's latest scrape and scrape count."""
    return activity.latest_listing_state(_clean(spark, base_dir))


def listing_lifespan(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last month, active and gap months per listing."""
    return activity.listing_lifespan(_clean(spark, base_dir))


def listing_churn_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active, new, returning and departed listings per month."""
    return activity.listing_churn_by_month(_clean(spark, base_dir))


def listing_cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each month's new listings still active in every later month."""
    return activity.listing_cohort_retention(_clean(spark, base_dir))


def host_growth_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active, new and multi-listing hosts per month."""
    return activity.host_growth_by_month(_clean(spark, base_dir))


def host_portfolio_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile of every host's portfolio."""
    enriched, _ = _enriched_and_summary(spark, base_dir)
    return activity.host_portfolio_summary(enriched)


def host_area_churn(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hosts active, entering and leaving each area per month."""
    enriched, _ = _enriched_and_summary(spark, base_dir)
    return activity.host_area_churn(enriched)


def top_hosts_per_lga(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five hosts with most listings in each area."""
    enriched, _ = _enriched_and_summary(spark, base_dir)
    return activity.top_hosts_per_lga(enriched)


# History (type-2) tables.

def _mapping(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = load_raw_inputs(spark, base_dir)
    return silver.build_suburb_lga_mapping(raw.suburb_lgas, raw.lga_codes)


def _dimension_rows(spark: SparkSession, base_dir: str, dimension: str) -> DataFrame:
    clean = _clean(spark, base_dir)
    if dimension == "host":
        return history.host_rows(clean)
    if dimension == "property":
        return history.property_rows(clean)
    return history.suburb_rows(clean, _mapping(spark, base_dir))


def _listing_history(spark: SparkSession, base_dir: str, dimension: str) -> DataFrame:
    table = history.history_table(spark, f"history_{dimension}", history.DIMENSIONS[dimension], base_dir)
    return table.apply(_dimension_rows(spark, base_dir, dimension), persist_each=False)


def host_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Host history: a version whenever the name or superhost flag changes between months."""
    return _listing_history(spark, base_dir, "host")


def property_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Property combination history: a version per month in which the combination occurs."""
    return _listing_history(spark, base_dir, "property")


def suburb_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Suburb spelling history with the area it maps to, a version per month it occurs."""
    return _listing_history(spark, base_dir, "suburb")


def lga_history(spark: SparkSession, base_dir: str, run_dates: Sequence[dt.date] | None = None) -> DataFrame:
    """Census history per area code, one version per code and distinct run date (default today)."""
    raw = load_raw_inputs(spark, base_dir)
    census = silver.merge_census(raw.census_g01, raw.census_g02)
    dates = sorted(set(run_dates or [dt.date.today()]))
    rows = None
    for d in dates:
        run = history.lga_rows(census, d).withColumn("batch", F.lit(d))
        rows = run if rows is None else rows.unionByName(run)
    table = history.history_table(spark, "history_lga", history.LGA, base_dir)
    return table.apply(rows, batches=[str(d) for d in dates], persist_each=False)


def snapshot_replay_all_dimensions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replay host, property and suburb history month by month, storing each month's result,
    and report versions opened, open and total after every month."""
    reports_by_dim = []
    for dimension, dim in history.DIMENSIONS.items():
        table = history.history_table(spark, f"replay_{dimension}", dim, base_dir)
        rows = table.by_batch(_dimension_rows(spark, base_dir, dimension))
        final = table.apply(rows, persist_each=True)
        months = rows.select(F.col("batch").alias("month")).distinct()
        reports_by_dim.append(history.replay_counts(final, dimension, months))
    out = reports_by_dim[0]
    for more in reports_by_dim[1:]:
        out = out.unionByName(more)
    return out


def superhost_transitions_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hosts gaining or losing superhost status, or renamed, per month."""
    return history.transitions_by_month(host_history(spark, base_dir))


def superhost_tenure(spark: SparkSession, base_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Each host's spells as superhost; open ones count up to ``as_of`` (default: the latest scrape date)."""
    latest = _clean(spark, base_dir).select(F.max("scraped_date"))
    return history.superhost_tenure(host_history(spark, base_dir), as_of or latest.scalar())


def host_state_as_of(spark: SparkSession, base_dir: str,
                     as_of: dt.datetime = dt.datetime(2020, 12, 31)) -> DataFrame:
    """Each host's recorded name and superhost flag at a moment."""
    return history.state_as_of(host_history(spark, base_dir), as_of)


def listing_star_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly listing facts tied to the host, property and suburb version in force, stored beside the dimensions."""
    store, clean = _store(spark), _clean(spark, base_dir)
    rows = {"host": history.host_rows(clean), "property": history.property_rows(clean),
            "suburb": history.suburb_rows(clean, _mapping(spark, base_dir))}
    dimensions = {name: store.replace(f"star_{name}", history.one_shot(own, history.DIMENSIONS[name])) for name, own in rows.items()}
    facts = store.replace("star_listing_keys", star.listing_facts(clean))
    return store.replace("star_listing_facts", star.star_facts(facts, dimensions))


# Landing area and bronze loads.

def _landing(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "landing_files")


def landing_object_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every uploaded object with its CSV shape and health."""
    return ingest.landing_object_inventory(_landing(spark, base_dir))


def csv_header_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every header field of every loadable upload, normalised."""
    return ingest.csv_header_catalog(_landing(spark, base_dir))


def listing_header_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Column-set changes between consecutive listing files."""
    return ingest.listing_header_drift(_landing(spark, base_dir))


def infer_csv_column_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inferred type, missing and altered cells per listing file column."""
    return ingest.infer_csv_column_types(_landing(spark, base_dir))


def bronze_load_prefix(spark: SparkSession, base_dir: str, prefix: str = ingest.L.LISTING_PREFIX) -> DataFrame:
    """Append listing files into one bronze table, rebuilding on column-set changes.

    The table is stored as ``bronze_listings_prefix``; a rerun appends the same rows again.
    """
    store = _store(spark)
    name = f"bronze_listings_prefix_{history.source_id(base_dir)}"
    existing = store.read(name).columns if store.exists(name) else None
    report, table = ingest.bronze_load_prefix(_landing(spark, base_dir), prefix, existing)
    report = report.checkpoint()
    if table.columns:  # without any accepted file there is nothing to store
        store.append(name, table, fresh=not report.where("status = 'rebuilt'").isEmpty())
    return report.orderBy("load_order")


def bronze_load_fixed_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load five named objects verbatim into bronze tables ``bronze_<table>``; report each."""
    report, tables = ingest.bronze_load_fixed_files(_landing(spark, base_dir))
    store = _store(spark)
    for table, df in tables.items():
        store.replace(f"bronze_{table}", df)
    return report


def quarantine_landing_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failing cells of current listing uploads (stored as ``quarantine_landing``); passing
    records are typed and stored as ``silver_landing_listings``."""
    records = ingest.listing_upload_records(_landing(spark, base_dir))
    store = _store(spark)
    store.replace("silver_landing_listings", ingest.passing_records(records))
    return store.replace("quarantine_landing", ingest.record_failures(records))


def repair_landing_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records of current listing uploads as typed listings, read from whatever notation their cells use.

    All records are stored as ``typed_landing_records``; the cells that keep a record out go to
    ``quarantine_unreadable_cells``.
    """
    store = _store(spark)
    typed = store.replace("typed_landing_records", repair.typed_records(ingest.listing_upload_records(_landing(spark, base_dir))))
    store.replace("quarantine_unreadable_cells", repair.unreadable_cells(typed))
    return repair.readable(typed)


def late_data_restatement(spark: SparkSession, base_dir: str, grace_days: int = restatement.GRACE_DAYS) -> DataFrame:
    """Each month's listing figures as published and as known now, with the uploads that arrived in between."""
    return restatement.late_data_restatement(_landing(spark, base_dir), grace_days)


def elt_from_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze, silver and gold tables from the CSV files under ``folder``; returns the area-month summary.

    Expects listing files under ``landing/listings/`` and the census and lookup files under ``landing/census/``
    and ``landing/mapping/``.
    """
    store = TableStore(spark, job_folder(spark, "file_load", history.source_id(folder)))
    return file_load.build_layers(spark, folder, store)


# Streams.

def incremental_landing_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listing uploads streamed in once each, a re-upload replacing the earlier records."""
    return stream_landing.incremental_landing_ingest(spark, base_dir)


def stream_late_file_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Late and out-of-order listing uploads, flagged as they arrive."""
    return stream_landing.stream_late_file_report(spark, base_dir)


def stream_landing_quality_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running per-month upload, record and quarantined-cell counts."""
    return stream_landing.stream_landing_quality_counts(spark, base_dir)


def stream_dedup_scrapes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct raw listing row passed on once."""
    return stream_listings.stream_dedup_scrapes(spark, base_dir)


def stream_host_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Host history maintained from the streamed scrapes."""
    return stream_listings.stream_host_history(spark, base_dir)


def stream_lga_month_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Area-by-month summary maintained from the streamed scrapes."""
    return stream_listings.stream_lga_month_summary(spark, base_dir)


# Estimates.

def approx_distinct_hosts_by_lga_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct hosts per area and month."""
    enriched, _ = _enriched_and_summary(spark, base_dir)
    return approx.approx_distinct_hosts_by_lga_month(enriched)


def approx_median_price_by_lga_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated median price per area and month."""
    enriched, _ = _enriched_and_summary(spark, base_dir)
    return approx.approx_median_price_by_lga_month(enriched)


def approx_price_percentiles_by_room_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated price quartiles per area and room type."""
    enriched, _ = _enriched_and_summary(spark, base_dir)
    return approx.approx_price_percentiles_by_room_type(enriched)


def heavy_hitter_hosts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hosts holding at least one percent of all raw listing rows."""
    return approx.heavy_hitter_hosts(load_raw_inputs(spark, base_dir).listings)


def sampled_listing_rows(spark: SparkSession, base_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible uniform sample of raw listing rows."""
    return approx.sampled_listing_rows(load_raw_inputs(spark, base_dir).listings, fraction, seed)


# Sinks, incremental maintenance and the whole run.

def export_gold_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enriched listings and the area-month summary as headed CSV folders in a new export folder."""
    enriched = gold.enriched_from_raw(load_raw_inputs(spark, base_dir))
    tables = {"enriched_listings": enriched, "lga_month_summary": gold.lga_month_summary(enriched)}
    return sinks.export_csv(spark, tables, fresh_folder(spark, "exports"))


def write_listings_by_month(spark: SparkSession, base_dir: str, months=None) -> DataFrame:
    """Enriched listings stored by scrape month; rows per stored month."""
    enriched = gold.enriched_from_raw(load_raw_inputs(spark, base_dir))
    stored = sinks.write_by_month(_store(spark), f"listings_by_month_{history.source_id(base_dir)}", enriched, months)
    return stored.groupBy("month").agg(F.count(F.lit(1)).alias("row_count"))


def _merge_new_months(spark: SparkSession, base_dir: str, job: str) -> upserts.MonthlyGold:
    """Merge all months of raw scrapes that are new or have changed since the job's last run, in one pass."""
    raw = load_raw_inputs(spark, base_dir)
    listed = raw.listings.withColumn("_batch", F.trunc(silver.parse_ymd("scraped_date"), "month"))
    content = F.sum(F.xxhash64(*raw.listings.columns).cast("decimal(20,0)"))
    # One small row per month reaches the driver.
    found = listed.groupBy("_batch").agg(F.concat_ws(":", F.count(F.lit(1)), content).alias("mark")).collect()
    # Each job keeps its own stored tables, so two jobs never rewrite the same partitions.
    store = upserts.MonthlyGold(spark, job_folder(spark, "tables", f"{job}_{history.source_id(base_dir)}"))
    done = store.merged()
    new = {r["_batch"]: r["mark"] for r in found if done.get(str(r["_batch"])) != r["mark"]}
    if new or not done:
        wanted = F.col("_batch").isin([m for m in new if m is not None]) | (F.col("_batch").isNull() if None in new else F.lit(False))
        batch = silver.clean_listings(listed.where(wanted).drop("_batch"))
        mapping = silver.build_suburb_lga_mapping(raw.suburb_lgas, raw.lga_codes)
        store.merge(gold.enrich_listings(batch, mapping, silver.merge_census(raw.census_g01, raw.census_g02)),
                    {str(month): mark for month, mark in new.items()})
    return store


def enriched_listings_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gold listing rows maintained by merging the months of raw scrapes that are new or changed."""
    return _merge_new_months(spark, base_dir, "enriched_listings_upsert").enriched()


def lga_summary_incremental_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Area-month summary maintained by recomputing only the groups that each merge touches."""
    return _merge_new_months(spark, base_dir, "lga_summary_incremental_upsert").summary()


def publish_named_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish every layer's tables as ``bronze.*``, ``silver.*``, ``gold.*`` and ``snapshots.*``; returns their data dictionary."""
    published = []

    def publish(namespace: str, name: str, df: DataFrame) -> DataFrame:
        published.append((namespace, name))
        return catalog.publish_table(df, namespace, name)

    raw = RawInputs(*[publish("bronze", name, read_table(spark, base_dir, name)) for name in RAW_TABLES])
    clean = publish("silver", "clean_listings", silver.clean_listings(raw.listings))
    census = publish("silver", "merge_census", silver.merge_census(raw.census_g01, raw.census_g02))
    mapping = publish("silver", "build_suburb_lga_mapping", silver.build_suburb_lga_mapping(raw.suburb_lgas, raw.lga_codes))
    enriched = publish("gold", "enrich_listings", gold.enrich_listings(clean, mapping, census))
    publish("gold", "lga_month_summary", gold.lga_month_summary(enriched))
    today = dt.date.today()
    for name, rows, dimension in [("host_history", history.host_rows(clean), history.HOST),
                                  ("property_history", history.property_rows(clean), history.PROPERTY),
                                  ("suburb_history", history.suburb_rows(clean, mapping), history.SUBURB),
                                  ("lga_history", history.lga_rows(census, today).withColumn("batch", F.lit(today)), history.LGA)]:
        publish("snapshots", name, history.one_shot(rows, dimension))
    return catalog.data_dictionary(spark, published)


def erase_host_data(spark: SparkSession, base_dir: str, host_ids: Sequence[int] | None = None) -> DataFrame:
    """Store the listing tables in a new folder without the given hosts (default: the largest one); rows before and after."""
    raw = load_raw_inputs(spark, base_dir)
    store = TableStore(spark, fresh_folder(spark, "erasure"))
    listings = store.replace("listings_raw", raw.listings)
    clean = store.replace("clean_listings", silver.clean_listings(listings))
    store.replace("host_history", history.one_shot(history.host_rows(clean), history.HOST))
    enriched = store.replace("enrich_listings", gold.enrich_listings(clean, _mapping(spark, base_dir), silver.merge_census(raw.census_g01, raw.census_g02)))
    store.replace("lga_month_summary", gold.lga_month_summary(enriched))
    return erasure.erase_hosts(store, erasure.largest_host(listings) if host_ids is None else host_ids)


def full_elt_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the whole job in order and report rows stored per step."""
    store = TableStore(spark, job_folder(spark, "runs", history.source_id(base_dir)))
    return pipeline.run_all(spark, base_dir, store)


# Models.

def price_prediction_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted nightly price of every test-period row; the model (with its training cutoff)
    and the model and baseline errors are stored."""
    enriched = gold.enriched_from_raw(load_raw_inputs(spark, base_dir))
    model, data = models.train_price_model(enriched)
    cutoff = models.PRICE_CUTOFF.isoformat()
    model.write().overwrite().save(job_folder(spark, "models", f"price_{history.source_id(base_dir)}_before_{cutoff}"))
    predictions = _store(spark).replace(f"price_predictions_{history.source_id(base_dir)}",
                                        models.price_predictions(model, data))
    _store(spark).replace("price_model_report", models.price_errors(predictions).withColumn("cutoff", F.lit(cutoff)))
    return predictions.select("listing_id", "scraped_date", "price", "predicted_price")


def superhost_prediction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Superhost scores of test-period host-months; the model and its test AUC are stored."""
    units = models.superhost_units(_clean(spark, base_dir)).checkpoint()
    model = models.train_superhost_model(units)
    model.write().overwrite().save(job_folder(spark, "models", f"superhost_{history.source_id(base_dir)}"))
    scores = _store(spark).replace(f"superhost_scores_{history.source_id(base_dir)}", models.superhost_scores(model, units))
    auc = models.superhost_auc(scores)
    _store(spark).replace("superhost_model_report", spark.createDataFrame([(auc,)], "test_auc double"))
    return scores


def lga_market_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Areas grouped into market segments by price, occupancy, size and census profile."""
    enriched, summary = _enriched_and_summary(spark, base_dir)
    return models.lga_market_segments(summary, enriched)


def suburb_name_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Closest known suburb name (edit distance up to 2) for each unmapped raw suburb."""
    raw = load_raw_inputs(spark, base_dir)
    return reconcile.suburb_name_reconciliation(raw.listings, raw.suburb_lgas)
