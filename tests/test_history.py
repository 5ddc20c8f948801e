"""History tables: reference SQL, the backfill law, idempotent reapplication and fixed cases."""

from __future__ import annotations

import datetime as dt

import pytest
from compare import assert_same_rows, duck_over
from pyspark.sql import functions as F
from rows import listings

from rentgrid import jobs
from rentgrid.operators import scd2
from rentgrid.plans import history, silver
from rentgrid.sources.store import TableStore

CASES = [
    ("host_history", history.HOST_HISTORY_SQL),
    ("property_history", history.PROPERTY_HISTORY_SQL),
    ("suburb_history", history.SUBURB_HISTORY_SQL),
    ("lga_history", history.LGA_HISTORY_SQL),
    ("superhost_transitions_by_month", history.SUPERHOST_TRANSITIONS_BY_MONTH_SQL),
    ("host_state_as_of", history.HOST_STATE_AS_OF_SQL),
    ("snapshot_replay_all_dimensions", history.SNAPSHOT_REPLAY_ALL_DIMENSIONS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_small(spark, small_dir, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, small_dir), duck_over(small_dir), sql)


def _canon(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


@pytest.mark.parametrize("dimension", ["host", "property", "suburb"])
def test_backfill_equals_month_by_month_and_reapplying_changes_nothing(spark, odd_dir, dimension, tmp_path):
    rows = jobs._dimension_rows(spark, odd_dir, dimension)
    dim = history.DIMENSIONS[dimension]
    backfill = history.one_shot(rows, dim)
    store = TableStore(spark, str(tmp_path))
    stepwise = history.HistoryTable(store, dimension, dim).apply(rows, persist_each=True)
    assert _canon(backfill) == _canon(stepwise)
    again = history.HistoryTable(store, dimension, dim).apply(rows, persist_each=True)
    assert _canon(again) == _canon(stepwise)
    # Merging an already applied month directly is a no-op as well.
    month = history.batch_values(rows)[3]
    batch = scd2.representatives(rows.where(F.col("batch").cast("string") == month), dim)
    assert _canon(scd2.merge_batch(stepwise, batch, dim)) == _canon(stepwise)
    # One open version per key, and versions of a key never overlap.
    open_per_key = stepwise.where(F.col("valid_to").isNull()).groupBy(*dim.key).count()
    assert open_per_key.where(F.col("count") > 1).count() == 0
    assert stepwise.where(F.col("valid_to") <= F.col("valid_from")).count() == 0


def _host_rows(spark, flags_by_month):
    rows = [{"host_is_superhost": f, "scraped_date": d} for d, f in flags_by_month]
    return history.host_rows(silver.clean_listings(listings(spark, *rows)))


def test_check_rule_opens_a_version_per_change_and_keeps_one_open(spark):
    data = [("2020-05-10", "f"), ("2020-06-10", "f"), ("2020-07-10", "t"), ("2020-08-10", ""), ("2020-09-10", "f")]
    versions = history.one_shot(_host_rows(spark, data), history.HOST).orderBy("valid_from").collect()
    assert [v.host_is_superhost for v in versions] == ["f", "t", "", "f"]
    assert [v.valid_to is None for v in versions] == [False, False, False, True]
    assert versions[0].valid_to == versions[1].valid_from == dt.datetime(2020, 7, 10)


def test_timestamp_rule_versions_every_month_and_keeps_absent_keys_open(spark, tmp_path):
    clean = silver.clean_listings(listings(
        spark, {"property_type": "House", "scraped_date": "2020-05-01"},
        {"property_type": "House", "scraped_date": "2020-06-02"},
        {"property_type": "House", "scraped_date": "2020-06-02"},
        {"property_type": "Villa", "scraped_date": "2020-05-03"}))
    rows = history.property_rows(clean)
    table = history.HistoryTable(TableStore(spark, str(tmp_path)), "p", history.PROPERTY)
    got = table.apply(rows, persist_each=True).orderBy("property_type", "valid_from").collect()
    assert [(r.property_type, str(r.valid_from.date()), r.valid_to) for r in got] == [
        ("House", "2020-05-01", dt.datetime(2020, 6, 2)), ("House", "2020-06-02", None), ("Villa", "2020-05-03", None)]
    assert table.applied() == ["2020-05-01", "2020-06-01"]


def _parts(store, name):
    return {part.rsplit("=", 1)[-1]: part for part in store.latest(name).parts}


def test_a_new_month_writes_open_versions_and_those_it_ends(spark, tmp_path):
    data = [("2020-05-10", "f"), ("2020-06-10", "t"), ("2020-07-10", "f"), ("2020-08-10", "t")]
    store = TableStore(spark, str(tmp_path))
    table = history.HistoryTable(store, "h", history.HOST)
    table.apply(_host_rows(spark, data[:3]), persist_each=False)
    before, rows_before = _parts(store, "h"), _parts(store, "h_rows")
    got = table.apply(_host_rows(spark, data), persist_each=False)
    after, rows_after = _parts(store, "h"), _parts(store, "h_rows")
    assert set(after) == {"2020-06-01", "2020-07-01", "2020-08-01", "__HIVE_DEFAULT_PARTITION__"}
    assert {month for month in before if after[month] == before[month]} == {"2020-06-01", "2020-07-01"}
    assert all(rows_after[month] == rows_before[month] for month in rows_before)
    assert _canon(got) == _canon(history.one_shot(_host_rows(spark, data), history.HOST))
    # A late row rewrites the months whose versions it changes, and no other.
    late = [*data, ("2020-06-20", "f")]
    got = table.apply(_host_rows(spark, late), persist_each=False)
    assert _canon(got) == _canon(history.one_shot(_host_rows(spark, late), history.HOST))
    assert set(_parts(store, "h")) == {"2020-08-01", "__HIVE_DEFAULT_PARTITION__"}
    assert _parts(store, "h_rows")["2020-05-01"] == rows_before["2020-05-01"]


def test_rows_of_a_run_that_stopped_before_its_history_are_not_taken_over(spark, tmp_path, monkeypatch):
    may, june, july = ("2020-05-10", "f"), ("2020-06-10", "t"), ("2020-07-10", "f")
    root = str(tmp_path)
    history.HistoryTable(TableStore(spark, root), "h", history.HOST).apply(_host_rows(spark, [may]), persist_each=False)
    stopped = TableStore(spark, root)
    write = stopped.replace_partitions

    def stop_at_history(name, *args, **kwargs):
        if name == "h":
            raise InterruptedError(name)
        return write(name, *args, **kwargs)

    monkeypatch.setattr(stopped, "replace_partitions", stop_at_history)
    with pytest.raises(InterruptedError):
        history.HistoryTable(stopped, "h", history.HOST).apply(_host_rows(spark, [may, june]), persist_each=False)
    for rows in ([may, july], [may, june, july]):
        table = history.HistoryTable(TableStore(spark, root), "h", history.HOST)
        got = table.apply(_host_rows(spark, rows), persist_each=False)
        assert _canon(got) == _canon(history.one_shot(_host_rows(spark, rows), history.HOST))


def test_state_as_of_picks_the_version_in_force(spark):
    data = [("2020-05-10", "f"), ("2021-01-10", "t")]
    hist = history.one_shot(_host_rows(spark, data), history.HOST)
    got = history.state_as_of(hist, dt.datetime(2020, 12, 31)).collect()
    assert [(r.host_is_superhost, r.valid_from) for r in got] == [("f", dt.datetime(2020, 5, 10))]


def test_month_by_month_reads_the_rows_once_and_a_new_month_only_what_it_can_change(spark, tmp_path):
    data = [("2020-05-10", "f"), ("2020-06-10", "t"), ("2020-07-10", "f"), ("2020-08-10", "t"), ("2020-08-11", "f")]
    whole = _host_rows(spark, data)
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    store = TableStore(spark, str(tmp_path))
    table = history.HistoryTable(store, "h", history.HOST)
    rows = table.by_batch(whole.mapInArrow(counted, whole.schema))
    table.apply(rows.where("batch < '2020-07-01'"))
    before = _parts(store, "h")
    # Without the rows of earlier months, a later one is applied all the same.
    store.replace_partitions("h_rows", rows.limit(0), "batch", [dt.date(2020, 5, 1)], base=table._state()["rows"])
    got = table.apply(rows)
    assert read.value == len(data)
    assert _canon(got) == _canon(history.one_shot(whole, history.HOST))
    assert _parts(store, "h")["2020-06-01"] == before["2020-06-01"]
