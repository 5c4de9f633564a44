"""Tests for incremental stores under out-of-order, repeated and interrupted loads."""

from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_same_rows, run_sql
from tests.samples import LANDED_AT, make_dataframe, make_report, make_withdrawal
from tripmill.definitions import get_job_sql
from tripmill.incremental.backfill import WeekRange, backfill, store_by_week
from tripmill.incremental.counts import WeeklyCounts
from tripmill.incremental.deliveries import (
    as_deliveries,
    exclude_withdrawals,
    split_by_arrival,
)
from tripmill.incremental.merge import MergedTrips, merge_new_trips
from tripmill.incremental.replacements import CurrentTrips, apply_file_replacements
from tripmill.sources.tables import read_deliveries, read_reports
from tripmill.storage import Location


@pytest.fixture
def stop_next_load(monkeypatch):
    """Return a function that makes the next load fail just before it is marked as complete."""

    def fail_once(_):
        monkeypatch.undo()
        raise OSError("stopped")

    return lambda: monkeypatch.setattr(Location, "make_empty_file", fail_once)


def test_split_by_arrival_preserves_row_count(spark, awkward_tables):
    deliveries = read_deliveries(spark, awkward_tables)
    batch_sizes = [batch.count() for batch in split_by_arrival(deliveries, 3)]
    assert all(batch_sizes)
    assert sum(batch_sizes) == deliveries.count()


def test_merges_are_order_independent_and_idempotent(spark, awkward_tables, tmp_path):
    first, second = split_by_arrival(
        exclude_withdrawals(read_deliveries(spark, awkward_tables)), 2
    )
    for batch in (second, read_reports(spark, awkward_tables), first, second):
        MergedTrips(spark, str(tmp_path)).merge(batch)
    expected = run_sql(get_job_sql(merge_new_trips), awkward_tables)
    assert_same_rows(MergedTrips(spark, str(tmp_path)).read(), expected)


def test_merge_writes_only_incoming_trips(spark, tmp_path):
    def snapshot_files():
        return {(file, file.stat().st_mtime_ns) for file in tmp_path.rglob("*.parquet")}

    trips = MergedTrips(spark, str(tmp_path))
    trips.merge(
        make_dataframe(
            spark, [make_report(time="2020-02-04"), make_report(time="2020-02-05")]
        )
    )
    files_before = snapshot_files()

    trips.merge(make_dataframe(spark, [make_report(time="2020-02-05", region="East")]))

    assert files_before < snapshot_files()
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file, _ in snapshot_files() - files_before
        )
        == 1
    )
    assert sorted(trip.region for trip in trips.read().collect()) == ["East", "North"]


def test_file_replacements_are_order_independent_and_idempotent(
    spark, awkward_tables, tmp_path
):
    first, second = split_by_arrival(read_deliveries(spark, awkward_tables), 2)
    for batch in (
        second,
        as_deliveries(read_reports(spark, awkward_tables)),
        first,
        first,
    ):
        CurrentTrips(spark, str(tmp_path)).apply(batch)
    expected = run_sql(get_job_sql(apply_file_replacements), awkward_tables)
    assert_same_rows(CurrentTrips(spark, str(tmp_path)).read(), expected)


def test_interrupted_withdrawal_completes_on_retry(spark, tmp_path, stop_next_load):
    reports = [
        make_report(region="East"),
        make_report(region="West", file="b.csv"),
        make_report(time="2019"),
    ]
    trips = CurrentTrips(spark, str(tmp_path))
    trips.apply(as_deliveries(make_dataframe(spark, reports)))
    batch = make_dataframe(
        spark,
        [make_withdrawal("a.csv", LANDED_AT + timedelta(days=1))],
        "trip_deliveries",
    )

    stop_next_load()
    with pytest.raises(OSError, match="stopped"):
        trips.apply(batch)
    assert trips.read().count() == 2
    trips.apply(batch)

    assert trips.read().select("region", "file_count").collect() == [("West", 1)]


def test_region_change_updates_weekly_counts_exactly_once(
    spark, tmp_path, stop_next_load
):
    counts = WeeklyCounts(spark, str(tmp_path))

    def add_and_collect(region):
        counts.add(
            make_dataframe(spark, [make_report(destination=None, region=region)])
        )
        return counts.read().collect()

    assert add_and_collect(None) == [(None, 2020, 10, 0)]
    assert add_and_collect("West") == [("West", 2020, 10, 1)]
    stop_next_load()
    with pytest.raises(OSError, match="stopped"):
        add_and_collect("East")
    assert add_and_collect("East") == add_and_collect("West") == [("East", 2020, 10, 1)]


def test_backfill_overwrites_exactly_the_requested_weeks(spark, tmp_path):
    def make_weekly_reports(region, *mondays):
        return make_dataframe(
            spark,
            [make_report(time=f"2020-03-{day}", region=region) for day in mondays],
        )

    store_by_week(make_weekly_reports("Old", 2, 9, 16), str(tmp_path))
    out_of_range_mtimes = {
        file: file.stat().st_mtime_ns for file in tmp_path.glob("*/week_year=12/*")
    }

    for _ in range(2):
        backfill(
            make_weekly_reports("Revised", 2, 16), str(tmp_path), WeekRange(2020, 9, 11)
        )
        stored_df = spark.read.parquet(str(tmp_path)).select("week_year", "region")
        assert sorted(stored_df.collect()) == [(10, "Revised"), (12, "Old")]
    assert out_of_range_mtimes == {
        file: file.stat().st_mtime_ns for file in tmp_path.glob("*/week_year=12/*")
    }


def test_week_range_rejects_start_after_end():
    with pytest.raises(ValueError, match="no range"):
        WeekRange(2020, 22, 10)
