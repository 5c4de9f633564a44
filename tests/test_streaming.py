"""Tests for the streaming jobs, restarted from their checkpoints between batches."""

import os
import time
from collections import Counter
from dataclasses import replace
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.samples import (
    MONDAY,
    make_arrow_table,
    make_csv,
    make_csv_record,
    make_report,
    write_files,
)
from tripmill.streaming import bursts, demand, ingest
from tripmill.streaming.runner import StreamSettings, read_report_stream


@pytest.fixture
def settings(tmp_path) -> StreamSettings:
    return StreamSettings(str(tmp_path / "output"), str(tmp_path / "checkpoint"))


@pytest.fixture
def deliver(spark, tmp_path, settings):
    """Return a function that writes a batch of reports and runs a job on all available input.

    With `replay`, the last batch's commit log entry is deleted first, so that batch is
    reprocessed. This simulates a crash right after the job wrote its output.
    """
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def run_query(start_query) -> None:
        start_query(
            read_report_stream(spark, str(input_dir), max_files=1), settings
        ).awaitTermination()

    def deliver(start_query, reports, replay=False) -> None:
        batch_id = len(list(input_dir.iterdir()))
        if replay:
            for name in (f"{batch_id - 1}", f".{batch_id - 1}.crc"):
                (tmp_path / "checkpoint/commits" / name).unlink()
            run_query(start_query)
        pq.write_table(
            make_arrow_table("trips_raw", reports), input_dir / f"{batch_id}.parquet"
        )
        run_query(start_query)

    return deliver


def collect_utc_rows(df) -> list[tuple]:
    def to_naive_utc(value):
        return (
            value.astimezone(UTC).replace(tzinfo=None)
            if isinstance(value, datetime)
            else value
        )

    return sorted(
        tuple(map(to_naive_utc, row.values())) for row in df.toArrow().to_pylist()
    )


def minutes_after(minutes: float, start: datetime = MONDAY) -> datetime:
    return start + timedelta(minutes=minutes)


def test_each_trip_file_is_ingested_once(spark, tmp_path, settings):
    batches = [
        {
            "a (1).csv": make_csv(make_csv_record("a"), make_csv_record("a")),
            "_b.csv": make_csv(make_csv_record("hidden")),
        },
        {
            "c.csv": make_csv(make_csv_record("c")),
            "old/d.csv": make_csv(make_csv_record("nested")),
            "e.csv": "",
        },
        {},
    ]
    for files in batches:
        write_files(tmp_path / "zone/files/trips", files)
        ingest.start_landing_ingest(
            spark, str(tmp_path / "zone"), settings
        ).awaitTermination()
    ingested_df = ingest.read_ingested(spark, settings.output).select(
        "source_file", "feed"
    )
    assert Counter(ingested_df.collect()) == {("a (1).csv", "a"): 2, ("c.csv", "c"): 1}


def test_files_are_ingested_once_regardless_of_modification_time(
    spark, tmp_path, settings
):
    routing_settings = StreamSettings(
        str(tmp_path / "routed"), str(tmp_path / "routing")
    )
    (tmp_path / "inbox").mkdir()
    year_offsets = {
        "today": 0,
        "backlog": -1,
        "ancient": -50,
        "fast clock": 1,
        "after it": 0,
    }
    for feed, offset in year_offsets.items():
        write_files(
            tmp_path, {f"files/trips/{feed}.csv": make_csv(make_csv_record(feed))}
        )
        pq.write_table(
            make_arrow_table("trips_raw", [make_report(feed=feed)]),
            tmp_path / f"inbox/{feed}",
        )
        for name in (f"files/trips/{feed}.csv", f"inbox/{feed}"):
            os.utime(tmp_path / name, (0, time.time() + offset * 365 * 86_400))
        ingest.start_landing_ingest(spark, str(tmp_path), settings).awaitTermination()
        reports = read_report_stream(spark, str(tmp_path / "inbox"))
        ingest.start_late_routing(reports, routing_settings).awaitTermination()
    for output in (settings.output, routing_settings.output):
        assert sorted(
            row.feed for row in spark.read.parquet(output).collect()
        ) == sorted(year_offsets)


def test_deduplication_keeps_first_report_regardless_of_duplicate_lateness(
    spark, deliver, settings
):
    null_key_report = make_report(None, None, None, "Blank")
    future_report = make_report(time="2040", region="Future")
    deliver(
        ingest.start_first_reports,
        [make_report(region="First"), null_key_report, null_key_report, future_report],
    )
    second_batch = [
        make_report(region="Copy"),
        null_key_report,
        make_report(time="2019", region="Late"),
    ]
    deliver(ingest.start_first_reports, second_batch, replay=True)
    trips = ingest.read_first_reports(spark, settings.output).select("region", "year")
    assert collect_utc_rows(trips) == [
        ("Blank", None),
        ("First", 2020),
        ("Future", 2040),
        ("Late", 2019),
    ]


def test_deduplication_state_is_preserved_across_trigger_change(
    spark, deliver, settings
):
    def run_with_interval_trigger(reports, settings):
        query = ingest.start_first_reports(
            reports, replace(settings, interval="1 second")
        )
        query.processAllAvailable()
        assert query.isActive
        query.stop()
        return query

    deliver(run_with_interval_trigger, [make_report(region="First")])
    deliver(
        ingest.start_first_reports,
        [make_report(region="Copy"), make_report(time="2019", region="New")],
    )
    trips = ingest.read_first_reports(spark, settings.output)
    assert collect_utc_rows(trips.select("region")) == [("First",), ("New",)]


def test_reports_are_routed_by_weekly_cutoff(spark, deliver, settings):
    cutoff = datetime(2020, 3, 10, tzinfo=UTC)
    deliver(
        ingest.start_late_routing,
        [make_report(landed=cutoff), make_report(time="1970")],
    )
    second_batch = [
        make_report(landed=cutoff + timedelta(days=days, microseconds=-1))
        for days in (0, 2)
    ]
    deliver(ingest.start_late_routing, second_batch, replay=True)

    def collect_routed(arrival_status):
        df = ingest.read_routed(spark, settings.output, arrival_status)
        return sorted(df.select("week_start", "days_late").collect())

    assert collect_routed("undated") == [(None, None)]
    assert collect_routed("on_time") == [(date(2020, 3, 2), None)]
    assert collect_routed("late") == [(date(2020, 3, 2), 0), (date(2020, 3, 2), 1)]


def test_ingest_status_accumulates_across_batches(spark, deliver, settings):
    deliver(
        ingest.start_ingest_status,
        [make_report(), make_report(time="2040", file="b.csv")],
    )
    deliver(
        ingest.start_ingest_status,
        [make_report("POINT (0 0)", time="?", region=None)],
        replay=True,
    )
    status = ingest.read_ingest_status(spark, settings.output).drop("last_landed_at")
    assert collect_utc_rows(status) == [
        ("a.csv", 2, 1, 1, 1, MONDAY),
        ("b.csv", 1, 0, 0, 0, None),
    ]


def test_weekly_counts_update_when_later_report_changes_trip_region(
    spark, deliver, settings
):
    deliver(demand.start_weekly_counts, [make_report(region="West")])
    assert demand.read_weekly_counts(spark, settings.output).collect() == [
        ("West", 2020, 10, 1)
    ]
    deliver(demand.start_weekly_counts, [make_report(region="East")], replay=True)
    assert demand.read_weekly_counts(spark, settings.output).collect() == [
        ("East", 2020, 10, 1)
    ]


def test_sliding_windows_include_late_trips_and_exclude_duplicates(
    spark, deliver, settings
):
    deliver(
        demand.start_sliding_demand,
        [make_report(time=minutes_after(30)), make_report(region=None)],
    )
    second_batch = [
        make_report(time=minutes_after(30), feed="copy"),
        make_report(time=minutes_after(14.9)),
    ]
    deliver(demand.start_sliding_demand, second_batch, replay=True)
    assert collect_utc_rows(demand.read_sliding_demand(spark, settings.output)) == [
        ("North", minutes_after(start), minutes_after(start + 60), trips)
        for start, trips in {-45: 1, -30: 1, -15: 2, 0: 2, 15: 1, 30: 1}.items()
    ]


def test_late_trip_merges_bursts_across_month_boundary(spark, deliver, settings):
    month_boundary = datetime(2020, 4, 1)

    def make_pickups(*offsets):
        return [
            make_report(time=minutes_after(offset, month_boundary))
            for offset in offsets
        ]

    deliver(bursts.start_pickup_bursts, make_pickups(-60.1, -40, -20, 20, 40, 60.1))
    assert bursts.read_pickup_bursts(spark, settings.output).isEmpty()
    deliver(bursts.start_pickup_bursts, make_pickups(0, 20), replay=True)
    assert collect_utc_rows(bursts.read_pickup_bursts(spark, settings.output)) == [
        (
            1450,
            5010,
            minutes_after(-40, month_boundary),
            minutes_after(40, month_boundary),
            5,
        )
    ]


@pytest.mark.parametrize(
    "start", [demand.start_weekly_counts, bursts.start_pickup_bursts]
)
def test_batches_clean_up_intermediate_results_in_checkpoint_dir(spark, deliver, start):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_paths = set(checkpoint_dir.iterdir())
    for minute in range(2):
        deliver(start, [make_report(time=minutes_after(minute))])
    assert set(checkpoint_dir.iterdir()) == initial_paths


def test_starting_stream_does_not_modify_session_config(spark, deliver):
    initial_conf = dict(spark.conf.getAll)
    deliver(ingest.start_first_reports, [make_report()])
    assert dict(spark.conf.getAll) == initial_conf
