"""Edge case tests for reports and quality checks, with hand-computed expected results."""

from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.samples import LANDED_AT, MONDAY, make_dataframe, make_report, write_tables
from tripmill.plans import inspection
from tripmill.quality.duplicates import measure_contributions
from tripmill.quality.feeds import find_outages, track_rejections
from tripmill.quality.regions import find_mislabelled_trips
from tripmill.reports.demand import find_peak_hours, flag_unusual_days
from tripmill.reports.star import CALENDAR_TABLE, publish_star_schema, read_star_schema
from tripmill.reports.weekly import build_count_history
from tripmill.sinks.warehouse import Warehouse

DAY = timedelta(days=1)


@pytest.mark.parametrize(
    ("job", "of_null", "of_text"),
    [
        (inspection.regex_split, (None,), (["", "", " (1", "2  3)"],)),
        (inspection.array_remove_empty, (None,), ([" (1", "2  3)"],)),
        (inspection.array_concat_ws, ("",), (" (1,2  3)",)),
        (inspection.regex_strip, (None,), ("Pt 1e2  3",)),
        (inspection.delimiter_split, (None,), (["Pt", "(1e2", "", "3)"],)),
        (inspection.array_get, (None, None), ("(1e2", "")),
    ],
)
def test_coordinate_parsing_steps(spark, tmp_path, job, of_null, of_text):
    data_dir = write_tables(
        tmp_path, trips_raw=[make_report(None), make_report("Pt (1e2  3)")]
    )
    assert [row[1:] for row in job(spark, data_dir).collect()] == [of_null, of_text]


def test_contributions_count_first_seen_and_exclusive_trips_per_file(spark):
    reports = [make_report(time="2019", file=name) for name in ("b.csv", "c.csv")]
    reports += [
        make_report(time=time, file="a.csv", landed=LANDED_AT + DAY)
        for time in (2019, 2020, 2020)
    ]
    assert sorted(measure_contributions(make_dataframe(spark, reports)).collect()) == [
        ("a.csv", 3, 1, 1),
        ("b.csv", 1, 1, 0),
        ("c.csv", 1, 0, 0),
    ]


def test_mislabelled_trip_is_outside_its_region_and_inside_another(spark):
    regions = [
        ("West", None, 10.0, 0.0, 20.0, None),
        ("East", None, 10.3, 0.0, 30.0, None),
    ]
    # 0.1 degrees is 11.12 km at the equator. The origins are in both regions, East only, and neither.
    reports = [make_report((x, 0), region="West") for x in (10.17, 10.2, 11)]
    mislabelled = find_mislabelled_trips(
        make_dataframe(spark, reports),
        make_dataframe(spark, regions, "service_regions"),
    )
    assert mislabelled.select("starts_in", F.round("distance_km", 2)).collect() == [
        ("East", 11.12)
    ]


def test_weekly_rejections_are_flagged_only_above_four_standard_deviations(spark):
    # After a clean week, no rejections are expected, so the threshold is 0 + 4 * sqrt(0 + 1).
    reports = [make_report(feed=feed) for feed in ("four", "five")]
    reports += [
        make_report(time="?", feed=feed, landed=LANDED_AT + DAY)
        for feed in ["four"] * 4 + ["five"] * 5
    ]
    weekly_rejections = track_rejections(make_dataframe(spark, reports)).orderBy(
        "week_start", "feed"
    )
    assert weekly_rejections.collect() == [
        ("five", date(2021, 1, 4), 1, 0, None, False),
        ("four", date(2021, 1, 4), 1, 0, None, False),
        ("five", date(2021, 1, 11), 5, 5, 0, True),
        ("four", date(2021, 1, 11), 4, 4, 0, False),
    ]


def test_peak_hour_window_is_end_exclusive_and_crosses_week_boundary(spark):
    minutes = (-30, 0, 29, 30, 60, 89)
    reports = [
        make_report(time=MONDAY + timedelta(minutes=minute)) for minute in minutes
    ]
    start_minute = (
        F.unix_seconds("peak_start") - MONDAY.replace(tzinfo=UTC).timestamp()
    ) / 60
    peaks = find_peak_hours(make_dataframe(spark, reports)).withColumn(
        "peak_start", start_minute
    )
    assert sorted(peaks.drop("region").collect()) == [
        (date(2020, 2, 24), -30, 3, 1),
        (date(2020, 3, 2), 0, 3, 5),
    ]


def test_gap_of_exactly_24_hours_is_not_an_outage(spark):
    times = [
        MONDAY,
        MONDAY + DAY,
        MONDAY + 2 * DAY + timedelta(seconds=36),
        datetime(2040, 1, 1),
    ]
    outages = find_outages(
        make_dataframe(spark, [make_report(time=time) for time in times])
    )
    assert outages.select("feed", "gap_hours").collect() == [("app", 24.01)]


def test_daily_volume_is_flagged_only_beyond_four_standard_deviations_from_median(
    spark,
):
    # The middle two of the eight baseline counts are 2 and 4, so the threshold is 3 + 4 * sqrt(3 + 1) = 11.
    reports = [
        make_report(
            (x + trip / 1000, 50),
            time=MONDAY + 7 * week * DAY,
            region=str(latest_count),
        )
        for x, latest_count in enumerate((11, 12))
        for week, trip_count in enumerate((1, 0, 2, 2, 4, 4, 4, 40, latest_count))
        for trip in range(trip_count)
    ]
    assert flag_unusual_days(make_dataframe(spark, reports)).collect() == [
        ("12", date(2020, 4, 27), 12, 3, "high")
    ]


def test_count_history_records_decreases_and_skips_net_zero_changes(spark):
    deliveries = [
        (0, 2, "West"),
        (1, 2, "East"),
        (1, 3, "West"),
        (2, 3, "East"),
        (3, 4, None),
    ]
    reports = [
        make_report(
            time=f"2020-03-{trip_day}",
            region=region,
            landed=LANDED_AT + offset_days * DAY,
        )
        for offset_days, trip_day, region in deliveries
    ]
    history = build_count_history(make_dataframe(spark, reports))
    actual = history.select(
        "region", F.day("valid_from"), F.day("valid_to"), "count_region"
    )
    assert sorted(actual.collect()) == [
        ("East", 11, 12, 1),
        ("East", 12, None, 2),
        ("West", 10, 12, 1),
        ("West", 12, None, 0),
    ]


def test_star_schema_surrogate_keys_are_stable_across_refreshes(spark):
    warehouse = Warehouse.temporary(spark)
    regions = make_dataframe(
        spark, [("West", None, 0.0, 0.0, 1.0, "Europe/Prague")], "service_regions"
    )

    def refresh(*reports) -> set[tuple]:
        publish_star_schema(make_dataframe(spark, reports), regions, warehouse)
        return {row[3:] for row in read_star_schema(spark, warehouse).collect()}

    west_report = make_report(time="2020-03-08", region="West")
    null_report = make_report(time=None, region=None, feed=None)
    initial_rows = refresh(west_report, null_report)
    assert initial_rows == {
        (1, None, None, 1, None, None, None),
        (2, "West", "Europe/Prague", 2, "app", date(2020, 3, 8), date(2020, 3, 2)),
    }
    east_report = make_report(time="2020-03-11", region="East")
    assert refresh(east_report) == {
        (3, "East", None, 2, "app", date(2020, 3, 11), date(2020, 3, 9))
    }
    assert refresh(west_report, null_report, east_report) > initial_rows
    assert spark.table(warehouse.table_name(CALENDAR_TABLE)).count() == 4
