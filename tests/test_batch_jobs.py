"""Tests for the batch job, staging, publishing and the daily refresh, using real files."""

import logging
import os
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest

from tests.samples import (
    HEADER,
    make_dataframe,
    make_csv,
    make_csv_record,
    make_report,
    write_files,
)
from tripmill.plans import refresh
from tripmill.plans.etl import (
    SUMMARY,
    TRIPS,
    dataset_path,
    header_report_path,
    run_etl,
    write_curated,
)
from tripmill.plans.publishing import load_warehouse
from tripmill.plans.refresh import RefreshSettings, run_refresh
from tripmill.plans.release import read_checks, validate_and_publish
from tripmill.plans.staging import read_staged, sync_trip_files
from tripmill.sinks.warehouse import Warehouse
from tripmill.sources.csv_files import read_csv_by_name

# Synthetic data: conflicting duplicates, formatting variants, year boundaries and missing values.
EDGE_CASES = make_csv(
    "North,POINT (14.50 50.10),POINT (14.60 50.20),2018-05-28 09:03:40,r01",
    "North,POINT (14.50 50.10),POINT (14.60 50.20),2018-05-28 09:03:40,r02",
    "South,POINT (14.50 50.10),POINT (14.60 50.20),2018-05-28 09:03:40,r03",
    "North,POINT (14.50 50.10),POINT (14.60 50.20),2018-05-28T09:03:40,r04",
    "North,POINT (14.5 50.1),POINT (14.60 50.20),2018-05-28 09:03:40,r05",
    "North,POINT (14.51 50.11),POINT (14.61 50.21),2018-05-27 23:59:59,r06",
    "South,POINT (-70.6 -33.4),POINT (-70.7 -33.5),2018-01-01 08:00:00,r07",
    "South,POINT (-70.6 -33.4),POINT (-70.7 -33.5),2018-12-31 08:00:00,r08",
    "South,POINT (-70.6 -33.4),POINT (-70.7 -33.5),2021-01-01 08:00:00,r09",
    ",POINT (7.6 45.0),POINT (7.7 45.1),2018-05-28 10:00:00,r10",
    "North,POINT (14.52 50.12),POINT (14.62 50.22),not-a-date,r11",
    "North,,,2018-05-29 10:00:00,r12",
    "North,,,2018-05-29 10:00:00,r13",
    '"East, Coast",POINT (151.2 -33.8),POINT (151.3 -33.9),2018-05-30,r14',
)
EDGE_CASE_SUMMARY = {
    ("East, Coast", 2018, 22, 1),
    ("North", 2018, 21, 1),
    ("North", 2018, 22, 4),
    ("North", None, None, 1),
    ("South", 2018, 1, 2),
    ("South", 2021, 53, 1),
    (None, 2018, 22, 0),
}


def write_landing_files(zone: Path, **files: str) -> str:
    return write_files(
        zone, {f"files/trips/{name}.csv": text for name, text in files.items()}
    )


def read_file_contents(directory: Path) -> dict[Path, bytes]:
    return {file: file.read_bytes() for file in directory.rglob("*") if file.is_file()}


def collect_feeds(df) -> list[str]:
    return sorted(row.feed for row in df.collect())


@pytest.fixture
def settings(spark, tmp_path) -> RefreshSettings:
    zones = (str(tmp_path / name) for name in ("landing zone", "processing", "curated"))
    return RefreshSettings(*zones, Warehouse.temporary(spark))


def test_etl_overwrites_both_datasets(spark, tmp_path):
    curated = str(tmp_path / "curated")
    run_etl(
        spark,
        write_landing_files(tmp_path / "old", a=make_csv(make_csv_record("outdated"))),
        curated,
    )

    run_etl(spark, write_landing_files(tmp_path / "new", edge=EDGE_CASES), curated)

    trips, summary = (
        spark.read.parquet(dataset_path(curated, name)) for name in (TRIPS, SUMMARY)
    )
    assert collect_feeds(trips) == [
        f"r{number:02}" for number in range(1, 15) if number not in (2, 3, 13)
    ]
    assert Counter(summary.collect()) == Counter(EDGE_CASE_SUMMARY)


def test_etl_without_trip_files_writes_nothing(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no trip file"):
        run_etl(
            spark,
            write_landing_files(tmp_path, _hidden=EDGE_CASES),
            str(tmp_path / "curated"),
        )
    assert not (tmp_path / "curated").exists()


def test_files_with_unexpected_headers_are_reported_and_read_by_position(
    spark, settings, tmp_path, caplog
):
    bad_header_files = {
        f"odd{day}": make_csv(make_csv_record("b", day), header="x,y")
        for day in range(3, 28)
    }
    zone = write_landing_files(
        Path(settings.landing_zone),
        good=make_csv(make_csv_record("a")),
        **bad_header_files,
    )
    curated = str(tmp_path)
    rejected = f"{tmp_path}/rejected"
    with caplog.at_level(logging.WARNING):
        trips = run_etl(spark, zone, curated).trips
        run_refresh(spark, settings)
        read_csv_by_name(spark, zone, rejected)

    assert collect_feeds(trips) == ["a"] + ["b"] * 25
    expected = {
        f"files/trips/{name}.csv": "missing_required" for name in bad_header_files
    }
    for path in (*map(header_report_path, (curated, settings.curated_zone)), rejected):
        assert (
            dict(spark.read.parquet(path).select("file_path", "status").collect())
            == expected
        )
        assert any(
            line.startswith("25 files") and line.endswith(path)
            for line in caplog.messages
        )


def test_etl_accepts_custom_column_layout(spark, tmp_path):
    header = f"{HEADER},seats"
    zone = write_landing_files(
        tmp_path, a=make_csv(make_csv_record("a") + ",4", header=header)
    )
    trips = run_etl(spark, zone, str(tmp_path / "curated"), header.split(",")).trips
    assert trips.select("seats", "origin_lat").collect() == [("4", "1")]


def test_sync_overwrites_landed_files_and_preserves_others(spark, tmp_path):
    names = ("stays", "changes", "emptied", "recalled")
    old_zone = write_landing_files(
        tmp_path / "before",
        **{name: make_csv(make_csv_record("old")) for name in names},
    )
    new_zone = write_landing_files(
        tmp_path / "after",
        changes=make_csv(make_csv_record("new")),
        emptied="",
        recalled=make_csv(),
        **{"a b+c%20=é": make_csv(make_csv_record("new"), make_csv_record("new"))},
    )
    landed_files = read_file_contents(tmp_path / "after")
    processing = str(tmp_path / "processing")
    sync_trip_files(spark, old_zone, processing)

    for _ in range(2):
        sync_trip_files(spark, new_zone, processing)
        assert Counter(
            read_staged(spark, processing).select("source_file", "feed").collect()
        ) == {
            ("stays.csv", "old"): 1,
            ("changes.csv", "new"): 1,
            ("a b+c%20=é.csv", "new"): 2,
        }
    assert read_file_contents(tmp_path / "after") == landed_files


def test_sync_picks_up_file_rewritten_with_same_size_and_mtime(spark, tmp_path):
    for feed in ("old", "new"):
        landing = write_landing_files(
            tmp_path / "landing", a=make_csv(make_csv_record(feed))
        )
        os.utime(f"{landing}/files/trips/a.csv", (1000, 1000))
        sync_trip_files(spark, landing, str(tmp_path / "processing"))
        assert collect_feeds(read_staged(spark, str(tmp_path / "processing"))) == [feed]


def test_mtime_based_sync_skips_unchanged_but_not_backdated_files(spark, tmp_path):
    landing = tmp_path / "landing"
    processing = tmp_path / "processing"

    def write_and_sync(modified_at: int, **files: str) -> list[str]:
        write_landing_files(
            landing,
            **{name: make_csv(make_csv_record(feed)) for name, feed in files.items()},
        )
        for name in files:
            os.utime(landing / f"files/trips/{name}.csv", (modified_at, modified_at))
        sync_trip_files(spark, str(landing), str(processing), trust_times=True)
        return collect_feeds(read_staged(spark, str(processing)))

    write_and_sync(1000, a="a1")
    first_copy = read_file_contents(processing / "files/trips/source_file=a.csv")

    assert write_and_sync(3000, b="b1") == write_and_sync(4000) == ["a1", "b1"]
    assert write_and_sync(2000, b="b2") == ["a1", "b2"]
    assert (
        first_copy
        == read_file_contents(processing / "files/trips/source_file=a.csv")
        != {}
    )


def test_warehouse_load_replaces_rows_and_schemas(spark, tmp_path):
    curated = tmp_path / "curated"
    warehouse = Warehouse("fleet", str(tmp_path / "it's 100%20 here"))
    run_etl(spark, write_landing_files(tmp_path, edge=EDGE_CASES), str(curated))
    curated_files = read_file_contents(curated)
    warehouse.replace_table(TRIPS, spark.range(5))

    for _ in range(2):
        load_warehouse(spark, str(curated), warehouse)
        assert spark.sql("SELECT count(feed) FROM fleet.trips").first()[0] == 11
        assert "id" not in spark.table("fleet.trips").columns
        assert Counter(spark.table("fleet.avg_trips_region").collect()) == Counter(
            EDGE_CASE_SUMMARY
        )
    assert read_file_contents(curated) == curated_files
    assert any((tmp_path / "it's 100%20 here" / f"{TRIPS}.loads").glob("*/*.parquet"))


def test_failed_write_preserves_existing_table(spark):
    warehouse = Warehouse.temporary(spark)
    for row_count in range(1, 6):
        warehouse.replace_table(TRIPS, spark.range(row_count, numPartitions=1))
        with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
            warehouse.replace_table(
                TRIPS, spark.range(9, numPartitions=1).selectExpr("1 / (8 - id)")
            )
        assert spark.table(warehouse.table_name(TRIPS)).collect() == [
            (n,) for n in range(row_count)
        ]


def test_reattach_registers_stored_tables_without_modifying_files(spark, tmp_path):
    old_warehouse = Warehouse("earlier", str(tmp_path))
    new_warehouse = Warehouse("later", str(tmp_path))
    old_warehouse.replace_table(TRIPS, spark.range(5))
    old_warehouse.replace_table(TRIPS, spark.range(2).toDF("number"))
    for uncommitted_dir in (f"{TRIPS}.loads/2", "never_complete.loads/0"):
        spark.range(7).write.parquet(str(tmp_path / uncommitted_dir))
    files_before = read_file_contents(tmp_path)

    for _ in range(2):
        assert new_warehouse.reattach(spark) == [TRIPS]
        assert spark.sql("SELECT number FROM later.trips ORDER BY 1").collect() == [
            (0,),
            (1,),
        ]
    assert read_file_contents(tmp_path) == files_before
    assert (
        new_warehouse.replace_table(TRIPS, spark.range(3).toDF("number")).count() == 3
    )


def test_release_is_blocked_only_when_a_month_falls_below_min_share(spark, tmp_path):
    curated = str(tmp_path)
    warehouse = Warehouse.temporary(spark)
    for march_count, should_publish, published_count in (
        (4, True, 5),
        (1, False, 5),
        (2, True, 3),
    ):
        times = [f"2020-03-{day + 1}" for day in range(march_count)]
        write_curated(
            make_dataframe(spark, [make_report(time=time) for time in (*times, None)]),
            curated,
        )
        assert (
            validate_and_publish(spark, curated, warehouse, min_share=0.5)
            == should_publish
        )
        summary = spark.table(warehouse.table_name(SUMMARY))
        assert sum(row.count_region for row in summary.collect()) == published_count
    march_checks = read_checks(spark, curated).dropna().drop("month")
    assert sorted(march_checks.collect()) == [
        (1, 0, 4, False, True, 4),
        (2, 4, 1, True, False, 4),
        (3, 4, 2, False, True, 2),
    ]


def test_warehouse_rejects_glob_pattern_location():
    with pytest.raises(ValueError, match="glob pattern"):
        Warehouse("fleet", "/data/{here}")


def test_refresh_publishes_and_clears_only_its_own_staging(spark, settings):
    write_landing_files(Path(settings.landing_zone), edge=EDGE_CASES)
    processing = Path(
        write_landing_files(
            Path(settings.processing_zone), stale=make_csv(make_csv_record("stale"))
        )
    )
    files_before = read_file_contents(processing)
    messages = []

    tables = run_refresh(spark, settings, messages.append)

    assert Counter(tables.summary.collect()) == Counter(EDGE_CASE_SUMMARY)
    assert read_file_contents(processing) == files_before
    assert any("and 1 others" in message for message in messages)
    assert messages[-1] == "the refresh succeeded"


def test_refresh_excludes_data_staged_by_failed_run(spark, settings, monkeypatch):
    landing = Path(settings.landing_zone)
    write_landing_files(
        landing,
        gone=make_csv(make_csv_record("gone")),
        fixed=make_csv(make_csv_record("wrong", 3)),
    )
    replace_table = Warehouse.replace_table
    attempts = Counter()

    def fail_on_summary(self, table, df):
        attempts[table] += 1
        if table == SUMMARY:
            raise OSError("the warehouse is away")
        return replace_table(self, table, df)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="away"):
        patch.setattr(Warehouse, "replace_table", fail_on_summary)
        run_refresh(spark, settings)
    assert attempts[SUMMARY] == 2
    assert read_file_contents(Path(settings.processing_zone))

    (landing / "files/trips/gone.csv").unlink()
    write_landing_files(landing, fixed=make_csv(make_csv_record("right", 3)))
    (stale_staging_dir,), messages = Path(settings.processing_zone).iterdir(), []
    trips, summary = run_refresh(spark, settings, messages.append)

    assert stale_staging_dir.name in messages[-2]
    assert collect_feeds(trips) == ["right"]
    assert summary.collect() == [("North", 2020, 10, 1)]


def test_failed_refresh_can_clear_its_own_staging(spark, settings):
    def fail_on_message(message: str) -> None:
        raise OSError(message)

    write_landing_files(Path(settings.landing_zone), a=make_csv(make_csv_record("a")))
    with pytest.raises(OSError, match="staged the trip files"):
        run_refresh(
            spark, replace(settings, keep_failed_staging=False), fail_on_message
        )
    assert not read_file_contents(Path(settings.processing_zone))


def test_refresh_retries_step_after_transient_failure(spark, settings, monkeypatch):
    write_landing_files(Path(settings.landing_zone), a=make_csv(make_csv_record("a")))
    failures = [OSError("the storage is away")]

    def fail_once(*args):
        if failures:
            raise failures.pop()
        return write_curated(*args)

    monkeypatch.setattr(refresh, "write_curated", fail_once)
    assert collect_feeds(run_refresh(spark, settings).trips) == ["a"]
    assert not failures


@pytest.mark.parametrize("zones", [("", "b", "c"), ("a", "a/", "c")])
def test_refresh_requires_three_distinct_zones(zones):
    with pytest.raises(ValueError, match="three different zones"):
        RefreshSettings(*zones, Warehouse("fleet"))
