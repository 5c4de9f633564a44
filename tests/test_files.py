"""Tests for listing zones and reading their files."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, run_sql
from tests.samples import (
    HEADER,
    LANDING_FILES,
    make_arrow_table,
    make_dataframe,
    make_line_rows,
    make_csv,
    make_csv_record,
    write_files,
    write_tables,
)
from tripmill.definitions import get_shared_sql
from tripmill.quality.files import csv_header_check, list_zones, load_with_quarantine
from tripmill.sources.csv_files import read_csv_by_name, read_csv, read_trip_records
from tripmill.sources.zones import list_files, read_lines


@pytest.fixture(scope="module")
def zone(tmp_path_factory) -> str:
    return write_files(
        tmp_path_factory.mktemp("zones") / "landing é+%41", LANDING_FILES
    )


def test_listing_includes_every_file_with_its_size(spark, zone):
    files = list_zones(spark, {"landing": zone, "absent": f"{zone}/nowhere"}).collect()
    assert sorted(file[:3] for file in files) == sorted(
        ("landing", name, len(text.encode())) for name, text in LANDING_FILES.items()
    )
    assert {file.file_path for file in files if file.is_trip_file} == set(
        list(LANDING_FILES)[:9]
    )


@pytest.mark.parametrize("range_bytes", [1, 7, 52, 10_000])
def test_read_lines_is_independent_of_split_size(spark, zone, range_bytes):
    lines = read_lines(zone, list_files(spark, zone), range_bytes)
    assert_same_rows(
        lines, make_arrow_table("landing_lines", make_line_rows(LANDING_FILES))
    )


def test_trip_records_are_read_by_position(spark, zone, awkward_tables):
    expected = run_sql(
        f"WITH {get_shared_sql('landed_files')} FROM trip_records", awkward_tables
    )
    assert_same_rows(read_trip_records(spark, zone), expected)


def test_reader_and_file_checks_agree_on_record_boundaries(spark, tmp_path):
    files = {
        "files/trips/return.csv": make_csv(
            make_csv_record("a\rb"), make_csv_record('"c\r"'), make_csv_record("d\r\r")
        ),
        "files/trips/tab.csv": make_csv("\t", " \r", "\ufeff"),
        "files/trips/tab_first.csv": make_csv(HEADER, header="\t"),
        "files/trips/wide.csv": make_csv(make_csv_record("e") + ",x" * 30_000),
    }
    records = read_trip_records(spark, write_files(tmp_path / "zone", files)).collect()

    assert sorted((row.region, row.feed) for row in records) == [
        ("\t", None),
        *(("North", feed) for feed in ("a\rb", "c\r", "d\r", "e")),
        ("region", "feed"),
        ("\ufeff", None),
    ]
    check_results = csv_header_check(
        spark, write_tables(tmp_path, landing_lines=make_line_rows(files))
    )
    counts = Counter(f"files/trips/{row.source_file}" for row in records)
    assert counts == {row.file_path: row[-1] for row in check_results.collect()}


def test_multi_split_read_skips_only_first_header(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    zone = write_files(
        tmp_path, {"files/trips/a.csv": make_csv(*[HEADER, make_csv_record("a")] * 20)}
    )
    records = (
        read_trip_records(session, zone)
        .select("feed", F.spark_partition_id())
        .collect()
    )
    assert Counter(feed for feed, _ in records) == {"feed": 20, "a": 20}
    assert len({partition_id for _, partition_id in records}) > 3


@pytest.mark.parametrize("spelling", ["{}/", "file:{}", "file://{}", "{}//files/.."])
def test_equivalent_paths_resolve_to_same_zone(spark, zone, spelling):
    zone_path = spelling.format(zone)
    assert (
        read_trip_records(spark, zone_path).count()
        == read_trip_records(spark, zone).count()
        > 0
    )
    assert list_files(spark, zone_path).count() == len(LANDING_FILES)


def test_trip_files_are_found_when_uri_has_host(spark, tmp_path):
    text = make_csv(make_csv_record("a"))
    write_files(tmp_path / "files/trips", {"a.csv": text, "nested/b.csv": text})
    mount_key = "fs.viewfs.mounttable.cluster.link./landing"
    spark.sparkContext._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    records = read_trip_records(spark, "viewfs://cluster/landing")
    assert records.select("source_file", "feed").collect() == [("a.csv", "a")]


def test_read_csv_by_name_uses_per_file_headers(spark, zone):
    records, rejected = read_csv_by_name(spark, zone)

    assert dict(rejected.collect()) == {
        "files/trips/empty.csv": "empty",
        "files/external/doubled.csv": "duplicate_name",
        "files/external/unnamed.csv": "empty_name",
        "files/external/semicolons.csv": "missing_required",
    }
    rows_by_file = {}
    for path, *fields in records.orderBy("datetime").collect():
        rows_by_file.setdefault(path.rpartition("/")[2], []).append(fields)
    assert rows_by_file["reordered.csv"] == [
        ["North", "POINT (1 2)", "POINT (3 4)", "2020", "f", []]
    ]
    assert rows_by_file["extra.csv"] == [
        ["North", "POINT (1 2)", "POINT (3 4)", "2020", None, ["kind=van", "seats=3"]],
        [None, None, "POINT (3 4)", "2021", None, []],
    ]
    assert rows_by_file["_hidden.csv"][0] == ["North", "a,b", None, "2020", None, []]
    assert "_upload.csv" not in rows_by_file


def test_header_validation_rejects_reordered_header(spark, tmp_path):
    directory = write_files(
        tmp_path, {"a.csv": "a;b\n1;22\n", "b.csv": "b;a\n3;4\n", "c.txt": "x"}
    )
    unchecked_df = read_csv(spark, f"{directory}/*.csv", ";", check_headers=False)
    assert sorted(unchecked_df.collect()) == [("1", "22"), ("3", "4")]
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_csv(spark, f"{directory}/*.csv", ";").collect()


def test_strict_load_accepts_or_quarantines_every_record(spark, zone, tmp_path):
    lines = make_dataframe(spark, make_line_rows(LANDING_FILES), "landing_lines")
    records = Counter(read_trip_records(spark, zone).drop("source_file").collect())

    for _ in range(2):
        accepted, quarantine = load_with_quarantine(
            lines, str(tmp_path / "ok"), str(tmp_path / "bad")
        )
        assert Counter(accepted.collect()) <= records
        assert accepted.count() + quarantine.count() == records.total()
    assert Counter(line.reason for line in quarantine.collect()) == {
        "repeated_header": 2,
        "too_few_fields": 1,
        "too_many_fields": 1,
    }
