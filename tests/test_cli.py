"""Tests for the command-line interface."""

import pytest

from tests.samples import HEADER, make_csv, make_csv_record, write_files
from tripmill import cli
from tripmill.catalog import JOBS
from tripmill.plans.etl import run_etl


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_cli(*args, **options):
        flags = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        cli.main([*args, *flags])

    return run_cli


@pytest.fixture
def zone(tmp_path) -> str:
    return write_files(
        tmp_path / "zone",
        {"files/trips/a.csv": make_csv(make_csv_record("a"), make_csv_record("b"))},
    )


def test_jobs_command_lists_every_job_with_description(run, capsys):
    run("jobs")
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == JOBS.keys()


def test_refresh_publishes_tables(spark, run, zone, tmp_path):
    run(
        "refresh",
        landing=zone,
        processing=tmp_path / "p",
        curated=tmp_path / "c",
        dataset="cli",
    )
    assert spark.table("cli.avg_trips_region").collect() == [("North", 2020, 10, 1)]


@pytest.mark.parametrize("reordered_files", [1, 3])
def test_reordered_headers_do_not_change_column_mapping(
    spark, run, tmp_path, reordered_files
):
    reordered_csv = make_csv(
        "f,North,POINT (1 2),POINT (3 4),2020", header=f"feed,{HEADER[:-5]}"
    )
    files = {
        f"files/trips/{number}.csv": reordered_csv for number in range(reordered_files)
    }
    zone = write_files(
        tmp_path / "zone",
        files | {"files/trips/good.csv": make_csv(make_csv_record("a"))},
    )
    expected = set(run_etl(spark, zone, str(tmp_path / "library")).trips.collect())

    run("etl", input=zone, curated=tmp_path / "etl")
    run(
        "refresh",
        landing=zone,
        processing=tmp_path / "p",
        curated=tmp_path / "all",
        dataset="cli",
    )

    for curated in ("etl", "all"):
        assert (
            set(spark.read.parquet(f"{tmp_path}/{curated}/ds_trips/trips").collect())
            == expected
        )


def test_sync_etl_and_publish_match_refresh_and_preserve_extra_columns(
    spark, run, tmp_path, capsys
):
    files = {
        "a": make_csv(make_csv_record("web", 3)),
        "b": make_csv(
            make_csv_record("app") + ",4,van", header=f"{HEADER}, Seats,kind"
        ),
        "c": make_csv(header=f"{HEADER},seats,colour"),
        "d": "",
    }
    zone = write_files(
        tmp_path, {f"files/trips/{name}.csv": text for name, text in files.items()}
    )
    run(
        "refresh",
        landing=zone,
        processing=tmp_path / "p",
        curated=tmp_path / "c",
        dataset="whole",
    )

    run("sync", landing=zone, processing=tmp_path / "synced")
    run("etl", input=tmp_path / "synced", curated=tmp_path / "curated")
    run("publish", curated=tmp_path / "curated", dataset="parts", min_share=0.5)

    for table in ("trips", "avg_trips_region"):
        expected, actual = (
            spark.table(f"{dataset}.{table}") for dataset in ("whole", "parts")
        )
        assert (actual.columns, set(actual.collect())) == (
            expected.columns,
            set(expected.collect()),
        )
    run("sql", "SELECT feed, Seats, _field_7 FROM parts.trips", dataset="parts")
    output = capsys.readouterr().out.replace(" ", "")
    assert "|app|4|van|" in output and "|web|NULL|NULL|" in output


def test_header_check_runs_on_exported_line_table(spark, run, zone, tmp_path):
    run("lines", zone=zone, output=tmp_path / "landing_lines.parquet")
    run("run", "csv_header_check", tables=tmp_path, output=tmp_path / "verdicts")
    check_results = spark.read.parquet(str(tmp_path / "verdicts"))
    assert check_results.collect() == [("files/trips/a.csv", "ok", 5, 2)]


def test_refresh_steps_run_as_standalone_commands(spark, run, zone, tmp_path, capsys):
    run("files", zone=zone)
    assert "files/trips/a.csv" in capsys.readouterr().out
    run("sync", landing=zone, processing=tmp_path / "p")
    run("read", "staged_records", store=tmp_path / "p")
    assert capsys.readouterr().out.count("a.csv") == 2

    run("etl", input=zone, curated=tmp_path / "c")
    run("publish", curated=tmp_path / "c", dataset="steps")
    run("dashboard", input=tmp_path / "c/ds_trips/trips", dataset="steps")
    assert spark.table("steps.trips").count() == 1
    assert spark.table("steps.dashboard_totals").count() == 8


def test_validation_and_quarantine_write_to_requested_paths(
    spark, run, awkward_tables, tmp_path
):
    run(
        "write",
        "validated_reports",
        input=f"{awkward_tables}/trips_raw.parquet",
        output=tmp_path,
    )
    outputs = {name: tmp_path / name for name in ("accepted", "rejected")}
    run("quarantine", input=f"{awkward_tables}/landing_lines.parquet", **outputs)
    for name in (*outputs, "outcome=accepted", "outcome=rejected"):
        assert not spark.read.parquet(str(tmp_path / name)).isEmpty()


def test_streamed_records_can_be_loaded_into_weekly_counts(spark, run, zone, tmp_path):
    run(
        "stream",
        "landing_ingest",
        input=zone,
        output=tmp_path / "in",
        checkpoint=tmp_path / "cp",
    )
    run("load", "weekly_counts", input=tmp_path / "in", store=tmp_path / "counts")
    run("read", "weekly_counts", store=tmp_path / "counts", output=tmp_path / "now")
    assert spark.read.parquet(str(tmp_path / "now")).collect() == [
        ("North", 2020, 10, 1)
    ]
