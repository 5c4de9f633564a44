"""Curate, check and analyse trip reports on Spark."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tripmill.catalog import JOBS
from tripmill.incremental.backfill import WeekRange, backfill, store_by_week
from tripmill.incremental.counts import WeeklyCounts
from tripmill.incremental.deliveries import as_deliveries, exclude_withdrawals
from tripmill.incremental.merge import MergedTrips
from tripmill.incremental.replacements import CurrentTrips
from tripmill.plans.curation import publish_typed_trips
from tripmill.plans.etl import run_etl
from tripmill.plans.publishing import load_warehouse
from tripmill.plans.refresh import RefreshSettings, run_refresh
from tripmill.plans.release import read_checks, validate_and_publish
from tripmill.plans.staging import (
    is_synced,
    read_staged,
    sync_trip_files,
    synced_columns,
)
from tripmill.quality.files import list_zones, load_with_quarantine
from tripmill.quality.values import validate
from tripmill.reports.dashboard import publish_totals
from tripmill.reports.star import publish_star_schema
from tripmill.schema import quoted
from tripmill.session import build_session
from tripmill.sinks.archive import append_reports, compact, read_archive
from tripmill.sinks.datasets import replace_dataset
from tripmill.sinks.warehouse import Warehouse
from tripmill.sources.csv_files import columns_with_extras
from tripmill.sources.zones import list_files, read_lines
from tripmill.streaming import bursts, demand, ingest
from tripmill.streaming.runner import StreamSettings, read_report_stream

_DATASETS = {
    "typed_trips": publish_typed_trips,
    "trips_by_week": store_by_week,
    "validated_reports": validate,
}
_REPORT_STREAMS = {
    "first_reports": ingest.start_first_reports,
    "ingest_status": ingest.start_ingest_status,
    "late_routing": ingest.start_late_routing,
    "weekly_counts": demand.start_weekly_counts,
    "sliding_demand": demand.start_sliding_demand,
    "pickup_bursts": bursts.start_pickup_bursts,
}
_STORED_RESULTS = {
    "staged_records": read_staged,
    "archive": read_archive,
    "release_checks": read_checks,
    "merged_trips": lambda spark, store: MergedTrips(spark, store).read(),
    "current_trips": lambda spark, store: CurrentTrips(spark, store).read(),
    "weekly_counts": demand.read_weekly_counts,
    "ingest_status": ingest.read_ingest_status,
    "sliding_demand": demand.read_sliding_demand,
    "pickup_bursts": bursts.read_pickup_bursts,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tripmill").setLevel(logging.INFO)
    options.command(options)


def _refresh(options: Namespace) -> None:
    """Run the daily refresh, from the landing zone to the warehouse tables."""
    spark = build_session()
    settings = RefreshSettings(
        landing_zone=options.landing,
        processing_zone=options.processing,
        curated_zone=options.curated,
        warehouse=_get_warehouse(options),
        columns=_resolve_columns(options, options.landing),
        year_basis=options.year_basis,
        keep_failed_staging=not options.clear_after_failure,
    )
    run_refresh(spark, settings)


def _sync(options: Namespace) -> None:
    """Stage trip files from the landing zone, replacing previously staged versions."""
    zones = (options.landing, options.processing)
    columns = _resolve_columns(options, options.landing)
    sync_trip_files(build_session(), *zones, columns, options.trust_times)


def _etl(options: Namespace) -> None:
    """Rebuild the two curated Parquet datasets from a landing zone or a synced processing zone."""
    columns = _resolve_columns(options, options.input)
    run_etl(
        build_session(), options.input, options.curated, columns, options.year_basis
    )


def _publish(options: Namespace) -> None:
    """Replace the two warehouse tables with the curated datasets."""
    if options.min_share is None:
        load_warehouse(build_session(), options.curated, _get_warehouse(options))
    elif not validate_and_publish(
        build_session(), options.curated, _get_warehouse(options), options.min_share
    ):
        raise SystemExit(
            "held back: a month has lost too many trips; see `read release_checks`"
        )


def _sql(options: Namespace) -> None:
    """Query a dataset's tables, first registering any that are missing from the catalog."""
    spark = build_session()
    _get_warehouse(options).reattach(spark)
    _write_or_show(
        spark.sql(options.statement or f"SHOW TABLES IN {quoted(options.dataset)}"),
        options,
    )


def _star(options: Namespace) -> None:
    """Rebuild the fact table and the region, feed and calendar dimensions from Parquet reports."""
    regions = build_session().read.parquet(options.service_regions)
    publish_star_schema(_read_reports(options), regions, _get_warehouse(options))


def _archive(options: Namespace) -> None:
    """Append Parquet reports to the archive."""
    append_reports(_read_reports(options), options.store)


def _compact(options: Namespace) -> None:
    """Compact the archive's small files into larger ones."""
    compact(build_session(), options.store, options.rows_per_file)


def _dashboard(options: Namespace) -> None:
    """Rebuild the warehouse table of dashboard totals from Parquet reports."""
    publish_totals(_read_reports(options), _get_warehouse(options))


def _jobs(_: Namespace) -> None:
    """List the jobs available to `run`."""
    for name, job in JOBS.items():
        print(f"{name:26}{job.__doc__.splitlines()[0]}")


def _run(options: Namespace) -> None:
    """Run a job on a directory of input tables."""
    _write_or_show(JOBS[options.job](build_session(), options.tables), options)


def _write(options: Namespace) -> None:
    """Rebuild a partitioned dataset from Parquet reports."""
    _DATASETS[options.kind](_read_reports(options), options.output)


def _files(options: Namespace) -> None:
    """List a zone's files with their sizes."""
    _write_or_show(list_zones(build_session(), {options.zone: options.zone}), options)


def _lines(options: Namespace) -> None:
    """Read a zone's files into a table with one row per line, as input for the file checks."""
    _write_or_show(
        read_lines(options.zone, list_files(build_session(), options.zone)), options
    )


def _quarantine(options: Namespace) -> None:
    """Split the trip files of a line table into well-formed records and malformed lines."""
    load_with_quarantine(
        build_session().read.parquet(options.input), options.accepted, options.rejected
    )


def _load(options: Namespace) -> None:
    """Incrementally load one batch of Parquet reports into a stored result."""
    spark = build_session()
    if options.result == "merged_trips":
        MergedTrips(spark, options.store).merge(_read_reports(options))
    elif options.result == "current_trips":
        CurrentTrips(spark, options.store).apply(_read_deliveries(options))
    else:
        WeeklyCounts(spark, options.store).add(_read_reports(options))


def _backfill(options: Namespace) -> None:
    """Rebuild a range of weeks in a trips_by_week dataset."""
    backfill(
        _read_reports(options), options.store, WeekRange(options.year, *options.weeks)
    )


def _stream(options: Namespace) -> None:
    """Run a streaming job: landing_ingest on a zone, the others on a directory of Parquet reports."""
    spark = build_session()
    settings = StreamSettings(options.output, options.checkpoint, options.interval)
    if options.job == "landing_ingest":
        query = ingest.start_landing_ingest(spark, options.input, settings)
    else:
        reports = read_report_stream(spark, options.input, options.max_files)
        query = _REPORT_STREAMS[options.job](reports, settings)
    query.awaitTermination()


def _read(options: Namespace) -> None:
    """Read the current state of a result maintained by syncs, incremental loads or a stream."""
    _write_or_show(
        _STORED_RESULTS[options.result](build_session(), options.store), options
    )


def _resolve_columns(options: Namespace, zone: str) -> Sequence[str]:
    spark = build_session()
    get_columns = synced_columns if is_synced(spark, zone) else columns_with_extras
    return options.columns or get_columns(spark, zone)


def _read_deliveries(options: Namespace) -> DataFrame:
    return as_deliveries(build_session().read.parquet(options.input))


def _read_reports(options: Namespace) -> DataFrame:
    return exclude_withdrawals(_read_deliveries(options))


def _get_warehouse(options: Namespace) -> Warehouse:
    return Warehouse(options.dataset, options.dataset_location)


def _write_or_show(result: DataFrame, options: Namespace) -> None:
    if options.output:
        replace_dataset(result, options.output)
    else:
        result.show(truncate=40)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tripmill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[Namespace], None], *required: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for option in required:
            subparser.add_argument(option, required=True)
        return subparser

    refresh = add_command(
        "refresh", _refresh, "--landing", "--processing", "--curated", "--dataset"
    )
    refresh.add_argument(
        "--clear-after-failure", action="store_true", help="keep no staged data"
    )
    sync = add_command("sync", _sync, "--landing", "--processing")
    sync.add_argument(
        "--trust-times", action="store_true", help="skip files that look unchanged"
    )
    etl = add_command("etl", _etl, "--input", "--curated")
    publish = add_command("publish", _publish, "--curated", "--dataset")
    publish.add_argument(
        "--min-share", type=float, help="of its trips that each month must keep"
    )
    dashboard = add_command("dashboard", _dashboard, "--input", "--dataset")
    star = add_command("star", _star, "--input", "--service-regions", "--dataset")
    sql = add_command("sql", _sql, "--dataset")
    sql.add_argument("statement", nargs="?", help="without one, list the tables")

    add_command("jobs", _jobs)
    run = add_command("run", _run, "--tables")
    run.add_argument("job", choices=JOBS, metavar="JOB")
    add_command("write", _write, "--input", "--output").add_argument(
        "kind", choices=_DATASETS
    )
    files = add_command("files", _files, "--zone")
    lines = add_command("lines", _lines, "--zone")
    add_command("quarantine", _quarantine, "--input", "--accepted", "--rejected")

    load = add_command("load", _load, "--input", "--store")
    load.add_argument(
        "result", choices=["merged_trips", "current_trips", "weekly_counts"]
    )
    add_command("archive", _archive, "--input", "--store")
    add_command("compact", _compact, "--store").add_argument(
        "--rows-per-file", type=int, default=1_000_000
    )
    backfill_parser = add_command("backfill", _backfill, "--input", "--store")
    backfill_parser.add_argument("--year", type=int, required=True)
    backfill_parser.add_argument(
        "--weeks", type=int, nargs=2, required=True, metavar=("FIRST", "LAST")
    )
    stream = add_command("stream", _stream, "--input", "--output", "--checkpoint")
    stream.add_argument("job", choices=["landing_ingest", *_REPORT_STREAMS])
    stream.add_argument(
        "--interval", help="such as '1 minute'; without it, stop when caught up"
    )
    stream.add_argument(
        "--max-files", type=int, help="most Parquet files to take in one batch"
    )
    read = add_command("read", _read, "--store")
    read.add_argument("result", choices=_STORED_RESULTS)

    for subparser in (refresh, sync, etl):
        subparser.add_argument(
            "--columns", nargs="+", help="in order, if not the standard ones"
        )
    for subparser in (refresh, etl):
        subparser.add_argument(
            "--year-basis", choices=["calendar", "iso"], default="calendar"
        )
    for subparser in (refresh, publish, dashboard, star, sql):
        subparser.add_argument(
            "--dataset-location", help="its folder, if it has to be created"
        )
    for subparser in (run, files, lines, read, sql):
        subparser.add_argument(
            "--output", help="Parquet dataset to replace; without it, show rows"
        )
    return parser
