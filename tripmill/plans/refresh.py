"""Daily refresh pipeline: stage, curate, aggregate and publish all landed trip files."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tripmill.operators.trips import YearBasis
from tripmill.plans.etl import Published, header_report_path, write_curated
from tripmill.plans.publishing import load_warehouse
from tripmill.plans.staging import stage_trip_files
from tripmill.schema import RECORD_COLUMNS
from tripmill.sinks.warehouse import Warehouse
from tripmill.sources.zones import list_files
from tripmill.storage import Location, RunFolder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshSettings:
    """Configuration for a refresh. Zones are paths or URIs on any Hadoop file system."""

    landing_zone: str
    processing_zone: str
    curated_zone: str
    warehouse: Warehouse
    columns: Sequence[str] = RECORD_COLUMNS
    year_basis: YearBasis = "calendar"
    retries: int = 1
    keep_failed_staging: bool = True

    def __post_init__(self):
        zones = (self.landing_zone, self.processing_zone, self.curated_zone)
        if not all(zones) or len({zone.rstrip("/") for zone in zones}) < len(zones):
            raise ValueError(
                "landing, processing and curated must be three different zones"
            )


def run_refresh(
    spark: SparkSession,
    settings: RefreshSettings,
    notify: Callable[[str], None] = log.info,
) -> Published:
    """Rebuild the curated datasets and warehouse tables from the current landing zone files.

    Each run stages into a new folder in the processing zone and fully overwrites every output, so
    an interrupted run can be recovered by rerunning. The folder is deleted on success, and also on
    failure unless `keep_failed_staging` is set. Folders left by other runs are reported but never
    deleted. `notify` receives a progress message after each step.
    """
    staging = RunFolder(spark, settings.processing_zone, "run")
    try:
        tables = _run_steps(spark, settings, staging, notify)
    except BaseException:
        if not settings.keep_failed_staging:
            staging.remove()
        raise
    staging.remove()
    if other_run_folders := Location(spark, settings.processing_zone).names("run-*"):
        notify(f"other runs have left staged data in {', '.join(other_run_folders)}")
    notify("the refresh succeeded")
    return tables


def _run_steps(
    spark: SparkSession,
    settings: RefreshSettings,
    staging: RunFolder,
    notify: Callable[[str], None],
) -> Published:
    run_step = partial(_attempt, settings.retries)
    report_path = header_report_path(settings.curated_zone)
    staged = run_step(
        stage_trip_files,
        spark,
        settings.landing_zone,
        staging.path,
        settings.columns,
        report_path,
    )
    notify(f"staged the trip files in {staging.path}")
    notify(run_step(_describe_zone, spark, settings.processing_zone, staging.name))
    run_step(
        write_curated,
        staged.drop("source_file"),
        settings.curated_zone,
        settings.year_basis,
    )
    notify(f"replaced the curated datasets in {settings.curated_zone}")
    tables = run_step(load_warehouse, spark, settings.curated_zone, settings.warehouse)
    notify(f"replaced the tables of {settings.warehouse.dataset}")
    return tables


def _describe_zone(spark: SparkSession, zone: str, run_folder: str) -> str:
    is_current_run = F.col("file_path").startswith(f"{run_folder}/")
    run_file_count, other_file_count, total_bytes = (
        list_files(spark, zone)
        .agg(
            F.count_if(is_current_run),
            F.count_if(~is_current_run),
            F.zeroifnull(F.sum("size_bytes")),
        )
        .first()
    )
    return f"the processing zone holds {run_file_count} files of this run and {other_file_count} others, {total_bytes} bytes"


def _attempt[Result](
    retries: int, step: Callable[..., Result], *arguments: object
) -> Result:
    for _ in range(retries):
        try:
            return step(*arguments)
        except Exception:
            log.exception("step %s failed and is tried again", step.__name__)
    return step(*arguments)
