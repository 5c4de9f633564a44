"""Shuffle, write and memory costs of a release."""

from itertools import pairwise

from pyspark.sql import functions as F

from tests.costs import generate_city_reports, costs
from tripmill.incremental.deliveries import as_deliveries, get_current_reports
from tripmill.operators import evaluation
from tripmill.operators.evaluation import materialize
from tripmill.plans.etl import write_curated
from tripmill.plans.release import validate_and_publish
from tripmill.schema import RECORD_COLUMNS
from tripmill.sinks.warehouse import Warehouse


def test_release_io_is_limited_to_one_compact_copy_of_trips(spark, tmp_path):
    write_curated(
        generate_city_reports(spark, 40_000).select(*RECORD_COLUMNS), str(tmp_path)
    )
    with costs(spark) as metrics:
        assert validate_and_publish(spark, str(tmp_path), Warehouse.temporary(spark))
    assert 0 < metrics["bytes"] < 48 * 40_000


def test_candidate_is_built_and_released_without_buffering_a_split(spark, tmp_path):
    reports = generate_city_reports(spark, 40_000).withColumn(
        "landed_at", F.timestamp_seconds(F.lit(0))
    )
    # Materialize first so the join's lookup table is not counted as buffered memory.
    current_reports = materialize(
        get_current_reports(reports, as_deliveries(reports.limit(0)))
    )
    with costs(spark) as metrics:
        assert (
            write_curated(
                current_reports.select(*RECORD_COLUMNS), str(tmp_path)
            ).trips.count()
            == 40_000
        )
        assert validate_and_publish(spark, str(tmp_path), Warehouse.temporary(spark))
    assert metrics["held_rows"] < 1_000


def test_candidate_files_are_range_partitioned_by_origin(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(evaluation, "ROWS_PER_TASK", 5_000)
    records = generate_city_reports(spark, 40_000).select(*RECORD_COLUMNS)
    trips = write_curated(records, str(tmp_path)).trips.withColumn(
        "file", F.input_file_name()
    )
    file_stats = trips.groupBy("file").agg(F.min("origin_coord"), F.max("origin_coord"))
    origin_ranges = sorted(file_stats.drop("file").collect())
    assert len(origin_ranges) >= 8
    assert all(
        prev_max <= next_min for (_, prev_max), (next_min, _) in pairwise(origin_ranges)
    )
