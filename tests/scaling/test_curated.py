"""Test the shuffle and write volume of rebuilding the curated datasets."""

from pyspark.sql import functions as F

from tests.costs import generate_city_reports, costs
from tripmill.operators import evaluation
from tripmill.operators.trips import curate
from tripmill.plans.etl import write_curated
from tripmill.schema import RECORD_COLUMNS


def test_curated_trips_are_shuffled_and_stored_compactly(spark, tmp_path):
    records = generate_city_reports(spark, 40_000).select(*RECORD_COLUMNS)
    with costs(spark) as metrics:
        assert write_curated(records, str(tmp_path)).trips.count() == 40_000
    assert 0 < metrics["bytes"] < 100 * 40_000


def test_no_task_buffers_entire_input_split(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(evaluation, "ROWS_PER_TASK", 2_000)
    records = generate_city_reports(spark, 40_000).select(*RECORD_COLUMNS)
    with costs(spark) as metrics:
        assert write_curated(records, str(tmp_path)).trips.count() == 40_000
    assert 0 < metrics["task_rows"] < 3_000
    assert metrics["held_rows"] < 3_000


def test_repartitioned_dedup_matches_curate_with_dotted_column_name(spark, tmp_path):
    rows = [
        (region, None, "b", "c", "app", note)
        for region in ("S", None, "N")
        for note in "yx"
    ]
    schema = ", ".join(f"`{name}` string" for name in (*RECORD_COLUMNS, "a.note"))
    records = spark.createDataFrame(rows * 2, schema)
    assert (
        write_curated(records, str(tmp_path)).trips.collect()
        == curate(records).collect()
    )


def test_skewed_origin_is_distributed_across_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(evaluation, "ROWS_PER_TASK", 1_000)
    records = generate_city_reports(spark, 10_000).select(*RECORD_COLUMNS)
    records = records.withColumn("Origin_Coord", F.lit("POINT (14.1 50.1)"))
    with costs(spark) as metrics:
        assert (
            write_curated(records.union(records), str(tmp_path)).trips.count() == 10_000
        )
    assert 0 < metrics["task_rows"] < 2_000
