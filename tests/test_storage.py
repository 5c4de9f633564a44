"""Tests for work directories and dataset storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.samples import make_dataframe, make_report
from tripmill.operators.evaluation import release_materialized, materialize
from tripmill.plans.curation import publish_typed_trips
from tripmill.quality.values import validate
from tripmill.sinks.datasets import replace_dataset
from tripmill.sources.tables import read_dataset, read_reports
from tripmill.storage import create_work_folder


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        file.startswith(checkpoint_uri)
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_release_materialized_deletes_only_intermediate_results(spark, tmp_path):
    materialized_df = materialize(spark.range(3))
    dataset = replace_dataset(spark.range(3), str(tmp_path))
    files = [
        Path(file.removeprefix("file://")) for file in materialized_df.inputFiles()
    ]
    release_materialized(materialized_df, dataset)
    assert files and not any(file.exists() for file in files)
    assert dataset.count() == 3


def test_create_work_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_work_folder(SimpleNamespace(sparkContext=context, conf={}), "step")


def test_overwrite_with_empty_dataframe_persists_its_schema(spark, tmp_path):
    replace_dataset(spark.range(5), str(tmp_path))
    replace_dataset(spark.createDataFrame([], "key string, value int"), str(tmp_path))
    stored_df = read_dataset(spark, str(tmp_path))
    assert (stored_df.columns, stored_df.count()) == (["key", "value"], 0)


def test_typed_trips_are_partitioned_by_iso_year(spark, tmp_path):
    publish_typed_trips(
        make_dataframe(spark, [make_report(time="2019-06-01")]), str(tmp_path)
    )
    reports = make_dataframe(
        spark, [make_report(time="2021-01-01"), make_report(time=None)]
    )
    assert publish_typed_trips(reports, str(tmp_path)).count() == 2
    assert [partition_dir.name for partition_dir in tmp_path.glob("iso_year=2*")] == [
        "iso_year=2020"
    ]


def test_validation_routes_each_report_to_exactly_one_output(
    spark, awkward_tables, tmp_path
):
    reports = read_reports(spark, awkward_tables)
    path = tmp_path / "checked"
    with pytest.raises(ValueError, match="landed_at"):
        validate(reports.drop("landed_at"), str(path))
    assert not path.exists()

    validate(reports, str(path))
    accepted, rejected = validate(reports, str(path))

    combined = accepted.union(rejected.drop("reason"))
    assert combined.count() == reports.count() > accepted.count() > 0
    assert reports.exceptAll(combined).isEmpty()
