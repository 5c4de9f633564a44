"""Memory usage of report validation."""

from tests.costs import generate_city_reports, costs
from tests.samples import make_dataframe, make_report
from tripmill.quality.values import validate


def test_validation_writes_both_outputs_without_buffering(spark, tmp_path):
    reports = (
        make_dataframe(spark, [make_report(region=None)])
        .union(generate_city_reports(spark, 1000))
        .coalesce(1)
    )
    with costs(spark) as metrics:
        accepted, rejected = validate(reports, str(tmp_path))
    assert (accepted.count(), rejected.count()) == (1000, 1)
    assert metrics["bytes"] > 0 and metrics["task_memory"] == 0
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None
