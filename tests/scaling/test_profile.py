"""Test per-task row counts during column profiling."""

from tests.costs import generate_city_reports, costs
from tripmill.operators import evaluation
from tripmill.quality.values import profile_columns
from tripmill.schema import RECORD_COLUMNS


def test_task_count_scales_without_skew_from_frequent_values(spark, monkeypatch):
    monkeypatch.setattr(evaluation, "ROWS_PER_TASK", 500, raising=False)
    reports = generate_city_reports(spark, 5000)
    with costs(spark) as metrics:
        profiles = profile_columns(reports, RECORD_COLUMNS).collect()
    assert [profile.row_count for profile in profiles] == [5000] * 5
    assert 0 < metrics["task_rows"] < 1500
