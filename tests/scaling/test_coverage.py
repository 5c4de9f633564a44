"""Test per-task row counts when measuring feed coverage."""

from tests.costs import generate_city_reports, costs
from tripmill.operators import evaluation
from tripmill.quality.feeds import measure_coverage


def test_task_count_scales_with_input_size(spark, monkeypatch):
    monkeypatch.setattr(evaluation, "ROWS_PER_TASK", 500, raising=False)
    reports = generate_city_reports(spark, 5000)
    with costs(spark) as metrics:
        assert measure_coverage(reports).first().trip_keys == 5000
    assert 0 < metrics["task_rows"] < 500
