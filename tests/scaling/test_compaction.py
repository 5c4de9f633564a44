"""Test per-task row counts during archive compaction."""

from tests.costs import generate_city_reports, costs
from tripmill.sinks.archive import append_reports, compact, read_archive


def test_compaction_task_processes_about_one_output_file(spark, tmp_path):
    append_reports(
        generate_city_reports(spark, 6000, days=90).repartition(8), str(tmp_path)
    )
    with costs(spark) as metrics:
        compact(spark, str(tmp_path), rows_per_file=500)
    assert read_archive(spark, str(tmp_path)).count() == 6000
    assert 0 < metrics["task_rows"] < 600
