"""Tests for report archive compaction."""

from collections import Counter
from datetime import timedelta

import pytest

from tests.samples import LANDED_AT, make_dataframe, make_report
from tripmill.sinks import archive
from tripmill.sinks.archive import (
    append_reports,
    compact,
    describe_months,
    read_archive,
)


@pytest.fixture
def path(spark, tmp_path) -> str:
    """Create an archive with six small files of duplicate rows in January and one in February."""
    for days in (0, 1, 2, 3, 4, 5, 30):
        reports = [
            make_report(feed=str(days), landed=LANDED_AT + timedelta(days=days))
        ] * 3
        append_reports(make_dataframe(spark, reports).coalesce(1), str(tmp_path))
    return str(tmp_path)


def test_compaction_rewrites_only_fragmented_months_and_is_idempotent(
    spark, path, tmp_path
):
    expected_rows = Counter(read_archive(spark, path).collect())
    february_files = set(tmp_path.glob("*02-01/*"))

    compact(spark, path, rows_per_file=10)
    compacted_files = set(tmp_path.rglob("*.parquet"))
    compact(spark, path, rows_per_file=10)

    january_stats = min(describe_months(spark, path).collect())
    assert january_stats.month_files in (2, 3) and january_stats.largest_file <= 10
    assert Counter(read_archive(spark, path).collect()) == expected_rows
    assert (set(tmp_path.rglob("*.parquet")), set(tmp_path.glob("*02-01/*"))) == (
        compacted_files,
        february_files,
    )


def test_next_writer_completes_interrupted_compaction(spark, path, monkeypatch):
    expected_rows = Counter(read_archive(spark, path).collect())
    replace_partitions = archive.replace_partitions

    def fail_after_partial_write(df, *args):
        replace_partitions(df.limit(1), *args)
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(archive, "replace_partitions", fail_after_partial_write)
        compact(spark, path)
    append_reports(make_dataframe(spark, [make_report(feed="later")]), path)
    compact(spark, path)

    assert (
        Counter(read_archive(spark, path).filter("feed <> 'later'").collect())
        == expected_rows
    )
    months = sorted(describe_months(spark, path).collect())
    assert [month[1:3] for month in months] == [(1, 19), (1, 3)]
