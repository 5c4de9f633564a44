"""Shuffle cost of compacting weekly count deltas into the base snapshot."""

from tests.costs import generate_city_reports, costs
from tripmill.incremental.counts import WeeklyCounts
from tripmill.incremental.deliveries import split_by_arrival
from tripmill.sinks import stores


def test_compaction_shuffles_each_trip_once(
    spark, tmp_path, monkeypatch, no_broadcasts
):
    monkeypatch.setattr(stores, "REWRITE_BYTES", 0)
    counts = WeeklyCounts(spark, str(tmp_path))
    reports = generate_city_reports(spark, 5000)
    for batch in split_by_arrival(reports, 2):
        counts.add(batch)
    with costs(spark) as metrics:
        counts.add(reports.limit(1))
    assert counts.read().groupBy().sum("count_region").first()[0] == 5000
    assert 5000 <= metrics["shuffled_rows"] < 5100
