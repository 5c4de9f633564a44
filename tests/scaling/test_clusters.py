"""Test the shuffle and write volume of near-duplicate clustering."""

from tests.costs import generate_city_reports, costs
from tripmill.spatial.near_duplicates import cluster_near_duplicates


def test_clustering_bytes_per_trip_are_bounded(spark, no_broadcasts):
    reports = generate_city_reports(spark, 40_000)
    with costs(spark) as metrics:
        assert cluster_near_duplicates(reports).toArrow().num_rows == 40_000
    assert 0 < metrics["bytes"] < 260 * 40_000
