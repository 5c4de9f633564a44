"""Test the shuffle volume of near-duplicate pairing."""

from tests.costs import generate_city_reports, costs
from tripmill.operators.trips import get_valid_trips
from tripmill.spatial.near_duplicates import pair_near_duplicates


def test_self_join_reuses_one_shuffle(spark):
    reports = generate_city_reports(spark, 40_000)
    with costs(spark) as metrics:
        pair_near_duplicates(reports).collect()
    # Rows are shuffled once to deduplicate, once to size buckets, and just over once to join.
    assert 40_000 < metrics["shuffled_rows"] < 3.5 * 40_000


def test_dedup_does_not_buffer_input_split(spark):
    reports = generate_city_reports(spark, 40_000)
    with costs(spark) as metrics:
        assert get_valid_trips(reports.union(reports)).count() == 40_000
    assert metrics["held_rows"] < 1_000
