"""Shuffle cost of the initial load of the current trips."""

from tests.costs import generate_city_reports, costs
from tripmill.incremental.deliveries import as_deliveries
from tripmill.incremental.replacements import CurrentTrips


def test_claims_and_trips_share_one_shuffle(spark, tmp_path):
    trips = CurrentTrips(spark, str(tmp_path))
    reports = generate_city_reports(spark, 5000, days=0)
    with costs(spark) as metrics:
        trips.apply(as_deliveries(reports))
    assert trips.read().count() == 5000 <= metrics["shuffled_rows"] < 5100
