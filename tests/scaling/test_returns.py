"""Shuffle cost of matching return trips."""

import random

from tests.costs import generate_city_reports, costs
from tests.samples import make_dataframe
from tests.test_spatial import stuck_clocks
from tripmill.spatial.returns import match_returns


def test_skewed_route_does_not_replicate_trips_on_other_routes(spark):
    skewed_reports = make_dataframe(
        spark, stuck_clocks(random.Random(1), 300, metres=1)
    )
    reports = generate_city_reports(spark, 40_000).union(skewed_reports)
    with costs(spark) as metrics:
        assert len(match_returns(reports).collect()) >= 300
    assert 40_000 < metrics["shuffled_rows"] < 5 * 40_000
