"""Write cost of a warehouse load."""

from tests.costs import generate_city_reports, costs
from tripmill.sinks.warehouse import Warehouse


def test_load_writes_compact_output(spark):
    reports = generate_city_reports(spark, 40_000)
    with costs(spark) as metrics:
        assert (
            Warehouse.temporary(spark).replace_table("trips", reports).count() == 40_000
        )
    assert 0 < metrics["bytes"] < 35 * 40_000
