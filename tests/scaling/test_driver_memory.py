"""Test the driver overhead of long sequences of Spark jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.costs import costs
from tripmill import session
from tripmill.graphs import components


def make_partitioned_chains(spark: SparkSession) -> DataFrame:
    """Return the edges of two path graphs (even and odd nodes below 602) in 40 partitions."""
    edges = spark.range(600).select(
        F.col("id").alias("source"), (F.col("id") + 2).alias("target")
    )
    return edges.repartition(40)


def group_by_component(rows: list) -> set[frozenset]:
    labels = {row.component for row in rows}
    return {
        frozenset(row.node for row in rows if row.component == label)
        for label in labels
    }


EXPECTED_COMPONENTS = {frozenset(range(start, 602, 2)) for start in (0, 1)}


def test_edges_in_small_partitions_merge_in_one_step(spark):
    with costs(spark) as metrics:
        rows = components.connected_components(make_partitioned_chains(spark)).collect()
    assert group_by_component(rows) == EXPECTED_COMPONENTS
    # The only shuffle is the initial repartition of the edges.
    assert metrics["shuffled_rows"] == 600


def test_components_fully_merge_when_edges_exceed_task_limit(spark, monkeypatch):
    monkeypatch.setattr(components, "ROWS_PER_TASK", 100)
    assert (
        group_by_component(
            components.connected_components(make_partitioned_chains(spark)).collect()
        )
        == EXPECTED_COMPONENTS
    )


def test_driver_trims_native_heap(spark):
    assert session.trim_native_heap(spark)
