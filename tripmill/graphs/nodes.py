"""Helpers for node-to-leader mappings and graph contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Estimated broadcast size of a row of a few numeric columns, used to bound table size by node count.
BYTES_PER_NODE = 64


def compose_mappings(first: DataFrame, second: DataFrame) -> DataFrame:
    """Compose two mappings from `node` to `leader`; leaders missing from `second` are unchanged."""
    joined = first.join(second.toDF("leader", "next"), "leader", "left")
    return joined.select("node", F.coalesce("next", "leader").alias("leader"))


def contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace both endpoints of every edge with their leaders."""
    for endpoint in ("source", "target"):
        joined = edges.join(leaders.withColumnRenamed("node", endpoint), endpoint)
        edges = joined.withColumn(endpoint, F.col("leader")).select(*edges.columns)
    return edges
