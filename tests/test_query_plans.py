"""Tests for the physical plan properties that jobs need to scale to large inputs."""

import re

import pytest
from pyspark.sql import functions as F

from tripmill.catalog import JOBS
from tripmill.operators import joins


@pytest.fixture
def explain(capsys):
    """Return a function that captures a DataFrame's physical plan as text."""

    def explain(df) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def plan_of(spark, small_tables, explain):
    return lambda name: explain(JOBS[name](spark, small_tables))


def get_plan_operators(plan: str) -> list[str]:
    """Return the operator names in a physical plan, starting from the scan."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    ("name", "shuffles"), [("curate_trips", 1), ("weekly_region_counts", 2)]
)
def test_curation_deduplicates_before_shuffle_without_python_udfs(
    plan_of, name, shuffles
):
    operators = get_plan_operators(plan_of(name))
    assert operators.count("Scan") == 1
    assert operators.count("Exchange") == shuffles
    assert operators[operators.index("Exchange") - 1].endswith("Aggregate")
    assert not re.search("Python|Arrow|Pandas", " ".join(operators))


def test_scan_uses_column_pruning_and_predicate_pushdown(plan_of):
    plan = plan_of("feed_outages")
    assert "ReadSchema: struct<datetime:string,feed:string>" in plan
    assert "PushedFilters: [IsNotNull(feed)" in plan


@pytest.mark.parametrize("name", ["top_routes", "region_trip_sample"])
def test_window_group_limit_is_applied_before_shuffle(plan_of, name):
    assert "WindowGroupLimit Exchange" in " ".join(get_plan_operators(plan_of(name)))


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize(
    "name", ["district_flows", "fill_missing_regions", "near_duplicate_pairs"]
)
def test_spatial_joins_do_not_require_broadcast_or_cross_join(plan_of, name):
    operators = get_plan_operators(plan_of(name))
    assert "SortMergeJoin" in operators
    assert not re.search("Broadcast|Cartesian", " ".join(operators))


@pytest.mark.usefixtures("no_broadcasts")
def test_broadcast_limit_accounts_for_string_length(spark, explain, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 1000)

    def is_broadcast(text: str) -> bool:
        lookup_df = joins.broadcast_if_small(
            spark.createDataFrame([(1, text)], "id long, text string")
        )
        return "BroadcastHashJoin" in get_plan_operators(
            explain(spark.range(5).join(lookup_df, "id"))
        )

    assert is_broadcast("short")
    assert not is_broadcast("long" * 250)


def test_skew_join_splits_hot_key_even_when_grouped_by_join_key(spark, explain):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = session.range(100_000, numPartitions=4).withColumn(
        "key", F.least("id", F.lit(99))
    )
    lookup_df = session.range(100).toDF("key")

    sums = joins.join_skewed(skewed_df, lookup_df, ["key"]).groupBy("key").sum("id")

    assert len(sums.collect()) == 100
    assert "skew=true" in explain(sums)
