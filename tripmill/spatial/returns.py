"""Match outbound trips with their return trips."""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions.sphere import trip_length_km
from tripmill.functions.times import MICROS_PER_HOUR, MICROS_PER_MINUTE, micros_between
from tripmill.operators.crowds import find_best_pairs_in_range
from tripmill.operators.dedup import aggregate_by_key
from tripmill.operators.evaluation import materialize
from tripmill.operators.proximity import (
    HOT_BUCKET_THRESHOLD,
    SearchRange,
    max_distinct_timestamps,
    self_join_deferring_hot_buckets,
)
from tripmill.operators.trips import get_valid_trips, with_parsed_key
from tripmill.schema import TRIP_KEY
from tripmill.sources.tables import read_reports

_HORIZON_GROWTH_FACTOR = 16


def match_returns(
    reports: DataFrame, metres: float = 250, hours: int = 12
) -> DataFrame:
    """Match each trip with the next one that starts near its destination and ends near its origin.

    Trips no longer than twice `metres` have no clear direction and are excluded. A single pass
    matches all low-volume routes; only trips in hot buckets need further searching.
    """
    trips = materialize(
        get_valid_trips(reports).filter(trip_length_km() > 2 * metres / 1000)
    )
    search_range = SearchRange(metres, 1, hours * MICROS_PER_HOUR)
    pairs, hot_buckets = self_join_deferring_hot_buckets(
        trips, search_range, _swap_endpoints
    )
    matches = [
        _pairs_to_returns(pairs),
        *(_find_busy_route_returns(*hot_buckets, search_range) if hot_buckets else ()),
    ]
    return _earliest_return_per_trip(reduce(DataFrame.union, matches)).select(
        "key.*",
        *(F.col(f"first.key.{name}").alias(f"return_{name}") for name in TRIP_KEY),
        (F.col("first.wait") / MICROS_PER_MINUTE).alias("minutes_later"),
    )


def return_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each trip with its first return within 12 hours, to pair journeys without rider IDs."""
    return match_returns(read_reports(spark, data_dir))


def _find_busy_route_returns(
    probes: DataFrame, members: DataFrame, search_range: SearchRange
) -> Iterator[DataFrame]:
    """Find the earliest returns on busy routes, where most trips have many candidates.

    The search starts with a short time horizon and widens it for trips that are still unmatched.
    Hot buckets that share one timestamp, such as those from stuck clocks, are searched by bounding box.
    """
    flagged_keys = probes.select("a.key", F.lit(True).alias("waits")).union(
        members.select("b.key", F.lit(False))
    )
    trips = materialize(
        with_parsed_key(flagged_keys.groupBy("key").agg(F.max("waits").alias("waits")))
    )
    horizons = [search_range.latest]
    while (
        max_distinct_timestamps(trips, SearchRange(search_range.metres, 0, horizons[0]))
        > HOT_BUCKET_THRESHOLD
    ):
        horizons.insert(0, horizons[0] // _HORIZON_GROWTH_FACTOR)

    for previous_horizon, horizon in zip([0, *horizons], horizons):
        matches = _find_first_returns(
            trips, SearchRange(search_range.metres, previous_horizon + 1, horizon)
        )
        if horizon < horizons[-1]:
            matches = materialize(matches)
            is_unmatched = F.col("waits") & F.isnull("first")
            trips = (
                trips.join(matches, "key", "left")
                .withColumn("waits", is_unmatched)
                .drop("first")
            )
            trips = materialize(trips)
        yield matches


def _find_first_returns(trips: DataFrame, search_range: SearchRange) -> DataFrame:
    pairs, hot_buckets = self_join_deferring_hot_buckets(
        trips, search_range, lambda df: _swap_endpoints(df.filter("waits"))
    )
    if hot_buckets:
        sort_key = F.struct("b.timestamp", "b.key")
        pairs = pairs.union(
            find_best_pairs_in_range(
                *hot_buckets, search_range, quest=F.col("a.key"), rank=sort_key
            )
        )
    return _earliest_return_per_trip(_pairs_to_returns(pairs))


def _swap_endpoints(trips: DataFrame) -> DataFrame:
    return trips.withColumns(
        {
            f"{endpoint}_{axis}": F.col(f"{opposite}_{axis}")
            for endpoint, opposite in (
                ("origin", "destination"),
                ("destination", "origin"),
            )
            for axis in "xy"
        }
    )


def _pairs_to_returns(pairs: DataFrame) -> DataFrame:
    gap_micros = micros_between("a.timestamp", "b.timestamp").alias("wait")
    return pairs.select("a.key", F.struct(gap_micros, "b.key").alias("first"))


def _earliest_return_per_trip(returns: DataFrame) -> DataFrame:
    return aggregate_by_key(returns, F.min("first").alias("first"), keys=["key"])
