"""Summary tables for dashboards."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmill.functions import times
from tripmill.functions.keys import nulls_last_key
from tripmill.operators.evaluation import materialize
from tripmill.operators.trips import distinct_trips, with_timestamp
from tripmill.sinks.warehouse import Warehouse
from tripmill.sources.tables import read_reports

_DIMENSIONS = ("region", "feed", "month")


def publish_totals(reports: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite `dashboard_totals` with a cube of trip counts by region, feed and month.

    The `all_` flags distinguish subtotals from actual nulls. Trips are pre-aggregated at the finest
    grain, so the cube's eightfold row expansion applies to those counts rather than to the trips.
    """
    month = F.trunc(
        times.utc_date(times.valid_time_or_null(F.col("timestamp"))), "month"
    )
    trips = with_timestamp(distinct_trips(reports)).withColumn("month", month)
    subtotal_flags = [
        (F.grouping(name) == 1).alias(f"all_{name}s") for name in _DIMENSIONS
    ]
    base_counts = trips.groupBy(*_DIMENSIONS).count()
    totals = base_counts.cube(*_DIMENSIONS).agg(
        *subtotal_flags, F.sum("count").alias("trips")
    )
    return warehouse.replace_table("dashboard_totals", totals)


def dashboard_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip counts for every combination of region, feed and month, with all subtotals."""
    return publish_totals(read_reports(spark, data_dir), Warehouse.temporary(spark))


def rank_regions(reports: DataFrame) -> DataFrame:
    """Rank regions by trip count (ties share a rank), with their latest valid timestamp and its feed."""
    trips = (
        with_timestamp(distinct_trips(reports.filter(F.isnotnull("region"))))
        .withColumn("time", times.valid_time_or_null(F.col("timestamp")))
        .withColumn("age", -F.unix_micros("time"))
    )
    latest_trip = F.min(F.when(F.isnotnull("time"), nulls_last_key("age", "feed")))
    region_stats = materialize(
        trips.groupBy("region").agg(
            F.count("*").alias("trips"),
            F.max("time").alias("latest_time"),
            latest_trip["feed"].alias("latest_feed"),
        )
    )
    # The global window sorts only distinct counts, of which n trips produce at most sqrt(2n).
    higher_counts_window = Window.orderBy(F.desc("trips")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rank = (F.zeroifnull(F.sum("count").over(higher_counts_window)) + 1).cast("int")
    ranks = region_stats.groupBy("trips").count().withColumn("volume_rank", rank)
    return region_stats.join(ranks, "trips").select(
        "region", "trips", "volume_rank", "latest_time", "latest_feed"
    )


def region_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each region's trip volume rank, data freshness and the feed of its latest trip."""
    return rank_regions(read_reports(spark, data_dir))
