"""Incremental maintenance of the weekly summary."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.incremental.deliveries import exclude_withdrawals, split_by_arrival
from tripmill.operators.dedup import aggregate_by_key
from tripmill.operators.joins import join_null_safe
from tripmill.operators.trips import with_week
from tripmill.schema import REQUIRED_COLUMNS, SUMMARY_KEY, TRIP_KEY, string_schema
from tripmill.sinks.stores import Store, Table
from tripmill.sources.tables import read_deliveries, read_reports
from tripmill.storage import create_work_folder

_COUNTED_TABLE = Table(
    "counted", string_schema(REQUIRED_COLUMNS), TRIP_KEY, bucket_by=TRIP_KEY
)
_SUMMARY_TABLE = Table(
    "summary", "region string, year int, week_year int, trips long", SUMMARY_KEY
)


class WeeklyCounts:
    """The published weekly summary, which accepts late and duplicate reports at any time.

    A state table records the region each trip is counted under. A load increments the count for
    each new trip, and reassigns an existing trip if it is reported under a region that sorts
    earlier. Both tables are updated atomically, so loads are idempotent.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._store = Store(spark, path, _COUNTED_TABLE, _SUMMARY_TABLE)

    def add(self, reports: DataFrame) -> None:
        """Upsert the counts affected by the reports and delete groups that drop to zero."""
        with self._store.load() as load:
            counted_trips = load.look_up(_COUNTED_TABLE, reports)
            changed_trips = with_week(
                _find_new_or_moved_trips(reports, counted_trips)
            ).drop("timestamp")
            changed_trips = load.upsert(_COUNTED_TABLE, changed_trips)
            updated_counts = _apply_count_deltas(
                load.read(_SUMMARY_TABLE), changed_trips
            )
            load.upsert(_SUMMARY_TABLE, updated_counts, delete_if=F.col("trips") == 0)

    def read(self) -> DataFrame:
        """Return the published summary. Rows with a null region have a count of 0."""
        count = F.when(F.isnull("region"), 0).otherwise(F.col("trips"))
        return self._store.read(_SUMMARY_TABLE).select(
            *SUMMARY_KEY, count.alias("count_region")
        )


def _find_new_or_moved_trips(reports: DataFrame, counted_trips: DataFrame) -> DataFrame:
    """Return new trips, and existing ones (`was_counted`) that moved from their `old_region`."""
    candidates = reports.select(
        *REQUIRED_COLUMNS, F.lit(False).alias("is_stored")
    ).union(counted_trips.select(*REQUIRED_COLUMNS, F.lit(True)))
    trips = aggregate_by_key(
        candidates,
        F.min("region").alias("region"),
        F.min(F.when(F.col("is_stored"), F.col("region"))).alias("old_region"),
        F.bool_or("is_stored").alias("was_counted"),
    )
    return trips.filter(~F.col("was_counted") | ~F.equal_null("region", "old_region"))


def _apply_count_deltas(summary: DataFrame, changed_trips: DataFrame) -> DataFrame:
    def build_delta(region_col: str, change: Column) -> Column:
        return F.struct(F.col(region_col).alias("region"), change.alias("change"))

    old_region_change = -F.col("was_counted").cast("int")
    deltas = F.array(
        build_delta("region", F.lit(1)), build_delta("old_region", old_region_change)
    )
    return (
        changed_trips.select(F.inline(deltas), "year", "week_year")
        .unionByName(summary, allowMissingColumns=True)
        .groupBy(*SUMMARY_KEY)
        .agg(F.sum("trips").alias("trips"), F.sum("change").alias("change"))
        .filter(F.col("change") != 0)
        .withColumn("trips", F.zeroifnull("trips") + F.col("change"))
    )


def incremental_weekly_counts(
    spark: SparkSession, data_dir: str, loads: int = 2
) -> DataFrame:
    """Load later deliveries incrementally and return the weekly counts before and after."""
    counts = WeeklyCounts(spark, create_work_folder(spark, "weekly-counts"))
    counts.add(read_reports(spark, data_dir))
    initial_counts = counts.read().withColumnRenamed("count_region", "count_before")
    for batch in split_by_arrival(
        exclude_withdrawals(read_deliveries(spark, data_dir)), loads
    ):
        counts.add(batch)
    return join_null_safe(counts.read(), initial_counts, SUMMARY_KEY, "left").select(
        *SUMMARY_KEY, F.zeroifnull("count_before").alias("count_before"), "count_region"
    )
