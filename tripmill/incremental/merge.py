"""Incremental upserts of new reports into a trips table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions.keys import nulls_last_key
from tripmill.incremental.deliveries import exclude_withdrawals, split_by_arrival
from tripmill.operators.dedup import aggregate_by_key
from tripmill.operators.trips import with_week
from tripmill.schema import LABEL_COLUMNS, RECORD_COLUMNS, RECORD_SCHEMA, TRIP_KEY
from tripmill.sinks.stores import Store, Table
from tripmill.sources.tables import read_deliveries, read_reports
from tripmill.storage import create_work_folder

_LANDED_AT_COLUMNS = ("first_landed_at", "last_landed_at")
_TRIPS_TABLE = Table(
    "trips",
    f"{RECORD_SCHEMA}, timestamp timestamp, week_year int, year int, "
    "first_landed_at timestamp, last_landed_at timestamp",
    TRIP_KEY,
    bucket_by=TRIP_KEY,
)


class MergedTrips:
    """A deduplicated table with one row per reported trip.

    Each load looks up and writes only the trips it contains. The merge uses only min and max
    aggregates, so loads are idempotent and order-independent.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._store = Store(spark, path, _TRIPS_TABLE)

    def merge(self, reports: DataFrame) -> None:
        """Upsert trips, keeping the minimum labels and the earliest and latest `landed_at`."""
        landed_at_cols = [F.col("landed_at").alias(name) for name in _LANDED_AT_COLUMNS]
        incoming = reports.select(*RECORD_COLUMNS, *landed_at_cols)
        with self._store.load() as load:
            existing = load.look_up(_TRIPS_TABLE, incoming)
            trips = _merge_by_trip_key(
                incoming.union(existing.select(incoming.columns))
            )
            load.upsert(_TRIPS_TABLE, with_week(trips))

    def read(self) -> DataFrame:
        """Return the trips as of the last committed load."""
        return self._store.read(_TRIPS_TABLE)


def _merge_by_trip_key(df: DataFrame) -> DataFrame:
    trips = aggregate_by_key(
        df,
        F.min(nulls_last_key(*LABEL_COLUMNS)).alias("kept"),
        F.min("first_landed_at").alias("first_landed_at"),
        F.max("last_landed_at").alias("last_landed_at"),
    )
    return trips.select("kept.region", *TRIP_KEY, "kept.feed", *_LANDED_AT_COLUMNS)


def merge_new_trips(spark: SparkSession, data_dir: str, loads: int = 2) -> DataFrame:
    """Merge later deliveries incrementally and return the resulting trips table."""
    trips = MergedTrips(spark, create_work_folder(spark, "merged-trips"))
    trips.merge(read_reports(spark, data_dir))
    for batch in split_by_arrival(
        exclude_withdrawals(read_deliveries(spark, data_dir)), loads
    ):
        trips.merge(batch)
    return trips.read()
