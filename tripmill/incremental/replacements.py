"""Incremental trip updates for corrected and withdrawn source files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions.keys import nulls_last_key
from tripmill.incremental.deliveries import (
    as_deliveries,
    get_current_versions,
    exclude_withdrawals,
    split_by_arrival,
)
from tripmill.operators.dedup import (
    deduplicate,
    aggregate_by_key,
    deduplicate_within_batches,
)
from tripmill.operators.evaluation import materialize
from tripmill.operators.joins import materialize_lookup
from tripmill.schema import (
    LABEL_COLUMNS,
    RECORD_SCHEMA,
    REPORT_COLUMNS,
    REPORT_SCHEMA,
    TRIP_KEY,
)
from tripmill.sinks.stores import Load, Store, Table
from tripmill.sources.tables import read_deliveries, read_reports
from tripmill.storage import create_work_folder

_VERSION_KEY = ["source_file", "landed_at"]
_DIFF_SIDES = ("old", "new")

_CLAIMS_TABLE = Table(
    "claims", REPORT_SCHEMA, [*TRIP_KEY, *_VERSION_KEY], bucket_by=TRIP_KEY
)
_VERSIONS_TABLE = Table(
    "versions",
    "source_file string, landed_at timestamp, withdrawn boolean",
    [*_VERSION_KEY, "withdrawn"],
)
_TRIPS_TABLE = Table(
    "trips", f"{RECORD_SCHEMA}, file_count long", TRIP_KEY, bucket_by=TRIP_KEY
)


class CurrentTrips:
    """The trips in the latest version of each file, equivalent to a full refresh.

    Two state tables back the trips table. `claims` stores the minimum report per file and trip, so
    a trip can fall back to another file when one is removed. `versions` records when each file
    landed. A load recomputes only the trips that its files contain or used to contain. Claims and
    trips are bucketed identically, so the initial load needs only one shuffle for both.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._store = Store(spark, path, _CLAIMS_TABLE, _VERSIONS_TABLE, _TRIPS_TABLE)

    def apply(self, deliveries: DataFrame) -> None:
        """Apply new file versions and withdrawals. Loads are idempotent and order-independent."""
        reports = exclude_withdrawals(deliveries).select(*REPORT_COLUMNS)
        with self._store.load() as load:
            existing_versions = load.read(_VERSIONS_TABLE)
            incoming_versions = load.upsert(
                _VERSIONS_TABLE, deliveries.select(*_VERSIONS_TABLE.keys).distinct()
            )
            if not load.is_first:
                affected_versions = existing_versions.join(
                    incoming_versions, "source_file", "left_semi"
                )
                reports = reports.unionByName(
                    _find_affected_claims(load, reports, affected_versions)
                )
            current_versions = get_current_versions(
                existing_versions.unionByName(incoming_versions)
            )
            claims = _flag_current_reports(
                deduplicate_within_batches(reports, REPORT_COLUMNS), current_versions
            )
            claims = deduplicate(
                load.dealt(_CLAIMS_TABLE, claims), ["key_hash", *_CLAIMS_TABLE.keys]
            )
            claims = load.upsert(
                _CLAIMS_TABLE, claims, delete_if=F.isnull("is_current")
            )
            load.upsert(
                _TRIPS_TABLE, _resolve_trips(claims), delete_if=F.col("file_count") == 0
            )

    def read(self) -> DataFrame:
        """Return the trips as of the last committed load."""
        return self._store.read(_TRIPS_TABLE)


def _find_affected_claims(
    load: Load, reports: DataFrame, versions: DataFrame
) -> DataFrame:
    """Return all stored claims for trips in `reports` or in the files listed in `versions`."""
    affected_keys = materialize(load.keys_with(_CLAIMS_TABLE, "source_file", versions))
    return load.look_up(
        _CLAIMS_TABLE, affected_keys.union(reports.select(affected_keys.columns))
    )


def _resolve_trips(claims: DataFrame) -> DataFrame:
    """Aggregate each trip's current claims into its minimum labels and file count."""
    trips = aggregate_by_key(
        claims,
        F.min(F.when(F.col("is_current"), nulls_last_key(*LABEL_COLUMNS))).alias(
            "kept"
        ),
        F.count("is_current").alias("file_count"),
        keys=["key_hash", *TRIP_KEY],
    )
    return trips.select("kept.region", *TRIP_KEY, "kept.feed", "file_count", "key_hash")


def _flag_current_reports(reports: DataFrame, versions: DataFrame) -> DataFrame:
    """Add `is_current`: true for the reports of the given versions, and null for all others."""
    current_flags = materialize_lookup(versions.withColumn("is_current", F.lit(True)))
    return reports.join(current_flags, _VERSION_KEY, "left")


def apply_file_replacements(
    spark: SparkSession, data_dir: str, loads: int = 2
) -> DataFrame:
    """Apply file corrections and withdrawals incrementally and return the resulting trips table."""
    trips = CurrentTrips(spark, create_work_folder(spark, "current-trips"))
    trips.apply(as_deliveries(read_reports(spark, data_dir)))
    for batch in split_by_arrival(read_deliveries(spark, data_dir), loads):
        trips.apply(batch)
    return trips.read()


def diff_trips(reports: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the trips `added`, `removed` or `changed` by keeping only each file's latest version.

    One aggregation computes both the old and new state, so the reports are shuffled only once.
    """
    all_deliveries = (
        as_deliveries(reports)
        .withColumn("is_old", F.lit(True))
        .unionByName(deliveries, allowMissingColumns=True)
    )
    labels = nulls_last_key(*LABEL_COLUMNS)
    trips = aggregate_by_key(
        _flag_current_reports(all_deliveries, get_current_versions(all_deliveries)),
        F.min(F.when(F.col("is_old"), labels)).alias("old"),
        F.min(F.when(F.col("is_current"), labels)).alias("new"),
    )
    change_type = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .otherwise("changed")
    )
    diff_cols = [
        F.col(side)[name].alias(f"{side}_{name}")
        for side in _DIFF_SIDES
        for name in LABEL_COLUMNS
    ]
    changed_trips = trips.filter(~F.col("old").eqNullSafe(F.col("new")))
    return changed_trips.select(*TRIP_KEY, change_type.alias("change"), *diff_cols)


def refresh_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips a refresh adds, removes or changes, for consumers that cannot fully reload."""
    return diff_trips(read_reports(spark, data_dir), read_deliveries(spark, data_dir))
