"""Pre-publish data quality check that blocks a rebuild with missing historical data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions import times
from tripmill.operators.evaluation import materialize_with_metrics
from tripmill.operators.joins import join_null_safe
from tripmill.plans.etl import TRIPS, dataset_path
from tripmill.plans.publishing import load_warehouse
from tripmill.sinks.warehouse import Warehouse
from tripmill.sources.tables import read_dataset, read_if_present

_CHECK_SCHEMA = (
    "attempt int, month date, published_trips long, candidate_trips long, is_short boolean, "
    "released boolean, trips_after long"
)


def validate_and_publish(
    spark: SparkSession, curated_zone: str, warehouse: Warehouse, min_share: float = 0.5
) -> bool:
    """Publish the curated datasets if every month retains at least `min_share` of its published trips.

    Trips without a valid timestamp are grouped under a null month. Each attempt's counts are
    appended to the audit log returned by `read_checks`. Return True if the tables were replaced.
    """

    def count_published_trips(count_col: str) -> DataFrame:
        return _count_by_month(
            warehouse.last_loaded(spark, TRIPS, "timestamp timestamp"), count_col
        )

    candidate_trips = read_dataset(spark, dataset_path(curated_zone, TRIPS))
    count_cols = ("published_trips", "candidate_trips")
    monthly_counts = (
        count_published_trips(count_cols[0])
        .unionByName(
            _count_by_month(candidate_trips, count_cols[1]), allowMissingColumns=True
        )
        .groupBy("month")
        .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in count_cols))
        .withColumn(
            "is_short", F.col("candidate_trips") < min_share * F.col("published_trips")
        )
    )
    monthly_counts, metrics = materialize_with_metrics(
        monthly_counts, short=F.count_if("is_short")
    )
    if released := not metrics["short"]:
        load_warehouse(spark, curated_zone, warehouse)

    previous_checks = read_checks(spark, curated_zone)
    audit_cols = {
        "attempt": F.lit(
            previous_checks.agg(F.zeroifnull(F.max("attempt"))).first()[0] + 1
        ),
        "released": F.lit(released),
        "trips_after": F.zeroifnull("trips_after"),
    }
    checks = join_null_safe(
        monthly_counts, count_published_trips("trips_after"), ["month"], "left"
    )
    checks = checks.withColumns(audit_cols).select(previous_checks.columns)
    checks.write.mode("append").parquet(_checks_path(curated_zone))
    return released


def read_checks(spark: SparkSession, curated_zone: str) -> DataFrame:
    """Return the published, candidate and resulting monthly trip counts of each release attempt."""
    return read_if_present(spark, _checks_path(curated_zone), _CHECK_SCHEMA)


def _checks_path(curated_zone: str) -> str:
    return f"{curated_zone}/reports/release_checks"


def _count_by_month(trips: DataFrame, count_col: str) -> DataFrame:
    month = F.trunc(
        times.utc_date(times.valid_time_or_null(F.col("timestamp"))), "month"
    )
    return trips.groupBy(month.alias("month")).agg(F.count("*").alias(count_col))
