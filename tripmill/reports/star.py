"""Star schema for dashboards: a trip fact table with region, feed and calendar dimensions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmill.functions import times
from tripmill.incremental.deliveries import exclude_withdrawals
from tripmill.operators.evaluation import materialize
from tripmill.operators.joins import broadcast_if_small, join_null_safe
from tripmill.operators.trips import distinct_trips, with_timestamp
from tripmill.schema import RECORD_COLUMNS, TRIP_KEY
from tripmill.sinks.warehouse import Warehouse
from tripmill.sources.tables import read_deliveries, read_reports, read_table

FACT_TABLE = "trip_facts"
CALENDAR_TABLE = "calendar"


def publish_star_schema(
    reports: DataFrame, service_regions: DataFrame, warehouse: Warehouse
) -> None:
    """Replace the tables `trip_facts`, `regions`, `feeds` and `calendar`.

    Every dimension value, including null, has a stable surrogate key, so saved filters survive a
    refresh. The fact table is replaced last, so readers never see a key with no dimension row.
    """
    trip_date = times.utc_date(times.valid_time_or_null(F.col("timestamp"))).alias(
        "trip_date"
    )
    trips = materialize(
        with_timestamp(distinct_trips(reports)).select(*RECORD_COLUMNS, trip_date)
    )
    time_zones = service_regions.groupBy("region").agg(
        F.min("time_zone").alias("time_zone")
    )
    regions = _assign_surrogate_keys(trips, "region", warehouse).join(
        time_zones, "region", "left"
    )
    dates = F.sequence(F.min("trip_date"), F.max("trip_date"))
    calendar = trips.agg(dates.alias("dates")).select(
        F.explode("dates").alias("trip_date")
    )
    calendar = calendar.withColumn("week_start", F.trunc("trip_date", "week"))
    warehouse.replace_table(CALENDAR_TABLE, calendar)
    facts = trips
    for column, dimension in {
        "region": regions,
        "feed": _assign_surrogate_keys(trips, "feed", warehouse),
    }.items():
        stored_dimension = warehouse.replace_table(f"{column}s", dimension)
        facts = join_null_safe(facts, broadcast_if_small(stored_dimension), [column])
    warehouse.replace_table(
        FACT_TABLE, facts.select(*TRIP_KEY, "region_id", "feed_id", "trip_date")
    )


def read_star_schema(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Return the fact table joined to the region, feed and calendar dimensions."""
    facts = spark.table(warehouse.table_name(FACT_TABLE))
    for table, join_key in (
        ("regions", "region_id"),
        ("feeds", "feed_id"),
        (CALENDAR_TABLE, "trip_date"),
    ):
        facts = facts.join(
            broadcast_if_small(spark.table(warehouse.table_name(table))),
            join_key,
            "left",
        )
    return facts.select(
        *TRIP_KEY,
        "region_id",
        "region",
        "time_zone",
        "feed_id",
        "feed",
        "trip_date",
        "week_start",
    )


def dashboard_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star schema, refresh it with later deliveries and return the joined facts."""
    warehouse = Warehouse.temporary(spark)
    regions = read_table(spark, data_dir, "service_regions")
    initial_reports = read_reports(spark, data_dir).select(*RECORD_COLUMNS)
    new_reports = exclude_withdrawals(read_deliveries(spark, data_dir)).select(
        *RECORD_COLUMNS
    )
    for reports in (initial_reports, initial_reports.union(new_reports)):
        publish_star_schema(reports, regions, warehouse)
    return read_star_schema(spark, warehouse)


def _assign_surrogate_keys(
    trips: DataFrame, column: str, warehouse: Warehouse
) -> DataFrame:
    """Return existing dimension rows plus new values, with ids continuing from the maximum."""
    id_column = f"{column}_id"
    existing = warehouse.last_loaded(
        trips.sparkSession, f"{column}s", f"{id_column} long, {column} string"
    )
    max_id = existing.agg(F.zeroifnull(F.max(id_column))).first()[0]
    values = join_null_safe(trips.select(column).distinct(), existing, [column], "left")
    row_number = F.row_number().over(Window.orderBy(column)).cast("long")
    return existing.unionByName(
        values.filter(F.isnull(id_column)).withColumn(id_column, row_number + max_id)
    )
