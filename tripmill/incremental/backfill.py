"""Backfills for selected weeks of a trips dataset partitioned by week."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripmill.functions import times
from tripmill.incremental.deliveries import exclude_withdrawals
from tripmill.operators.trips import (
    distinct_trips,
    with_published_coordinates,
    with_timestamp,
    with_week,
)
from tripmill.schema import SUMMARY_KEY
from tripmill.sinks.datasets import replace_dataset, replace_partitions
from tripmill.sources.tables import read_deliveries, read_reports
from tripmill.storage import Location, create_work_folder

_PARTITION_COLUMNS = ("year", "week_year")


@dataclass(frozen=True)
class WeekRange:
    """An inclusive range of ISO weeks, `first` to `last`, within one calendar year."""

    year: int
    first: int
    last: int

    def __post_init__(self):
        if not 1 <= self.first <= self.last <= 53:
            raise ValueError(
                f"weeks {self.first} to {self.last} are no range within 1 to 53"
            )

    def holds(self, year: Column, week: Column) -> Column:
        """Return a predicate that matches weeks in the range. Null weeks never match."""
        return year.eqNullSafe(self.year) & week.between(self.first, self.last)


def store_by_week(reports: DataFrame, path: str) -> DataFrame:
    """Overwrite the curated trips dataset, partitioned by `year` and `week_year`."""
    return replace_dataset(_curate_by_week(reports), path, _PARTITION_COLUMNS)


def backfill(reports: DataFrame, path: str, weeks: WeekRange) -> None:
    """Rebuild a range of weeks from the given reports, leaving other partitions untouched.

    All reports of a trip have the same timestamp, so it is safe to filter before the shuffle.
    """
    in_range = weeks.holds(
        times.calendar_year("timestamp"), times.week_number("timestamp")
    )
    trips = _curate_by_week(with_timestamp(reports).filter(in_range))
    observation = Observation()
    replace_partitions(
        trips.observe(observation, F.collect_set("week_year").alias("weeks")),
        path,
        _PARTITION_COLUMNS,
    )
    for week in set(range(weeks.first, weeks.last + 1)) - set(observation.get["weeks"]):
        partition_path = f"{path}/year={weeks.year}/week_year={week}"
        if Location(reports.sparkSession, partition_path).exists():
            replace_dataset(trips.drop(*_PARTITION_COLUMNS).limit(0), partition_path)


def _curate_by_week(reports: DataFrame) -> DataFrame:
    """Curate the reports and rebalance by week to avoid writing many small files."""
    by_week = with_week(distinct_trips(reports)).hint("rebalance", *_PARTITION_COLUMNS)
    return with_published_coordinates(by_week)


def backfill_weeks(
    spark: SparkSession, data_dir: str, weeks: WeekRange = WeekRange(2020, 10, 22)
) -> DataFrame:
    """Backfill a range of weeks with newer data and return trip counts per region and week."""
    path = f"{create_work_folder(spark, 'weekly-trips')}/trips"
    reports = read_reports(spark, data_dir)
    schema = store_by_week(reports, path).schema
    backfill(
        reports.unionByName(exclude_withdrawals(read_deliveries(spark, data_dir))),
        path,
        weeks,
    )
    return (
        spark.read.schema(schema)
        .parquet(path)
        .groupBy(*SUMMARY_KEY)
        .agg(F.count("*").alias("trips"))
        .withColumn("rebuilt", weeks.holds(F.col("year"), F.col("week_year")))
    )
