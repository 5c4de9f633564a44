"""Nowcasting of recent weekly trip counts to correct for late-arriving reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions import times
from tripmill.operators.dedup import aggregate_by_key
from tripmill.operators.evaluation import materialize_with_metrics
from tripmill.operators.trips import filter_valid_timestamps
from tripmill.sources.tables import read_reports


def nowcast_weeks(reports: DataFrame, open_weeks: int = 13) -> DataFrame:
    """Estimate `expected_trips` from each region's `trips` in the last `open_weeks` weeks.

    Uses the actuarial chain-ladder method. The as-of date is the last day a new trip arrived. A
    week's `completeness` is the fraction of trips that older, closed weeks had received at the
    same age. If there are no closed weeks, `completeness` and `expected_trips` are null.
    """
    arrivals, metrics = materialize_with_metrics(
        _count_arrivals(reports), today=F.max("landed_on")
    )
    as_of_date = F.lit(metrics["today"]).cast("date")
    trips = F.col("trips")
    weeks_ago = F.floor(F.datediff(as_of_date, "week_start") / 7).cast("int")

    def completeness_at(age_weeks: int) -> Column:
        arrived_by_cutoff = (
            F.datediff("landed_on", "week_start")
            <= F.weekday(as_of_date) + 7 * age_weeks
        )
        return F.sum(F.when(arrived_by_cutoff, trips).otherwise(0)) / F.sum(trips)

    closed_week_arrivals = arrivals.filter(weeks_ago >= open_weeks)
    completeness_by_age = closed_week_arrivals.agg(
        F.array(*map(completeness_at, range(open_weeks)))
    ).scalar()
    return (
        arrivals.filter(weeks_ago.between(0, open_weeks - 1))
        .groupBy("region", "week_start")
        .agg(F.sum(trips).alias("trips"))
        .withColumn("completeness", F.get(completeness_by_age, weeks_ago))
        .withColumn("expected_trips", F.try_divide(trips, "completeness"))
    )


def weekly_count_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate final counts for recent weeks, so late data is not mistaken for a drop in demand."""
    return nowcast_weeks(read_reports(spark, data_dir))


def _count_arrivals(reports: DataFrame) -> DataFrame:
    """Count trips by region, week and the date they first arrived with a non-null region."""
    trips = aggregate_by_key(
        reports.filter(F.isnotnull("region")),
        F.min("region").alias("region"),
        times.utc_date(F.min("landed_at")).alias("landed_on"),
    )
    week = times.week_start("timestamp").alias("week_start")
    return (
        filter_valid_timestamps(trips)
        .groupBy("region", week, "landed_on")
        .agg(F.count("*").alias("trips"))
    )
