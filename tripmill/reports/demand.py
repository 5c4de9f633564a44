"""Regional demand reports: local hourly profiles, weekly peaks and daily anomalies."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmill.functions import times
from tripmill.operators.joins import broadcast_if_small, join_skewed
from tripmill.operators.series import fill_gaps, trips_per_day
from tripmill.operators.trips import filter_valid_timestamps, regional_trips
from tripmill.sources.tables import read_reports, read_table


def count_by_local_hour(reports: DataFrame, service_regions: DataFrame) -> DataFrame:
    """Count each region's trips by local weekday and hour, using UTC if its time zone is unknown."""
    sample_time_parts = map(F.lit, (2000, 1, 1, 12, 0, 0))
    is_valid_time_zone = F.try_make_timestamp_ltz(
        *sample_time_parts, F.col("time_zone")
    ).isNotNull()
    time_zones = service_regions.filter(is_valid_time_zone).select(
        "region", "time_zone"
    )
    local_time = F.from_utc_timestamp(
        "timestamp", F.coalesce("time_zone", F.lit("UTC"))
    )
    trips = filter_valid_timestamps(regional_trips(reports))
    return (
        join_skewed(trips, broadcast_if_small(time_zones), ["region"], "left")
        .groupBy(
            "region",
            times.weekday(local_time).alias("weekday"),
            times.utc_hour(local_time).alias("local_hour"),
        )
        .agg(F.count("*").alias("trips"))
        .withColumn(
            "share", F.col("trips") / F.sum("trips").over(Window.partitionBy("region"))
        )
    )


def local_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each region's demand by weekday and hour in its local time zone."""
    regions = read_table(spark, data_dir, "service_regions")
    return count_by_local_hour(read_reports(spark, data_dir), regions)


def find_peak_hours(reports: DataFrame) -> DataFrame:
    """Find the 60-minute sliding window with the most trips per region and week.

    Windows start at trip timestamps, and ties go to the earliest. Each covers the rest of its clock
    hour and the start of the next, so trips are also shifted back one hour and the load is a running
    sum over distinct timestamps. A window partition holds at most two hours of a region's timestamps.
    """
    micros = F.unix_micros("timestamp")
    shift = F.col("shift")
    timestamp_counts = (
        filter_valid_timestamps(regional_trips(reports))
        .withColumn("shift", F.explode(F.lit([0, 1])))
        .groupBy(
            "region",
            F.timestamp_micros(micros - shift * times.MICROS_PER_HOUR).alias("time"),
        )
        .agg(
            F.count_if(shift == 0).alias("now"),
            F.count_if(shift == 1).alias("hour_later"),
        )
        .withColumn("hour", times.time_bucket("time", 3600))
    )
    hour_window = Window.partitionBy("hour", "region").orderBy("time")
    full_hour_window = hour_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_window = hour_window.rowsBetween(Window.unboundedPreceding, -1)
    net_change = F.sum(F.col("hour_later") - F.col("now")).over(preceding_window)
    loads = timestamp_counts.withColumn(
        "load", F.sum("now").over(full_hour_window) + F.zeroifnull(net_change)
    )
    return (
        loads.filter(F.col("now") > 0)
        .groupBy("region", times.week_start("time").alias("week_start"))
        .agg(
            F.min_by("time", F.struct(-F.col("load"), "time")).alias("peak_start"),
            F.max("load").alias("peak_trips"),
            F.sum("now").alias("week_trips"),
        )
    )


def peak_hour_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each region's peak 60-minute window per week, for fleet planning."""
    return find_peak_hours(read_reports(spark, data_dir))


def flag_unusual_days(
    reports: DataFrame, lookback_weeks: int = 8, z_threshold: float = 4.0
) -> DataFrame:
    """Flag days that deviate from `baseline`, the median of the same weekday in preceding weeks.

    `z_threshold` is in standard deviations, approximated by the square root of the baseline count.
    """
    lookback_window = (
        Window.partitionBy("region", F.weekday("trip_date"))
        .orderBy("trip_date")
        .rowsBetween(-lookback_weeks, -1)
    )
    prior_counts = F.col("earlier")
    deviation = F.col("trips") - F.col("baseline")
    return (
        fill_gaps(trips_per_day(reports), "trip_date", step_days=1)
        .withColumn(
            "earlier", F.sort_array(F.collect_list("trips").over(lookback_window))
        )
        .filter(F.size(prior_counts) == lookback_weeks)
        .withColumn(
            "baseline",
            (
                F.get(prior_counts, (lookback_weeks - 1) // 2)
                + F.get(prior_counts, lookback_weeks // 2)
            )
            / 2,
        )
        .filter(deviation * deviation > z_threshold**2 * (F.col("baseline") + 1))
        .withColumn("direction", F.when(deviation > 0, "high").otherwise("low"))
        .drop("earlier")
    )


def daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report days with anomalous trip volume, which may indicate events or missing deliveries."""
    return flag_unusual_days(read_reports(spark, data_dir))
