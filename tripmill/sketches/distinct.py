"""Distinct trip counts from stored HyperLogLog sketches, which roll up without double counting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions.keys import fingerprint
from tripmill.functions.times import week_start
from tripmill.operators.trips import filter_valid_timestamps
from tripmill.schema import TRIP_KEY
from tripmill.sinks.datasets import replace_dataset
from tripmill.sources.tables import read_reports
from tripmill.storage import create_work_folder


def build_weekly_sketches(reports: DataFrame, precision: int = 14) -> DataFrame:
    """Return a HyperLogLog `sketch` of the trip keys per region and week.

    At the default precision a sketch takes at most 16 kB and has a relative error of about 0.8%.
    """
    by_region_week = filter_valid_timestamps(
        reports.filter(F.isnotnull("region"))
    ).groupBy("region", week_start("timestamp").alias("week_start"))
    return by_region_week.agg(
        F.hll_sketch_agg(fingerprint(*TRIP_KEY), precision).alias("sketch")
    )


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct trips at each `level` (week, region and total) from the weekly sketches."""
    merged_sketch = F.hll_union_agg("sketch").alias("sketch")
    region_sketches = sketches.groupBy("region").agg(merged_sketch)
    all_levels = (
        sketches.withColumn("level", F.lit("week"))
        .unionByName(
            region_sketches.withColumn("level", F.lit("region")),
            allowMissingColumns=True,
        )
        .unionByName(
            sketches.agg(merged_sketch, F.lit("total").alias("level")),
            allowMissingColumns=True,
        )
    )
    estimate = F.hll_sketch_estimate("sketch").alias("approx_trips")
    return all_levels.select("level", "region", "week_start", estimate)


def approx_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct trips per region and week, per region and overall."""
    path = f"{create_work_folder(spark, 'sketches')}/weeks"
    return roll_up_sketches(
        replace_dataset(build_weekly_sketches(read_reports(spark, data_dir)), path)
    )
