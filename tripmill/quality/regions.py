"""Correct misspelled, missing and wrong region labels using the service region lookup table."""

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tripmill.functions.points import is_valid_position
from tripmill.functions.sphere import (
    circle_bounding_box,
    distance_km,
    coordinate_columns,
)
from tripmill.operators.areas import join_tiles, get_service_circles, tile_boxes
from tripmill.operators.joins import broadcast_if_small
from tripmill.operators.trips import (
    distinct_trips,
    filter_valid_positions,
    regional_trips,
    trip_regions,
    with_points,
)
from tripmill.schema import RECORD_COLUMNS
from tripmill.sources.tables import read_reports, read_table


@F.pandas_udf(StringType())
def _normalize_nfc(labels: pd.Series) -> pd.Series:
    """Normalize strings to Unicode NFC, which Spark has no built-in function for."""
    return labels.str.normalize("NFC")


def _normalize_label(label_col: str) -> Column:
    return F.regexp_replace(F.trim(F.lower(_normalize_nfc(label_col))), " +", " ")


def match_region_labels(reports: DataFrame, service_regions: DataFrame) -> DataFrame:
    """Map each raw region label to a canonical `proper_region` by name, falling back to aliases.

    Matching ignores case, Unicode form and extra spaces. Ties are broken by region name,
    ascending. Trips are aggregated first, so only distinct labels pass through the pandas UDF.
    """
    label_counts = (
        regional_trips(reports)
        .groupBy(F.col("region").alias("raw_region"))
        .agg(F.count("*").alias("trips"))
    )
    all_names = F.concat(F.array("region"), F.coalesce("aliases", F.array()))
    region_lookup = (
        service_regions.select(
            "region", F.posexplode(all_names).alias("position", "name")
        )
        .withColumn("form", _normalize_label("name"))
        .groupBy("form")
        .agg(
            F.min(F.struct((F.col("position") > 0).alias("is_alias"), "region")).alias(
                "best"
            )
        )
    )
    matched_by = (
        F.when(F.isnull("best"), "none")
        .when(F.col("best.is_alias"), "alias")
        .otherwise("name")
    )
    return (
        label_counts.withColumn("form", _normalize_label("raw_region"))
        .join(region_lookup, "form", "left")
        .select(
            "raw_region",
            F.col("best.region").alias("proper_region"),
            matched_by.alias("matched_by"),
            "trips",
        )
    )


def region_label_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each region spelling and alias to its canonical name so that counts are not split."""
    regions = read_table(spark, data_dir, "service_regions")
    return match_region_labels(read_reports(spark, data_dir), regions)


def locate_unlabelled_trips(
    reports: DataFrame, service_regions: DataFrame
) -> DataFrame:
    """Assign each trip without a region to the nearest service region containing its origin."""
    unlabelled_trips = trip_regions(reports).where(F.isnull("region")).drop("region")
    return _with_nearest_region(unlabelled_trips, service_regions, "filled_region")


def fill_missing_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a region from the origin for trips without one, which the summary counts as zero."""
    regions = read_table(spark, data_dir, "service_regions")
    return locate_unlabelled_trips(read_reports(spark, data_dir), regions)


def find_mislabelled_trips(reports: DataFrame, service_regions: DataFrame) -> DataFrame:
    """Find trips that start outside their labelled service region but inside another.

    `starts_in` is the nearest such region, and `distance_km` is the distance to its centre.
    """
    out_of_region_trips = (
        filter_valid_positions(distinct_trips(reports), ["origin"])
        .join(broadcast_if_small(get_service_circles(service_regions)), "region")
        .where(
            distance_km(coordinate_columns("origin"), coordinate_columns("centre"))
            > F.col("radius_km")
        )
        .select(*RECORD_COLUMNS)
    )
    return _with_nearest_region(
        out_of_region_trips, service_regions, "starts_in"
    ).dropna(subset="starts_in")


def mislabelled_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trips that the summary counts under one service region but that start in another."""
    regions = read_table(spark, data_dir, "service_regions")
    return find_mislabelled_trips(read_reports(spark, data_dir), regions)


def _with_nearest_region(
    trips: DataFrame, service_regions: DataFrame, output_col: str
) -> DataFrame:
    """Add the nearest region containing each trip's origin, if any, and its `distance_km`."""
    circles = (
        get_service_circles(service_regions)
        .withColumnRenamed("region", output_col)
        .withColumns(
            circle_bounding_box(coordinate_columns("centre"), F.col("radius_km"))
        )
    )
    origin = coordinate_columns("origin")
    distance = distance_km(origin, coordinate_columns("centre"))
    candidate = F.when(
        is_valid_position(*origin) & (distance <= F.col("radius_km")),
        F.struct(distance.alias("distance_km"), output_col),
    )
    return (
        join_tiles(with_points(trips, ["origin"]), origin, tile_boxes(circles))
        .groupBy(*trips.columns)
        .agg(F.min(candidate).alias("nearest"))
        .select(*trips.columns, f"nearest.{output_col}", "nearest.distance_km")
    )
