"""Coordinate audits and corrections."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions import points
from tripmill.functions.sphere import Coordinates, distance_km, coordinate_columns
from tripmill.operators.areas import get_service_circles
from tripmill.operators.evaluation import with_pushdown_barrier
from tripmill.operators.joins import broadcast_if_small
from tripmill.operators.trips import distinct_trips, regional_trips, with_points
from tripmill.schema import ENDPOINTS, TRIP_KEY
from tripmill.sources.tables import read_reports, read_table


def audit_published_coordinates(reports: DataFrame) -> DataFrame:
    """Audit the published `_lat` and `_long` strings, counting trips by feed, `side` and `verdict`.

    If the source parses as a point, the strings either match its coordinates (`agrees`) or do not
    (`garbled`). Otherwise, they either still parse as numbers (`false_point`) or do not (`no_point`).
    """
    endpoint_cols = [
        F.col(f"{endpoint}_coord").alias(endpoint) for endpoint in ENDPOINTS
    ]
    x, y = points.parse_point("text")
    first_text, second_text = points.extract_published_coordinates("text")
    parsed = with_pushdown_barrier(
        distinct_trips(reports).unpivot("feed", endpoint_cols, "side", "text"),
        x=x,
        y=y,
        first=points.parse_number(first_text),
        second=points.parse_number(second_text),
    )
    verdict = (
        F.when(
            (F.col("x") == F.col("first")) & (F.col("y") == F.col("second")), "agrees"
        )
        .when(F.isnotnull("x"), "garbled")
        .when(F.isnotnull("first") & F.isnotnull("second"), "false_point")
        .otherwise("no_point")
    )
    return parsed.groupBy("feed", "side", verdict.alias("verdict")).agg(
        F.count("*").alias("trips")
    )


def coordinate_split_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each feed's published coordinate strings differ from the parsed point."""
    return audit_published_coordinates(read_reports(spark, data_dir))


def fix_swapped_axes(reports: DataFrame, service_regions: DataFrame) -> DataFrame:
    """Correct the coordinates of trips whose origin is in their region only with x and y swapped."""

    def is_in_region(point: Coordinates) -> Column:
        is_within_radius = distance_km(point, coordinate_columns("centre")) <= F.col(
            "radius_km"
        )
        return points.is_valid_position(*point) & is_within_radius

    x, y = coordinate_columns("origin")
    swapped_trips = (
        with_points(regional_trips(reports), ["origin"])
        .join(broadcast_if_small(get_service_circles(service_regions)), "region")
        .filter(is_in_region((y, x)) & ~is_in_region((x, y)))
    )
    return with_points(swapped_trips, ["destination"]).select(
        *TRIP_KEY,
        "region",
        y.alias("origin_x"),
        x.alias("origin_y"),
        F.col("destination_y").alias("destination_x"),
        F.col("destination_x").alias("destination_y"),
    )


def repair_swapped_axes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return corrected coordinates for trips reported with latitude and longitude swapped."""
    regions = read_table(spark, data_dir, "service_regions")
    return fix_swapped_axes(read_reports(spark, data_dir), regions)
