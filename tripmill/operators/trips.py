"""Deduplicate raw reports into trips, and derive their timestamps, coordinates and weeks."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.functions import points, times
from tripmill.functions.sphere import coordinate_columns
from tripmill.operators.dedup import repartition_by_key, deduplicate, aggregate_by_key
from tripmill.operators.evaluation import with_pushdown_barrier
from tripmill.schema import (
    ENDPOINT_COLUMNS,
    ENDPOINTS,
    RECORD_COLUMNS,
    REQUIRED_COLUMNS,
    SUMMARY_KEY,
    TRIP_KEY,
    require_columns,
)

YearBasis = Literal["calendar", "iso"]
_YEAR_FUNCTIONS = {"calendar": times.calendar_year, "iso": times.iso_year}


def distinct_keys(reports: DataFrame) -> DataFrame:
    """Return the distinct trip keys, for jobs that do not need region or feed."""
    return reports.select(*TRIP_KEY).distinct()


def distinct_trips(reports: DataFrame) -> DataFrame:
    """Deduplicate reports by trip key, keeping the minimum (region, feed), nulls last."""
    return deduplicate(reports.select(*RECORD_COLUMNS))


def trip_regions(reports: DataFrame) -> DataFrame:
    """Return each trip's key and region, without reading the feed column."""
    return aggregate_by_key(reports, F.min("region").alias("region"))


def regional_trips(reports: DataFrame) -> DataFrame:
    """Return the key and region of each trip that has a region.

    Non-null regions always take precedence, so null regions can be filtered out at the scan.
    """
    return trip_regions(reports.filter(F.col("region").isNotNull()))


def with_timestamp(df: DataFrame) -> DataFrame:
    """Add `timestamp`, parsed from `datetime` and null where parsing fails."""
    return with_pushdown_barrier(df, timestamp=times.parse_trip_time("datetime"))


def filter_valid_timestamps(df: DataFrame) -> DataFrame:
    """Add `timestamp` and keep the rows where it is valid."""
    return with_timestamp(df).filter(times.is_sound(F.col("timestamp")))


def with_week(df: DataFrame, year_basis: YearBasis = "calendar") -> DataFrame:
    """Add `timestamp`, its ISO week number as `week_year`, and `year`.

    The published tables pair the ISO week with the calendar year, so 2019-01-01 and 2019-12-31
    share (2019, 1). With `year_basis="iso"`, `year` is the ISO week-numbering year.
    """
    if year_basis not in _YEAR_FUNCTIONS:
        raise ValueError(
            f"year_basis must be one of {sorted(_YEAR_FUNCTIONS)}, not {year_basis!r}"
        )
    return df.withColumn("timestamp", times.parse_trip_time("datetime")).withColumns(
        {
            "week_year": times.week_number("timestamp"),
            "year": _YEAR_FUNCTIONS[year_basis]("timestamp"),
        }
    )


def with_points(df: DataFrame, endpoints: Sequence[str] = ENDPOINTS) -> DataFrame:
    """Parse `<endpoint>_coord` into doubles `<endpoint>_x` and `<endpoint>_y`, null on failure."""
    coordinates = {}
    for endpoint in endpoints:
        coordinates[f"{endpoint}_x"], coordinates[f"{endpoint}_y"] = points.parse_point(
            f"{endpoint}_coord"
        )
    return with_pushdown_barrier(df, **coordinates)


def filter_valid_positions(
    df: DataFrame, endpoints: Sequence[str] = ENDPOINTS
) -> DataFrame:
    """Keep rows with a valid position at every endpoint, and add its coordinates and grid cell."""
    df = with_points(df, endpoints)
    for endpoint in endpoints:
        x, y = coordinate_columns(endpoint)
        df = df.filter(points.is_valid_position(x, y)).withColumns(
            {
                f"{endpoint}_cell_x": points.cell_index(x),
                f"{endpoint}_cell_y": points.cell_index(y),
            }
        )
    return df


def get_valid_trips(reports: DataFrame) -> DataFrame:
    """Return `key`, `timestamp` and coordinates of trips with a valid timestamp and endpoints."""
    trips = filter_valid_positions(
        filter_valid_timestamps(
            distinct_keys(repartition_by_key(reports.select(*TRIP_KEY)))
        )
    )
    return trips.select(
        F.struct(*TRIP_KEY).alias("key"), "timestamp", *ENDPOINT_COLUMNS
    )


def with_parsed_key(df: DataFrame) -> DataFrame:
    """Restore `timestamp` and coordinates by parsing the `key` of rows from `get_valid_trips`."""
    coordinates = [
        coordinate
        for endpoint in ENDPOINTS
        for coordinate in points.parse_point(f"key.{endpoint}_coord")
    ]
    columns = dict(zip(ENDPOINT_COLUMNS, coordinates, strict=True))
    return with_pushdown_barrier(
        df, timestamp=times.parse_trip_time("key.datetime"), **columns
    )


def with_published_coordinates(
    df: DataFrame, endpoints: Sequence[str] = ENDPOINTS
) -> DataFrame:
    """Add the published `trips` table's string columns `<endpoint>_lat` and `<endpoint>_long`."""
    columns = {}
    for endpoint in endpoints:
        columns[f"{endpoint}_lat"], columns[f"{endpoint}_long"] = (
            points.extract_published_coordinates(f"{endpoint}_coord")
        )
    return df.withColumns(columns)


def curate(reports: DataFrame, year_basis: YearBasis = "calendar") -> DataFrame:
    """Return the published `trips`: one row per key, with calendar and coordinate columns.

    Every input column passes through, and no trip is dropped for an invalid value.
    """
    require_columns(reports, REQUIRED_COLUMNS)
    return with_published_coordinates(with_week(deduplicate(reports), year_basis))


def count_weekly_trips(trips: DataFrame) -> DataFrame:
    """Return the published summary of trips that have `year` and `week_year`.

    `count_region` counts non-null regions, so it is 0 in rows where the region is null.
    """
    return trips.groupBy(*SUMMARY_KEY).agg(F.count("region").alias("count_region"))
