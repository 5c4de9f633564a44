"""Tests for column expressions against hand-computed values. Malformed inputs are synthetic."""

import math
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from tripmill.functions import csv_text, points, sphere, times
from tripmill.functions.keys import fingerprint


def evaluate(spark, texts, *columns) -> dict:
    """Evaluate the expressions over a `text` column and return the results keyed by input string."""
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    result = df.select(
        "text", *(c.alias(f"value_{i}") for i, c in enumerate(columns))
    ).toArrow()
    return {
        text: tuple(values) for text, *values in map(dict.values, result.to_pylist())
    }


def test_timestamps_are_parsed_as_utc(spark):
    expected = {
        "2018-05-28 09:03:40": (2018, 5, 28, 9, 3, 40),
        "\t2018-5-8T9:3:4 \n": (2018, 5, 8, 9, 3, 4),
        "2018-05-28 09:03:40.1234567": (2018, 5, 28, 9, 3, 40, 123456),
        "2018-05-28T09:03:40Z": (2018, 5, 28, 9, 3, 40),
        "2019-01-01T08:00:00+09:00": (2018, 12, 31, 23),
        "2018-05-28 09:03:40 UTC": (2018, 5, 28, 9, 3, 40),
        "2018-05-28 09:03:40 Europe/Prague": (2018, 5, 28, 7, 3, 40),
        "2018-05-28 09:03": (2018, 5, 28, 9, 3),
        "2018-05-28 09": (2018, 5, 28, 9),
        "2018-05-28": (2018, 5, 28),
        "2018-5": (2018, 5, 1),
        "2018": (2018, 1, 1),
        # This local time falls in a DST gap in the test session's time zone.
        "2019-03-10 02:30:00": (2019, 3, 10, 2, 30),
    }
    assert evaluate(spark, expected, times.parse_trip_time("text")) == {
        text: (datetime(*fields, tzinfo=UTC),) for text, fields in expected.items()
    }


def test_unparseable_timestamps_are_null(spark):
    texts = [None, "", "now", "09:03:40", "28/05/2018", "1546570083"]
    texts += ["2019-02-29", "2019-1-1 24:00"]
    assert set(evaluate(spark, texts, times.parse_trip_time("text")).values()) == {
        (None,)
    }


def test_calendar_fields_at_year_boundary(spark):
    timestamp = times.parse_trip_time("text")
    extractors = times.calendar_year, times.iso_year, times.week_number
    extractors += times.week_start, times.utc_hour
    expected = {
        "2018-12-31 00:00": (2018, 2019, 1, date(2018, 12, 31), 0),
        "2021-01-03 23:59": (2021, 2020, 53, date(2020, 12, 28), 23),
        "1969-12-31 23:59:59.5": (1969, 1970, 1, date(1969, 12, 29), 23),
    }
    assert (
        evaluate(spark, expected, *(extract(timestamp) for extract in extractors))
        == expected
    )


def test_published_coordinate_extraction_and_point_parsing(spark):
    expected = {
        "POINT (14.50 50.10)": ("14.50", "50.10", 14.5, 50.1),
        "POINT (-70.6 -33.4)": ("-70.6", "-33.4", -70.6, -33.4),
        "point (1. .5)": ("1.", ".5", 1.0, 0.5),
        "POINT(14.5 50.1)": ("50.1", None, 14.5, 50.1),
        "POINT (14.5  50.1)": ("14.5", "", 14.5, 50.1),
        "POINT (1.5e-3 50.1)": ("1.5,-3", "50.1", 0.0015, 50.1),
        "POINT Z (1 2 3)": (",", "1", None, None),
        "POINT (1 2) ": ("1", "2 ", None, None),
        "POINT (NaN NaN)": (",", ",", None, None),
        "LINESTRING (1 2, 3 4)": ("1", "2,", None, None),
        "POINT EMPTY": ("", None, None, None),
        "junk": (None, None, None, None),
        None: (None, None, None, None),
    }
    columns = *points.extract_published_coordinates("text"), *points.parse_point("text")
    assert evaluate(spark, expected, *columns) == expected


def test_cell_ids_round_trip_and_preserve_sort_order(spark):
    cells = [(x, y) for x in (-18000, -1, 0, 18000) for y in (-9000, -1, 0, 9000)]
    cell_ids = spark.createDataFrame(cells, "x int, y int").select(
        points.cell_id(F.col("x"), F.col("y")).alias("id")
    )
    assert (
        cell_ids.orderBy("id").select(*points.unpack_cell_id("id", "cell")).collect()
        == cells
    )


@pytest.mark.parametrize(
    ("start", "end", "degrees"),
    [((0, 0), (0, 1), 1), ((179.5, 0), (-179.5, 0), 1), ((10, 89), (-170, 89), 2)]
    + [((10, 12), (-170, -12), 180), ((5, 5), (5, 5), 0)],
)
def test_distance_uses_shortest_great_circle_arc(spark, start, end, degrees):
    distance = sphere.distance_km(tuple(map(F.lit, start)), tuple(map(F.lit, end)))
    assert spark.range(1).select(distance).first()[0] == pytest.approx(
        math.radians(degrees) * 6371
    )


def test_split_fields_respects_quotes_and_preserves_empty_fields(spark):
    long_field = "1 2, " * 50_000
    expected = {
        "a, b ,,": (["a", " b ", "", ""],),
        '"a,b","","say \\"hi\\"",': (["a,b", "", 'say "hi"', ""],),
        f'"{long_field}",x': ([long_field, "x"],),
    }
    assert evaluate(spark, expected, csv_text.split_fields(F.col("text"))) == expected


def test_fingerprints_distinguish_null_positions(spark):
    rows = [("a", None), (None, "a"), ("a", ""), ("", "a"), (None, None)]
    df = spark.createDataFrame(rows, "first string, second string")
    assert df.select(fingerprint("first", "second")).distinct().count() == len(rows)
