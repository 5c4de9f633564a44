"""Tests for deduplication and derived columns."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.samples import make_dataframe, make_report
from tripmill.operators.dedup import deduplicate
from tripmill.operators.trips import count_weekly_trips, curate
from tripmill.plans.curation import deduplicate_by_parsed_key
from tripmill.schema import RECORD_COLUMNS, RECORD_SCHEMA
from tripmill.sources.tables import read_reports

LABELS = st.sampled_from([None, "", "a", "B", "é"])
POINTS = st.sampled_from([None, "POINT (1 2)"]) | st.text("POINTe(). -1", max_size=12)
TIMES = st.sampled_from([None, "2020-12-31"]) | st.text("0129-: TZ+", max_size=20)


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(LABELS, POINTS, st.none(), TIMES, LABELS), min_size=20, max_size=60
    )
)
def test_curate_keeps_minimum_row_per_key_for_arbitrary_text(spark, rows):
    min_row_by_key = {}
    for row in sorted(rows, key=lambda row: [(value is None, value) for value in row]):
        min_row_by_key.setdefault(row[1:4], row)

    trips = curate(spark.createDataFrame(rows * 2, RECORD_SCHEMA))

    actual_rows = [
        trip[: len(RECORD_COLUMNS)] for trip in trips.drop("timestamp").collect()
    ]
    assert len(actual_rows) == len(min_row_by_key)
    assert set(actual_rows) == set(min_row_by_key.values())
    count_with_region = sum(row[0] is not None for row in actual_rows)
    assert (
        count_weekly_trips(trips).agg(F.sum("count_region")).first()[0]
        == count_with_region
    )


def test_extra_columns_pass_through_under_any_name(spark):
    extra_columns = {
        "output": F.lit("kept"),
        "fare.net": F.lit(7),
        "year": F.lit("replaced"),
    }
    reports = make_dataframe(spark, [make_report()]).withColumns(extra_columns)

    trip = curate(reports).first().asDict()

    assert list(trip)[: len(reports.columns)] == reports.columns
    assert (trip["output"], trip["fare.net"], trip["year"]) == ("kept", 7, 2020)


def test_deduplicate_supports_custom_ordering(spark):
    rows = [("k", 2, {"a": 1}), ("k", 1, {"b": 2}), ("k", None, {"c": 3})]
    df = spark.createDataFrame(rows, "key string, priority int, tags map<string, int>")
    assert deduplicate(df, ["key"], order_by=["priority"]).collect() == [rows[1]]
    assert deduplicate(df.select("key"), ["key"]).collect() == [("k",)]


def test_curate_supports_iso_year_basis(spark):
    reports = make_dataframe(spark, [make_report(time="2021-01-01")])
    assert curate(reports).select("year", "week_year").first() == (2021, 53)
    assert curate(reports, "iso").select("year", "week_year").first() == (2020, 53)
    with pytest.raises(ValueError, match="year_basis"):
        curate(reports, "fiscal")


def test_error_lists_missing_columns(spark):
    with pytest.raises(ValueError, match="region, datetime"):
        curate(make_dataframe(spark, []).drop("region", "datetime"))


def test_repeated_deduplication_by_parsed_key_removes_no_rows(spark, awkward_tables):
    reports = read_reports(spark, awkward_tables)
    deduplicated = deduplicate_by_parsed_key(reports)
    assert deduplicated.agg(F.sum("row_count")).first()[0] == reports.count()
    assert deduplicate_by_parsed_key(deduplicated).count() == deduplicated.count()
