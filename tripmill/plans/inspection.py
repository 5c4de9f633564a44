"""Individual curation steps over all raw reports, for tracing the lineage of a published value.

Each view keeps one row per report and shows an input column alongside the output of one step.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.operators.trips import with_published_coordinates, with_week
from tripmill.sources.tables import read_reports


def derive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every report with the calendar and coordinate columns, before deduplication."""
    return with_published_coordinates(with_week(read_reports(spark, data_dir)))


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every report without the ingestion metadata columns."""
    return read_reports(spark, data_dir).drop("source_file", "landed_at")


def alias_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alias the published week and origin columns to names that match their actual contents."""
    return derive_columns(spark, data_dir).select(
        F.col("year").alias("calendar_year"),
        F.col("week_year").alias("iso_week"),
        F.col("origin_lat").alias("origin_longitude"),
        F.col("origin_long").alias("origin_latitude"),
    )


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's `datetime` string and its parsed timestamp."""
    return with_week(read_reports(spark, data_dir)).select("datetime", "timestamp")


def iso_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's `datetime` string and its ISO week number."""
    return with_week(read_reports(spark, data_dir)).select("datetime", "week_year")


def calendar_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's `datetime` string and its calendar year."""
    return with_week(read_reports(spark, data_dir)).select("datetime", "year")


def origin_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's `origin_coord` and its two published coordinate strings."""
    origins = read_reports(spark, data_dir).select("origin_coord")
    return with_published_coordinates(origins, ["origin"])


def destination_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's `destination_coord` and its two published coordinate strings."""
    destinations = read_reports(spark, data_dir).select("destination_coord")
    return with_published_coordinates(destinations, ["destination"])


def regex_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split `origin_coord` on letters, keeping empty tokens."""
    return _read_origins_with_columns(spark, data_dir, pieces=_split_on_letters())


def array_remove_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split `origin_coord` on letters and drop empty tokens; a well-formed point yields one token."""
    return _read_origins_with_columns(
        spark, data_dir, stretches=_split_on_letters_nonempty()
    )


def array_concat_ws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the non-letter tokens of `origin_coord` with commas, showing how exponents are corrupted."""
    return _read_origins_with_columns(
        spark, data_dir, without_words=F.concat_ws(",", _split_on_letters_nonempty())
    )


def regex_strip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip parentheses from `origin_coord`."""
    stripped = F.regexp_replace("origin_coord", "[()]", "")
    return _read_origins_with_columns(spark, data_dir, without_parentheses=stripped)


def delimiter_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split `origin_coord` on spaces; empty tokens reveal extra spaces that shift the values."""
    return _read_origins_with_columns(spark, data_dir, pieces=_split_on_spaces())


def array_get(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw tokens of `origin_coord` at the expected positions of its two coordinates."""
    tokens = _split_on_spaces()
    return _read_origins_with_columns(
        spark, data_dir, second_piece=F.get(tokens, 1), third_piece=F.get(tokens, 2)
    )


def _read_origins_with_columns(
    spark: SparkSession, data_dir: str, **columns: Column
) -> DataFrame:
    return read_reports(spark, data_dir).select("origin_coord").withColumns(columns)


def _split_on_letters() -> Column:
    return F.split("origin_coord", "[A-Za-z]")


def _split_on_letters_nonempty() -> Column:
    return F.array_remove(_split_on_letters(), "")


def _split_on_spaces() -> Column:
    return F.split("origin_coord", " ")
