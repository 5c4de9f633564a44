"""Column names and schemas shared across jobs.

A *record* is one line of a trip file. A *report* is a record together with its source file and the
time that file landed. A *trip* is the set of reports with the same key.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame

TRIP_KEY = ("origin_coord", "destination_coord", "datetime")
LABEL_COLUMNS = ("region", "feed")
ENDPOINTS = ("origin", "destination")

REQUIRED_COLUMNS = ("region", *TRIP_KEY)
RECORD_COLUMNS = (*REQUIRED_COLUMNS, "feed")
REPORT_COLUMNS = (*RECORD_COLUMNS, "source_file", "landed_at")

SUMMARY_KEY = ("region", "year", "week_year")
ENDPOINT_COLUMNS = ("origin_x", "origin_y", "destination_x", "destination_y")
ROUTE_KEY = (
    "origin_cell_x",
    "origin_cell_y",
    "destination_cell_x",
    "destination_cell_y",
)


def string_schema(columns: Iterable[str]) -> str:
    """Return a DDL schema that declares all the given columns as strings."""
    return ", ".join(f"{quoted(name)} string" for name in columns)


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats dots and spaces from a file header literally."""
    return "`" + name.replace("`", "``") + "`"


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise `ValueError` listing any required columns that are missing from the DataFrame."""
    present = {name.lower() for name in df.columns}
    missing = [name for name in columns if name.lower() not in present]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")


RECORD_SCHEMA = string_schema(RECORD_COLUMNS)
REPORT_SCHEMA = f"{RECORD_SCHEMA}, source_file string, landed_at timestamp"
