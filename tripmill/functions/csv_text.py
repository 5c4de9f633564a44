"""CSV line, header and path helpers, for jobs that inspect problems a CSV reader would hide."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmill.schema import RECORD_COLUMNS, REQUIRED_COLUMNS

TRIPS_FOLDER = "files/trips"
EXTERNAL_FOLDER = "files/external"

_FIELD_AND_COMMA = r'("(?:[^"\\]++|\\.)*+"|[^,]*+),'


def is_trip_file(file_path: Column) -> Column:
    """Check whether a zone-relative path is a non-hidden `.csv` file directly in `files/trips`."""
    return file_path.rlike(rf"^{TRIPS_FOLDER}/[^/_.][^/]*\.csv\z")


def clean_line(line_text: Column, line_no: Column) -> Column:
    """Strip the file's byte order mark and any trailing carriage return; blank lines become null."""
    has_bom = (line_no == 1) & line_text.startswith("\N{BYTE ORDER MARK}")
    text = F.when(has_bom, F.substr(line_text, F.lit(2))).otherwise(line_text)
    text = F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)
    return F.when(F.trim(text) != "", text)


def split_fields(line: Column) -> Column:
    """Split a line on unquoted commas, preserving empty fields as empty strings."""
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_AND_COMMA), 1
    )
    return F.when(line.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def _unquote(field: Column) -> Column:
    is_quoted = (F.length(field) > 1) & field.startswith('"') & field.endswith('"')
    inner = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(is_quoted, F.replace(inner, F.lit('\\"'), F.lit('"'))).otherwise(
        field
    )


def column_names(header: Column) -> Column:
    """Parse a header line into trimmed, lowercase column names."""
    return F.transform(split_fields(header), lambda name: F.lower(F.trim(name)))


def header_status(names: Column, expected: Sequence[str] = RECORD_COLUMNS) -> Column:
    """Validate column names against the expected ones; `names` is null if a file has no header."""
    expected_names = F.lit([name.lower() for name in expected])
    return (
        F.when(names.isNull(), "empty")
        .when(
            F.size(F.array_except(F.lit(list(REQUIRED_COLUMNS)), names)) > 0,
            "missing_required",
        )
        .when(F.size(F.array_distinct(names)) < F.size(names), "duplicate_name")
        .when(names == expected_names, "ok")
        .when(F.sort_array(names) == F.sort_array(expected_names), "reordered")
        .otherwise("other_columns")
    )
