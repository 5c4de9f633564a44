"""Parsing, validation and grid indexing of WKT `POINT (x y)` coordinates, longitude first."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

CELLS_PER_DEGREE = 100

_NUMBER_PATTERN = r"[-+]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][-+]?\d++)?"
_POINT_PATTERN = (
    rf"^\s*+(?i:POINT)\s*+\(\s*+({_NUMBER_PATTERN})\s++({_NUMBER_PATTERN})\s*+\)\s*+\z"
)
# Fast path: nearly all points use this format, which is much cheaper to parse.
_CANONICAL_POINT_PATTERN = r"^POINT \(-?+\d++\.\d++ -?+\d++\.\d++\)\z"


def parse_point(text: Column | str) -> tuple[Column, Column]:
    """Parse a WKT point into (x, y) without range checks; both are null for malformed input."""
    x, y = _extract_canonical_pair_or(
        text,
        _extract_or_null(text, _POINT_PATTERN, 1),
        _extract_or_null(text, _POINT_PATTERN, 2),
    )
    return x.cast("double"), y.cast("double")


def extract_published_coordinates(text: Column | str) -> tuple[Column, Column]:
    """Extract the two strings that the `trips` table publishes as `_lat` and `_long`.

    They are the second and third space-separated tokens after trimming outer letters, replacing
    inner words with commas and removing parentheses. Nothing is validated, so the result is only
    correct for the exact spacing `POINT (a b)`, and `_lat` then holds the longitude. Existing
    consumers rely on this; new ones should use `parse_point`.
    """
    cleaned = F.regexp_replace(
        F.btrim(text, F.lit(string.ascii_letters)), "[A-Za-z]+", ","
    )
    tokens = F.split(F.translate(cleaned, "()", ""), " ", 4)
    return _extract_canonical_pair_or(text, F.get(tokens, 1), F.get(tokens, 2))


def parse_number(text: Column | str) -> Column:
    """Parse a string that fully matches the WKT number format as a double; otherwise return null."""
    return _extract_or_null(text, rf"^{_NUMBER_PATTERN}\z", 0).cast("double")


def is_valid_position(x: Column, y: Column) -> Column:
    """Check that coordinates are in range and not (0, 0), which devices send without a GPS fix."""
    in_range = (F.abs(x) <= 180) & (F.abs(y) <= 90)
    return F.coalesce(in_range & ((x != 0) | (y != 0)), F.lit(False))


def cell_index(degrees: Column, cells_per_degree: float = CELLS_PER_DEGREE) -> Column:
    """Return the grid cell index along one axis, rounding towards negative infinity."""
    return F.floor(degrees * cells_per_degree).cast("int")


def cell_id(cell_x: Column, cell_y: Column) -> Column:
    """Pack a cell's two indices into a single ID that sorts by x, then y."""
    return F.shiftleft(cell_x.cast("long"), 16) + cell_y + 2**15


def unpack_cell_id(id_column: str, prefix: str) -> tuple[Column, Column]:
    """Unpack a `cell_id` into the columns `<prefix>_x` and `<prefix>_y`."""
    x = F.shiftright(id_column, 16)
    y = F.pmod(id_column, 2**16) - 2**15
    return x.cast("int").alias(f"{prefix}_x"), y.cast("int").alias(f"{prefix}_y")


def _extract_or_null(text: Column | str, pattern: str, group: int) -> Column:
    return F.nullif(F.regexp_extract(text, pattern, group), F.lit(""))


def _extract_canonical_pair_or(
    text: Column | str, fallback_x: Column, fallback_y: Column
) -> tuple[Column, Column]:
    """Return the x and y strings of a canonical point, or the fallback columns for any other input."""
    is_canonical = F.rlike(text, F.lit(_CANONICAL_POINT_PATTERN))
    x = F.substring_index(F.substring_index(text, " ", 2), "(", -1)
    y = F.substring_index(F.substring_index(text, " ", -1), ")", 1)
    return F.when(is_canonical, x).otherwise(fallback_x), F.when(
        is_canonical, y
    ).otherwise(fallback_y)
