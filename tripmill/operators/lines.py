"""Headers and records of CSV files in a line table: `file_path`, `line_no` and `line_text`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.functions.csv_text import split_fields, clean_line
from tripmill.operators.dedup import aggregate_by_key
from tripmill.operators.evaluation import with_pushdown_barrier
from tripmill.operators.joins import materialize_lookup


def _with_content(lines: DataFrame) -> DataFrame:
    return with_pushdown_barrier(
        lines, content=clean_line(F.col("line_text"), F.col("line_no"))
    )


def extract_file_headers(lines: DataFrame) -> DataFrame:
    """Return each file's `header`, `header_line_no` and `record_count`.

    The header is the first non-blank line, or null if there is none. Every later non-blank line
    counts as a record.
    """
    non_blank_line = F.when(
        F.col("content").isNotNull(), F.struct("line_no", "content")
    )
    file_stats = aggregate_by_key(
        _with_content(lines),
        F.min(non_blank_line).alias("first"),
        F.count("content").alias("filled_lines"),
        keys=["file_path"],
    )
    return file_stats.select(
        "file_path",
        F.col("first.content").alias("header"),
        F.col("first.line_no").alias("header_line_no"),
        F.greatest(F.col("filled_lines") - 1, F.lit(0)).alias("record_count"),
    )


def records_with_header(lines: DataFrame) -> DataFrame:
    """Drop header and blank lines, and add each record's `fields` and its file's `header_fields`."""
    headers = extract_file_headers(lines).select(
        "file_path",
        "header_line_no",
        split_fields(F.col("header")).alias("header_fields"),
    )
    is_record = F.col("content").isNotNull() & (
        F.col("line_no") > F.col("header_line_no")
    )
    records = _with_content(
        lines.join(materialize_lookup(headers), "file_path")
    ).filter(is_record)
    records = with_pushdown_barrier(records, fields=split_fields(F.col("content")))
    return records.drop("content", "header_line_no")
