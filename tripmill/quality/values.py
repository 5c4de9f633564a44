"""Row-level validation and column profiling for raw reports."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions.points import is_valid_position
from tripmill.functions.sphere import coordinate_columns
from tripmill.functions.times import is_sound
from tripmill.operators.evaluation import choose_task_count
from tripmill.operators.trips import with_points, with_timestamp
from tripmill.schema import RECORD_COLUMNS, REQUIRED_COLUMNS, quoted, require_columns
from tripmill.session import session_defaults
from tripmill.sinks.datasets import replace_dataset
from tripmill.sources.tables import read_reports
from tripmill.storage import create_work_folder

# Approximate number of unpivoted values that use as much memory as one full report row.
_CELLS_PER_ROW = 3


def with_rejection_reason(reports: DataFrame) -> DataFrame:
    """Add `reason`: the first validation rule that a report fails, or null if it is valid."""
    require_columns(reports, [*REQUIRED_COLUMNS, "landed_at"])
    timestamp = F.col("timestamp")
    reason = (
        F.when(F.isnull("region") | (F.trim("region") == ""), "no_region")
        .when(timestamp.isNull(), "no_time")
        .when(~is_sound(timestamp) | (timestamp > F.col("landed_at")), "bad_clock")
        .when(~is_valid_position(*coordinate_columns("origin")), "bad_origin")
        .when(~is_valid_position(*coordinate_columns("destination")), "bad_destination")
    )
    parsed = with_points(with_timestamp(reports.withColumn("_report", F.struct("*"))))
    return parsed.select("_report.*", reason.alias("reason"))


def validate(reports: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Replace the folders `outcome=accepted` and `outcome=rejected` of `path`, and return both.

    One write feeds the two, so the reports are read once and each lands in exactly one of them.
    """
    outcome = F.when(F.isnull("reason"), "accepted").otherwise("rejected")
    validated = with_rejection_reason(reports).withColumn("outcome", outcome)
    # Concurrent writers keep one file open per outcome, so tasks need not buffer and sort rows.
    with session_defaults(
        reports.sparkSession, {"spark.sql.maxConcurrentOutputFileWriters": 3}
    ):
        stored = replace_dataset(validated, path, partition_by=["outcome"])
    return (
        stored.filter(F.col("outcome") == "accepted").drop("outcome", "reason"),
        stored.filter(F.col("outcome") == "rejected").drop("outcome"),
    )


def validate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reports quarantined by validation, with their rejection reasons."""
    path = f"{create_work_folder(spark, 'checked')}/reports"
    _, rejected = validate(read_reports(spark, data_dir), path)
    return rejected


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return exact counts, lengths and the most frequent value for each string column.

    Values are read once and pre-aggregated per batch. The partial counts are then summed in
    partitions of bounded size, so per-task memory does not grow with cardinality.
    """
    num_partitions = choose_task_count(
        df.sparkSession, df.count() * len(columns) // _CELLS_PER_ROW
    )
    cells = df.unpivot([], [quoted(name) for name in columns], "column_name", "value")
    # Add a zero-count null per column so each has an output row even if the DataFrame is empty.
    placeholders = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(columns))).alias("column_name"), F.lit(0).alias("rows")
    )
    frequencies = (
        cells.mapInArrow(
            _count_cells, cells.withColumn("rows", F.lit(0).cast("long")).schema
        )
        .repartition(num_partitions, "column_name", "value")
        .groupBy("column_name", "value")
        .agg(F.sum("rows").alias("rows"))
        .unionByName(placeholders, allowMissingColumns=True)
    )
    frequency = F.col("rows")
    is_not_null = F.col("value").isNotNull()
    return frequencies.groupBy("column_name").agg(
        F.sum(frequency).alias("row_count"),
        F.sum(F.when(~is_not_null, frequency)).alias("null_count"),
        F.count("value").alias("distinct_count"),
        F.min(F.length("value")).alias("min_length"),
        F.max(F.length("value")).alias("max_length"),
        F.min(F.when(is_not_null, F.struct(-frequency, "value")))["value"].alias(
            "top_value"
        ),
        F.max(F.when(is_not_null, frequency).otherwise(0)).alias("top_count"),
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each input column: null and distinct counts, lengths and most frequent value."""
    return profile_columns(read_reports(spark, data_dir), RECORD_COLUMNS)


def _count_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        grouped = pa.table(batch).group_by(["column_name", "value"], use_threads=False)
        counts = grouped.aggregate([([], "count_all")]).rename_columns(
            {"count_all": "rows"}
        )
        yield from counts.select(["column_name", "value", "rows"]).to_batches()
