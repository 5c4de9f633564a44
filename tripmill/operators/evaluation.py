"""Pushdown barriers and materialization, to avoid recomputing columns and DataFrames."""

import math
from collections.abc import Mapping
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripmill.storage import PARQUET_OPTIONS, RunFolder, create_shared_folder

# Target row count for tasks that hold their rows in memory.
ROWS_PER_TASK = 200_000

_MATERIALIZED_FOLDERS: WeakKeyDictionary[DataFrame, RunFolder] = WeakKeyDictionary()


def with_pushdown_barrier(frame: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns behind a predicate pushdown barrier, so they are evaluated once.

    Catalyst inlines a column's expression into every filter it pushes down, so a range check on a
    parsed point would run the regular expression ten times. Filters on a generator's output cannot
    be pushed below it, and this generator yields exactly one row per input row.
    """
    return (
        frame.withColumn("_evaluated", F.struct(*alias_columns(columns)))
        .drop(*columns)
        .select("*", F.inline(F.array("_evaluated")))
        .drop("_evaluated")
    )


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared work folder as Parquet and read it back.

    This truncates the lineage, survives executor loss and gives the planner accurate sizes.
    """
    spark = frame.sparkSession
    folder = create_shared_folder(spark, "step")
    frame.write.options(**PARQUET_OPTIONS).parquet(f"{folder.path}/rows")
    materialized_df = spark.read.schema(frame.schema).parquet(f"{folder.path}/rows")
    _MATERIALIZED_FOLDERS[materialized_df] = folder
    return materialized_df


def release_materialized(*frames: DataFrame) -> None:
    """Delete the files of materialized DataFrames that will not be read again, e.g. in a loop."""
    for frame in frames:
        if folder := _MATERIALIZED_FOLDERS.pop(frame, None):
            folder.remove()


def materialize_with_metrics(
    frame: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and compute aggregate metrics over all its rows in the same pass."""
    observation = Observation()
    return (
        materialize(frame.observe(observation, *alias_columns(metrics))),
        observation.get,
    )


def compute_metrics(frame: DataFrame, **metrics: Column) -> dict[str, Any]:
    """Compute aggregate metrics over all rows of a DataFrame."""
    return frame.agg(*alias_columns(metrics)).first().asDict()


def choose_task_count(spark: SparkSession, rows: int) -> int:
    """Return a task count that uses all cores and bounds the number of rows per task."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(rows / ROWS_PER_TASK))


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]
