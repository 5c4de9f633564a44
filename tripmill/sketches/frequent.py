"""Frequent values (heavy hitters) in a high-cardinality column."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.operators.evaluation import materialize_with_metrics
from tripmill.sources.tables import read_reports

_COUNTER_SCHEMA = pa.schema([("value", pa.string()), ("rows", pa.int64())])


def find_frequent_values(
    df: DataFrame, column: str, min_share: float = 0.001
) -> DataFrame:
    """Find every string that accounts for at least `min_share` of the column's non-null rows.

    An exact count would shuffle nearly every row. Instead, each task keeps a Misra-Gries summary
    with a fixed number of counters, and only the summaries are merged. Regardless of input order,
    `approx_rows` never overestimates, and it underestimates by at most
    `min_share / 4 * total_rows`.
    """
    max_error = min_share / 4
    values = df.select(F.col(column).alias("value")).dropna()
    summaries = values.mapInArrow(
        partial(_build_misra_gries_summary, math.ceil(1 / max_error)),
        "value string, rows long",
    )
    counts, metrics = materialize_with_metrics(
        summaries.groupBy("value").agg(F.sum("rows").alias("approx_rows")),
        rows=F.zeroifnull(F.sum("approx_rows")),
    )
    return (
        counts.dropna()
        .filter(F.col("approx_rows") >= (min_share - max_error) * metrics["rows"])
        .withColumnRenamed("value", column)
        .withColumn("total_rows", F.lit(metrics["rows"]).cast("long"))
    )


def approx_frequent_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent origins, which are fixed pickup points and placeholder values."""
    return find_frequent_values(read_reports(spark, data_dir), "origin_coord")


def _build_misra_gries_summary(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield at most `size` counters, plus a null-valued entry holding the residual row count."""
    counters = _COUNTER_SCHEMA.empty_table()
    total_rows = 0
    for batch in batches:
        total_rows += batch.num_rows
        batch_counts = pa.table(
            pc.value_counts(batch["value"]).flatten(), schema=_COUNTER_SCHEMA
        )
        grouped = pa.concat_tables([counters, batch_counts]).group_by(
            "value", use_threads=False
        )
        merged = grouped.aggregate([("rows", "sum")])
        counts = merged["rows_sum"].to_numpy()
        if len(counts) > size:
            counts = counts - np.partition(counts, -size - 1)[-size - 1]
        counters = pa.table([merged["value"], counts], schema=_COUNTER_SCHEMA).filter(
            counts > 0
        )
    yield from counters.to_batches()
    residual_count = total_rows - pc.sum(counters["rows"], min_count=0).as_py()
    yield pa.record_batch([[None], [residual_count]], schema=_COUNTER_SCHEMA)
