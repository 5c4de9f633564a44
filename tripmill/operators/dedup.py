"""Deterministic deduplication."""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.functions.keys import nulls_last_key
from tripmill.operators.evaluation import choose_task_count
from tripmill.schema import TRIP_KEY, quoted

# Spark's shuffle bypasses the map-side sort up to this many partitions. Above it, each mapper
# buffers and sorts its rows, which is only worthwhile if partitions would otherwise be too large.
_STREAMING_TASKS = 200
_MAX_ROWS_PER_TASK = 1_250_000


def aggregate_by_key(
    df: DataFrame, *aggregates: Column, keys: Sequence[str] = TRIP_KEY
) -> DataFrame:
    """Group by long string keys and aggregate.

    String aggregates force a sort-based aggregation, and Spark's sorter compares an eight-byte
    prefix before reading the full row. All WKT points share the same prefix, so the origin's
    leading digits become the first grouping key. This also clusters trips by location, which
    reduces shuffle and file sizes. Keys without an origin use a hash as the prefix.
    """
    key_columns = [quoted(key) for key in keys]
    sort_prefix = F.xxhash64(*key_columns)
    if "origin_coord" in keys and ("origin_coord", "string") in df.dtypes:
        sort_prefix = F.substring("origin_coord", len("POINT (") + 1, 8)
    return (
        df.groupBy(sort_prefix.alias("_lead"), *key_columns)
        .agg(*aggregates)
        .drop("_lead")
    )


def deduplicate(
    df: DataFrame, keys: Sequence[str] = TRIP_KEY, order_by: Sequence[str] | None = None
) -> DataFrame:
    """Keep one row per key, treating nulls as equal.

    Keeps the first row by `order_by`, ascending with nulls last. The default is all non-key columns
    in schema order, so the result is independent of row order and partitioning. Map columns are not
    orderable, so DataFrames that have one require `order_by`. Each task shuffles only one row per
    key, regardless of how many duplicates it reads.
    """
    key_names = {key.lower() for key in keys}
    value_columns = [name for name in df.columns if name.lower() not in key_names]
    if not value_columns:
        return df.distinct()
    if order_by is None:
        first_row = F.min(nulls_last_key(*value_columns))
    else:
        first_row = F.min_by(
            F.struct(*map(quoted, value_columns)), nulls_last_key(*order_by)
        )
    output_columns = [
        ("_kept." if name in value_columns else "") + quoted(name)
        for name in df.columns
    ]
    return aggregate_by_key(df, first_row.alias("_kept"), keys=keys).select(
        *output_columns
    )


def deduplicate_within_batches(
    df: DataFrame, keys: Sequence[str], sort_by: Sequence[str] = ()
) -> DataFrame:
    """Keep one row per key in each Arrow batch, to limit the duplicates shuffled to any one task.

    If `sort_by` is given, each deduplicated batch is sorted by those columns.
    """
    return df.mapInArrow(
        partial(_drop_batch_duplicates, list(keys), list(sort_by)), df.schema
    )


def repartition_by_key(df: DataFrame, keys: Sequence[str] = TRIP_KEY) -> DataFrame:
    """Range-partition rows by key into partitions of bounded size, ahead of deduplication.

    A plain `groupBy` buffers a whole input split before the shuffle. When most keys are distinct,
    that saves little, and the millions of rows in a compressed split spill to disk. This only drops
    exact duplicates within each batch first, and grouping by the keys then needs no extra shuffle.

    Each partition holds a key range, and each batch is sorted by key before the shuffle. Trips from
    the same location therefore stay adjacent in shuffle and output files, and compression improves
    with data volume. Hash partitioning would scatter each location across all partitions.

    The input is counted and then scanned again to sample the range boundaries, so it should be
    cheap to compute. A DataFrame with any non-string column is returned unchanged.
    """
    if any(dtype != "string" for _, dtype in df.dtypes):
        return df
    row_count = df.count()
    bypass_partitions = min(
        choose_task_count(df.sparkSession, row_count), _STREAMING_TASKS
    )
    num_partitions = max(bypass_partitions, math.ceil(row_count / _MAX_ROWS_PER_TASK))
    aliases = [f"column_{index}" for index in range(len(df.columns))]
    column_names = [name.lower() for name in df.columns]
    key_aliases = [aliases[column_names.index(key.lower())] for key in keys]
    deduplicated_df = deduplicate_within_batches(
        df.toDF(*aliases), aliases, sort_by=key_aliases
    ).toDF(*df.columns)
    return deduplicated_df.repartitionByRange(num_partitions, *map(quoted, keys))


def _drop_batch_duplicates(
    keys: list[str], sort_by: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        indexed_keys = pa.table(batch.select(keys)).append_column(
            "_row", pa.arange(0, batch.num_rows)
        )
        first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
            [("_row", "min")]
        )
        deduplicated = batch.take(first_indices["_row_min"].combine_chunks())
        yield (
            deduplicated.sort_by([(name, "ascending") for name in sort_by])
            if sort_by
            else deduplicated
        )
