"""Joins with lookup tables whose size is not known beforehand, and joins on nullable keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from tripmill.operators.evaluation import (
    materialize,
    materialize_with_metrics,
    compute_metrics,
)

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024

# Bytes per row and per field in a join's hash table, excluding string and nested values.
_ROW_BYTES = 32
_FIELD_BYTES = 16
# Size of the Bloom filter used by `screen`, in 64-bit words.
_FILTER_WORDS = 2**17


def broadcast_if_small(frame: DataFrame, size_bytes: int | None = None) -> DataFrame:
    """Add a broadcast hint if the DataFrame is within the limit, estimating its size if not given.

    A broadcast avoids shuffling the other side's hot keys into a single task. Otherwise both sides
    are shuffled directly into the join, where adaptive execution can split skewed partitions.
    """
    if size_bytes is None:
        size_bytes = compute_metrics(frame, size=estimate_broadcast_bytes(frame))[
            "size"
        ]
    return F.broadcast(frame) if can_broadcast(size_bytes) else frame


def materialize_lookup(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame that is expensive to recompute, then apply `broadcast_if_small`."""
    materialized, metrics = materialize_with_metrics(
        frame, size=estimate_broadcast_bytes(frame)
    )
    return broadcast_if_small(materialized, metrics["size"])


def shuffled(frame: DataFrame) -> DataFrame:
    """Hint a sort-merge join to avoid a broadcast via the driver, however small the input files."""
    return frame.hint("merge")


def screen(
    rows: DataFrame, key: Column, lookup_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches using a Bloom filter.

    `lookup_keys` must have a single column of the same type as `key`. `rows` is not shuffled, and
    only the fixed-size filter is broadcast.
    """

    def word_index(value: Column) -> Column:
        return F.pmod(F.shiftright(F.xxhash64(value), 6), F.lit(_FILTER_WORDS))

    def bit_mask(value: Column) -> Column:
        bit_index = F.pmod(F.xxhash64(value), F.lit(64)).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)

    bloom_filter = lookup_keys.groupBy(word_index(lookup_keys[0]).alias("_word"))
    bloom_filter = materialize(
        bloom_filter.agg(F.bit_or(bit_mask(lookup_keys[0])).alias("_bits"))
    )
    joined = rows.join(
        F.broadcast(bloom_filter), word_index(key) == F.col("_word"), "left"
    )
    might_match = F.zeroifnull("_bits").bitwiseAND(bit_mask(key)) != 0
    return joined.filter(might_match).drop(*bloom_filter.columns), joined.filter(
        ~might_match
    ).drop(*bloom_filter.columns)


def can_broadcast(size_bytes: int) -> bool:
    """Return whether the size is within the broadcast limit."""
    return size_bytes <= BROADCAST_LIMIT_BYTES


def estimate_broadcast_bytes(frame: DataFrame) -> Column:
    """Return an aggregate expression estimating the DataFrame's in-memory size when broadcast."""
    row_bytes = F.lit(_ROW_BYTES + _FIELD_BYTES * len(frame.columns)).cast("long")
    for field in frame.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            row_bytes += F.zeroifnull(F.octet_length(field.name))
        elif isinstance(field.dataType, ArrayType | MapType | StructType):
            row_bytes += F.zeroifnull(F.octet_length(F.to_json(field.name)))
    return F.coalesce(F.sum(row_bytes), F.lit(0))


def join_skewed(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join so that skewed partitions can be split even if the next step groups or joins by `keys`.

    Adaptive execution does not split a skewed partition if that would add a shuffle for the next
    step. Adding a hash as an extra join key makes that shuffle necessary either way.
    """
    rows, lookup = (
        side.withColumn("_hash", F.xxhash64(*keys)) for side in (rows, lookup)
    )
    return rows.join(lookup, ["_hash", *keys], how).drop("_hash")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` with null-safe equality, keeping the left side's key columns."""
    right_names = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key))
        for key, right_key in right_names.items()
    ]
    return left.join(right.withColumnsRenamed(right_names), conditions, how).drop(
        *right_names.values()
    )
