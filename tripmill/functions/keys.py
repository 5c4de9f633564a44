"""Null-safe sort keys and hashes over multiple columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmill.schema import quoted


def nulls_last_key(*columns: str) -> Column:
    """Build a struct sort key that orders by each column in turn, nulls last.

    `F.min` of this key selects a group's first row with a regular aggregate, which Spark partially
    aggregates before the shuffle. The struct's fields keep the original column names.
    """
    fields = []
    for position, name in enumerate(columns):
        column = F.col(quoted(name))
        fields += [column.isNull().alias(f"_null_{position}"), column]
    return F.struct(*fields)


def fingerprint(*columns: str, seed: int = 0) -> Column:
    """Hash columns to 64 bits. Unlike plain `xxhash64`, the hash depends on which columns are null."""
    return F.xxhash64(F.lit(seed), nulls_last_key(*columns))


def set_checksum(*columns: str) -> Column:
    """Compute an order-independent 128-bit checksum over a group of distinct rows."""
    halves = [
        F.bit_xor(fingerprint(*columns, seed=seed)).alias(f"half_{seed}")
        for seed in (1, 2)
    ]
    return F.struct(*halves)
