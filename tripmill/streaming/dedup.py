"""Deduplication for skewed streams, where one hot key may dominate every batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tripmill.operators.dedup import deduplicate_within_batches


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit one row per distinct key over the lifetime of the stream.

    On a stream, `dropDuplicates` shuffles every duplicate to the task that holds its key's state.
    To limit skew, each task deduplicates its rows locally before the shuffle.
    """
    return deduplicate_within_batches(stream, keys).dropDuplicates(list(keys))
