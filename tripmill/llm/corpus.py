"""Shared Spark helpers for the operators: input selection, training samples and broadcasts."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# A single text may use at most 1 / _MIN_TEXTS of a training sample's byte budget.
_MIN_TEXTS = 16


def select_texts(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select the id and text columns as `id` (long) and `text` (string)."""
    return documents.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(text_col).cast("string").alias("text"),
    )


def sample_by_hash(df: DataFrame, max_rows: int) -> DataFrame:
    """Return a deterministic sample of up to `max_rows` distinct rows, chosen by a hash of `id`."""
    distinct_df = df.filter(F.col("id").isNotNull()).distinct()
    return distinct_df.orderBy(F.xxhash64("id"), *df.columns).limit(max_rows)


def with_sample_texts(
    sample_df: DataFrame, texts_df: DataFrame, max_bytes: int
) -> DataFrame:
    """Join `text` onto rows from `sample_by_hash`, keeping up to `max_bytes` in a fixed order.

    Only ids are ranked, so the corpus is not shuffled. Duplicate ids use the lexicographically
    smallest text. Null texts and texts over the per-text size limit are excluded.
    """
    text_bytes = F.octet_length("text")
    eligible_df = texts_df.join(F.broadcast(sample_df), "id").filter(
        text_bytes <= max_bytes // _MIN_TEXTS
    )
    sort_keys = [F.xxhash64("id", F.lit("order")), *sample_df.columns]
    return (
        eligible_df.groupBy(*sample_df.columns)
        .agg(F.min("text").alias("text"))
        .withColumn("bytes_so_far", F.sum(text_bytes).over(Window.orderBy(*sort_keys)))
        .filter(F.col("bytes_so_far") <= max_bytes)
        .drop("bytes_so_far")
    )


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a bounded-size model with its code, so executors don't need it installed."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


class _PickleByValue:
    """Unpickles as the wrapped object. A plain broadcast would pickle its class by reference."""

    def __init__(self, model: object):
        self._pickled = cloudpickle.dumps(model)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)
