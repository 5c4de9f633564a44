"""Exact medians of groups of any size."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmill.operators.evaluation import materialize_with_metrics
from tripmill.operators.joins import (
    broadcast_if_small,
    join_skewed,
    estimate_broadcast_bytes,
)

MAX_SORTED_VALUES = 50_000
_BINS = 1024


def exact_medians(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    max_sorted: int = MAX_SORTED_VALUES,
) -> DataFrame:
    """Return `keys` and the `median` of `value_column`, averaging the middle two for even counts.

    Spark's `median` collects each group in one task. This instead tracks a value range containing
    each group's median, narrows it with histograms until it has at most `max_sorted` values, and
    sorts only those. Keys must not be null, values must be finite, and `df` is scanned several
    times.
    """
    keys = list(keys)
    df = df.select(*keys, F.col(value_column).alias("value"))
    row_count = F.count("*")
    # The two middle ranks are relative to the start of the range; they are equal for odd counts.
    ranges = df.groupBy(*keys).agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        row_count.alias("size"),
        F.floor((row_count + 1) / 2).alias("lower_rank"),
        (F.floor(row_count / 2) + 1).alias("upper_rank"),
    )
    is_unresolved = F.col("low") < F.col("high")
    needs_narrowing = is_unresolved & (F.col("size") > max_sorted)
    medians = []
    while True:
        ranges, metrics = materialize_with_metrics(
            ranges,
            wide=F.count_if(needs_narrowing),
            size=estimate_broadcast_bytes(ranges),
        )
        joined = join_skewed(df, broadcast_if_small(ranges, metrics["size"]), keys)
        rows_in_range = joined.filter(
            F.col("value").between(F.col("low"), F.col("high"))
        )
        medians.append(
            ranges.filter(~is_unresolved).select(*keys, F.col("low").alias("median"))
        )
        medians.append(
            _median_by_sorting(
                rows_in_range.filter(is_unresolved & ~needs_narrowing), keys
            )
        )
        if not metrics["wide"]:
            return reduce(DataFrame.unionByName, medians)
        ranges = _narrow_ranges(rows_in_range.filter(needs_narrowing), keys)


def _median_by_sorting(rows_in_range: DataFrame, keys: list[str]) -> DataFrame:
    groups = rows_in_range.groupBy(*keys, "lower_rank", "upper_rank").agg(
        F.sort_array(F.collect_list("value")).alias("values")
    )
    lower, upper = (
        F.element_at("values", F.col(rank).cast("int"))
        for rank in ("lower_rank", "upper_rank")
    )
    return groups.select(*keys, ((lower + upper) / 2).alias("median"))


def _narrow_ranges(rows_in_range: DataFrame, keys: list[str]) -> DataFrame:
    """Narrow each range to the histogram bin that contains its middle ranks."""
    normalized_value = (F.col("value") - F.col("low")) / (F.col("high") - F.col("low"))
    bins = rows_in_range.groupBy(
        *keys, "lower_rank", "upper_rank", F.floor(normalized_value * _BINS)
    ).agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.count("*").alias("size"),
    )
    cumulative_count = F.sum("size").over(Window.partitionBy(*keys).orderBy("low"))
    preceding_count = F.col("through") - F.col("size")
    median_bins = bins.withColumn("through", cumulative_count).filter(
        (F.col("lower_rank") <= F.col("through"))
        & (F.col("upper_rank") > preceding_count)
    )
    # If the middle ranks span two bins, average the lower bin's max and the upper bin's min.
    resolved_median = F.when(F.count("*") == 2, (F.min("high") + F.max("low")) / 2)
    return median_bins.groupBy(*keys).agg(
        F.coalesce(resolved_median, F.min("low")).alias("low"),
        F.coalesce(resolved_median, F.max("high")).alias("high"),
        F.sum("size").alias("size"),
        F.max(F.col("lower_rank") - preceding_count).alias("lower_rank"),
        F.max(F.col("upper_rank") - preceding_count).alias("upper_rank"),
    )
