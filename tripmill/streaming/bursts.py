"""Detect bursts of pickups in a grid cell, such as a crowd leaving a venue.

Without a watermark, Spark's session windows emit all sessions in every batch and sort a hot cell
in a single task. Instead, each batch counts only its new trips per cell and time slot. The slot
length equals the allowed gap, so all trips in a slot belong to the same session, and bursts are
found by merging slots. Each batch re-sessionizes only the affected (cell, month) pairs. The few
bursts that cross a month boundary are merged on read.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripmill.functions import times
from tripmill.operators.trips import filter_valid_timestamps, filter_valid_positions
from tripmill.schema import TRIP_KEY
from tripmill.sinks.stores import Store, Table
from tripmill.streaming.dedup import deduplicate_stream
from tripmill.streaming.runner import StreamSettings, apply_batches

_CELL_KEYS = ("cell_x", "cell_y")
_CELL_MONTH_KEYS = (*_CELL_KEYS, "month")
_SPAN_SCHEMA = "first_time timestamp, last_time timestamp, trips long"

# One row per slot and batch, which avoids keeping a running count in streaming state.
_SLOTS_TABLE = Table(
    "slots",
    f"cell_x int, cell_y int, slot_number long, {_SPAN_SCHEMA}, month int, batch long",
    [*_CELL_MONTH_KEYS, "slot_number", "batch"],
    bucket_by=_CELL_MONTH_KEYS,
)
# A month has a fixed number of slots, so the bursts array for each cell and month is bounded.
_BURSTS_TABLE = Table(
    "bursts",
    f"cell_x int, cell_y int, month int, bursts array<struct<{_SPAN_SCHEMA}>>",
    _CELL_MONTH_KEYS,
    bucket_by=_CELL_MONTH_KEYS,
)


@dataclass(frozen=True)
class BurstRule:
    """Burst criteria: at least `min_trips` pickups, each within `gap_minutes` of the previous."""

    gap_minutes: int = 20
    min_trips: int = 4

    def __post_init__(self):
        if self.gap_minutes <= 0 or 24 * 60 % self.gap_minutes:
            raise ValueError(
                "gap_minutes must divide a day, so that no slot spans two months"
            )


def start_pickup_bursts(
    reports: DataFrame, settings: StreamSettings, rule: BurstRule = BurstRule()
) -> StreamingQuery:
    """Update the bursts table incrementally. A late trip can create, extend or merge bursts."""
    pickups = filter_valid_positions(
        filter_valid_timestamps(
            deduplicate_stream(reports.select(*TRIP_KEY), TRIP_KEY)
        ),
        ["origin"],
    )
    return apply_batches(
        pickups,
        settings,
        lambda batch_df, batch_id: _update_bursts(
            batch_df, batch_id, settings.output, rule
        ),
    )


def read_pickup_bursts(
    spark: SparkSession, output: str, rule: BurstRule = BurstRule()
) -> DataFrame:
    """Return the bursts detected so far. `rule` must match the one used by the streaming job."""
    monthly_spans = (
        Store(spark, output, _SLOTS_TABLE, _BURSTS_TABLE)
        .read(_BURSTS_TABLE)
        .select(*_CELL_KEYS, F.inline("bursts"))
    )
    return _merge_spans(monthly_spans, rule, *_CELL_KEYS).filter(
        F.col("trips") >= rule.min_trips
    )


def _update_bursts(
    pickups: DataFrame, batch_id: int, output: str, rule: BurstRule
) -> None:
    with Store(
        pickups.sparkSession, output, _SLOTS_TABLE, _BURSTS_TABLE
    ).load() as load:
        new_slots = _aggregate_slots(pickups, rule).withColumn(
            "batch", F.lit(batch_id).cast("long")
        )
        new_slots = load.upsert(_SLOTS_TABLE, new_slots)
        existing_slots = load.look_up(_SLOTS_TABLE, new_slots).filter(
            F.col("batch") < batch_id
        )
        load.upsert(
            _BURSTS_TABLE,
            _find_monthly_bursts(new_slots.unionByName(existing_slots), rule),
        )


def _aggregate_slots(pickups: DataFrame, rule: BurstRule) -> DataFrame:
    slots = pickups.groupBy(
        *(F.col(f"origin_{name}").alias(name) for name in _CELL_KEYS),
        times.time_bucket("timestamp", rule.gap_minutes * 60).alias("slot_number"),
    ).agg(
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
        F.count("*").alias("trips"),
    )
    return slots.withColumn("month", times.month_key(F.col("first_time")))


def _find_monthly_bursts(slots: DataFrame, rule: BurstRule) -> DataFrame:
    """Collect bursts per cell and month, plus smaller sessions that may cross a month boundary."""
    gap_micros = rule.gap_minutes * times.MICROS_PER_MINUTE
    padded_start_month = times.month_key(
        F.timestamp_micros(F.unix_micros("first_time") - gap_micros)
    )
    padded_end_month = times.month_key(
        F.timestamp_micros(F.unix_micros("last_time") + gap_micros)
    )
    return (
        _merge_spans(slots, rule, *_CELL_MONTH_KEYS)
        .filter(
            (F.col("trips") >= rule.min_trips)
            | (padded_start_month != padded_end_month)
        )
        .groupBy(*_CELL_MONTH_KEYS)
        .agg(
            F.collect_list(F.struct("first_time", "last_time", "trips")).alias("bursts")
        )
    )


def _merge_spans(spans: DataFrame, rule: BurstRule, *keys: str) -> DataFrame:
    """Merge each key's time spans that overlap or are at most `rule.gap_minutes` apart."""
    ordered_window = Window.partitionBy(*keys).orderBy("first_time")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    gap_micros = times.micros_between(
        F.max("last_time").over(preceding_window), "first_time"
    )
    return (
        spans.withColumn(
            "is_new", gap_micros > rule.gap_minutes * times.MICROS_PER_MINUTE
        )
        .withColumn("chain", F.count_if("is_new").over(ordered_window))
        .groupBy(*keys, "chain")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum("trips").alias("trips"),
        )
        .drop("chain")
    )
