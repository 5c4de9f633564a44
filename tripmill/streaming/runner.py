"""Shared source and sinks for the streaming jobs.

No job uses a watermark: it would drop reports that arrive months late, and clocks that are decades
off would advance it too far. State therefore grows without bound, and is stored on disk in RocksDB
unless the session configures another state store provider.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tripmill.schema import REPORT_SCHEMA
from tripmill.session import session_defaults
from tripmill.sinks.stores import Store, Table
from tripmill.sources.tables import UNLIMITED_FILE_AGE_OPTIONS

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class StreamSettings:
    """Output path, checkpoint location and trigger interval for a streaming job.

    With an `interval` such as "1 minute", the job runs until stopped. Without one, it processes all
    available data and terminates. In both cases, the next run resumes from the checkpoint.
    """

    output: str
    checkpoint: str
    interval: str | None = None


def read_report_stream(
    spark: SparkSession, path: str, max_files: int | None = None
) -> DataFrame:
    """Stream Parquet report files from a folder, reading up to `max_files` per batch."""
    reader = spark.readStream.schema(REPORT_SCHEMA).options(
        **UNLIMITED_FILE_AGE_OPTIONS
    )
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def append_to_dataset(
    df: DataFrame, settings: StreamSettings, partition_by: Sequence[str] = ()
) -> StreamingQuery:
    """Append a stream to a Parquet dataset exactly once."""
    writer = df.writeStream.format("parquet").option("path", settings.output)
    return _start_query(df.sparkSession, writer.partitionBy(*partition_by), settings)


def upsert_into_table(
    df: DataFrame, settings: StreamSettings, table: Table
) -> StreamingQuery:
    """Upsert a streaming aggregate into a table, writing only the changed rows in each batch."""

    def upsert_batch(batch_df: DataFrame) -> None:
        with Store(batch_df.sparkSession, settings.output, table).load() as load:
            load.upsert(table, batch_df)

    return apply_updates(df, settings, upsert_batch)


def apply_updates(
    df: DataFrame, settings: StreamSettings, process_batch: Callable[[DataFrame], None]
) -> StreamingQuery:
    """Pass each batch's new or changed rows to `process_batch`, which must be idempotent."""
    return apply_batches(df, settings, lambda batch_df, _: process_batch(batch_df))


def apply_batches(
    df: DataFrame,
    settings: StreamSettings,
    process_batch: Callable[[DataFrame, int], None],
) -> StreamingQuery:
    """Like `apply_updates`, but also pass the batch ID. A replayed batch keeps the same ID."""
    writer = df.writeStream.outputMode("update").foreachBatch(process_batch)
    return _start_query(df.sparkSession, writer, settings)


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, settings: StreamSettings
) -> StreamingQuery:
    trigger = (
        {"processingTime": settings.interval}
        if settings.interval
        else {"availableNow": True}
    )
    # A query copies the session config on start, so the defaults can be reverted immediately.
    with session_defaults(spark, _state_store_defaults(settings)):
        return (
            writer.option("checkpointLocation", settings.checkpoint)
            .trigger(**trigger)
            .start()
        )


def _state_store_defaults(settings: StreamSettings) -> dict[str, str | bool]:
    # Changelog checkpointing makes frequent commits cheap. However, an availableNow job terminates
    # before the changelogs are compacted into a snapshot, so every restart would replay them all.
    return {
        f"{_STATE_STORE_PREFIX}.providerClass": _ROCKSDB_PROVIDER,
        f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": settings.interval
        is not None,
        f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": False,
    }
