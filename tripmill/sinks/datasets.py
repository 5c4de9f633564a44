"""Writers for plain Parquet datasets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter

from tripmill.schema import quoted
from tripmill.storage import PARQUET_OPTIONS


def replace_dataset(
    frame: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite an entire dataset and return it read back from storage."""
    _overwrite(frame.write, path, partition_by, "static")
    stored = frame.sparkSession.read.schema(frame.schema).parquet(path)
    return stored.select(*map(quoted, frame.columns))


def replace_partitions(
    frame: DataFrame,
    path: str,
    partition_by: Sequence[str],
    rows_per_file: int | None = None,
) -> None:
    """Overwrite only the partitions present in the DataFrame (dynamic partition overwrite)."""
    options = {"maxRecordsPerFile": rows_per_file} if rows_per_file else {}
    _overwrite(frame.write.options(**options), path, partition_by, "dynamic")


def _overwrite(
    writer: DataFrameWriter, path: str, partition_by: Sequence[str], overwrite_mode: str
) -> None:
    writer = writer.mode("overwrite").option("partitionOverwriteMode", overwrite_mode)
    writer.options(**PARQUET_OPTIONS).partitionBy(*partition_by).parquet(path)
