"""Parquet readers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripmill.storage import Location

# By default, a file stream silently skips files over a week older than the newest it has seen.
# Backlog files moved into the folder keep their modification times, so the age limit is lifted.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500000d"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table `<data_dir>/<name>.parquet`, which may be a single file or a folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `trips_raw`: all reports to date, as strings, with their source file and its arrival time."""
    return read_table(spark, data_dir, "trips_raw")


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `trip_deliveries`: incremental reports, and tombstones that mark a file as `withdrawn`."""
    return read_table(spark, data_dir, "trip_deliveries")


def read_dataset(spark: SparkSession, path: str) -> DataFrame:
    """Read the `*.parquet` files of a dataset, inferring the schema."""
    return spark.read.parquet(path, pathGlobFilter="*.parquet")


def read_if_present(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a dataset with the given schema, or return an empty DataFrame if it does not exist."""
    if Location(spark, path).exists():
        return spark.read.schema(schema).parquet(path)
    return empty_dataframe(spark, schema)


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    return spark.createDataFrame([], schema).limit(0)
