"""Load the curated datasets into warehouse tables."""

from pyspark.sql import DataFrame, SparkSession

from tripmill.plans.curation import curate_trips, weekly_region_counts
from tripmill.plans.etl import SUMMARY, TRIPS, Published, dataset_path
from tripmill.sinks.warehouse import Warehouse
from tripmill.sources.tables import read_dataset


def load_warehouse(
    spark: SparkSession, curated_zone: str, warehouse: Warehouse
) -> Published:
    """Replace the rows and schemas of both tables with copies of the curated datasets.

    Both datasets are opened first, so neither table is modified if one is missing.
    """
    trips = read_dataset(spark, dataset_path(curated_zone, TRIPS))
    summary = read_dataset(spark, dataset_path(curated_zone, SUMMARY))
    return Published(
        warehouse.replace_table(TRIPS, trips), warehouse.replace_table(SUMMARY, summary)
    )


def table_replace_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish only the curated trips as a catalog table."""
    return Warehouse.temporary(spark).replace_table(
        TRIPS, curate_trips(spark, data_dir)
    )


def table_replace_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish only the weekly summary as a catalog table."""
    return Warehouse.temporary(spark).replace_table(
        SUMMARY, weekly_region_counts(spark, data_dir)
    )
