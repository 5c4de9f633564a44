"""Deliveries: reports that arrive after the initial load, new file versions, and withdrawals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.operators.joins import materialize_lookup


def exclude_withdrawals(deliveries: DataFrame) -> DataFrame:
    """Return the trip reports, filtering out the tombstone rows that withdraw a file."""
    return deliveries.filter(~F.col("withdrawn")).drop("withdrawn")


def as_deliveries(df: DataFrame) -> DataFrame:
    """Add a `withdrawn` column set to false, unless the column already exists."""
    return df if "withdrawn" in df.columns else df.withColumn("withdrawn", F.lit(False))


def get_current_versions(deliveries: DataFrame) -> DataFrame:
    """Return `source_file` and `landed_at` of each file's latest version.

    Files withdrawn at their latest `landed_at` are excluded.
    """
    files = deliveries.groupBy("source_file").agg(
        F.max("landed_at").alias("landed_at"),
        F.max(F.when(F.col("withdrawn"), F.col("landed_at"))).alias("withdrawn_at"),
    )
    return files.filter(~F.equal_null("landed_at", "withdrawn_at")).drop("withdrawn_at")


def get_current_reports(reports: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the reports in each file's latest version, across the initial and later loads."""
    all_deliveries = as_deliveries(reports).unionByName(
        deliveries, allowMissingColumns=True
    )
    versions = materialize_lookup(get_current_versions(all_deliveries))
    return all_deliveries.join(versions, versions.columns, "left_semi").select(
        reports.columns
    )


def split_by_arrival(df: DataFrame, batch_count: int) -> list[DataFrame]:
    """Split a backlog into batches that cover equal intervals of `landed_at`, oldest first."""
    arrival_micros = F.unix_micros("landed_at")
    min_micros, max_micros = df.agg(
        F.zeroifnull(F.min(arrival_micros)), F.zeroifnull(F.max(arrival_micros))
    ).first()
    interval = (max_micros - min_micros) // batch_count + 1
    boundaries = [
        F.timestamp_micros(F.lit(min_micros + index * interval))
        for index in range(batch_count + 1)
    ]
    return [
        df.filter((F.col("landed_at") >= start) & (F.col("landed_at") < end))
        for start, end in zip(boundaries, boundaries[1:])
    ]
