"""Archive of raw reports, partitioned by landing month, with daily appends and compaction.

Concurrent writers are not supported.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmill.functions.times import utc_date
from tripmill.operators.evaluation import compute_metrics
from tripmill.operators.joins import materialize_lookup
from tripmill.schema import REPORT_COLUMNS, REPORT_SCHEMA
from tripmill.sinks.datasets import replace_partitions
from tripmill.sources.tables import read_if_present
from tripmill.storage import Location, RunFolder

_COMPACTION_DIR = "_compaction"


def append_reports(reports: DataFrame, path: str) -> None:
    """Append reports to the archive as new files in their `landed_month` partitions."""
    _resume_interrupted_compactions(reports.sparkSession, path)
    month = F.trunc(utc_date("landed_at"), "month").alias("landed_month")
    reports.select(*REPORT_COLUMNS, month).write.parquet(path, "append", "landed_month")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Return all archived reports with their `landed_month`."""
    return read_if_present(spark, path, f"{REPORT_SCHEMA}, landed_month date")


def describe_months(spark: SparkSession, path: str) -> DataFrame:
    """Return `month_files`, `month_rows` and the row count of the `largest_file` per month."""
    reports = read_archive(spark, path).withColumn("file", F.input_file_name())
    return (
        reports.groupBy("landed_month", "file")
        .count()
        .groupBy("landed_month")
        .agg(
            F.count("*").cast("int").alias("month_files"),
            F.sum("count").alias("month_rows"),
            F.max("count").alias("largest_file"),
        )
    )


def compact(spark: SparkSession, path: str, rows_per_file: int = 1_000_000) -> None:
    """Rewrite monthly partitions that have an oversized file or at least twice the files needed.

    Overwriting a partition is not atomic, so the rows are staged first. If the run is interrupted,
    the next writer resumes from the staged copy, which then stays in `_compaction` marked as done.
    """
    _resume_interrupted_compactions(spark, path)
    months_to_compact = materialize_lookup(
        describe_months(spark, path)
        .withColumn("needed", F.ceil(F.col("month_rows") / rows_per_file))
        .filter(
            F.expr("month_files >= 2 * needed")
            | (F.col("largest_file") > rows_per_file)
        )
        .withColumn(
            "parts_so_far", F.sum("needed").over(Window.orderBy("landed_month"))
        )
    )
    if months_to_compact.isEmpty():
        return
    position_hash = F.xxhash64("_metadata.file_name", "_metadata.row_index")
    reports = (
        read_archive(spark, path)
        .withColumn("place", position_hash)
        .join(months_to_compact, "landed_month")
    )
    staging = RunFolder(spark, f"{path}/{_COMPACTION_DIR}", f"copy-{rows_per_file}")
    partition_id = (F.col("parts_so_far") - 1 - F.pmod("place", "needed")).alias("part")
    reports.select(*REPORT_COLUMNS, "landed_month", partition_id).write.parquet(
        f"{staging.path}/rows"
    )
    Location(spark, f"{staging.path}/complete").make_empty_file()
    _replace_months(spark, path, staging.name)
    staging.remove()


def _resume_interrupted_compactions(spark: SparkSession, path: str) -> None:
    for name in Location(spark, f"{path}/{_COMPACTION_DIR}").names("copy-*"):
        if Location(spark, f"{path}/{_COMPACTION_DIR}/{name}").names(
            "{complete,done}"
        ) == ["complete"]:
            _replace_months(spark, path, name)


def _replace_months(spark: SparkSession, path: str, copy_name: str) -> None:
    """Overwrite months from the staged copy, with about one file's rows per task at any scale.

    Of a month's n tasks, all but one may roll over into an extra file, giving fewer than 2n files.
    """
    folder = f"{path}/{_COMPACTION_DIR}/{copy_name}"
    rows_per_file = int(copy_name.split("-")[1])
    staged = spark.read.parquet(f"{folder}/rows")
    num_partitions = compute_metrics(staged, last=F.max("part"))["last"] + 1
    repartitioned = staged.repartitionById(
        num_partitions, F.col("part").cast("int")
    ).drop("part")
    replace_partitions(repartitioned, path, ["landed_month"], rows_per_file)
    Location(spark, f"{folder}/done").make_empty_file()
