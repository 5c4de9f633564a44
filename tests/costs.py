"""Spark task metric collection and synthetic reports for performance tests."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.operators.evaluation import materialize


@contextmanager
def costs(spark: SparkSession) -> Iterator[Counter]:
    """Measure shuffled rows, bytes written and peak task memory for jobs run inside the block.

    `held_rows` is the maximum number of rows that a scan task grouped or sorted before a shuffle.
    """
    jvm_context = spark.sparkContext._jsc.sc()
    store = jvm_context.statusStore()
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def get_last_job_id() -> int:
        jvm_context.listenerBus().waitUntilEmpty()
        jobs = store.jobsList(None)
        return -1 if jobs.isEmpty() else jobs.head().jobId()

    first_job_id = get_last_job_id() + 1
    stats = Counter()
    yield stats
    jobs = [store.job(job_id) for job_id in range(first_job_id, get_last_job_id() + 1)]
    for stage_id in {stage_id for job in jobs for stage_id in as_java(job.stageIds())}:
        # Spark quickly evicts skipped stages from the status store.
        if not spark.sparkContext.statusTracker().getStageInfo(stage_id):
            continue
        stage = store.lastStageAttempt(stage_id)
        stats["shuffled_rows"] += stage.shuffleWriteRecords()
        stats["bytes"] += stage.shuffleWriteBytes() + stage.outputBytes()
        for task in as_java(store.taskList(stage_id, stage.attemptId(), 1000)):
            if task.taskMetrics().isDefined():
                metrics = task.taskMetrics().get()
                stats["task_memory"] = max(
                    stats["task_memory"], metrics.peakExecutionMemory()
                )
                rows_read = metrics.shuffleReadMetrics().recordsRead()
                stats["task_rows"] = max(stats["task_rows"], rows_read)
                if (
                    metrics.peakExecutionMemory()
                    and metrics.inputMetrics().recordsRead()
                ):
                    rows_written = metrics.shuffleWriteMetrics().recordsWritten()
                    stats["held_rows"] = max(stats["held_rows"], rows_written)


def generate_city_reports(
    spark: SparkSession, num_rows: int, days: int = 30
) -> DataFrame:
    """Generate distinct reports uniformly distributed over one city and `days` days."""

    def uniform(seed: int) -> Column:
        return F.pmod(F.xxhash64("id", F.lit(seed)), 10**6) / 10**6

    def make_point(seed: int) -> Column:
        return F.format_string(
            "POINT (%.5f %.5f)", 14 + uniform(seed) / 5, 50 + uniform(seed + 1) / 5
        )

    event_time = F.timestamp_seconds(
        1_580_000_000 + F.floor(uniform(0) * days * 86_400)
    )
    reports = spark.range(num_rows, numPartitions=1).select(
        F.lit("North").alias("region"),
        make_point(1).alias("origin_coord"),
        make_point(3).alias("destination_coord"),
        event_time.cast("string").alias("datetime"),
        F.lit("app").alias("feed"),
        F.lit("a.csv").alias("source_file"),
        event_time.alias("landed_at"),
    )
    return materialize(reports)
