"""Test state store usage of the pickup burst stream."""

from datetime import timedelta

from tests.samples import MONDAY, make_dataframe, make_report
from tripmill.streaming.bursts import read_pickup_bursts, start_pickup_bursts
from tripmill.streaming.runner import StreamSettings, read_report_stream


def test_window_counts_accumulate_across_batches_with_one_stateful_operator(
    spark, tmp_path
):
    input_dir = str(tmp_path / "inbox")
    settings = StreamSettings(str(tmp_path / "output"), str(tmp_path / "checkpoint"))
    for minutes in ((0, 19, 38), (1, 19)):
        reports = [
            make_report(time=MONDAY + timedelta(minutes=minute)) for minute in minutes
        ]
        make_dataframe(spark, reports).write.parquet(input_dir, "append")
        start_pickup_bursts(
            read_report_stream(spark, input_dir), settings
        ).awaitTermination()
    assert [
        burst.trips for burst in read_pickup_bursts(spark, settings.output).collect()
    ] == [4]
    assert len(list((tmp_path / "checkpoint/state").iterdir())) == 1
