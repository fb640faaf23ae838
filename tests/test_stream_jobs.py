"""The streaming jobs over stored tables give what the batch jobs give."""

import datetime
import glob
import os

import pytest
from conftest import raw_frame, write_tables
from pyspark.sql import functions as F

from logroute import jobs, stream_jobs
from logroute.sources import raw as R
from logroute.sources import topics
from logroute.streaming import ingest, log_stream

ONCE = {"availableNow": True}
pytestmark = pytest.mark.usefixtures("few_partitions")


def same_rows(got, expected):
    expected = expected.select(*got.columns)
    return got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


@pytest.mark.parametrize("name, batch", [
    ("log_job_stream", jobs.log_job_batch),
    ("visitor_flag_stream", jobs.visitor_flag),
    ("daily_new_visitors_stream", jobs.daily_new_visitors),
    ("cdc_job_stream", jobs.cdc_job_batch),
    ("order_wide_job", jobs.order_wide_job),
])
def test_stream_equals_batch_on_odd_rows(spark, odd_dir, name, batch):
    assert same_rows(getattr(stream_jobs, name)(spark, odd_dir), batch(spark, odd_dir))


def test_dimension_stream_equals_batch(spark, odd_dir):
    text = F.to_json("columns").alias("columns")
    got = stream_jobs.dim_snapshot_stream(spark, odd_dir).select("sink_table", "pk", text, "last_seq")
    assert same_rows(got, jobs.dim_snapshot(spark, odd_dir).select("sink_table", "pk", text, "last_seq"))


def test_handover_at_any_message(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    expected = jobs.visitor_flag(spark, folder)
    first, last = R.read_raw(spark, folder, R.APP_LOG).agg(F.min("seq"), F.max("seq")).first()
    for cut in (first - 1, last):
        assert same_rows(stream_jobs.visitor_state_handover(spark, folder, cut), expected)


def test_handover_parses_the_batch_part_once(spark, tmp_path):
    line = '{"common": {"mid": "m", "is_new": "1"}, "ts": 1772380800000, "page": {"page_id": "p"}}'
    folder = write_tables(spark, str(tmp_path), app_log_raw=raw_frame(spark, [line] * 4))
    flags = stream_jobs.visitor_state_handover(spark, folder)
    assert not [name for name in flags.inputFiles() if "app_log_raw" in name]
    assert sorted((r.seq, r.is_new) for r in flags.collect()) == [(n, "1") for n in range(1, 5)]


def test_late_copies_give_no_new_rows(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    raw = R.read_raw(spark, folder, R.APP_LOG)
    for part in (raw, raw.orderBy("seq").limit(50)):
        part.write.mode("append").parquet(str(tmp_path / "landed"))
        source = topics.folder_source(spark, str(tmp_path / "landed"))
        log_stream.start_log_job(source, str(tmp_path / "out"), str(tmp_path / "state"), trigger=ONCE).awaitTermination()
    assert same_rows(log_stream.read_topics(spark, str(tmp_path / "out")), jobs.log_job_batch(spark, folder))
    assert same_rows(log_stream.read_quarantine(spark, str(tmp_path / "out")), jobs.log_rejects(spark, folder))


def expected_lines(raw):
    """Text lines of each receipt day in arrival order."""
    once = {r.seq: (r.received_at.astimezone(datetime.timezone.utc).strftime("%Y-%m-%d"), r.value) for r in raw.collect()}
    days = {}
    for seq in sorted(once):
        day, value = once[seq]
        days.setdefault(day, []).extend((value or "").split("\n"))
    return days


def test_archive_text_in_arrival_order(spark, data_dir, tmp_path):
    raw = R.read_raw(spark, os.path.join(data_dir, "sf0.001"), R.APP_LOG)
    kept = str(tmp_path / "archive")
    raw.write.parquet(str(tmp_path / "landed"))
    source = topics.folder_source(spark, str(tmp_path / "landed"))
    ingest.start_ingest(source, kept, str(tmp_path / "topic"), str(tmp_path / "state"), ONCE).awaitTermination()
    for day, expected in expected_lines(raw).items():
        lines = []
        for name in sorted(glob.glob(f"{kept}/dt={day}/batch=*/part-*")):
            with open(name, encoding="utf-8", newline="\n") as text:
                lines.extend(text.read().split("\n")[:-1])
        assert lines == expected


def test_restored_topic_has_every_line_in_its_place(spark, odd_dir):
    days = {}
    for r in stream_jobs.raw_topic_restore(spark, odd_dir).orderBy("dt", "line_no").collect():
        days.setdefault(r.dt, []).append(r.value)
        assert r.line_no == len(days[r.dt])
    assert days == expected_lines(R.read_raw(spark, odd_dir, R.APP_LOG))


def test_topic_source_starts_where_asked(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    assert stream_jobs.topic_source(spark, folder).count() == 0
    assert same_rows(stream_jobs.topic_source(spark, folder, "earliest"), R.read_raw(spark, folder, R.APP_LOG))
    assert stream_jobs.log_job_stream(spark, folder, start="latest").count() == 0
