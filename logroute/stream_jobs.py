"""The streaming jobs over stored raw tables, one function ``(spark, folder)`` each.

A table's messages are landed in a topic folder part by part, in arrival order, and after
each part the job runs until it has taken what is new.  Every run goes on from the
checkpoint of the one before, as a scheduled job does.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logroute import session
from logroute.operators import logs as L
from logroute.operators import rules as RU
from logroute.sources import archive, topics
from logroute.sources import raw as R
from logroute.streaming import cdc_stream, ingest, log_stream, order_stream

ONCE = {"availableNow": True}
PARTS = 2
# Landed files stay small, so that a batch is read by many tasks of like size.
FILE_MESSAGES = 50_000


def _work_folder(spark: SparkSession, name: str) -> str:
    session.configure(spark)
    return session.run_folder(spark, name)


def _run_in_parts(
    raw: DataFrame, work: str, start: Callable[[DataFrame], StreamingQuery], starting: str = "earliest", parts: int = PARTS
) -> None:
    """Lands ``raw`` under ``work`` and runs a job after each part.  From the latest message
    on there is nothing to read, so then all is landed before the only run."""
    spark = raw.sparkSession
    parts = 1 if starting == "latest" else parts
    cuts = raw.agg(F.percentile_approx("seq", F.array(*[F.lit(i / parts) for i in range(1, parts + 1)]))).first()[0] or [0]
    lower = None
    for cut in [*cuts[:-1], None]:
        part = raw if lower is None else raw.where(F.col("seq") > lower)
        part = part if cut is None else part.where(F.col("seq") <= cut)
        part.write.mode("append").option("maxRecordsPerFile", FILE_MESSAGES).parquet(f"{work}/landed")
        source = topics.folder_source(spark, f"{work}/landed", starting, checkpoint=f"{work}/checkpoint")
        start(source).awaitTermination()
        lower = cut


def _log_job(spark: SparkSession, folder: str, name: str, tz: str, starting: str = "earliest") -> str:
    work = _work_folder(spark, name)
    job = partial(log_stream.start_log_job, out=f"{work}/out", checkpoint=f"{work}/checkpoint", tz=tz, trigger=ONCE)
    _run_in_parts(R.read_raw(spark, folder, R.APP_LOG), work, job, starting)
    return f"{work}/out"


def log_job_stream(spark: SparkSession, folder: str, tz: str = "UTC", start: str = "earliest") -> DataFrame:
    """The messages of the three log topics."""
    return log_stream.read_topics(spark, _log_job(spark, folder, "log_job_stream", tz, start))


def visitor_flag_stream(spark: SparkSession, folder: str, tz: str = "UTC") -> DataFrame:
    """The corrected new-visitor flag of every accepted record."""
    return log_stream.read_flags(spark, _log_job(spark, folder, "visitor_flag_stream", tz))


def daily_new_visitors_stream(spark: SparkSession, folder: str, tz: str = "UTC") -> DataFrame:
    """New devices and their records per day."""
    work = _work_folder(spark, "daily_new_visitors_stream")
    job = partial(
        log_stream.start_daily_new_visitors, root=f"{work}/counts", checkpoint=f"{work}/checkpoint", tz=tz, trigger=ONCE
    )
    _run_in_parts(R.read_raw(spark, folder, R.APP_LOG), work, job)
    return log_stream.read_daily_new_visitors(spark, f"{work}/counts")


def visitor_state_handover(spark: SparkSession, folder: str, cut: int | None = None, tz: str = "UTC") -> DataFrame:
    """Corrected flags in batch up to the message ``cut`` (default: the middle one), then as
    a stream that goes on from the devices' stored first claims."""
    work = _work_folder(spark, "visitor_state_handover")
    raw = R.read_raw(spark, folder, R.APP_LOG)
    if cut is None:
        cut = raw.agg(F.percentile_approx("seq", 0.5)).first()[0]
    # Parsed once, without the text, for the first claims and for the flags.
    records = L.log_records(raw.where(F.col("seq") <= cut), tz, ["mid", "ts", "day", "is_new_in"])
    L.accepted(records).write.parquet(f"{work}/accepted")
    accepted = spark.read.parquet(f"{work}/accepted")
    L.first_visit_days(accepted).select("mid", "first_seq", "first_day").write.parquet(f"{work}/saved")
    saved = spark.read.parquet(f"{work}/saved")
    columns = ["seq", "mid", "ts", "day", "is_new_in", "is_new"]
    before = L.correct_flags(accepted, saved).select(columns)

    job = partial(
        log_stream.start_log_job,
        out=f"{work}/out", checkpoint=f"{work}/checkpoint", tz=tz, trigger=ONCE, saved=f"{work}/saved", after=cut,
    )
    _run_in_parts(raw, work, job)
    after = log_stream.read_flags(spark, f"{work}/out")
    devices = saved.select("mid", "first_day").union(after.where("first_day IS NOT NULL").select("mid", "first_day")).distinct()
    return before.union(after.select(columns)).join(devices, "mid", "left").select(
        "seq", "mid", "ts", "day", "is_new_in", "first_day", "is_new"
    )


def _ingest(spark: SparkSession, folder: str, name: str) -> str:
    work = _work_folder(spark, name)
    job = partial(
        ingest.start_ingest,
        archive_root=f"{work}/archive", topic_root=f"{work}/topic", checkpoint=f"{work}/checkpoint", trigger=ONCE,
    )
    _run_in_parts(R.read_raw(spark, folder, R.APP_LOG), work, job)
    return work


def raw_log_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Collected lines as published to the raw log topic."""
    return ingest.read_published(spark, f"{_ingest(spark, folder, 'raw_log_ingest')}/topic")


def raw_topic_restore(spark: SparkSession, folder: str, first: str | None = None, last: str | None = None) -> DataFrame:
    """The collector's archive, published to the raw log topic again."""
    work = _ingest(spark, folder, "raw_topic_restore")
    return archive.restore_topic(spark, f"{work}/archive", f"{work}/restored", first, last)


def topic_source(spark: SparkSession, folder: str, start: str = "latest") -> DataFrame:
    """The messages that a stream reads from the raw log topic from ``start`` on."""
    work = _work_folder(spark, "topic_source")

    def copy(source: DataFrame) -> StreamingQuery:
        writer = source.writeStream.format("parquet").option("checkpointLocation", f"{work}/checkpoint")
        return writer.trigger(**ONCE).start(f"{work}/out")

    _run_in_parts(R.read_raw(spark, folder, R.APP_LOG), work, copy, start)
    return spark.read.schema(R.RAW_SCHEMA).parquet(f"{work}/out")


def _rules_of(spark: SparkSession, folder: str) -> Callable[[], DataFrame]:
    return lambda: R.read_table(spark, folder, R.RULES).select(*RU.RULE_COLUMNS)


def _change_job(spark: SparkSession, folder: str, name: str) -> str:
    work = _work_folder(spark, name)
    job = partial(
        cdc_stream.start_cdc_job, rules_reader=_rules_of(spark, folder), root=f"{work}/out", checkpoint=f"{work}/checkpoint", trigger=ONCE
    )
    _run_in_parts(R.read_raw(spark, folder, R.DB_CHANGES), work, job)
    return work


def cdc_job_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The decision about every change record; facts are in their topics and the current
    dimension rows in their tables."""
    work = _change_job(spark, folder, "cdc_job_stream")
    last = cdc_stream.last_batch(spark, f"{work}/checkpoint")
    cdc_stream.fill_tables(spark, f"{work}/out", last, session.database_of(work))
    return cdc_stream.read_decisions(spark, f"{work}/out")


def dim_snapshot_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The current rows of all dimensions."""
    work = _change_job(spark, folder, "dim_snapshot_stream")
    return cdc_stream.read_dimensions(spark, f"{work}/out", cdc_stream.last_batch(spark, f"{work}/checkpoint"))


def order_wide_job(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines with their order, user, province, sku and trademark, stored for later jobs."""
    work = _work_folder(spark, "order_wide_job")

    def both(source: DataFrame) -> StreamingQuery:
        order_stream.start_order_facts(
            source, _rules_of(spark, folder), f"{work}/out", f"{work}/checkpoint", ONCE
        ).awaitTermination()
        return order_stream.start_order_lines(spark, f"{work}/out", f"{work}/lines_checkpoint", ONCE)

    _run_in_parts(R.read_raw(spark, folder, R.DB_CHANGES), work, both)
    return order_stream.read_order_lines(spark, f"{work}/out")
