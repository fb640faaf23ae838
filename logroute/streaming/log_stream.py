"""The log job as one checkpointed Structured Streaming query.

raw messages → parse and validate → remember seqs and devices' first claims in keyed state
→ per micro-batch: drop re-deliveries, correct the flags → one array of output messages per
row → one idempotent write.

Every micro-batch writes all its outputs (the three topics, the quarantine and
the devices whose first claim it saw) in one Spark job into
``<out>/batch=<id>/topic=<name>/``.  A replayed batch rewrites exactly its own
partitions, so readers see each message once; the checkpoint folder holds the read
position and the state.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logroute.operators import logs as L
from logroute.session import path_exists, start_stream
from logroute.sources import topics
from logroute.streaming.memory import each_batch, with_memory

QUARANTINE = "log_rejects"
DEVICES = "_devices"

SERVICE_TRIGGER = {"processingTime": "10 seconds"}

OUTPUT_COLUMNS = (
    "topic", "seq", "pos", "mid", "is_new", "page_id", "value",
    "received_at", "reason", "ts", "day", "is_new_in", "first_day",
)


NEW_VISITOR_CLAIM = "reason IS NULL AND is_new_in = '1'"


def parsed_messages(
    raw_stream: DataFrame, tz: str = "UTC", copies: bool = True, saved: str | None = None, columns: Sequence[str] = ("*",)
) -> DataFrame:
    """The parsed and checked messages of a stream, or only some ``columns`` of them, with
    what it remembers about them."""
    return with_memory(L.parse_app_log(raw_stream, tz).select(*columns), NEW_VISITOR_CLAIM, copies, saved)


def corrected_batches(write: Callable[[DataFrame, DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that corrects the flags of ``parsed_messages``.

    ``write`` gets all messages of the batch with ``is_new`` (NULL for rejected ones), the
    devices whose first claim is in it (``mid, first_seq, first_day``) and its number.
    """

    def process(messages: DataFrame, devices: DataFrame, batch_id: int) -> None:
        # Only a claim can change, so all other messages pass by in one step.
        claimed = L.correct_flags(messages.where(NEW_VISITOR_CLAIM), devices).drop("first_day")
        others = messages.where(~F.coalesce(F.expr(NEW_VISITOR_CLAIM), F.lit(False)))
        others = others.withColumn("is_new", F.when(F.col("reason").isNull(), F.col("is_new_in")))
        write(claimed.unionByName(others), devices.where("new").drop("new"), batch_id)

    return each_batch(process)


def _msg(topic: Column, pos: Column, page_id: Column, value: Column, reason: Column) -> Column:
    return F.struct(
        topic.alias("topic"), pos.cast("int").alias("pos"), page_id.alias("page_id"),
        value.alias("value"), reason.alias("reason"),
    )


def messages(corrected: DataFrame) -> DataFrame:
    """All output rows of corrected and rejected messages, built as one array per row and inlined."""
    payload = L.with_payload(corrected)
    null_s = F.lit(None).cast("string")
    null_i = F.lit(None).cast("int")
    main = _msg(
        F.when(F.col("is_start"), F.lit(L.START_TOPIC)).otherwise(F.lit(L.PAGE_TOPIC)),
        null_i,
        F.when(F.col("is_start"), null_s).otherwise(F.col("page_id")),
        F.col("out_value"),
        null_s,
    )
    shows = F.transform(
        L.display_messages(F.col("doc"), F.col("page_id")),
        lambda m: _msg(F.lit(L.DISPLAY_TOPIC), m["pos"], F.col("page_id"), m["value"], null_s),
    )
    has_shows = ~F.col("is_start") & F.coalesce(F.col("n_displays") > 0, F.lit(False))
    accepted = F.when(has_shows, F.concat(F.array(main), shows)).otherwise(F.array(main))
    reject = F.array(_msg(F.lit(QUARANTINE), null_i, null_s, F.col("value"), F.col("reason")))
    out = F.when(F.col("reason").isNotNull(), reject).otherwise(accepted)
    return payload.select("seq", "mid", "is_new", "received_at", "ts", "day", "is_new_in", F.inline(out))


def device_rows(first_claims: DataFrame) -> DataFrame:
    """One output row for every device whose first claim has come."""
    return first_claims.select(
        F.lit(DEVICES).alias("topic"), "mid", F.col("first_seq").alias("seq"), F.col("first_day").alias("day"), "first_day"
    )


def write_batch(out: str, kafka: dict | None = None):
    """Writes a corrected batch: one job, partitions of this batch only.

    With ``kafka`` (``{"kafka.bootstrap.servers": ...}`` and other producer
    options) the batch's topic messages are also published, unkeyed, to Kafka
    topics named like the folders, after the folder write; Kafka delivery is
    at least once, the folders remain the exactly-once record.
    """

    def write(batch: DataFrame, first_claims: DataFrame, batch_id: int) -> None:
        rows = messages(batch).unionByName(device_rows(first_claims), allowMissingColumns=True)
        rows = rows.select(*OUTPUT_COLUMNS, F.lit(batch_id).alias("batch"))
        (
            rows.sortWithinPartitions("batch", "topic", "seq")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch", "topic")
            .parquet(out)
        )
        if kafka:
            published = read_outputs(batch.sparkSession, out).filter(
                (F.col("batch") == batch_id) & F.col("topic").isin(L.START_TOPIC, L.PAGE_TOPIC, L.DISPLAY_TOPIC)
            )
            topics.write_kafka_topics(published, kafka)

    return write


def start_log_job(
    raw_stream: DataFrame,
    out: str,
    checkpoint: str,
    tz: str = "UTC",
    trigger: dict | None = None,
    query_name: str | None = None,
    kafka: dict | None = None,
    saved: str | None = None,
    after: int | None = None,
    copies: bool = True,
) -> StreamingQuery:
    """Start the log job over ``raw_stream``; ``trigger`` defaults to every 10 s.

    To go on from a batch run, name the folder of its first claims (``mid, first_seq,
    first_day``) as ``saved`` and the last ``seq`` it covered as ``after``: copies of
    messages up to there may still arrive and are left out.  Pass ``copies=False`` for a
    Kafka topic, whose messages have a ``seq`` of their own even when they repeat.
    """
    if after is not None:
        raw_stream = raw_stream.where(F.col("seq") > after)
    batches = corrected_batches(write_batch(out, kafka))
    parsed = parsed_messages(raw_stream, tz, copies, saved)
    writer = parsed.writeStream.foreachBatch(batches).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or SERVICE_TRIGGER))
    if query_name:
        writer = writer.queryName(query_name)
    return start_stream(raw_stream.sparkSession, writer)


# Stored layout of the job's outputs; ``batch`` and ``topic`` are folder partitions.
OUTPUT_SCHEMA = (
    "seq BIGINT, pos INT, mid STRING, is_new STRING, page_id STRING, value STRING, received_at TIMESTAMP, "
    "reason STRING, ts BIGINT, day STRING, is_new_in STRING, first_day STRING, batch INT, topic STRING"
)


def read_outputs(spark: SparkSession, out: str) -> DataFrame:
    """Everything the job stored under ``out`` (empty when no batch wrote rows)."""
    return spark.read.schema(OUTPUT_SCHEMA).parquet(out)


def read_topics(spark: SparkSession, out: str) -> DataFrame:
    """The three topics' messages written so far."""
    df = read_outputs(spark, out)
    return df.filter(F.col("topic").isin(L.START_TOPIC, L.PAGE_TOPIC, L.DISPLAY_TOPIC)).select(
        "topic", "seq", "pos", "mid", "is_new", "page_id", "value"
    )


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    df = read_outputs(spark, out)
    return df.filter(F.col("topic") == QUARANTINE).select("seq", "received_at", "reason", "value")


def read_flags(spark: SparkSession, out: str) -> DataFrame:
    """The corrected flag of every accepted record, with its device's first claim day."""
    df = read_outputs(spark, out)
    records = df.filter(F.col("topic").isin(L.START_TOPIC, L.PAGE_TOPIC))
    devices = df.filter(F.col("topic") == DEVICES).select("mid", F.col("first_day").alias("_fd"))
    return records.join(devices, "mid", "left").select(
        "seq", "mid", "ts", "day", "is_new_in", F.col("_fd").alias("first_day"), "is_new"
    )


# ---------------------------------------------------------------- live dashboard


COUNTS_SCHEMA = "day STRING, new_devices BIGINT, new_records BIGINT, batch BIGINT"


def daily_counts_batch(root: str):
    """Adds one corrected batch's new-visitor counts to the stored ones.

    New devices count on their first claim day, new records on their event day.  A replayed
    batch rewrites its own counts.
    """

    def write(batch: DataFrame, first_claims: DataFrame, batch_id: int) -> None:
        none = F.lit(0).cast("bigint")
        devices = first_claims.groupBy(F.col("first_day").alias("day")).agg(F.count(F.lit(1)).alias("new_devices"))
        records = batch.where("is_new = '1'").groupBy("day").agg(F.count(F.lit(1)).alias("new_records"))
        counts = devices.withColumn("new_records", none).unionByName(records.withColumn("new_devices", none))
        counts.coalesce(1).write.mode("overwrite").parquet(f"{root}/batch={batch_id}")

    return write


def start_daily_new_visitors(
    raw_stream: DataFrame, root: str, checkpoint: str, tz: str = "UTC", trigger: dict | None = None
) -> StreamingQuery:
    batches = corrected_batches(daily_counts_batch(root))
    # Counting needs no text, so none is shuffled.
    parsed = parsed_messages(raw_stream, tz, columns=["seq", "mid", "day", "is_new_in", "reason"])
    writer = parsed.writeStream.foreachBatch(batches).option("checkpointLocation", checkpoint)
    return start_stream(raw_stream.sparkSession, writer.trigger(**(trigger or SERVICE_TRIGGER)))


def read_daily_new_visitors(spark: SparkSession, root: str) -> DataFrame:
    """The per-day counts as of the last batch."""
    if not path_exists(spark, root):
        return spark.createDataFrame([], COUNTS_SCHEMA).drop("batch")
    counts = spark.read.schema(COUNTS_SCHEMA).parquet(root).groupBy("day")
    return counts.agg(F.sum("new_devices").alias("new_devices"), F.sum("new_records").alias("new_records")).where("new_records > 0")
