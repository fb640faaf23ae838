"""Topics: unkeyed text messages, kept in Kafka or as folders.

A message has a topic and a text value and no key.  In service the topics are
Kafka topics; for backfills, tests and replays each topic is a folder
``<root>/topic=<name>/`` of Parquet files holding ``value`` and the ordering
columns (``seq``, ``pos``) beside it.  A folder write commits as a whole, so a
batch is in a topic entirely or not at all.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from logroute.session import path_exists
from logroute.sources.raw import RAW_SCHEMA

# Names of the raw topics: collected app-log lines and captured database changes.
RAW_LOG_TOPIC = "ods_base_log"
DB_TOPIC = "ods_base_db_m"


def write_folder_topics(df: DataFrame, root: str, mode: str = "overwrite", in_seq_order: bool = False) -> None:
    """Write rows with a ``topic`` column into one folder per topic under ``root``.

    Each task sorts its rows by topic and ``seq`` before writing, so it writes one
    file per topic with messages in arrival order, and a topic with most of the
    messages is still written by every task in parallel.  With ``in_seq_order``
    the rows are first range-partitioned on ``seq``, so a topic's part files,
    taken in name order, hold its messages in arrival order end to end (at the
    cost of one more shuffle of the messages).
    """
    if in_seq_order:
        df = df.repartitionByRange("seq")
    ordered = df.sortWithinPartitions("topic", "seq") if "seq" in df.columns else df
    ordered.write.mode(mode).partitionBy("topic").parquet(root)


def read_folder_topics(spark: SparkSession, root: str, names: Iterable[str] | None = None) -> DataFrame:
    """Messages of all topics under ``root`` (or only ``names``), with ``topic``."""
    # Folder names are text: a topic called 007 must not be read as the number 7.
    fields = [StructField("topic", StringType()) if f.name == "topic" else f for f in spark.read.parquet(root).schema]
    df = spark.read.schema(StructType(fields)).parquet(root)
    if names is not None:
        df = df.filter(F.col("topic").isin(list(names)))
    return df


def kafka_writer_frame(df: DataFrame) -> DataFrame:
    """The frame a Kafka sink takes: ``topic`` per row and a text ``value``, no key.

    Kafka writes are at least once.  A message's ``seq`` and ``pos`` go along as headers, as
    far as ``df`` has them, so that consumers can tell a repeat from a new message.
    """
    headers = [
        F.when(F.col(name).isNotNull(), F.struct(F.lit(name).alias("key"), F.col(name).cast("string").cast("binary").alias("value")))
        for name in ("seq", "pos")
        if name in df.columns
    ]
    message = [F.col("topic").cast("string"), F.col("value").cast("string")]
    return df.select(*message, *([F.array_compact(F.array(*headers)).alias("headers")] if headers else []))


def write_kafka_topics(df: DataFrame, kafka: dict[str, str]) -> None:
    """Batch-write ``(topic, value)`` rows to Kafka, one unkeyed message per row.

    ``kafka`` holds the sink's options, ``kafka.bootstrap.servers`` among them.
    """
    kafka_writer_frame(df).write.format("kafka").options(**kafka).save()


def message_seq() -> Column:
    """One number for a Kafka message, from its whole ``partition`` and ``offset``.

    It is unique in a topic of up to 65,536 partitions and grows with the offset, so it
    follows arrival order within a partition, and between partitions as far as they fill
    alike.
    """
    return F.col("offset").cast("bigint") * 65_536 + F.col("partition")


def kafka_source(
    spark: SparkSession,
    topic: str,
    bootstrap_servers: str,
    starting: str = "latest",
    group_prefix: str | None = None,
    **options: str,
) -> DataFrame:
    """Stream of a Kafka topic's messages as ``seq, received_at, value``.

    Extra ``options`` go to the reader, e.g. ``maxOffsetsPerTrigger`` to bound
    micro-batches.

    ``value`` is the message text; for ``seq`` see ``message_seq``.
    A restarted query resumes from its checkpoint whatever ``starting`` says.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
    )
    if group_prefix:
        reader = reader.option("groupIdPrefix", group_prefix)
    for key, value in options.items():
        reader = reader.option(key, value)
    msgs = reader.load()
    return msgs.select(message_seq().alias("seq"), F.col("timestamp").alias("received_at"), F.col("value").cast("string"))


def folder_source(
    spark: SparkSession,
    path: str,
    starting: str = "earliest",
    max_files_per_trigger: int | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Stream of raw messages landed as Parquet files under ``path``.

    Files are taken oldest first, so landing files in arrival order gives
    micro-batches cut in ``seq`` order.  With ``starting="latest"`` only messages landed
    after the query first started are read, whenever they were received: that moment is
    stored once beside the query's ``checkpoint``.  A query that has a checkpoint goes on as
    it began, whatever ``starting`` says.
    """
    if starting not in ("earliest", "latest"):
        raise ValueError(f"starting must be 'earliest' or 'latest', not {starting!r}")
    if starting == "latest" and checkpoint is None:
        raise ValueError("starting='latest' needs the query's checkpoint folder")
    reader = spark.readStream.schema(RAW_SCHEMA).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.parquet(path)
    if checkpoint is not None:
        marker = checkpoint.rstrip("/") + "_first_start"
        began = path_exists(spark, f"{checkpoint.rstrip('/')}/offsets")
        if path_exists(spark, marker) if began else starting == "latest":
            landed = F.col("_metadata.file_modification_time")
            df = df.where(landed > F.lit(_first_start(spark, marker)).cast("timestamp"))
    return df.select("seq", "received_at", "value")


def _first_start(spark: SparkSession, marker: str) -> str:
    """The query's first start time, recorded in ``marker`` on first use."""
    if not path_exists(spark, marker):
        now = spark.sql("SELECT date_format(current_timestamp(), \"yyyy-MM-dd'T'HH:mm:ss.SSSXXX\") AS value")
        now.coalesce(1).write.mode("ignore").text(marker)
    return spark.read.text(marker).first()[0]


def console_sink(df: DataFrame, label: str, checkpoint: str | None = None, trigger: dict | None = None):
    """Print a stream's rows with a ``label`` column (page, start, display, ...).

    For watching a job by eye; returns the started query.
    """
    writer = df.select(F.lit(label).alias("label"), *df.columns).writeStream.format("console").option(
        "truncate", "false"
    )
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
