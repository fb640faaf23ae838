"""Collector ingest: landed raw lines → daily archive and the raw log topic.

Nothing is parsed or validated.  Each micro-batch appends its lines to the
archive under their receipt day (``dt=<day>/batch=<id>/``) and publishes them,
unchanged, to the raw topic (``batch=<id>/``); a replayed batch rewrites its own
partitions, so no line is lost or written twice across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logroute.functions.time import utc_date
from logroute.session import start_stream
from logroute.sources import archive
from logroute.sources.topics import RAW_LOG_TOPIC, write_kafka_topics
from logroute.streaming.log_stream import SERVICE_TRIGGER
from logroute.streaming.memory import each_batch, with_memory


def ingest_batch(archive_root: str, topic_root: str, kafka: dict[str, str] | None = None):
    """Archives and publishes the messages of one batch.

    With ``kafka`` (the sink's options) they also go to the Kafka topic, at least once; the
    folders hold each exactly once.
    """

    def process(messages: DataFrame, _: DataFrame, batch_id: int) -> None:
        rows = messages.select(
            F.lit(RAW_LOG_TOPIC).alias("topic"), "seq", "received_at", utc_date("received_at").alias("dt"), "value",
            F.lit(batch_id).alias("batch"),
        )
        archive.append_batch(rows, archive_root)
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch")
            .parquet(topic_root)
        )
        if kafka:
            write_kafka_topics(rows, kafka)

    return each_batch(process)


def start_ingest(
    raw_stream: DataFrame,
    archive_root: str,
    topic_root: str,
    checkpoint: str,
    trigger: dict | None = None,
    kafka: dict[str, str] | None = None,
) -> StreamingQuery:
    batches = ingest_batch(archive_root, topic_root, kafka)
    writer = with_memory(raw_stream).writeStream.foreachBatch(batches).option("checkpointLocation", checkpoint)
    return start_stream(raw_stream.sparkSession, writer.trigger(**(trigger or SERVICE_TRIGGER)))


def read_published(spark: SparkSession, topic_root: str) -> DataFrame:
    return spark.read.parquet(topic_root).select("topic", "seq", "received_at", "dt", "value")
