"""The change job as a checkpointed stream with idempotent writes.

raw change records → drop re-deliveries → ``foreachBatch``: look at the rule table and keep
what it holds, decide every record of the batch (rules saved after a record's receipt
never apply to it), then write, all keyed by the batch id:

* ``decisions/batch=<id>/``  – one row per record (route, reason, sink, payload);
* ``topics/batch=<id>/topic=<sink>/`` – fact payloads, one message each;
* ``dimension_changes/batch=<id>/`` – the last change of each dimension key in the batch.

Dimensions are merged when they are read: for every key the change with the largest
``seq`` counts, so replayed and stale changes lose, and a batch writes as many rows as it
changes keys.  ``fold_changes`` is a batch job that keeps reading short, ``fill_tables`` one
that stores the current rows in tables of their own.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logroute.operators import changes as C
from logroute.operators import dimensions as D
from logroute.operators import rules as RU
from logroute.plans import cdc_job
from logroute.session import numbered_files, path_exists, start_stream
from logroute.sources import topics
from logroute.streaming.log_stream import SERVICE_TRIGGER
from logroute.streaming.memory import each_batch, with_memory

CHANGES, FOLDED = "dimension_changes", "dimensions"
CHANGE_SCHEMA = "sink_table STRING, pk STRING, seq BIGINT, op STRING, columns MAP<STRING,STRING>"


def last_batch(spark: SparkSession, checkpoint: str) -> int:
    """The last batch that the stream finished, -1 before the first."""
    return max(numbered_files(spark, f"{checkpoint}/commits"), default=-1)


def stored_changes(spark: SparkSession, root: str, through: int) -> DataFrame:
    """The last changes of all dimension keys up to the batch ``through``, perhaps with
    earlier ones of the same keys."""
    folded = [n for n in numbered_files(spark, f"{root}/{FOLDED}", "through=") if n <= through]
    folded = [n for n in folded if path_exists(spark, f"{root}/{FOLDED}/through={n}/_SUCCESS")]
    found = spark.createDataFrame([], CHANGE_SCHEMA)
    if path_exists(spark, f"{root}/{CHANGES}"):
        later = spark.read.schema(f"{CHANGE_SCHEMA}, batch BIGINT").parquet(f"{root}/{CHANGES}")
        found = later.where(F.col("batch").between(folded[-1] + 1 if folded else 0, through)).drop("batch")
    if folded:
        found = found.unionByName(spark.read.schema(CHANGE_SCHEMA).parquet(f"{root}/{FOLDED}/through={folded[-1]}"))
    return found


def read_dimensions(spark: SparkSession, root: str, through: int) -> DataFrame:
    """The dimensions as of the batch ``through``: ``sink_table, pk, columns, last_seq``.

    With ``last_batch`` readers see each batch's changes all at once.
    """
    return D.snapshot(stored_changes(spark, root, through))


def fold_changes(spark: SparkSession, root: str, through: int) -> None:
    """Stores one row for each key, deleted ones too, so that reading need not go back
    beyond the batch ``through``.  Run it now and then, beside the stream."""
    D.last_changes(stored_changes(spark, root, through)).write.parquet(f"{root}/{FOLDED}/through={through}")


def fill_tables(spark: SparkSession, root: str, through: int, database: str) -> list[dict]:
    """Creates the dimension tables that the rules name and fills them with the rows of now."""
    rules = spark.read.parquet(f"{root}/rules").distinct()
    rows = read_dimensions(spark, root, through).persist()
    try:
        return cdc_job.store_dimensions(spark, rows, rules, database, f"{root}/tables")
    finally:
        rows.unpersist()


def process_batch(rules_reader: Callable[[], DataFrame], root: str, kafka: dict[str, str] | None = None):
    """Decides and delivers one batch of distinct change records.

    With ``kafka`` (the sink's options) facts also go to Kafka topics, at least once; the
    folders hold each exactly once.
    """

    def run(messages: DataFrame, _: DataFrame | None, batch_id: int) -> None:
        spark = messages.sparkSession
        rules = RU.remember_rules(rules_reader(), f"{root}/rules")
        decisions = C.job_rows(C.parse_changes(messages), rules).withColumn("batch", F.lit(batch_id))
        cdc_job.write_decisions(decisions, f"{root}/decisions", "batch")
        if not path_exists(spark, f"{root}/decisions/batch={batch_id}"):
            return
        job = cdc_job.read_decisions(spark, f"{root}/decisions/batch={batch_id}")
        facts = cdc_job.fact_messages(job).withColumn("batch", F.lit(batch_id))
        (
            facts.repartitionByRange("seq")
            .sortWithinPartitions("batch", "topic", "seq")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch", "topic")
            .parquet(f"{root}/topics")
        )
        if kafka:
            topics.write_kafka_topics(facts, kafka)
        D.last_changes(C.dimension_rows(job)).write.mode("overwrite").parquet(f"{root}/{CHANGES}/batch={batch_id}")

    return run


def start_cdc_job(
    raw_stream: DataFrame,
    rules_reader: Callable[[], DataFrame],
    root: str,
    checkpoint: str,
    trigger: dict | None = None,
    kafka: dict[str, str] | None = None,
) -> StreamingQuery:
    """Start the change job; ``rules_reader`` is called at the start of every batch."""
    batches = each_batch(process_batch(rules_reader, root, kafka))
    writer = with_memory(raw_stream).writeStream.foreachBatch(batches).option("checkpointLocation", checkpoint)
    return start_stream(raw_stream.sparkSession, writer.trigger(**(trigger or SERVICE_TRIGGER)))


def read_decisions(spark: SparkSession, root: str) -> DataFrame:
    df = spark.read.parquet(f"{root}/decisions")
    return df.select("seq", "route", "reason", "sink", "rule_seq", "table_name", "op", "payload")


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    df = spark.read.parquet(f"{root}/decisions")
    return df.filter(F.col("route") == C.REJECT).select("seq", "received_at", "reason", "value")


def read_fact_topics(spark: SparkSession, root: str) -> DataFrame:
    return topics.read_folder_topics(spark, f"{root}/topics").select("topic", "seq", "value")
