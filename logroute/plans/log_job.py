"""The batch log job: raw app-log table → three topics and a quarantine.

One scan and one parse feed everything.  The plan has two large shuffles: the
de-duplication on the whole row (uniform, since a message has at most a few
copies) and the join of records to their device's first claim day on ``mid``,
where adaptive execution either broadcasts the per-device table after measuring
it or splits the partitions of hot devices.  The per-device table itself is
folded map side, so a device with a third of all messages costs one row per
input split in that shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logroute.operators import logs as L
from logroute.sources import topics

QUARANTINE = "log_rejects"


def flagged_payload(raw: DataFrame, tz: str = "UTC") -> tuple[DataFrame, DataFrame]:
    """(accepted records with corrected flag and output text, rejected records)."""
    records = L.log_records(raw, tz)
    acc = L.accepted(records)
    flagged = L.correct_claims(acc, L.first_visit_days(acc))
    return L.with_payload(flagged), L.rejected(records)


def log_job_rows(raw: DataFrame, tz: str = "UTC") -> DataFrame:
    """Every message the log job delivers: ``topic, seq, pos, mid, is_new, page_id, value``."""
    payload, _ = flagged_payload(raw, tz)
    return L.fan_out(payload)


class MalformedMessages(ValueError):
    """Raised by a strict run when any message fails validation."""


def run_log_job(spark: SparkSession, raw: DataFrame, out: str, tz: str = "UTC", strict: bool = False) -> DataFrame:
    """Run the job once and write its outputs under ``out``.

    The three topics and the quarantine are written by one Spark job into one
    dataset partitioned by ``topic`` (the quarantine is the ``log_rejects``
    partition), so the raw table is read and parsed once.  The write commits as a
    whole.  Returns the delivered messages read back from the topic folders.

    With ``strict`` the job fails instead of quarantining: after the write, any
    quarantined message raises ``MalformedMessages`` with the first reasons.
    """
    payload, rejects = flagged_payload(raw, tz)
    delivered = L.fan_out(payload).select(
        "topic", "seq", "pos", "mid", "is_new", "page_id", "value",
        F.lit(None).cast("timestamp").alias("received_at"), F.lit(None).cast("string").alias("reason"),
    )
    quarantined = rejects.select(
        F.lit(QUARANTINE).alias("topic"), "seq", F.lit(None).cast("int").alias("pos"),
        F.lit(None).cast("string").alias("mid"), F.lit(None).cast("string").alias("is_new"),
        F.lit(None).cast("string").alias("page_id"), "value", "received_at", "reason",
    )
    topics.write_folder_topics(delivered.unionByName(quarantined), out)
    if strict:
        bad = read_quarantine(spark, out).groupBy("reason").count().collect()
        if bad:
            raise MalformedMessages("messages failed validation: " + ", ".join(f"{r[0]}={r[1]}" for r in bad))
    return read_log_job(spark, out)


def read_log_job(spark: SparkSession, out: str) -> DataFrame:
    """Delivered messages written by ``run_log_job`` (the quarantine left out)."""
    df = topics.read_folder_topics(spark, out)
    return df.filter(F.col("topic") != QUARANTINE).select(
        "topic", "seq", "pos", "mid", "is_new", "page_id", "value"
    )


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    df = topics.read_folder_topics(spark, out, [QUARANTINE])
    return df.select("seq", "received_at", "reason", "value")
