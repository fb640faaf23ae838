"""Raw input tables: app-log messages, database change records and routing rules.

A raw message table has ``seq`` (arrival order), ``received_at`` and ``value`` (the
text as sent).  A message re-delivered after a restart repeats its whole row, so
rows that share a ``seq`` are copies of one message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RAW_COLUMNS = ("seq", "received_at", "value")
RAW_SCHEMA = "seq BIGINT, received_at TIMESTAMP, value STRING"

APP_LOG = "app_log_raw"
DB_CHANGES = "db_change_raw"
RULES = "table_process"


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A raw message table, with only the three message columns."""
    return read_table(spark, folder, name).select(*RAW_COLUMNS)


def one_per_seq(df: DataFrame) -> DataFrame:
    """Drop re-delivered copies so that each ``seq`` appears once.

    Copies are whole-row repeats, so grouping on every column keeps exactly one
    row per message.  Grouping keys (unlike ``first`` buffers over text) keep the
    aggregation hash-based, and the map side already folds copies that meet in
    one input split before the shuffle on the row hash.
    """
    return df.distinct()


def delivery_copies(df: DataFrame, source: str) -> DataFrame:
    """One row per message with the number of rows that carried it."""
    return (
        df.groupBy(*RAW_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .select(F.lit(source).alias("source"), "seq", "received_at", "value", "copies")
    )
