"""Order lines with their order and dimensions, kept up to date as changes come in.

Two queries work on one folder:

1. ``start_order_facts`` routes the change feed and stores, batch by batch, the changes of
   dimensions (``dimensions``) and the order lines and orders (``facts``).
2. ``start_order_lines`` reads the facts as a stream and keeps, for each order, its latest
   user and province and its lines in Spark's keyed state.  A line is written when it comes
   and again whenever its order changes, however late; readers take its last form.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logroute.operators import changes as C
from logroute.operators import rules as RU
from logroute.plans import shop_reports
from logroute.session import path_exists, start_stream
from logroute.streaming.log_stream import SERVICE_TRIGGER
from logroute.streaming.memory import each_batch, with_memory

DIMENSIONS = "sink_table STRING, pk STRING, seq BIGINT, received_at TIMESTAMP, op STRING, columns MAP<STRING,STRING>"
LINE = (
    "seq BIGINT, received_at TIMESTAMP, ts BIGINT, order_id STRING, sku_id STRING, order_price DOUBLE, sku_num BIGINT"
)
# A fact is an order line, as JSON text, or a change of an order.
FACT = "order_id STRING, seq BIGINT, line STRING, user_id STRING, province_id STRING"
ORDER_STATE = "order_seq BIGINT, user_id STRING, province_id STRING, lines STRING"
COMPLETED = "line STRING, has_order BOOLEAN, user_id STRING, province_id STRING"
WIDE = (
    "seq BIGINT, ts BIGINT, order_id STRING, sku_id STRING, order_price DOUBLE, sku_num BIGINT, amount DOUBLE, "
    "has_order BOOLEAN, user_id STRING, user_level STRING, province STRING, sku_name STRING, trademark STRING"
)


def start_order_facts(
    raw_stream: DataFrame, rules_reader: Callable[[], DataFrame], root: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Stores what order lines are made of; ``rules_reader`` is called for every batch."""

    def process(messages: DataFrame, _: DataFrame, batch_id: int) -> None:
        rules = RU.remember_rules(rules_reader(), f"{root}/rules")
        job = shop_reports.order_changes(C.parse_changes(messages), rules)
        # Dimensions first: when a line is read, the versions of its time are there.
        C.dimension_rows(job).write.mode("overwrite").parquet(f"{root}/dimensions/batch={batch_id}")
        lines, orders = shop_reports.order_facts(job)
        lines = lines.select("order_id", "seq", F.to_json(F.struct("*")).alias("line"))
        facts = lines.unionByName(orders, allowMissingColumns=True)
        facts.write.mode("overwrite").parquet(f"{root}/facts/batch={batch_id}")

    writer = with_memory(raw_stream).writeStream.foreachBatch(each_batch(process)).option("checkpointLocation", checkpoint)
    return start_stream(raw_stream.sparkSession, writer.trigger(**(trigger or SERVICE_TRIGGER)))


def _complete(key: tuple, parts: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """The lines to write again: all if their order changed, else the new ones."""
    order_seq, user_id, province_id, text = state.get if state.exists else (None, None, None, "")
    known = text.split("\n") if text else []
    new, changed = {}, False
    for part in parts:
        # Most orders have a few rows, for which plain values are faster than pandas operations.
        for line, seq, *order in zip(*(part[name].tolist() for name in ("line", "seq", "user_id", "province_id"))):
            if isinstance(line, str):
                new[line] = None
            elif order_seq is None or seq > order_seq:
                order_seq, changed = int(seq), True
                user_id, province_id = (value if isinstance(value, str) else None for value in order)
    new = [line for line in new if line not in known]
    state.update((order_seq, user_id, province_id, "\n".join(known + new)))
    lines = known + new if changed else new
    n = len(lines)
    yield pd.DataFrame({
        "line": lines, "has_order": [order_seq is not None] * n, "user_id": [user_id] * n, "province_id": [province_id] * n
    })


def start_order_lines(spark: SparkSession, root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Completes order lines from the facts stored under ``root``."""

    def process(lines: DataFrame, batch_id: int) -> None:
        lines = lines.select(F.from_json("line", LINE).alias("line"), "has_order", "user_id", "province_id")
        dims = spark.read.schema(DIMENSIONS).parquet(f"{root}/dimensions")
        wide = shop_reports.described_lines(lines.select("line.*", "has_order", "user_id", "province_id"), dims)
        wide.write.mode("overwrite").parquet(f"{root}/lines/batch={batch_id}")

    facts = spark.readStream.schema(FACT).parquet(f"{root}/facts")
    # A line without an order id waits for none; it is a group of its own.
    alone = F.when(F.col("order_id").isNull(), F.col("seq")).alias("alone")
    lines = facts.select("*", alone).groupBy("order_id", "alone").applyInPandasWithState(
        _complete, COMPLETED, ORDER_STATE, "append", "NoTimeout"
    )
    writer = lines.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return start_stream(spark, writer.trigger(**(trigger or SERVICE_TRIGGER)))


def read_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every order line in its last form."""
    if not path_exists(spark, f"{root}/lines"):
        return spark.createDataFrame([], WIDE)
    lines = spark.read.schema(f"{WIDE}, batch BIGINT").parquet(f"{root}/lines")
    columns = [c for c in lines.columns if c not in ("seq", "batch")]
    last = lines.groupBy("seq").agg(F.max_by(F.struct(*columns), "batch").alias("line"))
    return last.select("seq", "line.*")
