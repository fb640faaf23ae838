"""Dimension tables kept from the change feed: current rows, history, as-of views.

A dimension change names its table (the rule's sink table) and its key (the
spec's key field, as text).  For every key the change with the largest ``seq``
decides: a delete removes the key, anything else sets the whole row.  Deciding
by ``seq`` rather than by arrival makes replays and stale changes lose.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DELETE = "delete"


SNAPSHOT = "pk STRING, columns MAP<STRING,STRING>, last_seq BIGINT, sink_table STRING"


def last_changes(dim_rows: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """The change with the largest ``seq`` of every key: ``sink_table, pk, seq, op, columns``
    and the ``extra`` columns.

    One aggregation per key with ``max_by`` on ``seq``; it runs partially on the
    map side, so a key changed very often is folded before the shuffle.
    """
    last = dim_rows.groupBy("sink_table", "pk").agg(F.max_by(F.struct("seq", "op", "columns", *extra), "seq").alias("_last"))
    return last.select("sink_table", "pk", "_last.*")


def snapshot(dim_rows: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Current row of every live key: ``sink_table, pk, columns, last_seq`` and the
    ``extra`` columns of the change that decided it."""
    live = last_changes(dim_rows, extra).filter(~F.coalesce(F.col("op") == DELETE, F.lit(False)))
    return live.select("sink_table", "pk", "columns", F.col("seq").alias("last_seq"), *extra)


def snapshot_as_of(dim_rows: DataFrame, at) -> DataFrame:
    """The tables as they stood at ``at``: only changes received by then apply."""
    at_col = F.lit(at).cast("timestamp") if isinstance(at, str) else at
    return snapshot(dim_rows.filter(F.col("received_at") <= at_col))


def history(dim_rows: DataFrame, chunk_seconds: int = 3600) -> DataFrame:
    """Every version of every key with the receipt period it was current.

    Columns: ``sink_table, pk, version, seq, valid_from, valid_to,
    ended_by_delete, columns``.  A non-delete change starts a version; the key's
    next applied change (of any kind) ends it.

    No task holds all changes of one key: changes are cut into segments by key
    and receipt-time chunk (``chunk_seconds``; arrival order follows receipt time,
    so chunks follow ``seq``).  Each segment computes its own next-change and
    version counts; a table with one row per segment then carries the first
    change of the next segment and the versions of earlier segments across the
    cuts.  The cut is a pure function of each row, so every use of it agrees.
    """
    is_version = ~F.coalesce(F.col("op") == DELETE, F.lit(False))
    chunk = F.floor(F.unix_seconds("received_at") / F.lit(chunk_seconds)).cast("bigint")
    cut = dim_rows.select("sink_table", "pk", "seq", "received_at", "op", "columns").withColumn(
        "_chunk", chunk
    ).withColumn("_v", is_version.cast("int"))
    seg = ["sink_table", "pk", "_chunk"]
    w = Window.partitionBy(*seg).orderBy("seq")
    rows = cut.select(
        *seg,
        "seq",
        "received_at",
        "op",
        "columns",
        "_v",
        F.lead("received_at").over(w).alias("_next_recv"),
        F.lead("op").over(w).alias("_next_op"),
        F.sum("_v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_seg_version"),
    )
    segments = cut.groupBy(*seg).agg(
        F.min_by("received_at", "seq").alias("_first_recv"),
        F.min_by("op", "seq").alias("_first_op"),
        F.sum("_v").alias("_seg_versions"),
    )
    kw = Window.partitionBy("sink_table", "pk").orderBy("_chunk")
    segments = segments.select(
        *seg,
        F.lead("_first_recv").over(kw).alias("_after_recv"),
        F.lead("_first_op").over(kw).alias("_after_op"),
        F.coalesce(F.sum("_seg_versions").over(kw.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(
            "_offset"
        ),
    )
    joined = rows.filter(F.col("_v") == 1).join(segments, seg)
    last_in_segment = F.col("_next_recv").isNull()
    valid_to = F.when(last_in_segment, F.col("_after_recv")).otherwise(F.col("_next_recv"))
    next_op = F.when(last_in_segment, F.col("_after_op")).otherwise(F.col("_next_op"))
    return joined.select(
        "sink_table",
        "pk",
        (F.col("_offset") + F.col("_seg_version")).cast("int").alias("version"),
        "seq",
        F.col("received_at").alias("valid_from"),
        valid_to.alias("valid_to"),
        F.coalesce(next_op == DELETE, F.lit(False)).alias("ended_by_delete"),
        "columns",
    )


def enrich_as_of(
    facts: DataFrame, key: str, versions: DataFrame, columns: list[str], chunk_seconds: int = 3600
) -> DataFrame:
    """Attach to each fact the dimension version current at its receipt.

    ``facts`` needs ``received_at`` and the text ``key``; ``versions`` are rows of
    ``history`` for one table.  Adds ``matched`` and the version's ``columns``.

    Facts and versions are put in one order of receipt, where each fact takes the last
    version before it, so the work grows with their number, not with facts times
    versions.  A key is cut into segments of ``chunk_seconds``, which carry their last
    version on to later ones; no task needs to hold all facts of one key.
    """
    chunk = F.floor(F.unix_seconds("_at") / F.lit(chunk_seconds)).cast("bigint")
    found = F.struct("seq", F.col("valid_to").alias("to"), *[F.col("columns").getItem(c).alias(c) for c in columns])
    starts = versions.select(F.col("pk").alias("_pk"), F.col("valid_from").alias("_at"), found.alias("_version"))
    asked = facts.select(F.col(key).alias("_pk"), F.col("received_at").alias("_at"), F.struct(*facts.columns).alias("_fact"))
    rows = starts.unionByName(asked, allowMissingColumns=True).withColumn("_chunk", chunk)

    in_order = Window.partitionBy("_pk", "_chunk").orderBy("_at", F.col("_fact").isNotNull(), "_version.seq")
    rows = rows.withColumn("_here", F.last("_version", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    segments = starts.withColumn("_chunk", chunk).groupBy("_pk", "_chunk").agg(
        F.max_by("_version", F.struct("_at", "_version.seq")).alias("_version")
    )
    # Chunks with facts but no version need a row too, to take over the last version before them.
    segments = segments.unionByName(
        asked.withColumn("_chunk", chunk).select("_pk", "_chunk").distinct(), allowMissingColumns=True
    ).groupBy("_pk", "_chunk").agg(F.first("_version", ignorenulls=True).alias("_version"))
    before = Window.partitionBy("_pk").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    segments = segments.select("_pk", "_chunk", F.last("_version", ignorenulls=True).over(before).alias("_before"))

    joined = rows.where("_fact IS NOT NULL").join(segments, ["_pk", "_chunk"], "left")
    version = F.coalesce("_here", "_before")
    current = F.col("_pk").isNotNull() & (version["to"].isNull() | (version["to"] > F.col("_at")))
    joined = joined.withColumn("_found", F.when(current, version))
    return joined.select("_fact.*", F.col("_found").isNotNull().alias("matched"), *[f"_found.{c}" for c in columns])


def change_rates(dim_rows: DataFrame) -> DataFrame:
    """Applied dimension changes per table and UTC receipt day, by operation."""
    from logroute.functions.time import utc_date

    rows = dim_rows.select("sink_table", utc_date("received_at").alias("dt"), "op", "pk")
    return rows.groupBy("sink_table", "dt").agg(
        F.count(F.lit(1)).alias("changes"),
        F.count(F.when(F.col("op") == "insert", F.lit(1))).alias("inserts"),
        F.count(F.when(F.col("op") == "update", F.lit(1))).alias("updates"),
        F.count(F.when(F.col("op") == DELETE, F.lit(1))).alias("deletes"),
        F.count_distinct("pk").alias("keys_touched"),
    )
