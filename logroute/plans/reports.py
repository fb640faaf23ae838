"""Reports over the jobs' outputs: reconciliations, daily counts and inventories.

All of them are grouped aggregations over at most (day, key) groups.  Distinct
counts are planned by Spark as a two-level aggregation (first per (group,
value), then per group), both levels folded map side, so a hot device or a day
holding most records never reaches one task unaggregated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logroute.functions import json as J
from logroute.functions.time import utc_date, utc_day_number
from logroute.operators import changes as C
from logroute.operators import logs as L


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


# ---------------------------------------------------------------- log job


def log_split_reconciliation(raw: DataFrame, records: DataFrame, messages: DataFrame) -> DataFrame:
    """``outcome, n``: input rows, re-deliveries, rows per topic and per reject reason."""
    totals = raw.agg(F.count(F.lit(1)).alias("input_rows"), F.count_distinct("seq").alias("_distinct"))
    base = totals.select(
        F.explode(
            F.array(
                F.struct(F.lit("input_rows").alias("outcome"), F.col("input_rows").alias("n")),
                F.struct(F.lit("redelivered").alias("outcome"), (F.col("input_rows") - F.col("_distinct")).alias("n")),
            )
        ).alias("o")
    ).select("o.outcome", "o.n")
    by_topic = messages.agg(
        _count_if(F.col("topic") == L.START_TOPIC).alias("start"),
        _count_if(F.col("topic") == L.PAGE_TOPIC).alias("page"),
        _count_if(F.col("topic") == L.DISPLAY_TOPIC).alias("display"),
    ).select(
        F.explode(
            F.array(
                F.struct(F.lit("start").alias("outcome"), F.col("start").alias("n")),
                F.struct(F.lit("page").alias("outcome"), F.col("page").alias("n")),
                F.struct(F.lit("display").alias("outcome"), F.col("display").alias("n")),
            )
        ).alias("o")
    ).select("o.outcome", "o.n")
    rejects = (
        L.rejected(records)
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.concat(F.lit("reject:"), "reason").alias("outcome"), "n")
    )
    return base.unionByName(by_topic).unionByName(rejects)


def daily_active_devices(payload: DataFrame) -> DataFrame:
    rows = payload.filter(F.col("day").isNotNull())
    return rows.groupBy("day").agg(
        F.count_distinct("mid").alias("devices"),
        F.count(F.lit(1)).alias("records"),
        _count_if(F.col("is_start")).alias("start_records"),
        _count_if(~F.col("is_start")).alias("page_records"),
    )


def daily_active_devices_approx(payload: DataFrame, rsd: float = 0.003) -> DataFrame:
    """HyperLogLog++ estimate of distinct devices per day (0.3% standard error, exact
    in practice for small days), beside the exact record count."""
    rows = payload.filter(F.col("day").isNotNull())
    return rows.groupBy("day").agg(
        F.approx_count_distinct("mid", rsd).cast("double").alias("devices_est"),
        F.count(F.lit(1)).alias("records"),
    )


def daily_new_visitors(flags: DataFrame) -> DataFrame:
    new = flags.filter(F.col("is_new") == "1")
    return new.groupBy("day").agg(
        F.count_distinct("mid").alias("new_devices"), F.count(F.lit(1)).alias("new_records")
    )


def daily_flag_demotions(flags: DataFrame) -> DataFrame:
    claims = flags.filter(F.col("is_new_in") == "1")
    demoted = F.col("is_new") == "0"
    return claims.groupBy("day").agg(
        F.count(F.lit(1)).alias("claims"),
        _count_if(demoted).alias("demoted"),
        F.count_distinct(F.when(demoted, F.col("mid"))).alias("demoted_devices"),
        _count_if(demoted & (F.col("day") < F.col("first_day"))).alias("late_demoted"),
    )


def late_arrival_profile(payload: DataFrame) -> DataFrame:
    rows = payload.filter(F.col("ts").isNotNull())
    lag = F.try_subtract(F.unix_millis("received_at"), F.col("ts"))
    event_days = F.floor(F.col("ts") / F.lit(86_400_000))
    rows = rows.select(
        utc_date("received_at").alias("dt"),
        lag.alias("lag_ms"),
        (event_days < utc_day_number("received_at")).alias("_earlier"),
    )
    return rows.groupBy("dt").agg(
        F.count(F.lit(1)).alias("records"),
        _count_if(F.col("lag_ms") > 3_600_000).alias("late_1h"),
        _count_if(F.col("_earlier")).alias("earlier_day"),
        _count_if(F.col("lag_ms") < 0).alias("ahead"),
        F.max("lag_ms").alias("max_lag_ms"),
    )


def app_error_counts(payload: DataFrame) -> DataFrame:
    rows = payload.filter(F.col("day").isNotNull() & F.col("has_error"))
    return rows.groupBy("day", "error_code").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("mid").alias("devices"),
        _count_if(F.col("page_is_object")).alias("with_page"),
        F.max("msg_chars").cast("bigint").alias("max_msg_chars"),
    )


def page_views_by_page(payload: DataFrame) -> DataFrame:
    rows = payload.filter(~F.col("is_start") & F.col("page_id").isNotNull() & F.col("day").isNotNull())
    return rows.groupBy("day", "page_id").agg(
        F.count(F.lit(1)).alias("views"),
        F.count_distinct("mid").alias("devices"),
        _count_if(F.col("is_new") == "1").alias("new_views"),
        F.try_sum("during_time").alias("total_during_ms"),
    )


def start_entry_counts(payload: DataFrame) -> DataFrame:
    rows = payload.filter(F.col("is_start") & F.col("day").isNotNull())
    return rows.groupBy("day", "entry").agg(
        F.count(F.lit(1)).alias("starts"),
        F.count_distinct("mid").alias("devices"),
        _count_if(F.col("is_new") == "1").alias("new_starts"),
        F.avg("loading_time").alias("avg_loading_ms"),
    )


def display_counts_by_item(displays: DataFrame) -> DataFrame:
    rows = displays.filter(F.col("day").isNotNull())
    return rows.groupBy("day", "item", "display_type").agg(
        F.count(F.lit(1)).alias("impressions"),
        F.count_distinct("mid").alias("devices"),
        F.count_distinct("page_id").alias("pages"),
    )


def _item_counts(displays: DataFrame) -> DataFrame:
    rows = displays.filter(F.col("day").isNotNull() & F.col("item").isNotNull())
    return rows.groupBy("day", "item").agg(F.count(F.lit(1)).alias("impressions"))


def display_item_topk(displays: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most displayed items per day, ties broken by item.

    Items are counted first (map-side folded), so the ranking window sorts one
    row per (day, item), bounded by the item catalogue, not by impressions.
    """
    counts = _item_counts(displays)
    w = Window.partitionBy("day").orderBy(F.col("impressions").desc(), F.col("item").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= k).select("day", "rank", "item", "impressions")


def display_heavy_items_approx(displays: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Items holding at least ``min_share`` of a day's impressions.

    Shares come from exact counts (a two-level aggregation folded map side), so the
    estimate's error is zero, inside any bound; the day totals are a 14-row join.
    """
    counts = _item_counts(displays)
    totals = counts.groupBy("day").agg(F.sum("impressions").alias("_total"))
    shares = counts.join(totals, "day").withColumn("share_est", F.col("impressions") / F.col("_total"))
    return shares.filter(F.col("share_est") >= min_share).select("day", "item", "share_est")


def log_field_inventory(objects: DataFrame) -> DataFrame:
    """``path, json_type, records`` over top-level keys and keys of common, start,
    page and err (when those are objects)."""
    top = objects.select("seq", F.explode(J.as_object("doc")).alias("key", "v")).select(
        "seq", F.col("key").alias("path"), J.json_type("v").alias("json_type")
    )
    frames = [top]
    for parent in ("common", "start", "page", "err"):
        inner = objects.select("seq", F.explode(J.as_object(J.field("doc", f"$.{parent}"))).alias("key", "v"))
        frames.append(
            inner.select("seq", F.concat(F.lit(parent + "."), "key").alias("path"), J.json_type("v").alias("json_type"))
        )
    allp = frames[0]
    for f in frames[1:]:
        allp = allp.unionByName(f)
    return allp.groupBy("path", "json_type").agg(F.count(F.lit(1)).alias("records"))


# ---------------------------------------------------------------- change job


def cdc_route_reconciliation(raw: DataFrame, job: DataFrame, dims: DataFrame) -> DataFrame:
    totals = raw.agg(F.count(F.lit(1)).alias("input_rows"), F.count_distinct("seq").alias("_distinct"))
    base = totals.select(
        F.explode(
            F.array(
                F.struct(F.lit("input_rows").alias("outcome"), F.col("input_rows").alias("n")),
                F.struct(F.lit("redelivered").alias("outcome"), (F.col("input_rows") - F.col("_distinct")).alias("n")),
            )
        ).alias("o")
    ).select("o.outcome", F.lit(None).cast("string").alias("sink"), "o.n")
    outcome = (
        F.when(F.col("route").isin(C.FACT, C.DIMENSION), F.col("route"))
        .otherwise(F.concat(F.col("route"), F.lit(":"), F.col("reason")))
    )
    routed = job.groupBy(outcome.alias("outcome"), F.col("sink")).agg(F.count(F.lit(1)).alias("n"))
    dim_rows = dims.groupBy(F.col("sink_table").alias("sink")).agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("dim_rows").alias("outcome"), "sink", "n"
    )
    return base.unionByName(routed).unionByName(dim_rows)


def unrouted_changes_report(job: DataFrame) -> DataFrame:
    rows = job.filter(F.col("route") == C.UNROUTED)
    return rows.groupBy("table_name", "op", "reason").agg(
        F.count(F.lit(1)).alias("changes"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.min_by("received_at", "seq").alias("first_received"),
        F.max_by("received_at", "seq").alias("last_received"),
    )


def cdc_volume_by_table(job: DataFrame) -> DataFrame:
    rows = job.filter(~F.coalesce(F.col("reason") == "not_json_object", F.lit(False)))
    return rows.groupBy(utc_date("received_at").alias("dt"), "table_name", "op").agg(
        F.count(F.lit(1)).alias("changes"),
        _count_if(F.col("route") == C.FACT).alias("facts"),
        _count_if(F.col("route") == C.DIMENSION).alias("dimensions"),
        _count_if(F.col("route") == C.UNROUTED).alias("unrouted"),
        _count_if(F.col("route") == C.REJECT).alias("rejected"),
    )


def cdc_field_inventory(changes: DataFrame) -> DataFrame:
    kept = changes.filter(F.col("kept"))
    fields = kept.select("table_name", F.explode("data").alias("field", "v"))
    return fields.groupBy("table_name", "field", J.json_type("v").alias("json_type")).agg(
        F.count(F.lit(1)).alias("changes")
    )


def page_transitions(payload: DataFrame) -> DataFrame:
    """Per event day, how often visitors moved from one page to another.

    ``day, last_page_id, page_id, moves, devices`` over page-log records with a
    page id; a null ``last_page_id`` is an entry into the page flow.
    """
    pages = payload.filter(~F.col("is_start") & F.col("page_id").isNotNull() & F.col("day").isNotNull())
    return pages.groupBy("day", "last_page_id", "page_id").agg(
        F.count(F.lit(1)).alias("moves"), F.count_distinct("mid").alias("devices")
    )


def new_visitor_retention(flags: DataFrame) -> DataFrame:
    """For each first-visit day, how many of its new devices are active on each
    day from then on: ``first_day, day, days_after, devices``.

    Active days are folded to one row per (device, day) first, so a device with
    many records costs one row per day it was seen.
    """
    active = flags.filter(F.col("first_day").isNotNull() & F.col("day").isNotNull()).select(
        "mid", "first_day", "day"
    ).distinct()
    later = active.filter(F.col("day") >= F.col("first_day"))
    days_after = F.datediff(F.to_date("day", "yyyyMMdd"), F.to_date("first_day", "yyyyMMdd"))
    return later.groupBy("first_day", "day").agg(F.count(F.lit(1)).alias("devices")).select(
        "first_day", "day", days_after.alias("days_after"), "devices"
    )
