"""Reports on what visitors do and buy, over the app logs and the shop's changes.

A device or sku may hold a large share of all rows.  Where rows must be put in order, keys
are therefore cut into spans of time, and only one row per span meets the other spans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logroute.functions import json as J
from logroute.functions.time import event_day
from logroute.operators import changes as C
from logroute.operators import dimensions as D
from logroute.operators import logs as L
from logroute.session import stored

HOUR_MS = 3_600_000
SKU = "sku_id"


def _page_views(raw: DataFrame, tz: str, columns: list[str], details: dict[str, Column]) -> DataFrame:
    """Accepted records that are no app starts."""
    return L.accepted(L.log_records(raw, tz, ["is_start", *columns], details)).where("NOT is_start")


def _item_details() -> dict[str, Column]:
    """The item that a page shows, and those that it displays."""

    def display(e: Column) -> Column:
        return F.struct(
            J.text(J.field(e, "$.item")).alias("item"),
            J.text(J.field(e, "$.item_type")).alias("item_type"),
            J.text(J.field(e, "$.display_type")).alias("display_type"),
            J.integer(J.field(e, "$.pos_id")).alias("pos_id"),
        )

    return {
        "item": J.text(J.field("_doc", "$.page.item")),
        "item_type": J.text(J.field("_doc", "$.page.item_type")),
        "displays": F.transform(J.array_at("_doc", "$.displays"), display),
    }


def visit_sessions(raw: DataFrame, gap_ms: int) -> DataFrame:
    """Visits of each device: views in order of event time, cut where the app was just
    entered or more than ``gap_ms`` passed since the view before.

    Views of one device and hour are first put together into parts of visits.  An hour's
    first part may go on with the visit of an earlier hour, which one row per device and
    hour decides.
    """
    views = _page_views(raw, "UTC", ["mid", "ts", "page_id", "last_page_id"], {"channel": J.text(J.field("_doc", "$.common.ch"))})
    views = views.where("page_id IS NOT NULL AND ts IS NOT NULL")
    views = views.withColumn("hour", F.floor(F.col("ts") / HOUR_MS)).withColumn("entered", F.col("last_page_id").isNull())

    def after_gap(ts: Column, before: Column) -> Column:
        return F.coalesce(F.try_subtract(ts, before) > gap_ms, F.lit(True))

    hour = Window.partitionBy("mid", "hour").orderBy("ts", "seq")
    before = F.lag("ts").over(hour)
    cut = before.isNotNull() & (F.col("entered") | after_gap(F.col("ts"), before))
    parts = views.withColumn("cut", cut.cast("int")).withColumn(
        "part", F.sum("cut").over(hour.rowsBetween(Window.unboundedPreceding, 0))
    )
    place = F.struct("ts", "seq")
    first, last = F.struct("ts", "seq", "page_id", "channel", "entered"), F.struct("ts", "seq", "page_id")
    parts = parts.groupBy("mid", "hour", "part").agg(
        F.min_by(first, place).alias("first"), F.max_by(last, place).alias("last"), F.count(F.lit(1)).alias("views")
    )
    hours = parts.groupBy("mid", "hour").agg(
        F.min_by("first", "part").alias("first"), F.max("last.ts").alias("last_ts"), F.max("part").alias("cuts")
    )
    by_hour = Window.partitionBy("mid").orderBy("hour")
    opens = F.col("first.entered") | after_gap(F.col("first.ts"), F.lag("last_ts").over(by_hour))
    hours = hours.withColumn("opens", opens.cast("int"))
    earlier = F.sum(F.col("cuts") + F.col("opens")).over(by_hour.rowsBetween(Window.unboundedPreceding, -1))
    hours = hours.select("mid", "hour", (F.coalesce(earlier, F.lit(0)) + F.col("opens")).alias("number"))

    visits = parts.join(hours, ["mid", "hour"]).groupBy("mid", (F.col("number") + F.col("part")).alias("visit")).agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("views").alias("views")
    )
    return visits.select(
        "mid", "visit", F.col("first.ts").alias("start_ts"), F.col("last.ts").alias("end_ts"), "views",
        F.col("first.page_id").alias("entry_page"), F.col("last.page_id").alias("exit_page"), "first.channel",
        (F.col("views") == 1).alias("bounced"),
    )


def display_click_through(raw: DataFrame, tz: str, within_ms: int) -> DataFrame:
    """Impressions by day, display type and position, and how many of them led the same
    device to open the item later, at most ``within_ms`` after.

    Time is cut into spans of ``within_ms``.  A view can only answer impressions of its own
    span and the one before, so it is put in both, and each impression takes the next view
    after it; impressions and views are never paired.
    """
    records = _page_views(raw, tz, ["mid", "ts", "day"], _item_details())
    span = F.floor(F.col("ts") / within_ms)
    who = ["mid", "item", "item_type", "ts"]
    shown = records.where("day IS NOT NULL").select("mid", "ts", "day", F.inline("displays")).where("item IS NOT NULL")
    shown = shown.groupBy(*who, "day", "display_type", "pos_id").agg(F.count(F.lit(1)).alias("shown"))
    views = records.where("item IS NOT NULL AND ts IS NOT NULL").select(*who).distinct()
    views = views.withColumn("view_ts", F.col("ts")).withColumn("span", F.explode(F.array(span - 1, span)))
    rows = shown.withColumn("span", span).unionByName(views, allowMissingColumns=True)

    # Latest first; of equal times the views come last, as they answer nothing of that moment.
    later = Window.partitionBy("mid", "item", "item_type", "span").orderBy(F.desc("ts"), F.col("view_ts").isNotNull())
    rows = rows.withColumn("next_view", F.last("view_ts", ignorenulls=True).over(later.rowsBetween(Window.unboundedPreceding, 0)))
    answered = F.try_subtract("next_view", "ts") <= within_ms
    return rows.where("shown IS NOT NULL").groupBy("day", "display_type", "pos_id").agg(
        F.sum("shown").alias("impressions"), F.coalesce(F.sum(F.when(answered, F.col("shown"))), F.lit(0)).alias("clicked")
    )


def _change_day(tz: str) -> Column:
    return event_day(F.try_multiply("ts", F.lit(1000).cast("bigint")), tz)


def sku_daily_stats(raw_logs: DataFrame, changes: DataFrame, tz: str) -> DataFrame:
    """Every sku's day: impressions, views, carts, favorites, sales and comments."""
    records = _page_views(raw_logs, tz, ["day"], _item_details())
    seen = F.array(F.struct(F.lit("views").alias("what"), "item", "item_type"))
    shown = F.transform(
        "displays", lambda d: F.struct(F.lit("impressions").alias("what"), d["item"].alias("item"), d["item_type"].alias("item_type"))
    )
    logs = records.select("day", F.inline(F.concat(seen, F.coalesce(shown, F.array().cast(
        "array<struct<what:string,item:string,item_type:string>>")))))
    logs = logs.where(F.col("item_type") == SKU).select("day", F.col("item").alias(SKU), "what")

    whats = {"cart_info": "cart_adds", "favor_info": "favorites", "order_detail": "order_lines", "comment_info": "comments"}
    added = C.clean(changes).where((F.col("op") == "insert") & F.col("table_name").isin(*whats))
    is_line = F.col("table_name") == "order_detail"
    units = J.integer(F.col("data")["sku_num"])
    added = added.select(
        _change_day(tz).alias("day"),
        J.text(F.col("data")[SKU]).alias(SKU),
        F.create_map(*[F.lit(x) for pair in whats.items() for x in pair])[F.col("table_name")].alias("what"),
        F.when(is_line, units).alias("units"),
        F.when(is_line, J.number(F.col("data")["order_price"]) * units).alias("amount"),
    )
    rows = logs.unionByName(added, allowMissingColumns=True).where(f"day IS NOT NULL AND {SKU} IS NOT NULL")

    def count(what: str) -> Column:
        return F.count(F.when(F.col("what") == what, 1)).alias(what)

    return rows.groupBy("day", SKU).agg(
        *[count(what) for what in ("impressions", "views", "cart_adds", "favorites", "order_lines")],
        F.coalesce(F.try_sum("units"), F.lit(0)).alias("units"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("amount"),
        count("comments"),
    )


def order_lifecycle(changes: DataFrame) -> DataFrame:
    """One row for each order: the statuses it went through, and its payment.

    Changes count in the order of their commit, so a late record undoes nothing newer.
    """
    data = F.col("data")
    of_order = F.col("table_name") == "order_info"
    rows = C.clean(changes).where(
        F.col("op").isin("insert", "update", "delete") & F.col("table_name").isin("order_info", "payment_info")
    ).select(
        J.text(F.when(of_order, data["id"]).otherwise(data["order_id"])).alias("order_id"),
        of_order.alias("of_order"),
        (~of_order & F.coalesce(J.json_type(data["callback_time"]) != "null", F.lit(False))).alias("paid"),
        "ts", "seq", "op",
        J.text(data["order_status"]).alias("status"),
        J.number(data["total_amount"]).alias("amount"),
    ).where("order_id IS NOT NULL")
    place = F.struct("ts", "seq")  # a missing time sorts first

    def of(which: str, value: Column | str) -> Column:
        return F.when(F.col(which), F.col(value) if isinstance(value, str) else value)

    step = F.when(F.col("status").isNotNull(), F.struct("ts", "seq", "status"))
    orders = rows.groupBy("order_id").agg(
        F.transform(F.sort_array(F.collect_list(of("of_order", step))), lambda s: s["status"]).alias("steps"),
        F.max_by("op", of("of_order", place)).alias("last_op"),
        F.min(of("of_order", "ts")).alias("ordered_at"),
        F.max_by("amount", of("of_order", place)).alias("order_amount"),
        F.min(of("paid", "ts")).alias("paid_at"),
        F.max_by("amount", of("paid", place)).alias("paid_amount"),
    )
    changed = F.filter("steps", lambda s, i: (i == 0) | (s != F.get("steps", i - 1)))
    return orders.select(
        "order_id", changed.alias("statuses"), F.try_element_at("steps", F.lit(-1)).alias("status"),
        F.coalesce(F.col("last_op") == "delete", F.lit(False)).alias("deleted"),
        "ordered_at", "order_amount", "paid_at", "paid_amount",
    )


def order_changes(changes: DataFrame, rules: DataFrame) -> DataFrame:
    """The change job's decisions about facts and dimensions that order lines are made of.
    Rows copied from before the capture count as inserts of dimensions, not as facts."""
    job = C.job_rows(C.bootstrap_as_insert(changes), rules, [C.BOOTSTRAPPED, "ts"]).where("sink IS NOT NULL")
    return stored(job.drop("value", "payload"))


def order_facts(job: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Order lines, and for each change of an order its ``seq, order_id, user_id, province_id``."""
    facts = job.where((F.col("route") == C.FACT) & ~F.col(C.BOOTSTRAPPED))
    field = F.col("pruned_map")
    lines = facts.where("sink = 'dwd_order_detail'").select(
        "seq", "received_at", "ts",
        J.text(field["order_id"]).alias("order_id"),
        J.text(field["sku_id"]).alias("sku_id"),
        J.number(field["order_price"]).alias("order_price"),
        J.integer(field["sku_num"]).alias("sku_num"),
    )
    orders = facts.where("sink = 'dwd_order_info'").select(
        "seq", J.text(field["id"]).alias("order_id"),
        J.text(field["user_id"]).alias("user_id"), J.text(field["province_id"]).alias("province_id"),
    )
    return lines, orders.where("order_id IS NOT NULL")


def described_lines(lines: DataFrame, dims: DataFrame) -> DataFrame:
    """Order lines (with ``has_order, user_id, province_id``) with their user, province, sku
    and trademark as they were when the line was received."""
    for table, key, columns in (
        ("dim_user_info", "user_id", {"user_level": "user_level"}),
        ("dim_base_province", "province_id", {"name": "province"}),
        ("dim_sku_info", "sku_id", {"sku_name": "sku_name", "tm_id": "tm_id"}),
        ("dim_base_trademark", "tm_id", {"tm_name": "trademark"}),
    ):
        versions = D.history(dims.where(F.col("sink_table") == table))
        lines = D.enrich_as_of(stored(lines), key, versions, list(columns)).drop("matched").withColumnsRenamed(columns)
    return lines.select(
        "seq", "ts", "order_id", "sku_id", "order_price", "sku_num",
        (F.col("order_price") * F.col("sku_num")).alias("amount"),
        "has_order", "user_id", "user_level", "province", "sku_name", "trademark",
    )


def order_lines(changes: DataFrame, rules: DataFrame) -> DataFrame:
    """Order lines with their order, and with the user, province, sku and trademark as they
    were when the line was received.

    An order may arrive before or after its lines.
    """
    job = order_changes(changes, rules)
    lines, orders = order_facts(job)
    order = F.struct("user_id", "province_id")
    orders = orders.groupBy("order_id").agg(F.max_by(order, "seq").alias("order"))
    wide = lines.join(orders, "order_id", "left").select(
        *lines.columns, F.col("order").isNotNull().alias("has_order"), "order.user_id", "order.province_id"
    )
    return described_lines(wide, C.dimension_rows(job))


def sales_by_dimension(lines: DataFrame) -> DataFrame:
    """Sales of each day in total and by province, trademark and user level."""
    names = ("province", "trademark", "user_level")
    members = [F.struct(F.lit("total").alias("dimension"), F.lit(None).cast("string").alias("member"))]
    members += [F.struct(F.lit(name).alias("dimension"), F.col(name).alias("member")) for name in names]
    rows = lines.select(
        _change_day("UTC").alias("day"), "order_id", "user_id", "sku_num", "amount", F.inline(F.array(*members))
    )
    return rows.groupBy("day", "dimension", "member").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("user_id").alias("buyers"),
        F.coalesce(F.try_sum("sku_num"), F.lit(0)).alias("units"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("amount"),
    )
