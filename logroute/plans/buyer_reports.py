"""Reports on buyers and their orders: what leads to a purchase, what is bought together,
and whether the books agree."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logroute.functions import json as J
from logroute.functions.time import event_day
from logroute.operators import changes as C
from logroute.operators import logs as L
from logroute.operators.linked import linked_groups
from logroute.operators.timelines import AFTER, BEFORE, around

CENTS_OFF = 0.005


def purchase_funnel(raw_logs: DataFrame, pages: Sequence[str], within_ms: int, tz: str) -> DataFrame:
    """Devices of each day that went through the first ``pages`` in order, for each step.

    The first view decides the day, and the last comes at most ``within_ms`` after it.  Each
    first view is followed to the earliest view of the next page, then of the one after;
    nothing is lost by that, as a later one would only leave less time.
    """
    records = L.accepted(L.log_records(raw_logs, tz, ["mid", "ts", "is_start", "page_id"]))
    views = records.where(~F.col("is_start") & F.col("page_id").isin(*pages)).select("mid", "ts", "page_id").distinct()
    at = views.where(F.col("page_id") == pages[0]).select("mid", "ts", F.col("ts").alias("first_ts"))
    at = at.withColumn("day", event_day("first_ts", tz)).where("day IS NOT NULL")
    reached = at.select("day", "mid", F.lit(1).alias("step"))
    for step, page in enumerate(pages[1:], 2):
        events = views.where(F.col("page_id") == page).withColumn("event", F.struct("ts"))
        found = around(at.withColumn("side", F.lit(AFTER)), events, ["mid"])
        found = found.where(F.try_subtract("next.ts", "first_ts") <= within_ms)
        # Of a day's first views that lead to the same view, the latest has most time left.
        at = found.groupBy("mid", "day", F.col("next.ts").alias("ts")).agg(F.max("first_ts").alias("first_ts"))
        reached = reached.union(at.select("day", "mid", F.lit(step)))
    steps = reached.groupBy("day", "step").agg(F.count_distinct("mid").alias("devices"))
    first = steps.where("step = 1").select("day", F.col("devices").alias("entered"))
    names = F.array(*map(F.lit, pages))
    return steps.join(first, "day").select(
        "day", "step", F.get(names, F.col("step") - 1).alias("page_id"), "devices", (F.col("devices") / F.col("entered")).alias("share")
    )


def order_attribution(raw_logs: DataFrame, changes: DataFrame, within_ms: int) -> DataFrame:
    """Each order with the number of its buyer's app records in the time before it, and the
    channels of the first and the last of them.

    Orders and records of a user are never paired: an order looks up what lies around the
    two ends of its span.
    """
    data = F.col("data")
    orders = C.clean(changes).where("table_name = 'order_info' AND op = 'insert'").select(
        J.text(data["id"]).alias("order_id"),
        F.struct("seq", J.text(data["user_id"]).alias("uid"), "ts", J.number(data["total_amount"]).alias("amount")).alias("order"),
    )
    orders = orders.where("order_id IS NOT NULL").groupBy("order_id").agg(F.min_by("order", "order.seq").alias("order"))
    orders = orders.select("order_id", "order.*")

    details = {"uid": J.text(J.field("_doc", "$.common.uid")), "channel": J.text(J.field("_doc", "$.common.ch"))}
    touches = L.accepted(L.log_records(raw_logs, "UTC", ["mid", "ts"], details))
    touches = touches.select("uid", "ts", F.struct("ts", "seq", "channel", "mid").alias("event"))
    end = F.try_multiply("ts", F.lit(1000).cast("bigint"))
    ends = F.array(
        F.struct(F.try_subtract(end, F.lit(within_ms).cast("bigint")).alias("ts"), F.lit(BEFORE).alias("side")),
        F.struct(end.alias("ts"), F.lit(AFTER).alias("side")),
    )
    found = around(orders.select("order_id", "uid", F.inline(ends)), touches, ["uid"])

    def at(side: int, column: str) -> Column:
        return F.max(F.when(F.col("side") == side, F.col(column)))

    found = found.groupBy("order_id").agg(
        (at(AFTER, "passed") - at(BEFORE, "passed")).alias("touches"), at(BEFORE, "next").alias("first"), at(AFTER, "last").alias("last")
    ).where("touches > 0")
    return orders.join(found, "order_id", "left").select(
        "order_id", F.col("uid").alias("user_id"), F.col("ts").alias("ordered_at"), "amount",
        F.coalesce("touches", F.lit(0)).alias("touches"),
        F.col("first.channel").alias("first_channel"), F.col("last.channel").alias("last_channel"), F.col("last.mid").alias("last_mid"),
    )


def order_settlement(changes: DataFrame) -> DataFrame:
    """Each order's total beside the sums of its lines and payments, and the first problem.

    Only the current rows count; of several changes of a row, the last by commit time.
    """
    data = F.col("data")
    is_order, is_line = F.col("table_name") == "order_info", F.col("table_name") == "order_detail"
    paid = F.coalesce(J.json_type(data["callback_time"]) != "null", F.lit(False))
    amount = J.number(data["total_amount"])
    row = F.struct(
        "ts", "seq", "op",
        J.text(F.when(is_order, data["id"]).otherwise(data["order_id"])).alias("order_id"),
        F.when(is_line, J.number(data["order_price"]) * J.number(data["sku_num"])).when(is_order | paid, amount).alias("amount"),
    )
    rows = C.clean(changes).where(
        F.col("op").isin("insert", "update", "delete") & F.col("table_name").isin("order_info", "order_detail", "payment_info")
    ).select("table_name", J.text(data["id"]).alias("id"), row.alias("row")).where("id IS NOT NULL")
    current = rows.groupBy("table_name", "id").agg(F.max("row").alias("row")).select("table_name", "row.*")
    current = current.where((F.col("op") != "delete") | is_order).where("order_id IS NOT NULL")

    def total(table: str) -> Column:
        return F.sum(F.when(F.col("table_name") == table, F.col("amount")))

    sums = current.groupBy("order_id").agg(
        total("order_info").alias("order_amount"),
        total("order_detail").alias("lines_amount"),
        total("payment_info").alias("paid_amount"),
        F.bool_or(is_order & (F.col("op") == "delete")).alias("deleted"),
    )

    def off(column: str) -> Column:
        return F.abs(F.col(column) - F.col("order_amount")) >= CENTS_OFF

    problem = (
        F.when(F.col("order_amount").isNull(), "no_order")
        .when(F.col("lines_amount").isNull(), "no_lines")
        .when(off("lines_amount"), "lines_differ")
        .when(off("paid_amount"), "paid_differ")
    )
    return sums.where("NOT deleted").drop("deleted").withColumn("problem", problem)


def skus_bought_together(changes: DataFrame) -> DataFrame:
    """Pairs of skus that share orders: how many, the share of the first one's orders, and the
    lift over chance."""
    data = F.col("data")
    lines = C.clean(changes).where("table_name = 'order_detail' AND op = 'insert'").select(
        J.text(data["order_id"]).alias("order_id"), J.text(data["sku_id"]).alias("sku_id")
    )
    lines = lines.where("order_id IS NOT NULL AND sku_id IS NOT NULL").distinct()
    other = lines.withColumnRenamed("sku_id", "other_sku_id")
    pairs = lines.join(other, "order_id").where("sku_id < other_sku_id")
    pairs = pairs.groupBy("sku_id", "other_sku_id").agg(F.count(F.lit(1)).alias("orders"))
    both = F.array(F.struct("sku_id", "other_sku_id"), F.struct(F.col("other_sku_id").alias("sku_id"), F.col("sku_id").alias("other_sku_id")))
    pairs = pairs.select("orders", F.inline(both))

    held = lines.groupBy("sku_id").agg(F.count(F.lit(1)).alias("held"))
    others = held.toDF("other_sku_id", "other_held")
    baskets = lines.agg(F.count_distinct("order_id")).scalar()
    share = F.col("orders") / F.col("held")
    return pairs.join(held, "sku_id").join(others, "other_sku_id").select(
        "sku_id", "other_sku_id", "orders", share.alias("share"), (F.col("orders") * baskets / (F.col("held") * F.col("other_held"))).alias("lift")
    )


def customer_identity(raw_logs: DataFrame, changes: DataFrame) -> DataFrame:
    """Devices and accounts, each with the customer it belongs to.

    A record links its device and account; accounts are linked by a phone number or email
    that both ever had.  Accounts with equal contacts are linked to the smallest of them, not
    to each other.  A member is written as its kind and id, so a customer's smallest member
    is its smallest account, or its device where it has none.
    """

    def member(kind: str, value: Column) -> Column:
        return F.when(F.regexp_like(value, F.lit("\\S")), F.concat(F.lit(f"{kind}:"), value))

    records = L.accepted(L.log_records(raw_logs, "UTC", ["mid"], {"uid": J.text(J.field("_doc", "$.common.uid"))}))
    seen = records.select(member("device", F.col("mid")).alias("a"), member("account", F.col("uid")).alias("b")).distinct()

    data = F.col("data")
    contacts = F.array(*[F.struct(F.lit(c).alias("kind"), J.text(data[c]).alias("contact")) for c in ("phone_num", "email")])
    users = C.clean(changes).where("table_name = 'user_info'").select(member("account", J.text(data["id"])).alias("a"), F.inline(contacts))
    users = users.distinct()
    reached = users.where(F.regexp_like("contact", F.lit("\\S")) & F.col("a").isNotNull())
    first = reached.groupBy("kind", "contact").agg(F.min("a").alias("b"))
    shared = reached.join(first, ["kind", "contact"]).select("a", "b")

    groups = linked_groups(seen.union(shared))
    members = seen.select(F.explode(F.array("a", "b")).alias("member")).union(users.select("a")).where("member IS NOT NULL").distinct()
    members = members.join(groups, "member", "left").select("member", F.coalesce("label", "member").alias("customer"))
    kind = F.substring_index("member", ":", 1)
    sizes = members.groupBy("customer").agg(
        F.count_if(kind == "device").alias("devices"), F.count_if(kind == "account").alias("accounts")
    )
    return members.join(sizes, "customer").select(
        kind.alias("kind"), F.expr("substring(member, instr(member, ':') + 1)").alias("id"), "customer", "devices", "accounts"
    )
