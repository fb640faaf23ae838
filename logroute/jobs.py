"""One entry point per query, each over a folder of raw tables.

Every function takes a SparkSession and the folder that holds the tables as
``<folder>/<table>.parquet`` and returns a DataFrame; nothing is collected.  Jobs
that write (topics, archives, dimension tables) write below a fresh folder under
the session's checkpoint root and return what they wrote, read back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logroute import session
from logroute.functions import json as J
from logroute.functions.time import event_day as _event_day
from logroute.operators import changes as C
from logroute.operators import dimensions as D
from logroute.operators import logs as L
from logroute.operators import rules as RU
from logroute.plans import buyer_reports, cdc_job, change_audit, log_job
from logroute.plans import reports as REP
from logroute.plans import recommendations, shop_reports
from logroute.sources import raw as R
from logroute.sources import archive, jdbc, topics

# The pages on the way from an item to its purchase, in order.
PURCHASE_PAGES = ("good_detail", "cart", "trade", "payment")


def _app_log(spark: SparkSession, folder: str) -> DataFrame:
    session.configure(spark)
    return R.read_raw(spark, folder, R.APP_LOG)


# ---------------------------------------------------------------- raw feeds


def delivery_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Each arrival seq of the log and change feeds exactly once, with its copy count."""
    session.configure(spark)
    logs = R.delivery_copies(R.read_raw(spark, folder, R.APP_LOG), R.APP_LOG)
    changes = R.delivery_copies(R.read_raw(spark, folder, R.DB_CHANGES), R.DB_CHANGES)
    return logs.unionByName(changes)


# ---------------------------------------------------------------- JSON


def json_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Strict JSON parse of every distinct message: ok, compact doc and key count."""
    raw = R.one_per_seq(_app_log(spark, folder))
    doc = J.strict_object("value")
    parsed = raw.withColumn("_d", doc)
    return parsed.select(
        "seq",
        "received_at",
        "value",
        F.col("_d").isNotNull().alias("ok"),
        J.to_text("_d").alias("doc"),
        F.size(J.as_object("_d")).alias("n_keys"),
    ).withColumn("n_keys", F.when(F.col("ok"), F.col("n_keys")))


def _objects(spark: SparkSession, folder: str) -> DataFrame:
    raw = R.one_per_seq(_app_log(spark, folder))
    return J.materialize(raw.select("seq", J.strict_object("value").alias("doc"))).filter(F.col("doc").isNotNull())


def json_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Typed fields the log job reads from each JSON-object message."""
    fields = ["mid", "is_new_in", "ts", "page_id", "has_common", "start_size", "n_displays"]
    rec = L.log_records(_app_log(spark, folder), columns=["ok", *fields]).filter(F.col("ok"))
    return rec.select("seq", *fields).withColumnRenamed("is_new_in", "is_new")


def json_set_field(
    spark: SparkSession, folder: str, path: str = "common.is_new", value: str = "0"
) -> DataFrame:
    """Each JSON-object message with the field at ``path`` set to the string ``value``."""
    objs = _objects(spark, folder)
    new_doc = J.set_path("doc", path, J.string_variant(F.lit(value)))
    return J.materialize(objs.select("seq", J.to_text(new_doc).alias("doc"))).filter(F.col("doc").isNotNull())


def json_serialize(spark: SparkSession, folder: str) -> DataFrame:
    """Each JSON-object message written back as compact JSON text, nulls kept."""
    return _objects(spark, folder).select("seq", J.to_text("doc").alias("text"))


def event_day(spark: SparkSession, folder: str, tz: str = "UTC") -> DataFrame:
    """Calendar day (yyyyMMdd in ``tz``) of each message's event time."""
    objs = _objects(spark, folder)
    ts = J.integer(J.field("doc", "$.ts"), digit_strings=True)
    return objs.select("seq", ts.alias("ts")).withColumn("day", _event_day("ts", tz))


# ---------------------------------------------------------------- log job


def log_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantines the messages the log job cannot process, with the first check each fails."""
    out = session.run_folder(spark, "log_rejects")
    L.rejected(L.parse_app_log(_app_log(spark, folder))).distinct().write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def first_visit_day(spark: SparkSession, folder: str, tz: str = "UTC") -> DataFrame:
    """Each device's first new-visitor claim in arrival order, and its claim counts."""
    acc = L.accepted(L.log_records(_app_log(spark, folder), tz, ["mid", "day", "is_new_in"]))
    return L.first_visit_days(acc)


def visitor_flag(spark: SparkSession, folder: str, tz: str = "UTC") -> DataFrame:
    """Corrected new-visitor flag of every accepted record."""
    flagged = L.visitor_flags(_app_log(spark, folder), tz)
    return flagged.select("seq", "mid", "ts", "day", "is_new_in", "first_day", "is_new")


def _payload(spark: SparkSession, folder: str, tz: str = "UTC") -> DataFrame:
    payload, _ = log_job.flagged_payload(_app_log(spark, folder), tz)
    return payload


def _displays(spark: SparkSession, folder: str, tz: str = "UTC") -> DataFrame:
    """Displays of the accepted records.  They carry no flag, so none is corrected."""
    parents = ["value", "mid", "day", "page_id", "is_start", "n_displays"]
    records = L.accepted(L.log_records(_app_log(spark, folder), tz, parents))
    return L.display_log(L.with_displays(records))


def start_log(spark: SparkSession, folder: str, tz: str = "UTC") -> DataFrame:
    """App-start records, whole, with the corrected flag."""
    return L.start_log(_payload(spark, folder, tz))


def page_log(spark: SparkSession, folder: str, tz: str = "UTC") -> DataFrame:
    """Every accepted non-start record, whole, with the corrected flag."""
    return L.page_log(_payload(spark, folder, tz))


def display_log(spark: SparkSession, folder: str, tz: str = "UTC") -> DataFrame:
    """One row per displays element of the non-start records."""
    return _displays(spark, folder, tz).drop("day")


def log_fanout(spark: SparkSession, folder: str, tz: str = "UTC") -> DataFrame:
    """Start, page and display messages from one pass and one flag correction."""
    return log_job.log_job_rows(_app_log(spark, folder), tz).select("topic", "seq", "pos", "value")


def log_job_batch(spark: SparkSession, folder: str, tz: str = "UTC") -> DataFrame:
    """Backfill: write the three topics and the quarantine, return the topic rows."""
    out = session.run_folder(spark, "log_job_batch")
    return log_job.run_log_job(spark, _app_log(spark, folder), out, tz)


def new_visitor_page_views(spark: SparkSession, folder: str, tz: str = "UTC") -> DataFrame:
    """Page views by devices that are still new visitors after correction."""
    flags = L.visitor_flags(_app_log(spark, folder), tz, ["is_start", "page_id"])
    views = flags.filter(~F.col("is_start") & (F.col("is_new") == "1") & F.col("page_id").isNotNull())
    return views.select("seq", "mid", "ts", "day", "page_id")


# ---------------------------------------------------------------- change job

# Default moment for the as-of views: the middle of the shop's receipt span, in
# UTC.  A moment given without an offset is read in the session time zone.
DEFAULT_AT = "2026-03-08T00:00:00Z"


def _rules(spark: SparkSession, folder: str) -> DataFrame:
    session.configure(spark)
    return R.read_table(spark, folder, R.RULES).select(*RU.RULE_COLUMNS)


def _changes(spark: SparkSession, folder: str) -> DataFrame:
    session.configure(spark)
    return C.parse_changes(R.read_raw(spark, folder, R.DB_CHANGES))


def _decisions(spark: SparkSession, folder: str) -> DataFrame:
    return C.job_rows(_changes(spark, folder), _rules(spark, folder))


def routing_rules(spark: SparkSession, folder: str) -> DataFrame:
    """One rule per source table and operation, the largest rule_seq winning."""
    return RU.routing_rules(_rules(spark, folder))


def routing_rules_as_of(spark: SparkSession, folder: str, at: str = DEFAULT_AT) -> DataFrame:
    """The rules in force at ``at``."""
    return RU.rules_as_of(_rules(spark, folder), at)


def dim_table_specs(spark: SparkSession, folder: str) -> DataFrame:
    """Dimension tables derived from all rules; valid ones are created in the catalog."""
    specs = session.stored(RU.dim_table_specs(_rules(spark, folder)))
    out = session.run_folder(spark, "dim_table_specs")
    cdc_job.provision(spark, specs, session.database_of(out), out)
    return specs


def routing_rule_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Problems of each routing rule."""
    return RU.validate_rules(_rules(spark, folder))


def cdc_valid_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Every JSON-object change record with its clean / dirty verdict."""
    ch = _changes(spark, folder).filter(F.col("ok"))
    return ch.select("seq", "table_name", "op", "kept", "reason")


def cdc_route(spark: SparkSession, folder: str) -> DataFrame:
    """Each clean change matched to its rule (all rules, whatever their save time)."""
    routed = C.route_static(_changes(spark, folder), _rules(spark, folder))
    return routed.select(
        "seq", "table_name", "op", F.col("rule_seq").isNotNull().alias("matched"), "rule_seq", "sink_type", "sink_table"
    )


def cdc_split(spark: SparkSession, folder: str) -> DataFrame:
    """Clean changes split into fact, dimension and unrouted by their rule's sink type."""
    routed = C.route_static(_changes(spark, folder), _rules(spark, folder))
    s = C.side(F.col("sink_type"))
    return routed.select(
        "seq", "table_name", "op", s.alias("side"), F.when(s != C.UNROUTED, F.col("sink_table")).alias("sink_table")
    )


def cdc_prune_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Routed changes with only the fields their rule lists."""
    routed = C.route_static(_changes(spark, folder), _rules(spark, folder))
    rows = routed.filter(F.col("sink_type").isin(RU.FACT_SINK, RU.DIMENSION_SINK))
    view = C.pruned(F.col("data"), F.col("sink_columns"), F.col("sink_type"))
    return rows.select("seq", "sink_type", "sink_table", C.map_json(view).alias("pruned"), F.size(view).alias("n_fields"))


def cdc_fact_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Write every fact's pruned data to its rule's topic and read the topics back."""
    routed = C.route_static(_changes(spark, folder), _rules(spark, folder))
    facts = routed.filter(F.col("sink_type") == RU.FACT_SINK)
    view = C.pruned(F.col("data"), F.col("sink_columns"), F.col("sink_type"))
    msgs = facts.select(F.col("sink_table").alias("topic"), "seq", C.map_json(view).alias("value"))
    out = session.run_folder(spark, "cdc_fact_topics")
    topics.write_folder_topics(msgs, out, in_seq_order=True)
    return topics.read_folder_topics(spark, out).select("topic", "seq", "value")


def cdc_rule_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Each clean change's live rule (saved by its receipt) beside its static rule.

    Both lookups are broadcast joins chained on the same rows, so the change feed
    is read once and never shuffled for the comparison.
    """
    rules = _rules(spark, folder)
    live = C.route_live(_changes(spark, folder), rules).select(
        "seq", "table_name", "op", "received_at", "data",
        F.col("rule_seq").alias("live_rule_seq"),
        F.col("sink_type").alias("live_sink_type"),
        F.col("sink_table").alias("live_sink_table"),
    )
    static = RU.materialized(RU.static_routes(rules)).select(
        F.col("source_table").alias("_s_src"), F.col("operate_type").alias("_s_op"),
        F.col("rule_seq").alias("static_rule_seq"),
    )
    cond = (F.col("table_name") == F.col("_s_src")) & (F.col("op") == F.col("_s_op"))
    both = live.join(RU.small_side(static), cond, "left")
    return both.select(
        "seq", "table_name", "op", "live_rule_seq", "live_sink_type", "live_sink_table", "static_rule_seq",
        (~F.col("live_rule_seq").eqNullSafe(F.col("static_rule_seq"))).alias("changed"),
    )


def cdc_job_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the change job: topics, dimension tables and quarantine written; the
    decision of every record returned."""
    out = session.run_folder(spark, "cdc_job_batch")
    job = cdc_job.run_cdc_job(spark, R.read_raw(spark, folder, R.DB_CHANGES), _rules(spark, folder), out, session.database_of(out))
    return job.select("seq", "route", "reason", "sink", "rule_seq", "table_name", "op", "payload")


def cdc_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantines the change records the job cannot route, with the first reason each fails."""
    out = session.run_folder(spark, "cdc_rejects")
    C.rejects(_decisions(spark, folder)).write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def dim_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Current row of every dimension key after all changes, stored in the catalog's tables."""
    out = session.run_folder(spark, "dim_snapshot")
    D.snapshot(C.dimension_rows(_decisions(spark, folder))).write.partitionBy("sink_table").parquet(f"{out}/rows")
    rows = spark.read.schema(D.SNAPSHOT).parquet(f"{out}/rows")
    cdc_job.store_dimensions(spark, rows, _rules(spark, folder), session.database_of(out), f"{out}/tables")
    return rows.select("sink_table", "pk", "columns", "last_seq")


def dim_snapshot_as_of(spark: SparkSession, folder: str, at: str = DEFAULT_AT) -> DataFrame:
    """Every dimension table as it stood at ``at``."""
    return D.snapshot_as_of(C.dimension_rows(_decisions(spark, folder)), at)


def dim_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every dimension key with its period of validity."""
    return D.history(C.dimension_rows(_decisions(spark, folder)))


def order_user_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Order facts with the user version current when the order was received."""
    job = _decisions(spark, folder)
    facts = job.filter((F.col("route") == C.FACT) & (F.col("sink") == "dwd_order_info")).select(
        "seq",
        "received_at",
        C.variant_text(F.element_at("pruned_map", "id")).alias("order_id"),
        C.variant_text(F.element_at("pruned_map", "user_id")).alias("user_id"),
    )
    users = D.history(C.dimension_rows(job).filter(F.col("sink_table") == "dim_user_info"))
    enriched = D.enrich_as_of(facts, "user_id", users, ["user_level", "gender"])
    return enriched.select("seq", "order_id", "user_id", "matched", "user_level", "gender")


def order_detail_sku_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Order-detail facts with the sku version (price, trademark) current at receipt."""
    job = _decisions(spark, folder)
    facts = job.filter((F.col("route") == C.FACT) & (F.col("sink") == "dwd_order_detail")).select(
        "seq",
        "received_at",
        C.variant_text(F.element_at("pruned_map", "id")).alias("detail_id"),
        C.variant_text(F.element_at("pruned_map", "sku_id")).alias("sku_id"),
    )
    skus = D.history(C.dimension_rows(job).filter(F.col("sink_table") == "dim_sku_info"))
    enriched = D.enrich_as_of(facts, "sku_id", skus, ["price", "tm_id"])
    return enriched.select("seq", "detail_id", "sku_id", "matched", "price", "tm_id")


def dimension_change_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Applied dimension changes per table and receipt day, by operation."""
    return D.change_rates(C.dimension_rows(_decisions(spark, folder)))


def dim_bootstrap_load(spark: SparkSession, folder: str) -> DataFrame:
    """Dimension tables with the rows that existed before the change capture began."""
    out = session.run_folder(spark, "dim_bootstrap_load")
    return cdc_job.load_bootstrapped(spark, _changes(spark, folder), _rules(spark, folder), out, session.database_of(out))


def rule_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Changes without a usable rule at their receipt, delivered by the rules saved since."""
    out = session.run_folder(spark, "rule_backfill")
    late = cdc_job.deliver_missed(spark, _changes(spark, folder), _rules(spark, folder), out, session.database_of(out))
    return late.select("seq", "route", "sink", "rule_seq", "payload")


# ---------------------------------------------------------------- shop reports


def order_wide_job(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines with their order, user, province, sku and trademark, stored for later jobs."""
    out = session.run_folder(spark, "order_wide_job")
    shop_reports.order_lines(_changes(spark, folder), _rules(spark, folder)).write.parquet(f"{out}/lines")
    return spark.read.parquet(f"{out}/lines")


def sales_by_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Daily sales in total and by province, trademark and user level."""
    return shop_reports.sales_by_dimension(order_wide_job(spark, folder))


def order_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Each order's statuses and payment."""
    return shop_reports.order_lifecycle(_changes(spark, folder))


def visit_sessions(spark: SparkSession, folder: str, gap_minutes: int = 30) -> DataFrame:
    """Visits of each device, cut after ``gap_minutes`` without a view."""
    return shop_reports.visit_sessions(_app_log(spark, folder), gap_minutes * 60_000)


def display_click_through(spark: SparkSession, folder: str, tz: str = "UTC", within_hours: int = 24) -> DataFrame:
    """Impressions that led the device to open the item within ``within_hours``."""
    return shop_reports.display_click_through(_app_log(spark, folder), tz, within_hours * 3_600_000)


def sku_daily_stats(spark: SparkSession, folder: str, tz: str = "UTC") -> DataFrame:
    """Every sku's day from impression to sale."""
    return shop_reports.sku_daily_stats(_app_log(spark, folder), _changes(spark, folder), tz)


def purchase_funnel(
    spark: SparkSession, folder: str, pages: Sequence[str] = PURCHASE_PAGES, within_hours: int = 24, tz: str = "UTC"
) -> DataFrame:
    """Devices per day that get from an item's page to the payment, step by step."""
    return buyer_reports.purchase_funnel(_app_log(spark, folder), pages, within_hours * 3_600_000, tz)


def order_attribution(spark: SparkSession, folder: str, within_days: int = 7) -> DataFrame:
    """The app channels that brought each order's buyer in the days before."""
    return buyer_reports.order_attribution(_app_log(spark, folder), _changes(spark, folder), within_days * 86_400_000)


def order_settlement(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each order's total, lines and payments agree."""
    return buyer_reports.order_settlement(_changes(spark, folder))


def skus_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of skus that were ordered together, with their lift over chance."""
    return buyer_reports.skus_bought_together(_changes(spark, folder))


def customer_identity(spark: SparkSession, folder: str) -> DataFrame:
    """The devices and accounts of each customer."""
    return buyer_reports.customer_identity(_app_log(spark, folder), _changes(spark, folder))


def sku_recommendations(spark: SparkSession, folder: str, count: int = 10) -> DataFrame:
    """The ``count`` skus that each user would like next."""
    interests = recommendations.interest(_app_log(spark, folder), _changes(spark, folder))
    return recommendations.recommend(interests, count)


def change_gap_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Changes that do not find their row as an earlier change left it."""
    session.configure(spark)
    return change_audit.broken_changes(R.read_raw(spark, folder, R.DB_CHANGES))


# ---------------------------------------------------------------- reports


def log_split_reconciliation(spark: SparkSession, folder: str, tz: str = "UTC") -> DataFrame:
    """How many messages went to each topic, to rejects, or were re-deliveries."""
    raw = _app_log(spark, folder)
    records = L.log_records(raw, tz)
    acc = L.accepted(records)
    payload = L.with_payload(L.correct_claims(acc, L.first_visit_days(acc)))
    return REP.log_split_reconciliation(raw, records, L.fan_out(payload))


def daily_active_devices(spark: SparkSession, folder: str, tz: str = "UTC") -> DataFrame:
    """Distinct devices and records per event day."""
    return REP.daily_active_devices(L.accepted(L.log_records(_app_log(spark, folder), tz, ["mid", "day", "is_start"])))


def daily_active_devices_approx(spark: SparkSession, folder: str, tz: str = "UTC") -> DataFrame:
    """Estimated distinct devices per event day, for fast dashboards."""
    return REP.daily_active_devices_approx(L.accepted(L.log_records(_app_log(spark, folder), tz, ["mid", "day"])))


def daily_new_visitors(spark: SparkSession, folder: str, tz: str = "UTC") -> DataFrame:
    """Devices that remain new visitors, and their records, per event day."""
    return REP.daily_new_visitors(L.visitor_flags(_app_log(spark, folder), tz))


def daily_flag_demotions(spark: SparkSession, folder: str, tz: str = "UTC") -> DataFrame:
    """New-visitor claims lowered to 0 per event day."""
    return REP.daily_flag_demotions(L.visitor_flags(_app_log(spark, folder), tz))


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    """How late events arrive after they happen, per receipt day."""
    return REP.late_arrival_profile(L.accepted(L.log_records(_app_log(spark, folder), columns=["received_at", "ts"])))


def app_error_counts(spark: SparkSession, folder: str, tz: str = "UTC") -> DataFrame:
    """App error reports per event day and error code."""
    records = L.log_records(_app_log(spark, folder), tz, ["mid", "day", "page_is_object"], L.error_details())
    return REP.app_error_counts(L.accepted(records))


def page_views_by_page(spark: SparkSession, folder: str, tz: str = "UTC") -> DataFrame:
    """Page views per event day and page."""
    return REP.page_views_by_page(
        L.visitor_flags(_app_log(spark, folder), tz, ["is_start", "page_id"], L.page_details())
    )


def start_entry_counts(spark: SparkSession, folder: str, tz: str = "UTC") -> DataFrame:
    """App starts per event day and entry point."""
    return REP.start_entry_counts(L.visitor_flags(_app_log(spark, folder), tz, ["is_start"], L.start_details()))


def display_counts_by_item(spark: SparkSession, folder: str, tz: str = "UTC") -> DataFrame:
    """Impressions per event day, item and display type."""
    return REP.display_counts_by_item(_displays(spark, folder, tz))


def display_item_topk(spark: SparkSession, folder: str, tz: str = "UTC") -> DataFrame:
    """The ten most displayed items of each event day."""
    return REP.display_item_topk(_displays(spark, folder, tz))


def display_heavy_items_approx(spark: SparkSession, folder: str, tz: str = "UTC") -> DataFrame:
    """Items holding at least one percent of a day's impressions."""
    return REP.display_heavy_items_approx(_displays(spark, folder, tz))


def log_field_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Fields and JSON types seen in the app logs."""
    return REP.log_field_inventory(_objects(spark, folder))


def cdc_route_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Facts, dimension changes, unrouted, rejects and re-deliveries, by sink."""
    job = _decisions(spark, folder)
    dims = D.snapshot(C.dimension_rows(job))
    return REP.cdc_route_reconciliation(R.read_raw(spark, folder, R.DB_CHANGES), job, dims)


def unrouted_changes_report(spark: SparkSession, folder: str) -> DataFrame:
    """Source tables and operations that reach the change job without a usable rule."""
    return REP.unrouted_changes_report(_decisions(spark, folder))


def cdc_volume_by_table(spark: SparkSession, folder: str) -> DataFrame:
    """Daily change volume per source table and operation, by outcome."""
    return REP.cdc_volume_by_table(_decisions(spark, folder))


def cdc_field_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Data fields and JSON types of each source table in the change feed."""
    return REP.cdc_field_inventory(_changes(spark, folder))


def page_transitions(spark: SparkSession, folder: str, tz: str = "UTC") -> DataFrame:
    """Moves between pages per event day, from the page log."""
    return REP.page_transitions(
        L.accepted(L.log_records(_app_log(spark, folder), tz, ["mid", "day", "is_start", "page_id", "last_page_id"]))
    )


def new_visitor_retention(spark: SparkSession, folder: str, tz: str = "UTC") -> DataFrame:
    """Devices of each first-visit day that are active on each later day."""
    return REP.new_visitor_retention(L.visitor_flags(_app_log(spark, folder), tz))


# ---------------------------------------------------------------- edges: archive, topics, rules source


def raw_log_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every distinct raw line under its receipt day; report each day."""
    msgs = R.one_per_seq(_app_log(spark, folder))
    out = session.run_folder(spark, "raw_log_archive")
    archive.write_archive(msgs, out)
    return archive.day_report(msgs)


def archive_replay(spark: SparkSession, folder: str, tz: str = "UTC") -> DataFrame:
    """Rebuild the three log topics from the daily raw archive.

    The archive is written from the raw table first, then read back day by day in
    line order; each line's position stands in for its arrival order.
    """
    out = session.run_folder(spark, "archive_replay")
    archive.write_archive(R.one_per_seq(_app_log(spark, folder)), out)
    lines = archive.read_archive(spark, out)
    replay_raw = lines.select(
        F.col("line_no").alias("seq"), F.lit(None).cast("timestamp").alias("received_at"), "value"
    )
    rows = log_job.log_job_rows(replay_raw, tz)
    return rows.select(F.col("seq").alias("line_no"), "topic", "pos", "mid", "is_new", "page_id", "value").select(
        "topic", "line_no", "pos", "mid", "is_new", "page_id", "value"
    )


def topic_sink(spark: SparkSession, folder: str, tz: str = "UTC") -> DataFrame:
    """Write the log job's messages to their topics and read back what was written."""
    msgs = log_job.log_job_rows(_app_log(spark, folder), tz).select("topic", "seq", "pos", "value")
    out = session.run_folder(spark, "topic_sink")
    topics.write_folder_topics(msgs, out)
    back = topics.read_folder_topics(spark, out)
    return back.groupBy("topic", "value").agg(F.count(F.lit(1)).alias("n"))


def bind_columns(spark: SparkSession, folder: str, camel: bool = True) -> DataFrame:
    """Rule rows bound to the typed rule record by (camelCase) column name."""
    return jdbc.bind_columns(R.read_table(spark, folder, R.RULES), jdbc.RULE_RECORD, camel)

