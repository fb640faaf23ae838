"""The log job's operators: validate, correct the new-visitor flag, split.

Every function takes and returns DataFrames and works the same on batch and
streaming input, except the flag correction, whose streaming form keeps the devices'
first claims (see ``logroute.streaming.first_claims``).

Shape of the work, per raw message:

1. ``parse_app_log`` parses the text strictly and pulls out the few fields the
   job reads, as typed columns, beside the untouched text.
2. ``reject_reason`` names the first check a message fails; rejected messages go
   to a quarantine and never reach the device state.
3. ``first_visit_days`` finds each device's first claim to be new, in arrival
   order; ``correct_flags`` demotes claims made on any other day.
4. ``fan_out`` turns each accepted record into its start or page message and its
   display messages, from one copy of the corrected flag.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logroute.functions import json as J
from logroute.functions.time import event_day

# Names of the three detail topics the log job writes; consumers subscribe to them.
START_TOPIC = "dwd_start_log"
PAGE_TOPIC = "dwd_page_log"
DISPLAY_TOPIC = "dwd_display_log"

# Reject reasons, in the order they are checked.
REJECT_REASONS = (
    "not_json_object",
    "no_common",
    "no_mid",
    "claim_without_ts",
    "displays_without_page",
    "bad_display_element",
)


def parse_app_log(raw: DataFrame, tz: str = "UTC", details: dict[str, Column] | None = None) -> DataFrame:
    """Typed view of raw app-log messages.

    Keeps ``seq``, ``received_at`` and ``value`` and adds, all as plain scalars so
    the rows can be de-duplicated and shuffled cheaply:

    ``ok`` (exactly one JSON object), ``mid``, ``is_new_in``, ``ts``, ``day``,
    ``has_common``, ``start_size``, ``is_start``, ``page_is_object``, ``page_id``,
    ``last_page_id``, ``n_displays`` (array length or NULL), ``bad_element`` and
    ``reason`` (first failed check, NULL when accepted).  ``details`` names further
    columns, as expressions over the parsed text ``_doc`` (see ``page_details``).
    """
    doc = J.strict_object("value")
    parsed = raw.select("seq", "received_at", "value", doc.alias("_doc"))
    d = F.col("_doc")
    displays = J.array_at(d, "$.displays")
    out = parsed.select(
        "seq",
        "received_at",
        "value",
        d.isNotNull().alias("ok"),
        J.is_object_at(d, "$.common").alias("has_common"),
        J.text(J.field(d, "$.common.mid")).alias("mid"),
        J.text(J.field(d, "$.common.is_new")).alias("is_new_in"),
        J.integer(J.field(d, "$.ts"), digit_strings=True).alias("ts"),
        F.size(J.object_at(d, "$.start")).alias("_start_size"),
        J.is_object_at(d, "$.page").alias("page_is_object"),
        J.text(J.field(d, "$.page.page_id")).alias("page_id"),
        J.text(J.field(d, "$.page.last_page_id")).alias("last_page_id"),
        F.size(displays).alias("_n_displays"),
        F.exists(displays, lambda e: ~J.is_object(e)).alias("bad_element"),
        *[c.alias(name) for name, c in (details or {}).items()],
    )
    # size(NULL) is -1 outside ANSI mode and NULL inside it; both mean "absent".
    start_size = F.when(F.col("_start_size") >= 0, F.col("_start_size"))
    n_displays = F.when(F.col("_n_displays") >= 0, F.col("_n_displays"))
    out = out.withColumn("start_size", start_size).withColumn("n_displays", n_displays).drop(
        "_start_size", "_n_displays"
    )
    is_start = F.coalesce(F.col("start_size") > 0, F.lit(False))
    out = out.withColumn("is_start", is_start).withColumn("day", event_day("ts", tz))
    return J.materialize(out.withColumn("reason", reject_reason()))


def reject_reason() -> Column:
    """First failed check of a parsed app-log message, NULL when it is accepted."""
    claims = F.col("is_new_in") == "1"
    has_displays = ~F.col("is_start") & F.coalesce(F.col("n_displays") > 0, F.lit(False))
    return (
        F.when(~F.col("ok"), F.lit("not_json_object"))
        .when(~F.col("has_common"), F.lit("no_common"))
        .when(F.col("mid").isNull(), F.lit("no_mid"))
        .when(F.coalesce(claims, F.lit(False)) & F.col("ts").isNull(), F.lit("claim_without_ts"))
        .when(has_displays & ~F.col("page_is_object"), F.lit("displays_without_page"))
        .when(has_displays & F.coalesce(F.col("bad_element"), F.lit(False)), F.lit("bad_display_element"))
    )


def page_details() -> dict[str, Column]:
    """Milliseconds spent on the page."""
    return {"during_time": J.integer(J.field("_doc", "$.page.during_time"))}


def start_details() -> dict[str, Column]:
    """How the app was started and how long it took to load."""
    return {
        "entry": J.text(J.field("_doc", "$.start.entry")),
        "loading_time": J.integer(J.field("_doc", "$.start.loading_time")),
    }


def error_details() -> dict[str, Column]:
    """The error a record carries: whether there is one, its code and message length."""
    msg = J.field("_doc", "$.err.msg")
    return {
        "has_error": J.is_object_at("_doc", "$.err"),
        "error_code": J.text(J.field("_doc", "$.err.error_code")),
        "msg_chars": F.when(J.json_type(msg) == "string", J.code_points(J.text(msg))),
    }


def log_records(
    raw: DataFrame, tz: str = "UTC", columns: Sequence[str] | None = None, details: dict[str, Column] | None = None
) -> DataFrame:
    """Parsed app-log messages, one row per ``seq`` (re-deliveries dropped).

    With ``columns``, only ``seq``, ``reason``, those and the ``details`` are kept and
    shuffled.  Copies are identical in every column, so the rows are the same; a report
    that does not read the message text should leave ``value`` out.

    The parse runs before the de-duplicating shuffle, so each message is parsed
    once.  The generator above the de-duplication keeps every later branch's
    filters (accepted, rejected, claims) above the shuffle, so all branches share
    one exchange and the raw table is scanned and parsed once per job.
    """
    parsed = parse_app_log(raw, tz, details)
    if columns is not None:
        parsed = parsed.select("seq", "reason", *columns, *(details or {}))
    # Grouping on the columns in their own order (rather than ``distinct``) keeps
    # the exchange identical in every branch, so Spark reuses it.
    once = parsed.groupBy(*parsed.columns).agg(F.count(F.lit(1)).alias("_copies")).drop("_copies")
    return J.materialize(once)


def accepted(records: DataFrame) -> DataFrame:
    return records.filter(F.col("reason").isNull())


def rejected(records: DataFrame) -> DataFrame:
    """The quarantine: ``seq, received_at, reason, value`` of every rejected message."""
    return records.filter(F.col("reason").isNotNull()).select("seq", "received_at", "reason", "value")


def claims(records: DataFrame) -> DataFrame:
    """Accepted records that claim the device is a new visitor (``is_new`` exactly "1")."""
    return records.filter(F.col("is_new_in") == "1")


def first_visit_days(accepted_records: DataFrame) -> DataFrame:
    """Per device, the day of its first claim in arrival order.

    Columns: ``mid, first_seq, first_day, n_claims, n_demoted``.  The claims are
    first folded per (device, day) with fixed-width buffers, map side, so a device
    that sends a large share of all messages reaches the shuffle as a handful of
    rows; the per-device step then runs over those folded rows.
    """
    per_day = claims(accepted_records).groupBy("mid", "day").agg(
        F.min("seq").alias("day_first_seq"), F.count(F.lit(1)).alias("day_claims")
    )
    return per_day.groupBy("mid").agg(
        F.min("day_first_seq").alias("first_seq"),
        F.min_by("day", "day_first_seq").alias("first_day"),
        F.sum("day_claims").alias("n_claims"),
        (F.sum("day_claims") - F.min_by("day_claims", "day_first_seq")).alias("n_demoted"),
    )


def corrected_flag(is_new_in: Column, day: Column, first_day: Column) -> Column:
    """The corrected flag: a claim on any day but the device's first claim day is 0.

    A flag is never raised; anything other than "1" passes unchanged.
    """
    demote = (is_new_in == "1") & ~day.eqNullSafe(first_day)
    return F.when(F.coalesce(demote, F.lit(False)), F.lit("0")).otherwise(is_new_in)


# Salts per device in the flag join: a device's records are spread over this many
# join keys, and the per-device table (one row per device) is repeated as often.
JOIN_SALTS = 8


def correct_flags(accepted_records: DataFrame, first_days: DataFrame, salts: int = JOIN_SALTS) -> DataFrame:
    """Attach ``first_day`` and the corrected ``is_new`` to every accepted record.

    An equi-join on (``mid``, salt): each record takes ``seq`` modulo ``salts`` as
    its salt and the per-device table is repeated for every salt, so a device
    sending a large share of all messages is spread over ``salts`` join keys.
    Both sides are then read from shuffles on the join keys, so adaptive
    execution can still broadcast the per-device side when it is measured small
    or split skewed partitions further.
    """
    fv = first_days.select(
        "mid", "first_day", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("_salt")
    )
    rec = accepted_records.withColumn("_salt", F.pmod(F.col("seq"), F.lit(salts)).cast("int"))
    joined = rec.join(fv, ["mid", "_salt"], "left").drop("_salt")
    return joined.withColumn("is_new", corrected_flag(F.col("is_new_in"), F.col("day"), F.col("first_day")))


def correct_claims(accepted_records: DataFrame, first_days: DataFrame) -> DataFrame:
    """Accepted records with the corrected ``is_new``, without ``first_day``.

    Only a claim can change, so only claims are joined to the devices; all other
    records pass by without a second shuffle of their text.
    """
    claimed = correct_flags(claims(accepted_records), first_days).drop("first_day")
    others = accepted_records.filter(~F.col("is_new_in").eqNullSafe("1"))
    return claimed.unionByName(others.withColumn("is_new", F.col("is_new_in")))


def visitor_flags(
    raw: DataFrame, tz: str = "UTC", columns: Sequence[str] = (), details: dict[str, Column] | None = None
) -> DataFrame:
    """Batch flag correction over a raw app-log table (distinct seqs, accepted only).

    Returns ``seq, mid, ts, day, is_new_in, first_day, is_new`` and the parsed
    ``columns`` and ``details`` asked for.
    """
    acc = accepted(log_records(raw, tz, ["mid", "ts", "day", "is_new_in", *columns], details))
    return correct_flags(acc, first_visit_days(acc))


def _demoted() -> Column:
    return F.coalesce((F.col("is_new_in") == "1") & (F.col("is_new") == "0"), F.lit(False))


def _has_displays() -> Column:
    return ~F.col("is_start") & F.coalesce(F.col("n_displays") > 0, F.lit(False))


def with_displays(records: DataFrame) -> DataFrame:
    """Records with ``doc``, the record parsed again where it yields displays."""
    return records.withColumn("doc", F.when(_has_displays(), F.parse_json("value")))


def with_payload(flagged: DataFrame) -> DataFrame:
    """Add ``doc`` (the record re-parsed, only where it is needed) and ``out_value``.

    ``out_value`` is the message text with ``common.is_new`` set to the JSON string
    "0" where the flag was demoted, and the original text everywhere else.
    ``doc`` is parsed for demoted records and for records that yield displays.
    """
    needs_doc = _demoted() | _has_displays()
    with_doc = flagged.withColumn("doc", F.when(needs_doc, F.parse_json("value")))
    rewritten = J.to_text(J.set_path("doc", "common.is_new", J.string_variant(F.lit("0"))))
    return with_doc.withColumn("out_value", F.when(_demoted(), rewritten).otherwise(F.col("value")))


def display_messages(doc: Column, page_id: Column) -> Column:
    """Array of ``struct(pos, element, value)`` for the displays of ``doc``.

    ``value`` is the element with its ``page_id`` set to the parent's page id
    (JSON null when the parent has none); nothing else of the parent is copied.
    """
    arr = J.array_at(doc, "$.displays")
    return F.transform(
        arr,
        lambda e, i: F.struct(
            i.alias("pos"),
            e.alias("element"),
            J.to_text(J.with_field(J.as_object(e), "page_id", J.string_variant(page_id))).alias("value"),
        ),
    )


def fan_out(payload: DataFrame) -> DataFrame:
    """One row per delivered message: ``topic, seq, pos, mid, is_new, page_id, value``.

    Each accepted record yields its start or page message and, when it is not a
    start, one display message per displays element, all from the same corrected
    flag.  Built as one array per record and inlined, so the three topics come
    from a single pass.
    """
    main = F.struct(
        F.when(F.col("is_start"), F.lit(START_TOPIC)).otherwise(F.lit(PAGE_TOPIC)).alias("topic"),
        F.lit(None).cast("int").alias("pos"),
        F.when(F.col("is_start"), F.lit(None).cast("string")).otherwise(F.col("page_id")).alias("page_id"),
        F.col("out_value").alias("value"),
    )
    shows = F.transform(
        display_messages(F.col("doc"), F.col("page_id")),
        lambda m: F.struct(
            F.lit(DISPLAY_TOPIC).alias("topic"),
            m["pos"].alias("pos"),
            F.col("page_id").alias("page_id"),
            m["value"].alias("value"),
        ),
    )
    messages = F.when(_has_displays(), F.concat(F.array(main), shows)).otherwise(F.array(main))
    exploded = payload.select("seq", "mid", "is_new", F.inline(messages))
    return exploded.select("topic", "seq", "pos", "mid", "is_new", "page_id", "value")


def start_log(payload: DataFrame) -> DataFrame:
    """Accepted records whose ``start`` is a non-empty object, whole, flag corrected."""
    rows = payload.filter(F.col("is_start")).withColumn("_d", F.parse_json("value"))
    return rows.select(
        "seq",
        "mid",
        "ts",
        "is_new",
        J.text(J.field("_d", "$.start.entry")).alias("entry"),
        J.integer(J.field("_d", "$.start.loading_time")).alias("loading_time"),
        F.col("out_value").alias("value"),
    )


def page_log(payload: DataFrame) -> DataFrame:
    """Every accepted record that is not a start, whole, flag corrected."""
    return payload.filter(~F.col("is_start")).select(
        "seq",
        "mid",
        "ts",
        "is_new",
        "page_id",
        "last_page_id",
        F.coalesce(F.col("n_displays"), F.lit(0)).alias("n_displays"),
        F.col("out_value").alias("value"),
    )


def display_log(parents: DataFrame) -> DataFrame:
    """One row per displays element of the non-start records, stamped with the
    parent's page id."""
    rows = parents.filter(_has_displays()).select(
        "seq", "mid", "page_id", "day", F.inline(display_messages(F.col("doc"), F.col("page_id")))
    )
    e = F.col("element")
    return rows.select(
        "seq",
        F.col("pos").cast("int").alias("pos"),
        "mid",
        "page_id",
        J.text(J.field(e, "$.item")).alias("item"),
        J.text(J.field(e, "$.item_type")).alias("item_type"),
        J.text(J.field(e, "$.display_type")).alias("display_type"),
        J.integer(J.field(e, "$.order")).alias("display_order"),
        J.integer(J.field(e, "$.pos_id")).alias("pos_id"),
        "value",
        "day",
    )
