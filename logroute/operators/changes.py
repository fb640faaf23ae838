"""The change job's operators: validate, route by rule, prune, split.

A change record is ``{"table", "type", "data", ...}``.  The job drops dirty
records, looks up the rule for (table, type), keeps only the rule's columns and
sends facts to topics and dimension rows to keyed tables.  The rule side is
tiny and broadcast after its size is checked, so routing never shuffles the
changes; only de-duplication of re-delivered records does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logroute.functions import json as J
from logroute.operators import rules as RU
from logroute.sources import raw as R

FACT = "fact"
DIMENSION = "dimension"
UNROUTED = "unrouted"
REJECT = "reject"


def parse_changes(raw: DataFrame, details: dict[str, Column] | None = None) -> DataFrame:
    """One row per distinct change record with its parsed fields.

    Columns: ``seq, received_at, value, ok, table_name, op, ts`` (commit time, epoch
    seconds), ``data`` (the object as ``map<string, variant>``), ``kept`` and ``reason`` (why a JSON
    object is dirty: no_table, no_data or empty_data; not_json_object for text
    that is not one JSON object).  ``details`` names further columns, as expressions over
    the parsed text ``_doc``.
    """
    distinct = R.one_per_seq(raw)
    parsed = distinct.withColumn("_doc", J.strict_object("value"))
    d = F.col("_doc")
    table = J.field(d, "$.table")
    data = J.object_at(d, "$.data")
    out = parsed.select(
        "seq",
        "received_at",
        "value",
        d.isNotNull().alias("ok"),
        J.text(table).alias("table_name"),
        (J.json_type(table) == "string").alias("_table_is_string"),
        J.text(J.field(d, "$.type")).alias("op"),
        J.integer(J.field(d, "$.ts")).alias("ts"),
        data.alias("data"),
        *[c.alias(name) for name, c in (details or {}).items()],
    )
    has_value = F.exists(F.map_values("data"), lambda v: ~F.is_variant_null(v))
    reason = (
        F.when(~F.col("ok"), F.lit("not_json_object"))
        .when(~F.coalesce(F.col("_table_is_string"), F.lit(False)), F.lit("no_table"))
        .when(F.col("data").isNull(), F.lit("no_data"))
        .when(~F.coalesce(has_value, F.lit(False)), F.lit("empty_data"))
    )
    checked = out.withColumn("reason", reason).withColumn("kept", F.col("ok") & F.col("reason").isNull())
    return J.materialize(checked.drop("_table_is_string"))


BOOTSTRAPPED = "bootstrapped"


def bootstrap_as_insert(changes: DataFrame) -> DataFrame:
    """Treats rows copied from before the capture as inserts, marked in ``bootstrapped``."""
    copied = F.coalesce(F.col("op") == "bootstrap-insert", F.lit(False))
    return changes.withColumn(BOOTSTRAPPED, copied).withColumn("op", F.when(copied, "insert").otherwise(F.col("op")))


def clean(changes: DataFrame) -> DataFrame:
    return changes.filter(F.col("kept"))


def _match(changes: DataFrame, routes: DataFrame, timed: bool) -> DataFrame:
    r = routes.select(
        F.col("source_table").alias("_src"),
        F.col("operate_type").alias("_op"),
        *[c for c in routes.columns if c not in ("source_table", "operate_type", "updated_at", "rule_key")],
    )
    cond = (F.col("table_name") == F.col("_src")) & (F.col("op") == F.col("_op"))
    if timed:
        cond = cond & (F.col("received_at") >= F.col("valid_from")) & (
            F.col("valid_to").isNull() | (F.col("received_at") < F.col("valid_to"))
        )
    joined = changes.join(RU.small_side(r), cond, "left")
    drop = ["_src", "_op"] + (["valid_from", "valid_to"] if timed else [])
    return joined.drop(*drop)


def route_static(changes: DataFrame, rules: DataFrame) -> DataFrame:
    """Clean changes with the rule of ``routing_rules`` (all rules, any save time)."""
    routes = RU.materialized(RU.static_routes(rules))
    return _match(clean(changes), routes, timed=False)


def route_live(changes: DataFrame, rules: DataFrame) -> DataFrame:
    """Clean changes with the rule in force at their receipt time."""
    return _match(clean(changes), RU.materialized(RU.live_routes(rules)), timed=True)


def side(sink_type: Column) -> Column:
    """fact for ``kafka``, dimension for ``hbase``, unrouted for anything else."""
    return (
        F.when(sink_type == RU.FACT_SINK, F.lit(FACT))
        .when(sink_type == RU.DIMENSION_SINK, F.lit(DIMENSION))
        .otherwise(F.lit(UNROUTED))
    )


def pruned(data: Column, sink_columns: Column, sink_type: Column) -> Column:
    """The rule's view of ``data`` as ``map<string, variant>``.

    A null or blank list keeps every field.  A fact keeps the listed fields that
    are present; a dimension gets exactly the listed names, NULL where absent.
    """
    cols = RU.column_list(sink_columns)
    fact_view = F.map_filter(data, lambda k, _v: F.array_contains(cols, k))
    uniq = F.array_distinct(cols)
    dim_view = F.map_from_arrays(uniq, F.transform(uniq, lambda c: F.element_at(data, c)))
    view = F.when(sink_type == RU.DIMENSION_SINK, dim_view).otherwise(fact_view)
    return F.when(F.size(cols) == 0, data).otherwise(view)


def map_json(m: Column) -> Column:
    """JSON text of a ``map<string, variant>``; NULL values are written as null."""
    return F.to_json(m)


def variant_text(v: Column) -> Column:
    """A value as dimension-column text: strings as written, numbers as JSON text,
    objects and arrays as JSON, null as NULL."""
    kind = J.json_type(v)
    return F.when(kind.isin("object", "array"), F.to_json(v)).when(kind != "null", J.text(v))


def job_rows(changes: DataFrame, rules: DataFrame, extra: Sequence[str] = (), live: bool = True) -> DataFrame:
    """The change job's decision for every distinct record.

    Columns: ``seq, received_at, route, reason, sink, rule_seq, table_name, op,
    payload, sink_type, pk, pruned_map, spec_columns, value`` and the ``extra`` ones of
    ``changes``.  Rules apply from their save time on, never retroactively; without
    ``live`` the rules saved last apply to all changes.  Every record, dirty or not, passes
    one broadcast lookup, so the records are read once and never shuffled here.
    """
    routes = RU.live_routes(rules) if live else RU.static_routes(rules)
    routed = _match(changes, RU.materialized(routes), timed=live)
    rule_side = side(F.col("sink_type"))
    has_spec = F.coalesce(F.col("spec_valid"), F.lit(False))
    key_value = F.element_at(F.col("data"), F.col("spec_pk"))
    key_kind = J.json_type(key_value)
    bad_key = F.coalesce(key_kind.isNull() | key_kind.isin("null", "object", "array"), F.lit(True))
    route = (
        F.when(~F.col("kept"), F.lit(REJECT))
        .when(rule_side == FACT, F.lit(FACT))
        .when((rule_side == DIMENSION) & has_spec & bad_key, F.lit(REJECT))
        .when((rule_side == DIMENSION) & has_spec, F.lit(DIMENSION))
        .otherwise(F.lit(UNROUTED))
    )
    reason = (
        F.when(~F.col("kept"), F.col("reason"))
        .when(rule_side == FACT, F.lit(None).cast("string"))
        .when((rule_side == DIMENSION) & has_spec & bad_key, F.lit("no_key"))
        .when((rule_side == DIMENSION) & has_spec, F.lit(None).cast("string"))
        .when(F.col("rule_seq").isNull(), F.lit("no_rule"))
        .when(rule_side == UNROUTED, F.lit("other_sink"))
        .otherwise(F.lit("no_spec"))
    )
    decided = routed.withColumn("_route", route).withColumn("_reason", reason)
    routed_ok = F.col("_route").isin(FACT, DIMENSION)
    is_dim = F.col("_route") == DIMENSION
    view = pruned(F.col("data"), F.col("sink_columns"), F.col("sink_type"))
    out = decided.select(
        "seq",
        "received_at",
        F.col("_route").alias("route"),
        F.col("_reason").alias("reason"),
        F.when(routed_ok, F.col("sink_table")).alias("sink"),
        F.when(F.col("kept"), F.col("rule_seq")).alias("rule_seq"),
        "table_name",
        "op",
        F.when(routed_ok, view).alias("pruned_map"),
        F.when(F.col("kept"), F.col("sink_type")).alias("sink_type"),
        F.when(is_dim, variant_text(key_value)).alias("pk"),
        F.when(is_dim, F.col("spec_columns")).alias("spec_columns"),
        "value",
        *extra,
    )
    return out.withColumn("payload", F.when(F.col("route").isin(FACT, DIMENSION), map_json(F.col("pruned_map"))))


def rejects(job: DataFrame) -> DataFrame:
    """The quarantine: ``seq, received_at, reason, value`` of every rejected record."""
    return job.filter(F.col("route") == REJECT).select("seq", "received_at", "reason", "value")


def dimension_rows(job: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Applied dimension changes as ``sink_table, pk, seq, received_at, op, columns``
    and the ``extra`` columns of ``job``.

    ``columns`` maps every spec column to the change's pruned value as text.
    """
    dims = job.filter(F.col("route") == DIMENSION).withColumn("_cols", F.array_distinct("spec_columns"))
    cols = F.map_from_arrays(
        F.col("_cols"),
        F.transform(F.col("_cols"), lambda c: variant_text(F.element_at(F.col("pruned_map"), c))),
    )
    return dims.select(
        F.col("sink").alias("sink_table"), "pk", "seq", "received_at", "op", cols.alias("columns"), *extra
    )
