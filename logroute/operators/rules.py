"""Routing rules: which topic or dimension table each database change goes to.

The rule table is small and edited by an administrator while jobs run.  A rule
matches a change by source table and operation, compared exactly.  When several
rules share a (table, operation), the one with the largest ``rule_seq`` routes;
for provisioning dimension tables the first insert-to-``hbase`` rule of a source
table wins.  Rules take effect from the moment they are saved (``updated_at``).

For routing over time each rule gets the period in which it is in force, cut where
the spec of its dimension table changes, so the rows follow the number of rules.
Changes then meet their rule with one broadcast equi-join on table and operation
plus a range condition on the receipt time.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logroute.session import path_exists, stored

RULE_COLUMNS = (
    "rule_seq",
    "source_table",
    "operate_type",
    "sink_type",
    "sink_table",
    "sink_columns",
    "sink_pk",
    "sink_extend",
    "updated_at",
)

# Words the rule table uses: sink types for facts (a topic) and dimensions (a keyed
# table), and the operations a rule can match.
FACT_SINK = "kafka"
DIMENSION_SINK = "hbase"
OPERATIONS = ("insert", "update", "delete")

# Above this size the rule side is joined by shuffle instead of being broadcast to
# every task.
BROADCAST_BYTES = 32 << 20


class EmptyRuleTable(ValueError):
    """Raised when no usable routing rule exists."""


def _trim_ws(c: Column) -> Column:
    return F.regexp_replace(c, "^\\s+|\\s+$", "")


def column_list(sink_columns: Column | str) -> Column:
    """A rule's column list: split at commas, names trimmed, empty names dropped."""
    c = F.col(sink_columns) if isinstance(sink_columns, str) else sink_columns
    parts = F.transform(F.split(F.coalesce(c, F.lit("")), ","), _trim_ws)
    return F.filter(parts, lambda x: x != F.lit(""))


def latest_rules(rules: DataFrame) -> DataFrame:
    """One rule per (source_table, operate_type), the largest ``rule_seq`` winning.

    Rules with a null source table or operation are ignored.  ``rule_key`` is
    ``source_table:operate_type``.
    """
    usable = rules.filter(F.col("source_table").isNotNull() & F.col("operate_type").isNotNull())
    w = Window.partitionBy("source_table", "operate_type").orderBy(F.col("rule_seq").desc())
    best = usable.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")
    key = F.concat_ws(":", "source_table", "operate_type").alias("rule_key")
    return best.select(key, *RULE_COLUMNS)


def routing_rules(rules: DataFrame) -> DataFrame:
    """All rules, de-duplicated; fails when no rule remains."""
    best = latest_rules(rules)
    if best.isEmpty():
        raise EmptyRuleTable("the routing rule table holds no rule with a source table and an operation")
    return best


def rules_as_of(rules: DataFrame, at: Column | str) -> DataFrame:
    """The rules in force at ``at``: only rules saved by then take part."""
    at_col = F.lit(at).cast("timestamp") if isinstance(at, str) else at
    return latest_rules(rules.filter(F.col("updated_at") <= at_col))


def dim_table_specs(rules: DataFrame) -> DataFrame:
    """Dimension tables to provision, one per ``sink_table``.

    Candidates are insert-to-``hbase`` rules.  Per source table the candidate with
    the smallest ``rule_seq`` gives the spec; when two sources name one sink table
    the smaller ``rule_seq`` wins.  ``columns`` is the trimmed column list (all
    text columns), ``pk`` the trimmed key or ``id``, ``extend`` the creation suffix
    and ``valid`` says the key is among non-empty columns.
    """
    cand = rules.filter((F.col("operate_type") == "insert") & (F.col("sink_type") == DIMENSION_SINK))
    w_src = Window.partitionBy("source_table").orderBy("rule_seq")
    first_src = cand.withColumn("_rn", F.row_number().over(w_src)).filter(F.col("_rn") == 1).drop("_rn")
    w_sink = Window.partitionBy("sink_table").orderBy("rule_seq")
    spec = first_src.withColumn("_rn", F.row_number().over(w_sink)).filter(F.col("_rn") == 1).drop("_rn")
    columns = column_list("sink_columns")
    pk = F.coalesce(_trim_ws(F.col("sink_pk")), F.lit("id"))
    out = spec.select(
        "sink_table",
        "source_table",
        "rule_seq",
        columns.alias("columns"),
        pk.alias("pk"),
        F.coalesce(F.col("sink_extend"), F.lit("")).alias("extend"),
    )
    return out.withColumn("valid", (F.size("columns") > 0) & F.array_contains("columns", F.col("pk")))


def _periods(rules: DataFrame, keys: Sequence[str], best) -> DataFrame:
    """The rules that win among those saved so far with the same ``keys``, each with the
    period in which it does: ``valid_from`` (its save time) up to ``valid_to``, when the
    next winner is saved (NULL for the last).  ``best`` is the aggregate over ``rule_seq``
    that names the winner.
    """
    saved = rules.filter(F.col("updated_at").isNotNull())
    by_time = Window.partitionBy(*keys).orderBy("updated_at")
    winners = saved.withColumn("_best", best("rule_seq").over(by_time)).filter(F.col("rule_seq") == F.col("_best"))
    # A winner that comes again with a later save time was edited in place.
    winners = winners.drop("_best").dropDuplicates([*keys, "updated_at"]).filter(F.col("rule_seq").isNotNull())
    return winners.withColumn("valid_from", F.col("updated_at")).withColumn(
        "valid_to", F.lead("updated_at").over(by_time)
    )


def remember_rules(rules: DataFrame, path: str) -> DataFrame:
    """All rules ever seen: those kept in ``path`` and the ``rules`` of now, which join them.

    The rule table is edited in place and forgets what it held.  With the versions kept
    here a change routed again later meets the rule that was in force at its receipt.  Each
    save of a rule has its own ``updated_at``; rules known already are not written again.
    """
    spark, rules = rules.sparkSession, rules.select(*RULE_COLUMNS)
    if path_exists(spark, path):
        known = spark.read.schema(rules.schema).parquet(path)
        same = [F.col(f"now.{c}").eqNullSafe(F.col(f"known.{c}")) for c in RULE_COLUMNS]
        new = stored(rules.alias("now").join(known.alias("known"), reduce(and_, same), "left_anti"))
    else:
        new = stored(rules)
    if not new.isEmpty():
        new.coalesce(1).write.mode("append").parquet(path)
    return spark.read.schema(rules.schema).parquet(path).distinct() if path_exists(spark, path) else new


def rule_versions(rules: DataFrame) -> DataFrame:
    """Every rule that was in force for a source table and operation, in order of time:
    ``version`` from 1, with the period ``valid_from`` to ``valid_to`` (NULL while in force)."""
    usable = rules.filter(F.col("source_table").isNotNull() & F.col("operate_type").isNotNull())
    in_order = Window.partitionBy("source_table", "operate_type").orderBy("valid_from")
    versions = _periods(usable, ["source_table", "operate_type"], F.max).withColumn("version", F.row_number().over(in_order))
    return versions.select(
        "source_table", "operate_type", "version", "rule_seq", "sink_type", "sink_table", "sink_columns", "sink_pk",
        "sink_extend", "valid_from", "valid_to",
    )


def spec_periods(rules: DataFrame) -> DataFrame:
    """The spec of every dimension table over time.

    Columns: ``sink_table, spec_from, spec_to`` and the rule that gives the spec.  A
    table whose sources all moved elsewhere has no row for that time.
    """
    cand = rules.filter((F.col("operate_type") == "insert") & (F.col("sink_type") == DIMENSION_SINK))
    # A source's first rule decides whatever its sink, so sinks are compared afterwards.
    offers = _periods(cand, ["source_table"], F.min).filter(F.col("sink_table").isNotNull())
    times = offers.select("sink_table", F.explode(F.array("valid_from", "valid_to")).alias("spec_from"))
    times = times.filter(F.col("spec_from").isNotNull()).distinct()
    by_time = Window.partitionBy("sink_table").orderBy("spec_from")
    times = times.withColumn("spec_to", F.lead("spec_from").over(by_time))
    offer = offers.select(F.col("sink_table").alias("_sink"), "valid_from", "valid_to", F.struct(*RULE_COLUMNS).alias("_rule"))
    open_then = (F.col("valid_from") <= F.col("spec_from")) & (
        F.col("valid_to").isNull() | (F.col("valid_to") > F.col("spec_from"))
    )
    best = times.join(offer, (F.col("sink_table") == F.col("_sink")) & open_then, "left").groupBy(
        "sink_table", "spec_from", "spec_to"
    ).agg(F.min_by("_rule", "_rule.rule_seq").alias("_rule"))
    # Neighbouring times with the same rule are one period.
    same = F.lag("_rule.rule_seq").over(by_time).eqNullSafe(F.col("_rule.rule_seq")) & (F.row_number().over(by_time) > 1)
    merged = best.withColumn("_same", same).filter(~F.col("_same")).withColumn("spec_to", F.lead("spec_from").over(by_time))
    return merged.select("sink_table", "spec_from", "spec_to", "_rule")


def live_routes(rules: DataFrame) -> DataFrame:
    """The rule in force for each (source_table, operate_type) over time and, for
    ``hbase`` rules, the spec of its sink table at that time.

    Columns: ``valid_from, valid_to`` (NULL while still in force), the rule columns,
    ``spec_valid``, ``spec_pk`` and ``spec_columns`` (NULL without a spec).  A rule has
    one row, and one more for each change of its table's spec while it is in force.
    """
    usable = rules.filter(F.col("source_table").isNotNull() & F.col("operate_type").isNotNull())
    routes = _periods(usable, ["source_table", "operate_type"], F.max)
    columns = column_list("_rule.sink_columns")
    pk = F.coalesce(_trim_ws(F.col("_rule.sink_pk")), F.lit("id"))
    given = F.col("_rule").isNotNull()
    specs = spec_periods(rules).select(
        F.col("sink_table").alias("_sink"),
        "spec_from",
        "spec_to",
        F.when(given, (F.size(columns) > 0) & F.array_contains(columns, pk)).alias("spec_valid"),
        F.when(given, pk).alias("spec_pk"),
        F.when(given, columns).alias("spec_columns"),
    )
    # Before a table's first spec it has none; that stretch is a period of its own.
    first = specs.groupBy("_sink").agg(F.min("spec_from").alias("spec_to")).select(
        "_sink", F.lit(None).cast("timestamp").alias("spec_from"), "spec_to",
        F.lit(None).cast("boolean").alias("spec_valid"), F.lit(None).cast("string").alias("spec_pk"),
        F.lit(None).cast("array<string>").alias("spec_columns"),
    )
    overlap = (
        (F.col("sink_table") == F.col("_sink"))
        & (F.col("spec_to").isNull() | (F.col("spec_to") > F.col("valid_from")))
        & (F.col("spec_from").isNull() | F.col("valid_to").isNull() | (F.col("spec_from") < F.col("valid_to")))
    )
    # greatest and least pass over NULLs, the open ends.
    return routes.join(specs.unionByName(first), overlap, "left").select(
        F.greatest("valid_from", "spec_from").alias("valid_from"),
        F.least("valid_to", "spec_to").alias("valid_to"),
        *RULE_COLUMNS, "spec_valid", "spec_pk", "spec_columns",
    )


def static_routes(rules: DataFrame) -> DataFrame:
    """The rules of ``routing_rules`` (all saved rules) with their current specs."""
    best = routing_rules(rules)
    specs = dim_table_specs(rules).select(
        "sink_table",
        F.col("valid").alias("spec_valid"),
        F.col("pk").alias("spec_pk"),
        F.col("columns").alias("spec_columns"),
    )
    return best.join(specs, "sink_table", "left").select("rule_key", *RULE_COLUMNS, "spec_valid", "spec_pk", "spec_columns")


def materialized(routes: DataFrame) -> DataFrame:
    """Compute a derived rule table once and cut its lineage.

    The rule side is tiny but its plan (periods, specs, de-duplication) is deep;
    checkpointing it into the session's checkpoint folder means the size check,
    the broadcast and every later use read a few stored rows instead of
    re-running that plan.
    """
    return stored(routes)


def small_side(routes: DataFrame) -> DataFrame:
    """``routes`` marked for broadcast when its text takes at most ``BROADCAST_BYTES``.

    A larger one is left to a shuffle join, whose skewed keys adaptive execution splits.
    """
    size = routes.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(routes) if size <= BROADCAST_BYTES else routes


def validate_rules(rules: DataFrame) -> DataFrame:
    """Problems of each rule: ``rule_seq, problem, detail``.

    bad_operation, unknown_sink_type, no_columns, shadowed, no_table and
    key_not_in_columns, as described in the README.
    """
    r = rules.select(*RULE_COLUMNS)
    shadow_w = Window.partitionBy("source_table", "operate_type")
    with_max = r.withColumn("_max_seq", F.max("rule_seq").over(shadow_w))
    specs = dim_table_specs(rules)
    spec_by_sink = specs.select(
        F.col("sink_table").alias("_spec_sink"),
        F.col("source_table").alias("_spec_source"),
        F.col("rule_seq").alias("_spec_rule"),
        F.col("valid").alias("_spec_valid"),
        F.size("columns").alias("_spec_ncols"),
        F.col("pk").alias("_spec_pk"),
    )
    joined = with_max.join(
        spec_by_sink,
        (F.col("sink_table") == F.col("_spec_sink")) & (F.col("source_table") == F.col("_spec_source")),
        "left",
    ).join(
        spec_by_sink.select(F.col("_spec_rule").alias("_own_rule"), F.col("_spec_valid").alias("_own_valid"),
                            F.col("_spec_ncols").alias("_own_ncols"), F.col("_spec_pk").alias("_own_pk")),
        F.col("rule_seq") == F.col("_own_rule"),
        "left",
    )
    is_dim = F.coalesce(F.col("sink_type") == DIMENSION_SINK, F.lit(False))
    blank_cols = F.col("sink_columns").isNull() | (_trim_ws(F.col("sink_columns")) == "")
    problems = F.array(
        F.when(~F.coalesce(F.col("operate_type").isin(*OPERATIONS), F.lit(False)), F.struct(
            F.lit("bad_operation").alias("problem"),
            F.concat(F.lit("operate_type "), F.coalesce(F.to_json(F.array("operate_type")), F.lit("null")),
                     F.lit(" is not insert, update or delete")).alias("detail"))),
        F.when(~F.coalesce(F.col("sink_type").isin(FACT_SINK, DIMENSION_SINK), F.lit(False)), F.struct(
            F.lit("unknown_sink_type").alias("problem"),
            F.concat(F.lit("sink_type "), F.coalesce(F.to_json(F.array("sink_type")), F.lit("null")),
                     F.lit(" is neither kafka nor hbase")).alias("detail"))),
        F.when(is_dim & blank_cols, F.struct(
            F.lit("no_columns").alias("problem"),
            F.lit("dimension rule lists no sink_columns").alias("detail"))),
        F.when(F.col("rule_seq") < F.col("_max_seq"), F.struct(
            F.lit("shadowed").alias("problem"),
            F.concat(F.lit("replaced by rule "), F.col("_max_seq").cast("string")).alias("detail"))),
        F.when(is_dim & F.col("_spec_sink").isNull(), F.struct(
            F.lit("no_table").alias("problem"),
            F.concat(F.lit("no dimension table is provisioned for "), F.coalesce(F.col("sink_table"), F.lit("null")),
                     F.lit(" from "), F.coalesce(F.col("source_table"), F.lit("null"))).alias("detail"))),
        F.when(F.col("_own_rule").isNotNull() & ~F.col("_own_valid") & (F.col("_own_ncols") > 0), F.struct(
            F.lit("key_not_in_columns").alias("problem"),
            F.concat(F.lit("key "), F.col("_own_pk"), F.lit(" is not among the columns")).alias("detail"))),
    )
    listed = joined.select("rule_seq", F.explode(F.filter(problems, lambda p: p.isNotNull())).alias("p"))
    return listed.select("rule_seq", "p.problem", "p.detail")
