"""Finds where the change feed lost or garbled changes.

A change says how it found its row (an update names the old values) and how it left it, so
each must find what an earlier one left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logroute.functions import json as J
from logroute.operators import changes as C
from logroute.operators.timelines import BEFORE, around

HOUR_S = 3600
_NO_TIME = -(2**63)
_ROW = "array<struct<name: string, value: string>>"


def _row(data: Column) -> Column:
    """The fields of a row but its key, by name, with their JSON text; null ones are absent."""
    held = F.map_filter(data, lambda k, v: (k != "id") & v.isNotNull() & ~F.is_variant_null(v))
    pairs = F.transform(F.map_entries(held), lambda e: F.struct(e["key"].alias("name"), F.to_json(e["value"]).alias("value")))
    return F.array_sort(pairs)


def _value(row: Column, name: Column) -> Column:
    return F.get(F.filter(row, lambda f: f["name"] == name), F.lit(0))["value"]


def broken_changes(raw: DataFrame) -> DataFrame:
    """Changes that find their row as no change before them left it.

    Commit times are whole seconds, so changes of one row in the same second may have come
    in any order, and each may follow any other of them or any of the latest second before.
    Changes without a commit time count as earliest.  Returns ``seq, table_name, pk, op``,
    the ``reason`` (extra_insert, no_row or row_differs) and for the last the ``fields``
    whose old value no such change left.
    """
    changes = C.clean(C.parse_changes(raw, {"old": J.object_at("_doc", "$.old")}))
    data, old = F.col("data"), F.col("old")
    kept = F.map_filter(data, lambda k, _: ~F.map_contains_key(old, k))
    before = F.when(old.isNull(), data).otherwise(F.map_concat(kept, old))
    change = F.struct(
        "seq", "op",
        F.when(~F.col("op").isin("insert", "bootstrap-insert"), _row(before)).alias("found"),
        F.when(F.col("op") != "delete", _row(data)).alias("left"),
    )
    changes = changes.where(F.col("op").isin("insert", "bootstrap-insert", "update", "delete")).select(
        "table_name", J.text(data["id"]).alias("pk"), F.coalesce("ts", F.lit(_NO_TIME)).alias("ts"), change.alias("change")
    )
    row = ["table_name", "pk"]
    moments = changes.where("pk IS NOT NULL").groupBy(*row, "ts").agg(F.collect_list("change").alias("changes"))

    times = moments.select(*row, "ts")
    earlier = around(times.withColumn("side", F.lit(BEFORE)), times.withColumn("event", F.struct("ts")), row, HOUR_S)
    earlier = earlier.where("last IS NOT NULL").select(*row, F.col("ts").alias("later_ts"), F.col("last.ts").alias("ts"))
    earlier = moments.join(earlier, [*row, "ts"]).select(*row, F.col("later_ts").alias("ts"), F.col("changes.left").alias("earlier"))

    follows = moments.join(earlier, [*row, "ts"], "left").select(*row, "changes", "earlier", F.explode("changes").alias("change"))
    follows = follows.select(*row, "changes", "earlier", "change.*").where("op <> 'bootstrap-insert'")
    others = F.transform(F.filter("changes", lambda c: c["seq"] != F.col("seq")), lambda c: c["left"])
    no_row = F.array(F.lit(None).cast(_ROW))
    follows = follows.withColumn("rows", F.concat(others, F.coalesce("earlier", no_row)))
    found = F.col("found")
    broken = follows.where(~F.exists("rows", lambda r: r.eqNullSafe(found)))

    rows = F.filter("rows", lambda r: r.isNotNull())
    names = F.array_sort(F.array_distinct(F.transform(F.concat(found, F.flatten(rows)), lambda f: f["name"])))
    differ = F.filter(names, lambda n: ~F.exists(rows, lambda r: _value(r, n).eqNullSafe(_value(found, n))))
    reason = F.when(found.isNull(), "extra_insert").when(F.size(rows) == 0, "no_row").otherwise("row_differs")
    return broken.select(
        "seq", *row, "op", reason.alias("reason"),
        F.when(reason == "row_differs", differ).otherwise(F.array().cast("array<string>")).alias("fields"),
    )
