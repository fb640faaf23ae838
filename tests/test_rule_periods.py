"""Rules over time, against a plain evaluation of the saved rules at each moment."""

import datetime as dt
import random

from logroute.operators import rules as RU

SCHEMA = (
    "rule_seq BIGINT, source_table STRING, operate_type STRING, sink_type STRING, sink_table STRING, "
    "sink_columns STRING, sink_pk STRING, sink_extend STRING, updated_at TIMESTAMP"
)
START = dt.datetime(2026, 3, 1)


def _rules_at(rows, at):
    """(source, operation) -> (rule, spec valid, spec columns) among the rules saved by ``at``."""
    saved = [r for r in rows if r[8] <= at]
    rules, offers, specs = {}, {}, {}
    for r in saved:
        if r[1] is not None:
            rules[r[1], r[2]] = max(rules.get((r[1], r[2]), r), r, key=lambda x: x[0])
        if r[2] == "insert" and r[3] == "hbase":
            offers[r[1]] = min(offers.get(r[1], r), r, key=lambda x: x[0])
    for r in offers.values():
        specs[r[4]] = min(specs.get(r[4], r), r, key=lambda x: x[0])
    found = {}
    for key, r in rules.items():
        spec = specs.get(r[4]) if r[4] else None
        columns = [c for c in (spec[5] or "").split(",") if c] if spec else None
        found[key] = (r[0], None if spec is None else "id" in columns, columns)
    return found


def test_live_routes_at_every_moment(spark):
    pick = random.Random(1)
    rows = [
        (
            i, pick.choice(["a", "b", "c", None]), pick.choice(["insert", "insert", "update"]),
            pick.choice(["hbase", "hbase", "kafka"]), pick.choice(["x", "y", "z", None]),
            pick.choice(["id,n", "n", None]), None, None, START + dt.timedelta(hours=pick.randrange(40)),
        )
        for i in range(60)
    ]
    live = RU.live_routes(spark.createDataFrame(rows, SCHEMA)).collect()
    for hour in range(-1, 42):
        at = START + dt.timedelta(hours=hour)
        now = [r for r in live if r.valid_from <= at and (r.valid_to is None or at < r.valid_to)]
        got = {(r.source_table, r.operate_type): (r.rule_seq, r.spec_valid, r.spec_columns) for r in now}
        assert len(got) == len(now)
        assert got == _rules_at(rows, at)


def test_rows_follow_the_number_of_rules(spark):
    rows = [
        (i, f"t{i % 50}", "insert", "hbase", f"dim_{i % 50}", "id", None, None, START + dt.timedelta(minutes=i))
        for i in range(1000)
    ]
    assert RU.live_routes(spark.createDataFrame(rows, SCHEMA)).count() == 1000
