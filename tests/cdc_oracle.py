"""A brute-force, row-by-row Python version of the change job's decisions."""

from __future__ import annotations

from log_oracle import strict_object, text


def _columns(sink_columns):
    return [c.strip() for c in (sink_columns or "").split(",") if c.strip()]


def rules_in_force(rules, t):
    best = {}
    for r in rules:
        if r["updated_at"] > t or r["source_table"] is None or r["operate_type"] is None:
            continue
        key = (r["source_table"], r["operate_type"])
        if key not in best or r["rule_seq"] > best[key]["rule_seq"]:
            best[key] = r
    return best


def specs_in_force(rules, t):
    cand = sorted(
        (r for r in rules if r["updated_at"] <= t and r["operate_type"] == "insert" and r["sink_type"] == "hbase"),
        key=lambda r: r["rule_seq"],
    )
    per_source = {}
    for r in cand:
        per_source.setdefault(r["source_table"], r)
    per_sink = {}
    for r in sorted(per_source.values(), key=lambda r: r["rule_seq"]):
        per_sink.setdefault(r["sink_table"], r)
    specs = {}
    for sink, r in per_sink.items():
        cols = _columns(r["sink_columns"])
        pk = r["sink_pk"].strip() if r["sink_pk"] is not None else "id"
        specs[sink] = (cols, pk, bool(cols) and pk in cols)
    return specs


def decide(rules, received_at, value):
    """(route, reason, sink, rule_seq, table_name, op, payload dict or None)."""
    doc = strict_object(value)
    if doc is None:
        return ("reject", "not_json_object", None, None, None, None, None)
    table = doc.get("table")
    table_name = text(table) if "table" in doc else None
    op = text(doc.get("type")) if "type" in doc else None
    if not isinstance(table, str):
        return ("reject", "no_table", None, None, table_name, op, None)
    data = doc.get("data")
    if not isinstance(data, dict):
        return ("reject", "no_data", None, None, table_name, op, None)
    if all(v is None for v in data.values()):
        return ("reject", "empty_data", None, None, table_name, op, None)
    rule = rules_in_force(rules, received_at).get((table, op))
    if rule is None:
        return ("unrouted", "no_rule", None, None, table_name, op, None)
    cols = _columns(rule["sink_columns"])
    if rule["sink_type"] == "kafka":
        payload = dict(data) if not cols else {k: v for k, v in data.items() if k in cols}
        return ("fact", None, rule["sink_table"], rule["rule_seq"], table_name, op, payload)
    if rule["sink_type"] == "hbase":
        spec = specs_in_force(rules, received_at).get(rule["sink_table"])
        if spec is None or not spec[2]:
            return ("unrouted", "no_spec", None, rule["rule_seq"], table_name, op, None)
        key = data.get(spec[1])
        if key is None or isinstance(key, (dict, list)):
            return ("reject", "no_key", None, rule["rule_seq"], table_name, op, None)
        payload = dict(data) if not cols else {c: data.get(c) for c in cols}
        return ("dimension", None, rule["sink_table"], rule["rule_seq"], table_name, op, payload)
    return ("unrouted", "other_sink", None, rule["rule_seq"], table_name, op, None)
