"""The shop reports against row-by-row Python versions, on real and odd tables."""

import json
from collections import Counter, defaultdict

import pytest
from cdc_oracle import decide, rules_in_force, specs_in_force
from log_oracle import check, day_of, strict_object, text

from logroute import jobs
from logroute.plans import shop_reports

HOUR = 3_600_000


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, spark, data_dir):
    folder = f"{data_dir}/{request.param}"
    logs, changes = {}, {}
    for name, rows in (("app_log_raw", logs), ("db_change_raw", changes)):
        for r in spark.read.parquet(f"{folder}/{name}.parquet").select("seq", "received_at", "value").collect():
            rows.setdefault(r.seq, r)
    pages = []
    for seq, r in sorted(logs.items()):
        doc = strict_object(r.value)
        fields, reason = check(doc)
        if reason is None and not fields["is_start"]:
            pages.append((seq, fields, doc))
    clean = []
    for seq, r in sorted(changes.items()):
        doc = strict_object(r.value)
        if doc and isinstance(doc.get("table"), str) and isinstance(doc.get("data"), dict):
            if any(v is not None for v in doc["data"].values()):
                clean.append((seq, r.received_at, doc))
    rules = [r.asDict() for r in spark.read.parquet(f"{folder}/table_process.parquet").collect()]
    return folder, pages, clean, rules, changes


def page_of(doc):
    return doc["page"] if isinstance(doc.get("page"), dict) else {}


def whole(v):
    return v if isinstance(v, int) and not isinstance(v, bool) else None


def number(v):
    return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None


def test_visits(spark, tables):
    folder, pages, *_ = tables
    devices = defaultdict(list)
    for seq, f, doc in pages:
        page = page_of(doc)
        if f["ts"] is not None and text(page.get("page_id")) is not None:
            devices[f["mid"]].append((f["ts"], seq, text(page["page_id"]), text(page.get("last_page_id")), text(doc["common"].get("ch"))))
    expected = {}
    for mid, views in devices.items():
        visits = []
        for view in sorted(views, key=lambda v: v[:2]):
            if not visits or view[3] is None or view[0] - visits[-1][-1][0] > HOUR // 2:
                visits.append([])
            visits[-1].append(view)
        for i, v in enumerate(visits, 1):
            expected[mid, i] = (v[0][0], v[-1][0], len(v), v[0][2], v[-1][2], v[0][4], len(v) == 1)
    got = {tuple(r)[:2]: tuple(r)[2:] for r in jobs.visit_sessions(spark, folder).collect()}
    assert got == expected


def test_click_through(spark, tables):
    folder, pages, *_ = tables
    views = defaultdict(list)
    for _, f, doc in pages:
        page = page_of(doc)
        if f["ts"] is not None:
            views[f["mid"], text(page.get("item")), text(page.get("item_type"))].append(f["ts"])
    expected = defaultdict(lambda: [0, 0])
    for _, f, doc in pages:
        for e in doc.get("displays") if isinstance(doc.get("displays"), list) else []:
            item = text(e.get("item"))
            if item is not None and f["day"] is not None:
                count = expected[f["day"], text(e.get("display_type")), whole(e.get("pos_id"))]
                count[0] += 1
                count[1] += any(0 < v - f["ts"] <= 24 * HOUR for v in views[f["mid"], item, text(e.get("item_type"))])
    got = {tuple(r)[:3]: list(tuple(r)[3:]) for r in jobs.display_click_through(spark, folder).collect()}
    assert got == expected


def test_sku_days(spark, tables):
    folder, pages, clean, *_ = tables
    expected = defaultdict(Counter)
    for _, f, doc in pages:
        shown = doc.get("displays") if isinstance(doc.get("displays"), list) else []
        for what, e in [("views", page_of(doc))] + [("impressions", e) for e in shown]:
            if text(e.get("item_type")) == "sku_id":
                expected[f["day"], text(e.get("item"))][what] += 1
    whats = {"cart_info": "cart_adds", "favor_info": "favorites", "order_detail": "order_lines", "comment_info": "comments"}
    for _, _, doc in clean:
        if doc.get("type") == "insert" and doc["table"] in whats:
            ts, data = whole(doc.get("ts")), doc["data"]
            day = expected[day_of(ts * 1000) if ts is not None else None, text(data.get("sku_id"))]
            day[whats[doc["table"]]] += 1
            if doc["table"] == "order_detail":
                day["units"] += whole(data.get("sku_num")) or 0
                day["amount"] += (number(data.get("order_price")) or 0) * (whole(data.get("sku_num")) or 0)
    expected = {k: v for k, v in expected.items() if None not in k}
    got = {(r.day, r.sku_id): r.asDict() for r in jobs.sku_daily_stats(spark, folder).collect()}
    assert got.keys() == expected.keys()
    for key, row in got.items():
        assert {k: v for k, v in row.items() if k not in ("day", "sku_id")} == pytest.approx(
            {k: expected[key][k] for k in row if k not in ("day", "sku_id")}
        )


def test_orders(spark, tables):
    folder, _, clean, *_ = tables
    orders = defaultdict(lambda: ([], []))
    for seq, _, doc in clean:
        data = doc["data"]
        if doc.get("type") in ("insert", "update", "delete") and doc["table"] in ("order_info", "payment_info"):
            paid = doc["table"] == "payment_info"
            key = text(data.get("order_id" if paid else "id"))
            if key is not None:
                ts = whole(doc.get("ts"))
                place = (ts is not None, ts or 0, seq)
                changes = orders[key][paid]
                if not paid or data.get("callback_time") is not None:
                    changes.append((place, ts, doc["type"], text(data.get("order_status")), number(data.get("total_amount"))))
    expected = {}
    for key, (changes, payments) in orders.items():
        changes.sort(key=lambda c: c[0])
        payments.sort(key=lambda c: c[0])
        statuses = []
        for c in changes:
            if c[3] is not None and statuses[-1:] != [c[3]]:
                statuses.append(c[3])
        row = [statuses, statuses[-1] if statuses else None, bool(changes) and changes[-1][2] == "delete"]
        for rows in (changes, payments):
            row += [min((c[1] for c in rows if c[1] is not None), default=None), rows[-1][4] if rows else None]
        expected[key] = tuple(row)
    assert {r.order_id: tuple(r)[1:] for r in jobs.order_lifecycle(spark, folder).collect()} == expected


def dimension_versions(clean, rules):
    """(table, key) -> changes in order of arrival, each (seq, received_at, deleted, columns, copied)."""
    versions = defaultdict(list)
    for seq, at, doc in clean:
        copied = doc.get("type") == "bootstrap-insert"
        changed = json.dumps(doc | {"type": "insert"}) if copied else json.dumps(doc)
        route, _, sink, _, _, op, payload = decide(rules, at, changed)
        if route == "dimension":
            columns, key, _ = specs_in_force(rules, at)[sink]
            versions[sink, text(doc["data"][key])].append((seq, at, op == "delete", payload, copied))
    return versions


def test_bootstrapped_dimensions(spark, tables):
    folder, _, clean, rules, _ = tables
    expected = {k: (v[-1][0], v[-1][4]) for k, v in dimension_versions(clean, rules).items() if not v[-1][2]}
    rows = jobs.dim_bootstrap_load(spark, folder).collect()
    assert {(r.sink_table, r.pk): (r.last_seq, r.from_bootstrap) for r in rows} == expected


def test_order_lines_and_sales(spark, tables):
    folder, _, clean, rules, changes = tables
    versions = dimension_versions(clean, rules)

    def current(table, key, at, column):
        seen = [v for v in versions.get((table, key), []) if v[1] <= at]
        return text(seen[-1][3].get(column)) if seen and not seen[-1][2] else None

    facts = [(seq, at, doc, decide(rules, at, changes[seq].value)) for seq, at, doc in clean]
    facts = [(seq, at, doc, d[2], d[6]) for seq, at, doc, d in facts if d[0] == "fact"]
    orders = {text(p.get("id")): p for _, _, _, sink, p in facts if sink == "dwd_order_info"}
    expected = {}
    for seq, at, doc, sink, p in facts:
        if sink == "dwd_order_detail":
            order = orders.get(text(p.get("order_id"))) if text(p.get("order_id")) is not None else None
            user, province, sku = text((order or {}).get("user_id")), text((order or {}).get("province_id")), text(p.get("sku_id"))
            price, units = number(p.get("order_price")), whole(p.get("sku_num"))
            expected[seq] = (
                whole(doc.get("ts")), text(p.get("order_id")), sku, price, units,
                None if price is None or units is None else price * units, order is not None, user,
                current("dim_user_info", user, at, "user_level"), current("dim_base_province", province, at, "name"),
                current("dim_sku_info", sku, at, "sku_name"),
                current("dim_base_trademark", current("dim_sku_info", sku, at, "tm_id"), at, "tm_name"),
            )
    lines = jobs.order_wide_job(spark, folder)
    assert {r.seq: tuple(r)[1:] for r in lines.collect()} == expected

    sales = {(r.day, r.dimension, r.member): r for r in shop_reports.sales_by_dimension(lines).collect()}
    for i, name in ((None, "total"), (8, "user_level"), (9, "province"), (11, "trademark")):
        groups = defaultdict(list)
        for line in expected.values():
            groups[day_of(line[0] * 1000) if line[0] is not None else None, name, i and line[i]].append(line)
        assert {k for k in sales if k[1] == name} == groups.keys()
        for key, group in groups.items():
            r = sales[key]
            assert (r.lines, r.orders, r.buyers, r.units) == (
                len(group), len({g[1] for g in group} - {None}), len({g[7] for g in group} - {None}), sum(g[4] or 0 for g in group)
            )
            assert r.amount == pytest.approx(sum(g[5] or 0 for g in group))


def test_missed_changes_are_delivered(spark, tables):
    folder, _, clean, rules, changes = tables
    end = max(r["updated_at"] for r in rules)
    best, expected = rules_in_force(rules, end), {}
    for seq, at, doc in clean:
        if decide(rules, at, changes[seq].value)[0] == "unrouted":
            route, _, sink, rule, _, _, payload = decide(list(rules), end, changes[seq].value)
            if route in ("fact", "dimension"):
                assert rule == best[doc["table"], doc["type"]]["rule_seq"]
                expected[seq] = (route, sink, rule, payload)
    rows = jobs.rule_backfill(spark, folder).collect()
    assert {r.seq: (r.route, r.sink, r.rule_seq, json.loads(r.payload)) for r in rows} == expected
