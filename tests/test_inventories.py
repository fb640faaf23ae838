import calendar
import datetime as dt
import json
import os
from collections import Counter, defaultdict

import pytest

from log_oracle import check, strict_object, text
from logroute import jobs


def _jtype(v):
    if isinstance(v, dict):
        return "object"
    if isinstance(v, list):
        return "array"
    if isinstance(v, str):
        return "string"
    if isinstance(v, bool):
        return "boolean"
    if v is None:
        return "null"
    return "number"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def logs(request, spark, data_dir):
    folder = os.path.join(data_dir, request.param)
    raw = spark.read.parquet(os.path.join(folder, "app_log_raw.parquet")).select("seq", "received_at", "value")
    once = {}
    for r in raw.collect():
        once.setdefault(r.seq, (r.received_at, r.value))
    return folder, once


def test_json_parse(spark, logs):
    folder, once = logs
    got = {r.seq: (r.ok, r.n_keys, json.loads(r.doc) if r.doc else None) for r in jobs.json_parse(spark, folder).collect()}
    expected = {}
    for seq, (_, value) in once.items():
        doc = strict_object(value)
        expected[seq] = (doc is not None, len(doc) if doc is not None else None, doc)
    assert got == expected


def test_log_field_inventory(spark, logs):
    folder, once = logs
    counts = Counter()
    for _, value in once.values():
        doc = strict_object(value)
        if doc is None:
            continue
        for k, v in doc.items():
            counts[(k, _jtype(v))] += 1
        for parent in ("common", "start", "page", "err"):
            inner = doc.get(parent)
            if isinstance(inner, dict):
                for k, v in inner.items():
                    counts[(f"{parent}.{k}", _jtype(v))] += 1
    got = {(r.path, r.json_type): r.records for r in jobs.log_field_inventory(spark, folder).collect()}
    assert got == dict(counts)


def test_app_errors_and_late_arrivals(spark, logs):
    folder, once = logs
    errors = defaultdict(lambda: [0, set(), 0, None])
    late = defaultdict(lambda: [0, 0, 0, 0, None])
    for seq, (received_at, value) in once.items():
        doc = strict_object(value)
        fields, reason = check(doc)
        if reason:
            continue
        if fields["day"] is not None and isinstance(doc.get("err"), dict):
            err = doc["err"]
            code = text(err.get("error_code")) if "error_code" in err else None
            e = errors[(fields["day"], code)]
            e[0] += 1
            e[1].add(fields["mid"])
            e[2] += isinstance(doc.get("page"), dict)
            msg = err.get("msg")
            if isinstance(msg, str):
                e[3] = max(e[3] or 0, len(msg))
        if fields["ts"] is not None:
            recv = received_at.astimezone(dt.timezone.utc)
            recv_ms = calendar.timegm(recv.timetuple()) * 1000 + recv.microsecond // 1000
            lag = recv_ms - fields["ts"]
            d = late[recv.strftime("%Y-%m-%d")]
            d[0] += 1
            d[1] += lag > 3_600_000
            d[2] += fields["day"] < recv.strftime("%Y%m%d")
            d[3] += lag < 0
            d[4] = lag if d[4] is None else max(d[4], lag)
    got = {
        (r.day, r.error_code): (r.records, r.devices, r.with_page, r.max_msg_chars)
        for r in jobs.app_error_counts(spark, folder).collect()
    }
    assert got == {k: (v[0], len(v[1]), v[2], v[3]) for k, v in errors.items()}
    got_late = {
        r.dt: (r.records, r.late_1h, r.earlier_day, r.ahead, r.max_lag_ms)
        for r in jobs.late_arrival_profile(spark, folder).collect()
    }
    assert got_late == {k: tuple(v) for k, v in late.items()}


def test_cdc_field_inventory(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    raw = spark.read.parquet(os.path.join(folder, "db_change_raw.parquet")).select("seq", "value")
    once = {}
    for r in raw.collect():
        once.setdefault(r.seq, r.value)
    counts = Counter()
    for value in once.values():
        doc = strict_object(value)
        if doc is None or not isinstance(doc.get("table"), str):
            continue
        data = doc.get("data")
        if not isinstance(data, dict) or all(v is None for v in data.values()):
            continue
        for k, v in data.items():
            counts[(doc["table"], k, _jtype(v))] += 1
    got = {(r.table_name, r.field, r.json_type): r.changes for r in jobs.cdc_field_inventory(spark, folder).collect()}
    assert got == dict(counts)
