import json
import os

import pytest
from pyspark.sql import functions as F

from conftest import raw_frame
from log_oracle import run as oracle_run
from logroute.operators import logs as L
from logroute.plans import log_job


def _common(mid="a", is_new="1", **extra):
    c = {"mid": mid, "ch": "web"}
    if is_new is not None:
        c["is_new"] = is_new
    c.update(extra)
    return c


def test_golden_visitor_flags(spark):
    # Made-up device histories, in arrival order, with event times in ms (UTC).
    cases = [
        ("a", 1704153600000, "1", "1"),
        ("a", 1704153600001, "1", "1"),
        ("a", 1704240000000, "1", "0"),
        ("a", 1704067200000, "1", "0"),
        ("a", 1704153600002, "1", "1"),
        ("a", 1704153600003, "0", "0"),
        ("b", 1704067200000, "0", "0"),
        ("b", 1704240000000, "1", "1"),
        ("c", None, None, None),
        ("d", 1704067200000, "1", "1"),
        ("d", 1704124800000, "1", "1"),
    ]
    values = []
    for mid, ts, is_new, _ in cases:
        doc = {"common": _common(mid, is_new), "page": {"page_id": "home"}}
        if ts is not None:
            doc["ts"] = ts
        values.append(json.dumps(doc))
    raw = raw_frame(spark, values)
    got = {r.seq: r.is_new for r in L.visitor_flags(raw).collect()}
    assert [got[i + 1] for i in range(len(cases))] == [c[3] for c in cases]
    shanghai = {r.seq: r.is_new for r in L.visitor_flags(raw, "Asia/Shanghai").collect()}
    assert shanghai[11] == "0"


def test_example_order_of_claims(spark):
    # One made-up device claiming on 2, 3, 1 and 2 March, in that arrival order.
    days = [1772409600000, 1772496000000, 1772323200000, 1772409600001]
    values = [json.dumps({"common": _common("x", "1"), "ts": t}) for t in days]
    got = [r.is_new for r in L.visitor_flags(raw_frame(spark, values)).orderBy("seq").collect()]
    assert got == ["1", "0", "0", "1"]


SPLIT_CASES = [
    ({"start": {"entry": "icon"}}, 1, 0, 0),
    ({"start": {"entry": "icon"}, "displays": [{"item": "1"}]}, 1, 0, 0),
    ({"start": {"entry": None}}, 1, 0, 0),
    ({"start": {}, "page": {"page_id": "p"}}, 0, 1, 0),
    ({"err": {"code": 5}}, 0, 1, 0),
    ({"page": {"page_id": "p"}, "displays": []}, 0, 1, 0),
    ({"page": {"page_id": "p"}, "displays": [{"item": "1"}, {"item": "1"}]}, 0, 1, 2),
    ({"page": {"page_id": "p"}, "displays": [{"page_id": "old"}]}, 0, 1, 1),
    ({"page": {}, "displays": [{"item": "1"}]}, 0, 1, 1),
]


@pytest.mark.parametrize("extra,n_start,n_page,n_display", SPLIT_CASES)
def test_golden_split(spark, extra, n_start, n_page, n_display):
    doc = {"common": _common("a", "0"), "ts": 1704067200000, **extra}
    rows = log_job.log_job_rows(raw_frame(spark, [json.dumps(doc)])).collect()
    by_topic = {t: sum(1 for r in rows if r.topic == t) for t in (L.START_TOPIC, L.PAGE_TOPIC, L.DISPLAY_TOPIC)}
    assert (by_topic[L.START_TOPIC], by_topic[L.PAGE_TOPIC], by_topic[L.DISPLAY_TOPIC]) == (n_start, n_page, n_display)
    for r in rows:
        v = json.loads(r.value)
        if r.topic == L.DISPLAY_TOPIC:
            assert v["page_id"] == doc["page"].get("page_id")
            assert "common" not in v
        elif r.topic == L.PAGE_TOPIC:
            assert v == doc


def test_rejects_in_order(spark):
    values = [
        "not json",
        json.dumps({"ts": 1}),
        json.dumps({"common": {"mid": None}}),
        json.dumps({"common": {"mid": "a", "is_new": "1"}}),
        json.dumps({"common": {"mid": "a"}, "displays": [{"item": "1"}]}),
        json.dumps({"common": {"mid": "a"}, "page": {"page_id": "p"}, "displays": [None]}),
        json.dumps({"common": {"mid": "a"}, "page": {"page_id": "p"}, "displays": [{"item": "1"}]}),
    ]
    records = L.log_records(raw_frame(spark, values))
    got = {r.seq: r.reason for r in L.rejected(records).collect()}
    assert got == {
        1: "not_json_object",
        2: "no_common",
        3: "no_mid",
        4: "claim_without_ts",
        5: "displays_without_page",
        6: "bad_display_element",
    }


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_brute_force(spark, data_dir, which):
    path = os.path.join(data_dir, which, "app_log_raw.parquet")
    raw = spark.read.parquet(path).select("seq", "received_at", "value")
    flags, rejects, _ = oracle_run((r.seq, r.value) for r in raw.select("seq", "value").collect())
    got = {
        r.seq: (r.mid, r.ts, r.day, r.is_new_in, r.first_day, r.is_new)
        for r in L.visitor_flags(raw).collect()
    }
    assert got == flags
    got_rej = {r.seq: r.reason for r in L.rejected(L.log_records(raw)).collect()}
    assert got_rej == rejects


def test_laws_on_table(spark, sf001):
    raw = spark.read.parquet(os.path.join(sf001, "app_log_raw.parquet")).select("seq", "received_at", "value")
    payload, rejects = log_job.flagged_payload(raw)
    distinct = raw.select("seq").distinct().count()
    starts = L.start_log(payload).count()
    pages = L.page_log(payload)
    assert starts + pages.count() + rejects.count() == distinct
    displays = L.display_log(payload).count()
    assert displays == pages.agg(F.sum("n_displays")).first()[0]
    flags = L.visitor_flags(raw)
    assert flags.filter((F.col("is_new") == "1") & (F.col("is_new_in") != "1")).count() == 0
    per_device_days = flags.filter(F.col("is_new") == "1").groupBy("mid").agg(F.countDistinct("day").alias("n"))
    assert per_device_days.filter(F.col("n") > 1).count() == 0


def test_absurd_event_times_never_fail_the_job(spark):
    # Made-up event times at and beyond the limits of a BIGINT and of the calendar.
    times = [9223372036854775807, -9223372036854775808, "99999999999999999999", 253402300800000, 1772380800000]
    values = [
        json.dumps({"common": _common(f"m{i}", "1"), "ts": t, "page": {"page_id": "p"}}) for i, t in enumerate(times)
    ]
    raw = raw_frame(spark, values)
    for tz in ("UTC", "Asia/Shanghai"):
        days = {r.seq: r.day for r in L.visitor_flags(raw, tz).collect()}
        assert days[1] is None and days[2] is None and days[4] is None
        assert days[5] == ("20260301" if tz == "UTC" else "20260302")
    assert {r.seq: r.reason for r in L.rejected(L.log_records(raw)).collect()} == {3: "claim_without_ts"}
    assert log_job.log_job_rows(raw).count() == 4
