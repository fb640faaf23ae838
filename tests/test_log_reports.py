import os
from collections import defaultdict

import pytest

from log_oracle import run as oracle_run
from logroute import jobs


def _oracle(spark, folder):
    raw = spark.read.parquet(os.path.join(folder, "app_log_raw.parquet")).select("seq", "value")
    return oracle_run((r.seq, r.value) for r in raw.collect())


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark, data_dir):
    folder = os.path.join(data_dir, request.param)
    return folder, _oracle(spark, folder)


def test_first_visit_day(spark, case):
    folder, (flags, _, accepted) = case
    claims = defaultdict(list)
    for seq in sorted(accepted):
        f = accepted[seq]
        if f["is_new_in"] == "1":
            claims[f["mid"]].append((seq, f["day"]))
    expected = {}
    for mid, cl in claims.items():
        first_seq, first_day = cl[0]
        expected[mid] = (first_seq, first_day, len(cl), sum(1 for _, d in cl if d != first_day))
    got = {r.mid: (r.first_seq, r.first_day, r.n_claims, r.n_demoted) for r in jobs.first_visit_day(spark, folder).collect()}
    assert got == expected


def test_daily_active_devices(spark, case):
    folder, (_, _, accepted) = case
    per_day = defaultdict(lambda: [set(), 0, 0, 0])
    for f in accepted.values():
        if f["day"] is None:
            continue
        d = per_day[f["day"]]
        d[0].add(f["mid"])
        d[1] += 1
        d[2] += f["is_start"]
        d[3] += not f["is_start"]
    expected = {k: (len(v[0]), v[1], v[2], v[3]) for k, v in per_day.items()}
    got = {
        r.day: (r.devices, r.records, r.start_records, r.page_records)
        for r in jobs.daily_active_devices(spark, folder).collect()
    }
    assert got == expected
    approx = {r.day: r.devices_est for r in jobs.daily_active_devices_approx(spark, folder).collect()}
    for day, (devices, *_rest) in expected.items():
        assert abs(approx[day] - devices) <= max(1.0, 0.05 * devices)


def test_daily_new_visitors_and_demotions(spark, case):
    folder, (flags, _, _) = case
    new = defaultdict(lambda: [set(), 0])
    dem = defaultdict(lambda: [0, 0, set(), 0])
    for mid, ts, day, is_new_in, first_day, is_new in flags.values():
        if is_new == "1":
            new[day][0].add(mid)
            new[day][1] += 1
        if is_new_in == "1":
            d = dem[day]
            d[0] += 1
            if is_new == "0":
                d[1] += 1
                d[2].add(mid)
                d[3] += day < first_day
    got_new = {r.day: (r.new_devices, r.new_records) for r in jobs.daily_new_visitors(spark, folder).collect()}
    assert got_new == {k: (len(v[0]), v[1]) for k, v in new.items()}
    got_dem = {
        r.day: (r.claims, r.demoted, r.demoted_devices, r.late_demoted)
        for r in jobs.daily_flag_demotions(spark, folder).collect()
    }
    assert got_dem == {k: (v[0], v[1], len(v[2]), v[3]) for k, v in dem.items()}


def test_page_transitions_and_retention(spark, case, data_dir):
    import json

    folder, (flags, _, accepted) = case
    raw = spark.read.parquet(os.path.join(folder, "app_log_raw.parquet")).select("seq", "value")
    docs = {}
    for r in raw.collect():
        docs.setdefault(r.seq, r.value)
    moves = defaultdict(lambda: [0, set()])
    for seq, f in accepted.items():
        if f["is_start"] or f["day"] is None:
            continue
        page = json.loads(docs[seq]).get("page")
        page = page if isinstance(page, dict) else {}
        pid = page.get("page_id")
        if not isinstance(pid, str):
            continue
        last = page.get("last_page_id")
        last = last if isinstance(last, str) else None
        m = moves[(f["day"], last, pid)]
        m[0] += 1
        m[1].add(f["mid"])
    got = {(r.day, r.last_page_id, r.page_id): (r.moves, r.devices) for r in jobs.page_transitions(spark, folder).collect()}
    assert got == {k: (v[0], len(v[1])) for k, v in moves.items()}

    active = defaultdict(set)
    for mid, ts, day, is_new_in, first_day, is_new in flags.values():
        if first_day is not None and day is not None and day >= first_day:
            active[(first_day, day)].add(mid)
    got_ret = {(r.first_day, r.day): r.devices for r in jobs.new_visitor_retention(spark, folder).collect()}
    assert got_ret == {k: len(v) for k, v in active.items()}


@pytest.mark.parametrize("name", ["daily_active_devices", "first_visit_day", "visitor_flag", "page_views_by_page"])
def test_reports_shuffle_no_message_text(spark, sf001, name):
    plan = getattr(jobs, name)(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    grouped = [line for line in plan.splitlines() if "Aggregate [seq" in line]
    assert grouped and not any("value#" in line for line in grouped)
