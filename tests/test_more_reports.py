import json
import os
from collections import Counter, defaultdict

import pytest

from log_oracle import check, run as oracle_run, strict_object, text
from logroute import jobs


@pytest.fixture(scope="module")
def sf(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    raw = spark.read.parquet(os.path.join(folder, "app_log_raw.parquet")).select("seq", "value")
    once = {}
    for r in raw.collect():
        once.setdefault(r.seq, r.value)
    return folder, once


def test_set_field_and_serialize(spark, sf):
    folder, once = sf
    set_docs = {r.seq: json.loads(r.doc) for r in jobs.json_set_field(spark, folder).collect()}
    texts = {r.seq: r.text for r in jobs.json_serialize(spark, folder).collect()}
    expected_set = {}
    for seq, value in once.items():
        doc = strict_object(value)
        if doc is None:
            continue
        assert json.loads(texts[seq]) == doc
        assert "\n" not in texts[seq] and ", " not in texts[seq].replace('", "', "")
        if isinstance(doc.get("common"), dict):
            doc["common"]["is_new"] = "0"
            expected_set[seq] = doc
    assert set_docs == expected_set


def test_archive_replay_equals_log_job_by_rank(spark, sf):
    folder, once = sf
    assert not any(v is not None and ("\n" in v or "\r" in v) for v in once.values())
    rank = {seq: i + 1 for i, seq in enumerate(sorted(once))}
    batch = {(r.topic, rank[r.seq], r.pos): (r.mid, r.is_new, r.page_id, json.loads(r.value))
             for r in jobs.log_job_batch(spark, folder).collect()}
    replay = {(r.topic, r.line_no, r.pos): (r.mid, r.is_new, r.page_id, json.loads(r.value))
              for r in jobs.archive_replay(spark, folder).collect()}
    assert replay == batch


def _display_rows(once, flags):
    rows = []
    for seq, value in once.items():
        if seq not in flags:
            continue
        doc = json.loads(value)
        fields, _ = check(doc)
        if fields["is_start"] or not isinstance(doc.get("displays"), list):
            continue
        page = doc.get("page") if isinstance(doc.get("page"), dict) else {}
        page_id = text(page.get("page_id")) if "page_id" in page else None
        for e in doc["displays"]:
            item = text(e.get("item")) if "item" in e else None
            dtype = text(e.get("display_type")) if "display_type" in e else None
            rows.append((fields["day"], item, dtype, fields["mid"], page_id))
    return rows


def test_display_counts_and_topk(spark, sf):
    folder, once = sf
    flags, _, _ = oracle_run(once.items())
    rows = _display_rows(once, flags)
    counts = defaultdict(lambda: [0, set(), set()])
    for day, item, dtype, mid, page_id in rows:
        if day is None:
            continue
        c = counts[(day, item, dtype)]
        c[0] += 1
        c[1].add(mid)
        if page_id is not None:
            c[2].add(page_id)
    got = {(r.day, r.item, r.display_type): (r.impressions, r.devices, r.pages)
           for r in jobs.display_counts_by_item(spark, folder).collect()}
    assert got == {k: (v[0], len(v[1]), len(v[2])) for k, v in counts.items()}
    per_item = Counter((day, item) for day, item, _, _, _ in rows if day is not None and item is not None)
    by_day = defaultdict(list)
    for (day, item), n in per_item.items():
        by_day[day].append((-n, item))
    expected_top = {}
    for day, items in by_day.items():
        for rank, (neg, item) in enumerate(sorted(items, key=lambda x: (x[0], x[1].encode("utf-8")))[:10], 1):
            expected_top[(day, rank)] = (item, -neg)
    got_top = {(r.day, r.rank): (r.item, r.impressions) for r in jobs.display_item_topk(spark, folder).collect()}
    assert got_top == expected_top
    totals = Counter()
    for (day, _), n in per_item.items():
        totals[day] += n
    heavy = {(r.day, r.item): r.share_est for r in jobs.display_heavy_items_approx(spark, folder).collect()}
    for (day, item), n in per_item.items():
        share = n / totals[day]
        if share >= 0.01:
            assert abs(heavy[(day, item)] - share) <= 0.001
        elif share < 0.009:
            assert (day, item) not in heavy


def test_start_and_page_counts(spark, sf):
    folder, once = sf
    flags, _, accepted = oracle_run(once.items())
    starts = defaultdict(lambda: [0, set(), 0, []])
    pages = defaultdict(lambda: [0, set(), 0, None])
    for seq, f in accepted.items():
        if f["day"] is None:
            continue
        doc = json.loads(once[seq])
        is_new = flags[seq][5]
        if f["is_start"]:
            entry = text(doc["start"].get("entry")) if "entry" in doc["start"] else None
            s = starts[(f["day"], entry)]
            s[0] += 1
            s[1].add(f["mid"])
            s[2] += is_new == "1"
            lt = doc["start"].get("loading_time")
            if isinstance(lt, int) and not isinstance(lt, bool):
                s[3].append(lt)
        else:
            page = doc.get("page") if isinstance(doc.get("page"), dict) else {}
            pid = text(page.get("page_id")) if "page_id" in page else None
            if pid is None:
                continue
            p = pages[(f["day"], pid)]
            p[0] += 1
            p[1].add(f["mid"])
            p[2] += is_new == "1"
            dur = page.get("during_time")
            if isinstance(dur, int) and not isinstance(dur, bool):
                p[3] = (p[3] or 0) + dur
    got_s = {(r.day, r.entry): (r.starts, r.devices, r.new_starts, r.avg_loading_ms)
             for r in jobs.start_entry_counts(spark, folder).collect()}
    exp_s = {k: (v[0], len(v[1]), v[2], (sum(v[3]) / len(v[3])) if v[3] else None) for k, v in starts.items()}
    assert got_s.keys() == exp_s.keys()
    for k, v in exp_s.items():
        g = got_s[k]
        assert g[:3] == v[:3]
        assert (g[3] is None and v[3] is None) or abs(g[3] - v[3]) < 1e-9
    got_p = {(r.day, r.page_id): (r.views, r.devices, r.new_views, r.total_during_ms)
             for r in jobs.page_views_by_page(spark, folder).collect()}
    assert got_p == {k: (v[0], len(v[1]), v[2], v[3]) for k, v in pages.items()}


def test_fact_topics_in_seq_order(spark, data_dir):
    import glob

    import pyarrow.parquet as pq

    from logroute import session

    folder = os.path.join(data_dir, "sf0.01")
    got = jobs.cdc_fact_topics(spark, folder)
    assert got.count() == got.select("seq").distinct().count()
    out = sorted(glob.glob(os.path.join(session.checkpoint_root(spark), "logroute", "cdc_fact_topics", "*")),
                 key=os.path.getmtime)[-1]
    for topic_dir in glob.glob(os.path.join(out, "topic=*")):
        seqs = []
        for f in sorted(glob.glob(os.path.join(topic_dir, "part-*.parquet"))):
            seqs.extend(pq.read_table(f, columns=["seq"]).column("seq").to_pylist())
        assert seqs == sorted(seqs)


def test_archive_round_trip_many_splits(spark, sf):
    import tempfile

    from logroute.sources import archive
    from logroute.sources import raw as R

    folder, once = sf
    out = tempfile.mkdtemp(prefix="archive-")
    archive.write_archive(R.one_per_seq(R.read_raw(spark, folder, R.APP_LOG)), out, partitions=8)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        lines = archive.read_archive(spark, out).orderBy("line_no").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert [r.line_no for r in lines] == list(range(1, len(once) + 1))
    assert [r.value for r in lines] == [once[s] or None for s in sorted(once)]


def test_results_do_not_depend_on_session_zone(spark, sf):
    from pyspark.sql import functions as F

    folder, _ = sf
    names = ["visitor_flag", "late_arrival_profile", "cdc_volume_by_table", "routing_rules_as_of"]
    seen = {}
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for tz in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            for name in names:
                df = getattr(jobs, name)(spark, folder)
                cols = [F.unix_micros(F.col(c)).alias(c) if t == "timestamp" else F.col(c) for c, t in df.dtypes]
                seen.setdefault(name, []).append(sorted(map(tuple, df.select(*cols).collect()), key=repr))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    for name, runs in seen.items():
        assert runs[0] == runs[1] == runs[2], name
