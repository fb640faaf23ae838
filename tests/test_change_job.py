import datetime as dt
from collections import defaultdict
import json
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from conftest import raw_frame
from logroute import reference_sql
from logroute.operators import changes as C
from logroute.operators import dimensions as D
from logroute.operators import rules as RU

RULE_SCHEMA = (
    "rule_seq BIGINT, source_table STRING, operate_type STRING, sink_type STRING, sink_table STRING, "
    "sink_columns STRING, sink_pk STRING, sink_extend STRING, updated_at TIMESTAMP"
)
EARLY = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)


def _rules(spark, rows):
    return spark.createDataFrame([r + (r[-1],) if len(r) == 8 else r for r in rows], RULE_SCHEMA)


def standard_rules(spark):
    rows = [
        (1, "customer", "insert", "hbase", "dim_customer", "id,name,segment", None, None, EARLY),
        (2, "customer", "update", "hbase", "dim_customer", "id,name,segment", "id", None, EARLY),
        (3, "customer", "delete", "hbase", "dim_customer", "id,name,segment", "id", None, EARLY),
        (4, "orders", "insert", "kafka", "dwd_order_old", "id", None, None, EARLY),
        (5, "orders", "insert", "kafka", "dwd_order_info", "id,user_id,total_amount", None, None, EARLY),
        (6, "orders", "update", "kafka", "dwd_order_update", "id,status", None, None, EARLY),
        (7, "comments", "insert", "clickhouse", "dws_comment", "id", None, None, EARLY),
    ]
    return spark.createDataFrame(rows, RULE_SCHEMA)


FILTER_CASES = [
    ('{"table":"t","data":{"id":0}}', True, None),
    ('{"table":"","data":{"id":1}}', True, None),
    ('{"table":"t","data":{"id":1,"x":null}}', True, None),
    ('{"data":{"id":1}}', False, "no_table"),
    ('{"table":"t"}', False, "no_data"),
    ('{"table":"t","data":null}', False, "no_data"),
    ('{"table":"t","data":{}}', False, "empty_data"),
    ('{"table":"t","data":{"id":null}}', False, "empty_data"),
    ('{"table":"t","data":{"a":[]}}', True, None),
]


def test_dirty_change_filter(spark):
    raw = raw_frame(spark, [c[0] for c in FILTER_CASES])
    got = {r.seq: (r.kept, r.reason) for r in C.parse_changes(raw).collect()}
    assert [got[i + 1] for i in range(len(FILTER_CASES))] == [(c[1], c[2]) for c in FILTER_CASES]


def test_rules_dedup_and_specs(spark):
    rules = standard_rules(spark)
    best = {r.rule_key: r.rule_seq for r in RU.routing_rules(rules).collect()}
    assert best["orders:insert"] == 5 and len(best) == 5 + 1
    specs = RU.dim_table_specs(rules).collect()
    assert [(s.sink_table, s.pk, list(s.columns), s.valid) for s in specs] == [
        ("dim_customer", "id", ["id", "name", "segment"], True)
    ]


def test_empty_rule_table_fails(spark):
    with pytest.raises(RU.EmptyRuleTable):
        RU.routing_rules(spark.createDataFrame([], RULE_SCHEMA))


def _change(table, op, data, seq_time=None):
    return json.dumps({"table": table, "type": op, "data": data})


def test_routing_and_dimension_upserts(spark):
    values = [
        _change("customer", "insert", {"id": 1, "name": "A", "segment": "S", "balance": 1.5}),
        _change("orders", "insert", {"id": 10, "user_id": 1, "total_amount": 12.50, "status": "O"}),
        _change("customer", "update", {"id": "1", "name": "B", "segment": "S"}),
        _change("customer", "insert", {"id": 2, "name": "C", "segment": "T"}),
        _change("customer", "delete", {"id": 2, "name": "C", "segment": "T"}),
        _change("nation", "insert", {"id": 3, "name": "N"}),
        _change("comments", "insert", {"id": 4}),
        _change("customer", "insert", {"name": "no key"}),
        _change("orders", "update", {"id": 10, "status": "F", "extra": True}),
    ]
    job = C.job_rows(C.parse_changes(raw_frame(spark, values)), standard_rules(spark))
    got = {r.seq: (r.route, r.reason, r.sink) for r in job.collect()}
    assert got[1] == ("dimension", None, "dim_customer")
    assert got[2] == ("fact", None, "dwd_order_info")
    assert got[6] == ("unrouted", "no_rule", None)
    assert got[7] == ("unrouted", "other_sink", None)
    assert got[8] == ("reject", "no_key", None)
    payload = {r.seq: json.loads(r.payload) for r in job.filter(F.col("payload").isNotNull()).collect()}
    assert payload[2] == {"id": 10, "user_id": 1, "total_amount": 12.5}
    assert payload[9] == {"id": 10, "status": "F"}
    snap = {(r.sink_table, r.pk): dict(r.columns) for r in D.snapshot(C.dimension_rows(job)).collect()}
    assert snap == {("dim_customer", "1"): {"id": "1", "name": "B", "segment": "S"}}
    hist = D.history(C.dimension_rows(job)).orderBy("pk", "version").collect()
    assert [(h.pk, h.version, h.ended_by_delete) for h in hist] == [("1", 1, False), ("1", 2, False), ("2", 1, True)]


def test_rules_apply_from_their_save_time(spark):
    late = dt.datetime(2026, 3, 1, 0, 0, 5, tzinfo=dt.timezone.utc)
    rules = spark.createDataFrame(
        [
            (1, "orders", "insert", "kafka", "dwd_a", None, None, None, EARLY),
            (2, "orders", "insert", "kafka", "dwd_b", None, None, None, late),
        ],
        RULE_SCHEMA,
    )
    values = [_change("orders", "insert", {"id": i}) for i in range(10)]
    job = C.job_rows(C.parse_changes(raw_frame(spark, values)), rules)
    sinks = [r.sink for r in job.orderBy("seq").collect()]
    assert sinks == ["dwd_a"] * 5 + ["dwd_b"] * 5


def test_replay_changes_nothing(spark):
    values = [
        _change("customer", "insert", {"id": 1, "name": "A", "segment": "S"}),
        _change("customer", "delete", {"id": 1, "name": "A", "segment": "S"}),
    ]
    raw = raw_frame(spark, values)
    replayed = raw.unionByName(raw.filter(F.col("seq") == 1))
    job = C.job_rows(C.parse_changes(replayed), standard_rules(spark))
    assert D.snapshot(C.dimension_rows(job)).count() == 0


def test_change_job_laws(spark, sf001):
    raw = spark.read.parquet(os.path.join(sf001, "db_change_raw.parquet")).select("seq", "received_at", "value")
    rules = spark.read.parquet(os.path.join(sf001, "table_process.parquet")).select(*RU.RULE_COLUMNS)
    job = C.job_rows(C.parse_changes(raw), rules)
    assert job.count() == raw.select("seq").distinct().count()
    assert job.select("seq").distinct().count() == job.count()
    assert job.filter(F.col("route").isin("fact", "dimension") & F.col("payload").isNull()).count() == 0


def _duck(data_dir, which):
    con = duckdb.connect()
    for name in ("table_process", "app_log_raw", "db_change_raw"):
        con.execute(
            f"create view {name} as select * from read_parquet('{os.path.join(data_dir, which, name + '.parquet')}')"
        )
    con.execute("set TimeZone='UTC'")
    return con


def _norm(rows):
    out = []
    for r in rows:
        out.append(tuple(v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v for v in r))
    return sorted(out, key=repr)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "name,sql",
    [
        ("routing_rules", reference_sql.ROUTING_RULES_SQL),
        ("routing_rules_as_of", reference_sql.ROUTING_RULES_AS_OF_SQL),
        ("bind_columns", reference_sql.BIND_COLUMNS_SQL),
        ("delivery_dedup", reference_sql.DELIVERY_DEDUP_SQL),
        ("dim_table_specs", reference_sql.DIM_TABLE_SPECS_SQL),
    ],
)
def test_matches_reference_sql(spark, data_dir, which, name, sql):
    from logroute import jobs

    folder = os.path.join(data_dir, which)
    df = getattr(jobs, name)(spark, folder)
    expected = _duck(data_dir, which).execute(sql).fetchall()
    got = [tuple(r) for r in df.collect()]
    assert _norm(got) == _norm(expected)


def _history_by_window(dim_rows):
    from pyspark.sql import Window

    w = Window.partitionBy("sink_table", "pk").orderBy("seq")
    nxt = dim_rows.select(
        "*", F.lead("received_at").over(w).alias("valid_to"), F.lead("op").over(w).alias("_n")
    ).filter(F.col("op") != "delete")
    return nxt.select(
        "sink_table", "pk", F.row_number().over(w).cast("int").alias("version"), "seq",
        F.col("received_at").alias("valid_from"), "valid_to",
        F.coalesce(F.col("_n") == "delete", F.lit(False)).alias("ended_by_delete"), F.to_json("columns").alias("c"),
    )


def test_history_splits_hot_keys_exactly(spark):
    # The hot key's 320 changes fall into about 30 receipt-time chunks.
    # Made-up change history: key "hot" has most changes, with deletes and repeats.
    base = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(400):
        key = "hot" if i % 5 else f"k{i % 7}"
        op = "delete" if i % 11 == 0 else ("insert" if i % 3 else "update")
        rows.append(("dim_x", key, i + 1, base + dt.timedelta(seconds=i), op, {"id": key, "n": str(i)}))
    dim_rows = spark.createDataFrame(
        rows, "sink_table STRING, pk STRING, seq BIGINT, received_at TIMESTAMP, op STRING, columns MAP<STRING,STRING>"
    )
    got = D.history(dim_rows, chunk_seconds=13).withColumn("c", F.to_json("columns")).drop("columns")
    expected = _history_by_window(dim_rows)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    current = got.filter(F.col("valid_to").isNull()).select("sink_table", "pk", F.col("seq").alias("last_seq"))
    snap = D.snapshot(dim_rows).select("sink_table", "pk", "last_seq")
    assert current.exceptAll(snap).count() == 0 and snap.exceptAll(current).count() == 0


def test_batch_job_stores_dimension_tables(spark, sf001):
    import tempfile

    from logroute.plans import cdc_job

    raw = spark.read.parquet(os.path.join(sf001, "db_change_raw.parquet")).select("seq", "received_at", "value")
    rules = spark.read.parquet(os.path.join(sf001, "table_process.parquet")).select(*RU.RULE_COLUMNS)
    out = tempfile.mkdtemp(prefix="cdc-batch-")
    job = cdc_job.run_cdc_job(spark, raw, rules, out, "batch_job_test")
    tables = cdc_job.provision(spark, RU.dim_table_specs(rules), "batch_job_test", f"{out}/dim")
    stored = cdc_job.read_dimensions(spark, tables).withColumn("columns", F.to_json("columns"))
    expected = D.snapshot(C.dimension_rows(job)).withColumn("columns", F.to_json("columns"))
    assert stored.exceptAll(expected).count() == 0 and expected.exceptAll(stored).count() == 0
    facts = spark.read.parquet(f"{out}/topics")
    assert facts.count() == job.filter(F.col("route") == "fact").count()
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert quarantine.count() == job.filter(F.col("route") == "reject").count()
    properties = {r.key: r.value for r in spark.sql("SHOW TBLPROPERTIES batch_job_test.dim_sku_info").collect()}
    assert properties["extend"].strip() == "SALT_BUCKETS = 3" and properties["key"] == "id"


def test_joins_on_the_key_leave_a_dimension_table_in_place(spark, tmp_path):
    from logroute.plans import cdc_job

    rules = spark.createDataFrame(
        [(1, "user_info", "insert", "hbase", "Dim user", "id,login_name", None, "x'; DROP", None)],
        "rule_seq BIGINT, source_table STRING, operate_type STRING, sink_type STRING, sink_table STRING, "
        "sink_columns STRING, sink_pk STRING, sink_extend STRING, updated_at TIMESTAMP",
    )
    rows = spark.range(100).selectExpr(
        "'Dim user' AS sink_table", "string(id) AS pk", "map('id', string(id), 'login_name', 'n') AS columns", "id AS last_seq"
    )
    (table,) = cdc_job.store_dimensions(spark, rows, rules, "joined_dimensions", str(tmp_path / "dim"))
    facts = spark.range(1000).selectExpr("string(id % 50) AS id", "id AS fact")
    joined = facts.join(spark.table(table["table"]).hint("merge"), "id")
    assert joined.count() == 1000
    plan = joined._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    assert plan.count("Exchange") == 1 and "Bucketed: true" in plan


def test_history_matches_window_on_table(spark, sf001):
    raw = spark.read.parquet(os.path.join(sf001, "db_change_raw.parquet")).select("seq", "received_at", "value")
    rules = spark.read.parquet(os.path.join(sf001, "table_process.parquet")).select(*RU.RULE_COLUMNS)
    dim_rows = C.dimension_rows(C.job_rows(C.parse_changes(raw), rules))
    for chunk in (3600, 600):
        got = D.history(dim_rows, chunk_seconds=chunk).withColumn("c", F.to_json("columns")).drop("columns")
        expected = _history_by_window(dim_rows)
        assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_job_matches_brute_force(spark, data_dir, which):
    from cdc_oracle import decide
    from logroute import jobs

    folder = os.path.join(data_dir, which)
    rules = [r.asDict() for r in spark.read.parquet(os.path.join(folder, "table_process.parquet")).collect()]
    raw = spark.read.parquet(os.path.join(folder, "db_change_raw.parquet")).select("seq", "received_at", "value")
    once = {}
    for r in raw.collect():
        once.setdefault(r.seq, (r.received_at, r.value))
    expected = {seq: decide(rules, t, v) for seq, (t, v) in once.items()}
    got = {}
    for r in jobs._decisions(spark, folder).collect():
        payload = json.loads(r.payload) if r.payload is not None else None
        got[r.seq] = (r.route, r.reason, r.sink, r.rule_seq, r.table_name, r.op, payload)
    assert got == expected


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_snapshot_matches_brute_force(spark, data_dir, which):
    from cdc_oracle import decide, specs_in_force
    from log_oracle import text
    from logroute import jobs

    folder = os.path.join(data_dir, which)
    rules = [r.asDict() for r in spark.read.parquet(os.path.join(folder, "table_process.parquet")).collect()]
    raw = spark.read.parquet(os.path.join(folder, "db_change_raw.parquet")).select("seq", "received_at", "value")
    once = {}
    for r in raw.collect():
        once.setdefault(r.seq, (r.received_at, r.value))
    last = {}
    for seq in sorted(once):
        t, v = once[seq]
        route, _, sink, _, _, op, payload = decide(rules, t, v)
        if route != "dimension":
            continue
        cols, pk, _ = specs_in_force(rules, t)[sink]
        key = text(json.loads(v)["data"][pk])

        def as_text(x):
            if isinstance(x, (dict, list)):
                return json.dumps(x, separators=(",", ":"))
            if isinstance(x, float):
                return repr(x)
            return text(x)

        last[(sink, key)] = (op, {c: as_text(payload.get(c)) for c in dict.fromkeys(cols)}, seq)

    def numeric(cols):
        out = {}
        for k, v in cols.items():
            try:
                out[k] = float(v) if v is not None and not v.strip().startswith(("{", "[")) else v
            except ValueError:
                out[k] = v
        return out

    expected = {k: (numeric(cols), seq) for k, (op, cols, seq) in last.items() if op != "delete"}
    got = {
        (r.sink_table, r.pk): (numeric(dict(r.columns)), r.last_seq) for r in jobs.dim_snapshot(spark, folder).collect()
    }
    assert got == expected


def test_order_enrich_matches_brute_force(spark, data_dir):
    from cdc_oracle import decide, specs_in_force
    from log_oracle import text
    from logroute import jobs

    folder = os.path.join(data_dir, "sf0.01")
    rules = [r.asDict() for r in spark.read.parquet(os.path.join(folder, "table_process.parquet")).collect()]
    raw = spark.read.parquet(os.path.join(folder, "db_change_raw.parquet")).select("seq", "received_at", "value")
    once = {}
    for r in raw.collect():
        once.setdefault(r.seq, (r.received_at, r.value))
    changes = defaultdict(list)
    facts = []
    for seq in sorted(once):
        t, v = once[seq]
        route, _, sink, _, _, op, payload = decide(rules, t, v)
        if route == "dimension" and sink == "dim_user_info":
            _, pk, _ = specs_in_force(rules, t)[sink]
            changes[text(json.loads(v)["data"][pk])].append((seq, t, op, payload))
        elif route == "fact" and sink == "dwd_order_info":
            facts.append((seq, t, payload))
    versions = defaultdict(list)
    for key, rows in changes.items():
        for i, (seq, t, op, payload) in enumerate(rows):
            if op != "delete":
                valid_to = rows[i + 1][1] if i + 1 < len(rows) else None
                versions[key].append((t, valid_to, payload))
    expected = {}
    for seq, t, payload in facts:
        uid = text(payload.get("user_id")) if "user_id" in payload else None
        match = [p for (vf, vt, p) in versions.get(uid, []) if vf <= t and (vt is None or vt > t)]
        user = match[0] if match else None
        expected[seq] = (
            text(payload.get("id")) if "id" in payload else None,
            uid,
            user is not None,
            text(user.get("user_level")) if user else None,
            text(user.get("gender")) if user else None,
        )
    got = {
        r.seq: (r.order_id, r.user_id, r.matched, r.user_level, r.gender)
        for r in jobs.order_user_enrich(spark, folder).collect()
    }
    assert got == expected


def _dimension_changes(spark, folder, sink_filter):
    from cdc_oracle import decide, specs_in_force
    from log_oracle import text

    rules = [r.asDict() for r in spark.read.parquet(os.path.join(folder, "table_process.parquet")).collect()]
    raw = spark.read.parquet(os.path.join(folder, "db_change_raw.parquet")).select("seq", "received_at", "value")
    once = {}
    for r in raw.collect():
        once.setdefault(r.seq, (r.received_at, r.value))
    dims, facts = [], []
    for seq in sorted(once):
        t, v = once[seq]
        route, _, sink, _, _, op, payload = decide(rules, t, v)
        if route == "dimension" and sink_filter(sink):
            _, pk, _ = specs_in_force(rules, t)[sink]
            dims.append((sink, text(json.loads(v)["data"][pk]), seq, t, op, payload))
        elif route == "fact":
            facts.append((sink, seq, t, payload))
    return dims, facts


def test_sku_enrich_and_change_rates(spark, data_dir):
    from log_oracle import text
    from logroute import jobs

    folder = os.path.join(data_dir, "sf0.01")
    dims, facts = _dimension_changes(spark, folder, lambda s: True)
    per_key = defaultdict(list)
    for sink, key, seq, t, op, payload in dims:
        per_key[(sink, key)].append((t, op, payload))
    versions = defaultdict(list)
    for (sink, key), rows in per_key.items():
        for i, (t, op, payload) in enumerate(rows):
            if op != "delete":
                versions[(sink, key)].append((t, rows[i + 1][0] if i + 1 < len(rows) else None, payload))
    expected = {}
    for sink, seq, t, payload in facts:
        if sink != "dwd_order_detail":
            continue
        sku = text(payload.get("sku_id")) if "sku_id" in payload else None
        match = [p for (vf, vt, p) in versions.get(("dim_sku_info", sku), []) if vf <= t and (vt is None or vt > t)]
        m = match[0] if match else None

        def num(x):
            return None if x is None else float(x)

        expected[seq] = (
            text(payload.get("id")), sku, m is not None,
            num(m.get("price")) if m else None, text(m.get("tm_id")) if m else None,
        )
    got = {
        r.seq: (r.detail_id, r.sku_id, r.matched, None if r.price is None else float(r.price), r.tm_id)
        for r in jobs.order_detail_sku_enrich(spark, folder).collect()
    }
    assert got == expected

    rates = defaultdict(lambda: [0, 0, 0, 0, set()])
    for sink, key, seq, t, op, payload in dims:
        r = rates[(sink, t.strftime("%Y-%m-%d"))]
        r[0] += 1
        r[1] += op == "insert"
        r[2] += op == "update"
        r[3] += op == "delete"
        r[4].add(key)
    got_rates = {
        (r.sink_table, r.dt): (r.changes, r.inserts, r.updates, r.deletes, r.keys_touched)
        for r in jobs.dimension_change_rates(spark, folder).collect()
    }
    assert got_rates == {k: (v[0], v[1], v[2], v[3], len(v[4])) for k, v in rates.items()}
