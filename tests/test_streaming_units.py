import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from conftest import raw_frame
from logroute.operators import changes as C
from logroute.operators import dimensions as D
from logroute.operators import logs as L
from logroute.operators import rules as RU
from logroute.plans import log_job
from logroute.streaming import cdc_stream


def _rules(spark, folder):
    return spark.read.parquet(os.path.join(folder, "table_process.parquet")).select(*RU.RULE_COLUMNS)


def batches(rules, root):
    process = cdc_stream.process_batch(rules, root)
    return lambda messages, batch: process(messages, None, batch)


RULE_SCHEMA = (
    "rule_seq BIGINT, source_table STRING, operate_type STRING, sink_type STRING, sink_table STRING, "
    "sink_columns STRING, sink_pk STRING, sink_extend STRING, updated_at TIMESTAMP"
)


def test_a_batch_writes_the_keys_it_changes_and_folding_changes_nothing(spark, tmp_path):
    root, day = str(tmp_path), dt.datetime(2026, 1, 1)
    rules = spark.createDataFrame(
        [(i, "user_info", op, "hbase", "dim_user", "id,name", None, None, day) for i, op in enumerate(("insert", "delete"))],
        RULE_SCHEMA,
    )
    run = batches(lambda: rules, root)

    def changes(ids, op, start):
        return raw_frame(spark, [json.dumps({"table": "user_info", "type": op, "data": {"id": i, "name": f"n{start}"}}) for i in ids], start)

    run(changes(range(500), "insert", 1), 0)
    run(changes([*range(20)] * 3, "insert", 1000), 1)
    run(changes(range(15, 25), "delete", 2000), 2)
    assert spark.read.parquet(f"{root}/dimension_changes/batch=1").count() == 20

    def rows(through):
        return sorted((r.pk, r.last_seq, r.columns["name"]) for r in cdc_stream.read_dimensions(spark, root, through).collect())

    before = [rows(batch) for batch in (0, 1, 2)]
    assert [len(found) for found in before] == [500, 500, 490]
    cdc_stream.fold_changes(spark, root, 1)
    assert [rows(batch) for batch in (0, 1, 2)] == before
    cdc_stream.fold_changes(spark, root, 2)
    run(changes([17], "insert", 17), 3)  # older than the deletion
    assert rows(3) == before[2]
    (table,) = cdc_stream.fill_tables(spark, root, 3, "folded_dimensions")
    assert spark.table(table["table"]).count() == 490


def test_a_replayed_batch_is_routed_by_the_rules_of_its_time(spark, tmp_path):
    root, old, new = str(tmp_path), dt.datetime(2026, 1, 1), dt.datetime(2026, 3, 1, 0, 0, 2)
    table = [[(1, "order_info", "insert", "kafka", "orders", "id", None, None, old)]]
    run = batches(lambda: spark.createDataFrame(table[0], RULE_SCHEMA), root)
    change = json.dumps({"table": "order_info", "type": "insert", "data": {"id": 1, "total": 5}})
    first, second = raw_frame(spark, [change] * 2), raw_frame(spark, [change] * 2, 3).withColumn("received_at", F.lit(new))

    def decided():
        return sorted((r.seq, r.sink, r.payload) for r in cdc_stream.read_decisions(spark, root).collect())

    run(first, 0)
    table[0] = [(1, "order_info", "insert", "kafka", "all_orders", "id,total", None, None, new)]
    run(second, 1)
    once = decided()
    assert [sink for _, sink, _ in once] == ["orders", "orders", "all_orders", "all_orders"]
    assert json.loads(once[0][2]) == {"id": 1} and json.loads(once[3][2]) == {"id": 1, "total": 5}
    run(first, 0)
    run(second, 1)
    assert decided() == once


def test_replayed_change_batch_changes_nothing(spark, sf001):
    raw = spark.read.parquet(os.path.join(sf001, "db_change_raw.parquet")).select("seq", "received_at", "value")
    rules = _rules(spark, sf001)
    root = tempfile.mkdtemp(prefix="cdc-replay-")
    cuts = raw.approxQuantile("seq", [0.5], 0.0)[0]
    first, second = raw.filter(F.col("seq") <= cuts), raw.filter(F.col("seq") > cuts)
    run = batches(lambda: rules, root)
    run(first, 0)
    run(second, 1)
    before = spark.createDataFrame(
        cdc_stream.read_dimensions(spark, root, 1).withColumn("columns", F.to_json("columns")).collect(),
        "sink_table STRING, pk STRING, columns STRING, last_seq BIGINT",
    )
    run(second, 1)  # the same batch delivered again after a failure
    run(first, 0)
    run(second, 1)
    after = cdc_stream.read_dimensions(spark, root, 1).withColumn("columns", F.to_json("columns"))
    expected = D.snapshot(C.dimension_rows(C.job_rows(C.parse_changes(raw), rules))).withColumn(
        "columns", F.to_json("columns")
    )
    for got in (before, after):
        assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    decisions = cdc_stream.read_decisions(spark, root)
    assert decisions.count() == raw.select("seq").distinct().count()
    facts = cdc_stream.read_fact_topics(spark, root)
    assert facts.count() == facts.select("seq").distinct().count()


def test_stale_change_never_overwrites(spark):
    values = [
        json.dumps({"table": "user_info", "type": "insert", "data": {"id": 1, "login_name": "new"}}),
        json.dumps({"table": "user_info", "type": "delete", "data": {"id": 1}}),
    ]
    rules = spark.createDataFrame(
        [
            (1, "user_info", "insert", "hbase", "dim_user", "id,login_name", None, None),
            (2, "user_info", "delete", "hbase", "dim_user", "id,login_name", None, None),
        ],
        "rule_seq BIGINT, source_table STRING, operate_type STRING, sink_type STRING, sink_table STRING, "
        "sink_columns STRING, sink_pk STRING, sink_extend STRING",
    ).withColumn("updated_at", F.lit("2026-01-01 00:00:00").cast("timestamp"))
    raw = raw_frame(spark, values)
    root = tempfile.mkdtemp(prefix="cdc-stale-")
    run = batches(lambda: rules, root)
    run(raw, 0)
    run(raw.filter(F.col("seq") == 1), 1)  # the older insert arrives again later
    assert cdc_stream.read_dimensions(spark, root, 1).count() == 0


def test_batch_plans_stay_in_the_jvm(spark, sf001):
    raw_logs = spark.read.parquet(os.path.join(sf001, "app_log_raw.parquet")).select("seq", "received_at", "value")
    raw_changes = spark.read.parquet(os.path.join(sf001, "db_change_raw.parquet")).select("seq", "received_at", "value")
    plans = [
        log_job.log_job_rows(raw_logs),
        C.job_rows(C.parse_changes(raw_changes), _rules(spark, sf001)),
    ]
    for df in plans:
        text = df._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text
    routing = plans[1]._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in routing or "BroadcastExchange" in routing


def test_log_job_strict_mode_fails_on_rejects(spark):
    import pytest

    raw = raw_frame(spark, ['{"common":{"mid":"a"},"ts":1}', "not json"])
    out = tempfile.mkdtemp(prefix="strict-")
    with pytest.raises(log_job.MalformedMessages):
        log_job.run_log_job(spark, raw, out, strict=True)
    ok = raw_frame(spark, ['{"common":{"mid":"a"},"ts":1}'])
    assert log_job.run_log_job(spark, ok, tempfile.mkdtemp(prefix="strict-"), strict=True).count() == 1
    assert L.rejected(L.log_records(ok)).count() == 0


def test_console_sink_prints_labelled_rows(spark, capfd):
    from logroute.sources import topics

    folder = tempfile.mkdtemp(prefix="console-")
    raw_frame(spark, ['{"common":{"mid":"a"},"ts":1}']).write.parquet(os.path.join(folder, "part"))
    src = topics.folder_source(spark, os.path.join(folder, "part"))
    q = topics.console_sink(src, "page", checkpoint=os.path.join(folder, "ckpt"), trigger={"availableNow": True})
    q.awaitTermination()
    assert q.exception() is None
