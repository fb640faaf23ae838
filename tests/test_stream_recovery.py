"""Streams lose nothing and restart after a crash; sources start where they should."""

import json
import os
import time

import pytest
from conftest import raw_frame
from pyspark.sql import functions as F

from logroute.operators import logs
from logroute.sources import archive, topics
from logroute.streaming import ingest, log_stream, memory, order_stream

ONCE = {"availableNow": True}
pytestmark = pytest.mark.usefixtures("few_partitions")


def land(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


def test_message_seq_keeps_partitions_apart(spark):
    rows = spark.createDataFrame([(5, 1), (105, 1), (5, 10_001), (5, 2)], "partition INT, offset BIGINT")
    assert rows.select(topics.message_seq()).distinct().count() == 4


def test_ingest_keeps_late_lines_drops_copies_and_survives_a_lost_commit(spark, tmp_path):
    landed, kept, topic, state = (str(tmp_path / x) for x in ("landed", "archive", "topic", "state"))
    lines = raw_frame(spark, ["a", "b", "c"])
    late = lines.where("seq = 1").withColumn("received_at", F.expr("received_at - interval 5 hours")).withColumn("seq", F.lit(9).cast("bigint"))

    def run(starting="earliest"):
        source = topics.folder_source(spark, landed, starting, checkpoint=state)
        ingest.start_ingest(source, kept, topic, state, ONCE).awaitTermination()
        return sorted(r.seq for r in ingest.read_published(spark, topic).collect())

    land(lines, landed)
    assert run() == [1, 2, 3]
    land(late.union(lines.where("seq = 2")), landed)
    # The checkpoint decides where a restarted query goes on, not `starting`.
    assert run("latest") == [1, 2, 3, 9]
    last = max((x for x in os.listdir(f"{state}/commits") if x.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(f"{state}/commits/{name}"):
            os.remove(f"{state}/commits/{name}")
    land(lines.where("seq = 3").withColumn("seq", F.lit(10).cast("bigint")), landed)
    assert run() == [1, 2, 3, 9, 10]


def test_a_stream_keeps_state_in_few_partitions(spark, tmp_path):
    """However many partitions the session asks for, two a core hold the state."""
    landed, kept, topic, state = (str(tmp_path / x) for x in ("landed", "archive", "topic", "state"))
    land(raw_frame(spark, ["a", "b"]), landed)
    most, before = 2 * spark.sparkContext.defaultParallelism, spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(most + 3))
    try:
        ingest.start_ingest(topics.folder_source(spark, landed), kept, topic, state, ONCE).awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(most + 3)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len([x for x in os.listdir(f"{state}/state/0") if x.isdigit()]) == most


def test_topic_names_stay_text(spark, tmp_path):
    topics.write_folder_topics(spark.createDataFrame([("007", 1, "x")], "topic STRING, seq BIGINT, value STRING"), str(tmp_path / "t"))
    assert topics.read_folder_topics(spark, str(tmp_path / "t")).first().topic == "007"


def test_log_stream_equals_batch_for_late_and_extreme_event_times(spark, tmp_path):
    """Made-up log lines: a first claim outside the calendar, a `ts` beyond the whole
    numbers a double holds, one without `ts`, and copies that come in a later batch."""
    landed, out, state = (str(tmp_path / x) for x in ("landed", "out", "state"))
    claims = [("1", 9007199254740993), ("1", 1772380800000), ("0", 9007199254740993), ("0", None), ("1", 1772467200000)]
    lines = [json.dumps({"common": {"mid": "m", "is_new": n}, "ts": ts, "page": {"page_id": "p"}}) for n, ts in claims]
    raw = raw_frame(spark, lines)
    for part in (raw.where("seq <= 3"), raw.where("seq >= 3")):
        land(part, landed)
        source = topics.folder_source(spark, landed)
        log_stream.start_log_job(source, out, state, trigger=ONCE).awaitTermination()
    got = {(r.seq, r.ts, r.is_new) for r in log_stream.read_flags(spark, out).collect()}
    assert log_stream.read_flags(spark, out).count() == len(lines)
    assert got == {(r.seq, r.ts, r.is_new) for r in logs.visitor_flags(raw).collect()}


def test_memory_drops_copies_and_keeps_first_claims(spark, tmp_path):
    """Every message comes once, whatever batches its copies are in; a device's first claim
    is the one with the smallest seq of its first batch."""
    landed, state, saved = (str(tmp_path / x) for x in ("landed", "state", "saved"))
    schema = "seq BIGINT, mid STRING, day STRING"
    batches = [
        [(70_000, "a", "d2"), (40_000, "a", "d1"), (40_000, "a", "d1"), (1, None, None), (None, None, None)],
        [(40_000, "a", "d1"), (40_001, "b", None), (40_001, "b", None), (2, "a", "d3"), (1, None, None)],
        [(32_767, "s", "d4"), (32_768, "b", "d5"), (70_000, "a", "d2")],
    ]
    spark.createDataFrame([("s", -5, "d0")], memory.CLAIMS).write.parquet(saved)
    found = []

    def process(messages, claims, batch):
        found.append((sorted(r.seq or 0 for r in messages.collect()), sorted(tuple(r) for r in claims.collect())))

    for rows in batches:
        land(spark.createDataFrame(rows, schema), landed)
        stream = memory.with_memory(spark.readStream.schema(schema).parquet(landed), "mid IS NOT NULL", saved=saved)
        stream.writeStream.foreachBatch(memory.each_batch(process)).option("checkpointLocation", state).trigger(**ONCE).start().awaitTermination()
    assert found == [
        ([0, 1, 40_000, 70_000], [("a", 40_000, "d1", True), ("s", -5, "d0", True)]),
        ([2, 40_001], [("a", 40_000, "d1", False), ("b", 40_001, None, True)]),
        ([32_767, 32_768], [("a", 40_000, "d1", False), ("b", 40_001, None, False), ("s", -5, "d0", False)]),
    ]


def test_messages_far_apart_cost_no_state_function_calls(spark, tmp_path):
    """Seqs made from clock times are far apart; only devices go through the state function."""
    landed, state = str(tmp_path / "landed"), str(tmp_path / "state")
    land(spark.range(3_000).selectExpr("id * 10000000000 AS seq", "string(id % 2) AS mid", "'d' AS day"), landed)
    stream = memory.with_memory(spark.readStream.schema("seq BIGINT, mid STRING, day STRING").parquet(landed), "mid = '1'")
    counts = []
    batches = memory.each_batch(lambda messages, claims, _: counts.append((messages.count(), claims.count())))
    query = stream.writeStream.foreachBatch(batches).option("checkpointLocation", state).trigger(**ONCE).start()
    query.awaitTermination()
    kept = {x["operatorName"]: x["numRowsTotal"] for x in json.loads(query.lastProgress.json)["stateOperators"]}
    assert counts == [(3_000, 1)]
    assert kept == {"dedupe": 3_000, "applyInPandasWithState": 1}


def test_devices_of_a_group_share_one_state_call(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(memory, "GROUPS", 4)
    landed, state, schema = str(tmp_path / "landed"), str(tmp_path / "state"), "seq BIGINT, mid STRING, day STRING"
    found = []

    def process(messages, claims, batch):
        found.append({r.mid: (r.first_seq, r.first_day, r.new) for r in claims.collect()})

    for start, devices in ((0, 200), (1_000, 300)):
        # Two claims of every device, the later one first.
        claims = spark.range(2 * devices).selectExpr(f"{start} + {2 * devices} - id AS seq", f"string(id % {devices}) AS mid", f"'d{start}' AS day")
        land(claims, landed)
        stream = memory.with_memory(spark.readStream.schema(schema).parquet(landed), "mid IS NOT NULL")
        query = stream.writeStream.foreachBatch(memory.each_batch(process)).option("checkpointLocation", state).trigger(**ONCE).start()
        query.awaitTermination()
        kept = {x["operatorName"]: x["numRowsTotal"] for x in json.loads(query.lastProgress.json)["stateOperators"]}
        assert kept["applyInPandasWithState"] == 4
    first = {str(i): (200 - i, "d0") for i in range(200)}
    assert found[0] == {mid: (*claim, True) for mid, claim in first.items()}
    later = {str(i): (1_300 - i, "d1000", True) for i in range(200, 300)}
    assert found[1] == {mid: (*claim, False) for mid, claim in first.items()} | later


def test_late_lines_are_restored_in_their_place(spark, tmp_path):
    landed, kept, topic, state = (str(tmp_path / x) for x in ("landed", "archive", "topic", "state"))
    lines = raw_frame(spark, ["one", None, "three\nand more", "", "five", "six"])
    next_day = raw_frame(spark, ["seven"], 7).withColumn("received_at", F.expr("received_at + interval 1 day"))
    for seqs in ("1, 3, 6", "2, 5, 7", "4"):
        land(lines.union(next_day).where(f"seq IN ({seqs})"), landed)
        ingest.start_ingest(topics.folder_source(spark, landed), kept, topic, state, ONCE).awaitTermination()

    def restored(name, **days):
        rows = archive.restore_topic(spark, kept, str(tmp_path / name), **days).orderBy("dt", "line_no").collect()
        return [(r.dt[-2:], r.line_no, r.value) for r in rows]

    first = list(enumerate(["one", "", "three", "and more", "", "five", "six"], 1))
    assert restored("all") == [("01", n, value) for n, value in first] + [("02", 1, "seven")]
    assert restored("second", first="2026-03-02", last="2026-03-02") == [("02", 1, "seven")]
    plan = archive.read_archive(spark, kept, "2026-03-02")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(dt" in plan


def test_latest_reads_what_lands_after_the_start(spark, tmp_path):
    landed, state, out = (str(tmp_path / x) for x in ("landed", "state", "out"))

    def run():
        source = topics.folder_source(spark, landed, "latest", checkpoint=state)
        writer = source.writeStream.format("parquet").option("checkpointLocation", state)
        writer.trigger(**ONCE).start(out).awaitTermination()
        return sorted(r.seq for r in spark.read.schema("seq BIGINT").parquet(out).collect())

    land(raw_frame(spark, ["a", "b"]), landed)
    assert run() == []
    time.sleep(1)
    land(raw_frame(spark, ["c"], 3), landed)  # received long before the query started
    assert run() == [3]


def test_kafka_messages_name_their_place(spark):
    rows = spark.createDataFrame([("t", 7, None, "x"), ("t", 7, 2, "y")], "topic STRING, seq BIGINT, pos INT, value STRING")
    sent = topics.kafka_writer_frame(rows)
    assert dict(sent.dtypes) == {"topic": "string", "value": "string", "headers": "array<struct<key:string,value:binary>>"}
    assert [[(h.key, bytes(h.value)) for h in r.headers] for r in sent.collect()] == [[("seq", b"7")], [("seq", b"7"), ("pos", b"2")]]


def test_an_order_line_is_completed_when_its_order_comes(spark, tmp_path):
    """Made-up shop changes: a line before its order, one after it, one without an order, and
    an order that moves to another user later."""
    landed, root, state = (str(tmp_path / x) for x in ("landed", "out", "state"))
    rule = "rule_seq BIGINT, source_table STRING, operate_type STRING, sink_type STRING, sink_table STRING, sink_columns STRING, sink_pk STRING, sink_extend STRING, updated_at TIMESTAMP"
    rules = spark.createDataFrame([
        (1, "order_detail", "insert", "kafka", "dwd_order_detail", None, None, None, None),
        (2, "order_info", "insert", "kafka", "dwd_order_info", None, None, None, None),
    ], rule).withColumn("updated_at", F.lit("2026-01-01").cast("timestamp"))

    def change(table, **data):
        return json.dumps({"table": table, "type": "insert", "ts": 5, "data": data})

    lines = raw_frame(spark, [
        change("order_detail", id=1, order_id=7, order_price=1.5, sku_num=2), change("order_detail", id=2, order_price=1.5),
        change("order_info", id=7, user_id=70), change("order_detail", id=3, order_id="7"), change("order_info", id=7, user_id=71),
    ])
    found = []
    for seqs in ("1, 2", "2, 3, 4", "5"):
        land(lines.where(f"seq IN ({seqs})"), landed)
        order_stream.start_order_facts(topics.folder_source(spark, landed), lambda: rules, root, state, ONCE).awaitTermination()
        order_stream.start_order_lines(spark, root, f"{state}_lines", ONCE).awaitTermination()
        found.append(sorted((r.seq, r.has_order, r.user_id, r.amount) for r in order_stream.read_order_lines(spark, root).collect()))
    assert found == [
        [(1, False, None, 3.0), (2, False, None, None)],
        [(1, True, "70", 3.0), (2, False, None, None), (4, True, "70", None)],
        [(1, True, "71", 3.0), (2, False, None, None), (4, True, "71", None)],
    ]
