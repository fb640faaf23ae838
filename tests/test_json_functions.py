from pyspark.sql import functions as F

from logroute import jobs
from logroute.functions import json as J
from logroute.functions.time import event_day


def _one_col(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i INT, v STRING")


def test_strict_object_accepts_only_one_object(spark):
    good = ['{"a":1}', ' {"a":1}\n', '{"a":{"b":[1,2,{"c":null}]}}', '{}', '{"a":"\\u00e9"}']
    bad = [
        '{"a":1}xyz', '{"a":1}}', '{"a":1}]', '{"a":1},{"b":2}', '{"a":1}{"b":2}', "﻿{\"a\":1}",
        "{'a':1}", '{"a":1,"a":2}', '{"a":{"b":1,"b":2}}', "[1,2]", "1", '"s"', "", None, '{"a":NaN}',
        '{"a":01}', '{"a":1', "{a:1}", '{"a":"x\ty"}', '{"a":1}//c', '{"a":1} ', "ping",
    ]
    df = _one_col(spark, good + bad).select("i", J.strict_object("v").isNotNull().alias("ok"))
    got = {r.i: r.ok for r in df.collect()}
    assert [got[i] for i in range(len(good))] == [True] * len(good)
    assert [got[i] for i in range(len(good), len(good) + len(bad))] == [False] * len(bad)


def test_typed_extraction(spark):
    docs = [
        '{"common":{"mid":"m","is_new":1},"ts":"123","start":{},"displays":[{"a":1},2]}',
        '{"common":{"mid":{"x":1},"is_new":true},"ts":1.5}',
        '{"common":"str","ts":" 12","page":"home"}',
        '{"common":{"mid":12,"is_new":" 1"},"ts":-5,"start":null}',
    ]
    df = _one_col(spark, docs).withColumn("d", J.strict_object("v"))
    rows = df.select(
        "i",
        J.text(J.field("d", "$.common.mid")).alias("mid"),
        J.text(J.field("d", "$.common.is_new")).alias("is_new"),
        J.integer(J.field("d", "$.ts"), digit_strings=True).alias("ts"),
        J.is_object(J.field("d", "$.common")).alias("has_common"),
        F.size(J.as_object(J.field("d", "$.start"))).alias("start_size"),
    ).orderBy("i").collect()
    assert [r.mid for r in rows] == ["m", None, None, "12"]
    assert [r.is_new for r in rows] == ["1", "true", None, " 1"]
    assert [r.ts for r in rows] == [123, None, None, -5]
    assert [r.has_common for r in rows] == [True, True, False, True]
    assert rows[0].start_size == 0


def test_setting_a_field_parses_each_message_once(spark, tmp_path):
    raw = spark.createDataFrame([(1, None, '{"common":{"is_new":"1"}}')], "seq BIGINT, received_at TIMESTAMP, value STRING")
    raw.write.parquet(str(tmp_path / "app_log_raw.parquet"))

    def parses(df):
        return df._jdf.queryExecution().optimizedPlan().toString().count("parseJson(")

    alone = parses(raw.select(J.strict_object("value")))
    assert parses(jobs.json_set_field(spark, str(tmp_path))) == alone > 0


def test_set_path_keeps_everything_else(spark):
    import json

    doc = '{"common":{"mid":"m","is_new":"1","x":null},"displays":[{"item":"1","n":2.50}],"u":{"v":[1,{"w":null}]}}'
    df = _one_col(spark, [doc]).withColumn("d", J.strict_object("v"))
    out = df.select(J.to_text(J.set_path("d", "common.is_new", J.string_variant(F.lit("0")))).alias("t")).first().t
    expected = json.loads(doc)
    expected["common"]["is_new"] = "0"
    assert json.loads(out) == expected


def test_serialize_round_trip(spark):
    import json

    # Made-up texts with escapes, Unicode and nulls, to check that escaping survives.
    docs = ['{"a":"tab\\there \\"q\\" back\\\\slash\\nnl","b":null,"c":"é🎧","d":[1,2.5,-3e2]}']
    df = _one_col(spark, docs).withColumn("d", J.strict_object("v"))
    out = df.select(J.to_text("d").alias("t")).first().t
    assert json.loads(out) == json.loads(docs[0])
    assert " " not in out.replace("tab\\there", "").split('"a"')[0]


def test_event_day_zones(spark):
    df = spark.createDataFrame([(1772380800000,), (1772323200000,), (None,)], "ts BIGINT")
    rows = df.select(event_day("ts").alias("utc"), event_day("ts", "Asia/Shanghai").alias("sh")).collect()
    assert rows[0].utc == "20260301" and rows[0].sh == "20260302"
    assert rows[1].utc == "20260301"
    assert rows[2].utc is None


def test_a_fraction_is_no_integer_even_if_it_is_zero(spark):
    texts = ["1", "1.0", "-2.0", "1772380800000.0", "1.5", '"1.0"', '"1"', "12345678901234567890"]
    rows = spark.createDataFrame([(i, f'{{"x": {t}}}') for i, t in enumerate(texts)], "i INT, v STRING")
    x = J.field(F.parse_json("v"), "$.x")
    got = rows.select(J.text(x), J.integer(x, digit_strings=True), "i").orderBy("i").collect()
    assert [r[0] for r in got] == ["1", "1.0", "-2.0", "1772380800000.0", "1.5", "1.0", "1", "12345678901234567890"]
    assert [r[1] for r in got] == [1, None, None, None, None, None, 1, None]
