"""The batch change job: raw change records → fact topics, dimension tables, quarantine.

The job decides once per record (``changes.job_rows``: one broadcast lookup of
the rules, no shuffle besides de-duplication) and writes those decisions
as a table partitioned by route.  Facts, dimension tables and the quarantine are
then read from their own route partitions, so the raw feed is parsed once.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from logroute.operators import changes as C
from logroute.operators import dimensions as D
from logroute.operators import rules as RU
from logroute.sources import topics

# Number of buckets of a dimension table.  Tables bucketed alike are joined on their keys
# without moving their rows.
DIM_BUCKETS = 16

# Column of the stored tables that holds the seq of the change that set the row.
LAST_SEQ = "_last_seq"


def decisions(raw: DataFrame, rules: DataFrame) -> DataFrame:
    return C.job_rows(C.parse_changes(raw), rules)


def write_decisions(job: DataFrame, path: str, *partitions: str) -> None:
    """Write decisions into folders by ``partitions`` and route; those present are replaced."""
    writer = job.drop("pruned_map").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partitions, "route").parquet(path)


def read_decisions(spark: SparkSession, path: str) -> DataFrame:
    """Decisions read back, with ``pruned_map`` as ``map<string, variant>`` from the payload."""
    payload = F.try_variant_get(F.try_parse_json("payload"), "$", "map<string,variant>")
    return spark.read.parquet(path).withColumn("pruned_map", payload)


def fact_messages(job: DataFrame) -> DataFrame:
    """``topic, seq, value`` for every fact: the rule's sink table and pruned data."""
    facts = job.filter(F.col("route") == C.FACT)
    return facts.select(F.col("sink").alias("topic"), "seq", F.col("payload").alias("value"))


def table_name(database: str, sink_table: str) -> str:
    """Name of a dimension table in the catalog, which takes only small letters, digits and
    underscores; all else is written as its code."""
    coded = re.sub("[^a-z0-9_]|_(?=x)", lambda c: f"_x{ord(c[0]):x}_", sink_table)
    return f"{database}.{coded}"


def provision(spark: SparkSession, specs: DataFrame, database: str, location: str) -> list[dict]:
    """Create every valid dimension table that does not exist yet, in ``database``.

    A new database lies in the folder ``location``.  A table has the spec's columns, all
    text, and ``LAST_SEQ``; it is bucketed by its key and keeps the creation suffix as the
    property ``extend``.  Specs are rules, a handful of rows, so this loop runs on the
    driver over rules only.
    """
    spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :path", args={"name": database, "path": location})
    made = []
    for row in specs.filter(F.col("valid")).collect():
        name = table_name(database, row["sink_table"])
        if not spark.catalog.tableExists(name):
            schema = StructType()
            for column in dict.fromkeys(row["columns"]):
                schema.add(column, StringType())
            empty = spark.createDataFrame([], schema.add(LAST_SEQ, LongType())).writeTo(name).using("parquet")
            empty = empty.tableProperty("extend", row["extend"]).tableProperty("key", row["pk"])
            empty.partitionedBy(F.partitioning.bucket(DIM_BUCKETS, _quoted(row["pk"]))).create()
        columns = [c for c in spark.table(name).columns if c != LAST_SEQ]
        made.append({"sink_table": row["sink_table"], "pk": row["pk"], "columns": columns, "extend": row["extend"], "table": name})
    return made


def write_dimensions(snapshot: DataFrame, tables: list[dict]) -> None:
    """Store the current rows of every dimension in its table."""
    for t in tables:
        rows = snapshot.filter(F.col("sink_table") == t["sink_table"])
        rows = rows.select(*[F.col("columns").getItem(c).alias(c) for c in t["columns"]], F.col("last_seq").alias(LAST_SEQ))
        rows.repartition(DIM_BUCKETS, _quoted(t["pk"])).write.mode("overwrite").insertInto(t["table"])


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def read_dimensions(spark: SparkSession, tables: list[dict]) -> DataFrame:
    """All stored dimension tables as ``sink_table, pk, columns, last_seq``."""
    out = spark.createDataFrame([], "sink_table STRING, pk STRING, columns MAP<STRING,STRING>, last_seq BIGINT")
    for t in tables:
        df = spark.table(t["table"])
        m = F.map_from_arrays(F.array(*[F.lit(c) for c in t["columns"]]), F.array(*[df[_quoted(c)] for c in t["columns"]]))
        rows = df.select(
            F.lit(t["sink_table"]).alias("sink_table"), df[_quoted(t["pk"])].alias("pk"), m.alias("columns"), F.col(LAST_SEQ).alias("last_seq")
        )
        out = out.unionByName(rows)
    return out


def store_dimensions(spark: SparkSession, rows: DataFrame, rules: DataFrame, database: str, location: str) -> list[dict]:
    """Create the tables that the rules name and fill them with the current ``rows``."""
    tables = provision(spark, RU.dim_table_specs(rules), database, location)
    write_dimensions(rows, tables)
    return tables


def run_cdc_job(spark: SparkSession, raw: DataFrame, rules: DataFrame, out: str, database: str) -> DataFrame:
    """Backfill: decide every record, write topics, dimension tables and quarantine.

    Layout under ``out``: ``decisions/route=...``, ``topics/topic=...``,
    ``dim_snapshot/sink_table=...`` (current rows, all tables), the tables of ``database``
    in ``dim`` and ``quarantine``.  Returns the decisions.
    """
    write_decisions(decisions(raw, rules), f"{out}/decisions")
    job = read_decisions(spark, f"{out}/decisions")
    topics.write_folder_topics(fact_messages(job), f"{out}/topics", in_seq_order=True)
    C.rejects(job).write.mode("overwrite").parquet(f"{out}/quarantine")
    # One aggregation for all tables, staged by table; each typed table then
    # reads only its own partition.
    D.snapshot(C.dimension_rows(job)).write.mode("overwrite").partitionBy("sink_table").parquet(f"{out}/dim_snapshot")
    snapshot = spark.read.schema(D.SNAPSHOT).parquet(f"{out}/dim_snapshot")
    store_dimensions(spark, snapshot, rules, database, f"{out}/dim")
    return job


def load_bootstrapped(spark: SparkSession, changes: DataFrame, rules: DataFrame, out: str, database: str) -> DataFrame:
    """Fills the dimension tables, rows copied from before the capture included.

    A copied row counts as an insert at its place in the feed, so it undoes no later change.
    """
    job = C.job_rows(C.bootstrap_as_insert(changes), rules, [C.BOOTSTRAPPED])
    D.snapshot(C.dimension_rows(job, [C.BOOTSTRAPPED]), [C.BOOTSTRAPPED]).write.parquet(f"{out}/rows")
    rows = spark.read.parquet(f"{out}/rows")
    store_dimensions(spark, rows, rules, database, f"{out}/dim")
    return rows.withColumnRenamed(C.BOOTSTRAPPED, "from_bootstrap")


def deliver_missed(spark: SparkSession, changes: DataFrame, rules: DataFrame, out: str, database: str) -> DataFrame:
    """Delivers the changes that had no usable rule at their receipt by today's rules.

    Facts go to the topics that the rules name.  Dimension changes take their place among
    those applied before, so they undo no later change.  Returns the delivered changes.
    """
    job = C.job_rows(changes, rules, ["data"])
    missed = job.where(F.col("route") == C.UNROUTED).select(
        "seq", "received_at", "value", "table_name", "op", "data",
        F.lit(True).alias("kept"), F.lit(None).cast("string").alias("reason"),
    )
    late = C.job_rows(missed, rules, live=False).where(F.col("route").isin(C.FACT, C.DIMENSION))
    write_decisions(late, f"{out}/delivered")
    late = read_decisions(spark, f"{out}/delivered")
    topics.write_folder_topics(fact_messages(late), f"{out}/topics", in_seq_order=True)
    D.snapshot(C.dimension_rows(job).unionByName(C.dimension_rows(late))).write.parquet(f"{out}/rows")
    store_dimensions(spark, spark.read.parquet(f"{out}/rows"), rules, database, f"{out}/dim")
    return late
