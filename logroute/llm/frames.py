"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logroute.session import checkpoint_root, run_folder

SALTS = 8


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def settled(df: DataFrame) -> DataFrame:
    """The rows written once to the shared checkpoint folder, with their lineage cut."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame, name: str) -> DataFrame:
    """Like `settled`, as a compressed table, for many rows of few columns."""
    path = f"{run_folder(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_hot(many: DataFrame, one: DataFrame, key: str, spread: str, how: str = "inner") -> DataFrame:
    """Joins `many` to the row of `one` that has its `key`, however often a key occurs.

    A key's rows in `many` are spread by their `spread` column over several join keys,
    for which the single row of `one` is repeated, so no task gets a whole hot key.
    """
    salt = F.pmod(F.xxhash64(spread), F.lit(SALTS)).cast("int")
    salts = F.explode(F.array(*[F.lit(i) for i in range(SALTS)]))
    return many.withColumn("_salt", salt).join(one.withColumn("_salt", salts), [key, "_salt"], how).drop("_salt")


def keep_documents(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The documents whose `doc_id` is in `kept`; rows that repeat a doc_id count as one."""
    return docs.join(kept.select("doc_id").distinct(), "doc_id").dropDuplicates(["doc_id"]).select(docs.columns)
