"""From raw documents to training tokens, in stages that each read what the last one wrote.

Run with `spark-submit corpus_pipeline.py FOLDER`, where FOLDER holds the tables as
`<table>.parquet`.  Stages are written below the session's `spark.checkpoint.dir`.
"""

from __future__ import annotations

import os
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logroute.llm import byte_pairs, exact_copies, near_copies, source_mix, text_quality
from logroute.llm.frames import keep_documents
from logroute.llm.queries import QUALITY_THRESHOLD
from logroute.session import run_folder


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops the documents that the quality classifier, learned from all labels, rejects."""
    model = text_quality.learn_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    good = text_quality.score_quality(docs, model).where(F.col("score") >= QUALITY_THRESHOLD)
    return keep_documents(docs, good)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of all with the same text."""
    return keep_documents(docs, exact_copies.exact_copies(docs).where("kept"))


def dissimilar_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return keep_documents(docs, near_copies.near_copies(docs).where("kept"))


def mixed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mixes the sources to their target weights; documents may repeat or lose blocks."""
    return source_mix.mixed_documents(docs)


def training_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """`doc_id` and `tokens` of every document, its ids packed as 32-bit integers."""
    return byte_pairs.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("good_documents", good_documents),
    ("distinct_documents", distinct_documents),
    ("dissimilar_documents", dissimilar_documents),
    ("mixed_documents", mixed_documents),
    ("training_tokens", training_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents in `folder`."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = run_folder(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.appName("corpus_pipeline").getOrCreate(), sys.argv[1])
