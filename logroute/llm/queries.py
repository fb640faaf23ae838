"""The corpus operators applied to a folder of tables, one function `(spark, folder)` each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logroute.llm import (
    boilerplate,
    byte_pairs,
    exact_copies,
    language_id,
    language_model,
    near_copies,
    near_vectors,
    source_mix,
    text_quality,
    url_filter,
)
from logroute.llm.frames import documents

QUALITY_THRESHOLD = 0.3


def _fold(parts: int) -> Column:
    """A fixed split of the documents into parts, to hold one out from learning."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """log10 probabilities of all texts under a model trained on four fifths of them."""
    docs = documents(spark, folder)
    model = language_model.train(docs.where(_fold(5) != 1))
    scores = language_model.score(docs, model)
    return scores.select(
        "doc_id", (_fold(5) == 1).alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("bigint").alias("train_tokens"), "base_score", "score"
    )


def boilerplate_removal(spark: SparkSession, folder: str) -> DataFrame:
    """All texts without the lines that many sources share."""
    return boilerplate.without_boilerplate(documents(spark, folder))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of all texts, learned from three quarters of them."""
    docs = documents(spark, folder)
    found = language_id.identify(docs, language_id.learn_prototypes(docs.where(_fold(4) != 2)))
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the one that stays of all with the same text."""
    return exact_copies.exact_copies(documents(spark, folder))


def source_mix_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a weighted mix of the sources takes."""
    return source_mix.mixed_sizes(documents(spark, folder))


def token_round_trip(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Digests of every text's tokens and of the text decoded from them.

    `tokenizer` defaults to byte_bpe_50k.json in the folder that TOKENIZER_DIR names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    decoded = byte_pairs.decode_tokens(byte_pairs.encode_texts(documents(spark, folder), tokenizer), tokenizer)
    return decoded.select(
        "doc_id",
        (F.octet_length("tokens") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings joined by cosines of 0.9 or more."""
    return near_vectors.near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of all texts, learned from the labels of four fifths of them."""
    docs = documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(_fold(5) != 0)
    scores = text_quality.score_quality(docs, text_quality.learn_quality(docs, labels))
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", predicted)


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree by 85 % or more."""
    return near_copies.near_copies(documents(spark, folder), width=3, percent=85)


# Sites to leave out of a crawl and the parts of them to keep.
URL_RULES = """
    SELECT * FROM VALUES
        ('net', '/', 'block'),
        ('example.net', '/en/', 'allow'),
        ('example.com', '/de/', 'block'),
        ('org', '/fr/', 'allow')
    AS rules(host, path, verdict)
"""


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be used, by rules for its address and its aliases."""
    judged = url_filter.judge_pages(spark.read.parquet(f"{folder}/pages.parquet"), spark.sql(URL_RULES))
    return judged.select("page_id", "host", "path", "rule", "verdict")
