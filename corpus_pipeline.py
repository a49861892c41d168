"""Preparation of a training corpus: from raw documents to token ids.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressvault.llm import bpe, contamination, near_text, secrets, toxicity
from pressvault.session import work_dir


def _with_length(docs: DataFrame) -> DataFrame:
    """Bring ``n_chars`` up to date, where the documents have it."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def without_toxic_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that the severity model, fitted to the labels, finds toxic."""
    labels = toxicity.severity_labels(spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return toxicity.drop_toxic(docs, toxicity.learn_severity(docs, labels))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates, and those without an id."""
    copies = near_text.near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(copies.hint("shuffle_hash"), "doc_id", "left_anti")


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of benchmark items, and leave out documents that consist of them."""
    return _with_length(contamination.remove_matches(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet")))


def without_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mask credentials."""
    return _with_length(secrets.redact_secrets(docs))


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, and the text they stand for."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return bpe.decode_ids(bpe.encode_texts(docs, tokenizer), tokenizer)


STAGES = [
    ("toxicity", without_toxic_documents),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_passages),
    ("secrets", without_secrets),
    ("token ids", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``tables_dir``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        path = work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
