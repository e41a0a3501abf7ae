"""Corpus preparation: drop toxic, unreadable, repeated and benchmark text, then pack the rest."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.llm.decontamination import decontaminate
from switchyard.llm.language import identify, language_samples
from switchyard.llm.near_duplicates import drop_near_duplicates
from switchyard.llm.packing import pack_documents
from switchyard.llm.toxicity import toxicity, train_toxicity
from switchyard.session import checkpoint_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity is under 0.7, by a model of the labelled ones.

    Null and empty texts are not toxic and stay, as do repeated rows; equal texts fare alike.
    """
    model = train_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(toxicity(model, docs)(F.col("text")) < 0.7)


def drop_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is clear.

    Null texts and texts without letters have no language and go; repeated rows stay together.
    """
    return docs.where(identify(language_samples(docs))(F.col("text"))["accepted"])


def drop_repeated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group: that with the smallest id.

    Texts without words, null ones included, form one group; of repeated rows one stays.
    """
    return drop_near_duplicates(docs, shingle=3, max_distance=2)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no passage of ten words with a benchmark item.

    Texts without words share nothing and stay, and so do repeated rows.
    """
    return decontaminate(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), window=10)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document piece in training sequences of 2048 tokens.

    A null text is packed like an empty one, as its end token; repeated rows are packed each.
    """
    return pack_documents(docs, capacity=2048, end_id=0)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unidentified),
    ("near duplicates", drop_repeated),
    ("decontamination", drop_benchmark_text),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table. Each stage's result is stored in the shared
    checkpoint folder and read again by the next, so a lost executor never repeats a stage."""
    folder = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
