"""Ready-made corpus jobs: each takes a session and a data folder and returns its full result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.llm.decontamination import benchmark_matches
from switchyard.llm.language import identify, language_samples
from switchyard.llm.language_model import score_texts
from switchyard.llm.licenses import scan_licenses
from switchyard.llm.near_duplicates import near_duplicates
from switchyard.llm.neighbours import nearest_neighbours
from switchyard.llm.packing import pack_documents
from switchyard.llm.sampling import fold
from switchyard.llm.token_counts import token_counts
from switchyard.llm.toxicity import toxicity, train_toxicity
from switchyard.llm.url_filter import judge_urls

# Sites and sections of the sample web pages that are let in or kept out.
PAGE_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def corpus_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and tokens of the corpus at every context limit."""
    return token_counts(read(spark, data_dir, "documents"))


def packed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole corpus packed into sequences of 2048 tokens."""
    packed = pack_documents(read(spark, data_dir, "documents"), capacity=2048, end_id=0)
    return packed.withColumn("length", F.col("length").cast("long"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    groups = near_duplicates(read(spark, data_dir, "documents"), shingle=3, max_distance=2)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats benchmark passages, and of which items."""
    matched = benchmark_matches(
        read(spark, data_dir, "documents").select("doc_id", "text"), read(spark, data_dir, "benchmark"), window=10
    )
    items = F.array_sort(F.array_distinct(F.array_compact(F.col("matches.item_id"))))
    return matched.withColumn("items", items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "matches",
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document; one in three documents is held out from training."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", (fold("doc_id", 3) == 1).alias("held_out"))
    model = train_toxicity(docs.where(~F.col("held_out")), read(spark, data_dir, "labels"))
    scored = docs.withColumn("score", toxicity(model, docs)("text"))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; one in five documents is held out from the samples."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "lang", (fold("doc_id", 5) == 0).alias("held_out"))
    samples = language_samples(docs.where(~F.col("held_out")))
    found = docs.withColumn("found", identify(samples)("text"))
    return found.select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted"
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each web page is let in or kept out, and by which rule."""
    rules = spark.createDataFrame(list(PAGE_RULES.items()), "rule string, verdict string")
    return judge_urls(read(spark, data_dir, "pages").select("page_id", "url"), rules).drop("url")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of every document."""
    found = scan_licenses(read(spark, data_dir, "documents").select("doc_id", "text"))
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(places["label"])), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size("notices").cast("long").alias("n_base"),
        F.array_min("notices.word").alias("first_word"),
        F.array_max("notices.word").alias("last_word"),
        labels(F.col("notices")).alias("base_labels"),
        labels(F.concat("notices", "matches")).alias("labels"),
        "score",
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely the language model finds every document; one in five is held out from training."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", (fold("doc_id", 5) == 1).alias("held_out"))
    return score_texts(docs, docs.where(~F.col("held_out"))).drop("text")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return nearest_neighbours(read(spark, data_dir, "embeddings"), is_query=F.col("vec_id") % 20 == 0, k=20)
