"""Token counts of a corpus for every context limit, from one exact histogram of encoded lengths."""

from __future__ import annotations

import pyarrow as pa

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from switchyard.llm.text import ByteEncoder, arrow_column, ranks_file, text_bytes
from switchyard.session import materialize

LIMITS_PER_BLOCK = 4096


def encoded_length(tokenizer_dir: str | None = None):
    """A column function: the number of tokens of a text (null text: 0)."""
    ranks = ranks_file(tokenizer_dir)

    def make():
        encoder = ByteEncoder(ranks)
        return lambda texts: pa.array([len(encoder.ids(text)) // 4 for text in text_bytes(texts)], pa.int64())

    return arrow_column(make, "long")


def token_counts(docs: DataFrame, text: str = "text", tokenizer_dir: str | None = None) -> DataFrame:
    """One row for each encoded length that occurs, with the totals at that context limit.

    tokens: the length, read as a context limit. documents, longer_documents: documents of
    exactly this length and of a greater one. total_tokens: tokens of the documents up to this
    length. truncated_tokens: tokens left in the whole corpus when every document is cut at
    this limit. share: the share of documents up to this length, so that a quantile is the
    smallest length whose share reaches it. Between two lengths the truncated total grows by
    longer_documents for each token of the limit.

    Null and empty texts have length 0; repeated rows count each time; an empty table gives no
    rows. Documents are reduced to the histogram before anything is shuffled. Sums run within
    blocks of neighbouring lengths, after one total per block, so no task holds all lengths. The
    histogram is stored once, as rows and block totals both come from it.
    """
    lengths = materialize(
        docs.select(encoded_length(tokenizer_dir)(F.col(text)).alias("tokens"))
        .groupBy("tokens")
        .agg(F.count("*").alias("documents"))
        .withColumn("block", F.floor(F.col("tokens") / LIMITS_PER_BLOCK))
    )
    weight = F.col("tokens") * F.col("documents")
    blocks = lengths.groupBy("block").agg(F.sum("documents").alias("n"), F.sum(weight).alias("t"))
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    blocks = blocks.select(
        "block",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n_before"),
        F.coalesce(F.sum("t").over(before), F.lit(0)).alias("t_before"),
        F.sum("n").over(everything).alias("n_all"),
    )
    within = Window.partitionBy("block").orderBy("tokens")
    upto = F.col("n_before") + F.sum("documents").over(within)
    total = F.col("t_before") + F.sum(weight).over(within)
    return lengths.join(blocks, "block").select(
        "tokens",
        "documents",
        (F.col("n_all") - upto).alias("longer_documents"),
        total.alias("total_tokens"),
        (total + F.col("tokens") * (F.col("n_all") - upto)).alias("truncated_tokens"),
        (upto / F.col("n_all")).alias("share"),
    )
