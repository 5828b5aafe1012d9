"""Five-stage pipeline that converts raw documents to token ids for training.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
except the last preserve the input columns. Any stage may end up with an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.llm.byte_bpe import encode_documents
from duewatch.llm.decontamination import drop_contaminated
from duewatch.llm.language import fit_language_model, filter_by_language_score
from duewatch.llm.line_dedup import dedup_lines
from duewatch.llm.minhash import drop_near_duplicates
from duewatch.llm.pieces import tokenizer_path
from duewatch.runtime import new_scratch_path
from duewatch.sources.tables import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on rows with a ``lang`` and drop documents in unknown languages.

    Null texts and texts without letters are dropped. The result is empty if no row has a ``lang``.
    """
    return filter_by_language_score(docs, fit_language_model(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines within edit distance 2 of an earlier line, then drop documents with no lines."""
    return dedup_lines(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each cluster of documents linked by 80% five-word shingle overlap."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with any item in the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``doc_id``, token ``ids``, ``n_tokens`` and decoded-text SHA-256."""
    encoded = encode_documents(
        docs, tokenizer_path("byte_bpe_50k.tiktoken"), round_trip=True
    )
    n_tokens = F.size("ids").cast("long").alias("n_tokens")
    return encoded.select(
        "doc_id", "ids", n_tokens, F.sha2("decoded", 256).alias("decoded_sha256")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final output.

    Each stage's output is checkpointed as Parquet in a new directory under ``spark.checkpoint.dir``.
    """
    checkpoint_dir = new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{checkpoint_dir}/{name}")
        docs = spark.read.parquet(f"{checkpoint_dir}/{name}")
    return docs
