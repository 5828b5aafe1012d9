"""Predefined queries over a directory with the ``documents``, ``benchmark`` and ``labels`` tables.

Each query applies one operator to a whole table. Large outputs are reduced to per-document digests
so that two runs, or two corpora, are cheap to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.llm.byte_bpe import encode_documents
from duewatch.llm.decontamination import measure_contamination
from duewatch.llm.edit_embedding import edit_classes
from duewatch.llm.language import fit_language_model, identify_languages
from duewatch.llm.line_dedup import dedup_lines
from duewatch.llm.minhash import MinHash, near_duplicates
from duewatch.llm.pieces import tokenizer_path
from duewatch.llm.quality import fit_quality_model, score_quality
from duewatch.llm.token_counts import count_tokens
from duewatch.llm.token_shards import read_documents, write_token_store
from duewatch.runtime import new_scratch_path
from duewatch.sources.tables import read_table

END_OF_DOCUMENT = 0
CONTEXT_TOKENS = 2048

# Ordinal grades derived from a document's toxic and quality labels.
TOXIC, JUNK, CLEAN = 0, 1, 2


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a grammar-compressed token store and checksum the ids read back."""
    path = new_scratch_path(spark, "token-store")
    docs = read_table(spark, data_dir, "documents")
    write_token_store(docs, path, tokenizer_path("byte_bpe_50k.json"), END_OF_DOCUMENT)
    stored_docs = read_documents(spark, path)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade every document from toxic to clean, and flag those that are likely clean."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return score_quality(
        docs, fit_quality_model(docs, labels_to_ratings(labels)), min_grade=CLEAN
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in benchmark 10-gram matches, and summarize the matched items."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return measure_contamination(docs, items, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove document lines that are within edit distance 2 of an earlier line."""
    return dedup_lines(read_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by at least 85% Jaccard similarity of their three-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicates(docs, MinHash(shingle_words=3, min_percent=85))


def edited_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents that share a fingerprint band and are within edit distance 8."""
    return edit_classes(read_table(spark, data_dir, "documents"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document and flag documents that exceed the context window."""
    docs = read_table(spark, data_dir, "documents")
    counts = count_tokens(docs, tokenizer_path("word_bpe_49k.json"))
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_chunks")


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's byte-level BPE token ids and of their decoded bytes."""
    docs = read_table(spark, data_dir, "documents")
    return encode_documents(
        docs, tokenizer_path("byte_bpe_50k.tiktoken"), round_trip=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the ``held_out`` split."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_language_model(docs.filter(~is_held_out()))
    predictions = identify_languages(docs, model)
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


QUERIES = (
    predicted_languages,
    quality_grades,
    deduplicated_lines,
    near_duplicate_groups,
    edited_copy_groups,
    benchmark_overlap,
    token_counts,
    byte_pair_round_trip,
    stored_token_ids,
)


def is_held_out() -> Column:
    """Return a predicate for the evaluation split: a third of the documents, chosen by id hash."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def labels_to_ratings(labels: DataFrame) -> DataFrame:
    """Map labels to ``doc_id`` and ``grade``; the grade is null if a label it needs is null."""
    non_toxic_grade = F.when(F.col("quality") == 1, CLEAN).when(
        F.col("quality") == 0, JUNK
    )
    grade = F.when(F.col("toxic") == 1, TOXIC).when(
        F.col("toxic") == 0, non_toxic_grade
    )
    return labels.select("doc_id", grade.alias("grade"))


# DuckDB reference implementations of two of the queries, used by the tests to verify results.
BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL SELECT false, doc_id, text FROM documents
), split AS MATERIALIZED (
    SELECT is_item, id, row_number() OVER () AS number, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), windows AS (
    SELECT id AS item_id, least(len(words), 10) AS width, words[first:first + 9] AS phrase
    FROM split, range(1, greatest(len(words) - 9, 1) + 1) AS starts(first)
    WHERE is_item AND len(words) > 0
), phrases AS (
    SELECT number, width, unnest(range(1, len(words) - width + 2)) AS first,
        unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM split, (SELECT DISTINCT width FROM windows) WHERE NOT is_item
), hits AS (
    SELECT number, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (
        SELECT number, item_id::VARCHAR AS item, unnest(range(first, first + width)) AS word
        FROM phrases JOIN windows USING (width, phrase)
    ) GROUP BY number
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    coalesce(n_hit, 0) > 0 AS contaminated
FROM split LEFT JOIN hits USING (number) WHERE NOT is_item
"""

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS MATERIALIZED (
    SELECT doc_id, row_number() OVER () AS number, list_distinct([
        array_to_string(words[i:i + 2], ' ')
        FOR i IN range(1, greatest(len(words) - 2, least(len(words), 1)) + 1)]) AS shingles
    FROM split
), members AS (
    SELECT number, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT one.number, other.number AS other
    FROM members AS one JOIN members AS other USING (shingle)
    GROUP BY one.number, other.number, one.size, other.size
    HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))
), reached(number, id) AS (
    SELECT number, doc_id FROM sets
    UNION SELECT other, id FROM reached JOIN links USING (number)
)
SELECT doc_id, len(shingles) AS n_shingles, component_id,
    doc_id IS NOT DISTINCT FROM component_id AS kept
FROM sets JOIN (SELECT number, min(id) AS component_id FROM reached GROUP BY number) USING (number)
"""
