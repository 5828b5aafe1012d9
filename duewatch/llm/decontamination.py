"""Detect and remove training documents that overlap with benchmark items."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duewatch.llm.batches import text_digest
from duewatch.llm.phrase_index import build_index, find_matches, indexed_documents
from duewatch.runtime import materialize, scratch_tables


def measure_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Return ``doc_id``, text ``digest``, ``n_words``, ``n_hit`` and sorted ``item_ids`` per row.

    ``n_hit`` counts words covered by a match from :func:`~duewatch.llm.phrase_index.find_matches`.
    Null text has no words, and an item without words matches nothing. Items with a null id count
    towards ``n_hit`` but are omitted from ``item_ids``, which is deduplicated. Each input row
    produces one output row.
    """
    with scratch_tables(docs.sparkSession) as store:
        return materialize(
            measure_contamination_from_index(
                store(build_index(docs)), benchmark, window, slop
            )
        )


def measure_contamination_from_index(
    index: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Like :func:`measure_contamination`, but with a prebuilt index reusable across benchmarks."""
    doc_keys = ["segment", "document"]
    doc_window = Window.partitionBy(*doc_keys).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    match_stats = (
        find_matches(index, benchmark, window, slop)
        .withColumn(
            "new",
            F.greatest(F.col("stop") - F.greatest("start", prev_max_stop), F.lit(0)),
        )
        .groupBy(*doc_keys)
        .agg(
            F.sum("new").alias("n_hit"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )
    return (
        indexed_documents(index)
        .join(match_stats, doc_keys, "left")
        .select(
            "doc_id",
            "digest",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Drop the rows of ``docs`` that match any benchmark item, preserving all columns."""
    contaminated = measure_contamination(docs, benchmark, window, slop).filter(
        "n_hit > 0"
    )
    contaminated_digests = materialize(contaminated.select("digest").distinct())
    keyed_docs = docs.select(text_digest().alias("digest"), F.struct("*").alias("row"))
    return keyed_docs.join(contaminated_digests, "digest", "anti").select("row.*")
