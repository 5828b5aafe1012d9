import random
import re

import duckdb
import pytest

from duewatch.llm import queries
from duewatch.llm.decontamination import (
    measure_contamination,
    measure_contamination_from_index,
    drop_contaminated,
)
from duewatch.llm.phrase_index import build_index, find_matches
from duewatch.runtime import materialize, create_small_df
from tests.comparison import assert_same_rows
from tests.llm.corpus import make_documents_df, random_text, with_edge_case_rows

ITEMS_SCHEMA = "item_id long, text string"


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def find_contaminated_positions(text, item_text, ngram_size, slop):
    """Find, by brute force, the token positions in ``text`` covered by a benchmark n-gram match."""
    tokens = tokenize(text)
    item_tokens = tokenize(item_text)
    positions = set()
    for offset in range(max(len(item_tokens) - ngram_size + 1, bool(item_tokens))):
        ngram = item_tokens[offset : offset + ngram_size]
        for start in (pos for pos, token in enumerate(tokens) if token == ngram[0]):
            remaining = list(ngram)
            for pos, token in enumerate(
                tokens[start : start + len(ngram) + slop], start
            ):
                if remaining and token == remaining[0]:
                    del remaining[0]
                    positions.update(() if remaining else range(start, pos + 1))
    return positions


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(1)

    def generate_text(n_words):
        separators = rng.choices([" ", ", ", "\n", "_"], k=n_words)
        return "".join(rng.choice("aAbcé7") + separator for separator in separators)

    rows = with_edge_case_rows(
        [generate_text(20_000), *[generate_text(rng.randint(0, 60)) for _ in range(80)]]
    )
    items = [(item_id, generate_text(rng.randint(3, 9))) for item_id in range(8, 14)]
    items += [
        (9, generate_text(6)),
        items[0],
        (None, "b b b b"),
        (20, None),
        (21, "?!"),
        (22, "straße"),
    ]
    index = materialize(build_index(make_documents_df(spark, rows), segment_bytes=500))
    return rows, items, index


@pytest.mark.parametrize("slop", [0, 2])
def test_index_hits_match_brute_force_scan(spark, corpus, slop):
    rows, items, index = corpus
    expected = []
    for doc_id, text in rows:
        hits = [
            (item_id, find_contaminated_positions(text, item_text, 5, slop))
            for item_id, item_text in items
        ]
        matched_ids = sorted(
            {
                str(item_id)
                for item_id, positions in hits
                if positions and item_id is not None
            }
        )
        n_contaminated = len(set().union(*(positions for _, positions in hits)))
        expected.append((doc_id, len(tokenize(text)), n_contaminated, matched_ids))
    actual = measure_contamination_from_index(
        index, create_small_df(spark, items, ITEMS_SCHEMA), 5, slop
    )
    assert_same_rows(actual.drop("digest"), expected)


def test_matches_are_independent_of_block_size(spark, corpus):
    _, items, index = corpus
    items = create_small_df(spark, items, ITEMS_SCHEMA)
    assert_same_rows(
        find_matches(index, items, 5, block_bytes=80), find_matches(index, items, 5)
    )


def test_phrase_does_not_match_across_documents(spark):
    rows = [(n, ["one two", "three four"][n % 2]) for n in range(60)]
    docs = make_documents_df(
        spark, [*rows, (None, None), *[(99, "One, TWO; three!")] * 2]
    )
    clean_docs = drop_contaminated(
        docs, create_small_df(spark, [(1, "two three")], ITEMS_SCHEMA)
    )
    assert clean_docs.columns == docs.columns
    assert_same_rows(clean_docs.select("doc_id", "text"), [*rows, (None, None)])


def test_handles_empty_tables(spark):
    docs = make_documents_df(spark, [(1, random_text(random.Random(2), 20))])
    items = create_small_df(spark, [(1, "word")], ITEMS_SCHEMA)
    assert measure_contamination(docs, items.limit(0)).drop("digest").collect() == [
        (1, 20, 0, [])
    ]
    assert measure_contamination(docs.limit(0), items).collect() == []


def test_benchmark_overlap_matches_reference_sql(spark, sample_data):
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.read_parquet(f"{sample_data}/{table}.parquet").create_view(table)
    expected = connection.sql(queries.BENCHMARK_OVERLAP_SQL).fetchall()
    assert_same_rows(queries.benchmark_overlap(spark, sample_data), expected)
    assert any(row[-1] for row in expected)
