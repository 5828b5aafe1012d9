"""Tests for MinHash near-duplicate detection, edit embeddings and their shared grouping logic."""

import random
import re
from itertools import combinations

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from duewatch.llm import queries
from duewatch.llm.batches import matrix_to_binary, binary_to_matrix, splitmix64
from duewatch.llm.components import connected_components
from duewatch.llm.edit_embedding import (
    EditEmbedding,
    edit_classes,
    fingerprint_similarity,
    is_within_edit_distance,
)
from duewatch.llm.linking import group_similar, deduplicate_by_component
from duewatch.llm.minhash import MinHash, near_duplicates
from duewatch.runtime import create_small_df
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    components,
    make_documents_df,
    apply_random_edits,
    levenshtein,
    random_text,
    with_edge_case_rows,
)


def shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def perturb_words(rng, text, num_changes):
    words = text.split()
    for i in rng.sample(range(len(words)), num_changes):
        words[i] = random_text(rng, 1)
    return " ".join(words)


def test_connected_components_on_chain_star_and_random_edges(spark):
    rng = random.Random(1)
    chain = rng.sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *[(299, leaf) for leaf in range(60, 299)],
        (400, 400),
    ]
    edges += [tuple(rng.sample(range(300, 400), 2)) for _ in range(50)]
    labels = components(401, edges)
    linked_nodes = {node for edge in edges for node in edge} - {400}
    actual_df = connected_components(
        create_small_df(spark, edges, "left long, right long")
    )
    assert_same_rows(actual_df, [(node, labels[node]) for node in linked_nodes])


def test_signature_distances_are_binomial_and_within_radius():
    rng = random.Random(2)
    minhash = MinHash(shingle_words=1)
    docs = [
        [f"{pair}x{word}{random_text(rng, 1)}" for word in range(100)]
        for pair in range(3000)
    ]
    left, right = (
        binary_to_matrix(
            minhash.sign(pa.array([" ".join(doc[span]) for doc in docs]))[1], np.uint16
        )
        for span in (slice(0, 90), slice(10, 100))
    )
    distances = (left != right).sum(axis=1)
    assert distances.mean() == pytest.approx(128 * 0.2, rel=0.02)
    assert distances.var() == pytest.approx(128 * 0.2 * 0.8, rel=0.1)
    assert distances.max() <= minhash.radius < 64


@pytest.mark.parametrize(("bits", "errors"), [(16, 0), (16, 1), (4, 2)])
def test_signatures_within_radius_share_a_key(spark, bits, errors):
    rng = np.random.default_rng(3)
    minhash = MinHash(bits=bits, chunk_errors=errors)
    left = rng.integers(0, 2**bits, (200, minhash.slots)).astype(minhash.slot_type)
    right = left.copy()
    for signature in right:
        # Worst case: just enough mismatches to exceed each chunk's error tolerance in turn.
        flip_slots = [
            rng.choice(chunk, errors + 1, replace=False) for chunk in minhash.chunks
        ]
        signature[rng.permutation(flip_slots).ravel()[: minhash.radius]] ^= 1
    pairs = spark.createDataFrame(
        pa.table({"a": matrix_to_binary(left), "b": matrix_to_binary(right)})
    )
    shares_key = F.arrays_overlap(minhash.keys(F.col("a")), minhash.keys(F.col("b")))
    assert pairs.filter(shares_key).count() == len(left)


@pytest.mark.parametrize(("minhash", "block"), [(MinHash(3, 85), 8), (MinHash(), 256)])
def test_near_duplicate_groups_match_brute_force(spark, minhash, block):
    rng = random.Random(4)
    base_text, prefix, long_text, *chain = (
        random_text(rng, n) for n in (90, 40, 30_000, 70)
    )
    for _ in range(15):
        chain.append(perturb_words(rng, chain[-1], 1))
    texts = [
        *chain,
        *[perturb_words(rng, base_text, rng.randint(0, 4)) for _ in range(120)],
    ]
    texts += [f"{prefix} {random_text(rng, rng.randint(1, 30))}" for _ in range(40)]
    texts += [long_text, perturb_words(rng, long_text, 50), base_text.upper()]
    texts += ["Two Words", "two\twords ", "two wordS x"]
    rng.shuffle(texts)
    rows = with_edge_case_rows(texts)

    shingle_sets = [shingles(text, minhash.shingle_words) for _, text in rows]

    def is_similar(i, j):
        intersection_size = len(shingle_sets[i] & shingle_sets[j])
        union_size = len(shingle_sets[i]) + len(shingle_sets[j]) - intersection_size
        return (
            intersection_size
            and 100 * intersection_size >= minhash.min_percent * union_size
        )

    labels = components(
        len(rows), (p for p in combinations(range(len(rows)), 2) if is_similar(*p))
    )
    docs = make_documents_df(spark, rows)
    groups = group_similar(docs, minhash, block)
    assert_same_rows(
        groups.select("doc_id", "size", "component_id"),
        [
            (row[0], len(s), rows[label][0])
            for row, s, label in zip(rows, shingle_sets, labels)
        ],
    )
    deduped_df = deduplicate_by_component(docs, groups)
    assert deduped_df.columns == docs.columns
    assert_same_rows(
        deduped_df.select("doc_id", "text"), [rows[label] for label in set(labels)]
    )


def test_near_duplicate_query_matches_reference_sql(spark, small_data):
    connection = duckdb.connect()
    connection.read_parquet(f"{small_data}/documents.parquet").create_view("documents")
    expected = connection.sql(queries.NEAR_DUPLICATE_GROUPS_SQL).fetchall()
    assert_same_rows(queries.near_duplicate_groups(spark, small_data), expected)
    assert not all(row[-1] for row in expected)


@pytest.mark.parametrize("group", [near_duplicates, edit_classes])
def test_empty_table_has_no_groups(spark, group):
    assert group(make_documents_df(spark, [(1, "a")]).limit(0)).collect() == []


def test_batch_fingerprints_match_scalar_random_walk():
    rng = random.Random(5)
    embedding = EditEmbedding(walks=3, samples=6)
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *[random_text(rng, num_words) for num_words in (1, 30, 300)],
    ]
    alphabet = embedding.alphabet().tolist()
    schedule = embedding.schedule()
    multipliers = embedding.coins(0, 10_000).tolist()
    for text, fingerprint in zip(texts, embedding.embed(pa.array(texts))):
        expected = [0] * 18
        for walk in range(3):
            pos = step = 0
            while pos < len(text):
                symbol = alphabet[ord(text[pos])]
                for slot in (
                    slot for slot in schedule.get(step, ()) if slot // 6 == walk
                ):
                    expected[slot] = (
                        int(splitmix64(np.array([step << 16 | symbol]))[0]) % 256
                    )
                pos, step = pos + (symbol * multipliers[step][walk] >> 15 & 1), step + 1
        assert fingerprint.tolist() == expected


def test_similarity_decreases_with_edits_and_covers_full_text(spark):
    rng, embedding = random.Random(6), EditEmbedding()
    texts = [random_text(rng, 400) for _ in range(30)]
    long_text = random_text(rng, 20_000)
    pairs = [
        (f"{n} edits", text, apply_random_edits(rng, text, n))
        for text in texts
        for n in (0, 1, 8, 64)
    ]
    pairs += [("unrelated", text, random_text(rng, 400)) for text in texts]
    pairs += [
        ("long", long_text, long_text[:80_000] + long_text[80_000:].upper()),
        ("empty", None, ""),
    ]
    fingerprints = (embedding.fingerprint(F.col(column)) for column in "ab")
    similarity_df = create_small_df(
        spark, pairs, "kind string, a string, b string"
    ).select("kind", fingerprint_similarity(*fingerprints).alias("likeness"))
    mean = dict(similarity_df.groupBy("kind").avg("likeness").collect())
    assert mean["0 edits"] == mean["empty"] == 1
    assert (
        mean["1 edits"]
        > 0.9
        > mean["8 edits"]
        > mean["64 edits"]
        > 0.15
        > mean["unrelated"]
    )
    assert mean["long"] == pytest.approx(2 / 3, abs=0.12)


def test_bounded_edit_distance_matches_full_levenshtein():
    rng = random.Random(7)
    for _ in range(3000):
        text = "".join(rng.choices("ab", k=rng.randint(0, 20)))
        edited = apply_random_edits(rng, text, rng.randint(0, 6))
        limit = rng.randint(0, 5)
        assert is_within_edit_distance(text, edited, limit) == (
            levenshtein(text, edited) <= limit
        )


def test_banding_finds_edited_copies_and_verification_rejects_false_positives(spark):
    rng = random.Random(8)
    originals = [random_text(rng, 200) for _ in range(100)]
    near = [apply_random_edits(rng, text, rng.randint(1, 8)) for text in originals]
    far = [text[:-20] + "X" * 20 for text in originals]
    rows = edit_classes(
        make_documents_df(spark, enumerate([*originals, *near, *far, None, ""]))
    ).collect()
    component_ids = {row.doc_id: row.component_id for row in rows}
    assert all(
        component_ids[copy_id] in (copy_id, copy_id - 100)
        for copy_id in range(100, 200)
    )
    assert (
        sum(component_ids[copy_id] == copy_id - 100 for copy_id in range(100, 200))
        >= 95
    )
    assert all(
        component_ids[doc_id] == doc_id for doc_id in [*range(100), *range(200, 302)]
    )


def test_edited_copy_groups_match_brute_force_on_edge_cases(spark, output):
    rng = random.Random(9)
    long_text = random_text(rng, 30_000)
    short_text = random_text(rng, 200)
    edge_text = " ".join(EDGE_CASE_TEXTS[1:]) * 5
    texts = [
        short_text,
        long_text,
        f"{long_text[:-3]}é",
        apply_random_edits(rng, short_text, 2),
        edge_text,
        f"{edge_text}🙂",
        None,
        "",
        "",
    ]
    rows = [
        *enumerate(texts),
        (0, short_text),
        (1, random_text(rng, 50)),
        (None, short_text),
        (None, None),
    ]
    make_documents_df(spark, rows).write.parquet(f"{output}/documents.parquet")

    non_empty = [(i, text) for i, (_, text) in enumerate(rows) if text]
    edges = [
        (i, j)
        for (i, left), (j, right) in combinations(non_empty, 2)
        if is_within_edit_distance(left, right, 8)
    ]
    labels = components(len(rows), edges)
    assert_same_rows(
        queries.edited_copy_groups(spark, output),
        [
            (doc_id, len(text or ""), rows[label][0])
            for (doc_id, text), label in zip(rows, labels)
        ],
    )
