"""Small test corpora. All texts are synthetic and include deliberate edge cases."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.runtime import create_small_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\r\n",
    "a",
    "12345 !!! ...",
    "It's  they'RE, we'll.\n\n  indented\tand   spaced  ",
    "nul\x00byte, no-break  space,  　 em and\x85 \x1c next line",
    "é combined ́alone, İstanbul ΟΔΟΣ straße 漢字かな 🙂👩‍👩‍👧",
    "before<|endoftext|>after <|startoftext|> <|endoftext| <|im_end|>",
]

# Names that the operators use for their intermediate columns.
COLLIDING_COLUMNS = (
    "digest node line row positions size draw rank ids text_hash".split()
)


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a documents DataFrame from (ID, text) rows, with extra columns to test name collisions."""
    docs = create_small_df(spark, list(rows), "doc_id long, text string")
    return docs.withColumns(
        {name: F.lit("extra") for name in [*COLLIDING_COLUMNS, "odd.name"]}
    )


def with_edge_case_rows(
    texts: Sequence[str | None],
) -> list[tuple[int | None, str | None]]:
    """Enumerate ``texts`` and the edge cases, then add a duplicate row, duplicate ID and null IDs."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (1, "another text under a used id"),
        (None, texts[-1]),
        (None, None),
    ]


def random_text(
    rng: random.Random, n_words: int, alphabet: str = "aeioubcdfgklmnprst"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def apply_random_edits(
    rng: random.Random, text: str, n_edits: int, alphabet: str = "abé🙂 "
) -> str:
    """Apply ``n_edits`` random insertions, deletions or substitutions to ``text``."""
    for _ in range(n_edits):
        position = rng.randint(0, len(text))
        char = rng.choice(alphabet)
        inserted, n_deleted = rng.choice([(char, 0), ("", 1), (char, 1)])
        text = text[:position] + inserted + text[position + n_deleted :]
    return text


def levenshtein(left: str, right: str) -> int:
    previous_row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        current_row = [i]
        for j, right_char in enumerate(right):
            substitution_cost = previous_row[j] + (left_char != right_char)
            current_row.append(
                min(current_row[-1] + 1, previous_row[j + 1] + 1, substitution_cost)
            )
        previous_row = current_row
    return previous_row[-1]


def components(n_nodes: int, edges: Iterable[tuple[int, int]]) -> list[int]:
    """Label each node with the smallest node ID in its connected component."""
    labels = list(range(n_nodes))
    for edge in edges:
        low, high = sorted(labels[node] for node in edge)
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels
