"""Text quality grading with ordinal cumulative-link regression (McCullagh, 1980).

A linear model over hashed features gives each text a latent score, and ordered thresholds map that
score to grades: ``P(grade above the k-th) = sigmoid(score - threshold[k])``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duewatch.llm.batches import (
    to_binary_array,
    flatten_bytes,
    select_id_and_text,
    to_list_array,
    map_texts,
    offsets_to_parent_indices,
    run_start_mask,
    splitmix64,
)
from duewatch.llm.ftrl import Example, Ftrl
from duewatch.llm.words import NON_ALPHANUMERIC_ASCII, WHITE_SPACE, split_words
from duewatch.runtime import scratch_tables, repartition_if_needed

NUM_BUCKETS = 2**22

DEFAULT_OPTIMIZER = Ftrl(
    rate=1.0, smoothing=1.0, l1=0.5, l2=0.01, epochs=6, examples_per_shard=4000
)

# Minimum G statistic for a feature to count as associated with the grade. Noise scores about 2.
MIN_ASSOCIATION = 20.0

_TOKEN_BITS = np.uint64(40)


@dataclass(frozen=True, eq=False)
class QualityModel:
    """Fitted model: ascending ``grades``, ``thresholds`` between them and sparse bucket weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    buckets: np.ndarray
    weights: np.ndarray

    def grade_chances(self, texts: pa.Array) -> np.ndarray:
        """Return predicted probabilities, with one row per text and one column per grade."""
        dense_weights = np.zeros(NUM_BUCKETS, np.float32)
        dense_weights[self.buckets] = self.weights
        buckets, offsets = extract_text_features(texts)
        scores = np.bincount(
            offsets_to_parent_indices(offsets), dense_weights[buckets], len(texts)
        )
        tail_probs = _sigmoid(scores[:, None] - self.thresholds)
        return np.diff(-tail_probs, axis=1, prepend=-1, append=0)


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_examples: int = 24_000,
    optimizer: Ftrl = DEFAULT_OPTIMIZER,
) -> QualityModel:
    """Fit a model on the full text of at most ``max_examples`` rated documents, sampled by hash.

    ``ratings`` has ``doc_id`` and a numeric ``grade`` (higher is better). Ratings with a null or no
    matching document are dropped. A document with several ratings gets the lowest, and documents
    are deduplicated by id. Features not associated with the grade get no weight.
    """
    sample = (
        ratings.select("doc_id", F.col("grade").cast("double"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.min("grade").alias("grade"))
        .join(docs.select("doc_id").distinct(), "doc_id", "semi")
        .withColumn("draw", F.xxhash64("doc_id"))
        .orderBy("draw")
        .limit(max_examples)
    )
    with scratch_tables(docs.sparkSession) as materialize:
        rated = repartition_if_needed(select_id_and_text(docs)).join(
            F.broadcast(sample), "doc_id"
        )
        featurized = map_texts(
            rated,
            lambda texts: [to_list_array(*extract_text_features(texts))],
            "buckets array<int>",
        )
        examples = materialize(
            featurized.groupBy("draw", "grade").agg(F.min("buckets").alias("buckets"))
        )
        per_grade = examples.groupBy("grade").count().toArrow().sort_by("grade")
        grades, totals = (column.to_numpy() for column in per_grade.columns)
        if len(grades) < 2:
            return QualityModel(grades, np.zeros(0), np.zeros(0, int), np.zeros(0))

        buckets, strengths = _select_informative_features(examples, grades, totals)
        # The parameter vector holds the feature weights followed by the threshold parameters.
        threshold_idx = len(buckets) + np.arange(len(grades) - 1)

        def iter_examples(shard: pa.Table) -> Iterator[Example]:
            bucket_to_feature = np.full(NUM_BUCKETS, -1, np.int32)
            bucket_to_feature[buckets] = np.arange(len(buckets))
            for doc_buckets, label in zip(
                shard["buckets"], np.searchsorted(grades, shard["grade"])
            ):
                features = bucket_to_feature[doc_buckets.values.to_numpy()]
                features = features[features >= 0]
                yield np.append(features, threshold_idx), strengths[features], label

        params = optimizer.fit(
            examples, iter_examples, ordinal_gradient, (threshold_idx[-1] + 1, 1)
        ).ravel()
    return QualityModel(
        grades,
        to_ordered_thresholds(params[threshold_idx]),
        buckets,
        params[: threshold_idx[0]] * strengths,
    )


def score_quality(
    docs: DataFrame, model: QualityModel, min_grade: float, min_probability: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``expected_grade``, ``tail_probability`` and a ``keep`` flag for each row.

    ``tail_probability`` is ``P(grade >= min_grade)``; ``keep`` needs at least ``min_probability``.
    Null text is scored as empty. A model fit on no ratings gives null scores and keeps every row.
    """

    def score_batch(texts: pa.Array) -> list:
        if not len(model.grades):
            return [pa.nulls(len(texts), pa.float64())] * 2
        probs = model.grade_chances(texts)
        return [probs @ model.grades, (probs @ (model.grades >= min_grade)).clip(0, 1)]

    schema = "expected_grade double, tail_probability double"
    keep = F.coalesce(F.col("tail_probability") >= min_probability, F.lit(True))
    return map_texts(
        repartition_if_needed(select_id_and_text(docs)), score_batch, schema
    ).withColumn("keep", keep)


def extract_text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct feature buckets of each text, concatenated, and their offsets.

    The features are the text's words, the word shapes (such as ``Ul,``) that make up at least 10%
    of it, and one indicator for every 10% of its word trigrams that repeat earlier ones.
    """
    words = split_words(texts, NON_ALPHANUMERIC_ASCII)
    rows = offsets_to_parent_indices(words.offsets)
    hashes = words.hashes()

    shapes = split_words(_word_shapes(texts), WHITE_SPACE)
    shape_rows, shape_hashes, counts = _count_hashes(
        offsets_to_parent_indices(shapes.offsets), shapes.hashes()
    )
    is_common = 10 * counts >= np.maximum(np.diff(shapes.offsets), 30)[shape_rows]

    in_same_text = rows[:-2] == rows[2:]
    trigrams = (hashes[:-2] + (hashes[1:-1] >> 8) + (hashes[2:] >> 16))[in_same_text]
    trigram_rows, _, counts = _count_hashes(rows[2:][in_same_text], trigrams)
    repeat_counts = np.bincount(trigram_rows, counts - 1, len(texts))
    repeat_tenths = 10 * repeat_counts / np.maximum(np.diff(words.offsets), 1)
    repeat_rows, repeat_levels = np.nonzero(repeat_tenths[:, None] >= np.arange(1, 10))

    rows = np.concatenate([rows, shape_rows[is_common], repeat_rows])
    hashes = np.concatenate(
        [hashes, splitmix64(shape_hashes[is_common]), splitmix64(repeat_levels)]
    )
    rows, buckets, _ = _count_hashes(rows, hashes & np.uint64(NUM_BUCKETS - 1))
    return buckets.astype(np.int32), np.searchsorted(rows, np.arange(len(texts) + 1))


def to_ordered_thresholds(params: np.ndarray) -> np.ndarray:
    """Map unconstrained parameters to ascending thresholds: the first, plus softplus increments."""
    return np.cumsum(np.append(params[:1], np.logaddexp(0, params[1:])), dtype=float)


def ordinal_gradient(weights: np.ndarray, values: np.ndarray, label: int) -> np.ndarray:
    """Return an example's negative log-likelihood gradient for weights and threshold parameters."""
    score = values @ weights[: len(values), 0]
    params = weights[len(values) :, 0]
    lower, upper = [-np.inf, *to_ordered_thresholds(params), np.inf][label : label + 2]
    # The likelihood is sigmoid(score - lower) * sigmoid(upper - score) * (1 - exp(lower - upper)).
    prob_below = _sigmoid(lower - score)
    prob_above = _sigmoid(score - upper)
    gap_term = -np.exp(lower - upper) / np.expm1(lower - upper)
    threshold_grad = np.zeros(len(params) + 2)
    threshold_grad[label : label + 2] = prob_below + gap_term, -prob_above - gap_term
    param_grad = np.cumsum(threshold_grad[-2:0:-1])[::-1] * np.append(
        1, _sigmoid(params[1:])
    )
    return np.append((prob_above - prob_below) * values, param_grad)[:, None]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _word_shapes(texts: pa.Array) -> pa.Array:
    """Collapse each run of uppercase letters, other letters or digits to ``u``, ``l`` or ``d``."""
    char_classes = np.arange(256, dtype=np.uint8)
    for first, last, char_class in ("AZu", "azl", "\x80\xffl", "09d"):
        char_classes[ord(first) : ord(last) + 1] = ord(char_class)
    data, offsets = flatten_bytes(texts)
    data = char_classes[data]
    is_run_start = run_start_mask(data)
    is_run_start[offsets[offsets < len(data)]] = True
    run_starts = np.flatnonzero(is_run_start)
    return to_binary_array(data[run_starts], np.searchsorted(run_starts, offsets)).cast(
        pa.string()
    )


def _count_hashes(
    rows: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted, distinct (row index, low hash bits) pairs and their counts."""
    hash_mask = (np.uint64(1) << _TOKEN_BITS) - np.uint64(1)
    keys = np.sort(rows.astype(np.uint64) << _TOKEN_BITS | hashes & hash_mask)
    starts = np.flatnonzero(run_start_mask(keys))
    distinct_keys = keys[starts]
    counts = np.diff(starts, append=len(keys))
    return (
        (distinct_keys >> _TOKEN_BITS).astype(np.intp),
        distinct_keys & hash_mask,
        counts,
    )


def _select_informative_features(
    examples: DataFrame, grades: np.ndarray, totals: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets associated with the grade (G-test) and their strengths, capped at 1.

    Strength is the KL divergence, in nats, of a bucket's grade distribution from the overall one.
    Using it as the feature value lets a few informative words outweigh hundreds of ordinary ones.
    """
    priors = F.map_from_arrays(
        F.lit(grades.tolist()), F.lit((totals / totals.sum()).tolist())
    )
    doc_freq = F.sum("count")
    divergence = (
        F.sum(F.col("count") * F.log(F.col("count") / priors[F.col("grade")]))
        / doc_freq
    )
    selected = (
        examples.select("grade", F.explode("buckets").alias("bucket"))
        .groupBy("bucket", "grade")
        .count()
        .groupBy("bucket")
        .agg(
            doc_freq.alias("texts"), (divergence - F.log(doc_freq)).alias("divergence")
        )
        .filter(2 * F.col("texts") * F.col("divergence") >= MIN_ASSOCIATION)
        .toArrow()
        .sort_by("bucket")
    )
    return selected["bucket"].to_numpy(), selected["divergence"].to_numpy().clip(
        0, 1
    ).astype(np.float32)
