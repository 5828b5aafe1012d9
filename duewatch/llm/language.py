"""Language identification by sparse multinomial logistic regression on character n-grams.

Each text is an L2-normalised TF-IDF vector of hashed n-grams. The classifier is trained with
follow-the-regularised-leader (FTRL) and an elastic net penalty. Its probabilities are calibrated by
temperature scaling on a held-out set (Guo et al., 2017).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duewatch.llm.batches import (
    clean_text,
    to_code_points,
    to_list_array,
    map_texts,
    run_start_mask,
    make_text_udf,
    slice_text_batches,
)
from duewatch.llm.ftrl import Example, Ftrl
from duewatch.runtime import Store, scratch_tables, repartition_if_needed

UNDETERMINED_LANGUAGE = "und"

DEFAULT_OPTIMIZER = Ftrl(
    rate=0.5, smoothing=0.01, l1=0.005, l2=0.001, epochs=3, examples_per_shard=1000
)

# Every Nth example is held out for calibration.
_CALIBRATION_FOLDS = 5
_TEMPERATURES = np.geomspace(1 / 16, 16, 161)

_LETTER_PATTERN = r"\p{L}"


@dataclass(frozen=True)
class CharacterNgrams:
    """N-grams of 1 to ``longest`` characters, hashed into ``2 ** bits`` buckets.

    Texts are lower-cased and space-padded, and runs of ASCII non-letters collapse to one space.
    """

    longest: int = 4
    bits: int = 18

    def counts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return buckets, counts and offsets in CSR layout. Every text has at least one bucket."""
        code_points, offsets = to_code_points(pc.utf8_lower(texts), " ")
        is_letter = (code_points - np.uint32(ord("a")) < 26) | (code_points > 0x7F)
        keep_mask = is_letter | np.roll(is_letter, 1)
        keep_mask[offsets[:-1]] = True
        # Pack the text index into the bits above the bucket so one sort covers the whole batch.
        key_type = np.uint32 if len(texts) + 1 << self.bits <= 2**32 else np.uint64
        base_keys = np.arange(len(texts) + 1, dtype=key_type) << self.bits
        prefixes = np.repeat(
            base_keys[:-1], np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64)
        )
        code_points = (code_points * is_letter)[keep_mask]

        hashes = np.ones(len(code_points), np.uint32)
        keys = []
        for shift in range(self.longest):
            last_chars = code_points[shift:]
            hashes = hashes[: len(last_chars)]
            hashes = (hashes ^ hashes >> 15 ^ last_chars << 1) * np.uint32(0x9E3779B1)
            prefix = prefixes[: len(last_chars)]
            keys.append((prefix | hashes >> 32 - self.bits)[prefix == prefixes[shift:]])
        keys = np.concatenate(keys)
        keys.sort()
        starts = np.flatnonzero(run_start_mask(keys))
        unique_keys = keys[starts]
        counts = np.diff(starts, append=len(keys))
        buckets = (unique_keys & 2**self.bits - 1).astype(np.intp)
        return buckets, counts, np.searchsorted(unique_keys, base_keys)

    def vectors(
        self, texts: pa.Array, idf: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Like :meth:`counts`, but with L2-normalised sublinear TF-IDF weights as the values."""
        buckets, counts, offsets = self.counts(texts)
        values = (1 + np.log(counts, dtype=np.float32)) * idf[buckets]
        norms = np.sqrt(np.add.reduceat(values**2, offsets[:-1]))
        return buckets, values / np.repeat(norms, np.diff(offsets)), offsets


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A fitted classifier. ``weights`` has a row per language and a column per bucket."""

    languages: list[str]
    ngrams: CharacterNgrams
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, texts: pa.Array) -> np.ndarray:
        """Return uncalibrated logits of shape ``(n_texts, n_languages)``."""
        buckets, values, offsets = self.ngrams.vectors(texts, self.idf)
        scores = [
            np.add.reduceat(row[buckets] * values, offsets[:-1]) for row in self.weights
        ]
        return np.column_stack(scores).astype(float)

    def predict(self, text_col: str = "text") -> Column:
        """Return a struct column with the most likely ``lang`` and its probability, ``score``.

        The result is ``und`` with score 0 if the text is null or has no letters, or if the model
        had no training data. Ties resolve to the first language in sorted order.
        """
        if not self.languages:
            return F.struct(
                F.lit(UNDETERMINED_LANGUAGE).alias("lang"), F.lit(0.0).alias("score")
            )

        def predict_batch(texts: pa.Array) -> pa.Array:
            probs = _softmax(self.logits(texts) / self.temperature)
            has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN)
            top_lang = pa.array(self.languages).take(probs.argmax(axis=1))
            lang = pc.if_else(has_letter, top_lang, UNDETERMINED_LANGUAGE)
            score = pc.if_else(has_letter, probs.max(axis=1), 0.0)
            return pa.StructArray.from_arrays([lang, score], ["lang", "score"])

        return make_text_udf(predict_batch, "struct<lang: string, score: double>")(
            clean_text(text_col)
        )


def fit_language_model(
    labelled: DataFrame,
    examples_per_language: int = 2000,
    ngrams: CharacterNgrams = CharacterNgrams(),
    training: Ftrl = DEFAULT_OPTIMIZER,
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, skipping rows with a null in either or no letters.

    Document frequencies are counted over all valid rows. The classifier and its temperature are
    fitted on a hash-based sample of at most ``examples_per_language`` distinct, untruncated texts.
    """
    rows = labelled.select("lang", clean_text().alias("text"))
    rows = rows.filter(F.col("lang").isNotNull() & F.col("text").rlike(_LETTER_PATTERN))
    with scratch_tables(labelled.sparkSession) as store:
        sample = store(_sample_per_language(rows, examples_per_language, store))
        languages = sorted(
            row.lang for row in sample.select("lang").distinct().collect()
        )
        idf = _inverse_document_frequencies(rows, ngrams)
        if not languages:
            return LanguageModel([], ngrams, idf, np.zeros((0, len(idf))))

        def featurize(shard: pa.Table) -> Iterator[Example]:
            for batch in slice_text_batches(shard.to_batches()):
                buckets, values, offsets = ngrams.vectors(batch["text"], idf)
                for (start, stop), lang in zip(
                    pairwise(offsets), batch["lang"].to_pylist()
                ):
                    yield buckets[start:stop], values[start:stop], languages.index(lang)

        is_holdout = F.col("rank") % _CALIBRATION_FOLDS == 0
        shape = len(idf), len(languages)
        weights = training.fit(
            sample.filter(~is_holdout), featurize, log_loss_gradient, shape
        )
        model = LanguageModel(languages, ngrams, idf, np.ascontiguousarray(weights.T))
        return replace(
            model, temperature=_fit_temperature(model, sample.filter(is_holdout))
        )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` per row; see :meth:`LanguageModel.predict`."""
    predictions = repartition_if_needed(docs.select("doc_id", "text")).withColumn(
        "answer", model.predict()
    )
    return predictions.select(
        "doc_id", F.col("answer.lang").alias("lang_pred"), "answer.score"
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows, unchanged, whose language is identified with at least ``min_score``."""
    prediction = model.predict()
    return repartition_if_needed(docs).filter(
        (prediction.lang != UNDETERMINED_LANGUAGE) & (prediction.score >= min_score)
    )


def log_loss_gradient(
    weights: np.ndarray, values: np.ndarray, label: int
) -> np.ndarray:
    """Return one example's multinomial log loss gradient, shaped ``(n_features, n_languages)``."""
    errors = _softmax(values @ weights)
    errors[label] -= 1
    return np.outer(values, errors)


def find_best_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search for the temperature that minimises log loss, or return 1 for empty input.

    Targets are Laplace-smoothed to avoid overconfidence when every example is classified correctly.
    """
    n_examples, n_classes = logits.shape
    if not n_examples:
        return 1.0
    targets = (n_examples * np.eye(n_classes)[labels] + 1) / (n_examples + n_classes)
    shifted_logits = logits - logits.max(axis=1, keepdims=True)

    def loss(temperature: float) -> float:
        scaled = shifted_logits / temperature
        return np.log(np.exp(scaled).sum(axis=1)).sum() - (targets * scaled).sum()

    return float(min(_TEMPERATURES, key=loss))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _sample_per_language(rows: DataFrame, sample_size: int, store: Store) -> DataFrame:
    """Sample the distinct texts with the lowest hash (``draw``) per language, adding ``rank``."""
    hashed = rows.withColumn("draw", F.xxhash64("lang", "text"))
    hashes = store(hashed.select("lang", "draw").distinct())
    # Hashes are uniform, so pre-filter on expected rank to keep each window partition small.
    expected_rank = (F.col("draw") / 2.0**64 + 0.5) * F.col("count")
    sampled_keys = (
        hashes.join(F.broadcast(hashes.groupBy("lang").count()), "lang")
        .filter(expected_rank <= 1.5 * sample_size + 50)
        .select("lang", "draw")
        .withColumn(
            "rank", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .filter(F.col("rank") <= sample_size)
    )
    return hashed.join(F.broadcast(sampled_keys), ["lang", "draw"]).distinct()


def _inverse_document_frequencies(
    rows: DataFrame, ngrams: CharacterNgrams
) -> np.ndarray:
    n_buckets = 2**ngrams.bits

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra element after the last bucket holds the total document count.
        doc_freq = np.zeros(n_buckets + 1, np.int64)
        for batch in slice_text_batches(batches):
            doc_freq += np.bincount(
                ngrams.counts(batch["text"])[0], minlength=n_buckets + 1
            )
            doc_freq[n_buckets] += len(batch)
        nonzero = np.flatnonzero(doc_freq)
        yield pa.record_batch({"bucket": nonzero, "documents": doc_freq[nonzero]})

    partial_counts = repartition_if_needed(rows.select("text")).mapInArrow(
        count_documents, "bucket long, documents long"
    )
    buckets, totals = (
        partial_counts.groupBy("bucket").sum("documents").toArrow().columns
    )
    doc_freq = np.bincount(
        buckets.to_numpy(), totals.to_numpy(), minlength=n_buckets + 1
    )
    return (1 + np.log((1 + doc_freq[n_buckets]) / (1 + doc_freq[:n_buckets]))).astype(
        np.float32
    )


def _fit_temperature(model: LanguageModel, examples: DataFrame) -> float:
    def compute_logits(texts: pa.Array) -> list[pa.Array]:
        logits = model.logits(texts)
        return [
            to_list_array(
                logits.ravel(), np.arange(0, logits.size + 1, logits.shape[1])
            )
        ]

    scored = map_texts(
        examples.select("lang", "text"), compute_logits, "logits array<double>"
    ).toArrow()
    logits = (
        pc.list_flatten(scored["logits"]).to_numpy().reshape(-1, len(model.languages))
    )
    labels = pc.index_in(scored["lang"], pa.array(model.languages))
    return find_best_temperature(logits, labels.to_numpy())
