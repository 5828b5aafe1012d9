"""Ensembles of symmetric (oblivious) decision trees, used by all saved and newly trained models.

All nodes at a given depth share the same split, so a row's leaf index is its split results packed
into bits. This lets a task score an Arrow batch with a few array operations per tree.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def expit(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    with np.errstate(over="ignore"):
        return 1.0 / (1.0 + np.exp(-margins))


def as_matrix(columns: Sequence[pa.Array]) -> np.ndarray:
    """Stack non-null Arrow columns into an array of shape ``(n_features, n_rows)``."""
    return np.stack([column.to_numpy() for column in columns])


@dataclass(frozen=True, eq=False)
class TreeEnsemble:
    """An ensemble of equal-depth trees, stored with one tree per row of each array.

    Bit ``j`` of a leaf index is set if input ``features[tree, j]`` exceeds ``borders[tree, j]``.
    A row's margin, the log-odds of being overdue, is ``base_margin`` plus its summed leaf values.
    """

    features: np.ndarray
    borders: np.ndarray
    leaf_values: np.ndarray
    base_margin: float = 0.0

    def leaves(self, inputs: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each tree's leaf indices for inputs of shape ``(n_features, n_rows)``."""
        for features, borders in zip(self.features.tolist(), self.borders.tolist()):
            yield leaf_index(inputs, features, borders)

    def margins(self, inputs: np.ndarray) -> np.ndarray:
        """Compute the margins for inputs of shape ``(n_features, n_rows)``."""
        margins = np.full(inputs.shape[1], self.base_margin, float)
        for values, leaves in zip(self.leaf_values, self.leaves(inputs)):
            margins += values.take(leaves)
        return margins

    def probability(self, inputs: Sequence[Column | str]) -> Column:
        """Return the uncalibrated probability. The input columns must not contain nulls."""

        @F.arrow_udf("double")
        def tree_probability(*columns: pa.Array) -> pa.Array:
            return pa.array(expit(self.margins(as_matrix(columns))))

        return tree_probability(*inputs)


def leaf_index(
    inputs: np.ndarray, features: Sequence[int], borders: Sequence[float]
) -> np.ndarray:
    """Compute leaf indices, with bit ``j`` set if input ``features[j]`` exceeds ``borders[j]``."""
    index = np.zeros(inputs.shape[1], np.uint8 if len(features) <= 8 else np.uint16)
    for feature, border in zip(reversed(features), reversed(borders)):
        index += index
        index += (inputs[feature] > border).view(np.uint8)
    return index


def probability_by_route(
    ensembles: Mapping[int, TreeEnsemble], route: Column, inputs: Sequence[Column | str]
) -> Column:
    """Return each row's probability from the ensemble keyed by ``route``; null if there is none."""

    @F.arrow_udf("double")
    def tree_probability(*columns: pa.Array) -> pa.Array:
        routes = columns[0].to_numpy(zero_copy_only=False)
        matrix = as_matrix(columns[1:])
        probabilities = np.full(len(routes), np.nan)
        for key, ensemble in ensembles.items():
            if (mask := routes == key).any():
                probabilities[mask] = expit(
                    ensemble.margins(matrix.compress(mask, axis=1))
                )
        return pa.array(probabilities, mask=np.isnan(probabilities))

    return tree_probability(route, *inputs)
