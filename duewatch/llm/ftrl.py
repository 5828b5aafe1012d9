"""Train sparse linear models on Spark with FTRL-Proximal (McMahan et al., 2013).

Examples are hash-partitioned into shards. In each epoch, every shard runs the online algorithm from
the broadcast state, and Spark averages the deltas (McDonald, Hall and Mann, 2010). Shard assignment
and ordering are independent of the input partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A sparse example: distinct feature indices (rows of the weight matrix), feature values, and label.
Example = tuple[np.ndarray, np.ndarray, int]

# Maps an example's weight rows, feature values and label to the loss gradient for those rows.
Gradient = Callable[[np.ndarray, np.ndarray, int], np.ndarray]


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimizer with per-coordinate learning rates.

    Each weight's learning rate is ``rate / (smoothing + norm of its past gradients)``. ``l1`` and
    ``l2`` are the elastic net penalties; ``l1`` induces sparsity by keeping weights exactly zero.
    """

    rate: float
    smoothing: float
    l1: float
    l2: float
    epochs: int
    examples_per_shard: int

    def fit(
        self,
        train_df: DataFrame,
        extract_examples: Callable[[pa.Table], Iterable[Example]],
        gradient_fn: Gradient,
        shape: tuple[int, int],
    ) -> np.ndarray:
        """Train the model and return its weights.

        ``train_df`` must be materialized and have a ``draw`` column of random 64-bit integers.
        """
        num_shards = max(1, math.ceil(train_df.count() / self.examples_per_shard))
        sharded_df = train_df.withColumn(
            "shard", F.pmod("draw", F.lit(num_shards))
        ).repartition(num_shards, "shard")
        state = np.zeros((2, *shape), np.float32)
        for _ in range(self.epochs):
            broadcast_state = train_df.sparkSession.sparkContext.broadcast(state)
            train_shard = partial(
                self._changes, broadcast_state, extract_examples, gradient_fn
            )
            deltas = (
                sharded_df.groupBy("shard")
                .applyInArrow(
                    lambda shard: train_shard(shard),
                    "cell long, pull double, norm double",
                )
                .groupBy("cell")
                .sum("pull", "norm")
                .toArrow()
            )
            broadcast_state.destroy()
            indices, *delta_sums = (column.to_numpy() for column in deltas.columns)
            state.reshape(2, -1)[:, indices] += np.array(delta_sums) / num_shards
        return self.weights(*state)

    def weights(self, z: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return the weights that minimize the cumulative linearized loss plus regularization."""
        thresholded_z = z - z.clip(-self.l1, self.l1)
        return -thresholded_z / ((self.smoothing + norms) / self.rate + self.l2)

    def update(
        self, state: np.ndarray, examples: Iterable[Example], gradient_fn: Gradient
    ) -> None:
        """Update ``state`` in place, one example at a time.

        ``state`` holds each weight's linear accumulator (``z`` in the paper) and gradient norm.
        """
        z, norms = state
        for indices, values, label in examples:
            active_z = z.take(indices, axis=0)
            active_norms = norms.take(indices, axis=0)
            weights = self.weights(active_z, active_norms)
            gradient = gradient_fn(weights, values, label)
            norms[indices] = new_norms = np.sqrt(active_norms**2 + gradient**2)
            z[indices] = (
                active_z + gradient - (new_norms - active_norms) / self.rate * weights
            )

    def _changes(
        self,
        broadcast_state: Broadcast,
        extract_examples: Callable,
        gradient_fn: Gradient,
        shard: pa.Table,
    ) -> pa.Table:
        state = broadcast_state.value.copy()
        self.update(state, extract_examples(shard.sort_by("draw")), gradient_fn)
        z_delta, norm_delta = (state - broadcast_state.value).reshape(2, -1)
        indices = np.flatnonzero((z_delta != 0) | (norm_delta != 0))
        return pa.table(
            {
                "cell": indices,
                "pull": z_delta[indices].astype(float),
                "norm": norm_delta[indices].astype(float),
            }
        )
