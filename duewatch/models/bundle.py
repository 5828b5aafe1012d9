"""A model bundled with its vocabularies, feature order, calibration and decision threshold.

A bundle is stored as two Parquet tables in one folder. ``model_trees.parquet`` has one row per tree
and ``model_bundle.parquet`` has one metadata row per bundle. Saving appends to both under a new
``bundle_id``, trees first, and loading selects the highest id. A save therefore replaces the
previous bundle atomically, and an interrupted save leaves the previous bundle active.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from duewatch.functions.arithmetic import to_model_input
from duewatch.models.logistic import Logistic, calibration_input
from duewatch.models.trees import TreeEnsemble
from duewatch.operators.encoding import ValueLists, category_code_columns
from duewatch.runtime import resolve_hadoop_path
from duewatch.schemas import TEXT_FIELDS

# Missing columns are read as null: a single ensemble needs no name, stack or member columns.
# The bundle's base_margin applies to member 0; other members use their own member_margin.
_BUNDLE_SCHEMA = (
    "bundle_id bigint, feature_names array<string>, "
    + "".join(f"{field}_values array<string>, " for field in TEXT_FIELDS)
    + "base_margin double, calibration_slope double, calibration_intercept double, "
    "threshold double, model_name string, stack_intercept double, stack_weights array<double>"
)
_TREES_SCHEMA = (
    "bundle_id bigint, member bigint, tree_no bigint, split_features array<string>, "
    "split_borders array<double>, leaf_values array<double>, member_margin double"
)


@dataclass(frozen=True)
class Classifier:
    """An uncalibrated candidate model: one ensemble, or several stacked with a combiner."""

    name: str
    ensembles: tuple[TreeEnsemble, ...]
    combiner: Logistic | None = None

    def blend(self, probabilities: Sequence[Column]) -> Column:
        """Combine the per-ensemble probabilities into a single probability."""
        return (
            self.combiner.probability(*probabilities)
            if self.combiner
            else probabilities[0]
        )

    def probability(self, inputs: Sequence[Column | str]) -> Column:
        return self.blend([ensemble.probability(inputs) for ensemble in self.ensembles])


@dataclass(frozen=True)
class ModelBundle:
    """A calibrated classifier for rows with the 22 input fields. Its id is assigned on save."""

    classifier: Classifier
    calibration: Logistic
    threshold: float
    feature_names: tuple[str, ...]
    vocabularies: ValueLists
    bundle_id: int | None = None

    def codes(self) -> dict[str, Column]:
        """Return the four encoded categorical columns by name, with null for unseen categories."""
        return category_code_columns(self.vocabularies)

    def can_score(self) -> Column:
        """Return whether all four categorical values of a row are in the model's vocabularies."""
        return sum(self.codes().values()).isNotNull()

    def inputs(self) -> list[Column]:
        """Return the ordered feature columns, with categories encoded and missing numbers as 0."""
        codes = self.codes()
        return [
            to_model_input(codes[name] if name in codes else F.col(name))
            for name in self.feature_names
        ]

    def calibrate(self, probability: Column) -> Column:
        """Calibrate a raw probability from the classifier."""
        return self.calibration.probability(
            calibration_input(self.classifier.name, probability)
        )

    def probability(self) -> Column:
        """Return the calibrated overdue probability, or null for rows with unseen categories."""
        return F.when(
            self.can_score(), self.calibrate(self.classifier.probability(self.inputs()))
        )

    def save(
        self, spark: SparkSession, folder: str, keep_id: bool = False
    ) -> ModelBundle:
        """Save this as the current bundle in ``folder`` and return it with its assigned id.

        Ids increase monotonically. ``keep_id`` preserves the existing id when copying a bundle,
        unless the folder already contains that id or a higher one.
        """
        return self.stage(spark, folder, keep_id).publish(spark, folder)

    def stage(
        self, spark: SparkSession, folder: str, keep_id: bool = False
    ) -> ModelBundle:
        """Assign an id and write the trees. The bundle cannot be loaded until it is published."""
        min_id = (self.bundle_id or 0) + (not keep_id)
        stored_trees = _read_table(spark, folder, "model_trees", _TREES_SCHEMA).select(
            "bundle_id"
        )
        stored_bundles = _read_table(
            spark, folder, "model_bundle", _BUNDLE_SCHEMA
        ).select("bundle_id")
        (last_id,) = stored_trees.union(stored_bundles).agg(F.max("bundle_id")).first()
        staged = replace(
            self, bundle_id=min_id if last_id is None else max(min_id, last_id + 1)
        )
        _append_rows(spark, folder, "model_trees", _TREES_SCHEMA, staged._tree_rows())
        return staged

    def publish(self, spark: SparkSession, folder: str) -> ModelBundle:
        """Commit a staged bundle by writing its metadata row, making it the current bundle."""
        _append_rows(spark, folder, "model_bundle", _BUNDLE_SCHEMA, [self._row()])
        return self

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, bundle_id: int | None = None
    ) -> ModelBundle:
        """Load the current bundle from ``folder``, or the version given by ``bundle_id``."""
        row = _read_bundle_row(spark, folder, bundle_id)
        if row is None:
            raise FileNotFoundError(f"No such model bundle in {folder}")
        # A bundle without a model name was written externally, and its trees have no bundle_id.
        trees = _read_table(spark, folder, "model_trees", _TREES_SCHEMA).filter(
            F.col("bundle_id").eqNullSafe(row.bundle_id if row.model_name else None)
        )
        tree_rows = sorted(
            trees.collect(), key=lambda tree: (tree.member or 0, tree.tree_no)
        )
        ensembles = tuple(
            _build_ensemble(list(group), row)
            for _, group in groupby(tree_rows, lambda t: t.member)
        )
        combiner = row.stack_weights and Logistic(
            row.stack_intercept, tuple(row.stack_weights)
        )
        return cls(
            Classifier(
                row.model_name or "stored",
                ensembles or (_build_ensemble([], row),),
                combiner,
            ),
            Logistic(row.calibration_intercept, (row.calibration_slope,)),
            row.threshold,
            tuple(row.feature_names),
            {field: row[f"{field}_values"] for field in TEXT_FIELDS},
            row.bundle_id,
        )

    def _row(self) -> dict:
        combiner = self.classifier.combiner
        return {
            "bundle_id": self.bundle_id,
            "feature_names": list(self.feature_names),
            **{
                f"{field}_values": list(self.vocabularies[field])
                for field in TEXT_FIELDS
            },
            "base_margin": self.classifier.ensembles[0].base_margin,
            "calibration_slope": self.calibration.weights[0],
            "calibration_intercept": self.calibration.intercept,
            "threshold": self.threshold,
            "model_name": self.classifier.name,
            "stack_intercept": combiner and combiner.intercept,
            "stack_weights": combiner and list(combiner.weights),
        }

    def _tree_rows(self) -> list[dict]:
        return [
            {
                "bundle_id": self.bundle_id,
                "member": member,
                "tree_no": tree_no,
                "split_features": [self.feature_names[index] for index in features],
                "split_borders": ensemble.borders[tree_no].tolist(),
                "leaf_values": ensemble.leaf_values[tree_no].tolist(),
                "member_margin": ensemble.base_margin if member else None,
            }
            for member, ensemble in enumerate(self.classifier.ensembles)
            for tree_no, features in enumerate(ensemble.features)
        ]


def _append_rows(
    spark: SparkSession, folder: str, name: str, schema: str, rows: list[dict]
) -> None:
    df = spark.createDataFrame(pa.Table.from_pylist(rows), schema)
    df.coalesce(1).write.parquet(f"{folder}/{name}.parquet", mode="append")


def _read_table(spark: SparkSession, folder: str, name: str, schema: str) -> DataFrame:
    path = f"{folder}/{name}.parquet"
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return spark.read.schema(schema).parquet(
        *([path] if fs.exists(hadoop_path) else [])
    )


def _read_bundle_row(
    spark: SparkSession, folder: str, bundle_id: int | None
) -> Row | None:
    bundles = _read_table(spark, folder, "model_bundle", _BUNDLE_SCHEMA)
    if bundle_id is not None:
        bundles = bundles.filter(F.col("bundle_id") == bundle_id)
    return bundles.orderBy(F.desc("bundle_id")).first()


def _build_ensemble(trees: Sequence[Row], bundle_row: Row) -> TreeEnsemble:
    feature_index = {name: index for index, name in enumerate(bundle_row.feature_names)}
    return TreeEnsemble(
        np.array(
            [[feature_index[name] for name in tree.split_features] for tree in trees]
        ),
        np.array([tree.split_borders for tree in trees]),
        np.array([tree.leaf_values for tree in trees]),
        trees[0].member_margin if trees and trees[0].member else bundle_row.base_margin,
    )
