"""Naive Python references for logic SQL cannot express: CSV/JSON rules, trees and model fitting."""

from __future__ import annotations

import csv
import io
import json
import math
import re
from decimal import Decimal

import numpy as np
import pyarrow.parquet as pq

from duewatch.functions.text import NULL_MARKERS
from duewatch.schemas import FIELDS, TEXT_FIELDS, TableSchema

INVALID = object()


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    """Read a Parquet table as a list of dicts, replacing NaN with None."""
    rows = pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    return [{k: v if v == v else None for k, v in row.items()} for row in rows]


def convert(text: str, data_type: str):
    """Cast a CSV cell or JSON string to ``data_type``, returning ``INVALID`` on failure."""
    if data_type == "string":
        return text
    if data_type == "boolean":
        return {"1": True, "true": True, "0": False, "false": False}.get(
            text.lower(), INVALID
        )
    if not re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text, re.ASCII):
        return INVALID
    if not math.isfinite(float(text)):
        return INVALID
    if data_type == "double":
        return float(text)
    value = Decimal(text)
    return int(value) if value == int(value) and -(2**63) <= value < 2**63 else INVALID


def parse_csv(content: str | None) -> tuple[list[str], list[list[str]]]:
    """Parse CSV content into a header and records."""
    buffer = io.StringIO((content or "").removeprefix("﻿"), newline="")
    header, *records = [cells for cells in csv.reader(buffer) if cells] or [[]]
    return header, records


def load_feed(files: list[dict], feed: TableSchema) -> tuple[list[dict], list[dict]]:
    """Parse a feed's files and return the loaded rows and rejected records."""
    loaded, rejected = [], []
    for file in files:
        header, records = parse_csv(file["content"])
        if file["feed"] != feed.name or set(feed.required) - set(header):
            continue
        for row_no, record in enumerate(records, 1):
            cells = {n: c for n, c in zip(header, record) if c not in NULL_MARKERS}
            parsed = {
                n: convert(c, feed.types[n])
                for n, c in cells.items()
                if n in feed.types
            }
            invalid_cols = [name for name, value in parsed.items() if value is INVALID]
            record_key = {"file_id": file["file_id"], "row_no": row_no}
            if len(record) > len(header):
                rejected.append(
                    {**record_key, "why": (feed.name, "too_many_cells", None, None)}
                )
            elif invalid_cols:
                rejected.append(
                    {
                        **record_key,
                        "why": (
                            feed.name,
                            "bad_value",
                            invalid_cols[0],
                            cells[invalid_cols[0]],
                        ),
                    }
                )
            else:
                loaded.append(
                    {**record_key, **{name: parsed.get(name) for name in feed.columns}}
                )
    return loaded, rejected


def latest_records(files: list[dict], loaded: list[dict]) -> dict[int, dict]:
    """Return the latest loaded record for each transaction ID."""
    received_at = {file["file_id"]: file["received_at"] for file in files}
    sorted_rows = sorted(
        loaded, key=lambda r: (received_at[r["file_id"]], r["file_id"], r["row_no"])
    )
    return {
        row["transaction_id"]: row
        for row in sorted_rows
        if row["transaction_id"] is not None
    }


def parse_json(body: str | None):
    """Parse a request body as strict JSON, returning ``INVALID`` on failure."""

    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        return json.loads(
            body or "", parse_float=Decimal, parse_constant=reject_constant
        )
    except ValueError:
        return INVALID


def check_request(payload) -> tuple[dict, list[tuple[str, str]]]:
    """Validate a parsed JSON payload and return its valid fields and validation errors."""
    if not isinstance(payload, dict):
        return {}, [("body", "not_an_object")]
    fields, errors = {}, []
    for name, data_type in FIELDS.types.items():
        value = payload.get(name)
        if value is None:
            errors.append((name, "null" if name in payload else "missing"))
            continue
        if data_type == "string":
            parsed = value if isinstance(value, str) else INVALID
        else:
            parsed = convert(
                str(int(value) if isinstance(value, bool) else value), data_type
            )
        if parsed is INVALID:
            errors.append((name, "wrong_type"))
        else:
            fields[name] = parsed
    return fields, errors


def logistic(x):
    return 1 / (1 + np.exp(-x))


def risk_band(probability: float, threshold: float) -> str:
    lower_bounds = {"Very High": 0.75, "High": 0.5, "Medium": threshold, "Low": 0}
    return next(
        band for band, lower_bound in lower_bounds.items() if probability >= lower_bound
    )


class StoredModel:
    """Reference model loaded directly from the ``model_bundle`` and ``model_trees`` tables."""

    def __init__(self, data_dir: str) -> None:
        (self.row,) = read_table_rows(data_dir, "model_bundle")
        self.names = self.row["feature_names"]
        trees = read_table_rows(data_dir, "model_trees")
        self.features = np.array(
            [list(map(self.names.index, t["split_features"])) for t in trees]
        )
        self.borders = np.array([tree["split_borders"] for tree in trees])
        self.leaves = np.array([tree["leaf_values"] for tree in trees])

    def unseen(self, fields: dict) -> list[str]:
        categories = {
            n: "nan" if fields[n] is None else fields[n]
            for n in TEXT_FIELDS
            if n in fields
        }
        return [
            name
            for name, value in categories.items()
            if value not in self.row[f"{name}_values"]
        ]

    def inputs(self, fields: dict) -> np.ndarray:
        encoded = {
            f"{n}_enc": self.row[f"{n}_values"].index(
                "nan" if fields[n] is None else fields[n]
            )
            for n in TEXT_FIELDS
        }
        return np.array(
            [{**fields, **encoded}[name] or 0 for name in self.names], float
        )

    def margin(self, feature_vector: np.ndarray) -> float:
        leaf_ids = (feature_vector[self.features] > self.borders) @ 2 ** np.arange(6)
        return (
            self.row["base_margin"]
            + self.leaves[np.arange(len(leaf_ids)), leaf_ids].sum()
        )

    def probability(self, feature_vector: np.ndarray) -> float:
        slope = self.row["calibration_slope"]
        intercept = self.row["calibration_intercept"]
        return float(
            logistic(slope * logistic(self.margin(feature_vector)) + intercept)
        )

    def answer(self, fields: dict) -> tuple[float, str, float]:
        """Return the risk score, risk band and rounded probability."""
        p = self.probability(self.inputs(fields))
        return (
            float(np.round(100 * p, 2)),
            risk_band(p, self.row["threshold"]),
            float(np.round(p, 4)),
        )

    def judge(self, payload) -> tuple:
        """Return a JSON payload's status, followed by its prediction or three nulls if unscored."""
        fields, errors = check_request(payload)
        if errors or self.unseen(fields):
            return "invalid" if errors else "unseen", None, None, None
        return "scored", *self.answer(fields)


def pairwise_wins(scores, labels) -> np.ndarray:
    """Return an overdue-by-non-overdue matrix: 1 where overdue scores higher, 0.5 on ties, else 0."""
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    return (np.sign(scores[labels == 1][:, None] - scores[labels == 0]) + 1) / 2


def roc_auc(scores, labels) -> float:
    return float(pairwise_wins(scores, labels).mean())


def average_precision(scores, labels) -> float:
    scores, labels = np.asarray(scores), np.asarray(labels)
    return float(
        np.mean([labels[scores >= s].mean() for s in scores[labels == 1]] or 0)
    )


def fit_logistic_newton(features, targets, l2_penalty: float = 0.0) -> np.ndarray:
    """Fit the intercept and weights minimizing total log loss + ``l2_penalty`` * |weights|^2 / 2."""
    design = np.column_stack([np.ones(len(targets)), features])
    ridge = np.diag([0] + [l2_penalty] * (design.shape[1] - 1))
    coefficients = np.zeros(design.shape[1])
    for _ in range(30):
        p = logistic(design @ coefficients)
        hessian = design.T @ (design * (p * (1 - p))[:, None]) + ridge
        coefficients -= np.linalg.solve(
            hessian, design.T @ (p - targets) + ridge @ coefficients
        )
    return coefficients


def fit_platt_scaling(
    scores, labels, use_log_odds: bool
) -> tuple[float, float, np.ndarray]:
    """Fit Platt scaling and return the slope, intercept and calibrated probabilities."""
    x, labels = np.asarray(scores), np.asarray(labels)
    if use_log_odds:
        x = np.clip(x, 1e-9, 1 - 1e-9)
        x = np.log(x / (1 - x))
    n_positive = labels.sum()
    n_negative = (1 - labels).sum()
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    intercept, slope = fit_logistic_newton(x, targets)
    return slope, intercept, logistic(slope * x + intercept)
