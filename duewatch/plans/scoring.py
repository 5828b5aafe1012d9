"""Batch scoring with a saved model, from tables, CSV files, request logs or raw postings.

Unscorable inputs are written to ``<output>/quarantine`` with a reason and do not block valid ones.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.functions.arithmetic import replace_nan_with_null
from duewatch.models.bundle import ModelBundle
from duewatch.models.scoring import (
    PREDICTION_COLUMNS,
    is_scored,
    unseen_value_errors,
    with_predictions,
    with_scores,
    with_status,
)
from duewatch.operators.encoding import find_unseen_values
from duewatch.operators.feature_table import (
    PaymentHistory,
    enrich_sales,
    prepare_inputs,
)
from duewatch.plans.ingest import load_both_feeds, with_exported_orders
from duewatch.runtime import materialize, create_small_df, repartition_if_needed
from duewatch.schemas import FIELDS, TEXT_FIELDS, require_columns
from duewatch.sources.csv_exports import SCORING_FEED, Exports
from duewatch.sources.requests import parse_batches, parse_requests
from duewatch.sources.sinks import overwrite_csv, build_quarantine_tables, write_tables


class UnscorableError(ValueError):
    """Raised in strict scoring if a transaction is malformed or has an unseen categorical value."""


def filter_scorable_transactions(
    transactions: DataFrame, bundle: ModelBundle, output_dir: str | None = None
) -> DataFrame:
    """Return transactions with known categorical values and quarantine the rest in ``output_dir``.

    Without ``output_dir``, validation is strict: any unseen value raises :class:`UnscorableError`.
    """
    require_columns((transactions, FIELDS))
    if output_dir is not None:
        unscorable_df = transactions.filter(~bundle.can_score())
        rejected_df = unscorable_df.withColumn("faults", unseen_value_errors(bundle))
        write_tables(output_dir, **build_quarantine_tables(transactions=rejected_df))
    elif unseen := find_unseen_values(transactions, bundle.vocabularies).first():
        raise UnscorableError(
            f"The model has not seen the {unseen.field} {unseen.field_value!r}"
        )
    return replace_nan_with_null(transactions.filter(bundle.can_score()))


def score_transactions(
    transactions: DataFrame, bundle: ModelBundle, output_dir: str | None = None
) -> DataFrame:
    """Score the rows returned by :func:`filter_scorable_transactions`.

    Adds the four encoded categorical columns, ``risk_score`` and ``risk_band``.
    """
    return _encode_and_score(
        filter_scorable_transactions(transactions, bundle, output_dir), bundle
    )


def _encode_and_score(transactions: DataFrame, bundle: ModelBundle) -> DataFrame:
    return with_scores(
        repartition_if_needed(transactions).withColumns(bundle.codes()), bundle
    )


def score_records(records: DataFrame, bundle: ModelBundle) -> DataFrame:
    """Add a prediction to each typed record, or its first ``unseen_field`` if it is unscorable.

    Missing numeric values are treated as 0.
    """
    require_columns((records, FIELDS))
    validated_df = records.withColumn(
        "unseen_field", F.get(unseen_value_errors(bundle), 0).field
    )
    return with_predictions(validated_df, bundle, only=F.isnull("unseen_field"))


def score_one(
    spark: SparkSession, transaction: Mapping[str, Any], bundle: ModelBundle
) -> dict[str, Any]:
    """Score one record, such as a dict or a pandas row, with the same result as batch scoring.

    Numeric values may be missing or of any type convertible to float. An absent field or an unseen
    categorical value raises :class:`UnscorableError`.
    """
    if missing_fields := [name for name in FIELDS.columns if name not in transaction]:
        raise UnscorableError(f"The transaction lacks {', '.join(missing_fields)}")

    def cast_field(name: str) -> str | float | None:
        value = transaction[name]
        try:
            return (
                None
                if pd.isna(value)
                else str(value) if name in TEXT_FIELDS else float(value)
            )
        except (TypeError, ValueError) as error:
            raise UnscorableError(f"The {name} {value!r} is no number") from error

    values = {name: cast_field(name) for name in FIELDS.columns}
    schema = ", ".join(
        f"{name} {'string' if name in TEXT_FIELDS else 'double'}" for name in values
    )
    prediction = score_records(
        create_small_df(spark, [list(values.values())], schema), bundle
    ).first()
    if field := prediction.unseen_field:
        raise UnscorableError(f"The model has not seen the {field} {values[field]!r}")
    return {name: prediction[name] for name in (*PREDICTION_COLUMNS, "threshold_used")}


def score_files(
    spark: SparkSession, source: DataFrame | str, bundle: ModelBundle, output_dir: str
) -> DataFrame:
    """Score a table or directory of CSV files, writing ``<output_dir>/scored_transactions`` as CSV.

    The entire file is rejected if its header or any of its records is invalid.
    """
    exports = Exports.load(spark, source, SCORING_FEED)
    unseen_error = F.concat(
        F.lit("unseen in "), F.get(unseen_value_errors(bundle), 0).field
    )
    parse_error = F.concat_ws(" in ", "fault.reason", "fault.column_name")
    error = F.when(F.isnotnull("fault"), parse_error).otherwise(unseen_error)
    first_error = F.min_by(F.format_string("record %d: %s", "row_no", error), "row_no")
    invalid_files_df = materialize(
        exports.records.filter(error.isNotNull())
        .groupBy(*exports.refused_files.drop("reason").columns)
        .agg(first_error.alias("reason"))
    )
    write_tables(
        output_dir,
        **build_quarantine_tables(
            scoring_files=exports.refused_files.unionByName(invalid_files_df)
        ),
    )
    valid_df = exports.rows.join(invalid_files_df, "file_id", "left_anti").drop(
        "feed", "received_at"
    )
    return overwrite_csv(
        _encode_and_score(valid_df, bundle), output_dir, "scored_transactions"
    )


def score_requests(
    requests: DataFrame, bundle: ModelBundle, output_dir: str
) -> DataFrame:
    """Score every valid logged request. Redelivered requests are not deduplicated."""
    predictions_df = with_predictions(
        with_status(parse_requests(repartition_if_needed(requests)), bundle), bundle
    )
    response_columns = [*PREDICTION_COLUMNS, "threshold_used"]
    results_df = materialize(
        predictions_df.withColumn("body", F.when(~is_scored(), F.col("body"))).select(
            *requests.columns, "status", "faults", *response_columns
        )
    )
    write_tables(
        output_dir,
        **build_quarantine_tables(
            requests=results_df.filter(~is_scored()).drop(*response_columns)
        ),
    )
    return results_df.filter(is_scored()).select("request_id", *response_columns)


def score_batches(
    batches: DataFrame, bundle: ModelBundle, output_dir: str
) -> DataFrame:
    """Score each element of the logged batches, rejecting a whole batch if any element is invalid.

    Rows with the same ``batch_id`` must be redeliveries of one batch.
    """
    predictions_df = with_predictions(
        with_status(parse_batches(batches), bundle), bundle
    )
    elements_df = materialize(
        predictions_df.select("batch_id", "index", *PREDICTION_COLUMNS, "faults")
    )
    # collect_set is bounded regardless of batch size: at most one error per field and reason.
    rejected_df = materialize(
        elements_df.select("batch_id", "index", F.explode("faults").alias("fault"))
        .groupBy("batch_id")
        .agg(
            F.min("index").alias("first_faulty_index"),
            F.sort_array(F.collect_set("fault")).alias("faults"),
        )
    )
    write_tables(
        output_dir,
        **build_quarantine_tables(batches=batches.join(rejected_df, "batch_id")),
    )
    return elements_df.drop("faults").join(rejected_df, "batch_id", "left_anti")


def score_ledger(
    ledger: DataFrame, orders: DataFrame, history: PaymentHistory, bundle: ModelBundle
) -> DataFrame:
    """Derive the 22 features for sales in a raw ledger, and add ``risk_score`` and ``risk_band``.

    Learned features come only from ``history``, so the ledger's own payment outcomes never leak
    into the model. Sales with unseen categorical values are kept, with a null score and band.
    """
    return with_scores(enrich_sales(*prepare_inputs(ledger, orders), history), bundle)


def score_ledger_exports(
    files: DataFrame,
    orders: DataFrame,
    history: PaymentHistory,
    bundle: ModelBundle,
    output_dir: str,
) -> DataFrame:
    """Apply :func:`score_ledger` to ledger exports and write the ``scored_sales`` table.

    Matching orders may come from the stored ``orders`` or from order exports.
    """
    postings, new_orders = load_both_feeds(files)
    scored_df = score_ledger(
        postings.rows, with_exported_orders(orders, new_orders), history, bundle
    )
    quarantine_tables = build_quarantine_tables(
        **postings.set_aside(), **new_orders.set_aside()
    )
    return write_tables(output_dir, scored_sales=scored_df, **quarantine_tables)[0]
