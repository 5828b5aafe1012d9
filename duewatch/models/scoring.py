"""Score tables and parsed requests with a model bundle. Nothing here shuffles or triggers a job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duewatch.functions.arithmetic import round_half_even
from duewatch.functions.payment import risk_band, risk_score
from duewatch.models.bundle import ModelBundle
from duewatch.schemas import ENCODED_COLUMNS, FIELDS, require_columns
from duewatch.sources.requests import fault, fault_list, is_faultless

PREDICTION_COLUMNS = ("risk_score", "risk_band", "overdue_probability")

SCORED = "scored"


def with_scores(df: DataFrame, bundle: ModelBundle, rounded: bool = True) -> DataFrame:
    """Add ``risk_score`` and ``risk_band`` from the 22 input fields; null for unseen categories."""
    require_columns((df, FIELDS))
    probability = F.col("_probability")
    return (
        df.withColumn("_probability", bundle.probability())
        .withColumns(
            {
                "risk_score": risk_score(probability, rounded),
                "risk_band": risk_band(probability, bundle.threshold),
            }
        )
        .drop("_probability")
    )


def unseen_value_errors(bundle: ModelBundle, skip_nulls: bool = False) -> Column:
    """Build a ``faults`` array with one error per categorical field that has an unseen value."""
    codes = bundle.codes()
    unseen = {
        field: codes[encoded_col].isNull()
        for field, encoded_col in ENCODED_COLUMNS.items()
    }
    if skip_nulls:
        unseen = {field: F.isnotnull(field) & unseen[field] for field in unseen}
    return fault_list(F.when(unseen[field], fault(field, "unseen")) for field in unseen)


def with_status(requests: DataFrame, bundle: ModelBundle) -> DataFrame:
    """Add ``status`` to parsed requests and append unseen-category errors to their ``faults``.

    The status is 'invalid' if the request fails schema validation, otherwise 'unseen' or 'scored'.
    """
    status = F.when(~is_faultless(), "invalid").when(F.size("_unseen") > 0, "unseen")
    return (
        requests.withColumn("_unseen", unseen_value_errors(bundle, skip_nulls=True))
        .withColumns(
            {
                "status": status.otherwise(SCORED),
                "faults": F.concat("faults", "_unseen"),
            }
        )
        .drop("_unseen")
    )


def is_scored() -> Column:
    """Return whether a request's ``status`` is 'scored', meaning it receives a prediction."""
    return F.col("status") == SCORED


def with_predictions(
    df: DataFrame, bundle: ModelBundle, only: Column | None = None
) -> DataFrame:
    """Add the prediction columns, ``threshold_used`` and the unrounded ``probability``.

    All are null unless the row matches the ``only`` predicate, which defaults to :func:`is_scored`.
    """
    probability = F.col("probability")
    only = is_scored() if only is None else only
    return df.withColumn("probability", F.when(only, bundle.probability())).withColumns(
        {
            "risk_score": risk_score(probability),
            "risk_band": risk_band(probability, bundle.threshold),
            "overdue_probability": round_half_even(probability, 4),
            "threshold_used": F.when(only, round_half_even(F.lit(bundle.threshold), 3)),
        }
    )
