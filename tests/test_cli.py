"""Tests for the CLI: listing and running queries, and reporting input errors."""

import pandas as pd
import pytest

from duewatch.cli import main
from duewatch.queries import all_queries
from tests.brute_force import StoredModel
from tests.rows import TRANSACTION, write_csv


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    help_text = "".join(capsys.readouterr().out.split())
    for query in all_queries():
        assert (
            query.__name__ + "".join(query.__doc__.splitlines()[0].split()) in help_text
        )


def test_query_result_is_printed_and_saved_but_not_overwritten(
    spark, small_data, output, capsys
):
    command = ["query", "confusion_matrix", "--data", small_data, "--output", output]
    main(command)
    assert "case_count" in capsys.readouterr().out
    assert len(pd.read_parquet(f"{output}/confusion_matrix")) == 12
    with pytest.raises(SystemExit, match="already exists"):
        main(command)


def test_score_table_writes_csv_and_preserves_extra_columns(
    spark, small_data, tmp_path
):
    write_csv(tmp_path / "new.csv", {**TRANSACTION, "note": 'a,"b"', "qty_gap": "NA"})
    args = [
        "--input",
        str(tmp_path / "new.csv"),
        "--model",
        small_data,
        "--output",
        str(tmp_path),
    ]
    main(["score-table", *args])
    parts = map(pd.read_csv, tmp_path.glob("scored_transactions/*.csv"))
    (row,) = [row for part in parts for row in part.itertuples()]
    score, band, _ = StoredModel(small_data).answer({**TRANSACTION, "qty_gap": None})
    assert (row.note, row.risk_score, row.risk_band) == ('a,"b"', score, band)


def test_error_identifies_missing_table_or_model(spark, tmp_path):
    with pytest.raises(SystemExit, match="financial_tracking.parquet"):
        main(["query", "labelled_sales", "--data", str(tmp_path)])
    with pytest.raises(SystemExit, match="No such model bundle"):
        main(["score-one", "--model", str(tmp_path), "{}"])
