"""Tests for table I/O: CSV round trips, validation, safe overwrites and shared scratch storage."""

import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from duewatch.runtime import (
    materialize,
    scratch_tables,
    get_shared_dir,
    create_small_df,
)
from duewatch.schemas import LEDGER
from duewatch.sources.sinks import overwrite_csv
from duewatch.sources.tables import read_csv_table
from tests.comparison import assert_same_rows
from tests.odd_tables import EDGE_CASE_REMARKS, EDGE_CASE_TEXTS
from tests.rows import POSTING, write_csv


def make_key_text_df(spark, rows):
    return create_small_df(spark, rows, "key bigint, text string")


def test_csv_round_trip_preserves_text(spark, output):
    rows = list(enumerate([*EDGE_CASE_REMARKS, *EDGE_CASE_TEXTS, None]))
    overwrite_csv(make_key_text_df(spark, [(99, "earlier")]), output, "notes")
    assert_same_rows(
        overwrite_csv(make_key_text_df(spark, rows), output, "notes"), rows
    )


def test_csv_writer_does_not_overwrite_unrelated_files(spark, tmp_path):
    write_csv(tmp_path / "notes/precious.csv", POSTING)
    with pytest.raises(FileExistsError, match="precious.csv"):
        overwrite_csv(make_key_text_df(spark, [(1, "a")]), str(tmp_path), "notes")
    assert (tmp_path / "notes/precious.csv").exists()


def test_csv_reader_resolves_columns_by_name_and_rejects_invalid_values(
    spark, tmp_path
):
    overrides = {
        "depot": "X",
        "quantity": "12.0",
        "days_to_payment": "NA",
        "reference_id": "100.0",
    }
    write_csv(
        tmp_path / "good.csv",
        dict(reversed({**POSTING, **overrides, "sku_id": "A-1"}.items())),
    )
    write_csv(tmp_path / "bad.csv", {**POSTING, "unit_cost": "ten"})

    row = read_csv_table(spark, str(tmp_path / "good.csv"), LEDGER).first()
    assert (row.depot, row.quantity, row.days_to_payment) == ("X", 12, None)
    assert (row.reference_id, row.sku_id) == ("100", "A-1")
    with pytest.raises(Exception, match="Bad value in ledger column unit_cost: ten"):
        read_csv_table(spark, str(tmp_path / "bad.csv"), LEDGER).collect()


def test_csv_reader_rejects_extra_fields_mismatched_headers_and_empty_files(
    spark, tmp_path
):
    def write_and_read(**files):
        for name, text in files.items():
            (tmp_path / f"{name}.csv").write_text(text)
        return read_csv_table(spark, str(tmp_path), LEDGER).collect()

    rows = write_and_read(first="a,b\n1,x\n2\n", second="b,a\ny,3\n")
    assert sorted(rows) == [("1", "x"), ("2", None), ("3", "y")]
    with pytest.raises(Exception, match="Record 1 of .*second.csv has too many cells"):
        write_and_read(second="a,b\n1,x,EXTRA\n")
    with pytest.raises(ValueError, match="second.csv has other columns"):
        write_and_read(second="a,c\n1,x\n")
    with pytest.raises(ValueError, match="empty or hidden files: .*second.csv"):
        write_and_read(second="")


@pytest.mark.parametrize("split_size", ["4k", "128m"])
def test_csv_parsing_is_independent_of_input_split_size(
    spark, settings, tmp_path, split_size
):
    remarks = [
        "x\r\ny",
        'a,"b"\nc',
        "\n\n",
        '"',
        " padded ",
        "back\\",
        '1,"x"\n' * 1500,
        None,
    ] * 8
    path = tmp_path / "in" / "notes [1].csv"
    write_csv(
        path, *[{"note no.": n, "remarks": text} for n, text in enumerate(remarks)]
    )
    path.write_bytes(path.read_bytes().replace(b"\r\n", b'\r\n\r\n-1,4" tin\r\n', 1))
    settings({"spark.sql.files.maxPartitionBytes": split_size})

    df = read_csv_table(spark, str(path.parent), LEDGER)

    assert_same_rows(
        df, [(str(n), text) for n, text in enumerate(['4" tin', *remarks], -1)]
    )
    assert (df.select(F.spark_partition_id()).distinct().count() > 2) == (
        split_size == "4k"
    )


def test_scratch_tables_are_written_to_shared_dir(spark):
    assert all(
        get_shared_dir(spark) in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with scratch_tables(spark) as write_scratch_table:
        file = Path(
            write_scratch_table(spark.range(3)).inputFiles()[0].removeprefix("file:")
        )
        assert file.exists()
    assert not file.exists()


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
