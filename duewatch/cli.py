"""The command line: train a model, score sales with it, and run the ready-made queries."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from duewatch.models.bundle import ModelBundle
from duewatch.operators.feature_table import PaymentHistory
from duewatch.plans import ingest, scoring, training
from duewatch.queries import all_queries
from duewatch.runtime import build_session
from duewatch.schemas import FIELDS, REQUESTS, SchemaError
from duewatch.settings import DEFAULTS
from duewatch.sources.csv_exports import FEEDS
from duewatch.sources.sinks import overwrite_csv, write_table
from duewatch.sources.tables import read_csv_table
from duewatch.streaming.jobs import Arrivals
from duewatch.streaming.scoring import answer_arriving_requests


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Faults in the input end it with a message rather than a traceback."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("duewatch").setLevel(logging.INFO)
    try:
        args.run(build_session(args.master, dict(args.conf)), args)
    except (
        SchemaError,
        scoring.UnscorableError,
        FileNotFoundError,
        FileExistsError,
    ) as error:
        raise SystemExit(f"duewatch: {error}") from error
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "PATH_ALREADY_EXISTS"):
            raise
        raise SystemExit(f"duewatch: {error}") from error


def _resolve_source(spark: SparkSession, path: str) -> DataFrame | str:
    return spark.read.parquet(path) if path.rstrip("/").endswith(".parquet") else path


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    settings = replace(
        DEFAULTS,
        subsampled=replace(DEFAULTS.subsampled, rounds=args.rounds),
        balanced=replace(DEFAULTS.balanced, rounds=args.rounds),
    )
    ledger = _resolve_source(spark, args.ledger)
    orders = _resolve_source(spark, args.orders)
    run = training.train(spark, ledger, orders, args.output, settings)
    for name, report in run.reports.items():
        print(name)
        report.orderBy(*report.columns[:2]).show(truncate=False)


def _score_ledger(spark: SparkSession, args: argparse.Namespace) -> None:
    bundle = ModelBundle.load(spark, f"{args.training}/model")
    history = PaymentHistory.load(
        spark, training.get_history_path(args.training, bundle.bundle_id)
    )
    inputs = training.read_inputs(
        spark, _resolve_source(spark, args.ledger), _resolve_source(spark, args.orders)
    )
    scored = scoring.score_ledger(*inputs, history, bundle)
    print(write_table(scored, args.output, "scored_sales").count(), "rows scored")


def _score_table(spark: SparkSession, args: argparse.Namespace) -> None:
    source = _resolve_source(spark, args.input)
    bundle = ModelBundle.load(spark, args.model)
    is_csv = isinstance(source, str)
    transactions = read_csv_table(spark, source, FIELDS) if is_csv else source
    scored = scoring.score_transactions(
        transactions, bundle, None if args.strict else args.output
    )
    write = overwrite_csv if is_csv else write_table
    print(write(scored, args.output, "scored_transactions").count(), "rows scored")


def _score_csv(spark: SparkSession, args: argparse.Namespace) -> None:
    bundle = ModelBundle.load(spark, args.model)
    print(
        scoring.score_files(spark, args.input, bundle, args.output).count(),
        "rows scored",
    )


def _score_one(spark: SparkSession, args: argparse.Namespace) -> None:
    bundle = ModelBundle.load(spark, args.model)
    print(json.dumps(scoring.score_one(spark, args.transaction, bundle)))


def _score_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    requests = Arrivals(spark, args.input, REQUESTS).stream()
    bundle = ModelBundle.load(spark, args.model)
    job = answer_arriving_requests(requests, bundle, args.output, args.interval)
    print(job.result().count(), "requests handled so far")


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    print(
        ingest.load_feed(spark, args.input, FEEDS[args.feed], args.output).count(),
        "rows loaded",
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    result = args.query(spark, args.data)
    if args.output:
        result = write_table(result, args.output, args.query.__name__)
    result.show(truncate=40)


def _setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="duewatch", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        help="a Spark setting as key=value",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        name: str, run: Callable, purpose: str, **paths: str
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(name, help=purpose, description=purpose)
        subparser.set_defaults(run=run)
        for option, meaning in paths.items():
            subparser.add_argument(f"--{option}", required=True, help=meaning)
        return subparser

    table = "headed CSV, or a path ending in .parquet"
    model = {"model": "the folder of a saved bundle"}
    output = {"output": "the folder for results and quarantined rows"}

    train = command(
        "train", _train, "train and save a model", ledger=table, orders=table, **output
    )
    train.add_argument(
        "--rounds", type=int, default=DEFAULTS.balanced.rounds, help="trees to grow"
    )

    paths = {
        "ledger": table,
        "orders": table,
        "training": "the output folder of train",
        **output,
    }
    command(
        "score-ledger",
        _score_ledger,
        "score raw postings, deriving their features",
        **paths,
    )

    paths = {
        "input": f"the 22 fields and any other columns, as {table}",
        **model,
        **output,
    }
    score_table = command(
        "score-table", _score_table, "score one prepared table", **paths
    )
    score_table.add_argument(
        "--strict", action="store_true", help="fail on any unseen text"
    )

    paths = {
        "input": "a folder of CSV files with the 22 fields in any order",
        **model,
        **output,
    }
    command(
        "score-csv", _score_csv, "score CSV files, refusing faulty ones whole", **paths
    )

    score_one = command("score-one", _score_one, "score one transaction", **model)
    score_one.add_argument(
        "transaction", type=json.loads, help="a JSON object with the 22 fields"
    )

    paths = {
        "input": "a folder in which Parquet request logs arrive",
        **model,
        **output,
    }
    stream = command(
        "score-stream", _score_stream, "answer requests as they arrive", **paths
    )
    stream.add_argument(
        "--interval", help="such as '10 seconds'; without it, catch up and stop"
    )

    load = command(
        "load", _load, "load depot exports", input="a folder of CSV files", **output
    )
    load.add_argument(
        "--feed", required=True, choices=FEEDS, help="what the files hold"
    )

    named = command(
        "query", _query, "run a ready-made query on a folder of Parquet tables"
    )
    names = named.add_subparsers(required=True, metavar="name")
    for query in all_queries():
        purpose = query.__doc__.splitlines()[0]
        one = names.add_parser(
            query.__name__, help=purpose.replace("%", "%%"), description=purpose
        )
        one.set_defaults(query=query)
        one.add_argument("--data", required=True, help="the folder with the tables")
        one.add_argument("--output", help="a folder in which to keep the whole result")
    return parser
