"""Generators for edge-case test data. All corrupted text here is synthetic."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from duewatch.schemas import FIELDS
from tests.rows import TRANSACTION, arrow_table

EDGE_CASE_TEXTS = ["", " ", "nan", "Unknown", "sale", "é", "é", "￮", "\U0001f6d2"]
EDGE_CASE_REMARKS = [
    'a,"b"\r\nc',
    "\n\n",
    "back\\",
    '"',
    " padded ",
    "x\ry",
    "#1",
    '"",' * 9000,
]

# Raw CSV cells, separated by pipes.
EDGE_CASE_CSV_CELLS = (
    '|NA|"n/a"|#N/A N/A|-1.#IND| NA|12.0| 7 |"8"|+3|1e2|1.5|.5|5.|1E-400|-0.0|0e99|1e400|inf|'
    'Infinity|1d|0x1A|1_0|"1,5"|\t4|"4\n"|ten|-|.|٤|TRUE|tRuE|yes|1|0|4"|9007199254740993|'
    "9223372036854775807|9223372036854775808|-9223372036854775808|9007199254740993.0|"
    "1.00000000000000000000001|2025-02-30|2025-2-3|2025-02-03|2025-02-03 |0000-01-01"
).split("|")

# Raw JSON values as they appear in a request body.
EDGE_CASE_JSON_VALUES = (
    'null|true|false|"true"|2.0|2.5|"2"|" 2.0 "|"1e2"|1E2|-0.0|1e400|"1e400"|"NaN"|""|"ten"|"1,5"|'
    '"\\t2"|"2\\n"|"\\u0032"|[1]|[]|{"value": 1}|9223372036854775807|9223372036854775808|'
    '"9007199254740993"|9007199254740993.0|"Online"|"\\u004fnline"|"online"|"nan"|NaN|01|+1|.5'
).split("|")

_START = datetime(2025, 1, 1)


def _inject_edge_cases(
    table: pa.Table, skew_column: str, rng: random.Random
) -> pa.Table:
    """Add edge-case values, duplicates, and a hot key in ``skew_column`` (about 1/3 of rows)."""
    edge_cases = {
        pa.float64(): [None, float("nan"), 0.0, -0.0, 60.0, 60.5, -1.5],
        pa.string(): EDGE_CASE_TEXTS,
    }
    rows = table.to_pylist()
    for row in rows:
        if rng.random() < 1 / 3:
            row[skew_column] = rows[0][skew_column]
        for field in table.schema:
            if rng.random() < 0.03:
                choices = (
                    EDGE_CASE_REMARKS
                    if field.name == "remarks"
                    else edge_cases.get(field.type, [])
                )
                row[field.name] = rng.choice([None, *choices])
    rows += rng.choices(rows, k=len(rows) // 10) + [rows[3]] * 25
    return pa.Table.from_pylist(rows, table.schema)


def _with_ties(predictions: pa.Table, rng: random.Random) -> pa.Table:
    """Create tied scores at the thresholds, and give one fold and one channel a single class."""
    rows = predictions.to_pylist()
    for row in rows:
        row["subsampled"] = round(row["subsampled"], 2)
        row["balanced"] = rng.choice([0.0, 0.5, 1.0, *[round(row["balanced"], 1)] * 9])
        if row["fold"] == 4:
            row.update(overdue_flag=0, channel="")
    return pa.Table.from_pylist(rows, predictions.schema)


def _make_csv(
    rows: list[dict], columns: list[str], odd_share: float, rng: random.Random
) -> str:
    def maybe_quote(text: str) -> str:
        if rng.random() < 0.1 or set(text) & set(',"\r\n'):
            return '"' + text.replace('"', '""') + '"'
        return text

    def make_cell(row: dict, name: str) -> str:
        if name == "remarks" and rng.random() < 0.3:
            return maybe_quote(rng.choice(EDGE_CASE_REMARKS))
        if rng.random() < odd_share:
            return rng.choice(EDGE_CASE_CSV_CELLS)
        return maybe_quote("" if row.get(name) is None else str(row[name]))

    header = rng.sample([*columns, "depot_code"], len(columns) + (rng.random() < 0.85))
    if rng.random() < 0.1:
        header[0] = rng.choice([header[0].upper(), f" {header[0]}"])
    lines = [",".join(map(maybe_quote, header))]
    for row in rng.choices(rows, k=rng.randrange(1, 14)):
        cells = [make_cell(row, name) for name in header]
        lines.append(
            ",".join(rng.choice([cells[:-2], [*cells, ""], [], *[cells] * 40]))
        )
    newline = rng.choice(["\n", "\r\n"])
    return (
        rng.choice(["", "﻿"])
        + newline.join(lines)
        + rng.choice(["", newline, newline * 2])
    )


def _make_json_object(rng: random.Random, odd_share: float) -> str:
    overrides = {
        "vendor_class": rng.randrange(4),
        "rolling_avg_delay": rng.uniform(20, 90),
    }
    pairs = [
        (name, json.dumps(value))
        for name, value in {**TRANSACTION, **overrides}.items()
    ]
    rng.shuffle(pairs)
    while rng.random() < odd_share:
        name, value = pairs.pop(0)
        edge_case = rng.choice(EDGE_CASE_JSON_VALUES)
        extra_field = ("notes", '{"quantity": 1, "quantity": "],"}')
        mutations = [[], [(name.upper(), value)], [(name, edge_case), (name, value)]]
        mutations.append([(name, value), extra_field])
        pairs += rng.choice(
            [*mutations, [(name, value), (name, edge_case)], *[[(name, edge_case)]] * 5]
        )
    return "{" + ",\n ".join(f'"{name}": {value}' for name, value in pairs) + "}"


def _maybe_corrupt(body: str, rng: random.Random) -> str | None:
    suffixes = [" x", "]", ",1", ",1]", "],[1", body, " \n"]
    mutations = [
        None,
        "",
        "null",
        "42",
        "{}",
        "[]",
        f"[{body}]",
        json.dumps(body),
        body[:-1],
    ]
    mutations += [
        body.replace('"', "'"),
        body[:-1] + "," + body[-1],
        *[body + s for s in suffixes],
    ]
    return rng.choice(mutations) if rng.random() < 0.2 else body


def _make_request_body(rng: random.Random) -> str | None:
    return _maybe_corrupt(_make_json_object(rng, odd_share=0.55), rng)


def _make_batch_body(rng: random.Random) -> str | None:
    elements = [_make_json_object(rng, odd_share=0.1) for _ in range(rng.randrange(6))]
    if rng.random() < 0.2:
        valid_body = json.dumps({name: TRANSACTION[name] for name in FIELDS.columns})
        elements.append(
            rng.choice(["null", "1", "{}", f"[{valid_body}]", json.dumps(valid_body)])
        )
    return _maybe_corrupt("[" + ", ".join(elements) + "]", rng)


def _make_request_log(
    table_schema, bodies: list[str | None], rng: random.Random
) -> pa.Table:
    rows = [
        dict(
            zip(
                table_schema.columns,
                (n, _START + timedelta(minutes=rng.randrange(2000)), body),
            )
        )
        for n, body in enumerate(bodies)
    ]
    rows += rng.choices(rows, k=len(rows) // 10) + [rows[0]] * 40
    return arrow_table(table_schema, rows)
