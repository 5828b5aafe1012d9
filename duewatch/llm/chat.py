"""Rendering conversations as training text that provably parses back into the same turns.

A turn is rendered as ``<|im_start|>role\\ntext<|im_end|>\\n``. It is first rendered as it is and
parsed. If that does not give the turn back, it is escaped one step further, until it does. Ordinary
text is thus left alone, and no text can pose as a turn. Only built-in functions are used.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duewatch.llm.expressions import let

START, END = "<|im_start|>", "<|im_end|>"

# What the parser replaces in roles and texts, in this order.
_ENTITIES = {"&lt;": "<", "&#10;": "\n", "&amp;": "&"}

# Escaping disarms the markers first. If that is not enough, it also protects the text's entities.
_MARKER_ESCAPES = {marker: marker.replace("<", "&lt;") for marker in (START, END)}
_AMPERSAND_ESCAPES = {
    entity: entity.replace("&", "&amp;") for entity in reversed(_ENTITIES)
}
_ESCAPE_STEPS = ({}, _MARKER_ESCAPES, _AMPERSAND_ESCAPES | _MARKER_ESCAPES)


def format_conversations(
    turns: DataFrame,
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_part: int | None = None,
) -> DataFrame:
    """One row per ``conv_id`` of ``turns``, which also has ``turn``, ``role`` and ``text``.

    A row has the ``formatted`` text, ``n_turns``, ``n_escaped`` turns, and ``loss_spans``: the
    zero-based ``start`` and ``length``, in UTF-8 bytes, of each text of the ``trained_roles``.
    The whole text is parsed once more, and the job fails unless that gives back all the turns.

    A null role or text is empty. Turns are ordered by ``turn`` with nulls last, ties by role and
    text; repeated rows are all rendered. Rows without ``conv_id`` form one conversation. Other
    columns are ignored, and no rows give no rows. Where a conversation may be too long for one
    value, ``turns_per_part`` cuts it by turn number into a row, and a task, per ``part``.
    """
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    rows = turns.select("conv_id", "turn", F.struct(role, text).alias("source"))
    keys = ["conv_id"]
    if turns_per_part is not None:
        keys.append("part")
        rows = rows.withColumn("part", F.floor(F.col("turn") / turns_per_part))

    in_order = Window.partitionBy(*keys).orderBy(F.asc_nulls_last("turn"), "source")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    length = F.octet_length("safe.text")
    start = (
        F.sum(F.octet_length(_render_turn(F.col("safe")))).over(so_far)
        - len(f"{END}\n")
        - length
    )
    span = F.struct(start.cast("int").alias("start"), length.alias("length"))
    placed = rows.withColumn(
        "safe", _escape_for_round_trip(F.col("source"))
    ).withColumns(
        {
            "place": F.row_number().over(in_order),
            "span": F.when(F.col("source.role").isin(list(trained_roles)), span),
        }
    )

    gathered = F.sort_array(F.collect_list(F.struct("place", "source", "safe", "span")))
    conversations = placed.groupBy(*keys).agg(gathered.alias("turns"))

    def checked(formatted: Column) -> Column:
        complaint = F.format_string("Conversation %s does not parse back", "conv_id")
        is_identical = parse_conversation(formatted) == F.col("turns.source")
        return F.when(is_identical, formatted).otherwise(F.raise_error(complaint))

    return conversations.select(
        *keys,
        let(F.array_join(F.transform("turns.safe", _render_turn), ""), checked).alias(
            "formatted"
        ),
        F.size("turns").alias("n_turns"),
        F.size(F.filter("turns", lambda turn: turn.safe != turn.source)).alias(
            "n_escaped"
        ),
        F.array_compact("turns.span").alias("loss_spans"),
    )


def parse_conversation(formatted: Column) -> Column:
    """The ``role`` and ``text`` of each turn, unescaped. Null unless all of it fits the grammar."""

    def parse_pieces(pieces: Column) -> Column:
        turns = F.transform(F.slice(pieces, 2, F.size(pieces)), _parse_turn)
        complete = let(
            turns, lambda parsed: F.when(F.forall(parsed, F.isnotnull), parsed)
        )
        return F.when(pieces[0] == "", complete)

    return let(F.split(formatted, re.escape(START)), parse_pieces)


def extract_loss_span_texts(formatted: Column, loss_spans: Column) -> Column:
    """The unescaped text under each span of the loss mask."""

    def under(data: Column, span: Column) -> Column:
        return _replace_all(
            F.substr(data, span.start + 1, span.length).cast("string"), _ENTITIES
        )

    return let(
        formatted.cast("binary"),
        lambda data: F.transform(loss_spans, lambda s: under(data, s)),
    )


def _render_turn(turn: Column) -> Column:
    return F.concat(F.lit(START), turn.role, F.lit("\n"), turn.text, F.lit(f"{END}\n"))


def _parse_turn(piece: Column) -> Column:
    """The turn after a start marker: a line with the role, the text, and just one end marker."""

    def parse_body(body: Column) -> Column:
        role = F.substring_index(body, "\n", 1)
        text = F.substr(body, F.instr(body, "\n") + 1)
        turn = F.struct(
            _replace_all(role, _ENTITIES).alias("role"),
            _replace_all(text, _ENTITIES).alias("text"),
        )
        return F.when(
            body.contains("\n") & (piece == F.concat(body, F.lit(f"{END}\n"))), turn
        )

    return let(F.substring_index(piece, END, 1), parse_body)


def _escape_for_round_trip(source: Column) -> Column:
    """The least escaped form of a turn that, rendered and parsed, gives the turn back."""

    def attempt(replacements: dict[str, str]) -> Column:
        in_role = replacements | {"\n": "&#10;"} if replacements else {}
        role = _replace_all(source.role, in_role)
        text = _replace_all(source.text, replacements)
        return let(
            F.struct(role.alias("role"), text.alias("text")),
            lambda turn: F.when(
                parse_conversation(_render_turn(turn)) == F.array(source), turn
            ),
        )

    return F.coalesce(*map(attempt, _ESCAPE_STEPS))


def _replace_all(text: Column, replacements: dict[str, str]) -> Column:
    return reduce(
        lambda done, pair: F.replace(done, *map(F.lit, pair)),
        replacements.items(),
        text,
    )
