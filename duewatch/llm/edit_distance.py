"""Edit distance up to a small limit, as a column expression of built-in functions.

This is the banded form (Hyyrö, 2003) of the bit-parallel algorithm of Myers (1999). Only the
diagonals within ``limit`` of the main one matter, so one integer holds a whole column of the table,
however long the strings are. Bit ``t`` of column ``j`` stands for row ``j - limit + t``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from duewatch.llm.expressions import let

MAX_DISTANCE_LIMIT = 30

# A fold cannot stop early, but it can skip the remaining blocks of columns at little cost.
_BLOCK_SIZE = 32


def bounded_edit_distance(left: Column, right: Column, limit: int) -> Column:
    """The Levenshtein distance in code points, or null if it is above ``limit``."""
    if not 0 <= limit <= MAX_DISTANCE_LIMIT:
        raise ValueError(f"limit must be from 0 to {MAX_DISTANCE_LIMIT}")

    def from_first_difference(skipped: Column) -> Column:
        # The padding stands for the rows above the table, where a match changes nothing.
        rows = to_fixed_width(F.concat(F.lit(" " * limit), F.substr(left, skipped + 1)))
        columns = to_fixed_width(F.substr(right, skipped + 1))
        pair = F.struct(rows.alias("rows"), columns.alias("columns"), gap)
        return let(
            pair, lambda p: _banded_edit_distance(p.rows, p.columns, p.gap, limit)
        )

    gap = (F.length(left) - F.length(right)).alias("gap")
    return F.when(
        F.abs(gap) <= limit,
        let(common_prefix_length(left, right), from_first_difference),
    )


def to_fixed_width(text: Column) -> Column:
    """The text with four bytes to each character, so that no place takes a scan to find."""
    return F.encode(text, "UTF-32")


def common_prefix_length(left: Column, right: Column) -> Column:
    """The length of the longest common prefix, found bit by bit from the highest."""

    def search(shorter: Column) -> Column:
        def extend(known: Column, bit: Column) -> Column:
            longer = known + F.call_function("shiftleft", F.lit(1), bit)
            is_common = (longer <= shorter) & right.startswith(F.left(left, longer))
            return F.when(is_common, longer).otherwise(known)

        return F.aggregate(
            F.sequence(F.log2(shorter + 1).cast("int"), F.lit(0)), F.lit(0), extend
        )

    return let(F.least(F.length(left), F.length(right)), search)


def _banded_edit_distance(
    rows: Column, columns: Column, gap: Column, limit: int
) -> Column:
    """Follow the diagonal that ends in the table's last cell, and give up once it passes the limit.

    ``rises`` and ``falls`` mark the cells that are one more, or one less, than the cell above.
    """
    width = 2 * limit + 1
    band = 2**width - 1

    def state(rises: Column, falls: Column, distance: Column) -> Column:
        bits = rises.cast("long").alias("rises"), falls.cast("long").alias("falls")
        return F.struct(*bits, distance.cast("int").alias("distance"))

    def step(before: Column, matches: Column) -> Column:
        def advance(level: Column) -> Column:
            grows = before.falls.bitwiseOR(F.bitwise_not(level.bitwiseOR(before.rises)))
            shrinks = level.bitwiseAND(before.rises)
            below = F.shiftright(level, 1)
            rises = shrinks.bitwiseOR(F.bitwise_not(below.bitwiseOR(grows))).bitwiseAND(
                band
            )
            distance = before.distance + 1 - F.getbit(level, gap + limit)
            return state(rises, below.bitwiseAND(grows), distance)

        # Cells that equal their upper left neighbour: the addition carries matches down the column.
        carried = (matches.bitwiseAND(before.rises) + before.rises).bitwiseXOR(
            before.rises
        )
        return let(
            carried.bitwiseOR(matches).bitwiseOR(before.falls).bitwiseAND(band), advance
        )

    def sweep_block(before: Column, start: Column) -> Column:
        def matches_in(window: Column) -> Column:
            def matches(letter: Column, column: Column) -> Column:
                equal = (F.get(window, column + bit) == letter for bit in range(width))
                bits = [
                    F.when(is_equal, 2**bit).otherwise(0)
                    for bit, is_equal in enumerate(equal)
                ]
                return reduce(lambda low, high: low.bitwiseOR(high), bits).cast("long")

            return F.transform(_slice_chars(columns, start, _BLOCK_SIZE), matches)

        def step_within_limit(current: Column, matches: Column) -> Column:
            return F.when(current.distance > limit, current).otherwise(
                step(current, matches)
            )

        block = let(_slice_chars(rows, start, _BLOCK_SIZE + width), matches_in)
        swept = F.aggregate(block, before, step_within_limit)
        return F.when(before.distance > limit, before).otherwise(swept)

    above_table = 2**limit - 1
    first = state(F.lit(band - above_table), F.lit(above_table), F.abs(gap))
    starts = F.sequence(F.lit(0), F.length(columns), F.lit(4 * _BLOCK_SIZE))
    return F.aggregate(
        starts,
        first,
        sweep_block,
        lambda last: F.when(last.distance <= limit, last.distance),
    )


def _slice_chars(encoded: Column, start: Column, count: int) -> Column:
    """Up to ``count`` characters of a fixed-width text, from a zero-based byte on."""
    remaining = F.shiftright(F.length(encoded) - start, 2)
    places = F.array_repeat(F.lit(0), F.least(F.lit(count), remaining))
    return F.transform(
        places, lambda _, at: F.substr(encoded, start + 4 * at + 1, F.lit(4))
    )
