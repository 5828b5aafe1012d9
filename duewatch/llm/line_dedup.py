"""Corpus-wide deduplication of exact and near-duplicate lines.

Near-duplicates are found by a segment-partition join (Li, Deng, Wang and Feng, 2011). If a line is
split into ``k + 1`` segments, ``k`` edits leave at least one intact, shifted by a bounded offset.
Each line is indexed by its segments and probes the index with its substrings at those offsets, for
each possible length of a matching line. Only built-in Spark functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duewatch.llm.edit_distance import (
    bounded_edit_distance,
    common_prefix_length,
    to_fixed_width,
)
from duewatch.llm.expressions import ceil_divide, let
from duewatch.runtime import Store, materialize, scratch_tables, repartition_if_needed

# A segment key shared by more lines than this is too frequent to join on directly.
HOT_KEY_THRESHOLD = 16

# Hot keys are split by where each line diverges from a pivot, binned into this many zones.
NUM_ZONES = 128

# Keys still shared by more lines than this are salted to spread them across tasks.
LINES_PER_SALT = 1024


def dedup_lines(docs: DataFrame, max_edits: int = 2, min_chars: int = 30) -> DataFrame:
    """Remove lines that are within ``max_edits`` of an earlier line in the corpus.

    Lines are split on line feeds and ordered by ``doc_id`` (nulls last), text hash and position.
    Lines shorter than ``min_chars`` are removed only as exact duplicates, and blank lines are
    always kept. A document that loses all its non-blank lines is dropped; one whose text is already
    blank or null is unchanged. Rows with the same id and text count as one document and get the
    same result. All columns are preserved, and ``n_chars`` is recomputed if present.
    """
    with scratch_tables(docs.sparkSession) as store:
        lines = store(_distinct_lines(docs))
        pairs = find_similar_lines(lines, max_edits, min_chars, store)
        later_id = F.when(
            F.col("left.first") > F.col("right.first"), F.col("left.line_id")
        )
        later_id = later_id.otherwise(F.col("right.line_id"))
        duplicate_ids = store(pairs.select(later_id.alias("line_id")).distinct())
        retained = materialize(
            lines.join(duplicate_ids, "line_id", "anti")
            .groupBy("first.doc_id", "first.text_hash")
            .agg(F.collect_list("first.position").alias("positions"))
        )
    return _filter_lines(docs, retained)


def find_similar_lines(
    lines: DataFrame,
    max_edits: int,
    min_chars: int,
    store: Store = materialize,
) -> DataFrame:
    """Return all distinct pairs within ``max_edits`` among lines of at least ``min_chars``.

    ``lines`` must have distinct ``line`` values and a unique ``line_id``. Each output row holds
    both input rows, as the structs ``left`` and ``right``, and their edit ``distance``.
    """
    if min_chars <= max_edits:
        raise ValueError("min_chars must exceed max_edits, so that no segment is empty")
    long_lines = lines.filter(F.length("line") >= min_chars)
    entries = _find_shared_segments(long_lines, max_edits, store)
    matched_ids = entries.select("line_id").distinct().hint("shuffle_hash")
    texts = store(lines.join(matched_ids, "line_id", "semi"))
    is_hot_key = F.col("owners") > HOT_KEY_THRESHOLD
    split_entries = _split_hot_keys(entries.filter(is_hot_key), texts, max_edits, store)
    entries = entries.filter(~is_hot_key).unionByName(
        split_entries, allowMissingColumns=True
    )
    candidates = store(_generate_candidate_pairs(entries, max_edits))

    left, right = (
        texts.select(
            F.col("line_id").alias(f"{side}_id"), F.struct(*texts.columns).alias(side)
        )
        for side in ("left", "right")
    )
    distance = bounded_edit_distance(F.col("left.line"), F.col("right.line"), max_edits)
    # Drop null distances with explode; a filter would make Spark evaluate the distance twice.
    distance_within_limit = F.explode(F.array_compact(F.array(distance))).alias(
        "distance"
    )
    pairs = candidates.join(left, "left_id").join(right, "right_id")
    return pairs.select("left", "right", distance_within_limit)


def _is_blank(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\r")) == ""


def _distinct_lines(docs: DataFrame) -> DataFrame:
    """Return each distinct non-blank line with an id and its ``first`` occurrence."""
    texts = repartition_if_needed(docs.select("doc_id", "text")).withColumn(
        "text_hash", F.xxhash64("text")
    )
    lines = F.posexplode(F.split("text", "\n")).alias("position", "line")
    sort_key = F.struct(
        F.isnull("doc_id").alias("no_id"), "doc_id", "text_hash", "position"
    )
    return (
        texts.select("doc_id", "text_hash", lines)
        .filter(~_is_blank(F.col("line")))
        .groupBy("line")
        .agg(F.min(sort_key).alias("first"))
        .withColumn("line_id", F.monotonically_increasing_id())
    )


def _find_shared_segments(lines: DataFrame, max_edits: int, store: Store) -> DataFrame:
    """Return the index entries (``is_owner``) and probes that match another line on ``key``.

    ``owners`` counts the lines indexed under the key. A line also probes with its own segments.
    """
    # At least one intact segment has no more edits than segments on each side, bounding its shift.
    index_specs = [(0, segment, 0) for segment in range(max_edits + 1)]
    probe_specs = [
        (length_diff, segment, shift)
        for length_diff in range(max_edits + 1)
        for segment in range(max_edits + 1)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment and (length_diff or shift)
    ]

    owner_aggs = F.count("*").alias("owners"), F.min("line_id").alias("first_owner")
    index = (
        _segment_keys(lines, index_specs, max_edits + 1).groupBy("key").agg(*owner_aggs)
    )
    matches = store(
        _segment_keys(lines, index_specs + probe_specs, max_edits + 1)
        .join(index.hint("shuffle_hash"), "key")
        .filter((F.col("owners") > 1) | (F.col("first_owner") != F.col("line_id")))
    )
    sole_owners = matches.filter(F.col("owners") == 1).select(
        "key", "owners", "first_owner"
    )
    owner_flags = F.when(
        F.col("choice") < len(index_specs), F.lit([True, False])
    ).otherwise(F.lit([False]))
    return matches.select(
        "key", "owners", "line_id", F.explode(owner_flags).alias("is_owner")
    ).union(sole_owners.distinct().withColumn("is_owner", F.lit(True)))


def _segment_keys(
    lines: DataFrame, specs: list[tuple[int, int, int]], n_segments: int
) -> DataFrame:
    """Return a ``key`` per line and ``(length_diff, segment, shift)`` spec, indexed by ``choice``.

    Specs are exploded into rows to keep the generated code small. Using columns is twice as slow.
    """
    exploded_specs = F.posexplode(F.lit([list(spec) for spec in specs])).alias(
        "choice", "chosen"
    )
    length_diff, segment, shift = (F.col("chosen")[i] for i in range(3))
    length = F.shiftright(F.length("encoded"), 2).cast("long") - length_diff
    start, stop = (F.floor(length * i / n_segments) for i in (segment, segment + 1))
    substring = F.substr("encoded", 4 * (start + shift) + 1, 4 * (stop - start))
    return (
        lines.select("line_id", to_fixed_width(F.col("line")).alias("encoded"))
        .select("*", exploded_specs)
        .select(
            "line_id", "choice", F.xxhash64(length, segment, substring).alias("key")
        )
    )


def _split_hot_keys(
    entries: DataFrame, lines: DataFrame, max_edits: int, store: Store
) -> DataFrame:
    """Split hot keys by the zone where each line diverges from the key's pivot, losing no matches.

    Any pivot is correct, but a sample median shares the longest prefix with the majority of lines.
    Each entry also gets ``marks``: its line's length, bigram sketch and suffix divergence range.
    """
    line = F.col("line")
    hot_lines = lines.join(entries.select("line_id").distinct(), "line_id", "semi")
    sketches = store(
        hot_lines.select("line_id", line, _bigram_sketch(line).alias("sketch"))
    )
    members = entries.join(sketches, "line_id")
    is_sampled = F.col("is_owner") & (F.pmod(F.hash("line_id"), "owners") < NUM_ZONES)

    def sample_median(text: Column) -> Column:
        sample = F.sort_array(F.collect_list(F.when(is_sampled, text)))
        return F.coalesce(F.get(sample, (F.size(sample) / 2).cast("int")), F.lit(""))

    pivots = members.groupBy("key").agg(
        sample_median(line), sample_median(F.reverse(line))
    )
    suffix_range = _pivot_divergence(
        F.reverse(line), F.col("back_pivot"), max_edits
    ).alias("back")
    ranges = members.join(pivots.toDF("key", "pivot", "back_pivot"), "key").select(
        "key",
        "line_id",
        "is_owner",
        F.struct(F.length(line).alias("length"), "sketch", suffix_range).alias("marks"),
        _pivot_divergence(line, F.col("pivot"), max_edits).alias("front"),
        (ceil_divide(F.length("pivot"), NUM_ZONES) + 2 * max_edits + 1).alias("width"),
    )
    zones = F.sequence(
        *[F.floor(ranges.front[bound] / ranges.width) for bound in ("at", "reach")]
    )
    # An index entry's first zone joins to every probe zone; its later zones only to the first.
    is_first = F.col("step") == 0
    is_owner = F.col("is_owner")
    both_directions = F.when(is_first & ~is_owner, F.lit([True, False]))
    rekeyed = store(
        ranges.select("*", F.posexplode(zones).alias("step", "zone"))
        .withColumn(
            "way", F.explode(both_directions.otherwise(F.array(is_first == is_owner)))
        )
        .select(
            F.xxhash64("key", "zone", "way").alias("key"),
            "line_id",
            "is_owner",
            "marks",
        )
    )
    return rekeyed.join(
        rekeyed.groupBy("key").agg(F.count_if("is_owner").alias("owners")), "key"
    )


def _bigram_sketch(line: Column) -> Column:
    """Return a 64-bit XOR sketch of character bigrams. One edit flips at most four bits."""

    def to_bit(left: Column, right: Column) -> Column:
        return F.call_function("shiftleft", F.lit(1).cast("long"), F.hash(left, right))

    bits = let(
        F.split(line, ""),
        lambda chars: F.zip_with(chars, F.slice(chars, 2, F.size(chars)), to_bit),
    )
    return F.aggregate(
        bits, F.lit(0).cast("long"), lambda acc, bit: acc.bitwiseXOR(bit)
    )


def _pivot_divergence(line: Column, pivot: Column, max_edits: int) -> Column:
    """Return the first mismatch with the pivot (``at``) and the limit of alignment (``reach``).

    For two near-duplicates, the line that diverges first must stay within ``max_edits`` of the
    pivot for as long as the other matches it exactly, so their ``[at, reach]`` ranges overlap.
    """
    lookahead = 3 * max_edits + 2

    def build_range(start: Column) -> Column:
        def is_aligned(size: Column) -> Column:
            line_part = F.substr(line, start + 1, size)
            pivot_part = F.substr(pivot, start + 1, F.lit(lookahead))
            pair = F.array(line_part, pivot_part)
            return let(
                pair, lambda p: bounded_edit_distance(p[0], p[1], max_edits)
            ).isNotNull()

        sizes = F.sequence(F.lit(lookahead - max_edits), F.lit(lookahead + max_edits))
        end = F.when(F.exists(sizes, is_aligned), F.length(pivot)).otherwise(
            start + lookahead - 1
        )
        return F.struct(start.alias("at"), end.alias("reach"))

    return let(common_prefix_length(line, pivot), build_range)


def _generate_candidate_pairs(entries: DataFrame, max_edits: int) -> DataFrame:
    """Join probes to index entries on the salted key and return distinct pairs of line ids."""
    n_salts = ceil_divide(F.col("owners"), LINES_PER_SALT)
    entries = entries.filter(F.col("owners") > 0)
    index = entries.filter("is_owner").select(
        "key",
        F.pmod(F.hash("line_id"), n_salts).alias("salt"),
        F.struct("line_id", "marks.*").alias("owner"),
    )
    probes = entries.withColumn("salt", F.explode(F.sequence(F.lit(0), n_salts - 1)))
    id_cols = "line_id", "owner.line_id"
    probe, owner = F.col("marks"), F.col("owner")
    is_candidate = (
        # Equal-length lines match in both directions, so keep only one.
        ((probe.length > owner.length) | (F.col("line_id") > owner.line_id))
        & (F.bit_count(probe.sketch.bitwiseXOR(owner.sketch)) <= 4 * max_edits)
        & (probe.back.at <= owner.back.reach)
        & (owner.back.at <= probe.back.reach)
    )
    return (
        probes.join(index, ["key", "salt"])
        .filter(probe.isNull() | is_candidate)
        .select(
            F.least(*id_cols).alias("left_id"), F.greatest(*id_cols).alias("right_id")
        )
        .filter("left_id < right_id")
        .distinct()
    )


def _filter_lines(docs: DataFrame, retained: DataFrame) -> DataFrame:
    """Rebuild each text from its blank lines and the lines at ``retained.positions``."""

    def rebuild_text(lines: Column) -> Column:
        blank_positions = F.array_compact(
            F.transform(lines, lambda line, i: F.when(_is_blank(line), i))
        )
        positions = F.sort_array(F.concat(retained.positions, blank_positions))
        return F.array_join(F.transform(positions, lambda i: F.get(lines, i)), "\n")

    text = docs["text"]
    join_condition = docs["doc_id"].eqNullSafe(retained.doc_id) & (
        F.xxhash64(text) == retained.text_hash
    )
    new_text = F.coalesce(let(F.split(text, "\n"), rebuild_text), text)
    row = F.struct(docs["*"]).withField("text", new_text)
    # Position arrays compress so well that Spark would underestimate the table and broadcast it.
    result = (
        docs.join(retained.hint("shuffle_hash"), join_condition, "left")
        .filter(
            retained.positions.isNotNull() | text.isNull() | ~text.rlike(r"[^ \t\r\n]")
        )
        .select(F.inline(F.array(row)))
    )
    if "n_chars" not in docs.columns:
        return result
    return result.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )
