"""Signature-based clustering of similar texts, without enumerating all pairs in a bucket.

1. Identical texts collapse into one node, and nodes are bucketed by their signature keys.
2. A node's *home* is the smallest node id in any of its buckets, so a cluster of near-duplicates
   has only a few homes. The nodes of each home are split into blocks of bounded size.
3. A *tile* is a pair of blocks whose homes co-occur in a bucket. Tiles cover every pair in every
   bucket. Within a tile, signatures select candidate pairs, which are verified on the full texts.
4. Each tile emits a spanning forest of its edges, and these are merged into connected components.

Large homes are first compared against just one of their blocks. Nodes connected by this pass need
no further tiles among themselves, so the cost of a tight cluster is linear in its size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duewatch.llm.batches import clean_text, map_texts, text_digest
from duewatch.llm.components import connected_components
from duewatch.llm.expressions import ceil_divide
from duewatch.runtime import Store, materialize, scratch_tables, repartition_if_needed

NODES_PER_BLOCK = 256
BYTES_PER_BLOCK = 2**22

# Sentinel label for nodes not known to belong to a large component.
_UNGROUPED = -1


class Similarity(Protocol):
    """A text similarity predicate, with signatures for generating candidate pairs."""

    # Bytes of text per batch when computing signatures.
    slice_bytes: int

    def sign(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return each text's size and binary signature. Texts of size 0 never match."""

    def keys(self, signature: Column) -> Column:
        """Return an array of blocking keys. Texts that share a key are compared."""

    def are_near(self, left: pa.Array, right: pa.Array) -> np.ndarray:
        """Return an ``(n_left, n_right)`` mask of signature pairs whose texts need verifying."""

    def checker(self, texts: pa.Array) -> Callable[[int, np.ndarray], np.ndarray]:
        """Return a function that maps a text index and candidate indices to a mask of matches."""


def group_similar(
    docs: DataFrame, similarity: Similarity, nodes_per_block: int = NODES_PER_BLOCK
) -> DataFrame:
    """Return ``doc_id``, text ``digest`` and ``size``, and ``component_id`` for each row.

    ``component_id`` is the smallest id in the connected component, and is null only if all its ids
    are null. ``is_first`` marks the id and text chosen as the component's representative.
    """
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    texts = docs.select(
        doc_id, text_digest().alias("digest"), clean_text().alias("text")
    )
    with scratch_tables(docs.sparkSession) as store:
        sized_texts = repartition_if_needed(texts).withColumn(
            "n_bytes", F.octet_length("text")
        )
        schema = "size long, signature binary"
        signatures = store(
            map_texts(sized_texts, similarity.sign, schema, similarity.slice_bytes)
        )
        nodes = store(
            signatures.filter("size > 0")
            .groupBy("digest", "n_bytes", "signature")
            .agg(F.min("doc_id").alias("doc_id"))
            .withColumn("node", F.monotonically_increasing_id())
        )
        edges = _Linker(similarity, nodes, texts, store, nodes_per_block).links()
        assignments = nodes.join(
            connected_components(edges, store), "node", "left"
        ).select("digest", "doc_id", F.coalesce("component", "node").alias("component"))
        sort_key = F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "digest")
        representatives = assignments.groupBy("component").agg(
            F.min(sort_key).alias("first")
        )
        by_digest = assignments.join(representatives, "component").select(
            "digest", "first"
        )
        representative = F.coalesce("first", sort_key)
        return materialize(
            signatures.join(by_digest, "digest", "left").select(
                "doc_id",
                "digest",
                "size",
                representative.doc_id.alias("component_id"),
                (representative == sort_key).alias("is_first"),
            )
        )


def deduplicate_by_component(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep one row of ``docs``, with all its columns, per component from :func:`group_similar`."""
    dedup_key = F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), text_digest().alias("digest")
    )
    representatives = groups.filter("is_first").select(
        F.struct("doc_id", "digest").alias("identity")
    )
    return (
        docs.select(dedup_key.alias("identity"), F.struct("*").alias("row"))
        .dropDuplicates(["identity"])
        .join(representatives.distinct(), "identity", "semi")
        .select("row.*")
    )


class _Linker:
    """Builds a sparse edge list with the same connected components as the full similarity graph."""

    def __init__(
        self,
        similarity: Similarity,
        nodes: DataFrame,
        texts: DataFrame,
        store: Store,
        block_size: int,
    ) -> None:
        self.similarity = similarity
        self.store = store
        self.nodes_per_block = block_size
        self.tasks = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))

        keys = nodes.select(
            "node", F.explode(similarity.keys(F.col("signature"))).alias("key")
        )
        buckets = keys.groupBy("key").agg(
            F.min("node").alias("lowest"), F.count("*").alias("n")
        )
        shared_keys = store(keys.join(buckets.filter("n > 1").drop("n"), "key"))
        homes = shared_keys.groupBy("node").agg(F.min("lowest").alias("home"))
        self.members = store(nodes.join(homes, "node"))

        key_homes = (
            shared_keys.join(self.members, "node").select("key", "home").distinct()
        )
        home_pairs = key_homes.join(key_homes.toDF("key", "other_home"), "key").filter(
            "home < other_home"
        )
        self_pairs = self.members.select("home", F.col("home").alias("other_home"))
        self.meetings = store(home_pairs.drop("key").union(self_pairs).distinct())

        distinct_texts = texts.select("digest", "text").dropDuplicates(["digest"])
        member_texts = distinct_texts.join(self.members, "digest")
        self.texts = store(member_texts.select("node", "signature", "text"))

    def links(self) -> DataFrame:
        """Return the edges as ``left`` and ``right`` node ids."""
        groups, blocks = self._blocks(
            self.members.withColumn("label", F.lit(_UNGROUPED).cast("long"))
        )
        large_groups = groups.filter("n_blocks > 1")
        if large_groups.isEmpty():
            return self._compare(self._tiles(groups), blocks)

        initial_tiles = large_groups.withColumn(
            "number", _explode_range("n_blocks")
        ).select(
            _block_key("group", F.lit(0)).alias("left"),
            _block_key("group", "number").alias("right"),
        )
        initial_edges = self.store(self._compare(initial_tiles, blocks))
        components = connected_components(initial_edges, self.store)
        sizes = components.groupBy("component").count()
        large_components = components.join(
            sizes.filter(sizes["count"] > self.nodes_per_block), "component"
        )
        label = F.coalesce("component", F.lit(_UNGROUPED))
        labelled = self.members.join(large_components, "node", "left").withColumn(
            "label", label
        )
        groups, blocks = self._blocks(labelled)
        return initial_edges.union(self._compare(self._tiles(groups), blocks))

    def _blocks(self, members: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the block count of each ``(home, label)`` group, and the nodes in each block."""
        members = members.withColumn("group", F.struct("home", "label"))
        n_blocks = F.greatest(
            ceil_divide(F.count("*"), self.nodes_per_block),
            ceil_divide(
                F.sum(F.least("n_bytes", F.lit(BYTES_PER_BLOCK))), BYTES_PER_BLOCK
            ),
        )
        groups = self.store(members.groupBy("group").agg(n_blocks.alias("n_blocks")))
        block = _block_key("group", F.pmod(F.hash("node"), "n_blocks")).alias("block")
        nodes = F.collect_list(F.struct("node", "signature")).alias("nodes")
        return groups, self.store(
            members.join(groups, "group").groupBy(block).agg(nodes)
        )

    def _tiles(self, groups: DataFrame) -> DataFrame:
        """Return block pairs whose homes share a bucket, except those in one known component."""
        others = groups.toDF("other", "other_blocks")
        return (
            self.meetings.join(groups, F.col("home") == F.col("group.home"))
            .join(others, F.col("other_home") == F.col("other.home"))
            .filter(
                (F.col("group.label") != F.col("other.label"))
                | (others.other.label == _UNGROUPED)
            )
            .withColumn("number", _explode_range("n_blocks"))
            .repartition("group", "number")
            .withColumn("other_number", _explode_range("other_blocks"))
            .select(
                _block_key("group", "number").alias("left"),
                _block_key("other", "other_number").alias("right"),
            )
            .filter(F.col("left") <= F.col("right"))
        )

    def _compare(self, tiles: DataFrame, blocks: DataFrame) -> DataFrame:
        """Return a spanning forest of the verified matches in each tile."""
        candidate_nodes = (
            tiles.withColumn("tile", F.xxhash64("left", "right"))
            .join(blocks.toDF("left", "left_nodes"), "left")
            .join(blocks.toDF("right", "right_nodes"), "right")
            .select("tile", "left_nodes", "right_nodes")
            .repartition(self.tasks, "tile")
            .mapInArrow(
                partial(_filter_candidates, self.similarity),
                "tile long, node long, is_right boolean",
            )
        )
        return (
            self.store(candidate_nodes)
            .join(self.texts, "node")
            .repartition(self.tasks, "tile")
            .groupBy("tile")
            .agg(
                F.collect_list(F.struct("node", "is_right", "signature", "text")).alias(
                    "nodes"
                )
            )
            .mapInArrow(
                partial(_verify_candidates, self.similarity), "left long, right long"
            )
        )


def _block_key(group_col: str, block_index: Column | str) -> Column:
    return F.named_struct(F.lit("group"), group_col, F.lit("number"), block_index)


def _explode_range(count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))


def _candidate_pair_mask(
    similarity: Similarity, left: pa.StructArray, right: pa.StructArray
) -> np.ndarray:
    is_distinct = (
        left.field("node").to_numpy()[:, None] != right.field("node").to_numpy()
    )
    return (
        similarity.are_near(left.field("signature"), right.field("signature"))
        & is_distinct
    )


def _filter_candidates(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the nodes in each tile's candidate pairs. A node on both sides is emitted as left."""
    for batch in batches:
        tiles, nodes, is_right = [], [], []
        for tile, left, right in zip(*batch.columns):
            mask = _candidate_pair_mask(similarity, left.values, right.values)
            left_ids = left.values.field("node").to_numpy()[mask.any(axis=1)].tolist()
            right_ids = {
                *right.values.field("node").to_numpy()[mask.any(axis=0)].tolist()
            } - {*left_ids}
            nodes += [*left_ids, *right_ids]
            is_right += [False] * len(left_ids) + [True] * len(right_ids)
            tiles += [tile.as_py()] * (len(left_ids) + len(right_ids))
        if nodes:
            yield pa.record_batch({"tile": tiles, "node": nodes, "is_right": is_right})


def _verify_candidates(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edges = [
            edge
            for tile in batch["nodes"]
            for edge in _build_spanning_forest(similarity, tile.values)
        ]
        if edges:
            yield pa.record_batch(dict(zip(("left", "right"), zip(*edges))))


def _build_spanning_forest(
    similarity: Similarity, tile: pa.StructArray
) -> Iterator[tuple[int, int]]:
    """Verify candidate pairs that are not yet connected and return ``(node, root)`` edges."""
    is_right = tile.field("is_right").to_numpy(zero_copy_only=False)
    left_indices = np.flatnonzero(~is_right)
    right_indices = np.flatnonzero(is_right) if is_right.any() else left_indices
    mask = _candidate_pair_mask(
        similarity, tile.take(left_indices), tile.take(right_indices)
    )
    verify = similarity.checker(tile.field("text"))
    nodes = tile.field("node").to_numpy()
    roots = nodes.copy()
    for index, is_candidate in zip(
        left_indices, mask if is_right.any() else np.triu(mask)
    ):
        candidates = right_indices[
            is_candidate & (roots[right_indices] != roots[index])
        ]
        if len(candidates) and len(matches := candidates[verify(index, candidates)]):
            roots_to_merge = roots[np.append(matches, index)]
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return zip(nodes[roots != nodes].tolist(), roots[roots != nodes].tolist())
