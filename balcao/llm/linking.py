"""Cluster candidate buckets into duplicate classes without materializing all pairs in a bucket.

Documents with identical sets are deduplicated into one *node*. Buckets with the same minimum node are merged into one
*cell*, so near-duplicates that share many buckets are shuffled to only a few cells. Large cells are split into blocks,
and each pair of blocks forms a *tile*, which one task compares in bounded memory. A tile emits one row per linked node
rather than one per link.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    explode,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from balcao.functions.expressions import named
from balcao.llm.arrays import (
    groups,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
)
from balcao.llm.runtime import materialize_for_join, stored
from balcao.operators.components import connected_components
from balcao.operators.joins import null_safe_join, lookup, salted_lookup

# Composite key that identifies a document even when IDs are null or duplicated.
DOCUMENT_KEY = ["doc_id", "text_hash"]
# Approximate block capacity in slots. Each set takes one slot, plus one per ELEMENTS_PER_SLOT elements.
SETS_PER_BLOCK = 1024
ELEMENTS_PER_SLOT = 1024

_INCIDENCE_CELLS = 1 << 21


class Tile(NamedTuple):
    """Two blocks of nodes to compare, ``rows[left]`` and ``rows[right]``. The slices are equal in a self-comparison."""

    cell: int
    rows: pa.RecordBatch
    left: slice
    right: slice

    def similar(self, sets: list[np.ndarray], threshold: float) -> np.ndarray:
        """Return a boolean matrix of the row pairs whose ``sets`` have Jaccard similarity of at least ``threshold``."""
        sizes = np.array([len(elements) for elements in sets])
        elements = np.concatenate(sets)
        order = np.argsort(elements)
        offsets = run_offsets(elements[order])
        counts = np.diff(offsets)
        # Only elements in two or more sets become columns of the incidence matrix, which is multiplied in chunks.
        starts = offsets[:-1][counts > 1]
        counts = counts[counts > 1]
        set_ids = offsets_to_segment_ids(lengths_to_offsets(sizes))[order]
        size_sums = sizes[self.left, None] + sizes[self.right]
        overlap = np.zeros(size_sums.shape)
        chunk_size = max(1, _INCIDENCE_CELLS // len(sets))
        for chunk_start in range(0, len(starts), chunk_size):
            chunk = slice(chunk_start, chunk_start + chunk_size)
            incidence = np.zeros((len(sets), len(starts[chunk])), np.float32)
            incidence[
                set_ids[concat_ranges(starts[chunk], counts[chunk])],
                offsets_to_segment_ids(lengths_to_offsets(counts[chunk])),
            ] = 1
            overlap += incidence[self.left] @ incidence[self.right].T
        return overlap / (size_sums - overlap) >= threshold


def with_document_key(documents: DataFrame) -> DataFrame:
    """Select the document key columns and ``text``."""
    return documents.select("doc_id", xxhash64("text").alias("text_hash"), "text")


def deduplicate_sets(signatures_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Deduplicate non-empty sets into one ``node`` per ``digest``, with its first document and ``copies`` count.

    ``size`` and ``extra_cols``, which depend only on the set, are passed through.
    """
    first_doc_expr = f"min(struct(doc_id IS NULL AS unnumbered, {', '.join([*DOCUMENT_KEY, 'size', *extra_cols])}))"
    sets_df = (
        signatures_df.filter("size > 0")
        .groupBy("digest")
        .agg(*named(first=first_doc_expr, copies="count(*)"))
    )
    return stored(
        sets_df.select(
            monotonically_increasing_id().alias("node"), "digest", "copies", "first.*"
        )
    )


def assign_bucket_cells(postings_df: DataFrame) -> DataFrame:
    """Add ``cell``, the minimum ``node`` in each posting's ``bucket``, and drop singleton buckets."""
    cells_df = (
        postings_df.groupBy("bucket")
        .agg(*named(cell="min(node)", nodes="count(*)"))
        .filter("nodes > 1")
    )
    return salted_lookup(postings_df, cells_df.drop("nodes"), "bucket", "node", "inner")


def compare_in_tiles(
    texts_df: DataFrame,
    nodes_df: DataFrame,
    link_fn: Callable[[Tile], np.ndarray],
    block_size: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Compare nodes pairwise within each of their ``cells``. ``link_fn`` returns a tile's matrix of linked pairs.

    Returns one row per tile and linked ``node``, with the ``root`` of its connected component and the number of
    documents linked to it, both local to that tile.
    """
    slots_df = nodes_df.selectExpr(
        "explode(cells) AS cell",
        f"least({block_size}, 1 + size DIV {ELEMENTS_PER_SLOT}) AS seats",
    )
    large_cells_df = (
        slots_df.groupBy("cell")
        .agg(*named(blocks=f"ceil(sum(seats) / {block_size})"))
        .filter("blocks > 1")
    )
    materialized_df = materialize_for_join(nodes_df, "octet_length(to_json(struct(*)))")
    with_text_df = null_safe_join(
        texts_df, materialized_df, DOCUMENT_KEY, "inner"
    ).dropDuplicates(["node"])
    tiles_df = (
        lookup(
            with_text_df.withColumn("cell", explode("cells")),
            materialize_for_join(large_cells_df, "32"),
            "cell",
        )
        .fillna({"blocks": 1})
        .selectExpr(
            "*",
            "pmod(xxhash64(node), blocks) AS block",
            "explode(sequence(0L, blocks - 1)) AS other",
        )
        .selectExpr("*", "least(block, other) AS low", "greatest(block, other) AS high")
        .drop(*DOCUMENT_KEY, "digest", "cells", "blocks", "other")
    )

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = []
        for rows in groups(batches, "cell", "low", "high"):
            results.append(_compare_tile(rows, link_fn))
            if len(results) == 256:
                yield pa.concat_batches(results)
                results = []
        if results:
            yield pa.concat_batches(results)

    sorted_df = tiles_df.repartition("cell", "low", "high").sortWithinPartitions(
        "cell", "low", "high", "block", "node"
    )
    return sorted_df.mapInArrow(
        compare_partition, "node bigint, root bigint, links bigint"
    )


def assign_duplicate_classes(
    signatures_df: DataFrame, sets_df: DataFrame, links_df: DataFrame
) -> DataFrame:
    """Return each row's document key, ``class_id``, ``n_links`` and whether it is the first document in its class."""
    nodes_df = stored(
        links_df.groupBy("node").agg(
            *named(root="min(root)", roots="collect_set(root)", links="sum(links)")
        )
    )
    root_edges_df = (
        nodes_df.selectExpr("root AS a", "explode(roots) AS b")
        .filter("a != b")
        .distinct()
    )
    if not root_edges_df.isEmpty():
        components_df = connected_components(root_edges_df).withColumnRenamed(
            "node", "root"
        )
        nodes_df = lookup(nodes_df, components_df, "root").withColumn(
            "root", coalesce("component", "root")
        )
    nodes_df = stored(
        nodes_df.join(sets_df, "node").select(
            "digest", "root", "links", struct("unnumbered", *DOCUMENT_KEY).alias("own")
        )
    )
    classes_df = salted_lookup(
        nodes_df,
        nodes_df.groupBy("root").agg(*named(first="min(own)")),
        "root",
        "digest",
    ).drop("own")
    set_classes_df = sets_df.join(classes_df, "digest", "left").selectExpr(
        "digest",
        f"coalesce(first, struct(unnumbered, {', '.join(DOCUMENT_KEY)})) AS first",
        "copies - 1 + coalesce(links, 0) AS n_links",
    )
    return salted_lookup(signatures_df, set_classes_df, "digest", "doc_id").selectExpr(
        *DOCUMENT_KEY,
        "coalesce(first.doc_id, doc_id) AS class_id",
        "coalesce(n_links, 0) AS n_links",
        "first IS NULL OR first.doc_id <=> doc_id AND first.text_hash = text_hash AS is_first",
    )


def _compare_tile(
    rows: pa.RecordBatch, link_fn: Callable[[Tile], np.ndarray]
) -> pa.RecordBatch:
    node_ids, copies, block_ids = (
        rows[name].to_numpy() for name in ("node", "copies", "block")
    )
    cell, low, high = (rows[name][0].as_py() for name in ("cell", "low", "high"))
    left = slice(0, int(np.searchsorted(block_ids, low, "right")))
    right = slice(int(np.searchsorted(block_ids, high)), len(rows))
    adjacency = link_fn(Tile(cell, rows, left, right))
    src, dst = np.nonzero(np.triu(adjacency, 1) if low == high else adjacency)
    dst = dst + right.start

    link_counts = (
        np.bincount(src, copies[dst], len(rows))
        + np.bincount(dst, copies[src], len(rows))
    ).astype(np.int64)
    order = np.argsort(node_ids)
    ranks = np.argsort(order)
    roots = node_ids[order][
        _label_connected_components(len(rows), ranks[src], ranks[dst])[ranks]
    ]
    return pa.record_batch(
        [column[link_counts > 0] for column in (node_ids, roots, link_counts)],
        ["node", "root", "links"],
    )


def _label_connected_components(
    num_vertices: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each vertex with the minimum vertex in its connected component, using hooking and pointer jumping."""
    parent = np.arange(num_vertices)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        roots_differ = parent[src] != parent[dst]
        src = parent[src[roots_differ]]
        dst = parent[dst[roots_differ]]
    return parent
