"""Compute set overlaps for long posting lists without enumerating their document pairs.

Texts generated from the same template share many values without necessarily being near-duplicates,
so neither hub documents nor prefix filtering shorten their posting lists. These documents are
grouped into clusters (the `crowd` column), and each cluster is split into blocks of bounded size.
Two blocks that co-occur in a posting list form a tile, whose overlaps are all computed by matrix
multiplication. Each tile emits only enough pairs to connect its similar documents.

Computation is still quadratic in the cluster size, but each document is shuffled once per block in
its cluster rather than once per document.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.arrays import group_indices
from playmart.llm.frames import CheckpointStore, join_lookup

BLOCK_DOCUMENTS = 2048
BLOCK_VALUES = 1 << 20
COLUMNS_AT_ONCE = 2048


def find_candidate_edges(
    postings: DataFrame, sketches: DataFrame, threshold_pct: int, steps: CheckpointStore
) -> DataFrame:
    """Return (`src`, `dst`) edges connecting all similar documents that share a posting list.

    Documents are similar if their Jaccard similarity is at least `threshold_pct` percent.
    `postings` has one row per document and posting list: the `doc_id` and its `n_shingles`, and the
    list's `value` and `first` document. `sketches` holds all of a document's hashes in `sketch`.
    """
    postings_by_doc = postings.groupBy("doc_id", "n_shingles")
    clusters = steps.store(postings_by_doc.agg(F.min("first").alias("crowd")))
    num_blocks = F.greatest(
        F.count("*") / BLOCK_DOCUMENTS, F.sum("n_shingles") / BLOCK_VALUES
    )
    block_counts = steps.store(
        clusters.groupBy("crowd").agg(F.ceil(num_blocks).alias("parts"))
    )
    block_id = F.xxhash64("crowd", F.pmod(F.xxhash64("doc_id"), "parts")).alias("block")
    doc_blocks = steps.store(
        join_lookup(clusters, block_counts, "crowd").select("doc_id", block_id)
    )

    # Most posting lists in a cluster span the same blocks, so there are few distinct block sets.
    block_pairs = (
        join_lookup(postings.select("doc_id", "value"), doc_blocks, "doc_id")
        .groupBy("value")
        .agg(F.sort_array(F.collect_set("block")).alias("blocks"))
        .select("blocks")
        .distinct()
        .select(F.explode("blocks").alias("block"), "blocks")
        .select("block", F.explode("blocks").alias("other"))
    )
    block_members = join_lookup(
        sketches.select("doc_id", "sketch"), doc_blocks, "doc_id"
    )
    tile_members = join_lookup(
        block_members, steps.store(block_pairs.distinct()), "block"
    ).withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    )

    def find_tile_edges(tile_key: tuple, rows: pa.Table) -> pa.Table:
        block_indices = [
            np.flatnonzero(pc.equal(rows["block"], block)) for block in tile_key
        ]
        set_sizes = pc.list_value_length(rows["sketch"]).to_numpy().astype(np.int64)
        overlaps = _intersection_sizes(
            *(rows["sketch"].take(indices) for indices in block_indices)
        )
        is_similar = np.zeros((len(rows), len(rows)), bool)
        size_sums = np.add.outer(*(set_sizes[indices] for indices in block_indices))
        is_similar[np.ix_(*block_indices)] = 100 * overlaps >= threshold_pct * (
            size_sums - overlaps
        )
        edges = np.array(
            list(_spanning_forest_edges(is_similar | is_similar.T)), int
        ).reshape(-1, 2)
        return pa.table(list(rows["doc_id"].to_numpy()[edges.T]), ["src", "dst"])

    return tile_members.groupBy("low", "high").applyInArrow(
        find_tile_edges, "src long, dst long"
    )


def _intersection_sizes(
    left_sets: pa.ChunkedArray, right_sets: pa.ChunkedArray
) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes between two columns of sets."""
    values = [pc.list_flatten(sets).to_numpy() for sets in (left_sets, right_sets)]
    common = np.intersect1d(*values)

    def iter_incidence_matrices(
        sets: pa.ChunkedArray, flat_values: np.ndarray
    ) -> Iterator[np.ndarray]:
        is_common = np.isin(flat_values, common)
        rows = group_indices(pc.list_value_length(sets).to_numpy())[is_common]
        chunks, columns = np.divmod(
            np.searchsorted(common, flat_values[is_common]), COLUMNS_AT_ONCE
        )
        for chunk in np.unique(chunks):
            matrix = np.zeros(
                (len(sets), min(len(common), COLUMNS_AT_ONCE)), np.float32
            )
            matrix[rows[chunks == chunk], columns[chunks == chunk]] = 1
            yield matrix

    overlaps = np.zeros((len(left_sets), len(right_sets)), np.int64)
    for left, right in zip(
        *map(iter_incidence_matrices, (left_sets, right_sets), values)
    ):
        overlaps += (left @ right.T).astype(np.int64)
    return overlaps


def _spanning_forest_edges(adjacency: np.ndarray) -> Iterator[tuple[int, int]]:
    """Yield the edges of a breadth-first spanning forest, given a symmetric adjacency matrix."""
    unvisited = adjacency.any(axis=1)
    for root in np.flatnonzero(unvisited):
        queue = [root] if unvisited[root] else []
        unvisited[root] = False
        for node in queue:
            neighbours = np.flatnonzero(adjacency[node] & unvisited)
            unvisited[neighbours] = False
            queue.extend(neighbours)
            yield from ((node, neighbour) for neighbour in neighbours)
