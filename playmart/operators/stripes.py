"""Power iteration on a sparse symmetric matrix, with one vector per integer node ID.

A join would shuffle a vector for nearly every edge. Instead, nodes are partitioned into a few
stripes, and each stripe's task pre-aggregates its contributions per target node. An iteration
shuffles at most one vector per node and stripe, plus the edges, packed into a few bytes each.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.scratch import Scratch

# More stripes mean smaller tasks, but more partial sums for each node.
LEAST_STRIPES = 4
STRIPE_BYTES = 640 << 20
PACKED_EDGE_BYTES = 5
EDGES_PER_PACK_BATCH = 1 << 20
NODES_PER_BLOCK = 1 << 15
EDGES_PER_PRODUCT = 1 << 12

# A message holds either `edges` into one target `block`, or `values` at local indices (`places`).
_MESSAGE_SCHEMA = "stripe INT, block BIGINT, edges BINARY, places BINARY, values BINARY"
_MESSAGE_ARROW_SCHEMA = pa.schema(
    [("stripe", pa.int32()), ("block", pa.int64())]
    + [(name, pa.binary()) for name in ("edges", "places", "values")]
)
_EDGE_DTYPE = np.dtype([("target", "<u2"), ("place", "<u4"), ("weight", "<f8")])

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class _StripeLayout:
    """Partitioning scheme: node `n` has local index `n // stripes` in stripe `n % stripes`."""

    stripes: int
    places: int
    dimensions: int
    regularizer: float


def run_power_iteration(
    scratch: Scratch, edges: DataFrame, signs: DataFrame, dimensions: int, steps: int
) -> tuple[DataFrame, np.ndarray]:
    """Return each non-isolated `node`'s `vector` after `steps`, and the last input's Gram matrix.

    `edges` must include both directions, and node IDs must not have large gaps. Each vector is
    initialized to the node's `signs` (a byte array) times the square root of its degree. The matrix
    is symmetrically normalized by `sqrt(degree + mean degree)`.
    """
    if steps < 1:
        raise ValueError("steps must be positive")
    max_node_id, num_nodes = signs.agg(F.max("node"), F.count("*")).first()
    edges = scratch.store(edges.select("src", "dst", F.col("weight").cast("double")))
    num_edges, total_weight, num_connected = edges.agg(
        F.count("*"), F.sum("weight"), F.count_distinct("src")
    ).first()
    size_bytes = 8 * dimensions * num_nodes + PACKED_EDGE_BYTES * num_edges
    num_stripes = max(math.ceil(size_bytes / STRIPE_BYTES), LEAST_STRIPES)
    mean_degree = total_weight / num_connected if num_connected else 0.0
    layout = _StripeLayout(
        num_stripes, (max_node_id or 0) // num_stripes + 1, dimensions, mean_degree
    )

    packed_edges = scratch.store(
        edges.mapInArrow(partial(_pack_edges, layout), _MESSAGE_SCHEMA)
    )
    messages = signs.select("node", "signs").mapInArrow(
        partial(_pack_signs, layout), _MESSAGE_SCHEMA
    )
    for step in range(steps + 1):
        partitioned = messages.union(packed_edges).repartitionById(
            num_stripes, "stripe"
        )
        if step < steps:
            emit_sums = partial(
                _emit_partial_sums, layout, step == 0, step == steps - 1
            )
            messages = partitioned.mapInArrow(emit_sums, _MESSAGE_SCHEMA)
    schema = "node BIGINT, vector ARRAY<DOUBLE>"
    result = scratch.store(
        partitioned.mapInArrow(partial(_finalize_stripe, layout), schema)
    )

    gram = np.zeros((dimensions, dimensions))
    for (partial_gram,) in result.filter(F.col("node") < 0).select("vector").collect():
        gram += np.reshape(partial_gram, gram.shape)
    return result.filter(F.col("node") >= 0), gram


def vectors_to_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), dimensions)


def matrix_to_vectors(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def _build_message(**fields) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([fields], _MESSAGE_ARROW_SCHEMA)


def _pack_edges(layout: _StripeLayout, batches: Batches) -> Batches:
    for edges in _coalesce_batches(batches, EDGES_PER_PACK_BATCH):
        src, dst, weight = (column.to_numpy() for column in edges.columns)
        local_block, target = np.divmod(dst // layout.stripes, NODES_PER_BLOCK)
        block = local_block * layout.stripes + dst % layout.stripes
        tile = block * layout.stripes + src % layout.stripes
        order = np.argsort(tile * NODES_PER_BLOCK + target)
        for idx in np.split(order, np.flatnonzero(np.diff(tile[order])) + 1):
            deltas = np.diff(target[idx], prepend=0)
            rows = np.rec.fromarrays(
                [deltas, src[idx] // layout.stripes, weight[idx]], _EDGE_DTYPE
            )
            # Transpose the edges into byte planes, which compress far better.
            planes = (
                np.frombuffer(rows.tobytes(), np.uint8)
                .reshape(len(idx), -1)
                .T.tobytes()
            )
            payload = len(planes).to_bytes(8, "little") + pa.compress(
                planes, "zstd", asbytes=True
            )
            block_id, stripe_id = divmod(int(tile[idx[0]]), layout.stripes)
            yield _build_message(stripe=stripe_id, block=block_id, edges=payload)


def _unpack_edges(tiles: list[bytes]) -> np.ndarray:
    decoded = []
    for payload in tiles:
        planes = pa.decompress(
            payload[8:], int.from_bytes(payload[:8], "little"), "zstd"
        )
        rows = (
            np.frombuffer(planes, np.uint8).reshape(_EDGE_DTYPE.itemsize, -1).T.copy()
        )
        decoded.append(rows.view(_EDGE_DTYPE).ravel())
        decoded[-1]["target"] = np.cumsum(decoded[-1]["target"])
    return np.concatenate(decoded)


def _coalesce_batches(batches: Batches, min_rows: int) -> Iterator[pa.Table]:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        if (num_rows := num_rows + len(batch)) >= min_rows:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.Table.from_batches(buffer)


def _pack_signs(layout: _StripeLayout, batches: Batches) -> Batches:
    for batch in batches:
        indices, stripe_ids = np.divmod(batch["node"].to_numpy(), layout.stripes)
        signs = vectors_to_matrix(batch["signs"], layout.dimensions)
        for stripe_id in np.unique(stripe_ids):
            mask = stripe_ids == stripe_id
            yield _build_values_message(
                int(stripe_id), indices[mask], signs[mask].astype(np.int8)
            )


def _build_values_message(
    stripe_id: int, indices: np.ndarray, values: np.ndarray
) -> pa.RecordBatch:
    indices = indices.astype(np.uint32).tobytes()
    return _build_message(stripe=stripe_id, places=indices, values=values.tobytes())


class _StripeState:
    """Per-task state built from a stripe's messages: its nodes' `sums`, `degrees` and edges."""

    def __init__(self, layout: _StripeLayout, batches: Batches, dtype: type):
        self.number = None
        self.tiles = defaultdict(list)
        self.gram = None
        self.sums = np.zeros((layout.places, layout.dimensions))
        for batch in batches:
            for i in range(len(batch)):
                stripe_id, block_id, edges, indices, values = (
                    column[i].as_py() for column in batch
                )
                self.number = stripe_id
                if edges is not None:
                    self.tiles[block_id].append(edges)
                elif indices is None:
                    self.gram = np.frombuffer(values)
                else:
                    values = np.frombuffer(values, dtype).reshape(-1, layout.dimensions)
                    self.sums[np.frombuffer(indices, np.uint32)] += values
        self.degrees = np.zeros(layout.places)
        for edges in map(_unpack_edges, self.tiles.values()):
            self.degrees += np.bincount(edges["place"], edges["weight"], layout.places)
        self.damping = 1 / np.sqrt(self.degrees + (layout.regularizer or 1.0))[:, None]


def _emit_partial_sums(
    layout: _StripeLayout, is_first: bool, is_last: bool, batches: Batches
) -> Batches:
    stripe = _StripeState(layout, batches, np.int8 if is_first else np.float64)
    if not stripe.tiles:
        return
    vectors = stripe.sums
    vectors *= np.sqrt(stripe.degrees)[:, None] if is_first else stripe.damping
    if is_last:
        yield _build_message(
            stripe=stripe.number, values=(vectors.T @ vectors).tobytes()
        )
    vectors *= stripe.damping
    for block_id, tiles in stripe.tiles.items():
        edges = _unpack_edges(tiles)
        edges = edges[np.argsort(edges["target"], kind="stable")]
        sums = np.zeros((int(edges["target"][-1]) + 1, layout.dimensions))
        for start in range(0, len(edges), EDGES_PER_PRODUCT):
            chunk = edges[start : start + EDGES_PER_PRODUCT]
            targets, offsets = np.unique(chunk["target"], return_index=True)
            products = vectors[chunk["place"]] * chunk["weight"][:, None]
            sums[targets] += np.add.reduceat(products, offsets)
        targets = np.flatnonzero(np.bincount(edges["target"]))
        local_block, dst_stripe = divmod(block_id, layout.stripes)
        yield _build_values_message(
            dst_stripe, local_block * NODES_PER_BLOCK + targets, sums[targets]
        )


def _finalize_stripe(layout: _StripeLayout, batches: Batches) -> Batches:
    """Yield the stripe's nodes and vectors, plus its partial Gram matrix as sentinel node -1."""
    stripe = _StripeState(layout, batches, np.float64)
    column_names = ["node", "vector"]
    if not stripe.tiles:
        return
    yield pa.record_batch(
        [pa.array([-1]), matrix_to_vectors(stripe.gram[None])], column_names
    )
    connected = np.flatnonzero(stripe.degrees)
    for start in range(0, len(connected), NODES_PER_BLOCK):
        indices = connected[start : start + NODES_PER_BLOCK]
        vectors = matrix_to_vectors(stripe.sums[indices] * stripe.damping[indices])
        yield pa.record_batch(
            [indices * layout.stripes + stripe.number, vectors], column_names
        )
