"""Message-passing algorithms over a graph's weighted edges `src`, `dst`, `weight`.

Each iteration with scalar messages is a join followed by an aggregation with a map-side combine.
Results are checkpointed to shared scratch storage, so losing an executor costs at most one
iteration. Vector messages are too wide for this approach and use `stripes` instead.
"""

import itertools
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.operators import stripes
from playmart.operators.joins import (
    find_keys_to_salt,
    get_shuffle_partitions,
    skew_join,
)
from playmart.operators.ordered import with_overall_position
from playmart.scratch import Scratch, cached, materialize

EDGES_PER_CHUNK = 10_000
EDGES_PER_TASK = 1_000_000
# Updating all nodes at once would make neighbours oscillate between each other's communities.
ACTIVE_NODE_PERCENT = 80


@dataclass(frozen=True)
class _Graph:
    """A graph stored as chunked adjacency lists. `nodes` holds `outflow` and the `chunks` count.

    A high-degree node's edges span many chunks, each of which gets a copy of the node's message.
    """

    scratch: Scratch
    nodes: DataFrame
    chunks: DataFrame

    def send(self, states: DataFrame, *values: str) -> DataFrame:
        """Emit one message per edge with its target `node`, `weight` and the sender's `values`.

        Each node also gets a self-message that has its `outflow` and `chunks` and a null weight.
        """
        chunk = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))
        replicated = states.select("node", chunk.alias("chunk"), *values)
        messages = self.chunks.join(replicated, ["node", "chunk"]).select(
            F.inline("edges"), *values
        )
        self_messages = states.select(*self.nodes.columns, *values)
        return messages.unionByName(self_messages, allowMissingColumns=True)

    def gather(self, messages: DataFrame, *values: Column) -> DataFrame:
        """Aggregate messages into the next checkpointed state: `nodes` columns plus `values`."""
        return self.scratch.store(
            messages.groupBy("node").agg(*_node_attribute_aggregates(), *values)
        )


def _node_attribute_aggregates() -> list[Column]:
    return [F.max(name).alias(name) for name in ("outflow", "chunks")]


@contextmanager
def _build_graph(edges: DataFrame) -> Iterator[_Graph]:
    with Scratch(edges.sparkSession) as scratch:
        edges = scratch.store(edges.withColumnRenamed("src", "node"))
        targets = edges.select(F.col("dst").alias("node"), F.lit(None).alias("weight"))
        nodes = scratch.store(
            edges.select("node", "weight")
            .union(targets)
            .groupBy("node")
            .agg(
                F.sum("weight").alias("outflow"),
                (F.floor(F.count("weight") / EDGES_PER_CHUNK) + 1).alias("chunks"),
            )
        )
        # Cached partitions are not coalesced, so size them to the graph. Otherwise a small graph
        # would incur the overhead of every shuffle partition in every iteration.
        num_cores = edges.sparkSession.sparkContext.defaultParallelism
        num_partitions = min(
            max(edges.count() // EDGES_PER_TASK, num_cores),
            get_shuffle_partitions(edges),
        )
        chunks = (
            skew_join(edges, nodes, ["node"])
            .withColumn("chunk", F.pmod(F.xxhash64("dst"), F.col("chunks")))
            .repartition(num_partitions, "node", "chunk")
            .groupBy("node", "chunk")
            .agg(
                F.collect_list(F.struct(F.col("dst").alias("node"), "weight")).alias(
                    "edges"
                )
            )
        )
        # Caching preserves the partitioning, so iterations never reshuffle the chunks.
        with cached(chunks) as chunks:
            yield _Graph(scratch, nodes, chunks)


def to_undirected(edges: DataFrame) -> DataFrame:
    """Return every edge in both directions, summing the weights of edges between the same nodes."""
    src, dst = F.col("src"), F.col("dst")
    is_reversed = F.coalesce(src > dst, dst.isNull())
    endpoints = [
        F.when(is_reversed, dst).otherwise(src),
        F.when(is_reversed, src).otherwise(dst),
    ]
    # Aggregate each pair once and mirror it afterwards to halve the shuffle.
    pairs = edges.groupBy(endpoints[0].alias("src"), endpoints[1].alias("dst"))
    pairs = pairs.agg(F.sum("weight").alias("weight"))
    is_self_loop = src.eqNullSafe(dst)
    weight = F.col("weight")
    forward = F.struct(src, dst)
    reverse = F.struct(dst.alias("src"), src.alias("dst"))
    directions = F.when(is_self_loop, F.array(forward)).otherwise(
        F.array(forward, reverse)
    )
    weight = F.when(is_self_loop, 2 * weight).otherwise(weight)
    return pairs.select(F.inline(directions), weight.alias("weight"))


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank `score` of each `node`, running exactly `iterations` iterations.

    Scores start uniform and sum to 1. Dangling nodes redistribute their scores uniformly.
    """
    with _build_graph(edges) as graph:
        node_count = graph.nodes.count()
        scores = graph.nodes.withColumn("score", F.lit(1 / max(node_count, 1)))
        rate = F.col("score") / F.col("outflow")
        inflow = F.coalesce(F.sum(F.col("rate") * F.col("weight")), F.lit(0.0)).alias(
            "inflow"
        )
        for _ in range(iterations if node_count else 0):
            inflows = graph.gather(
                graph.send(scores.withColumn("rate", rate), "rate"), inflow
            )
            dangling_mass = 1 - inflows.agg(F.sum("inflow")).first()[0]
            base_score = (1 - damping + damping * dangling_mass) / node_count
            scores = inflows.withColumn("score", base_score + damping * F.col("inflow"))
        return materialize(scores.select("node", "score"))


def detect_communities(edges: DataFrame, min_gain: float = 0.005) -> DataFrame:
    """Return each `node` with its `community` and `strength`. Requires edges in both directions.

    In each iteration most nodes join the neighbouring community with the highest modularity gain,
    as in the first phase of the Louvain method. Modularity discounts edges expected from degree
    alone, so a hub does not pull every node into one community. Community IDs are opaque numbers.

    Stops at the first iteration that improves modularity by less than `min_gain`.
    """
    if min_gain <= 0:
        raise ValueError("min_gain must be positive")
    with _build_graph(edges) as graph:
        total_weight = graph.nodes.agg(F.sum("outflow")).first()[0]
        strengths = graph.nodes.select("node", F.col("outflow").alias("strength"))
        is_current = F.col("outflow").isNotNull()
        volume_without_node = F.col("volume") - F.when(
            is_current, F.col("strength")
        ).otherwise(0)
        gain = F.col("weight") - F.col("strength") * (
            volume_without_node / total_weight
        )

        hot_keys = find_keys_to_salt(
            graph.chunks.select(F.inline("edges")), strengths, ["node"]
        )
        states = prev_states = graph.nodes.withColumn("community", F.xxhash64("node"))
        modularity = -1.0
        for iteration in itertools.count() if total_weight else []:
            candidates = skew_join(
                _get_candidate_communities(graph, states),
                strengths,
                ["node"],
                hot=hot_keys,
            )
            is_active = (
                F.pmod(F.xxhash64("node", F.lit(iteration)), 100) < ACTIVE_NODE_PERCENT
            )
            best = F.max(
                F.when(is_current | is_active, F.struct(gain, is_current, "community"))
            )
            current_gain = F.max(F.when(is_current, gain)).alias("at_home")
            next_states = graph.gather(
                candidates, best["community"].alias("community"), current_gain
            )
            # Up to a constant, the current-community gains sum to the modularity before the update.
            improvement = (
                next_states.agg(F.sum("at_home")).first()[0] / total_weight - modularity
            )
            if improvement < min_gain:
                states = states if improvement >= 0 else prev_states
                break
            prev_states, states, modularity = (
                states,
                next_states,
                modularity + improvement,
            )
        return materialize(
            states.select("node", "community", F.col("outflow").alias("strength"))
        )


def _get_candidate_communities(graph: _Graph, states: DataFrame) -> DataFrame:
    """Return each node's current and neighbouring communities, with `volume` and edge `weight`."""
    volumes = states.groupBy("community").agg(F.sum("outflow").alias("volume"))
    messages = graph.send(
        skew_join(states, volumes, ["community"]), "community", "volume"
    )
    weight = F.coalesce(F.sum("weight"), F.lit(0)).alias("weight")
    return messages.groupBy("node", "community", "volume").agg(
        weight, *_node_attribute_aggregates()
    )


def compute_spectral_embeddings(
    edges: DataFrame,
    dimensions: int = 32,
    steps: int = 4,
    names: DataFrame | None = None,
) -> DataFrame:
    """Compute a unit `vector` for each `node`. Requires edges in both directions.

    Approximates the leading eigenvectors of the regularized, degree-normalized adjacency matrix by
    a randomized power method (Halko, Martinsson and Tropp 2011; Qin and Rohe 2013). Nodes with
    similar neighbourhoods get similar directions. Only small square matrices are ever collected.

    If nodes are already integer indices without large gaps, pass `names` to save two joins. It maps
    each `node` to the `name` that seeds its random initial vector.
    """
    with Scratch(edges.sparkSession) as scratch:
        if names is None:
            edges = scratch.store(edges)
            nodes = edges.select(F.col("src").alias("name")).distinct()
            names = scratch.store(
                with_overall_position(nodes, ["name"]).toDF("name", "node")
            )
            for endpoint in ("src", "dst"):
                edges = skew_join(edges, names.toDF(endpoint, "node"), [endpoint])
                edges = edges.drop(endpoint).withColumnRenamed("node", endpoint)
            embeddings = compute_spectral_embeddings(
                edges, dimensions, steps, names
            ).join(names, "node")
            return materialize(embeddings.select(F.col("name").alias("node"), "vector"))

        axes = range(1, dimensions + 1)
        signs = F.array(
            *(F.signum(F.xxhash64(F.lit(axis), "name")).cast("byte") for axis in axes)
        )
        initial_vectors = names.select("node", signs.alias("signs"))
        states, gram = stripes.run_power_iteration(
            scratch, edges, initial_vectors, dimensions, steps
        )
        # Whitening the last iteration's input weights each direction by its eigenvalue only once.
        rotate = partial(_rotate_and_normalize, _compute_whitening_matrix(gram))
        return materialize(states.mapInArrow(rotate, states.schema))


def _compute_whitening_matrix(gram: np.ndarray) -> np.ndarray:
    """Compute the whitening matrix for `gram`, with rows ordered by descending eigenvalue."""
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    eigenvalues[eigenvalues <= 1e-12 * eigenvalues.max()] = np.inf
    return (eigenvectors / np.sqrt(eigenvalues)).T[::-1]


def _rotate_and_normalize(
    matrix: np.ndarray, batches: stripes.Batches
) -> stripes.Batches:
    for batch in batches:
        rotated = stripes.vectors_to_matrix(batch["vector"], len(matrix)) @ matrix.T
        norms = np.linalg.norm(rotated, axis=1, keepdims=True)
        vectors = stripes.matrix_to_vectors(rotated / np.where(norms > 0, norms, 1))
        yield pa.record_batch([batch["node"], vectors], ["node", "vector"])
