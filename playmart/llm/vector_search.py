"""Exact top-k inner product search using vector-approximation files (Weber, Schek, Blott).

Each block of vectors is quantised to one small cell index per component. Scanning only the cells
gives a lower and an upper bound for every score. Exact vectors are then read in bound order until
no unread vector can enter the result. Maximising the inner product is equivalent to minimising its
negation, so a score's upper bound corresponds to a distance's lower bound.

Only the cells are replicated to every query block. For each query, the scan yields a lower bound on
the k-th best score and the few candidate blocks that could reach it. The query is then routed to
those blocks, whose exact vectors are shuffled once. Each stage returns at most k values per query
and block, regardless of ties.
"""

import io
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from playmart.llm.arrays import group_indices, positions_in_group
from playmart.llm.frames import CheckpointStore, materialise, join_lookup

BLOCK_COMPONENTS = 1 << 20
SCAN_PRODUCTS = 1 << 21

_LONG_MAX = 2**63 - 1
# Wide enough for any sum of products of two doubles.
_SCORE_BYTES = 264


def to_fixed_point(vector: Column, scale: int = 256) -> Column:
    """Convert each component x to the integer floor(scale * x), stored exactly as a double.

    Returns null if the vector is null or contains a null or non-finite component.
    """
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    floored = F.transform(scaled, lambda x: F.rint(x) - (F.rint(x) > x).cast("double"))
    return F.when(F.forall(scaled, lambda x: F.abs(x) < math.inf), floored)


@dataclass(frozen=True)
class ApproximationFile:
    """A block of quantised vectors. In dimension d, cell c spans `lows[c, d]` to `highs[c, d]`."""

    ids: np.ndarray
    cells: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, vectors: np.ndarray, bits: int
    ) -> "ApproximationFile":
        """Quantise each dimension into 2 ** `bits` cells of roughly equal frequency."""
        sorted_values = np.sort(vectors, axis=0)
        edges = np.arange((1 << bits) + 1) * len(ids) >> bits
        lows = sorted_values[edges[:-1]]
        highs = sorted_values[np.maximum(edges[1:] - 1, edges[:-1])]
        cells = np.empty(vectors.shape, np.uint8)
        for dimension, values in enumerate(vectors.T):
            cells[:, dimension] = np.searchsorted(highs[:, dimension], values)
        return cls(ids, cells, lows, highs)

    def scan(self, query_ids: np.ndarray, queries: np.ndarray) -> Iterator[tuple]:
        """Yield vector indices and lower and upper score bounds per query, excluding its own id."""
        lows, highs = (
            np.take_along_axis(edges, self.cells, 0)
            for edges in (self.lows, self.highs)
        )
        centres = (lows + highs) / 2
        # The second term allows for rounding error in the floating-point products.
        radii = (highs - lows) / 2 + 1e-12 * np.maximum(-lows, highs)
        batch_size = max(SCAN_PRODUCTS // len(self.ids), 1)
        for start in range(0, len(queries), batch_size):
            batch = queries[start : start + batch_size]
            estimates = batch @ centres.T
            margins = np.abs(batch) @ radii.T
            for query_id, estimate, margin in zip(
                query_ids[start:], estimates, margins
            ):
                indices = np.flatnonzero(self.ids != query_id)
                lower = np.fmax(estimate - margin, -np.inf)
                upper = np.fmin(estimate + margin, np.inf)
                yield indices, np.ceil(lower[indices]), np.floor(upper[indices])

    def refine(
        self,
        vectors: np.ndarray,
        query: np.ndarray,
        places: np.ndarray,
        upper: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the top k ids and scores at indices `places`, and the count of `vectors` read."""
        order = np.argsort(-upper, kind="stable")
        ids = self.ids[:0]
        scores = np.empty(0, np.int64)
        n_read = 0
        while n_read < len(order) and (
            len(ids) < k or upper[order[n_read]].item() >= int(scores[-1])
        ):
            batch_indices = places[order[n_read : 2 * n_read + k]]
            n_read += len(batch_indices)
            ids = np.concatenate([ids, self.ids[batch_indices]])
            scores = np.concatenate(
                [scores, _exact_products(vectors[batch_indices], query)]
            )
            top_indices = np.lexsort((ids, -scores))[:k]
            ids = ids[top_indices]
            scores = scores[top_indices]
        return ids, scores, n_read


def top_k(
    queries: DataFrame, vectors: DataFrame, k: int = 5, bits: int = 6
) -> DataFrame:
    """Return `query_id`, `rank`, `vec_id` and `score` for each query's k highest inner products.

    Both inputs need `vec_id` and a `vector` of integers representable as doubles, as produced by
    `to_fixed_point`. A query never matches its own id, and ties go to the smaller id. A score that
    overflows 64 bits is ranked exactly but returned as null.

    Rows with a null id or vector are dropped, and duplicate ids keep the greatest vector. Shorter
    vectors are zero-padded. Other columns are ignored, and the result is empty if either input is
    empty.
    """
    if k < 1 or not 1 <= bits <= 8:
        raise ValueError("k must be positive, and bits from 1 to 8")
    with CheckpointStore(vectors.sparkSession) as steps:
        queries, vectors = steps.store(_deduplicate_by_id(queries)), steps.store(
            _deduplicate_by_id(vectors)
        )
        (n_queries, query_width), (n_vectors, vector_width) = (
            df.agg(F.count("*"), F.max(F.size("vector"))).first()
            for df in (queries, vectors)
        )
        width = max(query_width or 1, vector_width or 1)
        rows_per_block = max(BLOCK_COMPONENTS // width, 1)
        block_counts = [
            max(math.ceil(count / rows_per_block), 1)
            for count in (n_queries, n_vectors)
        ]
        files = steps.store(_files(vectors, block_counts[1], width, bits))
        bounds = steps.store(
            _compute_score_bounds(queries, files.drop("exact"), *block_counts, width, k)
        )
        requests = steps.store(
            _select_candidate_blocks(bounds, k).join(queries, "vec_id")
        )
        matches = _rescore_candidates(requests, files, rows_per_block, width, k, steps)

        order = [F.desc("score"), F.desc("whole_score"), "vec_id"]
        rank = (
            F.row_number()
            .over(Window.partitionBy("query_id").orderBy(*order))
            .alias("rank")
        )
        score = F.when(F.col("fits"), F.col("score")).alias("score")
        return materialise(
            matches.select("query_id", rank, "vec_id", score).where(F.col("rank") <= k)
        )


def _files(vectors: DataFrame, n_blocks: int, width: int, bits: int) -> DataFrame:
    """Build one row per vector block, with its serialised `cells` and `exact` vectors."""

    def quantise_block(key: tuple, rows: pa.Table) -> pa.Table:
        matrix = _to_matrix(rows, width)
        approximation = asdict(
            ApproximationFile.build(rows["vec_id"].to_numpy(), matrix, bits)
        )
        serialised = {
            "cells": [_serialise_arrays(**approximation)],
            "exact": [_serialise_arrays(vectors=matrix)],
        }
        return pa.table({"vector_block": [key[0].as_py()], **serialised})

    grouped = vectors.withColumn("vector_block", _block_id(n_blocks)).groupBy(
        "vector_block"
    )
    return grouped.applyInArrow(
        quantise_block, "vector_block long, cells binary, exact binary"
    )


def _compute_score_bounds(
    queries: DataFrame,
    files: DataFrame,
    n_query_blocks: int,
    n_vector_blocks: int,
    width: int,
    k: int,
) -> DataFrame:
    """Compute score bounds for each query and vector block.

    `floors` holds the k highest lower bounds, and `ceiling` the highest upper bound.
    """
    schema = pa.schema(
        {
            "vec_id": pa.int64(),
            "vector_block": pa.int64(),
            "floors": pa.list_(pa.float64()),
            "ceiling": pa.float64(),
        }
    )

    def scan_tile(asked: pa.Table, files: pa.Table) -> pa.Table:
        bounds, query_ids = [], asked["vec_id"].to_numpy()
        for file in files.to_pylist():
            block = ApproximationFile(**_deserialise_arrays(file["cells"]))
            scan_results = block.scan(query_ids, _to_matrix(asked, width))
            for query_id, (indices, lower, upper) in zip(query_ids, scan_results):
                if len(indices):
                    top_lower_bounds = np.partition(lower, -min(k, len(lower)))[-k:]
                    bounds.append(
                        (query_id, file["vector_block"], top_lower_bounds, upper.max())
                    )
        return _to_arrow_table(bounds, schema)

    tiled_queries = queries.withColumn("query_block", _block_id(n_query_blocks))
    tiled_queries = tiled_queries.withColumn(
        "vector_block", _explode_block_ids(n_vector_blocks)
    )
    tiles = _tiles(
        tiled_queries,
        files.withColumn("query_block", _explode_block_ids(n_query_blocks)),
    )
    return tiles.applyInArrow(scan_tile, from_arrow_schema(schema))


def _select_candidate_blocks(bounds: DataFrame, k: int) -> DataFrame:
    """Return the blocks each query must read, with `certain`, a lower bound on its k-th score."""
    lower_bounds = bounds.select("vec_id", F.explode("floors").alias("certain"))
    rank = F.row_number().over(Window.partitionBy("vec_id").orderBy(F.desc("certain")))
    thresholds = (
        lower_bounds.withColumn("place", rank).where(F.col("place") == k).drop("place")
    )
    candidates = (
        bounds.drop("floors")
        .join(thresholds, "vec_id", "left")
        .fillna(-math.inf, ["certain"])
    )
    return candidates.where(F.col("ceiling") >= F.col("certain")).drop("ceiling")


def _rescore_candidates(
    requests: DataFrame,
    files: DataFrame,
    rows_per_block: int,
    width: int,
    k: int,
    steps: CheckpointStore,
) -> DataFrame:
    """Return the top k vectors per request, splitting a hot block's queries into several groups.

    `score` is clamped to the range of a long. At those limits, `whole_score` holds an
    order-preserving binary encoding of the exact score.
    """
    long_fields = dict.fromkeys(["query_id", "vec_id", "score"], pa.int64())
    schema = pa.schema(long_fields | {"fits": pa.bool_(), "whole_score": pa.binary()})

    def rescore_tile(asked: pa.Table, files: pa.Table) -> pa.Table:
        (file,), matches = files.to_pylist(), []
        block = ApproximationFile(**_deserialise_arrays(file["cells"]))
        vectors = _deserialise_arrays(file["exact"])["vectors"]
        queries = _to_matrix(asked, width)
        query_ids = asked["vec_id"].to_numpy()
        thresholds = asked["certain"].to_numpy()
        for i, (indices, _, upper) in enumerate(block.scan(query_ids, queries)):
            is_candidate = upper >= thresholds[i]
            ids, scores, _ = block.refine(
                vectors, queries[i], indices[is_candidate], upper[is_candidate], k
            )
            matches += [
                (query_ids[i], *match)
                for match in map(_build_match_row, ids, scores.tolist())
            ]
        return _to_arrow_table(matches, schema)

    n_splits = F.ceil(F.count("*") / rows_per_block).alias("parts")
    split_counts = steps.store(requests.groupBy("vector_block").agg(n_splits))
    block_requests, requested_files = (
        join_lookup(df, split_counts, "vector_block") for df in (requests, files)
    )
    tiles = _tiles(
        block_requests.withColumn("query_block", _block_id(F.col("parts"))).drop(
            "parts"
        ),
        requested_files.withColumn(
            "query_block", _explode_block_ids(F.col("parts"))
        ).drop("parts"),
    )
    return tiles.applyInArrow(rescore_tile, from_arrow_schema(schema))


def _exact_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Compute exact inner products.

    Doubles are exact only while all sums stay below 2 ** 53, so larger inputs use Python integers.
    """
    if (np.abs(vectors) @ np.abs(query)).max() < 2.0**52:
        return (vectors @ query).astype(np.int64)
    to_python_int = np.vectorize(int, otypes=[object])
    return to_python_int(vectors) @ to_python_int(query)


def _build_match_row(vec_id: int, score: int) -> tuple:
    clamped = min(max(score, -_LONG_MAX - 1), _LONG_MAX)
    if abs(clamped) < _LONG_MAX:
        return vec_id, score, True, None
    offset_score = score + 256**_SCORE_BYTES // 2
    return vec_id, clamped, clamped == score, offset_score.to_bytes(_SCORE_BYTES, "big")


def _deduplicate_by_id(rows: DataFrame) -> DataFrame:
    typed = rows.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<double>")
    )
    return typed.dropna().groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _tiles(asked: DataFrame, files: DataFrame):
    tile_keys = ["query_block", "vector_block"]
    return asked.groupBy(*tile_keys).cogroup(files.groupBy(*tile_keys))


def _block_id(n_blocks: int | Column) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks))


def _explode_block_ids(n_blocks: int | Column) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_blocks - 1)))


def _to_matrix(rows: pa.Table, width: int) -> np.ndarray:
    sizes = pc.list_value_length(rows["vector"]).to_numpy()
    matrix = np.zeros((len(rows), width))
    matrix[group_indices(sizes), positions_in_group(sizes)] = pc.list_flatten(
        rows["vector"]
    ).to_numpy()
    return matrix


def _to_arrow_table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return (
        pa.table(list(map(list, zip(*rows))), schema=schema)
        if rows
        else schema.empty_table()
    )


def _serialise_arrays(**arrays: np.ndarray) -> bytes:
    buffer = io.BytesIO()
    np.savez(buffer, **arrays)
    return buffer.getvalue()


def _deserialise_arrays(data: bytes) -> dict[str, np.ndarray]:
    return dict(np.load(io.BytesIO(data)))
