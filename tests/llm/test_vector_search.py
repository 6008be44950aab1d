import numpy as np
import pytest
from pyspark.sql import functions as F

from playmart.llm import vector_search
from playmart.llm.vector_search import ApproximationFile, to_fixed_point, top_k
from tests.llm.corpus import create_df, with_conflicting_columns
from tests.support import assert_same_rows


def brute_force_knn(vectors: np.ndarray, query_ids: range, k: int) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        scores = (vectors @ vectors[query_id]).tolist()
        ranked = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate(scores)
            if vec_id != query_id
        )
        rows += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return rows


@pytest.mark.parametrize("bits, spread", [(1, 2), (6, 100), (8, 10**8)])
def test_matches_brute_force_across_blocks_and_ties(spark, monkeypatch, bits, spread):
    monkeypatch.setattr(vector_search, "BLOCK_COMPONENTS", 1000)
    vectors = np.random.default_rng(bits).integers(-spread, spread, (600, 12))
    vectors[::3] = vectors[0]
    vectors[7] = 0
    vectors_df = spark.createDataFrame(
        enumerate(vectors.tolist()), "vec_id long, vector array<long>"
    )
    result_df = top_k(vectors_df.filter("vec_id % 7 = 0"), vectors_df, k=5, bits=bits)
    assert_same_rows(result_df, brute_force_knn(vectors, range(0, 600, 7), 5))


def test_refinement_reads_few_exact_vectors():
    vectors = np.random.default_rng(0).normal(0, 32, (8000, 64)).round()
    va_file = ApproximationFile.build(np.arange(8000), vectors, bits=6)
    read_counts = [
        va_file.refine(vectors, query, candidates, upper_bounds, k=5)[2]
        for query, (candidates, _, upper_bounds) in zip(
            vectors, va_file.scan(np.arange(50), vectors[:50])
        )
    ]
    assert 5 <= np.mean(read_counts) < 0.02 * len(vectors)


def test_scan_reads_only_quantised_vectors_and_prunes_most_blocks(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_COMPONENTS", 800)
    calls, original_tiles = [], vector_search._tiles

    def tiles_spy(queries_df, blocks_df):
        calls.append(
            (queries_df.count(), blocks_df.count(), "exact" in blocks_df.columns)
        )
        return original_tiles(queries_df, blocks_df)

    monkeypatch.setattr(vector_search, "_tiles", tiles_spy)
    vectors = np.random.default_rng(1).integers(-1000, 1000, (4000, 8))
    vectors_df = spark.createDataFrame(
        enumerate(vectors.tolist()), "vec_id long, vector array<long>"
    )
    result_df = top_k(vectors_df.filter("vec_id % 20 = 0"), vectors_df, k=2)
    assert_same_rows(result_df, brute_force_knn(vectors, range(0, 4000, 20), 2))
    scan_call, (probe_count, exact_block_count, _) = calls
    assert (
        scan_call == (200 * 40, 2 * 40, False)
        and probe_count < 200 * 4
        and exact_block_count <= 40
    )


def test_large_magnitude_vectors_are_included_and_ranked_exactly(spark):
    rows = [
        (0, [1.0, 1.0]),
        (1, [1e7, 0.0]),
        (2, [1e30, 0.0]),
        (3, [1e30, 0.5]),
        (4, [2.0, 0.0]),
    ]
    rows += [(5, [-3e38, 0.0]), (6, [-3e38, 1.0])]
    vectors_df = create_df(spark, rows, "embeddings").withColumn(
        "vector", to_fixed_point(F.col("embedding"))
    )
    ranked_df = (
        top_k(vectors_df.filter("vec_id = 0"), vectors_df)
        .orderBy("rank")
        .select("vec_id", "score")
    )
    expected = [(3, None), (2, None), (1, 65536 * 10**7), (4, 65536 * 2), (6, None)]
    assert list(map(tuple, ranked_df.collect())) == expected


def test_handles_edge_case_vectors_and_conflicting_columns(spark):
    rows = [
        (0, [1.0, -0.001]),
        (0, [1.0, -0.001]),
        (1, [0.5]),
        (2, []),
        (3, None),
        (None, [9.0]),
    ]
    rows += [(4, [1.0, None]), (5, [float("nan"), 1.0]), (6, [float("inf")])]
    vectors_df = with_conflicting_columns(create_df(spark, rows, "embeddings"))
    vectors_df = vectors_df.withColumn("vector", to_fixed_point(F.col("embedding")))
    result_df = top_k(vectors_df.filter("vec_id IN (0, 3)"), vectors_df)
    assert_same_rows(result_df, [(0, 1, 1, 256 * 128), (0, 2, 2, 0)])
    assert top_k(vectors_df, vectors_df.filter("false")).isEmpty()
    assert top_k(vectors_df.filter("false"), vectors_df).isEmpty()
