import numpy as np
import pyarrow as pa
import pytest

from playmart.llm import quality
from playmart.llm.arrays import Texts
from playmart.llm.quality import fit_knn_model, score_quality, knn_vote
from tests.llm.corpus import (
    create_df,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)


def generate_low_quality_text(seed: int) -> str:
    """Generate text with all caps, excess symbols, keyword stuffing or a repeated sentence."""
    words = generate_text(seed, 60).split()
    variants = [
        "!! ".join(words).upper(),
        "### ".join(words),
        " ".join(word for word in words[:6] for _ in range(10)),
        " ".join(words[:8] * 8),
    ]
    return variants[seed // 2 % len(variants)]


def test_classifies_quality_of_held_out_documents(spark):
    texts = [
        generate_text(n, 60) if n % 2 else generate_low_quality_text(n)
        for n in range(600)
    ] + [generate_text(1, 200_000)]
    documents = create_documents_df(spark, texts)
    labels_df = create_df(spark, [(n, n % 2) for n in range(500)], "labels")
    model = fit_knn_model(documents, labels_df, max_examples=400)
    assert model.vectors.shape == (400, 48)
    scores = dict(score_quality(documents, model).select("doc_id", "score").collect())
    assert [round(scores[n]) for n in range(500, 600)] == [0, 1] * 50
    assert 0 <= scores[600] <= 1


def test_blockwise_knn_vote_matches_brute_force(monkeypatch):
    monkeypatch.setattr(quality, "BLOCK_PRODUCTS", 700)
    rng = np.random.default_rng(0)
    points = rng.normal(size=(250, 6))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    vectors = points[:50]
    examples = points[50:]
    labels = rng.integers(0, 2, 200).astype(float)
    expected = []
    for vector in vectors:
        nearest = np.argsort(examples @ vector)[-7:]
        expected.append(
            np.average(labels[nearest], weights=(examples[nearest] @ vector) ** 2)
        )
    assert knn_vote(vectors, examples, labels, 7, 2) == pytest.approx(expected)


def test_scores_match_reference_svd_and_knn_on_same_features(spark):
    texts = [
        generate_text(n, 20 + n % 50) if n % 3 else generate_low_quality_text(n)
        for n in range(260)
    ]
    labels = np.arange(200) % 7 % 2
    documents = create_documents_df(spark, texts)
    labels_df = create_df(spark, list(enumerate(labels)), "labels")
    scored_df = score_quality(
        documents, fit_knn_model(documents, labels_df, dimensions=12), 9
    )

    features = quality._term_frequencies(Texts.of(pa.array(texts))).astype(float)
    features *= 1 + np.log(201 / (1 + (features[:200] > 0).sum(axis=0)))
    feature_groups = zip(
        np.split(features, quality.FAMILY_OFFSETS[1:], axis=1), quality.FAMILY_WEIGHTS
    )
    points = np.hstack(
        [
            weight * group / np.linalg.norm(group, axis=1)[:, None]
            for group, weight in feature_groups
        ]
    )
    points = points @ np.linalg.svd(points[:200])[2][:12].T
    points /= np.linalg.norm(points, axis=1)[:, None]
    expected = [
        np.average(
            labels[np.argsort(similarities)[-9:]],
            weights=np.sort(similarities)[-9:] ** 8,
        )
        for similarities in points @ points[:200].T
    ]
    # The library stores term features in half precision, which can swap nearly tied neighbours.
    scores = [row.score for row in scored_df.orderBy("doc_id").collect()]
    assert np.isclose(scores, expected, atol=1e-3).mean() > 0.98


def test_knn_vote_includes_all_tied_neighbours():
    examples = np.ones((4, 1))
    labels = np.array([0.0, 1, 1, 1])
    assert knn_vote(np.ones((1, 1)), examples, labels, 1, 8) == pytest.approx([0.75])


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (1, "good text"),
        (1, "good text"),
        (2, "BAD!!"),
        (3, None),
        (None, ""),
        (4, "other"),
    ]
    documents = with_conflicting_columns(create_df(spark, rows))
    labels_df = create_df(
        spark, [(1, 1), (1, 1), (2, 0), (3, 0), (4, None), (None, 1), (99, 1)], "labels"
    )
    scored_df = score_quality(documents, fit_knn_model(documents, labels_df))
    scores = {row.text: row.score for row in scored_df.collect()}
    assert (
        scored_df.count() == 6 and scores["good text"] > 0.9 and scores["BAD!!"] < 0.1
    )
    assert scores[None] == scores[""] == pytest.approx(1 / 3)


def test_handles_empty_tables(spark):
    empty_model = fit_knn_model(
        create_documents_df(spark, []), create_df(spark, [], "labels")
    )
    assert [
        row.score
        for row in score_quality(
            create_documents_df(spark, ["a"]), empty_model
        ).collect()
    ] == [0.5]
    assert score_quality(create_documents_df(spark, []), empty_model).collect() == []
