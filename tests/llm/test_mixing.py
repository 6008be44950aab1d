import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from playmart.llm.mixing import (
    fit_classifier,
    fit_mixture,
    resample,
    with_sampling_rates,
)
from tests.llm.corpus import (
    SYLLABLES,
    create_df,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def generate_domain_text(seed: int, domain: str, num_words: int = 40) -> str:
    """Generate text from a small domain-specific vocabulary."""
    vocabulary = generate_text(0, 60, domain).split()
    return " ".join(vocabulary[(seed + n * n) % 60] for n in range(num_words))


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [
        (n, generate_domain_text(n, domain), domain)
        for n in range(30)
        for domain in SYLLABLES
    ]
    return fit_classifier(create_df(spark, rows), "lang")


@pytest.fixture(scope="module")
def lopsided(spark):
    domains = ["ka"] * 2400 + ["sch"] * 450 + ["é"] * 150
    rows = [
        (n, generate_domain_text(n, domain), domain) for n, domain in enumerate(domains)
    ]
    rows += [
        (
            5000 + n,
            f"{generate_domain_text(n, 'ka', 20)} {generate_domain_text(n, 'é', 20)}",
        )
        for n in range(100)
    ]
    return create_df(spark, rows)


def test_expected_token_totals_match_targets_with_unlabelled_text(lopsided, classifier):
    mixture = fit_mixture(
        lopsided, classifier, {"ka": 2, "sch": 1, "é": 1}, budget=60_000
    )
    assert mixture.targets == {"ka": 30_000, "sch": 15_000, "é": 15_000}
    rates_df = with_sampling_rates(lopsided, mixture)
    totals_df = rates_df.agg(
        *(
            F.sum(F.expr(f"n_tokens * rate * posterior['{name}']"))
            for name in mixture.targets
        )
    )
    assert list(totals_df.first()) == pytest.approx(
        list(mixture.targets.values()), rel=0.003
    )
    assert rates_df.filter(
        "posterior[lang] < 0.99 OR rate NOT BETWEEN 0 AND 4"
    ).isEmpty()
    assert not rates_df.filter("posterior['ka'] BETWEEN 0.1 AND 0.9").isEmpty()
    sample_counts = dict(resample(lopsided, mixture).groupBy("lang").count().collect())
    assert sample_counts["sch"] == pytest.approx(15_000 / 40, rel=0.1)
    assert sum(sample_counts.values()) == rates_df.agg(F.sum("copies")).first()[0]


def test_rates_stay_within_bounds_when_targets_are_infeasible(lopsided, classifier):
    mixture = fit_mixture(
        lopsided, classifier, {"sch": 1, "é": 9}, budget=90_000, max_rate=2
    )
    rates = dict(
        with_sampling_rates(lopsided, mixture)
        .groupBy("lang")
        .agg(F.avg("rate"))
        .collect()
    )
    assert [rates[name] for name in SYLLABLES] == pytest.approx([0, 0.5, 2], abs=0.02)
    assert mixture.expected["é"] < mixture.targets["é"] and not mixture.converged


def test_sources_with_similar_text_are_balanced_by_source_label(spark):
    sources = ["hot"] * 1500 + ["b"] * 300 + ["c"] * 200
    documents = create_df(
        spark,
        [
            (n, generate_domain_text(n, "ka"), None, name)
            for n, name in enumerate(sources)
        ],
    )
    mixture = fit_mixture(
        documents, fit_classifier(documents, "source"), source="source", budget=24_000
    )
    rate_sums = dict(
        with_sampling_rates(documents, mixture)
        .groupBy("source")
        .agg(F.sum("rate"))
        .collect()
    )
    assert rate_sums == pytest.approx({"hot": 200, "b": 200, "c": 200}, rel=0.05)


@pytest.mark.parametrize("max_rate", [1, 4])
def test_rare_sources_get_max_rate_without_reducing_sample_size(spark, max_rate):
    def fit_and_sum_rates(sources: list[str]):
        rows = [
            (n, generate_domain_text(n, "ka"), None, name)
            for n, name in enumerate(sources)
        ]
        documents = create_df(spark, rows)
        classifier = fit_classifier(documents, "source")
        mixture = fit_mixture(documents, classifier, max_rate=max_rate, source="source")
        rate_sums_df = (
            with_sampling_rates(documents, mixture).groupBy("source").agg(F.sum("rate"))
        )
        return mixture, dict(rate_sums_df.collect())

    base_sources = ["hot"] * 600 + ["b"] * 220 + ["c"] * 180
    (_, before), (mixture, after) = fit_and_sum_rates(base_sources), fit_and_sum_rates(
        [*base_sources, "hto", *["rare"] * 15]
    )
    assert sum(after.values()) == pytest.approx(sum(before.values()), rel=0.05)
    assert (after["hto"], after["rare"]) == (max_rate, 15 * max_rate)
    assert mixture.converged and mixture.scarce == ["hto", "rare"]
    assert mixture.expected == pytest.approx(mixture.targets, rel=0.002)


def test_unclipped_rates_match_least_squares_solution(lopsided, classifier):
    mixture = fit_mixture(
        lopsided, classifier, {"ka": 6, "sch": 2, "é": 1}, budget=90_000
    )
    rows = with_sampling_rates(lopsided, mixture).collect()
    sqrt_tokens = np.sqrt([len(row.text.split()) for row in rows])
    design_matrix = (
        np.array([[row.posterior[name] for row in rows] for name in mixture.targets])
        * sqrt_tokens
    )
    residuals = np.array(list(mixture.targets.values())) - design_matrix @ sqrt_tokens
    expected_rates = 1 + np.linalg.lstsq(design_matrix, residuals)[0] / sqrt_tokens
    assert [row.rate for row in rows] == pytest.approx(expected_rates, abs=1e-6)


def test_adding_rates_does_not_shuffle_text_column(
    lopsided, classifier, no_broadcast, capsys
):
    rates_df = with_sampling_rates(
        lopsided, fit_mixture(lopsided, classifier, max_steps=0)
    )
    rates_df.select("doc_id", "rate").explain("formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)
    assert shuffle_inputs and not any("text#" in columns for columns in shuffle_inputs)


def test_handles_edge_case_rows_and_conflicting_columns(spark, classifier):
    rows = [
        (1, None),
        (2, ""),
        (None, "ka"),
        (None, "ka"),
        (3, generate_domain_text(1, "é", 200_000), "", "é"),
    ]
    documents = with_conflicting_columns(create_df(spark, rows))
    mixture = fit_mixture(documents, classifier, source="source", max_steps=2)
    token_counts = [(1, 0), (2, 0), (None, 1), (None, 1), (3, 200_000)]
    assert_same_rows(
        with_sampling_rates(documents, mixture).selectExpr(
            "doc_id", "n_tokens", "rate >= 0", "word"
        ),
        [(doc_id, n_tokens, True, "mine") for doc_id, n_tokens in token_counts],
    )
    assert resample(documents, mixture).columns == documents.columns


def test_handles_empty_tables_and_rejects_invalid_weights(spark, classifier):
    empty_df = create_documents_df(spark, [])
    single_row_df = create_documents_df(spark, ["a"])
    assert resample(empty_df, fit_mixture(empty_df, classifier)).isEmpty()
    assert (
        resample(
            single_row_df,
            fit_mixture(single_row_df, fit_classifier(empty_df, "source")),
        ).count()
        == 1
    )
    for weights in ({"nobody": 1}, {"ka": -1, "sch": 2}, {"ka": 0}):
        with pytest.raises(ValueError):
            fit_mixture(single_row_df, classifier, weights)
