"""Resample a corpus to target domain weights using soft domain assignments.

A naive Bayes classifier, fitted to a labelled table, gives each document a posterior over the
domains, and the document's tokens count toward each domain in that proportion. Projected gradient
descent then finds a sampling rate (expected number of copies) for each document that brings the
expected token totals as close to the targets as the rate bounds allow. All per-document work uses
built-in Spark expressions; only one value per pair of domains is collected to the driver.
"""

import math
import operator
from collections.abc import Iterable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import reduce
from itertools import compress

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.frames import (
    CheckpointStore,
    join_results,
    broadcast_if_small,
    materialise,
    literal_array,
    temp_column_name,
)

NUM_BUCKETS = 4096
EVIDENCE_WORDS = 10
PRIOR_WORDS = 1000
MAX_DOMAINS = 256
# A domain is too scarce to limit the default budget if it has less than STRAY_SHARE of its target
# share of the corpus, or supports less than SCARCE_SHARE of the budget the median domain supports.
STRAY_SHARE = 0.05
SCARCE_SHARE = 0.5
KEY_COLUMNS = ["doc_id", "row_hash"]


@dataclass(frozen=True)
class DomainClassifier:
    """A naive Bayes model. `table` holds each word hash `bucket`'s log probability per domain."""

    domains: list[str]
    table: DataFrame


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling `rates`, with the target and expected token totals per domain.

    `converged` is true if all totals are within tolerance. `scarce` lists the domains that could
    not fill their target shares and are sampled at the maximum rate.
    """

    rates: DataFrame
    source: str | None
    targets: dict[str, float]
    expected: dict[str, float]
    converged: bool
    scarce: list[str]


def fit_classifier(
    labelled: DataFrame, label_col: str, samples_per_domain: int = 1000
) -> DomainClassifier:
    """Fit a classifier on about `samples_per_domain` texts per non-null domain in `label_col`.

    Raises ValueError above `MAX_DOMAINS` domains, since every document gets a posterior for each.
    """
    df = labelled.select(F.col(label_col).cast("string").alias("domain"), "text")
    df = df.filter(F.col("domain").isNotNull())
    doc_counts = dict(df.groupBy("domain").count().take(MAX_DOMAINS + 1))
    if len(doc_counts) > MAX_DOMAINS:
        raise ValueError(
            f"{label_col} has over {MAX_DOMAINS} values; group them into broader domains"
        )
    domains = sorted(doc_counts)
    index = F.array_position(F.lit(domains).cast("array<string>"), F.col("domain")) - 1
    fractions = literal_array(
        [samples_per_domain / doc_counts[domain] for domain in domains], "double"
    )
    sample = df.filter(
        _deterministic_uniform("domain", "text") < F.get(fractions, index.cast("int"))
    )
    words = sample.select(index.alias("index"), F.explode(_tokenise()).alias("word"))
    words = words.filter(F.col("word") != "")
    counts = materialise(
        words.groupBy("index", _hash_bucket(F.col("word")).alias("bucket")).count()
    )
    totals = dict(counts.groupBy("index").agg(F.sum("count")).collect())

    # Smooth toward the pooled distribution; add-one smoothing would favour large domains.
    pooled = F.sum("count") / max(sum(totals.values()), 1)

    def log_probability(index: int) -> Column:
        count = F.coalesce(
            F.sum(F.when(F.col("index") == index, F.col("count"))), F.lit(0)
        )
        smoothed = (count + PRIOR_WORDS * pooled) / (totals.get(index, 0) + PRIOR_WORDS)
        return F.log(smoothed).alias(f"log_{index}")

    columns = [pooled.alias("pooled"), *map(log_probability, range(len(domains)))]
    return DomainClassifier(
        domains, materialise(counts.groupBy("bucket").agg(*columns))
    )


def compute_domain_posteriors(
    documents: DataFrame,
    classifier: DomainClassifier,
    source: str | None,
    source_prior: float,
) -> DataFrame:
    """Return `n_rows`, `n_tokens` and the posteriors `p_0`, `p_1`, ... for each distinct row.

    The domain named in the `source` column has prior probability `source_prior`. Log likelihoods
    are averaged over all words and weighted as at most `EVIDENCE_WORDS` words, because naive Bayes
    is overconfident on long texts.
    """
    domains = classifier.domains
    indices = range(len(domains))
    source_domain = (
        F.col(source).cast("string") if source else F.lit(None).cast("string")
    )
    words = documents.select(
        *(key.alias(name) for name, key in _key_expressions(source).items()),
        F.array_position(F.lit(domains).cast("array<string>"), source_domain).alias(
            "named"
        ),
        _tokenise().alias("words"),
    )
    # Explode in a separate select, or the keys would be recomputed for every word.
    log_likelihoods = (
        words.select(
            *KEY_COLUMNS, "named", F.posexplode_outer("words").alias("place", "word")
        )
        .withColumn("bucket", F.when(F.col("word") != "", _hash_bucket(F.col("word"))))
        .join(F.broadcast(classifier.table), "bucket", "left")
        .groupBy(*KEY_COLUMNS, "named")
        .agg(
            F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("n_rows"),
            F.count("bucket").alias("n_words"),
            *(F.sum(f"log_{index}").alias(f"log_{index}") for index in indices),
        )
        .withColumn("n_tokens", (F.col("n_words") / F.col("n_rows")).cast("long"))
    )
    log_prior_ratio = math.log(
        source_prior * max(len(domains) - 1, 1) / (1 - source_prior)
    )
    damping = F.col("n_rows") * F.greatest(F.col("n_tokens") / EVIDENCE_WORDS, F.lit(1))
    logits = [
        F.coalesce(f"log_{index}", F.lit(0.0)) / damping
        + F.when(F.col("named") == index + 1, log_prior_ratio).otherwise(0.0)
        for index in indices
    ]
    scored = log_likelihoods.select(
        *KEY_COLUMNS,
        "n_rows",
        "n_tokens",
        F.array(*logits).cast("array<double>").alias("logits"),
    )
    scored = scored.withColumn("top", F.array_max("logits"))
    scored = scored.withColumn(
        "odds", F.transform("logits", lambda x: F.exp(x - F.col("top")))
    )
    scored = scored.withColumn(
        "total", F.aggregate("odds", F.lit(0.0), lambda acc, x: acc + x)
    )
    posteriors = [
        (F.col("odds")[index] / F.col("total")).alias(f"p_{index}") for index in indices
    ]
    return scored.select(*KEY_COLUMNS, "n_rows", "n_tokens", *posteriors)


def fit_mixture(
    documents: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float] | None = None,
    budget: float | None = None,
    max_rate: float = 4.0,
    source: str | None = None,
    source_prior: float = 0.95,
    tolerance: float = 0.002,
    max_steps: int = 40,
) -> Mixture:
    """Fit sampling rates in [0, `max_rate`] so each domain gets its share of `budget` tokens.

    Weights are uniform by default, and 0 for domains omitted from `weights`. The default budget is
    the corpus size, reduced if a domain cannot fill its share. A domain far scarcer than most, such
    as a misspelt source, does not reduce the budget: its documents are pinned to `max_rate`, its
    target is the resulting token total, and the other domains share the remainder.

    Gradient descent stops when every total is within `tolerance` of its target, when the error
    plateaus, or after `max_steps`. The result reports whether it converged.

    Texts of any length are tokenised on ASCII whitespace. A null or blank text has no tokens, so
    its posterior depends only on `source`; with a null `source` it depends only on the text.
    Duplicate rows are all counted and share a rate. With no domains every rate is 1, and empty
    input gives no rates.
    """
    domains = classifier.domains
    target_weights = _normalise_weights(weights, domains)
    posteriors = [F.col(f"p_{index}") for index in range(len(domains))]
    tokens = F.col("n_rows") * F.col("n_tokens")
    spark = documents.sparkSession
    with ExitStack() as stack:
        initial_rate = min(float(max_rate), 1.0)
        df = compute_domain_posteriors(
            documents, classifier, source, source_prior
        ).withColumn("rate", F.lit(initial_rate))
        df = stack.enter_context(CheckpointStore(spark)).store(df)
        available, *assigned_totals = _domain_token_totals(df, tokens, posteriors)
        is_scarce = np.zeros(len(domains), bool)
        if budget is None:
            is_scarce, budget = _default_budget(
                target_weights, max_rate, available, *assigned_totals
            )
        targets = target_weights * budget
        active_posteriors = list(compress(posteriors, ~is_scarce))
        is_pinned = F.lit(False)
        if is_scarce.any():
            is_pinned = _greatest(compress(posteriors, is_scarce)) > _greatest(
                active_posteriors
            )
        gram = _gram_matrix(df.filter(~is_pinned), tokens, active_posteriors)
        # Measuring the error in the inverse Gram metric makes 1 the largest safe step size.
        gram_inv = np.linalg.pinv(gram, rcond=1e-9, hermitian=True) if domains else gram

        def update_rates(rate: Column) -> tuple[DataFrame, np.ndarray]:
            rate = F.when(is_pinned, float(max_rate)).otherwise(rate)
            with stack.pop_all():
                updated_df = stack.enter_context(CheckpointStore(spark)).store(
                    df.withColumn("rate", rate)
                )
            totals = updated_df.agg(
                *(F.sum(tokens * F.col("rate") * p) for p in posteriors)
            )
            return updated_df, np.array(totals.first())

        expected, error = initial_rate * available, math.inf
        if is_scarce.any() and max_rate > initial_rate:
            df, expected = update_rates(F.col("rate"))
        abs_tolerance = (
            tolerance * np.where(target_weights > 0, targets, budget)[~is_scarce]
        )
        for step in range(max_steps + 1):
            residual = (targets - expected)[~is_scarce]
            error, previous_error = residual @ gram_inv @ residual, error
            converged = bool(np.all(np.abs(residual) <= abs_tolerance))
            if converged or error >= previous_error * 0.98 or step == max_steps:
                break
            unclipped_rate = F.col("rate") + _dot(
                active_posteriors, gram_inv @ residual
            )
            clipped_rate = F.least(
                F.greatest(unclipped_rate, F.lit(0.0)), F.lit(float(max_rate))
            )
            df, expected = update_rates(clipped_rate)
        posterior = F.map_from_arrays(
            F.lit(domains).cast("array<string>"),
            F.array(*posteriors).cast("array<double>"),
        )
        rates = materialise(
            df.select(*KEY_COLUMNS, "n_tokens", posterior.alias("posterior"), "rate")
        )
    totals = (np.where(is_scarce, expected, targets), expected)
    by_domain = (dict(zip(domains, values.tolist())) for values in totals)
    return Mixture(
        rates, source, *by_domain, converged, list(compress(domains, is_scarce))
    )


def with_sampling_rates(
    documents: DataFrame, mixture: Mixture, seed: int = 0
) -> DataFrame:
    """Add `n_tokens`, `posterior`, `rate` and `copies`, replacing any columns with these names.

    `copies` is the stochastically rounded rate, and is deterministic for a given row and `seed`.
    """
    rates = mixture.rates.withColumn("copies", _sample_copy_count(seed))
    return join_results(documents, rates, _key_expressions(mixture.source))


def resample(documents: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Repeat each row `copies` times (see `with_sampling_rates`), keeping only input columns."""
    copies_col = temp_column_name()
    copy_overrides = mixture.rates.select(
        *KEY_COLUMNS, _sample_copy_count(seed).alias(copies_col)
    ).filter(F.col(copies_col) != 1)
    joined = join_results(
        documents, broadcast_if_small(copy_overrides), _key_expressions(mixture.source)
    )
    copies = F.array_repeat(F.lit(0), F.coalesce(copies_col, F.lit(1)))
    return joined.withColumn(copies_col, F.explode(copies)).drop(copies_col)


def _key_expressions(source: str | None) -> dict[str, Column]:
    hash_inputs = ["text", F.lit(0), source] if source else ["text"]
    return dict(zip(KEY_COLUMNS, [F.col("doc_id"), F.xxhash64(*hash_inputs)]))


def _tokenise() -> Column:
    """Split `text` on whitespace, keeping empty strings. A single-character split avoids regex."""
    normalised = F.col("text")
    for whitespace in "\t\n\v\f\r":
        normalised = F.replace(normalised, F.lit(whitespace), F.lit(" "))
    return F.split(normalised, " ")


def _hash_bucket(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(NUM_BUCKETS))


def _deterministic_uniform(*columns: Column | str) -> Column:
    """Hash `columns` to a pseudo-random value in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def _sample_copy_count(seed: int) -> Column:
    return F.floor(
        F.col("rate") + _deterministic_uniform(*KEY_COLUMNS, F.lit(seed))
    ).cast("int")


def _normalise_weights(
    weights: Mapping[str, float] | None, domains: Sequence[str]
) -> np.ndarray:
    if weights is None:
        return np.ones(len(domains)) / max(len(domains), 1)
    if unknown := sorted(set(weights) - set(domains)):
        raise ValueError(f"The classifier knows no domain {unknown[0]!r}")
    values = np.array([weights.get(domain, 0.0) for domain in domains], float)
    if (values < 0).any() or not values.sum() > 0:
        raise ValueError("Weights must not be negative, nor all 0")
    return values / values.sum()


def _domain_token_totals(
    df: DataFrame, tokens: Column, posteriors: Sequence[Column]
) -> np.ndarray:
    """Return three token totals per domain, assigning each document to its most likely domain.

    These are the domain's expected tokens across all documents, its expected tokens in its
    assigned documents, and the total tokens in its assigned documents.
    """
    token_totals = np.zeros((len(posteriors), 3))
    if posteriors:
        with_max_posterior = df.withColumn("top", _greatest(posteriors))
        exploded = with_max_posterior.select(
            "*", F.posexplode(F.array(*posteriors)).alias("index", "p")
        )
        is_assigned = (F.col("p") == F.col("top")).cast("int")
        shares = (F.col("p"), F.col("p") * is_assigned, is_assigned)
        totals_df = exploded.groupBy("index").agg(
            *(F.sum(tokens * share) for share in shares)
        )
        for index, *sums in totals_df.collect():
            token_totals[index] = sums
    return token_totals.T


def _default_budget(
    target_weights: np.ndarray,
    max_rate: float,
    available: np.ndarray,
    assigned_expected: np.ndarray,
    assigned_tokens: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Return a mask of scarce domains and a budget at which all others can fill their shares."""
    total = available.sum()
    has_weight = target_weights > 0
    is_sufficient = has_weight & (
        assigned_tokens
        >= STRAY_SHARE * target_weights * assigned_tokens[has_weight].sum()
    )
    if not is_sufficient.any():
        return is_sufficient, total
    supported_budgets = assigned_tokens[is_sufficient] / target_weights[is_sufficient]
    is_sufficient[is_sufficient] = supported_budgets >= SCARCE_SHARE * np.quantile(
        supported_budgets, 0.5, method="lower"
    )
    is_scarce = has_weight & ~is_sufficient
    sufficient_weight = target_weights[is_sufficient].sum()

    # Part of a domain's share comes from other domains' documents, at their sampling rates.
    cross_domain_share = (available - assigned_expected) / np.maximum(
        total - assigned_tokens, 1
    )
    required_share = np.maximum(
        target_weights - cross_domain_share * (sufficient_weight - target_weights),
        1e-12,
    )
    remaining_tokens = max(
        total - max_rate * assigned_tokens[is_scarce].sum(),
        sufficient_weight * assigned_tokens[is_sufficient].sum(),
    )
    return is_scarce, (max_rate * assigned_expected / required_share)[
        is_sufficient
    ].min(initial=remaining_tokens / sufficient_weight)


def _greatest(columns: Iterable[Column]) -> Column:
    return F.array_max(F.array(*columns))


def _dot(columns: Sequence[Column], values: np.ndarray) -> Column:
    return reduce(operator.add, map(operator.mul, columns, values.tolist()))


def _gram_matrix(
    df: DataFrame, tokens: Column, posteriors: Sequence[Column]
) -> np.ndarray:
    """Compute the Gram matrix of the document posteriors, weighted by token count."""
    gram = np.zeros((len(posteriors), len(posteriors)))
    if posteriors:
        exploded = df.select(
            "*", F.posexplode(F.array(*posteriors)).alias("index", "p")
        )
        products = (F.sum(tokens * F.col("p") * posterior) for posterior in posteriors)
        for index, *sums in exploded.groupBy("index").agg(*products).collect():
            gram[index] = sums
    return gram
