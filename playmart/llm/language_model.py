"""Score texts with an n-gram model smoothed by deleted interpolation (Jelinek-Mercer).

    P_n(w | context) = weight * c(context, w) / c(context) + (1 - weight) * P_n-1(w | shorter)

P_0 is uniform over the vocabulary plus one unknown token. Each order has one interpolation weight
per context-count bucket. The weights are fitted by expectation-maximisation on a held-out
(`DELETED`) tenth of the training documents, using counts from the rest (`RETAINED`). Scoring then
uses the counts from both splits.

The model is as large as the corpus, so it is never collected or broadcast. Documents are tokenised
into blocks. Each block sends its distinct n-grams and their local counts to the shards that own
them, and receives the global counts in the same order.

No sender addresses more than `FAN_OUT` shards. With more shards, requests pass through levels of
relays. Each relay merges a few senders' requests for one hash range and forwards them as a block
would. This keeps the row count per level linear in corpus size and pre-aggregates frequent n-grams.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.arrays import (
    GOLDEN_RATIO,
    LOWERCASE_WORDS_TABLE,
    Texts,
    to_list_array,
    mix64,
    group_offsets,
)
from playmart.llm.frames import CheckpointStore, materialise, literal_array

BLOCK_BYTES = 1 << 22
SHARD_TOKENS = 1 << 20
FAN_OUT = 512
HELD_OUT_FOLDS = 10
NUM_BUCKETS = 64
STEPS_PER_NAT = 16

UNSEEN, RETAINED, DELETED = ROLES = range(3)
START, END = np.uint64(1), np.uint64(2)

BLOCK_SCHEMA = (
    "block long, role int, n_tokens long, doc_ids array<long>, lengths array<long>, "
    "vocabulary binary, tokens binary"
)
REQUEST_SCHEMA = "shard int, block long, role int, grams binary, counts binary"
REPLY_SCHEMA = (
    "shard int, block long, role int, counts binary, retained_counts binary, "
    "n_types long, n_retained_types long"
)
SCORE_SCHEMA = "doc_id long, trained boolean, n_tokens long, n_known long, base_score double, score double"


@dataclass(frozen=True)
class CorpusTotals:
    """Document count, token count and vocabulary size (`types`) of a training corpus."""

    documents: int
    tokens: int
    types: int


@dataclass(frozen=True)
class _Route:
    """Routing of n-grams to `fan ** levels` owner shards. Each relay level has that many relays."""

    fan: int
    levels: int

    @classmethod
    def for_tokens(cls, tokens: int) -> "_Route":
        num_shards = max(math.ceil(tokens / SHARD_TOKENS), 8)
        levels = next(
            level for level in itertools.count(1) if FAN_OUT**level >= num_shards
        )
        return cls(
            next(fan for fan in itertools.count(1) if fan**levels >= num_shards), levels
        )

    def shards(self, grams: np.ndarray, level: int, origin: int) -> np.ndarray:
        """Return next hops from `origin`. Each level fixes one more leading digit of the owner."""
        owners = (grams >> np.uint64(32)) * np.uint64(
            self.fan**self.levels
        ) >> np.uint64(32)
        stride = self.fan ** (self.levels - level)
        return (owners // stride * stride + origin % stride).astype(np.int32)


def score_documents(
    documents: DataFrame, is_training: Column, order: int = 3
) -> DataFrame:
    """Train on the rows where `is_training` is true, and score every row.

    Texts are split on ASCII whitespace, with A-Z lower-cased and one end token appended.
    Returns `doc_id`, `trained`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`,
    `score` (log10 probability) and `base_score` (the same under an add-one unigram model).

    A null text is treated as empty, so it has only the end token. Each row is counted and scored
    separately, including duplicates and rows with a null id. With no training rows, every token is
    unknown and both scores are 0. A very long text gets its own block. Other columns are ignored,
    and empty input gives empty output.
    """
    is_held_out = F.pmod(F.xxhash64("doc_id", "text"), F.lit(HELD_OUT_FOLDS)) == 0
    role = F.when(
        is_training, F.when(is_held_out, DELETED).otherwise(RETAINED)
    ).otherwise(UNSEEN)
    texts = documents.select(F.col("doc_id").cast("long"), "text", role.alias("role"))
    with CheckpointStore(documents.sparkSession) as checkpoints:
        blocks = checkpoints.store(texts.mapInArrow(_encode_blocks, BLOCK_SCHEMA))
        by_role = (
            blocks.groupBy("role")
            .agg(F.sum(F.size("lengths")), F.sum("n_tokens"))
            .collect()
        )
        sizes = np.zeros((3, 2), np.int64)
        for role, *size in by_role:
            sizes[role] = size
        route = _Route.for_tokens(sizes[:, 1].sum())
        # The highest order has the largest shuffle, so run it first, while storage use is low.
        replies_by_order = [
            checkpoints.store(_count(blocks, n, route)) for n in range(order, 0, -1)
        ]
        vocab_sizes = (
            replies_by_order[-1]
            .agg(F.sum("n_types"), F.sum("n_retained_types"))
            .first()
        )
        train_totals = CorpusTotals(
            *(sizes[RETAINED] + sizes[DELETED]).tolist(), vocab_sizes[0] or 0
        )
        retained_totals = CorpusTotals(*sizes[RETAINED].tolist(), vocab_sizes[1] or 0)
        replies = reduce(DataFrame.union, replies_by_order)

        events = checkpoints.store(
            _held_out_events(blocks, replies, order, retained_totals)
        )
        weights = fit_weights(events, order, retained_totals.types)
        scores = _cogroup_with_replies(blocks, replies).applyInArrow(
            lambda block, counts: _score_block(block, counts, weights, train_totals),
            SCORE_SCHEMA,
        )
        return materialise(
            scores.withColumn("train_tokens", F.lit(train_totals.tokens).cast("long"))
        )


def fit_weights(events: DataFrame, order: int, types: int) -> np.ndarray:
    """Fit the interpolation weight for each order and bucket, from the lowest order up.

    A token affects the fit only through the ratio of its estimate to its lower-order probability.
    Spark counts tokens by bucket and quantised log ratio, so EM runs on a bounded-size histogram.
    """
    weights = np.zeros((order, NUM_BUCKETS))
    lower_order_prob = F.lit(1 / (types + 1))
    for n in range(order):
        bucket = F.col(f"bucket_{n}")
        estimate = F.col(f"estimate_{n}")
        ratio_bin = F.round(F.log(estimate / lower_order_prob) * STEPS_PER_NAT)
        histogram = (
            events.filter(bucket > 0).groupBy(bucket, ratio_bin).count().collect()
        )
        buckets = np.array([row[0] for row in histogram], np.int64)
        ratio_bins = np.array(
            [-np.inf if row[1] is None else row[1] for row in histogram]
        )
        counts = np.array([row[2] for row in histogram], np.float64)
        weights[n] = maximise_likelihood(
            buckets, np.exp(ratio_bins / STEPS_PER_NAT), counts
        )
        weight = F.get(literal_array(weights[n].tolist(), "double"), bucket)
        lower_order_prob = weight * estimate + (1 - weight) * lower_order_prob
    return weights


def maximise_likelihood(
    buckets: np.ndarray, ratios: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit each bucket's weight by expectation-maximisation from token counts by probability ratio.

    One pseudocount per component keeps weights away from 0 and 1. An empty bucket inherits the
    weight of the previous one, and bucket 0 (unseen context) has weight 0.
    """
    bucket_totals = np.bincount(buckets, counts, NUM_BUCKETS)
    weights = np.full(NUM_BUCKETS, 0.5)
    delta = 1.0
    while delta > 1e-7:
        weighted_ratios = weights[buckets] * ratios
        expected_counts = np.bincount(
            buckets,
            counts * weighted_ratios / (weighted_ratios + 1 - weights[buckets]),
            NUM_BUCKETS,
        )
        updated = (expected_counts + 1) / (bucket_totals + 2)
        delta = np.abs(updated - weights).max()
        weights = updated
    last_nonempty = np.maximum.accumulate(
        np.where(bucket_totals > 0, np.arange(NUM_BUCKETS), 0)
    )
    return np.concatenate([[0.0], weights[last_nonempty][1:]])


def _encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Dictionary-encode documents into single-role blocks, each with sorted token hashes."""
    block_id = TaskContext.get().partitionId() << 32
    for batch in batches:
        for role in pc.unique(batch["role"]).to_pylist():
            role_batch = batch.filter(pc.equal(batch["role"], role))
            for rows, texts in Texts.of(role_batch["text"]).chunks(BLOCK_BYTES):
                words = texts.words(LOWERCASE_WORDS_TABLE)
                hashes = np.insert(words.hashes(), words.bounds[1:], END)
                vocabulary, token_ids = np.unique(hashes, return_inverse=True)
                block_id += 1
                yield pa.record_batch(
                    {
                        "block": [block_id],
                        "role": pa.array([role], pa.int32()),
                        "n_tokens": [len(token_ids)],
                        "doc_ids": to_list_array(
                            role_batch["doc_id"][rows], [len(texts)]
                        ),
                        "lengths": to_list_array(words.per_text + 1, [len(texts)]),
                        "vocabulary": [vocabulary.tobytes()],
                        "tokens": [_pack_counts(token_ids)],
                    }
                )


def _ngram_hashes(
    blocks: pa.RecordBatch | pa.Table, row: int, order: int
) -> list[np.ndarray]:
    """Return, for each order, the hash of the n-gram ending at each token of a block."""
    vocabulary = np.frombuffer(blocks["vocabulary"][row].as_py(), np.uint64)
    doc_starts = group_offsets(blocks["lengths"][row].values.to_numpy())[:-1]
    grams = [vocabulary[_unpack_counts(blocks["tokens"][row])]]
    while len(grams) < order:
        grams.append(
            mix64(_previous(grams[-1], doc_starts, START) * GOLDEN_RATIO + grams[0])
        )
    return grams


def _previous(values: np.ndarray, doc_starts: np.ndarray, fill_value) -> np.ndarray:
    shifted = np.roll(values, 1)
    shifted[doc_starts] = fill_value
    return shifted


def _count(blocks: DataFrame, order: int, route: _Route) -> DataFrame:
    """Return, per block and shard, the training counts of the block's n-grams in hash order."""

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            origins = mix64(batch["block"].to_numpy().astype(np.uint64)).tolist()
            for row, origin in enumerate(origins):
                grams, counts = np.unique(
                    _ngram_hashes(batch, row, order)[-1], return_counts=True
                )
                shards = route.shards(grams, 1, origin)
                yield _build_requests(
                    batch["block"][row], batch["role"][row], shards, grams, counts
                )

    requests = blocks.drop("doc_ids").mapInArrow(emit_requests, REQUEST_SCHEMA)
    return _replies_to(requests, route, 1).withColumn("order", F.lit(order))


def _replies_to(requests: DataFrame, route: _Route, level: int) -> DataFrame:
    """Return one reply per request at `level`. Relays aggregate each role separately."""
    if level == route.levels:
        return requests.groupBy("shard").applyInArrow(_answer_requests, REPLY_SCHEMA)

    def forward_requests(received: pa.Table) -> pa.Table:
        grams, indices = _merge_requests(received)
        counts = np.concatenate([_unpack_counts(part) for part in received["counts"]])
        sums = np.bincount(np.concatenate(indices), counts).astype(np.int64)
        shards = route.shards(grams, level + 1, received["shard"][0].as_py())
        return pa.table(
            _build_requests(
                received["relay"][0], received["role"][0], shards, grams, sums
            )
        )

    relay_id = F.col("shard").cast("long") * len(ROLES) + F.col("role")
    relays = requests.withColumn("relay", relay_id).groupBy("relay")
    replies = _replies_to(
        relays.applyInArrow(forward_requests, REQUEST_SCHEMA), route, level + 1
    )
    return relays.cogroup(replies.groupBy("block")).applyInArrow(
        _relay_replies, REPLY_SCHEMA
    )


def _build_requests(
    sender: pa.Scalar,
    role: pa.Scalar,
    shards: np.ndarray,
    grams: np.ndarray,
    counts: np.ndarray,
) -> pa.RecordBatch:
    shard_ids, shard_starts = np.unique(shards, return_index=True)
    return pa.record_batch(
        {
            "shard": shard_ids,
            "block": pa.repeat(sender, len(shard_ids)),
            "role": pa.repeat(role, len(shard_ids)),
            "grams": [part.tobytes() for part in np.split(grams, shard_starts[1:])],
            "counts": [
                _pack_counts(part) for part in np.split(counts, shard_starts[1:])
            ],
        }
    )


def _merge_requests(requests: pa.Table) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the distinct n-grams across `requests`, and each request's indices into them."""
    parts = [np.frombuffer(part, np.uint64) for part in requests["grams"].to_pylist()]
    grams, indices = np.unique(np.concatenate(parts), return_inverse=True)
    return grams, np.split(indices, group_offsets(list(map(len, parts)))[1:-1])


def _answer_requests(requests: pa.Table) -> pa.Table:
    grams, indices = _merge_requests(requests)
    by_role = np.zeros((len(ROLES), len(grams)), np.int64)
    for role, idx, counts in zip(
        requests["role"].to_numpy(), indices, requests["counts"]
    ):
        by_role[role, idx] += _unpack_counts(counts).astype(np.int64)
    train_counts = by_role[RETAINED] + by_role[DELETED]
    retained_counts = by_role[RETAINED]
    distinct_counts = np.count_nonzero(train_counts), np.count_nonzero(retained_counts)
    return _build_replies(
        requests, indices, train_counts, retained_counts, distinct_counts
    )


def _relay_replies(requests: pa.Table, replies: pa.Table) -> pa.Table:
    """Build a relay's replies to its senders from the next level's replies."""
    replies = replies.sort_by("shard")
    train_counts, retained_counts = (
        (
            None
            if parts.null_count
            else np.concatenate([_unpack_counts(part) for part in parts])
        )
        for parts in (replies["counts"], replies["retained_counts"])
    )
    distinct_counts = (
        pc.sum(replies["n_types"]).as_py(),
        pc.sum(replies["n_retained_types"]).as_py(),
    )
    return _build_replies(
        requests,
        _merge_requests(requests)[1],
        train_counts,
        retained_counts,
        distinct_counts,
    )


def _build_replies(
    requests: pa.Table,
    places: list[np.ndarray],
    train_counts: np.ndarray,
    retained_counts: np.ndarray | None,
    types: tuple[int, int],
) -> pa.Table:
    """Build replies. Only held-out rows get retained counts, and only the first carries `types`."""
    packed_retained = [
        _pack_counts(retained_counts[idx]) if role == DELETED else None
        for idx, role in zip(places, requests["role"].to_numpy())
    ]
    is_first = np.arange(len(places)) == 0
    return pa.table(
        {
            **{name: requests[name] for name in ("shard", "block", "role")},
            "counts": [_pack_counts(train_counts[idx]) for idx in places],
            "retained_counts": pa.array(packed_retained, pa.binary()),
            "n_types": is_first * types[0],
            "n_retained_types": is_first * types[1],
        }
    )


def _cogroup_with_replies(blocks: DataFrame, replies: DataFrame):
    return blocks.groupBy("block").cogroup(replies.groupBy("block"))


def _ngram_estimates(
    block: pa.Table, replies: pa.Table, count_col: str, order: int, totals: CorpusTotals
):
    """Yield, per order, each token's n-gram count, context bucket and unsmoothed probability."""
    doc_starts = group_offsets(block["lengths"][0].values.to_numpy())[:-1]
    context_counts = None
    for n, grams in enumerate(_ngram_hashes(block, 0, order), start=1):
        parts = replies.filter(pc.field("order") == n).sort_by("shard")[count_col]
        global_counts = np.concatenate([_unpack_counts(part) for part in parts]).astype(
            np.float64
        )
        if n == 1:
            counts = global_counts[_unpack_counts(block["tokens"][0])]
            buckets = np.full(len(counts), min(totals.tokens, 1), np.int8)
            yield counts, buckets, counts / max(totals.tokens, 1)
        else:
            counts = global_counts[np.unique(grams, return_inverse=True)[1]]
            yield counts, np.frexp(context_counts)[1].astype(
                np.int8
            ), counts / np.maximum(context_counts, 1)
        # Every n-gram but a document's last has a successor, so its count is its context count.
        context_counts = _previous(counts, doc_starts, totals.documents)


def _held_out_events(
    blocks: DataFrame, replies: DataFrame, order: int, totals: CorpusTotals
) -> DataFrame:
    """Return one row per held-out token, with buckets and estimates from the retained counts."""

    def build_events(block: pa.Table, counts: pa.Table) -> pa.Table:
        columns = {}
        estimates = _ngram_estimates(block, counts, "retained_counts", order, totals)
        for n, (_, buckets, estimate) in enumerate(estimates):
            columns |= {
                f"bucket_{n}": buckets,
                f"estimate_{n}": estimate.astype(np.float32),
            }
        return pa.table(columns)

    schema = ", ".join(f"bucket_{n} byte, estimate_{n} float" for n in range(order))
    is_held_out = F.col("role") == DELETED
    held_out = _cogroup_with_replies(
        blocks.filter(is_held_out), replies.filter(is_held_out)
    )
    return held_out.applyInArrow(build_events, schema)


def _score_block(
    block: pa.Table, replies: pa.Table, weights: np.ndarray, totals: CorpusTotals
) -> pa.Table:
    lengths = block["lengths"][0].values.to_numpy()
    doc_starts = group_offsets(lengths)[:-1]
    probabilities = 1 / (totals.types + 1)
    unigram_counts = None
    estimates = _ngram_estimates(block, replies, "counts", len(weights), totals)
    for bucket_weights, (counts, buckets, estimate) in zip(weights, estimates):
        unigram_counts = counts if unigram_counts is None else unigram_counts
        probabilities = (
            bucket_weights[buckets] * estimate
            + (1 - bucket_weights[buckets]) * probabilities
        )
    add_one_probs = (unigram_counts + 1) / (totals.tokens + totals.types + 1)
    return pa.table(
        {
            "doc_id": block["doc_ids"][0].values,
            "trained": np.full(len(lengths), block["role"][0].as_py() != UNSEEN),
            "n_tokens": lengths,
            "n_known": np.add.reduceat(unigram_counts > 0, doc_starts, dtype=np.int64),
            "base_score": np.add.reduceat(np.log10(add_one_probs), doc_starts),
            "score": np.add.reduceat(np.log10(probabilities), doc_starts),
        }
    )


def _pack_counts(counts: np.ndarray) -> bytes:
    """Serialise non-negative integers in the smallest dtype that fits, after an item-size byte."""
    downcast = counts.astype(np.min_scalar_type(counts.max()))
    return bytes([downcast.itemsize]) + downcast.tobytes()


def _unpack_counts(packed: pa.Scalar) -> np.ndarray:
    data = packed.as_py()
    return np.frombuffer(data, f"<u{data[0]}", offset=1)
