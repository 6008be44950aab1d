"""Near-duplicate document detection using bottom-k sketches of word shingles.

1. Sketch each document with a single hash function, keeping its k smallest shingle hashes.
   Documents with identical word sequences are represented by the lowest id from here on.
2. Build an inverted index with prefix filtering. Similar documents share most of their sketches, so
   only the rarest values need indexing. This keeps boilerplate out of the posting lists.
3. Compare each document with one hub from its posting lists, which clusters a large group of
   near-duplicates in linear work.
4. Compute full shingle hash sets for documents that still share a posting list with another
   cluster. With no sampling error to allow for, the prefix and positional filters remove those that
   only share a passage. A large group that was assigned the wrong hub gets a new one. The remaining
   candidates come from a self-join on short posting lists and tiled overlap counts on long ones.
5. Filter every candidate pair by its union sketch estimate, then verify its exact Jaccard similarity.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.arrays import (
    GOLDEN_RATIO,
    LOWERCASE_WORDS_TABLE,
    Texts,
    to_list_array,
    mix64,
    group_indices,
)
from playmart.llm.crowded_lists import find_candidate_edges
from playmart.llm.frames import (
    CheckpointStore,
    broadcast_if_small,
    materialise,
    join_lookup,
    deduplicate_by_id,
)
from playmart.operators.components import connected_components
from playmart.operators.joins import skew_join

SKETCH_SCHEMA = "doc_id long, n_shingles long, digest binary, sketch array<long>"
UNBOUNDED_SKETCH_SIZE = 2**31 - 1
# Performance tuning only: another hub round, a self-join and tiling all produce the same groups.
CROWD_SIZE = 512
MIN_GAIN = 0.1
PAIRS_PER_MEMBER = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and sketch accuracy settings for near-duplicate detection.

    A pair exactly at the threshold is missed with a probability below `miss_probability`. More
    similar pairs are missed far less often, and a pair whose union fits in a sketch is never missed.
    """

    shingle_words: int = 5
    percent: int = 75
    sketch_size: int = 128
    miss_probability: float = 1e-7

    def least_overlap(self, min_union: Column, max_union: Column) -> Column:
        """Return the minimum overlap a match needs in its union sketch, by Serfling's inequality."""
        unsampled_fraction = F.greatest(F.lit(0.0), 1 - self.sketch_size / max_union)
        error_margin = F.sqrt(
            unsampled_fraction
            * -math.log(self.miss_probability)
            / (2 * self.sketch_size)
        )
        overlap = F.least(min_union, F.lit(self.sketch_size)) * (
            self.percent / 100 - error_margin
        )
        return F.greatest(F.ceil(overlap - 1e-9), F.lit(1))

    def pair_overlap(self, size: Column, other_size: Column) -> Column:
        union_size = (size + other_size) / (1 + self.percent / 100)
        return self.least_overlap(union_size, union_size)


def duplicate_groups(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group near-duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept` per document.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle width
    forms one shingle. A null or blank text has no shingles and matches nothing. `component_id` is
    the lowest id in the connected component, and that document is the one kept.

    Rows are deduplicated by `doc_id`, keeping the maximum text. A row with a null id matches
    nothing, has a null component and is kept. Texts are never truncated. Other columns are
    ignored, and empty input returns an empty result.
    """
    return _groups(deduplicate_by_id(documents.select("doc_id", "text")), similarity)


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that `duplicate_groups` keeps, with all their columns."""
    documents = deduplicate_by_id(documents)
    duplicate_ids = (
        _groups(documents, similarity).filter(~F.col("kept")).select("doc_id")
    )
    deduplicated = documents.join(
        broadcast_if_small(duplicate_ids), "doc_id", "left_anti"
    )
    return deduplicated.select(documents.columns)


def _groups(documents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    with CheckpointStore(documents.sparkSession) as steps:
        sketches = steps.store(_build_sketches(texts, similarity))
        valid_sketches = sketches.filter(
            F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
        )
        exact_duplicates = steps.store(_copies(valid_sketches, steps))
        originals = valid_sketches.join(
            broadcast_if_small(exact_duplicates.select("doc_id")), "doc_id", "left_anti"
        )
        components = connected_components(
            _find_duplicate_edges(originals, texts, similarity, steps)
        )

        members = join_lookup(
            sketches.select("doc_id", "n_shingles"), exact_duplicates, "doc_id", "left"
        )
        members = members.withColumn("node", F.coalesce("original", "doc_id"))
        component_id = F.coalesce("component", "node")
        return materialise(
            join_lookup(members, components, "node", "left").select(
                "doc_id",
                "n_shingles",
                component_id.alias("component_id"),
                component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
            )
        )


def _build_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each text's shingle count, a cryptographic `digest` of its words, and its `sketch`."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, chunk in Texts.of(batch["text"]).chunks():
                hash_sets = _shingle_hashes(chunk, similarity.shingle_words)
                bottom_k = [hashes[: similarity.sketch_size] for hashes in hash_sets]
                normalised = (
                    b" ".join(text.lower().split())
                    for text in chunk.to_arrow().to_pylist()
                )
                digests = [
                    hashlib.blake2b(text, digest_size=16).digest()
                    for text in normalised
                ]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows],
                        "n_shingles": pa.array(map(len, hash_sets), pa.int64()),
                        "digest": digests,
                        "sketch": to_list_array(
                            np.concatenate(bottom_k), list(map(len, bottom_k))
                        ),
                    }
                )

    return texts.mapInArrow(sketch_batches, SKETCH_SCHEMA)


def _shingle_hashes(texts: Texts, width: int) -> list[np.ndarray]:
    """Return the distinct shingle hashes of each text in ascending order."""
    words = texts.words(LOWERCASE_WORDS_TABLE)
    # Zero-pad each text so that a short text still forms one full shingle.
    padded = np.zeros(len(words.starts) + width * (len(texts) + 1), np.uint64)
    padded[np.arange(len(words.starts)) + width * group_indices(words.per_text)] = (
        words.hashes()
    )
    shingles = np.zeros(len(padded) - width, np.uint64)
    for offset in range(width):
        shingles = shingles * GOLDEN_RATIO + padded[offset : offset + len(shingles)]
    shingles = mix64(shingles).view(np.int64)
    starts = words.bounds[:-1] + width * np.arange(len(texts))
    counts = np.maximum(words.per_text - width + 1, np.minimum(words.per_text, 1))
    return [
        _deduplicate_sorted(shingles[start : start + count])
        for start, count in zip(starts, counts)
    ]


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def _copies(sketches: DataFrame, steps: CheckpointStore) -> DataFrame:
    """Map each exact duplicate's `doc_id` to its `original`, the lowest id with the same digest."""
    digest_groups = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("original"), F.count("*").alias("n")
    )
    duplicate_digests = steps.store(digest_groups.filter(F.col("n") > 1).drop("n"))
    duplicates = join_lookup(
        sketches.select("doc_id", "digest"), duplicate_digests, "digest"
    )
    return duplicates.filter(F.col("doc_id") != F.col("original")).select(
        "doc_id", "original"
    )


def _find_duplicate_edges(
    sketches: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    steps: CheckpointStore,
) -> DataFrame:
    """Return verified `src`, `dst` edges that give the same components as the full similarity graph."""
    prefixes = steps.store(_prefix_filter_values(sketches, similarity, steps))
    candidate_ids = broadcast_if_small(prefixes.select("doc_id"))
    sketches = steps.store(
        sketches.drop("digest").join(candidate_ids, "doc_id", "left_semi")
    )
    texts = steps.store(texts.join(candidate_ids, "doc_id", "left_semi"))

    def verify_candidates(pairs: DataFrame) -> DataFrame:
        likely_pairs = steps.store(
            _estimated_links(steps.store(pairs), sketches, similarity)
        )
        return steps.store(_verify_pairs(likely_pairs, texts, similarity))

    postings = prefixes.select(
        "doc_id", "typicality", F.explode("values").alias("value")
    )
    hub_edges = verify_candidates(_pairs_with_hubs(postings, steps))
    unresolved_ids = steps.store(
        _multi_cluster_postings(prefixes, hub_edges, steps).select("doc_id").distinct()
    )
    exact_config = replace(similarity, sketch_size=UNBOUNDED_SKETCH_SIZE)
    hash_sets = steps.store(
        _build_sketches(
            join_lookup(texts, unresolved_ids, "doc_id", "left_semi"), exact_config
        )
    )
    prefixes = steps.store(_prefix_filter_values(hash_sets, exact_config, steps))

    made_progress = True
    while True:
        members = steps.store(
            _apply_positional_filter(
                _multi_cluster_postings(prefixes, hub_edges, steps), similarity
            )
        )
        unassigned = members.filter(F.col("ample") & (F.col("star") == F.col("doc_id")))
        hot_values = (
            unassigned.groupBy("value").count().filter(F.col("count") > CROWD_SIZE)
        )
        if not made_progress or not hot_values.count():
            return hub_edges.union(
                verify_candidates(
                    _remaining_candidate_pairs(members, hash_sets, similarity, steps)
                )
            )
        hot_postings = join_lookup(
            unassigned.select("doc_id", "value"), steps.store(hot_values), "value"
        )
        postings = steps.store(
            join_lookup(hot_postings, prefixes.select("doc_id", "typicality"), "doc_id")
        )
        new_edges = verify_candidates(_pairs_with_hubs(postings.drop("count"), steps))
        made_progress = (
            new_edges.count() >= MIN_GAIN * postings.select("doc_id").distinct().count()
        )
        hub_edges = hub_edges.union(new_edges)


def _prefix_filter_values(
    sketches: DataFrame, similarity: SimilarityConfig, steps: CheckpointStore
) -> DataFrame:
    """Return the prefix `values` to index for each document that could have a match.

    A match requires a minimum sketch overlap. With values sorted by ascending frequency, the first
    value a matching pair shares cannot be in the suffix of either sketch, so the suffix is dropped.
    `n_shared` counts the values that also appear in other sketches.
    """
    sketch_values = sketches.select(
        "doc_id", "n_shingles", F.explode("sketch").alias("value")
    )
    shared_values = steps.store(
        sketch_values.groupBy("value").count().filter(F.col("count") > 1)
    )
    size = F.col("n_shingles")
    by_frequency = (
        skew_join(sketch_values, shared_values, ["value"])
        .groupBy("doc_id", "n_shingles")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "value"))).alias("shared"),
            F.sum(F.log("count").cast("decimal(9,4)")).alias("weight"),
        )
    )
    slack = F.size("shared") - similarity.least_overlap(
        size, size * 100 / similarity.percent
    )
    return by_frequency.filter(slack >= 0).select(
        "doc_id",
        "n_shingles",
        F.size("shared").alias("n_shared"),
        (F.col("weight") / F.least(size, F.lit(similarity.sketch_size))).alias(
            "typicality"
        ),
        F.slice("shared.value", 1, (slack + 1).cast("int")).alias("values"),
    )


def _pairs_with_hubs(postings: DataFrame, steps: CheckpointStore) -> DataFrame:
    """Pair each document with its most frequent hub, the top member of a posting list by `typicality`."""
    hubs = postings.groupBy("value").agg(
        F.max_by("doc_id", F.struct("typicality", "doc_id")).alias("hub")
    )
    candidate_hubs = join_lookup(
        postings.drop("typicality"), steps.store(hubs), "value"
    )
    return (
        candidate_hubs.groupBy("doc_id", "hub")
        .count()
        .groupBy(F.col("doc_id").alias("src"))
        .agg(F.max_by("hub", F.struct("count", "hub")).alias("dst"))
        .filter(F.col("src") != F.col("dst"))
    )


def _multi_cluster_postings(
    prefixes: DataFrame, hub_edges: DataFrame, steps: CheckpointStore
) -> DataFrame:
    """Return postings from lists that span multiple clusters (`star`: a hub and its matches)."""
    clustered = join_lookup(
        prefixes, hub_edges.toDF("doc_id", "star"), "doc_id", "left"
    )
    clustered = clustered.withColumn("star", F.coalesce("star", "doc_id"))
    postings = clustered.select(
        "*", F.posexplode("values").alias("place", "value")
    ).select(
        "value",
        "doc_id",
        "star",
        "n_shingles",
        (F.col("n_shared") - F.col("place")).alias("n_left"),
        F.get("values", F.col("place") - 1).alias("previous"),
    )
    multi_cluster_lists = (
        postings.groupBy("value", "star")
        .agg(F.count("*").alias("count"), F.min("n_shingles").alias("least_size"))
        .groupBy("value")
        .agg(
            F.max_by("star", F.struct("count", "star")).alias("largest"),
            F.min("least_size").alias("least_size"),
            F.count("*").alias("n"),
        )
        .filter(F.col("n") > 1)
        .drop("n")
    )
    return join_lookup(postings, steps.store(multi_cluster_lists), "value")


def _apply_positional_filter(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the members with enough remaining values to match a document in their posting list.

    The lists must be built from full hash sets. `reach` is the maximum size of a possible match.
    `ample` means the member's own size is within it, which holds for the smaller side of any match.
    """
    size = F.col("n_shingles")
    percent = similarity.percent
    max_match_size = (
        F.floor(F.col("n_left").cast("long") * (100 + percent) / percent) - size
    )
    members = members.withColumns(
        {"reach": max_match_size, "ample": max_match_size >= size}
    )
    return members.filter(F.col("reach") >= F.col("least_size")).drop(
        "n_left", "least_size"
    )


def _remaining_candidate_pairs(
    members: DataFrame,
    hash_sets: DataFrame,
    similarity: SimilarityConfig,
    steps: CheckpointStore,
) -> DataFrame:
    """Generate candidates by self-joining posting lists with few pairs per member and tiling the rest."""
    outside_largest = F.col("star") != F.col("largest")
    size = F.count("*")
    pair_count = F.count_if(outside_largest & F.col("ample")) * size
    pair_count += F.count_if(outside_largest & ~F.col("ample")) * F.count_if("ample")
    list_stats = members.groupBy("value").agg(
        F.min("doc_id").alias("first"),
        (pair_count > PAIRS_PER_MEMBER * size).alias("is_long"),
    )
    long_lists = steps.store(list_stats.filter("is_long").drop("is_long"))
    if long_lists.isEmpty():
        return _cross_cluster_pairs(members)
    tiled_pairs = find_candidate_edges(
        join_lookup(members, long_lists, "value"), hash_sets, similarity.percent, steps
    )
    return _cross_cluster_pairs(
        join_lookup(members, long_lists, "value", "left_anti")
    ).union(tiled_pairs)


def _cross_cluster_pairs(members: DataFrame) -> DataFrame:
    """Return cross-cluster pairs that share a posting list and satisfy both `reach` size limits."""
    # Each list's largest cluster is on only one side of the join, so its members are never paired.
    # The `ample` join key also excludes pairs in which neither member has that flag set.
    other_members = members.filter(F.col("star") != F.col("largest")).select(
        "value",
        F.struct("doc_id", "star", "n_shingles", "reach", "previous").alias("other"),
        F.explode(F.array_distinct(F.array(F.lit(True), ~F.col("ample")))).alias(
            "ample"
        ),
    )
    already_paired = F.coalesce(
        F.col("previous") == F.col("other.previous"), F.lit(False)
    )
    return (
        skew_join(members, other_members, ["value", "ample"])
        .filter(
            (F.col("star") == F.col("largest")) | (F.col("star") < F.col("other.star"))
        )
        .filter(~already_paired & (F.col("n_shingles") <= F.col("other.reach")))
        .filter(F.col("other.n_shingles") <= F.col("reach"))
        .select(
            F.least("doc_id", "other.doc_id").alias("src"),
            F.greatest("doc_id", "other.doc_id").alias("dst"),
        )
        .distinct()
    )


def _join_pair_documents(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """Join each pair to its `src` and `dst` documents, as the structs `one` and `other`."""
    document_struct = F.struct(*documents.drop("doc_id").columns)
    joined = pairs
    for join_key, name in (("dst", "other"), ("src", "one")):
        lookup = documents.select(
            F.col("doc_id").alias(join_key), document_struct.alias(name)
        )
        joined = skew_join(joined, lookup, [join_key], keys_from=pairs)
    return joined


def _estimated_links(
    pairs: DataFrame, sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the pairs whose union sketch contains enough values shared by both documents."""
    union = F.sort_array(F.array_union("one.sketch", "other.sketch"))
    intersection = F.array_intersect("one.sketch", "other.sketch")
    overlap = F.size(
        F.array_intersect(F.slice(union, 1, similarity.sketch_size), intersection)
    )
    min_overlap = similarity.pair_overlap(
        F.col("one.n_shingles"), F.col("other.n_shingles")
    )
    return (
        _join_pair_documents(pairs, sketches)
        .filter(overlap >= min_overlap)
        .select("src", "dst")
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the pairs whose exact Jaccard similarity over unhashed shingles meets the threshold."""
    width = similarity.shingle_words

    def build_shingles(text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(zip(*(words[offset:] for offset in range(width)))) or {tuple(words)}

    def is_match(left: set, right: set) -> bool:
        overlap = len(left & right)
        return 100 * overlap >= similarity.percent * (len(left) + len(right) - overlap)

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Cache recent shingle sets because a hub's text is repeated in each of its pairs.
        cached_shingles = lru_cache(4)(build_shingles)
        for batch in batches:
            pairs = zip(batch["one"], batch["other"])
            mask = (
                is_match(cached_shingles(left.as_py()), cached_shingles(right.as_py()))
                for left, right in pairs
            )
            yield batch.select(["src", "dst"]).filter(pa.array(mask, pa.bool_()))

    text_cols = [
        F.col(f"{name}.text").cast("binary").alias(name) for name in ("one", "other")
    ]
    pair_texts = _join_pair_documents(pairs, texts).select("src", "dst", *text_cols)
    return pair_texts.mapInArrow(verify_batches, "src long, dst long")
