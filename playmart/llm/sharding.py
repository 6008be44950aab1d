"""Assign documents to shards with Maglev consistent hashing.

Each shard ranks the slots of a prime-sized lookup table by a permutation derived from its id, and
shards claim their preferred free slot in round-robin order. Slot counts differ by at most one
between shards, and adding or removing a shard leaves most other assignments unchanged. The table
does not grow with the data and is broadcast, so assigning a row takes one hash and one lookup.
"""

import hashlib
import itertools
import math
from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.frames import join_results, literal_array

DEFAULT_SLOTS = 65_537
MAX_SLOTS = 1 << 20


def build_lookup_table(shards: Iterable[int], slots: int = DEFAULT_SLOTS) -> list[int]:
    """Return the shard for each slot. With 100 slots per shard, shards are balanced within 1%."""
    shards = sorted(set(shards))
    if not 2 <= slots <= MAX_SLOTS or any(
        slots % n == 0 for n in range(2, math.isqrt(slots) + 1)
    ):
        raise ValueError(f"The number of slots must be a prime up to {MAX_SLOTS}")
    if not 0 < len(shards) <= slots:
        raise ValueError(f"There must be from 1 to {slots} shards")
    table: list[int | None] = [None] * slots
    round_robin = itertools.cycle(
        [(shard, _slot_permutation(shard, slots)) for shard in shards]
    )
    for shard, preferences in itertools.islice(round_robin, slots):
        table[next(slot for slot in preferences if table[slot] is None)] = shard
    return table


def _slot_permutation(shard: int, slots: int) -> Iterator[int]:
    """Return the shard's slot preference order. `slots` is prime, so any stride visits each once."""
    digest = hashlib.sha256(str(shard).encode()).digest()
    offset = int.from_bytes(digest[:8], "big") % slots
    stride = int.from_bytes(digest[8:16], "big") % (slots - 1) + 1
    return ((offset + i * stride) % slots for i in range(slots))


def assign_shards(
    documents: DataFrame,
    shards: Iterable[int],
    key_columns: Sequence[str] = ("doc_id",),
    slots: int = DEFAULT_SLOTS,
) -> DataFrame:
    """Add a `shard` column, replacing any existing column with that name.

    Assignment depends only on `key_columns`, so duplicate rows share a shard, as do all rows with a
    null key. Text content and length are ignored, so a hot source or text does not cause skew.
    Empty input produces empty output.
    """
    shard_by_slot = literal_array(build_lookup_table(shards, slots), "int")
    lookup_table = documents.sparkSession.range(1, numPartitions=1)
    lookup_table = lookup_table.select(
        F.posexplode(shard_by_slot).alias("slot", "shard")
    )
    slot = F.pmod(F.xxhash64(*key_columns), F.lit(slots)).cast("int")
    return join_results(documents, F.broadcast(lookup_table), {"slot": slot})


def rebalance_by_shard(sharded: DataFrame) -> DataFrame:
    """Repartition and sort rows by shard. Spark splits any shard that is too large for one task."""
    return sharded.hint("rebalance", "shard").sortWithinPartitions("shard")


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write Parquet partitioned by shard to `path`, which must not exist, and read it back."""
    rebalance_by_shard(sharded).write.partitionBy("shard").parquet(path)
    return (
        sharded.sparkSession.read.schema(sharded.schema)
        .parquet(path)
        .select(sharded.columns)
    )
