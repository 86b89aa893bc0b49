"""Shard rows with Maglev consistent hashing (Eisenbud et al., 2016).

Each shard has its own preference order over the slots of a prime-sized lookup table. In round-robin order,
each takes its most preferred free slot. Slot counts therefore differ by at most one, and adding or removing
a shard reassigns few other slots. The table depends only on the shard ids. Rows are hashed to a slot and
mapped to a shard with a broadcast join, which needs no shuffle or Python UDF.
"""

from collections.abc import Iterator, Sequence
from hashlib import sha256
from itertools import cycle, islice
from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Limits the size of the broadcast table, which has one row of two integers per slot.
MAX_SLOTS = 2_000_000


def build_lookup_table(shards: Sequence[int], slots: int) -> list[int]:
    """Return the shard id for each slot. The result is independent of the order of `shards`."""
    if not 0 < len(shards) == len(set(shards)) <= slots:
        raise ValueError(
            "There must be at least one shard, no shard twice, and a slot for each."
        )
    if not 2 <= slots <= MAX_SLOTS or any(
        slots % divisor == 0 for divisor in range(2, isqrt(slots) + 1)
    ):
        raise ValueError(f"slots must be a prime of at most {MAX_SLOTS}.")
    shard_by_slot: dict[int, int] = {}
    round_robin = cycle(
        [(shard, slot_permutation(shard, slots)) for shard in sorted(shards)]
    )
    for shard, preferences in islice(round_robin, slots):
        shard_by_slot[
            next(slot for slot in preferences if slot not in shard_by_slot)
        ] = shard
    return [shard_by_slot[slot] for slot in range(slots)]


def slot_permutation(shard: int, slots: int) -> Iterator[int]:
    """Return all slots in the shard's preference order. Any stride visits every slot because `slots` is prime."""
    digest = sha256(str(shard).encode()).digest()
    offset = int.from_bytes(digest[:8]) % slots
    stride = int.from_bytes(digest[8:16]) % (slots - 1) + 1
    return ((offset + i * stride) % slots for i in range(slots))


def assign_shards(
    df: DataFrame, shards: int | Sequence[int], key: str = "doc_id", slots: int = 65_537
) -> DataFrame:
    """Add `slot` and `shard` columns. `shards` is either a shard count or a sequence of shard ids.

    Keep `slots` fixed when adding or removing shards, at about 100 times the shard count. Only `key` is
    read, so other columns may hold anything. Rows with equal keys go to the same shard, as do all rows
    with a null key. Empty input returns an empty result.
    Other columns are preserved, but an existing `slot` or `shard` is overwritten.
    """
    shard_by_slot = build_lookup_table(
        range(shards) if isinstance(shards, int) else shards, slots
    )
    # Use a single string literal, since Spark would analyse an array of literals element by element.
    shard_array = F.split(F.lit(",".join(map(str, shard_by_slot))), ",").cast(
        "array<int>"
    )
    lookup_table = df.sparkSession.range(1, numPartitions=1).select(
        F.posexplode(shard_array).alias("slot", "shard")
    )
    with_slot = df.withColumn(
        "slot", F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")
    ).drop("shard")
    return with_slot.join(
        F.broadcast(lookup_table), with_slot["slot"] == lookup_table["slot"], "left"
    ).drop(lookup_table["slot"])


def write_shards(df: DataFrame, path: str) -> None:
    """Write `assign_shards` output to a new directory, partitioned by shard. Large shards are split across tasks."""
    df.drop("slot").hint("rebalance", "shard").write.parquet(path, partitionBy="shard")
