"""Weighted rendezvous hashing of record keys over shards.

Every shard draws a number from the hash of (key, shard number) and the
highest weighted draw wins, so the key and the list of weights alone decide
where a record lives.  Adding a shard only adds one more draw: a record moves
only if the new shard wins it, which is the smallest possible number of moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows are numbered in blocks of at most this many rows (as a power of two).
BLOCK_BITS = 20


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0-based) of each key; shard ``i`` receives a share of keys in proportion to ``weights[i]``.

    A null key is a key like any other: all its records share one shard.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a positive weight")

    def drawn(shard: int, weight: float) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 12)
        uniform = (bits.cast("double") + F.lit(0.5)) / F.lit(float(2 ** 52))
        return F.struct((F.lit(-float(weight)) / F.log(uniform)).alias("score"),
                        F.lit(shard).alias("shard"))

    return F.array_max(F.array(*[drawn(i, w) for i, w in enumerate(weights)]))["shard"]


def with_slots(placed: DataFrame, shard: str = "shard", slot: str = "slot") -> DataFrame:
    """``placed`` with each row's position in its shard: 0, 1, 2, ... without a gap.

    No shard is ever gathered in one task.  Rows are numbered inside blocks of
    bounded size and every block starts where the shard's earlier blocks end.
    Blocks follow the stored order of the rows, so repeated keys, however
    many, spread over blocks.  The rows are checkpointed first: their order
    has to stay the same between counting and numbering, also when a lost
    task runs again.
    """
    names = [c for c in placed.columns if c != slot]
    stored = placed.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"),
                           F.col(f"`{shard}`").alias("shard")).checkpoint()
    place = F.monotonically_increasing_id()
    rows = stored.withColumn("place", place).withColumn(
        "block", F.shiftright("place", BLOCK_BITS))
    sizes = rows.groupBy("shard", "block").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("shard").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    inside = Window.partitionBy("shard", "block").orderBy("place")
    numbered = rows.withColumn("inside", F.row_number().over(inside) - 1)
    return (numbered.join(starts, ["shard", "block"])
            .select("row.*", (F.col("start") + F.col("inside")).alias(slot)))


def assign_shards(records: DataFrame, key: str, weights: Sequence[float],
                  grown_weights: Sequence[float] | None = None) -> DataFrame:
    """``records`` with ``shard``, ``slot`` and, if ``grown_weights`` is given, ``grown_shard``.

    ``grown_shard`` is the shard under the longer list of weights: comparing
    the two shows which records a resize would move.  Null keys and repeated
    rows are placed like any others; an empty table stays empty.
    """
    placed = records.withColumn("shard", rendezvous_shard(F.col(f"`{key}`"), weights))
    if grown_weights is not None:
        placed = placed.withColumn("grown_shard", rendezvous_shard(F.col(f"`{key}`"), grown_weights))
    return with_slots(placed)
