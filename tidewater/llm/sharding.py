"""Packing indivisible groups of documents into shards by best fit decreasing.

Groups are sorted by size, and each goes to the shard whose remaining capacity
is the tightest that still holds it.  The remaining capacities stand in a
balanced binary tree, so a step takes time in proportion to its depth.

Only groups that matter for the balance are packed one by one.  The many small
ones are first gathered by hash into parcels, a fixed number for each shard, so
the packed list is bounded by the number of shards, whatever the corpus.
"""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.saved import saved

#: Parcels of small groups for each shard; a shard's size is off by about one parcel at most.
PARCELS = 256


class CapacityTree:
    """Shards by remaining capacity, in a binary tree over the bits of the capacity.

    All leaves have the same depth, and each node counts the shards below it.
    """

    def __init__(self, most: int):
        self.depth = max(1, int(most).bit_length())
        self.below: Counter = Counter()
        self.at = defaultdict(list)

    def _count(self, capacity: int, by: int) -> None:
        for level in range(self.depth + 1):
            self.below[level, capacity >> level] += by

    def add(self, capacity: int, shard: int) -> None:
        self.at[capacity].append(shard)
        self._count(capacity, 1)

    def take(self, capacity: int) -> int:
        self._count(capacity, -1)
        return self.at[capacity].pop()

    def tightest(self, size: int) -> int | None:
        """The smallest remaining capacity of at least ``size``."""
        if size >> self.depth:
            return None
        if self.below[0, size]:
            return size
        for level in range(self.depth):
            node = size >> level
            if not node & 1 and self.below[level, node + 1]:
                return self._smallest(level, node + 1)
        return None

    def largest(self) -> int:
        node = 0
        for level in range(self.depth - 1, -1, -1):
            node = node * 2 + (self.below[level, node * 2 + 1] > 0)
        return node

    def _smallest(self, level: int, node: int) -> int:
        for lower in range(level - 1, -1, -1):
            node = node * 2 + (self.below[lower, node * 2] == 0)
        return node


def pack(sizes: dict, capacity: int, shards: int | None = None) -> dict:
    """Assign each key of ``sizes`` to a shard number by best fit decreasing.

    Without ``shards``, a new shard is opened whenever none has room, so few
    are used.  With it, the number is fixed and what fits nowhere goes to the
    emptiest shard.  A size above the capacity gets a shard of its own, or the
    emptiest one.
    """
    tree, out, used = CapacityTree(capacity), {}, 0
    for shard in range(shards or 0):
        tree.add(capacity, shard)
    for key, size in sorted(sizes.items(), key=lambda x: (-x[1], str(x[0]))):
        room = tree.tightest(size)
        if room is not None:
            shard = tree.take(room)
        elif shards:
            room = tree.largest()
            shard = tree.take(room)
        else:
            room, shard, used = capacity, used, used + 1
        out[key] = shard
        tree.add(max(0, room - size), shard)
    return out


def shard_of(docs: DataFrame, size: Column, group: Column, spread: Column, shards: int,
             name: str = "shard") -> DataFrame:
    """Add the shard number of each row, so that shards have nearly equal sizes.

    Rows with an equal ``group`` (a string or binary value) stay together,
    unless a group is larger than a shard: then it is dealt by the hash of
    ``spread`` into parts as small as parcels, and best fit fills one shard
    after the other with them.  Sizes are whole numbers above 0.
    The order of rows and reruns change nothing.  An empty table stays empty.
    """
    rows = docs.select(group.alias("g"), size.alias("size"), spread.alias("spread"))
    groups = saved(rows.groupBy("g").agg(F.sum("size").alias("bytes")))
    total = groups.agg(F.sum("bytes")).first()[0] or 0
    capacity = max(1, -(-total // shards))
    parcel = capacity / PARCELS
    large = groups.where(F.col("bytes") > parcel / 2).select(
        "g", F.when(F.col("bytes") > capacity, F.ceil(F.col("bytes") / parcel)).otherwise(1).cast("int").alias("parts"))

    def itemised(table: DataFrame, g: Column, s: Column) -> DataFrame:
        small = F.concat(F.lit("parcel "), F.pmod(F.xxhash64(g), F.lit(shards * PARCELS)).cast("string"))
        part = F.pmod(F.xxhash64(s), F.col("_parts")).cast("string")
        big = F.concat(F.lit("group "), F.hex(F.coalesce(g.cast("binary"), F.lit(b""))), g.isNull().cast("string"),
                       F.lit(" "), part)
        named = large.select(F.col("g").alias("_g"), F.col("parts").alias("_parts"))
        return table.join(named, g.eqNullSafe(F.col("_g")), "left").withColumn(
            "_item", F.when(F.col("_parts").isNull(), small).otherwise(big)).drop("_g", "_parts")

    items = itemised(rows, F.col("g"), F.col("spread")).groupBy("_item").agg(F.sum("size").alias("bytes"))
    sizes = {r["_item"]: int(r["bytes"]) for r in items.collect()}   # at most 4 * PARCELS for each shard
    placed = docs.sparkSession.createDataFrame(list(pack(sizes, capacity, shards).items()), f"_item string, `{name}` int")
    return itemised(docs, group, spread).join(placed, "_item").drop("_item")


def with_slots(docs: DataFrame, shard: str, spread: Column, order: list[str], name: str = "slot",
               rows_at_once: int = 100_000) -> DataFrame:
    """Number the rows of each shard from 0 without gaps.

    A shard is dealt by hash into buckets of about ``rows_at_once`` rows.  Rows
    are numbered within their bucket, after those of the buckets before it, so
    no task sorts a whole shard.
    """
    buckets = max(1, -(-docs.count() // rows_at_once))
    docs = docs.withColumn("_bucket", F.pmod(F.xxhash64(spread), F.lit(buckets)))
    counts = docs.groupBy(shard, "_bucket").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(shard).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(shard, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    own = Window.partitionBy(shard, "_bucket").orderBy(*order)
    return (docs.withColumn("_row", F.row_number().over(own)).join(F.broadcast(counts) if buckets == 1 else counts,
                                                                  [shard, "_bucket"])
            .withColumn(name, F.col("_before") + F.col("_row") - 1).drop("_bucket", "_row", "_before"))
