"""Mixing sources to target weights by thresholds on a hash.

How often a document is taken follows from its source's budget: every document
so many whole times, and once more if its hash is below the source's threshold.
The threshold comes from histograms of sizes by hash bucket.  Only the bucket
in which the budget ends is looked at more closely, level by level, so nothing
is sorted and a rerun takes the same documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.saved import saved

#: Each level of the histogram splits a bucket into 2**12; five levels tell all 60-bit hashes apart.
LEVEL_BITS, LEVELS = 12, 5
#: Tables of sources with more rows than this are joined without a broadcast.
MANY_SOURCES = 100_000
#: Attempts to fill a budget, and the share of a target that may stay open before the last.
STEPS, NEAR = 4, 0.001


def word_count(text: Column) -> Column:
    """The number of words, which white space parts; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def chance(identifier: Column, text: Column) -> Column:
    """A document's hash from 0 below 2**60, from its id and its text."""
    return F.shiftrightunsigned(F.xxhash64(identifier, F.crc32(text.cast("binary")), F.length(text)), 4)


def turning_weights(docs: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, and again, for the sources of ``docs`` by code point, NULL last.

    One task numbers the distinct sources, not the documents.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return docs.select("source").distinct().withColumn("weight", (turn - 1) % 3 + 1)


def targets(sources: DataFrame, most: float = 3.0) -> DataFrame:
    """Add ``target`` to ``sources`` (source, weight, total): shares of all sizes by weight.

    No target exceeds ``most`` times the source's total; the excess goes to the
    others by weight, again until none is above.  Without weights or sizes all
    targets are 0.
    """
    cap = F.col("total") * F.lit(float(most))
    level, total = 0.0, sources.agg(F.sum("total")).first()[0] or 0
    while True:
        full = cap <= F.col("weight") * F.lit(level)
        used, weight = sources.agg(F.sum(F.when(full, cap)), F.sum(F.when(~full, F.col("weight")))).first()
        now = (total - (used or 0)) / weight if weight else level
        if now <= level * (1 + 1e-12):
            return sources.withColumn("target", F.least(cap, F.col("weight") * F.lit(level)))
        level = now


def _key(source: Column) -> Column:
    """A source's name for joins, in which NULL is a name of its own."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def _beside(table: DataFrame) -> DataFrame:
    """A table of sources for joins with documents: broadcast if its number of rows is proven small.

    So the documents of a large source stay spread over all tasks.
    """
    return F.broadcast(table) if table.count() <= MANY_SOURCES else table


def _thresholds(docs: DataFrame, budgets: DataFrame, last: bool) -> DataFrame:
    """For each budget (key, left): the hash below which documents use it up, and what is left then.

    ``docs`` has (key, hash, size).  The document at the end of the budget is
    not taken, unless this is the ``last`` attempt and it comes nearer that way.
    """
    plan = budgets.withColumn("threshold", F.lit(0).cast("bigint")).withColumn("open", F.col("left") > 0)
    for level in range(1, LEVELS + 1):
        shift = LEVEL_BITS * (LEVELS - level)
        found = docs.join(_beside(plan.where("open").select("key", "threshold", "left")), "key")
        if level > 1:
            found = found.where(F.shiftright("hash", shift + LEVEL_BITS) == F.shiftright("threshold", shift + LEVEL_BITS))
        filled = found.groupBy("key", "left", F.shiftright("hash", shift).alias("bucket")).agg(
            F.sum("size").alias("held"), F.min("hash").alias("low"), F.max("hash").alias("high"))
        upto = Window.partitionBy("key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        filled = filled.withColumn("upto", F.sum("held").over(upto))
        edge = filled.groupBy("key").agg(
            F.min(F.when(F.col("upto") > F.col("left"), F.struct("bucket", "held", "upto", "low", "high"))).alias("edge"),
            F.max("high").alias("top"), F.sum("held").alias("all"))
        plan = plan.join(edge, "key", "left")
        rest = F.col("left") - F.col("edge.upto") + F.col("edge.held")
        single = F.col("edge.low") == F.col("edge.high")
        take = single & (rest > F.col("edge.held") / 2) if last else F.lit(False)
        ends = F.col("edge").isNotNull()
        spent = ~ends & F.col("open") & F.col("top").isNotNull()      # all that is there fits
        plan = saved(plan.withColumns({
            "threshold": F.when(spent, F.col("top") + 1).when(~ends, F.col("threshold"))
            .when(single, F.col("edge.high") + take.cast("int")).otherwise(F.shiftleft("edge.bucket", shift)),
            "left": F.when(spent, F.col("left") - F.col("all")).when(~ends, F.col("left"))
            .when(take, F.lit(0.0)).otherwise(rest),
            "open": ends & ~single,
        }).drop("edge", "top", "all"))
        if plan.where("open").isEmpty():
            break
    return plan.drop("open")


def plan_mix(docs: DataFrame, weights: DataFrame, most: float = 3.0) -> DataFrame:
    """The take of each source: (key, source_size, target, whole, steps).

    ``docs`` has (source, size, hash), ``weights`` has (source, weight); NULL is
    a source like any other and one without a weight is not taken.  ``whole`` is
    how often all its documents are taken.  ``steps`` holds (limit, threshold):
    a document is taken once more if, for any step, its size is within the limit
    and its hash below the threshold.  The first step has no limit; the next
    ones fill what a large document left open with smaller ones.
    """
    docs = docs.select(_key(F.col("source")).alias("key"), F.col("size").cast("bigint").alias("size"), "hash")
    totals = docs.groupBy("key").agg(F.sum("size").alias("total"))
    shares = weights.select(_key(F.col("source")).alias("key"), F.col("weight").cast("double").alias("weight"))
    plan = targets(saved(totals.join(shares, "key", "left").fillna(0, ["weight"])), most)
    whole = F.when(F.col("total") > 0, F.floor(F.col("target") / F.col("total"))).otherwise(F.lit(0))
    plan = plan.select("key", F.col("total").alias("source_size"), "target", whole.alias("whole"), (
        F.col("target") - whole * F.col("total")).alias("left"), F.array().cast("array<struct<limit:double,threshold:bigint>>").alias("steps"))
    for step in range(STEPS):
        last = step == STEPS - 1        # then a document may also go a little beyond the budget
        limit = F.col("left") * (2 if last else 1) if step else F.lit(float("inf"))
        plan = saved(plan.withColumn("limit", limit))
        rest = docs.join(_beside(plan.where("left > 0").select("key", "limit", "steps")), "key").where(
            (F.col("size") <= F.col("limit")) & ~_taken(F.col("steps"))).select("key", "hash", "size")
        found = _thresholds(rest, plan.select("key", "left"), last)
        plan = plan.drop("left").join(found, "key").withColumn("steps", F.concat("steps", F.array(
            F.struct("limit", "threshold")))).drop("limit", "threshold")
        plan = saved(plan)
        if plan.where(F.col("left") > F.col("target") * NEAR).isEmpty():
            break
    return plan.drop("left")


def _taken(steps: Column) -> Column:
    return F.exists(steps, lambda s: (F.col("size") <= s["limit"]) & (F.col("hash") < s["threshold"]))


def mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Add source_size, target and copies, the number of times that the mix takes each row.

    ``docs`` has (source, size, hash) as they were planned with, and any other
    columns.  Hashes are whole numbers from 0 below 2**60; documents that share
    source and hash, as repeated rows do, are taken together.  Reruns agree.
    """
    plan = plan.withColumnRenamed("key", "_key")
    out = docs.withColumn("_key", _key(F.col("source"))).join(_beside(plan), "_key")
    return out.withColumn("copies", (F.col("whole") + _taken(F.col("steps")).cast("int")).cast("int")).drop(
        "_key", "whole", "steps")
