"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.saved import saved


#: Links are gathered in parts of about this many rows, so that small rounds don't write many small files.
ROWS_AT_ONCE = 200_000


def _stars(links: DataFrame, small: bool, parts: int) -> DataFrame:
    """Hang the neighbours of each node on the smallest node among them and itself.

    ``links`` holds (a, b) with b < a.  The small step moves the smaller
    neighbours of a node, the large step the larger ones; only minima are
    gathered for a node, never its neighbours, so a hub costs no memory.
    """
    if small:
        near = links
    else:
        near = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = near.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    moved = near.join(least, "a").coalesce(parts)
    if small:
        moved = moved.select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
    else:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    moved = moved.where("a != b")
    return moved.distinct().coalesce(parts) if small else moved


def _settled(links: DataFrame, parts: int) -> bool:
    """Whether every node hangs on one node that itself hangs on none."""
    ends = links.select(F.explode(F.array(
        F.struct(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")),
        F.struct(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))).alias("e")).select("e.*")
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where(
        "up > 1 or up = 1 and down = 1").coalesce(parts).count() == 0


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node that has a link; a component is named by its smallest node.

    ``links`` has two columns of whole numbers in any order; repeats, loops and
    links with a NULL end change nothing.  Alternates the two star steps until
    only stars are left, which takes a number of rounds near the logarithm of the
    longest chain.
    """
    ends = links.toDF("x", "y").where("x is not null and y is not null and x != y")
    links = saved(ends.select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b")).distinct())
    parts = 1 + links.count() // ROWS_AT_ONCE
    links = links.coalesce(parts)
    while not _settled(links, parts):
        links = saved(_stars(_stars(links, False, parts), True, parts))
    tree = links.toDF("node", "component")
    roots = tree.select(F.col("component").alias("node"), "component").distinct()
    return tree.unionByName(roots)
