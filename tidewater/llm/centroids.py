"""Clustering vectors around centroids, in whole numbers and without Python in the tasks.

Components are scaled to whole numbers, so sums and distances are exact and
reruns agree however the rows are dealt.  The centroids are literals of the
query plan: each row computes its distances to all of them where it lies, and a
round moves only one row of column sums for each cluster and task.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.saved import saved

#: Scaled components are held within this bound, which keeps the distance of 64 of them within 64 bits.
BOUND = 1 << 27


class Centroid(NamedTuple):
    number: int
    components: tuple[int, ...]

    @property
    def digest(self) -> str:
        return hashlib.sha256(",".join(map(str, self.components)).encode()).hexdigest()


def whole_vectors(vectors: DataFrame, size: int, scale: int) -> DataFrame:
    """(id, v): the vectors of (id, vector) with ``size`` finite components, scaled and rounded down."""
    x = F.col("vector").cast("array<double>")
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    scaled = F.transform(x, lambda c: F.floor(F.greatest(F.lit(-BOUND), F.least(F.lit(BOUND), c * scale))))
    return vectors.where((F.size(x) == size) & finite).select("id", scaled.alias("v"))


def first_centroids(vectors: DataFrame, k: int, seed: int) -> list[Centroid]:
    """The ``k`` vectors whose ids have the smallest hashes; rows without an id are not among them."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")).cast("binary"), 256)
    rows = vectors.where("id is not null").select(order.alias("h"), "v").orderBy("h", "v").limit(k).collect()
    return [Centroid(number, tuple(r["v"])) for number, r in enumerate(rows)]


def nearest(v: Column, centroids: list[Centroid]) -> Column:
    """(distance, cluster) of the nearest centroid by squared Euclidean distance; ties go to the smaller number."""
    def distance(c: Centroid) -> Column:
        literal = F.expr(f"array({','.join(f'{x}L' for x in c.components)})")
        squares = F.zip_with(v, literal, lambda a, b: (a - b) * (a - b))
        return F.aggregate(squares, F.lit(0).cast("bigint"), lambda total, x: total + x)

    return F.array_min(F.array(*[F.struct(distance(c).alias("distance"), F.lit(c.number).alias("cluster")) for c in centroids]))


def moved(vectors: DataFrame, centroids: list[Centroid], size: int) -> list[Centroid]:
    """Each centroid at the mean of the vectors nearest to it, rounded down; one without vectors stays."""
    sums = [F.sum(F.col("v")[i]).alias(f"s{i}") for i in range(size)]
    rows = vectors.select("v", nearest(F.col("v"), centroids)["cluster"].alias("cluster")).groupBy("cluster").agg(
        F.count("*").alias("n"), *sums).collect()
    means = {r["cluster"]: tuple(r[f"s{i}"] // r["n"] for i in range(size)) for r in rows}
    return [Centroid(c.number, means.get(c.number, c.components)) for c in centroids]


def clustered(vectors: DataFrame, k: int = 16, rounds: int = 3, size: int = 64, scale: int = 64, seed: int = 1) -> DataFrame:
    """The cluster of every vector of ``vectors`` (id, vector) after ``rounds`` rounds.

    Returns id, cluster, distance, cluster_inertia and inertia (the distances
    summed over the cluster and over all; NULL beyond 64 bits) and
    centroid_sha256, the SHA-256 of the centroid's components as text.  Vectors
    that are NULL, of another size, or have a component that is NULL or not
    finite are left out.  With fewer than ``k`` vectors there are as many
    centroids, without any id one at 0; equal vectors may leave some of them empty.
    Repeated rows count each time.
    """
    vectors = whole_vectors(vectors, size, scale)
    centroids = first_centroids(vectors, k, seed)
    if not centroids:     
        centroids = [Centroid(0, (0,) * size)]
    for _ in range(rounds):
        centroids = moved(vectors, centroids, size)
    placed = saved(vectors.select("id", nearest(F.col("v"), centroids).alias("n")).select("id", "n.cluster", "n.distance"))
    sums = {r["cluster"]: int(r["s"]) for r in placed.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(38,0)")).alias("s")).collect()}
    fits = lambda n: n if n < 1 << 63 else None
    known = vectors.sparkSession.createDataFrame(
        [(c.number, fits(sums.get(c.number, 0)), fits(sum(sums.values())), c.digest) for c in centroids],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return placed.join(F.broadcast(known), "cluster").select(
        "id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
