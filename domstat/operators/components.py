"""Connected components of a graph given as a table of edges.

Two steps alternate until nothing changes.  One ties every larger neighbour of a
vertex to the smallest vertex next to it; the other ties a vertex and its
smaller neighbours to the smallest of them.  Both keep the components as they are, and
long chains fold in a number of rounds that grows with the square of the
logarithm of their length.  Smallest neighbours are found by map-side-combined
aggregates, and plain joins hand them out, so a vertex with very many edges is
spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domstat.session import checkpoint_dir


def _tie_larger(edges: DataFrame) -> DataFrame:
    """Tie the larger neighbours of each vertex to the smallest of the vertex and its neighbours."""
    both = edges.union(edges.select("low", "high")).toDF("vertex", "other")
    least = both.groupBy("vertex").agg(F.least(F.min("other"), F.first("vertex")).alias("least"))
    return both.where("other > vertex").join(least, "vertex").select(F.col("other").alias("high"), F.col("least").alias("low"))


def _tie_smaller(edges: DataFrame) -> DataFrame:
    """Tie each vertex and its smaller neighbours to the smallest of these."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = edges.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(least.select("high", F.col("least").alias("low")))


def connected_components(edges: DataFrame) -> DataFrame:
    """``v`` and ``label``, the smallest vertex of its component, for each vertex of ``edges``.

    ``edges`` has the columns ``src`` and ``dst`` in either direction; edges from
    a vertex to itself and null ends are ignored.  Each round is checkpointed.
    """
    checkpoint_dir(edges.sparkSession)
    links = edges.where("src <> dst").select(F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low"))
    links, before = links.distinct().checkpoint(), None
    while True:
        links = _tie_smaller(_tie_larger(links).distinct()).distinct().checkpoint()
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low")), F.bit_xor(F.xxhash64("low", "high"))).first()
        if now == before:
            break
        before = now
    stars = links.select(F.col("high").alias("v"), F.col("low").alias("label"))
    return stars.union(links.select("low", "low").distinct())
