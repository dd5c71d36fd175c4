"""A Merkle manifest of a dataset: one hash that vouches for every row, and a proof for each.

Rows are the leaves of one tree per group, in a fixed order; every ``CHILDREN``
consecutive nodes are hashed into their parent until one is left.  These subroots are
the leaves of a last tree, whose top is the root.  A row can be checked later
with its proof alone: the hashes beside its path to the root.

Each level is a table of nodes numbered within their tree.  Lag and lead columns at fixed
offsets hold a node's neighbours; its place among its siblings and their number tell which of
them count.  First children then stand for the parents.  The proofs are put together
from the top down, by joining each node with its parent, so no group is ever held
by one task, however many rows it has.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from domstat.llm.common import stage

#: Nodes that share a parent.
CHILDREN = 3
#: Consecutive nodes whose neighbours are found together, a multiple of ``CHILDREN``.
TOGETHER = CHILDREN**4
#: The siblings of one node on a path to the root.
STEP = "struct<before:string,after:string>"


def hashed(*parts: Column) -> Column:
    """Lowercase hex SHA-256 of the parts in a row."""
    return F.sha2(F.concat(*parts), 256)


def row_hash(*columns: Column) -> Column:
    """The leaf of a row: each value with its UTF-8 length before it, ``-`` for null."""
    values = [c.cast("string") for c in columns]
    return hashed(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values])


def number_in_order(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``slot`` and ``size``: each row's place in its ``tree``, by ``order``, and the tree's rows.

    Rows are sorted in ranges, so a tree may span many tasks; the few rows that
    tell how many of each tree lie in each range are all that is counted up.
    """
    ranged = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    placed = stage(ranged.withColumn("_place", F.monotonically_increasing_id()), "manifest-order")
    placed = placed.withColumn("_range", F.shiftright("_place", 33))
    counts = placed.groupBy("tree", "_range").agg(F.min("_place").alias("_first"), F.count("*").alias("_rows"))
    tree = Window.partitionBy("tree")
    before = F.sum("_rows").over(tree.orderBy("_range")) - F.col("_rows")
    starts = counts.select("tree", "_range", (before - F.col("_first")).alias("_shift"), F.sum("_rows").over(tree).alias("size"))
    slot = (F.col("_place") + F.col("_shift")).alias("slot")
    return placed.join(starts, ["tree", "_range"]).select(*rows.columns, slot, "size")


def with_siblings(nodes: DataFrame) -> DataFrame:
    """Add ``before`` and ``after``, the joined hashes of the siblings on either side of each node."""
    near = Window.partitionBy("tree", F.floor(F.col("slot") / TOGETHER)).orderBy("slot")
    place = F.col("slot") % CHILDREN
    among = F.least(F.lit(CHILDREN), F.col("size") - F.col("slot") + place)
    none = F.lit("")
    before = [F.when(place >= k, F.lag("hash", k).over(near)).otherwise(none) for k in range(CHILDREN - 1, 0, -1)]
    after = [F.when(place + k < among, F.lead("hash", k).over(near)).otherwise(none) for k in range(1, CHILDREN)]
    return nodes.withColumns({"before": F.concat(*before), "after": F.concat(*after)})


def parents(nodes: DataFrame) -> DataFrame:
    """The next level: each first child hashed with the siblings after it."""
    first = nodes.where((F.col("slot") % CHILDREN == 0) & (F.col("size") > 1))
    return first.select(
        "tree",
        F.floor(F.col("slot") / CHILDREN).alias("slot"),
        F.ceil(F.col("size") / CHILDREN).alias("size"),
        hashed(F.col("hash"), F.col("after")).alias("hash"),
    )


def grow(leaves: DataFrame) -> list[DataFrame]:
    """The stored levels of the trees over numbered leaves, from the leaves up to the last top."""
    levels = [stage(with_siblings(leaves), "manifest-level")]
    size = levels[0].agg(F.max("size")).first()[0] or 1
    while size > 1:
        levels.append(stage(with_siblings(parents(levels[-1])), "manifest-level"))
        size = -(-size // CHILDREN)
    return levels


def tops(levels: list[DataFrame]) -> DataFrame:
    """The top node of every tree and the level it stands on."""
    found = [level.where("size = 1").select("tree", "hash", F.lit(i).alias("level")) for i, level in enumerate(levels)]
    return reduce(DataFrame.union, found)


def descend(levels: list[DataFrame], heads: DataFrame) -> DataFrame:
    """The leaves with ``top``, ``root`` and ``steps``, the siblings on their path, lowest first.

    ``heads`` has one row for each tree: tree, level, top, root, and the steps above the top.
    """
    path = ["top", "root", "steps"]
    above = None
    for i in reversed(range(len(levels))):
        head = heads.where(F.col("level") == i).select("tree", F.lit(0).cast("long").alias("slot"), *path)
        own = [c for c in levels[0].columns if c not in ("size", "before", "after")] if i == 0 else ["tree", "slot"]
        if i == 0:  # rows that are alone in their tree
            head = levels[0].where("size = 1").join(head.drop("slot"), "tree").select(*own, *path)
        if above is not None:
            higher = above.select("tree", F.col("slot").alias("_parent"), *path)
            step = F.array(F.struct("before", "after").cast(STEP))
            inner = levels[i].where("size > 1").withColumn("_parent", F.floor(F.col("slot") / CHILDREN)).join(higher, ["tree", "_parent"])
            head = head.union(inner.withColumn("steps", F.concat(step, "steps")).select(*own, *path))
        above = head
    return above


def prove(rows: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """Add ``subroot``, ``root`` and ``steps`` to rows that have a ``hash``.

    There is a tree for each value of ``group``, null included, over its rows by
    ``order``; rows equal in it stand in the order of their hashes.  The trees' tops are ordered by
    ``group``, null first, then by UTF-8 bytes.  ``steps`` lists the siblings ``before`` and
    ``after`` each node on the way to the root.  A lone row is its tree's top.
    An empty table has no root and gives no rows.  The columns tree, slot, size, before,
    after, top and level are used inside; rename such columns of ``rows`` first.
    """
    tree = F.coalesce(F.concat(F.lit(":"), F.col(group).cast("string")), F.lit("-"))
    levels = grow(number_in_order(rows.withColumn("tree", tree), [*order, "hash"]))
    heads = tops(levels).select(F.lit("").alias("tree"), F.col("tree").alias("subtree"), "hash", F.col("level").alias("sublevel"))
    upper = grow(number_in_order(heads, ["subtree"]))
    crown = tops(upper).select("tree", "level", F.col("hash").alias("top"), F.col("hash").alias("root"), F.array().cast(f"array<{STEP}>").alias("steps"))
    subtrees = stage(
        descend(upper, crown).select(F.col("subtree").alias("tree"), F.col("sublevel").alias("level"), F.col("hash").alias("top"), "root", "steps"),
        "manifest-tops",
    )
    return descend(levels, subtrees).select(*rows.columns, F.col("top").alias("subroot"), "root", "steps")


def fold(leaf: Column, steps: Column) -> Column:
    """The root that a leaf leads to by its proof; it is the manifest's root if the row is unchanged."""
    return F.aggregate(steps, leaf, lambda node, step: hashed(step["before"], node, step["after"]))


def proof_hash(steps: Column) -> Column:
    """One hash of all siblings in a proof, level by level, left to right."""
    return F.sha2(F.array_join(F.transform(steps, lambda step: F.concat(step["before"], step["after"])), ""), 256)
