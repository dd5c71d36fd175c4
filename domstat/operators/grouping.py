"""Grouping building ids that describe the same building.

Two ids are linked when some row of each has the same normalised address, or when
they were located within a few metres of each other.
Groups are the connected components of these links.  Rather than pairing
every id of an address with every other (quadratic in a crowded address),
each id is linked only to the smallest id of its address, giving a star of
``n - 1`` edges per address.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from domstat.functions.places import EARTH_RADIUS
from domstat.operators.components import connected_components

#: Metres within which two points are one building.
REACH = 5.0
ADDRESS_PARTS = ["region", "locality_name", "address"]


def normalise_text(c: Column) -> Column:
    """Trimmed, inner white-space runs made one space, lower-cased (Unicode)."""
    squeezed = F.regexp_replace(c, r"(?U)\s+", " ")
    return F.lower(F.regexp_replace(squeezed, r"^ | $", ""))


def address_key(parts: list[str] = ADDRESS_PARTS) -> Column:
    """The normalised address of a row, as a struct of its parts."""
    return F.struct(*[normalise_text(F.col(p)).alias(p) for p in parts])


def address_edges(clean: DataFrame) -> DataFrame:
    """Edges ``(src, dst)``: each id to the smallest id sharing one of its addresses."""
    keyed = clean.select("house_id", address_key().alias("k")).distinct()
    roots = keyed.groupBy("k").agg(F.min("house_id").alias("dst"))
    return (
        keyed.join(roots, "k")
        .where(F.col("house_id") != F.col("dst"))
        .select(F.col("house_id").alias("src"), "dst")
        .distinct()
    )


def located(rows: DataFrame) -> DataFrame:
    """Distinct ``house_id``, ``latitude`` and ``longitude`` of rows that name a place on earth."""
    lat, lon = F.col("latitude"), F.col("longitude")
    somewhere = lat.between(-90, 90) & lon.between(-180, 180) & ~((lat == 0) & (lon == 0))
    return rows.where(somewhere).select("house_id", "latitude", "longitude").distinct()


def nearby_edges(rows: DataFrame, metres: float = REACH) -> DataFrame:
    """Edges between ids that have points at most ``metres`` apart on the sphere.

    Ids at one point are tied to the smallest of them, so a crowded point takes one edge
    an id.  Distinct points lie in cubes of space with sides of that length, where no pole or
    meridian gets in the way; each is compared with those in its own cube and the ones around it.
    """
    places = located(rows)
    at = ["latitude", "longitude"]
    points = places.groupBy(*at).agg(F.min("house_id").alias("id"))
    same = places.join(points, at).where("house_id <> id").select(F.col("house_id").alias("src"), F.col("id").alias("dst"))

    lat, lon = F.radians("latitude"), F.radians("longitude")
    space = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    points = points.select("id", *[(EARTH_RADIUS * c).alias(k) for k, c in space.items()])
    cubes = {f"c{k}": F.floor(F.col(k) / metres) for k in space}
    near = [d for d in product((-1, 0, 1), repeat=3) if d >= (0, 0, 0)]  # one of each two opposite neighbours
    steps = F.explode(F.array(*[F.struct(*[F.lit(v).alias(f"d{k}") for k, v in zip(space, d)]) for d in near]))
    a = points.withColumns(cubes).withColumn("step", steps)
    a = a.select(F.col("id").alias("src"), *space, *[(F.col(f"c{k}") + F.col(f"step.d{k}")).alias(f"c{k}") for k in space])
    b = points.withColumns(cubes).select(F.col("id").alias("dst"), *[F.col(k).alias(f"o{k}") for k in space], *cubes)
    straight = F.sqrt(sum((F.col(k) - F.col(f"o{k}")) ** 2 for k in space))
    apart = 2 * EARTH_RADIUS * F.asin(straight / (2 * EARTH_RADIUS))
    met = a.join(b, list(cubes)).where((F.col("src") != F.col("dst")) & (apart <= metres))
    return same.union(met.select("src", "dst")).distinct()


def linked_groups(edges: DataFrame) -> DataFrame:
    """One row per id in a group of two or more: its group id and group size."""
    labels = connected_components(edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select(
        F.col("v").alias("house_id"), F.col("label").alias("group_id"), F.col("group_size").cast("bigint")
    )


def duplicate_building_groups(clean: DataFrame) -> DataFrame:
    """Groups of ids linked by equal addresses."""
    return linked_groups(address_edges(clean))


def duplicate_groups_by_place(clean: DataFrame, surveys: DataFrame) -> DataFrame:
    """Groups of ids linked by equal addresses or by points of the registry or the surveys near each other."""
    places = ["house_id", "latitude", "longitude"]
    return linked_groups(address_edges(clean).union(nearby_edges(clean.select(places).union(surveys.select(places)))))
