"""Where buildings lie: map tiles, exchanged coordinates and the nearest building to a place."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from domstat.functions.places import EARTH_RADIUS, great_circle, is_point
from domstat.operators.cleaning import PARSED_RECORDS_SQL
from domstat.operators.directory import CANONICAL_NAMES_SQL, canonical_region

#: The finest zoom level of the map, and the latitude at which its square ends.
FINEST_ZOOM, MAP_EDGE = 12, 85.05

#: How many times its region's reach an exchanged building lies from the centre.
FAR_OFF = 10

#: Sides in metres of the nested cubes of space that the search for a nearest building descends.
SIDES = [2.0**k for k in range(22, 1, -2)]
#: Cubes of this side or more that touch the earth's surface number under 400,000, few enough to send to every task.
BROADCAST_SIDE = 2.0**16
#: Buildings at most so many metres farther away than the nearest count as equally near.
EQUALLY_NEAR = 0.001


def building_map_tiles(clean: DataFrame, finest: int = FINEST_ZOOM) -> DataFrame:
    """Buildings and residents on every tile of the web map, for zoom levels 0 to ``finest``.

    Rows are counted once, on the finest tiles; a coarser tile is made of whole finer ones.
    """
    lat, lon = F.col("latitude"), F.col("longitude")
    shown = clean.where(is_point(lat, lon) & lat.between(-MAP_EDGE, MAP_EDGE))
    tiles, a = 2**finest, F.radians(lat)
    x = F.floor(tiles * (F.when(lon == 180, F.lit(-180.0)).otherwise(lon) + 180) / 360)
    y = F.floor(tiles * (1 - F.log(F.tan(a) + 1 / F.cos(a)) / math.pi) / 2)
    counts = shown.groupBy(F.least(x, F.lit(tiles - 1)).cast("int").alias("x"), y.cast("int").alias("y")).agg(
        F.count(F.lit(1)).alias("n_buildings"), F.sum("population").alias("residents")
    )
    zoomed = counts.withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(finest))))
    coarser = [F.expr(f"shiftright({c}, {finest} - zoom)").alias(f"tile_{c}") for c in ("x", "y")]
    return zoomed.groupBy("zoom", *coarser).agg(F.sum("n_buildings").alias("n_buildings"), F.sum("residents").alias("residents"))


def lower_medians(rows: DataFrame, key: str, value: str, width: float) -> DataFrame:
    """The exact lower median of ``value`` for each ``key``.

    Values are first counted in steps of ``width``.  Only those in the step that holds
    the median are then put in order, so no task sorts all rows of a large key.
    """
    step = F.floor(F.col(value) / width).alias("step")
    steps = rows.groupBy(key, step).agg(F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy(key)
    steps = steps.withColumns(
        {"end": F.sum("n").over(whole.orderBy("step")), "middle": F.ceil(F.sum("n").over(whole) / 2)}
    )
    held = steps.where("end >= middle AND end - n < middle").select(key, "step", F.expr("middle - end + n AS place"))
    inside = rows.select(key, value, step).join(held, [key, "step"]).groupBy(key, "place", value).agg(F.count(F.lit(1)).alias("n"))
    ordered = inside.withColumn("end", F.sum("n").over(whole.orderBy(value)))
    return ordered.where("end >= place").groupBy(key).agg(F.min(value).alias(value))


def repair_swapped_coordinates(clean: DataFrame, regions: DataFrame) -> DataFrame:
    """Buildings whose latitude and longitude stand in each other's place, with both put right.

    A region's centre is its median latitude and longitude, and its reach the median distance
    from there.  A pair is exchanged back if it names no place, or one more than ``FAR_OFF``
    times the reach away, and the exchanged pair lies nearer to the centre.
    """
    lat, lon = F.col("latitude"), F.col("longitude")
    centre = F.col("centre_latitude"), F.col("centre_longitude")
    rows = canonical_region(clean.select("house_id", "region", "latitude", "longitude"), regions).checkpoint()
    points = rows.where(is_point(lat, lon))
    middles = [lower_medians(points, "region", c, 0.001).withColumnRenamed(c, f"centre_{c}") for c in ("latitude", "longitude")]
    centres = middles[0].join(middles[1], "region").checkpoint()
    distances = points.join(centres, "region").select("region", great_circle(lat, lon, *centre).alias("reach"))
    areas = centres.join(lower_medians(distances, "region", "reach", 10.0), "region")

    given, exchanged = great_circle(lat, lon, *centre), great_circle(lon, lat, *centre)
    astray = (given > exchanged) & (given > FAR_OFF * F.col("reach"))
    swapped = is_point(lon, lat) & (~is_point(lat, lon) | astray)
    return rows.join(areas, "region", "left").where(swapped).select(
        "house_id", "region", lon.alias("latitude"), lat.alias("longitude")
    )


def _in_space(latitude: Column, longitude: Column) -> dict[str, Column]:
    """Metres from the corner of a cube that holds the whole earth."""
    lat, lon = F.radians(latitude), F.radians(longitude)
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    return {k: EARTH_RADIUS * c + 2.0**23 for k, c in axes.items()}


def _cube(side: float, prefix: str) -> list[Column]:
    return [F.floor(F.col(k) / side).alias(f"{prefix}{k}") for k in "xyz"]


def nearest_buildings(places: DataFrame, clean: DataFrame) -> DataFrame:
    """The nearest building to each of ``places``, which have a ``survey_id`` and a point.

    Space is cut into cubes, each with one building to stand for it.  From the whole earth down
    to cubes of a few metres, a place keeps only cubes that reach as near as the nearest
    building known so far, so it meets few buildings however far off they are.
    ``nearest_house_id`` is the smallest id among equally near ones; without buildings it is null.
    """
    lat, lon = F.col("latitude"), F.col("longitude")
    places = places.select("survey_id", "house_id", "latitude", "longitude").checkpoint()
    buildings = clean.where(is_point(lat, lon)).groupBy("latitude", "longitude").agg(F.min("house_id").alias("nearest_house_id"))
    buildings = buildings.withColumns(_in_space(lat, lon)).checkpoint()
    standing = F.min(F.struct("x", "y", "z")).alias("one")
    cells = buildings.groupBy(*_cube(SIDES[-1], "c")).agg(standing).select("one.*").checkpoint()

    here = {f"at_{k}": c for k, c in _in_space(lat, lon).items()}
    place = ["survey_id", "latitude", "longitude", *here]
    found = places.withColumns(here).select(*place, *[F.lit(0).cast("bigint").alias(f"c{k}") for k in "xyz"])
    of_place = Window.partitionBy("survey_id")
    for side in SIDES:
        inner = cells.groupBy(*_cube(4 * side, "c"), *_cube(side, "i")).agg(standing)
        met = found.join(F.broadcast(inner) if side >= BROADCAST_SIDE else inner, ["cx", "cy", "cz"])
        to_one = F.sqrt(sum((F.col(f"at_{k}") - F.col(f"one.{k}")) ** 2 for k in "xyz"))
        gaps = [F.greatest(F.col(f"i{k}") * side - F.col(f"at_{k}"), F.col(f"at_{k}") - (F.col(f"i{k}") + 1) * side, F.lit(0.0)) for k in "xyz"]
        met = met.withColumns({"known": F.min(to_one).over(of_place), "least": F.sqrt(sum(g * g for g in gaps))})
        found = met.where(F.col("least") <= F.col("known") + 10 * EQUALLY_NEAR).select(*place, *[F.col(f"i{k}").alias(f"c{k}") for k in "xyz"])

    there = buildings.select("nearest_house_id", lat.alias("to_latitude"), lon.alias("to_longitude"), *_cube(SIDES[-1], "c"))
    apart = great_circle(lat, lon, F.col("to_latitude"), F.col("to_longitude"))
    met = found.join(there, ["cx", "cy", "cz"]).select("survey_id", "nearest_house_id", apart.alias("apart"))
    met = met.withColumn("distance_m", F.min("apart").over(of_place)).where(F.col("apart") <= F.col("distance_m") + EQUALLY_NEAR)
    nearest = met.groupBy("survey_id").agg(F.min("nearest_house_id").alias("nearest_house_id"), F.min("distance_m").alias("distance_m"))
    return places.join(nearest, "survey_id", "left").select("survey_id", "house_id", "nearest_house_id", "distance_m")


def unregistered_places(surveys: DataFrame, raw: DataFrame) -> DataFrame:
    """Surveys with a point whose house is in no registry row."""
    located = surveys.where(is_point(F.col("latitude"), F.col("longitude")))
    return located.join(raw.select("house_id"), "house_id", "left_anti")


# DuckDB SQL stating the same results over views of the input tables.
BUILDING_MAP_TILES_SQL = (
    "WITH "
    + PARSED_RECORDS_SQL
    + """, shown AS (
  SELECT CASE WHEN longitude = 180 THEN -180 ELSE longitude END AS lon, radians(latitude) AS a, population
  FROM clean
  WHERE NOT (latitude = 0 AND longitude = 0) AND latitude BETWEEN -85.05 AND 85.05 AND longitude BETWEEN -180 AND 180)
SELECT z::INTEGER AS zoom, floor(2 ** z * (lon + 180) / 360)::INTEGER AS tile_x,
  floor(2 ** z * (1 - ln(tan(a) + 1 / cos(a)) / pi()) / 2)::INTEGER AS tile_y,
  count(*)::BIGINT AS n_buildings, sum(population)::BIGINT AS residents
FROM shown, range(13) zooms(z) GROUP BY ALL"""
)


def _distance_sql(latitude: str, longitude: str) -> str:
    north = f"sin(radians({latitude} - mid_lat) / 2) ** 2"
    east = f"sin(radians({longitude} - mid_lon) / 2) ** 2"
    return f"2 * 6371000 * asin(least(1, sqrt({north} + cos(radians({latitude})) * cos(radians(mid_lat)) * {east})))"


def _point_sql(latitude: str, longitude: str) -> str:
    return f"({latitude} BETWEEN -90 AND 90 AND {longitude} BETWEEN -180 AND 180 AND NOT ({latitude} = 0 AND {longitude} = 0))"


SWAPPED_COORDINATES_SQL = f"""
WITH {PARSED_RECORDS_SQL}, {CANONICAL_NAMES_SQL},
b AS (SELECT house_id, coalesce(name, region) AS region, latitude AS lat, longitude AS lon
  FROM clean LEFT JOIN names ON text = region),
points AS (SELECT * FROM b WHERE {_point_sql("lat", "lon")}),
middles AS (SELECT region, quantile_disc(lat, 0.5) AS mid_lat, quantile_disc(lon, 0.5) AS mid_lon FROM points GROUP BY region),
areas AS (SELECT region, mid_lat, mid_lon, quantile_disc({_distance_sql("lat", "lon")}, 0.5) AS reach
  FROM points JOIN middles USING (region) GROUP BY ALL),
placed AS (SELECT b.*, mid_lat, mid_lon, reach FROM b LEFT JOIN areas USING (region) WHERE {_point_sql("lon", "lat")})
SELECT house_id, region, lon AS latitude, lat AS longitude FROM placed
WHERE CASE WHEN {_point_sql("lat", "lon")}
  THEN {_distance_sql("lat", "lon")} > greatest({_distance_sql("lon", "lat")}, 10 * reach) ELSE true END
"""
