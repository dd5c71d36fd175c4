"""Jobs on where buildings lie."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from domstat.operators import places
from domstat.plans.reports import clean_records
from domstat.session import checkpoint_dir
from domstat.sources import registry


def building_map_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buildings and residents on each tile of a zoomable map."""
    return places.building_map_tiles(clean_records(spark, data_dir))


def repair_swapped_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buildings entered with latitude and longitude exchanged, put right."""
    checkpoint_dir(spark)
    return places.repair_swapped_coordinates(clean_records(spark, data_dir), registry.region_directory(spark, data_dir))


def nearest_registered_building(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest registered building to each surveyed house that the registry lacks."""
    checkpoint_dir(spark)
    missing = places.unregistered_places(registry.site_surveys(spark, data_dir), registry.house_records(spark, data_dir))
    return places.nearest_buildings(missing, clean_records(spark, data_dir))
