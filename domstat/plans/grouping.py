"""Finding building ids that describe the same building."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from domstat.operators import grouping
from domstat.plans.reports import clean_records
from domstat.sources import registry


def duplicate_building_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of ids linked through equal normalised addresses."""
    return grouping.duplicate_building_groups(clean_records(spark, data_dir))


def duplicate_building_groups_by_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of ids linked through equal addresses or places within a few metres, site surveys included."""
    return grouping.duplicate_groups_by_place(clean_records(spark, data_dir), registry.site_surveys(spark, data_dir))
