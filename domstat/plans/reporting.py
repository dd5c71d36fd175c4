"""The wide table that analysts query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from domstat.operators import directory
from domstat.plans import changes
from domstat.sources import registry, tables

REPORTING_TABLE = "domstat.buildings_reporting"


def build_reporting_table(spark: SparkSession, data_dir: str, table: str = REPORTING_TABLE) -> DataFrame:
    """Replace ``table`` by the current buildings with their region, district, company, period and survey.

    The rows are stored before they are sorted into the table, as sorting reads them twice.
    """
    wide = directory.reporting_rows(
        changes.apply_change_feed(spark, data_dir),
        registry.region_directory(spark, data_dir),
        registry.service_companies(spark, data_dir),
        registry.site_surveys(spark, data_dir),
    )
    tables.replace_table(tables.stored_step(wide, "reporting-rows"), table)
    return tables.read_table(spark, table)
