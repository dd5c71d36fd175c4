"""Estimating construction years missing from the registry text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from domstat.operators import imputation
from domstat.plans.reports import clean_records
from domstat.sources import registry


def impute_missing_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with an unreadable year and the year estimated from known buildings."""
    return imputation.impute_missing_year(registry.house_records(spark, data_dir), clean_records(spark, data_dir))


def imputation_holdout_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of the year estimate on hidden known years, and a baseline's."""
    return imputation.holdout_error(clean_records(spark, data_dir))
