"""Report jobs over the clean buildings derived from the registry rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from domstat.operators import cleaning, directory, profiling, reports, sketches
from domstat.sources import registry


def clean_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean buildings of the registry rows in ``data_dir``."""
    return cleaning.clean_buildings(registry.house_records(spark, data_dir))


def clean_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed buildings: incomplete or unparseable rows dropped."""
    return clean_records(spark, data_dir)


def parse_raw_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed year, area, residents and service id of every raw row."""
    return cleaning.parse_raw_fields(registry.house_records(spark, data_dir))


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows and complete rows."""
    return reports.row_counts(registry.house_records(spark, data_dir))


def mean_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean construction year, rounded half to even."""
    return reports.mean_year(clean_records(spark, data_dir))


def median_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median construction year (rank error within 1%)."""
    return reports.median_year(clean_records(spark, data_dir), relative_error=0.01)


def median_year_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact lower median construction year."""
    return reports.median_year_exact(clean_records(spark, data_dir))


def top_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten regions with the most buildings."""
    return reports.top_regions(clean_records(spark, data_dir))


def top_localities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten towns with the most buildings."""
    return reports.top_localities(clean_records(spark, data_dir))


def top_regions_by_residents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten regions with the most residents."""
    return reports.top_regions_by_residents(clean_records(spark, data_dir))


def region_area_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest and largest floor area per region."""
    return reports.region_area_range(clean_records(spark, data_dir))


def extreme_area_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buildings with their region's smallest or largest floor area."""
    return reports.extreme_rows(clean_records(spark, data_dir), "region", "square")


def count_regions_and_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct regions and construction periods."""
    return reports.count_regions_and_periods(clean_records(spark, data_dir))


def buildings_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buildings per construction period."""
    return reports.period_histogram(clean_records(spark, data_dir))


def label_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every building with its period and label."""
    return reports.label_periods(clean_records(spark, data_dir))


def period_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buildings per region and period."""
    return reports.period_by_region(clean_records(spark, data_dir))


def year_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buildings per construction year."""
    return reports.year_histogram(clean_records(spark, data_dir))


def buildings_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buildings in every region."""
    return reports.buildings_per_region(clean_records(spark, data_dir))


def buildings_per_locality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buildings per town."""
    return reports.buildings_per_locality(clean_records(spark, data_dir))


def region_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row per region."""
    return reports.region_summary(clean_records(spark, data_dir))


def area_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region, buildings with zero, negative or infinite area."""
    return reports.area_anomalies(clean_records(spark, data_dir))


def duplicate_house_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids with several clean rows and their number of distinct versions."""
    return reports.duplicate_house_ids(clean_records(spark, data_dir))


def distinct_clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean buildings without exact repeats."""
    return reports.distinct_rows(clean_records(spark, data_dir))


def column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, blank and NaN values per raw column."""
    return profiling.column_completeness(registry.house_records(spark, data_dir))


def coordinate_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with missing, zero or impossible coordinates."""
    return profiling.coordinate_anomalies(registry.house_records(spark, data_dir))


def year_text_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """How construction years are written."""
    return profiling.year_text_forms(registry.house_records(spark, data_dir))


def unparseable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most frequent texts that fail to parse, per parsed column."""
    return profiling.unparseable_values(registry.house_records(spark, data_dir))


def top_service_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten companies serving the most buildings."""
    return directory.top_service_companies(
        clean_records(spark, data_dir), registry.service_companies(spark, data_dir)
    )


def orphan_service_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service ids that match no company."""
    return directory.orphan_service_ids(clean_records(spark, data_dir), registry.service_companies(spark, data_dir))


def region_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-canonical region spellings and their canonical names."""
    return directory.region_name_variants(
        registry.house_records(spark, data_dir), registry.region_directory(spark, data_dir)
    )


def normalized_top_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten regions with the most buildings after mapping spelling variants."""
    return directory.normalized_top_regions(clean_records(spark, data_dir), registry.region_directory(spark, data_dir))


def service_company_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buildings per management company and region, flagged outside the registered region."""
    return directory.service_company_regions(
        clean_records(spark, data_dir),
        registry.service_companies(spark, data_dir),
        registry.region_directory(spark, data_dir),
    )


def closed_company_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buildings per region whose management company is closed."""
    companies = registry.service_companies(spark, data_dir)
    return directory.closed_company_buildings(clean_records(spark, data_dir), companies)


def floor_area_per_resident(spark: SparkSession, data_dir: str) -> DataFrame:
    """Floor area per resident by region, by federal district and in total."""
    return directory.floor_area_per_resident(
        clean_records(spark, data_dir), registry.region_directory(spark, data_dir)
    )


def approx_distinct_localities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct towns."""
    return sketches.approx_distinct_localities(clean_records(spark, data_dir))


def approx_area_quantiles_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate area quartiles per region."""
    return sketches.approx_area_quantiles_by_region(clean_records(spark, data_dir))


def approx_year_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate deciles of the construction year."""
    return sketches.approx_year_deciles(clean_records(spark, data_dir))


def approx_top_localities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ten most frequent towns."""
    return sketches.approx_top_localities(clean_records(spark, data_dir))


def stratified_region_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """About one percent of the buildings of every region."""
    return sketches.stratified_sample(clean_records(spark, data_dir), fraction=0.01, seed=42)
