"""Readers of the registry's input tables, stored as Parquet.

Each reader takes the folder that holds the tables and returns a lazy
DataFrame; column pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

HOUSE_RECORDS = "house_records"
HOUSE_CHANGES = "house_changes"
EXTRACT_LINES = "extract_lines"
SERVICE_COMPANIES = "service_companies"
REGION_DIRECTORY = "region_directory"
SITE_SURVEYS = "site_surveys"


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` inside ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def delivery(spark: SparkSession, data_dir: str, name: str) -> str:
    """A key of what table ``name`` holds now: it changes with the names, sizes and times of its files."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
    listed = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    facts = sorted(f"{f.getPath()}:{f.getLen()}:{f.getModificationTime()}" for f in listed)
    return hashlib.sha256("\n".join(facts).encode()).hexdigest()


def house_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw registry rows."""
    return read_table(spark, data_dir, HOUSE_RECORDS)


def house_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change feed of building records."""
    return read_table(spark, data_dir, HOUSE_CHANGES)


def extract_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines of CSV extract files."""
    return read_table(spark, data_dir, EXTRACT_LINES)


def service_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directory of management companies."""
    return read_table(spark, data_dir, SERVICE_COMPANIES)


def region_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directory of regions with their known spelling variants."""
    return read_table(spark, data_dir, REGION_DIRECTORY)


def site_surveys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Building positions measured on site."""
    return read_table(spark, data_dir, SITE_SURVEYS)
