"""The served buildings table in Spark's catalog.

A table is replaced by writing a complete new version to a fresh folder and
only then pointing the catalog entry at it.  A failed or interrupted write
therefore leaves the previous table untouched and readable, and running the
same job twice gives the same content.  Older versions stay on storage for
rollback; clearing them is left to the storage's retention policy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from domstat.session import new_version, state_path, warehouse_dir


def _split(name: str) -> tuple[str | None, str]:
    parts = name.split(".")
    return (parts[0], parts[1]) if len(parts) == 2 else (None, name)


def ensure_database(spark: SparkSession, name: str) -> None:
    """Create the table's database if it does not exist."""
    db, _ = _split(name)
    if db:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`")


def quoted(name: str) -> str:
    """The table's name as SQL writes it."""
    db, table = _split(name)
    return f"`{db}`.`{table}`" if db else f"`{table}`"


def create_table(spark: SparkSession, name: str, schema: T.StructType, replace: bool = True) -> None:
    """Create an empty Parquet table (dropping an older one if ``replace``)."""
    ensure_database(spark, name)
    if replace:
        spark.sql(f"DROP TABLE IF EXISTS {quoted(name)}")
    spark.catalog.createTable(name, source="parquet", schema=schema)


def table_root(spark: SparkSession, name: str, root: str | None = None) -> str:
    """Folder holding the versions of table ``name``."""
    base = (root or warehouse_dir(spark)).rstrip("/")
    return f"{base}/served/{name.replace('.', '/')}"


def stored_step(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back, for rows that several later steps read."""
    path = state_path(df.sparkSession, "steps", f"{name}-{new_version()}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_sorted(
    df: DataFrame, path: str, sort_by: Sequence[str] | str | None = "house_id", ranged: bool = False
) -> None:
    """Write ``df`` as Parquet, range-partitioned and sorted by ``sort_by``.

    Range partitioning gives each output file a disjoint key range, so the
    Parquet min/max statistics let readers skip files on key filters.  Spark runs what
    comes before it twice, the first time for a sample of the keys.  Rows that take much
    work are therefore partitioned before it; ``ranged`` says that they are.
    """
    if sort_by:
        keys = [sort_by] if isinstance(sort_by, str) else list(sort_by)
        df = (df if ranged else df.repartitionByRange(*keys)).sortWithinPartitions(*keys)
    df.write.mode("errorifexists").parquet(path)


def point_table(spark: SparkSession, name: str, path: str) -> None:
    """Make catalog table ``name`` read the Parquet data at ``path``."""
    ensure_database(spark, name)
    q = quoted(name)
    if spark.catalog.tableExists(name):
        if spark.table(name).schema == spark.read.parquet(path).schema:
            spark.sql(f"ALTER TABLE {q} SET LOCATION '{path}'")  # one step: there is always a table to read
            spark.catalog.refreshTable(name)
            return
        spark.sql(f"DROP TABLE {q}")
    spark.sql(f"CREATE TABLE {q} USING parquet LOCATION '{path}'")


def replace_table(
    df: DataFrame,
    name: str,
    sort_by: Sequence[str] | str | None = "house_id",
    root: str | None = None,
    ranged: bool = False,
    source: str = "",
) -> str:
    """Replace table ``name`` by the rows of ``df``; returns the new version's path.

    ``ranged`` says that the rows are range-partitioned by ``sort_by`` already.
    ``source`` is kept with the table, for ``table_source``.
    """
    spark = df.sparkSession
    path = f"{table_root(spark, name, root)}/{new_version()}"
    write_sorted(df, path, sort_by, ranged)
    if table_source(spark, name):
        spark.sql(f"ALTER TABLE {quoted(name)} SET TBLPROPERTIES ('source' = '')")  # of the old content
    point_table(spark, name, path)
    if source:
        spark.sql(f"ALTER TABLE {quoted(name)} SET TBLPROPERTIES ('source' = '{source}')")
    return path


def table_source(spark: SparkSession, name: str) -> str:
    """What ``replace_table`` was told of where the table's content comes from; empty if unknown."""
    if not spark.catalog.tableExists(name):
        return ""
    found = spark.sql(f"SHOW TBLPROPERTIES {quoted(name)}").where("key = 'source'").first()
    return found["value"] if found else ""


def write_table(df: DataFrame, name: str, sort_by: str | None = "house_id", mode: str = "overwrite") -> None:
    """Write rows into a catalog table, binding columns by name.

    ``overwrite`` replaces the table as a new version; ``append`` adds
    files to the current one.
    """
    if mode == "overwrite":
        replace_table(df, name, sort_by)
        return
    spark = df.sparkSession
    if sort_by:
        df = df.sortWithinPartitions(sort_by)
    if spark.catalog.tableExists(name):
        target = spark.table(name).columns
        df = df.select(*target)
    df.write.mode(mode).saveAsTable(name)


def query_table(spark: SparkSession, sql: str, args: dict | None = None) -> DataFrame:
    """Run SQL over catalog tables, with optional named parameters."""
    return spark.sql(sql, args=args) if args else spark.sql(sql)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """The current content of a catalog table."""
    spark.catalog.refreshTable(name)
    return spark.table(name)
