"""Reading registry extracts stored as CSV files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: T.StructType | None = None,
    sep: str = ",",
    encoding: str = "UTF-8",
    multi_line: bool = False,
    escape: str | None = None,
) -> DataFrame:
    """Read CSV files with a header.

    Columns are always bound by header name.  Without ``schema`` every
    column is read as text; with it, the text is converted by name with
    ``try_cast`` (unconvertible values become NULL), because a schema
    handed to the CSV reader binds by position and would silently swap
    columns whose order differs between files.
    """
    reader = spark.read.option("header", True).option("sep", sep).option("encoding", encoding)
    if multi_line:
        reader = reader.option("multiLine", True)
    if escape is not None:
        reader = reader.option("escape", escape)
    df = reader.option("inferSchema", False).csv(path)
    if schema is None:
        return df
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"CSV header lacks columns: {missing}")
    return df.select(
        [
            (F.col(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name).try_cast(f.dataType)).alias(
                f.name
            )
            for f in schema.fields
        ]
    )


def csv_files(spark: SparkSession, folder: str) -> list[Row]:
    """``path``, ``header`` and ``spans_lines`` of every CSV file in ``folder``.

    A record goes on after the end of a line if a quoted field is open there.  The first such
    line of a file has an odd number of quotes, so lines can be counted apart from each
    other, by as many tasks as the files have blocks.  A stray quote counts like an open field.
    A file without lines has an empty header.
    """
    lines = spark.read.text(folder).select("value", "_metadata.file_path", "_metadata.file_block_start")
    lines = lines.withColumn("line", F.monotonically_increasing_id())
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    first = F.min_by("value", F.struct("file_block_start", "line"))
    found = lines.groupBy("file_path").agg(first.alias("header"), F.bool_or(quotes % 2 == 1).alias("spans_lines"))
    files = [Row(path=r.file_path, header=r.header.removeprefix("\ufeff"), spans_lines=r.spans_lines) for r in found.collect()]
    return files + [Row(path=path, header="", spans_lines=False) for path in _empty_files(spark, folder)]


def _empty_files(spark: SparkSession, folder: str) -> list[str]:
    """The files of no length in ``folder``, which Spark's readers pass over."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    listed = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    return [f.getPath().toString() for f in listed if f.isFile() and f.getLen() == 0 and f.getPath().getName()[0] not in "_."]


def read_csv_folder(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """The rows of all CSV files in ``folder``, whose column orders may differ.

    Fails if any file lacks a column of ``schema``.  Quoted fields may hold commas,
    doubled quotes and line breaks.  Only a file with such line breaks is read by one task,
    others are split; an empty field, quoted or not, is NULL.
    """
    alike: dict[tuple[str, bool], list[str]] = {}
    for file in csv_files(spark, folder):
        names = [name.strip('"') for name in file.header.split(",")]
        missing = [f.name for f in schema.fields if f.name not in names]
        if missing:
            raise ValueError(f"{file.path} lacks columns: {missing}")
        alike.setdefault((file.header, file.spans_lines), []).append(file.path)
    if not alike:
        raise ValueError(f"{folder} holds no CSV file")
    parts = [read_csv(spark, files, schema, multi_line=spans, escape='"') for (_, spans), files in alike.items()]
    rows = reduce(DataFrame.unionByName, parts)
    texts = {f.name: F.nullif(f.name, F.lit("")) for f in schema.fields if isinstance(f.dataType, T.StringType)}
    return rows.withColumns(texts)
