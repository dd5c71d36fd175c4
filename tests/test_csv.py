"""Reading CSV folders; the files are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from domstat.sources.csv import csv_files, read_csv_folder

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("note", T.StringType())])


@pytest.fixture
def small_blocks(spark):
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def test_only_files_with_open_quotes_are_read_whole(spark, tmp_path, small_blocks):
    plain = [(i, f'say "{i}", twice' if i % 3 else None) for i in range(5000)]
    broken = [(10_000 + i, f"one\n\n{i}\n" if i % 2 else "") for i in range(5000)]
    quoted = lambda text: '"' + (text or "").replace('"', '""') + '"'
    (tmp_path / "a.csv").write_text("id,note\n" + "".join(f"{i},{quoted(t)}\n" for i, t in plain))
    rows = read_csv_folder(spark, str(tmp_path), SCHEMA)
    assert rows.rdd.getNumPartitions() > 3
    assert sorted(map(tuple, rows.collect())) == plain

    (tmp_path / "b.csv").write_text("note,id\r\n" + "".join(f"{quoted(t)},{i}\r\n" for i, t in broken))
    assert {f.path[-5:]: f.spans_lines for f in csv_files(spark, str(tmp_path))} == {"a.csv": False, "b.csv": True}
    got = sorted(map(tuple, read_csv_folder(spark, str(tmp_path), SCHEMA).collect()))
    assert got == plain + [(i, t or None) for i, t in broken]


def test_a_break_may_lie_in_any_block(spark, tmp_path, small_blocks):
    lines = [f"{i},{'x' * 40}\n" for i in range(3000)]
    lines[2900] = '2900,"x\n""\ny"\n'
    (tmp_path / "late.csv").write_text("﻿id,note\n" + "".join(lines))
    got = {r.id: r.note for r in read_csv_folder(spark, str(tmp_path), SCHEMA).collect()}
    assert len(got) == 3000 and got[2900] == 'x\n"\ny'


def test_missing_columns_and_files_without_lines_are_refused(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,note\n1,x\n")
    (tmp_path / "b.csv").write_text("")
    with pytest.raises(ValueError, match="b.csv lacks columns"):
        read_csv_folder(spark, str(tmp_path), SCHEMA)
