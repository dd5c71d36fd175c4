"""Cleaning and report rules on small tables built by the tests."""

from __future__ import annotations

import math

from pyspark.sql import Row
from pyspark.sql import functions as F

from domstat.operators import cleaning, reports
from domstat.schema import RAW_SCHEMA


def raw_row(**overrides):
    base = dict(
        house_id=1, latitude=55.0, longitude=37.0, population="10", square="100.5", region="Р",
        locality_name="Т", address="ул. А, д. 1", full_address="Т, ул. А, д. 1",
        communal_service_id="7", description="Дом", maintenance_year="1970",
    )
    base.update(overrides)
    return Row(**{f.name: base[f.name] for f in RAW_SCHEMA.fields})


def raw_df(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)


def test_missing_description_drops_row(spark):
    df = raw_df(spark, [raw_row(description=None), raw_row(latitude=float("nan")), raw_row()])
    assert cleaning.clean_buildings(df).count() == 1


def test_odd_areas(spark):
    rows = [raw_row(house_id=i, square=s) for i, s in enumerate(["NaN", "0", "-5", "Infinity"])]
    got = sorted(r.square for r in cleaning.clean_buildings(raw_df(spark, rows)).collect())
    assert got == [-5.0, 0.0, math.inf]


def test_repeats_kept_and_idempotent(spark):
    df = raw_df(spark, [raw_row(), raw_row()])
    clean = cleaning.clean_buildings(df)
    assert clean.count() == 2
    # cleaning a clean table again changes nothing
    again = cleaning.clean_buildings(
        clean.select([F.col(c).cast(RAW_SCHEMA[c].dataType) for c in RAW_SCHEMA.names])
    )
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, clean.collect()))


def test_mean_and_median(spark):
    def years(values):
        return cleaning.clean_buildings(raw_df(spark, [raw_row(maintenance_year=str(y)) for y in values]))

    assert reports.mean_year(years([1970, 1971])).first()[0] == 1970
    assert reports.mean_year(years([1971, 1972])).first()[0] == 1972
    four = years([1950, 1960, 1970, 1980])
    assert reports.median_year_exact(four).first()[0] == 1960
    assert reports.median_year(four).first()[0] == 1960
    empty = years([])
    assert reports.mean_year(empty).first()[0] is None
    assert reports.median_year_exact(empty).first()[0] is None


def test_threshold_is_strict(spark):
    rows = [raw_row(house_id=i, square=s) for i, s in enumerate(["59.99", "60", "60.01"])]
    got = reports.top_rows(cleaning.clean_buildings(raw_df(spark, rows))).collect()
    assert [r.square for r in got] == [60.01]


def test_top_regions_ties(spark):
    rows = [raw_row(house_id=i, region=f"R{i:02d}") for i in range(11)]
    got = reports.top_regions(cleaning.clean_buildings(raw_df(spark, rows))).collect()
    assert [r.region for r in got] == [f"R{i:02d}" for i in range(10)]


def test_extremes_keep_ties_and_both(spark):
    rows = [
        raw_row(house_id=1, region="A", square="10"),
        raw_row(house_id=2, region="A", square="10"),
        raw_row(house_id=3, region="A", square="30"),
        raw_row(house_id=4, region="B", square="5"),
    ]
    got = reports.extreme_rows(cleaning.clean_buildings(raw_df(spark, rows))).collect()
    assert sorted((r.house_id, r.extreme) for r in got) == [(1, "min"), (2, "min"), (3, "max"), (4, "both")]


def test_period_counts_sum_to_clean_rows(spark, tmp_path):
    from compare import data_dir

    from domstat.plans import reports as jobs

    path = data_dir("sf0.01")
    total = jobs.clean_buildings(spark, path).count()
    assert jobs.buildings_by_period(spark, path).agg(F.sum("count")).first()[0] == total
    assert jobs.buildings_per_region(spark, path).agg(F.sum("count")).first()[0] == total
    per_region = jobs.period_by_region(spark, path).groupBy("period_str").agg(F.sum("count").alias("c"))
    by_period = jobs.buildings_by_period(spark, path).select("period_str", F.col("count").alias("c"))
    assert sorted(per_region.collect()) == sorted(by_period.collect())
    rejected = cleaning.reject_report(jobs.registry.house_records(spark, path)).count()
    assert rejected + total == jobs.registry.house_records(spark, path).count()


def test_cleaning_plan_is_narrow(spark):
    from compare import data_dir

    from domstat.plans import reports as jobs

    plan = jobs.clean_buildings(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "Python" not in plan
    top = jobs.top_regions(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in top
