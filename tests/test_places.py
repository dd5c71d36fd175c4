"""The nearest building, company transfers, recovered numbers and the reporting table, against plain restatements."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
from compare import data_dir, odd_dir

from domstat.functions import period_label, period_of
from domstat.operators import changes as change_ops
from domstat.operators import cleaning, places
from domstat.plans import changes, reporting
from domstat.plans import places as jobs
from domstat.plans import reports
from domstat.sources import registry
from pyspark.sql import functions as F

FOLDERS = pytest.mark.parametrize("folder", [lambda: data_dir("sf0.01"), odd_dir], ids=["small", "odd"])


def usable(lat, lon):
    return None not in (lat, lon) and abs(lat) <= 90 and abs(lon) <= 180 and (lat, lon) != (0, 0)


def on_sphere(points):
    lat, lon = np.radians(np.array(points, float).reshape(-1, 2)).T
    return np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1)


def nearest(point, ids, unit):
    here = on_sphere([point])[0]
    apart = 6_371_000 * np.arctan2(np.linalg.norm(np.cross(unit, here), axis=1), unit @ here)
    return int(ids[apart <= apart.min() + 0.001].min()), apart.min()


@FOLDERS
def test_nearest_building_matches_a_search_of_all(spark, folder):
    path = folder()
    clean = {(r.house_id, r.latitude, r.longitude) for r in reports.clean_buildings(spark, path).collect()}
    clean = [c for c in clean if usable(*c[1:])]
    ids, unit = np.array([c[0] for c in clean]), on_sphere([c[1:] for c in clean])
    known = {r.house_id for r in registry.house_records(spark, path).select("house_id").collect()}
    surveys = [s for s in registry.site_surveys(spark, path).collect() if usable(s.latitude, s.longitude) and s.house_id not in known]
    got = {r.survey_id: r for r in jobs.nearest_registered_building(spark, path).collect()}
    assert got.keys() == {s.survey_id for s in surveys}
    for s in surveys:
        house, metres = nearest((s.latitude, s.longitude), ids, unit)
        assert (got[s.survey_id].nearest_house_id, got[s.survey_id].house_id) == (house, s.house_id)
        assert got[s.survey_id].distance_m == pytest.approx(metres, abs=1e-4)


def test_nearest_building_anywhere_on_earth(spark):
    rng = np.random.default_rng(5)
    spots = [(10.0, 179.9999), (10.0, -179.9), (89.9999, 5.0), (-90.0, 0.0), (50.0, 30.0), (50.0, 30.0), (50.0, 30.0 + 1e-9)]
    spots += [(float(a), float(b)) for a, b in zip(rng.normal(55, 3, 400), rng.normal(37, 3, 400), strict=True)]
    houses = [(1000 - i, *p) for i, p in enumerate(spots)]
    asked = [(10.0, -180.0), (89.9999, -175.0), (-80.0, 100.0), (50.0, 30.0), (-55.0, -143.0), (0.0, -100.0)]
    asked += [(float(a), float(b)) for a, b in zip(rng.uniform(-90, 90, 60), rng.uniform(-180, 180, 60), strict=True)]
    columns = "house_id long, latitude double, longitude double"
    surveys = spark.createDataFrame([(i, -i, *p) for i, p in enumerate(asked)], "survey_id long, " + columns)
    got = places.nearest_buildings(surveys, spark.createDataFrame(houses, columns)).collect()
    ids, unit = np.array([h[0] for h in houses]), on_sphere([h[1:] for h in houses])
    want = [nearest(p, ids, unit) for p in asked]
    assert {r.survey_id: r.nearest_house_id for r in got} == {i: w[0] for i, w in enumerate(want)}
    assert [r.distance_m for r in sorted(got)] == pytest.approx([w[1] for w in want], abs=1e-4)
    alone = places.nearest_buildings(surveys, spark.createDataFrame([(1, 0.0, 0.0), (2, 91.0, 5.0)], columns)).collect()
    assert {(r.nearest_house_id, r.distance_m) for r in alone} == {(None, None)} and len(alone) == len(asked)


def test_lower_medians_with_ties(spark):
    groups = {"a": [3.0, 1.0, 2.0, 2.0], "b": [5.25], "c": [-1.5, -1.25, -1.75, 9.0, 9.0], "d": [0.001 * i for i in range(1000)]}
    rows = spark.createDataFrame([(k, v) for k, values in groups.items() for v in values], "k string, v double")
    got = {r.k: r.v for r in places.lower_medians(rows, "k", "v", 0.5).collect()}
    assert got == {k: sorted(v)[(len(v) + 1) // 2 - 1] for k, v in groups.items()}


@FOLDERS
def test_transfers_match_a_replay_of_each_house(spark, folder):
    path = folder()
    starting, feed = defaultdict(set), defaultdict(set)
    for r in reports.clean_buildings(spark, path).collect():
        starting[r.house_id].add(r.communal_service_id)
    for r in change_ops.valid_changes(registry.house_changes(spark, path))[0].collect():
        feed[r.house_id].add((r.changed_at, r.change_id, None if r.op == "delete" else r.row.communal_service_id))
    want = set()
    for house, rows in feed.items():
        before = next(iter(starting[house])) if len(starting[house]) == 1 else None
        for moment, change, company in sorted(rows, key=lambda r: r[:2]):
            if None not in (before, company) and company != before:
                want.add((change, house, moment, before, company))
            before = company
    got = [tuple(r) for r in changes.service_company_transfers(spark, path).collect()]
    assert want and len(got) == len(want) and set(got) == want


def test_numbers_are_repaired_only_as_stated(spark):
    texts = {"1 234,5": "1234.5", "≈ 60 м2": "60", "≈≈60": "≈60", "12 чел.": "12", "12 чел": "12чел", "7м2м2": "7м2", " 1　": "1"}
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r.t: r.n for r in rows.select("t", cleaning.repair_number(F.col("t")).alias("n")).collect()} == texts


@FOLDERS
def test_reporting_table_matches_lookups_row_by_row(spark, folder):
    path = folder()
    got = reporting.build_reporting_table(spark, path).collect()
    merged = changes.apply_change_feed(spark, path)
    labelled = merged.withColumn("period", period_label(period_of(F.col("maintenance_year")))).collect()
    directory = registry.region_directory(spark, path).collect()
    listed, named = defaultdict(set), defaultdict(list)
    for r in directory:
        named[r.region_name].append(r.district)
        for alias in r.aliases or []:
            listed[alias].add((r.region_id, r.region_name))
    companies = {r.company_id: r.company_name for r in registry.service_companies(spark, path).collect()}
    surveys = {}
    for s in sorted(registry.site_surveys(spark, path).collect(), key=lambda s: (s.surveyed_on, s.survey_id)):
        if usable(s.latitude, s.longitude):
            surveys[s.house_id] = (s.latitude, s.longitude, s.surveyed_on)
    want = Counter()
    for r in labelled:
        row = r.asDict()
        period = row.pop("period")
        if row["region"] not in named and len(listed[row["region"]]) == 1:
            row["region"] = next(iter(listed[row["region"]]))[1]
        districts = named.get(row["region"], [])
        extra = (districts[0] if len(districts) == 1 else None, companies.get(row["communal_service_id"]), period)
        want[(*row.values(), *extra, *surveys.get(row["house_id"], (None, None, None)))] += 1
    assert Counter(tuple(r) for r in got) == want
    assert len(reporting.build_reporting_table(spark, path).collect()) == len(got)  # replaced, not appended
