"""Approximate answers against exact ones; id groups against a brute-force search."""

from __future__ import annotations

import math

from compare import data_dir
from pyspark.sql import functions as F

from domstat.operators import grouping, imputation, sketches
from domstat.operators.components import connected_components
from domstat.plans import reports as jobs


def test_distinct_localities_within_five_percent(spark):
    clean = jobs.clean_buildings(spark, data_dir("sf0.1"))
    exact = clean.select("region", "locality_name").distinct().count()
    est = sketches.approx_distinct_localities(clean).first()[0]
    assert abs(est - exact) <= 0.05 * exact


def rank_ok(values, v, p, n):
    smaller = sum(1 for x in values if x < v)
    at_most = sum(1 for x in values if x <= v)
    return v in values and smaller <= (p + 0.01) * n and at_most >= (p - 0.01) * n


def test_year_deciles_within_rank_error(spark):
    clean = jobs.clean_buildings(spark, data_dir("sf0.1"))
    years = [r[0] for r in clean.select("maintenance_year").collect()]
    got = sketches.approx_year_deciles(clean).orderBy("p").collect()
    assert [round(r.p, 1) for r in got] == [round(i / 10, 1) for i in range(1, 10)]
    assert all(rank_ok(years, r.year, r.p, len(years)) for r in got)
    assert [r.year for r in got] == sorted(r.year for r in got)


def test_area_quartiles_within_rank_error(spark):
    clean = jobs.clean_buildings(spark, data_dir("sf0.01"))
    by_region = {}
    for r in clean.select("region", "square").collect():
        by_region.setdefault(r.region, []).append(r.square)
    for r in sketches.approx_area_quantiles_by_region(clean).collect():
        vals = by_region[r.region]
        for p, v in [(0.25, r.q25), (0.5, r.q50), (0.75, r.q75)]:
            assert rank_ok(vals, v, p, len(vals)), (r.region, p)


def test_top_localities_bounds(spark):
    clean = jobs.clean_buildings(spark, data_dir("sf0.1"))
    n = clean.count()
    exact = {(r.region, r.locality_name): r["count"] for r in jobs.reports.buildings_per_locality(clean).collect()}
    got = sketches.approx_top_localities(clean).collect()
    assert len(got) == min(10, len(exact))
    for r in got:
        assert abs(r.est_count - exact[(r.region, r.locality_name)]) <= 0.01 * n
    tenth = sorted(exact.values(), reverse=True)[9]
    must = {k for k, v in exact.items() if v > tenth + 0.02 * n}
    assert must <= {(r.region, r.locality_name) for r in got}


def test_region_sample_size_and_determinism(spark):
    clean = jobs.clean_buildings(spark, data_dir("sf0.1"))
    sizes = {r.region: r["count"] for r in clean.groupBy("region").count().collect()}
    sample = sketches.stratified_sample(clean, 0.01, seed=3)
    kept = {r.region: r["count"] for r in sample.groupBy("region").count().collect()}
    for region, n in sizes.items():
        assert abs(kept.get(region, 0) - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99) + 1
    again = sketches.stratified_sample(clean, 0.01, seed=3)
    assert sorted(map(repr, sample.collect())) == sorted(map(repr, again.collect()))


def brute_force_groups(rows):
    import re

    def norm(s):
        return re.sub(r"\s+", " ", s).strip().lower()

    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_key = {}
    for hid, reg, loc, addr in rows:
        by_key.setdefault((norm(reg), norm(loc), norm(addr)), set()).add(hid)
    for ids in by_key.values():
        ids = sorted(ids)
        for other in ids[1:]:
            parent[find(other)] = find(ids[0])
    groups = {}
    for hid in {r[0] for r in rows}:
        groups.setdefault(find(hid), set()).add(hid)
    out = {}
    for members in groups.values():
        if len(members) >= 2:
            for m in members:
                out[m] = (min(members), len(members))
    return out


def test_groups_match_brute_force(spark):
    # made-up addresses: a chain 1-2-3 through two addresses, spacing and case variants
    data = [
        (1, "Край", "Город", "ул. А, д. 1"),
        (2, "край", " город", "ул.  а, д. 1"),
        (2, "Край", "Город", "ул. Б, д. 2"),
        (3, "Край", "Город", "ул. Б,\tд. 2"),
        (4, "Край", "Город", "ул. В, д. 3"),
        (5, "Другой", "Город", "ул. А, д. 1"),
        (6, "Другой", "Город", "ул. А, д. 1"),
    ]
    df = spark.createDataFrame(data, "house_id bigint, region string, locality_name string, address string")
    got = {r.house_id: (r.group_id, r.group_size) for r in grouping.duplicate_building_groups(df).collect()}
    assert got == brute_force_groups(data)
    clean = jobs.clean_buildings(spark, data_dir("sf0.1")).select("house_id", "region", "locality_name", "address")
    got = {r.house_id: (r.group_id, r.group_size) for r in grouping.duplicate_building_groups(clean).collect()}
    assert got == brute_force_groups([tuple(r) for r in clean.collect()])


def test_year_estimates(spark):
    clean = jobs.clean_buildings(spark, data_dir("sf0.01"))
    # made-up year texts that the strict rule rejects but that still name the year
    known = clean.limit(200).withColumn(
        "maintenance_year", F.concat(F.col("maintenance_year").cast("string"), F.lit("г."))
    )
    raw = known.select([F.col(c).cast("string") if c in ("square", "population", "communal_service_id") else F.col(c)
                        for c in known.columns])
    est = imputation.impute_missing_year(raw, clean)
    truth = {r.house_id: int(r.year_text[:4]) for r in est.collect()}
    assert all(r.predicted_year == truth[r.house_id] and r.basis == "text" for r in est.collect())
    err = imputation.holdout_error(clean).first()
    assert err.n_hidden > 0 and err.mae <= err.baseline_mae * 1.05  # places say little about years in these tables


def test_year_estimates_follow_streets_and_towns(spark):
    # made-up towns that were built in one period, some streets later than the rest, and streets of few houses
    rows = []
    for town in range(20):
        for street in range(10):
            year = 1900 + 5 * town + (40 if street == 0 else 0)
            rows += [("r", f"t{town}", f"s{street}, {i}", year + i % 7) for i in range(60 if street < 5 else 3)]
    clean = spark.createDataFrame(rows, "region string, locality_name string, address string, maintenance_year bigint")
    err = imputation.holdout_error(clean).first()
    assert err.mae < 0.25 * err.baseline_mae


def test_years_are_estimated_without_a_building_id(spark):
    clean = jobs.clean_buildings(spark, data_dir("sf0.001"))
    row = clean.select("region", "locality_name", "address").first()
    raw = spark.createDataFrame(
        [(None, *row, "1976г."), (None, *row, None)],
        "house_id string, region string, locality_name string, address string, maintenance_year string",
    )
    found = {r.year_text: r for r in imputation.impute_missing_year(raw, clean).collect()}
    assert (found["1976г."].predicted_year, found["1976г."].basis) == (1976, "text")
    assert found[None].predicted_year is not None and found[None].basis in ("street", "locality", "region", "all")


def test_long_alternating_chain_is_one_component(spark):
    n = 500
    links = [(1, n)] + [(i, i - 1) for i in range(n, 2, -1)]
    found = connected_components(spark.createDataFrame(links, "src long, dst long")).collect()
    assert sorted((r.v, r.label) for r in found) == [(i, 1) for i in range(1, n + 1)]
