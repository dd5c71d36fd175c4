"""Groups by place and monthly totals, against plain restatements."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from compare import data_dir, odd_dir

from domstat.operators import changes as change_ops
from domstat.operators import grouping
from domstat.plans import changes, grouping as grouping_jobs
from domstat.plans import reports as jobs
from domstat.sources import registry


def metres(a, b):
    (lat, lon), (other_lat, other_lon) = (tuple(map(math.radians, p)) for p in (a, b))
    h = math.sin((lat - other_lat) / 2) ** 2 + math.cos(lat) * math.cos(other_lat) * math.sin((lon - other_lon) / 2) ** 2
    return 2 * 6_371_000 * math.asin(min(1.0, math.sqrt(h)))


def groups(ids, links):
    parent = {i: i for i in ids}

    def top(i):
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    for a, b in links:
        parent[max(top(a), top(b))] = min(top(a), top(b))
    members = defaultdict(list)
    for i in ids:
        members[top(i)].append(i)
    return {i: (g, len(m)) for g, m in members.items() if len(m) > 1 for i in m}


def test_points_across_meridians_and_poles(spark):
    step = math.degrees(4.9 / 6_371_000)
    rows = [(1, 10.0, 180.0), (2, 10.0, -180.0 + step), (3, 10.0, 180.0 - 3 * step), (4, 90.0, 12.0), (5, 90.0 - step, -170.0)]
    rows += [(6, 50.0, 30.0 + i * step) for i in range(3)] + [(7, 50.0, 30.0 + 3 * step), (8, 0.0, 0.0), (9, 0.0, 0.0)]
    rows += [(10, None, 1.0), (11, float("nan"), 1.0), (12, 91.0, 1.0), (13, 91.0, 1.0), (14, 5.0, 5.0), (15, 5.0, 5.0), (16, 5.0, 5.0)]
    found = grouping.nearby_edges(spark.createDataFrame(rows, "house_id long, latitude double, longitude double")).collect()
    assert {tuple(sorted(r)) for r in found} == {(1, 2), (4, 5), (6, 7), (14, 15), (14, 16)}


@pytest.mark.parametrize("folder", [lambda: data_dir("sf0.01"), odd_dir], ids=["small", "odd"])
def test_groups_by_place_match_a_search_of_all_pairs(spark, folder):
    path = folder()
    clean = jobs.clean_buildings(spark, path).select("house_id", "latitude", "longitude", grouping.address_key().alias("k")).collect()
    surveys = registry.site_surveys(spark, path).select("house_id", "latitude", "longitude").collect()
    links, first, strips, ids = [], {}, defaultdict(list), set()
    for r in clean:
        ids.add(r.house_id)
        links.append((r.house_id, first.setdefault(r.k, r.house_id)))
    for i, lat, lon in {(r.house_id, r.latitude, r.longitude) for r in clean + surveys}:
        if None not in (i, lat, lon) and abs(lat) <= 90 and abs(lon) <= 180 and (lat, lon) != (0, 0):
            ids.add(i)
            strips[math.floor(lat * 10_000)].append((i, lat, lon))  # 11 metres from south to north
    for strip, inside in strips.items():
        for k, (i, *a) in enumerate(inside):
            links += [(i, j) for j, *b in inside[k + 1 :] + strips.get(strip + 1, []) if i != j and metres(a, b) <= 5]
    got = grouping_jobs.duplicate_building_groups_by_coordinates(spark, path).collect()
    assert {r.house_id: (r.group_id, r.group_size) for r in got} == groups(ids, links)


@pytest.mark.parametrize("folder", [lambda: data_dir("sf0.01"), odd_dir], ids=["small", "odd"])
def test_stock_of_each_month_is_the_table_merged_up_to_it(spark, folder):
    path = folder()
    got = defaultdict(dict)
    for r in changes.monthly_building_stock(spark, path).collect():
        got[r.month][r.region] = (r.n_buildings, r.residents)
    base, feed = jobs.clean_buildings(spark, path), registry.house_changes(spark, path)
    assert len(got) == 6
    for month in (min(got), max(got)):
        so_far = feed.where(f"changed_at < add_months(DATE'{month}', 1)")
        table = change_ops.apply_change_feed(base, so_far).groupBy("region").agg({"*": "count", "population": "sum"})
        assert got[month] == {r.region: (r["count(1)"], r["sum(population)"]) for r in table.collect()}
