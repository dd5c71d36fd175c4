"""Area per resident, delays and effects of the change feed, and loading CSV files."""

from __future__ import annotations

from collections import Counter

import pytest
from compare import data_dir, duck, odd_dir, sort_key

from domstat.operators import changes as change_ops
from domstat.operators import cleaning, directory
from domstat.plans import changes, reports
from domstat.schema import CLEAN_COLUMNS
from domstat.sources import registry

FOLDERS = [data_dir("sf0.01"), odd_dir()]


@pytest.mark.parametrize("folder", FOLDERS)
def test_floor_area_per_resident_matches_sql(spark, folder):
    got = sorted(map(tuple, reports.floor_area_per_resident(spark, folder).select(
        "level", "district", "region", "n_buildings", "residents", "total_square", "square_per_resident").collect()), key=lambda r: sort_key(r[:3]))
    want = sorted(duck(folder).sql(directory.FLOOR_AREA_PER_RESIDENT_SQL).select(
        "level, district, region, n_buildings, residents, total_square, square_per_resident").fetchall(), key=lambda r: sort_key(r[:3]))
    assert [r[:5] for r in got] == [r[:5] for r in want]
    for a, b in zip(got, want, strict=True):
        assert a[5:] == pytest.approx(b[5:])


@pytest.mark.parametrize("folder", FOLDERS)
def test_delay_percentiles_have_the_right_rank(spark, folder):
    delays = {}
    for r in {r.change_id: r for r in registry.house_changes(spark, folder).collect()}.values():
        delays.setdefault(r.source, []).append((r.received_at - r.changed_at).total_seconds() // 1)
    got = {r.source: r for r in changes.change_feed_lag_percentiles(spark, folder).collect()}
    assert {k: len(v) for k, v in delays.items()} == {k: r.n_changes for k, r in got.items()}
    for source, values in delays.items():
        for p, found in zip((0.5, 0.9, 0.99), got[source][2:], strict=True):
            assert found in values
            assert sum(v < found for v in values) <= (p + 0.001) * len(values)
            assert sum(v <= found for v in values) >= (p - 0.001) * len(values)


@pytest.mark.parametrize("folder", FOLDERS)
def test_impact_is_the_difference_of_the_tables(spark, folder):
    base = cleaning.clean_buildings(registry.house_records(spark, folder)).select(CLEAN_COLUMNS)
    merged = change_ops.apply_change_feed(base, registry.house_changes(spark, folder))
    before, after = {}, {}
    for table, rows in ((before, base.collect()), (after, merged.collect())):
        for row in rows:
            table.setdefault(row.house_id, []).append(tuple(row))
    want = {}
    for house in before.keys() | after.keys():
        old, new = before.get(house, []), after.get(house, [])
        if Counter(old) != Counter(new):
            differ = [c for i, c in enumerate(CLEAN_COLUMNS) if {r[i] for r in old} != {r[i] for r in new}]
            status = "changed" if old and new else "added" if new else "removed"
            want[house] = (status, len(old), len(new), differ if old and new else [])
    got = changes.change_feed_impact(spark, folder).collect()
    assert len(got) == len(want)
    assert {r.house_id: tuple(r)[1:] for r in got} == want


# made up for the test: names and places that exist nowhere
ROW = {
    "house_id": "1", "latitude": "55.5", "longitude": "37.5", "population": "10", "square": "1 200.5",
    "region": "North", "locality_name": " Upper, Town ", "address": 'line "one"\nline two', "full_address": "x",
    "communal_service_id": "7", "description": "d", "maintenance_year": "1970",
}


def write_csv(path, columns, rows):
    lines = [",".join(columns), *[",".join('"' + r[c].replace('"', '""') + '"' for c in columns) for r in rows]]
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
