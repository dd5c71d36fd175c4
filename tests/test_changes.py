"""Change-feed rules on a small made-up feed."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from domstat.operators import changes, cleaning
from domstat.schema import RAW_SCHEMA

T0 = datetime(2026, 7, 1, 0, 0, 0)


def record(year="1970", square="100"):
    return (55.0, 37.0, "10", square, "Р", "Т", "ул. А, д. 1", "Т, ул. А", "7", "Дом", year)


FEED_SCHEMA = (
    "change_id bigint, house_id bigint, op string, changed_at timestamp, received_at timestamp, source string, "
    "record struct<latitude:double, longitude:double, population:string, square:string, region:string, "
    "locality_name:string, address:string, full_address:string, communal_service_id:string, "
    "description:string, maintenance_year:string>"
)


def feed(spark, rows):
    return spark.createDataFrame(rows, FEED_SCHEMA)


def at(hours):
    return T0 + timedelta(hours=hours)


def test_latest_change_and_history(spark):
    rows = [
        (1, 10, "insert", at(0), at(0), "s", record()),
        (2, 10, " UPDATE", at(1), at(30), "s", record("1980")),
        (2, 10, " UPDATE", at(1), at(30), "s", record("1980")),
        (3, 10, "upsert", at(2), at(2), "s", record("1990")),
        (4, 10, "bogus", at(5), at(5), "s", record()),
        (5, 11, "delete", at(1), at(1), "s", None),
        (6, 11, "update", at(1), at(1), "s", record()),
    ]
    df = feed(spark, rows)
    cur = {r.house_id: (r.change_id, r.op, r.deleted) for r in changes.current_buildings_from_feed(df).collect()}
    assert cur == {10: (3, "update", False), 11: (6, "update", False)}
    hist = {r.change_id: (r.valid_to, r.is_current) for r in changes.house_change_history(df).collect()}
    assert hist == {1: (at(1), False), 2: (at(2), False), 3: (None, True), 6: (None, True)}
    late = {r.change_id: r.delay_seconds for r in changes.late_changes(df).collect()}
    assert late == {2: 29 * 3600}
    over = {r.change_id: r.n_overtaking for r in changes.out_of_order_changes(df).collect()}
    # change 2 arrived after changes 3 and 4 (the op does not matter here)
    assert over == {2: 2}


def test_overtaking_matches_pairwise_count(spark):
    import random

    rnd = random.Random(5)
    rows = []
    for cid in range(1, 200):
        h = rnd.randint(1, 5)
        c = at(rnd.randint(0, 50))
        rows.append((cid, h, "update", c, c + timedelta(hours=rnd.choice([0, 0, 1, 30, 70])), "s", record()))
    df = feed(spark, rows)
    want = {}
    for a in rows:
        n = sum(
            1
            for b in rows
            if b[1] == a[1] and (b[3], b[0]) > (a[3], a[0]) and b[4] < a[4]
        )
        if n:
            want[a[0]] = n
    got = {r.change_id: r.n_overtaking for r in changes.out_of_order_changes(df).collect()}
    assert got == want


def test_overtaking_in_a_busy_house_and_many_small_ones(spark):
    import random

    rnd = random.Random(6)
    rows = []
    for cid in range(1, 4001):  # house 0 has a quarter of all changes, over many days and with equal times
        changed = at(rnd.randint(0, 400))
        house = 0 if cid % 4 == 0 else rnd.randint(1, 1500)
        rows.append((cid, house, "update", changed, changed + timedelta(hours=rnd.choice([-3, 0, 0, 1, 30, 200])), "s", record()))
    want = {}
    for a in rows:
        n = sum(b[1] == a[1] and (b[3], b[0]) > (a[3], a[0]) and b[4] < a[4] for b in rows)
        if n:
            want[a[0]] = (a[1], n)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)  # groups span batches
    try:
        found = changes.out_of_order_changes(feed(spark, rows + rows[:500]))
        got = {r.change_id: (r.house_id, r.n_overtaking) for r in found.collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == want
    # a call of Python for each house would take most of the time
    assert "FlatMapGroupsInPandas" not in found._jdf.queryExecution().toString()


def test_apply_changes(spark):
    base_rows = [
        (1, 55.0, 37.0, "10", "100", "Р", "Т", "a", "fa", "7", "d", "1970"),
        (1, 55.0, 37.0, "10", "100", "Р", "Т", "a", "fa", "7", "d", "1970"),
        (2, 55.0, 37.0, "10", "100", "Р", "Т", "b", "fb", "7", "d", "1970"),
        (3, 55.0, 37.0, "10", "100", "Р", "Т", "c", "fc", "7", "d", "1970"),
    ]
    base = cleaning.clean_buildings(spark.createDataFrame(base_rows, RAW_SCHEMA))
    rows = [
        (1, 1, "update", at(1), at(1), "s", record("1999")),
        (2, 1, "update", at(2), at(2), "s", record("нет года")),
        (3, 2, "delete", at(1), at(1), "s", None),
        (4, 2, "update", at(0), at(9), "s", record("2001")),
        (5, 9, "insert", at(1), at(1), "s", record("2010")),
    ]
    out = changes.apply_change_feed(base, feed(spark, rows)).collect()
    got = sorted((r.house_id, r.maintenance_year) for r in out)
    assert got == [(1, 1999), (3, 1970), (9, 2010)]
    _, bad = changes.valid_changes(feed(spark, rows))
    assert [r.change_id for r in bad.collect()] == [2]


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_history_of_a_very_busy_house(spark, coalesce):
    # one house with most of the changes: its history spans many days
    rows = [(i, 1 if i % 10 else 2, "update", at(i // 3), at(i // 3), "s", record()) for i in range(1, 3001)]
    df = feed(spark, rows).repartition(7)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
    try:
        got = {r.change_id: r.valid_to for r in changes.house_change_history(df).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    want = {}
    for house in (1, 2):
        mine = sorted((r for r in rows if r[1] == house), key=lambda r: (r[3], r[0]))
        for a, b in zip(mine, mine[1:] + [None]):
            want[a[0]] = b[3] if b else None
    assert got == want
