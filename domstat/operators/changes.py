"""Logic of the building change feed.

A change row carries ``change_id`` (a redelivery repeats the whole row),
``house_id``, a loosely spelled ``op``, the source time ``changed_at``, the
arrival time ``received_at`` and the new ``record``.  The latest change of
a house is the one with the greatest ``(changed_at, change_id)``; arrival
order never decides.

Latest-per-house questions are answered with a ``max`` over a struct that
leads with the ordering fields.  ``max`` is idempotent, so redelivered
copies need no de-duplication, and it combines map-side, so a house that
changes very often is pre-aggregated before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from domstat.operators.cleaning import clean_columns_of
from domstat.schema import CLEAN_COLUMNS

VALID_OPS = ("insert", "update", "delete")
ONE_DAY = "INTERVAL 24 HOURS"


def normalise_op(c: Column) -> Column:
    """Trim and lower-case an op; ``upsert`` means ``update``."""
    t = F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))
    return F.when(t == "upsert", F.lit("update")).otherwise(t)


def with_op(changes: DataFrame) -> DataFrame:
    """Normalised op; changes whose op is not insert, update or delete are removed."""
    return changes.withColumn("op", normalise_op(F.col("op"))).where(F.col("op").isin(*VALID_OPS))


def distinct_changes(changes: DataFrame) -> DataFrame:
    """Each change once: rows equal in change_id are copies."""
    return changes.dropDuplicates(["change_id"])


def current_buildings_from_feed(changes: DataFrame) -> DataFrame:
    """The latest change of every house and whether it deletes the house."""
    latest = (
        with_op(changes)
        .groupBy("house_id")
        .agg(F.max(F.struct("changed_at", "change_id", "op")).alias("m"))
    )
    return latest.select(
        "house_id",
        F.col("m.change_id").alias("change_id"),
        F.col("m.changed_at").alias("changed_at"),
        F.col("m.op").alias("op"),
        (F.col("m.op") == "delete").alias("deleted"),
    )


def delay_seconds(received: Column, changed: Column) -> Column:
    """Whole seconds from ``changed`` to ``received``, rounded down."""
    micros = F.unix_micros(received) - F.unix_micros(changed)
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")


def late_changes(changes: DataFrame, max_delay: str = ONE_DAY) -> DataFrame:
    """Changes that arrived more than ``max_delay`` after they happened."""
    late = changes.where(F.col("received_at") > F.col("changed_at") + F.expr(max_delay))
    return distinct_changes(late.select("change_id", "house_id", "changed_at", "received_at")).select(
        "change_id", "house_id", delay_seconds(F.col("received_at"), F.col("changed_at")).alias("delay_seconds")
    )


def utc_day(moment: Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(moment) / F.lit(86_400_000_000)).cast("int"))


def change_feed_lag_percentiles(changes: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of each source's arrival delay in whole seconds.

    Percentiles are delays that occur; their rank is off by a thousandth of the
    source's changes at most.  A change that arrived before its source time has a negative delay.
    """
    delays = distinct_changes(changes.select("change_id", "source", "received_at", "changed_at")).select(
        "source", delay_seconds(F.col("received_at"), F.col("changed_at")).alias("delay")
    )
    found = delays.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_changes"), F.percentile_approx("delay", [0.5, 0.9, 0.99], 10_000).alias("_p")
    )
    return found.select("source", "n_changes", *[F.col("_p")[i].alias(p) for i, p in enumerate(("p50", "p90", "p99"))])


def next_in_order(df: DataFrame, key: str, order: list[str], part: Column, out: str = "next") -> DataFrame:
    """Add ``out``: the ``order`` values of the next row with the same ``key``.

    A window partitioned by ``key`` alone would sort a very busy key in one
    task.  ``part`` cuts each key's rows into consecutive parts: it never falls as
    ``order`` rises.  The next row is found within the part, and a part's last
    row takes the first row of the key's next part, looked up in a table with one row per part.
    """
    ordered = F.struct(*order)
    parted = df.withColumn("_part", part)
    with_next = parted.withColumn(out, F.lead(ordered).over(Window.partitionBy(key, "_part").orderBy(*order)))
    firsts = parted.groupBy(key, "_part").agg(F.min(ordered).alias("_first"))
    following = firsts.select(key, "_part", F.lead("_first").over(Window.partitionBy(key).orderBy("_part")).alias("_after"))
    return (
        with_next.join(following, [key, "_part"], "left")
        .withColumn(out, F.coalesce(F.col(out), F.col("_after")))
        .drop("_part", "_after")
    )


def house_change_history(changes: DataFrame) -> DataFrame:
    """Validity interval of every inserted or updated building version.

    ``valid_to`` is the time of the house's next change of any op, in
    ``(changed_at, change_id)`` order, or NULL for the current version.
    """
    ordered = distinct_changes(with_op(changes).select("change_id", "house_id", "op", "changed_at"))
    linked = next_in_order(ordered, "house_id", ["changed_at", "change_id"], utc_day(F.col("changed_at")))
    return linked.where(F.col("op") != "delete").select(
        "house_id",
        "change_id",
        F.col("changed_at").alias("valid_from"),
        F.col("next.changed_at").alias("valid_to"),
        F.col("next").isNull().alias("is_current"),
    )


def change_activity_by_region(changes: DataFrame) -> DataFrame:
    """Changes per UTC day and per region named in the changed record."""
    named = changes.where(F.col("record").isNotNull() & F.col("record.region").isNotNull()).select(
        "change_id",
        utc_day(F.col("changed_at")).alias("change_date"),
        F.col("record.region").alias("region"),
    )
    return distinct_changes(named).groupBy("change_date", "region").agg(F.count(F.lit(1)).alias("n_changes"))


def whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Rows sorted by ``keys``, many groups at a time and none of them cut."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        changed = (batch[keys].to_numpy()[1:] != batch[keys].to_numpy()[:-1]).any(axis=1)
        ends = np.flatnonzero(changed) + 1
        if len(ends):  # the last group may go on in the next batch
            yield pd.concat([*held, batch.iloc[: ends[-1]]], ignore_index=True)
            held = [batch.iloc[ends[-1] :]]
        elif len(batch):
            held.append(batch)
    if held:
        yield pd.concat(held, ignore_index=True)


def later_and_smaller(group: np.ndarray, rank: np.ndarray, value: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Per row, the weight of the rows of its group with a greater rank and a smaller value.

    Of two different ranks, the greater has a one at the first bit in which they differ.
    So each bit compares the rows whose higher bits agree, sorted by value once.
    """
    total = np.zeros(len(rank), np.int64)
    by_value = np.lexsort((rank, value))
    for bit in range(int(rank.max()).bit_length()):
        block = group * ((int(rank.max()) >> bit) + 1) + (rank >> (bit + 1))
        rows = by_value[np.argsort(block[by_value], kind="stable")]
        later = (rank[rows] >> bit) & 1
        passed = np.cumsum(later * weight[rows])
        first = np.diff(block[rows], prepend=-1) != 0
        before = np.maximum.accumulate(np.where(first, passed - later * weight[rows], 0))
        total[rows] += np.where(later == 1, 0, passed - before)
    return total


def count_overtaking(df: DataFrame, keys: list[str], order: list[str], arrival: str, weight: str) -> DataFrame:
    """Rows of ``df`` that later ones with equal ``keys`` overtake, with the weight of these in ``n_overtaking``.

    A row is later if it is greater in ``order``, and overtakes if its ``arrival`` is smaller.
    All columns are whole numbers without nulls.  Many groups are counted at once, as most are tiny.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, keys):
            new_group = (np.diff(rows[keys].to_numpy(), axis=0) != 0).any(axis=1)
            new_place = new_group | (np.diff(rows[order].to_numpy(), axis=0) != 0).any(axis=1)
            group, place = (np.concatenate([[0], np.cumsum(new)]) for new in (new_group, new_place))
            rank = place - place[np.searchsorted(group, group)]
            n = later_and_smaller(group, rank, rows[arrival].to_numpy(), rows[weight].to_numpy())
            yield rows.assign(n_overtaking=n)[n > 0]

    schema = ", ".join(f"{c} bigint" for c in [*df.columns, "n_overtaking"])
    return df.repartition(*keys).sortWithinPartitions(*keys, *order).mapInPandas(count, schema)


def out_of_order_changes(changes: DataFrame) -> DataFrame:
    """Changes overtaken in arrival by a later change of the same house.

    A house may have very many changes, so they are never all in one group.  A
    change is compared with later ones of its UTC day, then with those of later days that
    arrived on the same day as it did.  For those that also arrived on an earlier day, the
    numbers of changes per pair of days are enough.
    """
    day = F.lit(86_400_000_000)
    distinct = (
        distinct_changes(changes.select("change_id", "house_id", "changed_at", "received_at"))
        .where("house_id IS NOT NULL")
        .select("change_id", "house_id", F.unix_micros("changed_at").alias("changed"), F.unix_micros("received_at").alias("received"))
        .withColumns({"day": F.floor(F.col("changed") / day), "received_day": F.floor(F.col("received") / day), "n": F.lit(1).cast("bigint")})
    )
    same_day = count_overtaking(distinct, ["house_id", "day"], ["changed", "change_id"], "received", "n")
    same_arrival = count_overtaking(distinct, ["house_id", "received_day"], ["day"], "received", "n")
    days = ["house_id", "day", "received_day"]
    per_days = distinct.groupBy(*days).agg(F.count(F.lit(1)).alias("n"))
    earlier = count_overtaking(per_days, ["house_id"], ["day"], "received_day", "n").drop("n")
    found = [df.select("change_id", "house_id", "n_overtaking") for df in (same_day, same_arrival, distinct.join(earlier, days))]
    return reduce(DataFrame.union, found).groupBy("change_id", "house_id").agg(F.sum("n_overtaking").alias("n_overtaking"))


def changes_per_hour(changes: DataFrame, max_lateness: str = ONE_DAY) -> DataFrame:
    """Changes per UTC hour of ``changed_at`` and op, ignoring very late ones.

    A change counts when it arrived at most ``max_lateness`` after the end
    of its hour.  Ops that are not insert, update or delete (after
    normalising) count as ``unknown``.
    """
    op = normalise_op(F.col("op"))
    op = F.when(op.isin(*VALID_OPS), op).otherwise(F.lit("unknown"))
    windowed = changes.select(
        "change_id",
        F.window("changed_at", "1 hour").alias("w"),
        op.alias("op"),
        "received_at",
    ).where(F.col("received_at") <= F.col("w.end") + F.expr(max_lateness))
    return (
        distinct_changes(windowed)
        .groupBy(F.col("w.start").alias("window_start"), "op")
        .agg(F.count(F.lit(1)).alias("n_changes"))
    )


def judge_changes(changes: DataFrame) -> DataFrame:
    """Every change of the feed with its cleaned record, or the reason why it doesn't apply.

    A change applies when its op is a delete, or an insert or update whose
    record, with the change's house_id, passes the cleaning rules.  The
    cleaned record is in ``row``; ``reason`` is NULL for applicable changes.
    """
    flat = changes.select(
        "change_id",
        normalise_op(F.col("op")).alias("op"),
        "changed_at",
        "received_at",
        "house_id",
        F.col("record"),
        *[F.col(f"record.{c}").alias(c) for c in CLEAN_COLUMNS if c != "house_id"],
    )
    cols, ok = clean_columns_of(flat)
    marked = flat.select(
        "change_id",
        "op",
        "changed_at",
        "received_at",
        "house_id",
        "record",
        F.struct(*cols).alias("row"),
        F.when(~F.col("op").isin(*VALID_OPS) | F.col("op").isNull(), F.lit("op"))
        .when(F.col("op") == "delete", F.lit(None))
        .when(F.col("record").isNull(), F.lit("no_record"))
        .when(~ok, F.lit("record"))
        .alias("reason"),
    )
    return marked


def split_changes(marked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Judged changes as the applicable ones and the ones to quarantine."""
    good = marked.where(F.col("reason").isNull()).drop("reason", "record")
    bad = marked.where(F.col("reason").isNotNull()).drop("row")
    return good, bad


def valid_changes(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The applicable changes of the feed, and the ones to quarantine."""
    return split_changes(judge_changes(changes))


def latest_valid_changes(changes: DataFrame) -> DataFrame:
    """Per house, the winning applicable change: greatest (changed_at, change_id)."""
    return latest_changes(valid_changes(changes)[0])


def latest_changes(good: DataFrame) -> DataFrame:
    """Per house, the greatest (changed_at, change_id) of applicable changes."""
    return (
        good.groupBy("house_id")
        .agg(F.max(F.struct("changed_at", "change_id", "op", "row")).alias("m"))
        .select(
            "house_id",
            F.col("m.changed_at").alias("changed_at"),
            F.col("m.change_id").alias("change_id"),
            F.col("m.op").alias("op"),
            F.col("m.row").alias("row"),
        )
    )


def apply_changes(base: DataFrame, winners: DataFrame) -> DataFrame:
    """Merge per-house winning changes into a clean buildings table.

    Houses with a winner lose their old rows; an insert or update winner
    adds its cleaned record as the house's only row, a delete adds nothing.
    Houses without a winner keep their rows, repeats included.
    """
    kept = base.join(winners.select("house_id"), "house_id", "left_anti")
    upserts = winners.where(F.col("op") != "delete").select("row.*")
    return kept.select(CLEAN_COLUMNS).unionByName(upserts.select(CLEAN_COLUMNS))


def apply_change_feed(base: DataFrame, changes: DataFrame) -> DataFrame:
    """The clean table after merging the whole change feed into it."""
    return apply_changes(base, latest_valid_changes(changes))


def monthly_building_stock(base: DataFrame, changes: DataFrame) -> DataFrame:
    """Buildings and residents per region at the end of every month with a valid change.

    A building's last valid change of a month takes back what it stood for before, its rows in
    the clean table ``base`` or an earlier change, and adds its new row.  These differences
    are summed by month and region, so the table is never built again for each month, and
    running totals over the months give the stock.
    """
    good, _ = valid_changes(changes)
    month = F.trunc(utc_day(F.col("changed_at")), "month")
    last = good.groupBy("house_id", month.alias("month")).agg(F.max(F.struct("changed_at", "change_id", "op", "row")).alias("m"))
    stands = F.when(F.col("m.op") != "delete", F.struct("m.row.region", "m.row.population"))
    states = last.select("house_id", "month", stands.alias("new"))
    house = Window.partitionBy("house_id").orderBy("month")  # one row for each month
    states = states.withColumns({"old": F.lag("new").over(house), "first": F.row_number().over(house) == 1}).checkpoint()
    start, end = states.agg(F.min("month"), F.max("month")).first()

    def counted(rows: DataFrame, when: Column, sign: int, building: str = "") -> DataFrame:
        population = F.col(f"{building}population")
        return rows.select(when.alias("month"), F.col(f"{building}region").alias("region"), F.lit(sign).alias("n"), (sign * population).alias("residents"))

    changed = base.join(states.where("first").select("house_id", "month"), "house_id")
    differences = [
        counted(base, F.lit(start).cast("date"), 1),
        counted(changed, F.col("month"), -1),
        counted(states.where("old IS NOT NULL"), F.col("month"), -1, "old."),
        counted(states.where("new IS NOT NULL"), F.col("month"), 1, "new."),
    ]
    moves = reduce(DataFrame.union, differences).groupBy("region", "month").agg(F.sum("n").alias("n"), F.sum("residents").alias("residents"))
    region = Window.partitionBy("region").orderBy("month")
    totals = moves.select(
        "region", "month", F.sum("n").over(region).alias("n_buildings"), F.sum("residents").over(region).alias("residents"),
        F.coalesce(F.add_months(F.lead("month").over(region), -1), F.lit(end).cast("date")).alias("until"),
    )
    monthly = totals.withColumn("month", F.explode(F.sequence("month", "until", F.expr("INTERVAL 1 MONTH"))))
    return monthly.where("n_buildings > 0").join(states.select("month").distinct(), "month", "left_semi").select(
        "month", "region", "n_buildings", "residents"
    )


def service_company_transfers(base: DataFrame, changes: DataFrame) -> DataFrame:
    """Every valid change that moves a building from one management company to another.

    A house's rows in the clean table ``base`` stand before its first change where they name
    one company; after a delete there is none to move from.
    """
    good, _ = valid_changes(changes)
    company = F.when(F.col("op") != "delete", F.col("row.communal_service_id")).alias("company")
    feed = distinct_changes(good.select("house_id", "changed_at", "change_id", company))
    named = base.groupBy("house_id").agg(F.min("communal_service_id").alias("company"), F.max("communal_service_id").alias("_other"))
    start = named.where("company = _other").selectExpr(
        "house_id", "CAST(NULL AS TIMESTAMP) AS changed_at", "CAST(NULL AS BIGINT) AS change_id", "company"
    )
    day = F.coalesce(utc_day(F.col("changed_at")), F.lit("0001-01-01").cast("date"))  # starting rows come first
    linked = next_in_order(start.unionByName(feed), "house_id", ["changed_at", "change_id", "company"], day)
    return linked.where("company <> next.company").selectExpr(
        "next.change_id AS change_id",
        "house_id",
        "next.changed_at AS transferred_at",
        "company AS from_company_id",
        "next.company AS to_company_id",
    )


def change_feed_impact(base: DataFrame, changes: DataFrame) -> DataFrame:
    """Houses that merging the feed adds to, removes from or changes in the clean table ``base``.

    A merged house has one row or none, so its old rows are compared with that
    row one by one and only counts and flags are gathered per house.
    """
    columns = [c for c in CLEAN_COLUMNS if c != "house_id"]
    winners = latest_valid_changes(changes).select(
        "house_id", (F.col("op") != "delete").cast("bigint").alias("rows_after"), "row"
    )
    old = base.select("house_id", F.struct(*columns).alias("old"))
    compared = winners.join(old, "house_id", "left")
    merged = compared.groupBy("house_id", "rows_after").agg(
        F.count("old").alias("rows_before"),
        *[F.bool_or(~F.col(f"old.{c}").eqNullSafe(F.col(f"row.{c}"))).alias(f"_{c}") for c in columns],
    )
    differing = F.array_compact(F.array(*[F.when(F.col(f"_{c}"), F.lit(c)) for c in columns]))
    both = (F.col("rows_before") > 0) & (F.col("rows_after") > 0)
    return (
        merged.withColumn("changed_columns", F.when(both, differing).otherwise(F.array().cast("array<string>")))
        .where((F.col("rows_before") != F.col("rows_after")) | (F.size("changed_columns") > 0))
        .select(
            "house_id",
            F.when(both, "changed").when(F.col("rows_after") > 0, "added").otherwise("removed").alias("status"),
            "rows_before",
            "rows_after",
            "changed_columns",
        )
    )


# DuckDB SQL stating the change-feed results over a view ``house_changes``.
_OPS_SQL = (
    "ops AS (SELECT DISTINCT ON (change_id) change_id, house_id, changed_at, received_at, "
    "CASE WHEN lower(trim(op, ' \t\n\r')) = 'upsert' THEN 'update' ELSE lower(trim(op, ' \t\n\r')) END AS op "
    "FROM house_changes)"
)
CURRENT_BUILDINGS_FROM_FEED_SQL = (
    "WITH " + _OPS_SQL + ", v AS (SELECT * FROM ops WHERE op IN ('insert', 'update', 'delete')), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY house_id ORDER BY changed_at DESC, change_id DESC) AS rn FROM v) "
    "SELECT house_id, change_id, changed_at, op, op = 'delete' AS deleted FROM r WHERE rn = 1"
)
LATE_CHANGES_SQL = (
    "WITH " + _OPS_SQL + " SELECT change_id, house_id, "
    "CAST(floor((epoch_us(received_at) - epoch_us(changed_at)) / 1000000.0) AS BIGINT) AS delay_seconds "
    "FROM ops WHERE received_at > changed_at + INTERVAL 24 HOURS"
)
HOUSE_CHANGE_HISTORY_SQL = (
    "WITH " + _OPS_SQL + ", v AS (SELECT * FROM ops WHERE op IN ('insert', 'update', 'delete')), "
    "h AS (SELECT *, lead(changed_at) OVER (PARTITION BY house_id ORDER BY changed_at, change_id) AS valid_to FROM v) "
    "SELECT house_id, change_id, changed_at AS valid_from, valid_to, valid_to IS NULL AS is_current "
    "FROM h WHERE op <> 'delete'"
)
OUT_OF_ORDER_CHANGES_SQL = (
    "WITH " + _OPS_SQL + " SELECT a.change_id, a.house_id, count(*)::BIGINT AS n_overtaking "
    "FROM ops a JOIN ops b ON a.house_id = b.house_id "
    "AND (b.changed_at > a.changed_at OR (b.changed_at = a.changed_at AND b.change_id > a.change_id)) "
    "AND b.received_at < a.received_at GROUP BY a.change_id, a.house_id"
)
CHANGE_ACTIVITY_BY_REGION_SQL = (
    "WITH d AS (SELECT DISTINCT ON (change_id) change_id, CAST(changed_at AS DATE) AS change_date, "
    "record.region AS region FROM house_changes WHERE record IS NOT NULL AND record.region IS NOT NULL) "
    "SELECT change_date, region, count(*)::BIGINT AS n_changes FROM d GROUP BY 1, 2"
)
CHANGES_PER_HOUR_SQL = (
    "WITH d AS (SELECT DISTINCT ON (change_id) change_id, changed_at, received_at, "
    "CASE WHEN lower(trim(op, ' \t\n\r')) = 'upsert' THEN 'update' "
    "WHEN lower(trim(op, ' \t\n\r')) IN ('insert', 'update', 'delete') THEN lower(trim(op, ' \t\n\r')) "
    "ELSE 'unknown' END AS op FROM house_changes), "
    "w AS (SELECT date_trunc('hour', changed_at) AS window_start, op, received_at FROM d) "
    "SELECT window_start, op, count(*)::BIGINT AS n_changes FROM w "
    "WHERE received_at <= window_start + INTERVAL 25 HOURS GROUP BY 1, 2"
)
