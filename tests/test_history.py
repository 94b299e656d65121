"""Periods day by day against plain sets, and the insured history against the snapshots."""

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from memberlens.operators import periods
from memberlens.plans.history import (
    HISTORY_COLUMNS, MOVED_COLUMNS, insured_history_job, insured_history_rows, insured_movements, insured_on, member_periods,
)
from memberlens.plans.snapshots import insured_snapshot_rows
from memberlens.settings import TableSettings
from memberlens.sources.storage import stored
from memberlens.sources.tables import SCHEMAS, SourceTables

START = dt.date(2024, 1, 1)
DAYS = 40


def day(n):
    return START + dt.timedelta(days=n)


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(2)

    def rows(n):
        out = [(rng.choice("abcd"), rng.choice(["x", "y", None]), a := rng.randrange(DAYS), a + rng.randrange(-2, 9)) for _ in range(n)]
        return out + out[:5]

    make = lambda rows: spark.createDataFrame([(k, v, day(a), day(b)) for k, v, a, b in rows], "k string, v string, valid_from date, valid_to date")
    left, right = rows(40), rows(12)
    return left, right, make(left), make(right)


def on(rows, n):
    return {(k, v) for k, v, a, b in rows if a <= n <= b}


def held(found, n):
    return Counter(tuple(r)[:-2] for r in found if r.valid_from <= day(n) <= r.valid_to)


def test_periods_day_by_day(tables):
    left, right, a, b = tables
    merged, free = periods.merged(a).collect(), periods.gaps(a, ["k"]).collect()
    both = periods.merged(periods.together(a, b.withColumnRenamed("v", "w"), ["k"])).collect()
    alone = periods.merged(periods.without(a, b, ["k"])).collect()
    for n in range(-2, DAYS + 12):
        assert held(merged, n) == Counter(on(left, n))
        assert held(free, n) == Counter((k,) for k in {r[0] for r in left} - {k for k, _ in on(left, n)})
        assert held(both, n) == Counter({(k, v, w) for k, v in on(left, n) for j, w in on(right, n) if j == k})
        assert held(alone, n) == Counter((k, v) for k, v in on(left, n) if k not in {j for j, _ in on(right, n)})
    ends = {(r.k, r.v, r.valid_to + dt.timedelta(days=1)) for r in merged}
    assert not ends & {(r.k, r.v, r.valid_from) for r in merged}


def test_periods_read_and_sort_their_rows_once(tables):
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    for found in (periods.merged(tables[2]), periods.gaps(tables[2], ["k"])):
        # Repeated rows are dropped by one grouping in two steps; nothing else holds the rows of a task.
        assert [plan(found).count(step) for step in ("Scan ", "Sort [", "HashAggregate(")] == [1, 1, 2]


def member_tables(spark):
    end, created = dt.date(9999, 12, 31), dt.datetime(2020, 1, 1)
    insured = lambda ref, first, last: (ref, f"P{ref}", "M1", "RC-CTR", "ASSPRI", 1, "VA", first, last, START, None)
    contract = lambda ref, group, first, last: (ref, f"L{ref}", group, "OFFER", "M1", "RC-CTR", "VA", "N", created, None, first, last)
    group = lambda ref, state, last: (ref, ref, 1, None, "SANTE", "OFFER", "M1", "RC-CTR", state, START, last, START, end)
    rows = {
        "lake_insured": [insured(ref, day(0), end) for ref in "abcdef"] + [insured("a", day(0), end)],
        "lake_contracts": [
            contract("a", "G1", day(2), day(9)), contract("a", "G1", day(10), end), contract("a", "G1", day(10), end),
            contract("b", "G2", day(2), end), contract("c", "G3", day(2), end), contract("d", None, day(2), end),
            contract("e", "G1", None, end), contract("f", "G1", day(9), day(5)),
        ],
        "group_contracts": [group("G1", "VA", day(20)), group("G1", "VA", day(15)), group("G2", "VA", None), group("G3", "RE", None)],
    }
    return {name: spark.createDataFrame(held, SCHEMAS[name]) for name, held in rows.items()}


def test_members_hold_while_their_group_contract_does(spark):
    found = member_periods(member_tables(spark)).select("refsrcper", "noctrclt", "valid_from", "valid_to").collect()
    assert sorted(map(tuple, found)) == [("Pa", "G1", day(2), day(20)), ("Pb", "G2", day(2), dt.date(9999, 12, 31))]


def test_only_what_concerns_members_is_carried_on(spark, monkeypatch):
    end, kept = dt.date(9999, 12, 31), {}
    match = lambda ref, system, cluster, first: (ref, system, cluster, "M1", 1, first, end)
    rows = {
        "krup_matches": [
            match("Pa", "RC-CTR", "T1", day(5)), match("Pa", "RC-CTR", "T1", day(5)), match("Pz", "RC-CTR", "T2", day(0)),
            match(None, "RC-CTR", "T1", day(0)), match("Pb", "RC-CTR", None, day(9)),
            match("KPEP1", "PERS", "T1", day(8)), match("KPEP2", "PERS", "T2", day(0)), match("KPEP3", "PERS", None, day(0)),
        ],
        "krup_links": [],
        "golden_persons": [("KPEP1", 7, 1, None, None, None, None, START, end, [], [])],
    }
    tables = member_tables(spark) | {name: spark.createDataFrame(held, SCHEMAS[name]) for name, held in rows.items()}
    monkeypatch.setattr("memberlens.plans.history.stored", lambda df, name: kept.setdefault(name, stored(df, name)))
    found = insured_history_rows(tables).select("refsrcper", "idkpep", "cdrkpep", "valid_from", "valid_to").collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        [("Pa", None, -1, day(2), day(7)), ("Pa", "KPEP1", 7, day(8), day(20)), ("Pb", None, -1, day(2), end)], key=str
    )
    values = lambda name, column: {r[0] for r in kept[name].select(column).collect()}
    assert not values("grouped-contracts", "noctr1dv") & {"Lc", "Ld"}
    assert values("person-matches", "refsrcper") == {"Pa", "Pb"}
    assert values("golden-matches", "golden_id") == {"KPEP1"}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_history_holds_the_snapshot_of_every_day(spark, sf_dir, folder):
    source = sf_dir.replace("sf0.01", folder)
    history = insured_history_job(spark, source).cache()
    others = HISTORY_COLUMNS[:-2]
    follows = history.alias("a").join(
        history.alias("b"),
        (F.col("b.valid_from") <= F.date_add("a.valid_to", 1)) & (F.col("a.valid_from") < F.col("b.valid_from"))
        & F.struct(*[F.col(f"a.{c}") for c in others]).eqNullSafe(F.struct(*[F.col(f"b.{c}") for c in others])),
    )
    assert follows.count() == 0
    bounds = [r.valid_from for r in history.select("valid_from").distinct().orderBy("valid_from").collect()]
    dates = [dt.date(9999, 12, 31), dt.date(2025, 6, 30), *random.Random(1).sample(bounds, 3)]
    for date in [*dates, dates[-1] - dt.timedelta(days=1)]:
        want = insured_snapshot_rows(SourceTables(spark, source), date).select(others).collect()
        found = history.where((F.col("valid_from") <= F.lit(date)) & (F.lit(date) <= F.col("valid_to"))).select(others).collect()
        assert Counter(map(tuple, found)) == Counter(map(tuple, want)), date


def test_any_stored_day_can_be_rebuilt(spark, sf_dir):
    settings, tables = TableSettings(schema="movements_test"), SourceTables(spark, sf_dir.replace("sf0.01", "sf0.001"))
    rows = lambda df: Counter(map(tuple, df.select(MOVED_COLUMNS).collect()))
    days = [dt.date(2023, 1, 1), dt.date(2025, 6, 30), dt.date(2024, 3, 1), dt.date(2025, 6, 30)]
    want = {}
    for previous, day in [(dt.date(2022, 1, 1), days[0]), *zip(days, days[1:])]:
        changes = insured_movements(spark, tables, day, previous, settings)
        for date in (previous, day):
            want[date] = rows(insured_snapshot_rows(tables, date))
        joined, left = rows(changes.where("change = 'joined'")), rows(changes.where("change = 'left'"))
        assert joined | left and want[previous] - left + joined == want[day]
    for day, held in want.items():
        assert rows(insured_on(spark, day, changes.schema, settings)) == held, day
    assert insured_movements(spark, tables, days[0], days[0], settings).count() == 0
