"""Texts and persons that differ by a few letters, against comparing every pair."""

import datetime as dt
import random
from itertools import combinations

import pytest

from memberlens.operators.similar import moved_segments, within_edits
from memberlens.plans.persons import double_registrations, double_registrations_job
from memberlens.sources.tables import SCHEMAS, read_table
from tests.conftest import AS_OF


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_every_pair_within_two_edits_is_found(spark):
    rng = random.Random(11)
    texts = {"".join(rng.choice("abé ") for _ in range(rng.randint(0, 7))) for _ in range(700)}
    texts |= {"".join(rng.choice("abcdefghij") for _ in range(14)) for _ in range(40)}
    for text in sorted(texts)[-150:]:
        cut = rng.randrange(len(text) + 1)
        texts |= {text[:cut] + "x" + text[cut:], text[:cut] + text[cut + 2 :], text[1:] + "y"}
    assert len(texts) > 800
    rows = [(1, t) for t in sorted(texts)] + [(2, t) for t in sorted(texts)[:60]] + [(1, None), (None, "ab"), (1, "ab"), (1, "ab")]
    want = {
        (group, *pair, d)
        for group, held in ((1, sorted(texts)), (2, sorted(texts)[:60]))
        for pair in combinations(held, 2)
        if (d := distance(*pair)) <= 2
    }
    found = within_edits(spark.createDataFrame(rows, "day int, name string"), "day", "name").collect()
    assert len(found) == len(want) and {(r.day, *sorted((r.a, r.b)), r.distance) for r in found} == want


@pytest.mark.parametrize(("edits", "places"), [(1, 4), (2, 12), (3, 26)])
def test_few_places_of_a_text_are_enough_to_find_every_pair(spark, edits, places):
    assert len(moved_segments(edits)) == places
    rng = random.Random(edits)
    texts = sorted({"".join(rng.choice("ab") for _ in range(rng.randint(0, 9))) for _ in range(250)})
    want = {(*pair, d) for pair in combinations(texts, 2) if (d := distance(*pair)) <= edits}
    found = within_edits(spark.createDataFrame([(1, t) for t in texts], "day int, name string"), "day", "name", edits).collect()
    assert len(found) == len(want) and {(*sorted((r.a, r.b)), r.distance) for r in found} == want


def brute_force(rows, as_of):
    by_day = {}
    for r in rows:
        if r.idrefapl == "RC-CTR" and r.datnai and r.datdebvld <= as_of <= r.datfinvld:
            name = f"{r.nmnai.strip(' ')} {r.pnusu.strip(' ')}".lower()
            by_day.setdefault(r.datnai, set()).add((r.refsrcper, name))
    want = {}
    for day, held in by_day.items():
        for (one, a), (other, b) in combinations(sorted(held), 2):
            if one != other and abs(len(a) - len(b)) <= 2 and (d := distance(a, b)) <= 2:
                want[one, other, day] = min(d, want.get((one, other, day), 9))
    return want


def test_double_registrations_of_a_folder(spark, sf_dir):
    want = brute_force(read_table(spark, sf_dir, "lake_persons").collect(), AS_OF)
    found = double_registrations_job(spark, sf_dir, AS_OF).collect()
    assert len(found) == len(want) > 0
    assert {(r.refsrcper_a, r.refsrcper_b, r.datnai): r.distance for r in found} == want


def test_double_registrations_on_built_rows(spark):
    # Names made up for the test.
    day, end = dt.date(1980, 5, 1), dt.date(9999, 12, 31)
    person = lambda ref, name, first, born=day, system="RC-CTR", last=end: (
        ref, system, "M", "1", None, name, first, born, None, "00", dt.date(2020, 1, 1), last
    )
    rows = [
        person("10", "Durand", "Zoé"), person("9", "DURAND ", " zoé"), person("9", "Durant", "Zoé"), person("11", "Dupond", "Zoé"),
        person("12", "Durand", "Zoé", dt.date(1980, 5, 2)), person("13", "Durand", "Zoé", None),
        person("14", "Durand", "Zoé", system="RC-PRV"), person("15", "Durand", "Zoé", last=dt.date(2021, 1, 1)),
        person("16", "Druand", "Zoe"),
    ]
    found = double_registrations(spark.createDataFrame(rows + rows[:3], SCHEMAS["lake_persons"]), AS_OF).collect()
    assert {(r.refsrcper_a, r.refsrcper_b): r.distance for r in found} == {("10", "9"): 0, ("10", "11"): 2, ("11", "9"): 2}
    assert len(found) == 3


def test_no_table_of_persons_or_segments_is_broadcast(spark, sf_dir):
    found = double_registrations_job(spark, sf_dir, AS_OF)
    assert found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
