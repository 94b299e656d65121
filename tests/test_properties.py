"""Operators against brute-force Python on generated rows with NULLs, ties and repeats."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from memberlens.operators import joins, temporal

KEYS = st.sampled_from(["a", "b", "c"])
SMALL = st.one_of(st.none(), st.integers(min_value=0, max_value=3))
ROWS = st.lists(st.tuples(KEYS, SMALL, st.integers(min_value=0, max_value=1000)), max_size=25)


def _desc_nulls_first_key(v):
    # larger is better: NULL above every value
    return (v is None, v if v is not None else 0)


@settings(max_examples=25, deadline=None)
@given(ROWS)
def test_top_per_key_equals_the_best_row_by_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "k string, v int, id int")
    got = {r.k: (r.v, r.id) for r in temporal.top_per_key(df, ["k"], [*temporal.desc_nulls_first(F.col("v")), F.col("id")]).collect()}
    want = {}
    for k, v, i in rows:
        if k not in want or (_desc_nulls_first_key(v), i) > (_desc_nulls_first_key(want[k][0]), want[k][1]):
            want[k] = (v, i)
    assert got == want


@settings(max_examples=25, deadline=None)
@given(ROWS)
def test_latest_with_ties_keeps_every_row_at_the_maximum(spark, rows):
    df = spark.createDataFrame(rows, "k string, v int, id int")
    got = sorted(tuple(r) for r in temporal.latest_with_ties(df, ["k"], "v").collect())
    top = {}
    for k, v, _ in rows:
        if v is not None:
            top[k] = max(top.get(k, v), v)
    want = sorted(r for r in rows if r[1] is not None and r[1] == top[r[0]])
    assert got == want


PAIRS = st.lists(st.tuples(SMALL, SMALL, st.integers(0, 1)), max_size=15)
RIGHT = st.lists(st.tuples(SMALL, st.integers(0, 1), st.integers(0, 99)), max_size=15)


@settings(max_examples=25, deadline=None)
@given(PAIRS, RIGHT)
def test_join_either_key_equals_the_or_condition(spark, left_rows, right_rows):
    left = spark.createDataFrame([(i, *r) for i, r in enumerate(left_rows)], "l int, k1 int, k2 int, g int")
    right = spark.createDataFrame(right_rows, "rk int, g int, v int")
    got = sorted(tuple(r) for r in joins.join_either_key(left, right, ("k1", "k2"), "rk", ["g"]).select("l", "rk", "v").collect())
    want = sorted(
        (i, rk, v)
        for i, (k1, k2, g) in enumerate(left_rows)
        for rk, rg, v in right_rows
        if g == rg and rk is not None and (k1 == rk or k2 == rk)
    )
    assert got == want
