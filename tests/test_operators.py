"""The reusable operators and column expressions on small rows built here.

Each case covers the corners the reports depend on: NULL bounds and keys,
ties, the boundary day, repeated rows and empty inputs.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from memberlens.functions import dates, text
from memberlens.operators import exclusion, identity, joins, temporal

D = dt.date
END = dates.OPEN_END


def _ids(df, col="k"):
    return sorted((r[col] for r in df.collect()), key=lambda x: (x is None, x))


# ---------------------------------------------------------------- validity rules


@pytest.fixture(scope="module")
def ranges(spark):
    rows = [
        ("ends_today", D(2024, 1, 1), D(2024, 6, 30)),
        ("starts_today", D(2024, 6, 30), D(2024, 12, 31)),
        ("open", D(2024, 1, 1), None),
        ("no_start", None, D(2025, 1, 1)),
        ("current", D(2020, 1, 1), END),
        ("later", D(2024, 7, 1), None),
    ]
    return spark.createDataFrame(rows, "k string, s date, e date")


AS_OF = D(2024, 6, 30)


def test_closed_range_keeps_both_end_days_and_drops_null_bounds(ranges):
    assert _ids(ranges.filter(dates.valid_closed(AS_OF, "s", "e"))) == ["current", "ends_today", "starts_today"]


def test_half_open_range_drops_the_end_day(ranges):
    assert _ids(ranges.filter(dates.valid_half_open(AS_OF, "s", "e"))) == ["current", "starts_today"]


def test_open_end_reads_null_end_as_open(ranges):
    assert _ids(ranges.filter(dates.valid_open_end(AS_OF, "s", "e"))) == ["current", "ends_today", "open", "starts_today"]


def test_not_ended_ignores_the_start(ranges):
    got = _ids(ranges.filter(dates.not_ended(AS_OF, "e")))
    assert got == ["current", "ends_today", "later", "no_start", "open", "starts_today"]


def test_current_version_is_sentinel_equality(ranges):
    assert _ids(ranges.filter(dates.is_current_version("e"))) == ["current"]


def test_created_between_uses_utc_days(spark):
    rows = [(1, dt.datetime(2024, 1, 1, 0, 0, tzinfo=dt.timezone.utc)), (2, dt.datetime(2023, 12, 31, 23, 59, tzinfo=dt.timezone.utc)),
            (3, dt.datetime(2024, 1, 31, 23, 59, tzinfo=dt.timezone.utc)), (4, dt.datetime(2024, 2, 1, 0, 0, tzinfo=dt.timezone.utc))]
    df = spark.createDataFrame(rows, "k int, t timestamp")
    assert _ids(df.filter(dates.created_between("t", D(2024, 1, 1), D(2024, 1, 31)))) == [1, 3]
    assert _ids(df.filter(dates.created_between("t", D(2024, 1, 1)))) == [1, 3, 4]
    assert [r.d for r in df.orderBy("k").select(dates.utc_date("t").alias("d")).collect()] == [
        D(2024, 1, 1), D(2023, 12, 31), D(2024, 1, 31), D(2024, 2, 1)
    ]


# ---------------------------------------------------------------- version selection


@pytest.fixture(scope="module")
def versions(spark):
    rows = [
        ("a", 1, D(2024, 1, 1)),
        ("a", 2, D(2024, 3, 1)),
        ("a", 3, D(2024, 3, 1)),  # tie on the version date
        ("b", 1, None),
        ("b", 2, D(2023, 1, 1)),
        ("c", 1, None),
    ]
    return spark.createDataFrame(rows, "k string, n int, v date")


def test_top_per_key_desc_nulls_first(versions):
    top = temporal.top_per_key(versions, ["k"], [*temporal.desc_nulls_first(F.col("v")), F.col("n")])
    assert sorted((r.k, r.n) for r in top.collect()) == [("a", 3), ("b", 1), ("c", 1)]


def test_top_per_key_desc_nulls_last(versions):
    top = temporal.top_per_key(versions, ["k"], [*temporal.desc_nulls_last(F.col("v")), -F.col("n")])
    assert sorted((r.k, r.n) for r in top.collect()) == [("a", 2), ("b", 2), ("c", 1)]


def test_top_per_key_asc_nulls_last(versions):
    top = temporal.top_per_key(versions, ["k"], [*temporal.asc_nulls_last(F.unix_date("v")), F.col("n")])
    assert sorted((r.k, r.n) for r in top.collect()) == [("a", 1), ("b", 2), ("c", 1)]


def test_top_per_key_keeps_all_columns_and_one_row_per_key(versions):
    top = temporal.top_per_key(versions, ["k"], [F.col("n")])
    assert top.columns == versions.columns and top.count() == 3


def test_latest_with_ties_keeps_ties_and_optionally_nulls(versions):
    assert sorted((r.k, r.n) for r in temporal.latest_with_ties(versions, ["k"], "v").collect()) == [
        ("a", 2), ("a", 3), ("b", 2)
    ]
    kept = temporal.latest_with_ties(versions, ["k"], "v", keep_null=True)
    assert sorted((r.k, r.n) for r in kept.collect()) == [("a", 2), ("a", 3), ("b", 1), ("b", 2), ("c", 1)]


def test_best_element_filters_then_ranks(spark):
    df = spark.createDataFrame([(1, [3, 8, 5, 10]), (2, [11, 13]), (3, [])], "k int, xs array<int>")
    best = df.select("k", temporal.best_element(F.col("xs"), lambda x: x % 2 == 0, [lambda x: -x]).alias("b"))
    assert sorted((r.k, r.b) for r in best.collect()) == [(1, 8), (2, None), (3, None)]


def test_top_per_key_on_empty_input(spark):
    empty = spark.createDataFrame([], "k string, n int")
    assert temporal.top_per_key(empty, ["k"], [F.col("n")]).count() == 0


# ---------------------------------------------------------------- exclusion


def _ops(spark, rows):
    return spark.createDataFrame(
        rows, "num_ctr_indiv long, code_acte_gest string, num_ope_niv_0 long, ope_ann long"
    )


def test_drop_annulled_needs_same_contract_and_act(spark):
    ops = _ops(
        spark,
        [
            (1, "ACRE", 10, None),
            (1, "ACRE", 11, 10),  # annuls 10
            (1, "ACSO", 12, 11),  # other act code: does not annul 11
            (2, "ACRE", 20, None),
            (3, "ACRE", 30, 20),  # other contract: does not annul 20
            (3, "ACRE", 30, 20),
        ],
    )
    assert _ids(exclusion.drop_annulled(ops, ops), "num_ope_niv_0") == [11, 12, 20, 30, 30]
    assert exclusion.annulment_keys(ops).count() == 3


def test_anti_match_never_matches_null_keys(spark):
    left = spark.createDataFrame([(1,), (2,), (None,)], "k long")
    right = spark.createDataFrame([(2,), (2,), (None,)], "k long")
    assert _ids(exclusion.anti_match(left, right, ["k"])) == [1, None]
    empty = spark.createDataFrame([], "k long")
    assert exclusion.anti_match(left, empty, ["k"]).count() == 3


# ---------------------------------------------------------------- identity


@pytest.fixture(scope="module")
def matches(spark):
    rows = [
        ("RC-CTR", "100", "T1", D(2020, 1, 1), END, " S1 "),
        ("RC-CTR", "100", "T1", D(2020, 1, 1), END, " S1 "),  # repeated row
        ("PERS", "KPEP1", "T1", D(2020, 1, 1), END, " S1 "),
        ("PERS", "XX9", "T1", D(2020, 1, 1), END, "S1"),  # not a golden id
        ("RC-CTR", "200", "T2", D(2020, 1, 1), D(2023, 12, 31), "S2"),  # ended
        ("PERS", "KPEP2", "T2", D(2020, 1, 1), END, "S2"),
        ("RC-CTR", "300", "T3", D(2020, 1, 1), END, "S3"),
        ("PERS", "KPEP3", "T3", D(2020, 1, 1), END, "S3"),
        ("PERS", "KPEP4", "T3", D(2020, 1, 1), END, "S3"),  # two golden ids in one cluster
    ]
    return spark.createDataFrame(
        rows, "source_system string, id_source string, target_record string, datdebvld date, datfinvld date, compagny_code string"
    )


def test_identity_bridge_pairs_once_per_cluster(matches):
    got = sorted(tuple(r) for r in identity.identity_bridge(matches, D(2024, 6, 30)).collect())
    assert got == [("100", "KPEP1", "S1"), ("300", "KPEP3", "S3"), ("300", "KPEP4", "S3")]
    current = sorted(tuple(r) for r in identity.identity_bridge(matches).collect())
    assert current == got


def test_golden_id_or_link_looks_at_each_cluster(spark, matches):
    more = [
        ("RC-CTR", "800", "T1", D(2020, 1, 1), END, "S1"),  # one cluster with a golden id
        ("RC-CTR", "800", "T8", D(2020, 1, 1), END, "S1"),  # and one without
        ("RC-CTR", "900", "T1", D(2020, 1, 1), END, "S1"),
        ("RC-CTR", "900", "T9", D(2020, 1, 1), END, "S1"),
        ("RC-CTR", "950", "T1", D(2020, 1, 1), END, "S1"),
        ("RC-CTR", "950", "T9", D(2020, 1, 1), END, "S1"),
    ]
    clusters = identity.cluster_golden_ids(matches.union(spark.createDataFrame(more, matches.schema)), D(2024, 6, 30))
    links = spark.createDataFrame(
        [
            ("100", "RC-CTR", "PERS", "KPEPX", "S1"),  # ignored: bridged person
            ("500", "RC-CTR", "PERS", "KPEP5", "S1"),
            ("500", "RC-CTR", "PERS", "KPEP6", "S2"),  # other company
            ("600", "RC-CTR", "PERS", None, "S1"),  # link without an id
            ("800", "RC-CTR", "PERS", "KPEP8", "S1"),
            ("950", "RC-CTR", "PERS", "KPEP1", "S1"),  # the id that the other cluster holds
        ],
        "idesrc1 string, syssrc1 string, syssrc2 string, idesrc2 string, codsoc string",
    )
    names = ["100", "500", "600", "700", "800", "900", "950", "950"]
    people = spark.createDataFrame([(name, "S1") for name in names], "refsrcper string, codsoc string")
    found = identity.golden_id_or_link(people, clusters, links).collect()
    got = sorted((tuple(r) for r in found), key=lambda r: (r[0], r[2] or ""))
    assert got == [
        ("100", "S1", "KPEP1", "bridge"),
        ("500", "S1", "KPEP5", "link"),
        ("600", "S1", None, None),
        ("700", "S1", None, None),
        ("800", "S1", "KPEP1", "bridge"),
        ("800", "S1", "KPEP8", "link"),
        ("900", "S1", None, None),
        ("900", "S1", "KPEP1", "bridge"),
        ("950", "S1", "KPEP1", "bridge"),
    ]


def test_with_surrogate_defaults_to_minus_one(spark):
    golden = spark.createDataFrame(
        [("KPEP1", 11, 1), ("KPEP2", 22, 0), ("KPEP3", 33, 1)], "idkpep string, cdrkpep long, sttvld int"
    )
    df = spark.createDataFrame([("a", "KPEP1"), ("b", "KPEP2"), ("c", None), ("d", None), ("e", "KPEP9")], "k string, idkpep string")
    got = sorted(tuple(r) for r in identity.with_surrogate(df, golden).collect())
    assert got == [("a", "KPEP1", 11), ("b", "KPEP2", -1), ("c", None, -1), ("d", None, -1), ("e", "KPEP9", -1)]


# ---------------------------------------------------------------- text


def test_text_expressions(spark):
    # made-up towns, names, mails and numbers for the test
    rows = [
        ("  Paris  Cedex 08 ", "jean-luc o'neil", "ab@cd.fr", "12345"),
        ("saint-étienne", "MARIE", "a b@c.fr", "12a"),
        (None, None, None, None),
        ("Lyon-3", "", "x@@y", "0" * 39),
    ]
    df = spark.createDataFrame(rows, "town string, name string, mail string, num string")
    out = df.select(
        text.normalise_town("town").alias("town"),
        text.capitalise_words("name").alias("name"),
        text.mail_shape_ok("mail").alias("ok"),
        text.as_number("num").alias("num"),
        text.upper_trim("mail").alias("up"),
    ).collect()
    assert [r.town for r in out] == ["PARIS", "SAINT ÉTIENNE", None, "LYON"]
    assert [r.name for r in out] == ["Jean-Luc O'Neil", "Marie", None, ""]
    assert [r.ok for r in out] == [True, False, False, False]
    assert [None if r.num is None else int(r.num) for r in out] == [12345, None, None, 0]
    assert [r.up for r in out] == ["AB@CD.FR", "A B@C.FR", None, "X@@Y"]


def test_tail_field_counts_from_the_end(spark):
    df = spark.createDataFrame([("ABCDEFGHIJ",), ("ABC",), (None,)], "s string")
    got = [r.t for r in df.select(text.tail_field("s", 5, 3).alias("t")).collect()]
    assert got == ["FGH", "A", None]


def test_join_either_key_pairs_once(spark):
    left = spark.createDataFrame(
        [("L1", "A", "B", 1), ("L2", "A", "A", 1), ("L3", None, "C", 1), ("L4", "D", None, 1), ("L5", "A", None, 2)],
        "l string, k1 string, k2 string, g int",
    )
    right = spark.createDataFrame([("A", 1, "ra"), ("B", 1, "rb"), ("C", 1, "rc"), ("A", 2, "ra2")], "rk string, g int, v string")
    got = sorted(tuple(r) for r in joins.join_either_key(left, right, ("k1", "k2"), "rk", ["g"]).select("l", "v").collect())
    # Brute force over all pairs with the OR condition.
    want = sorted(
        (a.l, b.v) for a in left.collect() for b in right.collect()
        if a.g == b.g and (a.k1 == b.rk or a.k2 == b.rk)
    )
    assert got == want == [("L1", "ra"), ("L1", "rb"), ("L2", "ra"), ("L3", "rc"), ("L5", "ra2")]
