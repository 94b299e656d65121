"""Validity rules, latest versions and history checks against their SQL statement."""

import pytest

from memberlens.plans import validity as v
from tests.conftest import AS_OF, assert_same_rows

DATED = [
    (v.valid_at_closed_job, v.VALID_AT_CLOSED_SQL),
    (v.valid_at_half_open_job, v.VALID_AT_HALF_OPEN_SQL),
    (v.valid_at_open_end_job, v.VALID_AT_OPEN_END_SQL),
    (v.latest_insured_version_job, v.LATEST_INSURED_VERSION_SQL),
    (v.active_or_future_insured_job, v.ACTIVE_OR_FUTURE_INSURED_SQL),
    (v.cross_system_status_mismatch_job, v.CROSS_SYSTEM_STATUS_MISMATCH_SQL),
    (v.group_contract_headcount_job, v.GROUP_CONTRACT_HEADCOUNT_SQL),
]
UNDATED = [
    (v.latest_contract_versions_with_ties_job, v.LATEST_CONTRACT_VERSIONS_WITH_TIES_SQL),
    (v.membership_by_month_job, v.MEMBERSHIP_BY_MONTH_SQL),
    (v.validity_overlaps_job, v.VALIDITY_OVERLAPS_SQL),
]


@pytest.mark.parametrize("job,sql", DATED, ids=lambda x: getattr(x, "__name__", "sql"))
def test_dated_query_matches_sql(spark, sf_dir, duck, job, sql):
    assert_same_rows(job(spark, sf_dir, AS_OF), duck, sql.format(as_of=AS_OF.isoformat()))


@pytest.mark.parametrize("job,sql", UNDATED, ids=lambda x: getattr(x, "__name__", "sql"))
def test_query_matches_sql(spark, sf_dir, duck, job, sql):
    assert_same_rows(job(spark, sf_dir), duck, sql)


def test_closed_and_half_open_differ_on_the_end_day(spark):
    import datetime as dt

    rows = [("c1", dt.date(2024, 1, 1), dt.date(2024, 6, 30)), ("c2", dt.date(2024, 7, 1), dt.date(9999, 12, 31))]
    df = spark.createDataFrame(rows, "refunqctr string, datdebvld date, datfinvld date")
    end_day = dt.date(2024, 6, 30)
    assert {r.refunqctr for r in v.valid_at_closed(df, end_day).collect()} == {"c1"}
    assert v.valid_at_half_open(df, end_day).count() == 0


def test_overlaps_equal_brute_force_with_repeats_and_empty_ranges(spark):
    import datetime as dt
    import itertools

    D = dt.date
    rows = [
        ("a", D(2024, 1, 1), D(2024, 1, 31)), ("a", D(2024, 1, 1), D(2024, 1, 31)),  # repeated row
        ("b", D(2024, 1, 1), D(2024, 1, 31)), ("b", D(2024, 2, 1), D(2024, 2, 28)),  # touching, no overlap
        ("c", D(2024, 3, 10), D(2024, 3, 1)), ("c", D(2024, 3, 5), D(2024, 3, 20)),  # empty range
        ("d", D(2024, 1, 1), D(2024, 12, 31)), ("d", D(2024, 6, 1), D(2024, 6, 2)), ("d", D(2024, 3, 1), D(2024, 9, 1)),
        ("e", D(2024, 5, 5), D(2024, 5, 5)), ("e", D(2024, 5, 5), D(2024, 5, 5)), ("e", D(2024, 5, 5), D(2024, 5, 5)),
    ]
    df = spark.createDataFrame(rows, "refunqctr string, datdebvld date, datfinvld date")
    got = sorted(tuple(r) for r in v.validity_overlaps(df).collect())
    want = []
    for key, group in itertools.groupby(sorted(rows), key=lambda r: r[0]):
        group = list(group)
        shared = [max(x[1], y[1]) for x, y in itertools.combinations(group, 2) if max(x[1], y[1]) <= min(x[2], y[2])]
        if shared:
            want.append((key, len(group), min(shared)))
    assert got == sorted(want) == [("a", 2, D(2024, 1, 1)), ("d", 3, D(2024, 3, 1)), ("e", 3, D(2024, 5, 5))]
