"""Operation reports against their SQL statement, at a fixed reporting date."""

import pytest

from memberlens.plans import operations as ops
from tests.conftest import AS_OF, assert_same_rows

DATED = [
    (ops.new_subscriptions_job, ops.NEW_SUBSCRIPTIONS_SQL),
    (ops.new_subscriptions_by_day_job, ops.NEW_SUBSCRIPTIONS_BY_DAY_SQL),
    (ops.cancelled_in_cohort_job, ops.CANCELLED_IN_COHORT_SQL),
    (ops.cancellations_by_reason_job, ops.CANCELLATIONS_BY_REASON_SQL),
]
UNDATED = [
    (ops.cancellations_by_month_job, ops.CANCELLATIONS_BY_MONTH_SQL),
    (ops.effective_operations_job, ops.EFFECTIVE_OPERATIONS_SQL),
    (ops.operation_duplicates_job, ops.OPERATION_DUPLICATES_SQL),
    (ops.orphan_operations_job, ops.ORPHAN_OPERATIONS_SQL),
]


@pytest.mark.parametrize("job,sql", DATED, ids=lambda x: getattr(x, "__name__", "sql"))
def test_dated_report_matches_sql(spark, sf_dir, duck, job, sql):
    assert_same_rows(job(spark, sf_dir, AS_OF), duck, sql.format(as_of=AS_OF.isoformat()))


@pytest.mark.parametrize("job,sql", UNDATED, ids=lambda x: getattr(x, "__name__", "sql"))
def test_report_matches_sql(spark, sf_dir, duck, job, sql):
    assert_same_rows(job(spark, sf_dir), duck, sql)


def test_cancellations_this_year_are_not_empty(spark, sf_dir):
    assert ops.cancellations_by_reason_job(spark, sf_dir, AS_OF).count() > 0


def test_subscription_cohorts_match_sql(spark, sf_dir, duck):
    got = ops.subscription_cohorts_job(spark, sf_dir, AS_OF)
    assert got.count() > 0
    assert_same_rows(got, duck, ops.SUBSCRIPTION_COHORTS_SQL.format(as_of=AS_OF.isoformat()))


def test_subscription_cohorts_on_built_rows(spark):
    import datetime as dt

    from memberlens.sources.tables import SCHEMAS

    def ts(m, d):
        return dt.datetime(2024, m, d, 9, 0)

    rows = [
        (1, "ACSO", "VA", "1", 10, None, "S1", ts(1, 10)),  # January cohort, cancelled later
        (1, "ACRE", "VA", "1", 11, None, "S1", ts(3, 1)),
        (2, "ACSO", "VA", "1", 20, None, "S1", ts(1, 20)),  # cancellation annulled
        (2, "ACRE", "VA", "1", 21, None, "S1", ts(2, 1)),
        (2, "ACRE", "VA", "2", 22, 21, "S1", ts(2, 2)),  # the annulling row (not itself an act)
        (3, "ACRE", "VA", "1", 30, None, "S1", ts(1, 5)),  # cancelled before it subscribed
        (3, "AC21", "VA", "1", 31, None, "S1", ts(2, 10)),
        (3, "AC21", "VA", "1", 32, None, "S1", ts(4, 10)),  # later subscription does not move the cohort
        (4, "ACSO", "AN", "1", 40, None, "S1", ts(2, 11)),  # not a valid subscription
    ]
    got = ops.subscription_cohorts(spark.createDataFrame(rows, SCHEMAS["src_operations"]), dt.date(2024, 6, 30))
    assert sorted(tuple(r) for r in got.collect()) == [
        (dt.date(2024, 1, 1), 2, 1, 0.5),
        (dt.date(2024, 2, 1), 1, 0, 0.0),
    ]
