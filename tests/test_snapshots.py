"""Snapshot tables, the daily chain and the controls run."""

import datetime as dt

from memberlens.plans import contacts, identity, operations, persons, snapshots
from memberlens.settings import TableSettings
from memberlens.sources.storage import read_current
from memberlens.sources.tables import SourceTables
from tests.conftest import AS_OF, assert_same_rows, spark_rows


def _sql(text):
    return text.format(as_of=AS_OF.isoformat())


def test_insured_snapshot_matches_sql(spark, sf_dir, duck):
    assert_same_rows(snapshots.insured_snapshot_job(spark, sf_dir, AS_OF), duck, _sql(snapshots.INSURED_SNAPSHOT_SQL))


def test_members_without_golden_id_matches_sql_and_is_ordered(spark, sf_dir, duck):
    rows = snapshots.members_without_golden_id_job(spark, sf_dir, AS_OF)
    assert_same_rows(rows, duck, _sql(snapshots.MEMBERS_WITHOUT_GOLDEN_ID_SQL))
    names = [(r.nom, r.prenom) for r in rows.collect()]
    key = [(n is None, n or "", p is None, p or "") for n, p in names]
    assert key == sorted(key)


def test_members_without_golden_id_uses_its_own_inputs(spark, sf_dir, duck):
    snapshots.members_without_golden_id_job(spark, sf_dir.replace("sf0.01", "sf0.001"), AS_OF)
    rows = snapshots.members_without_golden_id_job(spark, sf_dir, AS_OF)
    assert_same_rows(rows, duck, _sql(snapshots.MEMBERS_WITHOUT_GOLDEN_ID_SQL))


def test_chain_rerun_gives_the_same_tables(spark, sf_dir):
    settings = TableSettings(schema="chain_test")
    tables = SourceTables(spark, sf_dir)
    first = sorted(spark_rows(snapshots.snapshot_chain_daily(spark, tables, AS_OF, settings)), key=repr)
    snap_first = sorted(spark_rows(read_current(spark, settings, snapshots.SNAPSHOT)), key=repr)
    second = sorted(spark_rows(snapshots.snapshot_chain_daily(spark, tables, AS_OF, settings)), key=repr)
    snap_second = sorted(spark_rows(read_current(spark, settings, snapshots.SNAPSHOT)), key=repr)
    assert first == second and snap_first == snap_second and len(first) > 0


def test_failing_first_step_keeps_previous_second_table(spark, sf_dir):
    settings = TableSettings(schema="chain_fail_test")
    tables = SourceTables(spark, sf_dir)
    before = sorted(spark_rows(snapshots.snapshot_chain_daily(spark, tables, AS_OF, settings)), key=repr)

    class Broken(SourceTables):
        def __getitem__(self, name):
            if name == "golden_persons":
                raise RuntimeError("input unavailable")
            return super().__getitem__(name)

    try:
        snapshots.snapshot_chain_daily(spark, Broken(spark, sf_dir), dt.date(2025, 1, 31), settings)
    except RuntimeError:
        pass
    after = sorted(spark_rows(read_current(spark, settings, snapshots.WITHOUT_GOLDEN_ID)), key=repr)
    assert before == after


def test_golden_coverage_matches_sql(spark, sf_dir, duck):
    assert_same_rows(
        snapshots.golden_coverage_by_company_job(spark, sf_dir, AS_OF), duck, _sql(snapshots.GOLDEN_COVERAGE_BY_COMPANY_SQL)
    )


def test_daily_controls_replace_the_date(spark, sf_dir, duck):
    settings = TableSettings(schema="controls_test")
    tables = SourceTables(spark, sf_dir)
    other = dt.date(2024, 12, 31)
    snapshots.daily_controls_run(spark, tables, other, settings)
    snapshots.daily_controls_run(spark, tables, AS_OF, settings)
    rows = snapshots.daily_controls_run(spark, tables, AS_OF, settings).collect()
    assert len(rows) == 9
    stored = snapshots.controls_table(spark, settings)
    assert stored.count() == 18
    want = {
        "members_without_mail": contacts.MEMBERS_WITHOUT_MAIL_SQL,
        "multi_identity": identity.MULTI_IDENTITY_SQL,
        "multi_identity_since": identity.MULTI_IDENTITY_SINCE_SQL,
        "unmatched_active_count": identity.UNMATCHED_ACTIVE_COUNT_SQL,
        "open_without_golden_id": identity.OPEN_WITHOUT_GOLDEN_ID_SQL,
        "mismatch_mail": contacts.MISMATCH_MAIL_SQL,
        "duplicate_person_contracts_count": persons.DUPLICATE_PERSON_CONTRACTS_COUNT_SQL,
        "new_subscriptions": operations.NEW_SUBSCRIPTIONS_SQL,
        "cancelled_in_cohort": operations.CANCELLED_IN_COHORT_SQL,
    }
    got = {r.control: r.value for r in rows}
    for name, sql in want.items():
        assert got[name] == duck.sql(_sql(sql)).fetchall()[0][0], name
    assert {r.as_of for r in rows} == {AS_OF}
