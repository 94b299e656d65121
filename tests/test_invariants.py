"""Relations that must hold between reports, and results that must not move when input rows repeat or reorder."""

from pyspark.sql import functions as F

from memberlens.plans import identity, operations, snapshots
from memberlens.sources.tables import SourceTables
from tests.conftest import AS_OF, spark_rows


def _sorted(df):
    return sorted(spark_rows(df), key=repr)


def test_unmatched_count_equals_its_list(spark, sf_dir):
    count = identity.unmatched_active_count_job(spark, sf_dir).first().volume
    assert count == identity.unmatched_active_list_job(spark, sf_dir).count() > 0


def test_cancelled_cohort_never_exceeds_new_subscriptions(spark, sf_dir):
    cancelled = operations.cancelled_in_cohort_job(spark, sf_dir, AS_OF).first().volume
    subscribed = operations.new_subscriptions_job(spark, sf_dir, AS_OF).first().volume
    assert 0 < cancelled <= subscribed
    cohorts = operations.subscription_cohorts_job(spark, sf_dir, AS_OF)
    total = cohorts.agg(F.sum("subscribed").alias("s"), F.sum("cancelled").alias("c")).first()
    assert total.s == subscribed and total.c <= cancelled


def test_members_without_golden_id_come_from_the_snapshot(spark, sf_dir):
    t = SourceTables(spark, sf_dir)
    snapshot = snapshots.insured_snapshot_rows(t, AS_OF)
    listed = snapshots.without_golden_id_rows(snapshot, t["lake_persons"], AS_OF)
    flagged = snapshot.filter((F.col("idkpep_null") == 1) & F.col("codofrorg").startswith("MESMEN"))
    assert listed.select("refsrcper").distinct().count() == flagged.select("refsrcper").distinct().count() > 0


def test_repeated_and_reordered_operations_change_no_distinct_report(spark, sf_dir):
    ops = SourceTables(spark, sf_dir)["src_operations"]
    noisy = ops.unionByName(ops.sample(fraction=0.3, seed=7)).orderBy(F.rand(11))
    for report in (operations.new_subscriptions, operations.cancelled_in_cohort, operations.subscription_cohorts):
        assert _sorted(report(noisy, AS_OF)) == _sorted(report(ops, AS_OF))
    assert _sorted(operations.effective_operations(noisy)) == _sorted(operations.effective_operations(ops))


def test_repeated_match_rows_change_the_bridge_but_not_its_pairs(spark, sf_dir):
    matches = SourceTables(spark, sf_dir)["krup_matches"]
    noisy = matches.unionByName(matches.limit(500))
    assert _sorted(identity.ident.identity_bridge(noisy, AS_OF)) == _sorted(identity.ident.identity_bridge(matches, AS_OF))
    assert _sorted(identity.identity_changes(noisy, AS_OF)) == _sorted(identity.identity_changes(matches, AS_OF))
