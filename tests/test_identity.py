"""Identity reports against their SQL statement."""

import datetime as dt

import pytest

from memberlens.plans import identity as idp
from tests.conftest import AS_OF, assert_same_rows

DATED = [
    (idp.identity_bridge_job, idp.IDENTITY_BRIDGE_SQL),
    (idp.golden_ids_per_person_job, idp.GOLDEN_IDS_PER_PERSON_SQL),
    (idp.golden_id_or_link_job, idp.GOLDEN_ID_OR_LINK_SQL),
    (idp.multi_identity_job, idp.MULTI_IDENTITY_SQL),
    (idp.multi_identity_since_job, idp.MULTI_IDENTITY_SINCE_SQL),
    (idp.open_without_golden_id_job, idp.OPEN_WITHOUT_GOLDEN_ID_SQL),
]
UNDATED = [
    (idp.match_id_validation_job, idp.MATCH_ID_VALIDATION_SQL),
    (idp.unmatched_active_list_job, idp.UNMATCHED_ACTIVE_LIST_SQL),
    (idp.unmatched_active_count_job, idp.UNMATCHED_ACTIVE_COUNT_SQL),
]


@pytest.mark.parametrize("job,sql", DATED, ids=lambda x: getattr(x, "__name__", "sql"))
def test_dated_query_matches_sql(spark, sf_dir, duck, job, sql):
    assert_same_rows(job(spark, sf_dir, AS_OF), duck, sql.format(as_of=AS_OF.isoformat()))


@pytest.mark.parametrize("job,sql", UNDATED, ids=lambda x: getattr(x, "__name__", "sql"))
def test_query_matches_sql(spark, sf_dir, duck, job, sql):
    assert_same_rows(job(spark, sf_dir), duck, sql)


def test_multi_identity_counts_repeated_match_rows(spark):
    """Two copies of one match row give n = 2 for a person with a single golden id."""
    import datetime as dt

    from memberlens.sources.tables import SCHEMAS

    open_end = dt.date(9999, 12, 31)
    start = dt.date(2020, 1, 1)
    insured = spark.createDataFrame(
        [("C1", "100", "S1", "RC-CTR", "ASSPRI", 1, "VA", start, open_end, start, None)], SCHEMAS["lake_insured"]
    )
    contracts = spark.createDataFrame(
        [("R1", "C1", "G1", "OFF", "S1", "RC-CTR", "VA", "N", None, None, start, open_end)], SCHEMAS["lake_contracts"]
    )
    match = ("100", "RC-CTR", "T1", "S1", 1, start, open_end)
    golden = ("KPEP1", "PERS", "T1", "S1 ", 1, start, open_end)
    matches = spark.createDataFrame([match, match, golden], SCHEMAS["krup_matches"])
    assert idp.multi_identity(insured, contracts, matches, dt.date(2025, 1, 1)).collect()[0].volume == 1
    single = spark.createDataFrame([match, golden], SCHEMAS["krup_matches"])
    assert idp.multi_identity(insured, contracts, single, dt.date(2025, 1, 1)).collect()[0].volume == 0


def test_identity_changes_match_the_difference_of_two_bridges(spark, sf_dir, duck):
    previous = dt.date(2024, 12, 31)
    got = idp.identity_changes_job(spark, sf_dir, AS_OF, previous)
    assert {r.change for r in got.collect()} == {"added", "removed"}
    assert_same_rows(got, duck, idp.identity_changes_sql(AS_OF, previous))


def test_identity_changes_on_built_rows(spark):
    D = dt.date
    end = D(9999, 12, 31)
    rows = [
        # person 1 keeps KPEP1, loses KPEP2 (its golden row ends), gains KPEP3 (its row starts)
        ("RC-CTR", "1", "T1", D(2020, 1, 1), end, "S1"),
        ("PERS", "KPEP1", "T1", D(2020, 1, 1), end, "S1"),
        ("PERS", "KPEP2", "T1", D(2020, 1, 1), D(2025, 1, 9), "S1"),
        ("PERS", "KPEP3", "T1", D(2025, 1, 10), end, "S1"),
        # person 2 appears: its contract-side row starts on the day
        ("RC-CTR", "2", "T2", D(2025, 1, 10), end, "S1"),
        ("PERS", "KPEP4", "T2", D(2020, 1, 1), end, "S1"),
        # a row that is not a golden id changes nothing
        ("PERS", "OTHER", "T2", D(2025, 1, 10), end, "S1"),
    ]
    matches = spark.createDataFrame(
        rows, "source_system string, id_source string, target_record string, datdebvld date, datfinvld date, compagny_code string"
    )
    got = sorted(tuple(r) for r in idp.identity_changes(matches, D(2025, 1, 10)).collect())
    assert got == [("1", "KPEP2", "removed"), ("1", "KPEP3", "added"), ("2", "KPEP4", "added")]
