"""Person-group and enrolment reports against their SQL statement."""

import pytest
from pyspark.sql import functions as F

from memberlens.plans import enrolment as e
from memberlens.plans import persons as p
from tests.conftest import AS_OF, assert_same_rows

DATED = [
    (p.same_person_groups_job, p.SAME_PERSON_GROUPS_SQL),
    (p.duplicate_person_contracts_job, p.DUPLICATE_PERSON_CONTRACTS_SQL),
    (p.duplicate_person_contracts_count_job, p.DUPLICATE_PERSON_CONTRACTS_COUNT_SQL),
]
UNDATED = [
    (e.surrogate_lookup_job, e.SURROGATE_LOOKUP_SQL),
    (e.file_name_fields_job, e.FILE_NAME_FIELDS_SQL),
    (e.names_from_mail_job, e.NAMES_FROM_MAIL_SQL),
    (e.enrolment_rejects_by_reason_job, e.ENROLMENT_REJECTS_BY_REASON_SQL),
]


@pytest.mark.parametrize("job,sql", DATED, ids=lambda x: getattr(x, "__name__", "sql"))
def test_dated_query_matches_sql(spark, sf_dir, duck, job, sql):
    assert_same_rows(job(spark, sf_dir, AS_OF), duck, sql.format(as_of=AS_OF.isoformat()))


@pytest.mark.parametrize("job,sql", UNDATED, ids=lambda x: getattr(x, "__name__", "sql"))
def test_query_matches_sql(spark, sf_dir, duck, job, sql):
    assert_same_rows(job(spark, sf_dir), duck, sql)


def test_ingest_keeps_good_rows_and_quarantines_the_rest(spark, sf_dir, duck):
    from memberlens.settings import TableSettings
    from memberlens.sources.storage import read_current

    good = e.enrolment_files_ingest_job(spark, sf_dir)
    assert_same_rows(good, duck, e.ENROLMENT_FILES_ACCEPTED_SQL)
    bad = read_current(spark, TableSettings(), "enrolment_files_quarantine")
    total = duck.sql("SELECT COUNT(*) FROM enrolment_files").fetchall()[0][0]
    assert good.count() + bad.count() == total
    assert bad.filter(F.col("reason").isNull()).count() == 0


def test_request_snapshot_keeps_one_request_per_person_and_site(spark, sf_dir, duck):
    snap = e.enrolment_request_snapshot_job(spark, sf_dir, AS_OF)
    keys = snap.select("idkpep", "siret", "stt_preaff").distinct()
    assert_same_rows(keys, duck, e.ENROLMENT_REQUEST_KEYS_SQL)
    # a pair repeats only when several live group contracts share its contract number
    per_pair = snap.groupBy("idkpep", "siret").agg(F.countDistinct("noctracld").alias("n"))
    assert per_pair.filter("n > 1").count() == 0


def test_names_from_mail_edge_cases(spark):
    # made-up mails for the test
    rows = [("jean-luc.o'neil@example.org",), ("single@example.org",), ("trail.@x",), ("no-at-sign",)]
    out = {r.mail: (r.first_name, r.last_name) for r in e.names_from_mail(spark.createDataFrame(rows, "mail string")).collect()}
    assert out["jean-luc.o'neil@example.org"] == ("Jean Luc", "O'Neil")
    assert out["single@example.org"] == ("Single", None)
    assert out["trail.@x"] == ("Trail", "")
    assert out["no-at-sign"] == ("No At Sign", None)


def test_file_name_fields_short_names(spark):
    rows = [("AO_GRP_PAF_E1_MEN_20240102030405.csv",), ("SHORT.csv",), ("ABCDEFGHIJKLMNOPQRS",)]
    out = {r.nmfic: r for r in e.file_name_fields(spark.createDataFrame(rows, "nmfic string")).collect()}
    full = out["AO_GRP_PAF_E1_MEN_20240102030405.csv"]
    assert (full.ao_fichier, full.grpemp_paf, full.dat_dde_aff, full.hrdt_dde_aff) == (
        "AO", "AO_GRP_PAF_E1_MEN", "20240102", "20240102030405")
    assert out["SHORT.csv"].dat_dde_aff == "" and out["SHORT.csv"].hrdt_dde_aff == "SHORT"
    assert out["ABCDEFGHIJKLMNOPQRS"].dat_dde_aff == "BCDEFGHI"
