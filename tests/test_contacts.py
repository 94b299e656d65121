"""Contact reports against their SQL statement."""

import pytest

from memberlens.plans import contacts as c
from tests.conftest import AS_OF, assert_same_rows

DATED = [
    (c.normalised_main_mail_job, c.NORMALISED_MAIN_MAIL_SQL),
    (c.members_without_mail_job, c.MEMBERS_WITHOUT_MAIL_SQL),
    (c.mismatch_mail_job, c.MISMATCH_MAIL_SQL),
    (c.contact_quality_by_site_job, c.CONTACT_QUALITY_BY_SITE_SQL),
    (c.best_golden_address_job, c.BEST_GOLDEN_ADDRESS_SQL),
]


@pytest.mark.parametrize("job,sql", DATED, ids=lambda x: getattr(x, "__name__", "sql"))
def test_dated_query_matches_sql(spark, sf_dir, duck, job, sql):
    assert_same_rows(job(spark, sf_dir, AS_OF), duck, sql.format(as_of=AS_OF.isoformat()))


def test_normalised_town_matches_sql(spark, sf_dir, duck):
    assert_same_rows(c.normalised_town_job(spark, sf_dir), duck, c.NORMALISED_TOWN_SQL)


def test_town_variants_normalise_alike(spark):
    rows = [("Saint-Malo",), ("SAINT MALO CEDEX 2",), ("saint-malo 35",), (None,)]
    df = spark.createDataFrame(rows, "loc string")
    from memberlens.functions.text import normalise_town

    towns = [r[0] for r in df.select(normalise_town("loc")).collect()]
    assert towns[:3] == ["SAINT MALO", "SAINT MALO", "SAINT MALO"] and towns[3] is None
