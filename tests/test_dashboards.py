"""Sketch-based dashboard figures against the exact counts they estimate."""

from memberlens.plans import dashboards
from tests.conftest import duck_rows


def test_estimates_are_within_five_percent_and_keys_exact(spark, sf_dir, duck):
    got = {r.company: (r.lake_persons_est, r.src_persons_est) for r in dashboards.approx_persons_by_company_job(spark, sf_dir).collect()}
    want = {company: (lake, src) for company, lake, src in duck_rows(duck, dashboards.EXACT_PERSONS_BY_COMPANY_SQL)}
    assert set(got) == set(want)
    for company, exact in want.items():
        for estimate, count in zip(got[company], exact):
            assert abs(estimate - count) <= 0.05 * count, (company, estimate, count)
