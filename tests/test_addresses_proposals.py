"""Graded agreement of addresses and proposed golden ids."""

import datetime as dt
import math

import pytest

from memberlens.plans import contacts, proposals
from memberlens.sources.tables import SCHEMAS
from tests.conftest import AS_OF, assert_same_rows
from tests.test_affiliation import _matches

D = dt.date
END = D(9999, 12, 31)
TS = dt.datetime(2024, 1, 1)


def test_proposals_match_sql(spark, sf_dir, duck):
    found = proposals.golden_id_proposals_job(spark, sf_dir, AS_OF)
    assert found.count() > 0
    assert_same_rows(found, duck, proposals.GOLDEN_ID_PROPOSALS_SQL.format(as_of=AS_OF.isoformat()))


def test_agreement_on_made_up_addresses(spark):
    """Addresses labelled by hand: variants of one street score above 0.4, real moves far below."""
    cases = [
        (1, "12", "R DE LA PAIX BAT B", 12, "rue de la Paix", True),
        (2, "12", "RUE de la paix,", 12, "Rue de la Paix", True),
        (3, "3", "AV DES TILLEULS", 3, "avenue des Tilleuls", True),
        (4, "8", "RUE DU PORT", 17, "rue de la Gare", False),
        (5, None, None, None, None, False),
        (6, "4", "rue Haute", 4, "rue Haute", True),
        (7, "21", "RUE DES LILAS", 5, "allée de la Mare", False),
    ]
    addresses = [
        (n, n, "EXP", "ADSO", number, street, "75000", "PARIS", None, "M01", D(2020, 1, 1), None, TS)
        for n, number, street, *_ in cases
    ]
    entry = lambda number, street: ("CO", "FR", number, street, "75000", "PARIS", D(2020, 1, 1), None, TS, D(2020, 1, 1), END)
    golden = [
        (f"KPEP{n}", n, 1, None, "N", "P", D(1980, 1, 1), D(2020, 1, 1), END, [], [entry(number, street)] + [entry(9, "x")] * (n == 6))
        for n, _, _, number, street, _ in cases
    ]
    found = contacts.address_agreement(
        spark.createDataFrame(golden, SCHEMAS["golden_persons"]),
        _matches(spark, [(str(n), f"KPEP{n}", f"T{n}") for n, *_ in cases]),
        contacts.contract_addresses(spark.createDataFrame(addresses, SCHEMAS["src_addresses"])),
        AS_OF,
    )
    scores = {r.num_personne: r.score for r in found.collect()}
    assert {n: score > 0.4 for n, score in scores.items()} == {n: alike for n, *_, alike in cases}
    assert scores[4] < 0.2 and scores[7] == 0
    assert scores[2] == scores[6] == 1 and scores[5] == 0
    # Only "rue" is shared; the argument is the number of contract-side addresses that hold a word.
    weight = lambda n: math.log(1 + 7 / (n + 1))
    assert scores[4] == pytest.approx(weight(4) / (weight(4) + 3 * weight(1) + 2 * weight(0) + weight(2) + weight(2)))


def test_scores_of_a_folder_lie_between_0_and_1(spark, sf_dir):
    scores = [r.score for r in contacts.address_agreement_job(spark, sf_dir, AS_OF).collect()]
    assert scores and 0 <= min(scores) < 0.5 < max(scores) <= 1
    assert contacts.mismatch_address_job(spark, sf_dir, AS_OF).first().volume > 0
