"""Persons registered twice in the lake and the contracts they hold.

About 3% of people are registered twice under another person number with the
same birth date and social-security number and names differing in case. An
identity group is one exact spelling of (usage name, first name, number, key,
birth date); its members are all persons equal to it ignoring the case of the
two names. Groups and members meet on an equi-join over the case-folded key,
so only spellings of the same identity are ever paired.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.functions.dates import valid_closed
from memberlens.operators.identity import CONTRACT_SYSTEM
from memberlens.operators.similar import within_edits
from memberlens.plans.validity import active_or_future_insured
from memberlens.settings import resolve_as_of
from memberlens.sources.tables import SourceTables

IDENTITY = ["nmusg", "pnusu", "noinsee", "clenoinsee", "datnai"]
GROUP_COLUMNS = ["nom_long", "prenom", "code_insee", "cle_insee", "date_naissance"]


FOLDED = ["_n", "_p", "noinsee", "clenoinsee", "datnai"]


def spellings_and_members(persons: DataFrame, as_of: dt.date) -> tuple[DataFrame, DataFrame]:
    """Distinct spellings and distinct persons valid at ``as_of``, both with the case-folded identity."""
    valid = persons.filter((F.col("idrefapl") == CONTRACT_SYSTEM) & valid_closed(as_of)).dropna(subset=IDENTITY)
    folded = [F.upper("nmusg").alias("_n"), F.upper("pnusu").alias("_p"), "noinsee", "clenoinsee", "datnai"]
    spellings = valid.select(*IDENTITY).distinct().select(*[F.col(a).alias(b) for a, b in zip(IDENTITY, GROUP_COLUMNS)], *folded)
    return spellings, valid.select("refsrcper", *folded).distinct()


def same_person_groups(persons: DataFrame, as_of: dt.date) -> DataFrame:
    """Distinct (group spelling, member person) pairs of contract-system persons valid at ``as_of``."""
    spellings, members = spellings_and_members(persons, as_of)
    return spellings.join(members, FOLDED).select(*GROUP_COLUMNS, "refsrcper").distinct()


def same_person_groups_job(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return same_person_groups(SourceTables(spark, source_dir)["lake_persons"], resolve_as_of(as_of))


SAME_PERSON_GROUPS_SQL = """
WITH p AS (
  SELECT * FROM lake_persons
  WHERE idrefapl = 'RC-CTR' AND datdebvld <= DATE '{as_of}' AND DATE '{as_of}' <= datfinvld
    AND nmusg IS NOT NULL AND pnusu IS NOT NULL AND noinsee IS NOT NULL AND clenoinsee IS NOT NULL
    AND datnai IS NOT NULL),
g AS (SELECT DISTINCT nmusg, pnusu, noinsee, clenoinsee, datnai FROM p)
SELECT DISTINCT g.nmusg AS nom_long, g.pnusu AS prenom, g.noinsee AS code_insee, g.clenoinsee AS cle_insee,
       g.datnai AS date_naissance, p.refsrcper
FROM g JOIN p ON UPPER(p.nmusg) = UPPER(g.nmusg) AND UPPER(p.pnusu) = UPPER(g.pnusu)
 AND p.noinsee = g.noinsee AND p.clenoinsee = g.clenoinsee AND p.datnai = g.datnai
"""


def group_contracts_held(persons: DataFrame, insured: DataFrame, as_of: dt.date, by_company: bool) -> DataFrame:
    """Distinct open-or-future main contracts per identity group (and company).

    Contracts are counted once per case-folded identity; its spellings are
    attached to the few identities that hold several.
    """
    spellings, members = spellings_and_members(persons, as_of)
    company = ["codsoc"] if by_company else []
    contracts = active_or_future_insured(insured, as_of).select("refsrcper", "refunqctr", *company).distinct()
    held = members.join(contracts, "refsrcper").select(*FOLDED, *company, "refunqctr").distinct()
    several = held.groupBy(*FOLDED, *company).agg(F.count(F.lit(1)).alias("nbr_contrats_ouverts")).filter("nbr_contrats_ouverts > 1")
    return spellings.join(several, FOLDED).select(*GROUP_COLUMNS, *company, "nbr_contrats_ouverts")


def duplicate_person_contracts(persons: DataFrame, insured: DataFrame, as_of: dt.date) -> DataFrame:
    """Identity groups per company holding more than one open or future main contract."""
    return group_contracts_held(persons, insured, as_of, by_company=True)


def duplicate_person_contracts_count(persons: DataFrame, insured: DataFrame, as_of: dt.date) -> DataFrame:
    """Number of identity groups (company ignored) holding more than one such contract."""
    return group_contracts_held(persons, insured, as_of, by_company=False).agg(F.count(F.lit(1)).alias("volume"))


def duplicate_person_contracts_job(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return duplicate_person_contracts(t["lake_persons"], t["lake_insured"], resolve_as_of(as_of))


def duplicate_person_contracts_count_job(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return duplicate_person_contracts_count(t["lake_persons"], t["lake_insured"], resolve_as_of(as_of))


_HELD = """
WITH grp AS ({groups}),
c AS (
  SELECT refsrcper, refunqctr, codsoc FROM lake_insured
  WHERE datdebvld <= DATE '{as_of}' AND DATE '{as_of}' <= datfinvld AND codtypas = 'ASSPRI' AND etaas = 'VA'
    AND ((dateffprrah <= DATE '{as_of}' AND DATE '{as_of}' <= COALESCE(dateffderrad, DATE '2999-12-31'))
         OR (dateffderrad IS NULL AND dateffprrah > DATE '{as_of}')))
""".replace("{groups}", SAME_PERSON_GROUPS_SQL)

DUPLICATE_PERSON_CONTRACTS_SQL = _HELD + """
SELECT nom_long, prenom, code_insee, cle_insee, date_naissance, c.codsoc,
       COUNT(DISTINCT c.refunqctr) AS nbr_contrats_ouverts
FROM grp JOIN c ON c.refsrcper = grp.refsrcper
GROUP BY 1, 2, 3, 4, 5, 6 HAVING COUNT(DISTINCT c.refunqctr) > 1
"""

DUPLICATE_PERSON_CONTRACTS_COUNT_SQL = _HELD + """
SELECT COUNT(*) AS volume FROM (
  SELECT nom_long, prenom, code_insee, cle_insee, date_naissance
  FROM grp JOIN c ON c.refsrcper = grp.refsrcper
  GROUP BY 1, 2, 3, 4, 5 HAVING COUNT(DISTINCT c.refunqctr) > 1) x
"""


# ---------------------------------------------------------------- double_registrations

MAX_EDITS = 2  # letters by which the names of one person may differ


def double_registrations(lake_persons: DataFrame, as_of: dt.date) -> DataFrame:
    """Pairs of persons with one birth date whose names differ by at most two letters: probably registered twice.

    Names are compared as birth name and first name, trimmed and ignoring
    case. ``distance`` is the fewest edits between any of their names. Equal
    names are found once for all who bear them, and persons are only paired
    for the result.
    """
    name = F.lower(F.concat(F.trim("nmnai"), F.lit(" "), F.trim("pnusu")))
    valid = lake_persons.filter((F.col("idrefapl") == CONTRACT_SYSTEM) & valid_closed(as_of) & F.col("datnai").isNotNull())
    bearers = valid.select("refsrcper", "datnai", name.alias("name")).where("name IS NOT NULL").distinct()
    shared = bearers.groupBy("datnai", "name").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    alike = within_edits(bearers, "datnai", "name", MAX_EDITS).union(
        shared.select("datnai", "name", "name", F.lit(0).alias("distance"))
    )
    # Both hold every person, in files far smaller than their rows: too many to broadcast.
    one = bearers.select("datnai", F.col("name").alias("a"), F.col("refsrcper").alias("one")).hint("merge")
    other = bearers.select("datnai", F.col("name").alias("b"), F.col("refsrcper").alias("other")).hint("merge")
    pairs = alike.join(one, ["datnai", "a"]).join(other, ["datnai", "b"])
    # Of equal names each pair of bearers would come twice.
    pairs = pairs.where((F.col("one") < F.col("other")) | ((F.col("one") > F.col("other")) & (F.col("distance") > 0)))
    return pairs.groupBy(
        F.least("one", "other").alias("refsrcper_a"), F.greatest("one", "other").alias("refsrcper_b"), "datnai"
    ).agg(F.min("distance").alias("distance"))


def double_registrations_job(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return double_registrations(SourceTables(spark, source_dir)["lake_persons"], resolve_as_of(as_of))
