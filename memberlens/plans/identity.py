"""Identity reports: golden ids reached by contract-side persons and the gaps.

A contract-side person reaches a golden person through identity matching
(``krup_matches``) or, failing that, a direct link (``krup_links``). These
reports list the pairs, and count persons with several golden ids, persons
never matched, and open contracts whose holder has no golden id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.functions.dates import SUBSCRIPTION_EPOCH, created_between, is_current_version, lit_date, valid_closed
from memberlens.functions.text import as_number, ascii_digits_only
from memberlens.operators import identity as ident
from memberlens.operators.exclusion import anti_match
from memberlens.operators.graph import components
from memberlens.plans.operations import valid_subscriptions
from memberlens.plans.validity import current_source_contracts, latest_main_insured, not_removed
from memberlens.settings import resolve_as_of
from memberlens.sources.storage import stored
from memberlens.sources.tables import SourceTables

ACTIVE = "VA"
ENDED_STATES = ["RE", "RA"]  # cancelled / removed states of contracts and insured rows


# ---------------------------------------------------------------- identity_bridge


def identity_bridge_job(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Contract-side id, golden id and company sharing an identity cluster at ``as_of``."""
    return ident.identity_bridge(SourceTables(spark, source_dir)["krup_matches"], resolve_as_of(as_of))


IDENTITY_BRIDGE_SQL = """
SELECT DISTINCT a.id_source AS ai_id, g.id_source AS golden_id, TRIM(g.compagny_code) AS company
FROM krup_matches a JOIN krup_matches g ON a.target_record = g.target_record
WHERE a.source_system = 'RC-CTR' AND a.datdebvld <= DATE '{as_of}' AND DATE '{as_of}' <= a.datfinvld
  AND g.source_system = 'PERS' AND g.id_source LIKE 'KPEP%'
  AND g.datdebvld <= DATE '{as_of}' AND DATE '{as_of}' <= g.datfinvld
"""


# ---------------------------------------------------------------- golden_ids_per_person


def golden_ids_per_person(bridge: DataFrame) -> DataFrame:
    """Sorted distinct golden ids per contract-side person, and how many."""
    return (
        bridge.select("ai_id", "golden_id")
        .distinct()
        .groupBy("ai_id")
        .agg(F.sort_array(F.collect_list("golden_id")).alias("golden_ids"), F.count(F.lit(1)).alias("n"))
    )


def golden_ids_per_person_job(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return golden_ids_per_person(ident.identity_bridge(SourceTables(spark, source_dir)["krup_matches"], resolve_as_of(as_of)))


GOLDEN_IDS_PER_PERSON_SQL = """
SELECT ai_id, list_sort(list(DISTINCT golden_id)) AS golden_ids, COUNT(DISTINCT golden_id) AS n
FROM ({bridge}) b GROUP BY ai_id
""".replace("{bridge}", IDENTITY_BRIDGE_SQL)


# ---------------------------------------------------------------- golden_id_or_link


def insured_golden_ids(insured: DataFrame, matches: DataFrame, links: DataFrame, as_of: dt.date) -> DataFrame:
    """Golden id of each (person, company) of lake insured rows valid at ``as_of``."""
    persons = insured.filter(valid_closed(as_of)).select("refsrcper", "codsoc").distinct()
    return ident.golden_id_or_link(persons, ident.cluster_golden_ids(matches, as_of), links)


def golden_id_or_link_job(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return insured_golden_ids(t["lake_insured"], t["krup_matches"], t["krup_links"], resolve_as_of(as_of))


# Golden id of each cluster of a contract-side person, NULL for clusters without one.
CLUSTER_IDS_SQL = """
SELECT DISTINCT a.id_source AS ai_id, g.id_source AS golden_id
FROM krup_matches a
LEFT JOIN krup_matches g ON a.target_record = g.target_record
  AND g.source_system = 'PERS' AND g.id_source LIKE 'KPEP%'
  AND g.datdebvld <= DATE '{as_of}' AND DATE '{as_of}' <= g.datfinvld
WHERE a.source_system = 'RC-CTR' AND a.datdebvld <= DATE '{as_of}' AND DATE '{as_of}' <= a.datfinvld
"""

GOLDEN_ID_OR_LINK_SQL = """
WITH p AS (
  SELECT DISTINCT refsrcper, codsoc FROM lake_insured
  WHERE datdebvld <= DATE '{as_of}' AND DATE '{as_of}' <= datfinvld),
c AS ({clusters})
SELECT p.refsrcper, p.codsoc, COALESCE(c.golden_id, l.idesrc2) AS idkpep,
       MIN(CASE WHEN c.golden_id IS NOT NULL THEN 'bridge' WHEN l.idesrc2 IS NOT NULL THEN 'link' END) AS source
FROM p LEFT JOIN c ON c.ai_id = p.refsrcper
LEFT JOIN krup_links l ON c.golden_id IS NULL AND l.idesrc1 = p.refsrcper AND l.codsoc = p.codsoc
  AND l.syssrc1 = 'RC-CTR' AND l.syssrc2 = 'PERS'
GROUP BY 1, 2, 3
""".replace("{clusters}", CLUSTER_IDS_SQL)


# ---------------------------------------------------------------- identity_clusters


def identity_clusters(matches: DataFrame, links: DataFrame, as_of: dt.date) -> DataFrame:
    """Every identity (system, id) with the cluster of all that matches and links tie to it, over any number of steps.

    Match rows valid at ``as_of`` tie an identity to its ``target_record``, and
    identities of one record to each other; each link row ties the two
    identities it names. Records are nodes of the graph like identities, so a
    record shared by many makes a star, never pairs. ``cluster_id`` is the
    smallest ``system:id`` of the cluster, ``n_ids`` counts its identities and
    ``n_golden`` those that are golden ids.
    """
    # NUL appears in no system name, so it can't make two identities look alike.
    node = lambda system, id_: F.concat(system, F.lit("\0"), id_)
    matched = matches.filter(valid_closed(as_of)).select(
        F.col("source_system").alias("system"), F.col("id_source").alias("id"), "target_record"
    ).distinct()
    ends = links.select(
        F.struct(F.col("syssrc1").alias("system"), F.col("idesrc1").alias("id")).alias("first"),
        F.struct(F.col("syssrc2").alias("system"), F.col("idesrc2").alias("id")).alias("second"),
    )
    identities = (
        matched.select("system", "id").union(ends.select(F.explode(F.array("first", "second")).alias("end")).select("end.*"))
        .where("system IS NOT NULL AND id IS NOT NULL")
        .distinct()
    )
    tied = matched.select(node("system", "id").alias("a"), node(F.lit(""), "target_record").alias("b")).union(
        ends.select(node("first.system", "first.id"), node("second.system", "second.id"))
    )
    placed = identities.withColumn("node", node("system", "id")).join(components(tied), "node", "left")
    placed = stored(placed.select("system", "id", F.coalesce("component", "node").alias("component")), "placed-identities")
    clusters = placed.groupBy("component").agg(
        F.min(F.concat("system", F.lit(":"), "id")).alias("cluster_id"),
        F.count(F.lit(1)).alias("n_ids"),
        F.count_if((F.col("system") == ident.GOLDEN_SYSTEM) & F.col("id").startswith(ident.GOLDEN_PREFIX)).alias("n_golden"),
    )
    return placed.join(clusters, "component").select("system", "id", "cluster_id", "n_ids", "n_golden")


def identity_clusters_job(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return identity_clusters(t["krup_matches"], t["krup_links"], resolve_as_of(as_of))


# ---------------------------------------------------------------- match_id_validation


def match_id_validation(matches: DataFrame) -> DataFrame:
    """Contract-side match rows whose source id is not all ASCII digits, counted."""
    bad = matches.filter(
        (F.col("source_system") == ident.CONTRACT_SYSTEM) & ~F.coalesce(ascii_digits_only("id_source"), F.lit(False))
    )
    return bad.groupBy("id_source", "target_record", "compagny_code").agg(F.count(F.lit(1)).alias("rows"))


def match_id_validation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return match_id_validation(SourceTables(spark, source_dir)["krup_matches"])


MATCH_ID_VALIDATION_SQL = """
SELECT id_source, target_record, compagny_code, COUNT(*) AS rows
FROM krup_matches
WHERE source_system = 'RC-CTR' AND NOT regexp_full_match(id_source, '[0-9]+')
GROUP BY 1, 2, 3
"""


# ---------------------------------------------------------------- multi_identity


def active_main_lake_insured(insured: DataFrame, as_of: dt.date) -> DataFrame:
    """Current main insured rows of the contract system not removed before ``as_of``."""
    return insured.filter(
        (F.col("rgas") == 1)
        & (F.col("etaas") == ACTIVE)
        & is_current_version()
        & (F.col("idrefapl") == ident.CONTRACT_SYSTEM)
        & (F.col("dateffderrad").isNull() | (F.col("dateffderrad") >= lit_date(as_of)))
    )


def active_lake_contracts(contracts: DataFrame) -> DataFrame:
    return contracts.filter(
        (F.col("codsttctr") == ACTIVE) & is_current_version() & (F.col("idrefapl") == ident.CONTRACT_SYSTEM)
    )


def identity_rows_per_contract(
    insured: DataFrame, contracts: DataFrame, matches: DataFrame, as_of: dt.date, per_contract: DataFrame | None = None
) -> DataFrame:
    """Joined-row count ``n`` per (person, contract) of the multi-identity reports.

    The joins are insured x contract x contract-side match x golden match,
    repeated input rows included. Each input is first collapsed to its key
    with a row count, and the counts are multiplied along the joins, so the
    result is exact while no join ever materialises the fan-out.
    ``per_contract`` optionally adds one more factor (``noctr1dv``, ``w``).
    """
    i = active_main_lake_insured(insured, as_of).groupBy("refsrcper", "refunqctr").agg(F.count(F.lit(1)).alias("ci"))
    c = (
        active_lake_contracts(contracts)
        .groupBy("noctr1dv", F.trim("codsoc").alias("company"))
        .agg(F.count(F.lit(1)).alias("cc"))
    )
    r = ident.contract_side_rows(matches).groupBy("id_source", "target_record").agg(F.count(F.lit(1)).alias("cr"))
    g = (
        ident.golden_side_rows(matches)
        .groupBy("target_record", F.trim("compagny_code").alias("company"))
        .agg(F.count(F.lit(1)).alias("cg"))
    )
    rg = (
        r.join(g, "target_record")
        .groupBy(F.col("id_source").alias("refsrcper"), "company")
        .agg(F.sum(F.col("cr") * F.col("cg")).alias("crg"))
    )
    ic = i.join(c, i["refunqctr"] == c["noctr1dv"]).select(
        "refsrcper", "noctr1dv", "company", (F.col("ci") * F.col("cc")).alias("w")
    )
    if per_contract is not None:
        ic = ic.join(per_contract.withColumnRenamed("w", "w2"), "noctr1dv").select(
            "refsrcper", "noctr1dv", "company", (F.col("w") * F.col("w2")).alias("w")
        )
    return (
        ic.join(rg, ["refsrcper", "company"])
        .groupBy("refsrcper", "noctr1dv")
        .agg(F.sum(F.col("w") * F.col("crg")).alias("n"))
    )


def _persons_with_several(n: DataFrame) -> DataFrame:
    return n.filter(F.col("n") >= 2).select("refsrcper").distinct().agg(F.count(F.lit(1)).alias("volume"))


def multi_identity(insured: DataFrame, contracts: DataFrame, matches: DataFrame, as_of: dt.date) -> DataFrame:
    """Persons reaching a contract through two or more identity rows (one row)."""
    return _persons_with_several(identity_rows_per_contract(insured, contracts, matches, as_of))


def multi_identity_job(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return multi_identity(t["lake_insured"], t["lake_contracts"], t["krup_matches"], resolve_as_of(as_of))


def multi_identity_since(
    insured: DataFrame, contracts: DataFrame, matches: DataFrame, ops: DataFrame, as_of: dt.date
) -> DataFrame:
    """As :func:`multi_identity`, each row multiplied by the contract's subscriptions since 2024."""
    subs = (
        valid_subscriptions(ops)
        .filter(created_between("date_cre", SUBSCRIPTION_EPOCH))
        .groupBy(F.col("num_ctr_indiv").cast("string").alias("noctr1dv"))
        .agg(F.count(F.lit(1)).alias("w"))
    )
    return _persons_with_several(identity_rows_per_contract(insured, contracts, matches, as_of, subs))


def multi_identity_since_job(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return multi_identity_since(
        t["lake_insured"], t["lake_contracts"], t["krup_matches"], t["src_operations"], resolve_as_of(as_of)
    )


_MULTI_IDENTITY_JOIN = """
FROM lake_insured i
JOIN lake_contracts c ON i.refunqctr = c.noctr1dv
JOIN krup_matches a ON a.id_source = i.refsrcper
JOIN krup_matches g ON g.target_record = a.target_record AND TRIM(g.compagny_code) = TRIM(c.codsoc)
{extra_join}
WHERE i.rgas = 1 AND i.etaas = 'VA' AND i.datfinvld = DATE '9999-12-31' AND i.idrefapl = 'RC-CTR'
  AND (i.dateffderrad IS NULL OR i.dateffderrad >= DATE '{as_of}')
  AND c.codsttctr = 'VA' AND c.datfinvld = DATE '9999-12-31' AND c.idrefapl = 'RC-CTR'
  AND a.source_system = 'RC-CTR' AND a.datfinvld = DATE '9999-12-31'
  AND g.source_system = 'PERS' AND g.id_source LIKE 'KPEP%' AND g.datfinvld = DATE '9999-12-31'
"""

MULTI_IDENTITY_SQL = (
    "SELECT COUNT(DISTINCT refsrcper) AS volume FROM (SELECT i.refsrcper, c.noctr1dv, COUNT(*) AS n"
    + _MULTI_IDENTITY_JOIN.replace("{extra_join}", "")
    + " GROUP BY 1, 2) x WHERE n >= 2"
)

MULTI_IDENTITY_SINCE_SQL = (
    "SELECT COUNT(DISTINCT refsrcper) AS volume FROM (SELECT i.refsrcper, c.noctr1dv, COUNT(*) AS n"
    + _MULTI_IDENTITY_JOIN.replace(
        "{extra_join}",
        "JOIN src_operations o ON CAST(o.num_ctr_indiv AS VARCHAR) = c.noctr1dv"
        " AND o.code_acte_gest IN ('ACSO', 'AC21') AND o.etat_ope = 'VA'"
        " AND CAST(timezone('UTC', o.date_cre) AS DATE) >= DATE '2024-01-01'",
    )
    + " GROUP BY 1, 2) x WHERE n >= 2"
)


# ---------------------------------------------------------------- unmatched_active


def unmatched_active_persons(insured: DataFrame, versions: DataFrame, matches: DataFrame) -> DataFrame:
    """Source-system insured persons never matched, never cancelled and never removed.

    Each exclusion is a left anti-join against a de-duplicated key list.
    Contract-side match ids are compared as numbers; ids that are not all
    digits match nobody. Persons and ids are joined as DECIMAL(38,0) so a long
    digit string can never overflow into a false match.
    """
    ended_contracts = versions.filter(F.col("etat_contrat").isin(ENDED_STATES)).select("num_ctr_indiv")
    ended_persons = insured.filter(F.col("code_etat").isin(ENDED_STATES)).select("num_personne")
    matched = (
        matches.filter(F.col("source_system") == ident.CONTRACT_SYSTEM)
        .select(as_number("id_source").alias("_num"))
        .filter(F.col("_num").isNotNull())
        .distinct()
    )
    candidates = anti_match(insured.select("num_personne", "num_ctr_indiv"), ended_contracts, ["num_ctr_indiv"])
    persons = anti_match(candidates.select("num_personne").distinct(), ended_persons, ["num_personne"])
    return persons.join(
        matched, persons["num_personne"].cast("decimal(38,0)") == matched["_num"], "left_anti"
    ).select("num_personne")


def unmatched_active_list_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source-system insured never matched to an identity and never cancelled or removed."""
    t = SourceTables(spark, source_dir)
    return unmatched_active_persons(t["src_insured"], t["src_contract_versions"], t["krup_matches"])


def unmatched_active_count_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return unmatched_active_list_job(spark, source_dir).agg(F.count(F.lit(1)).alias("volume"))


UNMATCHED_ACTIVE_LIST_SQL = """
SELECT DISTINCT i.num_personne
FROM src_insured i
WHERE i.num_ctr_indiv NOT IN (SELECT num_ctr_indiv FROM src_contract_versions WHERE etat_contrat IN ('RE', 'RA'))
  AND i.num_personne NOT IN (SELECT num_personne FROM src_insured WHERE code_etat IN ('RE', 'RA'))
  AND CAST(i.num_personne AS DECIMAL(38, 0)) NOT IN (
      SELECT CAST(id_source AS DECIMAL(38, 0)) FROM krup_matches
      WHERE source_system = 'RC-CTR' AND regexp_full_match(id_source, '[0-9]+') AND length(id_source) <= 38)
"""

UNMATCHED_ACTIVE_COUNT_SQL = f"SELECT COUNT(*) AS volume FROM ({UNMATCHED_ACTIVE_LIST_SQL}) x"


# ---------------------------------------------------------------- open_without_golden_id


def open_without_golden_id(
    insured: DataFrame, versions: DataFrame, ops: DataFrame, matches: DataFrame, as_of: dt.date
) -> DataFrame:
    """Joined (insured x subscription x contract) rows whose holder has no current bridge.

    The three inputs are joined on the contract only; each is reduced to a row
    count per contract first and the counts multiplied, which gives the same
    number as counting the joined rows.
    """
    holders = latest_main_insured(insured).filter(not_removed(as_of))
    bridged = ident.bridged_ids(matches)
    unbridged = holders.join(bridged, holders["num_personne"].cast("string") == bridged["ai_id"], "left_anti")
    per = [
        unbridged.groupBy("num_ctr_indiv").agg(F.count(F.lit(1)).alias("a")),
        valid_subscriptions(ops)
        .filter(created_between("date_cre", SUBSCRIPTION_EPOCH))
        .groupBy("num_ctr_indiv")
        .agg(F.count(F.lit(1)).alias("b")),
        current_source_contracts(versions).groupBy("num_ctr_indiv").agg(F.count(F.lit(1)).alias("c")),
    ]
    joined = per[0].join(per[1], "num_ctr_indiv").join(per[2], "num_ctr_indiv")
    return joined.agg(F.coalesce(F.sum(F.col("a") * F.col("b") * F.col("c")), F.lit(0)).cast("long").alias("volume"))


def open_without_golden_id_job(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return open_without_golden_id(
        t["src_insured"], t["src_contract_versions"], t["src_operations"], t["krup_matches"], resolve_as_of(as_of)
    )


OPEN_WITHOUT_GOLDEN_ID_SQL = """
WITH ins AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY site, num_ctr_indiv, rang
                                 ORDER BY num_ope_niv_2 DESC NULLS FIRST, num_ope_niv_1 ASC) AS rn
    FROM src_insured WHERE rang = 1) x
  WHERE rn = 1 AND COALESCE(date_dern_radiation, DATE '2099-12-31') >= DATE '{as_of}'),
subs AS (
  SELECT num_ctr_indiv FROM src_operations
  WHERE code_acte_gest IN ('ACSO', 'AC21') AND etat_ope = 'VA' AND CAST(timezone('UTC', date_cre) AS DATE) >= DATE '2024-01-01'),
ctr AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY site, num_ctr_indiv ORDER BY num_ope_niv_1 DESC) AS rn
    FROM src_contract_versions WHERE date_invalid_dwh IS NULL) x WHERE rn = 1),
bridge AS (
  SELECT DISTINCT a.id_source FROM krup_matches a JOIN krup_matches g ON a.target_record = g.target_record
  WHERE a.source_system = 'RC-CTR' AND a.datfinvld = DATE '9999-12-31'
    AND g.source_system = 'PERS' AND g.id_source LIKE 'KPEP%' AND g.datfinvld = DATE '9999-12-31')
SELECT COUNT(*) AS volume
FROM ins JOIN subs ON subs.num_ctr_indiv = ins.num_ctr_indiv JOIN ctr ON ctr.num_ctr_indiv = ins.num_ctr_indiv
WHERE CAST(ins.num_personne AS VARCHAR) NOT IN (SELECT id_source FROM bridge)
"""


# ---------------------------------------------------------------- identity_changes


def identity_changes(matches: DataFrame, as_of: dt.date, previous: dt.date | None = None) -> DataFrame:
    """Pairs (contract-side id, golden id) of the identity bridge that appeared or vanished since ``previous``.

    ``previous`` defaults to the day before ``as_of``, the daily run. A pair
    is 'added' when it holds at ``as_of`` and not at ``previous``, 'removed'
    the other way round. Both dates are read in one pass: every match row
    carries a flag per date, the self-join on ``target_record`` runs once,
    and a pair holds at a date when some joined pair of rows is valid then.
    """
    previous = previous or as_of - dt.timedelta(days=1)

    def flags(df: DataFrame, id_name: str) -> DataFrame:
        return df.groupBy(F.col("id_source").alias(id_name), "target_record").agg(
            F.max(F.coalesce(valid_closed(as_of), F.lit(False))).alias(f"{id_name}_now"),
            F.max(F.coalesce(valid_closed(previous), F.lit(False))).alias(f"{id_name}_before"),
        )

    ai = flags(matches.filter(F.col("source_system") == ident.CONTRACT_SYSTEM), "ai_id")
    golden = flags(
        matches.filter((F.col("source_system") == ident.GOLDEN_SYSTEM) & F.col("id_source").startswith(ident.GOLDEN_PREFIX)),
        "golden_id",
    )
    pairs = ai.join(golden, "target_record").groupBy("ai_id", "golden_id").agg(
        F.max(F.col("ai_id_now") & F.col("golden_id_now")).alias("now"),
        F.max(F.col("ai_id_before") & F.col("golden_id_before")).alias("before"),
    )
    return pairs.filter(F.col("now") != F.col("before")).select(
        "ai_id", "golden_id", F.when(F.col("now"), F.lit("added")).otherwise(F.lit("removed")).alias("change")
    )


def identity_changes_job(spark: SparkSession, source_dir: str, as_of=None, previous=None) -> DataFrame:
    as_of = resolve_as_of(as_of)
    return identity_changes(
        SourceTables(spark, source_dir)["krup_matches"], as_of, resolve_as_of(previous) if previous else None
    )


def identity_changes_sql(as_of: dt.date, previous: dt.date | None = None) -> str:
    """The same changes as the difference of the two dates' bridges."""
    previous = previous or as_of - dt.timedelta(days=1)
    now = IDENTITY_BRIDGE_SQL.format(as_of=as_of.isoformat())
    before = IDENTITY_BRIDGE_SQL.format(as_of=previous.isoformat())
    return f"""
WITH n AS (SELECT DISTINCT ai_id, golden_id FROM ({now}) x),
b AS (SELECT DISTINCT ai_id, golden_id FROM ({before}) y)
SELECT ai_id, golden_id, 'added' AS change FROM (SELECT * FROM n EXCEPT SELECT * FROM b) p
UNION ALL
SELECT ai_id, golden_id, 'removed' AS change FROM (SELECT * FROM b EXCEPT SELECT * FROM n) q
"""
