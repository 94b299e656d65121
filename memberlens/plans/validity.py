"""Rows valid at a date, latest versions, and history checks.

The tables keep technical versions (``datdebvld``..``datfinvld``) and business
periods. Three validity rules exist and stay apart: closed ranges, half-open
ranges (end day excluded) and ranges whose NULL end is open.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from memberlens.functions.dates import FAR_2999, lit_date, valid_closed, valid_half_open, valid_open_end
from memberlens.operators.temporal import asc_nulls_last, desc_nulls_first, top_per_key
from memberlens.settings import resolve_as_of
from memberlens.sources.tables import SourceTables

MAIN_INSURED = "ASSPRI"  # insured type of the contract holder in the lake
ACTIVE = "VA"  # valid / active state code


# ---------------------------------------------------------------- valid_at_*


def valid_at_closed(insured: DataFrame, as_of: dt.date) -> DataFrame:
    """Lake insured rows whose technical range holds ``as_of``, both bounds included."""
    return insured.filter(valid_closed(as_of))


def valid_at_closed_job(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return valid_at_closed(SourceTables(spark, source_dir)["lake_insured"], resolve_as_of(as_of))


VALID_AT_CLOSED_SQL = """
SELECT * FROM lake_insured WHERE datdebvld <= DATE '{as_of}' AND DATE '{as_of}' <= datfinvld
"""


def valid_at_half_open(contracts: DataFrame, as_of: dt.date) -> DataFrame:
    """Individual contract versions valid at ``as_of``, the end day excluded."""
    return contracts.filter(valid_half_open(as_of))


def valid_at_half_open_job(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return valid_at_half_open(SourceTables(spark, source_dir)["lake_contracts"], resolve_as_of(as_of))


VALID_AT_HALF_OPEN_SQL = """
SELECT * FROM lake_contracts WHERE datdebvld <= DATE '{as_of}' AND DATE '{as_of}' < datfinvld
"""


def valid_at_open_end(contacts: DataFrame, as_of: dt.date) -> DataFrame:
    """Contact rows in effect at ``as_of``; a NULL end of effect means still open."""
    return contacts.filter(valid_open_end(as_of, "date_deb_effet", "date_fin_effet"))


def valid_at_open_end_job(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return valid_at_open_end(SourceTables(spark, source_dir)["src_contacts"], resolve_as_of(as_of))


VALID_AT_OPEN_END_SQL = """
SELECT * FROM src_contacts
WHERE date_deb_effet <= DATE '{as_of}' AND (date_fin_effet IS NULL OR DATE '{as_of}' <= date_fin_effet)
"""


# ---------------------------------------------------------------- latest versions


def latest_main_insured(insured: DataFrame) -> DataFrame:
    """Current main-insured row (rank 1) per (site, contract) of the source system.

    First by ``num_ope_niv_2`` descending with NULL first, then
    ``num_ope_niv_1`` ascending.
    """
    ranked = [*desc_nulls_first(F.col("num_ope_niv_2")), *asc_nulls_last(F.col("num_ope_niv_1"))]
    return top_per_key(insured.filter(F.col("rang") == 1), ["site", "num_ctr_indiv"], ranked)


def not_removed(as_of: dt.date):
    """Removal date NULL (never removed) or on/after ``as_of``."""
    return F.col("date_dern_radiation").isNull() | (F.col("date_dern_radiation") >= lit_date(as_of))


def latest_insured_version(insured: DataFrame, as_of: dt.date) -> DataFrame:
    """Current main-insured row per site and contract, kept when not removed before ``as_of``."""
    return latest_main_insured(insured).filter(not_removed(as_of))


def latest_insured_version_job(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return latest_insured_version(SourceTables(spark, source_dir)["src_insured"], resolve_as_of(as_of))


LATEST_INSURED_VERSION_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY site, num_ctr_indiv
                               ORDER BY num_ope_niv_2 DESC NULLS FIRST, num_ope_niv_1 ASC) AS rn
  FROM src_insured WHERE rang = 1)
WHERE rn = 1 AND (date_dern_radiation IS NULL OR date_dern_radiation >= DATE '{as_of}')
"""


def latest_contract_versions_with_ties(versions: DataFrame) -> DataFrame:
    """Valid versions carrying their contract's greatest load time; ties all kept."""
    valid = versions.filter(F.col("ind_invalid") == "N")
    top = valid.groupBy("num_ctr_indiv").agg(F.max("date_maj_dwh").alias("_top"))
    return (
        valid.join(top, "num_ctr_indiv")
        .filter(F.col("date_maj_dwh") == F.col("_top"))
        .select(*versions.columns)
    )


def latest_contract_versions_with_ties_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return latest_contract_versions_with_ties(SourceTables(spark, source_dir)["src_contract_versions"])


LATEST_CONTRACT_VERSIONS_WITH_TIES_SQL = """
SELECT * EXCLUDE (top) FROM (
  SELECT *, MAX(date_maj_dwh) OVER (PARTITION BY num_ctr_indiv) AS top
  FROM src_contract_versions WHERE ind_invalid = 'N')
WHERE date_maj_dwh = top
"""


def current_source_contracts(versions: DataFrame, keys: tuple[str, ...] = ("site", "num_ctr_indiv")) -> DataFrame:
    """The version with the highest ``num_ope_niv_1`` per ``keys`` among current ones."""
    current = versions.filter(F.col("date_invalid_dwh").isNull())
    return top_per_key(current, list(keys), [F.col("num_ope_niv_1")])


# ---------------------------------------------------------------- active_or_future_insured


def active_or_future_insured(insured: DataFrame, as_of: dt.date) -> DataFrame:
    """Main insured rows open at ``as_of`` ('active') or starting later with no end ('future')."""
    d = lit_date(as_of)
    start, end = F.col("dateffprrah"), F.col("dateffderrad")
    active = (start <= d) & (d <= F.coalesce(end, lit_date(FAR_2999)))
    future = end.isNull() & (start > d)
    rows = insured.filter(
        valid_closed(as_of) & (F.col("codtypas") == MAIN_INSURED) & (F.col("etaas") == ACTIVE) & (active | future)
    )
    return rows.select(
        "refunqctr", "refsrcper", "codsoc", "dateffprrah", "dateffderrad",
        F.when(active, F.lit("active")).otherwise(F.lit("future")).alias("state"),
    )


def active_or_future_insured_job(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return active_or_future_insured(SourceTables(spark, source_dir)["lake_insured"], resolve_as_of(as_of))


ACTIVE_OR_FUTURE_INSURED_SQL = """
SELECT refunqctr, refsrcper, codsoc, dateffprrah, dateffderrad,
       CASE WHEN dateffprrah <= DATE '{as_of}' AND DATE '{as_of}' <= COALESCE(dateffderrad, DATE '2999-12-31')
            THEN 'active' ELSE 'future' END AS state
FROM lake_insured
WHERE datdebvld <= DATE '{as_of}' AND DATE '{as_of}' <= datfinvld AND codtypas = 'ASSPRI' AND etaas = 'VA'
  AND ((dateffprrah <= DATE '{as_of}' AND DATE '{as_of}' <= COALESCE(dateffderrad, DATE '2999-12-31'))
       OR (dateffderrad IS NULL AND dateffprrah > DATE '{as_of}'))
"""


# ---------------------------------------------------------------- membership_by_month

SPAN_FIRST_MONTH = dt.date(2018, 1, 1)  # first month reported
SPAN_LAST_MONTH = dt.date(2026, 12, 1)  # last month reported


def _month_index(d) -> F.Column:
    return F.year(d) * 12 + F.month(d) - 1


def membership_by_month(insured: DataFrame, first: dt.date = SPAN_FIRST_MONTH, last: dt.date = SPAN_LAST_MONTH) -> DataFrame:
    """Distinct active main insured per company at every month end ``first``..``last``.

    Each row is turned into the range of month ends it covers; a person's
    ranges per company are merged into disjoint islands, which become +1/-1
    events; a running sum over the (small) company x month table gives the
    count. Rows are never copied once per month, so the work stays
    proportional to the rows, not rows x months.
    """
    lo = F.greatest("datdebvld", "dateffprrah")
    hi = F.least("datfinvld", F.coalesce("dateffderrad", F.col("datfinvld")))
    first_i, last_i = first.year * 12 + first.month - 1, last.year * 12 + last.month - 1
    rows = insured.filter((F.col("codtypas") == MAIN_INSURED) & (F.col("etaas") == ACTIVE))
    ranges = (
        rows.select("codsoc", "refsrcper", lo.alias("lo"), hi.alias("hi"))
        .filter(F.col("lo") <= F.col("hi"))
        .select(
            "codsoc", "refsrcper",
            F.greatest(_month_index(F.col("lo")), F.lit(first_i)).alias("m0"),
            F.least(
                F.when(F.last_day("hi") == F.col("hi"), _month_index(F.col("hi"))).otherwise(_month_index(F.col("hi")) - 1),
                F.lit(last_i),
            ).alias("m1"),
        )
        .filter(F.col("m0") <= F.col("m1"))
        .distinct()
    )
    w = Window.partitionBy("codsoc", "refsrcper").orderBy("m0", "m1").rowsBetween(Window.unboundedPreceding, -1)
    islands = (
        ranges.withColumn("_reach", F.max("m1").over(w))
        .withColumn("_new", F.when(F.col("_reach").isNull() | (F.col("m0") > F.col("_reach")), 1).otherwise(0))
        .withColumn("_island", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("codsoc", "refsrcper", "_island")
        .agg(F.min("m0").alias("m0"), F.max("m1").alias("m1"))
    )
    events = islands.select("codsoc", F.col("m0").alias("m"), F.lit(1).alias("d")).unionByName(
        islands.select("codsoc", (F.col("m1") + 1).alias("m"), F.lit(-1).alias("d"))
    )
    per_month = events.groupBy("codsoc", "m").agg(F.sum("d").alias("d"))
    running = Window.partitionBy("codsoc").orderBy("m")
    steps = (
        per_month.withColumn("members", F.sum("d").over(running.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_next", F.lead("m").over(running))
        .filter((F.col("members") > 0) & (F.col("m") <= last_i))
    )
    months = steps.select(
        "codsoc", "members",
        F.explode(F.sequence(F.col("m"), F.least(F.coalesce(F.col("_next"), F.lit(last_i + 1)), F.lit(last_i + 1)) - 1)).alias("m"),
    )
    month_end = F.last_day(F.make_date((F.col("m") / 12).cast("int"), (F.col("m") % 12 + 1).cast("int"), F.lit(1)))
    return months.select(month_end.alias("month_end"), "codsoc", F.col("members").cast("long").alias("members"))


def membership_by_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return membership_by_month(SourceTables(spark, source_dir)["lake_insured"])


MEMBERSHIP_BY_MONTH_SQL = """
WITH months AS (
  SELECT CAST(last_day(CAST(m AS DATE)) AS DATE) AS d
  FROM generate_series(TIMESTAMP '2018-01-01', TIMESTAMP '2026-12-01', INTERVAL 1 MONTH) t(m)
)
SELECT months.d AS month_end, i.codsoc, COUNT(DISTINCT i.refsrcper) AS members
FROM lake_insured i JOIN months
  ON i.datdebvld <= months.d AND months.d <= i.datfinvld
 AND i.dateffprrah <= months.d AND (i.dateffderrad IS NULL OR months.d <= i.dateffderrad)
WHERE i.codtypas = 'ASSPRI' AND i.etaas = 'VA'
GROUP BY 1, 2
"""


# ---------------------------------------------------------------- validity_overlaps


def validity_overlaps(contracts: DataFrame) -> DataFrame:
    """Contracts whose technical versions share a day, with the earliest shared day.

    Identical ranges are first collapsed with their number of copies (a
    combinable count, so a contract with very many rows leaves each map task
    as its distinct ranges). A proper range repeated shares its own start
    day; otherwise, with ranges ordered by start, a range overlaps an earlier
    one exactly when it starts on or before the latest end seen so far, and
    that start is then a shared day. Ranges that are empty share nothing.
    """
    ranges = contracts.groupBy("refunqctr", "datdebvld", "datfinvld").agg(F.count(F.lit(1)).alias("copies"))
    # A running frame (all earlier ranges) is evaluated as rows stream past in
    # order; no frame holds a whole contract's ranges in memory.
    w = Window.partitionBy("refunqctr").orderBy("datdebvld", "datfinvld").rowsBetween(Window.unboundedPreceding, -1)
    proper = F.col("datdebvld") <= F.col("datfinvld")
    ranked = ranges.select(
        "refunqctr", "datdebvld", "copies", proper.alias("_proper"),
        F.max(F.when(proper, F.col("datfinvld"))).over(w).alias("_reach"),
    )
    overlaps = F.col("_proper") & ((F.col("copies") > 1) | (F.col("datdebvld") <= F.col("_reach")))
    return (
        ranked.groupBy("refunqctr")
        .agg(F.sum("copies").alias("versions"), F.min(F.when(overlaps, F.col("datdebvld"))).alias("first_overlap"))
        .filter(F.col("first_overlap").isNotNull())
    )


def validity_overlaps_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return validity_overlaps(SourceTables(spark, source_dir)["lake_contracts"])


VALIDITY_OVERLAPS_SQL = """
WITH r AS (SELECT refunqctr, datdebvld, datfinvld, ROW_NUMBER() OVER () AS rid FROM lake_contracts),
pairs AS (
  SELECT a.refunqctr, MIN(GREATEST(a.datdebvld, b.datdebvld)) AS first_overlap
  FROM r a JOIN r b ON a.refunqctr = b.refunqctr AND a.rid < b.rid
   AND GREATEST(a.datdebvld, b.datdebvld) <= LEAST(a.datfinvld, b.datfinvld)
  GROUP BY a.refunqctr)
SELECT p.refunqctr, (SELECT COUNT(*) FROM lake_contracts c WHERE c.refunqctr = p.refunqctr) AS versions,
       p.first_overlap
FROM pairs p
"""


# ---------------------------------------------------------------- cross_system_status_mismatch


def cross_system_status_mismatch(contracts: DataFrame, versions: DataFrame, as_of: dt.date) -> DataFrame:
    """Contracts whose lake state at ``as_of`` differs from the source system's current state."""
    lake = (
        contracts.filter(valid_closed(as_of) & (F.col("indinv") == "N"))
        .select("refunqctr", F.col("codsttctr").alias("lake_state"))
        .distinct()
    )
    source = current_source_contracts(versions, ("num_ctr_indiv",)).select(
        "num_ctr_indiv", F.col("etat_contrat").alias("source_state"), F.col("num_ctr_indiv").cast("string").alias("_k")
    )
    return (
        lake.join(source, lake["refunqctr"] == source["_k"])
        .filter(F.col("lake_state") != F.col("source_state"))
        .select("num_ctr_indiv", "lake_state", "source_state")
    )


def cross_system_status_mismatch_job(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return cross_system_status_mismatch(t["lake_contracts"], t["src_contract_versions"], resolve_as_of(as_of))


CROSS_SYSTEM_STATUS_MISMATCH_SQL = """
WITH lake AS (
  SELECT DISTINCT refunqctr, codsttctr AS lake_state FROM lake_contracts
  WHERE datdebvld <= DATE '{as_of}' AND DATE '{as_of}' <= datfinvld AND indinv = 'N'),
src AS (
  SELECT num_ctr_indiv, etat_contrat AS source_state FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY num_ctr_indiv ORDER BY num_ope_niv_1 DESC) AS rn
    FROM src_contract_versions WHERE date_invalid_dwh IS NULL) WHERE rn = 1)
SELECT s.num_ctr_indiv, l.lake_state, s.source_state
FROM lake l JOIN src s ON l.refunqctr = CAST(s.num_ctr_indiv AS VARCHAR)
WHERE l.lake_state <> s.source_state
"""


# ---------------------------------------------------------------- group_contract_headcount


def group_contract_headcount(insured: DataFrame, contracts: DataFrame, groups: DataFrame, as_of: dt.date) -> DataFrame:
    """Members and contracts per employer group contract at ``as_of``, with its offer.

    A few employers hold most members, so the distinct counts run as two
    aggregation levels keyed by (employer, person) and (employer, contract):
    the first level spreads a big employer over all partitions.
    """
    main = insured.filter((F.col("codtypas") == MAIN_INSURED) & valid_closed(as_of)).select(
        "refunqctr", "idrefapl", "codsoc", "refsrcper"
    ).distinct()
    live = contracts.filter(valid_closed(as_of) & (F.col("codsttctr") == ACTIVE)).select(
        "refunqctr", "idrefapl", "codsoc", "noctrclt"
    ).distinct()
    joined = main.join(live, ["refunqctr", "idrefapl", "codsoc"])
    members = joined.select("noctrclt", "refsrcper").distinct().groupBy("noctrclt").agg(F.count(F.lit(1)).alias("members"))
    held = joined.select("noctrclt", "refunqctr").distinct().groupBy("noctrclt").agg(F.count(F.lit(1)).alias("contracts"))
    offers = (
        groups.filter(valid_closed(as_of))
        .groupBy("noctrclt")
        .agg(F.when(F.countDistinct("codofrorg") == 1, F.min("codofrorg")).alias("codofrorg"))
    )
    return (
        members.join(held, "noctrclt")
        .join(offers, "noctrclt", "left")
        .select("noctrclt", "codofrorg", "members", "contracts")
    )


def group_contract_headcount_job(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return group_contract_headcount(t["lake_insured"], t["lake_contracts"], t["group_contracts"], resolve_as_of(as_of))


GROUP_CONTRACT_HEADCOUNT_SQL = """
WITH j AS (
  SELECT c.noctrclt, i.refsrcper, i.refunqctr
  FROM lake_insured i JOIN lake_contracts c
    ON i.refunqctr = c.refunqctr AND i.idrefapl = c.idrefapl AND i.codsoc = c.codsoc
  WHERE i.codtypas = 'ASSPRI' AND i.datdebvld <= DATE '{as_of}' AND DATE '{as_of}' <= i.datfinvld
    AND c.datdebvld <= DATE '{as_of}' AND DATE '{as_of}' <= c.datfinvld AND c.codsttctr = 'VA'),
o AS (
  SELECT noctrclt, CASE WHEN COUNT(DISTINCT codofrorg) = 1 THEN MIN(codofrorg) END AS codofrorg
  FROM group_contracts WHERE datdebvld <= DATE '{as_of}' AND DATE '{as_of}' <= datfinvld GROUP BY noctrclt)
SELECT j.noctrclt, o.codofrorg, COUNT(DISTINCT j.refsrcper) AS members, COUNT(DISTINCT j.refunqctr) AS contracts
FROM j LEFT JOIN o ON o.noctrclt = j.noctrclt
GROUP BY j.noctrclt, o.codofrorg
"""
