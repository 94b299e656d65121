"""Subscription and cancellation reports over the source system's operations.

An operation (``src_operations``) is a management act on an individual
contract: ``ACSO``/``AC21`` subscribe, ``ACRE`` cancels, ``ACMO`` amends. An
operation is void when another row of the same contract and act code names it
in ``ope_ann``. Each report is a DataFrame function of the input tables and the
reporting date, followed by a ``*_job(spark, source_dir, as_of=None)`` that
reads the tables and runs it. ``*_SQL`` constants state the same result in
plain SQL over the raw tables (``{as_of}`` is the reporting date); the tests
run them with DuckDB and compare.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.functions.dates import SUBSCRIPTION_EPOCH, created_between, utc_date
from memberlens.operators.exclusion import drop_annulled
from memberlens.settings import resolve_as_of
from memberlens.sources.tables import SourceTables

SUBSCRIPTION_ACTS = ["ACSO", "AC21"]  # act codes that subscribe a contract
CANCELLATION_ACT = "ACRE"  # act code that cancels a contract
VALID = "VA"  # valid operation state
ACT_TYPE = "1"  # operation type of acts (cancellations, annulments)
NO_REASON = "@"  # cancellation reason code meaning "none"


def valid_subscriptions(ops: DataFrame) -> DataFrame:
    return ops.filter(F.col("code_acte_gest").isin(SUBSCRIPTION_ACTS) & (F.col("etat_ope") == VALID))


def valid_cancellations(ops: DataFrame) -> DataFrame:
    return ops.filter(
        (F.col("code_acte_gest") == CANCELLATION_ACT) & (F.col("etat_ope") == VALID) & (F.col("type_ope") == ACT_TYPE)
    )


def cancellation_acts(ops: DataFrame) -> DataFrame:
    """Distinct valid cancellation acts (contract, act code, operation id, creation time, company).

    Repeated copies of an operation collapse here, map-side, before any
    join: a massively repeated act becomes one row instead of a hot key.
    """
    return valid_cancellations(ops).select(
        "num_ctr_indiv", "code_acte_gest", "num_ope_niv_0", "date_cre", "code_soc_appart"
    ).distinct()


def effective_cancellations(ops: DataFrame) -> DataFrame:
    """Distinct valid cancellation acts that no operation annuls."""
    return drop_annulled(cancellation_acts(ops), ops)


# ---------------------------------------------------------------- new_subscriptions


def new_subscriptions(ops: DataFrame, as_of: dt.date) -> DataFrame:
    """Distinct contracts with a valid subscription created 2024-01-01..as_of (one row)."""
    subs = valid_subscriptions(ops).filter(created_between("date_cre", SUBSCRIPTION_EPOCH, as_of))
    return subs.agg(F.countDistinct("num_ctr_indiv").alias("volume"))


def new_subscriptions_job(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return new_subscriptions(SourceTables(spark, source_dir)["src_operations"], resolve_as_of(as_of))


NEW_SUBSCRIPTIONS_SQL = """
SELECT COUNT(DISTINCT num_ctr_indiv) AS volume
FROM src_operations
WHERE code_acte_gest IN ('ACSO', 'AC21') AND etat_ope = 'VA'
  AND CAST(timezone('UTC', date_cre) AS DATE) BETWEEN DATE '2024-01-01' AND DATE '{as_of}'
"""


# ---------------------------------------------------------------- new_subscriptions_by_day


def new_subscriptions_by_day(ops: DataFrame, as_of: dt.date) -> DataFrame:
    """Per day of creation 2024-01-01..as_of: distinct contracts subscribed that day."""
    subs = valid_subscriptions(ops).filter(created_between("date_cre", SUBSCRIPTION_EPOCH, as_of))
    return subs.groupBy(utc_date("date_cre").alias("day")).agg(F.countDistinct("num_ctr_indiv").alias("volume"))


def new_subscriptions_by_day_job(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return new_subscriptions_by_day(SourceTables(spark, source_dir)["src_operations"], resolve_as_of(as_of))


NEW_SUBSCRIPTIONS_BY_DAY_SQL = """
SELECT CAST(timezone('UTC', date_cre) AS DATE) AS day, COUNT(DISTINCT num_ctr_indiv) AS volume
FROM src_operations
WHERE code_acte_gest IN ('ACSO', 'AC21') AND etat_ope = 'VA'
  AND CAST(timezone('UTC', date_cre) AS DATE) BETWEEN DATE '2024-01-01' AND DATE '{as_of}'
GROUP BY 1
"""


# ---------------------------------------------------------------- cancelled_in_cohort


def cancelled_in_cohort(ops: DataFrame, as_of: dt.date) -> DataFrame:
    """Contracts subscribed and effectively cancelled, both 2024-01-01..as_of (one row)."""
    in_range = created_between("date_cre", SUBSCRIPTION_EPOCH, as_of)
    cohort = valid_subscriptions(ops).filter(in_range).select("num_ctr_indiv").distinct()
    cancelled = drop_annulled(cancellation_acts(ops).filter(in_range), ops).select("num_ctr_indiv").distinct()
    return cancelled.join(cohort, "num_ctr_indiv", "left_semi").agg(F.count(F.lit(1)).alias("volume"))


def cancelled_in_cohort_job(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return cancelled_in_cohort(SourceTables(spark, source_dir)["src_operations"], resolve_as_of(as_of))


CANCELLED_IN_COHORT_SQL = """
SELECT COUNT(DISTINCT c.num_ctr_indiv) AS volume
FROM src_operations c
WHERE c.code_acte_gest = 'ACRE' AND c.etat_ope = 'VA' AND c.type_ope = '1'
  AND CAST(timezone('UTC', c.date_cre) AS DATE) BETWEEN DATE '2024-01-01' AND DATE '{as_of}'
  AND NOT EXISTS (SELECT 1 FROM src_operations a
                  WHERE a.num_ctr_indiv = c.num_ctr_indiv AND a.code_acte_gest = c.code_acte_gest
                    AND a.ope_ann = c.num_ope_niv_0)
  AND c.num_ctr_indiv IN (SELECT num_ctr_indiv FROM src_operations
                          WHERE code_acte_gest IN ('ACSO', 'AC21') AND etat_ope = 'VA'
                            AND CAST(timezone('UTC', date_cre) AS DATE) BETWEEN DATE '2024-01-01' AND DATE '{as_of}')
"""


# ---------------------------------------------------------------- cancellations_by_reason


def cancellation_reasons(versions: DataFrame) -> DataFrame:
    """Distinct (contract, reason) of the contract's latest reasoned versions.

    Versions kept: not invalidated, with a real reason (not NULL, not '@');
    among them those with the contract's greatest ``datapp`` or a NULL one.
    """
    reasoned = versions.filter(
        (F.col("ind_invalid") == "N")
        & F.col("motif_resiliation").isNotNull()
        & (F.col("motif_resiliation") != NO_REASON)
    ).select("num_ctr_indiv", "motif_resiliation", "datapp")
    latest = reasoned.groupBy("num_ctr_indiv").agg(F.max("datapp").alias("_top"))
    return (
        reasoned.join(latest, "num_ctr_indiv")
        .filter((F.col("datapp") == F.col("_top")) | F.col("datapp").isNull())
        .select("num_ctr_indiv", "motif_resiliation")
        .distinct()
    )


def cancellations_by_reason(ops: DataFrame, versions: DataFrame, as_of: dt.date) -> DataFrame:
    """Contracts effectively cancelled from Jan 1 of as_of's year to as_of, by company and reason."""
    year_start = dt.date(as_of.year, 1, 1)
    cancelled = (
        drop_annulled(cancellation_acts(ops).filter(created_between("date_cre", year_start, as_of)), ops)
        .select("code_soc_appart", "num_ctr_indiv")
        .distinct()
    )
    reasons = cancellation_reasons(versions)
    paired = cancelled.join(reasons, "num_ctr_indiv", "left").distinct()
    return (
        paired.groupBy("code_soc_appart", "motif_resiliation")
        .agg(F.count(F.lit(1)).alias("volume"))
        .orderBy(F.asc_nulls_last("motif_resiliation"), "code_soc_appart")
    )


def cancellations_by_reason_job(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return cancellations_by_reason(t["src_operations"], t["src_contract_versions"], resolve_as_of(as_of))


CANCELLATIONS_BY_REASON_SQL = """
WITH res AS (
  SELECT DISTINCT c.code_soc_appart, c.num_ctr_indiv
  FROM src_operations c
  WHERE c.code_acte_gest = 'ACRE' AND c.etat_ope = 'VA' AND c.type_ope = '1'
    AND CAST(timezone('UTC', c.date_cre) AS DATE) BETWEEN make_date(year(DATE '{as_of}'), 1, 1) AND DATE '{as_of}'
    AND NOT EXISTS (SELECT 1 FROM src_operations a
                    WHERE a.num_ctr_indiv = c.num_ctr_indiv AND a.code_acte_gest = c.code_acte_gest
                      AND a.ope_ann = c.num_ope_niv_0)
), v AS (
  SELECT num_ctr_indiv, motif_resiliation, datapp,
         MAX(datapp) OVER (PARTITION BY num_ctr_indiv) AS top
  FROM src_contract_versions
  WHERE ind_invalid = 'N' AND motif_resiliation IS NOT NULL AND motif_resiliation <> '@'
), reasons AS (
  SELECT DISTINCT num_ctr_indiv, motif_resiliation FROM v WHERE datapp = top OR datapp IS NULL
)
SELECT code_soc_appart, motif_resiliation, COUNT(*) AS volume
FROM (SELECT DISTINCT r.code_soc_appart, r.num_ctr_indiv, m.motif_resiliation
      FROM res r LEFT JOIN reasons m ON m.num_ctr_indiv = r.num_ctr_indiv) x
GROUP BY code_soc_appart, motif_resiliation
"""


# ---------------------------------------------------------------- cancellations_by_month


def cancellations_by_month(ops: DataFrame) -> DataFrame:
    """Per month of creation and company: distinct contracts with an effective cancellation."""
    month = F.trunc(utc_date("date_cre"), "month").alias("month")
    return (
        effective_cancellations(ops)
        .groupBy(month, "code_soc_appart")
        .agg(F.countDistinct("num_ctr_indiv").alias("volume"))
    )


def cancellations_by_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return cancellations_by_month(SourceTables(spark, source_dir)["src_operations"])


CANCELLATIONS_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', CAST(timezone('UTC', c.date_cre) AS DATE)) AS DATE) AS month, c.code_soc_appart,
       COUNT(DISTINCT c.num_ctr_indiv) AS volume
FROM src_operations c
WHERE c.code_acte_gest = 'ACRE' AND c.etat_ope = 'VA' AND c.type_ope = '1'
  AND NOT EXISTS (SELECT 1 FROM src_operations a
                  WHERE a.num_ctr_indiv = c.num_ctr_indiv AND a.code_acte_gest = c.code_acte_gest
                    AND a.ope_ann = c.num_ope_niv_0)
GROUP BY 1, 2
"""


# ---------------------------------------------------------------- effective_operations


def effective_operations(ops: DataFrame) -> DataFrame:
    """Every operation no other operation annuls, once per operation id.

    Rows sharing an operation id are copies, so one row per id is kept before
    the anti-join against the (de-duplicated) annulment keys.
    """
    return drop_annulled(ops.dropDuplicates(["num_ope_niv_0"]), ops)


def effective_operations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return effective_operations(SourceTables(spark, source_dir)["src_operations"])


EFFECTIVE_OPERATIONS_SQL = """
SELECT DISTINCT o.*
FROM src_operations o
WHERE NOT EXISTS (SELECT 1 FROM src_operations a
                  WHERE a.num_ctr_indiv = o.num_ctr_indiv AND a.code_acte_gest = o.code_acte_gest
                    AND a.ope_ann = o.num_ope_niv_0)
"""


# ---------------------------------------------------------------- operation_duplicates


def operation_duplicates(ops: DataFrame) -> DataFrame:
    """Operation ids present on more than one row, with their contract and copy count."""
    return (
        ops.groupBy("num_ope_niv_0")
        .agg(F.min("num_ctr_indiv").alias("num_ctr_indiv"), F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


def operation_duplicates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return operation_duplicates(SourceTables(spark, source_dir)["src_operations"])


OPERATION_DUPLICATES_SQL = """
SELECT num_ope_niv_0, MIN(num_ctr_indiv) AS num_ctr_indiv, COUNT(*) AS copies
FROM src_operations GROUP BY num_ope_niv_0 HAVING COUNT(*) > 1
"""


# ---------------------------------------------------------------- orphan_operations


def orphan_operations(ops: DataFrame, versions: DataFrame, insured: DataFrame) -> DataFrame:
    """Contracts with operations but no contract version and no insured row.

    Operations are summarised per contract first (aggregates that combine
    map-side), so the anti-join sees one row per contract however many
    operations a contract has.
    """
    known = versions.select("num_ctr_indiv").union(insured.select("num_ctr_indiv")).distinct()
    per_contract = ops.groupBy("num_ctr_indiv").agg(
        F.countDistinct("num_ope_niv_0").alias("operations"),
        F.min("date_cre").alias("first_cre"),
        F.max("date_cre").alias("last_cre"),
    )
    return per_contract.join(known, "num_ctr_indiv", "left_anti")


def orphan_operations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return orphan_operations(t["src_operations"], t["src_contract_versions"], t["src_insured"])


ORPHAN_OPERATIONS_SQL = """
SELECT num_ctr_indiv, COUNT(DISTINCT num_ope_niv_0) AS operations,
       MIN(date_cre) AS first_cre, MAX(date_cre) AS last_cre
FROM src_operations
WHERE num_ctr_indiv NOT IN (SELECT num_ctr_indiv FROM src_contract_versions)
  AND num_ctr_indiv NOT IN (SELECT num_ctr_indiv FROM src_insured)
GROUP BY num_ctr_indiv
"""


# ---------------------------------------------------------------- subscription_cohorts


def subscription_cohorts(ops: DataFrame, as_of: dt.date) -> DataFrame:
    """Monthly cohorts of contracts subscribed since 2024 and how many were cancelled since.

    A contract joins the cohort of the month (UTC) of its first valid
    subscription created from 2024-01-01 to ``as_of``. It counts as cancelled
    when an effective cancellation (valid act, not annulled) was created on
    or after that first subscription day, up to ``as_of``. Each side is first
    reduced to one row per contract (a combinable min or max, so a contract
    with very many operations leaves each map task as one row), and the
    cohort count runs over a handful of months.
    """
    in_range = created_between("date_cre", SUBSCRIPTION_EPOCH, as_of)
    first = (
        valid_subscriptions(ops).filter(in_range)
        .groupBy("num_ctr_indiv").agg(F.min(utc_date("date_cre")).alias("subscribed"))
    )
    last_cancel = (
        drop_annulled(cancellation_acts(ops).filter(in_range), ops)
        .groupBy("num_ctr_indiv").agg(F.max(utc_date("date_cre")).alias("cancelled_on"))
    )
    was_cancelled = F.col("cancelled_on") >= F.col("subscribed")
    return (
        first.join(last_cancel, "num_ctr_indiv", "left")
        .groupBy(F.trunc("subscribed", "month").alias("cohort"))
        .agg(F.count(F.lit(1)).alias("subscribed"), F.count(F.when(was_cancelled, F.lit(1))).alias("cancelled"))
        .withColumn("cancel_rate", F.col("cancelled") / F.col("subscribed"))
    )


def subscription_cohorts_job(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return subscription_cohorts(SourceTables(spark, source_dir)["src_operations"], resolve_as_of(as_of))


SUBSCRIPTION_COHORTS_SQL = """
WITH f AS (
  SELECT num_ctr_indiv, MIN(CAST(timezone('UTC', date_cre) AS DATE)) AS subscribed FROM src_operations
  WHERE code_acte_gest IN ('ACSO', 'AC21') AND etat_ope = 'VA'
    AND CAST(timezone('UTC', date_cre) AS DATE) BETWEEN DATE '2024-01-01' AND DATE '{as_of}'
  GROUP BY 1),
c AS (
  SELECT o.num_ctr_indiv, CAST(timezone('UTC', o.date_cre) AS DATE) AS cancelled_on FROM src_operations o
  WHERE o.code_acte_gest = 'ACRE' AND o.etat_ope = 'VA' AND o.type_ope = '1'
    AND CAST(timezone('UTC', o.date_cre) AS DATE) BETWEEN DATE '2024-01-01' AND DATE '{as_of}'
    AND NOT EXISTS (SELECT 1 FROM src_operations a
                    WHERE a.num_ctr_indiv = o.num_ctr_indiv AND a.code_acte_gest = o.code_acte_gest
                      AND a.ope_ann = o.num_ope_niv_0)),
k AS (
  SELECT f.num_ctr_indiv, f.subscribed,
         EXISTS (SELECT 1 FROM c WHERE c.num_ctr_indiv = f.num_ctr_indiv AND c.cancelled_on >= f.subscribed) AS cancelled
  FROM f)
SELECT CAST(DATE_TRUNC('month', subscribed) AS DATE) AS cohort, COUNT(*) AS subscribed,
       COUNT(*) FILTER (WHERE cancelled) AS cancelled,
       (COUNT(*) FILTER (WHERE cancelled)) / COUNT(*) AS cancel_rate
FROM k GROUP BY 1
"""
