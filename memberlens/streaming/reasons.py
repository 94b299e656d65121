"""Effective cancellations with their reason, where acts and contract versions arrive apart.

The act, its annulment and the contract version that gives the reason come from
two feeds, in any order and with any delay. Both feeds are cut into small facts:
an act took place, an act was annulled, a contract has a reason of some date.
The stream keeps one state per fact, so a contract with very many acts is spread
over many keys, and acts meet their reasons when the result is read. A later
annulment thus removes its act, and a later version replaces the reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from memberlens.plans.operations import ACT_TYPE, CANCELLATION_ACT, NO_REASON, VALID
from memberlens.settings import TableSettings
from memberlens.sources.tables import SCHEMAS
from memberlens.streaming.updates import read_updates, start_updates

TABLE = "cancellation_facts"
FACT_KEYS = ["num_ctr_indiv", "num_ope_niv_0", "motif_resiliation"]
FACTS = (
    "num_ctr_indiv long, num_ope_niv_0 long, motif_resiliation string, "
    "act struct<date_cre: timestamp, code_soc_appart: string>, annulled boolean, dated date, undated boolean"
)


def _merged(facts: DataFrame) -> DataFrame:
    return facts.groupBy(*FACT_KEYS).agg(*[F.max(c).alias(c) for c in ("act", "annulled", "dated", "undated")])


def cancellation_facts(ops: DataFrame, versions: DataFrame) -> DataFrame:
    """One row per act (took place, annulled) and per reason of a contract (latest date, any without date)."""
    none = lambda kind: F.lit(None).cast(kind)
    act_type = "struct<date_cre: timestamp, code_soc_appart: string>"
    is_act = (F.col("etat_ope") == VALID) & (F.col("type_ope") == ACT_TYPE)
    own = F.struct(F.col("num_ope_niv_0").alias("op"), F.struct("date_cre", "code_soc_appart").cast(act_type).alias("act"), F.lit(False).alias("annulled"))
    annuls = F.struct(F.col("ope_ann").alias("op"), none(act_type).alias("act"), F.lit(True).alias("annulled"))
    told = F.array_compact(F.array(F.when(is_act, own), F.when(F.col("ope_ann").isNotNull(), annuls)))
    acts = ops.where(F.col("code_acte_gest") == CANCELLATION_ACT).select("num_ctr_indiv", F.explode(told).alias("told"))
    reasons = versions.where((F.col("ind_invalid") == "N") & (F.col("motif_resiliation") != NO_REASON))
    return _merged(
        acts.select(
            "num_ctr_indiv", F.col("told.op").alias("num_ope_niv_0"), none("string").alias("motif_resiliation"),
            "told.act", "told.annulled", none("date").alias("dated"), none("boolean").alias("undated"),
        ).union(
            reasons.select(
                "num_ctr_indiv", none("long"), "motif_resiliation", none(act_type), none("boolean"),
                "datapp", F.col("datapp").isNull(),
            )
        )
    )


def cancellations_with_reasons(facts: DataFrame) -> DataFrame:
    """One row per effective cancellation and reason of its contract's latest versions.

    Versions without a date count as latest too. A contract without any
    reason gives one row with NULL.
    """
    facts = _merged(facts)
    acts = facts.where("act IS NOT NULL AND NOT annulled").select("num_ope_niv_0", "num_ctr_indiv", "act.*")
    # A contract has at most as many rows here as there are reason codes.
    latest = F.max("dated").over(Window.partitionBy("num_ctr_indiv"))
    reasons = facts.where("motif_resiliation IS NOT NULL").withColumn("latest", latest).where("undated OR dated = latest")
    return acts.join(reasons.select("num_ctr_indiv", "motif_resiliation"), "num_ctr_indiv", "left").select(
        "num_ope_niv_0", "num_ctr_indiv", "code_soc_appart", "date_cre", "motif_resiliation"
    )


def start_reasons_stream(
    spark: SparkSession, operations: str, versions: str, settings: TableSettings | None = None, available_now: bool = True
) -> StreamingQuery:
    """Follow the files of two folders, one of operations and one of contract versions."""
    ops = spark.readStream.schema(SCHEMAS["src_operations"]).parquet(operations)
    contract_versions = spark.readStream.schema(SCHEMAS["src_contract_versions"]).parquet(versions)
    return start_updates(cancellation_facts(ops, contract_versions), settings or TableSettings(), TABLE, available_now)


def reasons_result(spark: SparkSession, settings: TableSettings | None = None) -> DataFrame:
    """Effective cancellations and their reasons, from all that has arrived."""
    return cancellations_with_reasons(read_updates(spark, settings or TableSettings(), TABLE, FACTS))


CANCELLATIONS_WITH_REASONS_SQL = """
WITH acts AS (
  SELECT DISTINCT num_ope_niv_0, num_ctr_indiv, code_soc_appart, date_cre FROM src_operations c
  WHERE code_acte_gest = 'ACRE' AND etat_ope = 'VA' AND type_ope = '1'
    AND NOT EXISTS (SELECT 1 FROM src_operations a
                    WHERE a.num_ctr_indiv = c.num_ctr_indiv AND a.code_acte_gest = c.code_acte_gest
                      AND a.ope_ann = c.num_ope_niv_0)
), reasoned AS (
  SELECT num_ctr_indiv, motif_resiliation, datapp, MAX(datapp) OVER (PARTITION BY num_ctr_indiv) AS latest
  FROM src_contract_versions WHERE ind_invalid = 'N' AND motif_resiliation <> '@'
), reasons AS (
  SELECT DISTINCT num_ctr_indiv, motif_resiliation FROM reasoned WHERE datapp IS NULL OR datapp = latest
)
SELECT num_ope_niv_0, num_ctr_indiv, code_soc_appart, date_cre, motif_resiliation
FROM acts LEFT JOIN reasons USING (num_ctr_indiv)
"""
