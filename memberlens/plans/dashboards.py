"""Approximate figures for dashboards that refresh often.

Distinct counts are the costly part of a dashboard refresh: exact counts
shuffle every (key, value) pair. HyperLogLog sketches keep a fixed-size state
per key instead, combined map-side, at a bounded relative error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.sources.tables import SourceTables

# Relative standard deviation asked of the sketches. Spark turns 0.02 into
# 2^12 registers, a standard error of 1.04/sqrt(4096) = 1.6%, so 95% of the
# estimates fall within 3.3% of the exact count (5% is the tolerance). A
# smaller value quadruples the registers per halving and slows the merge.
SKETCH_RSD = 0.02


def approx_persons_by_company(
    lake_insured: DataFrame, src_insured: DataFrame, ops: DataFrame, rsd: float = SKETCH_RSD
) -> DataFrame:
    """Estimated distinct insured persons per company in each system.

    Lake: distinct ``refsrcper`` per ``codsoc``. Source: distinct
    ``num_personne`` of insured rows whose contract has an operation of the
    company. The company list itself is exact (full outer join of both sides);
    a company absent from one side estimates 0 there.
    """
    lake = lake_insured.groupBy(F.col("codsoc").alias("company")).agg(
        F.approx_count_distinct("refsrcper", rsd).alias("lake_persons_est")
    )
    companies = ops.select("num_ctr_indiv", "code_soc_appart").distinct()
    src = (
        src_insured.select("num_ctr_indiv", "num_personne")
        .join(companies, "num_ctr_indiv")
        .groupBy(F.col("code_soc_appart").alias("company"))
        .agg(F.approx_count_distinct("num_personne", rsd).alias("src_persons_est"))
    )
    return lake.join(src, "company", "full").select(
        "company",
        F.coalesce("lake_persons_est", F.lit(0)).cast("long").alias("lake_persons_est"),
        F.coalesce("src_persons_est", F.lit(0)).cast("long").alias("src_persons_est"),
    )


def approx_persons_by_company_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return approx_persons_by_company(t["lake_insured"], t["src_insured"], t["src_operations"])


# Exact counts the estimates approximate.
EXACT_PERSONS_BY_COMPANY_SQL = """
WITH l AS (SELECT codsoc AS company, COUNT(DISTINCT refsrcper) AS lake_persons FROM lake_insured GROUP BY 1),
s AS (SELECT o.code_soc_appart AS company, COUNT(DISTINCT i.num_personne) AS src_persons
      FROM src_insured i JOIN (SELECT DISTINCT num_ctr_indiv, code_soc_appart FROM src_operations) o
        ON o.num_ctr_indiv = i.num_ctr_indiv GROUP BY 1)
SELECT COALESCE(l.company, s.company) AS company, COALESCE(lake_persons, 0) AS lake_persons,
       COALESCE(src_persons, 0) AS src_persons
FROM l FULL JOIN s ON l.company = s.company
"""
