"""Golden ids proposed to insured persons who have none, from the person register."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from memberlens.functions.dates import is_current_version, valid_closed
from memberlens.operators.identity import bridged_golden_ids
from memberlens.plans.identity import IDENTITY_BRIDGE_SQL
from memberlens.plans.snapshots import INSURED_SNAPSHOT_SQL, insured_snapshot_rows
from memberlens.settings import resolve_as_of
from memberlens.sources.tables import SourceTables


def _folded(name: str) -> Column:
    return F.lower(F.trim(name))


def golden_id_proposals(
    snapshot: DataFrame, persons: DataFrame, register: DataFrame, matches: DataFrame, as_of: dt.date
) -> DataFrame:
    """Pairs (refsrcper, idkpep) that agree on the national number or on birth date and names.

    Persons are those of the insured ``snapshot`` without any golden id.
    ``only_one`` marks pairs in which neither side has another partner;
    ``taken`` golden ids that a contract-side person already bears. A pair
    with both numbers, unique and not taken, is safe; the others need a look.
    """
    missing = snapshot.groupBy("refsrcper").agg(F.max("idkpep").alias("idkpep")).where("idkpep IS NULL").select("refsrcper")
    known = persons.filter(valid_closed(as_of)).join(missing, "refsrcper", "left_semi")
    current = register.filter(is_current_version()).withColumnRenamed("refsrcper", "idkpep")
    identity = ["datnai", _folded("nmnai").alias("last"), _folded("pnusu").alias("first")]

    def agreeing(columns: list, flag: str) -> DataFrame:
        left, right = known.select("refsrcper", *columns).distinct(), current.select("idkpep", *columns).distinct()
        keys = [c for c in left.columns if c != "refsrcper"]
        # NULL equals nothing; such rows are dropped before they meet in one task.
        return left.dropna(subset=keys).join(right.dropna(subset=keys), keys).select("refsrcper", "idkpep", F.lit(flag).alias("by"))

    found = agreeing(["noinsee"], "number").union(agreeing(identity, "identity")).groupBy("refsrcper", "idkpep").agg(
        F.bool_or(F.col("by") == "number").alias("same_number"), F.bool_or(F.col("by") == "identity").alias("same_identity")
    )
    partners = lambda side: F.count(F.lit(1)).over(Window.partitionBy(side))
    taken = bridged_golden_ids(matches, as_of).withColumn("_taken", F.lit(True))
    return (
        found.withColumn("only_one", (partners("refsrcper") == 1) & (partners("idkpep") == 1))
        .join(taken, "idkpep", "left")
        .select("refsrcper", "idkpep", "same_number", "same_identity", "only_one", F.col("_taken").isNotNull().alias("taken"))
    )


def golden_id_proposals_job(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    t, as_of = SourceTables(spark, source_dir), resolve_as_of(as_of)
    return golden_id_proposals(insured_snapshot_rows(t, as_of), t["lake_persons"], t["pers_persons"], t["krup_matches"], as_of)


GOLDEN_ID_PROPOSALS_SQL = """
WITH missing AS (SELECT refsrcper FROM ({snapshot}) s GROUP BY refsrcper HAVING COUNT(idkpep) = 0),
pairs AS (
  SELECT l.refsrcper, p.refsrcper AS idkpep, COALESCE(bool_or(l.noinsee = p.noinsee), FALSE) AS same_number,
         COALESCE(bool_or(l.datnai = p.datnai AND LOWER(TRIM(l.nmnai)) = LOWER(TRIM(p.nmnai))
                          AND LOWER(TRIM(l.pnusu)) = LOWER(TRIM(p.pnusu))), FALSE) AS same_identity
  FROM lake_persons l JOIN missing USING (refsrcper)
  JOIN pers_persons p ON p.datfinvld = DATE '9999-12-31' AND (p.noinsee = l.noinsee OR p.datnai = l.datnai)
  WHERE l.datdebvld <= DATE '{as_of}' AND DATE '{as_of}' <= l.datfinvld
  GROUP BY ALL HAVING same_number OR same_identity)
SELECT refsrcper, idkpep, same_number, same_identity,
       COUNT(*) OVER (PARTITION BY refsrcper) = 1 AND COUNT(*) OVER (PARTITION BY idkpep) = 1 AS only_one,
       idkpep IN (SELECT golden_id FROM ({bridge}) b) AS taken
FROM pairs
""".replace("{snapshot}", INSURED_SNAPSHOT_SQL).replace("{bridge}", IDENTITY_BRIDGE_SQL)
