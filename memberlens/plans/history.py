"""The insured snapshot of every day in one table: who was insured, with which golden id, from when to when.

The inputs are versioned: each row holds for a period. The snapshot's joins
are made once on periods instead of once a day, and a result row holds for the
time that all its sources share.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from memberlens.functions.dates import OPEN_END
from memberlens.operators import identity as ident
from memberlens.operators.periods import BOUNDS, FIRST_DAY, gaps, merged, together, without
from memberlens.plans.snapshots import MAIN_INSURED, SNAPSHOT_COLUMNS, insured_snapshot_rows
from memberlens.settings import TableSettings, resolve_as_of
from memberlens.sources.storage import add_run, last_runs, read_current, read_runs, replace_table, stored
from memberlens.sources.tables import SourceTables

HISTORY = "insured_history"
HISTORY_COLUMNS = [c for c in SNAPSHOT_COLUMNS if c != "datextract"] + BOUNDS


def _periods(rows: DataFrame, *columns: str | Column) -> DataFrame:
    """``columns`` of technical versions with the period in which each is valid."""
    return rows.select(*columns, F.col("datdebvld").alias("valid_from"), F.col("datfinvld").alias("valid_to"))


def _versions(rows: DataFrame, *columns: str | Column) -> DataFrame:
    """Like :func:`_periods`, but versions that differ in no column are one period."""
    return merged(_periods(rows, *columns))


def golden_id_periods(matches: DataFrame, members: DataFrame) -> DataFrame:
    """(refsrcper, golden_id, period) of every person in ``members`` that was ever matched.

    ``golden_id`` is NULL while the person has a cluster without a golden id,
    or no cluster at all, so each day of such a person is covered. Other
    persons and their clusters are left out first. What remains is stored
    before it is merged, so that a person with very many matches is spread
    over all tasks again.
    """
    contract_side = _periods(
        matches.filter(F.col("source_system") == ident.CONTRACT_SYSTEM), F.col("id_source").alias("refsrcper"), "target_record"
    )
    golden_side = _periods(
        matches.filter((F.col("source_system") == ident.GOLDEN_SYSTEM) & F.col("id_source").startswith(ident.GOLDEN_PREFIX)),
        "target_record", F.col("id_source").alias("golden_id"),
    )
    of_members = stored(contract_side.join(members.select("refsrcper").distinct(), "refsrcper", "left_semi"), "person-matches")
    persons = stored(merged(of_members), "person-periods")
    in_clusters = stored(golden_side.join(persons.select("target_record").distinct(), "target_record", "left_semi"), "golden-matches")
    golden = stored(merged(in_clusters), "golden-periods")
    columns = ["refsrcper", "golden_id", *BOUNDS]
    bridged = together(persons, golden, ["target_record"]).select(columns)
    unbridged = without(persons, golden, ["target_record"]).select("refsrcper", *BOUNDS)
    unmatched = gaps(persons, ["refsrcper"])
    return merged(bridged.union(unbridged.union(unmatched).withColumn("golden_id", F.lit(None)).select(columns)))


def member_periods(tables: SourceTables) -> DataFrame:
    """Main insured with their individual contract, while it and its group contract hold."""
    keys = ["refunqctr", "idrefapl", "codsoc"]
    insured = _versions(tables["lake_insured"].filter(F.col("codtypas") == MAIN_INSURED), *keys, "refsrcper", "etaas")
    # A group contract counts until the last end of its active versions.
    groups = tables["group_contracts"].filter(F.col("codsttctr") == "VA").groupBy("noctrclt", "codsoc", "idrefapl").agg(
        F.max(F.coalesce("datfineffpedctr", F.lit(OPEN_END))).alias("valid_to")
    ).withColumn("valid_from", F.lit(FIRST_DAY).cast("date"))
    contracts = _periods(
        tables["lake_contracts"].filter(F.col("indinv") == "N"), *keys, "noctrclt", "codofrorg", "datsscctr", "noctr1dv"
    )
    # Contracts without an active group contract are left out before the others are sorted and joined.
    # The rest is stored in between, so that the contracts of a large employer are spread over all tasks again.
    grouped = stored(together(contracts, groups, ["noctrclt", "codsoc", "idrefapl"]), "grouped-contracts")
    return together(insured, merged(grouped), keys).drop("refunqctr", "idrefapl")


def insured_history_rows(tables: SourceTables) -> DataFrame:
    """Rows of the history (not written)."""
    members = stored(member_periods(tables), "member-periods")
    found = together(members, golden_id_periods(tables["krup_matches"], members), ["refsrcper"], "left")
    links = tables["krup_links"].filter(
        (F.col("syssrc1") == ident.CONTRACT_SYSTEM) & (F.col("syssrc2") == ident.GOLDEN_SYSTEM)
    ).select(F.col("idesrc1").alias("_person"), F.col("codsoc").alias("_company"), F.col("idesrc2").alias("linked")).distinct()
    linked = found.join(
        links,
        (F.col("refsrcper") == F.col("_person")) & (F.col("codsoc") == F.col("_company")) & F.col("golden_id").isNull(),
        "left",
    ).withColumn("idkpep", F.coalesce("golden_id", "linked"))
    rows = ident.with_surrogate(linked, tables["golden_persons"]).withColumn("idkpep_null", F.col("idkpep").isNull().cast("int"))
    return merged(rows.select(HISTORY_COLUMNS))


def insured_history(spark: SparkSession, tables: SourceTables, settings: TableSettings | None = None) -> DataFrame:
    """Replace the history table and read it back.

    On every day the rows whose period holds it are the insured snapshot of
    that day, each once. Rows that differ in nothing but their period neither
    overlap nor follow each other without a gap; a period without end runs to
    9999-12-31.
    """
    settings = settings or TableSettings()
    replace_table(spark, insured_history_rows(tables), settings, HISTORY, layout="cdrkpep", hot_value=ident.NO_SURROGATE)
    return read_current(spark, settings, HISTORY)


def insured_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return insured_history(spark, SourceTables(spark, source_dir))


# ---------------------------------------------------------------- insured_movements

MOVEMENTS = "insured_movements"
MOVED_COLUMNS = [c for c in SNAPSHOT_COLUMNS if c != "datextract"]
JOINED, LEFT = "joined", "left"


def movements(now: DataFrame, before: DataFrame) -> DataFrame:
    """Rows of only one of two snapshots, with ``change``: 'joined' if ``now`` has it, else 'left'. NULL equals NULL."""
    both = now.select("*", F.lit(JOINED).alias("change")).unionByName(before.select("*", F.lit(LEFT).alias("change")))
    once = both.groupBy(*now.columns).agg(F.min("change").alias("change"), F.max("change").alias("_other"))
    return once.where("change = _other").select("change", *now.columns)


def insured_on(spark: SparkSession, day: dt.date, schema: StructType, settings: TableSettings | None = None) -> DataFrame:
    """The insured snapshot of a stored ``day`` (or the last stored one before it), rebuilt from the movements."""
    changes = read_runs(spark, settings or TableSettings(), MOVEMENTS, schema).where(F.col("_day") <= F.lit(day))
    balance = F.sum(F.when(F.col("change") == JOINED, 1).otherwise(-1))
    return changes.groupBy(*MOVED_COLUMNS).agg(balance.alias("_held")).where("_held > 0").select(*MOVED_COLUMNS)


def insured_movements(
    spark: SparkSession, tables: SourceTables, as_of: dt.date, previous: dt.date | None = None, settings: TableSettings | None = None
) -> DataFrame:
    """What joined and left the insured snapshot between ``previous`` (the day before, by default) and ``as_of``.

    The movements are also added to a history table, where each stored day
    holds its changes against the stored day before it; the first one holds
    the whole snapshot. Running a day again replaces its changes, and those of
    the next stored day, so :func:`insured_on` stays exact for every day.
    """
    settings, previous = settings or TableSettings(), previous or as_of - dt.timedelta(days=1)
    snapshot = lambda day, name: stored(insured_snapshot_rows(tables, day).select(*MOVED_COLUMNS), name)
    now, before = snapshot(as_of, "insured-now"), snapshot(previous, "insured-before")
    changes = stored(movements(now, before), "movements")
    days = sorted(r["_day"] for r in last_runs(spark, settings, MOVEMENTS).select("_day").collect())
    following = next((day for day in days if day > as_of), None)
    later = stored(insured_on(spark, following, changes.schema, settings), "insured-later") if following else None
    if previous < as_of and not any(day < as_of for day in days):
        add_run(spark, before.select(F.lit(JOINED).alias("change"), "*"), settings, MOVEMENTS, previous)
    last = insured_on(spark, as_of - dt.timedelta(days=1), changes.schema, settings)
    add_run(spark, movements(now, last), settings, MOVEMENTS, as_of)
    if following:
        add_run(spark, movements(later, now), settings, MOVEMENTS, following)
    return changes


def insured_movements_job(spark: SparkSession, source_dir: str, as_of=None, previous=None) -> DataFrame:
    return insured_movements(
        spark, SourceTables(spark, source_dir), resolve_as_of(as_of), previous and resolve_as_of(previous)
    )
