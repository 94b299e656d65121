"""Daily snapshot tables and the controls run for one reporting date.

``insured_snapshot`` lists main insured on valid individual contracts of
active group contracts with their golden id and surrogate, and replaces its
table every day. ``members_without_golden_id`` reads that table back and lists
the men's-health members still lacking a golden id. ``snapshot_chain_daily``
runs both in order; ``daily_controls_run`` stores the day's count controls.
Tables are written as complete new versions before they are switched over
(see :mod:`memberlens.sources.storage`), so a stopped or failed run never
leaves partial rows and a rerun gives the same tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from memberlens.functions.dates import not_ended, utc_date, valid_closed
from memberlens.operators import identity as ident
from memberlens.plans import contacts, identity, operations, persons
from memberlens.settings import TableSettings, resolve_as_of
from memberlens.sources.storage import RANDOM_LAYOUT, add_run, read_current, read_runs, replace_table
from memberlens.sources.tables import SourceTables

MAIN_INSURED = "ASSPRI"
MENS_HEALTH_OFFER = "MESMEN"  # offer codes of the men's-health range start with it
SNAPSHOT = "insured_snapshot"
WITHOUT_GOLDEN_ID = "members_without_golden_id"
CONTROLS = "daily_controls"

SNAPSHOT_COLUMNS = [
    "datextract", "cdrkpep", "codofrorg", "idkpep", "refsrcper", "codsoc", "noctrclt", "etaas", "datsscctr",
    "noctr1dv", "idkpep_null",
]
WITHOUT_GOLDEN_ID_COLUMNS = [
    "datextract", "codofrorg", "idkpep", "refsrcper", "noctrclt", "etaas", "datsscctr", "noctr1dv", "nom", "prenom",
    "datnai",
]


# ---------------------------------------------------------------- insured_snapshot


def insured_snapshot_rows(tables: SourceTables, as_of: dt.date) -> DataFrame:
    """Rows of the insured snapshot for ``as_of`` (not written).

    The group contract table does not grow with the data and a few employers
    hold most members, so it is reduced to its distinct join keys and joined
    on those; Spark broadcasts it while it is below its size threshold. The
    insured and contract projections are made distinct before their join
    (the result is distinct anyway), so repeated copies of a row never
    multiply against each other.
    """
    insured = tables["lake_insured"].filter((F.col("codtypas") == MAIN_INSURED) & valid_closed(as_of))
    contracts = tables["lake_contracts"].filter(valid_closed(as_of) & (F.col("indinv") == "N"))
    keys = ["refunqctr", "idrefapl", "codsoc"]
    members = insured.select(*keys, "refsrcper", "etaas").distinct().join(
        contracts.select(*keys, "noctrclt", "codofrorg", "datsscctr", "noctr1dv").distinct(), keys
    )
    live = live_group_contracts_unchecked(tables["group_contracts"], as_of).select("noctrclt", "codsoc", "idrefapl").distinct()
    members = members.join(live, ["noctrclt", "codsoc", "idrefapl"], "left_semi")
    rows = (
        ident.attach_golden_ids(members, ident.cluster_golden_ids(tables["krup_matches"], as_of), tables["krup_links"])
        .select("codofrorg", "idkpep", "refsrcper", "codsoc", "noctrclt", "etaas", "datsscctr", "noctr1dv")
        .distinct()
    )
    return ident.with_surrogate(rows, tables["golden_persons"]).select(
        F.lit(as_of).alias("datextract"),
        "cdrkpep", "codofrorg", "idkpep", "refsrcper", "codsoc", "noctrclt", "etaas", "datsscctr", "noctr1dv",
        F.when(F.col("idkpep").isNull(), 1).otherwise(0).alias("idkpep_null"),
    )


def live_group_contracts_unchecked(groups: DataFrame, as_of: dt.date) -> DataFrame:
    """Active, not ended group contracts; their validity dates are not checked here."""
    return groups.filter((F.col("codsttctr") == "VA") & not_ended(as_of, "datfineffpedctr"))


def insured_snapshot(
    spark: SparkSession, tables: SourceTables, as_of: dt.date, settings: TableSettings | None = None
) -> DataFrame:
    """Replace the insured snapshot table (laid out by surrogate) and read it back."""
    settings = settings or TableSettings()
    replace_table(spark, insured_snapshot_rows(tables, as_of), settings, SNAPSHOT, layout="cdrkpep", hot_value=-1)
    return read_current(spark, settings, SNAPSHOT)


def insured_snapshot_job(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return insured_snapshot(spark, SourceTables(spark, source_dir), resolve_as_of(as_of))


INSURED_SNAPSHOT_SQL = """
WITH m AS (
  SELECT DISTINCT c.codofrorg, i.refsrcper, i.codsoc, c.noctrclt, i.etaas, c.datsscctr, c.noctr1dv
  FROM lake_insured i
  JOIN lake_contracts c ON c.refunqctr = i.refunqctr AND c.idrefapl = i.idrefapl AND c.codsoc = i.codsoc
  WHERE i.codtypas = 'ASSPRI' AND i.datdebvld <= DATE '{as_of}' AND DATE '{as_of}' <= i.datfinvld
    AND c.datdebvld <= DATE '{as_of}' AND DATE '{as_of}' <= c.datfinvld AND c.indinv = 'N'
    AND EXISTS (SELECT 1 FROM group_contracts g
                WHERE g.noctrclt = c.noctrclt AND g.codsoc = c.codsoc AND g.idrefapl = c.idrefapl
                  AND g.codsttctr = 'VA' AND (g.datfineffpedctr IS NULL OR DATE '{as_of}' <= g.datfineffpedctr))),
c AS ({clusters}),
r AS (
  SELECT DISTINCT m.codofrorg, COALESCE(c.golden_id, l.idesrc2) AS idkpep, m.refsrcper, m.codsoc, m.noctrclt, m.etaas,
         m.datsscctr, m.noctr1dv
  FROM m LEFT JOIN c ON c.ai_id = m.refsrcper
  LEFT JOIN krup_links l ON c.golden_id IS NULL AND l.idesrc1 = m.refsrcper AND l.codsoc = m.codsoc
    AND l.syssrc1 = 'RC-CTR' AND l.syssrc2 = 'PERS')
SELECT DATE '{as_of}' AS datextract, COALESCE(g.cdrkpep, -1) AS cdrkpep, r.codofrorg, r.idkpep, r.refsrcper,
       r.codsoc, r.noctrclt, r.etaas, r.datsscctr, r.noctr1dv,
       CASE WHEN r.idkpep IS NULL THEN 1 ELSE 0 END AS idkpep_null
FROM r LEFT JOIN golden_persons g ON g.idkpep = r.idkpep AND g.sttvld = 1
""".replace("{clusters}", identity.CLUSTER_IDS_SQL)


# ---------------------------------------------------------------- members_without_golden_id


def without_golden_id_rows(snapshot: DataFrame, lake_persons: DataFrame, as_of: dt.date) -> DataFrame:
    """Men's-health snapshot rows without a golden id, with names of the valid person versions."""
    missing = snapshot.filter((F.col("idkpep_null") == 1) & F.col("codofrorg").startswith(MENS_HEALTH_OFFER))
    names = lake_persons.filter(valid_closed(as_of)).select(
        "refsrcper", F.coalesce("nmusg", "nmnai").alias("nom"), F.col("pnusu").alias("prenom"), "datnai"
    )
    return missing.join(names, "refsrcper", "left").select(
        "datextract", "codofrorg", "idkpep", "refsrcper", "noctrclt", "etaas",
        utc_date("datsscctr").alias("datsscctr"), "noctr1dv", "nom", "prenom", "datnai",
    )


def members_without_golden_id(
    spark: SparkSession, tables: SourceTables, as_of: dt.date, settings: TableSettings | None = None
) -> DataFrame:
    """Read the written insured snapshot, replace the no-golden-id table, return it by name.

    Every row lacks a golden id (and so has the -1 surrogate), so the table
    is spread evenly rather than laid out by a key.
    """
    settings = settings or TableSettings()
    snapshot = read_current(spark, settings, SNAPSHOT)
    rows = without_golden_id_rows(snapshot, tables["lake_persons"], as_of)
    replace_table(spark, rows, settings, WITHOUT_GOLDEN_ID, layout=RANDOM_LAYOUT)
    return read_current(spark, settings, WITHOUT_GOLDEN_ID).orderBy(
        F.asc_nulls_last("nom"), F.asc_nulls_last("prenom"), "refsrcper"
    )


def members_without_golden_id_job(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """The no-golden-id list for ``as_of``; its snapshot is always built from the same inputs first."""
    as_of = resolve_as_of(as_of)
    tables = SourceTables(spark, source_dir)
    settings = TableSettings()
    insured_snapshot(spark, tables, as_of, settings)
    return members_without_golden_id(spark, tables, as_of, settings)


MEMBERS_WITHOUT_GOLDEN_ID_SQL = (
    "WITH s AS (" + INSURED_SNAPSHOT_SQL + """),
p AS (SELECT refsrcper, COALESCE(nmusg, nmnai) AS nom, pnusu AS prenom, datnai FROM lake_persons
      WHERE datdebvld <= DATE '{as_of}' AND DATE '{as_of}' <= datfinvld)
SELECT s.datextract, s.codofrorg, s.idkpep, s.refsrcper, s.noctrclt, s.etaas, CAST(timezone('UTC', s.datsscctr) AS DATE) AS datsscctr,
       s.noctr1dv, p.nom, p.prenom, p.datnai
FROM s LEFT JOIN p ON p.refsrcper = s.refsrcper
WHERE s.idkpep_null = 1 AND starts_with(s.codofrorg, 'MESMEN')
"""
)


# ---------------------------------------------------------------- snapshot_chain_daily


def snapshot_chain_daily(
    spark: SparkSession, tables: SourceTables, as_of: dt.date, settings: TableSettings | None = None
) -> DataFrame:
    """Build the insured snapshot, then the no-golden-id list from the table just written.

    Each step switches its table only after writing a complete version, so a
    failure in the first step leaves both previous tables as they were, and a
    rerun (after a stop or not) writes the same rows again.
    """
    settings = settings or TableSettings()
    insured_snapshot(spark, tables, as_of, settings)
    return members_without_golden_id(spark, tables, as_of, settings)


def snapshot_chain_daily_job(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return snapshot_chain_daily(spark, SourceTables(spark, source_dir), resolve_as_of(as_of))


# ---------------------------------------------------------------- golden_coverage_by_company


def golden_coverage(snapshot: DataFrame) -> DataFrame:
    """Per company and offer: persons, persons with a golden id, and their share."""
    per_person = snapshot.groupBy("codsoc", "codofrorg", "refsrcper").agg(
        F.max(F.col("idkpep").isNotNull().cast("int")).alias("golden")
    )
    return per_person.groupBy("codsoc", "codofrorg").agg(
        F.count(F.lit(1)).alias("persons"), F.sum("golden").cast("long").alias("with_golden")
    ).withColumn("share", F.col("with_golden") / F.col("persons"))


def golden_coverage_by_company_job(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return golden_coverage(insured_snapshot_rows(SourceTables(spark, source_dir), resolve_as_of(as_of)))


GOLDEN_COVERAGE_BY_COMPANY_SQL = (
    "WITH s AS (" + INSURED_SNAPSHOT_SQL + """)
SELECT codsoc, codofrorg, COUNT(DISTINCT refsrcper) AS persons,
       COUNT(DISTINCT CASE WHEN idkpep IS NOT NULL THEN refsrcper END) AS with_golden,
       COUNT(DISTINCT CASE WHEN idkpep IS NOT NULL THEN refsrcper END) / COUNT(DISTINCT refsrcper) AS share
FROM s GROUP BY codsoc, codofrorg
"""
)


# ---------------------------------------------------------------- daily_controls_run


def control_counts(tables: SourceTables, as_of: dt.date) -> DataFrame:
    """The nine count controls for ``as_of`` as (control, value) rows."""
    t = tables
    counts = {
        "members_without_mail": contacts.members_without_mail(t["src_insured"], t["src_contacts"], as_of),
        "multi_identity": identity.multi_identity(t["lake_insured"], t["lake_contracts"], t["krup_matches"], as_of),
        "multi_identity_since": identity.multi_identity_since(
            t["lake_insured"], t["lake_contracts"], t["krup_matches"], t["src_operations"], as_of
        ),
        "unmatched_active_count": identity.unmatched_active_persons(
            t["src_insured"], t["src_contract_versions"], t["krup_matches"]
        ).agg(F.count(F.lit(1)).alias("volume")),
        "open_without_golden_id": identity.open_without_golden_id(
            t["src_insured"], t["src_contract_versions"], t["src_operations"], t["krup_matches"], as_of
        ),
        "mismatch_mail": contacts.mismatch_mail(t["golden_persons"], t["krup_matches"], t["src_contacts"], as_of),
        "duplicate_person_contracts_count": persons.duplicate_person_contracts_count(
            t["lake_persons"], t["lake_insured"], as_of
        ),
        "new_subscriptions": operations.new_subscriptions(t["src_operations"], as_of),
        "cancelled_in_cohort": operations.cancelled_in_cohort(t["src_operations"], as_of),
    }
    frames = [df.select(F.lit(name).alias("control"), F.col("volume").cast("long").alias("value")) for name, df in counts.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select(F.lit(as_of).alias("as_of"), "control", "value")


CONTROLS_SCHEMA = T.StructType(
    [T.StructField("as_of", T.DateType()), T.StructField("control", T.StringType()), T.StructField("value", T.LongType())]
)


def controls_table(spark: SparkSession, settings: TableSettings | None = None) -> DataFrame:
    """Every stored control figure (as_of, control, value), all dates."""
    return read_runs(spark, settings or TableSettings(), CONTROLS, CONTROLS_SCHEMA).select("as_of", "control", "value")


def daily_controls_run(
    spark: SparkSession, tables: SourceTables, as_of: dt.date, settings: TableSettings | None = None
) -> DataFrame:
    """Store the day's nine control figures; the last finished run of a date counts, other dates stay."""
    settings = settings or TableSettings()
    add_run(spark, control_counts(tables, as_of).coalesce(1), settings, CONTROLS, as_of)
    return controls_table(spark, settings).filter(F.col("as_of") == F.lit(as_of))


def daily_controls_run_job(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return daily_controls_run(spark, SourceTables(spark, source_dir), resolve_as_of(as_of))


def _control_sql() -> str:
    parts = {
        "members_without_mail": contacts.MEMBERS_WITHOUT_MAIL_SQL,
        "multi_identity": identity.MULTI_IDENTITY_SQL,
        "multi_identity_since": identity.MULTI_IDENTITY_SINCE_SQL,
        "unmatched_active_count": identity.UNMATCHED_ACTIVE_COUNT_SQL,
        "open_without_golden_id": identity.OPEN_WITHOUT_GOLDEN_ID_SQL,
        "mismatch_mail": contacts.MISMATCH_MAIL_SQL,
        "duplicate_person_contracts_count": persons.DUPLICATE_PERSON_CONTRACTS_COUNT_SQL,
        "new_subscriptions": operations.NEW_SUBSCRIPTIONS_SQL,
        "cancelled_in_cohort": operations.CANCELLED_IN_COHORT_SQL,
    }
    return "\nUNION ALL\n".join(
        f"SELECT DATE '{{as_of}}' AS as_of, '{name}' AS control, CAST(({sql}) AS BIGINT) AS value"
        for name, sql in parts.items()
    )


# The nine controls of one date, each from its own statement.
DAILY_CONTROLS_SQL = _control_sql()
