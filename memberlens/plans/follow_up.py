"""Follow-up of enrolments: whom employers announced, and how far each person has got.

The affiliation platform lands four kinds of records in one feed
(``enrolment_steps``): where an employee stands (AFFIL), waivers (DISP),
enrolments grouped for processing (LOT) and status changes of enrolment
journeys (PARC). The first functions cut the feed into the tables that the
affiliation reports read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.functions import text
from memberlens.functions.dates import after_start_of, is_current_version, utc_date, valid_closed
from memberlens.operators import identity as ident
from memberlens.operators.joins import join_either_key
from memberlens.operators.temporal import top_per_key
from memberlens.plans import affiliation
from memberlens.plans.affiliation import ACCEPTED, CLOSED_VALIDATED, FINISHED, JOURNEY_CLOSED, PRE_ENROLLED
from memberlens.plans.enrolment import enrolment_request_snapshot
from memberlens.plans.snapshots import INSURED_SNAPSHOT_SQL, insured_snapshot, insured_snapshot_rows
from memberlens.settings import TableSettings, resolve_as_of
from memberlens.sources.storage import read_current, replace_table
from memberlens.sources.tables import SourceTables

ACTIVE_SITE = "VA"
TRACKING = "enrolment_tracking"


def affiliation_statuses(steps: DataFrame) -> DataFrame:
    """Where each employee stands; the feed gives the group contract by its ``refunqctr``."""
    return steps.filter(F.col("typenr") == "AFFIL").select(
        "num_enr", "idesal", F.col("noctrclt").alias("refunqctr"), "codsoc", "iderefapl", "sttaff", "datdebsttaff", "datfinsttaff",
        "datdebvld", "datfinvld",
    ).distinct()


def waivers(steps: DataFrame) -> DataFrame:
    return steps.filter(F.col("typenr") == "DISP").select(
        "num_enr", "refsrcper", "noctrclt", "datenr", "datdeb", "datfin", "datvld", "codsttdmedisp", "sttdisp", "datdebvld", "datfinvld"
    ).distinct()


def batching_rows(steps: DataFrame) -> DataFrame:
    return steps.filter((F.col("typenr") == "LOT") & F.col("refsrcper").isNotNull()).select(
        F.col("refsrcper").alias("idkpep"), F.col("noctrclt").alias("numero_contrat"), "statut", "date_creation",
        "date_attente_lotissement", "date_lotissement", "date_publication", "nature_contrat", "datgestaffil", "codofr", "datapp",
    )


def journeys(steps: DataFrame) -> DataFrame:
    """Status changes of enrolment journeys, without those of contract amendments."""
    return steps.filter((F.col("typenr") == "PARC") & ~F.col("avenant")).select(
        F.col("refsrcper").alias("refsrcper_cne"), "noctrclt", "codsoc", "codsttoppbesn", "codmtfcltoppbesn", "hrdtsttoppbesn"
    )


def situations(employees: DataFrame) -> DataFrame:
    """Employee situations without the company, which the affiliation status tells."""
    return employees.drop("codsoc", "datdebvld", "datfinvld")


# ---------------------------------------------------------------- affiliation reports


def dual_status_job(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return _dual_status(spark, SourceTables(spark, source_dir), resolve_as_of(as_of), TableSettings())


def _dual_status(spark: SparkSession, t: SourceTables, as_of: dt.date, settings: TableSettings) -> DataFrame:
    rows = affiliation.dual_status(
        waivers(t["enrolment_steps"]), t["enrolment_files"], t["group_contracts"], t["lake_contracts"], t["lake_insured"],
        t["krup_matches"], t["golden_persons"], as_of,
    )
    return affiliation.dual_status_snapshot(spark, rows, settings)


def batching_snapshot_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return affiliation.batching_snapshot(spark, batching_rows(t["enrolment_steps"]), t["golden_persons"])


def employee_snapshot_job(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    t = SourceTables(spark, source_dir)
    statuses = affiliation_statuses(t["enrolment_steps"])
    return affiliation.employee_snapshot(
        spark, situations(t["employees"]), statuses, t["group_contracts"], t["golden_persons"], resolve_as_of(as_of)
    )


def funnel_no_step_affiliation_job(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Employees enrolled by default, over valid employees of active sites and journeys that are no amendments."""
    t, as_of = SourceTables(spark, source_dir), resolve_as_of(as_of)
    steps = t["enrolment_steps"]
    employees = t["employees"].filter(valid_closed(as_of) & (F.col("etaetb") == ACTIVE_SITE))
    return affiliation.funnel_no_step_affiliation(
        employees, affiliation_statuses(steps), journeys(steps), waivers(steps), insured_snapshot_rows(t, as_of),
        t["group_contracts"], t["golden_persons"], as_of,
        register=t["pers_persons"].withColumn("idrefapl", F.lit(ident.GOLDEN_SYSTEM)),
    )


# ---------------------------------------------------------------- staff_to_enrol


def announced_staff(steps: DataFrame, employees: DataFrame, as_of: dt.date) -> DataFrame:
    """First announcement of each (golden id, group contract), with the employee's latest situation."""
    announced = affiliation_statuses(steps).filter((F.col("sttaff") == PRE_ENROLLED) & F.col("datdebsttaff").isNotNull())
    people = employees.filter(valid_closed(as_of)).select(
        "idesal", "num_sit", F.col("refsrcper").alias("idkpep"), "siretemp", "matrh", "nirsal", "mailemp"
    ).distinct()
    pairs = announced.select(
        "idesal", "num_enr", F.col("refunqctr").alias("codctrcol"), "codsoc", F.col("datdebsttaff").alias("dat_demaff")
    ).join(people, "idesal")
    first = top_per_key(pairs, ["idkpep", "codctrcol"], [-F.unix_date("dat_demaff"), -F.col("num_enr"), F.col("num_sit")])
    return first.select("idkpep", "codctrcol", "codsoc", "siretemp", "matrh", "nirsal", "mailemp", "dat_demaff")


def staff_to_enrol(steps: DataFrame, employees: DataFrame, register: DataFrame, as_of: dt.date) -> DataFrame:
    """Employees whom their employer announced for a group contract, with any golden id the register gives them.

    ``idkpep_per`` is the golden id of a current person in ``register`` with
    the employee's national number and the names that the work mail tells:
    first name before the first dot, hyphens read as spaces, last name after
    it, ignoring case. Several such persons give several rows, none gives
    NULL. An employee without number or mail matches nobody.
    """
    staff = announced_staff(steps, employees, as_of)
    persons = register.filter(is_current_version()).select(
        F.col("noinsee").alias("_number"),
        F.lower("pnusu").alias("_first"),
        F.lower(F.coalesce("nmusg", "nmnai")).alias("_last"),
        F.col("refsrcper").alias("idkpep_per"),
    ).distinct()
    # Rows without a number would all meet in one task; a key of their own spreads them.
    own_key = F.concat(F.lit("\0"), "idkpep", "codctrcol")
    return staff.withColumn("_key", F.coalesce("nirsal", own_key)).join(
        persons,
        (F.col("_key") == F.col("_number"))
        & (F.lower(F.translate(text.mail_local_part("mailemp", 1), "-", " ")) == F.col("_first"))
        & (F.lower(text.mail_local_part("mailemp", 2)) == F.col("_last")),
        "left",
    ).select(*staff.columns, "idkpep_per")


def staff_to_enrol_job(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return staff_to_enrol(t["enrolment_steps"], t["employees"], t["pers_persons"], resolve_as_of(as_of))


STAFF_TO_ENROL_SQL = """
WITH first AS (
  SELECT e.refsrcper AS idkpep, a.noctrclt AS codctrcol, a.codsoc, e.siretemp, e.matrh, e.nirsal, e.mailemp,
         a.datdebsttaff AS dat_demaff
  FROM enrolment_steps a JOIN employees e ON e.idesal = a.idesal
  WHERE a.typenr = 'AFFIL' AND a.sttaff = 'PREAFFILIE' AND a.datdebsttaff IS NOT NULL
    AND e.datdebvld <= DATE '{as_of}' AND DATE '{as_of}' <= e.datfinvld
  QUALIFY ROW_NUMBER() OVER (PARTITION BY e.refsrcper, a.noctrclt ORDER BY a.datdebsttaff, a.num_enr, e.num_sit DESC) = 1)
SELECT DISTINCT f.*, p.refsrcper AS idkpep_per
FROM first f LEFT JOIN pers_persons p
  ON p.datfinvld = DATE '9999-12-31' AND p.noinsee = f.nirsal
  AND LOWER(p.pnusu) = LOWER(REPLACE(split_part(split_part(f.mailemp, '@', 1), '.', 1), '-', ' '))
  AND LOWER(COALESCE(p.nmusg, p.nmnai)) = LOWER(split_part(split_part(f.mailemp, '@', 1), '.', 2))
"""


# ---------------------------------------------------------------- funnel_flags


def accepted_waivers(steps: DataFrame) -> DataFrame:
    """Decision date of each person's foremost current waiver of a group contract, NULL unless it was accepted."""
    rank = [x for c in ("codsttdmedisp", "datfin", "datdeb", "datvld", "num_enr") for x in (F.col(c).isNull(), F.col(c))]
    first = top_per_key(waivers(steps).filter(is_current_version()), ["refsrcper", "noctrclt"], rank)
    accepted = (F.col("codsttdmedisp") == FINISHED) & (F.col("sttdisp") == ACCEPTED)
    return first.select(
        F.col("refsrcper").alias("idkpep"), F.col("noctrclt").alias("codctrcol"), F.when(accepted, F.col("datvld")).alias("datdispense")
    )


def funnel_flags(staff: DataFrame, steps: DataFrame, snapshot: DataFrame) -> DataFrame:
    """The date of every step that each announced employee reached on the way into the group contract.

    ``staff`` comes from :func:`staff_to_enrol`, ``snapshot`` is the insured
    snapshot. Steps: announced (``dat_demaff``), journey closed
    (``dat_pcrferm``), closed as validated (``dat_vba``), waiver accepted
    (``datdispense``) and insured (``dat_aff``, after the waiver if there is
    one, under any of the person's golden ids). ``out_of_order`` marks an
    announcement later, or an insurance earlier, than another step.
    """
    keys = ["idkpep", "codctrcol"]
    people = staff.select(*keys, "codsoc", "siretemp", "dat_demaff").distinct()
    latest = lambda condition: utc_date(F.max(F.when(condition, F.col("hrdtsttoppbesn"))))
    moved = journeys(steps).groupBy(
        F.col("refsrcper_cne").alias("idkpep"), F.col("noctrclt").alias("codctrcol"), "codsoc"
    ).agg(
        latest(F.col("codsttoppbesn") == JOURNEY_CLOSED).alias("dat_pcrferm"),
        latest(F.col("codmtfcltoppbesn") == CLOSED_VALIDATED).alias("dat_vba"),
    )
    waived = people.join(moved, [*keys, "codsoc"], "left").join(accepted_waivers(steps), keys, "left")
    insured = snapshot.filter(F.col("etaas") == "VA").select(
        F.col("idkpep").alias("insured_id"), F.col("noctrclt").alias("codctrcol"), "codsoc", "datsscctr"
    ).distinct()
    ids = staff.select(*keys, "codsoc", "idkpep_per").join(waived.select(*keys, "datdispense"), keys)
    enrolled = (
        join_either_key(ids, insured, ("idkpep", "idkpep_per"), "insured_id", ["codsoc", "codctrcol"])
        .filter(F.col("datdispense").isNull() | after_start_of("datdispense", "datsscctr"))
        .groupBy(*keys)
        .agg(utc_date(F.min("datsscctr")).alias("dat_aff"))
    )
    late = F.col("dat_demaff") > F.least("dat_pcrferm", "dat_vba", "dat_aff")
    early = F.col("dat_aff") < F.greatest("dat_demaff", "dat_pcrferm", "dat_vba")
    return waived.join(enrolled, keys, "left").select(
        *keys, "codsoc", "siretemp", "dat_demaff", "dat_pcrferm", "dat_vba", "datdispense", "dat_aff",
        (F.coalesce(late, F.lit(False)) | F.coalesce(early, F.lit(False))).alias("out_of_order"),
    )


def funnel_flags_job(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    t, as_of = SourceTables(spark, source_dir), resolve_as_of(as_of)
    staff = staff_to_enrol(t["enrolment_steps"], t["employees"], t["pers_persons"], as_of)
    return funnel_flags(staff, t["enrolment_steps"], insured_snapshot_rows(t, as_of))


FUNNEL_FLAGS_SQL = """
WITH staff AS ({staff}), snapshot AS ({snapshot}),
moved AS (
  SELECT refsrcper, noctrclt, codsoc,
         CAST(timezone('UTC', MAX(hrdtsttoppbesn) FILTER (codsttoppbesn = 'OPB-STT-FER')) AS DATE) AS dat_pcrferm,
         CAST(timezone('UTC', MAX(hrdtsttoppbesn) FILTER (codmtfcltoppbesn = 'OPB-CLO-VBA')) AS DATE) AS dat_vba
  FROM enrolment_steps WHERE typenr = 'PARC' AND avenant = FALSE GROUP BY ALL),
waived AS (
  SELECT refsrcper, noctrclt, CASE WHEN codsttdmedisp = 'TERMINE' AND sttdisp = 'ACCEPTE' THEN datvld END AS datdispense
  FROM enrolment_steps WHERE typenr = 'DISP' AND datfinvld = DATE '9999-12-31'
  QUALIFY ROW_NUMBER() OVER (
    PARTITION BY refsrcper, noctrclt
    ORDER BY codsttdmedisp DESC NULLS FIRST, datfin DESC NULLS FIRST, datdeb DESC NULLS FIRST, datvld DESC NULLS FIRST,
             num_enr DESC) = 1),
steps AS (
  SELECT s.idkpep, s.codctrcol, s.codsoc, s.siretemp, s.dat_demaff, m.dat_pcrferm, m.dat_vba, w.datdispense,
         (SELECT CAST(timezone('UTC', MIN(i.datsscctr)) AS DATE) FROM snapshot i
          WHERE i.etaas = 'VA' AND i.noctrclt = s.codctrcol AND i.codsoc = s.codsoc
            AND (i.idkpep = s.idkpep OR list_contains(s.others, i.idkpep))
            AND (w.datdispense IS NULL OR timezone('UTC', i.datsscctr) > w.datdispense)) AS dat_aff
  FROM (SELECT idkpep, codctrcol, codsoc, siretemp, dat_demaff, list(idkpep_per) AS others FROM staff GROUP BY ALL) s
  LEFT JOIN moved m ON m.refsrcper = s.idkpep AND m.noctrclt = s.codctrcol AND m.codsoc = s.codsoc
  LEFT JOIN waived w ON w.refsrcper = s.idkpep AND w.noctrclt = s.codctrcol)
SELECT *, COALESCE(dat_demaff > dat_pcrferm, FALSE) OR COALESCE(dat_demaff > dat_vba, FALSE)
          OR COALESCE(dat_aff < dat_demaff, FALSE) OR COALESCE(dat_aff < dat_pcrferm, FALSE)
          OR COALESCE(dat_aff < dat_vba, FALSE) AS out_of_order
FROM steps
""".replace("{staff}", STAFF_TO_ENROL_SQL).replace("{snapshot}", INSURED_SNAPSHOT_SQL)


# ---------------------------------------------------------------- enrolment_tracking_daily


def enrolment_tracking_rows(
    t: SourceTables, insured: DataFrame, employees: DataFrame, batches: DataFrame, as_of: dt.date
) -> DataFrame:
    """For each (golden id, group contract) known to any system: which of them know it.

    Files and employers may name a group contract by its ``refunqctr``; such
    a code stands for every ``noctrclt`` that goes with it.
    """
    names = t["group_contracts"].select(F.col("refunqctr").alias("_code"), F.col("noctrclt").alias("_name")).distinct()

    def named(rows: DataFrame, code: str) -> DataFrame:
        pairs = rows.select("idkpep", F.col(code).alias("_code")).distinct()
        return pairs.join(names, "_code", "left").select("idkpep", F.coalesce("_name", "_code").alias("noctrclt"))

    waived = waivers(t["enrolment_steps"]).filter(
        is_current_version() & (F.col("codsttdmedisp") == FINISHED) & (F.col("sttdisp") == ACCEPTED) & (F.lit(as_of) < F.col("datfin"))
    )
    sources = {
        "in_files": named(t["enrolment_files"], "noctracld"),
        "in_staff": named(employees, "refunqctr"),
        "in_batches": batches.select("idkpep", F.col("noctr").alias("noctrclt")),
        "waived": waived.select(F.col("refsrcper").alias("idkpep"), "noctrclt"),
        "insured": insured.filter(F.col("etaas") == "VA").select("idkpep", "noctrclt"),
    }
    found = None
    for name, rows in sources.items():
        one = rows.where("idkpep IS NOT NULL AND noctrclt IS NOT NULL").distinct().withColumn("source", F.lit(name))
        found = one if found is None else found.unionByName(one)
    flags = [F.bool_or(F.col("source") == name).alias(name) for name in sources]
    return found.groupBy("idkpep", "noctrclt").agg(*flags)


def enrolment_tracking_daily(
    spark: SparkSession, tables: SourceTables, as_of: dt.date, settings: TableSettings | None = None
) -> DataFrame:
    """Build all follow-up snapshots of a day, then the tracking table from them.

    Every table is switched to its new rows only when these are complete, so a
    failing step leaves its own and all later tables as they were, and running
    the day again gives the same tables.
    """
    settings = settings or TableSettings()
    steps, golden = tables["enrolment_steps"], tables["golden_persons"]
    insured = insured_snapshot(spark, tables, as_of, settings)
    employees = affiliation.employee_snapshot(
        spark, situations(tables["employees"]), affiliation_statuses(steps), tables["group_contracts"], golden, as_of, settings
    )
    batches = affiliation.batching_snapshot(spark, batching_rows(steps), golden, settings)
    enrolment_request_snapshot(spark, tables, as_of, settings)
    _dual_status(spark, tables, as_of, settings)
    replace_table(spark, enrolment_tracking_rows(tables, insured, employees, batches, as_of), settings, TRACKING, layout="idkpep")
    return read_current(spark, settings, TRACKING)


def enrolment_tracking_daily_job(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return enrolment_tracking_daily(spark, SourceTables(spark, source_dir), resolve_as_of(as_of))


ENROLMENT_TRACKING_SQL = """
WITH named AS (SELECT DISTINCT refunqctr, noctrclt FROM group_contracts),
found AS (
  SELECT idkpep, COALESCE(n.noctrclt, f.noctracld) AS noctrclt, 'files' AS source
  FROM enrolment_files f LEFT JOIN named n ON n.refunqctr = f.noctracld
  UNION ALL
  SELECT s.refsrcper, COALESCE(n.noctrclt, a.noctrclt), 'staff'
  FROM (SELECT * FROM employees
        QUALIFY ROW_NUMBER() OVER (PARTITION BY refsrcper, siretemp ORDER BY datdebdetsal DESC, num_sit DESC) = 1) s
  JOIN (SELECT * FROM enrolment_steps
        WHERE typenr = 'AFFIL' AND datdebvld <= DATE '{as_of}' AND DATE '{as_of}' <= datfinvld
        QUALIFY ROW_NUMBER() OVER (PARTITION BY idesal ORDER BY datdebsttaff DESC NULLS LAST, num_enr DESC) = 1) a
    ON a.idesal = s.idesal
  LEFT JOIN named n ON n.refunqctr = a.noctrclt
  UNION ALL
  SELECT refsrcper, noctrclt, 'batches' FROM enrolment_steps WHERE typenr = 'LOT' AND statut NOT IN ('EN_DOUBLON', 'SUPPRIME')
  UNION ALL
  SELECT refsrcper, noctrclt, 'waived' FROM enrolment_steps
  WHERE typenr = 'DISP' AND datfinvld = DATE '9999-12-31' AND codsttdmedisp = 'TERMINE' AND sttdisp = 'ACCEPTE'
    AND DATE '{as_of}' < datfin
  UNION ALL
  SELECT idkpep, noctrclt, 'insured' FROM ({snapshot}) i WHERE etaas = 'VA')
SELECT idkpep, noctrclt, bool_or(source = 'files') AS in_files, bool_or(source = 'staff') AS in_staff,
       bool_or(source = 'batches') AS in_batches, bool_or(source = 'waived') AS waived, bool_or(source = 'insured') AS insured
FROM found WHERE idkpep IS NOT NULL AND noctrclt IS NOT NULL GROUP BY ALL
""".replace("{snapshot}", INSURED_SNAPSHOT_SQL)
