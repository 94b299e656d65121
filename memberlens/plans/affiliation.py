"""Affiliation snapshots: waivers against contracts, enrolment batching, employees.

These jobs read the affiliation platform's own records (waivers, batching
rows, employee situations and affiliation statuses) next to the contract
tables. Their schemas are declared here; each job takes those records as
DataFrames, so it runs the same on the platform's tables and on any copy.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.functions import text
from memberlens.functions.dates import OPEN_END, after_start_of, utc_date, valid_closed
from memberlens.operators import identity as ident
from memberlens.operators.joins import join_either_key
from memberlens.operators.temporal import top_per_key
from memberlens.plans.enrolment import live_group_contracts
from memberlens.settings import TableSettings
from memberlens.sources.storage import read_current, replace_table

# Waivers (exemptions) requested by employees: the person is the golden id.
WAIVER_SCHEMA = (
    "refsrcper string, noctrclt string, datenr timestamp, datdeb date, datfin date, datvld date, "
    "codsttdmedisp string, sttdisp string, datdebvld date, datfinvld date"
)
# Enrolment batching rows of the affiliation platform.
BATCHING_SCHEMA = (
    "idkpep string, numero_contrat string, statut string, date_creation timestamp, "
    "date_attente_lotissement timestamp, date_lotissement date, date_publication timestamp, "
    "nature_contrat string, datgestaffil timestamp, codofr string, datapp timestamp"
)
# Employee situations per employer site: refsrcper is the golden id.
EMPLOYEE_SCHEMA = (
    "idesal string, refsrcper string, datdebsal date, datfinsal date, nirsal string, mailemp string, "
    "siretemp string, matrh string, orgrh string, datdebdetsal date, datfindetsal date"
)
# Affiliation statuses of an employee on a collective contract.
AFFILIATION_SCHEMA = (
    "idesal string, refunqctr string, codsoc string, iderefapl string, sttaff string, datdebsttaff date, "
    "datfinsttaff date, datdebvld date, datfinvld date"
)

FINISHED = "TERMINE"  # waiver request processing finished
ACCEPTED = "ACCEPTE"  # waiver accepted
DROPPED_BATCH_STATES = ["EN_DOUBLON", "SUPPRIME"]  # duplicate or deleted batching rows
OFFER_CODE_START = 8  # the offer code of a batching row starts at this character
NO_HR_ORGANISATION = "Z#"


# ---------------------------------------------------------------- dual_status


def running_waivers(waivers: DataFrame, enrolments: DataFrame) -> DataFrame:
    """Accepted, finished current waivers joined to the enrolment rows of the same person and contract."""
    accepted = waivers.filter(
        (F.col("datfinvld") == F.lit(dt.date(9999, 12, 31)))
        & (F.col("codsttdmedisp") == FINISHED)
        & (F.col("sttdisp") == ACCEPTED)
    ).select(
        F.col("refsrcper").alias("idkpep"), F.col("noctrclt").alias("noctracld"),
        F.col("datenr").alias("dateenrdisp"), F.col("datdeb").alias("datedebdisp"),
        F.col("datfin").alias("datefindisp"), F.col("datvld").alias("datevalidationdisp"),
    )
    return (
        enrolments.select("idkpep", "noctracld", F.try_to_date("dataff").alias("dataff"))
        .join(accepted, ["idkpep", "noctracld"])
        .distinct()
    )


def active_contract_holders(
    groups: DataFrame, contracts: DataFrame, insured: DataFrame, matches: DataFrame, as_of: dt.date, insured_types: list[str]
) -> DataFrame:
    """Golden ids holding an active individual contract under a valid group contract.

    Validity here is half-open (end day excluded) and the identity bridge
    uses the matching flag (``sttvld`` 1) rather than dates.
    """
    d = F.lit(as_of)

    def half_open(df: DataFrame) -> F.Column:
        return (df["datdebvld"] <= d) & (df["datfinvld"] > d)

    live_groups = groups.filter(half_open(groups) & (F.col("idrefapl") == ident.CONTRACT_SYSTEM)).select("noctrclt").distinct()
    active = contracts.filter(half_open(contracts) & (F.col("codsttctr") == "VA")).select(
        "refunqctr", "noctrclt", "noctr1dv", "datsscctr", "datfinctr", "codofrorg"
    ).distinct()
    active = active.join(live_groups, "noctrclt", "left_semi")
    holders = (
        insured.filter(half_open(insured) & F.col("codtypas").isin(insured_types)).select("refunqctr", "refsrcper").distinct()
    )
    flagged = matches.filter(F.col("sttvld") == 1)
    ai = flagged.select(F.col("id_source").alias("refsrcper"), "target_record").distinct()
    golden = flagged.filter(F.col("source_system") == ident.GOLDEN_SYSTEM).select(
        "target_record", F.col("id_source").alias("idkpep")
    ).distinct()
    ids = ai.join(golden, "target_record").select("refsrcper", "idkpep").distinct()
    return (
        holders.join(active, "refunqctr")
        .join(ids, "refsrcper")
        .select(
            F.col("refsrcper").alias("contract_person_id"), "idkpep", "noctr1dv", "datsscctr", "datfinctr", "codofrorg",
            F.col("noctrclt").alias("noctracld"),
        )
        .distinct()
    )


def dual_status(
    waivers: DataFrame,
    enrolments: DataFrame,
    groups: DataFrame,
    contracts: DataFrame,
    insured: DataFrame,
    matches: DataFrame,
    golden: DataFrame,
    as_of: dt.date,
    insured_types: tuple[str, ...] = ("ASSPRI",),
) -> DataFrame:
    """Golden persons both exempted (waiver still running at ``as_of``) and enrolled on the same group contract."""
    waived = running_waivers(waivers, enrolments).filter(F.lit(as_of) < F.col("datefindisp"))
    holders = active_contract_holders(groups, contracts, insured, matches, as_of, list(insured_types))
    both = waived.join(holders, ["idkpep", "noctracld"])
    return ident.with_surrogate(both, golden).select(
        "cdrkpep", "codofrorg", "idkpep", "noctracld", "dataff", "dateenrdisp", "datedebdisp", "datefindisp",
        "contract_person_id", "noctr1dv", utc_date("datsscctr").alias("datsscctr"), utc_date("datfinctr").alias("datfinctr"),
        "datevalidationdisp",
    ).distinct()


def dual_status_snapshot(spark: SparkSession, rows: DataFrame, settings: TableSettings | None = None) -> DataFrame:
    settings = settings or TableSettings()
    replace_table(spark, rows, settings, "dual_status", layout="cdrkpep", hot_value=-1)
    return read_current(spark, settings, "dual_status")


# ---------------------------------------------------------------- batching_snapshot


def batching_snapshot_rows(batching: DataFrame, golden: DataFrame) -> DataFrame:
    """Latest batching row per (golden id, contract) once duplicates and deletions are removed."""
    kept = batching.filter(~F.col("statut").isin(DROPPED_BATCH_STATES))
    latest = top_per_key(kept, ["idkpep", "numero_contrat"], [F.col("datapp")])
    return ident.with_surrogate(latest, golden).select(
        "cdrkpep", "idkpep", F.col("statut").alias("stt"), F.col("date_creation").alias("datcrea"),
        F.col("date_attente_lotissement").alias("datattlot"), F.col("date_lotissement").alias("datlot"),
        F.col("date_publication").alias("datpub"), F.col("nature_contrat").alias("natctr"),
        F.col("numero_contrat").alias("noctr"), "datgestaffil",
        F.substring("codofr", OFFER_CODE_START, 1 << 30).alias("codofr"),
    )


def batching_snapshot(spark: SparkSession, batching: DataFrame, golden: DataFrame, settings: TableSettings | None = None) -> DataFrame:
    settings = settings or TableSettings()
    replace_table(spark, batching_snapshot_rows(batching, golden), settings, "batching", layout="cdrkpep", hot_value=-1)
    return read_current(spark, settings, "batching")


# ---------------------------------------------------------------- employee_snapshot


def employee_snapshot_rows(
    employees: DataFrame, statuses: DataFrame, groups: DataFrame, golden: DataFrame, as_of: dt.date
) -> DataFrame:
    """Each employee's latest situation per employer with the latest valid affiliation status.

    Situations are ranked without a validity filter (latest detail start per
    person and site); statuses are those valid at ``as_of``, latest start per
    employee; the collective contract's offer is attached when one is live.
    """
    situation = top_per_key(employees, ["refsrcper", "siretemp"], [F.col("datdebdetsal")])
    situation = ident.with_surrogate(situation, golden, key="refsrcper")
    status = top_per_key(statuses.filter(valid_closed(as_of)), ["idesal"], [F.col("datdebsttaff")])
    offers = live_group_contracts(groups, as_of).select(
        F.col("refunqctr").alias("_ref"), F.col("codsoc").alias("_soc"), "codofrorg"
    )
    status = status.join(offers, (F.col("refunqctr") == F.col("_ref")) & (F.col("codsoc") == F.col("_soc")), "left")
    return situation.join(status.drop("_ref", "_soc"), "idesal").select(
        "cdrkpep", "idesal", F.col("refsrcper").alias("idkpep"), "datdebsal", "datfinsal", "nirsal", "mailemp",
        F.col("siretemp").alias("siret"), "matrh",
        F.when(F.col("orgrh").isNull() | (F.col("orgrh") == ""), F.lit(NO_HR_ORGANISATION)).otherwise(F.col("orgrh")).alias("orgrh"),
        "datdebdetsal", "datfindetsal", "refunqctr", "codsoc", "iderefapl", "sttaff", "datdebsttaff", "datfinsttaff",
        "codofrorg",
    )


def employee_snapshot(
    spark: SparkSession, employees: DataFrame, statuses: DataFrame, groups: DataFrame, golden: DataFrame,
    as_of: dt.date, settings: TableSettings | None = None,
) -> DataFrame:
    settings = settings or TableSettings()
    rows = employee_snapshot_rows(employees, statuses, groups, golden, as_of)
    replace_table(spark, rows, settings, "employees", layout="cdrkpep", hot_value=-1)
    return read_current(spark, settings, "employees")


# ---------------------------------------------------------------- funnel_no_step_affiliation

# Enrolment journey status rows of an employee on a collective contract.
JOURNEY_SCHEMA = (
    "refsrcper_cne string, noctrclt string, codsoc string, idrefapl string, codfambesn string, "
    "codsttoppbesn string, codmtfcltoppbesn string, hrdtsttoppbesn timestamp, datdebvld date, datfinvld date"
)
PRE_ENROLLED = "PREAFFILIE"  # affiliation status of a pre-enrolled employee
JOURNEY_CLOSED = "OPB-STT-FER"  # journey status: closed
CLOSED_VALIDATED = "OPB-CLO-VBA"  # journey closing reason: validated
NO_WAIVER_DATE = dt.date(1900, 1, 1)  # stands for "no accepted waiver" in date comparisons


def register_ids(register: DataFrame) -> DataFrame:
    """Current golden persons of the natural-person register, keyed by national number and names.

    Names are upper-cased (the usage name, else the birth name) so that the
    match ignores case.
    """
    current = register.filter((F.col("idrefapl") == ident.GOLDEN_SYSTEM) & (F.col("datfinvld") == F.lit(OPEN_END)))
    return current.select(
        F.col("noinsee").alias("_nir"),
        F.upper(F.coalesce("nmusg", "nmnai")).alias("_nom"),
        F.upper("pnusu").alias("_prenom"),
        F.col("refsrcper").alias("idkpep_per"),
    ).distinct()


def pre_enrolled(employees: DataFrame, statuses: DataFrame, register: DataFrame | None = None) -> DataFrame:
    """First pre-enrolment per (golden id, collective contract), with the employee's site and identity.

    ``idkpep_per`` is the golden id the natural-person register gives for the
    employee's national number and names (first name from the work mail's
    first dot field, hyphens read as spaces; last name from its second
    field); NULL without a register or a match. Employees without a national
    number are spread over all partitions instead of meeting in the NULL key.
    """
    pre = statuses.filter(F.col("sttaff") == PRE_ENROLLED).select("idesal", "refunqctr", "codsoc", "datdebsttaff")
    people = employees.select("idesal", F.col("refsrcper").alias("idkpep"), "siretemp", "nirsal", "mailemp")
    joined = pre.join(people, "idesal")
    first = top_per_key(joined, ["idkpep", "refunqctr"], [-F.unix_date("datdebsttaff")])
    out = first.select(
        "idkpep", F.col("refunqctr").alias("codctrcol"), "codsoc", F.col("siretemp").alias("siret"), "nirsal", "mailemp"
    )
    if register is None:
        return out.withColumn("idkpep_per", F.lit(None).cast("string")).drop("mailemp")
    spread = F.concat(F.lit("\u0000"), F.xxhash64(*[F.col(c) for c in out.columns]).cast("string"))
    keyed = out.select(
        "*",
        F.coalesce(F.col("nirsal"), spread).alias("_k"),
        F.upper(text.mail_local_part("mailemp", 2)).alias("_n"),
        F.upper(F.translate(text.mail_local_part("mailemp", 1), "-", " ")).alias("_p"),
    )
    matched = keyed.join(
        register_ids(register),
        (F.col("_k") == F.col("_nir")) & (F.col("_n") == F.col("_nom")) & (F.col("_p") == F.col("_prenom")),
        "left",
    )
    return matched.select("idkpep", "codctrcol", "codsoc", "siret", "nirsal", "idkpep_per")


def journey_keys(journeys: DataFrame, condition) -> DataFrame:
    """Distinct (golden id, company, collective contract) having a journey row meeting ``condition``."""
    return journeys.filter(condition).select(
        F.col("refsrcper_cne").alias("idkpep"), "codsoc", F.col("noctrclt").alias("codctrcol")
    ).distinct()


def accepted_waiver_dates(waivers: DataFrame) -> DataFrame:
    """Date of the accepted waiver of the top-ranked current waiver per (person, contract), else NULL."""
    current = waivers.filter(F.col("datfinvld") == F.lit(dt.date(9999, 12, 31)))
    open_end = F.lit(dt.date(9999, 12, 31))
    rank = [F.col("codsttdmedisp"), F.coalesce("datfin", open_end), F.col("datdeb"), F.col("datvld")]
    top = top_per_key(current, ["refsrcper", "noctrclt"], rank)
    accepted = (F.col("codsttdmedisp") == FINISHED) & (F.col("sttdisp") == ACCEPTED)
    return top.select(
        F.col("refsrcper").alias("idkpep"), F.col("noctrclt").alias("codctrcol"),
        F.when(accepted, F.col("datvld")).alias("datdispense"),
    )


def funnel_no_step_affiliation(
    employees: DataFrame,
    statuses: DataFrame,
    journeys: DataFrame,
    waivers: DataFrame,
    holders: DataFrame,
    groups: DataFrame,
    golden: DataFrame,
    as_of: dt.date,
    offer_mark: str = "MESMEN",
    register: DataFrame | None = None,
) -> DataFrame:
    """Employees enrolled by default, per men's-health offer and employer site.

    Counted: pre-enrolled employees whose journey on the contract was closed
    and closed as validated, who then hold an active individual contract
    (``holders``: golden id, company, group contract, state, subscription
    time) subscribed after the day of their accepted waiver began, if any, under a
    live collective contract of the offer range, and who are in the golden
    register. The enrolment is found through the employee's golden id or
    the one the natural-person ``register`` gives them (an either-key join).
    Every other step is a join on (golden id, company, contract), each side
    first reduced to distinct keys.
    """
    keys = ["idkpep", "codsoc", "codctrcol"]
    population = pre_enrolled(employees, statuses, register)
    closed = journey_keys(journeys, F.col("codsttoppbesn") == JOURNEY_CLOSED)
    validated = journey_keys(journeys, F.col("codmtfcltoppbesn") == CLOSED_VALIDATED)
    steps = population.join(closed, keys, "left_semi").join(validated, keys, "left_semi")
    waived = accepted_waiver_dates(waivers)
    enrolled = holders.filter(F.col("etaas") == "VA").select(
        F.col("idkpep").alias("enrolled_id"), "codsoc", F.col("noctrclt").alias("codctrcol"), "datsscctr"
    )
    after_waiver = (
        join_either_key(
            steps.join(waived, ["idkpep", "codctrcol"], "left"), enrolled,
            ("idkpep", "idkpep_per"), "enrolled_id", ["codsoc", "codctrcol"],
        )
        .filter(after_start_of(F.coalesce("datdispense", F.lit(NO_WAIVER_DATE)), "datsscctr"))
        .select("idkpep", "codsoc", "codctrcol", "siret")
        .distinct()
    )
    offers = live_group_contracts(groups, as_of).select(
        F.col("noctrclt").alias("codctrcol"), "codsoc", "codofrorg"
    ).filter(F.col("codofrorg").contains(offer_mark)).distinct()
    in_register = golden.filter(F.col("datfinvld") == F.lit(dt.date(9999, 12, 31))).select("idkpep").distinct()
    counted = after_waiver.join(offers, ["codctrcol", "codsoc"]).join(in_register, "idkpep", "left_semi")
    return counted.groupBy("codofrorg", "siret").agg(F.countDistinct("idkpep").alias("nbagt"))
