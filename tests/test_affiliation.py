"""Address mismatch, waiver/contract overlap, batching and employee snapshots on small built rows."""

import datetime as dt

from pyspark.sql import functions as F

from memberlens.plans import affiliation as aff
from memberlens.plans import contacts
from memberlens.sources.tables import SCHEMAS

D = dt.date
OPEN = D(9999, 12, 31)
AS_OF = D(2025, 6, 30)
TS = dt.datetime(2024, 1, 1, 12, 0, 0)


def _matches(spark, pairs):
    rows = []
    for ai, kpep, cluster in pairs:
        rows.append((ai, "RC-CTR", cluster, "M01", 1, D(2020, 1, 1), OPEN))
        rows.append((kpep, "PERS", cluster, "M01", 1, D(2020, 1, 1), OPEN))
    return spark.createDataFrame(rows, SCHEMAS["krup_matches"])


def _golden(spark, persons):
    rows = []
    for idkpep, addresses in persons:
        entries = [
            (typ, "FR", 1, street, code, town, D(2020, 1, 1), None, TS, D(2020, 1, 1), OPEN)
            for typ, street, code, town in addresses
        ]
        rows.append((idkpep, 1, 1, None, "NAME", "First", D(1980, 1, 1), D(2020, 1, 1), OPEN, [], entries))
    return spark.createDataFrame(rows, SCHEMAS["golden_persons"])


def test_best_contract_address_priorities(spark):
    rows = [
        (1, "explicit", "ADSO", "rue a", "75001", "Paris", "", D(2021, 1, 1), None, TS),
        (1, "implicit", "TEMP", "rue b", "75002", "Paris", "", D(2024, 1, 1), None, TS),
        (2, "implicit", "DOM", "rue c", "@", "Lyon", "", D(2024, 1, 1), None, TS),
        (2, "implicit", "TEMP", "rue d", None, "Lyon", "LYON CEDEX 03", D(2021, 1, 1), None, TS),
        (2, "explicit", "OTHER", "rue e", "69000", "Lyon", "", D(2024, 6, 1), None, TS),
        (3, "implicit", "DOM", "rue f", "@", "Nice", "", D(2024, 1, 1), None, TS),
    ]
    df = spark.createDataFrame(rows, contacts.CONTRACT_ADDRESS_SCHEMA)
    best = {r.num_acc: r for r in contacts.best_contract_addresses(df, AS_OF).collect()}
    assert best["1"].street == "rue a"
    assert (best["2"].street, best["2"].postcode, best["2"].town) == ("rue d", None, "LYON")
    assert best["3"].postcode == ""


def test_address_mismatch_counts_only_disagreeing_persons(spark):
    matches = _matches(spark, [("1", "KPEP1", "T1"), ("2", "KPEP2", "T2"), ("3", "KPEP3", "T3")])
    golden = _golden(
        spark,
        [
            ("KPEP1", [("CO", "Rue A ", "75001", "PARIS CEDEX 01")]),
            ("KPEP2", [("HA", "rue b", "69001", "Lyon")]),
            ("KPEP3", []),
        ],
    )
    rows = [
        (1, "explicit", "ADSO", "rue a", "75001", "Paris", "", D(2021, 1, 1), None, TS),
        (2, "explicit", "ADSO", "rue b", "69002", "Lyon", "", D(2021, 1, 1), None, TS),
        (3, "explicit", "ADSO", "rue c", "06000", "Nice", "", D(2021, 1, 1), None, TS),
    ]
    addresses = spark.createDataFrame(rows, contacts.CONTRACT_ADDRESS_SCHEMA)
    out = [r.num_acc for r in contacts.address_mismatches(golden, matches, addresses, AS_OF).collect()]
    assert out == ["2"]
    assert contacts.mismatch_address(golden, matches, addresses, AS_OF).collect()[0].volume == 1


def test_batching_drops_duplicates_before_ranking(spark):
    def row(status, day, offer="OFFGRP_OFFER1"):
        t = dt.datetime(2024, 1, day)
        return ("KPEP1", "C1", status, t, t, t.date(), t, "SANTE", t, offer, t)

    batching = spark.createDataFrame([row("LOTI", 1), row("EN_DOUBLON", 5), row("SUPPRIME", 6)], aff.BATCHING_SCHEMA)
    golden = _golden(spark, [("KPEP1", [])])
    out = aff.batching_snapshot_rows(batching, golden).collect()
    assert len(out) == 1 and out[0].stt == "LOTI" and out[0].codofr == "OFFER1" and out[0].cdrkpep == 1


def test_employee_snapshot_latest_situation_and_valid_status(spark):
    employees = spark.createDataFrame(
        [
            ("E1", "KPEP1", D(2020, 1, 1), None, "N1", "a@b", "S1", "M1", "", D(2020, 1, 1), None),
            ("E2", "KPEP1", D(2020, 1, 1), None, "N1", "a@b", "S1", "M1", "HR", D(2023, 1, 1), None),
            ("E3", "KPEP9", D(2020, 1, 1), None, "N9", "c@d", "S9", "M9", None, D(2023, 1, 1), None),
        ],
        aff.EMPLOYEE_SCHEMA,
    )
    statuses = spark.createDataFrame(
        [
            ("E2", "G1", "M01", "RC-CTR", "OLD", D(2021, 1, 1), None, D(2020, 1, 1), OPEN),
            ("E2", "G1", "M01", "RC-CTR", "NEW", D(2024, 1, 1), None, D(2020, 1, 1), OPEN),
            ("E2", "G1", "M01", "RC-CTR", "LATER", D(2025, 1, 1), None, D(2026, 1, 1), OPEN),
        ],
        aff.AFFILIATION_SCHEMA,
    )
    groups = spark.createDataFrame(
        [("G1", "G1", 1, None, "SANTE", "MESMEN_X", "M01", "RC-CTR", "VA", D(2020, 1, 1), None, D(2020, 1, 1), OPEN)],
        SCHEMAS["group_contracts"],
    )
    golden = _golden(spark, [("KPEP1", [])])
    out = aff.employee_snapshot_rows(employees, statuses, groups, golden, AS_OF).collect()
    assert [(r.idesal, r.sttaff, r.codofrorg, r.orgrh) for r in out] == [("E2", "NEW", "MESMEN_X", "HR")]


def test_dual_status_needs_a_running_waiver_and_an_active_contract(spark):
    waivers = spark.createDataFrame(
        [
            ("KPEP1", "G1", TS, D(2024, 1, 1), D(2026, 1, 1), D(2024, 1, 5), "TERMINE", "ACCEPTE", D(2024, 1, 1), OPEN),
            ("KPEP2", "G1", TS, D(2024, 1, 1), D(2025, 1, 1), D(2024, 1, 5), "TERMINE", "ACCEPTE", D(2024, 1, 1), OPEN),
        ],
        aff.WAIVER_SCHEMA,
    )
    enrol_rows = [("f.csv", "INTEG_OK", k, "G1", "1", "2", "M", "N", None, "N", "P", None, None, TS, "M01", None, None, "2024-02-01")
                  for k in ("KPEP1", "KPEP2")]
    enrolments = spark.createDataFrame(enrol_rows, SCHEMAS["enrolment_files"])
    groups = spark.createDataFrame(
        [("G1", "G1", 1, None, "SANTE", "OFF", "M01", "RC-CTR", "VA", D(2020, 1, 1), None, D(2020, 1, 1), OPEN)],
        SCHEMAS["group_contracts"],
    )
    contracts = spark.createDataFrame(
        [(f"R{i}", f"C{i}", "G1", "MESMEN_X", "M01", "RC-CTR", "VA", "N", TS, None, D(2020, 1, 1), OPEN) for i in (1, 2)],
        SCHEMAS["lake_contracts"],
    )
    insured = spark.createDataFrame(
        [(f"R{i}", str(i), "M01", "RC-CTR", "ASSPRI", 1, "VA", D(2020, 1, 1), OPEN, D(2020, 1, 1), None) for i in (1, 2)],
        SCHEMAS["lake_insured"],
    )
    matches = _matches(spark, [("1", "KPEP1", "T1"), ("2", "KPEP2", "T2")])
    golden = _golden(spark, [("KPEP1", [])])
    out = aff.dual_status(waivers, enrolments, groups, contracts, insured, matches, golden, AS_OF).collect()
    assert [(r.idkpep, r.noctr1dv, r.cdrkpep, r.contract_person_id) for r in out] == [("KPEP1", "C1", 1, "1")]


def test_funnel_counts_only_validated_enrolments_after_the_waiver(spark):
    # made-up employees K1..K3 of one site; only K1 passes every step
    employees = spark.createDataFrame(
        [(f"E{i}", f"K{i}", None, None, "N", "m", "SITE1", "M", "", D(2024, 1, 1), None) for i in (1, 2, 3)],
        aff.EMPLOYEE_SCHEMA,
    )
    statuses = spark.createDataFrame(
        [(f"E{i}", "G1", "M01", "RC-CTR", "PREAFFILIE", D(2024, 1, 1), None, D(2024, 1, 1), OPEN) for i in (1, 2, 3)],
        aff.AFFILIATION_SCHEMA,
    )
    t = dt.datetime(2024, 2, 1)

    def journey(k, status, reason):
        return (k, "G1", "M01", "RC-CTR", "SANTE", status, reason, t, D(2024, 1, 1), OPEN)

    journeys = spark.createDataFrame(
        [journey("K1", "OPB-STT-FER", "OPB-CLO-VBA"), journey("K2", "OPB-STT-FER", "OPB-CLO-ABD"),
         journey("K3", "OPB-STT-FER", "OPB-CLO-VBA")],
        aff.JOURNEY_SCHEMA,
    )
    waivers = spark.createDataFrame(
        [("K3", "G1", t, D(2024, 1, 1), D(2026, 1, 1), D(2024, 6, 1), "TERMINE", "ACCEPTE", D(2024, 1, 1), OPEN)],
        aff.WAIVER_SCHEMA,
    )
    holders = spark.createDataFrame(
        [(k, "M01", "G1", "VA", dt.datetime(2024, 3, 1)) for k in ("K1", "K2", "K3")],
        "idkpep string, codsoc string, noctrclt string, etaas string, datsscctr timestamp",
    )
    groups = spark.createDataFrame(
        [("G1", "G1", 1, None, "SANTE", "MESMEN_X", "M01", "RC-CTR", "VA", D(2020, 1, 1), None, D(2020, 1, 1), OPEN)],
        SCHEMAS["group_contracts"],
    )
    golden = _golden(spark, [("K1", []), ("K2", []), ("K3", [])])
    out = aff.funnel_no_step_affiliation(employees, statuses, journeys, waivers, holders, groups, golden, AS_OF).collect()
    assert [(r.codofrorg, r.siret, r.nbagt) for r in out] == [("MESMEN_X", "SITE1", 1)]
    later_that_day = holders.withColumn("datsscctr", F.lit(dt.datetime(2024, 6, 1, 15, tzinfo=dt.timezone.utc)))
    out = aff.funnel_no_step_affiliation(employees, statuses, journeys, waivers, later_that_day, groups, golden, AS_OF)
    assert out.first().nbagt == 2


def test_funnel_finds_the_enrolment_through_the_register_id(spark):
    # made-up employees: K1's contract is held under the register's golden id
    # P1 (same national number and names as the mail), K2's register row has
    # another first name, K3 has no national number
    rows = [
        ("E1", "K1", "1800101", "jean-luc.martin@corp.test"),
        ("E2", "K2", "1800102", "anne.durand@corp.test"),
        ("E3", "K3", None, "paul.roy@corp.test"),
    ]
    employees = spark.createDataFrame(
        [(e, k, None, None, nir, mail, "SITE1", "M", "", D(2024, 1, 1), None) for e, k, nir, mail in rows],
        aff.EMPLOYEE_SCHEMA,
    )
    statuses = spark.createDataFrame(
        [(f"E{i}", "G1", "M01", "RC-CTR", "PREAFFILIE", D(2024, 1, 1), None, D(2024, 1, 1), OPEN) for i in (1, 2, 3)],
        aff.AFFILIATION_SCHEMA,
    )
    t = dt.datetime(2024, 2, 1)
    journeys = spark.createDataFrame(
        [(k, "G1", "M01", "RC-CTR", "SANTE", "OPB-STT-FER", "OPB-CLO-VBA", t, D(2024, 1, 1), OPEN) for k in ("K1", "K2", "K3")],
        aff.JOURNEY_SCHEMA,
    )
    waivers = spark.createDataFrame([], aff.WAIVER_SCHEMA)
    holders = spark.createDataFrame(
        [(k, "M01", "G1", "VA", dt.datetime(2024, 3, 1)) for k in ("P1", "P2", "P3")],
        "idkpep string, codsoc string, noctrclt string, etaas string, datsscctr timestamp",
    )
    register = spark.createDataFrame(
        [
            ("P1", "PERS", None, None, None, "Martin", "Jean Luc", None, "1800101", None, D(2020, 1, 1), OPEN),
            ("P1", "PERS", None, None, None, "Martin", "Jean Luc", None, "1800101", None, D(2020, 1, 1), OPEN),
            ("P2", "PERS", None, None, None, "Durand", "Anna", None, "1800102", None, D(2020, 1, 1), OPEN),
            ("P3", "PERS", None, None, None, "Roy", "Paul", None, None, None, D(2020, 1, 1), OPEN),
            ("P1", "RC-CTR", None, None, None, "Martin", "Jean Luc", None, "1800101", None, D(2020, 1, 1), OPEN),
        ],
        SCHEMAS["lake_persons"],
    )
    groups = spark.createDataFrame(
        [("G1", "G1", 1, None, "SANTE", "MESMEN_X", "M01", "RC-CTR", "VA", D(2020, 1, 1), None, D(2020, 1, 1), OPEN)],
        SCHEMAS["group_contracts"],
    )
    golden = _golden(spark, [("K1", []), ("K2", []), ("K3", [])])
    args = (employees, statuses, journeys, waivers, holders, groups, golden, AS_OF)
    out = aff.funnel_no_step_affiliation(*args, register=register).collect()
    assert [(r.codofrorg, r.siret, r.nbagt) for r in out] == [("MESMEN_X", "SITE1", 1)]
    assert aff.funnel_no_step_affiliation(*args).count() == 0
