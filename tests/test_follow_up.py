"""Follow-up of enrolments against the SQL statements, and the steps of a few made-up employees."""

import datetime as dt

import pytest

from memberlens.plans import follow_up as f
from memberlens.settings import TableSettings
from memberlens.sources.storage import read_current
from memberlens.sources.tables import SCHEMAS, SourceTables
from tests.conftest import AS_OF, assert_same_rows, spark_rows

D = dt.date
END = D(9999, 12, 31)


@pytest.mark.parametrize(
    "job,sql",
    [
        (f.staff_to_enrol_job, f.STAFF_TO_ENROL_SQL),
        (f.funnel_flags_job, f.FUNNEL_FLAGS_SQL),
        (f.enrolment_tracking_daily_job, f.ENROLMENT_TRACKING_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_report_matches_sql(spark, sf_dir, duck, job, sql):
    assert_same_rows(job(spark, sf_dir, AS_OF), duck, sql.format(as_of=AS_OF.isoformat()))


@pytest.mark.parametrize("job", [f.dual_status_job, f.employee_snapshot_job, f.funnel_no_step_affiliation_job])
def test_affiliation_report_has_rows(spark, sf_dir, job):
    assert job(spark, sf_dir, AS_OF).count() > 0


def test_a_failing_step_keeps_later_tables(spark, sf_dir):
    class Broken(SourceTables):
        def __getitem__(self, name):
            if name == "enrolment_files":
                raise RuntimeError("input unavailable")
            return super().__getitem__(name)

    settings = TableSettings(schema="tracking_test")
    before = sorted(spark_rows(f.enrolment_tracking_daily(spark, SourceTables(spark, sf_dir), AS_OF, settings)))
    with pytest.raises(RuntimeError):
        f.enrolment_tracking_daily(spark, Broken(spark, sf_dir), D(2024, 6, 30), settings)
    assert sorted(spark_rows(read_current(spark, settings, f.TRACKING))) == before


def test_steps_of_made_up_employees(spark):
    step = lambda **known: tuple(known.get(c) for c in SCHEMAS["enrolment_steps"].names)
    shared = {"noctrclt": "G1", "codsoc": "M1", "datdebvld": D(2024, 1, 1), "datfinvld": END}
    announced = lambda n, who, day: step(**shared, num_enr=n, typenr="AFFIL", idesal=who, sttaff="PREAFFILIE", datdebsttaff=day)
    moved = lambda n, who, day, **more: step(
        **shared, num_enr=n, typenr="PARC", refsrcper=who, hrdtsttoppbesn=dt.datetime(2024, *day, 12, tzinfo=dt.timezone.utc),
        **{"avenant": False, "codsttoppbesn": "OPB-STT-FER"} | more,
    )
    waived = lambda n, who, day, **more: step(
        **shared, num_enr=n, typenr="DISP", refsrcper=who, datvld=day, datdeb=day, datfin=D(2026, 1, 1),
        **{"codsttdmedisp": "TERMINE", "sttdisp": "ACCEPTE"} | more,
    )
    steps = [
        announced(1, 1, D(2024, 2, 1)), announced(2, 1, D(2024, 1, 10)), announced(3, 2, D(2024, 5, 1)), announced(4, 3, None),
        moved(5, "K1", (1, 20)), moved(6, "K1", (2, 20), codmtfcltoppbesn="OPB-CLO-VBA"), moved(7, "K1", (9, 1), avenant=True),
        moved(8, "K2", (4, 1)), waived(9, "K1", D(2024, 3, 5)), waived(10, "K2", D(2024, 3, 5), sttdisp="REFUSE"),
    ]
    person = lambda n, who, id_, mail, last=END: (
        n, who, id_, "M1", "SITE", "VA", f"M{n}", None, "180", mail, None, None, D(2024, 1, 1), None, D(2020, 1, 1), last
    )
    employees = [
        person(1, 1, "K1", "jean-luc.roy@corp.test"), person(2, 2, "K2", "anne@corp.test"), person(3, 3, "K3", None),
        person(4, 1, "K9", "x", D(2021, 1, 1)),
    ]
    register = [
        (id_, "180", married, "Roy", first, None, D(2020, 1, 1), END)
        for id_, married, first in [("P1", None, "Jean Luc"), ("P2", "ROY", "JEAN LUC"), ("P3", "Martin", "Jean Luc")]
    ]
    time = lambda month, day: dt.datetime(2024, month, day, 8, tzinfo=dt.timezone.utc)
    snapshot = spark.createDataFrame(
        [("P2", "G1", "M1", "VA", time(3, 1)), ("P2", "G1", "M1", "VA", time(3, 9)), ("K1", "G1", "M1", "RE", time(3, 8)),
         ("K2", "G1", "M1", "VA", time(4, 2))],
        "idkpep string, noctrclt string, codsoc string, etaas string, datsscctr timestamp",
    )
    feed = spark.createDataFrame(steps + steps[:2], SCHEMAS["enrolment_steps"])
    staff = f.staff_to_enrol(
        feed, spark.createDataFrame(employees, SCHEMAS["employees"]), spark.createDataFrame(register, SCHEMAS["pers_persons"]), AS_OF
    )
    assert {(r.idkpep, r.dat_demaff, r.idkpep_per) for r in staff.collect()} == {
        ("K1", D(2024, 1, 10), "P1"), ("K1", D(2024, 1, 10), "P2"), ("K2", D(2024, 5, 1), None)
    }
    found = {r.idkpep: tuple(r)[4:] for r in f.funnel_flags(staff, feed, snapshot).collect()}
    assert found == {
        "K1": (D(2024, 1, 10), D(2024, 2, 20), D(2024, 2, 20), D(2024, 3, 5), D(2024, 3, 9), False),
        "K2": (D(2024, 5, 1), D(2024, 4, 1), None, None, D(2024, 4, 2), True),
    }
