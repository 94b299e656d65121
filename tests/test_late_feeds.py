"""Streams that correct earlier results: stalled journeys, cancellations with reasons; spans from daily sketches."""

import datetime as dt
import itertools
import uuid

import pytest
from pyspark.sql import functions as F

from memberlens.plans import spans
from memberlens.settings import TableSettings
from memberlens.sources.storage import storage_root
from memberlens.sources.tables import SCHEMAS, read_table
from memberlens.streaming import reasons, stalls
from tests.conftest import AS_OF, assert_same_rows, duck_rows, spark_rows

UTC = dt.timezone.utc


def _settings():
    return TableSettings(schema="late_feeds", suffix="_" + uuid.uuid4().hex[:8])


def _folder(spark, settings):
    return f"{storage_root(spark, settings)}/{settings.schema}/in{settings.suffix}"


def _rows(spark, table, rows):
    """Rows given as dictionaries; columns left out are NULL."""
    schema = SCHEMAS[table]
    return spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)


def _move(journey, at, status="OPB-STT-ENC", **other):
    return {"typenr": "PARC", "avenant": False, "ideoppbesn": journey, "refsrcper": "p", "hrdtsttoppbesn": at, "codsttoppbesn": status} | other


def _at(month, day, hour=12, minute=0):
    return dt.datetime(2025, month, day, hour, minute, tzinfo=UTC)


def _stalls(df):
    rows = df.select("ideoppbesn", F.unix_seconds("stalled_since"), "codsttoppbesn", F.unix_seconds("resumed")).collect()
    return sorted(tuple(r) for r in rows)


def _seconds(at):
    return int(at.timestamp())


def test_stalls_on_built_rows(spark):
    steps = _rows(spark, "enrolment_steps", [
        _move(1, _at(1, 1), "A"), _move(1, _at(1, 1), "B"), _move(1, _at(1, 1, 9), "C"), _move(1, _at(1, 31, 12, 1), "D"),  # a minute late
        _move(2, _at(1, 1)), _move(2, _at(1, 31)),  # just in time, then no move
        _move(3, _at(1, 1)), _move(3, _at(1, 2), stalls.JOURNEY_CLOSED), _move(3, _at(5, 1)),  # closed
        _move(4, _at(1, 1)), _move(4, _at(3, 1), stalls.JOURNEY_CLOSED),  # closed after it stalled
        _move(5, _at(1, 1), avenant=True), _move(6, _at(1, 1), typenr="LOT"), _move(7, None), _move(None, _at(1, 1)),
        _move(8, _at(1, 1), avenant=None), _move(9, _at(2, 10)),  # time not up yet
    ])
    moved = stalls.journey_days(steps)
    first = (1, _seconds(_at(1, 1)), "B", _seconds(_at(1, 31, 12, 1)))
    assert _stalls(stalls.stalled_journeys(moved, dt.date(2025, 1, 30))) == []
    assert _stalls(stalls.stalled_journeys(moved, dt.date(2025, 1, 31))) == [first, (4, _seconds(_at(1, 1)), "OPB-STT-ENC", None)]
    assert _stalls(stalls.stalled_journeys(moved, dt.date(2025, 3, 2))) == [
        first, (1, _seconds(_at(1, 31, 12, 1)), "D", None), (2, _seconds(_at(1, 31)), "OPB-STT-ENC", None),
        (4, _seconds(_at(1, 1)), "OPB-STT-ENC", _seconds(_at(3, 1))),
    ]
    with pytest.raises(ValueError):
        stalls.stalled_journeys(moved, AS_OF, days=0)


def test_late_move_takes_a_stall_back_after_a_restart(spark):
    settings = _settings()
    folder, day = _folder(spark, settings), dt.date(2025, 3, 15)
    assert stalls.stalls_result(spark, settings, day).count() == 0

    def arrive(i, rows):
        _rows(spark, "enrolment_steps", rows).write.parquet(f"{folder}/load_{i}")
        stalls.start_stalls_stream(spark, f"{folder}/load_*", settings).awaitTermination()

    arrive(0, [_move(1, _at(2, 20)), _move(1, _at(1, 1))])
    assert _stalls(stalls.stalls_result(spark, settings, day)) == [(1, _seconds(_at(1, 1)), "OPB-STT-ENC", _seconds(_at(2, 20)))]
    arrive(1, [_move(1, _at(1, 25)), _move(1, _at(1, 1))])
    assert _stalls(stalls.stalls_result(spark, settings, day)) == []
    # Time passes and no row arrives.
    assert _stalls(stalls.stalls_result(spark, settings, dt.date(2025, 3, 22))) == [(1, _seconds(_at(2, 20)), "OPB-STT-ENC", None)]


def test_stalls_match_sql(spark, sf_dir, duck):
    got = stalls.stalled_journeys(stalls.journey_days(read_table(spark, sf_dir, "enrolment_steps")), AS_OF)
    assert got.count() > 0
    assert_same_rows(got, duck, stalls.STALLED_JOURNEYS_SQL.format(as_of=AS_OF))


def _act(contract, op, annuls=None, **other):
    return {
        "num_ctr_indiv": contract, "code_acte_gest": "ACRE", "etat_ope": "VA", "type_ope": "1", "num_ope_niv_0": op,
        "ope_ann": annuls, "code_soc_appart": "S", "date_cre": _at(1, 1),
    } | other


def _version(contract, reason, dated, **other):
    return {"num_ctr_indiv": contract, "ind_invalid": "N", "motif_resiliation": reason, "datapp": dated} | other


OPS = [
    [_act(1, 10), _act(1, 10), _act(2, 20), _act(3, 30)],
    [_act(3, 31, annuls=30, type_ope="2"), _act(4, 40), _act(4, 41, annuls=40, code_acte_gest="ACSO")],
]
VERSIONS = [
    [_version(1, "OLD", dt.date(2024, 1, 1)), _version(1, "ANY", None), _version(3, "X", dt.date(2024, 1, 1))],
    [_version(1, "NEW", dt.date(2025, 1, 1)), _version(2, "@", None), _version(2, None, None), _version(4, "Y", None, ind_invalid="O")],
]


def test_reasons_for_any_order_of_arrival(spark):
    for first_ops, first_versions in itertools.product((0, 1), (0, 1)):
        settings = _settings()
        folder = _folder(spark, settings)
        for i in (0, 1):
            _rows(spark, "src_operations", OPS[i ^ first_ops]).write.parquet(f"{folder}/ops_{i}")
            _rows(spark, "src_contract_versions", VERSIONS[i ^ first_versions]).write.parquet(f"{folder}/versions_{i}")
            reasons.start_reasons_stream(spark, f"{folder}/ops_*", f"{folder}/versions_*", settings).awaitTermination()
            got = reasons.reasons_result(spark, settings).select("num_ope_niv_0", "motif_resiliation").collect()
            if i == 0 and not first_ops and not first_versions:
                assert {tuple(r) for r in got} == {(10, "OLD"), (10, "ANY"), (20, None), (30, "X")}
        assert sorted(map(str, map(tuple, got))) == sorted(map(str, [(10, "NEW"), (10, "ANY"), (20, None), (40, None)]))


def test_reasons_match_sql(spark, sf_dir, duck):
    tables = [read_table(spark, sf_dir, name) for name in ("src_operations", "src_contract_versions")]
    got = reasons.cancellations_with_reasons(reasons.cancellation_facts(*tables))
    assert_same_rows(got, duck, reasons.CANCELLATIONS_WITH_REASONS_SQL)


def _exact_spans(acts):
    """Brute force over (month, kind, contract)."""
    months = sorted({m for m, _, _ in acts})
    for first, last in itertools.combinations_with_replacement(months, 2):
        held = [{c for m, k, c in acts if first <= m <= last and k == kind} for kind in ("s", "c")]
        yield (first, last), (len(held[0]), len(held[1]), len(held[0] & held[1]), len(held[0] | held[1]))


def test_spans_are_close_to_exact_counts(spark, sf_dir, duck):
    got = {(r[0], r[1]): r[2:] for r in spans.subscriptions_by_span_job(spark, sf_dir, _settings()).collect()}
    acts = duck_rows(duck, """
        SELECT DISTINCT CAST(date_trunc('month', timezone('UTC', date_cre)) AS DATE), CASE WHEN code_acte_gest = 'ACRE' THEN 'c' ELSE 's' END, num_ctr_indiv
        FROM src_operations o
        WHERE etat_ope = 'VA' AND (code_acte_gest IN ('ACSO', 'AC21') OR code_acte_gest = 'ACRE' AND type_ope = '1' AND NOT EXISTS (
          SELECT 1 FROM src_operations a WHERE a.num_ctr_indiv = o.num_ctr_indiv AND a.code_acte_gest = 'ACRE' AND a.ope_ann = o.num_ope_niv_0))
    """)
    want = dict(_exact_spans(acts))
    assert got.keys() == want.keys() and len(want) > 10
    for span, (subscribed, cancelled, both, any_act) in want.items():
        assert got[span][0] == pytest.approx(subscribed, rel=0.05) and got[span][1] == pytest.approx(cancelled, rel=0.05)
        assert abs(got[span][2] - both) <= 0.05 * any_act


def test_spans_beyond_the_exact_size_of_a_sketch(spark):
    n = 100_000
    base = spark.range(n).select(F.col("id").alias("contract"))
    acts = base.select("contract", F.lit("ACSO").alias("code"), F.lit(0).alias("op")).union(
        base.where("contract % 10 = 0").select("contract", F.lit("ACRE"), F.lit(1))
    )
    ops = acts.select(
        F.col("contract").alias("num_ctr_indiv"), F.col("code").alias("code_acte_gest"), F.lit("VA").alias("etat_ope"),
        F.lit("1").alias("type_ope"), (F.col("contract") * 2 + F.col("op")).alias("num_ope_niv_0"), F.lit(None).cast("long").alias("ope_ann"),
        F.lit("S").alias("code_soc_appart"), F.timestamp_seconds(F.lit(1_735_732_800) + F.col("contract") % 50 * 86_400).alias("date_cre"),
    )
    rows = spark_rows(spans.contracts_by_span(spans.daily_contract_sketches(ops)))
    whole = max(rows, key=lambda r: r[2])
    assert len(rows) == 3
    assert whole[2] == pytest.approx(n, rel=0.05) and whole[3] == pytest.approx(n / 10, rel=0.05)
    assert abs(whole[4] - n / 10) <= 0.05 * n
