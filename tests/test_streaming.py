"""Merge store and cancellation stream on small loads built here, in several orders."""

import datetime as dt
import itertools
import uuid

from pyspark.sql import functions as F

from memberlens.plans import operations
from memberlens.settings import TableSettings
from memberlens.sources.storage import storage_root
from memberlens.sources.tables import SCHEMAS
from memberlens.streaming import merge
from memberlens.streaming import operations as streams
from tests.conftest import spark_rows


def _ts(y, m, d):
    return dt.datetime(y, m, d, 10, 0)


# (contract, act, state, type, op id, annulled op id, company, created)
ROWS = [
    (1, "ACRE", "VA", "1", 10, None, "S1", _ts(2024, 3, 5)),  # cancelled, annulled later by 11
    (1, "ACRE", "VA", "1", 11, 10, "S1", _ts(2025, 2, 1)),  # annulment in another year
    (2, "ACRE", "VA", "1", 20, None, "S1", _ts(2024, 3, 5)),  # stays cancelled
    (2, "ACRE", "VA", "1", 20, None, "S1", _ts(2024, 3, 5)),  # repeated copy
    (3, "ACRE", "VA", "1", 30, None, "S2", _ts(2024, 3, 5)),
    (3, "ACSO", "VA", "1", 31, 30, "S2", _ts(2024, 4, 1)),  # other act code: does not annul 30
    (4, "ACSO", "VA", "1", 40, None, "S2", _ts(2023, 12, 31)),
    (4, "ACSO", "AN", "1", 41, 41, "S2", _ts(2023, 12, 31)),  # annuls itself
    (5, "ACRE", "VA", "2", 50, None, "S1", _ts(2024, 3, 6)),  # not a cancellation (type 2)
    (6, "ACRE", "VA", "1", 60, None, None, _ts(2024, 3, 6)),  # no company
]


def _ops(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["src_operations"])


def _settings(prefix):
    return TableSettings(schema="stream_test", prefix=prefix, suffix="_" + uuid.uuid4().hex[:8])


def test_merge_equals_batch_result_for_any_order_and_reload(spark):
    want = sorted(spark_rows(operations.effective_operations(_ops(spark, ROWS))))
    loads = [ROWS[i::3] for i in range(3)]
    for order in itertools.permutations(range(3)):
        settings = _settings("merge")
        for i in [order[0], order[1], order[1], order[2]]:
            merge.merge_operation_load(spark, _ops(spark, loads[i]), settings)
        assert sorted(spark_rows(merge.effective_operations_table(spark, settings))) == want, order


def test_merge_store_is_found_again_by_a_new_session(spark):
    settings = _settings("recover")
    merge.merge_operation_load(spark, _ops(spark, ROWS[:5]), settings)
    merge.merge_operation_load(spark, _ops(spark, ROWS[5:]), settings)
    want = sorted(spark_rows(merge.effective_operations_table(spark, settings)))
    other = spark.newSession()
    assert sorted(spark_rows(merge.effective_operations_table(other, settings))) == want


def _files(store):
    return {r[0] for r in store.select(F.input_file_name()).distinct().collect()}


def test_merge_adds_files_and_leaves_existing_ones(spark):
    settings = _settings("append")
    merge.merge_operation_load(spark, _ops(spark, ROWS), settings)
    before = _files(merge.operation_store(spark, settings))
    late = [(2, "ACRE", "VA", "1", 21, 20, "S1", _ts(2025, 2, 2))]  # annuls op 20 of March 2024
    merge.merge_operation_load(spark, _ops(spark, late), settings)
    assert before < _files(merge.operation_store(spark, settings))
    want = sorted(spark_rows(operations.effective_operations(_ops(spark, ROWS + late))))
    assert sorted(spark_rows(merge.effective_operations_table(spark, settings))) == want


def test_compaction_keeps_the_effective_operations_also_for_later_loads(spark):
    settings = _settings("compact")
    merge.compact_operation_store(spark, settings)  # nothing to do yet
    for i in range(3):
        merge.merge_operation_load(spark, _ops(spark, ROWS[i::4]), settings)
        merge.compact_operation_store(spark, settings)
    assert merge.operation_store(spark, settings).select("load").distinct().count() == 1
    merge.merge_operation_load(spark, _ops(spark, ROWS[3::4]), settings)
    want = sorted(spark_rows(operations.effective_operations(_ops(spark, ROWS))))
    assert sorted(spark_rows(merge.effective_operations_table(spark, settings))) == want


def _cancellation_rows(spark, df):
    return sorted(spark_rows(df.select("day", "code_soc_appart", "volume")), key=repr)


def test_cancellation_stream_retracts_late_annulments_and_resumes(spark):
    want = _cancellation_rows(
        spark, streams.daily_cancellation_counts(streams.operation_outcomes(_ops(spark, ROWS)))
    )
    settings = _settings("cancel")
    folder = f"{storage_root(spark, settings)}/stream_test/{settings.folder_name('in')}"
    order = [ROWS[0], ROWS[2], ROWS[4], ROWS[8], ROWS[9]], [ROWS[1], ROWS[3], ROWS[5]], [ROWS[6], ROWS[7]]
    seen = []
    for i, load in enumerate(order):
        _ops(spark, load).write.parquet(f"{folder}/load_{i}")
        streams.start_cancellations_stream(spark, f"{folder}/load_*", settings).awaitTermination()
        seen.append(_cancellation_rows(spark, streams.cancellations_result(spark, settings)))
    # After the first load contract 1 counts on 2024-03-05; the annulment in load 2 removes it.
    first_day = [r for r in seen[0] if r[0] == dt.date(2024, 3, 5) and r[1] == "S1"]
    assert first_day == [(dt.date(2024, 3, 5), "S1", 2)]
    assert seen[-1] == want
    assert (dt.date(2024, 3, 5), "S1", 1) in want and (dt.date(2024, 3, 5), "S2", 1) in want
    # A restart with nothing new changes nothing.
    streams.start_cancellations_stream(spark, f"{folder}/load_*", settings).awaitTermination()
    assert _cancellation_rows(spark, streams.cancellations_result(spark, settings)) == want
    streams.compact_outcomes(spark, settings)
    assert _cancellation_rows(spark, streams.cancellations_result(spark, settings)) == want


def test_subscription_stream_accepts_late_rows_and_counts_repeats_once(spark):
    settings = _settings("subs")
    folder = f"{storage_root(spark, settings)}/stream_test/{settings.folder_name('in')}"
    day = _ts(2024, 3, 5)
    loads = [
        [(1, "ACSO", "VA", "1", 100, None, "S1", day), (2, "AC21", "VA", "1", 200, None, "S1", day)],
        [(3, "ACSO", "VA", "1", 300, None, "S1", _ts(2025, 1, 2))],
        # late: another contract for 2024-03-05, a repeated row and a second subscription of contract 1
        [(4, "ACSO", "VA", "1", 400, None, "S2", day), (1, "ACSO", "VA", "1", 100, None, "S1", day),
         (1, "AC21", "VA", "1", 101, None, "S1", day), (5, "ACSO", "AN", "1", 500, None, "S1", day)],
    ]
    seen = []
    for i, load in enumerate(loads):
        _ops(spark, load).write.parquet(f"{folder}/load_{i}")
        streams.start_subscriptions_stream(spark, f"{folder}/load_*", settings).awaitTermination()
        seen.append(sorted(spark_rows(streams.subscriptions_result(spark, settings))))
    assert seen[0] == [(dt.date(2024, 3, 5), 2)]
    assert seen[-1] == [(dt.date(2024, 3, 5), 3), (dt.date(2025, 1, 2), 1)]
    want = sorted(spark_rows(streams.daily_subscription_counts(_ops(spark, [r for load in loads for r in load]))))
    assert seen[-1] == want
    streams.start_subscriptions_stream(spark, f"{folder}/load_*", settings).awaitTermination()
    assert sorted(spark_rows(streams.subscriptions_result(spark, settings))) == want


def test_daily_series_is_published_as_one_file(spark):
    settings = _settings("one_file")
    folder = f"{storage_root(spark, settings)}/stream_test/{settings.folder_name('in')}"
    rows = [(n, "ACSO", "VA", "1", n, None, "S1", _ts(2024, 3, n)) for n in range(1, 29)]
    _ops(spark, rows).write.parquet(folder)
    streams.start_subscriptions_stream(spark, folder, settings).awaitTermination()
    found = streams.subscriptions_result(spark, settings)
    assert sorted(spark_rows(found)) == [(dt.date(2024, 3, n), 1) for n in range(1, 29)]
    assert len(_files(found)) == 1


def test_results_are_empty_before_the_first_batch(spark):
    settings = _settings("empty")
    assert streams.subscriptions_result(spark, settings).count() == 0
    assert streams.cancellations_result(spark, settings).columns == ["day", "code_soc_appart", "volume"]
    assert streams.cancellations_result(spark, settings).count() == 0
    assert merge.effective_operations_table(spark, settings).count() == 0
