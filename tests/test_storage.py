"""Versioned output tables: round trip, switch-over, recovery by a new session, unfinished writes ignored."""

import uuid

from pyspark.sql import functions as F

from memberlens.settings import TableSettings
from memberlens.sources import storage
from tests.conftest import spark_rows


def _settings():
    return TableSettings(schema="storage_test", suffix="_" + uuid.uuid4().hex[:8])


def _rows(df):
    return sorted(spark_rows(df), key=repr)


def test_replace_table_round_trip_and_switch(spark):
    settings = _settings()
    first = spark.range(100).select((F.col("id") % 7 - 1).alias("cdrkpep"), "id")
    storage.replace_table(spark, first, settings, "t", layout="cdrkpep", hot_value=-1)
    assert _rows(storage.read_current(spark, settings, "t")) == _rows(first)
    second = first.filter("id < 10")
    storage.replace_table(spark, second, settings, "t", layout=storage.RANDOM_LAYOUT)
    assert _rows(storage.read_current(spark, settings, "t")) == _rows(second)
    # A session without the catalog entry finds the newest finished version.
    assert _rows(storage.read_current(spark.newSession(), settings, "t")) == _rows(second)


def test_unfinished_version_is_ignored(spark):
    settings = _settings()
    done = spark.range(5)
    storage.replace_table(spark, done, settings, "t")
    # A write stopped before its end leaves files but no _SUCCESS marker.
    stopped = f"{storage.table_dir(spark, settings, 't')}/v=99999999999999999999-stopped"
    spark.range(1000).write.parquet(stopped)
    fs, path = storage._fs(spark, stopped + "/_SUCCESS")
    fs.delete(path, False)
    assert _rows(storage.read_current(spark.newSession(), settings, "t")) == _rows(done)


def test_replace_partitions_swaps_only_listed_values_and_recovers(spark):
    settings = _settings()
    schema = "v long, p int"
    base = spark.createDataFrame([(i, i % 3) for i in range(30)], schema)
    storage.replace_partitions(spark, base, settings, "pt", "p", [0, 1, 2])
    # New rows for partition 1, and partition 2 emptied; partition 0 stays.
    storage.replace_partitions(spark, spark.createDataFrame([(100, 1)], schema), settings, "pt", "p", [1, 2])
    want = sorted([(i, 0) for i in range(0, 30, 3)] + [(100, 1)], key=repr)
    struct = spark.createDataFrame([], schema).schema
    assert _rows(storage.read_partitioned(spark, settings, "pt", "p", struct)) == want
    assert _rows(storage.read_partitioned(spark.newSession(), settings, "pt", "p", struct)) == want


def test_replaced_table_takes_the_new_columns(spark):
    settings = TableSettings(schema="memberlens_columns")
    storage.replace_table(spark, spark.createDataFrame([(1, 2)], "a int, b int"), settings, "t")
    storage.replace_table(spark, spark.createDataFrame([(1, 3)], "a int, c int"), settings, "t")
    assert storage.read_current(spark, settings, "t").collect()[0].asDict() == {"a": 1, "c": 3}
