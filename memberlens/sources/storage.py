"""Output tables: versioned writes, atomic switch-over, layout and statistics.

A table is a folder of immutable versions, ``<root>/<schema>/<name>/v=<stamp>``.
A job writes a complete new version first and only then points the catalog
table at it, so readers and later steps never see a partial table, a failed
run leaves the previous version in place, and running again simply writes
another complete version. Spark marks a finished write with ``_SUCCESS``;
a new session without the catalog entry picks the newest finished version.

Old versions are left on storage; retention belongs to the storage owner.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from memberlens.settings import TableSettings


def storage_root(spark: SparkSession, settings: TableSettings | None = None) -> str:
    """Folder for output tables: ``settings.root``, else the shared checkpoint folder.

    The shared folder is read from ``spark.checkpoint.dir``. Only a local
    session without that setting gets a fresh temporary folder (tests, a
    laptop); a cluster session without it is an error, because a
    machine-local folder is lost with its executor.
    """
    if settings is not None and settings.root:
        return settings.root.rstrip("/")
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current.rstrip("/")
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a shared folder for the output tables")
        root = tempfile.mkdtemp(prefix="memberlens-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a step of a longer job: written to the shared folder and read back.

    Cuts the lineage, so a lost executor costs no more than the step at hand,
    and the planner knows the true size of what follows.
    """
    path = f"{storage_root(df.sparkSession)}/steps/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _finished_versions(spark: SparkSession, table_dir: str) -> list[str]:
    fs, p = _fs(spark, table_dir)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        child = status.getPath()
        if status.isDirectory() and child.getName().startswith("v="):
            if fs.exists(child.suffix("/_SUCCESS")):
                out.append(child.toString())
    return sorted(out)


def table_dir(spark: SparkSession, settings: TableSettings, name: str) -> str:
    return f"{storage_root(spark, settings)}/{settings.schema}/{settings.folder_name(name)}"


def _new_version_dir(base: str) -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    return f"{base}/v={stamp}-{uuid.uuid4().hex[:8]}"


def spread_hot_value(key: str, hot_value, spread: int, row: list[str]) -> Column:
    """Salt that keeps ``key``'s layout but fans one hot value out over ``spread`` buckets.

    Rows with ``key`` equal to ``hot_value`` (for example the -1 "no golden
    person" surrogate) get a hash of their row; all other rows get 0.
    """
    return F.when(F.col(key) == F.lit(hot_value), F.pmod(F.xxhash64(*[F.col(c) for c in row]), F.lit(spread))).otherwise(
        F.lit(0)
    )


_RUNS = "_day date, _run string"

RANDOM_LAYOUT = "random"  # even spread of rows, for tables without a useful key


def laid_out(df: DataFrame, spark: SparkSession, layout: str | None, hot_value=None) -> DataFrame:
    """Cluster rows by ``layout`` (hash partitions, sorted inside each file).

    With ``hot_value`` the one value known to be huge is spread over as many
    buckets as there are shuffle partitions, so no single task writes it.
    ``RANDOM_LAYOUT`` spreads rows evenly with no key (a rebalance that
    adaptive execution sizes), for tables whose natural key is mostly NULL.
    """
    if layout is None:
        return df
    if layout == RANDOM_LAYOUT:
        return df.hint("rebalance")
    if hot_value is None:
        return df.repartition(layout).sortWithinPartitions(layout)
    spread = int(spark.conf.get("spark.sql.shuffle.partitions"))
    salted = df.withColumn("_spread", spread_hot_value(layout, hot_value, spread, df.columns))
    return salted.repartition(layout, "_spread").sortWithinPartitions(layout).drop("_spread")


def _register(spark: SparkSession, settings: TableSettings, name: str, location: str) -> str:
    full = settings.table_name(name)
    root = storage_root(spark, settings)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{settings.schema}` LOCATION '{root}/{settings.schema}/_catalog'")
    same_columns = False
    if spark.catalog.tableExists(full):
        same_columns = spark.table(full).schema == spark.read.parquet(location).schema
        if not same_columns:  # the files stay; only the catalog entry is made anew
            spark.sql(f"DROP TABLE {full}")
    if same_columns:
        spark.sql(f"ALTER TABLE {full} SET LOCATION '{location}'")
        spark.sql(f"REFRESH TABLE {full}")
    else:
        spark.sql(f"CREATE TABLE {full} USING parquet LOCATION '{location}'")
    return full


def replace_table(
    spark: SparkSession,
    df: DataFrame,
    settings: TableSettings,
    name: str,
    layout: str | None = None,
    hot_value=None,
    analyze: bool = True,
) -> str:
    """Write ``df`` as a new version of table ``name`` and switch the table to it.

    Returns the catalog name. The switch happens only after the whole version
    is written; statistics are refreshed afterwards for the planner.
    """
    location = _new_version_dir(table_dir(spark, settings, name))
    laid_out(df, spark, layout, hot_value).write.mode("errorifexists").parquet(location)
    full = _register(spark, settings, name, location)
    if analyze:
        spark.sql(f"ANALYZE TABLE {full} COMPUTE STATISTICS")
    return full


def read_current(spark: SparkSession, settings: TableSettings, name: str) -> DataFrame:
    """The table as last written: the catalog entry, else the newest finished version.

    The table may have been switched by another session (a stream publishes
    from its own), so this session's cached view of it is refreshed first.
    """
    full = settings.table_name(name)
    if spark.catalog.tableExists(full):
        spark.catalog.refreshTable(full)
        return spark.table(full)
    versions = _finished_versions(spark, table_dir(spark, settings, name))
    if not versions:
        raise FileNotFoundError(f"table {full} has not been written yet")
    _register(spark, settings, name, versions[-1])
    return spark.table(full)


def add_run(spark: SparkSession, df: DataFrame, settings: TableSettings, name: str, day: dt.date) -> None:
    """Add ``df`` to table ``name`` as the rows of ``day``; of several runs for a day the last one counts.

    Rows are appended to a table partitioned by day, and a second small table
    lists the finished runs. A run that stopped half-way isn't listed, so its
    rows are never read.
    """
    folder = table_dir(spark, settings, name)
    run = f"{dt.datetime.now(dt.timezone.utc).isoformat()}-{uuid.uuid4().hex[:8]}"
    marked = df.select("*", F.lit(run).alias("_run"), F.lit(day).alias("_day"))
    marked.write.mode("append").partitionBy("_day").parquet(f"{folder}/rows")
    spark.createDataFrame([(day, run)], _RUNS).coalesce(1).write.mode("append").parquet(f"{folder}/runs")


def last_runs(spark: SparkSession, settings: TableSettings, name: str) -> DataFrame:
    """(_day, _run) of the last finished run of each day; empty before the first."""
    folder = f"{table_dir(spark, settings, name)}/runs"
    fs, path = _fs(spark, folder)
    runs = spark.read.schema(_RUNS).parquet(folder) if fs.exists(path) else spark.createDataFrame([], _RUNS)
    return runs.groupBy("_day").agg(F.max("_run").alias("_run"))


def read_runs(spark: SparkSession, settings: TableSettings, name: str, schema: StructType) -> DataFrame:
    """Rows of the last run of each day, with ``_day``; ``schema`` has the columns that were given to :func:`add_run`."""
    runs = last_runs(spark, settings, name)
    marked = StructType([*schema.fields]).add("_run", "string").add("_day", "date")
    fs, path = _fs(spark, folder := f"{table_dir(spark, settings, name)}/rows")
    rows = spark.read.schema(marked).parquet(folder) if fs.exists(path) else spark.createDataFrame([], marked)
    return rows.join(runs, ["_day", "_run"], "left_semi").drop("_run")


def _partition_dirs(spark: SparkSession, version: str, partition: str) -> dict[int, str]:
    fs, p = _fs(spark, version)
    out = {}
    for status in fs.listStatus(p):
        child = status.getPath()
        if status.isDirectory() and child.getName().startswith(partition + "="):
            out[int(child.getName().split("=", 1)[1])] = child.toString()
    return out


def _create_partitioned(spark: SparkSession, settings: TableSettings, name: str, schema, partition: str) -> str:
    full = settings.table_name(name)
    if spark.catalog.tableExists(full):
        return full
    root = storage_root(spark, settings)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{settings.schema}` LOCATION '{root}/{settings.schema}/_catalog'")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields if f.name != partition)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {full} ({columns}, `{partition}` int) USING parquet "
        f"PARTITIONED BY (`{partition}`) LOCATION '{table_dir(spark, settings, name)}/_base'"
    )
    return full


def partition_values(
    spark: SparkSession, settings: TableSettings, name: str, partition: str, schema: StructType
) -> list[int]:
    """Values of ``partition`` that a table kept by :func:`replace_partitions` has; none before the first write."""
    try:
        read_partitioned(spark, settings, name, partition, schema)
    except FileNotFoundError:
        return []
    return _known_partitions(spark, settings.table_name(name))


def _known_partitions(spark: SparkSession, full: str) -> list[int]:
    return [int(r[0].split("=", 1)[1]) for r in spark.sql(f"SHOW PARTITIONS {full}").collect()]


def _point_partitions(spark: SparkSession, full: str, partition: str, locations: dict[int, str]) -> None:
    """Point each partition value at its folder: add the new ones, move the others."""
    known = set(_known_partitions(spark, full))
    new = [v for v in locations if v not in known]
    if new:
        specs = " ".join(f"PARTITION (`{partition}` = {v}) LOCATION '{locations[v]}'" for v in new)
        spark.sql(f"ALTER TABLE {full} ADD IF NOT EXISTS {specs}")
    for value in (v for v in locations if v in known):
        spark.sql(f"ALTER TABLE {full} PARTITION (`{partition}` = {value}) SET LOCATION '{locations[value]}'")
    spark.sql(f"REFRESH TABLE {full}")


def replace_partitions(
    spark: SparkSession, df: DataFrame, settings: TableSettings, name: str, partition: str, values: list[int]
) -> str:
    """Swap in new contents for the integer ``partition`` values listed; other partitions stay.

    ``df`` holds the complete new rows of exactly those partitions. They are
    written together as one new version folder, where a listed value without
    rows gets an empty folder so that it reads as empty instead of keeping its
    old rows. Only when the whole version is written does each partition of
    the catalog table point at its new folder (one atomic switch per
    partition), so a job stopped before that leaves every partition as it
    was, and one stopped during the switches is completed by running it
    again. The cost is the size of the listed partitions, not of the table.
    """
    location = _new_version_dir(table_dir(spark, settings, name))
    fs, _ = _fs(spark, location)
    jvm = spark.sparkContext._jvm
    for value in values:
        fs.mkdirs(jvm.org.apache.hadoop.fs.Path(f"{location}/{partition}={int(value)}"))
    # Rebalance groups rows by partition value, and adaptive execution splits
    # a value too large for one task instead of leaving it to a straggler.
    df.hint("rebalance", partition).write.mode("append").partitionBy(partition).parquet(location)
    full = _create_partitioned(spark, settings, name, df.schema, partition)
    _point_partitions(spark, full, partition, {int(v): f"{location}/{partition}={int(v)}" for v in values})
    return full


def read_partitioned(
    spark: SparkSession, settings: TableSettings, name: str, partition: str, schema: StructType
) -> DataFrame:
    """A table kept by :func:`replace_partitions`: the catalog entry, else rebuilt from storage.

    A new session finds each partition value in the newest finished version
    folder holding it; unfinished versions (no ``_SUCCESS``) are ignored.
    ``schema`` gives the columns, the partition column included.
    """
    full = settings.table_name(name)
    if spark.catalog.tableExists(full):
        spark.catalog.refreshTable(full)
        return spark.table(full)
    versions = _finished_versions(spark, table_dir(spark, settings, name))
    if not versions:
        raise FileNotFoundError(f"table {full} has not been written yet")
    locations: dict[int, str] = {}
    for version in versions:
        locations.update(_partition_dirs(spark, version, partition))
    _create_partitioned(spark, settings, name, schema, partition)
    _point_partitions(spark, full, partition, locations)
    return spark.table(full)
