"""Keep a table of effective operations up to date by merging operation loads.

Loads are disjoint or overlapping batches of operation rows, in any order.
The store keeps each load as a partition of its own. A load only adds its
files: it reads no history and rewrites nothing, so its cost follows the load.
Repeated operations are dropped and annulled ones removed when the store is
read; annulments are found with a filtered read of four columns.

:func:`compact_operation_store` folds all loads into one partition without
the annulled operations, apart from the loads and as often as reads call for
it. Annulling rows always stay, even when they are annulled themselves, so an
annulment also removes an act that arrives after it.

A load is written completely before the table points at it, so merging the
same load twice, or again after a stop, gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from memberlens.operators.exclusion import drop_annulled
from memberlens.settings import TableSettings
from memberlens.sources.storage import partition_values, read_partitioned, replace_partitions
from memberlens.sources.tables import SCHEMAS

STORE_TABLE = "operation_store"
OPERATION_COLUMNS = [f.name for f in SCHEMAS["src_operations"].fields]
STORE_SCHEMA = StructType([*SCHEMAS["src_operations"].fields, StructField("load", IntegerType())])


def operation_store(spark: SparkSession, settings: TableSettings | None = None) -> DataFrame:
    """Every row loaded so far with the number of its load; empty before the first load."""
    try:
        return read_partitioned(spark, settings or TableSettings(), STORE_TABLE, "load", STORE_SCHEMA)
    except FileNotFoundError:
        return spark.createDataFrame([], STORE_SCHEMA)


def merge_operation_load(spark: SparkSession, load: DataFrame, settings: TableSettings | None = None) -> DataFrame:
    """Add one load of operation rows to the store; return the effective operations."""
    settings = settings or TableSettings()
    number = max(partition_values(spark, settings, STORE_TABLE, "load", STORE_SCHEMA), default=0) + 1
    rows = load.select(*OPERATION_COLUMNS).withColumn("load", F.lit(number))
    replace_partitions(spark, rows, settings, STORE_TABLE, "load", [number])
    return effective_operations_table(spark, settings)


def compact_operation_store(spark: SparkSession, settings: TableSettings | None = None) -> None:
    """Fold all loads into the last one, without repeats and without annulled operations that annul nothing."""
    settings = settings or TableSettings()
    loads = partition_values(spark, settings, STORE_TABLE, "load", STORE_SCHEMA)
    if not loads:
        return
    rows = operation_store(spark, settings).select(*OPERATION_COLUMNS).dropDuplicates(["num_ope_niv_0"])
    acts, annulling = rows.filter("ope_ann is null"), rows.filter("ope_ann is not null")
    kept = drop_annulled(acts, annulling).unionByName(annulling).withColumn("load", F.lit(max(loads)))
    replace_partitions(spark, kept, settings, STORE_TABLE, "load", loads)


def effective_operations_table(spark: SparkSession, settings: TableSettings | None = None) -> DataFrame:
    """The operations of the store that no loaded row annuls, once each, with the source columns."""
    rows = operation_store(spark, settings).select(*OPERATION_COLUMNS)
    return drop_annulled(rows.dropDuplicates(["num_ope_niv_0"]), rows)
