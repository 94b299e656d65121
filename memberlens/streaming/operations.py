"""Incremental operation reports: daily subscriptions and cancellations as loads arrive.

Operations can arrive in any order and long after their creation date, and an
annulment can arrive after the act it annuls. Both streams therefore keep
their state without a watermark (nothing is ever dropped as late). Progress
and state live in the checkpoint folder, so a stopped query resumes where it
was, and both sinks are idempotent, so a batch replayed after a restart
changes nothing.

* Subscriptions: the state holds the distinct (day, contract) pairs and the
  query emits the complete daily series after each batch. That output has one
  row per calendar day, bounded by the calendar rather than by the data, and
  replaces the result table (a new version, then a switch).
* Cancellations: the state holds one outcome per cancellation act (is it a
  valid cancellation, has an annulment arrived). The query runs in update
  mode, so a batch emits only the outcomes it changed, and the sink adds them
  to the outcome table as a partition of their own without touching earlier
  ones. The daily counts are read from the latest outcome of each act;
  :func:`compact_outcomes` folds old batches together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, DateType, IntegerType, LongType, StringType, StructField, StructType

from memberlens.functions.dates import utc_date
from memberlens.plans.operations import valid_subscriptions
from memberlens.settings import TableSettings
from memberlens.sources.storage import (
    partition_values, read_current, read_partitioned, replace_partitions, replace_table, storage_root,
)
from memberlens.sources.tables import SCHEMAS

SUBSCRIPTIONS_TABLE = "daily_subscriptions"
CANCELLATIONS_TABLE = "cancellation_outcomes"
OUTCOME_KEYS = ["num_ctr_indiv", "code_acte_gest", "op"]
OUTCOME_SCHEMA = StructType(
    [
        StructField("num_ctr_indiv", LongType()),
        StructField("code_acte_gest", StringType()),
        StructField("op", LongType()),
        StructField("cancel", BooleanType()),
        StructField("annulled", BooleanType()),
        StructField("day", DateType()),
        StructField("soc", StringType()),
        StructField("batch", IntegerType()),
    ]
)


def operation_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Operation files of ``folder`` as a stream, read with the declared schema."""
    reader = spark.readStream.schema(SCHEMAS["src_operations"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def daily_subscription_counts(ops: DataFrame) -> DataFrame:
    """Per creation day, distinct contracts with a valid subscription (streaming or batch).

    Repeated rows and several subscriptions of one contract on one day are
    de-duplicated first, so the count per day is a plain count.
    """
    pairs = valid_subscriptions(ops).select(utc_date("date_cre").alias("day"), "num_ctr_indiv").dropDuplicates(
        ["day", "num_ctr_indiv"]
    )
    return pairs.groupBy("day").agg(F.count(F.lit(1)).alias("volume"))


def operation_outcomes(ops: DataFrame) -> DataFrame:
    """Per (contract, act code, operation id): is it a valid cancellation, is it annulled.

    A valid cancellation act speaks for itself (with day and company) and a
    row that annuls another speaks for that one; other rows carry nothing, so
    the state holds only cancellations and annulled keys. Grouping both under
    the operation's key lets an annulment meet its act in whichever order
    they arrive. Only rows of the cancellation act code are read: an
    annulment of another act code never annuls a cancellation.
    """
    is_cancel = (
        (F.col("code_acte_gest") == "ACRE") & (F.col("etat_ope") == "VA") & (F.col("type_ope") == "1")
    )
    own = F.struct(
        F.col("num_ope_niv_0").alias("op"),
        is_cancel.alias("cancel"),
        F.lit(False).alias("annulled"),
        F.when(is_cancel, utc_date("date_cre")).alias("day"),
        F.when(is_cancel, F.col("code_soc_appart")).alias("soc"),
    )
    annuls = F.struct(
        F.col("ope_ann").alias("op"),
        F.lit(False).alias("cancel"),
        F.lit(True).alias("annulled"),
        F.lit(None).cast("date").alias("day"),
        F.lit(None).cast("string").alias("soc"),
    )
    facts = ops.filter(F.col("code_acte_gest") == "ACRE").select(
        "num_ctr_indiv",
        "code_acte_gest",
        F.explode(
            F.filter(F.array(F.when(is_cancel, own), F.when(F.col("ope_ann").isNotNull(), annuls)), lambda x: x.isNotNull())
        ).alias("f"),
    )
    return facts.groupBy("num_ctr_indiv", "code_acte_gest", F.col("f.op").alias("op")).agg(
        F.max("f.cancel").alias("cancel"),
        F.max("f.annulled").alias("annulled"),
        F.max("f.day").alias("day"),
        F.max("f.soc").alias("soc"),
    )


def daily_cancellation_counts(outcomes: DataFrame) -> DataFrame:
    """Per (day, company): distinct contracts with an effective cancellation."""
    effective = outcomes.filter(F.col("cancel") & ~F.col("annulled"))
    return effective.groupBy(F.col("day"), F.col("soc").alias("code_soc_appart")).agg(
        F.countDistinct("num_ctr_indiv").alias("volume")
    )


def _checkpoint(spark: SparkSession, settings: TableSettings, name: str) -> str:
    return f"{storage_root(spark, settings)}/{settings.schema}/_streams/{settings.folder_name(name)}"


def start_subscriptions_stream(
    spark: SparkSession, folder: str, settings: TableSettings | None = None, files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the daily subscription count over the operation files of ``folder``."""
    settings = settings or TableSettings()
    counts = daily_subscription_counts(operation_stream(spark, folder, files_per_batch))

    def publish(batch: DataFrame, batch_id: int) -> None:
        # One row per calendar day fits one file; the state keeps its own partitions.
        replace_table(batch.sparkSession, batch.repartition(1), settings, SUBSCRIPTIONS_TABLE, analyze=False)

    writer = counts.writeStream.outputMode("complete").foreachBatch(publish).option(
        "checkpointLocation", _checkpoint(spark, settings, SUBSCRIPTIONS_TABLE)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def add_outcomes(batch: DataFrame, batch_id: int, settings: TableSettings) -> None:
    """Add the outcomes changed by one micro-batch as a partition of the outcome table.

    Only keys carrying a cancellation act (a day) are stored; an annulment
    whose act has not arrived stays in the streaming state until the act
    comes, and the state then emits the merged outcome. A batch that runs
    again replaces its own partition.
    """
    changed = batch.filter(F.col("day").isNotNull()).withColumn("batch", F.lit(batch_id).cast("int"))
    replace_partitions(batch.sparkSession, changed, settings, CANCELLATIONS_TABLE, "batch", [batch_id])


def latest_outcomes(stored: DataFrame) -> DataFrame:
    """One outcome per act: once an act is annulled it stays so, hence the greatest flags are the latest."""
    return stored.groupBy(*OUTCOME_KEYS).agg(*[F.max(c).alias(c) for c in ("cancel", "annulled", "day", "soc")])


def compact_outcomes(spark: SparkSession, settings: TableSettings | None = None) -> None:
    """Fold all batches of the outcome table but the last into one; run it while the stream is stopped.

    The last batch may run again after a stop and then replaces its partition.
    """
    settings = settings or TableSettings()
    older = sorted(partition_values(spark, settings, CANCELLATIONS_TABLE, "batch", OUTCOME_SCHEMA))[:-1]
    if older:
        stored = read_partitioned(spark, settings, CANCELLATIONS_TABLE, "batch", OUTCOME_SCHEMA)
        folded = latest_outcomes(stored.filter(F.col("batch") <= older[-1])).withColumn("batch", F.lit(older[0]))
        replace_partitions(spark, folded, settings, CANCELLATIONS_TABLE, "batch", older)


def start_cancellations_stream(
    spark: SparkSession, folder: str, settings: TableSettings | None = None, files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the daily effective-cancellation count over the operation files of ``folder``.

    The streaming state holds one outcome per act key; each batch emits the
    outcomes it changed (update mode) and the sink adds them, so a late
    annulment flips its act to annulled and drops it from the counts.
    """
    settings = settings or TableSettings()
    outcomes = operation_outcomes(operation_stream(spark, folder, files_per_batch))

    def publish(batch: DataFrame, batch_id: int) -> None:
        add_outcomes(batch, batch_id, settings)

    writer = outcomes.writeStream.outputMode("update").foreachBatch(publish).option(
        "checkpointLocation", _checkpoint(spark, settings, CANCELLATIONS_TABLE)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def subscriptions_result(spark: SparkSession, settings: TableSettings | None = None) -> DataFrame:
    """Daily subscription counts as last published; empty before the first batch."""
    try:
        return read_current(spark, settings or TableSettings(), SUBSCRIPTIONS_TABLE)
    except FileNotFoundError:
        return spark.createDataFrame([], "day date, volume long")


def cancellations_result(spark: SparkSession, settings: TableSettings | None = None) -> DataFrame:
    """Daily effective-cancellation counts from the outcome table; empty before the first act."""
    try:
        stored = read_partitioned(spark, settings or TableSettings(), CANCELLATIONS_TABLE, "batch", OUTCOME_SCHEMA)
    except FileNotFoundError:
        stored = spark.createDataFrame([], OUTCOME_SCHEMA)
    return daily_cancellation_counts(latest_outcomes(stored))


DAILY_SUBSCRIPTIONS_SQL = """
SELECT CAST(timezone('UTC', date_cre) AS DATE) AS day, COUNT(DISTINCT num_ctr_indiv) AS volume
FROM src_operations WHERE code_acte_gest IN ('ACSO', 'AC21') AND etat_ope = 'VA'
GROUP BY 1
"""

DAILY_CANCELLATIONS_SQL = """
SELECT CAST(timezone('UTC', c.date_cre) AS DATE) AS day, c.code_soc_appart, COUNT(DISTINCT c.num_ctr_indiv) AS volume
FROM src_operations c
WHERE c.code_acte_gest = 'ACRE' AND c.etat_ope = 'VA' AND c.type_ope = '1'
  AND NOT EXISTS (SELECT 1 FROM src_operations a
                  WHERE a.num_ctr_indiv = c.num_ctr_indiv AND a.code_acte_gest = c.code_acte_gest
                    AND a.ope_ann = c.num_ope_niv_0)
GROUP BY 1, 2
"""
