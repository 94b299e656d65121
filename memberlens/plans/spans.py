"""Contracts subscribed and cancelled within any span of months, from stored daily summaries.

Distinct contracts can't be added up over days, as one contract may act on
several. Each day therefore stores a theta sketch of the contracts subscribed
and one of those cancelled. Sketches of any days can be united and intersected,
so a dashboard answers every span without reading the operations again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from memberlens.functions.dates import utc_date
from memberlens.plans.operations import effective_cancellations, valid_subscriptions
from memberlens.settings import TableSettings
from memberlens.sources.storage import read_current, replace_table
from memberlens.sources.tables import SourceTables

TABLE = "daily_contract_sketches"
# 2^14 contracts are held exactly; beyond, the standard error is 0.8% of the contracts in both sketches together.
SKETCH_BITS = 14


def daily_contract_sketches(ops: DataFrame) -> DataFrame:
    """(day, subscribed, cancelled): sketches of the contracts with a valid act of each kind on that day."""
    day, contract, nobody = utc_date("date_cre").alias("day"), F.col("num_ctr_indiv"), F.lit(None).cast("long")
    acts = valid_subscriptions(ops).select(day, contract.alias("subscribed"), nobody.alias("cancelled")).union(
        effective_cancellations(ops).select(day, nobody, contract)
    )
    return acts.groupBy("day").agg(*[F.theta_sketch_agg(c, SKETCH_BITS).alias(c) for c in ("subscribed", "cancelled")])


def contracts_by_span(sketches: DataFrame) -> DataFrame:
    """Estimated contracts for each pair of months that both have acts.

    Everything after the first grouping is bounded by the calendar: one row
    per month, then one per pair of months.
    """
    kinds = ("subscribed", "cancelled")
    union = lambda c: F.theta_union_agg(c, SKETCH_BITS)
    months = sketches.groupBy(F.trunc("day", "month").alias("last_month")).agg(*[union(c).alias(c) for c in kinds])
    earlier = F.collect_list("last_month").over(Window.orderBy("last_month"))
    spans = months.select("last_month", earlier.alias("earlier")).select("last_month", F.explode("earlier").alias("first_month"))
    so_far = Window.partitionBy("first_month").orderBy("last_month")
    united = spans.join(months, "last_month").select("first_month", "last_month", *[union(c).over(so_far).alias(c) for c in kinds])
    size = lambda sketch: F.theta_sketch_estimate(sketch).cast("double")
    return united.select(
        "first_month", "last_month", *[size(F.col(c)).alias(c) for c in kinds],
        size(F.theta_intersection(*kinds)).alias("subscribed_and_cancelled"),
    )


def subscriptions_by_span_job(spark: SparkSession, source_dir: str, settings: TableSettings | None = None) -> DataFrame:
    """Store the daily sketches, then answer every span of months from them."""
    settings = settings or TableSettings()
    replace_table(spark, daily_contract_sketches(SourceTables(spark, source_dir)["src_operations"]), settings, TABLE)
    return contracts_by_span(read_current(spark, settings, TABLE))
