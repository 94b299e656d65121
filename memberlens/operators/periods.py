"""Tables whose rows hold for a period: columns ``valid_from`` and ``valid_to``, both days included."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from memberlens.functions.dates import OPEN_END

FIRST_DAY = "0001-01-01"
BOUNDS = ["valid_from", "valid_to"]


def merged(df: DataFrame) -> DataFrame:
    """Rows equal in all other columns (NULL equals NULL) as few periods as possible: none overlap or touch.

    Rows with a NULL bound or an end before their start hold on no day and go.
    One sort serves all steps: a period ends where all rows before the next
    one's start have ended.
    """
    others = [c for c in df.columns if c not in BOUNDS]
    alike = Window.partitionBy(*others)
    by_start = alike.orderBy(*BOUNDS)
    return (
        df.where("valid_from <= valid_to")
        .distinct()
        .withColumn("_reached", F.max("valid_to").over(by_start.rowsBetween(Window.unboundedPreceding, -1)))
        .withColumn("_last", F.max("valid_to").over(alike))
        .where("_reached IS NULL OR valid_from > date_add(_reached, 1)")
        .withColumn("valid_to", F.coalesce(F.lead("_reached").over(alike.orderBy("valid_from")), "_last"))
        .select(*df.columns)
    )


def gaps(df: DataFrame, keys: list[str]) -> DataFrame:
    """The periods, from the first day to the last there is, in which no row of a key in ``df`` holds."""
    ordered = Window.partitionBy(*keys).orderBy("valid_from")
    period = lambda first, last: F.struct(first.alias("valid_from"), last.alias("valid_to"))
    before = period(
        F.coalesce(F.date_add(F.lag("valid_to").over(ordered), 1), F.lit(FIRST_DAY).cast("date")), F.date_sub("valid_from", 1)
    )
    after = F.when(F.lead("valid_to").over(ordered).isNull(), period(F.date_add("valid_to", 1), F.lit(OPEN_END)))
    held = merged(df.select(*keys, *BOUNDS)).select(*keys, F.array(before, after).alias("_free"))
    return held.select(*keys, F.inline("_free")).where("valid_from <= valid_to")


def together(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` where both rows hold; the period of a result is the one that they share.

    With ``how`` 'left', rows of ``left`` that meet no row keep their whole period.
    """
    other = right.select(
        *[F.col(k).alias(f"_{k}") for k in keys], F.col("valid_from").alias("_from"), F.col("valid_to").alias("_to"),
        *[c for c in right.columns if c not in keys + BOUNDS],
    )
    on = (F.col("valid_from") <= F.col("_to")) & (F.col("_from") <= F.col("valid_to"))
    for k in keys:
        on = on & (F.col(k) == F.col(f"_{k}"))
    return left.join(other, on, how).select(
        *[c for c in left.columns if c not in BOUNDS],
        *[c for c in right.columns if c not in keys + BOUNDS],
        F.greatest("valid_from", "_from").alias("valid_from"),
        F.least("valid_to", "_to").alias("valid_to"),
    )


def without(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """The part of each period in ``left`` in which no row of ``right`` with equal ``keys`` holds."""
    known = right.where("valid_from <= valid_to").select(*keys).distinct()
    return together(left, gaps(right, keys), keys).union(left.join(known, keys, "left_anti").select(*left.columns))
