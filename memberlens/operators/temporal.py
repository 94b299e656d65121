"""Version selection: top row per key, latest with ties, best array element."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_with_ties(df: DataFrame, keys: Sequence[str], version: str, keep_null: bool = False) -> DataFrame:
    """Rows whose ``version`` equals the greatest ``version`` of their key.

    Tied rows are all kept; rows with a NULL version are dropped, or kept when
    ``keep_null`` is set.
    """
    w = Window.partitionBy(*keys)
    top = F.max(version).over(w)
    cond = F.col(version) == F.col("_top")
    if keep_null:
        cond = cond | F.col(version).isNull()
    return df.withColumn("_top", top).filter(cond).drop("_top")


def best_element(array: Column, keep, rank: Sequence) -> Column:
    """The best element of an array column, computed inside the row (no shuffle).

    ``keep(x)`` filters the elements; ``rank`` is a list of functions of the
    element giving sort keys, larger is better, compared left to right; the
    element itself breaks the remaining ties. NULL when no element is kept.
    """
    kept = F.filter(array, keep)
    keyed = F.transform(kept, lambda x: F.struct(*[f(x).alias(f"k{i}") for i, f in enumerate(rank)], x.alias("e")))
    return F.array_max(keyed).getField("e")


def best_elements(array: Column, keep, rank: Sequence) -> Column:
    """Like :func:`best_element`, but all elements that tie for the first place; empty when none is kept."""
    keyed = F.transform(F.filter(array, keep), lambda x: F.struct(F.struct(*[f(x).alias(f"k{i}") for i, f in enumerate(rank)]).alias("k"), x.alias("e")))
    return F.transform(F.filter(keyed, lambda x: x["k"] == F.array_max(keyed)["k"]), lambda x: x["e"])


def top_per_key(df: DataFrame, keys: Sequence[str], rank: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``rank`` (compared left to right).

    Written as an aggregation of ``max(struct(rank..., row))`` rather than a
    window: the partial aggregate keeps one candidate per key in every map task,
    so a key holding a third of the table sends one row per task through the
    shuffle instead of all of its rows. The whole row closes the comparison,
    which makes the choice among remaining ties repeatable. Build ``rank`` with
    :func:`desc_nulls_first`, :func:`desc_nulls_last` and :func:`asc_nulls_last`.
    """
    cols = df.columns
    best = F.max(
        F.struct(*[r.alias(f"_k{i}") for i, r in enumerate(rank)], F.struct(*[F.col(c) for c in cols]).alias("_row"))
    )
    return df.groupBy(*keys).agg(best.alias("_best")).select(*[F.col(f"_best._row.{c}").alias(c) for c in cols])


def desc_nulls_first(c: Column) -> list[Column]:
    """Rank keys for "descending, NULL before any value"."""
    return [c.isNull(), c]


def desc_nulls_last(c: Column) -> list[Column]:
    """Rank keys for "descending, NULL after any value" (NULL sorts lowest)."""
    return [c]


def asc_nulls_last(c: Column) -> list[Column]:
    """Rank keys for "ascending, NULL after any value" on a numeric column."""
    return [c.isNotNull(), -c]
