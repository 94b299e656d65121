"""Joins that one equality cannot express."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_either_key(
    left: DataFrame, right: DataFrame, left_keys: tuple[str, str], right_key: str, on: list[str]
) -> DataFrame:
    """Inner join where ``right_key`` equals either of two ``left_keys``, and the ``on`` columns agree.

    The same rows as the condition ``(l.k1 = r.k OR l.k2 = r.k) AND l.on = r.on``:
    one row per matching pair, and a pair that matches through both keys
    once. A join condition with an OR can only run as a nested-loop join that
    compares every pair. Here each left row is given one copy per key and a
    single equi-join matches the copies; the second copy is dropped when its
    key equals the first (it would only repeat the first copy's pairs), and
    NULL keys never reach the join. The left side is read and shuffled once.
    Columns: those of ``left``, then those of ``right`` other than ``on``,
    which must not share other names with ``left``.
    """
    first, second = left_keys
    extra = [c for c in right.columns if c not in on]
    clash = set(extra) & set(left.columns)
    if clash:
        raise ValueError(f"right columns also on the left: {sorted(clash)}")
    copies = F.array(
        F.struct(F.col(first).alias("key"), F.lit(True).alias("own")),
        F.struct(F.col(second).alias("key"), F.lit(False).alias("own")),
    )
    keyed = (
        left.select("*", F.explode(copies).alias("_copy"))
        .filter(F.col("_copy.key").isNotNull() & (F.col("_copy.own") | ~F.col(first).eqNullSafe(F.col(second))))
        .select(*left.columns, F.col("_copy.key").alias("_either"))
    )
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in on], *extra)
    condition = F.col("_either") == F.col(right_key)
    for c in on:
        condition = condition & (F.col(c) == F.col(f"_r_{c}"))
    return keyed.join(r, condition).select(*left.columns, *extra)
