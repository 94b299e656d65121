"""Anti-joins: operations annulled by others, rows without a match elsewhere."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ANNUL_KEYS = ["num_ctr_indiv", "code_acte_gest", "num_ope_niv_0"]


def annulment_keys(operations: DataFrame) -> DataFrame:
    """Distinct (contract, act code, annulled operation id) of every annulling row.

    Any row with ``ope_ann`` set annuls the operation of the same contract and
    act code whose ``num_ope_niv_0`` equals it, whatever its own state.
    """
    return (
        operations.filter(F.col("ope_ann").isNotNull())
        .select("num_ctr_indiv", "code_acte_gest", F.col("ope_ann").alias("num_ope_niv_0"))
        .distinct()
    )


def drop_annulled(candidates: DataFrame, operations: DataFrame) -> DataFrame:
    """``candidates`` (operation rows) that no row of ``operations`` annuls.

    An annulment with another act code than the act it points at does not
    count. The annulment list is de-duplicated before the anti-join, so a
    repeated annulment never multiplies work.
    """
    return candidates.join(annulment_keys(operations), ANNUL_KEYS, "left_anti").select(*candidates.columns)


def anti_match(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``left`` whose ``keys`` appear nowhere in ``right``.

    ``right`` is cut to its distinct keys first: map-side partial aggregation
    collapses hot keys (a placeholder person with millions of rows) before the
    shuffle. NULL keys never match, as in ``LEFT JOIN ... WHERE r.k IS NULL``.
    """
    return left.join(right.select(*keys).distinct(), list(keys), "left_anti").select(*left.columns)
