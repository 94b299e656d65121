"""Identity operators: contract-side person id -> golden person id -> surrogate.

Identity matching stores one row per (source system, source id, cluster). A
contract-side person (``RC-CTR`` row) and a golden person (``PERS`` row whose
id starts with ``KPEP``) that share a ``target_record`` are the same person.
Every operator here de-duplicates each side before joining, so repeated match
rows never multiply the join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from memberlens.functions.dates import is_current_version, valid_closed

CONTRACT_SYSTEM = "RC-CTR"  # contract-side person ids (person number as text)
GOLDEN_SYSTEM = "PERS"  # golden person ids
GOLDEN_PREFIX = "KPEP"  # golden person ids start with it
NO_SURROGATE = -1  # surrogate of rows without a golden person
BRIDGED, LINKED = "bridge", "link"  # how a golden id was found


def _validity(as_of: dt.date | None) -> Column:
    """Rows valid at ``as_of`` (inclusive), or current versions when ``as_of`` is None."""
    return is_current_version() if as_of is None else valid_closed(as_of)


def contract_side_rows(matches: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """``RC-CTR`` match rows valid at ``as_of`` (or current): every row, repeats kept."""
    return matches.filter((F.col("source_system") == CONTRACT_SYSTEM) & _validity(as_of))


def golden_side_rows(matches: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """``PERS`` match rows with a ``KPEP`` id valid at ``as_of`` (or current)."""
    return matches.filter(
        (F.col("source_system") == GOLDEN_SYSTEM) & F.col("id_source").startswith(GOLDEN_PREFIX) & _validity(as_of)
    )


def identity_bridge(matches: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Distinct (``ai_id``, ``golden_id``, ``company``) sharing a cluster.

    ``as_of`` set: rows valid at that date, bounds inclusive. ``as_of`` None:
    current versions, recognised by the open-end sentinel. ``sttvld`` is not
    read. ``company`` is the golden row's company code with spaces trimmed.
    """
    ai = contract_side_rows(matches, as_of).select(F.col("id_source").alias("ai_id"), "target_record").distinct()
    golden = (
        golden_side_rows(matches, as_of)
        .select("target_record", F.col("id_source").alias("golden_id"), F.trim("compagny_code").alias("company"))
        .distinct()
    )
    return ai.join(golden, "target_record").select("ai_id", "golden_id", "company").distinct()


def bridged_ids(matches: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Distinct contract-side ids whose cluster holds a golden id; no pairs of ids are built."""
    clusters = golden_side_rows(matches, as_of).select("target_record").distinct()
    ids = contract_side_rows(matches, as_of).join(clusters, "target_record", "left_semi")
    return ids.select(F.col("id_source").alias("ai_id")).distinct()


def bridged_golden_ids(matches: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Distinct golden ids (``idkpep``) whose cluster holds a contract-side id; no pairs of ids are built."""
    clusters = contract_side_rows(matches, as_of).select("target_record").distinct()
    ids = golden_side_rows(matches, as_of).join(clusters, "target_record", "left_semi")
    return ids.select(F.col("id_source").alias("idkpep")).distinct()


def cluster_golden_ids(matches: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Distinct (``ai_id``, ``golden_id``) over the clusters of each contract-side id.

    A cluster that holds no golden id gives a row with NULL, so a person with
    one matched and one unmatched cluster gets both a golden id and a NULL.
    """
    ai = contract_side_rows(matches, as_of).select(F.col("id_source").alias("ai_id"), "target_record").distinct()
    golden = golden_side_rows(matches, as_of).select("target_record", F.col("id_source").alias("golden_id")).distinct()
    return ai.join(golden, "target_record", "left").select("ai_id", "golden_id").distinct()


def attach_golden_ids(
    df: DataFrame,
    clusters: DataFrame,
    links: DataFrame,
    person: str = "refsrcper",
    company: str = "codsoc",
) -> DataFrame:
    """Add ``idkpep`` and ``source`` to every row: the golden ids of the person's clusters, else linked ones.

    ``clusters`` comes from :func:`cluster_golden_ids`. Each golden id gives a
    row (``source`` 'bridge', company not compared). A cluster without one, and
    a person without any cluster, gives the ``idesrc2`` of each ``RC-CTR`` ->
    ``PERS`` link of the row's company (``source`` 'link'), else NULL.
    ``source`` is NULL wherever ``idkpep`` is. Both lookups are left joins on
    the rows as they come, so the input is read once.
    """
    ids = clusters.select(F.col("ai_id").alias("_person"), F.col("golden_id").alias("_bridged"))
    link_rows = (
        links.filter((F.col("syssrc1") == CONTRACT_SYSTEM) & (F.col("syssrc2") == GOLDEN_SYSTEM))
        .select(F.col("idesrc1").alias("_lperson"), F.col("codsoc").alias("_lcompany"), F.col("idesrc2").alias("_linked"))
        .distinct()
    )
    with_bridge = df.join(ids, F.col(person) == F.col("_person"), "left")
    with_link = with_bridge.join(
        link_rows,
        (F.col(person) == F.col("_lperson")) & (F.col(company) == F.col("_lcompany")) & F.col("_bridged").isNull(),
        "left",
    )
    return with_link.select(
        *df.columns,
        F.coalesce("_bridged", "_linked").alias("idkpep"),
        F.when(F.col("_bridged").isNotNull(), BRIDGED).when(F.col("_linked").isNotNull(), LINKED).alias("source"),
    )


def golden_id_or_link(
    persons: DataFrame,
    clusters: DataFrame,
    links: DataFrame,
    person: str = "refsrcper",
    company: str = "codsoc",
) -> DataFrame:
    """One row per distinct (person, company, ``idkpep``); an id found both ways has ``source`` 'bridge'."""
    found = attach_golden_ids(persons.select(person, company).distinct(), clusters, links, person, company)
    # 'bridge' sorts before 'link'.
    return found.groupBy(person, company, "idkpep").agg(F.min("source").alias("source"))


def with_surrogate(df: DataFrame, golden_persons: DataFrame, key: str = "idkpep", out: str = "cdrkpep") -> DataFrame:
    """Add ``out``: the surrogate of the valid (``sttvld`` 1) golden person, else -1.

    Rows whose ``key`` is NULL cannot match, but in a shuffle join they would
    all hash to one partition (a third of the rows may lack a golden id). They
    get a join key of their own instead, built from a hash of the row and
    marked by a leading NUL that no golden id carries, so they spread over all
    partitions and still match nothing. The input is read once. Golden ids are
    unique in the register; the lookup side is de-duplicated anyway.
    """
    dim = (
        golden_persons.filter(F.col("sttvld") == 1)
        .select(F.col("idkpep").alias("_gk"), F.col("cdrkpep").alias("_gv"))
        .dropDuplicates(["_gk"])
    )
    cols = df.columns
    spread = F.concat(F.lit("\u0000"), F.xxhash64(*[F.col(c) for c in cols]).cast("string"))
    keyed = df.withColumn("_jk", F.coalesce(F.col(key), spread))
    return (
        keyed.join(dim, F.col("_jk") == F.col("_gk"), "left")
        .withColumn(out, F.coalesce(F.col("_gv"), F.lit(NO_SURROGATE).cast("long")))
        .select(*cols, out)
    )
