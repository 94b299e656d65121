"""Merkle manifest of a table: one digest for all rows, and a proof for each of them.

Rows are ranked within their group and cut into blocks of a fixed number of
ranks. In a block the octal digits of the rank are grouped away one by one,
lowest first: the nodes of a run become an array inside their parent, so a
block ends as one row that holds its whole tree. The digests of the blocks are
the leaves of the next storey, until one node is left for each group, and the
groups' nodes form one more tree. On the way back the arrays are opened again
from the top; a node's siblings lie beside it, so proofs need no join.

Only built-in column functions are used, and records are hashed where they are
read: digests alone are shuffled.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from memberlens.llm.tables import corpus_table, written

# Runs of eight: three bits of a rank tell the place in a run.
DIGIT_BITS = 3
# A block has 8**4 leaves, which makes a row of about one megabyte.
BLOCK_LEVELS = 4

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def record_digest(*fields: Column) -> Column:
    """SHA-256 of a record: of each field its length in bytes, a colon and the value, or ``-`` for null."""
    texts = [f.cast("string") for f in fields]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def folded(digest: Column, path: str = "path") -> Column:
    """The root that a leaf's ``digest`` gives with the siblings on its ``path``."""
    return F.aggregate(path, digest, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def proof_digest(path: str = "path") -> Column:
    """SHA-256 of all siblings on a ``path``, from the leaf's to those below the root."""
    return F.sha2(F.array_join(F.transform(path, lambda level: F.concat(level["before"], level["after"])), ""), 256)


def ranked(nodes: DataFrame) -> DataFrame:
    """``nodes`` with ``rank``, counted from 0 in each ``tree`` in order of ``place``, ties by ``digest``.

    The sorted partitions are written with each row's position in them. Turning
    positions into ranks takes one row per partition and tree.
    """
    order = [F.asc_nulls_first("tree"), F.asc_nulls_first("place"), F.asc("digest")]
    at = F.monotonically_increasing_id()
    placed = written(
        nodes.repartitionByRange(*order).sortWithinPartitions(*order).select(
            "*", F.shiftright(at, 33).alias("part"), at.bitwiseAND((1 << 33) - 1).alias("at")
        ),
        "sorted-nodes",
    )
    runs = placed.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    shift = F.sum("n").over(Window.partitionBy("tree").orderBy("part")) - F.col("n") - F.col("first")
    shifts = runs.select(F.col("tree").alias("_tree"), F.col("part").alias("_part"), shift.alias("shift"))
    same = F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("part") == F.col("_part"))
    return placed.join(shifts, same).select(*nodes.columns, (F.col("at") + F.col("shift")).alias("rank"))


def _storey(nodes: DataFrame) -> DataFrame:
    """One row per block of ``nodes``, with the same columns: tree, rank, size, digest and below.

    ``size`` is the number of nodes that the tree has on this level. A tree
    that is down to one node rises unhashed.
    """
    digits = [F.shiftright("rank", DIGIT_BITS * i).bitwiseAND((1 << DIGIT_BITS) - 1) for i in range(BLOCK_LEVELS)]
    blocks = nodes.select(
        "tree", F.shiftright("rank", DIGIT_BITS * BLOCK_LEVELS).alias("block"), "size", "digest", "below",
        *[digit.cast("int").alias(f"digit{i}") for i, digit in enumerate(digits)],
    ).repartition("tree", "block")
    for level in range(BLOCK_LEVELS):
        higher = [f"digit{i}" for i in range(level + 1, BLOCK_LEVELS)]
        run = F.collect_list(F.struct(F.col(f"digit{level}").alias("digit"), "digest", "below"))
        run = F.array_sort(run, lambda a, b: a["digit"] - b["digit"])
        joined = F.sha2(F.array_join("below.digest", ""), 256)
        blocks = blocks.groupBy("tree", "block", "size", *higher).agg(run.alias("below")).select(
            "tree", "block", F.shiftright(F.col("size") + (1 << DIGIT_BITS) - 1, DIGIT_BITS).alias("size"), *higher,
            F.when(F.col("size") > 1, joined).otherwise(F.col("below")[0]["digest"]).alias("digest"), "below",
        )
    return written(blocks.withColumnRenamed("block", "rank"), "manifest-blocks")


def _storeys(leaves: DataFrame) -> list[DataFrame]:
    """Storeys of blocks over ``leaves`` (tree, place, digest, below); the last has one block for each tree."""
    leaves = ranked(leaves)
    sizes = leaves.groupBy(F.col("tree").alias("_tree")).agg(F.count("*").alias("size"))
    storeys = [_storey(leaves.join(sizes, F.col("tree").eqNullSafe(F.col("_tree"))))]
    while not storeys[-1].where("size > 1").isEmpty():
        storeys.append(_storey(storeys[-1].withColumn("below", F.lit(None).cast("string"))))
    return storeys


def _opened(blocks: DataFrame) -> DataFrame:
    """The nodes that ``blocks`` were built from, with the siblings from each up to the root in ``path``."""
    others = F.col("below.digest")
    after = F.slice(others, F.col("at") + 2, F.lit(1 << DIGIT_BITS))
    siblings = F.struct(
        F.array_join(F.slice(others, F.lit(1), F.col("at")), "").alias("before"), F.array_join(after, "").alias("after")
    )
    for _ in range(BLOCK_LEVELS):
        # A node that rose unhashed has its child's digest, and the level leaves no trace in a proof.
        path = F.when(F.col("digest") == F.col("node.digest"), F.col("path")).otherwise(F.concat(F.array(siblings), "path"))
        blocks = blocks.select("*", F.posexplode("below").alias("at", "node")).select(
            "tree", (F.shiftleft("rank", DIGIT_BITS) + F.col("node.digit")).alias("rank"), "tops", path.alias("path"),
            "node.digest", "node.below",
        )
    return blocks


def _proofs(storeys: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves under ``storeys``; ``tops`` has path and tops (digests of the roots above) of each tree's last node."""
    nodes = tops.select("tree", "rank", "tops", "path")
    for blocks in reversed(storeys):
        # Blocks and what is known from above meet in a grouping by block.
        parts = blocks.select("tree", "rank", "digest", "below").unionByName(nodes, allowMissingColumns=True)
        known = [F.first(c, ignorenulls=True).alias(c) for c in ("digest", "below", "tops", "path")]
        nodes = _opened(parts.groupBy("tree", "rank").agg(*known))
        leaves, nodes = nodes, nodes.select("tree", "rank", "tops", "path")
    return leaves


def with_proofs(records: DataFrame, group: str, order: str, digest: str = "leaf") -> DataFrame:
    """Every record with its place in a Merkle tree: ``subroot``, ``root`` and ``path``.

    Within a ``group`` the ``digest`` values are leaves in ascending ``order``.
    Every eight neighbours (the last run may be shorter) become the SHA-256 of
    their concatenation, level by level, until one node is left: the group's
    ``subroot``. The subroots, in the order of their groups, give the ``root``
    likewise. ``path`` lists for each level the siblings ``before`` and
    ``after`` the node, concatenated.

    Null is a group of its own and comes first, as does a null in ``order``;
    records that tie are ordered by digest, so repeated records get paths of
    their own. An empty table gives no rows. All columns of ``records`` are
    carried along, except those named subroot, root or path: pass digests and
    keys, not texts.
    """
    own = [c for c in records.columns if c not in ("subroot", "root", "path")]
    leaves = written(
        records.select(
            F.col(group).alias("tree"), F.col(order).alias("place"), F.col(digest).alias("digest"), F.struct(*own).alias("below")
        ),
        "leaves",
    )
    groups = _storeys(leaves)
    subroots = groups[-1].select(
        F.lit(0).alias("tree"), F.col("tree").alias("place"), "digest", F.struct(F.col("tree").alias("group")).alias("below")
    )
    whole = _storeys(subroots)
    root = whole[-1].select(
        "tree", "rank", F.array("digest").alias("tops"), F.array().cast("array<struct<before:string,after:string>>").alias("path")
    )
    tops = _proofs(whole, root).select(
        F.col("below.group").alias("tree"), F.lit(0).cast("long").alias("rank"), F.concat(F.array("digest"), "tops").alias("tops"), "path"
    )
    return _proofs(groups, written(tops, "subroots")).select(
        "below.*", F.col("tops")[0].alias("subroot"), F.col("tops")[1].alias("root"), "path"
    )


def verified_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each document still proves to be in the manifest after a third of the texts were lower-cased.

    The manifest covers the documents as they are, by language. Documents
    whose id has a CRC-32 divisible by three are then altered; those with
    capitals no longer lead to the root.
    """
    documents = corpus_table(spark, source_dir, "documents")
    lowered = F.translate("text", ascii_uppercase, ascii_lowercase)
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    leaves = documents.select(
        "doc_id", "lang",
        record_digest(*map(F.col, FIELDS)).alias("leaf"),
        F.when(altered, record_digest(*map(F.col, FIELDS[:-1]), lowered)).alias("altered"),
    )
    found = with_proofs(leaves, group="lang", order="doc_id").select(
        "doc_id", "leaf", "subroot", "root", proof_digest().alias("proof_sha256"),
        folded(F.coalesce("altered", "leaf")).alias("folded_root"),
    )
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))
