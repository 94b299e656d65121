"""Near-duplicate documents: one-permutation MinHash, banded buckets, star-shaped candidate edges.

A document is the set of its word shingles. Equal sets are one class before
anything is compared, so thousands of exact copies cost as much as one. Each
class gets a one-permutation signature with optimal densification, cut into
bands; classes that agree in a band share a bucket. Every member is compared,
on its full set, with the centres it shares most buckets with (stars), which
joins most buckets into one component. Members of the others are joined on
their rarest shingles, of which two similar sets always share one, so no link
between components is missed and no bucket is paired with itself.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from memberlens.llm.tables import corpus_table, use_small_batches, written
from memberlens.llm.words import mixed, span_hashes, text_slices, words_of
from memberlens.operators.graph import components

SHINGLE_WORDS = 5
MIN_PERCENT = 80
# 64 bands of 8 rows: two sets with similarity 0.8 share no bucket in one of 100,000 cases.
BANDS = 64
BAND_ROWS = 8
# Centres that a member is compared with.
CENTRES = 2
# Sets whose sizes differ by less than about this share are of one size class.
SIZE_STEP = 0.02

_SIGNED = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"


@lru_cache(maxsize=4)
def _donor_order(bins: int) -> np.ndarray:
    """For each bin, random priorities of all bins: an empty bin copies its first filled one."""
    return (mixed(np.arange(1, bins * bins + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32).reshape(bins, bins)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``size`` words; a shorter text is one run."""
    words = words_of(texts, lower=True)
    at = np.arange(max(len(words.hashes) - size + 1, 0))
    runs = span_hashes(words.hashes, at, at + size)
    for first, last in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True):
        if last - first >= size:
            yield np.unique(runs[first : last - size + 1])
        elif last > first:
            yield span_hashes(words.hashes[first:last], np.array([0]), np.array([last - first]))
        else:
            yield runs[:0]


def one_permutation_signature(hashes: np.ndarray, bins: int) -> np.ndarray:
    """The smallest hash in each of ``bins`` equal ranges; empty ranges are filled by optimal densification.

    ``hashes`` are sorted and not empty; ``bins`` is a power of two.
    """
    bin_of = (hashes >> np.uint64(65 - bins.bit_length())).astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], bin_of[1:] != bin_of[:-1])))
    filled = bin_of[first]
    donor = np.full(bins, -1)
    donor[filled] = first
    empty = np.flatnonzero(donor < 0)
    if len(empty):
        donor[empty] = first[_donor_order(bins)[np.ix_(empty, filled)].argmin(axis=1)]
    return hashes[donor]


def _signatures(size: int, bands: int, rows: int):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = mixed(np.arange(1, rows + 1, dtype=np.uint64)) | np.uint64(1)
        salts = mixed(np.arange(bands, dtype=np.uint64) + np.uint64(1 << 40))
        for batch in batches:
            for part in text_slices(batch, "text"):
                counts, sums, marks, keys = [], [], [], []
                for hashes in shingle_sets(part.column("text"), size):
                    counts.append(len(hashes))
                    sums.append(hashes.sum(dtype=np.uint64))
                    marks.append(np.bitwise_xor.reduce(mixed(hashes)) if len(hashes) else np.uint64(0))
                    if len(hashes):
                        signature = one_permutation_signature(hashes, bands * rows).reshape(bands, rows)
                        keys.append(mixed((signature * weights).sum(axis=1, dtype=np.uint64) ^ salts))
                ends = np.concatenate(([0], np.cumsum(np.array(counts) > 0) * bands)).astype(np.int32)
                flat = np.concatenate(keys).view(np.int64) if keys else np.zeros(0, np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"), pa.array(counts, pa.int64()),
                        pa.array(np.array(sums, np.uint64).view(np.int64)), pa.array(np.array(marks, np.uint64).view(np.int64)),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)),
                    ],
                    ["doc_id", "n_shingles", "set_a", "set_b", "bands"],
                )

    return task


def _sets(size: int):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                sets = list(shingle_sets(part.column("text"), size))
                ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
                flat = pa.array(np.concatenate(sets).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends), flat)], ["node", "shingles"]
                )

    return task


def star_pairs(buckets: DataFrame, centres: int) -> DataFrame:
    """Pairs (node, centre): each member of ``buckets`` with up to ``centres`` centres it shares most buckets with.

    ``buckets`` has (bucket, node), only buckets of two nodes or more. A
    bucket's centres are its best connected node, the one whose buckets are
    largest (in a family of edited copies usually their origin), and a random
    one.
    """
    sizes = buckets.groupBy("bucket").agg(F.count("*").alias("size"))
    reach = buckets.join(sizes, "bucket").groupBy("node").agg(F.sum("size").alias("reach"))
    ranked = buckets.select("bucket", "node").join(reach, "node")
    hubs = ranked.groupBy("bucket").agg(
        F.array_distinct(F.array(F.max_by("node", F.struct("reach", "node")), F.max_by("node", F.xxhash64("node")))).alias("centres")
    )
    met = buckets.join(hubs, "bucket").select("node", F.explode("centres").alias("centre")).where("node <> centre")
    shared = met.groupBy("node", "centre").agg(F.count("*").alias("shared"))
    nearest = shared.withColumn("at", F.row_number().over(Window.partitionBy("node").orderBy(F.desc("shared"), "centre")))
    pairs = nearest.where(F.col("at") <= centres)
    return pairs.select(F.greatest("node", "centre").alias("node"), F.least("node", "centre").alias("centre")).distinct()


def unfinished(buckets: DataFrame, found: DataFrame) -> DataFrame:
    """(node, n_shingles, component) of the members of buckets that hold more than one component."""
    placed = buckets.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    split = placed.groupBy("bucket").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a < b")
    return placed.join(split.select("bucket"), "bucket", "left_semi").select("node", "n_shingles", "component").distinct()


def rare_shingle_pairs(members: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """Candidate pairs (node, centre) of different components, among them all that are similar enough.

    Shingles are put in one order, rare ones first. Similar sets have a
    shingle in common among the first of both, and the places of the first
    common one bound what can follow. The longer of two sets therefore looks
    for partners only under its first shingles and, the later a shingle comes,
    only among smaller sets; sizes are part of the join key for that. Under a
    shingle, the members of its most frequent component aren't compared with
    each other.
    """
    n = F.col("n_shingles")
    held = written(members.join(sets, "node").select("node", n, "component", F.explode("shingles").alias("shingle")), "shingles")
    counts = held.groupBy("shingle").agg(F.count("*").alias("holders")).where("holders > 1")
    own = Window.partitionBy("node")
    # Shingles that no other member holds come first and needn't be joined.
    alone = n - F.count("*").over(own)
    placed = held.join(counts, "shingle").withColumn("at", alone + F.row_number().over(own.orderBy("holders", "shingle")))
    placed = written(placed.where(F.col("at") <= n - F.ceil(n * min_percent / 100) + 1), "rare-shingles")
    sizes = placed.groupBy("shingle", "component").agg(F.count("*").alias("size"))
    main = sizes.groupBy("shingle").agg(F.max_by("component", F.struct("size", "component")).alias("main"), F.count("*").alias("parts"))
    placed = placed.join(main.where("parts > 1"), "shingle").withColumn("in_main", F.col("component") == F.col("main"))

    size_class = lambda size: F.floor(F.log(size.cast("double")) / math.log1p(SIZE_STEP)).cast("int")
    both = (100 + min_percent) / min_percent
    # The largest partner with which enough can be shared from this place on.
    largest = F.least(n, F.floor((n - F.col("at") + 1) * both + 1e-6) - n)
    least = F.ceil(n * min_percent / 100)
    longer = placed.where(largest >= least).select(
        "shingle", "node", "n_shingles", "component", "at", F.col("in_main").alias("side"),
        F.explode(F.sequence(size_class(least), size_class(largest))).alias("class"),
    )
    sides = F.when(F.col("in_main"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))
    shorter = placed.where(F.col("at") <= n - F.ceil(n * 2 / both - 1e-6) + 1).select(
        "shingle", size_class(n).alias("class"), F.explode(sides).alias("side"), F.col("node").alias("other"),
        n.alias("other_size"), F.col("component").alias("place"), F.col("at").alias("other_at"),
    )
    needed = F.ceil((n + F.col("other_size")) / both - 1e-6)
    reachable = 1 + F.least(n - F.col("at"), F.col("other_size") - F.col("other_at"))
    ordered = (n > F.col("other_size")) | ((n == F.col("other_size")) & (F.col("node") > F.col("other")))
    pairs = longer.join(shorter, ["shingle", "class", "side"]).where(
        (F.col("component") != F.col("place")) & ordered & (reachable >= needed)
    )
    return pairs.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("centre")).distinct()


def near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
    centres: int = CENTRES,
) -> DataFrame:
    """The component of near-duplicates that each document belongs to.

    Two documents are linked if their sets of ``shingle_words``-word shingles
    have at least ``min_percent`` percent of their union in common. Words are
    runs of characters other than ASCII white space, with A-Z lower-cased; a
    shorter text is one shingle. Returns one row per input row: ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest doc_id that links lead to)
    and ``kept`` (true for that document).

    Null or empty texts have no shingles and are linked with nothing, not
    even with each other. Rows that repeat an id and text share one result.
    Rows without an id take part in no link and are kept. Other columns are
    not read.
    """
    use_small_batches(documents.sparkSession)
    docs = documents.select(F.col("doc_id").cast("long"), "text")
    signed = written(docs.mapInArrow(_signatures(shingle_words, BANDS, BAND_ROWS), _SIGNED), "signatures")
    usable = signed.where("n_shingles > 0 and doc_id is not null")
    classes = written(usable.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("node")), "classes")
    bands = (
        usable.join(classes, ["set_a", "set_b"])
        .where("doc_id = node")
        .select("node", "n_shingles", F.explode("bands").alias("bucket"))
        .repartition("bucket")
    )
    shared = bands.groupBy("bucket").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
    buckets = written(bands.join(shared.select("bucket"), "bucket").distinct(), "buckets")
    members = written(buckets.select("node").distinct().withColumnRenamed("node", "doc_id"), "compared")
    texts = docs.join(members, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    sets = written(texts.mapInArrow(_sets(shingle_words), "node long, shingles array<long>"), "sets")
    others = sets.select(F.col("node").alias("centre"), F.col("shingles").alias("others"))
    common = F.size(F.array_intersect("shingles", "others"))
    enough = 100 * common >= min_percent * (F.size("shingles") + F.size("others") - common)

    def links(pairs: DataFrame) -> DataFrame:
        met = written(pairs, "pairs").join(sets, "node").join(others, "centre")
        return met.where(enough).select(F.col("node").alias("a"), F.col("centre").alias("b"))

    found = written(components(links(star_pairs(buckets, centres))), "components")
    rest = written(unfinished(buckets, found), "unfinished-members")
    new = written(links(rare_shingle_pairs(rest, sets, min_percent)), "new-links")
    if not new.isEmpty():
        found = components(new.union(found.select("node", "component")))
    return (
        signed.select("doc_id", "n_shingles", "set_a", "set_b")
        .join(classes.join(found, "node", "left"), ["set_a", "set_b"], "left")
        .select(
            "doc_id",
            "n_shingles",
            F.when(F.col("n_shingles") > 0, F.coalesce("component", "node")).otherwise(F.col("doc_id")).alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def near_duplicates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Components of documents that share at least 80% of their two-word shingles."""
    return near_duplicates(corpus_table(spark, source_dir, "documents"), shingle_words=2)
