"""Shuffled training shards by a two-pass external shuffle.

The first pass scatters records over buckets that fit in memory: a seeded hash
of the key picks the shard, another the bucket in it. The second pass gathers
each bucket into an array, puts it in random order (Fisher-Yates) and writes
it, so a shard read bucket by bucket is in random order as a whole.

A shard is the one whose hash with the key is the highest. One more shard
therefore takes records from all the others and moves none between them.

Only built-in column functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from memberlens.llm.tables import corpus_table, work_folder, written

SHARDS = 16
# Text of one bucket; a task holds a few times as much while it shuffles one.
BUCKET_BYTES = 16 << 20
# Counted for each record besides its text, so that tiny records fill a bucket too.
RECORD_BYTES = 256
SEED = 20_240_229


def shard_of(key: Column, shards: int, seed: int = SEED) -> Column:
    """Number of the shard, from 0, that ``key`` belongs to among ``shards``."""
    draw = lambda shard: F.struct(F.xxhash64(F.lit(seed), shard, key).alias("hash"), shard.alias("shard"))
    return F.array_max(F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), draw))["shard"]


def write_shards(
    documents: DataFrame, shards: int = SHARDS, bucket_bytes: int = BUCKET_BYTES, seed: int = SEED
) -> str:
    """Write ``documents`` in random order into ``shards`` folders; returns the folder that holds them.

    Each row of the files has ``bucket``, ``place`` (its place there) and the
    whole input row as ``record``, so that no column name can clash; the shard
    is in the folder's name. The same files, read in the same splits, and the
    same seed give the same order.

    ``doc_id`` alone decides the shard: rows that repeat an id share one, and
    null is an id like any other. Even if a third of all rows repeat one id and
    text, they are spread over the shard's buckets by the split they come from.
    Raise ``bucket_bytes`` with the memory of the executors: there is a task
    for each bucket.
    """
    spark = documents.sparkSession
    held = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + RECORD_BYTES
    total = documents.agg(F.sum(held)).first()[0] or 0
    buckets = -(-total // (shards * bucket_bytes)) or 1
    tie = F.xxhash64(F.lit(seed), "doc_id", "text", F.spark_partition_id())
    scattered = documents.select(
        shard_of(F.col("doc_id"), shards, seed).alias("shard"),
        F.pmod(tie, F.lit(buckets)).cast("int").alias("bucket"),
        tie.alias("tie"),
        F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("record"),
    )
    # Records arrive in no repeatable order, so they are sorted before they are shuffled.
    gathered = scattered.repartition(shards * buckets, "shard", "bucket").sortWithinPartitions("shard", "bucket", "tie")
    records = gathered.groupBy("shard", "bucket").agg(F.collect_list("record").alias("records"))
    shuffled = records.select("shard", "bucket", F.shuffle("records", F.lit(seed)).alias("records"))
    placed = shuffled.select("shard", "bucket", F.posexplode("records").alias("place", "record"))
    folder = work_folder(spark, "shards")
    placed.sortWithinPartitions("shard", "bucket", "place").write.partitionBy("shard").parquet(folder)
    return folder


def read_shards(spark: SparkSession, folder: str, record: StructType) -> DataFrame:
    """Rows that :func:`write_shards` wrote: ``shard``, ``slot`` and ``record``.

    ``slot`` is the place in the shard, from 0 without gaps. ``record`` is the
    schema of the documents.
    """
    schema = StructType().add("bucket", IntegerType()).add("place", IntegerType()).add("record", record).add("shard", IntegerType())
    rows = spark.read.schema(schema).parquet(folder)
    sizes = rows.groupBy("shard", "bucket").agg(F.count("*").alias("n"))
    earlier = F.sum("n").over(Window.partitionBy("shard").orderBy("bucket")) - F.col("n")
    starts = written(sizes.select("shard", "bucket", earlier.alias("start")), "bucket-starts")
    return rows.join(starts, ["shard", "bucket"]).select("shard", (F.col("start") + F.col("place")).alias("slot"), "record")


def sharded_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in 16 shuffled shards, and the shard of each if there were one more."""
    documents = corpus_table(spark, source_dir, "documents")
    rows = read_shards(spark, write_shards(documents), documents.schema)
    text = F.coalesce("record.text", F.lit(""))
    return rows.select(
        "record.doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        shard_of(F.col("record.doc_id"), SHARDS + 1).alias("grown_shard"),
    )
