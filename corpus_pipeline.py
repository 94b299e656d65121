"""Corpus pipeline: from raw documents to packed training sequences.

``run(spark, sf_dir)`` applies the stages to the documents of a folder. Every
stage but the last returns the columns of its input, less the documents or
lines that it removes. Each result is written as Parquet before the next stage
reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.llm import decontamination, line_dedup, near_duplicates, packing, quality
from memberlens.llm.tables import corpus_table, written


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out the documents that the quality classifier rejects."""
    return quality.judged_documents(docs).where("kept").select(docs.columns)


def drop_frequent_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave lines that ten or more documents share only in the first of them; ``n_chars`` follows the text.

    Documents that lose all their text this way are left out: earlier ones hold every line of it.
    """
    left = line_dedup.without_frequent_lines(docs, keep_first=True)
    left = left.where((F.col("n_dropped") == 0) | F.col("kept_text").rlike(r"[^ \t-\r]"))
    changed = {"text": F.col("kept_text"), "n_chars": F.char_length("kept_text").cast(docs.schema["n_chars"].dataType)}
    return left.select([changed.get(c, F.col(c)).alias(c) for c in docs.columns])


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    copies = near_duplicates.near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(written(copies, "copies"), "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold ten consecutive words of a benchmark item."""
    found = decontamination.contaminated_documents(docs, corpus_table(spark, sf_dir, "benchmark"))
    hit = written(found.where("contaminated").select("doc_id").distinct(), "contaminated")
    return docs.join(hit, "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the tokens of all documents in sequences of 4096."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.packed_pieces(docs, file, end_id=2)


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_frequent_lines),
    ("MinHash near-dedup", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; returns where each piece of text was packed."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
