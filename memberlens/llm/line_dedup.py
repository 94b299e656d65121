"""Removal of lines that many documents share, with line counts kept in levelled sorted runs.

Each batch of documents adds one run: the hashes of its lines, sorted, with
the number of its documents that hold them. When a level has collected
``FAN_IN`` runs they are merged into one run of the next level, so the number
of runs stays logarithmic in the number of batches and no batch is counted
twice. Documents are then joined with the merged runs to drop frequent lines.

Only built-in column functions are used.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.llm.tables import corpus_table, work_folder, written

MIN_DOCUMENTS = 10
FAN_IN = 4
BATCHES = 4

_KEY = ["high", "low"]


# Lines are exploded with the outer form throughout: no text is without a line, and the
# inner form would make Spark split every text a second time to check that.
def _lines(text: str) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _with_hashes(lines: DataFrame) -> DataFrame:
    """Adds ``high`` and ``low``: 128 bits for a line without surrounding white space and with A-Z lower-cased.

    Both are null if nothing is left of the line.
    """
    key = F.translate(F.btrim("line", F.lit(" \t\n\x0b\x0c\r")), ascii_uppercase, ascii_lowercase)
    filled = F.octet_length("key") > 0
    return lines.withColumn("key", key).select(
        *lines.columns,
        F.when(filled, F.xxhash64("key")).alias("high"),
        F.when(filled, F.xxhash64("key", F.lit(1))).alias("low"),
    )


class LineRuns:
    """Sorted runs of line hashes by level; ``levels`` lists their folders and is all the state there is."""

    def __init__(self, spark: SparkSession, levels: list[list[str]] | None = None):
        self.spark = spark
        self.levels = levels or []

    def _write(self, counts: DataFrame, level: int) -> None:
        folder = work_folder(self.spark, f"line-run-{level}")
        counts.repartition(*_KEY).sortWithinPartitions(*_KEY).write.parquet(folder)
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(folder)

    def _merged(self, folders: list[str]) -> DataFrame:
        runs = self.spark.read.schema("high long, low long, documents long").parquet(*folders)
        return runs.groupBy(*_KEY).agg(F.sum("documents").alias("documents"))

    def add(self, documents: DataFrame) -> None:
        """Count the lines of a batch as a new run, and compact every level that is full."""
        rows = documents.select(F.monotonically_increasing_id().alias("row"), "text")
        lines = rows.select("row", F.explode_outer(_lines("text")).alias("line"))
        held = _with_hashes(lines).where("high is not null").select("row", *_KEY).distinct()
        self._write(held.groupBy(*_KEY).agg(F.count("*").alias("documents")), 0)
        for level in range(len(self.levels)):
            if len(self.levels[level]) >= FAN_IN:
                full, self.levels[level] = self.levels[level], []
                self._write(self._merged(full), level + 1)

    def frequent(self, min_documents: int) -> DataFrame:
        """Hashes of the lines that at least ``min_documents`` documents of all batches hold."""
        folders = [folder for level in self.levels for folder in level]
        path = work_folder(self.spark, "frequent-lines")
        self._merged(folders).where(F.col("documents") >= min_documents).select(*_KEY).write.parquet(path)
        return self.spark.read.schema("high long, low long").parquet(path)


def with_first_holders(documents: DataFrame, frequent: DataFrame) -> DataFrame:
    """``frequent`` with ``first_id``, the smallest ``doc_id`` of the documents that hold the line."""
    lines = documents.select("doc_id", F.explode_outer(_lines("text")).alias("line"))
    held = _with_hashes(lines).select("doc_id", *_KEY).join(frequent, _KEY)
    return written(held.groupBy(*_KEY).agg(F.min("doc_id").alias("first_id")), "first-holders")


def without_lines(documents: DataFrame, frequent: DataFrame) -> DataFrame:
    """``documents`` with ``n_lines``, ``n_dropped`` and ``kept_text``, less the lines whose hashes are ``frequent``.

    If ``frequent`` has a ``first_id``, the document with that ``doc_id`` keeps the line.
    """
    others = [c for c in documents.columns if c not in ("text", "n_lines", "n_dropped", "kept_text")]
    rows = documents.select(F.monotonically_increasing_id().alias("_row"), F.struct(*others).alias("_others"), "text")
    own_id = [F.col("_others.doc_id").alias("_id")] if "first_id" in frequent.columns else []
    lines = rows.select("_row", "_others", *own_id, F.posexplode_outer(_lines("text")).alias("_at", "line"))
    # The other columns travel with the first line only.
    lines = lines.withColumn("_others", F.when(F.col("_at") == 0, F.col("_others")))
    marked = _with_hashes(lines).join(frequent.withColumn("_drop", F.lit(True)), _KEY, "left")
    if own_id:
        marked = marked.withColumn("_drop", F.when(~F.col("_id").eqNullSafe(F.col("first_id")), F.col("_drop")))
    kept = F.collect_list(F.when(F.col("_drop").isNull(), F.struct("_at", "line")))
    return (
        marked.groupBy("_row")
        .agg(
            F.first("_others", ignorenulls=True).alias("_others"),
            F.count("*").alias("n_lines"),
            F.count("_drop").alias("n_dropped"),
            F.array_join(F.sort_array(kept)["line"], "\n").alias("kept_text"),
        )
        .select("_others.*", "n_lines", "n_dropped", "kept_text")
    )


def without_frequent_lines(
    documents: DataFrame, min_documents: int = MIN_DOCUMENTS, batches: int = BATCHES, keep_first: bool = False
) -> DataFrame:
    """Documents without the lines that at least ``min_documents`` of them hold.

    Lines are equal if they are so without ASCII white space at both ends and
    with A-Z lower-cased; lines of white space alone always stay. All copies
    of a frequent line go, in every document; with ``keep_first`` the document
    with the smallest ``doc_id`` keeps its own. Returns the columns of
    ``documents`` except the text, with ``n_lines``, ``n_dropped`` and
    ``kept_text``, which replace columns of these names.

    A null or empty text is one empty line and comes back as an empty text,
    as does a text that loses all lines. A repeated row counts as a document
    of its own.
    """
    runs = LineRuns(documents.sparkSession)
    for batch in range(batches):
        runs.add(documents.where(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == batch))
    frequent = runs.frequent(min_documents)
    return without_lines(documents, with_first_holders(documents, frequent) if keep_first else frequent)


def without_frequent_lines_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """What dropping lines found in ten or more documents leaves of every document, as a digest."""
    documents = corpus_table(spark, source_dir, "documents").select("doc_id", "text")
    return without_frequent_lines(documents).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256")
    )
