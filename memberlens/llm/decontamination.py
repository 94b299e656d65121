"""Benchmark passages inside documents, found by a prefix-filtered set join.

Every benchmark item is cut into windows of words. A document can only hold a
window if it holds all of its words, so one word per window is enough to look
for: its rarest in the corpus. Documents are joined on those words alone; the
word's place in the window gives the only place where the window could start,
and the words found there are compared with the whole window.

Only built-in column functions are used.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.llm.tables import corpus_table, written

WINDOW = 10
# Windows sent to every executor at once (about 20 MB); more are searched block by block.
BLOCK_WINDOWS = 100_000

# Everything in ASCII but digits and letters ends a word.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _split(text: str) -> Column:
    """Words of a text; the first or last element is empty where a separator begins or ends it.

    Never without elements. Exploding it with the outer form keeps Spark from
    splitting every text a second time to check that.
    """
    return F.split(F.coalesce(text, F.lit("")), BETWEEN_WORDS)


def item_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """(item_id, passage, length): every run of ``window`` words of each item, or all words of a shorter one."""
    words = F.filter(F.split(_lower(F.col("text")), BETWEEN_WORDS), lambda w: w != "")
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    return (
        items.select(F.col("item_id").cast("string"), words.alias("words"))
        .where("size(words) > 0")
        .select("item_id", "words", F.explode(starts).alias("at"))
        .select("item_id", F.slice("words", F.col("at"), F.lit(window)).alias("run"))
        .select("item_id", F.array_join("run", " ").alias("passage"), F.size("run").alias("length"))
        .distinct()
    )


def rarest_words(windows: DataFrame, documents: DataFrame) -> DataFrame:
    """(passage, length, token, place): the word of each window that fewest places in the documents hold.

    Windows with a word that no document holds are left out.
    """
    words = windows.select("passage", "length").distinct().select(
        "*", F.posexplode(F.split("passage", " ")).alias("place", "word")
    ).withColumn("token", F.lower("word"))
    vocabulary = written(words.select("token").distinct(), "benchmark-words")
    seen = documents.select(F.explode_outer(_split("text")).alias("word")).select(F.lower("word").alias("token"))
    counts = written(seen.join(vocabulary, "token").groupBy("token").count(), "word-counts")
    best = F.min(F.struct("n", "token", "place")).alias("best")
    return (
        words.join(counts.withColumnRenamed("count", "n"), "token", "left")
        .groupBy("passage", "length")
        .agg(best, F.count("n").alias("held"))
        .where("held = length")
        .select("passage", "length", "best.token", "best.place")
    )


def passages_found(documents: DataFrame, prefixes: DataFrame) -> DataFrame:
    """(doc_id, text_key, passage, start, length) of every place where a document holds a window's words.

    ``documents`` has doc_id, text_key and text. The word arrays stay within
    one task because the other side is broadcast, in blocks of bounded size.
    """
    words = documents.select("doc_id", "text_key", _split("text").alias("words")).select(
        "*", F.posexplode_outer("words").alias("position", "word")
    )
    start = F.col("position") - F.col("place")
    there = _lower(F.array_join(F.slice("words", start + 1, F.col("length")), " "))
    fits = (start >= 0) & (start + F.col("length") <= F.size("words"))
    prefixes = written(prefixes, "prefixes")
    blocks = max(-(-prefixes.count() // BLOCK_WINDOWS), 1)
    found = None
    for block in range(blocks):
        part = prefixes.where(F.pmod(F.xxhash64("passage"), F.lit(blocks)) == block)
        hits = words.join(F.broadcast(part), F.lower("word") == F.col("token")).where(
            F.when(fits, there == F.col("passage"))
        )
        hits = hits.select("doc_id", "text_key", "passage", start.alias("start"), "length")
        found = hits if found is None else found.union(hits)
    return found


def _covered(spans: str) -> Column:
    """Number of words that sorted (start, length) spans cover together."""
    begin = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))

    def add(done: Column, span: Column) -> Column:
        end = F.greatest(done["end"], span["start"] + span["length"])
        new = end - F.greatest(done["end"], span["start"])
        return F.struct((done["words"] + new).alias("words"), end.alias("end"))

    return F.aggregate(spans, begin, add, lambda done: done["words"])


def contaminated_documents(documents: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """How much of each document is benchmark text.

    Words are runs of digits, letters and non-ASCII characters, with A-Z
    lower-cased. A word is hit if it lies in a run of words that equals a
    window of an item. Returns one row per input row: ``doc_id``, ``n_words``,
    ``n_hit``, ``n_items`` (items with a window found), ``items_sha256`` (of
    their ids, sorted as strings and joined by commas), ``item_ids`` and
    ``contaminated``.

    Null or empty texts have no words, and items without words match nothing.
    Repeated items count by their id; an item without an id marks words but
    isn't listed. Repeated documents each get the same result. Other columns
    are not read.
    """
    docs = documents.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    windows = written(item_windows(items, window), "windows")
    found = written(passages_found(docs, rarest_words(windows, docs)).distinct(), "passages")
    keys = ["doc_id", "text_key"]
    spans = found.groupBy(keys).agg(F.sort_array(F.collect_set(F.struct("start", "length"))).alias("spans"))
    listed = (
        found.select(*keys, "passage").distinct().join(windows.select("item_id", "passage"), "passage")
        .groupBy(keys).agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    marked = spans.join(listed, keys).select(
        F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), _covered("spans").alias("hit"), "item_ids"
    )
    words = _split("text")
    edges = (F.element_at(words, 1) == "").cast("int") + ((F.size(words) > 1) & (F.element_at(words, -1) == "")).cast("int")
    counted = docs.select(*keys, (F.size(words) - edges).cast("long").alias("n_words"))
    item_ids = F.coalesce("item_ids", F.array().cast("array<string>"))
    return counted.join(marked, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")), "left").select(
        "doc_id",
        "n_words",
        F.coalesce("hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(item_ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        item_ids.alias("item_ids"),
        F.col("hit").isNotNull().alias("contaminated"),
    )


def contaminated_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold ten consecutive words of a benchmark item, with how many words are affected."""
    return contaminated_documents(
        corpus_table(spark, source_dir, "documents"), corpus_table(spark, source_dir, "benchmark")
    )
