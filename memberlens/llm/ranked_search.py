"""Ranked lexical search: the best documents for each query text, found by the length of impact vectors.

A document is a vector with one impact for each query term that it holds, and
its score for a query is a dot product. Documents are sorted by the length of
their vectors and searched in buckets from the longest to the shortest. By the
Cauchy-Schwarz inequality no document scores more than the product of two
lengths, so a bucket is skipped once that product can't reach the scores
already found. Inside a bucket the same bound is taken again after the
heaviest coordinates of the query are known exactly. What is left is scored in
64-bit integers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from memberlens.llm.tables import corpus_table, written
from memberlens.llm.words import JOINING, text_slices, words_of

TOP = 50
# Query texts searched at once hold about so many terms; more are searched block by block.
BLOCK_TERMS = 500_000
# Longest vectors that are searched first, to know early what a good score is.
FIRST_DOCUMENTS = 2_000
# Coordinates of a query, heaviest first, that are looked up before the rest is bounded.
FOCUS = 6
# Cells of the term by document matrix that a task fills for one bucket.
BUCKET_CELLS = 4 << 20

# Digits, letters and everything beyond ASCII make terms.
TERM_BYTES = np.full(256, JOINING, dtype=np.uint8)
TERM_BYTES[[i for i in range(128) if not chr(i).isalnum()]] = 0

_VECTORS = "doc_id long, n long, terms array<int>, counts array<long>"
_IMPACTS = "doc_id long, length double, terms array<int>, impacts array<long>"


def _lists(values: np.ndarray, sizes: list[int]) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), pa.array(values))


def _term_counts(vocabulary):
    """Counts of the query terms in each document, and the number ``n`` of all its terms."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        for batch in batches:
            for part in text_slices(batch, "text"):
                words = words_of(part.column("text"), lower=True, kinds=TERM_BYTES)
                row = np.repeat(np.arange(part.num_rows), np.diff(words.bounds))
                term = np.minimum(np.searchsorted(known, words.hashes), len(known) - 1)
                hit = known[term] == words.hashes
                cell, count = np.unique(row[hit] * len(known) + term[hit], return_counts=True)
                sizes = np.bincount(cell // len(known), minlength=part.num_rows)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"), pa.array(np.diff(words.bounds), pa.int64()),
                        _lists((cell % len(known)).astype(np.int32), sizes), _lists(count.astype(np.int64), sizes),
                    ],
                    ["doc_id", "n", "terms", "counts"],
                )

    return task


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All elements of a list column, and the number in each list."""
    return column.flatten().to_numpy(zero_copy_only=False), np.diff(column.offsets.to_numpy())


def _holders(n_terms: int):
    """In how many documents of a task each query term is found."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(n_terms, np.int64)
        for batch in batches:
            held += np.bincount(_flat(batch.column("terms"))[0], minlength=n_terms)
        term = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(held[term])], ["term", "held"])

    return task


def _impact_vectors(weights, n_documents: int, n_terms: int):
    """The impact of each term on a document's score, before its weight, and the length of the weighted vector."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, sizes = _flat(batch.column("terms"))
            count, _ = _flat(batch.column("counts"))
            measure = 50 + (50 * batch.column("n").to_numpy() * n_documents) // n_terms
            impact = (1_000_000_000 * count) // (1000 * count + 20 * np.repeat(measure, sizes))
            row = np.repeat(np.arange(batch.num_rows), sizes)
            squares = np.bincount(row, weights.value[terms] * impact.astype(float) ** 2, minlength=batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.sqrt(squares)), batch.column("terms"), _lists(impact, sizes)],
                ["doc_id", "length", "terms", "impacts"],
            )

    return task


class _Query:
    """Terms of a query, heaviest first, and the best documents found for it so far."""

    def __init__(self, terms: np.ndarray, weights: np.ndarray, least: int, top: int):
        order = np.argsort(-weights[terms], kind="stable")
        self.terms, self.weights = terms[order], weights[terms][order][:, None]
        self.length = math.sqrt(self.weights.sum())
        self.rest = math.sqrt(self.weights[FOCUS:].sum())
        self.least, self.top = least, top
        self.scores, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def search(self, ids: np.ndarray, lengths: np.ndarray, squares: np.ndarray, impacts: np.ndarray) -> None:
        """Look through a bucket: ``impacts`` has a row for each term and a column for each document."""
        # Bounds are taken in floating point; a millionth more makes up for their rounding.
        enough = self.least / (1 + 1e-6)
        if lengths[0] * self.length < enough:
            return
        near = slice(0, int(np.searchsorted(-lengths, -enough / self.length, side="right")) if self.length else 0)
        focus = impacts[self.terms[:FOCUS], near]
        weighted = self.weights[:FOCUS] * focus
        left = np.sqrt(np.maximum(squares[near] * (1 + 1e-9) - (weighted * focus.astype(float)).sum(axis=0), 0))
        some = np.flatnonzero(weighted.sum(axis=0) + self.rest * left >= enough)
        scores = (self.weights * impacts[self.terms[:, None], some]).sum(axis=0)
        good = scores >= self.least
        if good.any():
            self.scores = np.concatenate((self.scores, scores[good]))
            self.ids = np.concatenate((self.ids, ids[some[good]]))
            best = np.lexsort((self.ids, -self.scores))[: self.top]
            self.scores, self.ids = self.scores[best], self.ids[best]
            if len(best) == self.top:
                self.least = max(self.least, int(self.scores[-1]))


def _search(queries, weights, least, top: int):
    """The best documents of a task for each query, over rows sorted by falling length.

    ``least`` has for each query a score that ``top`` documents are known to reach.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [_Query(terms, weights.value, int(low), top) for terms, low in zip(queries.value, least.value, strict=True)]
        size = max(BUCKET_CELLS // len(weights.value), 16)
        impacts = np.zeros((len(weights.value), size), np.int64)
        for batch in batches:
            # A task may read several sorted files one after the other.
            batch = batch.take(pa.array(np.argsort(-batch.column("length").to_numpy(), kind="stable")))
            for start in range(0, batch.num_rows, size):
                bucket = batch.slice(start, size)
                terms, sizes = _flat(bucket.column("terms"))
                column = np.repeat(np.arange(bucket.num_rows), sizes)
                impacts[terms, column] = _flat(bucket.column("impacts"))[0]
                lengths = bucket.column("length").to_numpy()
                for query in found:
                    query.search(bucket.column("doc_id").to_numpy(), lengths, lengths**2, impacts)
                impacts[terms, column] = 0
        for i, query in enumerate(found):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(query.ids), i), pa.int32()), pa.array(query.ids), pa.array(query.scores)],
                ["query", "doc_id", "score"],
            )

    return task


def _blocks(items: DataFrame, block_terms: int) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Ids and distinct term hashes of the query texts, in blocks of bounded size."""
    ids, terms, size = [], [], 0
    for row in items.select("item_id", "text").toLocalIterator():
        hashes = np.unique(words_of(pa.array([row.text], pa.string()), lower=True, kinds=TERM_BYTES).hashes)
        if len(hashes):
            if ids and size + len(hashes) > block_terms:
                yield ids, terms
                ids, terms, size = [], [], 0
            ids.append(row.item_id)
            terms.append(hashes)
            size += len(hashes)
    if ids:
        yield ids, terms


def _best(found: DataFrame, top: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def _search_block(documents: DataFrame, terms: list[np.ndarray], top: int) -> DataFrame:
    """(query, rank, doc_id, score) for the queries with these term hashes."""
    spark = documents.sparkSession
    send = spark.sparkContext.broadcast
    vocabulary = np.unique(np.concatenate(terms))
    queries = send([np.searchsorted(vocabulary, t) for t in terms])
    vectors = written(documents.mapInArrow(_term_counts(send(vocabulary)), _VECTORS), "term-counts")
    totals = vectors.agg(F.count_if(F.col("n") > 0).alias("documents"), F.sum("n").alias("terms")).first()
    held = np.zeros(len(vocabulary), np.int64)
    counted = vectors.select("terms").mapInArrow(_holders(len(vocabulary)), "term long, held long")
    for row in counted.groupBy("term").agg(F.sum("held").alias("held")).toLocalIterator():
        held[row.term] = row.held
    ratio = [(2 * totals.documents + 2) / (2 * n + 1) for n in held.tolist()]
    weights = send(np.array([math.floor(1000 * math.log(x)) for x in ratio], np.int64))
    impacts = vectors.where("size(terms) > 0").mapInArrow(_impact_vectors(weights, totals.documents, totals.terms or 1), _IMPACTS)
    by_length = [F.desc("length"), F.asc("doc_id")]
    ordered = written(written(impacts, "impacts").repartitionByRange(*by_length).sortWithinPartitions(*by_length), "by-length")

    def search(rows: DataFrame, least: np.ndarray) -> DataFrame:
        found = rows.mapInArrow(_search(queries, weights, send(least), top), "query int, doc_id long, score long")
        return _best(found, top)

    least = np.ones(len(terms), np.int64)
    first = search(ordered.orderBy(*by_length).limit(FIRST_DOCUMENTS), least)
    for row in first.where(F.col("rank") == top).toLocalIterator():
        least[row.query] = row.score
    return search(ordered, least)


def ranked_search(documents: DataFrame, items: DataFrame, top: int = TOP, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """The ``top`` documents with the highest score above 0 for each item: item_id, rank, doc_id and score.

    Terms are runs of digits, letters and non-ASCII characters with A-Z
    lower-cased. A term counts more the fewer documents hold it, and in a
    document the more often it occurs there and the shorter that is; an item's
    repeated terms count once. Equal scores rank by ascending ``doc_id``.

    Null and empty texts have no terms: such items get no rows, such documents
    are never found. Rows that repeat a document's id or an item's id rank
    each on their own. Documents without an id are left out. Other columns are
    not read.
    """
    spark = documents.sparkSession
    docs = documents.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    kind = items.schema["item_id"].dataType
    schema = StructType().add("query", "integer").add("item_id", kind)
    results = None
    for ids, terms in _blocks(items, block_terms):
        names = spark.createDataFrame(list(enumerate(ids)), schema)
        found = written(_search_block(docs, terms, top), "best-documents")
        found = names.join(found, "query").select("item_id", "rank", "doc_id", "score")
        results = found if results is None else results.unionByName(found)
    if results is None:
        return spark.createDataFrame([], StructType().add("item_id", kind).add("rank", "integer").add("doc_id", "long").add("score", "long"))
    return results


def ranked_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return ranked_search(corpus_table(spark, source_dir, "documents"), corpus_table(spark, source_dir, "benchmark"))
