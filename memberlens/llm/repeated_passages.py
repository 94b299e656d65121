"""Removal of passages that repeat across or within documents.

A window is ``window`` consecutive words of one document. Every word covered
by a window whose words also start at an earlier place (smaller doc_id, or the
same document further up) is removed, so one copy of each passage stays.

Windows are never shuffled one by one. Each has a minimiser, the smallest hash
of the short word runs inside it; consecutive windows sharing a minimiser
travel as one row with their packed fingerprints to the bucket of that
minimiser, where equal windows meet. Repeats within one slice of a task's
input are settled before the shuffle, so a passage that a third of all
documents share reaches its bucket once per slice.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.llm.tables import corpus_table
from memberlens.llm.words import span_hashes, text_slices, words_of

WINDOW = 20
SEED_WORDS = 4
FINGERPRINT_BYTES = 6
NO_ID = np.iinfo(np.int64).min

_PACKED = "minimiser long, doc_id long, text_key int, start int, repeated int, windows binary"
_REPEATS = "doc_id long, text_key int, start int, repeated int"


def _later_repeats(prints: np.ndarray, doc_ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """True for every window that has an equal one at an earlier (doc_id, start)."""
    if not len(prints):
        return np.zeros(0, dtype=bool)
    place = np.unique(doc_ids, return_inverse=True)[1].astype(np.int64) << 32 | starts
    order = np.argsort(prints)
    ranked = prints[order]
    heads = np.flatnonzero(np.concatenate(([True], ranked[1:] != ranked[:-1])))
    earliest = np.minimum.reduceat(place[order], heads)
    later = np.empty(len(prints), dtype=bool)
    later[order] = place[order] > np.repeat(earliest, np.diff(np.append(heads, len(prints))))
    return later


def _runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First index and length of each run of rows equal in all keys."""
    n = len(keys[0])
    new = np.ones(n, dtype=bool)
    if n:
        new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    first = np.flatnonzero(new)
    return first, np.diff(np.append(first, n))


def _rows(schema: list[str], *columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) if not isinstance(c, pa.Array) else c for c in columns], schema)


def _packed_windows(window: int, seed: int):
    names = ["minimiser", "doc_id", "text_key", "start", "repeated", "windows"]

    def pack(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = words_of(batch.column("text"), lower=False)
        counts = np.maximum(np.diff(words.bounds) - window + 1, 0)
        row = np.repeat(np.arange(batch.num_rows), counts)
        start = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        at = words.bounds[row] + start
        prints = span_hashes(words.hashes, at, at + window)
        every = np.arange(max(len(words.hashes) - seed + 1, 0))
        least = span_hashes(words.hashes, every, every + seed)
        reach, wanted = 1, window - seed + 1
        while reach < wanted:  # the minimum over `wanted` neighbours, doubling the reach each time
            step = min(reach, wanted - reach)
            least = np.minimum(least[: len(least) - step], least[step:])
            reach += step
        minimiser = least[at]
        doc_ids = batch.column("doc_id").fill_null(NO_ID).to_numpy()[row]
        later = _later_repeats(prints, doc_ids, start)
        first, length = _runs(row, minimiser * ~later, later)
        here = later[first]
        cells = prints.view(np.uint8).reshape(-1, 8)[:, :FINGERPRINT_BYTES]
        sent = np.where(here, 0, length) * FINGERPRINT_BYTES
        offsets = np.concatenate(([0], np.cumsum(sent))).astype(np.int32)
        packed = pa.Array.from_buffers(
            pa.binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(cells[~later].tobytes())]
        )
        # Repeats settled here travel without windows and may go to any bucket.
        bucket = np.where(here, prints[first], minimiser[first]).view(np.int64)
        return _rows(
            names, bucket, doc_ids[first], batch.column("text_key").take(pa.array(row[first])),
            start[first].astype(np.int32), np.where(here, length, 0).astype(np.int32), packed,
        )

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                yield pack(part)

    return task


def _repeats_of_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by minimiser in; runs of repeated windows out.

    Holds the rows of whole minimisers only: the last one of a batch waits for
    the next batch, which may continue it.
    """
    names = ["doc_id", "text_key", "start", "repeated"]

    def settle(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.combine_chunks()
        known = rows.filter(pa.compute.greater(rows["repeated"], 0)).select(names)
        rows = rows.filter(pa.compute.equal(rows["repeated"], 0))
        sizes = pa.compute.binary_length(rows["windows"]).to_numpy().astype(np.int64) // FINGERPRINT_BYTES
        cells = np.zeros((int(sizes.sum()), 8), dtype=np.uint8)
        cells[:, :FINGERPRINT_BYTES] = np.frombuffer(
            b"".join(rows["windows"].to_pylist()), dtype=np.uint8
        ).reshape(-1, FINGERPRINT_BYTES)
        row = np.repeat(np.arange(rows.num_rows), sizes)
        start = rows["start"].to_numpy()[row] + np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        prints = cells.view(np.uint64).ravel() ^ (rows["minimiser"].to_numpy().view(np.uint64)[row] << np.uint64(5))
        later = _later_repeats(prints, rows["doc_id"].to_numpy()[row], start)
        row, start = row[later], start[later]
        first, length = _runs(row, start - np.arange(len(start)))
        found = rows.select(["doc_id", "text_key"]).take(pa.array(row[first]))
        found = found.append_column("start", pa.array(start[first].astype(np.int32)))
        found = found.append_column("repeated", pa.array(length.astype(np.int32)))
        return pa.concat_tables([known, found.cast(known.schema)])

    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column("minimiser").to_numpy()
        cut = int(np.searchsorted(keys, keys[-1], side="left"))
        if cut:
            yield from settle(pa.Table.from_batches([*waiting, batch.slice(0, cut)])).to_batches()
            waiting = []
        elif waiting and waiting[-1].column("minimiser")[-1].as_py() != keys[-1]:
            yield from settle(pa.Table.from_batches(waiting)).to_batches()
            waiting = []
        waiting.append(batch.slice(cut))
    if waiting:
        yield from settle(pa.Table.from_batches(waiting)).to_batches()


def _kept_words(window: int):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, gone, digests, texts = [], [], [], []
            columns = (batch.column(c).to_pylist() for c in ("text", "repeats"))
            for text, repeats in zip(*columns, strict=True):
                words = (text or "").encode().split()
                total.append(len(words))
                if repeats:
                    keep = np.ones(len(words) + 1, dtype=np.int64)
                    edges = np.zeros(len(words) + 1, dtype=np.int64)
                    spans = np.array([(r["start"], r["start"] + r["repeated"] + window - 1) for r in repeats])
                    np.add.at(edges, spans[:, 0], 1)
                    np.add.at(edges, spans[:, 1], -1)
                    keep = np.cumsum(edges)[:-1] == 0
                    words = [w for w, stays in zip(words, keep.tolist(), strict=True) if stays]
                gone.append(total[-1] - len(words))
                joined = b" ".join(words)
                digests.append(hashlib.sha256(joined).hexdigest())
                texts.append(joined.decode())
            out = batch.drop_columns(["text", "repeats"])
            for name, values, kind in (
                ("n_words", total, pa.int64()), ("n_removed", gone, pa.int64()),
                ("kept_sha256", digests, pa.string()), ("kept_text", texts, pa.string()),
            ):
                out = out.append_column(name, pa.array(values, kind))
            yield out

    return task


def without_repeated_passages(
    documents: DataFrame, window: int = WINDOW, seed_words: int = SEED_WORDS
) -> DataFrame:
    """Documents without the words of passages that already occur earlier.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``,
    ``kept_sha256`` and ``kept_text`` (kept words joined by one space). Words
    are runs of characters other than ASCII white space, compared as they are.
    Windows are judged on the input, not on what is left of it.

    A null or empty text has no words; a text shorter than the window loses
    nothing. Rows without an id count as coming before all others. Repeated
    rows (same id and text) are treated alike, because neither is earlier.
    Other columns of ``documents`` are not read.
    """
    docs = documents.select(F.col("doc_id").cast("long"), "text", F.hash("text").alias("text_key"))
    packed = docs.mapInArrow(_packed_windows(window, seed_words), _PACKED)
    repeats = packed.repartition("minimiser").sortWithinPartitions("minimiser").mapInArrow(_repeats_of_buckets, _REPEATS)
    by_document = (
        repeats.groupBy("doc_id", "text_key")
        .agg(F.collect_list(F.struct("start", "repeated")).alias("repeats"))
        .withColumnsRenamed({"doc_id": "_id", "text_key": "_key"})
    )
    matched = (F.coalesce("doc_id", F.lit(int(NO_ID))) == F.col("_id")) & (F.col("text_key") == F.col("_key"))
    return (
        docs.join(by_document, matched, "left")
        .select("doc_id", "text", "repeats")
        .mapInArrow(_kept_words(window), "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string")
    )


def without_repeated_passages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """What removing repeated passages of 20 words leaves of every document, as a digest per document."""
    return without_repeated_passages(corpus_table(spark, source_dir, "documents")).drop("kept_text")
