"""Packing tokenised documents into fixed training windows by best-fit decreasing.

Documents longer than a window are first cut into full windows. The remaining
pieces are placed longest first, each into the open window that it fills most
tightly; a segment tree over the remaining capacities finds that window in
logarithmic time. Pieces are packed in groups of a bounded size, one task
each, so memory does not depend on the corpus and each group has enough
pieces to fill its windows almost completely.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, pairwise
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

from memberlens.llm.tables import corpus_table, use_small_batches, written
from memberlens.llm.words import BY_WHITE_SPACE_AND_MARKS, Words, text_slices, words_of

WINDOW = 4096
GROUP_PIECES = 200_000
# Distinct words whose ids a task remembers before it starts afresh.
REMEMBERED_WORDS = 500_000
# New words are handed to the tokenizer in lines of this many, with a vertical tab after each.
LINE_WORDS = 32
WORD_END = "\v"

_PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def _joined_spans(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``values[start:start + size]`` of all spans in one array, and the offset at which each span starts."""
    offsets = np.concatenate(([0], np.cumsum(sizes)))
    return values.take(np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1]), mode="clip"), offsets


class WordIds:
    """Token ids of words, encoded once per distinct word.

    Valid for tokenizers that never join characters across white space or
    across the border of ASCII letters and punctuation, which is what makes a
    text's ids the concatenation of its words' ids.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        cases = [self.tokenizer.encode(letters, add_special_tokens=False).ids for letters in (ascii_lowercase, ascii_uppercase)]
        self.folds_case = cases[0] == cases[1]
        self.added = {token["content"]: token["id"] for token in json.loads(definition).get("added_tokens", [])}
        self.marks = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")")
        # Words hold no white space, so this token can only stand between them.
        self.tokenizer.add_special_tokens([AddedToken(WORD_END, normalized=False)])
        self.word_end = self.tokenizer.token_to_id(WORD_END)
        self._forget()

    def _forget(self) -> None:
        """Start with no words: ``known`` holds their hashes in order, ``slots`` where their ids are."""
        self.known = np.zeros(0, dtype=np.uint64)
        self.slots = np.zeros(0, dtype=np.int32)
        self.ends = np.zeros(1, dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.uint32)

    def of_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and the offset at which each text starts.

        Texts are cut at the tokenizer's added tokens (such as an end of text
        written out) before they are cut into words: each is one id.
        """
        if not any(pc.any(pc.match_substring(texts, mark)).as_py() for mark in self.added):
            return self._of_plain(texts)
        # Every second part is an added token.
        parts = [self.marks.split(text or "") for text in texts.to_pylist()]
        flat = list(chain.from_iterable(parts))
        marks = list(chain.from_iterable([i % 2 == 1 for i in range(len(p))] for p in parts))
        ids, offsets = self._of_plain(pa.array(["" if mark else part for part, mark in zip(flat, marks, strict=True)], pa.string()))
        runs = [
            np.array([self.added[part]], np.uint32) if mark else ids[first:last]
            for part, mark, first, last in zip(flat, marks, offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)
        ]
        ends = np.cumsum([0, *map(len, runs)])
        return np.concatenate(runs), ends[np.cumsum([0, *map(len, parts)])]

    def _of_plain(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = words_of(texts, self.folds_case, BY_WHITE_SPACE_AND_MARKS)
        if len(self.slots) > REMEMBERED_WORDS:
            self._forget()
        distinct, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        place = np.searchsorted(self.known, distinct)
        new = np.flatnonzero(np.searchsorted(self.known, distinct, side="right") == place)
        if len(new):
            self._encode(words, first[new])
            slots = np.arange(len(self.slots), len(self.slots) + len(new), dtype=np.int32)
            self.known = np.insert(self.known, place[new], distinct[new])
            self.slots = np.insert(self.slots, place[new], slots)
            place = np.searchsorted(self.known, distinct)
        slot = self.slots[place][which]
        starts = self.ends[slot]
        ids, offsets = _joined_spans(self.ids, starts, self.ends[slot + 1] - starts)
        return ids, offsets[words.bounds]

    def _encode(self, words: Words, chosen: np.ndarray) -> None:
        """Append the ids of the chosen words."""
        starts = words.starts[chosen]
        data, offsets = _joined_spans(words.data, starts, words.ends[chosen] - starts + 1)
        data[offsets[1:] - 1] = ord(WORD_END)
        cuts = [*offsets[:-1:LINE_WORDS].tolist(), len(data)]
        lines = [data[a:b].tobytes().decode() for a, b in pairwise(cuts)]
        encoded = self.tokenizer.encode_batch_fast(lines, add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(e.ids for e in encoded), np.uint32)
        at_end = ids == self.word_end
        self.ends = np.concatenate((self.ends, self.ends[-1] + np.flatnonzero(at_end) - np.arange(len(chosen))))
        self.ids = np.concatenate((self.ids, ids[~at_end]))


@lru_cache(maxsize=1)
def _word_ids(definition: str) -> WordIds:
    """Kept by a Python worker from task to task.

    Spark runs a task on every core, so the tokenizer's own threads would only
    wait for each other; they stay off unless the environment asks for them.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordIds(definition)


def _cut_pieces(definition, end_id: int, window: int):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _word_ids(definition.value)
        closing = np.array([end_id], dtype=np.uint32)
        for batch in batches:
            for part in text_slices(batch, "text"):
                ids, offsets = encoder.of_texts(part.column("text"))
                rows = []
                bounds = zip(part.column("doc_id").to_pylist(), offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)
                for doc_id, first, last in bounds:
                    own = np.concatenate((ids[first:last], closing)).astype("<u4", copy=False)
                    for start in range(0, len(own), window):
                        piece = own[start : start + window]
                        rows.append((doc_id, start, len(piece), zlib.crc32(piece), len(own)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)],
                    ["doc_id", "start", "length", "ids_crc32", "doc_tokens"],
                )

    return task


class OpenWindows:
    """Open windows by remaining capacity, in a segment tree that knows which capacities exist."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.filled = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(window + 1)]

    def _count(self, capacity: int, change: int) -> None:
        node = self.leaves + capacity
        while node:
            self.filled[node] += change
            node >>= 1

    def add(self, capacity: int, name: int) -> None:
        self.windows[capacity].append(name)
        self._count(capacity, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return (capacity, window) of the smallest capacity that holds ``length``."""
        node = self.leaves + length
        if not self.filled[node]:
            while node > 1 and (node & 1 or not self.filled[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.filled[2 * node] else 2 * node + 1
        capacity = node - self.leaves
        self._count(capacity, -1)
        return capacity, self.windows[capacity].pop()


def best_fit_decreasing(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Window number and offset of each piece; ``lengths`` are 1 to ``window``."""
    chosen, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    tree, opened = OpenWindows(window), 0
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        found = tree.take_tightest(length)
        if found is None:
            found, opened = (window, opened), opened + 1
        capacity, name = found
        chosen[piece], offset[piece] = name, window - capacity
        if capacity > length:
            tree.add(capacity - length, name)
    return chosen, offset


def _pack_group(window: int) -> Callable:
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [b for b in batches if b.num_rows]
        if not rows:
            return
        pieces = pa.Table.from_batches(rows).sort_by([("doc_id", "ascending"), ("start", "ascending")])
        chosen, offset = best_fit_decreasing(pieces["length"].to_numpy(), window)
        first = TaskContext.get().partitionId() << 32
        pieces = pieces.append_column("sequence_id", pa.array(chosen + first))
        yield from pieces.append_column("offset", pa.array(offset)).to_batches()

    return task


def packed_pieces(
    documents: DataFrame, tokenizer_file: str, end_id: int, window: int = WINDOW, group_pieces: int = GROUP_PIECES
) -> DataFrame:
    """Where every piece of every document lies in training sequences of ``window`` tokens.

    A document's tokens are those of its text followed by ``end_id``. Returns
    one row per piece: ``doc_id``, ``start`` (its document's tokens before
    it), ``length``, ``ids_crc32`` (over its ids as little-endian 32-bit
    numbers), ``doc_tokens``, ``sequence_id`` and ``offset`` (its place there;
    pieces follow each other without gaps).

    ``tokenizer_file`` is read by the driver and sent to the tasks; its
    tokenizer must never join characters across white space, nor ASCII letters
    with punctuation; its added tokens must match exactly as written. A null or empty text is the end token alone. Repeated rows are packed once each, and rows
    without an id like any other. Other columns are not read.
    """
    spark = documents.sparkSession
    use_small_batches(spark)
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    docs = documents.select(F.col("doc_id").cast("long"), "text")
    pieces = written(docs.mapInArrow(_cut_pieces(definition, end_id, window), _PIECES), "pieces")
    groups = -(-pieces.count() // group_pieces)
    return pieces.repartition(max(groups, 1)).mapInArrow(_pack_group(window), f"{_PIECES}, sequence_id long, offset long")


def packed_pieces_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens.

    Uses the lower-casing word tokenizer in the folder that the environment
    variable TOKENIZER_DIR names, and id 2 as the end of a document.
    """
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packed_pieces(corpus_table(spark, source_dir, "documents"), file, end_id=2)
