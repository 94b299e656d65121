"""Quality classifier that needs no labelled documents.

Several rough heuristics each vote good or bad, or abstain. They overlap and
err, so expectation-maximisation estimates from their agreement over all
documents how far each can be trusted, and with it how likely every
combination of votes means a good document. Those likelihoods are the labels
that a linear scorer over hashed byte pairs and votes learns from; the
scorer then judges every document, also where the heuristics abstain.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.llm.tables import corpus_table, use_small_batches
from memberlens.llm.words import text_slices, words_of

TRAINING_DOCUMENTS = 4_000  # bounds what the scorer is fitted on, whatever the corpus holds
SLOTS = 2_048
# Texts and bytes handled at once; bound the temporary arrays, not the length of a text.
SLICE_TEXTS = 1_000
SLICE_BYTES = 1 << 18
VOTE_WEIGHT = 0.3
# On good and on bad documents: imagined votes per document, and how many of them are for good.
IMAGINED_VOTES = np.array([[1.0], [0.1]])
IMAGINED_FOR_GOOD = np.array([[0.995], [0.5]])
KEEP_FROM = 0.5

# A share at or below the first number is a vote for good, above the second one for bad.
HEURISTICS = {
    "symbols": (0.02, 0.08),  # of all bytes, marks that prose seldom uses or doesn't double
    "shouting": (0.15, 0.4),  # of ASCII letters, capitals
    "stuttering": (0.03, 0.2),  # of words, those that repeat the word before
    "echo": (0.05, 0.2),  # of words, those that repeat the last but one
    "separators": (0.03, 0.15),  # of words, single marks
    "doubled_marks": (0.02, 0.1),  # of words, pairs of equal marks
}
GOOD, BAD, ABSTAIN = "g", "b", "-"

_CAPITAL = np.zeros(256, bool)
_CAPITAL[65:91] = True
_LETTER = _CAPITAL.copy()
_LETTER[97:123] = True
_MARK = np.zeros(256, bool)
_MARK[[i for i in range(0x21, 0x7F) if not chr(i).isalnum()]] = True
_SYMBOL = _MARK.copy()
_SYMBOL[[ord(c) for c in ".,;:!?'\"()-"]] = False


def short_runs(texts: pa.Array) -> Iterator[pa.Array]:
    """Cut an array of texts into runs that are judged one after the other."""
    for first in range(0, len(texts), SLICE_TEXTS):
        batch = pa.RecordBatch.from_arrays([texts.slice(first, SLICE_TEXTS)], ["text"])
        for part in text_slices(batch, "text", SLICE_BYTES):
            yield part.column("text")


def heuristic_votes(texts: pa.Array) -> list[str]:
    """One letter per heuristic for each text; a text without words gets abstentions only."""
    words = words_of(texts, lower=True)
    size = np.diff(words.bounds)
    rows = np.repeat(np.arange(len(size)), size)
    raw = words_of(texts, lower=False).data
    edges = np.concatenate(([0], words.ends))[np.minimum(words.bounds, len(words.ends))]

    def within(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(flags)))[edges])

    def of_words(flags: np.ndarray) -> np.ndarray:
        return np.bincount(rows, weights=flags, minlength=len(size)) / np.maximum(size, 1)

    pairs = _MARK[raw] & np.concatenate((raw[1:] == raw[:-1], [False]))[: len(raw)]
    pairs[words.ends - 1] = False  # the next text may begin with the same mark

    def repeats(back: int) -> np.ndarray:
        same = np.zeros(len(rows), bool)
        same[back:] = (words.hashes[back:] == words.hashes[:-back]) & (rows[back:] == rows[:-back])
        return same

    alone = (words.ends - words.starts == 1) & _MARK[raw[words.starts]]
    shares = {
        "symbols": within(_SYMBOL[raw] | pairs) / np.maximum(within(np.ones(len(raw), bool)), 1),
        "shouting": within(_CAPITAL[raw]) / np.maximum(within(_LETTER[raw]), 1),
        "stuttering": of_words(repeats(1)),
        "echo": of_words(repeats(2)),
        "separators": of_words(alone),
        "doubled_marks": within(pairs) / np.maximum(size, 1),
    }
    votes = np.full((len(size), len(HEURISTICS)), ABSTAIN)
    for column, (name, (good, bad)) in enumerate(HEURISTICS.items()):
        votes[shares[name] <= good, column] = GOOD
        votes[shares[name] > bad, column] = BAD
    votes[size == 0] = ABSTAIN
    return ["".join(row) for row in votes.tolist()]


def label_model(patterns: dict[str, int], rounds: int = 100) -> dict[str, float]:
    """Chance that a document with each combination of votes is good.

    ``patterns`` counts the combinations. Expectation-maximisation over the
    share of good documents and, for each heuristic, how often it votes for
    good among good and among bad documents. Heuristics are written to spare
    good documents, and each is made for one kind of bad ones; imagined votes,
    in proportion to the documents, say so. Without them one kind of bad
    document could pass for good when another kind is more frequent.
    """
    votes = np.array([list(p) for p in patterns])
    counts = np.array(list(patterns.values()), float)
    cast, for_good = votes != ABSTAIN, votes == GOOD
    share, rates = 0.8, np.array([[0.9] * votes.shape[1], [0.4] * votes.shape[1]])
    for _ in range(rounds):
        log = [np.where(cast, np.log(np.where(for_good, r, 1 - r)), 0).sum(axis=1) for r in rates]
        chance = 1 / (1 + np.exp(np.clip(log[1] - log[0], -500, 500)) * (1 - share) / share)
        weights = np.array([counts * chance, counts * (1 - chance)])
        share = np.clip(weights[0].sum() / counts.sum(), 0.01, 0.99)
        imagined = counts.sum() * IMAGINED_VOTES
        rates = (weights @ for_good + imagined * IMAGINED_FOR_GOOD) / (weights @ cast + imagined)
    return dict(zip(patterns, chance.tolist(), strict=True))


def hashed_features(texts: pa.Array) -> np.ndarray:
    """Per text, how often each slot's byte pairs occur (square roots, scaled to length 1), and its votes."""
    out = np.zeros((len(texts), SLOTS), np.float32)
    for row, text in enumerate(texts):
        data = np.frombuffer((text.as_py() or "").encode(), np.uint8).astype(np.uint32)
        slots = ((data[:-1] << 8 | data[1:]) * np.uint32(2654435761)) >> np.uint32(32 - SLOTS.bit_length() + 1)
        out[row] = np.sqrt(np.bincount(slots, minlength=SLOTS))
    out /= np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)
    for row, votes in enumerate(heuristic_votes(texts)):
        for column, vote in enumerate(votes):
            out[row, (column * 256 + ord(vote)) * 2654435761 % 2**32 % SLOTS] += VOTE_WEIGHT
    return out


def fitted_scorer(features: np.ndarray, labels: np.ndarray, rounds: int = 150, rate: float = 0.1) -> np.ndarray:
    """Weights (the last is the bias) of a logistic regression on soft labels, both classes weighing the same."""
    features = np.hstack([features, np.ones((len(features), 1), np.float32)])
    labels = labels.astype(np.float32)  # one type throughout, or every product would convert the features
    balance = labels / max(labels.sum(), 1) + (1 - labels) / max((1 - labels).sum(), 1)
    weights, slope, power = np.zeros(features.shape[1], np.float32), np.float32(0), np.float32(0)
    for step in range(1, rounds + 1):
        error = (1 / (1 + np.exp(-features @ weights)) - labels) * balance
        gradient = error @ features + 1e-5 * weights
        slope, power = 0.9 * slope + 0.1 * gradient, 0.999 * power + 0.001 * gradient**2
        weights -= (rate * (slope / (1 - 0.9**step)) / (np.sqrt(power / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
    return weights


def text_qualities(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Chance by a fitted scorer that each text is good."""
    scores = [1 / (1 + np.exp(-(hashed_features(part) @ weights[:-1] + weights[-1]))) for part in short_runs(texts)]
    return np.concatenate([np.zeros(0), *scores])


def _vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in short_runs(batch.column("text")):
            yield pa.RecordBatch.from_arrays([pa.array(heuristic_votes(part))], ["votes"])


def _judge(weights, keep_from: float):
    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            quality = text_qualities(texts, weights.value)
            empty = pc.equal(pc.fill_null(pc.binary_length(texts), 0), 0)
            yield pa.StructArray.from_arrays([pa.array(quality), pc.or_(pa.array(quality >= keep_from), empty)], ["quality", "kept"])

    # Spark may run a deterministic function once for a filter on its result and again for the result.
    return F.arrow_udf(judge, "quality double, kept boolean").asNondeterministic()


def judged_documents(
    documents: DataFrame, training_documents: int = TRAINING_DOCUMENTS, keep_from: float = KEEP_FROM
) -> DataFrame:
    """``documents`` with ``quality`` (0 to 1) and ``kept`` (quality of ``keep_from`` or more).

    The votes of all documents are counted; the scorer is fitted on about
    ``training_documents`` of them, picked by a hash. Null and empty texts
    can't be judged and are kept. Repeated rows get the same result. Input
    columns named quality or kept are replaced.
    """
    documents = documents.drop("quality", "kept")
    spark = documents.sparkSession
    use_small_batches(spark)
    keyed = documents.select(F.xxhash64("text").alias("key"), "text").where("text <> ''")
    votes = keyed.select("text").mapInArrow(_vote, "votes string")
    patterns = {row["votes"]: row["count"] for row in votes.groupBy("votes").count().collect()}
    weights = np.append(np.zeros(SLOTS), 1.0).astype(np.float32)
    if patterns:
        chances = label_model(patterns)
        part = min(training_documents / sum(patterns.values()), 1.0)
        sample = keyed.where(F.pmod("key", F.lit(1_000_000)) < int(part * 1_000_000) + 1).limit(2 * training_documents)
        # The sample's votes are taken anew from its texts, which gives what the count saw.
        batches = sample.select("text").toArrow().to_batches()
        parts = [part for batch in batches for part in short_runs(batch.column("text"))]
        if parts:
            labels = np.array([chances[votes] for part in parts for votes in heuristic_votes(part)])
            weights = fitted_scorer(np.concatenate([*map(hashed_features, parts)]), labels)
    # Only texts go to Python and only the judgement comes back; all other columns stay where they are.
    judged = documents.withColumn("_judged", _judge(spark.sparkContext.broadcast(weights), keep_from)("text"))
    return judged.select(*documents.columns, "_judged.quality", "_judged.kept")


def judged_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document, and whether it is good enough to train on."""
    documents = corpus_table(spark, source_dir, "documents").select("doc_id", "text")
    return judged_documents(documents).select("doc_id", "quality", "kept")
