"""Operators on documents against plain Python on small rows; all texts are made up for the tests."""

import hashlib
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from corpus_pipeline import drop_frequent_lines
from memberlens.llm import packing
from memberlens.llm.decontamination import contaminated_documents
from memberlens.llm.line_dedup import FAN_IN, LineRuns, without_frequent_lines
from memberlens.llm.near_duplicates import near_duplicates, rare_shingle_pairs
from memberlens.llm.packing import WordIds, _word_ids, best_fit_decreasing, packed_pieces
from memberlens.llm.quality import SLOTS, heuristic_votes, judged_documents, label_model, text_qualities
from memberlens.llm.repeated_passages import without_repeated_passages
from memberlens.llm.tables import BATCH_SIZE, TEXTS_PER_BATCH

WORDS = "the Tide Él keeps 42 salt; far-off lamps, río «over» under HARBOUR ropes".split()


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def rows():
    """Random texts with shared passages, copies, edited copies, and odd ones."""
    rng = random.Random(7)
    text = lambda n: " ".join(rng.choice(WORDS) + rng.choice(["", "", "\n", "x", "yz"]) for _ in range(n))
    shared, base = text(30), text(120)
    texts = [text(rng.randint(1, 90)) for _ in range(60)]
    texts += [f"{text(9)} {shared} {text(5)}" for _ in range(12)]
    texts += [base, base, base.upper(), " ".join(base.split()[:115]), f"{base} {text(4)}"]
    texts += [None, "", " \n\t ", "...", "one", shared, text(30_000), "Line\n line \nLINE"]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def documents(spark, rows):
    # Extra columns whose names the operators also use inside.
    named = [(i, t, "a", 1) for i, t in rows]
    return spark.createDataFrame(named, "doc_id long, text string, key string, start int").repartition(5)


@pytest.fixture(scope="module")
def nothing(documents):
    return documents.where("doc_id < 0")


def test_repeated_passages(documents, rows):
    size, first = 20, {}
    split = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    for i, words in split.items():
        for k in range(len(words) - size + 1):
            first.setdefault(tuple(words[k : k + size]), (i, k))
    want = {}
    for i, words in split.items():
        gone = set()
        for k in range(len(words) - size + 1):
            if first[tuple(words[k : k + size])] < (i, k):
                gone.update(range(k, k + size))
        want[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in without_repeated_passages(documents).collect()}
    assert got == want and sum(w[1] for w in want.values())


@pytest.mark.parametrize("shingle", [2, 5])
def test_near_duplicates(documents, rows, shingle):
    sets = {}
    for i, t in rows:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (t or "").encode().lower())
        sets[i] = {tuple(words[k : k + shingle]) for k in range(max(len(words) - shingle + 1, 1))} - {()}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[g] == g for g in group.values()):
            break
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(documents, shingle).collect()}
    assert got == {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}


def test_near_duplicates_in_crowded_buckets(spark):
    """Pairs just above the limit among texts just below it: they meet only in buckets that nearly all texts share."""
    words = lambda name, n: [f"{name}-{k}" for k in range(n)]
    texts = [" ".join(words("all", 2001) + words(f"pair{i // 2}", 6) + words(f"own{i}", 249)) for i in range(80)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates(documents, 2).collect()}
    assert {i: c for i, c in got.items() if c != i - i % 2} == {}


def test_rare_shingles_lead_to_every_similar_pair(spark):
    rng = random.Random(4)
    sets, base = {}, [rng.getrandbits(40) for _ in range(300)]
    for i in range(150):
        held = set(rng.sample(base[:200], rng.randint(165, 190))) | {rng.getrandbits(40) for _ in range(rng.choice([0, 1, 20]))}
        sets[i] = held if i % 5 else set(rng.sample(base, rng.randint(1, 12)))
    members = spark.createDataFrame([(i, len(s), i % 40) for i, s in sets.items()], "node long, n_shingles long, component long")
    held = spark.createDataFrame([(i, sorted(s)) for i, s in sets.items()], "node long, shingles array<long>")
    alike = lambda a, b: 100 * len(a & b) >= 80 * len(a | b)
    want = {(b, a) for a in sets for b in sets if a < b and a % 40 != b % 40 and alike(sets[a], sets[b])}
    found = {tuple(r) for r in rare_shingle_pairs(members, held, 80).collect()}
    assert want <= found and len(want) > 20


def test_contaminated_documents(spark, documents, rows):
    items = [(1, rows[62][1]), (2, "One"), (3, None), (4, "; ;"), (10, rows[62][1]), (5, "salt far off lamps never here")]
    fold = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = defaultdict(set)
    for item, text in items:
        words = fold(text)
        for k in range(max(len(words) - 9, 1)):
            if words:
                windows[tuple(words[k : k + 10])].add(str(item))
    want = {}
    for i, t in rows:
        words, hit, found = fold(t), set(), set()
        for n in {len(w) for w in windows}:
            for k in range(len(words) - n + 1):
                if names := windows.get(tuple(words[k : k + n])):
                    hit.update(range(k, k + n))
                    found |= names
        want[i] = (len(words), len(hit), len(found), sha(",".join(sorted(found))), bool(hit))
    result = contaminated_documents(documents, spark.createDataFrame(items, "item_id long, text string"))
    got = {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in result.collect()}
    assert got == want and any(w[4] for w in want.values())


def test_frequent_lines(documents, rows):
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    held = Counter(k for _, t in rows for k in {key(line) for line in (t or "").split("\n")})
    want = {}
    for i, t in rows:
        lines = (t or "").split("\n")
        kept = [line for line in lines if not key(line) or held[key(line)] < 3]
        want[i] = (len(lines), len(lines) - len(kept), "\n".join(kept), "a")
    named = documents.withColumn("n_lines", documents["start"]).withColumn("kept_text", documents["key"])
    result = without_frequent_lines(named, min_documents=3).collect()
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.kept_text, r.key) for r in result} == want


def test_pipeline_keeps_one_copy_of_a_text_with_many_copies(spark):
    texts = ["top\nown 0"] + ["Top\nsea\n\nsea\nsalt"] * 12 + ["", None, "own 15\n SALT "]
    docs = spark.createDataFrame([(i, t, len(t or "")) for i, t in enumerate(texts)], "doc_id long, text string, n_chars long")
    got = {r.doc_id: (r.text, r.n_chars) for r in drop_frequent_lines(spark, docs.repartition(4), "").collect()}
    assert got == {0: ("top\nown 0", 9), 1: ("sea\n\nsea\nsalt", 13), 13: ("", 0), 14: ("", 0), 15: ("own 15", 6)}


def test_line_runs_are_compacted(spark, documents):
    runs = LineRuns(spark)
    for _ in range(FAN_IN + 1):
        runs.add(documents.where("doc_id = 0"))
    assert [len(level) for level in runs.levels] == [1, 1]
    assert LineRuns(spark, runs.levels).frequent(FAN_IN + 1).count() > 0
    assert runs.frequent(FAN_IN + 2).count() == 0


def test_packed_pieces_round_trip(documents, rows):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t in rows}
    covered, places = Counter(), defaultdict(list)
    for r in packed_pieces(documents, file, end_id=2, window=512).collect():
        piece = ids[r.doc_id][r.start : r.start + r.length]
        assert r.ids_crc32 == zlib.crc32(b"".join(x.to_bytes(4, "little") for x in piece))
        covered[r.doc_id] += r.length
        places[r.sequence_id].append((r.offset, r.length))
    assert covered == {i: len(x) for i, x in ids.items()}
    for pieces in places.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 512


def test_added_tokens_stay_whole():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = WordIds(file.read())
    texts = ["hello <|startoftext|> world", "a<|endoftext|>b", None, "", "<|endoftext|><|endoftext|>", "it's", "<|ENDOFTEXT|> é<|startoftext|>"]
    ids, ends = encoder.of_texts(pa.array(texts))
    for text, first, last in zip(texts, ends[:-1], ends[1:], strict=True):
        assert ids[first:last].tolist() == encoder.tokenizer.encode(text or "", add_special_tokens=False).ids


def test_words_are_tokenized_once_also_in_a_large_vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = WordIds(file.read())
    texts = pa.array([" ".join(f"w{i}" for i in range(300_000)), "w7 w299999"])
    ids, ends = encoder.of_texts(texts)
    encoder.tokenizer = None
    again, ends_again = encoder.of_texts(texts)
    assert np.array_equal(ids, again) and np.array_equal(ends, ends_again)


def test_ids_do_not_depend_on_remembered_words(monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(packing, "REMEMBERED_WORDS", 6)
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    with open(file, encoding="utf-8") as definition:
        encoder = WordIds(definition.read())
    for texts in (["salt\vtide", "Tide, é42\u2028río."], ["tide it's\v\v", "\v", None], ["é\u0085 oars", "far-off salt"], ["salt«42»"]):
        ids, ends = encoder.of_texts(pa.array(texts))
        for text, first, last in zip(texts, ends[:-1], ends[1:], strict=True):
            assert ids[first:last].tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids


def test_best_fit_takes_the_tightest_window():
    window, offset = best_fit_decreasing(np.array([6, 5, 3, 5, 4, 1]), 10)
    assert window.tolist() == [0, 1, 2, 1, 0, 2] and offset.tolist() == [0, 0, 0, 5, 6, 3]


def test_label_model_trusts_agreeing_heuristics():
    chances = label_model({"gggg": 900, "bbgg": 50, "ggbb": 30, "gg--": 20})
    assert chances["gggg"] > 0.9 and chances["gg--"] > 0.9 and chances["bbgg"] < 0.1 and chances["ggbb"] < 0.1


def test_quality_agrees_with_labels_it_never_saw(spark, sf_dir):
    judged = judged_documents(spark.read.parquet(f"{sf_dir}/documents.parquet").drop("quality"))
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").withColumnRenamed("quality", "good")
    rows = judged.join(labels, "doc_id").where("good is not null").select("good", "kept").collect()
    assert sum(r.kept == bool(r.good) for r in rows) / len(rows) > 0.95


def test_votes_do_not_depend_on_the_next_text():
    assert heuristic_votes(pa.array(["a b c.", ".d"]))[0] == heuristic_votes(pa.array(["a b c."]))[0]


def test_judging_long_texts_takes_little_memory():
    texts = pa.array(["some words of a made-up text " * 8_000] * 60)
    tracemalloc.start()
    assert len(text_qualities(texts, np.zeros(SLOTS + 1, np.float32))) == 60
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100e6


@pytest.mark.parametrize("own, used", [(None, str(TEXTS_PER_BATCH)), ("77", "77")])
def test_texts_go_to_python_in_small_batches(spark, nothing, own, used):
    before = spark.conf.getAll.get(BATCH_SIZE)
    try:
        spark.conf.unset(BATCH_SIZE)
        if own:
            spark.conf.set(BATCH_SIZE, own)
        judged_documents(nothing)
        assert spark.conf.get(BATCH_SIZE) == used
    finally:
        spark.conf.unset(BATCH_SIZE)
        if before:
            spark.conf.set(BATCH_SIZE, before)


def test_empty_tables(spark, nothing):
    items = spark.createDataFrame([], "item_id long, text string")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for result in (
        without_repeated_passages(nothing), near_duplicates(nothing), contaminated_documents(nothing, items),
        without_frequent_lines(nothing), packed_pieces(nothing, file, end_id=2), judged_documents(nothing),
    ):
        assert result.count() == 0


def test_tasks_leave_the_threads_of_the_tokenizer_off(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    for asked, found in ((None, "false"), ("true", "true")):
        monkeypatch.setenv("TOKENIZERS_PARALLELISM", asked or "")
        if asked is None:
            monkeypatch.delenv("TOKENIZERS_PARALLELISM")
        _word_ids.cache_clear()
        _word_ids(definition)
        assert os.environ["TOKENIZERS_PARALLELISM"] == found
