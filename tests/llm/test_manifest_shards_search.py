"""Manifest, shards and ranked search against plain Python; all texts are made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from memberlens.llm import manifest, ranked_search
from memberlens.llm.manifest import FIELDS, folded, proof_digest, record_digest, with_proofs
from memberlens.llm.shards import read_shards, shard_of, sharded_documents_job, write_shards


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def merkle(nodes):
    """Root of a list of digests and, for each of them, its siblings level by level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            run = place - place % 8
            paths[i] += nodes[run:place] + nodes[place + 1 : run + 8]
            at[i] = place // 8
        nodes = [sha("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0], paths


@pytest.mark.parametrize("levels", [2, 4])
def test_proofs(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", levels)
    sizes = {"en": 130, "fr": 64, None: 9, "é": 1, "de": 8, "x": 65}
    rows = [(None if n == 3 else n * 7 % 1000, "s", lang, n, None if n % 5 == 0 else f"Té {n}") for lang, k in sizes.items() for n in range(k)]
    rows += [rows[0], rows[0]]
    part = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = {r: sha("".join(map(part, r))) for r in rows}
    groups = defaultdict(list)
    for r in rows:
        groups[r[2]].append(r)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {}
    for g in order:
        groups[g].sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf[r]))
        trees[g] = merkle([leaf[r] for r in groups[g]])
    root, above = merkle([trees[g][0] for g in order])
    want = Counter()
    for g, up in zip(order, above, strict=True):
        for r, path in zip(groups[g], trees[g][1], strict=True):
            want[(r[0], leaf[r], trees[g][0], root, sha("".join(path + up)), root)] += 1

    names = "doc_id long, source string, lang string, n_chars long, text string"
    random.Random(1).shuffle(rows)
    records = spark.createDataFrame(rows, names).withColumn("leaf", record_digest(*map(F.col, FIELDS))).withColumn("rank", F.lit(1))
    got = with_proofs(records.repartition(5), "lang", "doc_id").select(
        "doc_id", "leaf", "subroot", "root", proof_digest(), folded(F.col("leaf"))
    )
    assert Counter(map(tuple, got.collect())) == want
    assert with_proofs(records.where("doc_id < 0"), "lang", "doc_id").count() == 0


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    words = "tide Él keeps 42 salt far off lamps río under HARBOUR ropes it's".split() + [f"w{i}" for i in range(400)]
    some = lambda n: " ".join(words[min(int(rng.expovariate(0.02)), len(words) - 1)] for _ in range(n))
    texts = [some(rng.choice([1, 3, 20, 60, 200])) for _ in range(1500)]
    texts += [texts[4]] * 700 + [None, "", " .;", some(40_000), "w399 w398"]
    return texts


def test_shards(spark, texts):
    rows = [(i % 2200 if i else None, t, i, "x") for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, place int, shard string").repartition(7)
    folder = write_shards(documents, shards=5, bucket_bytes=40_000)
    assert spark.read.parquet(folder).groupBy("shard", "bucket").count().count() > 20
    found = read_shards(spark, folder, documents.schema).collect()
    assert Counter(tuple(r.record) for r in found) == Counter(rows)
    by_shard = defaultdict(list)
    for r in sorted(found, key=lambda r: r.slot):
        by_shard[r.shard].append((r.slot, r.record.doc_id))
    for shard, held in by_shard.items():
        assert [slot for slot, _ in held] == list(range(len(held)))
        ids = [i or 0 for _, i in held]
        risen = sum(a < b for a, b in zip(ids, ids[1:]))
        assert 300 < len(ids) < 600 and 0.4 < risen / len(ids) < 0.6
    grown = documents.select(shard_of(F.col("doc_id"), 5).alias("old"), shard_of(F.col("doc_id"), 6).alias("new")).collect()
    assert {r.new for r in grown if r.new != r.old} == {5}
    assert read_shards(spark, write_shards(documents.where("doc_id < 0")), documents.schema).count() == 0


def test_sharded_documents_of_a_folder(spark, sf_dir):
    texts = {r.doc_id: (r.text or "").encode() for r in spark.read.parquet(f"{sf_dir}/documents.parquet").collect()}
    found = sharded_documents_job(spark, sf_dir).collect()
    assert {r.doc_id: (r["size"], r.text_crc32) for r in found} == {i: (len(t) + 1, zlib.crc32(t)) for i, t in texts.items()}
    assert len(found) == len(texts) and {r.shard for r in found} == set(range(16))
    assert {r.grown_shard for r in found if r.grown_shard != r.shard} == {16}


@pytest.mark.parametrize("block_terms", [40, 500_000])
def test_ranked_search(spark, monkeypatch, texts, block_terms):
    monkeypatch.setattr(ranked_search, "FIRST_DOCUMENTS", 100)
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    items = [(1, texts[2]), (2, "w399 w399 TIDE w250"), (3, None), (4, "; ;"), (5, "nowhere"), (2, "río"), (6, texts[3] + " s")]
    counts = {i: Counter(terms(t)) for i, t in enumerate(texts)}
    n_documents, n_terms = sum(map(bool, counts.values())), sum(c.total() for c in counts.values())
    held = Counter(t for c in counts.values() for t in c)
    want = []
    for item, text in items:
        scores = []
        for i, c in counts.items():
            m = 50 + 50 * c.total() * n_documents // n_terms
            score = sum(
                math.floor(1000 * math.log((2 * n_documents + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                for t in set(terms(text)) & c.keys()
            )
            scores += [(-score, i)] if score else []
        want += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:20], 1)]
    documents = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, rank int").repartition(6)
    queries = spark.createDataFrame(items, "item_id long, text string")
    found = ranked_search.ranked_search(documents, queries, top=20, block_terms=block_terms)
    assert Counter(map(tuple, found.collect())) == Counter(want) and len(want) > 60
    assert ranked_search.ranked_search(documents, queries.where("item_id = 3")).count() == 0
    assert ranked_search.ranked_search(documents.where("doc_id < 0"), queries).count() == 0
