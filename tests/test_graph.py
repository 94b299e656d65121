"""Connected components and identity clusters against a plain union-find."""

import datetime as dt
import random
from collections import defaultdict

from memberlens.operators.graph import components
from memberlens.plans.identity import identity_clusters
from memberlens.sources.tables import SCHEMAS, SourceTables
from tests.conftest import AS_OF


def groups(links):
    """Node -> set of all nodes that ``links`` tie to it."""
    of = {}
    for a, b in links:
        one, other = of.setdefault(a, {a}), of.setdefault(b, {b})
        if one is not other:
            small, large = sorted((one, other), key=len)
            large |= small
            of.update(dict.fromkeys(small, large))
    return of


def test_components_of_random_graphs_a_chain_and_a_star(spark):
    rng = random.Random(5)
    links = [(f"r{rng.randrange(400)}", f"r{rng.randrange(400)}") for _ in range(250)]
    links += [(f"c{i:04}", f"c{i + 1:04}") for i in range(1000)]
    links += [("hub", f"s{i}") for i in range(3000)] + links[:50] + [("alone", "alone")]
    want = {node: min(group) for node, group in groups(links).items()}
    found = components(spark.createDataFrame(links + [("x", None), (None, None)], "a string, b string")).collect()
    assert len(found) == len(want) and {r.node: r.component for r in found} == want
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def clusters(matches, links, as_of):
    ties = []
    for r in matches:
        if r.datdebvld <= as_of <= r.datfinvld:
            ties.append(((r.source_system, r.id_source), (None, r.target_record)))
    for r in links:
        ends = [e for e in ((r.syssrc1, r.idesrc1), (r.syssrc2, r.idesrc2)) if e[1] is not None]
        ties += [(ends[0], ends[-1])] if ends else []
    want = {}
    for node, group in groups(ties).items():
        ids = [(s, i) for s, i in group if s is not None]
        if node[0] is not None:
            golden = sum(s == "PERS" and i.startswith("KPEP") for s, i in ids)
            want[node] = (min(f"{s}:{i}" for s, i in ids), len(ids), golden)
    return want


def test_identity_clusters(spark, sf_dir):
    t = SourceTables(spark, sf_dir)
    want = clusters(t["krup_matches"].collect(), t["krup_links"].collect(), AS_OF)
    found = identity_clusters(t["krup_matches"], t["krup_links"], AS_OF).collect()
    assert len(found) == len(want)
    assert {(r.system, r.id): (r.cluster_id, r.n_ids, r.n_golden) for r in found} == want


def test_identity_clusters_over_several_steps(spark):
    start, end = dt.date(2020, 1, 1), dt.date(9999, 12, 31)
    match = lambda system, id_, record, last=end: (id_, system, record, "S1", 0, start, last)
    matches = [
        match("RC-CTR", "1", "T1"), match("PERS", "KPEP1", "T1"), match("RC-CTR", "2", "T2"), match("RC-PRV", "1", "T3"),
        match("RC-CTR", "9", "T1", dt.date(2021, 1, 1)),  # no longer valid
    ] + [match("RC-CTR", "1", "T1")] * 3
    links = [
        ("2", "KPEP1", "RC-CTR", "PERS", "S1"), ("2", "PX", "RC-CTR", "PERS", "S2"),
        ("7", None, "RC-CTR", "PERS", "S1"), ("8", None, "RC-CTR", "PERS", "S1"),
    ]
    t = defaultdict(set)
    found = identity_clusters(
        spark.createDataFrame(matches, SCHEMAS["krup_matches"]), spark.createDataFrame(links, SCHEMAS["krup_links"]), AS_OF
    )
    for r in found.collect():
        t[(r.cluster_id, r.n_ids, r.n_golden)].add(f"{r.system}:{r.id}")
    assert t == {
        ("PERS:KPEP1", 4, 1): {"PERS:KPEP1", "PERS:PX", "RC-CTR:1", "RC-CTR:2"},
        ("RC-PRV:1", 1, 0): {"RC-PRV:1"},
        ("RC-CTR:7", 1, 0): {"RC-CTR:7"},
        ("RC-CTR:8", 1, 0): {"RC-CTR:8"},
    }
