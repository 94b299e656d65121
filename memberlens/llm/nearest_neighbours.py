"""Approximate nearest neighbours: a neighbour graph built by NN-descent, and greedy search in it.

Each vector first gets the nearest vectors of a bounded block around a random
pivot. Then, round by round, the neighbours of every vector (in both
directions) are joined and introduced to each other, because a neighbour's
neighbour is likely to be one too. A query walks the graph from the pivots
nearest to it, and from its own vector where the graph has it: it always looks
at the neighbours of the best vectors found so far, and stops when they bring
nothing better.

Equal vectors are one node of the graph, so a vector that a third of all rows
repeat takes one place in it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from memberlens.llm.tables import corpus_table, written

NEIGHBOURS = 24
ROUNDS = 3
BLOCK = 1_000  # vectors compared with each other for a first guess
MAX_PIVOTS = 4_096  # bounds what the driver holds and sends
ENTRIES = 8
BEAM = 320
INTRODUCED = 10


def _matrix(column: pa.Array) -> np.ndarray:
    """Lists of equal length as the rows of a double-precision matrix."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 1)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows whose embedding is not null or zero, has only finite components and the most frequent length."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = vectors.where("vec_id is not null and embedding is not null").where(
        F.coalesce(finite, F.lit(False)) & F.exists("embedding", lambda x: x != 0)
    )
    sizes = good.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").take(1)
    return good.where(F.size("embedding") == (sizes[0]["n"] if sizes else 0)).select("vec_id", "embedding")


def graph_nodes(vectors: DataFrame, copies: int) -> DataFrame:
    """(node, vector, ids): one row per different vector, with its ``copies`` smallest ids."""
    first = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    few = vectors.withColumn("n", first).where(F.col("n") <= copies)
    return few.groupBy("embedding").agg(F.min("vec_id").alias("node"), F.sort_array(F.collect_set("vec_id")).alias("ids")).select(
        "node", F.col("embedding").alias("vector"), "ids"
    )


def _nearest_pivots(pivots, count: int):
    """Adds ``pivots``: positions of the ``count`` pivots nearest to each vector."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centres = pivots.value
        squares = (centres**2).sum(axis=1)
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                far = squares - 2 * _matrix(part.column("vector")) @ centres.T
                order = np.argsort(far, axis=1, kind="stable")[:, :count].astype(np.int32)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.arange(len(order) + 1, dtype=np.int32) * order.shape[1]), pa.array(order.ravel())
                )
                yield part.append_column("pivots", lists)

    return task


def _introduce(count: int):
    """For each row's group of vectors, the ``count`` nearest others of every member."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[list[np.ndarray]] = [[], [], []]
            for members in batch.column("members"):
                members = members.values
                ids, vectors = members.field("node").to_numpy(), _matrix(members.field("vector"))
                squares = (vectors**2).sum(axis=1)
                far = np.maximum(squares[:, None] + squares - 2 * vectors @ vectors.T, 0)
                np.fill_diagonal(far, np.inf)
                kept = min(count, len(ids) - 1)
                if kept < 1:
                    continue
                best = np.argpartition(far, kept - 1, axis=1)[:, :kept]
                found[0].append(np.repeat(ids, kept))
                found[1].append(ids[best].ravel())
                found[2].append(np.take_along_axis(far, best, axis=1).ravel())
            if found[0]:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in found], ["node", "other", "far"])

    return task


def _closest(edges: DataFrame, count: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("node").orderBy("far", "other"))
    nearest = edges.groupBy("node", "other").agg(F.min("far").alias("far"))
    return nearest.withColumn("rank", rank).where(F.col("rank") <= count).drop("rank")


def neighbour_graph(nodes: DataFrame, placed: DataFrame, neighbours: int = NEIGHBOURS, rounds: int = ROUNDS) -> DataFrame:
    """(node, other, far): about the ``neighbours`` nearest other vectors of each, by NN-descent.

    ``placed`` has (node, vector, pivots). A pivot's block that is too large
    is split at random; the rounds that follow join its parts again.
    """
    edges = "node long, other long, far double"
    member = F.struct("node", "vector")
    cells = placed.select("node", "vector", F.explode(F.slice("pivots", 1, 2)).alias("cell"))
    sizes = cells.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    blocks = cells.join(F.broadcast(sizes), "cell").groupBy("cell", F.pmod(F.xxhash64("node"), "parts").alias("part"))
    guess = blocks.agg(F.collect_list(member).alias("members")).mapInArrow(_introduce(neighbours), edges)
    graph = written(_closest(guess, neighbours), "neighbours")
    for _ in range(rounds):
        # Everyone meets at each of its neighbours, where the nearest few in either direction are gathered.
        back = _closest(graph.select(F.col("other").alias("node"), F.col("node").alias("other"), "far"), neighbours)
        around = graph.select("node", "other").union(back.select("node", "other")).distinct()
        meeting = around.select(F.col("node").alias("host"), F.col("other").alias("node")).join(
            nodes.select("node", "vector"), "node"
        )
        met = meeting.groupBy("host").agg(F.collect_list(member).alias("members")).mapInArrow(_introduce(INTRODUCED), edges)
        graph = written(_closest(graph.union(met), neighbours), "neighbours")
    return graph


def _distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds ``far``, leaving out rows beyond ``worst``: they would not stay among the best."""
    for batch in batches:
        apart = _matrix(batch.column("vector")) - _matrix(batch.column("wanted"))
        far = pa.array(np.sqrt((apart**2).sum(axis=1)))
        near = pa.compute.less_equal(far, batch.column("worst"))
        yield batch.select(["query", "node", "others"]).append_column("far", far).filter(near)


def greedy_search(queries: DataFrame, starts: DataFrame, graph: DataFrame, nodes: DataFrame, beam: int = BEAM) -> DataFrame:
    """(query, best): the nearest ``beam`` nodes that a walk through the graph finds, as an array of (far, node, others).

    ``queries`` has (query, wanted), ``starts`` has (query, node). A query is
    one row throughout. Nodes whose neighbours it has yet to look at carry
    them in ``others``.
    """
    around = graph.groupBy("node").agg(F.collect_list("other").alias("others"))
    places = written(
        nodes.select("node", "vector").join(around, "node", "left").withColumn("others", F.coalesce("others", F.array())), "places"
    )

    def nearest(entries: Column) -> Column:
        return F.slice(F.sort_array(entries), 1, beam)

    def measured(pairs: DataFrame) -> DataFrame:
        pairs = pairs.join(places, "node").join(queries, "query").select("query", "node", "others", "vector", "wanted", "worst")
        near = pairs.mapInArrow(_distances, "query long, node long, others array<long>, far double")
        return near.groupBy("query").agg(nearest(F.collect_list(F.struct("far", "node", "others"))).alias("best"))

    found = written(measured(starts.distinct().withColumn("worst", F.lit(float("inf")))), "found")
    while True:
        ahead = F.filter("best", lambda x: x["others"].isNotNull())
        walking = found.where(F.size(ahead) > 0)
        if walking.isEmpty():
            return found
        unseen = F.array_except(F.flatten(F.transform(ahead, lambda x: x["others"])), F.transform("best", lambda x: x["node"]))
        worst = F.when(F.size("best") >= beam, F.element_at("best", -1)["far"]).otherwise(float("inf"))
        reached = measured(walking.select("query", worst.alias("worst"), F.explode(unseen).alias("node")))
        seen = F.transform(
            "best", lambda x: F.struct(x["far"].alias("far"), x["node"].alias("node"), F.lit(None).cast("array<long>").alias("others"))
        )
        both = found.select("query", seen.alias("seen")).join(reached, "query", "left")
        found = written(
            both.select("query", F.when(F.col("best").isNull(), F.col("seen")).otherwise(nearest(F.concat("seen", "best"))).alias("best")),
            "found",
        )


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, count: int = 10) -> DataFrame:
    """The ``count`` rows of ``vectors`` nearest to each query, found by graph search.

    Both have ``vec_id`` and ``embedding``; a query never finds its own id.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the
    Euclidean distance in double precision; ties go to the smaller id. With
    fewer candidates there are fewer rows. Vectors that are null, zero, of an
    unusual length or hold a null or non-finite component take no part, nor
    do queries of another length.
    Repeated rows count once, and queries with equal vectors share one walk.
    """
    spark = vectors.sparkSession
    kinds = {df.schema["embedding"].dataType.simpleString() for df in (vectors, queries)}
    kind = kinds.pop() if kinds == {"array<float>"} else "array<double>"
    vectors, queries = (df.withColumn("embedding", F.col("embedding").cast(kind)) for df in (vectors, queries))
    usable = usable_vectors(vectors)
    nodes = written(graph_nodes(usable, count + 1), "nodes")
    total = nodes.count()
    schema = "query_id long, rank int, vec_id long, score double"
    if not total:
        return spark.createDataFrame([], schema)
    wanted = min(-(-2 * total // BLOCK), MAX_PIVOTS)
    chosen = nodes.orderBy(F.xxhash64("node")).limit(wanted).select("node", "vector").collect()
    pivots = spark.sparkContext.broadcast(np.array([row["vector"] for row in chosen], dtype=np.float64))
    names = spark.createDataFrame([(i, row["node"]) for i, row in enumerate(chosen)], "pivot int, node long")
    near = _nearest_pivots(pivots, min(ENTRIES, wanted))
    placed = nodes.select("node", "vector").mapInArrow(near, f"node long, vector {kind}, pivots array<int>")
    graph = neighbour_graph(nodes, placed)
    asking = usable_vectors(queries.where(F.size("embedding") == len(chosen[0]["vector"]))).select("vec_id", "embedding").distinct()
    asked = written(
        asking.groupBy(F.col("embedding").alias("vector")).agg(F.min("vec_id").alias("node"))
        .select("node", "vector").mapInArrow(near, f"node long, vector {kind}, pivots array<int>"),
        "queries",
    ).withColumnsRenamed({"node": "query", "vector": "wanted"})
    # A walk starts at the nearest pivots and, if the wanted vector is in the graph itself, there.
    starts = asked.select("query", F.explode("pivots").alias("pivot")).join(F.broadcast(names), "pivot").select("query", "node")
    own = asked.join(nodes, asked["wanted"] == nodes["vector"]).select("query", "node")
    found = greedy_search(asked.select("query", "wanted"), starts.union(own), graph, nodes)
    nearest = found.select("query", F.explode(F.slice("best", 1, count + 1)).alias("at")).select("query", "at.node", "at.far")
    ranked = Window.partitionBy("query").orderBy("far", "vec_id")
    reached = (
        nearest.join(nodes.select("node", "ids"), "node")
        .select("query", "far", F.explode("ids").alias("vec_id"))
        .withColumn("place", F.row_number().over(ranked))
        .where(F.col("place") <= count + 1)
    )
    # Every id that asked for a vector gets what its walk found, less itself.
    results = reached.groupBy("query").agg(F.sort_array(F.collect_list(F.struct("far", "vec_id"))).alias("results"))
    askers = asking.join(asked, asking["embedding"] == asked["wanted"]).select(F.col("vec_id").alias("query_id"), "query")
    others = F.slice(F.filter("results", lambda x: x["vec_id"] != F.col("query_id")), 1, count)
    return (
        askers.join(results, "query")
        .select("query_id", F.posexplode(others).alias("place", "result"))
        .select("query_id", (F.col("place") + 1).alias("rank"), "result.vec_id", F.col("result.far").alias("score"))
    )


def nearest_neighbours_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = corpus_table(spark, source_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))
