"""Approximate nearest neighbours on robust-pruned directed graphs.

Vectors are dealt into shards of bounded size, each with a graph of its own.
The nearest vectors of the shard are proposed as neighbours of every vector; of
these, pruning drops a neighbour that lies much nearer to one already kept, so
the edges left point in different directions. A query walks every shard's graph
with a beam of its best finds so far; workers map the graphs into memory, and keep a query's best of all shards. All vectors
are indexed. Equal vectors share
a node, so thousands of copies neither crowd the graph nor hide each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketflow.llm.hash_arrays import local, save
from marketflow.llm.storage import stored
from marketflow.session import work_folder
from marketflow.sources.tables import table_path

SHARD_SIZE = 2560
# Queries that a task answers together, from all shards in turn.
QUERY_BLOCK = 128
# Each point's edges, how many of them lead to random points, and how many nearest points the others are chosen from.
EDGES = 24
FAR_EDGES = 4
NEAREST = 64
# Nodes that a search walks on from at once.
STEPS = 4
# Finds kept while a search walks, for each neighbour asked for.
BEAM_PER_NEIGHBOUR = 3
# How much nearer to a kept neighbour a candidate must be to be dropped.
SLACK = 1.2


def beam_search(points: np.ndarray, edges: np.ndarray, start: int, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` nearest nodes found for each query, nearest first, and their
    squared distances; missing finds are -1 at infinity."""
    n, norms = len(queries), np.einsum("ij,ij->i", points, points)
    found, near = np.full((n, beam), -1, np.int32), np.full((n, beam), np.inf, np.float32)
    walked, seen = np.zeros((n, beam), bool), np.zeros((n, len(points)), np.uint8)
    # Distances less the query's own norm, which does not change their order.
    found[:, 0], near[:, 0], seen[:, start] = start, norms[start] - 2 * queries @ points[start], 255
    active, width = np.arange(n), min(STEPS, beam)
    while True:
        todo = np.where(walked[active], np.inf, near[active])
        at = np.argpartition(todo, width - 1, axis=1)[:, :width]
        open_ = np.isfinite(np.take_along_axis(todo, at, 1))
        some = open_.any(1)
        active, at, open_ = active[some], at[some], open_[some]
        if not len(active):
            break
        walked[active[:, None], at] |= open_
        new = np.where(open_[:, :, None], edges[found[active[:, None], at]], -1).reshape(len(active), -1)
        row, column = np.nonzero((new >= 0) & (seen[active[:, None], new] == 0))
        # Of a node met several times in this step, the last mark stays.
        query, node, mark = active[row], new[row, column], (column + 1).astype(np.uint8)
        seen[query, node] = mark
        once = seen[query, node] == mark
        row, column, query, node = row[once], column[once], query[once], node[once]
        distance = np.full(new.shape, np.inf, np.float32)
        distance[row, column] = norms[node] - 2 * np.einsum("ij,ij->i", points[node], queries[query])
        every = np.concatenate([near[active], distance], 1)
        best = np.argpartition(every, beam - 1, axis=1)[:, :beam]
        near[active] = np.take_along_axis(every, best, 1)
        found[active] = np.take_along_axis(np.concatenate([found[active], new], 1), best, 1)
        walked[active] = np.take_along_axis(np.concatenate([walked[active], np.zeros(new.shape, bool)], 1), best, 1)
    order = np.argsort(near, axis=1, kind="stable")
    near, found = np.take_along_axis(near, order, 1), np.take_along_axis(found, order, 1)
    return np.where(np.isfinite(near), found, -1), np.maximum(near + np.einsum("ij,ij->i", queries, queries)[:, None], 0)


def prune(points: np.ndarray, nodes: np.ndarray, options: np.ndarray, edges: int | None = None) -> np.ndarray:
    """At most ``edges`` of each node's options (-1 for none), nearest first,
    without those that a kept one covers."""
    edges = edges or EDGES
    gap = points[options] - points[nodes][:, None]
    near = np.where((options < 0) | (options == nodes[:, None]), np.inf, np.einsum("ijk,ijk->ij", gap, gap))
    order = np.argsort(near, axis=1, kind="stable")
    options, near = np.take_along_axis(options, order, 1), np.take_along_axis(near, order, 1)
    near[:, 1:][options[:, 1:] == options[:, :-1]] = np.inf
    held, kept, rows = points[options], np.full((len(nodes), edges), -1, np.int64), np.arange(len(nodes))
    for i in range(edges):
        at = near.argmin(1)
        some = np.isfinite(near[rows, at])
        if not some.any():
            break
        kept[some, i] = options[rows, at][some]
        gap = held - held[rows, at][:, None]
        near[SLACK ** 2 * np.einsum("ijk,ijk->ij", gap, gap) <= near] = np.inf
        near[rows, at] = np.inf
    return kept


def build_graph(points: np.ndarray, seed: int = 5) -> tuple[np.ndarray, int]:
    """Each point's neighbours and the point where searches start.

    A shard is small enough to compare all its points, so pruning chooses from the nearest
    ones. Some edges lead to random points, so that no tight group is cut off."""
    n, draw, near = len(points), np.random.default_rng(seed), EDGES - FAR_EDGES
    start = int(((points - points.mean(0)) ** 2).sum(1).argmin())
    norms, options = np.einsum("ij,ij->i", points, points), min(NEAREST, n)
    edges = np.full((n, near), -1, np.int64)
    for nodes in np.array_split(np.arange(n), -(-n // 512)):
        gaps = norms - 2 * points[nodes] @ points.T
        edges[nodes] = prune(points, nodes, np.argpartition(gaps, options - 1, axis=1)[:, :options], near)
    # The neighbours learn of the edges in turn.
    source, target = np.repeat(np.arange(n), near), edges.ravel()
    source, target = source[target >= 0], target[target >= 0]
    order = draw.permutation(len(target))
    order = order[np.argsort(target[order], kind="stable")]
    source, target = source[order], target[order]
    place = np.arange(len(target)) - np.searchsorted(target, target)
    back = np.full((n, 2 * EDGES), -1, np.int64)
    fits = place < back.shape[1]
    back[target[fits], place[fits]] = source[fits]
    for nodes in np.array_split(np.arange(n), -(-n // 512)):
        edges[nodes] = prune(points, nodes, np.concatenate([edges[nodes], back[nodes]], 1), near)
    return np.concatenate([edges, draw.integers(0, n, (n, FAR_EDGES))], 1), start


def _unit(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors of equal length, one number longer, whose distance to a query
    falls as the inner product rises."""
    scaled = vectors / longest
    rest = np.sqrt(np.maximum(0, 1 - (scaled ** 2).sum(1, keepdims=True)))
    return np.concatenate([scaled, rest], 1).astype(np.float32)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query, itself
    left out: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables have ``vec_id`` and ``embedding``. Null or zero vectors, those with
    null or non-finite numbers, and those of another than the most common length
    take no part. Ties go to the smaller id; a repeated id counts once.
    """
    def usable(df: DataFrame) -> DataFrame:
        x = F.transform("embedding", lambda v: v.cast("double"))
        return (df.select("vec_id", x.alias("vector")).where(F.forall("vector", lambda v: v.isNotNull() & (F.abs(v) < float("inf")))
                                                             & F.exists("vector", lambda v: v != 0)).dropna())

    every, asked = usable(vectors), usable(queries)
    sizes = every.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n"), F.max(F.aggregate(
        "vector", F.lit(0.0), lambda a, v: a + v * v)).alias("longest")).orderBy(F.desc("n"), "size").first()
    size, longest = (sizes["size"], sizes["longest"] ** 0.5) if sizes else (0, 1.0)
    every, asked = every.where(F.size("vector") == size), asked.where(F.size("vector") == size)

    copies = Window.partitionBy("node").orderBy("vec_id")
    nodes = stored(every.withColumn("node", F.xxhash64("vector")).dropDuplicates(["vec_id"])
                   .withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1), "vectors")
    total = nodes.where("copy = 1").count()
    shards = max(1, -(-total // SHARD_SIZE))

    folder = local(work_folder(vectors.sparkSession, "graphs"))

    def index(frames: pa.Table) -> pa.Table:
        values = np.array(frames.column("vector").combine_chunks().flatten(), np.float64).reshape(-1, size)
        edges, start = build_graph(_unit(values, longest))
        shard = frames.column("shard")[0].as_py()
        for name, array in (("nodes", np.array(frames.column("node"))), ("vectors", values), ("edges", edges.astype(np.int32))):
            save(folder, f"{name}-{shard}", array)
        return pa.table({"shard": frames.column("shard")[:1], "start": pa.array([start], pa.int32())})

    starts = {row.shard: row.start for row in nodes.where("copy = 1").select("node", "vector", F.pmod("node", F.lit(shards)).cast(
        "int").alias("shard")).repartition(4 * shards, "shard").groupBy("shard").applyInArrow(index, "shard int, start int").collect()}

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The finds of some queries in all shards, of which each query keeps its best."""
        for frames in (batch.slice(i, QUERY_BLOCK) for batch in batches for i in range(0, len(batch), QUERY_BLOCK)):
            ids = np.array(frames.column("vec_id"))
            own = np.array(frames.column("vector").flatten(), np.float64).reshape(-1, size)
            aim = np.concatenate([own / np.linalg.norm(own, axis=1, keepdims=True), np.zeros((len(own), 1))], 1).astype(np.float32)
            best = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
            for shard, start in starts.items():
                held, values, links = (np.load(f"{folder}/{name}-{shard}.npy", mmap_mode="r") for name in ("nodes", "vectors", "edges"))
                found, _ = beam_search(_unit(values, longest), links, start, aim, BEAM_PER_NEIGHBOUR * k)
                query, at = np.nonzero(found >= 0)
                score = np.einsum("ij,ij->i", own[query], values[found[query, at]])
                query, node, score = (np.concatenate(x) for x in zip(best, (query, held[found[query, at]], score)))
                order = np.lexsort((node, -score, query))
                query, node, score = query[order], node[order], score[order]
                first = np.arange(len(query)) - np.searchsorted(query, query) < 2 * k
                best = query[first], node[first], score[first]
            yield pa.record_batch({"query_id": ids[best[0]], "node": best[1], "score": best[2]})

    several = asked.dropDuplicates(["vec_id"])
    # Dealt out by number: vectors are so few bytes that Spark would leave all queries to one task.
    blocks = max(-(-several.count() // QUERY_BLOCK), 1)
    best = several.repartition(blocks).mapInArrow(search, "query_id long, node long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.join(nodes.select("node", "vec_id"), "node").where("vec_id != query_id")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    vectors = spark.read.parquet(table_path(tables, "embeddings"))
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 20 == 0))
