"""Nearest neighbours by inner product, found in pruned graphs.

Different vectors are dealt out to shards of a few thousand by hash. A vector that
several rows share is one node, which carries as many of the smallest ids as a search
can return. One task builds each shard's graph:

* Nodes are added in rounds, none larger than the graph so far. A greedy search for a
  new node passes the nodes that become candidates for its edges.
* Pruning keeps the nearest candidate and drops those that are much nearer to it than
  to the node itself, then goes on with the next one. So edges lead to all sides, and
  a few long ones remain. Edges go both ways and are pruned again where too many meet.

Each query goes through the graph of every shard by beam search; the best of all
shards are its result. Queries go to the graphs in blocks, so tasks hold one shard and
one block, whatever the number of rows. The graphs are checkpointed, so a lost
executor costs searches, not graphs.

To search by inner product, vectors get one more entry that gives all of a shard the
same length; then the nearest vector is the one with the largest inner product.
Scores are taken from the original vectors in double precision.

Null vectors, those with null or non-finite entries, zero vectors and those with
another length than most take no part. Further defined results for odd rows: equal
scores are ordered by id, rows without an id are left out, repeated rows count once,
rows that share only their id are candidates of their own (but never for that id), and
an empty table gives no rows. Other columns are neither read nor returned.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfscope.llm.vectors import as_lists, as_matrix, usable_vectors
from shelfscope.workspace import checkpoint_root

NEIGHBOURS = 20
SHARD_ROWS = 4096
QUERY_BLOCK = 1 << 16
DEGREE = 32
BEAM = 96
#: An edge is dropped if one that is kept ends so many times nearer to its end (squared distances).
RELAXED = 1.5
#: Searches begin at so many nodes, so that each cluster of size is near one.
ENTRIES = 64
#: Nodes followed at once, and searches that run side by side.
STRIDE = 4
SIDE_BY_SIDE = 256


def _nearness(points: np.ndarray, norms: np.ndarray, at: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Squared distance of each query to its own nodes, less the query's squared length; infinite for node -1."""
    products = np.matmul(points[at], queries[:, :, None])[:, :, 0]
    return np.where(at >= 0, norms[at] - 2 * products, np.inf)


def beam_search(points: np.ndarray, edges: np.ndarray, entries: np.ndarray, queries: np.ndarray, beam: int) -> np.ndarray:
    """The ``beam`` nearest nodes that a search from ``entries`` meets for each query, nearest first; -1 fills up.

    ``edges`` has a row of node numbers for each node, filled up with -1.
    """
    norms = np.einsum("ij,ij->i", points, points)
    out = np.full((len(queries), beam), -1)
    for a in range(0, len(queries), SIDE_BY_SIDE):
        part = queries[a : a + SIDE_BY_SIDE]
        rows = np.arange(len(part))
        seen = np.zeros((len(part), len(points) + 1), bool)
        seen[:, entries] = seen[:, -1] = True
        nodes = np.full((len(part), max(beam, len(entries))), -1)
        nodes[:, : len(entries)] = entries
        near = _nearness(points, norms, nodes, part)
        followed = nodes < 0
        while len(rows):
            nearest = np.argsort(np.where(followed, np.inf, near), axis=1)[:, :STRIDE]
            side = np.arange(len(rows))[:, None]
            ahead = np.where(followed[side, nearest], -1, nodes[side, nearest])
            followed[side, nearest] = True
            new = np.where(ahead[:, :, None] >= 0, edges[ahead], -1).reshape(len(rows), -1)
            new[seen[rows[:, None], new]] = -1
            # Two of the nodes can lead to the same one.
            new = np.sort(new, axis=1)
            new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
            seen[rows[:, None], new] = True
            nodes = np.hstack([nodes, new])
            near = np.hstack([near, _nearness(points, norms, new, part[rows])])
            followed = np.hstack([followed, new < 0])
            best = np.argsort(near, axis=1, kind="stable")[:, :beam]
            nodes, near, followed = nodes[side, best], near[side, best], followed[side, best]
            done = followed.all(axis=1)
            out[a + rows[done]] = nodes[done]
            rows, nodes, near, followed = rows[~done], nodes[~done], near[~done], followed[~done]
    return out


def prune(points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, degree: int) -> np.ndarray:
    """Up to ``degree`` edges for each node out of its candidates (-1 fills up), nearest first."""
    out = np.full((len(nodes), degree), -1)
    norms = np.einsum("ij,ij->i", points, points)
    for a in range(0, len(nodes), SIDE_BY_SIDE):
        own, some = nodes[a : a + SIDE_BY_SIDE], np.sort(candidates[a : a + SIDE_BY_SIDE], axis=1)
        some[:, 1:][some[:, 1:] == some[:, :-1]] = -1
        some[some == own[:, None]] = -1
        distance = _nearness(points, norms, some, points[own]) + norms[own, None]
        order = np.argsort(distance, axis=1, kind="stable")
        side = np.arange(len(own))
        some, distance = some[side[:, None], order], distance[side[:, None], order]
        vectors = points[some]
        between = norms[some][:, :, None] + norms[some][:, None, :] - 2 * np.matmul(vectors, vectors.transpose(0, 2, 1))
        left = some >= 0
        for k in range(degree):
            if not left.any():
                break
            first = left.argmax(axis=1)
            any_left = left[side, first]
            out[a + side[any_left], k] = some[side, first][any_left]
            left &= RELAXED * between[side, first] > distance
            left[side, first] = False
    return out


def build_graph(points: np.ndarray, degree: int = DEGREE, beam: int = BEAM) -> np.ndarray:
    """Edges of each node. Searches begin at the first ENTRIES nodes, so points should be in random order."""
    edges = np.full((len(points), degree), -1)
    done = 1
    while done < len(points):
        new = np.arange(done, min(2 * done, done + max(len(points) // 16, 1), len(points)))
        met = beam_search(points, edges, np.arange(min(done, ENTRIES)), points[new], beam)
        edges[new] = prune(points, new, met, degree)
        source, target = np.repeat(new, degree), edges[new].ravel()
        source, target = source[target >= 0], target[target >= 0]
        by_target = np.argsort(target, kind="stable")
        source, target = source[by_target], target[by_target]
        changed, begin, count = np.unique(target, return_index=True, return_counts=True)
        back = np.full((len(changed), count.max()), -1)
        back[np.repeat(np.arange(len(changed)), count), np.arange(len(target)) - np.repeat(begin, count)] = source
        edges[changed] = prune(points, changed, np.hstack([edges[changed], back]), degree)
        done += len(new)
    return edges


def _lengthened(vectors: np.ndarray) -> np.ndarray:
    """Vectors with one more entry, so that all are as long as the longest; scaled to length one, for single precision."""
    squares = np.einsum("ij,ij->i", vectors, vectors)
    longest = squares.max()
    return (np.hstack([vectors, np.sqrt(np.maximum(longest - squares, 0))[:, None]]) / np.sqrt(longest)).astype(np.float32)


def _graph_rows(shard: pa.Table) -> pa.Table:
    # The order by hash is a random one.
    shard = shard.sort_by("place")
    points = _lengthened(as_matrix(shard.column("vector")).astype(np.float64))
    node = pa.array(np.arange(len(points), dtype=np.int32))
    return shard.append_column("node", node).append_column("edges", as_lists(build_graph(points).astype(np.int32)))


def searchable(rows: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``vec_id`` and ``vector`` of the rows that can be found and searched for."""
    vectors = usable_vectors(rows, id_column, vector_column)
    return vectors.where(F.col("vec_id").isNotNull() & F.exists("vector", lambda x: x != 0))


def build_index(vectors: DataFrame, most: int = NEIGHBOURS, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The graphs of all shards: a row for each different vector with its ids, edges and shard.

    ``vectors`` are rows of ``searchable``; ``most`` is the number of neighbours that
    searches can ask for. Each query visits every shard, so larger shards make searches
    among very many rows cheaper; they take longer to build and want a wider beam.
    """
    checkpoint_root(vectors.sparkSession)
    rank = F.dense_rank().over(Window.partitionBy("vector").orderBy("vec_id"))
    # One more id than a search returns, as it may be the query's own.
    smallest = vectors.withColumn("rank", rank).where(F.col("rank") <= most + 1)
    points = smallest.groupBy("vector").agg(F.sort_array(F.collect_set("vec_id")).alias("ids")).checkpoint()
    shards = -(-points.count() // shard_rows) or 1
    place = F.xxhash64("vector")
    dealt = points.withColumns({"place": place, "shard": F.pmod(place, F.lit(shards)).cast("int")}).repartition(2 * shards, "shard")
    schema = StructType(dealt.schema.fields + StructType.fromDDL("node int, edges array<int>").fields)
    return dealt.groupBy("shard").applyInArrow(_graph_rows, schema).checkpoint()


def _best(vectors: np.ndarray, queries: np.ndarray, found: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, node and exact score of the best found, at most ``most`` for each query and more only where scores are equal."""
    parts = []
    for a in range(0, len(queries), SIDE_BY_SIDE):
        nodes = found[a : a + SIDE_BY_SIDE]
        scores = (vectors[nodes] * queries[a : a + SIDE_BY_SIDE, None, :]).sum(axis=2)
        scores[nodes < 0] = -np.inf
        least = -np.sort(-scores, axis=1)[:, min(most, scores.shape[1]) - 1 :][:, :1]
        query, place = np.nonzero((scores >= least) & (nodes >= 0))
        parts.append((query + a, nodes[query, place], scores[query, place]))
    return tuple(np.concatenate(part) for part in zip(*parts))


def _search(shard: pa.Table, block: pa.Table, most: int, beam: int) -> pa.Table:
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])
    if not len(shard) or not len(block):
        return schema.empty_table()
    shard = shard.sort_by("node")
    vectors = as_matrix(shard.column("vector")).astype(np.float64)
    queries = as_matrix(block.column("vector")).astype(np.float64)
    edges = as_matrix(shard.column("edges"))
    lengths = np.sqrt(np.einsum("ij,ij->i", queries, queries))[:, None]
    widened = np.hstack([queries / lengths, np.zeros((len(queries), 1))]).astype(np.float32)
    found = beam_search(_lengthened(vectors), edges, np.arange(min(len(edges), ENTRIES)), widened, max(beam, most + 1))
    query, node, scores = _best(vectors, queries, found, most + 1)
    ids = shard.column("ids").combine_chunks()
    sizes = np.diff(ids.offsets.to_numpy())
    first = ids.offsets.to_numpy()[:-1] - ids.offsets[0].as_py()
    count = sizes[node]
    which = np.repeat(np.arange(len(node)), count)
    within = np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count)
    columns = [
        block.column("query_id").to_numpy()[query[which]],
        ids.flatten().to_numpy()[first[node][which] + within],
        scores[which],
    ]
    return pa.table([pa.array(c) for c in columns], schema=schema)


def nearest(index: DataFrame, queries: DataFrame, most: int = NEIGHBOURS, beam: int = BEAM) -> DataFrame:
    """The ``most`` nearest rows of the index for each query (``query_id``, ``vector``), other than the query's own."""
    shards = [r.shard for r in index.select("shard").distinct().collect()]
    blocks = -(-queries.count() // QUERY_BLOCK) or 1
    block = F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int")
    asked = queries.withColumn("block", block).withColumn("shard", F.explode(F.lit(shards).cast("array<int>")))
    graphs = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    tasks = 2 * len(shards) * blocks or 1
    key = ["shard", "block"]
    found = (
        graphs.repartition(tasks, *key)
        .groupBy(*key)
        .cogroup(asked.repartition(tasks, *key).groupBy(*key))
        .applyInArrow(partial(_search, most=most, beam=beam), "query_id long, vec_id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.where("vec_id <> query_id")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= most)
        .select("query_id", "rank", "vec_id", "score")
    )


def neighbours_of_sample(rows: DataFrame, every: int = 20) -> DataFrame:
    """The nearest other rows of each row whose id is divisible by ``every``."""
    vectors = searchable(rows)
    queries = vectors.where(F.col("vec_id") % every == 0).select(F.col("vec_id").alias("query_id"), "vector")
    return nearest(build_index(vectors), queries.distinct())
