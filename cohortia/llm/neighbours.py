"""Approximate nearest neighbours by cosine, over robust-pruned directed graphs.

Vectors are dealt into shards of bounded size, and each shard gets a graph of its own: vectors join it in
growing groups, a greedy search from a fixed start proposes neighbours for each, and pruning keeps an edge only
if no kept neighbour is much nearer to its end.  That leaves short edges beside a few long ones, so a beam
search reaches any region in few steps.  Every query searches every shard, and the best of all are kept.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortia.session import checkpoint
from cohortia.tables import read_table


@dataclass(frozen=True)
class GraphSettings:
    """``degree`` edges a vector, ``beam`` candidates while searching, ``relax`` > 1 keeps longer edges."""

    degree: int = 24
    build_beam: int = 48
    beam: int = 96
    relax: float = 1.2
    shard_rows: int = 5_000
    query_rows: int = 4_000


def _search(points, edges, start, queries, beam):
    """Beam search of many queries at once: ``(indices, distances)``, nearest first; -1 pads."""
    n, width = len(queries), edges.shape[1]
    rows = np.arange(n)
    ids = np.full((n, beam), -1)
    far = np.full((n, beam), np.inf, dtype=np.float32)
    ids[:, 0] = start
    far[:, 0] = 1 - queries @ points[start]
    done = np.zeros((n, beam), dtype=bool)
    seen = np.zeros((n, len(points)), dtype=bool)
    seen[:, start] = True
    while True:
        waiting = np.where(done | (ids < 0), np.inf, far)
        pick = waiting.argmin(axis=1)
        live = np.flatnonzero(np.isfinite(waiting[rows, pick]))
        if not len(live):
            return ids, far
        done[live, pick[live]] = True
        near = edges[ids[live, pick[live]]]
        fresh = (near >= 0) & ~seen[live[:, None], near]
        seen[np.repeat(live, width)[fresh.ravel()], near[fresh]] = True
        distance = 1 - np.einsum("qd,qkd->qk", queries[live], points[near])
        distance[~fresh] = np.inf
        all_ids = np.concatenate([ids[live], np.where(fresh, near, -1)], axis=1)
        all_far = np.concatenate([far[live], distance], axis=1)
        all_done = np.concatenate([done[live], np.zeros_like(fresh)], axis=1)
        best = np.argpartition(all_far, beam - 1, axis=1)[:, :beam]
        ids[live] = np.take_along_axis(all_ids, best, 1)
        far[live] = np.take_along_axis(all_far, best, 1)
        done[live] = np.take_along_axis(all_done, best, 1)


def _prune(points, owners, candidates, degree, relax):
    """Edges from ``owners`` to some of their candidates: near ones first, skipping those behind a kept one."""
    distance = 1 - np.einsum("qd,qkd->qk", points[owners], points[candidates])
    distance[(candidates < 0) | (candidates == owners[:, None])] = np.inf
    order = np.argsort(distance, axis=1, kind="stable")
    candidates = np.take_along_axis(candidates, order, 1)
    distance = np.take_along_axis(distance, order, 1)
    kept = np.full((len(owners), degree), -1)
    rows = np.arange(len(owners))
    for slot in range(degree):
        first = distance.argmin(axis=1)
        live = np.isfinite(distance[rows, first])
        if not live.any():
            break
        kept[live, slot] = candidates[rows, first][live]
        to_kept = 1 - np.einsum("qd,qkd->qk", points[candidates[rows, first]], points[candidates])
        distance[relax * to_kept <= distance] = np.inf
        distance[rows, first] = np.inf
    return kept


def build_graph(points: np.ndarray, settings: GraphSettings) -> tuple[np.ndarray, int]:
    """Edges (-1 pads) and start of the graph over unit vectors."""
    n, degree = len(points), settings.degree
    edges = np.full((n, degree), -1)
    start = int((points @ points.mean(axis=0)).argmax())
    order = np.random.default_rng(7).permutation(n)
    order = np.concatenate([[start], order[order != start]])
    for relax in (1.0, settings.relax):  # the second pass sees the whole graph and adds the long edges
        done = 1 if relax == 1.0 else 0
        while done < n:
            group = order[done:done + max(1, min(done if relax == 1.0 else n, 500))]
            found, _ = _search(points, edges, start, points[group], settings.build_beam)
            edges[group] = _prune(points, group, np.concatenate([found, edges[group]], axis=1), degree, relax)
            sources = np.repeat(group, degree)
            targets = edges[group].ravel()
            sources, targets = sources[targets >= 0], targets[targets >= 0]
            by = np.argsort(targets, kind="stable")
            sources, targets = sources[by], targets[by]
            changed, first, count = np.unique(targets, return_index=True, return_counts=True)
            for low in range(0, int(count.max()) if len(count) else 0, degree):  # a hub takes several turns
                some = count > low
                back = np.full((int(some.sum()), degree), -1)
                for k in range(degree):
                    has = count[some] > low + k
                    back[has, k] = sources[first[some][has] + low + k]
                owners = changed[some]
                edges[owners] = _prune(points, owners, np.concatenate([edges[owners], back], axis=1), degree, relax)
            done += len(group)
    return edges, start


def _unit(vectors: np.ndarray) -> np.ndarray:
    size = np.abs(vectors).max(axis=1, keepdims=True)  # keeps squares of very small or large parts in range
    vectors = vectors / size
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    rows = column.combine_chunks()
    return rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)


def _index_shard(settings: GraphSettings, keep: int):
    def run(shard: pa.Table) -> pa.Table:
        ids, vectors = shard.column("id").to_numpy(), _unit(_matrix(shard.column("vec")))
        by_id = np.argsort(ids, kind="stable")
        ids, vectors = ids[by_id], vectors[by_id]
        # Equal vectors stand once in the graph, with their smallest ids; no query returns more of them.
        distinct, first, owner = np.unique(vectors.round(12), axis=0, return_index=True, return_inverse=True)
        edges, start = build_graph(vectors[first].astype(np.float32), settings)
        by = np.argsort(owner.ravel(), kind="stable")
        place = np.arange(len(ids)) - np.searchsorted(owner.ravel()[by], owner.ravel()[by])
        by = by[place < keep]
        return pa.table({
            "shard": pa.array([shard.column("shard")[0].as_py()], pa.int32()), "start": pa.array([start], pa.int32()),
            "points": [vectors[first].tobytes()], "edges": [edges.astype(np.int32).tobytes()],
            "ids": [ids[by].tobytes()], "owners": [owner.ravel()[by].astype(np.int32).tobytes()]})
    return run


def _search_shard(settings: GraphSettings, k: int):
    def run(index: pa.Table, queries: pa.Table) -> pa.Table:
        out = {"query_id": np.zeros(0, np.int64), "vec_id": np.zeros(0, np.int64), "score": np.zeros(0)}
        if len(index) and len(queries):
            row = index.to_pylist()[0]
            wanted, asked = _unit(_matrix(queries.column("vec"))), queries.column("id").to_numpy()
            points = np.frombuffer(row["points"]).reshape(-1, wanted.shape[1])
            edges = np.frombuffer(row["edges"], np.int32).reshape(len(points), -1)
            ids, owners = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["owners"], np.int32)
            near = points.astype(np.float32)
            parts = [_search(near, edges, row["start"], wanted[i:i + 500].astype(np.float32), settings.beam)[0]
                     for i in range(0, len(wanted), 500)]
            found = np.concatenate(parts)
            query, slot = np.nonzero(found >= 0)
            point = found[query, slot]
            score = np.einsum("nd,nd->n", wanted[query], points[point])
            # Each vector stands for all its ids.
            first, last = np.searchsorted(owners, point), np.searchsorted(owners, point, side="right")
            times = last - first
            at = np.repeat(first - (np.cumsum(times) - times), times) + np.arange(times.sum())
            query, score, ids = np.repeat(query, times), np.repeat(score, times), ids[at]
            other = ids != asked[query]
            query, score, ids = query[other], score[other], ids[other]
            by = np.lexsort((ids, -score, query))
            query, score, ids = query[by], score[by], ids[by]
            best = np.arange(len(query)) - np.searchsorted(query, query) < k
            out = {"query_id": asked[query[best]], "vec_id": ids[best], "score": score[best]}
        return pa.table(out)
    return run


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vec_col: str = "embedding",
            settings: GraphSettings = GraphSettings()) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` vectors of largest cosine found for every query.

    Ties go to the smaller id, and a row with the query's own id is no answer.  Vectors that are null, all
    zero, or hold a null, NaN or infinite part take no part, nor do those of another length than most
    have.  Fewer than ``k`` rows come back only if there are fewer candidates.
    """
    def usable(df: DataFrame) -> DataFrame:
        vec = F.col("vec")
        good = F.forall(vec, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return (df.select(F.col(id_col).cast("long").alias("id"), F.col(vec_col).cast("array<double>").alias("vec"))
                .where(F.col("id").isNotNull() & vec.isNotNull() & good & F.exists(vec, lambda x: x != 0)))

    rows, asked = usable(vectors), usable(queries)
    sizes = rows.groupBy(F.size("vec").alias("n")).count().orderBy(F.desc("count"), "n").first()
    empty = "query_id long, rank int, vec_id long, score double"
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], empty)
    rows, asked = rows.where(F.size("vec") == sizes["n"]), asked.where(F.size("vec") == sizes["n"])
    shards = math.ceil(sizes["count"] / settings.shard_rows)
    blocks = max(1, math.ceil(asked.count() / settings.query_rows))
    index = checkpoint(
        rows.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")).groupBy("shard")
        .applyInArrow(_index_shard(settings, k + 1),
                      "shard int, start int, points binary, edges binary, ids binary, owners binary"))
    index = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    spread = (asked.withColumn("block", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)).cast("int"))
              .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))))
    found = (index.groupBy("shard", "block").cogroup(spread.groupBy("shard", "block"))
             .applyInArrow(_search_shard(settings, k), "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest others of every fiftieth embedding."""
    rows = read_table(spark, data_dir, "embeddings")
    return nearest(rows, rows.where("vec_id % 50 = 0"))
