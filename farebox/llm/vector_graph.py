"""Approximate nearest neighbours by hierarchical navigable small-world graphs.

Vectors are dealt into shards, and each shard gets a graph of its own. Every
vector is on the lowest layer, and each layer above holds a random part of the
one below. A search goes down from the top layer: on each it moves along links
to vectors nearer to the query, and starts on the next where it ended.

Graphs are stored as one row per shard, with a flat array of neighbours per
layer. Queries visit all shards, whose results are merged. Many queries or new
vectors walk through a graph side by side, so that numpy handles them together.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.session import stored

_TOGETHER = 256  # queries that walk side by side
_INSERTED = 1024  # new vectors linked together, at most as many as are linked already
_EXPANDED = 4  # vectors of a query's list whose links are followed in one step


def lifted(vectors: np.ndarray) -> np.ndarray:
    """Vectors of equal length, by one more component; inner products with queries (0 there) stay.

    The largest inner product is then also the smallest distance, which the
    graph needs to lead towards it.
    """
    squares = np.einsum("ij,ij->i", vectors, vectors, dtype="float64")
    return np.column_stack([vectors, np.sqrt(squares.max(initial=0) - squares)]).astype("float32")


def walk(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` nearest vectors found for each query, nearest first, and their inner products; -1 where fewer."""
    found = [_walk(vectors, links, queries[i : i + _TOGETHER], starts[i : i + _TOGETHER], width) for i in range(0, len(queries), _TOGETHER)]
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _walk(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    rows = np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), len(links) + 1), bool)  # the last column stands for "no vector"
    seen[:, -1] = True
    ids = np.full((len(queries), width), -1, "int32")
    scores = np.full((len(queries), width), -np.inf, "float32")
    ids[:, 0], scores[:, 0] = starts, np.einsum("ij,ij->i", vectors[starts], queries)
    seen[rows[:, 0], starts] = True
    waiting = ids >= 0
    while waiting.any():
        best = np.argsort(np.where(waiting, -scores, np.inf), axis=1)[:, :_EXPANDED]
        chosen = np.where(waiting[rows, best], ids[rows, best], -1)
        waiting[rows, best] = False
        new = np.sort(np.where(chosen[:, :, None] >= 0, links[chosen], -1).reshape(len(queries), -1), axis=1)
        new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
        new[seen[rows, new]] = -1
        seen[rows, new] = True
        reached = np.where(new >= 0, np.matmul(vectors[new], queries[:, :, None])[:, :, 0], -np.inf)
        ids, scores = np.concatenate([ids, new], axis=1), np.concatenate([scores, reached], axis=1)
        waiting = np.concatenate([waiting, new >= 0], axis=1)
        kept = np.argpartition(-scores, width - 1, axis=1)[:, :width]
        ids, scores, waiting = ids[rows, kept], scores[rows, kept], waiting[rows, kept]
    order = np.argsort(-scores, axis=1, kind="stable")
    return ids[rows, order], scores[rows, order]


def choose_links(vectors: np.ndarray, candidates: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """``count`` of each row's candidates, in different directions as far as there are any.

    A candidate nearer to a chosen one than to the vector itself is reached
    through that one. Such candidates only fill places that are left.
    """
    chosen = []
    for i in range(0, len(candidates), _TOGETHER):
        order = np.argsort(-scores[i : i + _TOGETHER], axis=1, kind="stable")
        ids, near = (np.take_along_axis(a[i : i + _TOGETHER], order, axis=1) for a in (candidates, scores))
        among = np.matmul(vectors[ids], vectors[ids].transpose(0, 2, 1))
        taken = np.zeros(ids.shape, bool)
        for j in range(ids.shape[1]):
            taken[:, j] = (ids[:, j] >= 0) & ~(taken & (among[:, j] > near[:, j, None])).any(axis=1)
        rank = np.where(taken, 0, np.where(ids >= 0, 1, 2))
        first = np.argsort(rank, axis=1, kind="stable")[:, :count]
        chosen.append(np.take_along_axis(ids, first, axis=1))
    return np.concatenate(chosen)


@dataclass
class Graph:
    """Vectors by layer, those of the top one first, and the neighbours on each layer, top first."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    def search(self, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        starts = np.zeros(len(queries), "int32")
        for links in self.layers[:-1]:
            starts = walk(self.vectors, links, queries, starts, _EXPANDED)[0][:, 0]
        return walk(self.vectors, self.layers[-1], queries, starts, width)

    def add_layer(self, size: int, degree: int, width: int) -> None:
        """Link the first ``size`` vectors, of which those of the layer above are linked already."""
        links = np.full((size, degree), -1, "int32")
        done = 1
        if self.layers:
            done = len(self.layers[-1])
            links[:done, : self.layers[-1].shape[1]] = self.layers[-1][:, :degree]
        while done < size:
            new = np.arange(done, min(size, 2 * done, done + _INSERTED), dtype="int32")
            own = self.vectors[new]
            ids, scores = Graph(self.vectors, [*self.layers, links[:done]]).search(own, width)
            together = own @ own.T
            np.fill_diagonal(together, -np.inf)
            nearest = np.argsort(-together, axis=1)[:, : min(degree, len(new) - 1)]
            ids = np.concatenate([ids, new[nearest]], axis=1)
            scores = np.concatenate([scores, np.take_along_axis(together, nearest, axis=1)], axis=1)
            chosen = choose_links(self.vectors, ids, scores, degree // 2)
            links[new, : chosen.shape[1]] = chosen
            done = int(new[-1]) + 1
            self._link_back(links, new, chosen)
        self.layers.append(links)

    def _link_back(self, links: np.ndarray, new: np.ndarray, chosen: np.ndarray) -> None:
        """Link the neighbours of new vectors to these too; full lists keep the best of old and new."""
        degree = links.shape[1]
        source, target = np.repeat(new, chosen.shape[1])[chosen.ravel() >= 0], chosen[chosen >= 0]
        score = np.einsum("ij,ij->i", self.vectors[source], self.vectors[target])
        order = np.lexsort((-score, target))
        source, target = source[order], target[order]
        touched, first, place = np.unique(target, return_index=True, return_inverse=True)
        rank = np.arange(len(target)) - first[place]
        added = np.full((len(touched), degree), -1, "int32")
        added[place[rank < degree], rank[rank < degree]] = source[rank < degree]
        old = links[touched]
        added[(added[:, :, None] == old[:, None, :]).any(axis=2)] = -1  # linked already
        both = np.concatenate([old, added], axis=1)
        full = (both >= 0).sum(axis=1) > degree
        links[touched[~full]] = np.take_along_axis(both[~full], np.argsort(both[~full] < 0, axis=1, kind="stable")[:, :degree], axis=1)
        if full.any():
            near = np.matmul(self.vectors[both[full]], self.vectors[touched[full]][:, :, None])[:, :, 0]
            links[touched[full]] = choose_links(self.vectors, both[full], np.where(both[full] >= 0, near, -np.inf), degree)


def build_graph(vectors: np.ndarray, degree: int, width: int) -> tuple[np.ndarray, Graph]:
    """The order in which the graph holds the vectors, and the graph."""
    levels = np.floor(-np.log(1 - np.random.default_rng(5).random(len(vectors))) / np.log(degree / 2)).astype(int)
    order = np.argsort(-levels, kind="stable")
    graph = Graph(lifted(vectors)[order], [])
    for level in range(levels.max(), -1, -1):
        graph.add_layer(int((levels >= level).sum()), degree if level == 0 else degree // 2, width)
    return order, graph


def build_index(vectors: DataFrame, shard_rows: int = 16384, degree: int = 32, width: int = 96) -> DataFrame:
    """The stored graphs of all vectors (``id``, ``v``), one row per shard.

    ``width`` vectors are considered when a new one is linked, and each keeps
    ``degree`` neighbours on the lowest layer. Shards hold vectors of one length.
    """
    shards = max(1, -(-vectors.count() // shard_rows))

    def build(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values("id")
        order, graph = build_graph(np.stack(shard["v"]), degree, width)
        return pd.DataFrame({
            "dims": [shard["dims"].iat[0]], "shard": [shard["shard"].iat[0]], "ids": [shard["id"].to_numpy()[order]],
            "vectors": [np.stack(shard["v"])[order].astype("float32").tobytes()],
            "degrees": [[links.shape[1] for links in graph.layers]], "neighbours": [[links.tobytes() for links in graph.layers]],
        })

    dealt = vectors.select("id", "v", F.size("v").alias("dims"), F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"))
    schema = "dims int, shard int, ids array<long>, vectors binary, degrees array<int>, neighbours array<binary>"
    return stored(dealt.groupBy("dims", "shard").applyInPandas(build, schema), "vector-graphs")


def search_index(index: DataFrame, queries: DataFrame, k: int, width: int = 160, query_block: int = 4096) -> DataFrame:
    """The ``k`` best results of each shard for ``queries`` (``id``, ``v``): ``query``, ``found``, ``score``."""
    blocks = max(1, -(-queries.count() // query_block))
    per_block = index.select("*", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    dealt = queries.select("id", "v", F.size("v").alias("dims"), F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"))
    dealt = dealt.join(index.select("dims", F.col("shard").alias("shard")), "dims")

    def search(asked: pd.DataFrame, graphs: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(graphs):
            return pd.DataFrame({"query": [], "found": [], "score": []})
        row = graphs.iloc[0]
        ids, queries = np.asarray(row["ids"]), np.stack(asked["v"]).astype("float32")
        vectors = np.frombuffer(row["vectors"], "float32").reshape(len(ids), -1)
        layers = [np.frombuffer(links, "int32").reshape(-1, degree) for links, degree in zip(row["neighbours"], row["degrees"])]
        found = Graph(lifted(vectors), layers).search(np.column_stack([queries, np.zeros(len(queries), "float32")]), max(width, k))[0]
        query, place = np.nonzero(found >= 0)
        near = found[query, place]
        score = np.einsum("ij,ij->i", queries[query].astype("float64"), vectors[near].astype("float64"))
        best = pd.DataFrame({"query": asked["id"].to_numpy()[query], "found": ids[near], "score": score})
        return best.sort_values(["query", "score", "found"], ascending=[True, False, True]).groupby("query").head(k)

    by = ["dims", "shard", "block"]
    return dealt.groupBy(by).cogroup(per_block.groupBy(by)).applyInPandas(search, "query long, found long, score double")


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, k: int = 20, key: str = "vec_id", vector: str = "embedding", shard_rows: int = 16384, width: int = 160
) -> DataFrame:
    """Each query's ``k`` nearest rows by inner product: ``query_id``, ``rank``, ``key``, ``score``.

    Queries are the rows for which ``is_query`` holds, against all rows but
    themselves. Nearest comes first, ties go to the smaller key, and a query
    with fewer partners gets all that were found. Components are single
    precision, products double. Rows take no part if their key or vector is
    null, or if the vector is zero or holds a null, NaN or infinite component.
    Keys are whole numbers and unique.

    Equal vectors are one place in the graph, with their ``k + 1`` smallest
    keys, so that a vector that many rows share hides no others.
    """
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = (
        vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<float>").alias("v"), is_query.alias("asked"))
        .filter(F.col("id").isNotNull() & finite & F.exists("v", lambda x: x != 0))
    )
    same = Window.partitionBy("v")
    members = usable.select("id", "v", F.row_number().over(same.orderBy("id")).alias("nth")).filter(F.col("nth") <= k + 1)
    members = stored(members.withColumn("place", F.min("id").over(same)), "equal-vectors")
    places = members.filter("nth = 1").select("id", "v")
    asked = stored(usable.filter("asked").select(F.col("id").alias("query_id"), "v").join(places, "v").select("query_id", F.col("id").alias("query")), "asked")

    index = build_index(places, shard_rows)
    found = search_index(index, places.join(asked.select(F.col("query").alias("id")).distinct(), "id", "left_semi"), k + 1, width)
    nearest = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    best = (
        found.join(members.select("id", F.col("place").alias("found")), "found")
        .select("query", "id", "score", F.row_number().over(nearest).alias("nth")).filter(F.col("nth") <= k + 1)
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    ranked = asked.join(stored(best, "nearest"), "query").filter("query_id <> id").withColumn("rank", rank)
    return ranked.filter(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(key), "score")
