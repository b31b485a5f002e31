"""Exact highest inner products by Fagin's threshold algorithm.

Vectors are dealt into blocks. A block keeps one list per dimension, sorted by
value. Queries read the lists in step from both ends, and every vector met is
scored in full, for all queries in one matrix product. No unseen vector can
score more than a query's product with the values last read at its promising
ends, so a query is done once its kth score beats that bound.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_FIRST_DEPTH = 64
_TOGETHER = 256  # queries that read the lists side by side


class SortedLists:
    """The vectors of a block with each dimension's order."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        by_id = ids.argsort(kind="stable")
        self.ids, self.vectors = ids[by_id], vectors[by_id].astype("float64")  # whole numbers, exact below 2**53
        self.order = self.vectors.argsort(axis=0)
        self.values = np.take_along_axis(self.vectors, self.order, axis=0)

    def top(self, own_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each query its k best partners, ties to smaller ids, without its own id: query number, id and score."""
        n, depth, read = len(self.ids), min(_FIRST_DEPTH, len(self.ids)), 0
        unseen, asked, done = np.ones(n, bool), np.arange(len(queries)), []
        rows, scores = np.zeros((len(queries), 0), "int64"), np.zeros((len(queries), 0))
        while len(asked):
            met = np.zeros(n, bool)
            met[self.order[n - depth : n - read]] = True
            met[self.order[read:depth]] = True
            new = (met & unseen).nonzero()[0]
            unseen[new] = False
            found = queries[asked] @ self.vectors[new].T
            found[self.ids[new] == own_ids[asked, None]] = -np.inf
            rows, scores = _best(np.concatenate([rows, np.broadcast_to(new, found.shape)], axis=1), np.concatenate([scores, found], axis=1), k)
            own = queries[asked]
            bound = own.clip(min=0) @ self.values[n - depth] + own.clip(max=0) @ self.values[depth - 1]
            over = np.full(len(asked), depth == n) if scores.shape[1] < k else (scores[:, -1] > bound) | (depth == n)
            query, place = np.nonzero(over[:, None] & (scores > -np.inf))
            done.append((asked[query], self.ids[rows[query, place]], scores[query, place]))
            asked, rows, scores = asked[~over], rows[~over], scores[~over]
            read, depth = depth, min(2 * depth, n)
        return tuple(np.concatenate(part) for part in zip(*done))


def _best(rows: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Each line's k highest scores, highest first, ties to smaller rows."""
    if scores.shape[1] > k:
        least = np.partition(scores, -k, axis=1)[:, -k]
        line, place = np.nonzero(scores >= least[:, None])  # all that tie with the kth stay for now
        order = np.lexsort((rows[line, place], -scores[line, place], line))
        line, place = line[order], place[order]
        nth = np.arange(len(line)) - np.searchsorted(line, line)
        place = place[nth < k].reshape(-1, k)
    else:
        place = np.lexsort((rows, -scores), axis=1)
    return np.take_along_axis(rows, place, axis=1), np.take_along_axis(scores, place, axis=1)


def quantized(vector: Column, scale: int = 64) -> Column:
    """Each component x as floor(scale * x); NULL if any is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def top_inner_products(
    vectors: DataFrame, is_query: Column, k: int = 20, key: str = "vec_id", vector: str = "vector", block: int = 16384, query_block: int = 8192
) -> DataFrame:
    """Each query's ``k`` best partners: ``query_id``, ``rank``, ``key``, ``score``.

    ``vector`` holds whole numbers; rows where it is null take no part, and
    only vectors of one length are compared. Queries are the rows for which
    ``is_query`` holds, against all rows but those with the same key. Ties go
    to the smaller key. A query with fewer partners gets all of them, and an
    empty table gives an empty result.

    Every block of queries meets every block of vectors once, so a task never
    holds more than one of each.
    """
    usable = vectors.select(F.col(key).alias("id"), F.col(vector).alias("v"), is_query.alias("q")).filter("v is not null and id is not null")
    totals = usable.agg(F.count("*"), F.count_if("q")).first()
    blocks, query_blocks = (-(-n // size) or 1 for n, size in zip(totals, (block, query_block)))
    dealt = lambda parts: F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    data = usable.select("id", "v", F.size("v").alias("dims"), dealt(blocks).alias("b")).select("*", every(query_blocks).alias("qb"))
    queries = usable.filter("q").select("id", "v", F.size("v").alias("dims"), dealt(query_blocks).alias("qb")).select("*", every(blocks).alias("b"))

    def search(asked: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        parts = []
        if len(asked) and len(found):
            lists = SortedLists(found["id"].to_numpy(), np.stack(found["v"]))
            for start in range(0, len(asked), _TOGETHER):
                own_ids = asked["id"].to_numpy()[start : start + _TOGETHER]
                query, ids, scores = lists.top(own_ids, np.stack(asked["v"][start : start + _TOGETHER]).astype("float64"), k)
                parts.append(pd.DataFrame({"query_id": own_ids[query], "id": ids, "score": scores.astype("int64")}))
        return pd.concat(parts) if parts else pd.DataFrame({"query_id": [], "id": [], "score": []})

    by = ("dims", "b", "qb")
    best = queries.groupBy(*by).cogroup(data.groupBy(*by)).applyInPandas(search, "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return best.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(key), "score")
