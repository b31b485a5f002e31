"""Link documents whose sets of word n-grams are alike, by MinHash banding.

1. Every document gets MinHash values, hashed in bands; documents with equal
   n-gram sets are represented by one of them.
2. Documents that share a band's hash meet in a bucket. Buckets that hold the
   same documents are kept once, and large ones are split into pairs of blocks.
3. Within a bucket all pairs are verified on their full n-gram sets. A pair
   that shares several bands is counted in the first only. What leaves a
   bucket is a count and a link to a neighbour for each document, never pairs.
4. Linked documents form classes.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.batches import bound_batches
from farebox.llm.components import connected_components
from farebox.llm.shingles import mixed, ngram_hashes, runs, word_hashes
from farebox.session import stored

_COLUMNS_AT_ONCE = 4096


def choose_bands(similarity: float, recall: float, hashes: int = 128) -> tuple[int, int]:
    """Bands and rows per band that find pairs of ``similarity`` with at least ``recall``.

    The most rows, and so the fewest needless pairs, that ``hashes`` values allow.
    """
    for rows in range(hashes, 0, -1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))
        if bands * rows <= hashes:
            return bands, rows
    raise ValueError(f"{hashes} hash values can't reach a recall of {recall}")


class MinHasher:
    """The band hashes of an n-gram set."""

    def __init__(self, bands: int, rows: int):
        random = np.random.default_rng(11)
        self.factors = random.integers(1, 1 << 32, (bands * rows, 1), "uint32") | np.uint32(1)
        self.terms = random.integers(0, 1 << 32, (bands * rows, 1), "uint32")
        self.weights = random.integers(1, 1 << 63, (bands, rows), "uint64") | np.uint64(1)

    def bands(self, grams: np.ndarray) -> np.ndarray:
        short = (grams >> np.uint64(32)).astype("uint32")
        lowest = np.full(len(self.factors), 0xFFFFFFFF, "uint32")
        for start in range(0, len(short), 8192):  # bounded memory for long texts
            lowest = np.minimum(lowest, (short[start : start + 8192] * self.factors + self.terms).min(axis=1))
        return mixed((lowest.reshape(self.weights.shape) * self.weights).sum(axis=1, dtype="uint64")).view("int64")


def _similar(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which pairs of n-gram sets have at least this Jaccard similarity."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    number = np.where(times > 1, np.cumsum(times > 1) - 1, -1)[column]  # n-grams of one set meet nothing
    shared = np.zeros((len(sets), len(sets)), "float32")
    order = number.argsort(kind="stable")
    order = order[np.searchsorted(number[order], 0) :]
    for start in range(0, int(number.max(initial=-1)) + 1, _COLUMNS_AT_ONCE):
        part = order[slice(*np.searchsorted(number[order], [start, start + _COLUMNS_AT_ONCE]))]
        present = np.zeros((len(sets), _COLUMNS_AT_ONCE if len(sets) > 64 else int(number[part].max()) - start + 1), "float32")
        present[owner[part], number[part] - start] = 1
        shared += present @ present.T
    return shared.astype("float64") * (1 + similarity) >= similarity * (sizes[:, None] + sizes) - 1e-6


def _verify(bucket: dict[str, np.ndarray], similarity: float) -> pd.DataFrame:
    """For each document of a bucket that has links here: their number, and its neighbour."""
    band, first, second = (int(bucket[c][0]) for c in ("band", "first", "second"))
    bands, block = np.stack(bucket["bands"]), bucket["block"]
    linked = _similar(list(bucket["grams"]), similarity)
    for earlier in range(band):
        linked &= bands[:, earlier, None] != bands[:, earlier]
    if first != second:
        linked &= block[:, None] != block
    np.fill_diagonal(linked, False)
    label = bucket["id"]
    while True:
        nearest = np.minimum(label, np.where(linked, label, np.iinfo("int64").max).min(axis=1))
        if (nearest == label).all():
            break
        label = nearest
    found = linked.any(axis=1)
    return pd.DataFrame({"a": bucket["id"], "b": label, "links": linked @ bucket["copies"]})[found]


def join_similar(
    documents: DataFrame, key: str = "doc_id", text: str = "text", n: int = 5, similarity: float = 0.8, recall: float = 0.9995, block: int = 1024
) -> DataFrame:
    """One row per document: ``key``, ``class_id`` and ``n_links``.

    Two documents are linked when the Jaccard similarity of their sets of
    ``n``-word runs is at least ``similarity``; ``recall`` is the least
    chance to find a pair just there. ``n_links`` counts the documents
    linked to this one, copies included, and ``class_id`` is the smallest
    key among those linked to it directly or through others.

    A text of fewer than ``n`` words is one run. Null texts and texts without
    words have no links. Keys are whole numbers; rows with a null key are left
    out, and rows that share a key are one document.
    """
    bound_batches()
    hasher = MinHasher(*choose_bands(similarity, recall))

    def grams_of(content: str | None) -> np.ndarray:
        return np.unique(ngram_hashes(word_hashes(content)[0], n))

    @F.pandas_udf("grams_key binary, bands array<long>")
    def signature(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for content in texts:
            grams = grams_of(content)
            rows.append((hashlib.blake2b(grams, digest_size=16).digest(), hasher.bands(grams)) if len(grams) else (None, None))
        return pd.DataFrame(rows, columns=["grams_key", "bands"])

    @F.pandas_udf("array<long>")
    def grams(texts: pd.Series) -> pd.Series:
        return pd.Series([grams_of(content).view("int64") for content in texts])

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for bucket in runs(batches, ["band", "hash", "first", "second"]):
            yield _verify(bucket, similarity)

    chosen = documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).filter("id is not null")
    signed = stored(chosen.select("id", signature("text").alias("s")).select("id", "s.*"), "signatures")
    unique = (
        signed.filter("grams_key is not null").groupBy("grams_key")
        .agg(F.min("id").alias("id"), F.count_distinct("id").alias("copies"), F.first("bands").alias("bands"))
    )
    unique = stored(unique, "unique-texts")

    member = unique.select("id", F.posexplode("bands").alias("band", "hash"))
    content = [F.count("*").alias("size"), F.bit_xor(F.xxhash64("id")).alias("x"), F.bit_xor(F.xxhash64("id", F.lit(1))).alias("y")]
    buckets = (
        member.groupBy("band", "hash").agg(*content).filter("size > 1")
        .groupBy("size", "x", "y").agg(F.min(F.struct("band", "hash")).alias("b")).select("b.*", "size")
    )
    blocks = F.ceil(F.col("size") / block)
    members = (
        member.join(buckets, ["band", "hash"])
        .select("id", "band", "hash", F.pmod(F.xxhash64("id"), blocks).alias("block"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
        .withColumns({"first": F.least("block", "other"), "second": F.greatest("block", "other")})
    )
    members = stored(members.drop("other"), "buckets")
    sets = chosen.join(members.select("id").distinct(), "id").select("id", grams("text").alias("grams"))
    by = ["band", "hash", "first", "second"]
    met = members.join(sets, "id").join(unique.select("id", "copies", "bands"), "id")
    links = stored(met.repartition(*by).sortWithinPartitions(*by).mapInPandas(verify, "a long, b long, links long"), "links")

    classes = connected_components(links.filter("a <> b"))
    counted = links.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    judged = (
        unique.select("grams_key", "id", "copies")
        .join(counted, "id", "left").join(classes, F.col("id") == F.col("node"), "left")
        .select("grams_key", F.coalesce("component", "id").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    return signed.select("id", "grams_key").join(judged, "grams_key", "left").select(
        F.col("id").alias(key), F.coalesce("class_id", "id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )
