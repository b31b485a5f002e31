"""Group words that differ by one letter under their most frequent spelling.

1. Letters are hashed to a few symbols. Two words one edit apart are then at
   most one edit apart as rows of symbols too, and many words share one row.
2. For each row of symbols all rows within one edit are generated, and joined
   with the rows that occur. With few symbols these are few, unlike the
   neighbourhoods of the words themselves.
3. The words behind the joined rows are compared letter by letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.batches import bound_batches
from farebox.llm.shingles import mixed
from farebox.session import stored

LETTERS = r"[A-Za-zÀ-ÿ]+"
SYMBOLS = 6
_BY_FREQUENCY = "etaoinsrhldcumfpgwybvkxjqz"  # dealt in turn, so that each symbol stands for about as much text
_BASE = 0x9E3779B97F4A7C15
_UNBASE = np.uint64(pow(_BASE, -1, 1 << 64))
_COUNTED = 500_000  # distinct words that a task holds before it hands on their counts
_NEIGHBOURS_AT_ONCE = 1_000_000


def count_words(documents: DataFrame, text: str = "text", pattern: str = LETTERS, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts; only A to Z are lower-cased.

    Null texts have no words. Texts reach Python at most 1,000 at a time, a
    limit that stays set in the session.
    """
    bound_batches()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        find, counts = re.compile(pattern).findall, Counter()
        for batch in batches:
            for content in batch["text"].dropna():
                counts.update(find(content.encode("utf-8", "replace").lower().decode("utf-8")))  # bytes lower-case ASCII only
                if len(counts) >= _COUNTED:
                    yield pd.DataFrame(counts.items(), columns=["word", "n"])
                    counts.clear()
        yield pd.DataFrame(counts.items(), columns=["word", "n"])

    found = documents.select(F.col(text).alias("text")).mapInPandas(count, "word string, n long")
    return found.filter(F.length("word") >= min_length).groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def symbol_rows(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words of one length at a time: their places in ``words``, and their symbols from 1 on."""
    table = np.arange(256, dtype="uint64") % SYMBOLS
    for i, letter in enumerate(_BY_FREQUENCY):
        table[ord(letter)] = i % SYMBOLS
    lengths = np.array([len(w) for w in words])
    for n in np.unique(lengths):
        places = np.flatnonzero(lengths == n)
        for part in np.array_split(places, -(-len(places) * (n + 1) * 2 * SYMBOLS // _NEIGHBOURS_AT_ONCE)):
            if len(part):
                points = np.frombuffer("".join(words[i] for i in part).encode("utf-32-le", "replace"), "uint32").reshape(len(part), n)
                yield part, np.where(points < 256, table[points.clip(max=255)], points % SYMBOLS) + np.uint64(1)


def row_hashes(symbols: np.ndarray) -> np.ndarray:
    """A number for each row of symbols: a polynomial, so that edits can be worked out from sums."""
    powers = np.cumprod(np.full(symbols.shape[1], _BASE, "uint64"))
    return (symbols * powers).sum(axis=1, dtype="uint64")


def neighbourhoods(symbols: np.ndarray) -> np.ndarray:
    """For each row of symbols, the numbers of all rows within one edit of it, itself included."""
    size, n = symbols.shape
    powers = np.cumprod(np.full(n + 1, _BASE, "uint64"))
    before = np.zeros((size, n + 1), "uint64")  # sums of the symbols up to each place
    np.cumsum(symbols * powers[:n], axis=1, out=before[:, 1:])
    after = before[:, -1:] - before
    edits = [before[:, :-1] + after[:, 1:] * _UNBASE]  # deletions
    for symbol in range(1, SYMBOLS + 1):
        put = np.uint64(symbol) * powers
        edits += [before[:, :-1] + put[:n] + after[:, 1:], before + put + after * np.uint64(_BASE)]  # replacements, insertions
    return np.concatenate(edits, axis=1)


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for all pairs of distinct words one edit apart, in both directions."""

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            code = np.zeros(len(batch), "uint64")
            for places, symbols in symbol_rows(batch["word"].tolist()):
                code[places] = row_hashes(symbols)
            yield batch.assign(code=mixed(code).view("int64"))

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for places, symbols in symbol_rows(batch["word"].tolist()):
                codes = np.sort(mixed(neighbourhoods(symbols)).view("int64"), axis=1)
                own = batch["code"].to_numpy()[places]
                new = np.diff(codes, axis=1, prepend=codes[:, :1] - 1) != 0
                new &= codes >= own[:, None]  # each pair of rows is met from its smaller number
                yield pd.DataFrame({"code": np.repeat(own, new.sum(axis=1)), "other": codes[new]})

    reduced = stored(words.select("word", "n").mapInPandas(reduce, "word string, n long, code long"), "reduced-words")
    rows = stored(reduced.groupBy("code").agg(F.min("word").alias("word")), "symbol-rows")
    pairs = rows.mapInPandas(spread, "code long, other long").join(rows.select(F.col("code").alias("other")), "other")
    pairs = stored(pairs, "symbol-pairs")
    second = reduced.select(F.col("code").alias("other"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    met = pairs.join(reduced, "code").join(second, "other").filter((F.col("code") < F.col("other")) | (F.col("word") < F.col("near")))
    found = stored(met.filter(F.levenshtein("word", "near", 1) == 1).select("word", "n", "near", "near_n"), "near-words")
    return found.select("word", "near", "near_n").union(found.select("near", "word", "n"))


def spelling_forms(words: DataFrame, ratio: int = 2) -> DataFrame:
    """One row per word: ``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``.

    ``words`` holds distinct words as ``word`` and their occurrences as ``n``;
    rows with a null word are left out. Two words are near if one inserted,
    deleted or replaced letter turns one into the other; ``n_near`` counts them.
    ``form`` is the most frequent near word, the first in code-point order of
    equally frequent ones, if it occurs at least ``ratio`` (above 1) times as
    often as the word itself, else null. ``root`` is the end of the path from
    word to form, the word itself if it has none.
    """
    if ratio <= 1:
        raise ValueError("a form must be more frequent than its variants")
    words = stored(words.filter("word is not null").select("word", "n"), "words")
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    taken = -F.col("best.less") >= ratio * F.col("n")
    judged = stored(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(taken, F.col("best.near")).alias("form"), F.when(taken, -F.col("best.less")).alias("form_n"),
    ), "forms")

    # Each step doubles the part of the path that a word has gone; a path is no longer than counts can double.
    paths = judged.filter("form is not null").select("word", F.col("form").alias("root"))
    while True:
        ahead = paths.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(paths.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        paths = moved.select("word", "root")
        if moved.filter("moved").isEmpty():
            break
    return judged.join(paths, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
