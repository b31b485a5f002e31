"""Find stretches of text that repeat the same words again and again.

This builds the dictionary of basic factors: for each power of two L, every
stretch of L words gets a number, equal for equal stretches. The numbers for 2L
follow from pairs of those for L. Where a text repeats with period p, and L is
the first power of two from p on, each stretch of L words occurs next exactly p
words later. So neighbouring places whose next occurrence is equally far away,
and within L words, are one arithmetic progression: a run of that period, whose
length follows from how many places there are.

Stretches that occur once are dropped at each L, as longer ones around them
occur once too. Texts without repetition are done after a few steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.batches import bound_batches
from farebox.llm.shingles import mixed, word_hashes

_WORDS_AT_ONCE = 200_000


def find_runs(words: np.ndarray, min_words: int, min_repeats: int) -> np.ndarray:
    """Rows of start, length and smallest period, by start, then period.

    A run has at least ``min_words`` words and ``min_repeats`` (three or more)
    whole periods, and can't be longer in either direction.
    """
    found = [np.empty((0, 3), "int64")]
    place, length = np.arange(len(words)), 1
    names = np.unique(words, return_inverse=True)[1]
    while min_repeats * (length // 2 + 1) <= len(words):
        times = np.bincount(names)
        place, names = place[times[names] > 1], names[times[names] > 1]
        if not len(place):
            break
        order = np.argsort(names, kind="stable")
        step = np.diff(place[order])
        near = (np.diff(names[order]) == 0) & (step > length // 2) & (step <= length)
        starts, periods = place[order[:-1][near]], step[near]
        if len(starts):
            by_period = np.lexsort((starts, periods))
            starts, periods = starts[by_period], periods[by_period]
            breaks = np.flatnonzero((np.diff(starts) != 1) | (np.diff(periods) != 0)) + 1
            first, last = np.append(0, breaks), np.append(breaks, len(starts)) - 1
            sizes = starts[last] - starts[first] + length + periods[first]
            enough = sizes >= np.maximum(min_words, min_repeats * periods[first])
            found.append(np.stack([starts[first], sizes, periods[first]], axis=1)[enough])
        second = np.full(len(words) + length, -1)
        second[place] = names
        second = second[place + length]
        place, pairs = place[second >= 0], (names * len(words) + second)[second >= 0]
        names = np.unique(pairs, return_inverse=True)[1]
        length *= 2
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _without_repeats(text: str | None, n: int, runs: np.ndarray) -> str:
    words = (text or "").encode("utf-8", "replace").split()
    if len(runs):
        change = np.zeros(n + 1, "int64")
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
    return b" ".join(words).decode("utf-8")


def periodic_runs(documents: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = 24, min_repeats: int = 3) -> DataFrame:
    """One row per document: ``key``, ``n_words``, ``runs`` and ``collapsed``.

    ``runs`` lists each stretch of words that repeats, as ``start`` (words
    counted from 0), ``length`` and ``period``, the smallest one, by start, then
    period. ``collapsed`` is the text with each run cut to its first period, its
    words parted by single blanks.

    Words are parted by ASCII white space. Null and empty texts, and those
    without words, have no runs and an empty ``collapsed``. Rows with equal or
    null keys are treated one by one; other columns are left out. Texts reach
    Python at most 1,000 at a time, a limit that stays set in the session.
    """
    if min_repeats < 3:
        raise ValueError("a run holds its period at least three times")
    bound_batches()

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            hashes = [word_hashes(content)[0] for content in batch["text"]]
            sizes = np.array([len(h) for h in hashes])
            group = np.cumsum(sizes) // _WORDS_AT_ONCE
            for rows in np.split(np.arange(len(batch)), np.flatnonzero(np.diff(group)) + 1):
                ends = np.cumsum(sizes[rows])
                # Words of different texts must differ, so that no run crosses from one to the next.
                own = mixed(np.repeat(rows.astype("uint64") + np.uint64(1), sizes[rows]))
                runs = find_runs(mixed(np.concatenate([hashes[i] for i in rows]) ^ own), min_words, min_repeats)
                edges = np.searchsorted(runs[:, 0], np.append(0, ends))
                listed, collapsed = [], []
                for i, start, low, high in zip(rows, ends - sizes[rows], edges, edges[1:]):
                    own_runs = runs[low:high] - [start, 0, 0]
                    listed.append([{"start": s, "length": n, "period": p} for s, n, p in own_runs.tolist()])
                    collapsed.append(_without_repeats(batch["text"].iat[i], sizes[i], own_runs))
                yield pd.DataFrame({"key": batch["key"].iloc[rows], "n_words": sizes[rows], "runs": listed, "collapsed": collapsed})

    chosen = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    key_type = chosen.schema["key"].dataType.simpleString()
    schema = f"key {key_type}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return chosen.mapInPandas(search, schema).withColumnRenamed("key", key)


def strongest_run(runs: Column) -> Column:
    """The run with the most periods, compared exactly; the earliest, then the shortest period, wins ties."""
    more = lambda a, b: a["length"] * b["period"] > b["length"] * a["period"]
    return F.aggregate(runs, F.get(runs, F.lit(0)), lambda best, run: F.when(more(run, best), run).otherwise(best))
