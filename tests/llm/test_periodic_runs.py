"""Repeating stretches of words against a search over all periods."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from farebox.llm.periodic_runs import find_runs, periodic_runs, strongest_run


def all_runs(words: list, min_words: int = 24, min_repeats: int = 3) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of each longest repeating stretch, by trying every period."""
    values, found = np.unique(words, return_inverse=True)[1] if words else np.empty(0), []
    for period in range(1, len(words) // min_repeats + 1):
        edges = np.diff(values[:-period] == values[period:], prepend=False, append=False).nonzero()[0]
        for start, end in edges.reshape(-1, 2).tolist():
            inside = any(s <= start and end + period <= s + n for s, n, _ in found)
            if end + period - start >= max(min_words, min_repeats * period) and not inside:
                found.append((start, end + period - start, period))
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("letters", [1, 2, 3, 9])
def test_runs_are_those_of_all_periods(letters):
    pick = random.Random(letters)
    for _ in range(150):
        words = pick.choices(range(letters), k=pick.randint(0, 60))
        for _ in range(pick.randint(0, 3)):
            part = pick.choices(range(letters), k=pick.randint(1, 12))
            words += (part * 9)[: pick.randint(1, 9 * len(part))] + pick.choices(range(letters), k=pick.randint(0, 9))
        for least in (1, 24):
            assert [tuple(r) for r in find_runs(np.array(words, "int64"), least, 3).tolist()] == all_runs(words, least)


def test_documents_with_and_without_runs(spark):
    # Made-up texts, from none at all to one of 90,000 words.
    again = " ".join(["a b c"] * 9)
    texts = [None, "", " \n", "one", again, again, f"start {again} end", "x " * 23, "x\t\n" * 24, "long " * 90000, "  wide blank"]
    docs = spark.createDataFrame([(i if i else None, t, "n", 5) for i, t in enumerate(texts)], "id long, text string, runs string, start int")
    found = periodic_runs(docs, key="id").withColumn("top", strongest_run(F.col("runs"))).collect()
    assert len(found) == len(texts)
    for r in found:
        words = (texts[r.id or 0] or "").encode().split()
        assert r.n_words == len(words)
        assert [tuple(x) for x in r.runs] == (all_runs(words) if len(words) < 1000 else [(0, 90000, 1)])
    by_id = {r.id: r for r in found}
    assert by_id[6].collapsed == "start a b c end" and tuple(by_id[6].top) == (1, 27, 3)
    assert by_id[None].collapsed == by_id[2].collapsed == "" and by_id[None].top is None
    assert by_id[9].collapsed == "long" and by_id[10].collapsed == "  wide blank"
    assert periodic_runs(docs.limit(0), key="id").count() == 0


def test_the_run_with_most_periods_comes_first(spark):
    runs = spark.sql("select array(named_struct('start', 0L, 'length', 30L, 'period', 9L), named_struct('start', 40L, 'length', 50L, 'period', 15L),"
                     " named_struct('start', 99L, 'length', 100L, 'period', 30L)) as runs")
    assert tuple(runs.select(strongest_run(F.col("runs"))).first()[0]) == (0, 30, 9)
