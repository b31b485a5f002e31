"""Distinct rows found by their hashes."""

from __future__ import annotations

from collections import Counter

from farebox.operators.repeats import distinct_rows, split_repeats

ROWS = [(1, "a", 0.5), (1, "a", 0.5), (1, "a", None), (1, "a", None), (None, None, None), (2, "a", 0.5), (1, "A", 0.5), (1, "a", 0.5)]


def test_repeated_rows_are_told_from_single_ones(spark):
    rows = spark.createDataFrame(ROWS, "id long, `a name` string, _hash double").repartition(3)
    single, alike = split_repeats(rows)
    times = Counter(ROWS)
    assert Counter(map(tuple, single.collect())) == {r: 1 for r, n in times.items() if n == 1}
    assert Counter(map(tuple, alike.collect())) == {r: n for r, n in times.items() if n > 1}
    assert Counter(map(tuple, distinct_rows(rows).collect())) == {r: 1 for r in times}
    assert distinct_rows(rows.limit(0)).isEmpty()
