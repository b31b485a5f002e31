"""Hashes of words and word n-grams, equal on every machine."""

from __future__ import annotations

import functools
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd

_BASE = np.uint64(0x9E3779B97F4A7C15)
_UNBASE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_MIX = np.uint64(0xD6E8FEB86659FD93)
_BYTES = np.random.default_rng(7).integers(1, 1 << 63, 256, "uint64")
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(32))


@functools.lru_cache(2)
def _powers(base: np.uint64, size: int) -> np.ndarray:
    return np.cumprod(np.full(size, base, "uint64"))


def word_hashes(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A 64-bit hash for each word, and where words start and end in the UTF-8 text.

    Words are parted by ASCII white space. A word's hash is a polynomial in
    its bytes, taken from prefix sums over the whole text.
    """
    data = np.frombuffer((text or "").encode("utf-8", "replace"), "uint8")
    edges = np.diff(_SPACE[data], prepend=True, append=True).nonzero()[0]
    starts, ends = edges[::2], edges[1::2]
    room = 1 << max(len(data), 4096).bit_length()
    sums = np.zeros(len(data) + 1, "uint64")
    np.cumsum(_BYTES[data] * _powers(_BASE, room)[: len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _powers(_UNBASE, room)[starts]), starts, ends


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash for every run of ``n`` words; one for the whole text if it is shorter."""
    n = min(n, len(words))
    if n == 0:
        return words
    total = np.zeros(len(words) - n + 1, "uint64")
    for i in range(n):
        total = total * _BASE + words[i : len(words) - n + 1 + i]
    return mixed(total)


def runs(batches: Iterator[pd.DataFrame], keys: Sequence[str]) -> Iterator[dict[str, np.ndarray]]:
    """The groups of rows that follow each other with equal keys, as columns."""
    held = None
    for batch in batches:
        if not len(batch):
            continue
        columns = {c: batch[c].to_numpy() for c in batch}
        if held:
            columns = {c: np.concatenate([held[c], v]) for c, v in columns.items()}
        changed = np.logical_or.reduce([columns[k][1:] != columns[k][:-1] for k in keys])
        edges = [0, *(changed.nonzero()[0] + 1).tolist()]
        for start, end in zip(edges, edges[1:]):
            yield {c: v[start:end] for c, v in columns.items()}
        held = {c: v[edges[-1] :] for c, v in columns.items()}
    if held:
        yield held
