"""Encode texts into SentencePiece pieces by unigram scores, and decode them exactly.

A text's encoding is the sequence of pieces with the highest sum of log scores
(Viterbi), found with a double-array trie of all pieces, for all new words of a
batch of texts together. A blank is put before
the text, and blanks are part of the pieces. Characters outside the vocabulary
fall back to pieces for their UTF-8 bytes; so does U+2581, the sign that stands
for a blank inside vocabulary files, and decoding returns every text as it was.
"""

from __future__ import annotations

import math
from array import array
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from itertools import chain, islice
from pathlib import Path

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from farebox.llm.batches import bound_batches
from farebox.llm.token_counts import BLANK, split_blanks

_UNKNOWN_COST = 10.0  # below the lowest score, for a character that is no piece
_SEARCHED = 128  # filled slots searched for gaps when a node's children are placed
_REMEMBERED, _LONGEST = 500_000, 64  # encoded words kept by a worker, and their longest
_LETTERS_AT_ONCE = 200_000  # letters of new words that are encoded side by side


class DoubleArrayTrie:
    """A trie in two arrays: the child of node s by code c is t = base[s] + c if check[t] = s."""

    def __init__(self, words: dict[str, int]):
        children: list[dict[int, int]] = [{}]
        values = [-1]
        frequent = Counter(c for w in words for c in w).most_common()
        self.codes = {c: i for i, (c, _) in enumerate(frequent, 1)}
        for word, value in words.items():
            node = 0
            for c in word:
                node = children[node].setdefault(self.codes[c], len(children))
                if node == len(children):
                    children.append({})
                    values.append(-1)
            values[node] = value
        size = len(children) + 2 * len(self.codes) + 2
        self.base, self.check, self.value = [0] * size, [-1] * size, [-1] * size
        self.check[0] = 0
        top, waiting = 0, [(0, 0)]
        for node, slot in waiting:  # grows as it is read
            self.value[slot] = values[node]
            if not children[node]:
                continue
            codes = sorted(children[node])
            base = max(top - _SEARCHED - codes[0], 1)
            while True:
                if base + codes[-1] >= len(self.check):
                    for grown, empty in ((self.base, 0), (self.check, -1), (self.value, -1)):
                        grown.extend([empty] * len(grown))
                if self.check[base + codes[0]] < 0 and all(self.check[base + c] < 0 for c in codes):
                    break
                base += 1
            self.base[slot], top = base, max(top, base + codes[0])
            for c in codes:
                self.check[base + c] = slot
                waiting.append((children[node][c], base + c))


@dataclass
class UnigramModel:
    """Pieces, with blanks as they appear in text, their log scores, and the ids of the 256 bytes."""

    pieces: list[str | None]
    scores: list[float]
    byte_ids: list[int]
    words: dict[str, bytes] = field(default_factory=dict)

    def __post_init__(self):
        known = {p: i for i, p in enumerate(self.pieces) if p}
        if any(" " in p.lstrip(" ") for p in known):
            raise ValueError("a piece of this vocabulary spans words, so words can't be encoded one by one")
        trie = DoubleArrayTrie(known)
        self.base, self.check, self.value = (np.array(part) for part in (trie.base, trie.check, trie.value))
        self.codes = np.zeros(max(map(ord, trie.codes)) + 2, "int64")  # the last stands for all letters beyond
        self.codes[[ord(c) for c in trie.codes]] = [*trie.codes.values()]
        self.longest = max(map(len, known))
        self.log_scores = np.array([*self.scores, min(self.scores[i] for i in known.values()) - _UNKNOWN_COST])  # the last: no piece
        self.as_bytes = [(p or "").encode() for p in self.pieces]
        for byte, i in enumerate(self.byte_ids):
            self.as_bytes[i] = bytes([byte])

    def _matches(self, codes: np.ndarray, room: np.ndarray) -> np.ndarray:
        """The piece of each length, from 1 on, that begins at each letter; -1 where there is none."""
        found = np.full((min(self.longest, int(room.max())), len(codes)), -1, "int32")
        at, node = np.arange(len(codes)), np.zeros(len(codes), "int64")
        for length in range(len(found)):
            inside = room[at] > length
            at, node = at[inside], node[inside]
            child = self.base[node] + codes[at + length]
            known = (codes[at + length] > 0) & (child < len(self.check))
            known[known] = self.check[child[known]] == node[known]
            at, node = at[known], child[known]
            found[length, at] = self.value[node]
        return found

    def best_pieces(self, words: Sequence[str]) -> list[bytes]:
        """Viterbi for many words side by side: ids of the pieces with the highest total score; longer last pieces win ties."""
        sizes = np.array([len(w) for w in words])
        order = np.argsort(-sizes, kind="stable")
        sizes = sizes[order]
        letters = np.frombuffer("".join([words[i] for i in order]).encode("utf-32-le", "replace"), "uint32")
        first = np.cumsum(sizes) - sizes
        room = np.repeat(first + sizes, sizes) - np.arange(len(letters))
        pieces = self._matches(self.codes[letters.clip(max=len(self.codes) - 1)], room)
        gains = np.where(pieces >= 0, self.log_scores[pieces], -np.inf)
        gains[0] = self.log_scores[pieces[0]]  # a letter that is no piece becomes bytes

        best, came = np.zeros(len(letters) + len(words)), np.zeros(len(letters) + len(words), "int32")
        own = first + np.arange(len(words))  # each word has a place more than letters
        for end in range(1, int(sizes[0]) + 1):
            alive = np.searchsorted(-sizes, -end, "right")
            lengths = np.arange(min(end, len(pieces)), 0, -1)[:, None]
            totals = best[own[:alive] + end - lengths] + gains[lengths - 1, first[:alive] + end - lengths]
            chosen = totals.argmax(axis=0)
            best[own[:alive] + end], came[own[:alive] + end] = totals[chosen, np.arange(alive)], lengths[chosen, 0]

        steps, word, left = [], np.arange(len(words)), sizes.copy()
        while len(word):
            length = came[own[word] + left]
            left = left - length
            steps.append((word, pieces[length - 1, first[word] + left], first[word] + left))
            word, left = word[left > 0], left[left > 0]
        word, ids, at = (np.concatenate(part) for part in zip(*reversed(steps)))
        by_word = np.argsort(order[word], kind="stable")
        word, ids, at = order[word][by_word], ids[by_word], at[by_word]

        unknown = ids < 0
        letter = letters[at]
        size = np.where(unknown, 1 + (letter >= 0x80) + (letter >= 0x800) + (letter >= 0x10000), 1)
        as_bytes = np.frombuffer(letter[unknown].tobytes().decode("utf-32-le").encode(), "uint8")
        ids, unknown = np.repeat(ids, size), np.repeat(unknown, size)
        ids[unknown] = np.array(self.byte_ids)[as_bytes]
        data, ends = ids.astype("<i4").tobytes(), np.cumsum(np.bincount(word, size, len(words))).astype(int) * 4
        return [data[start:end] for start, end in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """Each text's piece ids as 32-bit numbers; nothing for null and empty texts."""
        known, split = self.words, [split_blanks(text) if text else [] for text in texts]
        new = [*set(chain.from_iterable(split)).difference(known)]
        ends = np.cumsum([len(word) + 1 for word in new])
        for part in np.split(np.arange(len(new)), np.flatnonzero(np.diff(ends // _LETTERS_AT_ONCE)) + 1):
            if len(part):
                words = [new[i] for i in part]
                known.update(zip(words, self.best_pieces([" " + word for word in words])))
        encoded = [b"".join(map(known.__getitem__, words)) for words in split]
        for word in [word for word in new if len(word) > _LONGEST]:
            del known[word]
        if len(known) > _REMEMBERED:  # the older half makes room
            for word in [*islice(known, len(known) // 2)]:
                del known[word]
        return encoded

    def decode(self, ids: bytes) -> str:
        """The text that gave these ids."""
        return b"".join(map(self.as_bytes.__getitem__, array("i", ids)))[1:].decode("utf-8", "replace")


def zipf_score(rank_score: float) -> float:
    """A log score from a BPE vocabulary's entry, which is minus the piece's rank: log of 1 / (rank + 10)."""
    return -math.log(10.0 - rank_score)


def read_model(content: bytes, log_score: Callable[[float], float] = float) -> UnigramModel:
    """The pieces of a SentencePiece file. ``log_score`` turns its scores into log scores."""
    file = sentencepiece.SentencePieceProcessor(model_proto=content)
    ids = range(file.get_piece_size())
    usual = [not (file.is_control(i) or file.is_unknown(i) or file.is_byte(i)) for i in ids]
    return UnigramModel(
        [file.id_to_piece(i).replace(BLANK, " ") if usual[i] else None for i in ids],
        [log_score(file.get_score(i)) for i in ids],
        [file.piece_to_id(f"<0x{b:02X}>") for b in range(256)],
    )


_MODELS: dict[tuple, UnigramModel] = {}


class PieceCodec:
    """Encode and decode columns with one vocabulary file, which is read here and sent to the executors."""

    def __init__(self, spark: SparkSession, model_file: str, log_score: Callable[[float], float] = float):
        bound_batches()
        self._content, self._log_score = spark.sparkContext.broadcast(Path(model_file).read_bytes()), log_score

    def _model(self) -> UnigramModel:
        key = self._content.value, self._log_score.__qualname__
        if key not in _MODELS:
            _MODELS[key] = read_model(self._content.value, self._log_score)
        return _MODELS[key]

    def encode(self, text: Column) -> Column:
        """Piece ids as 32-bit little-endian numbers; null and empty texts have none."""
        model = self._model

        @F.pandas_udf("binary")
        def encoded(texts: pd.Series) -> pd.Series:
            return pd.Series(model().encode(texts), dtype="object")

        return encoded(text)

    def decode(self, ids: Column) -> Column:
        """The encoded texts, exactly; a null text comes back empty."""
        model = self._model

        @F.pandas_udf("string")
        def decoded(encodings: pd.Series) -> pd.Series:
            return encodings.map(model().decode)

        return decoded(ids)
