"""Count a SentencePiece BPE tokenizer's tokens without tokenizing most words.

No piece of such a vocabulary holds a blank after another character, so merges
never cross the start of a word and a text's count is the sum over its words.
Words that the vocabulary holds whole are proved once to encode as a single
token; they count as one. Only the others are merged, and remembered.
"""

from __future__ import annotations

import re
from pathlib import Path

import pandas as pd
import sentencepiece
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from farebox.llm.batches import bound_batches

BLANK = "▁"
_RUN = re.compile(" +[^ ]*")
_REMEMBERED = 500_000  # merged words kept by a worker; it starts anew beyond
_LONGEST = 64  # characters of a word worth remembering


def split_blanks(text: str) -> list[str]:
    """Each run of blanks with the word after it, less its first blank.

    The text counts as having a blank before it.
    """
    if text[:1] == " " or "  " in text:
        return [run[1:] for run in _RUN.findall(" " + text)]
    return text.split(" ")


class WordCounter(dict):
    """Tokens by word. Starts with the words proved to be one token."""

    def __init__(self, model: bytes):
        self.tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.tokenizer.id_to_piece(i) for i in range(self.tokenizer.get_piece_size())]
        if any(BLANK in piece.lstrip(BLANK) for piece in pieces):
            raise ValueError("a piece of this vocabulary spans words, so words can't be counted one by one")
        words = [piece[1:] for piece in pieces if piece[0] == BLANK and BLANK not in piece[1:] and len(piece) > 1]
        self.whole = {w: 1 for w, ids in zip(words, self.tokenizer.encode(words, num_threads=1)) if len(ids) == 1}
        self.whole[""] = 1  # a lone blank
        super().__init__(self.whole)

    def __missing__(self, word: str) -> int:
        n = len(self.tokenizer.encode(word))
        if len(word) <= _LONGEST:
            if len(self) >= len(self.whole) + _REMEMBERED:
                self.clear()
                self.update(self.whole)
            self[word] = n
        return n

    def count(self, text: str | None) -> int:
        return sum(map(self.__getitem__, split_blanks(text.replace(BLANK, " ")))) if text else 0


_COUNTERS: dict[bytes, WordCounter] = {}


def count_tokens(spark: SparkSession, text: Column, model_file: str) -> Column:
    """Tokens of each whole text, without begin or end tokens; 0 for null and empty texts.

    ``model_file`` is read where this is called and sent to the executors.
    """
    bound_batches()
    model = spark.sparkContext.broadcast(Path(model_file).read_bytes())

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        if model.value not in _COUNTERS:
            _COUNTERS[model.value] = WordCounter(model.value)
        return pd.Series([_COUNTERS[model.value].count(t) for t in texts], dtype="int64")

    return count(text)
