"""Pack documents into token sequences of one length by concatenating and cutting.

The first pass tokenizes each partition, stores the tokens on shared storage
and notes where each document starts within its partition. Prefix sums over
the partitions' totals turn these places into global ones. The second pass
cuts every document at multiples of the sequence length. No token moves
between machines, and only the last sequence has room left.
"""

from __future__ import annotations

import functools
import json
import re
from array import array
from collections.abc import Iterator
from pathlib import Path

import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.batches import bound_batches
from farebox.session import stored

_ID_BYTES = 4
_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+$|\s"""
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


@functools.cache
def byte_level_encoding(tokenizer_json: str) -> tiktoken.Encoding:
    """A byte-level BPE ``tokenizer.json`` as the equal, faster tiktoken encoding.

    Merges are applied by rank there and by token id here; a file whose ids
    don't follow the order of its merges is refused.
    """
    spec = json.loads(tokenizer_json)
    vocabulary, merges = spec["model"]["vocab"], spec["model"]["merges"]
    merged = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in merges]
    if spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["normalizer"] or merged != sorted(merged):
        raise ValueError("not a plain byte-level BPE tokenizer with token ids in merge order")
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in vocabulary.items() if token not in special}
    return tiktoken.Encoding("byte_level", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens=special)


@functools.cache
def _white_space(special: frozenset[str]) -> re.Pattern:
    """White space that is a text of its own: up to its last character before a word, else all of it."""
    marks = "|".join(map(re.escape, special)) or "(?!)"
    return re.compile(f"([{_SPACE}]+(?=[{_SPACE}](?!{marks})[^{_SPACE}])|[{_SPACE}]+(?=\\Z|{marks}))")


def encode_text(encoding: tiktoken.Encoding, text: str) -> array:
    """Token ids of a text of any length.

    White space is cut out first and encoded on its own, as a pattern that
    looks ahead for the next word runs out of stack after a million blanks.
    """
    ids = array("I")
    for part in _white_space(frozenset(encoding.special_tokens_set)).split(text):
        if part:
            ids.extend(encoding.encode(part, allowed_special="all"))
    return ids


def tokenize_partitions(documents: DataFrame, tokenizer_file: str, end_id: int, key: str, text: str) -> DataFrame:
    """Each document's tokens and where they start among those of its partition."""
    bound_batches()
    spec = documents.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    def tokenize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding, part, start = byte_level_encoding(spec.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            starts, lengths, tokens = [], [], []
            for content in batch["text"]:
                ids = encode_text(encoding, content or "")
                ids.append(end_id)
                starts.append(start)
                lengths.append(len(ids))
                tokens.append(ids.tobytes())
                start += len(ids)
            yield pd.DataFrame({"key": batch["key"], "part": part, "start": starts, "length": lengths, "tokens": tokens})

    chosen = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    key_type = chosen.schema["key"].dataType.simpleString()
    return chosen.mapInPandas(tokenize, f"key {key_type}, part int, start long, length long, tokens binary")


def pack_documents(
    documents: DataFrame, tokenizer_file: str, end_id: int, length: int = 2048, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per piece of a document: the boundary records of the packed sequences.

    Columns: ``key``, ``start`` (the document's tokens before the piece),
    ``length``, ``tokens`` (32-bit little-endian ids), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (the piece's place in its sequence).

    Every document ends with ``end_id``; null and empty texts are that token
    alone. Rows with equal keys are packed one by one.
    """
    tokenized = stored(tokenize_partitions(documents, tokenizer_file, end_id, key, text), "tokens")
    # One row per partition of the input, some bytes each.
    totals = tokenized.groupBy("part").agg(F.max(F.col("start") + F.col("length")).alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # Stored, so that Spark knows their size and moves no tokens while they are few enough to broadcast.
    bases = stored(totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base")), "partition-starts")

    placed = tokenized.join(bases, "part").withColumn("place", F.col("base") + F.col("start"))
    first, last = F.floor(F.col("place") / length), F.floor((F.col("place") + F.col("length") - 1) / length)

    def piece(sequence):
        begins = F.greatest(sequence * length - F.col("place"), F.lit(0))
        size = F.least((sequence + 1) * length - F.col("place"), F.col("length")) - begins
        ids = F.substring(F.col("tokens"), (begins * _ID_BYTES + 1).cast("int"), (size * _ID_BYTES).cast("int"))
        return F.struct(
            begins.alias("start"), size.alias("length"), ids.alias("tokens"), F.col("length").alias("doc_tokens"),
            sequence.alias("sequence_id"), (F.col("place") + begins - sequence * length).alias("offset"),
        )

    return placed.select("key", F.inline(F.transform(F.sequence(first, last), piece))).withColumnRenamed("key", key)


def assemble_sequences(pieces: DataFrame, pad_id: int, length: int = 2048) -> DataFrame:
    """Whole sequences: ``sequence_id`` and ``tokens``, padded with ``pad_id`` to ``length``."""
    in_order = F.array_sort(F.collect_list(F.struct("offset", "tokens")))
    joined = pieces.groupBy("sequence_id").agg(in_order.alias("parts"))
    whole = F.aggregate("parts.tokens", F.lit(b""), lambda a, b: F.concat(a, b))
    return joined.select("sequence_id", F.rpad(whole, F.lit(length * _ID_BYTES), F.lit(array("I", [pad_id]).tobytes())).alias("tokens"))
