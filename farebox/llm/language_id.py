"""Identify a text's language by naive Bayes over hashed character n-grams.

Training counts the 1-, 2- and 3-grams of every labelled text in one pass over
the data. The model is a matrix of log probabilities with one row per hash
bucket and one column per language, so its size is bounded by the number of
languages and never by the data.

The posterior says which learned language is nearest, and is close to 1 for any
long text, also one in a language that was never learned. Whether the text is in
the nearest language at all shows in its mean log probability per n-gram: texts
in other languages fall below a limit that the model itself gives.
"""

from __future__ import annotations

import functools
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.batches import bound_batches

UNDETERMINED = "und"

_BUCKET_BITS = 15
_SLICE = 1 << 16  # characters hashed at once, so that very long texts need little memory
_FACTORS = (np.uint32(2654435761), np.uint32(2246822519), np.uint32(3266489917))


@functools.cache
def _folded() -> np.ndarray:
    """For every code point: its lower-case letter, or a blank if it is no letter."""
    return np.array([ord(chr(c).lower()[0]) if chr(c).isalpha() else 32 for c in range(0x110000)], "uint32")


def ngram_buckets(text: str) -> Iterator[np.ndarray]:
    """The hash buckets of all n-grams, slice by slice; nothing if the text has no letter."""
    letters = _folded()[np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")]
    if not (letters != 32).any():
        return
    for start in range(0, len(letters), _SLICE):
        part = letters[max(start - 2, 0) : start + _SLICE]
        one = part * _FACTORS[0]
        two = one[1:] + part[:-1] * _FACTORS[1]
        three = two[1:] + part[:-2] * _FACTORS[2]
        new = min(start, 2)  # the leading characters that the last slice has counted
        grams = np.concatenate([one[new:], two[max(new - 1, 0) :] ^ np.uint32(0x5BD1E995), three])
        yield (grams * _FACTORS[1]) >> np.uint32(32 - _BUCKET_BITS)


@dataclass(frozen=True)
class LanguageModel:
    """Languages with their log priors and the log probability of each bucket.

    ``foreign`` is, for each language, the mean log probability per n-gram that
    it gives to texts of the learned language most like it, but at least half way
    from n-grams at random to its own texts; ``spread`` is the deviation of
    single n-grams.
    """

    languages: tuple[str, ...]
    log_prior: np.ndarray
    log_probability: np.ndarray
    foreign: np.ndarray
    spread: np.ndarray

    def score(self, text: str | None) -> tuple[str, float, bool]:
        """The likeliest language, its posterior, and whether the text fits it.

        ``und``, 0 and false without any letter. A text fits unless its mean log
        probability is below ``foreign`` by more than chance: three deviations,
        with the three n-grams that end at a character taken as one observation.
        """
        total, n = None, 0
        for buckets in ngram_buckets(text or ""):
            part = np.ones(len(buckets)) @ self.log_probability[buckets]
            total, n = part if total is None else total + part, n + len(buckets)
        if total is None:
            return UNDETERMINED, 0.0, False
        posterior = total + self.log_prior
        best = int(posterior.argmax())
        fits = total[best] / n >= self.foreign[best] - 3 * self.spread[best] / np.sqrt(n / 3)
        return self.languages[best], float(1 / np.exp(posterior - posterior[best]).sum()), bool(fits)


def _count_ngrams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: dict[str, np.ndarray] = defaultdict(lambda: np.zeros((1 << _BUCKET_BITS) + 1, "int64"))
    waiting: dict[str, list[np.ndarray]] = defaultdict(list)

    def add(language: str) -> None:
        if parts := waiting.pop(language, None):
            counts[language][:-1] += np.bincount(np.concatenate(parts), minlength=1 << _BUCKET_BITS)

    for batch in batches:
        for language, text in zip(batch["lang"], batch["text"]):
            counts[language][-1] += 1
            waiting[language] += ngram_buckets(text)
            if len(waiting[language]) >= 64:
                add(language)
    for language, found in counts.items():
        add(language)
        bucket = found.nonzero()[0]
        yield pd.DataFrame({"lang": language, "bucket": bucket, "n": found[bucket]})


def train_language_model(documents: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learn from every row whose text and language are not null.

    Only the summed counts reach the driver: at most 32,769 for each language.
    """
    bound_batches()
    labelled = documents.select(F.col(lang).alias("lang"), F.col(text).alias("text")).dropna()
    counts = (
        labelled.mapInPandas(_count_ngrams, "lang string, bucket long, n long")
        .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    )
    languages = tuple(sorted(counts["lang"].unique()))
    table = np.zeros(((1 << _BUCKET_BITS) + 1, len(languages)))
    table[counts["bucket"], [languages.index(x) for x in counts["lang"]]] = counts["n"]
    smoothed = table[:-1] + 0.5
    logs = np.log(smoothed / smoothed.sum(axis=0))
    seen = table[:-1].sum(axis=0)
    share = table[:-1] / np.maximum(seen, 1)
    means = share.T @ logs  # of texts in one language (row) under another (column)
    spread = np.sqrt(np.maximum((share * logs**2).sum(axis=0) - means.diagonal() ** 2, 0))
    half_way = (means.diagonal() + logs.mean(axis=0)) / 2
    np.fill_diagonal(means, -np.inf)
    foreign = np.vstack([means[seen > 0], half_way]).max(axis=0)
    return LanguageModel(languages, np.log(table[-1]), logs, foreign, spread)


def predict_language(model: LanguageModel, text: Column, documents: DataFrame) -> Column:
    """``struct(lang, score, fits)`` for each text of ``documents``.

    The score is a posterior, 0 to 1; ``fits`` is false for texts unlike all
    learned languages. Null texts and texts without a letter give ``und``, 0 and
    false, as does a model that has seen no labelled row. Ties go to the first
    language by name.
    """
    bound_batches()
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double, fits boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        found = [shared.value.score(t) if shared.value.languages else (UNDETERMINED, 0.0, False) for t in texts]
        return pd.DataFrame(found, columns=["lang", "score", "fits"])

    return predict(text)
