"""Find passages that repeat across documents, also where some words differ.

1. Every run of ``SEED`` words is hashed, and the lowest hash of each ``WINDOW``
   neighbouring runs becomes a seed, so any ``SEED + WINDOW - 1`` words that two
   texts share give both the same seed.
2. Seeds that only one document holds are left out, by a filter of fixed size.
   Each other seed is matched with its first occurrence only. A passage that a third
   of all documents share thus gives one match per document, never pairs.
3. The matches of two documents are chained where they follow each other in
   both, at a cost for the words between them. A Fenwick tree over places in
   the earlier document finds the best predecessor of each match.
4. Chained stretches are aligned word by word, with some words on both sides.
   Every range that is long and alike enough is a passage.
5. The seeds of one passage may first occur in several documents, none of which
   holds all of it. There every run of a passage's least length is hashed, and
   matched with its own first occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.batches import bound_batches
from farebox.llm.shingles import ngram_hashes, runs, word_hashes
from farebox.session import intermediate_files, stored

SEED, WINDOW = 5, 4  # seeds next to each other touch, so no word between them is unseen
_GAP = 0.08  # cost of each word between two matches, in either text
_MARGIN = 64  # words on each side of a chain into which it may grow
_LETTERS_AT_ONCE = 1_000_000
_FILTER_BITS = 27  # 16 MB
_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)
_STEP = 25  # words between the places from which text that repeats itself is compared


def seeds(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All seeds of several texts, in order: the text's number, the seed's place in it, and its hash."""
    words, begins, _ = word_hashes("\n".join([text or "" for text in texts]))
    ends = np.cumsum([len((text or "").encode("utf-8", "replace")) + 1 for text in texts])
    text = np.searchsorted(ends, begins, "right")
    if len(words) < SEED:
        return np.empty(0, "int64"), np.empty(0, "int64"), np.empty(0, "int64")
    inside = text[: 1 - SEED] == text[SEED - 1 :]
    hashes = np.where(inside, ngram_hashes(words, SEED), _NONE)
    ahead = np.append(hashes, np.full(WINDOW, _NONE))
    lowest, at = hashes.copy(), np.arange(len(hashes))
    for step in range(1, WINDOW):
        other = ahead[step : step + len(hashes)]
        at = np.where(other < lowest, np.arange(len(hashes)) + step, at)
        lowest = np.minimum(lowest, other)
    # A window lies within its text; a text with fewer runs than that is one window.
    first = np.diff(text[: len(hashes)], prepend=-1) != 0
    fits = np.append(inside, np.zeros(WINDOW, bool))[WINDOW - 1 : WINDOW - 1 + len(hashes)]
    fits &= text[: len(hashes)] == np.append(text, np.full(WINDOW, -1))[WINDOW - 1 : WINDOW - 1 + len(hashes)]
    chosen = np.zeros(len(hashes), bool)
    chosen[at[inside & (fits | first)]] = True
    at = np.flatnonzero(chosen)
    return text[at], at - np.searchsorted(text, text[at]), hashes[at].view("int64")


class Fenwick:
    """The best (score, index) among all entries up to a place."""

    def __init__(self, size: int):
        self.best = [(0.0, -1)] * (size + 1)

    def up_to(self, place: int) -> tuple[float, int]:
        found = (0.0, -1)
        while place > 0:
            found = max(found, self.best[place])
            place -= place & -place
        return found

    def add(self, place: int, entry: tuple[float, int]) -> None:
        while place < len(self.best):
            self.best[place] = max(self.best[place], entry)
            place += place & -place


def chains(xs: np.ndarray, ys: np.ndarray) -> list[np.ndarray]:
    """Groups of matches that follow each other in both texts; ``xs`` ascend.

    Matches in step with each other are one stretch, of which a group lists the
    first and the last. A match alone is a group only where a text repeats
    itself: its places then all match the one place where the other text begins
    to repeat.

    A chain gains ``SEED`` for each match and loses ``_GAP`` for each word that
    it moves on in either text. That cost is a difference of places, so the
    tree can hold each score with its own place's part added.
    """
    moves = np.diff(xs)
    firsts = np.append(0, np.flatnonzero((np.diff(ys) != moves) | (2 * _GAP * moves > SEED)) + 1)
    lasts = np.append(firsts[1:], len(xs)) - 1
    gains = SEED * (lasts - firsts + 1) - 2 * _GAP * (xs[lasts] - xs[firsts])
    if len(firsts) == 1:
        return [np.array([0, len(xs) - 1])] if len(xs) > 1 else []
    known = np.unique(ys[lasts])
    reached, open_to = (np.searchsorted(known, ys[lasts]) + 1).tolist(), np.searchsorted(known, ys[firsts]).tolist()
    begin, end = (_GAP * (xs + ys)[firsts]).tolist(), (_GAP * (xs + ys)[lasts]).tolist()
    tree, score, before = Fenwick(len(known)), gains.tolist(), [-1] * len(firsts)
    for i in range(len(firsts)):
        best, j = tree.up_to(open_to[i])
        if j >= 0 and best > begin[i]:
            score[i], before[i] = score[i] + best - begin[i], j
        tree.add(reached[i], (score[i] + end[i], i))
    used, found, alone = [False] * len(firsts), [], []
    for i in np.argsort(-np.array(score), kind="stable").tolist():
        chain = []
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append(i)
            i = before[i]
        if len(chain) > 1 or chain and firsts[chain[0]] < lasts[chain[0]]:
            found.append(np.unique([firsts[chain], lasts[chain]]))
        elif chain:
            alone.append(int(firsts[chain[0]]))
    ranks = np.unique(ys, return_inverse=True)[1]
    repeats, last = np.bincount(ranks)[ranks] > 1, (-1, 0)
    for i in sorted(alone, key=lambda i: (ranks[i], xs[i])):
        if repeats[i] and (ranks[i] != last[0] or xs[i] - last[1] >= _STEP):
            found.append(np.array([i]))
            last = ranks[i], xs[i]
    return found


def alike(same: np.ndarray, min_words: int, min_identity: float) -> list[tuple[int, int]]:
    """Separate ranges of at least ``min_words`` of which at least ``min_identity`` is true.

    Each range begins and ends with a true value. The range with the largest
    surplus over ``min_identity`` comes first, then those in what is left on
    both of its sides, until none is left.
    """
    surplus = np.append(0.0, np.cumsum(same - min_identity))
    starts = np.append(np.where(same, surplus[:-1], np.inf), np.inf)
    ends = np.append(-np.inf, np.where(same, surplus[1:], -np.inf))
    found, left = [], [(0, len(same))]
    while left:
        low, high = left.pop()
        if high - low < max(min_words, 1):
            continue
        gains = ends[low + min_words : high + 1] - np.minimum.accumulate(starts[low : high + 1 - min_words])
        best = int(gains.argmax())
        if gains[best] > -1e-6:
            start, end = low + int(starts[low : low + best + 1].argmin()), low + best + min_words
            found.append((start, end))
            left += [(low, start), (end, high)]
    return sorted(found)


def align(
    a: np.ndarray, b: np.ndarray, xs: np.ndarray, ys: np.ndarray, min_words: int, min_identity: float
) -> list[tuple[int, int, int, float]]:
    """The passages around a chain: first word in ``a``, end, first word in ``b``, share of equal words.

    Each word of ``a`` is compared with ``b`` in step with the match before it
    and in step with the match after it, so insertions between matches cost
    only the words that they add. Where the texts differ for long between two
    matches, the passages on both sides stand alone.
    """
    place = np.arange(len(a))
    last = np.searchsorted(xs, place, "right") - 1
    same, partner = np.zeros(len(a), bool), np.zeros(len(a), "int64")
    for match in (last.clip(0), (last + 1).clip(max=len(xs) - 1)):
        other = place + (ys - xs)[match]
        equal = ~same & (other >= 0) & (other < len(b))
        equal[equal] = a[equal] == b[other[equal]]
        partner[equal] = other[equal]
        same |= equal
    return [(start, end, int(partner[start]), float(same[start:end].mean())) for start, end in alike(same, min_words, min_identity)]


def _some_texts(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, ...]]:
    """The seeds of about ``_LETTERS_AT_ONCE`` of text at a time: ids, text numbers, places, hashes."""
    for batch in batches:
        group = batch["text"].str.len().fillna(0).cumsum() // _LETTERS_AT_ONCE
        for _, part in batch.groupby(group, sort=False):
            text, place, seed = seeds(part["text"].tolist())
            yield part["id"].to_numpy()[text], text, place, seed


def _count_seeds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each seed of some texts once, with 2 if several of them hold it, else 1."""
    for _, text, _, seed in _some_texts(batches):
        order = np.argsort(seed, kind="stable")
        text, seed = text[order], seed[order]
        first = np.flatnonzero(np.diff(seed, prepend=seed[:1] - 1))
        last = np.append(first[1:], len(seed))[: len(first)] - 1
        yield pd.DataFrame({"seed": seed[first], "n": 1 + (text[first] != text[last]).astype("int64")})


def repeated_seeds(texts: DataFrame) -> np.ndarray:
    """A bit for each seed that several texts hold, found by the seed's last ``_FILTER_BITS`` bits.

    The size is fixed. Seeds that share a bit with a repeated one pass too, the
    more the larger the corpus, and are then sorted out by an exact join.
    """
    repeated = texts.mapInPandas(_count_seeds, "seed long, n long").groupBy("seed").agg(F.sum("n").alias("n")).filter("n > 1")
    word = F.shiftrightunsigned(F.col("seed").bitwiseAND((1 << _FILTER_BITS) - 1), 6).cast("int")
    bits = repeated.groupBy(word.alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(seed & 63 as int)))").alias("bits")).toArrow()
    found = np.zeros(1 << (_FILTER_BITS - 6), "int64")
    found[bits["word"].to_numpy()] = bits["bits"].to_numpy()
    return found


def unsettled(id_: int, places: np.ndarray, sources: np.ndarray, others: np.ndarray, min_words: int) -> list[tuple[int, int]]:
    """Ranges of words whose runs of ``min_words`` have to be looked up as a whole.

    ``places`` are a document's seeds that other documents hold too, with their
    first occurrences. A run with a seed of its own between them repeats
    nowhere. A run whose seeds all follow each other in one earlier document is
    found there by its chain, as are copies of a run whose seeds all occur here
    first. All other runs are asked for, in the copies and in the first holder.
    """
    found, steps = [], others - places
    blocks = np.flatnonzero(np.diff(places) > WINDOW) + 1
    for i, j in zip([0, *blocks.tolist()], [*blocks.tolist(), len(places)]):
        low, high = max(int(places[i]) - WINDOW + 1, 0), int(places[j - 1]) + SEED + WINDOW - min_words
        if high <= low:
            continue
        wanted = np.ones(high - low, bool)
        turns = np.flatnonzero((np.diff(sources[i:j]) != 0) | (np.diff(steps[i:j]) != 0)) + i + 1
        for first, end in zip([i, *turns.tolist()], [*turns.tolist(), j]):
            if sources[first] == id_:
                start = int(places[first - 1]) + 1 if first > i else low
                stop = int(places[end]) - min_words + SEED if end < j else high
            else:
                start, stop = int(places[first]), int(places[end - 1]) + SEED - min_words + 1
            if stop > start:
                wanted[max(start - low, 0) : max(stop - low, 0)] = False
        edges = np.diff(wanted, prepend=False, append=False).nonzero()[0] + low
        found += [(start, end + min_words - 1) for start, end in edges.reshape(-1, 2).tolist()]
    return found


def _chain_matches(batches: Iterator[pd.DataFrame], min_words: int) -> Iterator[pd.DataFrame]:
    """Chains of each document with its sources, and its unsettled ranges as rows without a source."""
    rows, columns = [], ["id", "source", "xs", "ys"]
    for match in runs(batches, ["id"]):
        id_, places, sources, others = (match[c] for c in ("id", "place", "source", "source_place"))
        rows += [(id_[0], None, [start, end], [start, end]) for start, end in unsettled(id_[0], places, sources, others, min_words)]
        order = np.argsort(sources, kind="stable")
        for own in np.split(order, np.flatnonzero(np.diff(sources[order])) + 1):
            if len(own) > 1 and sources[own[0]] != id_[0]:
                for chain in chains(places[own], others[own]):
                    rows.append((id_[0], sources[own[0]], places[own][chain], others[own][chain]))
        if len(rows) >= 1000:
            yield pd.DataFrame(rows, columns=columns).astype({"source": "Int64"})
            rows = []
    yield pd.DataFrame(rows, columns=columns).astype({"source": "Int64"})


def _joined(parts: Iterator[dict[str, np.ndarray]], size: int = 100_000) -> Iterator[pd.DataFrame]:
    """Columns of many small parts, handed on in tables of about ``size`` rows."""
    held, rows = [], 0
    for part in parts:
        held.append(part)
        rows += len(part["id"])
        if rows >= size:
            yield pd.DataFrame({c: np.concatenate([h[c] for h in held]) for c in part})
            held, rows = [], 0
    if held:
        yield pd.DataFrame({c: np.concatenate([h[c] for h in held]) for c in held[0]})


def _hash_runs(batches: Iterator[pd.DataFrame], min_words: int) -> Iterator[dict[str, np.ndarray]]:
    """Every run of ``min_words``; of equal ones in a range only so many that they cover the same words."""
    for batch in batches:
        for id_, start, words in zip(batch["id"], batch["start"], batch["words"]):
            if len(words) >= min_words:
                hashes = ngram_hashes(words.view("uint32").astype("uint64"), min_words).view("int64")
                order = np.argsort(hashes, kind="stable")
                ordered, steps = hashes[order], order // max(min_words // 2, 1)
                other = ordered[1:] != ordered[:-1]
                kept = np.sort(order[np.append(True, other | (steps[1:] != steps[:-1])) | np.append(other, True)])
                yield {"id": np.full(len(kept), id_), "place": (kept + start).astype("int32"), "seed": hashes[kept]}


def _join_runs(batches: Iterator[pd.DataFrame], min_words: int) -> Iterator[dict[str, np.ndarray]]:
    """One passage for runs that follow each other word by word in both documents."""
    for match in runs(batches, ["id", "source"]):
        xs, ys = match["place"], match["source_place"]
        firsts = np.append(0, np.flatnonzero((np.diff(xs) != 1) | (np.diff(ys) != 1)) + 1)
        lasts = np.append(firsts[1:], len(xs)) - 1
        yield {
            "id": match["id"][firsts], "source": match["source"][firsts], "start_word": xs[firsts],
            "end_word": xs[lasts] + min_words, "source_start": ys[firsts], "identity": np.ones(len(firsts)),
        }


def _first_matches(found: DataFrame, purpose: str) -> DataFrame:
    """Each seed that several documents hold, with its first occurrence, which may be itself."""
    first = (
        found.groupBy("seed").agg(F.min(F.struct("id", "place")).alias("f"), F.max("id").alias("last")).filter("f.id < last")
        .select("seed", F.col("f.id").alias("source"), F.col("f.place").alias("source_place"))
    )
    first = stored(first, purpose)  # apart from the join, so that Spark can split a hot seed's rows
    return found.join(first, "seed").select("id", "source", "place", "source_place")


def _cut_slices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Word hashes of the stretches asked for; a document's text comes before its requests."""
    document, words, rows = None, None, []
    for batch in batches:
        for id_, text, start, end in zip(batch["id"], batch["text"], batch["start"], batch["end"]):
            if end < 0:
                document, words = text, None
                continue
            if words is None:
                words = word_hashes(document)[0].astype("uint32").view("int32")
            rows.append((id_, start, end, words[start:end]))
            if len(rows) >= 1000:
                yield pd.DataFrame(rows, columns=["id", "start", "end", "words"])
                rows = []
    yield pd.DataFrame(rows, columns=["id", "start", "end", "words"])


def repeated_passages(
    documents: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = 50, min_identity: float = 0.8
) -> DataFrame:
    """One row per passage that an earlier document holds too.

    Columns: ``key``, ``source_id`` (the document with the smaller key),
    ``start_word``, ``end_word`` (words counted from 0, end excluded),
    ``source_start`` and ``identity``, the share of equal words. A passage has
    at least ``min_words`` words. Passages of one document may overlap when
    they repeat different sources. Every run of ``min_words`` that an earlier
    document holds word for word is part of a passage, if ``min_words`` is at
    least 18. Edited passages are found by runs of ``SEED`` unchanged words.

    Texts that are null or shorter than a seed have no passages. Keys are
    whole numbers and unique; rows with a null key are left out.
    """
    bound_batches()
    spark = documents.sparkSession
    chosen = documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).filter("id is not null")
    with intermediate_files(spark):
        return _find_passages(spark, chosen, min_words, min_identity).withColumnsRenamed({"id": key, "source": "source_id"})


def _find_passages(spark: SparkSession, chosen: DataFrame, min_words: int, min_identity: float) -> DataFrame:
    # Most seeds occur in one document only. They are left out before any place is stored or moved.
    repeated = spark.sparkContext.broadcast(repeated_seeds(chosen))

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = repeated.value
        for ids, _, places, found in _some_texts(batches):
            kept = known[(found & ((1 << _FILTER_BITS) - 1)) >> 6] >> (found & 63) & 1 == 1
            yield pd.DataFrame({"id": ids[kept], "place": places[kept].astype("int32"), "seed": found[kept]})

    # Stretches start and end at multiples of the margin, so that many chains ask for the same.
    low = lambda places: F.greatest(F.floor(F.element_at(places, 1) / _MARGIN) - 1, F.lit(0)) * _MARGIN
    high = lambda places: (F.ceil((F.element_at(places, -1) + SEED) / _MARGIN) + 1) * _MARGIN
    with intermediate_files(spark):
        found = stored(chosen.mapInPandas(find, "id long, place int, seed long"), "seeds")
        chained = (
            _first_matches(found, "first-seeds").repartition("id").sortWithinPartitions("id", "place")
            .mapInPandas(lambda batches: _chain_matches(batches, min_words), "id long, source long, xs array<int>, ys array<int>")
        )
        found = stored(chained.withColumns({
            "x_low": low("xs").cast("int"), "x_high": high("xs").cast("int"), "y_low": low("ys").cast("int"), "y_high": high("ys").cast("int"),
        }), "chains", keep=True)
    chained = found.filter("source is not null")
    whole = found.filter("source is null").select("id", F.col("xs")[0].alias("start"), F.col("xs")[1].alias("end"))
    asked = chained.select("id", F.col("x_low").alias("start"), F.col("x_high").alias("end")).union(
        chained.select("source", "y_low", "y_high")).union(whole).distinct()
    needed = chosen.join(asked.select("id").distinct(), "id", "left_semi")
    slices = stored(
        needed.select("id", "text", F.lit(-1).alias("start"), F.lit(-1).alias("end"))
        .union(asked.select("id", F.lit(None).cast("string"), "start", "end"))
        .repartition("id").sortWithinPartitions("id", "end")
        .mapInPandas(_cut_slices, "id long, start int, end int, words array<int>"), "slices")

    @F.pandas_udf("array<struct<start_word: int, end_word: int, source_start: int, identity: double>>")
    def aligned(a: pd.Series, b: pd.Series, xs: pd.Series, ys: pd.Series, x_low: pd.Series, y_low: pd.Series) -> pd.Series:
        return pd.Series([
            [{"start_word": start + x0, "end_word": end + x0, "source_start": other + y0, "identity": identity}
             for start, end, other, identity in align(words, others, x - x0, y - y0, min_words, min_identity)]
            for words, others, x, y, x0, y0 in zip(a, b, xs, ys, x_low, y_low)
        ], dtype="object")

    own = slices.toDF("id", "x_low", "x_high", "a")
    other = slices.toDF("source", "y_low", "y_high", "b")
    both = chained.join(own, ["id", "x_low", "x_high"]).join(other, ["source", "y_low", "y_high"])
    passages = stored(both.select("id", "source", F.inline(aligned("a", "b", "xs", "ys", "x_low", "y_low"))).distinct(), "passages")

    hashed = whole.join(slices, ["id", "start", "end"]).mapInPandas(lambda b: _joined(_hash_runs(b, min_words)), "id long, place int, seed long")
    exact = (
        _first_matches(stored(hashed, "runs"), "first-runs").filter("id > source")
        .repartition("id", "source").sortWithinPartitions("id", "source", "place")
        .mapInPandas(lambda batches: _joined(_join_runs(batches, min_words)), passages.schema)
    )
    known = passages.select(F.col("id").alias("known_id"), F.col("start_word").alias("low"), F.col("end_word").alias("high"))
    missed = exact.join(known, F.expr("id = known_id and start_word >= low and end_word <= high"), "left_anti")
    return stored(passages.union(missed), "repeated-passages", keep=True)


def without_words(text: Column, spans: Column) -> Column:
    """The text less the words in ``spans``, an array of structs of start and end.

    The white space after each removed word goes with it. A null text stays
    null, and null spans leave the text as it is.
    """

    @F.pandas_udf("string")
    def cut(texts: pd.Series, found: pd.Series) -> pd.Series:
        results = []
        for content, ranges in zip(texts, found):
            if content is not None and ranges is not None and len(ranges):
                data = content.encode("utf-8", "replace")
                starts = np.append(word_hashes(content)[1], len(data))
                kept, parts = 0, []
                for start, end in sorted((r["start_word"], r["end_word"]) for r in ranges):
                    parts.append(data[kept : max(starts[start], kept)])
                    kept = max(kept, starts[min(end, len(starts) - 1)])
                content = b"".join([*parts, data[kept:]]).decode("utf-8")
            results.append(content)
        return pd.Series(results, dtype="object")

    return cut(text, spans)
