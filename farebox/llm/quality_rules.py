"""Learn an ordered list of readable rules that reject low-quality texts.

Sequential covering, as in RIPPER: a rule grows by the threshold condition
with the best information gain on two thirds of the labelled rows, is pruned
on the other third, and is kept if it is precise enough. Rows that it covers
are set aside, and the next rule is learned from the rest. Each step is one
Spark aggregation over all labelled rows; only counts by feature and
threshold reach the driver.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.batches import bound_batches
from farebox.session import stored

SYMBOLS = "#*$%&|<>"

#: What is measured on a text, each a whole number.
MEASURES = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_exclamations",
)

#: What rules test, from the measures.
FEATURES = {
    "words": "n_words",
    "word_length": "word_chars / n_words",
    "symbols_per_char": "n_symbols / word_chars",
    "exclamations_per_word": "n_exclamations / n_words",
    "upper_share": "n_upper / word_chars",
    "dup_line_share": "n_dup_lines / n_lines",
    "repeat_share": "n_repeat_words / n_words",
}


def _repeated_words(words: list[bytes]) -> int:
    """Words in a 3-word window that occurs at least twice in the text."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    covered = reach = 0
    for i, window in enumerate(windows):
        if times[window] > 1:
            covered += i + 3 - max(i, reach)
            reach = i + 3
    return covered


def measure(text: str | None) -> tuple[int, ...]:
    """The :data:`MEASURES` of a text; words are parted by ASCII white space alone."""
    text = text or ""
    words = text.encode("utf-8", "replace").split()
    lines = Counter(line for line in text.split("\n") if line.strip(" \t\r\x0b\f"))
    return (
        len(words),
        len(text) - sum(map(text.count, " \t\n\r\x0b\f")),
        sum(map(text.count, SYMBOLS)),
        lines.total() - len(lines),
        _repeated_words(words),
        lines.total(),
        sum(map(str.isupper, text)),
        text.count("!"),
    )


def text_measures(text: Column) -> Column:
    """A struct of the :data:`MEASURES`; null and empty texts measure 0 throughout."""
    bound_batches()

    @F.pandas_udf(", ".join(f"{name} long" for name in MEASURES))
    def measures(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([measure(t) for t in texts], columns=list(MEASURES), dtype="int64")

    return measures(text)


@dataclass(frozen=True)
class Condition:
    """A threshold on one feature."""

    feature: str
    at_least: bool
    threshold: float

    def column(self) -> Column:
        value = feature_column(self.feature)
        return value >= self.threshold if self.at_least else value < self.threshold


def feature_column(name: str) -> Column:
    """A feature from the measure columns; 0 where it would divide by 0."""
    over, _, under = FEATURES[name].partition(" / ")
    return F.coalesce(F.try_divide(over, under), F.lit(0.0)) if under else F.col(over).cast("double")


def _all(conditions: Sequence[Condition]) -> Column:
    covered = F.lit(True)
    for condition in conditions:
        covered = covered & condition.column()
    return covered


def rejected_by(rules: Sequence[Sequence[Condition]]) -> Column:
    """The number of the first rule that covers a row, from 1; NULL if none does."""
    found = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        found = F.when(_all(rule), number).otherwise(found)
    return found


def _thresholds(labelled: DataFrame) -> dict[str, list[float]]:
    """Candidate thresholds: each feature's quantiles among bad and among good rows."""
    shares = [0.001, 0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99, 0.999]
    features = labelled.select("bad", *(feature_column(f).alias(f) for f in FEATURES))
    cuts: dict[str, set[float]] = {f: set() for f in FEATURES}
    for bad in (True, False):
        found = features.filter(F.col("bad") == bad).approxQuantile(list(FEATURES), shares, 0.0005)
        for feature, values in zip(FEATURES, found):
            cuts[feature] |= set(values)
    return {feature: sorted(values) for feature, values in cuts.items()}


def _best_condition(rows: DataFrame, cuts: dict[str, list[float]]) -> tuple[Condition | None, float]:
    """The condition with the highest FOIL gain on ``rows``, and its share of bad rows.

    ``rows`` holds each feature's place among its ``cuts``: how many of them it reaches.
    """
    places = F.array(*(F.struct(F.lit(f).alias("feature"), F.col(f"{f}_place").alias("place")) for f in FEATURES if cuts[f]))
    counts = (
        rows.select("bad", F.inline(places)).groupBy("feature", "place")
        .agg(F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good")).collect()
    )
    by_place = {(r["feature"], r["place"]): (r["bad"], r["good"]) for r in counts}
    information = lambda bad, good: math.log2((bad + 1) / (bad + good + 2))
    best, gain, share = None, 0.0, 0.0
    for feature, values in cuts.items():
        by_cut = [by_place.get((feature, i), (0, 0)) for i in range(len(values) + 1)]
        bads, goods = sum(b for b, _ in by_cut), sum(g for _, g in by_cut)
        below_bad = below_good = 0
        for i, cut in enumerate(values):
            below_bad, below_good = below_bad + by_cut[i][0], below_good + by_cut[i][1]
            for at_least, bad, good in ((True, bads - below_bad, goods - below_good), (False, below_bad, below_good)):
                found = bad * (information(bad, good) - information(bads, goods))
                if found > gain:
                    best, gain, share = Condition(feature, at_least, cut), found, bad / (bad + good)
    return best, share


def learn_rules(
    labelled: DataFrame,
    bad: str = "bad",
    key: str = "doc_id",
    min_precision: float = 0.95,
    min_covered: int = 5,
    max_rules: int = 12,
    max_conditions: int = 4,
) -> list[list[Condition]]:
    """Rules that cover bad rows, in the order to test them.

    ``labelled`` holds the :data:`MEASURES` and a boolean ``bad``; null labels
    take no part. A rule stays if at least ``min_precision`` of the rows that
    it covers and earlier rules don't are bad, on the growing and on the
    pruning part; the feature that opened a rule which fails this is not used
    again. Without bad or good rows there are no rules.
    """
    known = labelled.select(
        F.col(bad).alias("bad"), (F.pmod(F.xxhash64(key), F.lit(3)) == 0).alias("prunes"), *MEASURES
    ).filter(F.col("bad").isNotNull())
    cuts, rules = _thresholds(known), []
    place = {f"{f}_place": F.lit(0) + sum((feature_column(f) >= cut).cast("int") for cut in cuts[f]) for f in FEATURES}
    known = stored(known.withColumns(place), "labelled")  # read again for every condition
    while len(rules) < max_rules and any(cuts.values()):
        left = known.filter(rejected_by(rules).isNull())
        rule: list[Condition] = []
        while len(rule) < max_conditions:
            condition, share = _best_condition(left.filter(~F.col("prunes") & _all(rule)), cuts)
            if condition is None:
                break
            rule.append(condition)
            if share == 1:
                break
        if not rule:
            break
        lengths = range(1, len(rule) + 1)
        covered = {(n, b, p): F.count_if(_all(rule[:n]) & (F.col("bad") == b) & (F.col("prunes") == p)) for n in lengths for b in (True, False) for p in (True, False)}
        row = left.agg(*covered.values()).first()
        counts = dict(zip(covered, row))
        precise = lambda n, p: counts[n, True, p] >= min_precision * (counts[n, True, p] + counts[n, False, p])
        worth = lambda n: (counts[n, True, True] - counts[n, False, True]) / max(counts[n, True, True] + counts[n, False, True], 1)
        good = [n for n in lengths if precise(n, True) and precise(n, False) and counts[n, True, True] + counts[n, True, False] >= min_covered]
        if not good:
            cuts[rule[0].feature] = []  # what it seemed to tell does not hold on the pruning part
            continue
        rules.append(rule[: max(good, key=lambda n: (worth(n), -n))])
    return rules


def base_failed(min_words: int = 50, max_repeat_percent: int = 50) -> Column:
    """Whether a text is too short or mostly repeats itself."""
    return (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))


def keeps(rules: Sequence[Sequence[Condition]]) -> Column:
    """Whether a row of measures passes the base limits and every rule."""
    return ~base_failed() & rejected_by(rules).isNull()
