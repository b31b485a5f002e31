"""Spelling groups against all edits of every word."""

from __future__ import annotations

import random

from farebox.llm.spelling_variants import count_words, spelling_forms

LETTERS = "abcdefghijklmnopqrstuvwxyz" + "".join(map(chr, range(0xC0, 0x100)))


def near(word: str, known: dict[str, int]) -> set[str]:
    """The known words one edit away, by making every edit."""
    edits = {word[:i] + word[i + 1 :] for i in range(len(word))}
    for i in range(len(word) + 1):
        for letter in LETTERS:
            edits |= {word[:i] + letter + word[i:], word[:i] + letter + word[i + 1 :]}
    return {e for e in edits if e in known and e != word}


def all_forms(known: dict[str, int], ratio: int = 2) -> dict[str, tuple]:
    """Form, root, n, n_near and form_n of each word."""
    around = {w: near(w, known) for w in known}
    form = {w: min(around[w], key=lambda v: (-known[v], v), default=None) for w in known}
    form = {w: f if f and known[f] >= ratio * known[w] else None for w, f in form.items()}
    result = {}
    for w in known:
        root = w
        while form[root]:
            root = form[root]
        result[w] = form[w], root, known[w], len(around[w]), known.get(form[w])
    return result


def test_forms_are_those_of_all_edits(spark):
    pick, known = random.Random(4), {}
    for _ in range(150):  # made-up words with variants of variants
        word = "".join(pick.choices("aeinrst" + "éß", k=pick.randint(3, 12)))
        for step in range(6):
            known[word] = pick.choice([3, 5, 10, 20, 50]) * (1 + step)
            place = pick.randrange(len(word))
            word = word[:place] + pick.choice(["", "e", "é", "tt", word[place]]) + word[place + pick.randint(0, 1) :] or "x"
    known |= {"q" * 20000: 9, "q" * 19999: 4}  # far longer than any word
    table = spark.createDataFrame([*((w, n, "x") for w, n in known.items()), (None, 7, "x")], "word string, n long, code string")
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_forms(table).collect()}
    long = found.pop("q" * 20000), found.pop("q" * 19999)
    assert long == ((None, "q" * 20000, 9, 1, None), ("q" * 20000, "q" * 20000, 4, 1, 9))
    assert found == all_forms({w: n for w, n in known.items() if len(w) < 1000})
    assert any(f and r != f for f, r, *_ in found.values())


def test_words_are_counted_over_all_texts(spark):
    texts = ["Thing thing, THING", "thing", "Élan élan élan", "a b", None, "", "thing thing"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int").repartition(3)
    assert {tuple(r) for r in count_words(docs).collect()} == {("thing", 6)}
    assert {tuple(r) for r in count_words(docs, min_length=1, min_count=1).collect()} == {("thing", 6), ("Élan", 1), ("élan", 2), ("a", 1), ("b", 1)}
    assert spelling_forms(count_words(docs.limit(0))).count() == 0
