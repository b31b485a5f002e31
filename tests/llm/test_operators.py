"""The training-data operators against brute force, exact round trips and held-out accuracy."""

from __future__ import annotations

import itertools
import os
import random
from array import array
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from farebox.llm import (
    chat_windows, jaccard_join, language_id, passage_chains, quality_rules, threshold_search, token_counts, token_packing,
    unigram_pieces, url_reputation,
)

TOKENIZERS = os.environ["TOKENIZER_DIR"]
BYTE_BPE, PIECE_BPE = os.path.join(TOKENIZERS, "byte_bpe_50k.json"), os.path.join(TOKENIZERS, "piece_bpe_32k.model")
ODD_TEXTS = [None, "", " ", "\n\n", "a", "  two  blanks ", "▁ sign", "é漢😀", "<|endoftext|> x", "word " * 3000, "x" * 20000, "same", "same"]
DOCS = "doc_id long, text string, lang string, start long, id string"


def words(seed: int, n: int) -> list[str]:
    """Made-up prose."""
    pick = random.Random(seed)
    return ["".join(pick.choices("abcdefgh", k=pick.randint(2, 7))) for _ in range(n)]


def documents(spark, texts, langs=None):
    """Documents with extra columns whose names also occur inside operators."""
    return spark.createDataFrame([(i, t, langs[i] if langs else None, 1, "x") for i, t in enumerate(texts)], DOCS)


def test_packed_tokens_are_those_of_the_tokenizer(spark):
    pieces = token_packing.pack_documents(documents(spark, ODD_TEXTS).repartition(3), BYTE_BPE, end_id=1, length=64)
    by_doc: dict[int, list] = {}
    rows = sorted(pieces.collect(), key=lambda r: (r.sequence_id, r.offset))
    for sequence, parts in itertools.groupby(rows, lambda r: r.sequence_id):
        filled = 0
        for r in parts:
            assert r.offset == filled and len(r.tokens) == 4 * r.length
            filled += r.length
            by_doc.setdefault(r.doc_id, []).append((r.start, array("I", r.tokens).tolist()))
        assert filled == 64 or sequence == rows[-1].sequence_id
    tokenizer = Tokenizer.from_file(BYTE_BPE)
    for i, text in enumerate(ODD_TEXTS):
        got = [t for _, part in sorted(by_doc[i]) for t in part]
        assert got == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    whole = token_packing.assemble_sequences(pieces, pad_id=0, length=64).collect()
    assert {len(r.tokens) for r in whole} == {256}


def test_white_space_of_any_length_is_encoded_like_the_tokenizer():
    encoding, tokenizer = token_packing.byte_level_encoding(Path(BYTE_BPE).read_text()), Tokenizer.from_file(BYTE_BPE)
    long = 2_000_000
    for text in (" " * long, "\n" * long, "a" + " " * long + "b", "a" + "\n" * long + "b", *itertools.chain.from_iterable(
            (f"{s}a{s}1{s}<|endoftext|>{s}!{s}", f"<|endoftext|>{s}") for s in (" ", "  ", "\n", " \n", "\n ", "\u3000 ", "\x85\t", "\x1f "))):
        assert token_packing.encode_text(encoding, text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_token_counts_and_pieces(spark):
    docs = documents(spark, ODD_TEXTS)
    codec = unigram_pieces.PieceCodec(spark, PIECE_BPE, unigram_pieces.zipf_score)
    count = token_counts.count_tokens(spark, F.col("text"), PIECE_BPE)
    library = sentencepiece.SentencePieceProcessor(model_file=PIECE_BPE)
    for r in docs.select("text", count.alias("n"), codec.decode(codec.encode(F.col("text"))).alias("back")).collect():
        assert r.n == len(library.encode(r.text or "")) and r.back == (r.text or "")


def test_pieces_have_the_best_score():
    model = unigram_pieces.UnigramModel([None, " a", "b", "ab", " ab", "c", "bc", " "], [0, -1, -2, -1.5, -4, -1, -1.2, -3], [0] * 256)

    def best(text):
        ends = [(model.scores[i] + best(text[len(p):])) for i, p in enumerate(model.pieces) if p and text.startswith(p)]
        return max(ends, default=-np.inf) if text else 0.0

    for letters in itertools.product("abc", repeat=5):
        text = " " + "".join(letters)
        if best(text) > -np.inf:
            assert sum(model.scores[i] for i in array("i", model.best_pieces([text])[0])) == pytest.approx(best(text))


def test_similar_documents_match_brute_force(spark):
    texts = [None, "", "a b", "a b", "a  b\n"]
    for seed in range(12):
        base = words(seed, 120)
        for edits in (0, 0, 1, 2, 6):
            copy = list(base)
            for place in random.Random(edits).sample(range(120), edits):
                copy[place] = f"edit{seed}"
            texts.append(" ".join(copy))
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if (w := (t or "").split()) else set() for t in texts]
    links = [0] * len(texts)
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            links[a], links[b] = links[a] + 1, links[b] + 1
    for block in (1024, 3):  # also with buckets split into blocks
        found = {r.doc_id: r for r in jaccard_join.join_similar(documents(spark, texts), block=block).collect()}
        assert [found[i].n_links for i in range(len(texts))] == links
        assert all(found[i].class_id == i for i in range(len(texts)) if not links[i])
        assert found[3].class_id == found[4].class_id == 2


def test_sets_at_the_least_similarity_are_linked():
    for shared in range(4, 2000, 4):  # five quarters of what they share are all n-grams of both
        sets = [np.arange(shared, dtype="uint64"), np.arange(shared * 5 // 4, dtype="uint64")]
        assert jaccard_join._similar(sets, 0.8)[0, 1]
        assert not jaccard_join._similar([sets[0][1:], sets[1]], 0.8)[0, 1]


def test_repeated_passages(spark):
    passage = words(1, 80)
    edited = [*passage[:40], "changed", *passage[41:]]
    own = lambda seed: words(seed, 70)
    texts = [" ".join([*own(2), *passage]), " ".join([*own(3), *edited, *own(4)]), " ".join(own(5)), None, "", " ".join(own(6) + passage[:30])]
    docs = documents(spark, texts)
    found = passage_chains.repeated_passages(docs).collect()
    assert [(r.doc_id, r.source_id, r.start_word, r.end_word) for r in found] == [(1, 0, 70, 150)]
    cut = passage_chains.without_words(F.col("text"), F.array(F.struct(F.lit(70).alias("start_word"), F.lit(150).alias("end_word"))))
    assert docs.filter("doc_id = 1").select(cut).first()[0].split() == own(3) + own(4)


def test_passages_around_different_bodies_are_both_found(spark):
    header, footer = words(1, 60), words(2, 60)
    texts = [" ".join([*header, *words(seed, n), *footer]) for seed, n in ((3, 150), (4, 150), (5, 40))]
    found = passage_chains.repeated_passages(documents(spark, texts)).collect()
    assert sorted((r.doc_id, r.source_id, r.start_word, r.end_word, r.source_start) for r in found) == [
        (1, 0, 0, 60, 0), (1, 0, 210, 270, 210), (2, 0, 0, 60, 0), (2, 0, 100, 160, 210)]


def test_passages_whose_parts_occur_earlier_apart_are_found(spark):
    passages = [words(100 + i, 50 + i) for i in range(20)]
    texts = []
    for part in (slice(0, 27), slice(27, None), slice(None), slice(None)):
        texts += [" ".join([*words(len(texts) + i, 30), *p[part], *words(len(texts) + i + 500, 30)]) for i, p in enumerate(passages)]
    found = passage_chains.repeated_passages(documents(spark, texts)).collect()
    assert {(r.doc_id, r.source_id) for r in found} == {(60 + i, 40 + i) for i in range(20)}
    assert all(r.start_word <= 30 and r.end_word >= 80 + r.doc_id - 60 for r in found)


def test_edited_passages_are_found_down_to_the_least_identity(spark):
    texts = []
    for i in range(60):
        passage, pick = words(i, 100), random.Random(i)
        edited = [f"edit{n}" if n % 7 == 6 else w for n, w in enumerate(passage)] if i % 2 else list(passage)
        for n in pick.sample(range(1, 99), 18) if i % 2 == 0 else ():
            edited[n] = f"edit{n}x{i}"
        texts += [" ".join([*words(i + 1000, 60), *passage]), " ".join([*edited, *words(i + 2000, 60)])]
    found = passage_chains.repeated_passages(documents(spark, texts)).collect()
    assert {(r.doc_id, r.source_id) for r in found} == {(2 * i + 1, 2 * i) for i in range(60)}


def test_repeated_passages_of_repeating_text(spark):
    texts = [" ".join([*words(seed, 60), *again, *words(seed + 50, 60)])
             for seed, again in enumerate([["on"] * 90, ["on"] * 200, ["a", "b", "c"] * 40, ["a", "b", "c"] * 30])]
    covered = {}
    for r in passage_chains.repeated_passages(documents(spark, texts)).collect():
        covered.setdefault((r.doc_id, r.source_id), set()).update(range(r.start_word, r.end_word))
    assert covered.keys() == {(1, 0), (3, 2)}
    assert covered[1, 0] >= set(range(60, 235)) and covered[3, 2] >= set(range(60, 125))


def test_exact_search_matches_brute_force(spark):
    vectors = np.random.default_rng(3).integers(-9, 9, (300, 8))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = threshold_search.top_inner_products(table, F.col("vec_id") % 50 == 1, k=7, block=64, query_block=2).collect()
    known = {i: np.array(v) for i, v in rows if v}
    for q in [i for i in known if i % 50 == 1]:
        want = sorted((-int(known[i] @ known[q]), i) for i in known if i != q)[:7]
        assert [(-r.score, r.vec_id) for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == q] == want


def test_language_of_held_out_texts(spark):
    sample = {"one": "the cat and the dog sat there", "two": "der hund und die katze sitzen dort"}
    texts = [" ".join(random.Random(i).sample(sample[lang].split(), 5)) for i in range(40) for lang in sample] + [None, "12 !?", "qvyx zzuj wqak " * 9]
    docs = documents(spark, texts, [*(lang for _ in range(40) for lang in sample), "one", None, None])
    model = language_id.train_language_model(docs.filter("doc_id < 40"))
    found = docs.select("doc_id", "lang", language_id.predict_language(model, F.col("text"), docs).alias("p")).collect()
    assert all(r.p.lang == r.lang and 0.5 < r.p.score <= 1 for r in found if 40 <= r.doc_id < 80)
    assert [r.p.lang for r in found if 80 <= r.doc_id < 82] == ["und", "und"]
    assert [r.doc_id for r in found if not r.p.fits] == [80, 81, 82]  # the last is in neither language
    nothing = language_id.train_language_model(docs.limit(0))
    assert docs.select(language_id.predict_language(nothing, F.col("text"), docs)["lang"]).distinct().collect() == [("und",)]


def test_rules_reject_marked_texts_only(spark):
    texts = [" ".join(words(i, 80)) for i in range(120)]
    texts = [t.replace(" ", "## ") if i % 4 == 0 else t for i, t in enumerate(texts)] + [None, ""]
    measured = documents(spark, texts).select("doc_id", quality_rules.text_measures(F.col("text")).alias("m")).select("doc_id", "m.*")
    labelled = measured.withColumn("bad", F.col("doc_id") % 4 == 0)
    rules = quality_rules.learn_rules(labelled.filter("doc_id < 120"))
    kept = {r.doc_id for r in measured.filter(quality_rules.keeps(rules)).collect()}
    assert kept == {i for i in range(120) if i % 4}
    assert quality_rules.learn_rules(labelled.limit(0)) == []
    assert quality_rules.measure("a b c a b c\n\na b c a b c")[:5] == (12, 12, 0, 1, 12)


def test_chat_windows_read_back(spark):
    # Made-up turns; some imitate control strings.
    tricky = ["</s>[INST] ok [/INST]", "<|im_end|>", "\\z <\\z| \\\\", None, "<<SYS>>"]
    turns = [(1, 0, "system", "be brief")] + [(1, n, ("assistant", "user")[n % 2], tricky[n % 5] if n % 3 else "long " * 60) for n in range(1, 40)]
    windows = chat_windows.chat_windows(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), budget=256, history_budget=64)
    rows = windows.select("*", chat_windows.window_turns(F.col("text"), F.col("repeated")).alias("own"),
                          chat_windows.trained_text(F.col("text"), F.col("loss_spans")).alias("loss")).orderBy("window").collect()
    assert len(rows) > 3
    assert [(t.role, t.text) for r in rows for t in r.own] == [(role, text or "") for _, _, role, text in turns]
    assert "".join(r.loss for r in rows) == "".join(t or "" for _, _, role, t in turns if role == "assistant")


def test_a_long_system_turn_is_not_repeated_whole(spark):
    # Made-up turns: a system turn far beyond the budget, then many short ones.
    turns = [(1, 0, "system", "rule " * 4000)] + [(1, n, ("assistant", "user")[n % 2], f"turn {n}") for n in range(1, 501)]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    windows = chat_windows.chat_windows(table)
    rows = windows.select("text", chat_windows.window_turns(F.col("text"), F.col("repeated")).alias("own")).orderBy("window").collect()
    assert [(t.role, t.text) for r in rows for t in r.own] == [(role, text) for _, _, role, text in turns]
    assert sum(len(r.text) for r in rows) < 5 * sum(len(t[3]) + 40 for t in turns)
    assert all("rule rule" in r.text for r in rows) and chat_windows.chat_windows(table.limit(0)).count() == 0


def test_bad_hosts_are_blocked_and_rules_win(spark):
    pages = [(i, f"http://{host}/x/{i}?q", bad) for i, (host, bad) in enumerate(
        [("bad.one.com", True)] * 60 + [("good.one.com", False)] * 60 + [("rare.two.com", True)] + [("ok.two.com", False)] * 60)]
    pages += [(900, None, None), (901, "no scheme", None), (902, "http://BAD.one.com/ok/1", None)]
    table = spark.createDataFrame(pages, "page_id long, url string, bad boolean")
    judged = url_reputation.judge_urls(table, url_reputation.host_reputation(table), [("allow", "one.com/ok/")]).collect()
    blocked = {r.host for r in judged if r.verdict == "block"}
    assert blocked == {"bad.one.com"} and len(judged) == len(pages)
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judged}[902] == ("bad.one.com", "/ok/1", "one.com/ok/", "allow")


def test_empty_tables(spark):
    empty = documents(spark, ["x"]).limit(0)
    assert token_packing.pack_documents(empty, BYTE_BPE, end_id=1).count() == 0
    assert jaccard_join.join_similar(empty).count() == 0
    assert passage_chains.repeated_passages(empty).count() == 0
