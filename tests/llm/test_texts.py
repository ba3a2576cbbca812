"""Tokens, licences, languages, toxicity and fingerprints on small corpora."""

from __future__ import annotations

import os
import re
import sys

import pytest
from pyspark.sql import functions as F

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

from corpora import documents, odd_texts, prose

from tapeaudit.llm.byte_pairs import decoder, encode_texts, read_ranks
from tapeaudit.llm.fingerprints import changed_paragraphs, fingerprint, likeness
from tapeaudit.llm.language_id import identifier, learn_languages
from tapeaudit.llm.license_scan import scan_licenses
from tapeaudit.llm.toxicity import ToxicityModel, learn_toxicity, top_passages, toxicity_scorer

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def test_token_ids_equal_the_public_encoder_and_decode_to_the_text(spark):
    tiktoken = pytest.importorskip("tiktoken")
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    public = tiktoken.Encoding("public", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    texts = [*odd_texts(), "it's we'll 'tis ''s 're't", "  a\n\n b \t c  ", "x" * 5000, "'", "<|endoftext|> 12ab٣", " y　 'd"]
    decode = decoder(spark, ranks)
    rows = encode_texts(documents(spark, texts), ranks).select("*", decode(F.col("ids")).alias("decoded")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.ids == public.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()
        assert [*row.ends][-1:] == ([len(text.encode())] if text else [])


def test_license_phrases_and_suppression(spark):
    texts = [
        None, "", "CC-BY and cc by", "Licensed under the GNU Lesser General Public License, version 2.1.",
        "SPDX-License-Identifier: Apache-2.0", "accby ccby cc\nby", "All rights reserved. é all rights-reserved",
    ]
    phrases = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
    rows = {row.doc_id: row for row in scan_licenses(documents(spark, texts), phrases).collect()}
    places = {k: [(x.label, x.start) for x in row.phrases] for k, row in rows.items()}
    assert places == {
        0: [], 1: [], 2: [("cc-by", 0), ("cc-by", 3)], 3: [("gpl", 5)], 4: [], 5: [("cc-by", 2)], 6: [("reserved", 0), ("reserved", 4)],
    }
    assert [x.label for x in rows[3].licenses] == ["lgpl-2.1"]
    assert {x.label for x in rows[4].licenses} == {"apache-2.0"}
    assert [rows[k].n_words for k in range(7)] == [0, 0, 5, 11, 6, 4, 7]


def test_short_forms_of_licenses(spark):
    expected = {
        "Licensed under CC BY-NC 4.0.": ["cc-by-nc"], "CC BY-SA": ["cc-by-sa"], "cc-by-nc-nd 3.0": ["cc-by-nc-nd"], "(CC BY 4.0)": ["cc-by-4.0"],
        "It is GPLv3 code": ["gpl-3.0"], "GNU GPL": ["gpl"], "under LGPL-2.1": ["lgpl-2.1"], "GNU General Public License": ["gpl"],
        "Apache 2.0": ["apache-2.0"], "Apache 2.4 server": [], "plain BSD license": ["bsd"], "BSD 3-Clause License": ["bsd-3-clause"],
        "Released under MIT.": ["mit"], "He went to MIT": [], "EPL: 1-0": [], "available under the EPL 2.0": ["epl-2.0"],
    }
    rows = scan_licenses(documents(spark, [*expected]), {}).collect()
    assert [[x.label for x in row.licenses] for row in sorted(rows)] == [*expected.values()]


def test_languages_are_told_apart_on_texts_not_learned(spark):
    """The two languages are made up: one uses the letters a to m, the other n to z and é."""
    first, second = str.maketrans("0123456789w", "abcdefghijk"), str.maketrans("0123456789w", "nopqrstuvéz")
    learned = [(i, prose(i, 80).translate(t), lang) for i, (t, lang) in enumerate([(first, "aa"), (second, "bb")] * 5)]
    learned += [(90, None, "aa"), (91, "text", None)]
    model = learn_languages(spark.createDataFrame(learned, "doc_id long, text string, lang string"))
    texts = [prose(70, 30).translate(first), prose(71, 900).translate(second).upper(), None, "", "12 34 !", prose(72, 30).translate(second)]
    found = documents(spark, texts).select("doc_id", identifier(spark, model)(F.col("text")).alias("found")).collect()
    assert [row.found.lang for row in sorted(found)] == ["aa", "bb", "und", "und", "und", "bb"]
    assert all(0 <= row.found.score <= 1 for row in found)


def test_phrases_equal_a_plain_cross_parse():
    import random

    from tapeaudit.llm.language_id import _automaton, phrases, symbols, with_table

    def plain(text: str, known: str) -> int:
        count = place = 0
        while place < len(text):
            size = 1
            while place + size < len(text) and text[place : place + size + 1] in known:
                size += 1
            place, count = place + size, count + 1
        return count

    rng = random.Random(1)
    for stretch in (1, 3, 16, 256):
        letters = "abcd"[: rng.randrange(2, 5)]
        known = "".join(rng.choices(letters, k=rng.randrange(1, 400)))
        texts = ["".join(rng.choices(letters + "x", k=rng.randrange(300))) for _ in range(9)] + ["", known, known * 3, known[5:] + known]
        language = _automaton(symbols([known])[0])
        for same in (language, with_table(language)):
            assert phrases(*symbols(texts), same, stretch).tolist() == [plain(text, known) for text in texts]


def test_languages_with_thousands_of_letters_are_told_apart(spark):
    """The languages are made up of Chinese characters and Korean syllables, 3000 of each; two share their letters but not their words."""
    import random

    rng = random.Random(2)
    words = {"zh": ["".join(chr(0x4E00 + rng.randrange(3000)) for _ in range(2)) for _ in range(900)], "ko": ["".join(chr(0xAC00 + rng.randrange(3000)) for _ in range(3)) for _ in range(900)]}
    words["zx"] = [word[::-1] for word in words["zh"]]
    learned = [(i, " ".join(rng.choices(words[lang], k=200)), lang) for lang in words for i in range(30)]
    learned += [(99, " ".join(rng.choices(words["ko"], k=60_000)), "zh")]
    model = learn_languages(spark.createDataFrame(learned, "doc_id long, text string, lang string"))
    assert all(automaton.characters <= 30_100 and len(automaton.steps) <= 24 * automaton.characters for automaton in model.automata.values())
    expected = [*words] * 5
    found = documents(spark, [" ".join(rng.choices(words[lang], k=40)) for lang in expected]).select("doc_id", identifier(spark, model)(F.col("text")).alias("found"))
    assert [row.found.lang for row in sorted(found.collect())] == expected


def test_top_passages_equal_a_recursive_search():
    import numpy as np

    def search(scores, start):
        sums = [(sum(scores[a:b]), a - b, -a) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
        if not sums or max(sums)[0] <= 0:
            return []
        best = max(x[0] for x in sums)
        size, a = max((x[1], x[2]) for x in sums if x[0] == best)
        a, b = -a, -a - size
        return search(scores[:a], start) + [(start + a, start + b, best)] + search(scores[b:], start + b)

    rng = np.random.default_rng(5)
    for _ in range(200):
        scores = rng.integers(-600, 500, rng.integers(0, 14)) / 64
        assert top_passages(scores) == search([*scores], 0)


def test_toxicity_is_learned_from_labels(spark):
    """The insults are made up for the test."""
    texts = [prose(i, 60) + (" you zork and blarg" if i % 4 == 0 else "") for i in range(400)]
    docs = documents(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(401, None)], "doc_id long, toxic int")
    score = toxicity_scorer(spark, learn_toxicity(docs, labels))
    rows = {row.doc_id: row.found for row in docs.select("doc_id", score(F.col("text")).alias("found")).collect()}
    assert all((rows[i].score >= 0.3) == (i % 4 == 0) for i in range(300, 400))
    assert rows[400].score < 0.3 and rows[401].score < 0.3
    assert [(p.start, p.end) for p in rows[300].passages] == [(60, 64)] or rows[300].passages[0].end == 64


def test_toxic_passages_made_of_earlier_words_are_found(spark):
    """The insults are made up for the test."""
    insults = {b"zork": 6.0, b"blarg": 6.0, b"fnord": 6.0}
    score = toxicity_scorer(spark, ToxicityModel(insults, -3.0, 1.0))
    once, clean = "zork blarg fnord", prose(7, 300)
    texts = [f"{once} {clean} {clean}", f"{once} {clean} {once} {clean}", f"{once} {once} {clean} {clean}"]
    rows = [row.found for row in sorted(documents(spark, texts).select("doc_id", score(F.col("text")).alias("found")).collect())]
    assert [[(p.start, p.end) for p in row.passages] for row in rows] == [[(0, 3)], [(0, 3), (303, 306)], [(0, 6)]]
    assert rows[0].evidence < rows[1].evidence < rows[2].evidence < 2 * rows[0].evidence


def test_fingerprints_test_equality_and_locate_edits(spark):
    text = "First one. Second one.\nA paragraph! With more?\n\nNew section.\nLast line"
    pairs = [(text, text), (text, text.replace("more", "less")), (text, ""), (None, ""), ("a\nb", "a b"), ("x" * 500, "x" * 499)]
    marks = spark.createDataFrame(pairs, "a string, b string").select(fingerprint(F.col("a")).alias("a"), fingerprint(F.col("b")).alias("b"))
    rows = marks.select("a", "b", likeness(F.col("a"), F.col("b")).alias("near"), changed_paragraphs(F.col("a"), F.col("b")).alias("at")).collect()
    assert [row.a == row.b for row in rows] == [True, False, False, True, False, False]
    assert rows[0].near == 1 and 0.5 < rows[1].near < 1 and rows[2].near == 0
    assert rows[0]["at"] == [] and rows[1]["at"] == [1]


def test_blank_lines_are_nothing_in_common(spark):
    pairs = [("a\n", ""), ("One.\n", "Two.\n"), ("\n", ""), ("One.\n\nTwo.", "One.\nThree.\n"), ("x\n", "x")]
    marks = spark.createDataFrame(pairs, "a string, b string").select(likeness(fingerprint(F.col("a")), fingerprint(F.col("b"))).alias("near"))
    assert [row.near for row in marks.collect()] == [0, 0, 0, 0.5, 1]


def test_words_have_the_same_bounds_in_sql_and_python(spark):
    from tapeaudit.llm.source_mix import word_count

    texts = [None, *odd_texts(), "a\x0bb\x0cc\x1cd e"]
    rows = documents(spark, texts).select("doc_id", word_count(F.col("text")).alias("n")).collect()
    assert all(row.n == len(re.findall(r"[^\x20\x09-\x0D]+", texts[row.doc_id] or "")) for row in rows)
