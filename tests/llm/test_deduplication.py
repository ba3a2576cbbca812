"""Deduplication operators against plain versions on small corpora."""

from __future__ import annotations

import hashlib
import os
import sys
from collections import Counter, defaultdict

import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

from corpora import documents, odd_texts, prose

from tapeaudit.llm import corpus_counts
from tapeaudit.llm import similar_documents as similar
from tapeaudit.llm.exact_copies import drop_copies, mark_copies
from tapeaudit.llm.repeated_passages import remove_repeated_passages


@pytest.fixture()
def relayed(request, monkeypatch):
    """Tiny blocks and hash ranges, so that items pass through several relays, as in a large corpus."""
    if request.param:
        monkeypatch.setattr(corpus_counts, "BLOCK_BYTES", 20_000)
        monkeypatch.setattr(corpus_counts, "SLICE_ITEMS", 500)
        monkeypatch.setattr(corpus_counts, "STEP_BITS", 2)


@pytest.mark.parametrize("relayed", [False, True], indirect=True)
def test_every_window_found_elsewhere_is_removed(spark, relayed):
    texts = odd_texts()
    found = {row.doc_id: row for row in remove_repeated_passages(documents(spark, texts)).collect()}
    words = [(text or "").encode().split() for text in texts]
    counts = Counter(tuple(w[i : i + 35]) for w in words for i in range(len(w) - 34))
    for doc_id, w in enumerate(words):
        gone = {j for i in range(len(w) - 34) if counts[tuple(w[i : i + 35])] > 1 for j in range(i, i + 35)}
        row = found[doc_id]
        assert (row.n_words, row.n_removed) == (len(w), len(gone))
        assert row.kept_text.encode() == b" ".join(x for j, x in enumerate(w) if j not in gone)
        assert gone == {j for span in row.removed for j in range(span.start, span.end)}


def test_exact_copies_keep_the_largest_id(spark):
    texts = odd_texts()
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[(text or "").encode().lower()].append(doc_id)
    docs = documents(spark, texts)
    for counters in (3, 10_000):
        rows = {row.doc_id: row for row in mark_copies(docs, counters=counters).collect()}
        for text, ids in groups.items():
            for doc_id in ids:
                expected = (doc_id, max(ids), len(ids), doc_id == max(ids), hashlib.sha256(text).hexdigest())
                assert tuple(rows[doc_id])[:5] == expected
    assert sorted(row.doc_id for row in drop_copies(docs).collect()) == sorted(max(ids) for ids in groups.values())


def test_one_of_identical_rows_is_kept(spark):
    docs = documents(spark, ["same text"]).union(documents(spark, ["same text"]))
    assert sorted(row.kept for row in mark_copies(docs).collect()) == [False, True]
    assert drop_copies(docs).count() == 1


def test_a_block_never_sends_to_more_ranges_than_one_step_allows():
    for bits in range(33):
        steps, left = 0, bits
        while left:
            step = corpus_counts.first_bits(left)
            assert 0 < step <= corpus_counts.STEP_BITS
            steps, left = steps + 1, left - step
        assert steps == -(-bits // corpus_counts.STEP_BITS)


@pytest.mark.parametrize("frequent,relayed", [(10, False), (1, False), (10, True)], indirect=["relayed"])
def test_links_equal_those_of_all_pairs(spark, monkeypatch, frequent, relayed):
    """With ``frequent`` 1 all common shingles are indexed in pairs, and chunks hold few sets."""
    monkeypatch.setattr(similar, "FREQUENT", frequent)
    monkeypatch.setattr(similar, "CHUNK", 4 if frequent == 1 else 256)
    base = prose(9, 80).split()
    family = [" ".join(base[:k] + [f"new{k}"] * (k % 5) + base[k + k % 5 :]) for k in range(0, 75, 3)]
    texts = [*odd_texts(), *family]
    sets = []
    for text in texts:
        words = tuple((text or "").encode().lower().split())
        sets.append({words[i : i + 5] for i in range(max(1, len(words) - 4))} if words else set())
    linked = defaultdict(set)
    for a in range(len(sets)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0:
                linked[a].add(b)
                linked[b].add(a)

    def smallest_reachable(start: int) -> int:
        reached, edge = {start}, [start]
        while edge:
            edge = [b for a in edge for b in linked[a] if b not in reached and not reached.add(b)]
        return min(reached)

    for row in similar.similar_documents(documents(spark, texts)).collect():
        expected = (len(sets[row.doc_id]), smallest_reachable(row.doc_id), len(linked[row.doc_id]))
        assert (row.n_shingles, row.component_id, row.n_links) == expected


def test_empty_tables_give_empty_results(spark):
    docs = documents(spark, ["x"]).where("false")
    for operator in (remove_repeated_passages, mark_copies, drop_copies, similar.similar_documents, similar.one_of_each_group):
        assert operator(docs).count() == 0


def test_near_copies_go_by_row_and_not_by_id(spark):
    base, clean = prose(21, 200), prose(22, 200)
    near = [base + f" end{k}" for k in range(4)]
    rows = [(1, base), (7, near[0]), (7, clean), (None, near[1]), (None, near[2]), (None, prose(23, 100)), (9, None), (9, "")]
    left = similar.one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    texts = [row.text for row in left]
    assert len(left) == 5 and sum(text in (base, *near) for text in texts) == 1
    assert clean in texts and prose(23, 100) in texts and None in texts and "" in texts
