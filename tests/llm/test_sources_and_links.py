"""Source mixing, URL verdicts, graph components, neighbours and the pipeline's stages."""

from __future__ import annotations

import os
import random
import sys
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

from corpora import documents, odd_texts, prose

from tapeaudit.llm.components import connected_components
from tapeaudit.llm.neighbours import with_following
from tapeaudit.llm.source_mix import in_mix_order, mix_sources
from tapeaudit.llm.url_filter import filter_urls


def test_sources_meet_their_targets(spark):
    rng = random.Random(1)
    counts = {"a": 5, "b": 300, "c": 900, None: 40}
    rows = [(i, source, rng.randrange(0, 50)) for i, source in enumerate(s for s, n in counts.items() for _ in range(n))]
    sized = spark.createDataFrame(rows, "doc_id long, source string, size long")
    mixed = mix_sources(sized).collect()
    assert sorted(map(str, mixed)) == sorted(map(str, mix_sources(sized.repartition(5)).collect()))
    total, sizes = sum(r[2] for r in rows), defaultdict(int)
    for _, source, size in rows:
        sizes[source] += size
    # a is capped at three times its size; the others share the rest 2 : 1 : 5, and the last is capped too.
    rest = total - 3 * sizes["a"] - 3 * sizes[None]
    targets = {"a": 3 * sizes["a"], None: 3 * sizes[None], "b": min(3 * sizes["b"], rest * 2 / 3)}
    targets["c"] = rest - targets["b"]
    taken = defaultdict(int)
    for row in mixed:
        assert 0 <= row.copies <= 3 and row.target == pytest.approx(targets[row.source]) and row.source_size == sizes[row.source]
        taken[row.source] += row.copies * row.size
    assert all(abs(taken[s] - targets[s]) <= 25 for s in targets)

    order = in_mix_order(mix_sources(sized)).collect()
    assert len(order) == sum(row.copies for row in mixed)
    half = sum(row.size for row in order[: len(order) // 2] if row.source == "b")
    assert half == pytest.approx(targets["b"] / 2, rel=0.2)


def test_url_rules_and_aliases(spark):
    """The pages are made up for the test."""
    canonical = '<LINK href="http://good.example/a" rel="canonical">'
    refresh = "<meta http-equiv='refresh' content='0; URL=/bad/b'>"
    pages = [
        (1, "http://Mirror.example/x#top", canonical), (2, "https://good.example/a", ""), (3, "http://spam.example/c", refresh),
        (4, "http://other.example/", None), (5, None, canonical), (6, "no host", canonical), (7, "http://spam.example/c?q=1", None),
        (7, "http://spam.example/c?q=1", None), (8, "http://mirror.example/y", '<link rel=canonical href="http://spam.example/bad/b">'),
    ]
    rules = [("good.example/", "allow"), ("spam.example/bad/", "block"), ("example/x", "block")]
    rows = filter_urls(spark.createDataFrame(pages, "page_id int, url string, html string"), rules).collect()
    found = {row.page_id: (row.host, row.path, row.rule, row.verdict, row.decided_by) for row in rows}
    assert len(rows) == len(pages)
    assert found == {
        1: ("mirror.example", "/x", "example/x", "block", "rule"), 2: ("good.example", "/a", "good.example/", "allow", "rule"),
        3: ("spam.example", "/c", None, "block", "alias"), 4: ("other.example", "/", None, "allow", "default"),
        5: ("", "", None, "allow", "default"), 6: ("", "", None, "allow", "default"), 7: ("spam.example", "/c", None, "allow", "default"),
        8: ("mirror.example", "/y", None, "block", "alias"),
    }


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(2)
    edges = [(i, i + 1) for i in range(100, 140)] + [(0, i) for i in range(50, 80)] + [(7, 7), (None, 3), (200, 201)] * 2
    edges += [tuple(rng.sample(range(300, 400), 2)) for _ in range(45)]
    parent = {x: x for edge in edges if None not in edge and edge[0] != edge[1] for x in edge}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a in parent and b in parent:
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    rows = connected_components(spark.createDataFrame(edges, "a int, b int")).collect()
    assert sorted(map(tuple, rows)) == sorted((x, root(x)) for x in parent)


def test_following_row_wraps_around(spark):
    ids = random.Random(3).sample(range(1000), 60)
    rows = with_following(spark.createDataFrame([(i,) for i in ids], "id long"), "id").collect()
    ordered = sorted(ids)
    assert {row.id: row.following.id for row in rows} == dict(zip(ordered, [*ordered[1:], ordered[0]], strict=True))


def test_pipeline_keeps_clean_documents_and_all_columns(spark):
    import corpus_pipeline as pipeline

    clean = [prose(1000 + i, 120, 5000) for i in range(12)]
    docs = documents(spark, [*odd_texts(), *clean]).withColumn("lang", F.lit("en"))
    first_clean = len(odd_texts())
    for name, stage in pipeline.STAGES[:3]:
        docs = spark.createDataFrame(stage(spark, docs, "").collect(), docs.schema)
        assert {row.doc_id for row in docs.collect()} >= set(range(first_clean, first_clean + 12)), name
    assert docs.where("doc_id in (0, 1, 2)").count() == 0
    texts = [row.text.lower() for row in docs.collect()]
    assert len(texts) == len(set(texts))
    mixed = pipeline.STAGES[3][1](spark, docs, "")
    assert mixed.columns == docs.columns and mixed.count() > 0


def test_pipeline_stages_keep_columns_that_operators_use_themselves(spark):
    import corpus_pipeline as pipeline

    names = ["target", "copies", "finish", "source_size", "queue", "document", "row", "digest", "a.b"]
    rows = [(i, prose(i, 50), "de" if i % 2 else None, f"s{i % 2}", 50, *["kept"] * len(names)) for i in range(20)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"`{name}` string" for name in names)
    docs = spark.createDataFrame([*rows, (90, None, None, None, 0, *["x"] * len(names)), (91, "12 !", None, "s1", 0, *["x"] * len(names))], schema)
    for _, stage in pipeline.STAGES[:4]:
        docs = stage(spark, docs, "")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", *names]
        assert {tuple(row[5:]) for row in docs.collect()} == {tuple(["kept"] * len(names))}
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string")).unionByName(docs.limit(1).withColumn("text", F.lit("")))
    assert pipeline.STAGES[0][1](spark, unlabelled, "").where("text = ''").count() == 0
