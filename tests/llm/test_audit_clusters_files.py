"""The filter audit, centroid clustering and token files against plain versions."""

from __future__ import annotations

import hashlib
import os
import sys
from itertools import permutations

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

from corpora import documents, odd_texts, prose

from compare import compare
from tapeaudit.llm.centroids import cluster_vectors, dot_products, from_planes, to_planes
from tapeaudit.llm.filter_audit import audit_filters, fold_orders
from tapeaudit.llm.filter_audit_sql import FILTER_INTERACTIONS_SQL
from tapeaudit.llm.token_files import CHARACTERS, WordEncoder, document_places, id_width, pack, read_token_files, unpack, write_token_files

LABELS = "doc_id long, quality int, toxic int, failed int"


def test_filter_audit_equals_sql(spark):
    texts = [*odd_texts(), "LOUD " * 60, "a | b", prose(8, 49), prose(8, 50), "A" + "b" * 19, "A" + "b" * 18]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, i % 2, int(i % 3 == 0), 0) for i in range(0, 20)] + [(21, None, None, 0), (99, 1, 1, 0)], LABELS)
    con = duckdb.connect()
    con.register("documents", docs.select("doc_id", "text", "source").toPandas())
    con.register("labels", labels.toPandas())
    audited = audit_filters(docs, labels)
    ok, message = compare(audited, con, FILTER_INTERACTIONS_SQL)
    assert ok, message
    assert audited.count() == 4 * 600


def test_filter_audit_of_missing_and_repeated_ids(spark):
    """Rows that share the smallest id are all first; rows without an id are never copies."""
    rows = [(1, "x"), (1, "x"), (2, "x"), (None, "x"), (None, None)]
    docs = spark.createDataFrame([(i, text, "s") for i, text in rows], "doc_id long, text string, source string")
    labels = spark.createDataFrame([(1, 1, 0, 0), (1, 0, 1, 0)], LABELS)
    row = audit_filters(docs, labels).where("filter_order = 'EABCD' and step = 1").collect()
    assert [(r.kept, r.removed, r.good_lost, r.toxic_lost) for r in row] == [(4, 1, 0, 0)]
    row = audit_filters(docs, labels).where("filter_order = 'AEBCD' and step = 1").collect()
    assert [(r.kept, r.removed, r.good_lost, r.toxic_lost) for r in row] == [(0, 5, 2, 2)]
    assert audit_filters(docs.limit(0), labels).count() == 0


def test_orders_of_three_filters(spark):
    cells = spark.createDataFrame([("p", mask, 10 + mask, 1, 0) for mask in range(8)], "part string, failed int, n long, good long, toxic long")
    rows = {(r.filter_order, r.step): r for r in fold_orders(cells, "XYZ").collect()}
    assert {order for order, _ in rows} == {"".join(p) for p in permutations("XYZ")}
    for (order, step), row in rows.items():
        bits = ["XYZ".index(letter) for letter in order]
        here = [m for m in range(8) if m >> bits[step - 1] & 1 and not any(m >> b & 1 for b in bits[: step - 1])]
        assert row.removed == sum(10 + m for m in here) and row.good_lost == len(here)
        assert row.shapley == sum(r.removed for (o, s), r in rows.items() if o[s - 1] == order[step - 1])


def test_planes_give_exact_products():
    rng = np.random.default_rng(4)
    for low, high in ((0, 1), (-1, 1), (-40, 37), (-128, 128), (-(1 << 27), 1 << 27)):
        a, b = rng.integers(low, high, (9, 64)), rng.integers(low, high, (5, 64))
        assert (from_planes(to_planes(a)) == a).all()
        assert (dot_products(to_planes(a)[:, None], to_planes(b)[None]) == a @ b.T).all()


def plain_clusters(vectors: dict[int, list[float]], clusters: int, rounds: int):
    ids = sorted(vectors, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    points = {i: [int(np.floor(64 * x)) for x in vectors[i]] for i in ids}
    centroids = [points[i] for i in ids[:clusters]]

    def nearest(point):
        return min((sum((x - y) ** 2 for x, y in zip(point, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        near = {i: nearest(p)[1] for i, p in points.items()}
        for k in set(near.values()):
            members = [points[i] for i in ids if near[i] == k]
            centroids[k] = [sum(column) // len(members) for column in zip(*members)]
    return {i: (nearest(p)[1], nearest(p)[0], centroids[nearest(p)[1]]) for i, p in points.items()}


def test_clusters_equal_a_plain_version(spark):
    rng = np.random.default_rng(7)
    vectors = {i: (rng.normal(i % 5, 0.2, 64) * (100 if i == 3 else 1)).tolist() for i in range(120)}
    vectors[50] = vectors[51]
    odd = [None, [], [0.5] * 63, [0.5] * 65, [*[0.5] * 63, None], [*[0.5] * 63, float("nan")], [float("inf")] * 64, [1e30] * 64]
    rows = [(i, v, 1) for i, v in [*vectors.items(), *enumerate(odd, start=1000)]]
    found = cluster_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, cluster int").repartition(5), clusters=8).collect()
    assert {r.vec_id: (r.cluster, r.distance, r.centroid) for r in found} == plain_clusters(vectors, 8, 3)
    assert {r.inertia for r in found} == {sum(r.distance for r in found)}
    assert all(r.cluster_inertia == sum(x.distance for x in found if x.cluster == r.cluster) for r in found)


def test_clusters_of_few_and_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    few = cluster_vectors(spark.createDataFrame([(1, [0.25] * 64), (None, [0.5] * 64), (1, [0.25] * 64)], schema)).collect()
    assert sorted((r.vec_id or 0, r.cluster, r.distance) for r in few) == [(0, 2, 0), (1, 0, 0), (1, 0, 0)]
    assert cluster_vectors(spark.createDataFrame([], schema)).count() == 0


def test_packed_ids_read_back_from_any_place():
    rng = np.random.default_rng(3)
    for width in (1, 7, 8, 16, 17, 32):
        ids = rng.integers(0, 1 << width, 501).astype("<u4")
        data = pack(ids, width)
        assert len(data) == (501 * width + 7) // 8
        start = 13 * width
        assert (unpack(data[start // 8 :], width, start % 8, 400) == ids[13:413]).all()
    assert [id_width(n) for n in (0, 1, 255, 256, 49407)] == [1, 1, 8, 9, 16]


@pytest.fixture()
def word_tokenizer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


ODD_WORDS = [
    "it's we'll 'tis ''s 're't don't, o'clock.", "<|endoftext|>x <|startoftext|>", " y　 'd", "a\x1cb \x85 c d É ́x İstanbul, İ",
    "Σας ΣΑΣ ﬁ Å ½ Ⅷ 12 1234. a#b #", "...!? wait... a,b", "가 한 Ġ Ġx", "_x_ ª ʰ",
]


def public_ids(definition: str, text: str | None) -> list[int]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_remembered_words_equal_the_whole_text(word_tokenizer):
    texts = [*[text or "" for text in odd_texts()], *ODD_WORDS, prose(9, CHARACTERS // 4)]
    ids, counts = WordEncoder(word_tokenizer).encode(texts)
    parts = np.split(ids, np.cumsum(counts)[:-1])
    assert [part.tolist() for part in parts] == [public_ids(word_tokenizer, text) for text in texts]


def test_token_files_round_trip(spark, scratch_dir, word_tokenizer):
    texts = [*odd_texts(), *ODD_WORDS]
    docs = documents(spark, texts).repartition(3).unionByName(documents(spark, ["again"], first_id=5))
    write_token_files(docs, word_tokenizer, 2, f"{scratch_dir}/tokens")
    found = read_token_files(spark, f"{scratch_dir}/tokens").collect()
    found.sort(key=lambda row: row.start)
    ids = [np.frombuffer(row.ids, "<u4").tolist() for row in found]
    assert [row.doc_id for row in found] == sorted([*range(len(texts)), 5])
    assert [row.start for row in found] == [sum(map(len, ids[:k])) for k in range(len(ids))]
    expected = {i: public_ids(word_tokenizer, text) + [2] for i, text in enumerate(texts)}
    assert all(x == expected[row.doc_id] or (row.doc_id == 5 and x == public_ids(word_tokenizer, "again") + [2]) for row, x in zip(found, ids))

    chosen = document_places(spark, f"{scratch_dir}/tokens").where(F.col("doc_id").isin(3, 9, 10))
    some = read_token_files(spark, f"{scratch_dir}/tokens", chosen).collect()
    assert {row.doc_id: np.frombuffer(row.ids, "<u4").tolist() for row in some} == {i: expected[i] for i in (3, 9, 10)}


def test_token_files_of_an_empty_table(spark, scratch_dir, word_tokenizer):
    write_token_files(documents(spark, []), word_tokenizer, 2, f"{scratch_dir}/tokens")
    assert read_token_files(spark, f"{scratch_dir}/tokens").count() == 0
