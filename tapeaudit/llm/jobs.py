"""The operators applied to a folder of tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeaudit.llm.byte_pairs import decoder, encode_texts, read_ranks
from tapeaudit.llm.centroids import cluster_vectors
from tapeaudit.llm.exact_copies import mark_copies
from tapeaudit.llm.filter_audit import audit_filters
from tapeaudit.llm.language_id import identifier, learn_languages
from tapeaudit.llm.license_scan import scan_licenses
from tapeaudit.llm.repeated_passages import remove_repeated_passages
from tapeaudit.llm.similar_documents import similar_documents
from tapeaudit.llm.source_mix import mix_sources, word_count
from tapeaudit.llm.storage import text_session, written
from tapeaudit.llm.token_files import read_token_files, write_token_files
from tapeaudit.llm.toxicity import learn_toxicity, toxicity_scorer
from tapeaudit.llm.url_filter import filter_urls
from tapeaudit.session import scratch_path, table

URL_RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
LICENSE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
VOCABULARY = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once passages of 35 words found elsewhere are gone."""
    cleaned = remove_repeated_passages(table(text_session(spark), folder, "documents"), window=35)
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"), "removed")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents that share 85% of their four-word shingles with a neighbour."""
    docs = table(text_session(spark), folder, "documents")
    return similar_documents(docs, shingle=4, percent=85).select("doc_id", "n_shingles", "component_id", "n_links")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return mark_copies(table(text_session(spark), folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document enter a mix of all sources, weighted 5, 2, 1 in turn."""
    docs = table(text_session(spark), folder, "documents")
    sized = written(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    mixed = mix_sources(sized, weights=(5, 2, 1), repeats=3)
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return mixed.select("doc_id", "size", "source_size", "target", taken, "copies", "finish")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages the URL rules and their aliases allow or block."""
    return filter_urls(table(text_session(spark), folder, "pages"), URL_RULES)


def license_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents state a licence, and which."""
    found = scan_licenses(table(text_session(spark), folder, "documents"), LICENSE_PHRASES)
    starts, labels = F.col("phrases.start"), F.col("phrases.label")
    every = F.concat("phrases", "licenses")
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"), F.array_max(starts).cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(labels)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct(every["label"])), ",").alias("labels"),
        F.coalesce(F.array_max(every["confidence"]), F.lit(0.0)).alias("score"), "licenses",
    )


def byte_pair_round_trip(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token ids of every document, and the text they decode to, as digests.

    ``tokenizers`` is the folder of vocabulary files; TOKENIZER_DIR names it otherwise.
    """
    ranks = read_ranks(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY))
    decode = decoder(text_session(spark), ranks)
    encoded = encode_texts(table(spark, folder, "documents"), ranks)
    ids = F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary")
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"), F.sha2(decode(F.col("ids")), 256).alias("decoded_sha256"),
    )


def _id_remainder(divisor: int):
    """A document's fold: the checksum of its id's digits, modulo ``divisor``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learned from labels outside the held-out quarter."""
    docs, labels = (table(text_session(spark), folder, name) for name in ("documents", "labels"))
    held_out = F.coalesce(_id_remainder(4) == 2, F.lit(False))
    score = toxicity_scorer(spark, learn_toxicity(docs, labels.where(~held_out)))
    found = docs.select("doc_id", held_out.alias("held_out"), score(F.col("text")).alias("found"))
    predicted = (F.col("found.score") >= 0.3).cast("int").alias("predicted")
    return found.select("doc_id", "held_out", "found.score", predicted, "found.passages")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learned from labels outside the held-out third."""
    docs = table(text_session(spark), folder, "documents")
    held_out = F.coalesce(_id_remainder(3) == 1, F.lit(False))
    identify = identifier(spark, learn_languages(docs.where(~held_out)))
    found = docs.select("doc_id", held_out.alias("held_out"), identify(F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove from each source, in all 120 orders."""
    docs, labels = (table(text_session(spark), folder, name) for name in ("documents", "labels"))
    return audit_filters(docs, labels)


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's cluster around one of 16 centroids, after three rounds."""
    clustered = cluster_vectors(table(text_session(spark), folder, "embeddings"), clusters=16, rounds=3, scale=64)
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256")
    return clustered.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest)


def packed_token_ids(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write the token ids of all documents to compact files and describe what those hold.

    ``tokenizers`` is the folder of tokenizer files; TOKENIZER_DIR names it otherwise. Id 2 ends a document.
    """
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], WORD_TOKENIZER), encoding="utf-8") as file:
        definition = file.read()
    target = scratch_path(text_session(spark), f"token-files/{uuid.uuid4().hex}")
    write_token_files(table(spark, folder, "documents"), definition, 2, target)
    return read_token_files(spark, target).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
