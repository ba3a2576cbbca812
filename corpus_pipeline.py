"""From raw documents to a tokenised training mix.

``run`` applies the stages in order. Each is written as Parquet below the session's
``spark.checkpoint.dir`` and read again, so a lost executor never costs more than a stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeaudit.llm.byte_pairs import decoder, encode_texts, read_ranks
from tapeaudit.llm.exact_copies import drop_copies
from tapeaudit.llm.jobs import VOCABULARY
from tapeaudit.llm.language_id import UNKNOWN, identifier, learn_languages
from tapeaudit.llm.similar_documents import one_of_each_group
from tapeaudit.llm.source_mix import in_mix_order, mix_sources, word_count
from tapeaudit.llm.storage import text_session, written
from tapeaudit.session import table


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts in which no language can be told: null, empty or without a letter.

    Texts with a letter all stay, whatever their language. The languages are learned from the labelled documents.
    """
    model = learn_languages(docs)
    if not model.automata:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(identifier(text_session(spark), model)(F.col("text"))["lang"] != UNKNOWN)


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of each group of equal texts."""
    text_session(spark)
    return drop_copies(docs)


def distinct_contents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of each group of near-duplicates: 80% of their five-word shingles in common."""
    text_session(spark)
    return one_of_each_group(docs, shingle=5, percent=80)


def weighted_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mix the sources by weight: documents of small, heavy sources repeat, others may drop out."""
    text_session(spark)
    whole = F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("document")
    sized = docs.select("doc_id", F.col("source").alias("queue"), word_count(F.col("text")).alias("size"), whole)
    return in_mix_order(mix_sources(sized, source_col="queue")).select("document.*")


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the texts: doc_id, n_tokens, ids, ends, and the digest of what the ids decode to.

    The environment variable TOKENIZER_DIR names the folder of vocabulary files.
    """
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    decode = decoder(text_session(spark), ranks)
    encoded = encode_texts(docs, ranks)
    return encoded.select("doc_id", F.size("ids").alias("n_tokens"), "ids", "ends", F.sha2(decode(F.col("ids")), 256).alias("text_sha256"))


STAGES = [
    ("language identification", known_languages),
    ("exact deduplication", distinct_texts),
    ("near-duplicate removal", distinct_contents),
    ("source mixing", weighted_sources),
    ("token ids", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``."""
    docs = table(text_session(spark), folder, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, folder), "stage")
    return docs
