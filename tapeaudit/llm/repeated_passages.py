"""Removal of passages that occur more than once in a corpus."""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeaudit.llm.corpus_counts import in_blocks, item_levels, levels
from tapeaudit.llm.hashing import WordHashes, document_windows

SPANS = "array<struct<start: int, end: int>>"


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 35
) -> DataFrame:
    """Cut every word that lies in a window of ``window`` words found elsewhere too.

    Words are runs of characters other than ASCII white space. Every window of every
    document gets a Rabin-Karp hash, the hashes are counted over the corpus, and the
    windows counted twice or more merge into maximal intervals. All copies go, also those
    within one document; windows are judged on the input, not on what is left.

    Returns doc_id, n_words, n_removed, removed (word intervals, end exclusive) and
    kept_text (the other words joined by one space). A null or empty text has no words and
    an empty kept_text; texts shorter than a window stay whole; a row given twice counts as
    two documents. Other columns of ``docs`` are not read. Windows compare by 64-bit hash:
    among n windows, about n**2 / 2**65 pairs agree by chance.
    """
    blocks, slice_bits = in_blocks(docs, id_col, text_col)
    hashes = WordHashes()

    def windows(table: pa.Table) -> tuple[list[list[bytes]], np.ndarray, np.ndarray, np.ndarray]:
        texts = [(text or b"").split() for text in table["text"].to_pylist()]
        sizes = np.array([len(words) for words in texts])
        items = np.concatenate([hashes.of(words) for words in texts])
        return texts, sizes, *document_windows(items, sizes, window)

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        texts, sizes, found, starts = windows(table)
        repeated = starts[item_levels(found, answers, slice_bits, exact=True) > 0] if len(found) else starts
        edges = np.zeros(sizes.sum() + 1, np.int32)
        np.add.at(edges, repeated, 1)
        np.add.at(edges, repeated + window, -1)
        covered = np.cumsum(edges[:-1]) > 0
        spans, kept, removed = [], [], []
        for words, gone in zip(texts, np.split(covered, np.cumsum(sizes)[:-1]), strict=True):
            turns = np.flatnonzero(np.diff(gone, prepend=False, append=False)).tolist()
            spans.append([{"start": a, "end": b} for a, b in zip(turns[::2], turns[1::2], strict=True)])
            removed.append(int(gone.sum()))
            kept.append(b" ".join(compress(words, ~gone) if turns else words))
        return pa.table({
            "doc_id": table["doc_id"], "n_words": pa.array(sizes, pa.int64()), "n_removed": pa.array(removed, pa.int64()),
            "removed": pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
            "kept_text": pa.array(kept, pa.binary()),
        })

    answers = levels(blocks, lambda table: windows(table)[2], slice_bits, exact=True)
    id_type = blocks.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_words long, n_removed long, removed {SPANS}, kept_text binary"
    cleaned = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(cut, schema)
    return cleaned.withColumn("kept_text", F.col("kept_text").cast("string"))
