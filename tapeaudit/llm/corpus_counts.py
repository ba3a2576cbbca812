"""How often each hashed item (a word window, a shingle) occurs in the whole corpus.

One row per item would flood the shuffle, so items travel packed. Documents are
grouped into blocks of a few megabytes. A block sends its distinct items with their
counts once, cut into slices by hash range; a slice gathers its range from all blocks,
adds up, and answers each block with one byte per item. The block then works on its
documents with the answers at hand. An item that every document holds costs one entry
per block, and slices are even because hashes are.

Blocks and slices both grow in number with the corpus, so from some 50 GB on a block has few
items for each slice. It then sends them to wider ranges first. There a relay merges what many blocks
sent, passes it on to narrower ranges like a block, and hands the answers back. Each step
multiplies the slices that full rows can reach, so rows grow in proportion to the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tapeaudit.llm.storage import written

BLOCK_BYTES = 4 << 20
SLICE_ITEMS = 1 << 19
BYTES_PER_ITEM = 6
#: A block sends to at most 2**STEP_BITS ranges at once, some 40 items each.
STEP_BITS = 14
MOST = (1 << 32) - 1


def in_blocks(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, int]:
    """(block, doc_id, text as bytes) and the number of bits that pick a slice.

    Only rows alike in both id and text are bound to share a block.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / BLOCK_BYTES))
    slice_bits = max(0, math.ceil(math.log2(max(1, size / BYTES_PER_ITEM / SLICE_ITEMS))))
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int")
    return texts.withColumn("block", block), slice_bits


def levels(blocks: DataFrame, items_of: Callable[[pa.Table], np.ndarray], slice_bits: int, exact: bool) -> DataFrame:
    """(block, slice, levels): floor(log2(count in the corpus)) of a block's distinct items.

    The levels of all slices, in slice order, align with the block's distinct ``comparable`` items.
    ``exact`` keeps all 64 bits of a hash; otherwise 32 bits beyond the slice's remain, for
    half the volume, and two items in some 2**32 share a count.
    """

    def gather(table: pa.Table) -> tuple[int, int, np.ndarray, np.ndarray]:
        items, counts = np.unique(comparable(items_of(table), slice_bits, exact), return_counts=True)
        return table["block"][0].as_py(), 0, items, counts

    return _answers(blocks.groupBy("block"), gather, 64 if exact else 32 + slice_bits, slice_bits)


def first_bits(slice_bits: int) -> int:
    """How many of the bits that pick a slice are used up by the first step, of equal steps."""
    return math.ceil(slice_bits / max(1, math.ceil(slice_bits / STEP_BITS)))


def _answers(senders: GroupedData, gather: Callable[[pa.Table], tuple], width: int, slice_bits: int) -> DataFrame:
    """(block, slice, levels) for what ``gather`` reads from each sender.

    ``gather`` returns the sender's number, the hash range it is bound to, and its distinct items,
    of ``width`` bits and in order, with their counts.
    """
    step = first_bits(slice_bits)
    rest = width - step
    stored = np.uint32 if rest <= 32 else np.uint64

    def send(table: pa.Table) -> pa.Table:
        block, within, items, counts = gather(table)
        slices = (items >> np.uint64(rest)).astype(np.int64) if step else np.zeros(len(items), np.int64)
        below = items & np.uint64((1 << rest) - 1)
        cuts = np.searchsorted(slices, np.arange((1 << step) + 1))
        filled = np.flatnonzero(np.diff(cuts))
        parts = [slice(cuts[k], cuts[k + 1]) for k in filled]
        return pa.table({
            "block": pa.array([block] * len(parts), pa.int32()),
            "slice": pa.array((within << step) + filled, pa.int32()),
            "items": pa.array([below[p].astype(stored).tobytes() for p in parts], pa.binary()),
            "counts": pa.array([np.minimum(counts[p], MOST).astype(np.uint32).tobytes() for p in parts], pa.binary()),
        })

    def merged(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct items of all rows, their total counts, and the place of each given item among them."""
        items = np.frombuffer(b"".join(table["items"].to_pylist()), stored)
        counts = np.frombuffer(b"".join(table["counts"].to_pylist()), np.uint32)
        distinct, place = np.unique(items, return_inverse=True)
        return distinct, np.bincount(place, counts), place

    def answer(table: pa.Table, level: np.ndarray) -> pa.Table:
        cuts = np.cumsum([len(part) // stored().itemsize for part in table["items"].to_pylist()])[:-1]
        answers = pa.array([part.tobytes() for part in np.split(level, cuts)], pa.binary())
        return pa.table({"block": table["block"], "slice": table["slice"], "levels": answers})

    def add_up(table: pa.Table) -> pa.Table:
        _, totals, place = merged(table)
        return answer(table, np.log2(totals).astype(np.uint8)[place])

    sent = senders.applyInArrow(send, "block int, slice int, items binary, counts binary")
    answered = "block int, slice int, levels binary"
    if step == slice_bits:
        return sent.groupBy("slice").applyInArrow(add_up, answered)

    def relay(table: pa.Table) -> tuple[int, int, np.ndarray, np.ndarray]:
        items, counts, _ = merged(table)
        return table["relay"][0].as_py(), table["slice"][0].as_py(), items.astype(np.uint64), counts

    def hand_back(table: pa.Table, answers: pa.Table) -> pa.Table:
        return answer(table, _in_slice_order(answers)[merged(table)[2]])

    relays = written(sent, "relayed-items").withColumn("relay", F.shiftright("block", step)).groupBy("slice", "relay")
    below = _answers(relays, relay, rest, slice_bits - step)
    whole = F.shiftright("slice", first_bits(slice_bits - step)).alias("whole")
    return relays.cogroup(below.select("*", whole).groupBy("whole", "block")).applyInArrow(hand_back, answered)


def comparable(items: np.ndarray, slice_bits: int, exact: bool) -> np.ndarray:
    """The part of each hash that counts compare."""
    return items if exact else items >> np.uint64(32 - slice_bits)


def _in_slice_order(answers: pa.Table) -> np.ndarray:
    order = np.argsort(answers["slice"].to_numpy())
    parts = answers["levels"].to_pylist()
    return np.frombuffer(b"".join(parts[i] for i in order), np.uint8)


def item_levels(items: np.ndarray, answers: pa.Table, slice_bits: int, exact: bool) -> np.ndarray:
    """The level of each of a block's items, from the answers of all slices."""
    _, place = np.unique(comparable(items, slice_bits, exact), return_inverse=True)
    return _in_slice_order(answers)[place]
