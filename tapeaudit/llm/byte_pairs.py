"""Byte-level BPE: encode texts by a published vocabulary and decode them again."""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeaudit.llm.pretokens import token_starts

REMEMBERED_SLICES = 300_000
#: Pieces of more bytes are merged one by one, with a heap.
LONG = 100
NO_PAIR = np.int64(2**31)
#: Characters that are split and merged at once.
CHARACTERS = 1_000_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Id by token, from a file of lines ``<base64 of the token> <id>`` on the Spark driver."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def gathered(store: np.ndarray, first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Stretches of ``store``, one after another: ``counts`` items each, from ``first`` on."""
    ends = np.cumsum(counts, dtype=np.int64)
    total = int(ends[-1]) if len(ends) else 0
    return store[np.arange(total) + np.repeat(first - ends + counts, counts)]


class Slices(dict):
    """Numbers the pre-tokens seen and remembers their ids, so that each is merged once."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks
        splits = [(ranks[t[:i]] << 32 | ranks[t[i:]], rank) for t, rank in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
        self.pairs, self.joined = np.array(sorted(splits), np.int64).reshape(-1, 2).T.copy()
        self.single = np.array([ranks[bytes([i])] for i in range(256)], np.int64)
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.unseen: list[bytes] = []
        self.ids, self.counts = np.empty(0, np.int32), np.empty(0, np.int64)

    def __missing__(self, piece: bytes) -> int:
        self.unseen.append(piece)
        number = self[piece] = len(self)
        return number

    def encode(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces, and how many each has."""
        if len(self) >= REMEMBERED_SLICES:
            self.forget()
        numbers = np.fromiter(map(self.__getitem__, pieces), np.int64, len(pieces))
        if self.unseen:
            ids, counts = self._merged(self.unseen)
            self.ids, self.counts = np.append(self.ids, ids.astype(np.int32)), np.append(self.counts, counts)
            self.unseen = []
        first = np.cumsum(self.counts) - self.counts
        return gathered(self.ids, first[numbers], self.counts[numbers]), self.counts[numbers]

    def _merged(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        whole = np.fromiter((self.ranks.get(piece, -1) for piece in pieces), np.int64, len(pieces))
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        found = [(np.flatnonzero(whole >= 0), whole[whole >= 0])]
        for k in np.flatnonzero((whole < 0) & (sizes > LONG)):
            ids = np.array(merged(pieces[k], self.ranks))
            found.append((np.full(len(ids), k), ids))
        short = np.flatnonzero((whole < 0) & (sizes <= LONG))
        if len(short):
            found += self._merged_together(b"".join([pieces[k] for k in short]), np.repeat(short, sizes[short]))
        owner, ids = (np.concatenate(x) for x in zip(*found, strict=True))
        return ids[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(pieces))

    def _joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each two tokens make, or NO_PAIR."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.joined[at], NO_PAIR)

    def _merged_together(self, data: bytes, owner: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """``merged`` for many short pieces: each round joins one pair in every piece.

        ``owner`` numbers the piece of each byte. Gives (owner, id) arrays, in order for each piece.
        """
        tokens = self.single[np.frombuffer(data, np.uint8)]
        pair = np.append(self._joined(tokens[:-1], tokens[1:]), NO_PAIR)
        pair[:-1][owner[1:] != owner[:-1]] = NO_PAIR
        done = []
        while len(tokens):
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(pair, starts), np.diff(starts, append=len(owner)))
            going = lowest < NO_PAIR
            done.append((owner[~going], tokens[~going]))
            tokens, owner, pair, lowest = tokens[going], owner[going], pair[going], lowest[going]
            at = np.flatnonzero(pair == lowest)
            at = at[np.diff(owner[at], prepend=-1) != 0]
            tokens[at] = pair[at]
            kept = np.ones(len(tokens), bool)
            kept[at + 1] = False
            at -= np.arange(len(at))
            tokens, owner, pair = tokens[kept], owner[kept], pair[kept]
            for left in (at - 1, at):
                left = left[(left >= 0) & (left + 1 < len(tokens))]
                same = owner[left] == owner[left + 1]
                pair[left] = np.where(same, self._joined(tokens[left], tokens[left + 1]), NO_PAIR)
            pair[-1:] = NO_PAIR
        return done


def merged(piece: bytes, ranks: dict[bytes, int]) -> tuple[int, ...]:
    """Join neighbouring tokens, lowest rank first and leftmost first, until no pair has a rank."""
    tokens: list[bytes | None] = [piece[i : i + 1] for i in range(len(piece))]
    after, before = list(range(1, len(piece) + 1)), list(range(-1, len(piece) - 1))
    pairs = [(ranks[piece[i : i + 2]], i, 2) for i in range(len(piece) - 1) if piece[i : i + 2] in ranks]
    heapq.heapify(pairs)
    while pairs:
        _, i, size = heapq.heappop(pairs)
        j = after[i]
        if tokens[i] is None or j == len(piece) or len(tokens[i]) + len(tokens[j]) != size:
            continue  # one of the two has been merged since
        tokens[i], tokens[j] = tokens[i] + tokens[j], None
        after[i] = after[j]
        if after[i] < len(piece):
            before[after[i]] = i
        for left, right in ((before[i], i), (i, after[i])):
            if left >= 0 and right < len(piece) and (pair := tokens[left] + tokens[right]) in ranks:
                heapq.heappush(pairs, (ranks[pair], left, len(pair)))
    return tuple(ranks[token] for token in tokens if token is not None)


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, ids, ends): each text's token ids, and where in its UTF-8 bytes each token ends.

    Whole texts are encoded, without special tokens. Null and empty texts have no tokens; rows
    given twice come out twice. Other columns are not read. ``ends`` lets a part of a text be
    decoded: tokens i to j are bytes ``ends[i - 1]`` to ``ends[j]``.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = Slices(shared.value)
        lengths = np.zeros(max(slices.ranks.values()) + 1, np.int32)
        for token, rank in slices.ranks.items():
            lengths[rank] = len(token)
        for batch in batches:
            texts = [text or "" for text in batch["text"].to_pylist()]
            sizes = np.cumsum([len(text) for text in texts])
            cuts = np.unique(np.searchsorted(sizes, np.arange(0, sizes[-1], CHARACTERS), side="right")) if len(texts) else []
            for a, b in zip([0, *cuts[1:]], [*cuts[1:], len(texts)], strict=True):
                ids, tokens = _encoded(texts[a:b], slices)
                ends = np.cumsum(lengths[ids], dtype=np.int64)
                starts = np.concatenate([[0], ends])[tokens[:-1]]
                ends -= np.repeat(starts, np.diff(tokens))
                offsets = pa.array(tokens, pa.int32())
                yield pa.record_batch({
                    "doc_id": batch["doc_id"][a:b],
                    "ids": pa.ListArray.from_arrays(offsets, pa.array(ids)),
                    "ends": pa.ListArray.from_arrays(offsets, pa.array(ends, pa.int32())),
                })

    columns = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return columns.mapInArrow(encode, f"doc_id {id_type}, ids array<int>, ends array<int>")


def _encoded(texts: list[str], slices: Slices) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts, and where each text's ids begin and end."""
    joined = "".join(texts)
    points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    begins = np.concatenate([[0], np.cumsum([len(text) for text in texts])]).astype(np.int64)
    starts = token_starts(points, begins[:-1][np.diff(begins) > 0])
    widths = 1 + (points >= 0x80).astype(np.int8) + (points >= 0x800) + (points >= 0x10000)
    places = np.concatenate([[0], np.cumsum(widths, dtype=np.int64)])[np.append(starts, len(points))].tolist()
    data = joined.encode()
    ids, counts = slices.encode([data[a:b] for a, b in zip(places, places[1:], strict=False)])
    return ids, np.append(0, np.cumsum(counts))[np.searchsorted(starts, begins)]


def decoder(spark: SparkSession, ranks: dict[bytes, int]):
    """A function of a column of token ids that gives the bytes they stand for; null stays null."""
    shared = spark.sparkContext.broadcast(ranks)

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = [b""] * (max(shared.value.values()) + 1)
        for token, rank in shared.value.items():
            tokens[rank] = token
        store, widths = np.frombuffer(b"".join(tokens), np.uint8), np.array([*map(len, tokens)])
        first = np.cumsum(widths) - widths
        for batch in batches:
            texts = [
                None if ids is None else b"".join(
                    gathered(store, first[part], widths[part]).tobytes() for part in np.split(ids, range(CHARACTERS, len(ids), CHARACTERS))
                )
                for ids in (x.values.to_numpy() if x.is_valid else None for x in batch)
            ]
            yield pa.array(texts, pa.binary())

    def decoded(ids: Column) -> Column:
        return decode(ids)

    return decoded
