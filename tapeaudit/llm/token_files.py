"""Token ids in compact files: every id takes the same few bits, and any document can be read alone.

A written folder holds

- ``ids/``: files of a header (8 bytes of ``MAGIC``, the width in bits as a little-endian 32-bit
  integer, 4 spare bytes) and blocks. A block starts on a whole byte and holds the ids of some
  whole documents, each in ``width`` bits, lowest bit first.
- ``documents/``: Parquet with one row per document: which file and block hold its ids, and
  where they start there.

Files are named at random and count only once a row names them, so the files of failed or
repeated tasks stay unread and can be deleted.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tapeaudit.llm.byte_pairs import gathered
from tapeaudit.sinks.filesystem import join, resolve

MAGIC = b"IDSPACK1"
HEADER_BYTES = 16
#: Characters that are split into words at once.
CHARACTERS = 1_000_000
REMEMBERED = 500_000
#: Marks that often follow a word.
MARKS = ".,;:!?"
#: How byte-level tokenizers write a blank.
BLANK = "\u0120"


def id_width(largest: int) -> int:
    """The bits that ids up to ``largest`` need."""
    return max(1, int(largest).bit_length())


def pack(ids: np.ndarray, width: int) -> bytes:
    """Ids one after another in ``width`` bits each, filled up to whole bytes."""
    whole = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if width % 8 == 0:
        return whole[:, : width // 8].tobytes()
    bits = np.unpackbits(whole, axis=1, count=width, bitorder="little")
    return np.packbits(bits.ravel(), bitorder="little").tobytes()


def unpack(data: bytes, width: int, first_bit: int, count: int) -> np.ndarray:
    """``count`` ids of ``pack``, the first one starting at ``first_bit`` (below 8) of ``data``."""
    packed = np.frombuffer(data, np.uint8)
    if width % 8 == 0:
        packed = packed[: count * width // 8].reshape(count, width // 8)
    else:
        bits = np.unpackbits(packed, bitorder="little")[first_bit : first_bit + count * width]
        packed = np.packbits(bits.reshape(count, width), axis=1, bitorder="little")
    whole = np.zeros((count, 4), np.uint8)
    whole[:, : packed.shape[1]] = packed
    return whole.view("<u4").ravel()


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    counts = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter((i for ids in lists for i in ids), np.int32, counts.sum()), counts


def _in_order(chosen: np.ndarray, ids: np.ndarray, counts: np.ndarray, other_ids: np.ndarray, other_counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One run of ids from those of the ``chosen`` pieces and those of all others."""
    sizes = np.zeros(len(chosen), np.int64)
    sizes[chosen], sizes[~chosen] = counts, other_counts
    merged = np.empty(sizes.sum(), np.int32)
    from_chosen = np.repeat(chosen, sizes)
    merged[from_chosen], merged[~from_chosen] = ids, other_ids
    return merged, sizes


class Remembered(dict):
    """The ids of pieces of text. New pieces are encoded together; the more used half outlives a full memory."""

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        super().__init__()
        self.encode_new = encode
        self.unseen: list[str] = []
        self.ids, self.counts, self.uses = np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.int64)

    def __missing__(self, piece: str) -> int:
        self.unseen.append(piece)
        number = self[piece] = len(self)
        return number

    def encode(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces, one after another, and how many each has."""
        if len(self) >= REMEMBERED:
            self._forget_rare()
        numbers = np.fromiter(map(self.__getitem__, pieces), np.int64, len(pieces))
        if self.unseen:
            ids, counts = self.encode_new(self.unseen)
            self.ids, self.counts = np.append(self.ids, ids), np.append(self.counts, counts)
            self.unseen = []
        self.uses = np.bincount(numbers, minlength=len(self)) + np.pad(self.uses, (0, len(self) - len(self.uses)))
        first = np.cumsum(self.counts) - self.counts
        return gathered(self.ids, first[numbers], self.counts[numbers]), self.counts[numbers]

    def _forget_rare(self) -> None:
        kept = np.sort(np.argsort(-self.uses, kind="stable")[: REMEMBERED // 2])
        pieces, first = list(self), np.cumsum(self.counts) - self.counts
        self.clear()
        self.update((pieces[k], number) for number, k in enumerate(kept))
        self.ids, self.counts = gathered(self.ids, first[kept], self.counts[kept]), self.counts[kept]
        self.uses = self.uses[kept] // 2


class WordEncoder:
    """Encodes texts with a byte-level tokenizer that drops white space and keeps runs of letters whole.

    Such a tokenizer gives a text the ids of its words, whatever stands around them. So each word is
    encoded once and remembered, and so are its letters without the marks that may follow them.
    Special tokens in a text count as ordinary text, and none are added.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        self.runs = Remembered(self._encode_runs)
        self.words = Remembered(self._encode_words)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        stems = [word.rstrip(MARKS) for word in words]
        plain = np.fromiter(map(str.isalpha, stems), bool, len(words))
        runs = [run for k in np.flatnonzero(plain) for run in (stems[k], words[k][len(stems[k]) :])]
        ids, counts = self.runs.encode(runs)
        return _in_order(plain, ids, counts[::2] + counts[1::2], *self._encode_whole([words[k] for k in np.flatnonzero(~plain)]))

    def _encode_runs(self, runs: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of runs of letters or marks. The normaliser can turn a letter into more than letters."""
        text = self.tokenizer.normalizer.normalize_str(" ".join([run or "a" for run in runs]))
        plain = np.array([bool(run) and (new.isalpha() or new == run) for run, new in zip(runs, text.split(" "), strict=True)], bool)
        units = self.bytes.pre_tokenize_str(text)[0][0].split(BLANK)
        found = _flat([[token.id for token in self.tokenizer.model.tokenize(units[k])] for k in np.flatnonzero(plain)])
        return _in_order(plain, *found, *self._encode_whole([runs[k] for k in np.flatnonzero(~plain)]))

    def _encode_whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return _flat([found.ids for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after another, and how many each has."""
        found, totals = [np.empty(0, np.int32)], np.zeros(len(texts), np.int64)
        words, owners, size = [], [], 0

        def flush() -> None:
            ids, counts = self.words.encode(words)
            found.append(ids)
            np.add.at(totals, np.repeat([k for k, _ in owners], [n for _, n in owners]), counts)
            words.clear()
            owners.clear()

        for k, text in enumerate(texts):
            for stretch in stretches(text):
                more = stretch.replace("\n", " ").split(" ")
                words += more
                owners.append((k, len(more)))
                size += len(stretch)
                if size >= CHARACTERS:
                    flush()
                    size = 0
        if words:
            flush()
        return np.concatenate(found), totals


@lru_cache(maxsize=1)
def word_encoder(definition: str) -> WordEncoder:
    """The worker's encoder, kept from task to task with the words it knows."""
    return WordEncoder(definition)


def stretches(text: str) -> Iterator[str]:
    """A text in stretches of about CHARACTERS, cut at blanks."""
    start = 0
    while (cut := text.find(" ", start + CHARACTERS)) >= 0:
        yield text[start:cut]
        start = cut + 1
    yield text[start:]


def write_token_files(docs: DataFrame, definition: str, end_id: int, folder: str, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode whole texts and write their ids to ``folder`` in ascending order of ``id_col``.

    ``definition`` is the JSON of a tokenizer that drops white space. ``end_id`` follows every
    document; a text may hold that id too, so the table of documents tells where one ends. Null
    and empty texts have only the end id. Rows without an id come first; rows with equal ids all
    stay, in the order in which they are read, and an id with many rows is spread over tasks.
    """
    spark = docs.sparkSession
    added = json.loads(definition)["added_tokens"]
    width = id_width(max([end_id, *json.loads(definition)["model"]["vocab"].values(), *(token["id"] for token in added)]))
    shared = spark.sparkContext.broadcast(definition)
    base = join(folder, "ids")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = word_encoder(shared.value), TaskContext.get().partitionId()
        filesystem, path = resolve(base)
        filesystem.create_dir(path, recursive=True)
        name = f"{part:05d}-{uuid.uuid4().hex}.ids"
        written, place = 0, HEADER_BYTES
        with filesystem.open_output_stream(join(path, name)) as out:
            out.write(MAGIC + width.to_bytes(4, "little") + bytes(4))
            for batch in batches:
                ids, counts = encoder.encode([text or "" for text in batch["text"].to_pylist()])
                ids = np.insert(ids, np.cumsum(counts), end_id)
                counts = counts + 1
                first = np.cumsum(counts) - counts
                block = pack(ids, width)
                out.write(block)
                yield pa.record_batch({
                    "doc_id": batch["doc_id"], "part": pa.array([part] * len(counts), pa.int32()), "before": pa.array(written + first),
                    "n_tokens": pa.array(counts), "file": pa.array([name] * len(counts)),
                    "block": pa.array([place] * len(counts), pa.int64()), "first": pa.array(first),
                })
                written, place = written + len(ids), place + len(block)

    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.monotonically_increasing_id().alias("row"))
    ordered = rows.repartitionByRange("doc_id", "row").sortWithinPartitions("doc_id", "row").select("doc_id", "text")
    placed = ordered.mapInArrow(write, f"doc_id {id_type}, part int, before long, n_tokens long, file string, block long, first long")
    placed.write.parquet(join(folder, "documents"))


def read_token_files(spark: SparkSession, folder: str, documents: DataFrame | None = None) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of the documents in ``folder``.

    ``start`` counts the ids of all documents before this one; ``ids`` holds little-endian unsigned
    32-bit integers. ``documents`` picks rows of ``document_places``; only their ids are then read.
    """
    places = document_places(spark, folder) if documents is None else documents
    base = join(folder, "ids")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = resolve(base)
        for batch in batches:
            ids = [b""] * batch.num_rows
            blocks: dict[tuple[str, int], list[int]] = {}
            for k, key in enumerate(zip(batch["file"].to_pylist(), batch["block"].to_pylist(), strict=True)):
                blocks.setdefault(key, []).append(k)
            first, counts = batch["first"].to_numpy(), batch["n_tokens"].to_numpy()
            for (name, block), rows in blocks.items():
                with filesystem.open_input_file(join(path, name)) as data:
                    width = _width(data.read_at(HEADER_BYTES, 0), name)
                    for run in _runs(np.array(rows), first, counts):
                        start, total = int(first[run[0]]) * width, int(counts[run].sum())
                        size = (start + total * width + 7) // 8 - start // 8
                        found = unpack(data.read_at(size, block + start // 8), width, start % 8, total)
                        for k, part in zip(run, np.split(found, np.cumsum(counts[run])[:-1]), strict=True):
                            ids[k] = part.tobytes()
            yield pa.record_batch({"doc_id": batch["doc_id"], "start": batch["start"], "n_tokens": batch["n_tokens"], "ids": pa.array(ids, pa.binary())})

    id_type = places.schema["doc_id"].dataType.simpleString()
    return places.select("doc_id", "start", "n_tokens", "file", "block", "first").mapInArrow(
        read, f"doc_id {id_type}, start long, n_tokens long, ids binary"
    )


def _width(header: bytes, name: str) -> int:
    if header[: len(MAGIC)] != MAGIC:
        raise ValueError(f"{name} is not a file of packed ids")
    return int.from_bytes(header[8:12], "little")


def _runs(rows: np.ndarray, first: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
    """``rows`` of one block in order, cut wherever other documents lie between two of them."""
    rows = rows[np.argsort(first[rows], kind="stable")]
    return np.split(rows, 1 + np.flatnonzero(first[rows[1:]] != (first[rows] + counts[rows])[:-1]))


def document_places(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's ids are: doc_id, start, n_tokens, and the file, block and first id there."""
    documents = spark.read.parquet(join(folder, "documents"))
    sizes = documents.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per part
    offsets = sizes.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("offset"))
    return documents.join(offsets, "part").select(
        "doc_id", (F.col("offset") + F.col("before")).alias("start"), "n_tokens", "file", "block", "first"
    )
