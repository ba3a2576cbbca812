"""Documents whose word shingles largely agree (Jaccard similarity join)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeaudit.llm.components import connected_components
from tapeaudit.llm.corpus_counts import in_blocks, item_levels, levels
from tapeaudit.llm.hashing import BASE, WordHashes, document_windows, mixed
from tapeaudit.llm.storage import written

#: Shingles found 2**FREQUENT times or more are indexed in pairs, rarer ones alone.
FREQUENT = 10
#: Frequent shingles of a prefix that are paired with each other, about.
PAIRED = 4
#: Sets compared at once are at most two chunks of about this size.
CHUNK = 256
COLUMNS = 4096


def similar_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5, percent: int = 80
) -> DataFrame:
    """Link documents whose sets of word shingles have a Jaccard similarity of ``percent`` or more.

    A text is lower-cased (A-Z only) and split at ASCII white space; its set holds the
    distinct runs of ``shingle`` words, or the whole text as one run if it is shorter. The
    join is exact but for 64-bit hashes.

    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable by links, its own
    included) and n_links (documents linked directly). Null and empty texts have an empty set
    and link with nothing; equal texts always link; a row given twice is two documents; a null
    id stays null. Other columns of ``docs`` are not read.
    """
    sets = written(_indexed(docs, id_col, text_col, shingle, percent), "shingles")
    copies = sets.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
    linked = written(_linked(_families(sets), sets, copies, percent), "links")
    component = connected_components(linked.select("set_id", "linked_id"))
    classes = (
        copies.join(component.withColumnRenamed("node", "set_id"), "set_id", "left")
        .join(linked.groupBy("set_id").agg(F.sum("n_links").alias("n_links")), "set_id", "left")
        .withColumn("component", F.coalesce("component", "set_id"))
    )
    smallest = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = classes.join(smallest, "component").select(
        "set_id", "component_id", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    return sets.join(classes, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def one_of_each_group(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5, percent: int = 80
) -> DataFrame:
    """``docs`` with all its columns, but only the smallest id of each group of linked documents.

    Rows are told apart by id and text: of several rows with one id, only the near copies go. A missing
    id counts as the smallest. Documents without words always stay. Rows alike in both id and text stay
    or go together; ``drop_copies`` leaves one of them.
    """
    # Arrow tells columns that may be null from others; nullif makes this one like the id.
    text_hash = F.nullif(F.xxhash64(text_col), F.lit(0)).alias("text_hash")
    row = F.struct(F.col(id_col).alias("id"), text_hash)
    groups = similar_documents(docs.select(row.alias("row"), F.col(text_col).alias("text")), "row", "text", shingle, percent)
    dropped = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("__dropped")).distinct()
    return docs.join(dropped, row == F.col("__dropped"), "left_anti")


def _indexed(docs: DataFrame, id_col: str, text_col: str, shingle: int, percent: int) -> DataFrame:
    """Per document its set's size and id, and if anything may link with it, index keys and the set."""
    blocks, slice_bits = in_blocks(docs, id_col, text_col)
    hashes = WordHashes()

    def sets_of(table: pa.Table) -> list[np.ndarray]:
        texts = [(text or b"").lower().split() for text in table["text"].to_pylist()]
        sizes = np.array([len(words) for words in texts])
        return _shingle_sets(np.concatenate([hashes.of(words) for words in texts]), sizes, shingle)

    def index(table: pa.Table, answers: pa.Table) -> pa.Table:
        sets = sets_of(table)
        items = np.concatenate(sets)
        level = item_levels(items, answers, slice_bits, exact=False) if len(items) else items
        keys = [_index_keys(s, x, percent) for s, x in zip(sets, np.split(level, np.cumsum([len(s) for s in sets])[:-1]), strict=True)]
        return pa.table({
            "doc_id": table["doc_id"],
            "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
            "set_id": pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
            "keys": pa.array([k.view(np.int64) for k in keys], pa.list_(pa.int64())),
            "shingles": pa.array([s.tobytes() if len(k) else None for s, k in zip(sets, keys, strict=True)], pa.binary()),
        })

    counted = levels(blocks, lambda table: np.concatenate(sets_of(table)), slice_bits, exact=False)
    id_type = blocks.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_shingles long, set_id binary, keys array<long>, shingles binary"
    return blocks.groupBy("block").cogroup(counted.groupBy("block")).applyInArrow(index, schema)


def _shingle_sets(items: np.ndarray, sizes: np.ndarray, shingle: int) -> list[np.ndarray]:
    found, starts = document_windows(items, sizes, shingle)
    owners = np.repeat(np.arange(len(sizes)), sizes)[starts]
    sets = [np.unique(x) for x in np.split(found, np.searchsorted(owners, np.arange(1, len(sizes))))]
    for k in np.flatnonzero((sizes > 0) & (sizes < shingle)):
        end = sizes[: k + 1].sum()
        powers = np.full(sizes[k], BASE, np.uint64)
        powers[0] = 1
        sets[k] = mixed((items[end - sizes[k] : end] * np.cumprod(powers)).sum(keepdims=True))
    return sets


def _index_keys(items: np.ndarray, level: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which two linked sets share one at least.

    Shingles rank from rare to frequent, alike in all sets. A set of n shingles lacks at
    most n - ceil(n * percent / 100) of them in a linked set, so one more in rank order
    holds a common one. Shingles found nowhere else are lacking for sure: they use up that
    number first and need no key. Frequent shingles would make long posting lists; they
    are dealt into groups and indexed as pairs within a group. A group spends one shingle
    before its first pair, so the prefix extends by one for each group. The number of
    groups follows the size class of the larger set; where that may be the next class, the
    keys of both are given.
    """
    n = len(items)
    missing = n - -(-n * percent // 100) + 1 - int((level == 0).sum())
    if n < 2 or missing <= 0:
        return items[:0]
    order = np.lexsort((items, level))
    order = order[np.searchsorted(level[order], 1) :]
    rare = np.searchsorted(level[order], FREQUENT)
    keys = [items[order[: min(rare, missing)]]]
    if rare < missing:
        frequent = items[order[rare:]]
        for size_class in {int(np.log2(n)), int(np.log2(n * 100 / percent))}:
            keys.append(_paired(frequent, missing - rare, size_class, max(1, 2**size_class * (100 - percent) // (100 * PAIRED))))
    return np.unique(np.concatenate(keys))


def _paired(items: np.ndarray, needed: int, size_class: int, groups: int) -> np.ndarray:
    group = (items % np.uint64(groups)).astype(np.int64)
    first = np.zeros(len(items), bool)
    first[np.unique(group, return_index=True)[1]] = True
    end = np.searchsorted(np.cumsum(~first), needed) + 1
    pairs = []
    for g in np.unique(group[:end]):
        own = np.sort(items[:end][group[:end] == g])
        i, j = np.triu_indices(len(own), 1)
        pairs.append(mixed((own[i] * BASE + own[j]) * BASE + np.uint64(size_class)))
    return np.concatenate(pairs)


def _families(sets: DataFrame) -> DataFrame:
    """(node, component): sets connected by common index keys; linked sets are in one component."""
    keys = sets.where("size(keys) > 0").select("set_id", F.explode("keys").alias("key"))
    centres = keys.groupBy("key").agg(F.min("set_id").alias("centre"), F.max("set_id").alias("other")).where("centre <> other")
    return connected_components(keys.join(centres, "key").select("set_id", "centre").distinct())


def _linked(families: DataFrame, sets: DataFrame, copies: DataFrame, percent: int) -> DataFrame:
    """(set_id, linked_id, n_links): each set that has links, with a set it is connected to.

    A family's sets are dealt into chunks, and each two chunks meet once. Only a label and
    a number of links per set leave the comparison, never the pairs.
    """
    chunks = families.groupBy("component").agg(F.ceil(F.count("*") / CHUNK).cast("int").alias("chunks"))
    own = sets.where("shingles is not null").select("set_id", "shingles").dropDuplicates(["set_id"])
    members = (
        families.join(chunks, "component")
        .withColumn("chunk", F.pmod(F.xxhash64("node"), "chunks").cast("int"))
        .withColumnRenamed("node", "set_id")
        .join(copies.select("set_id", "copies"), "set_id")
        .join(own, "set_id")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
        .select("component", F.least("chunk", "other").alias("a"), F.greatest("chunk", "other").alias("b"), "chunk", "set_id", "copies", "shingles")
    )

    def compare(table: pa.Table) -> pa.Table:
        shingles = [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()]
        links = _links(shingles, percent)
        chunk = table["chunk"].to_numpy()
        across = chunk[:, None] != chunk if table["a"][0] != table["b"][0] else np.True_
        n_links = (links & across) @ table["copies"].to_numpy()
        label = np.arange(len(links))
        linked = links | np.eye(len(links), dtype=bool)
        while (label != (low := np.where(linked, label, len(label)).min(axis=1))).any():
            label = low[low]
        kept = np.flatnonzero(links.any(axis=1))
        return pa.table({
            "set_id": table["set_id"].take(kept), "linked_id": table["set_id"].take(label[kept]),
            "n_links": pa.array(n_links[kept], pa.int64()),
        })

    return members.groupBy("component", "a", "b").applyInArrow(compare, "set_id binary, linked_id binary, n_links long")


def _links(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which of the sets are linked, as a matrix; shared items are counted some columns at a time."""
    sizes = np.array([len(s) for s in sets])
    row = np.repeat(np.arange(len(sets)), sizes)
    _, column, found = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = found[column] > 1
    row, column = row[shared], np.unique(column[shared], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)))
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        a, b = np.searchsorted(column, [start, start + COLUMNS])
        present = np.zeros((len(sets), min(COLUMNS, int(column[b - 1]) - start + 1)), np.float32)
        present[row[a:b], column[a:b] - start] = 1
        common += present @ present.T
    links = 100 * common >= percent * (sizes[:, None] + sizes - common)
    np.fill_diagonal(links, False)
    return links
