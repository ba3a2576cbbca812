"""Exact clustering of integer vectors around centroids, by counting common bits.

The 64 components of a vector are kept as bit planes: plane i holds bit i of every component
in one 64-bit word. The dot product of two vectors is then a weighted sum of the bits
that their planes have in common, and a vector of small integers takes a few words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeaudit.llm.storage import written

COMPONENTS = 64
#: Larger components could give distances beyond 64 bits.
LARGEST = 1 << 27


def to_planes(vectors: np.ndarray) -> np.ndarray:
    """The bit planes of integer vectors, lowest bit first; the last plane is the sign."""
    lowest, highest = int(vectors.min(initial=0)), int(vectors.max(initial=0))
    width = max(highest.bit_length(), (-lowest - 1).bit_length() if lowest < 0 else 0) + 1
    bits = (vectors[:, None, :] >> np.arange(width)[:, None]) & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little").view("<u8")[:, :, 0]


def plane_weights(width: int) -> np.ndarray:
    """What a bit of each plane is worth: powers of two, the sign's negative."""
    weights = 1 << np.arange(width, dtype=np.int64)
    weights[-1:] *= -1
    return weights


def from_planes(planes: np.ndarray) -> np.ndarray:
    """The integer vectors that ``to_planes`` packed."""
    bits = np.unpackbits(np.ascontiguousarray(planes, "<u8").view(np.uint8), axis=1, bitorder="little")
    return np.einsum("p,npc->nc", plane_weights(planes.shape[1]), bits.reshape(*planes.shape, COMPONENTS), dtype=np.int64)


def dot_products(planes: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Dot products of vectors given as planes; the leading axes are matched as numpy broadcasts them."""
    total = np.int64(0)
    for i, left in enumerate(plane_weights(planes.shape[-1])):
        for j, right in enumerate(plane_weights(others.shape[-1])):
            total = total + left * right * np.bitwise_count(planes[..., i] & others[..., j]).astype(np.int64)
    return total


def nearest(planes: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid, the first of equals, and its squared distance."""
    around = centroids[None, :, :]
    distances = dot_products(planes, planes)[:, None] - 2 * dot_products(planes[:, None, :], around) + dot_products(around, around)
    cluster = distances.argmin(axis=1)
    return cluster, distances[np.arange(len(planes)), cluster]


def _read_planes(column: pa.Array) -> np.ndarray:
    """Planes of a batch; vectors packed with fewer planes repeat their sign plane."""
    parts = [np.frombuffer(x, "<u8") for x in column.to_pylist()]
    sizes = np.array([len(x) for x in parts], np.int64)
    last = np.cumsum(sizes)[:, None] - 1
    wanted = (last + 1 - sizes[:, None]) + np.arange(sizes.max(initial=1))
    return np.concatenate([np.empty(0, "<u8"), *parts])[np.minimum(wanted, last)]


def packed_vectors(vectors: DataFrame, scale: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(vec_id, planes): vectors with each component x turned into floor(scale * x).

    Vectors without exactly 64 components, all of them finite numbers, are left out, and so
    are those with a component beyond 2**27 once scaled. Rows given twice stay twice.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.equal(pc.list_value_length(batch["vector"]), COMPONENTS))
            components = batch["vector"].flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, COMPONENTS)
            scaled = np.floor(scale * components)
            fine = (np.abs(scaled) <= LARGEST).all(axis=1)  # false for nan, which a null becomes
            planes = to_planes(scaled[fine].astype(np.int64))
            yield pa.record_batch({"vec_id": batch["vec_id"].filter(pa.array(fine)), "planes": pa.array([x.tobytes() for x in planes], pa.binary())})

    id_type = vectors.schema[id_col].dataType.simpleString()
    return vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("vector")).mapInArrow(pack, f"vec_id {id_type}, planes binary")


def _cluster_sums(packed: DataFrame, centroids: np.ndarray) -> dict[int, tuple[int, int, list[int]]]:
    """Number of vectors, sum of distances and componentwise sums of each non-empty cluster.

    Every task adds up its own vectors; Spark adds the tasks up, and one row per cluster is collected.
    """
    around = to_planes(centroids)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, inertia, sums = np.zeros(len(around), np.int64), np.zeros(len(around), np.int64), np.zeros((len(around), COMPONENTS), np.int64)
        for planes in (_read_planes(batch["planes"]) for batch in batches if batch.num_rows):
            cluster, distance = nearest(planes, around)
            vectors = from_planes(planes)
            for k in np.unique(cluster):
                counts[k] += (cluster == k).sum()
                inertia[k] += distance[cluster == k].sum()
                sums[k] += vectors[cluster == k].sum(axis=0)
        filled = np.flatnonzero(counts)
        yield pa.record_batch({
            "cluster": pa.array(filled, pa.int32()), "n": pa.array(counts[filled]), "inertia": pa.array(inertia[filled]),
            "sums": pa.array(sums[filled].tolist(), pa.list_(pa.int64())),
        })

    partial = packed.select("planes").mapInArrow(add_up, "cluster int, n long, inertia long, sums array<long>")
    sums = F.array(*[F.sum(F.col("sums")[i]) for i in range(COMPONENTS)])
    rows = partial.groupBy("cluster").agg(F.sum("n").alias("n"), F.sum("inertia").alias("inertia"), sums.alias("sums")).collect()
    return {row.cluster: (row.n, row.inertia, row.sums) for row in rows}


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, scale: int = 64, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid) of each vector of ``packed_vectors``.

    The centroids start as the vectors with the smallest SHA-256 of ``1:<id>``; vectors without an id
    come last. Each round assigns every vector to its nearest centroid by squared distance, the first
    of equals, and moves each centroid to the rounded-down mean of its vectors; one without vectors
    stays. Fewer vectors than ``clusters`` give fewer centroids, and an empty table no rows. All
    arithmetic is exact, so reruns agree. Only the centroids pass through the driver.
    """
    packed = written(packed_vectors(vectors, scale, id_col, vector_col), "vectors")
    draw = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    first = packed.orderBy(draw.asc_nulls_last(), "planes").limit(clusters).collect()
    centroids = np.array([from_planes(np.frombuffer(row.planes, "<u8")[None, :])[0] for row in first], np.int64).reshape(-1, COMPONENTS)
    for _ in range(rounds):
        for cluster, (n, _, sums) in _cluster_sums(packed, centroids).items():
            centroids[cluster] = [total // n for total in sums]
    inertia = {cluster: total for cluster, (_, total, _) in _cluster_sums(packed, centroids).items()}
    around = to_planes(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cluster, distance = nearest(_read_planes(batch["planes"]), around)
                yield pa.record_batch({"vec_id": batch["vec_id"], "cluster": pa.array(cluster, pa.int32()), "distance": pa.array(distance)})

    id_type = packed.schema["vec_id"].dataType.simpleString()
    assigned = packed.mapInArrow(assign, f"vec_id {id_type}, cluster int, distance long")
    facts = [(k, total, sum(inertia.values()), centroids[k].tolist()) for k, total in inertia.items()]
    described = packed.sparkSession.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return assigned.join(F.broadcast(described), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
