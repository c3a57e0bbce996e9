"""Exact k-means over integer vectors, with distances looked up by subvector.

Vectors are stored in chunks.  A chunk splits the dimensions into blocks and keeps each
block's distinct subvectors in a dictionary, without loss; every vector is then a row of
codes.  Where whole stretches of vectors repeat, blocks are wide; where they don't, blocks
shrink down to one dimension, whose few thousand possible values always repeat.

In each round a task computes the distances of the dictionaries' subvectors to the
centroids once, adds them up by code for every vector, and sums clusters by counting codes.
Tasks send one sum for each centroid and dimension; vectors are never shuffled.

Defined results: vectors that are null, of another length, or hold a null, infinite or
undefined component are left out; equal distances go to the smaller centroid number;
repeated rows count each time; fewer vectors than centroids give as many centroids as
vectors; no vectors give no rows.  Components beyond +-131072 would overflow squared
distances, and raise an error.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.session import new_work_dir
from farebox.sources.files import read_table

DIMENSIONS = 64
CENTROIDS = 8
ROUNDS = 10
SEED = 3
# Steps per unit of a component.
SCALE = 1024
LARGEST = 2**27
# Vectors of one chunk; their codes fit into 16 bits.
CHUNK_VECTORS = 16_384


def usable_vectors(vectors: DataFrame, vec_id: str, vector: str, dimensions: int) -> DataFrame:
    """Ids and vectors (as ``id`` and ``vector``) of the right length with finite components only."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return vectors.where((F.size(vector) == dimensions) & finite).select(
        F.col(vec_id).alias("id"), F.col(vector).cast("array<double>").alias("vector"))


def to_steps(values: np.ndarray) -> np.ndarray:
    """Components as whole steps, rounded down."""
    steps = np.floor(values * SCALE)
    if len(steps) and np.abs(steps).max() > LARGEST:
        raise ValueError(f"a component lies beyond +-{LARGEST // SCALE}")
    return steps.astype(np.int32)


def encode_blocks(rows: np.ndarray) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """First dimension, distinct subvectors and codes of each block, from left to right."""
    blocks, todo = [], [(0, rows.shape[1])]
    while todo:
        start, stop = todo.pop()
        part = np.ascontiguousarray(rows[:, start:stop])
        values = pa.FixedSizeBinaryArray.from_buffers(pa.binary(part.strides[0]), len(part), [None, pa.py_buffer(part)])
        encoded = values.dictionary_encode()
        if 2 * len(encoded.dictionary) > len(part) and stop - start > 1:
            middle = (start + stop) // 2
            todo += [(middle, stop), (start, middle)]
            continue
        distinct = np.frombuffer(b"".join(encoded.dictionary.to_pylist()), np.int32).reshape(-1, stop - start)
        blocks.append((start, distinct, encoded.indices.to_numpy().astype(np.uint16)))
    return blocks


def store_encoded(vectors: DataFrame, path: str) -> DataFrame:
    """Write usable vectors as encoded chunks, one row each, and read them back."""
    id_type = vectors.schema["id"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps = to_steps(batch.column("vector").flatten().to_numpy()).reshape(batch.num_rows, -1)
            for at in range(0, batch.num_rows, CHUNK_VECTORS):
                ids = batch.column("id").slice(at, CHUNK_VECTORS)
                starts, distinct, codes = zip(*encode_blocks(steps[at : at + CHUNK_VECTORS]))
                yield pa.RecordBatch.from_pylist([{
                    "ids": ids.to_pylist(), "starts": starts, "sizes": [len(d) for d in distinct],
                    "subvectors": b"".join(d.tobytes() for d in distinct), "codes": b"".join(c.tobytes() for c in codes),
                }], schema=pa.schema([("ids", pa.list_(ids.type)), ("starts", pa.list_(pa.int32())), ("sizes", pa.list_(pa.int32())),
                                      ("subvectors", pa.binary()), ("codes", pa.binary())]))

    vectors.mapInArrow(
        run, f"ids array<{id_type}>, starts array<int>, sizes array<int>, subvectors binary, codes binary").write.parquet(path)
    return vectors.sparkSession.read.parquet(path)


def _chunks(batches: Iterable[pa.RecordBatch], dimensions: int) -> Iterator[tuple[pa.Array, list]]:
    """Ids and blocks of each stored chunk."""
    for batch in batches:
        for row in range(batch.num_rows):
            ids, starts, sizes, subvectors, codes = (batch.column(name)[row] for name in ("ids", "starts", "sizes", "subvectors", "codes"))
            codes = np.frombuffer(codes.as_py(), np.uint16).reshape(-1, len(ids))
            subvectors, blocks, at = np.frombuffer(subvectors.as_py(), np.int32), [], 0
            starts = starts.as_py()
            for start, stop, size, code in zip(starts, [*starts[1:], dimensions], sizes.as_py(), codes):
                blocks.append((start, subvectors[at : at + size * (stop - start)].reshape(size, -1).astype(np.int64), code))
                at += size * (stop - start)
            yield ids.values, blocks


def nearest_centroids(blocks: list, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of the centroid nearest to each vector of a chunk."""
    total = np.zeros((len(blocks[0][2]), len(centroids)), np.int64)
    for start, distinct, codes in blocks:
        gaps = distinct[:, None, :] - centroids[None, :, start : start + distinct.shape[1]]
        total += (gaps * gaps).sum(axis=2)[codes]
    nearest = total.argmin(axis=1)
    return nearest, total[np.arange(len(total)), nearest]


def move_centroids(encoded: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid's new place: the exact mean of its vectors, rounded down; one without vectors stays."""
    k, dimensions = centroids.shape

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last column counts vectors.
        sums = np.zeros((k, dimensions + 1), np.int64)
        for _, blocks in _chunks(batches, dimensions):
            nearest, _ = nearest_centroids(blocks, centroids)
            sums[:, -1] += np.bincount(nearest, minlength=k)
            for start, distinct, codes in blocks:
                used = np.bincount(nearest * len(distinct) + codes, minlength=k * len(distinct)).reshape(k, -1)
                sums[:, start : start + distinct.shape[1]] += used @ distinct
        cluster, dimension = np.divmod(np.arange(sums.size), dimensions + 1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(cluster, pa.int32()), pa.array(dimension, pa.int32()), pa.array(sums.ravel())], names=["cluster", "dimension", "total"])

    sums = np.zeros((k, dimensions + 1), object)
    totals = encoded.mapInArrow(run, "cluster int, dimension int, total bigint").groupBy("cluster", "dimension")
    for row in totals.agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect():
        sums[row["cluster"], row["dimension"]] = int(row["total"])
    return np.array([
        [total // row[-1] for total in row[:-1]] if row[-1] else old for row, old in zip(sums, centroids.tolist())], np.int64)


def assign(encoded: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Every vector's ``id``, nearest ``cluster`` and squared ``distance``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, blocks in _chunks(batches, centroids.shape[1]):
            nearest, distance = nearest_centroids(blocks, centroids)
            yield pa.RecordBatch.from_arrays([ids, pa.array(nearest, pa.int32()), pa.array(distance)], names=["id", "cluster", "distance"])

    id_type = encoded.schema["ids"].dataType.elementType.simpleString()
    return encoded.mapInArrow(run, f"id {id_type}, cluster int, distance bigint")


def first_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The vectors whose seeded id hashes come first."""
    order = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("id").cast("string")), 256)
    chosen = vectors.orderBy(order, "vector").limit(k).collect()
    return to_steps(np.array([row["vector"] for row in chosen])).astype(np.int64)


def cluster_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", dimensions: int = DIMENSIONS,
                    k: int = CENTROIDS, rounds: int = ROUNDS, seed: int = SEED) -> tuple[DataFrame, np.ndarray]:
    """The assignment of all usable vectors (``id``, ``cluster``, ``distance``) and the final centroids."""
    spark = vectors.sparkSession
    usable = usable_vectors(vectors, vec_id, vector, dimensions)
    centroids = first_centroids(usable, k, seed)
    if not len(centroids):
        return usable.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids
    encoded = store_encoded(usable, new_work_dir(spark, "encoded-vectors"))
    for _ in range(rounds):
        moved = move_centroids(encoded, centroids)
        if np.array_equal(moved, centroids):
            break  # further rounds would change nothing
        centroids = moved
    return assign(encoded, centroids), centroids


def cluster_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's cluster and distance, with the spread of its cluster and of all clusters."""
    assigned, centroids = cluster_vectors(read_table(spark, data_dir, "embeddings"))
    path = new_work_dir(spark, "assigned-vectors")
    assigned.write.parquet(path)
    assigned = spark.read.parquet(path)
    spread = {row["cluster"]: row["spread"] for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("spread")).collect()}
    digests = [hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in centroids.tolist()]
    clusters = spark.createDataFrame(
        [(number, spread.get(number, 0), sum(spread.values()), digest) for number, digest in enumerate(digests)],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(clusters), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
