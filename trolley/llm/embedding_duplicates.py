"""Near-duplicate embeddings by cross-polytope hashing.

A vector is rotated by three rounds of random signs and a fast Hadamard
transform; the coordinate of largest size, with its sign, is its hash. Two
such hashes make a bucket of one table. Each vector also goes to the buckets
that its second-best coordinates name (multiprobe). Vectors that share a
bucket are compared by their cosine, in double precision.

Equal vectors collapse to one before that. Buckets are compared as blocks of
at most ``BLOCK`` vectors, every pair of blocks by itself, and each compared
block gives counts and a spanning forest of its links, never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trolley.llm.components import connected_components
from trolley.llm.shingles import mix
from trolley.sources.tables import materialize

MIN_COSINE = 0.9
TABLES = 16
PROBES = 3
BLOCK = 2048
#: So many near pairs are worked on at once.
PAIRS = 1 << 20
SEED = 11


def hadamard(x: np.ndarray) -> np.ndarray:
    """The Hadamard transform of each row; rows have a power of two as their size."""
    n, size = x.shape
    step = 1
    while step < size:
        x = x.reshape(n, size // (2 * step), 2, step)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2)
        step *= 2
    return x.reshape(n, size)


def bucket_keys(vectors: np.ndarray) -> np.ndarray:
    """The buckets of each vector: an array of vectors x tables x probes."""
    n, dimensions = vectors.shape
    size = 1 << max(1, dimensions - 1).bit_length()
    padded = np.zeros((n, size), dtype=np.float32)
    padded[:, :dimensions] = vectors
    signs = np.random.default_rng(SEED).integers(0, 2, (TABLES, 2, 3, size)).astype(np.float32) * 2 - 1
    keys = np.empty((n, TABLES, PROBES), dtype=np.uint64)
    rows = np.arange(n)
    for table in range(TABLES):
        best, second = [], []
        for rounds in signs[table]:
            turned = padded
            for sign in rounds:
                turned = hadamard(turned * sign)
            height = np.abs(turned)
            for found in (best, second):
                top = height.argmax(axis=1)
                found.append(2 * top + (turned[rows, top] > 0))
                height[rows, top] = -1
        for probe, (a, b) in enumerate(((best[0], best[1]), (second[0], best[1]), (best[0], second[1]))):
            keys[:, table, probe] = (dimensions * TABLES + table) * (4 * size * size) + a * 2 * size + b
    return mix(keys)


def _unit_rows(column: pa.Array) -> np.ndarray:
    values = np.asarray(column.flatten(), dtype=np.float64).reshape(len(column), -1)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = np.asarray(batch.column(1).value_lengths())
        for dimensions in np.unique(sizes):
            part = batch.filter(pa.array(sizes == dimensions))
            keys = bucket_keys(_unit_rows(part.column(1))).reshape(len(part), -1).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.ListArray.from_arrays(np.arange(len(part) + 1, dtype=np.int32) * keys.shape[1],
                                                          pa.array(keys.reshape(-1)))], names=["id", "buckets"])


def _first_meeting(a: np.ndarray, b: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    """Whether each pair's bucket is the first one that its vectors share."""
    same = np.zeros((len(a), TABLES * PROBES), dtype=bool)
    for probe in range(PROBES):
        same.reshape(len(a), TABLES, PROBES)[:] |= a == np.roll(b, probe, axis=2)
    return a.reshape(len(a), -1)[np.arange(len(a)), same.argmax(axis=1)] == buckets


def near_pairs(vectors: np.ndarray, side: np.ndarray, crossed: np.ndarray, bounds: np.ndarray,
               min_cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The rows of near vectors within each run of rows that ``bounds`` cut out.

    A ``crossed`` run holds two blocks, told apart by ``side``, which are
    compared with each other only. At most about ``PAIRS`` pairs come at once,
    unless one run has more.
    """
    found, size = [], 0
    for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if end - begin < 2:
            continue
        if crossed[begin]:
            left, right = begin + np.flatnonzero(~side[begin:end]), begin + np.flatnonzero(side[begin:end])
            a, b = np.nonzero(vectors[left] @ vectors[right].T >= min_cosine)
            a, b = left[a], right[b]
        else:
            own = vectors[begin:end]
            a, b = np.nonzero(own @ own.T >= min_cosine)
            a, b = a[a < b] + begin, b[a < b] + begin
        if len(a):
            found.append((a, b))
            size += len(a)
        if size >= PAIRS:
            yield tuple(map(np.concatenate, zip(*found)))
            found, size = [], 0
    if found:
        yield tuple(map(np.concatenate, zip(*found)))


def bucket_links(ids: np.ndarray, weights: np.ndarray, vectors: np.ndarray, buckets: np.ndarray,
                 pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Per row, the weight of its links that first meet in its bucket, and the smallest id it reaches there."""
    counts, labels = np.zeros(len(ids), np.int64), ids.copy()
    for a, b in pairs:
        # the smaller id first, so that every bucket agrees on which meeting is the first
        a, b = np.where(ids[a] < ids[b], a, b), np.where(ids[a] < ids[b], b, a)
        rows, place = np.unique(np.concatenate([a, b]), return_inverse=True)
        keys = bucket_keys(vectors[rows])
        for k in range(0, len(a), 1 << 16):
            x, y = a[k:k + (1 << 16)], b[k:k + (1 << 16)]
            first = _first_meeting(keys[place[k:k + len(x)]], keys[place[len(a) + k:len(a) + k + len(x)]], buckets[x])
            np.add.at(counts, x[first], weights[y[first]])
            np.add.at(counts, y[first], weights[x[first]])
        before = None
        while before is None or not np.array_equal(before, labels):
            before = labels.copy()
            np.minimum.at(labels, a, labels[b])
            np.minimum.at(labels, b, labels[a])
    return counts, labels


def _run_starts(rows: pa.Table) -> np.ndarray:
    """Where the bucket or its pair of blocks changes."""
    keys = [np.asarray(rows.column(name)) for name in ("bucket", "low", "high")]
    return np.concatenate([[0], 1 + np.flatnonzero(np.any([k[1:] != k[:-1] for k in keys], axis=0))])


def _whole_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of some thousand rows that end where a run of rows does; rows arrive sorted."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size >= 2 * BLOCK:
            rows = pa.Table.from_batches(held)
            last = int(_run_starts(rows)[-1])
            if last:
                yield rows.slice(0, last)
            held, size = rows.slice(last).to_batches(), size - last
    if size:
        yield pa.Table.from_batches(held)


def _compare(min_cosine: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_runs(batches):
            sizes = np.asarray(table.column("vector").combine_chunks().value_lengths())
            for dimensions in np.unique(sizes):
                rows = table.filter(pa.array(sizes == dimensions))
                ids, weights, low, high, block = (np.asarray(rows.column(name))
                                                  for name in ("id", "weight", "low", "high", "block"))
                vectors = _unit_rows(rows.column("vector").combine_chunks())
                pairs = near_pairs(vectors, block == high, low != high, np.append(_run_starts(rows), len(rows)), min_cosine)
                counts, labels = bucket_links(ids, weights, vectors, np.asarray(rows.column("bucket")).view(np.uint64), pairs)
                linked = (counts > 0) | (labels != ids)
                if linked.any():
                    yield pa.RecordBatch.from_arrays([pa.array(x[linked]) for x in (ids, counts, labels)],
                                                     names=["id", "n", "reached"])
    return compare


def embedding_groups(embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                     min_cosine: float = MIN_COSINE, block: int = BLOCK) -> DataFrame:
    """Link vectors whose cosine is at least ``min_cosine`` and group them.

    Returns one row per input row: the id, ``n_links`` (other rows linked
    directly), ``component_id`` (the smallest id reachable over links, its own
    included) and ``kept`` (whether it is that smallest one). Vectors that are
    NULL, empty or zero or hold NULL, infinite or NaN components link with
    nothing, as do vectors of different sizes with each other. A row without an
    id still counts as a link of its equals. No pair below the threshold is
    linked; at the threshold about one pair in thousands is missed, fewer above.
    """
    # floats are shuffled as they are, half the size of doubles; tasks widen them before they compare
    floats = embeddings.schema[vector_col].dataType.simpleString() == "array<float>"
    vector = F.col(vector_col) if floats else F.col(vector_col).cast("array<double>")
    good = ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    good &= F.exists(vector, lambda x: x != 0)
    rows = embeddings.select(F.col(id_col).cast("long").alias("id"),
                             F.when(good, vector).alias("vector"))
    distinct = materialize(rows.filter("vector IS NOT NULL").groupBy("vector")
                           .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("weight")).filter("id IS NOT NULL"),
                           "distinct_vectors")
    placed = materialize(distinct.select("id", "vector").mapInArrow(_assign, "id long, buckets array<long>")
                         .select("id", F.explode(F.array_distinct("buckets")).alias("bucket")), "vector_buckets")
    shared = (placed.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
              .select("bucket", F.ceil(F.col("n") / block).alias("n_blocks")))
    own, other = F.col("block"), F.col("other")
    blocks = (placed.join(shared, "bucket").withColumn("block", F.pmod(F.xxhash64("id"), F.col("n_blocks")))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1)))
              .select("bucket", F.least(own, other).alias("low"), F.greatest(own, other).alias("high"), "block", "id"))
    links = materialize(blocks.join(distinct, "id").select("bucket", "low", "high", "block", "id", "weight", "vector")
                        .repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high")
                        .mapInArrow(_compare(min_cosine), "id long, n long, reached long"), "vector_links")
    counts = links.groupBy("id").agg(F.sum("n").alias("n"))
    groups = connected_components(links.select("id", "reached"))
    known = (distinct.join(counts, "id", "left").join(groups, F.col("id") == F.col("node"), "left")
             .select("vector", (F.coalesce("n", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
                     F.coalesce("component", "id").alias("component")))
    component = F.coalesce("component", "id")
    return rows.join(known, "vector", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups over all embeddings."""
    return embedding_groups(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
