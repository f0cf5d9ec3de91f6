"""Near-duplicate documents by SuperMinHash signatures.

1. Each document becomes its set of distinct five-word shingles. Documents
   with equal sets collapse to one before anything else is compared.
2. A SuperMinHash signature visits, for each shingle, the slots in the
   shingle's own pseudo-random order; the value it offers to its k-th slot is
   k plus a fraction. Once every slot is taken no later visit can win, so the
   work stops early: long documents need a single visit per shingle.
3. Signatures are cut into bands. Documents that share a band are candidates;
   a union-find over those collisions gives candidate groups.
4. Within a candidate group links are confirmed on the full sets. A search
   that starts at one document and always compares with the documents not yet
   reached finds the exact groups without listing pairs. Groups whose sets
   exceed ``BLOCK_SHINGLES`` are cut into blocks, and every pair of blocks is
   searched by a task of its own.
5. A second union-find joins the confirmed links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trolley.llm.components import connected_components
from trolley.llm.shingles import mix, shingle_sets, text_chunks
from trolley.sources.tables import materialize

SLOTS = 256
BAND_ROWS = 7
BANDS = SLOTS // BAND_ROWS
MIN_PERCENT = 85
BLOCK_SHINGLES = 2_000_000

_U = np.uint64
_EMPTY = _U(0xFFFFFFFFFFFFFFFF)
_STEP = _U(0x9E3779B97F4A7C15)


def signatures(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """SuperMinHash signatures (rows of ``SLOTS`` values) of the sets that ``offsets`` cut out."""
    counts = np.diff(offsets)
    slots = np.full((len(counts), SLOTS), _EMPTY, dtype=np.uint64)
    flat = slots.reshape(-1)
    row = np.repeat(np.arange(len(counts)), counts)
    values = shingles
    order = mix(values ^ _STEP)
    slot, stride = order & _U(SLOTS - 1), (order >> _U(32)) | _U(1)
    steps = np.arange(1, SLOTS + 1, dtype=np.uint64) * _STEP
    for visit in range(SLOTS):
        fraction = mix(values + steps[visit]) >> _U(8)
        np.minimum.at(flat, row * SLOTS + slot.astype(np.int64), fraction | _U(visit << 56))
        open_rows = (slots == _EMPTY).any(axis=1)
        alive = open_rows[row]
        if not alive.any():
            break
        if not alive.all():
            row, values, slot, stride = row[alive], values[alive], slot[alive], stride[alive]
        slot = (slot + stride) & _U(SLOTS - 1)
    return slots


def band_keys(slots: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of each signature."""
    keys = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64) * _STEP, (len(slots), 1))
    bands = slots[:, :BANDS * BAND_ROWS].reshape(len(slots), BANDS, BAND_ROWS)
    for k in range(BAND_ROWS):
        keys = mix(keys ^ bands[:, :, k]) * _U(0xFF51AFD7ED558CCD)
    return keys


def _set_sums(shingles: np.ndarray, offsets: np.ndarray, salt: int) -> np.ndarray:
    sums = np.concatenate([[_U(0)], np.cumsum(mix(shingles ^ _U(salt)))])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, offsets in text_chunks(batch.column(1)):
            shingles, bounds = shingle_sets(data, offsets)
            keys = band_keys(signatures(shingles, bounds))
            n = len(offsets) - 1
            digests = [_set_sums(shingles, bounds, salt).view(np.int64) for salt in (0x5DEECE66D, 0xB5297A4D)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, n), pa.array(np.diff(bounds), pa.int64()),
                 pa.array(digests[0]), pa.array(digests[1]),
                 pa.ListArray.from_arrays(np.arange(0, (n + 1) * BANDS, BANDS, dtype=np.int32),
                                          pa.array(keys.reshape(-1).view(np.int64)))],
                names=["id", "n_shingles", "set_a", "set_b", "bands"])


def linked_groups(shingles: np.ndarray, offsets: np.ndarray, min_percent: int) -> np.ndarray:
    """For each set, the first set of its group; sets are linked when 100 times their
    intersection is at least ``min_percent`` times their union. Empty sets stay alone."""
    counts = np.diff(offsets)
    group = np.arange(len(counts))
    _, items = np.unique(shingles, return_inverse=True)
    marked = np.zeros(len(items) and int(items.max()) + 1, dtype=bool)
    rest = np.flatnonzero(counts)
    rest_items = items
    while len(rest) > 1:
        queue, root = [rest[0]], rest[0]
        rest_items, rest = rest_items[counts[root]:], rest[1:]
        while queue and len(rest):
            at = queue.pop()
            own = items[offsets[at]:offsets[at + 1]]
            marked[own] = True
            begins = np.concatenate([[0], np.cumsum(counts[rest])[:-1]])
            shared = np.add.reduceat(marked[rest_items], begins, dtype=np.int64)
            marked[own] = False
            linked = 100 * shared >= min_percent * (counts[at] + counts[rest] - shared)
            if linked.any():
                found = rest[linked]
                group[found] = root
                queue.extend(found.tolist())
                rest_items = rest_items[np.repeat(~linked, counts[rest])]
                rest = rest[~linked]
    return group


def _confirm(min_percent: int):
    def confirm(table: pa.Table) -> pa.Table:
        ids = table.column("id").combine_chunks()
        parts = [shingle_sets(data, offsets) for _, data, offsets
                 in text_chunks(table.column("text").combine_chunks())]
        counts = np.concatenate([np.diff(bounds) for _, bounds in parts])
        group = linked_groups(np.concatenate([s for s, _ in parts]),
                              np.concatenate([[0], np.cumsum(counts)]), min_percent)
        moved = np.flatnonzero(group != np.arange(len(group)))
        return pa.table({"a": ids.take(pa.array(moved)), "b": ids.take(pa.array(group[moved]))})
    return confirm


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          min_percent: int = MIN_PERCENT,
                          block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``min_percent`` or more.

    Returns one row per input row: the id, ``n_shingles``, ``component_id``
    (the smallest id reachable over links, its own included) and ``kept``
    (whether it is that smallest one). NULL texts and texts without words have
    no shingles and stay alone. Rows that share an id are grouped each by its own
    text; a row without an id stays alone with a NULL component and is kept. Other
    columns of ``docs`` play no part.

    Two documents of exactly the threshold's similarity share a band but for
    about one pair in a million at 85 %, and two in 10,000 at 80 %; more similar
    ones are missed still more rarely.
    """
    plain = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = materialize(
        plain.mapInArrow(_sketch, "id long, n_shingles long, set_a long, set_b long, bands array<long>"),
        "document_sketches")
    filled = sketches.filter("n_shingles > 0 AND id IS NOT NULL")
    sets = ["n_shingles", "set_a", "set_b"]
    # equal sets share all bands, so any of the copies' bands will do
    first = materialize(filled.groupBy(*sets).agg(F.min("id").alias("id"), F.first("bands").alias("bands")),
                        "distinct_sets")
    hits = first.select("id", F.explode("bands").alias("band"))
    shared = hits.groupBy("band").agg(F.min("id").alias("least"), F.max("id").alias("most")).filter("least < most")
    candidates = connected_components(hits.join(shared.select("band", "least"), "band")
                                      .filter("id > least").select("id", "least"))
    grouped = candidates.union(candidates.select("component", "component").distinct()).toDF("id", "cluster")
    sized = grouped.join(first.groupBy("id").agg(F.max("n_shingles").alias("n")), "id")
    blocks = sized.groupBy("cluster").agg(F.ceil(F.sum("n") / block_shingles).alias("n_blocks"))
    placed = (grouped.join(blocks, "cluster")
              .withColumn("block", F.pmod(F.xxhash64("id"), F.col("n_blocks")))
              .select("id", "cluster", "block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1))
                      .alias("other"))
              .select("id", "cluster", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))
    links = (plain.join(placed, "id").groupBy("cluster", "low", "high")
             .applyInArrow(_confirm(min_percent), "a long, b long"))
    groups = connected_components(links)
    members = (first.join(groups, first["id"] == groups["node"], "left")
               .select(*sets, F.coalesce("component", "id").alias("component")))
    return (sketches.join(members, sets, "left")
            .select(F.col("id").alias(id_col), "n_shingles",
                    F.coalesce("component", "id").alias("component_id"),
                    F.coalesce(F.coalesce("component", "id") == F.col("id"), F.lit(True)).alias("kept")))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups over all documents."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
