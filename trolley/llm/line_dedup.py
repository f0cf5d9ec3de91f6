"""Removal of passages that repeat across documents, wherever in a line they stand.

A passage repeats if it has a run of ``SURE_WORDS`` words, a window, that
occurred before. Winnowing finds them without comparing all windows: of the
shorter runs of ``SEED_WORDS`` words in a window, the seeds, the one of least
hash is its fingerprint. Equal windows have equal fingerprints, and neighbours
mostly share one, so a text has about one fingerprint for every dozen words.

1. Fingerprints are counted. Those that occur once belong to no repeated window.
2. The places of the others are joined, and each match is extended both ways
   over all words that windows with this fingerprint reach. Inside a repeated
   passage the whole neighbourhood is the same, and later copies of it go.
3. At the ends of a passage it is not. There matches are extended window by
   window, so every window meets its own first copy, whatever its parts have in
   common with other documents.
4. What was found in a text is joined to runs, and these are deleted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trolley.llm.shingles import find_words, span_hashes, text_chunks
from trolley.sources.tables import materialize

SEED_WORDS = 25
SURE_WORDS = 50

#: Keys that hold more than this share of all rows are joined apart, so there are never more of them than its inverse.
COMMON = 1 / 10_000

_CUT = "struct<text:string,removed_lines:array<int>>"


def choose_seeds(words: np.ndarray, bounds: np.ndarray, seed_words: int,
                 sure_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The windows of the texts that ``bounds`` cut out of ``words``.

    Returns where each starts, where the seed that it chose starts, and the
    hashes of all seeds.
    """
    left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(words))
    starts = np.flatnonzero(left >= sure_words)
    if not len(starts):
        return starts, starts, np.zeros(0, np.uint64)
    at = np.arange(len(words) - seed_words + 1)
    seeds = span_hashes(words, at, at + seed_words, 3)
    # the least of 2, 4, 8... seeds from each one on, the first of equal ones
    width, least = 1, at
    n_seeds = sure_words - seed_words + 1
    while width < n_seeds:
        step = min(width, n_seeds - width)
        here, there = least[:-step], least[step:]
        least = np.where(seeds[here] <= seeds[there], here, there)
        width += step
    return starts, least[starts], seeds


def _fingerprints(seed_words: int, sure_words: int):
    """The fingerprints of texts: the windows that share one, its hash, and that of all words under them."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_chunks(batch.column(2)):
                words, begins, _ = find_words(data, offsets)
                bounds = np.searchsorted(begins, offsets)
                starts, chosen, seeds = choose_seeds(words, bounds, seed_words, sure_words)
                first = np.flatnonzero(np.append(True, chosen[1:] != chosen[:-1])[:len(chosen)])
                size = np.diff(np.append(first, len(chosen)))
                begin = starts[first]
                around = span_hashes(words, begin, begin + size - 1 + sure_words, 5)
                text = np.searchsorted(bounds, begin, side="right") - 1
                rows = pa.array(row + text)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), batch.column(1).take(rows), pa.array((begin - bounds[text]).astype(np.int32)),
                     pa.array(size.astype(np.int32)), pa.array(seeds[chosen[first]].view(np.int64)), pa.array(around.view(np.int64))],
                    names=["id", "version", "begin", "size", "seed", "around"])
    return read


def _windows(sure_words: int):
    """The hashes of the windows that are listed, as first one and number, beside each text."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_chunks(batch.column(2)):
                words, begins, _ = find_words(data, offsets)
                bounds = np.searchsorted(begins, offsets)
                places = batch.column(3).slice(row, len(offsets) - 1)
                begin, size = (x.to_numpy() for x in places.flatten().flatten())
                text = np.repeat(np.repeat(np.arange(len(places)), places.value_lengths().to_numpy()), size)
                at = np.repeat(begin - np.cumsum(size) + size, size) + np.arange(size.sum())
                starts = bounds[text] + at
                rows = pa.array(row + text)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(at.astype(np.int32)),
                     pa.array(span_hashes(words, starts, starts + sure_words, 5).view(np.int64))],
                    names=["id", "version", "begin", "window"])
    return read


def join_runs(begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping and adjoining runs as one each, in order."""
    order = np.argsort(begins, kind="stable")
    begins, ends = begins[order], np.maximum.accumulate(ends[order])
    new = np.append(True, begins[1:] > ends[:-1])
    return begins[new], ends[np.append(new[1:], True)]


def _joined(runs: pa.Array) -> pa.Array:
    done = [join_runs(*(x.to_numpy() for x in one.values.flatten())) for one in runs]
    offsets = np.cumsum([0, *(len(begins) for begins, _ in done)]).astype(np.int32)
    sides = [pa.array(np.concatenate([np.zeros(0, np.int32), *side])) for side in zip(*done)] or [pa.array([], pa.int32())] * 2
    return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(sides, names=["begin", "end"]))


def cut_runs(text: str, starts: np.ndarray, stops: np.ndarray) -> tuple[str, list[int]]:
    """A text without the given runs of words, and the numbers of the lines that go whole.

    A line goes with its line break when all its words do. Elsewhere a word goes
    with the blanks after it.
    """
    data = np.frombuffer(f"{text}\n".encode(), dtype=np.uint8)
    _, begins, ends = find_words(data, np.array([0, len(data)]))
    edges = np.zeros(len(begins) + 1, dtype=np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, stops, -1)
    gone = np.cumsum(edges)[:-1] > 0
    breaks = np.flatnonzero(data == ord("\n"))
    line = np.searchsorted(breaks, begins)
    left = np.bincount(line[~gone], minlength=len(breaks))
    whole = np.flatnonzero((np.bincount(line, minlength=len(breaks)) > 0) & (left == 0))
    until = np.minimum(np.append(begins[1:], len(data)), breaks[line])
    marks = np.zeros(len(data) + 1, dtype=np.int64)
    np.add.at(marks, np.concatenate([begins[gone], np.append(0, breaks + 1)[whole]]), 1)
    np.add.at(marks, np.concatenate([until[gone], breaks[whole] + 1]), -1)
    return data[np.cumsum(marks)[:-1] == 0].tobytes()[:-1].decode(), whole.tolist()


def _cut(texts: pa.Array, runs: pa.Array) -> pa.Array:
    done = [cut_runs(text.as_py(), *(x.to_numpy() for x in one.values.flatten())) if text.is_valid else (None, None)
            for text, one in zip(texts, runs)]
    return pa.StructArray.from_arrays([pa.array([text for text, _ in done], pa.string()),
                                       pa.array([lines for _, lines in done], pa.list_(pa.int32()))],
                                      names=["text", "removed_lines"])


def _join_groups(rows: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Join written rows to their groups (``key``, ``n`` rows, and more) without sending a very common key to one task.

    Such groups are few by definition: they are broadcast, and their rows stay where they are.
    """
    most = int(rows.count() * COMMON)
    common = F.broadcast(groups.filter(F.col("n") > most))
    return (rows.join(common, key).drop("n")
            .union(rows.join(common, key, "left_anti").join(groups.filter(F.col("n") <= most), key).drop("n")))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        seed_words: int = SEED_WORDS, sure_words: int = SURE_WORDS) -> DataFrame:
    """Delete passages that repeat an earlier one, in the same or another document.

    Words are equal if they differ in the case of A-Z only; the blanks and line
    breaks between them don't count.

    Returns the columns of ``docs`` with the text changed, and ``removed_lines``,
    the numbers of the lines deleted whole (from 0). Every repeated run of
    ``sure_words`` words or more loses its later copies, shorter ones stay. Where
    a text repeats itself without a gap, one round stays. Documents come in the
    order of their ids. NULL, empty and unique texts stay as they are, as do rows
    without an id. Rows that are equal in id and text count as one document and
    are changed alike.
    """
    version = F.xxhash64(F.col(text_col))
    plain = (docs.filter(F.col(id_col).isNotNull() & F.col(text_col).isNotNull())
             .select(F.col(id_col).cast("long").alias("id"), version.alias("version"), F.col(text_col).alias("text")))
    place = F.struct("id", "version", "begin")
    often = lambda rows, key: rows.groupBy(key).agg(F.count(F.lit(1)).alias("n")).filter("n > 1")

    found = materialize(plain.mapInArrow(_fingerprints(seed_words, sure_words),
                                         "id long, version long, begin int, size int, seed long, around long"), "fingerprints")
    matches = materialize(_join_groups(found, often(found, "seed"), "seed"), "repeated_fingerprints")
    around = materialize(matches.groupBy("seed", "around").agg(F.min(place).alias("first"), F.first("size").alias("size"),
                                                               F.count(F.lit(1)).alias("n")), "neighbourhoods")
    copies = (_join_groups(matches, around.filter("n > 1").select("around", "first", "n"), "around").filter(place != F.col("first"))
              .select("id", "version", "begin", (F.col("begin") + F.col("size") + (sure_words - 1)).alias("end")))
    # written first, so that the planner knows their size when it joins them to the texts
    partly = materialize(_join_groups(around.drop("n"), often(around, "seed"), "seed").groupBy("first.id", "first.version")
                         .agg(F.collect_list(F.struct("first.begin", "size")).alias("places")), "passage_ends")
    windows = materialize(plain.join(partly, ["id", "version"]).select("id", "version", "text", "places")
                          .mapInArrow(_windows(sure_words), "id long, version long, begin int, window long"), "passage_windows")
    firsts = windows.groupBy("window").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    later = (_join_groups(windows, firsts, "window").filter(place != F.col("first"))
             .select("id", "version", "begin", (F.col("begin") + sure_words).alias("end")))
    runs = F.arrow_udf(_joined, "array<struct<begin:int,end:int>>")
    gone = materialize(copies.union(later).groupBy(F.col("id").alias("_gone_id"), F.col("version").alias("_gone_version"))
                       .agg(F.collect_list(F.struct("begin", "end")).alias("_gone"))
                       .withColumn("_gone", runs("_gone")), "repeated_runs")
    joined = docs.join(gone, (F.col(id_col).cast("long") == F.col("_gone_id")) & (version == F.col("_gone_version")), "left")
    # only texts that change are sent to Python, and once, however many columns are read of what comes back
    cut = F.arrow_udf(_cut, _CUT).asNondeterministic()
    changed = joined.withColumn("_cut", cut(F.when(F.col("_gone").isNotNull(), F.col(text_col)), F.col("_gone")))
    text = F.when(F.col("_gone").isNull(), F.col(text_col)).otherwise(F.col("_cut.text"))
    return changed.select(*[text.alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns if c != "removed_lines"],
                          F.coalesce("_cut.removed_lines", F.array().cast("array<int>")).alias("removed_lines"))


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the later copies of repeated passages."""
    return drop_repeated_lines(spark.read.parquet(f"{data_dir}/documents.parquet"))
