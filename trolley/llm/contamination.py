"""Benchmark texts found in documents, by the Wu-Manber search for many patterns.

A benchmark item is looked for by its windows of ten consecutive words; an
item of fewer words is one window. Words are runs of digits, letters and
characters beyond ASCII, and A-Z count as a-z, so punctuation and line breaks
don't hide a copy.

Words take the place of characters. The last two words under a window decide
how far it can move on: a shift table holds the distance to the next place
where these two could stand in any item, which is the whole window for most of
them. Where the shift is zero, the two words pick a bucket of item windows, a
hash of the whole window picks from the bucket, and a comparison word by word
confirms the occurrence. Many stretches of text are searched side by side, as
numpy arrays.

The items are searched for in blocks of bounded size, so they may outgrow a
machine; documents are never compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trolley.llm.shingles import TERM_BYTE, find_words, mix, text_chunks
from trolley.sources.tables import materialize

WINDOW_WORDS = 10
#: How many words decide the shift.
SUFFIX_WORDS = 2
#: Item text searched for at once; its tables take about eight times as much memory in every task.
BLOCK_BYTES = 4 << 20
#: Window starts that one of the stretches searched side by side holds.
STRETCH = 128

_U = np.uint64
_SPANS = "array<struct<first:int,last:int,start:int,end:int>>"


def _combine(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` words from each start on."""
    total = np.zeros(len(starts), dtype=np.uint64)
    for k in range(length):
        total = mix(total + words[starts + k])
    return total


def _expand(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each count ``n`` at ``k``: ``k`` repeated ``n`` times, and 0 to ``n - 1``."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)


class WindowSearch:
    """Shift table and buckets for all item windows of one length."""

    def __init__(self, words: np.ndarray, starts: np.ndarray, items: np.ndarray, length: int):
        self.length, self.words = length, words
        self.suffix = min(SUFFIX_WORDS, length)
        self.bits = max(10, (4 * len(starts)).bit_length())
        last = length - self.suffix
        self.shift = np.full(1 << self.bits, last + 1, dtype=np.int32)
        for k in range(last + 1):
            # later places leave smaller shifts and overwrite larger ones
            self.shift[self._slots(words, starts + k)] = last - k
        keys, hashes = self._keys(words, starts, self._slots(words, starts + last))
        order = np.lexsort((hashes, keys))
        new = np.ones(len(order), dtype=bool)
        new[1:] = (keys[order][1:] != keys[order][:-1]) | (hashes[order][1:] != hashes[order][:-1])
        self.keys, self.starts = keys[order][new], starts[order][new]
        self.items, self.bounds = items[order], np.append(np.flatnonzero(new), len(order))

    def _slots(self, words: np.ndarray, at: np.ndarray) -> np.ndarray:
        return (_combine(words, at, self.suffix) >> _U(64 - self.bits)).astype(np.int64)

    def _keys(self, words: np.ndarray, starts: np.ndarray, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Order within the buckets: the slot first, then as much of the window's hash as fits."""
        hashes = _combine(words, starts, self.length)
        return (slots.astype(np.uint64) << _U(64 - self.bits)) | (hashes >> _U(self.bits)), hashes

    def find(self, words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where item windows occur in the texts that ``bounds`` cut out of ``words``, and which ones."""
        room = np.maximum(np.diff(bounds) - self.length + 1, 0)
        text, part = _expand(-(-room // STRETCH))
        at = bounds[text] + part * STRETCH
        end = np.minimum(at + STRETCH, bounds[text] + room[text])
        places, windows = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        while len(at):
            slots = self._slots(words, at + self.length - self.suffix)
            shift = self.shift[slots]
            maybe = shift == 0
            keys, _ = self._keys(words, at[maybe], slots[maybe])
            first = np.searchsorted(self.keys, keys, side="left")
            owner, k = _expand(np.searchsorted(self.keys, keys, side="right") - first)
            place, window = at[maybe][owner], first[owner] + k
            same = np.ones(len(place), dtype=bool)
            for j in range(self.length):
                same &= words[place + j] == self.words[self.starts[window] + j]
            places.append(place[same])
            windows.append(window[same])
            at = at + np.maximum(shift, 1)
            left = at < end
            at, end = at[left], end[left]
        return np.concatenate(places), np.concatenate(windows)


def build_searches(texts: pa.Array, window_words: int) -> list[WindowSearch]:
    """One search for each length of the items' windows."""
    words, items, starts, lengths, n_words = [], [], [], [], 0
    for row, data, offsets in text_chunks(texts):
        found, begins, _ = find_words(data, offsets, TERM_BYTE)
        bounds = np.searchsorted(begins, offsets)
        size = np.diff(bounds)
        item, k = _expand(np.where(size >= window_words, size - window_words + 1, np.minimum(size, 1)))
        words.append(found)
        items.append(row + item)
        starts.append(n_words + bounds[item] + k)
        lengths.append(np.minimum(size, window_words)[item])
        n_words += len(found)
    if not n_words:
        return []
    words, items, starts, lengths = map(np.concatenate, (words, items, starts, lengths))
    return [WindowSearch(words, starts[lengths == n], items[lengths == n], n) for n in np.unique(lengths).tolist()]


def _search(searches: list[WindowSearch], names: pa.Array):
    """Search texts for the windows of items with the given names."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_chunks(batch.column(2)):
                words, begins, ends = find_words(data, offsets, TERM_BYTE)
                bounds = np.searchsorted(begins, offsets)
                n_texts = len(offsets) - 1
                edges = np.zeros(len(words) + 1, dtype=np.int64)
                pairs = [np.zeros(0, np.int64)]
                for one in searches:
                    place, window = one.find(words, bounds)
                    np.add.at(edges, place, 1)
                    np.add.at(edges, place + one.length, -1)
                    text = np.searchsorted(bounds, place, side="right") - 1
                    text, window = np.divmod(np.unique(text * len(one.starts) + window), len(one.starts))
                    owner, k = _expand(np.diff(one.bounds)[window])
                    pairs.append(np.unique(text[owner] * len(names) + one.items[one.bounds[window[owner]] + k]))
                hit = np.cumsum(edges)[:-1] > 0
                text, item = np.divmod(np.unique(np.concatenate(pairs)), max(len(names), 1))
                opens, closes = hit.copy(), hit.copy()
                inner = bounds[(bounds > 0) & (bounds < len(words))]
                before, after = hit[:-1].copy(), hit[1:].copy()
                before[inner - 1] = after[inner - 1] = False
                opens[1:] &= ~before
                closes[:-1] &= ~after
                first, last = np.flatnonzero(opens), np.flatnonzero(closes)
                chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)]) if len(first) else np.zeros(1, np.int64)
                owner = np.searchsorted(bounds, first, side="right") - 1
                shift = chars[offsets[owner]]
                spans = pa.StructArray.from_arrays(
                    [pa.array(x.astype(np.int32)) for x in (first - bounds[owner], last + 1 - bounds[owner],
                                                            chars[begins[first]] - shift, chars[ends[last]] - shift)],
                    names=["first", "last", "start", "end"])
                cut = lambda owners: pa.array(np.searchsorted(owners, np.arange(n_texts + 1)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, n_texts), batch.column(1).slice(row, n_texts), pa.array(np.diff(bounds)),
                     pa.ListArray.from_arrays(cut(owner), spans), pa.ListArray.from_arrays(cut(text), names.take(pa.array(item)))],
                    names=["id", "version", "n_words", "spans", "items"])
    return search


def _merge(spans: Column) -> Column:
    """Sorted spans with the overlapping and adjoining ones joined."""
    def add(done: Column, span: Column) -> Column:
        end = F.element_at(done, -1)
        joined = F.struct(end["first"].alias("first"), F.greatest(end["last"], span["last"]).alias("last"),
                          end["start"].alias("start"), F.greatest(end["end"], span["end"]).alias("end"))
        return F.when((F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["last"] >= span["first"]),
                      F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined))).otherwise(F.concat(done, F.array(span)))
    return F.aggregate(F.array_sort(spans), F.array().cast(_SPANS), add)


def find_benchmark_texts(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         item_col: str = "item_id", item_text_col: str = "text", window_words: int = WINDOW_WORDS,
                         block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Find every occurrence of a window of any item in every document.

    Returns one row per input row: the id, ``n_words``, ``spans`` (the words and
    the code points that windows cover, ends exclusive, overlapping ones joined)
    and ``items``, the ids of the items they come from, as sorted strings.

    NULL, empty and wordless texts have no words and no spans; such items are
    never found. Items without an id are searched for but not listed, items
    that share an id count as one. Documents that are equal in id and text get
    the same.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.xxhash64(text_col), F.lit(0)).alias("version"),
                       F.col(text_col).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, version long, n_words long, spans {_SPANS}, items array<string>"
    wanted = items.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text")).filter("text IS NOT NULL")
    n_blocks = -(-(wanted.agg(F.sum(F.octet_length("text"))).first()[0] or 1) // block_bytes)
    found = []
    for k in range(n_blocks):
        # one block of items at a time reaches the driver
        block = wanted.filter(F.pmod(F.xxhash64("item", "text"), F.lit(n_blocks)) == k).toArrow()
        texts, names = (block.column(c).combine_chunks() for c in ("text", "item"))
        found.append(materialize(rows.mapInArrow(_search(build_searches(texts, window_words), names), schema), "benchmark_texts"))
    spans, names = F.col("spans"), F.col("items")
    result = found[0]
    if n_blocks > 1:
        more = (reduce(DataFrame.union, found[1:]).filter("size(spans) > 0").groupBy("id", "version")
                .agg(F.flatten(F.collect_list("spans")).alias("more_spans"), F.flatten(F.collect_list("items")).alias("more_items"))
                .withColumnsRenamed({"id": "more_id", "version": "more_version"}))
        result = result.join(more, F.col("id").eqNullSafe(F.col("more_id")) & (F.col("version") == F.col("more_version")), "left")
        spans = F.when(F.col("more_spans").isNull(), spans).otherwise(_merge(F.concat(spans, "more_spans")))
        names = F.concat(names, F.coalesce("more_items", F.array().cast("array<string>")))
    return result.select(F.col("id").alias(id_col), "n_words", spans.alias("spans"),
                         F.array_sort(F.array_distinct(F.array_compact(names))).alias("items"))


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document stand in benchmark texts, and of how many items."""
    found = find_benchmark_texts(*(spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark")))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span["last"] - span["first"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
