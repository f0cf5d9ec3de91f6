"""Ranked lexical search for many items over all documents at once.

A document scores by the items' terms that it holds, rarer terms counting more
and repeats less and less, with long documents held back. So all that matters
of a document is its bag: how often it has each term of the items' vocabulary,
and its length as the score sees it. Documents with the same bag form a class,
found by a hash of the bag and confirmed by the bag itself. A class is scored
once, and its members follow in the order of their ids. As only ``k``
documents an item are asked for, no class needs more than its first ``k``
members, however large it is.

Every task keeps the best ``k`` documents of each item, so what is shuffled at
the end does not grow with the documents. Items are taken in blocks of bounded
size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trolley.llm.shingles import TERM_BYTE, find_words, text_chunks
from trolley.sources.tables import materialize

TOP = 50
#: Item text searched for at once.
BLOCK_BYTES = 4 << 20
#: Scores that a task works out at a time.
_CELLS = 1 << 21


def _text_terms(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each block of texts: its first row, the hashes of all terms, and the texts' bounds in them."""
    for row, data, offsets in text_chunks(texts):
        terms, starts, _ = find_words(data, offsets, TERM_BYTE)
        yield row, terms, np.searchsorted(starts, offsets)


class Vocabulary:
    """The distinct terms of a block of items, and which items hold each."""

    def __init__(self, items: pa.Array, texts: pa.Array):
        self.items = items.unique()
        own = pc.index_in(items, self.items).to_numpy(zero_copy_only=False).astype(np.int64)
        terms, holders = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for row, found, bounds in _text_terms(texts):
            terms.append(found)
            holders.append(np.repeat(own[row:row + len(bounds) - 1], np.diff(bounds)))
        self.terms, term = np.unique(np.concatenate(terms), return_inverse=True)
        pairs = np.unique(term.astype(np.int64) * max(len(self.items), 1) + np.concatenate(holders))
        term, self.holders = np.divmod(pairs, max(len(self.items), 1))
        self.bounds = np.searchsorted(term, np.arange(len(self.terms) + 1))


def _bags(terms: np.ndarray):
    """Each text's number of terms, and how often it holds those of a sorted vocabulary."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, found, bounds in _text_terms(batch.column(1)):
                n_texts = len(bounds) - 1
                at = np.searchsorted(terms, found)
                known = np.flatnonzero(terms[np.minimum(at, len(terms) - 1)] == found) if len(terms) else at[:0]
                text = np.searchsorted(bounds, known, side="right") - 1
                pairs, counts = np.unique(text * max(len(terms), 1) + at[known], return_counts=True)
                text, term = np.divmod(pairs, max(len(terms), 1))
                cut = pa.array(np.searchsorted(text, np.arange(n_texts + 1)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, n_texts), pa.array(np.diff(bounds)),
                     pa.ListArray.from_arrays(cut, pa.array(term.astype(np.int32))),
                     pa.ListArray.from_arrays(cut, pa.array(counts.astype(np.int32)))],
                    names=["id", "n", "terms", "counts"])
    return read


def _best(item: np.ndarray, score: np.ndarray, doc: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best documents of each item, equal scores by ascending document."""
    order = np.lexsort((doc, -score, item))
    item, score, doc = item[order], score[order], doc[order]
    place = np.arange(len(item)) - np.searchsorted(item, item, side="left")
    return item[place < k], score[place < k], doc[place < k]


def _slices(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Cut rows into runs whose sizes add up to ``limit`` at most, or that are single rows."""
    total, start = np.cumsum(sizes), 0
    while start < len(sizes):
        before = total[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(total, before + limit, side="right")))
        yield start, end
        start = end


def _score(vocabulary: Vocabulary, weights: np.ndarray, k: int):
    """Score classes of documents for all items of a vocabulary."""
    n_items = len(vocabulary.items)
    holders = np.diff(vocabulary.bounds)

    def score_classes(m, bounds, terms, counts, members, docs):
        """Items, scores and documents of a run of classes."""
        owner = np.repeat(np.arange(len(m)), np.diff(bounds))
        part = weights[terms] * ((1_000_000_000 * counts) // (1000 * counts + 20 * m[owner]))
        each = holders[terms]
        to = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each) + np.repeat(vocabulary.bounds[terms], each)
        scores = np.zeros(len(m) * n_items, dtype=np.int64)
        np.add.at(scores, np.repeat(owner, each) * n_items + vocabulary.holders[to], np.repeat(part, each))
        cell = np.flatnonzero(scores)
        one, item = np.divmod(cell, n_items)
        size = np.diff(members)[one]
        doc = docs[np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + np.repeat(members[:-1][one], size)]
        return np.repeat(item, size), np.repeat(scores[cell], size), doc

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = tuple(np.zeros(0, np.int64) for _ in range(3))
        least = np.zeros(n_items, dtype=np.int64)
        for batch in batches:
            m = batch.column(0).to_numpy()
            lists = [(np.concatenate([[0], np.cumsum(c.value_lengths().to_numpy())]), c.flatten().to_numpy().astype(np.int64))
                     for c in batch.columns[1:]]
            (bounds, terms), (_, counts), (members, docs) = lists
            work = np.diff(members) * n_items + np.add.reduceat(np.append(holders[terms], 0), bounds[:-1])
            for a, b in _slices(work, _CELLS):
                x, y, u, v = bounds[a], bounds[b], members[a], members[b]
                item, score, doc = score_classes(m[a:b], bounds[a:b + 1] - x, terms[x:y], counts[x:y],
                                                 members[a:b + 1] - u, docs[u:v])
                good = score >= least[item]
                best = _best(*(np.concatenate([old, new[good]]) for old, new in zip(best, (item, score, doc))), k)
                # an item with k documents already needs no worse ones
                full = np.flatnonzero(np.bincount(best[0], minlength=n_items) == k)
                least[full] = best[1][np.searchsorted(best[0], full, side="right") - 1]
        yield pa.RecordBatch.from_arrays([vocabulary.items.take(pa.array(best[0])), pa.array(best[1]), pa.array(best[2])],
                                         names=["item", "score", "doc"])
    return run


def _rank_block(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    block = items.toArrow()
    vocabulary = Vocabulary(*(block.column(c).combine_chunks() for c in ("item", "text")))
    bags = materialize(docs.mapInArrow(_bags(vocabulary.terms), "id long, n long, terms array<int>, counts array<int>"), "term_bags")
    n_docs, n_terms = bags.filter("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = bags.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    df = np.zeros(len(vocabulary.terms), dtype=np.int64)
    df[held.column("term").to_numpy()] = held.column("count").to_numpy()
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in df.tolist()], dtype=np.int64)
    # documents as long as the average get 100
    bag = bags.filter("id IS NOT NULL AND size(terms) > 0").select(
        "id", F.expr(f"50 + (50 * n * {n_docs}L) div {max(n_terms, 1)}L").alias("m"), "terms", "counts")
    same = ["hash", "m", "terms", "counts"]
    classes = (bag.withColumn("hash", F.xxhash64("m", "terms", "counts"))
               .withColumn("place", F.row_number().over(Window.partitionBy(*same).orderBy("id"))).filter(F.col("place") <= k)
               .groupBy(*same).agg(F.collect_list("id").alias("members")).select("m", "terms", "counts", "members"))
    return classes.mapInArrow(_score(vocabulary, weights, k), f"item {items.schema['item'].dataType.simpleString()}, score long, doc long")


def search_documents(docs: DataFrame, items: DataFrame, k: int = TOP, id_col: str = "doc_id", text_col: str = "text",
                     item_col: str = "item_id", item_text_col: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The ``k`` documents that match each item best.

    Returns ``item_col``, ``rank`` (from 1), ``id_col`` and ``score``, a whole
    number above 0. Terms are runs of digits, letters and characters beyond
    ASCII; A-Z count as a-z. Equal scores go by ascending id.

    NULL, empty and termless documents match nothing and don't count among the
    documents, and such items have no rows. Items that share an id are one item
    with all their terms, those without an id are left out. Documents that share
    an id are ranked one by one; those without an id count for how common terms
    are, but are not listed.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    wanted = items.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).filter("item IS NOT NULL AND text IS NOT NULL")
    n_blocks = -(-(wanted.agg(F.sum(F.octet_length("text"))).first()[0] or 1) // block_bytes)
    found = reduce(DataFrame.union, [materialize(_rank_block(rows, wanted.filter(F.pmod(F.xxhash64("item"), F.lit(n_blocks)) == b), k),
                                                 "item_matches") for b in range(n_blocks)])
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc"))
    return (found.withColumn("rank", rank).filter(F.col("rank") <= k)
            .select(F.col("item").alias(item_col), "rank", F.col("doc").alias(id_col), "score"))


def item_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that resemble each benchmark item most."""
    return search_documents(*(spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark")))
