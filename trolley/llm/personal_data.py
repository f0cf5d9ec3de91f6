"""Personal data in texts: patterns, and the terms that give it away.

E-mail and IP addresses, card and phone numbers are found by pattern. Each
distinct value is a protected entity. Words near an entity may reveal it even
when the value itself is gone, as a name does. The corpus tells how strongly:
a term's disclosure of an entity is the share of the documents with the term
that hold it near that entity. A term that does so in several different
texts, and whose disclosure reaches a threshold, is reported: generalised
from ``GENERALISE`` on, removed from ``REMOVE`` on.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trolley.llm.shingles import find_words, text_chunks
from trolley.sources.tables import materialize

KINDS = ["email", "ip", "card", "phone"]
REACH = 6
MIN_TEXTS = 3
GENERALISE, REMOVE = 0.5, 0.9
#: Entities that a quarter of all documents hold, or more, have fewer bits to tell than this; they count as public.
LEAST_BITS = 2.0
#: Terms are looked up by a bitmap first; this many bits go to every task, however many terms there are.
BITMAP = 1 << 20

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)+")
DIGITS = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: Words with digits or an @ are no names but data themselves.
NAME = re.compile(r"(?<!\S)[^\s\d@]++(?!\S)")

_U = np.uint64
_TERM_BYTE = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])
_SPAN = "struct<kind:string,start:int,end:int>"


def find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches of a local part, ``@`` and a dotted domain, in time linear in the text."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        match = DOMAIN.match(text, at + 1) if start < at else None
        if match:
            yield start, match.end()
            done = match.end()
        at = text.find("@", max(at + 1, done))


def find_ips(text: str) -> Iterator[tuple[int, int]]:
    """Four dotted numbers up to 255; longer dotted runs are cut into fours from the left."""
    for match in DOTTED.finditer(text):
        parts, start = match[0].split("."), match.start()
        for k in range(0, len(parts) - 3, 4):
            four = parts[k:k + 4]
            end = start + sum(map(len, four)) + 3
            if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in four):
                yield start, end
            start = end + 1


def passes_luhn(digits: str) -> bool:
    doubled = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def find_cards(text: str) -> Iterator[tuple[int, int]]:
    for match in DIGITS.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            yield match.span()


def find_phones(text: str) -> Iterator[tuple[int, int]]:
    if "+" in text:
        for match in PHONE.finditer(text):
            if 8 <= sum(c.isdigit() for c in match[0]) <= 15:
                yield match.span()


FINDERS = dict(zip(KINDS, (find_emails, find_ips, find_cards, find_phones)))


def _terms(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each block of texts: its first row, bytes, offsets, and all terms' hashes, starts, ends and rows."""
    for row, data, offsets in text_chunks(texts):
        hashes, starts, ends = find_words(data, offsets, _TERM_BYTE)
        yield row, data, offsets, hashes, starts, ends, np.searchsorted(offsets, starts, side="right") - 1


def words_around(text: str, spans: list[tuple[int, int]]) -> Iterator[str]:
    """The ``REACH`` words before and after each span, on whatever line; what the spans hold is not a word."""
    if not spans:
        return
    parts, done = [], 0
    for a, b in sorted(spans):
        parts += [text[done:a], " " * (b - max(a, done))]
        done = max(done, b)
    words = list(NAME.finditer("".join([*parts, text[done:]])))
    starts = [word.start() for word in words]
    for a, b in spans:
        before, after = bisect_left(starts, a), bisect_left(starts, b)
        yield " ".join(word[0] for word in (*words[max(0, before - REACH):before], *words[after:after + REACH]))


def _mentions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans by pattern, and the terms around each."""
    for batch in batches:
        spans, entities, around, owner = [], [], [], []
        for k, text in enumerate(batch.column(2)):
            text = text.as_py() or ""
            found = [{"kind": kind, "start": a, "end": b} for kind, find in FINDERS.items() for a, b in find(text)]
            spans.append(found)
            entities += [f"{span['kind']}:{text[span['start']:span['end']].lower()}" for span in found]
            around += words_around(text, [(span["start"], span["end"]) for span in found])
            owner += [k] * len(found)
        near = [set() for _ in spans]
        for row, _, _, hashes, _, _, rows in _terms(pa.array(around, pa.string())) if around else ():
            for term, at in zip(hashes.view(np.int64).tolist(), rows.tolist()):
                near[owner[row + at]].add((entities[row + at], term))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1),
             pa.array(spans, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))),
             pa.array([[{"entity": entity, "term": term} for entity, term in found] for found in near],
                      pa.list_(pa.struct([("entity", pa.string()), ("term", pa.int64())])))],
            names=["id", "version", "spans", "near"])


def _bitmap(terms: DataFrame) -> np.ndarray:
    """Which low bits the hashes in ``term`` have; at most ``BITMAP`` numbers reach the driver."""
    bits = np.zeros(BITMAP, dtype=bool)
    low = terms.select(F.col("term").bitwiseAND(F.lit(BITMAP - 1)).alias("low")).distinct()
    bits[np.asarray(low.toArrow().column(0), dtype=np.int64)] = True
    return np.packbits(bits)


def _listed(hashes: np.ndarray, packed: np.ndarray) -> np.ndarray:
    low = (hashes & _U(BITMAP - 1)).astype(np.int64)
    return np.flatnonzero(packed[low >> 3] >> (7 - (low & 7)).astype(np.uint8) & 1)


def _count_documents(packed: np.ndarray):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[int] = Counter()
        give = lambda: pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.int64()), pa.array(counts.values(), pa.int64())],
                                                  names=["term", "n"])
        for batch in batches:
            for _, _, _, hashes, _, _, rows in _terms(batch.column(2)):
                at = _listed(hashes, packed)
                order = np.lexsort((hashes[at], rows[at]))
                terms, docs = hashes[at][order], rows[at][order]
                new = np.ones(len(terms), dtype=bool)
                new[1:] = (terms[1:] != terms[:-1]) | (docs[1:] != docs[:-1])
                counts.update(terms[new].view(np.int64).tolist())
            if len(counts) > 200_000:
                yield give()
                counts.clear()
        yield give()
    return count


def _locate(packed: np.ndarray):
    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets, hashes, starts, ends, rows in _terms(batch.column(2)):
                at = _listed(hashes, packed)
                if len(at):
                    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                    shift = chars[offsets[rows[at]]]
                    taken = pa.array(row + rows[at])
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(taken), batch.column(1).take(taken), pa.array(hashes[at].view(np.int64)),
                         pa.array((chars[starts[at]] - shift).astype(np.int32)),
                         pa.array((chars[ends[at]] - shift).astype(np.int32))],
                        names=["id", "version", "term", "start", "end"])
    return locate


def disclosure(after: Column, before: Column) -> Column:
    """The part of what there is to tell about an entity that a term tells: 0 for nothing, 1 for all.

    ``before`` and ``after`` are the chances that a document holds the entity.
    """
    rest = F.when(after < 1, (1 - after) * F.log2((1 - after) / (1 - before))).otherwise(0.0)
    told = after * F.log2(after / before) + rest
    return F.when(after > before, told / F.greatest(-F.log2(before), F.lit(LEAST_BITS))).otherwise(0.0)


def revealing_terms(rows: DataFrame, mentions: DataFrame, min_texts: int = MIN_TEXTS,
                    threshold: float = GENERALISE) -> DataFrame:
    """Terms (hashed) whose strongest ``disclosure`` of any entity reaches the threshold."""
    near = mentions.select("id", "version", F.inline("near"))
    holders = near.groupBy("entity").agg(F.count_distinct("id", "version").alias("holders"))
    pairs = materialize(near.groupBy("entity", "term").agg(
        F.count_distinct("version").alias("texts"), F.count_distinct("id", "version").alias("together"))
        .filter(F.col("texts") >= min_texts).join(holders, "entity").select("term", "together", "holders").distinct(), "near_terms")
    totals = rows.mapInArrow(_count_documents(_bitmap(pairs)), "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    after = F.least(F.lit(1.0), F.col("together") / F.col("n"))
    before = F.least(F.lit(1.0), F.col("holders") / F.lit(float(max(mentions.count(), 1))))
    return (pairs.join(totals, "term").groupBy("term").agg(F.max(disclosure(after, before)).alias("disclosure"))
            .filter(F.col("disclosure") >= threshold))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       min_texts: int = MIN_TEXTS) -> DataFrame:
    """Find the spans of every text that hold or reveal personal data.

    Returns one row per input row: the id and ``spans``, an array of kind,
    start and end in code points (end exclusive), by kind and then start. Kinds
    are ``email``, ``ip``, ``card``, ``phone``, then ``generalise`` and
    ``remove`` for revealing terms. Spans of different kinds may overlap. NULL
    and empty texts have none. Rows that are equal in id and text get the same.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.xxhash64(text_col), F.lit(0)).alias("version"),
                       F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    mentions = materialize(rows.mapInArrow(_mentions, f"id {kind}, version long, spans array<{_SPAN}>, near array<"
                                           "struct<entity:string,term:long>>"), "personal_mentions")
    terms = materialize(revealing_terms(rows, mentions, min_texts), "revealing_terms")
    places = rows.mapInArrow(_locate(_bitmap(terms)), f"id {kind}, version long, term long, start int, end int")
    found = (places.join(terms, "term").select(
        F.col("id").alias("_id"), F.col("version").alias("_version"),
        F.struct(F.when(F.col("disclosure") >= REMOVE, "remove").otherwise("generalise").alias("kind"), "start", "end")
        .alias("span")).groupBy("_id", "_version").agg(F.array_sort(F.collect_set("span")).alias("_spans")))
    return (mentions.join(found, F.col("id").eqNullSafe(F.col("_id")) & (F.col("version") == F.col("_version")), "left")
            .select(F.col("id").alias(id_col), F.concat("spans", F.coalesce("_spans", F.array().cast(f"array<{_SPAN}>")))
                    .alias("spans")))


def redact(text: Column, spans: Column) -> Column:
    """A text with its spans replaced by their kind in angle brackets; terms to remove leave nothing.

    Of overlapping spans the one that starts first is replaced, with all that it covers.
    """
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))
    label = lambda s: F.when(s["kind"] == "remove", "").otherwise(F.concat(F.lit("<"), s["kind"], F.lit(">")))
    step = lambda state, s: F.when(s["start"] < state["at"], state).otherwise(F.struct(
        s["end"].alias("at"),
        F.concat(state["done"], F.substr(text, state["at"] + 1, s["start"] - state["at"]), label(s)).alias("done")))
    return F.aggregate(ordered, start, step, lambda state: F.concat(state["done"], F.substr(text, state["at"] + 1)))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list the personal data of every document."""
    found = find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"].isin(KINDS))
    return found.select("doc_id", *map(count, KINDS), F.sha2(span_list(base), 256).alias("base_sha256"),
                        span_list(F.col("spans")).alias("spans"))
