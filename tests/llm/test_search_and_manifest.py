"""Benchmark texts, ranked search and the manifest against brute force, on rows made up here."""

import hashlib
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.test_documents import ODD, SCHEMA, table, words
from trolley.llm.contamination import find_benchmark_texts
from trolley.llm.lexical_search import search_documents
from trolley.llm.manifest import build_manifest, fold_path, leaf_digest

ITEMS = "item_id long, text string, id string, items string"


def terms(text):
    """Runs of digits, letters and characters beyond ASCII, with A-Z lowered."""
    plain = "".join(c.lower() if c.isascii() else c for c in text or "")
    return "".join(c if ord(c) > 127 or c.isalnum() else " " for c in plain).split(" ") if plain else []


def split(text):
    return [t for t in terms(text) if t]


def items_table(spark, rows):
    return spark.createDataFrame([(k, text, "x", "y") for k, text in rows], ITEMS)


@pytest.fixture(scope="module")
def corpus():
    """Items, and documents that hold them whole, in part, repeatedly or with other punctuation."""
    rng = random.Random(12)
    items = [(k, " ".join(words(rng, rng.choice([1, 2, 3, 9, 10, 11, 40]), 60))) for k in range(40)]
    items += [(3, " ".join(words(rng, 15))), (None, " ".join(words(rng, 12))), (50, None), (51, ""), (52, "?!"), (53, items[20][1])]
    texts = list(ODD)
    for _ in range(150):
        parts = [" ".join(words(rng, rng.randrange(40), 60))]
        for _ in range(rng.randrange(3)):
            own = (rng.choice(items)[1] or "").split()
            start = rng.randrange(3)
            parts += [rng.choice([" ", ", ", "\n", " - "]).join(own[start:]).upper(), rng.choice(["", "é", "x y"])]
        texts.append(" ".join(parts))
    texts += [texts[20]] * 5 + [" ".join(words(rng, 3000, 60))]
    return items, texts


def test_contamination_equals_brute_force(spark, corpus):
    items, texts = corpus
    windows = defaultdict(set)
    for item, text in items:
        own = split(text)
        for k in range(max(len(own) - 9, min(len(own), 1))):
            windows[tuple(own[k:k + 10])].add(item)
    expected = {}
    for k, text in enumerate(texts):
        own, hit, found = split(text), set(), set()
        for n in range(1, 11):
            for a in range(len(own) - n + 1):
                if tuple(own[a:a + n]) in windows:
                    found |= windows[tuple(own[a:a + n])]
                    hit.update(range(a, a + n))
        expected[k] = (len(own), hit, sorted(str(i) for i in found if i is not None))
    for block_bytes in (1 << 20, 400):
        rows = find_benchmark_texts(table(spark, texts), items_table(spark, items), block_bytes=block_bytes).collect()
        assert len(rows) == len(texts)
        for r in rows:
            hit = {k for span in r.spans for k in range(span["first"], span["last"])}
            assert (r.n_words, hit, r["items"]) == expected[r.doc_id]
            assert sum(span["last"] - span["first"] for span in r.spans) == len(hit)
            for span in r.spans:
                assert split(texts[r.doc_id][span["start"]:span["end"]]) == split(texts[r.doc_id])[span["first"]:span["last"]]


def test_search_equals_brute_force(spark, corpus):
    items, texts = corpus
    bags = [Counter(split(text)) for text in texts]
    sizes = [sum(bag.values()) for bag in bags]
    n_docs, n_terms = sum(n > 0 for n in sizes), sum(sizes)
    df = Counter(t for bag in bags for t in bag)
    wanted = defaultdict(set)
    for item, text in items:
        if item is not None:
            wanted[item] |= set(split(text))
    for k, block_bytes in ((4, 1 << 20), (50, 500)):
        expected = []
        for item, own in wanted.items():
            scores = []
            for doc, bag in enumerate(bags):
                m = 50 + 50 * sizes[doc] * n_docs // n_terms
                scores.append((-sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                                    * (10**9 * bag[t] // (1000 * bag[t] + 20 * m)) for t in own if t in bag), doc))
            expected += [(item, place, doc, -score) for place, (score, doc) in enumerate(sorted(scores)[:k], 1) if score]
        got = search_documents(table(spark, texts), items_table(spark, items), k=k, block_bytes=block_bytes)
        assert got.columns == ["item_id", "rank", "doc_id", "score"]
        assert sorted(map(tuple, got.collect())) == sorted(expected)


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(nodes):
    while len(nodes) > 1:
        nodes = [sha(*nodes[k:k + 3]) for k in range(0, len(nodes), 3)]
    return nodes[0]


def test_manifest_equals_brute_force_and_finds_changed_rows(spark):
    rng = random.Random(13)
    sources = ["a"] * 30 + [rng.choice(["b", "é", "", None]) for _ in range(14)] + ["single"]
    texts = [*ODD, *(" ".join(words(rng, 4)) for _ in sources[len(ODD):])]
    columns = ["doc_id", "source", "text"]
    docs = table(spark, texts, sources=sources)
    # a repeated row, and one without an id
    docs = docs.union(docs.filter("doc_id = 7")).union(docs.filter("doc_id = 5").withColumn("doc_id", F.lit(None).cast("long")))
    rows = [(k, sources[k], texts[k]) for k in [*range(len(texts)), 7]] + [(None, sources[5], texts[5])]
    leaf = lambda row: sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))
    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append((row[0] is not None, row[0] or 0, leaf(row)))
    subroots = {source: climb([x for _, _, x in sorted(group)]) for source, group in groups.items()}
    root = climb([subroots[s] for s in sorted(subroots, key=lambda s: (s is not None, (s or "").encode()))])

    changed = F.when(F.col("doc_id") % 4 == 0, F.concat("text", F.lit("."))).otherwise(F.col("text"))
    found = build_manifest(docs, columns, keep={"source": F.col("source"), "received": leaf_digest(F.col("doc_id"), F.col("source"), changed)})
    got = found.withColumns({"same": fold_path(F.col("leaf"), F.col("path")), "other": fold_path(F.col("received"), F.col("path"))}).collect()
    assert Counter((r.doc_id, r.leaf, r.subroot, r.root, r.same) for r in got) == Counter(
        (row[0], leaf(row), subroots[row[1]], root, root) for row in rows)
    assert all((r.other == root) == (r.doc_id is None or r.doc_id % 4 > 0 or texts[r.doc_id] is None) for r in got)


def test_empty_tables(spark, corpus):
    items, texts = corpus
    none, some = spark.createDataFrame([], SCHEMA), table(spark, texts[:20])
    assert find_benchmark_texts(none, items_table(spark, items)).count() == 0
    assert find_benchmark_texts(some, items_table(spark, items).limit(0)).filter("size(spans) + size(items) > 0").count() == 0
    assert search_documents(none, items_table(spark, items)).count() == 0
    assert search_documents(some, items_table(spark, items).limit(0)).count() == 0
    assert build_manifest(none).count() == 0
