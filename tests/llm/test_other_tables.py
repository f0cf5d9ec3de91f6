"""Embeddings, URLs and conversations, on rows made up here."""

import numpy as np
from pyspark.sql import functions as F

from trolley.llm.conversations import link_quotes
from trolley.llm.embedding_duplicates import embedding_groups
from trolley.llm.urls import carries_over, judge_urls


def test_embedding_links_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(8, 32))
    rows = [c + rng.normal(size=32) * s for c in centres for s in (0, 0, 0.2, 0.3, 0.35, 0.4)]
    unit = np.array([r / np.linalg.norm(r) for r in rows])
    near = (unit @ unit.T >= 0.9) & ~np.eye(len(rows), dtype=bool)
    group = np.arange(len(rows))
    for _ in rows:
        for k in range(len(rows)):
            group[k] = min([group[k], *group[near[k]]])
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [1.0, None], [1.0, 2.0]]
    table = spark.createDataFrame([(k, None if r is None else [None if x is None else float(x) for x in r]) for k, r in enumerate([*rows, *odd])],
                                  "vec_id long, embedding array<double>")
    for block in (2048, 2):
        got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embedding_groups(table, block=block).collect()}
        assert got == {**{k: (int(near[k].sum()), int(group[k]), group[k] == k) for k in range(len(rows))},
                       **{len(rows) + k: (0, len(rows) + k, True) for k in range(len(odd))}}
    assert embedding_groups(table.limit(0)).count() == 0


def test_url_rules_and_learned_rest(spark):
    rules = [("http://A.Example.net/en/x?q=1", "a.example.net", "/en/x", "example.net/en/", "allow"),
             ("https://b.net/", "b.net", "/", "net/", "block"), ("x://www.example.com/de/#t", "www.example.com", "/de/", "example.com/de/", "block"),
             ("no host", "", "", None, None), (None, "", "", None, None), ("http://planet/", "planet", "/", None, None)]
    known = [(f"http://shop{k}.test/about/team", 0) for k in range(40)] + [
        (f"http://win-{k}-{k * 7919}.test/{k}?a={k}&b={k}&c=99999999", 1) for k in range(40)]
    fresh = ["http://shop77.test/about/us", "http://win-88-1234567.test/5?a=1&b=2&c=88888888"]
    pages = spark.createDataFrame([(k, u) for k, u in enumerate([*(r[0] for r in rules), *fresh])], "page_id long, url string")
    labels = spark.createDataFrame(known, "url string, blocked int")
    got = sorted(judge_urls(pages, labels).collect(), key=lambda r: r.page_id)
    for row, (_, host, path, rule, verdict) in zip(got, rules):
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == verdict if verdict else row.verdict in ("allow", "block")
    assert [r.verdict for r in got[-2:]] == ["allow", "block"]
    assert judge_urls(pages.limit(0)).count() == 0


def test_rules_alone_teach_nothing_about_other_hosts(spark):
    # every host of a suffix is blocked or allowed by rule, whatever its wording
    urls = [f"http://site{k}.{suffix}/page/{k}" for k in range(25) for suffix in ("aa", "bb", "cc", "dd", "ee")]
    pages = spark.createDataFrame([(k, u, "x", "y") for k, u in enumerate(urls)], "page_id long, url string, host string, label string")
    got = {r.page_id: r for r in judge_urls(pages, rules=[("block", "aa/"), ("block", "bb/"), ("allow", "cc/"), ("allow", "dd/")]).collect()}
    assert [got[k].verdict for k in range(5)] == ["block", "block", "allow", "allow", "allow"]
    assert all(r.verdict == "allow" for r in got.values() if r.rule is None)
    # blocked pages look alike under every suffix, so their wording tells
    urls = [f"http://{'win-' if bad else ''}shop{k}.{suffix}/{'1/' * 6 if bad else 'about'}{k}" for k in range(25)
            for suffix in ("aa", "bb", "cc", "dd", "ee") for bad in (0, 1)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = [("allow", f"{s}/about") for s in ("aa", "bb", "cc", "dd")] + [("block", f"{s}/1") for s in ("aa", "bb", "cc", "dd")]
    got = judge_urls(pages, rules=rules).collect()
    assert {(r.verdict, "win-" in r.host) for r in got} == {("allow", False), ("block", True)}


def test_what_carries_over_does_not_depend_on_the_number_of_pages(spark):
    class Guess:
        """Stands for a model; its guesses are in the rows."""

        def transform(self, rows):
            return rows.withColumn("prediction", F.col("features"))

    # under each of four suffixes 7 of 10 pages of each class are told right
    known = spark.createDataFrame([(suffix, label if k < 7 else 1 - label, label) for suffix in "abcd" for label in (0, 1) for k in range(10)],
                                  "suffix string, features int, label int")
    few = known.filter("suffix < 'c'")
    many = known.crossJoin(spark.range(50)).drop("id")
    assert [carries_over(pages, lambda rows: Guess()) for pages in (few, known, many)] == [True] * 3
    chance = known.withColumn("features", F.lit(1))
    assert not carries_over(chance, lambda rows: Guess())


def test_replies_are_linked_and_quotes_removed(spark):
    # a made-up exchange of mails
    rows = [("m", 1, "Shall we meet?"), ("m", 2, "Yes.\nOn Monday A wrote:\n> Shall  we meet?"),
            ("m", 3, "> > shall we meet?\n> Yes.\n\nGood."), ("m", 4, "Why?\n> Shall we meet?"), ("m", 5, "> unknown\nHm."),
            ("m", 6, ">>>" * 5000), ("m", 7, None), ("m", 8, ""), ("n", 1, "> Shall we meet?")]
    got = link_quotes(spark.createDataFrame(rows, "box string, at long, text string"), "box", "at").collect()
    assert {(r.box, r.at): (r.text, r.reply_to, r.thread_start, r.depth) for r in got} == {
        ("m", 1): ("Shall we meet?", None, 1, 0), ("m", 2): ("Yes.", 1, 1, 1), ("m", 3): ("Good.", 2, 1, 2),
        ("m", 4): ("Why?", 1, 1, 1), ("m", 5): ("Hm.", None, 5, 0), ("m", 6): ("", None, 6, 0),
        ("m", 7): (None, None, 7, 0), ("m", 8): ("", None, 8, 0), ("n", 1): ("", None, 1, 0)}
    assert [(r.at, r.depth) for r in got if r.box == "m" and r.thread_start == 1] == [(1, 0), (2, 1), (4, 1), (3, 2)]


def test_trimmed_quotes_and_their_introductions(spark):
    # a made-up exchange of mails
    rows = [(1, "Hello,\nshall we meet?\nAnd where?"), (2, "Hello,\nYes.\n\nAt the\nold harbour.\n\nOn Monday A wrote:\n> shall we meet?"),
            (3, "Good.\nOn Tuesday B wrote:\n> Hello,\n> Yes.\n> On Monday A wrote:\n> > shall we meet?"),
            (4, "Fine.\n> At the old\n> harbour."), (5, "Both.\n> Good.\n\nIndeed.\n> Fine."), (6, "Yes."), (7, "Why?\n> Yes."),
            (8, f"Far.\nOn Monday {'A' * 5000} wrote:\n> Fine.")]
    got = link_quotes(spark.createDataFrame([("m", *row) for row in rows], "box string, at long, text string"), "box", "at").collect()
    assert {r.at: r.reply_to for r in got} == {1: None, 2: 1, 3: 2, 4: 2, 5: 3, 6: None, 7: 6, 8: 4}
    assert [{r.at: r.text for r in got}[k] for k in (3, 8)] == ["Good.", "Far."]
