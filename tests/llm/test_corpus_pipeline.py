"""Stages of the corpus pipeline, on documents made up here."""

import hashlib
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.test_documents import table
from trolley.llm import bpe

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"
SENTENCES = {"en": "the weather in the north was colder than they thought it would be",
             "de": "das wetter im norden war schlechter als sie es sich gedacht hatten"}


@pytest.fixture(scope="module")
def rows():
    """Two languages, with a repeated row, rows without an id, one id with two texts, and texts without letters."""
    made = [(k, f"{SENTENCES[lang]} {' '.join(f'{lang}{chr(97 + k)}{chr(97 + j)}' for j in range(20))}", lang) for k in range(10)
            for lang in ["en" if k % 2 else "de"]]
    made += [made[3], (None, made[4][1] + " und", None), (None, "a text that nobody else has, in the north of nowhere", None),
             (5, "another text with the same id, and it is longer than the others", "en"), (20, "", None), (21, None, None), (22, "123 !", None)]
    return [(doc, text, lang, "s", len(text or "")) for doc, text, lang in made]


def kept(spark, stage, rows):
    return Counter((r.doc_id, r.text) for r in stage(spark, spark.createDataFrame(rows, DOCUMENT), "").collect())


def test_copies_that_share_four_fifths_of_their_shingles_go(spark):
    common = [f"w{k}" for k in range(91)]
    # 87 of 105 distinct shingles are shared, 0.83 of them
    texts = [" ".join([*common, *(f"{name}{k}" for k in range(9))]) for name in "ab"]
    left = corpus_pipeline.drop_near_duplicates(spark, table(spark, [*texts, "something else"]), "").collect()
    assert sorted(r.doc_id for r in left) == [0, 2]


def test_language_stage_keeps_all_texts_in_a_language(spark, rows):
    assert kept(spark, corpus_pipeline.identify_language, rows) == Counter((r[0], r[1]) for r in rows if r[0] not in (20, 21, 22))


def test_language_stage_rejects_texts_in_other_languages(spark, data_root):
    learned = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").filter("lang IS NOT NULL").select("text", "lang")
    # made-up sentences; short texts are too little to judge by
    others = ["Il sole splende oggi e i bambini giocano nel parco vicino alla vecchia chiesa, dove ogni mattina si vende il pane.",
              "Aurinko paistaa tänään ja lapset leikkivät puistossa vanhan kirkon lähellä, missä joka aamu myydään leipää.",
              "Сегодня светит солнце, и дети играют в парке возле старой церкви, где каждое утро продают свежий хлеб."]
    docs = learned.union(spark.createDataFrame([(text, None) for text in others], "text string, lang string")).select(
        F.monotonically_increasing_id().alias("doc_id"), "text", "lang", F.lit("s").alias("source"), F.length("text").alias("n_chars"))
    left = {r.text for r in corpus_pipeline.identify_language(spark, docs, "").collect()}
    assert not left & set(others)
    assert {r.text for r in learned.collect() if r.text and len(r.text.split()) >= 20} <= left


def test_line_stage_drops_what_only_repeats(spark, rows):
    passage = " ".join(f"p{k}" for k in range(60))
    more = [(30, passage, "en", "s", 1), (31, passage, "en", "s", 1), (32, f"new\n{passage}", "en", "s", 1), (None, passage, "en", "s", 1)]
    assert kept(spark, corpus_pipeline.deduplicate_lines, [*rows, *more]) == Counter(
        [*((r[0], r[1]) for r in rows), (30, passage), (32, "new"), (None, passage)])


def test_near_duplicate_stage_keeps_one_of_each_group(spark, rows):
    # the repeated row goes, and so does the copy that has no id
    expected = {(r[0], r[1]) for r in rows if not (r[0] is None and r[1].endswith(" und"))}
    assert kept(spark, corpus_pipeline.drop_near_duplicates, rows) == Counter(expected)


def test_mix_stage_takes_documents_without_an_id(spark, rows):
    # a single source has all the weight, so every text with words is taken once
    assert kept(spark, corpus_pipeline.mix_sources, rows) == Counter((r[0], r[1]) for r in rows if r[1])


def test_token_stage_gives_back_every_text(spark, rows):
    if not os.path.exists(os.path.join(os.environ.get("TOKENIZER_DIR", ""), bpe.RANK_FILE)):
        pytest.skip("no rank file")
    got = corpus_pipeline.encode_documents(spark, spark.createDataFrame(rows, DOCUMENT), "").collect()
    assert Counter((r.doc_id, r.decoded_sha256) for r in got) == Counter(
        (r[0], hashlib.sha256((r[1] or "").encode()).hexdigest()) for r in rows)
    assert all((r.n_tokens == 0) == (r.doc_id in (20, 21)) for r in got)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_an_empty_table(spark, name, stage):
    if name == "tokens" and not os.path.exists(os.path.join(os.environ.get("TOKENIZER_DIR", ""), bpe.RANK_FILE)):
        pytest.skip("no rank file")
    assert stage(spark, spark.createDataFrame([], DOCUMENT), "").count() == 0
