"""From raw documents to token ids, in five stages.

Each stage takes the session, the documents that the stage before it kept, and
the folder of the input tables. What it returns is written to shared storage
and read back as the next stage's documents, so a lost executor or a stopped
job repeats one stage at most.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trolley.llm import bpe, language, line_dedup, mixing, near_duplicates
from trolley.sources.tables import materialize

#: Texts that resemble no language more than this are rejected. In few letters even a language's own words score low.
MIN_LANGUAGE_SCORE = 0.2
MIN_SHORT_SCORE = 0.05
SHORT_LETTERS = 64
#: Documents that share this percentage of their shingles are copies of each other.
MIN_COPY_PERCENT = 80


#: Rows that share their id with others, or have none, are told apart by numbers from here on.
FIRST_OWN_NUMBER = 1 << 62


def number_rows(docs: DataFrame) -> DataFrame:
    """Add ``_row``: a document's id, or a number made from its id and text where the id is NULL or not the only one."""
    shared = materialize(docs.groupBy("doc_id").count().filter("count > 1 OR doc_id IS NULL")
                         .select(F.col("doc_id").alias("_id"), F.lit(True).alias("_shared")), "corpus_shared_ids")
    own = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 2) + FIRST_OWN_NUMBER
    return (docs.join(shared, F.col("doc_id").eqNullSafe(F.col("_id")), "left")
            .withColumn("_row", F.when(F.col("_shared"), own).otherwise(F.col("doc_id"))).drop("_id", "_shared"))


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set each document's language; documents in none of the labelled ones go, as do those without letters or text.

    Repeated rows and rows without an id are judged like all others.
    """
    columns = {f"doc_{c}": F.col(f"`{c}`") for c in docs.columns}
    found = language.detect_language(docs, language.learn_languages(docs), keep=columns)
    letters = F.length(F.regexp_replace("doc_text", r"\P{L}+", ""))
    alike = (F.col("score") >= MIN_LANGUAGE_SCORE) | ((F.col("score") >= MIN_SHORT_SCORE) & (letters < SHORT_LETTERS))
    return (found.filter((F.col("lang_pred") != language.UNKNOWN) & alike)
            .select(*[F.col("lang_pred" if c == "lang" else f"`doc_{c}`").alias(c) for c in docs.columns]))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete later copies of repeated passages, and documents that consist of nothing else.

    Empty texts and rows without an id stay as they are; repeated rows are changed alike.
    """
    cleaned = line_dedup.drop_repeated_lines(docs)
    emptied = (F.size("removed_lines") > 0) & (F.trim("text") == "")
    return (cleaned.filter(~F.coalesce(emptied, F.lit(False)))
            .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id.

    Of rows that are equal in id and text one stays. Rows that share only their
    id are documents of their own, as are rows without one; these yield to copies
    with an id. Documents without words stay.
    """
    rows = number_rows(docs)
    groups = near_duplicates.near_duplicate_groups(rows, id_col="_row", min_percent=MIN_COPY_PERCENT)
    copies = materialize(groups.filter(~F.col("kept")).select("_row").distinct(), "corpus_copies")
    kept = rows.join(copies, "_row", "left_anti")
    repeated = F.col("_row") >= FIRST_OWN_NUMBER
    return kept.filter(~repeated).union(kept.filter(repeated).dropDuplicates(["_row"])).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources have their target weights.

    A document appears as often as the mix takes it, to the nearest whole copy,
    whether it has an id or not; one without words is never taken. Rows that are
    equal in id and text are taken equally often.
    """
    rows = number_rows(docs)
    mix = mixing.mix_sources(rows, id_col="_row").filter("size > 0")
    copies = materialize(mix.groupBy("_row").agg(F.max(F.round(F.col("taken") / F.col("size"))).cast("int").alias("_copies"))
                         .filter("_copies > 0"), "corpus_mix")
    return rows.join(copies, "_row").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document in the mix, and a digest of the text that they decode to.

    Each row is encoded by itself; a NULL text counts as empty and has no tokens.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE)
    encoded = bpe.encode_texts(docs, path, keep={c: F.col(c) for c in ("doc_id", "source", "lang")}, decode=True)
    return (encoded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))
            .withColumn("decoded_sha256", F.sha2(F.encode("decoded", "UTF-8"), 256)).drop("decoded"))


STAGES = [
    ("language", identify_language),
    ("lines", deduplicate_lines),
    ("near_duplicates", drop_near_duplicates),
    ("mix", mix_sources),
    ("tokens", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a folder."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return reduce(lambda docs, stage: materialize(stage[1](spark, docs, sf_dir), f"corpus_{stage[0]}"), STAGES, documents)
