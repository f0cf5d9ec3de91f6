"""Quality rules: simple counts per document, then likeness to trusted texts.

The likeness is a log-likelihood ratio. Words and pairs of neighbouring words
are hashed into buckets; one multinomial over the buckets describes trusted
documents, another the whole corpus. A document's score is the mean, over its
hashed n-grams, of the logarithm of the two models' ratio.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trolley.functions.hashing import sample_hash
from trolley.sources.tables import materialize

BUCKETS = 1 << 16
WINDOW = 8
#: At most so many trusted documents are learned from; the corpus model counts every document.
MAX_TRUSTED = 20_000
MIN_SCORE = -0.2
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"


def text_words(text: Column) -> Column:
    """The words of a text, in order; none for NULL."""
    parts = F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+")
    return F.filter(parts, lambda word: word != "")


def without(text: Column, characters: str) -> Column:
    return F.translate(F.coalesce(text, F.lit("")), characters, "")


def ngram_buckets(hashes: Column) -> Column:
    """Buckets of all words and of all pairs of neighbours, from the words' hashes."""
    pairs = F.zip_with(hashes, F.slice(hashes, 2, F.greatest(F.size(hashes) - 1, F.lit(0))),
                       lambda a, b: F.xxhash64(a, b).bitwiseAND(F.lit(BUCKETS - 1)).cast("int"))
    return F.concat(F.transform(hashes, lambda h: h.bitwiseAND(F.lit(BUCKETS - 1)).cast("int")), pairs)


def likeness_weights(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     max_trusted: int = MAX_TRUSTED) -> DataFrame:
    """One row: ``weights``, the log ratio of both models for every bucket (each count plus one half).

    ``trusted`` holds the ids of trusted documents; a seeded draw of
    ``max_trusted`` of them bounds what is broadcast. Without trusted documents
    all weights are 0.
    """
    chosen = (trusted.select(F.col(trusted.columns[0]).alias("_trusted")).filter("_trusted IS NOT NULL").distinct()
              .orderBy(sample_hash("trusted", 1, "_trusted"), "_trusted").limit(max_trusted))
    hashes = F.transform(text_words(F.col("text")), lambda w: F.xxhash64(w))
    counts = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
              .join(F.broadcast(chosen), F.col("id") == F.col("_trusted"), "left")
              .select(F.col("_trusted").isNotNull().cast("long").alias("is_trusted"), hashes.alias("hashes"))
              .select("is_trusted", F.explode(ngram_buckets(F.col("hashes"))).alias("bucket"))
              .groupBy("bucket").agg(F.count(F.lit(1)).alias("n_all"), F.sum("is_trusted").alias("n_trusted")))
    every = docs.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket"))
    filled = every.join(counts, "bucket", "left").fillna(0, ["n_all", "n_trusted"])
    listed = filled.agg(F.array_sort(F.collect_list(F.struct("bucket", "n_trusted", "n_all"))).alias("counts"),
                        F.sum("n_trusted").alias("trusted"), F.sum("n_all").alias("every"))
    scale = F.log((F.col("every") + BUCKETS / 2) / (F.col("trusted") + BUCKETS / 2))
    ratio = F.transform("counts", lambda c: F.log((c["n_trusted"] + 0.5) / (c["n_all"] + 0.5)) + scale)
    return listed.select(F.when(F.col("trusted") > 0, ratio)
                         .otherwise(F.array_repeat(F.lit(0.0), BUCKETS)).alias("weights"))


def repeated_words(hashes: Column, windows: Column, has_repeats: Column) -> dict[str, Column]:
    """Steps to ``n_repeat_words``, each a column that the next one reads (``_sorted``, ``_starts``)."""
    ranked = F.array_sort(F.transform(windows, lambda h, k: F.struct(h.alias("h"), k.alias("k"))))
    same = lambda p, at: F.coalesce(F.get("_sorted", at)["h"] == p["h"], F.lit(False))
    twice = F.filter("_sorted", lambda p, k: same(p, k - 1) | same(p, k + 1))
    covered = F.aggregate(
        "_starts", F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n")),
        lambda s, k: F.struct(k.alias("last"), (s["n"] + F.least(F.lit(WINDOW), k - s["last"])).alias("n")))
    return {"_sorted": F.when(has_repeats, ranked),
            "_starts": F.when(has_repeats, F.array_sort(F.transform(twice, lambda p: p["k"]))),
            "n_repeat_words": F.coalesce(covered["n"], F.lit(0)).cast("long")}


def judge_quality(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  min_score: float = MIN_SCORE, max_trusted: int = MAX_TRUSTED) -> DataFrame:
    """Count and judge every document.

    Returns one row per input row: the id, ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines`` (lines equal to an earlier one),
    ``n_repeat_words`` (words in eight-word windows that occur twice or more),
    ``base_failed``, ``score`` and ``kept``. A document fails the base rules
    with fewer than 20 words or more than 30 % repeated words, and the method
    when its score is below ``min_score``. NULL and empty texts have zero
    counts, score 0 and fail.
    """
    weights = materialize(likeness_weights(docs, trusted, id_col, text_col, max_trusted), "likeness_weights")
    text = F.col("text")
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: F.translate(line, BLANKS, "") != "")
    size = F.size("hashes")
    windows = F.when(size >= WINDOW, F.transform(
        F.sequence(F.lit(1), F.greatest(size - WINDOW + 1, F.lit(1))),
        lambda k: F.xxhash64(F.slice("hashes", k, WINDOW)))).otherwise(F.array().cast("array<bigint>"))
    counted = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
               .select("id", F.transform(text_words(text), lambda w: F.xxhash64(w)).alias("hashes"),
                       F.length(without(text, BLANKS)).cast("long").alias("word_chars"),
                       (F.length(F.coalesce(text, F.lit(""))) - F.length(without(text, SYMBOLS))).cast("long")
                       .alias("n_symbols"), lines.alias("lines"))
               .withColumn("windows", windows)
               .withColumn("has_repeats", F.size(F.array_distinct("windows")) < F.size("windows")))
    for name, step in repeated_words(F.col("hashes"), F.col("windows"), F.col("has_repeats")).items():
        counted = counted.withColumn(name, step)
    scored = (counted.withColumn("grams", ngram_buckets(F.col("hashes"))).withColumn("weights", weights.scalar())
              .withColumn("score", F.aggregate("grams", F.lit(0.0), lambda total, g: total + F.get("weights", g))
                          / F.greatest(F.size("grams"), F.lit(1))))
    n_words = size.cast("long")
    failed = (n_words < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words)
    return scored.select(F.col("id").alias(id_col), n_words.alias("n_words"), "word_chars", "n_symbols",
                         (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                         "n_repeat_words", failed.alias("base_failed"), "score",
                         (~failed & (F.col("score") >= min_score)).alias("kept"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge all documents; those labelled as good are the trusted ones."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return judge_quality(spark.read.parquet(f"{data_dir}/documents.parquet"),
                         labels.filter("quality = 1").select("doc_id"))
