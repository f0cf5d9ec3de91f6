"""Mixing sources to target weights in equal blocks of words.

The mix is as large as the corpus. Its blocks are apportioned to sources by
the Sainte-Laguë method (highest quotients of the target over 1, 3, 5, ...),
and each source's blocks to its shards by the same method. Within a shard
documents lie in a seeded order, and the shard's quota of blocks is taken from
the start, as often around as it takes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trolley.functions.hashing import sample_hash
from trolley.sources.tables import materialize

BLOCK_WORDS = 16
MAX_REPEATS = 3
SHARD_DOCS = 20_000
WEIGHTS = (1, 2, 3)
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words of a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def apportion(parties: DataFrame, group: list[str], name: str, votes: str, seats: str, out: str) -> DataFrame:
    """Share ``seats`` among the rows of each group in proportion to ``votes``, by Sainte-Laguë.

    With n parties, rounding moves the common divisor so little that party i's
    seats are within its proportional share times (1 +- n / (2 seats)), and half
    a seat. What lies below that range is given outright; only the quotients
    inside it, about three per party, compete. Ties go to the lower ``name``.
    """
    whole = Window.partitionBy(*group)
    share = F.when(F.col("_sum") > 0, F.col(votes) / F.col("_sum")).otherwise(F.lit(0.0))
    ranged = (parties.withColumn("_sum", F.sum(votes).over(whole)).withColumn("_n", F.count(F.lit(1)).over(whole))
              .withColumn("_low", F.greatest(F.lit(0), F.ceil(share * (F.col(seats) - F.col("_n") / 2) - 0.5) - 1).cast("long"))
              .withColumn("_high", (F.floor(share * (F.col(seats) + F.col("_n") / 2) + 0.5) + 1).cast("long"))
              .withColumn("_left", F.col(seats) - F.sum("_low").over(whole)))
    best = Window.partitionBy(*group).orderBy(F.desc("_quotient"), F.asc_nulls_last(name), "_seat")
    won = (ranged.withColumn("_seat", F.explode(F.sequence(F.col("_low") + 1, F.col("_high"))))
           .withColumn("_quotient", F.col(votes) / (2 * F.col("_seat") - 1))
           .withColumn("_won", (F.row_number().over(best) <= F.col("_left")).cast("long")))
    return (won.groupBy(*parties.columns, "_low").agg(F.sum("_won").alias("_won"))
            .withColumn(out, F.col("_low") + F.col("_won")).drop("_low", "_won"))


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to rows of ``source`` and ``source_size``.

    Sources in code point order (NULL last) weigh ``weights``, repeating. A
    target stops at ``max_repeats`` times its source's size and the excess goes
    to the others by weight. Sources reach their limit in the order of limit
    over weight, so running sums in that order give the level at which the
    rest is served.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    by_limit = Window.orderBy("_ratio", F.asc_nulls_last("source"))
    earlier = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    ranked = (sources.withColumn("_weight", weight)
              .withColumn("_limit", F.col("source_size") * max_repeats)
              .withColumn("_ratio", F.col("_limit") / F.col("_weight"))
              .withColumn("_total", F.sum("source_size").over(everything))
              .withColumn("_level", (F.col("_total") - F.coalesce(F.sum("_limit").over(earlier), F.lit(0)))
                          / (F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(earlier), F.lit(0)))))
    # the first source whose limit isn't reached sets the level for all later ones
    level = F.min(F.when(F.col("_ratio") >= F.col("_level"), F.struct("_ratio", F.col("_level").alias("level")))
                  ).over(everything)["level"]
    return (ranked.withColumn("target", F.least(F.col("_limit").cast("double"),
                                                F.coalesce(level, F.lit(0.0)) * F.col("_weight")))
            .select(*sources.columns, "target"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[int, ...] = WEIGHTS, block_words: int = BLOCK_WORDS,
                max_repeats: int = MAX_REPEATS, shard_docs: int = SHARD_DOCS, seed: int = 1) -> DataFrame:
    """Say how many words of each document a mix of the corpus's own size takes.

    Returns one row per input row: the id, ``size`` (its words), ``source_size``,
    ``target`` (its source's) and ``taken``, at most ``max_repeats`` times the
    size. NULL and empty texts have size 0 and give nothing; a NULL source is a
    source of its own. Repeated rows count each. The result depends on ids,
    sizes and ``seed`` only.
    """
    sized = materialize(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                                    word_count(F.col(text_col)).alias("size")), "document_sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    blocks = F.round(F.sum("source_size").over(Window.partitionBy()) / block_words).cast("long")
    sources = source_targets(sources, weights, max_repeats).withColumn("_all", F.greatest(blocks, F.lit(1)))
    sources = materialize(apportion(sources, [], "source", "target", "_all", "source_blocks"), "source_quotas")

    known = sources.select(F.col("source").alias("_source"), "n_docs", "source_size", "target", "source_blocks")
    order = sample_hash("mix", seed, "id", "size")
    placed = (sized.join(known, F.col("source").eqNullSafe(F.col("_source")))
              .withColumn("_order", order)
              .withColumn("shard", F.pmod(F.xxhash64("_order"), F.ceil(F.col("n_docs") / shard_docs))))
    shards = (placed.groupBy("source", "shard", "source_blocks", "target").agg(F.sum("size").alias("shard_size")))
    shards = apportion(shards, ["source"], "shard", "shard_size", "source_blocks", "shard_blocks")
    quota = F.least(F.col("shard_blocks") * block_words, F.col("shard_size") * max_repeats)
    shards = shards.select(F.col("source").alias("_of"), F.col("shard").alias("_shard"), "shard_size",
                           quota.alias("quota"))
    line = Window.partitionBy("source", "shard").orderBy("_order", "id", "size").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    laid = (placed.withColumn("_end", F.sum("size").over(line))
            .join(shards, F.col("source").eqNullSafe(F.col("_of")) & (F.col("shard") == F.col("_shard"))))
    rounds = F.when(F.col("shard_size") > 0, F.floor(F.col("quota") / F.col("shard_size"))).otherwise(F.lit(0))
    rest = F.col("quota") - rounds * F.col("shard_size")
    partly = F.greatest(F.lit(0), F.least(F.col("size"), rest - (F.col("_end") - F.col("size"))))
    return laid.select(F.col("id").alias(id_col), "size", "source_size", "target",
                       (rounds * F.col("size") + partly).cast("long").alias("taken"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents by source."""
    return mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
