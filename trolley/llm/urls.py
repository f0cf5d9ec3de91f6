"""URL filter: host and path rules first, gradient-boosted trees for the rest.

The trees see only the URL's wording: its length, depth, share of digits,
character entropy, number of parameters, and how common its host's suffixes
are among all pages. They learn from labelled URLs. Where the rules' own decisions
are the only labels, the trees may learn no more than the rules' hosts. So they
first have to judge suffixes that they did not learn from, and if they do no better than
guessing there, pages without a rule are allowed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import Model
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trolley.sources.tables import materialize

ALLOW, BLOCK = "allow", "block"
RULES = [(BLOCK, "net/"), (ALLOW, "example.net/en/"), (BLOCK, "example.com/de/"), (ALLOW, "org/fr/")]
FEATURES = ["url_length", "host_length", "depth", "digit_share", "entropy", "n_parameters", "n_host_parts",
            "n_hyphens", "suffix_share", "domain_share"]
#: The mean share of each class that models must get right under host suffixes new to them.
CARRIED_OVER = 0.6
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty if there is no host."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest rule (``host/path``) that fits, as a struct of size, rule and verdict; NULL if none does.

    A rule fits its host and every subdomain when the path starts with its own.
    """
    fits = []
    for verdict, rule in rules:
        rule_host, _, rule_path = rule.partition("/")
        fits.append(F.when(((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(f"/{rule_path}"),
                           F.struct(F.lit(len(rule)).alias("size"), F.lit(rule).alias("rule"),
                                    F.lit(verdict).alias("verdict"))))
    return F.array_max(F.array(*fits)) if fits else F.lit(None).cast("struct<size:int,rule:string,verdict:string>")


def lexical_features(urls: DataFrame) -> DataFrame:
    """Add the ``FEATURES`` to rows that hold ``url``, ``host`` and ``path``.

    Suffix shares count all rows: the share of pages under the host's last
    label and under its last two.
    """
    url = F.coalesce("url", F.lit(""))
    chars = F.array_sort(F.filter(F.split(url, ""), lambda c: c != ""))
    size = F.greatest(F.length(url), F.lit(1)).cast("double")
    # runs of equal characters in sorted order give the counts in one pass
    joined = F.array_join(F.transform(chars, lambda c: F.hex(F.encode(c, "UTF-8"))), " ")
    runs = F.regexp_extract_all(joined, F.lit(r"(?:^|(?<= ))([0-9A-F]+)(?: \1(?= |$))*+"), F.lit(0))
    shares = F.transform(runs, lambda r: F.size(F.split(r, " ")) / size)
    entropy = F.aggregate(shares, F.lit(0.0), lambda total, p: total - p * F.log2(p))
    described = urls.select(
        "*", F.substring_index("host", ".", -1).alias("suffix"), F.substring_index("host", ".", -2).alias("domain"),
        F.length(url).cast("double").alias("url_length"), F.length("host").cast("double").alias("host_length"),
        F.regexp_count("path", F.lit("/[^/]")).cast("double").alias("depth"),
        (F.regexp_count(url, F.lit("[0-9]")) / size).alias("digit_share"), entropy.alias("entropy"),
        F.regexp_count(url, F.lit("[?&][^=&#]*=")).cast("double").alias("n_parameters"),
        F.regexp_count("host", F.lit(r"[^.]+")).cast("double").alias("n_host_parts"),
        F.regexp_count("host", F.lit("-")).cast("double").alias("n_hyphens"))
    described = materialize(described, "url_features")
    total = described.agg(F.count(F.lit(1))).first()[0]
    for key, name in (("suffix", "suffix_share"), ("domain", "domain_share")):
        shares = described.groupBy(key).agg((F.count(F.lit(1)) / F.lit(max(total, 1))).alias(name))
        described = described.join(shares, key)
    return described


def carries_over(known: DataFrame, fit: Callable[[DataFrame], Model]) -> bool:
    """Whether models tell the labels of pages whose host suffixes they were not fitted on.

    The suffixes, the most common first, fall into two halves by turns, and each
    half is judged by a model of the other. Guessing gets half of each class right; a
    share of ``CARRIED_OVER`` is asked for, however many pages there are. False if a half
    lacks a class to learn.
    """
    by_size = Window.orderBy(F.desc("n"), "suffix")
    # a row for each host suffix, of which there are far fewer than pages
    halves = (known.groupBy("suffix").agg(F.count(F.lit(1)).alias("n"))
              .select("suffix", (F.row_number().over(by_size) % 2).alias("half")))
    halved = materialize(known.select("suffix", "features", "label").join(halves, "suffix"), "url_halves")
    if halved.select("half", "label").distinct().count() < 4:
        return False
    judged = [fit(halved.filter(F.col("half") == k)).transform(halved.filter(F.col("half") != k)) for k in (0, 1)]
    right = (judged[0].union(judged[1]).groupBy("label")
             .agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("share")).collect())
    return sum(r.share for r in right) / 2 >= CARRIED_OVER


def judge_urls(pages: DataFrame, labels: DataFrame | None = None, rules: list[tuple[str, str]] | None = None,
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Allow or block every URL by rule or, where no rule fits, by boosted trees.

    ``labels`` holds known URLs (``url``, ``blocked`` 0 or 1). When they know one
    class or none there is nothing to learn: the rest then gets that class, or is
    allowed. Without ``labels`` the URLs that a rule decides are the labelled ones, and
    the rest is allowed unless what the trees learn from them carries over to other
    host suffixes. Returns one row per input row: the id, ``host``, ``path``, ``rule``,
    ``verdict`` and ``block_score`` (the trees' probability, NULL where they have no
    say). A NULL URL counts as empty, and repeated rows are judged alike.
    """
    rules = RULES if rules is None else rules
    host, path = F.col("host"), F.col("path")
    parts = lambda df: df.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    rows = parts(pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.lit(None).cast("int").alias("label")))
    if labels is not None:
        rows = rows.union(parts(labels.select(F.lit(None).alias("id"), "url", F.col("blocked").cast("int").alias("label")))
                          .filter("label IS NOT NULL"))
    rows = rows.withColumns({"match": matching_rule(host, path, rules), "is_page": F.col("label").isNull()})
    if labels is None:
        rows = rows.withColumn("label", (F.col("match.verdict") == BLOCK).cast("int"))
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(lexical_features(rows))
    known = rows.filter("label IS NOT NULL")
    classes = [r[0] for r in known.select("label").distinct().collect()]
    trees = GBTClassifier(labelCol="label", maxIter=10, maxDepth=4, seed=7)
    if len(classes) == 2 and (labels is not None or carries_over(known, trees.fit)):
        judged = trees.fit(known.select("features", "label")).transform(rows.filter("is_page")).withColumn("block_score", vector_to_array("probability")[1])
        learned = F.when(F.col("block_score") > 0.5, BLOCK).otherwise(ALLOW)
    else:
        judged = rows.filter("is_page").withColumn("block_score", F.lit(None).cast("double"))
        learned = F.lit(BLOCK if classes == [1] and labels is not None else ALLOW)
    return judged.select(F.col("id").alias(id_col), "host", "path", F.col("match.rule").alias("rule"),
                         F.coalesce("match.verdict", learned).alias("verdict"), "block_score")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the URL of every page."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"))
