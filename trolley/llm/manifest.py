"""A Merkle manifest of a dataset: one root digest that vouches for every row.

Each row is hashed into a leaf. The leaves of a group (a source), in the order
of their ids, are joined in runs of three into parents, these again, until one
digest is left, the group's; the groups' digests are joined into the root in the same
way. A row that is checked later needs only its own content and its path, the
digests of the nodes beside it on the way up.

Every level is a table of nodes with their positions. Equijoins on computed
positions give each node its siblings (the other two slots of its run), and the
rows in slot zero, which then know the whole run, emit the parents. The levels
shrink by a third each, and paths are handed down from the root again, so all
levels together shuffle little more than the leaves, and a group that holds most
rows is spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trolley.sources.tables import materialize

WIDTH = 3
_STEP = "struct<before:string,after:string>"


def digest(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of the parts put together."""
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(*values: Column) -> Column:
    """The digest of a row: each value with its length in bytes before it, or ``-`` if it is NULL."""
    texts = [value.cast("string") for value in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts])


def fold_path(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to along its path."""
    return F.aggregate(path, leaf, lambda node, step: digest(step["before"], node, step["after"]))


def path_digest(path: Column) -> Column:
    """One digest for all siblings of a path, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def _number(rows: DataFrame, scope: str, order: list[str], name: str) -> DataFrame:
    """Write the rows with ``at``, their position (from 0) within ``scope`` by ``order``.

    Ranges of rows are counted and numbered side by side, so a large scope is
    the work of many tasks.
    """
    ranges = materialize(rows.repartitionByRange(scope, *order).withColumn("range", F.spark_partition_id()), f"{name}_ranges")
    before = Window.partitionBy(scope).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    counts = ranges.groupBy(scope, "range").count().select(
        scope, "range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    inside = F.row_number().over(Window.partitionBy(scope, "range").orderBy(*order))
    return materialize(ranges.withColumn("inside", inside).join(counts, [scope, "range"])
                       .withColumn("at", F.col("earlier") + F.col("inside") - 1).drop("inside", "earlier", "range"), name)


def _beside(nodes: DataFrame) -> DataFrame:
    """Add to each node the digests ``before`` and ``after`` it in its run."""
    slot = F.col("at") % WIDTH
    siblings = nodes
    for k in range(1, WIDTH):
        other = nodes.select(F.col("scope").alias(f"scope_{k}"), F.col("at").alias(f"at_{k}"), F.col("digest").alias(f"digest_{k}"))
        siblings = siblings.join(other, (F.col("scope") == F.col(f"scope_{k}"))
                                 & (F.col("at") - slot + (slot + k) % WIDTH == F.col(f"at_{k}")), "left")
    # the k-th sibling stands before the node if its slot wrapped around
    pick = lambda wrapped: F.concat(*[F.when((slot + k >= WIDTH) == F.lit(wrapped), F.coalesce(f"digest_{k}", F.lit(""))).otherwise("")
                                      for k in range(1, WIDTH)])
    return siblings.select("scope", "at", "digest", pick(True).alias("before"), pick(False).alias("after"))


def _climb(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Join the nodes of each scope (``scope``, ``at``, ``digest``) up to one.

    Returns these last nodes (``scope``, ``digest``) and the paths of all nodes
    (``scope``, ``at``, ``path``).
    """
    most = (nodes.agg(F.max("at")).first()[0] or 0) + 1
    levels = []
    while most > 1:
        level = materialize(_beside(nodes), "manifest_level")
        levels.append(level)
        # a scope that has come down to one node is done
        alone = (F.col("at") == 0) & (F.col("after") == "")
        parent = digest(F.col("before"), F.col("digest"), F.col("after"))
        nodes = level.filter(F.col("at") % WIDTH == 0).select(
            "scope", F.floor(F.col("at") / WIDTH).alias("at"), F.when(alone, F.col("digest")).otherwise(parent).alias("digest"))
        most = -(-most // WIDTH)
    tops = materialize(nodes, "manifest_tops")
    path = F.array().cast(f"array<{_STEP}>")
    paths = tops.select("scope", "at", path.alias("path"))
    for level in reversed(levels):
        above = paths.select(F.col("scope").alias("scope_up"), F.col("at").alias("at_up"), F.col("path").alias("path_up"))
        own = F.when((F.col("at") == 0) & (F.col("after") == ""), path).otherwise(F.array(F.struct("before", "after")))
        paths = (level.join(above, (F.col("scope") == F.col("scope_up")) & (F.floor(F.col("at") / WIDTH) == F.col("at_up")))
                 .select("scope", "at", F.concat(own, "path_up").alias("path")))
    return tops.select("scope", "digest"), paths


def build_manifest(docs: DataFrame, columns: list[str] | None = None, group_col: str = "source", id_col: str = "doc_id",
                   keep: dict[str, Column] | None = None) -> DataFrame:
    """The manifest of a table: a row for each of its rows.

    ``columns`` (all unless given) go into the leaves. Returns the id, the
    columns of ``keep`` (new name to expression), ``leaf``, ``subroot`` (the
    digest of the row's group), ``root``, and ``path``, the siblings before and
    after the row's node on every level up to the root. ``fold_path`` leads from
    a leaf along it to the root.

    Any value may be NULL: it differs from every text, the empty one included.
    Rows without a group form one of their own, the first; rows without an id
    come first in theirs. Rows that share an id follow each other by their
    leaves, and equal rows are leaves of their own. An empty table has an empty
    manifest.
    """
    keep = keep or {}
    names = [f"keep_{k}" for k in range(len(keep))]
    rows = docs.select(F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("")).alias("scope"),
                       F.col(id_col).alias("id"), leaf_digest(*[F.col(f"`{c}`") for c in columns or docs.columns]).alias("digest"),
                       *[c.alias(name) for name, c in zip(names, keep.values())])
    leaves = _number(rows, "scope", ["id", "digest"], "manifest_leaves")
    subroots, paths = _climb(leaves.select("scope", "at", "digest"))
    groups = _number(subroots.withColumnsRenamed({"scope": "group", "digest": "subroot"}).withColumn("all", F.lit("")),
                     "all", ["group"], "manifest_groups")
    root, group_paths = _climb(groups.select(F.col("all").alias("scope"), "at", F.col("subroot").alias("digest")))
    groups = (groups.join(group_paths.select("at", F.col("path").alias("group_path")), "at")
              .join(root.select(F.col("scope").alias("all"), F.col("digest").alias("root")), "all")
              .select(F.col("group").alias("scope"), "subroot", "root", "group_path"))
    return (leaves.join(paths, ["scope", "at"]).join(groups, "scope").select(
        F.col("id").alias(id_col), *[F.col(name).alias(new) for name, new in zip(names, keep)], F.col("digest").alias("leaf"),
        "subroot", "root", F.concat("path", "group_path").alias("path")))
