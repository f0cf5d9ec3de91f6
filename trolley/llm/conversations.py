"""Conversations rebuilt from messages that quote each other.

Mail-style messages repeat what they answer in lines that begin with ``>``,
once for each level, often only in part. What each level quotes is normalised
and hashed as a whole, by passage, by paragraph and by line, and joined to the
message whose own words it repeats. That gives every message the one it replies
to, the message that started its thread, and its depth, and the quotes can go.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trolley.sources.tables import materialize

MARKS = r"^[ \t>]*>"
ATTRIBUTION = r"(?i)^on .+ wrote:\s*$"


#: Stands for lines left out between two passages.
GAP = "\0"


def _hashes(texts: Column, whole: bool) -> Column:
    """The texts that are not blank as hashes. They consist of plain lines; how these are broken doesn't count."""
    plain = F.transform(texts, lambda text: F.trim(F.regexp_replace(text, rf"[ \n{GAP}]{{2,}}|[\n{GAP}]", " ")))
    return F.transform(F.filter(plain, lambda text: text != ""), lambda text: F.struct(
        F.lit(whole).alias("whole"), F.xxhash64(text).alias("hash"), F.length(text).alias("size")))


def _parts(text: Column) -> Column:
    return F.concat(_hashes(F.split(text, rf"{GAP}|\n\s*\n"), False), _hashes(F.split(text, rf"{GAP}|\n"), False))


def quote_levels(text: Column) -> Column:
    """Each line of a text as a struct of its quote level (0: not quoted), its content, whether this introduces a
    quote, and its plain form, in which case and the amount of white space don't count."""
    marked = F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: F.struct(
        line.alias("line"), F.when(line.contains(">"), F.regexp_extract(line, MARKS, 0)).otherwise("").alias("marks")))
    parsed = F.transform(marked, lambda x: F.struct(
        (F.length(x["marks"]) - F.length(F.translate(x["marks"], ">", ""))).alias("level"),
        F.when(x["marks"] == "", x["line"])
        .otherwise(F.regexp_replace(F.substr(x["line"], F.length(x["marks"]) + 1), "^ ", "")).alias("content")))
    return F.transform(parsed, lambda x: F.struct(
        x["level"].alias("level"), x["content"].alias("content"), x["content"].rlike(ATTRIBUTION).alias("introduces"),
        F.trim(F.regexp_replace(F.lower(x["content"]), rf"[\s{GAP}]+", " ")).alias("plain")))


def _passages(lines: str, level: Column) -> Column:
    """The plain lines of a level without those that introduce quotes, with gaps where others stood between them."""
    return F.array_join(F.transform(lines, lambda line: F.when(
        (line["level"] == level) & ~line["introduces"], line["plain"]).otherwise(GAP)), "\n")


def link_quotes(messages: DataFrame, scope: str, position: str, text_col: str = "text") -> DataFrame:
    """Order messages by reply and remove their quotes.

    ``scope`` names the column within which messages quote each other (a
    mailbox, a list, a conversation) and ``position`` their order in it.
    Returns the columns of ``messages`` with the text stripped of quotes and of
    the lines that introduce them, and ``reply_to`` (the position of the answered
    message), ``thread_start`` and ``depth`` (answers from there), sorted by
    scope, thread, depth and position.

    A message answers the one that its lowest quoted level repeats; if that one
    is missing, the next level decides. Within a level, a message quoted whole
    comes before one quoted in part, and of parts the one that fewest messages
    hold decides, then the longest. Parts are whole lines or paragraphs. Of several
    messages with the same words the earliest counts, and only an earlier one can
    be answered. Messages that
    quote nothing known start a thread. NULL and empty texts quote nothing and
    can't be quoted. Rows that share scope and position count as one message,
    rows without either start their own threads.
    """
    added = ["reply_to", "thread_start", "depth"]
    kept = [c for c in messages.columns if c not in added]
    own_lines = F.filter("lines", lambda line: (line["level"] == 0) & ~line["introduces"])
    levels = F.array_distinct(F.transform("lines", lambda line: line["level"]))
    quoted = F.transform(F.filter(levels, lambda k: k > 0), lambda k: F.struct(
        k.alias("level"), _passages("lines", k).alias("text")))
    quotes = F.transform("quoted", lambda quote: F.struct(quote["level"].alias("level"), F.array_distinct(F.concat(
        _hashes(F.array(quote["text"]), True), _hashes(F.split(quote["text"], GAP), True), _parts(quote["text"]))).alias("parts")))
    own = F.array_distinct(F.concat(_hashes(F.array("own_plain"), True), _parts(F.col("own_plain"))))
    stripped = F.when(F.col("message")[text_col].isNotNull(), F.regexp_replace("own_text", r"\A\s+|\s+\z", ""))
    # written with all columns, so that the messages are read and parsed once
    written = materialize(
        messages.select(F.col(scope).alias("scope"), F.col(position).alias("at"), quote_levels(F.col(text_col)).alias("lines"),
                        F.struct(*[F.col(f"`{c}`") for c in kept]).alias("message"))
        .withColumn("own_text", F.array_join(F.transform(own_lines, lambda line: line["content"]), "\n"))
        .withColumn("own_plain", F.array_join(F.transform(own_lines, lambda line: line["plain"]), "\n"))
        .withColumn("quoted", quoted)
        .select("scope", "at", own.alias("own"), quotes.alias("quotes"),
                F.struct(*[(stripped if c == text_col else F.col("message")[c]).alias(c) for c in kept]).alias("message")),
        "parsed_messages")
    parsed = written.filter("scope IS NOT NULL AND at IS NOT NULL")
    originals = (parsed.select("scope", "at", F.inline("own")).groupBy("scope", "whole", "hash")
                 .agg(F.min("at").alias("found"), F.count("*").alias("holders")))
    best = F.min(F.struct("level", ~F.col("whole"), "holders", -F.col("size"), "found"))
    answered = (parsed.select("scope", "at", F.inline("quotes")).select("scope", "at", "level", F.inline("parts"))
                .join(originals, ["scope", "whole", "hash"]).filter("found < at")
                .groupBy("scope", "at").agg(best["found"].alias("reply_to")))
    # each round doubles how far a message looks up its thread
    threads = materialize(answered.select("scope", "at", "reply_to", F.col("reply_to").alias("top"),
                                          F.lit(1).cast("long").alias("depth")), "threads")
    while True:
        above = threads.select("scope", F.col("at").alias("top"), F.col("top").alias("higher"),
                               F.col("depth").alias("more"))
        if threads.join(above, ["scope", "top"], "left_semi").isEmpty():
            break
        threads = materialize(threads.join(above, ["scope", "top"], "left").select(
            "scope", "at", "reply_to", F.coalesce("higher", "top").alias("top"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")), "threads")
    linked = threads.toDF("_scope", "_at", "_reply_to", "_top", "_depth")
    return (written.join(linked, (F.col("scope") == F.col("_scope")) & (F.col("at") == F.col("_at")), "left")
            .select(*[F.col("message")[c].alias(c) for c in kept], F.col("_reply_to").alias("reply_to"),
                    F.coalesce("_top", "at").alias("thread_start"),
                    F.coalesce("_depth", F.lit(0).cast("long")).alias("depth"))
            .orderBy(scope, "thread_start", "depth", position))
