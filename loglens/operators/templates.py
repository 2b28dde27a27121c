"""Kinds of log messages: the words that stay the same, with * for those that vary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions.text import flagged, strip_outer_whitespace
from loglens.session import checkpointed

#: A word is kept if at least one in so many messages of its source has it at its position.
RARE = 1000
VARIABLE = "*"

#: A whole word with a digit, in text with single spaces.
_WORD_WITH_DIGIT = r"(?<![^ ])[^ \d]*+\d[^ ]*+"
_VARIABLES = r"(?<![^ ])\*(?: \*)++(?![^ ])"


def masked_message(message: Column | str = "message") -> Column:
    """The words of a message, joined by single spaces, with * for those that hold a digit."""
    spaced = F.regexp_replace(strip_outer_whitespace(message), flagged(r"\s+"), " ")
    return F.regexp_replace(spaced, flagged(_WORD_WITH_DIGIT), VARIABLE)


def with_templates(kinds: DataFrame) -> DataFrame:
    """Add ``template`` to distinct masked messages (``log_source``, ``masked``) with their number of ``events``.

    Words are counted by source and position over the distinct messages, each
    with its number of events, so a very frequent word costs no more than the
    messages it is in.  No more than 1,000 words can be frequent at one position,
    on average over the messages, so the frequent ones fit into every task.
    """
    totals = kinds.groupBy("log_source").agg(F.sum("events").alias("total"))
    words = kinds.select("log_source", "masked", "events", F.posexplode(F.split("masked", " ")).alias("position", "word"))
    frequent = (words.where(F.col("word") != VARIABLE).groupBy("log_source", "position", "word").agg(F.sum("events").alias("n"))
                .join(F.broadcast(totals), "log_source").where(F.col("n") * RARE >= F.col("total"))
                .select("log_source", "position", "word", F.col("word").alias("kept")))
    shown = words.drop("events").join(F.broadcast(frequent), ["log_source", "position", "word"], "left").groupBy(
        "log_source", "masked").agg(F.array_sort(F.collect_list(
            F.struct("position", F.coalesce("kept", F.lit(VARIABLE)).alias("word")))).alias("words"))
    text = F.array_join(F.transform("words", lambda x: x["word"]), " ")
    return shown.select("log_source", "masked", F.regexp_replace(text, _VARIABLES, VARIABLE).alias("template"))


def message_templates(events: DataFrame) -> DataFrame:
    """``log_source``, ``masked`` and ``template`` for all masked messages of ``events``, stored."""
    kinds = checkpointed(events.groupBy("log_source", "masked").agg(F.count(F.lit(1)).alias("events")), "messages")
    return checkpointed(with_templates(kinds), "templates")


def log_templates(events: DataFrame) -> DataFrame:
    """Per source and template: events, and their first and last time.

    ``events``: ``log_source``, ``message`` and ``event_time``.
    """
    kinds = checkpointed(events.groupBy("log_source", masked_message("message").alias("masked")).agg(
        F.count(F.lit(1)).alias("events"), F.min("event_time").alias("first_time"), F.max("event_time").alias("last_time")),
        "messages")
    return kinds.join(with_templates(kinds), ["log_source", "masked"]).groupBy("log_source", "template").agg(
        F.sum("events").alias("events"), F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time"))
