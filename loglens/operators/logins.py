"""Logins to accounts and the failed attempts that led up to them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions import first_ipv4
from loglens.functions.text import flagged
from loglens.operators.ordered import with_preceding

#: Phrase of an accepted or failed login, the account's name, and what ends the name.
_ATTEMPT = r"(?i)(accepted (?:password|publickey)|failed password) for (?:invalid user )?+(?-i:(.*) from )"


def login_attempts(events: DataFrame, keep: tuple = ()) -> DataFrame:
    """SSH events that accept or refuse a login: ``accepted``, ``user_name`` and ``source_ip`` beside the kept columns.

    A name is the text after the phrase, up to the last " from "; it may be empty.
    """
    part = lambda group: F.regexp_extract("message", flagged(_ATTEMPT), group)
    return events.select(*keep, part(1).alias("_phrase"), part(2).alias("user_name"), first_ipv4("message").alias("source_ip")).where(
        "_phrase != ''").withColumn("accepted", F.lower("_phrase").startswith("accepted")).drop("_phrase")


def logins_after_failures(events: DataFrame) -> DataFrame:
    """For each accepted login the failures on its account since the login before.

    ``events``: parsed SSH rows with ``file``, ``line_no``, ``hostname``,
    ``message`` and ``event_time``.  Rows of one position are one event; those
    without a time are left out.  Logins are counted along each account, which may
    hold much of the log, and failures belong to the login with the same count.
    """
    kept = ("file", "line_no", "hostname", "event_time")
    attempts = login_attempts(events, kept).where("event_time is not null").dropDuplicates(["file", "line_no"])
    account = ["hostname", "user_name"]
    rows = with_preceding(attempts, account, ["event_time", "file", "line_no"],
                          latest={"previous_login": F.when(F.col("accepted"), F.col("event_time"))},
                          counts={"logins_before": F.col("accepted")})
    by_address = rows.where(~F.col("accepted")).groupBy(*account, "logins_before", "source_ip").agg(F.count(F.lit(1)).alias("n"))
    failures = by_address.groupBy(*account, "logins_before").agg(
        F.sum("n").alias("failed_attempts"), F.count("source_ip").alias("attacking_addresses"))
    number: Column = F.lit(0).cast("long")
    return rows.where("accepted").join(failures, [*account, "logins_before"], "left").select(
        "file", "line_no", "hostname", "user_name", "event_time", "source_ip", "previous_login",
        F.coalesce("failed_attempts", number).alias("failed_attempts"),
        F.coalesce("attacking_addresses", number).alias("attacking_addresses"))
