"""Hours in which a program logs far more or far less than at that hour on other days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: An hour is unusual if it differs from the median of other days by more than so many typical differences.
SPREADS = 5


def _median(values: Column) -> Column:
    """Median of an array that is not empty."""
    ordered, size = F.array_sort(values), F.size(values)
    at = lambda k: F.get(ordered, F.floor(k).cast("int"))
    return (at((size - 1) / 2) + at(size / 2)).cast("double") / 2


def unusual_hours(events: DataFrame) -> DataFrame:
    """``events``: ``log_source``, ``program`` and ``event_time``, a row for each event.

    Events are counted per program and hour, and the counts of one hour of the day
    are put side by side, a number for each day, 0 where nothing was logged.  Only
    programs that differ by enough between two days are looked at any further.
    """
    number = F.floor(F.unix_timestamp(F.col("event_time").cast("timestamp")) / 3600)
    counts = events.where("event_time is not null").groupBy("log_source", "program", number.alias("number")).agg(F.count(F.lit(1)).alias("n"))
    # One row for each log.
    spans = counts.groupBy("log_source").agg(F.min("number").alias("first"), F.max("number").alias("last"))
    of_day = F.pmod("number", F.lit(24)).alias("of_day")
    days = counts.groupBy("log_source", "program", of_day).agg(
        F.map_from_entries(F.collect_list(F.struct("number", "n"))).alias("by_number"), F.max("n").alias("most")).where(F.col("most") > SPREADS)
    # The first hour of the log's range that is this hour of the day, and all that follow a day apart.
    start = F.col("first") + F.pmod(F.col("of_day") - F.col("first"), F.lit(24))
    hours = days.join(F.broadcast(spans), "log_source").withColumn("hours", F.sequence(start, F.col("last"), F.lit(24).cast("long")))
    series = hours.withColumn("series", F.transform("hours", lambda h: F.coalesce(F.try_element_at("by_number", h), F.lit(0).cast("long"))))
    single = series.where(F.size("hours") > 1).select(
        "log_source", "program", "hours", "series", F.posexplode("series").alias("day", "events"))
    others = single.withColumn("others", F.filter("series", lambda _, i: i != F.col("day"))).withColumn("expected_events", _median(F.col("others")))
    spread = F.greatest(F.lit(1.0), _median(F.transform("others", lambda x: F.abs(x - F.col("expected_events")))))
    rated = others.withColumn("spread", spread).where(F.abs(F.col("events") - F.col("expected_events")) > SPREADS * F.col("spread"))
    hour = F.timestamp_seconds(F.get("hours", F.col("day")) * 3600).cast("timestamp_ntz")
    return rated.select("log_source", "program", hour.alias("hour"), "events", "expected_events", "spread")
