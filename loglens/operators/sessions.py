"""Activity of source addresses cut into sessions at long pauses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAUSE_MINUTES = 30

SLOT_KEY = ["source_ip", "slot", "hostname"]


def activity_slots(events: DataFrame, pause_minutes: int = PAUSE_MINUTES) -> DataFrame:
    """Events per address, host and time slot of ``pause_minutes``, with their first and last time.

    No pause inside a slot is long enough to end a session, so sessions can be
    put together from slots.  However many events an address has, its slots are
    no more than the period and the hosts give.
    """
    slot = F.floor(F.unix_timestamp(F.col("event_time").cast("timestamp")) / (60 * pause_minutes)).alias("slot")
    return events.groupBy("source_ip", slot, "hostname").agg(
        F.min("event_time").alias("first_time"), F.max("event_time").alias("last_time"),
        F.count(F.lit(1)).alias("events"), F.count_if("is_suspicious").alias("suspicious_events"))


def attack_sessions(slots: DataFrame, pause_minutes: int = PAUSE_MINUTES) -> DataFrame:
    """Sessions with a suspicious event: an address's activity until it pauses for longer than ``pause_minutes``."""
    slots = slots.where("source_ip is not null and slot is not null")
    order = Window.partitionBy("source_ip").orderBy("slot")
    opens = F.min("first_time").over(Window.partitionBy("source_ip", "slot"))
    before = F.max("last_time").over(order.rangeBetween(Window.unboundedPreceding, -1))
    started = F.when(before.isNull() | (opens > before + F.expr(f"interval {pause_minutes} minutes")), opens)
    tagged = slots.withColumn("_start", started).withColumn(
        "session_start", F.max("_start").over(order.rangeBetween(Window.unboundedPreceding, Window.currentRow)))
    by_host = tagged.groupBy("source_ip", "session_start", "hostname").agg(
        F.max("last_time").alias("session_end"), F.sum("events").alias("events"), F.sum("suspicious_events").alias("suspicious_events"))
    return by_host.groupBy("source_ip", "session_start").agg(
        F.max("session_end").alias("session_end"), F.sum("events").alias("events"),
        F.sum("suspicious_events").alias("suspicious_events"), F.count("hostname").alias("hosts")).where("suspicious_events > 0")
