"""The risk mart brought up to date day by day, with the history of its risk levels."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens import schemas
from loglens.functions import percent_half_up, risk_level
from loglens.session import checkpointed
from loglens.sources.keyed import KeyedTable

log = logging.getLogger(__name__)

_KEY = schemas.CANDIDATE_KEY
_PERIOD = "struct<valid_from:date,total_events:bigint,suspicious_events:bigint,risk_level:string>"
_EPOCH = dt.date(1970, 1, 1)


def daily_candidates(events: DataFrame) -> DataFrame:
    """Events and suspicious events per mart row and day; rows without an address or a time are left out."""
    return events.withColumn("day", F.to_date("event_time")).where("source_ip is not null and day is not null").groupBy(
        *_KEY, "day").agg(F.count(F.lit(1)).alias("total_events"), F.count_if("is_suspicious").alias("suspicious_events"))


def _periods(days: Column) -> Column:
    """The days on which the running total reached another risk level, with the totals of that day."""

    def add(state: Column, day: Column) -> Column:
        total = state["total_events"] + day["total_events"]
        suspicious = state["suspicious_events"] + day["suspicious_events"]
        level = risk_level(total)
        period = F.struct(day["day"].alias("valid_from"), total.alias("total_events"),
                          suspicious.alias("suspicious_events"), level.alias("risk_level"))
        reached = F.exists(state["periods"], lambda p: p["risk_level"] == level)
        return F.struct(total.alias("total_events"), suspicious.alias("suspicious_events"),
                        F.when(reached, state["periods"]).otherwise(F.concat(state["periods"], F.array(period))).alias("periods"))

    none = F.lit(0).cast("long")
    start = F.struct(none.alias("total_events"), none.alias("suspicious_events"),
                     F.array().cast(f"array<{_PERIOD}>").alias("periods"))
    return F.aggregate(days, start, add)


def _merge(stored: DataFrame | None, changes: DataFrame) -> DataFrame:
    """Put a day's counts in place of those stored for that day, and derive totals and periods again."""
    new = changes.select(*_KEY, F.struct("day", "total_events", "suspicious_events").alias("new"))
    if stored is None:
        days = new.select(*_KEY, F.array("new").alias("days"))
    else:
        others = F.filter("days", lambda d: d["day"] != F.col("new.day"))
        days = stored.select(*_KEY, "days").join(new, _KEY, "full").select(
            *_KEY, F.when(F.col("new").isNull(), F.col("days")).when(F.col("days").isNull(), F.array("new"))
            .otherwise(F.array_sort(F.concat(others, F.array("new")))).alias("days"))
    return days.withColumn("state", _periods(F.col("days"))).select(*_KEY, "days", "state.*")


def update_risk_history(daily: DataFrame, mart: KeyedTable, again: tuple[dt.date, ...] = ()) -> None:
    """Bring every day of ``daily`` (see ``daily_candidates``) after the last stored one into ``mart``.

    Each day is one update, which rewrites only the buckets with mart rows of that
    day.  The day is stored together with its rows, so a run after a stop goes on
    with the next one.  Days in ``again`` are counted anew, for lines that came
    late: a mart row keeps its counts by day, so this changes no other day.
    """
    daily = checkpointed(daily.hint("rebalance", "day"), "daily-candidates")
    last = mart.step
    for day in sorted(r[0] for r in daily.select("day").distinct().collect()):
        number = (day - _EPOCH).days
        if last is None or number > last or day in again:
            written = mart.update(daily.where(F.col("day") == F.lit(day)), max(number, last or number), _merge)
            log.info("%s: %d of %d buckets written", day, len(written), mart.buckets)


def risk_periods(mart: DataFrame) -> DataFrame:
    """One row per mart row and period with the same risk level; ``valid_to`` is NULL for the latest."""
    rows = mart.select(*_KEY, "periods", F.posexplode("periods").alias("at", "p"))
    return rows.select(*_KEY, "p.risk_level", "p.valid_from", F.get("periods", F.col("at") + 1)["valid_from"].alias("valid_to"),
                       "p.total_events", "p.suspicious_events",
                       percent_half_up("p.suspicious_events", "p.total_events").alias("suspicion_rate"))
