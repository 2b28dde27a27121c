"""Keyed tables, and the history of risk levels against a mart computed anew for every day."""

from __future__ import annotations

import datetime as dt
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from loglens import schemas
from loglens.functions import syslog_event_time
from loglens.operators import candidate_activity, combine_sources
from loglens.plans.risk_history import daily_candidates, risk_periods, update_risk_history
from loglens.queries import attacks, syslog
from loglens.sources.keyed import KeyedTable
from tests.conftest import data_root


def _table(spark, scratch, key, **settings):
    return KeyedTable(spark, str(scratch / f"keyed-{uuid.uuid4().hex[:8]}"), key, **settings)


def test_an_update_rewrites_only_changed_buckets(spark, scratch):
    table = _table(spark, scratch, ["id"], buckets=8)
    assert table.step is None
    rows = lambda ids, v: spark.createDataFrame([(i, v) for i in ids], "id long, v string")
    assert len(table.update(rows(range(100), "a"), 1)) == 8
    before, earlier = table._version()["buckets"], table.read()
    written = table.update(rows([3, 200], "b"), 2)
    after = table._version()["buckets"]
    assert {int(b) for b in after if after[b] != before[b]} == set(written) and 1 <= len(written) <= 2
    assert {tuple(r) for r in table.read().collect()} == {(i, "b" if i == 3 else "a") for i in range(100)} | {(200, "b")}
    assert earlier.count() == 100  # a reader that began before the update is not disturbed
    assert table.update(rows([], "c"), 3) == [] and table.step == 3 and table.read().count() == 101
    again = KeyedTable(spark, table.folder, ["id"], buckets=8)
    again.update(rows([1], "z"), 4, fresh=True)
    assert [tuple(r) for r in table.read().collect()] == [(1, "z")]


def test_a_stopped_update_leaves_the_version_before(spark, scratch):
    table = _table(spark, scratch, ["id"])
    table.update(spark.range(10), 1)

    def broken(stored, changes):
        return changes.select(F.raise_error(F.lit("stopped")).cast("long").alias("id"))

    with pytest.raises(Exception, match="stopped"):
        table.update(spark.range(5, 20), 2, broken)
    assert table.step == 1 and table.read().count() == 10


def _expected(spark, folder):
    """Periods from the running totals of every mart row, in plain Python."""
    events = combine_sources(*syslog.staged(spark, folder)).withColumn("day", F.to_date(syslog_event_time("timestamp_raw", syslog.EVENT_YEAR)))
    counts: Counter = Counter()
    for r in events.where("day is not null and source_ip is not null").select(*schemas.CANDIDATE_KEY, "day", "is_suspicious").collect():
        counts[tuple(r[:4]), True] += 1
        counts[tuple(r[:4]), False] += r[4]
    level = lambda n: next((x for bound, x in ((5, 0), (20, 1), (100, 2)) if n <= bound), 3)
    out, total = [], {}
    for key in sorted(k for k, every in counts if every):
        before = total.get(key[:3], (0, 0))
        now = total[key[:3]] = before[0] + counts[key, True], before[1] + counts[key, False]
        if not before[0] or level(now[0]) != level(before[0]):
            out.append((*key, *now))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_has_the_day_of_every_new_level(spark, folder):
    folder = str(data_root() / folder)
    found = attacks.risk_level_history(spark, folder).collect()
    key = lambda r: tuple(r[k] for k in schemas.CANDIDATE_KEY)
    starts = sorted((*key(r), r["valid_from"], r["total_events"], r["suspicious_events"]) for r in found)
    assert starts == _expected(spark, folder)
    following = {}
    for r in sorted(found, key=lambda r: (*key(r), r["valid_from"]), reverse=True):
        assert r["valid_to"] == following.get(key(r))
        following[key(r)] = r["valid_from"]


def test_history_goes_on_after_a_stop_and_takes_late_lines(spark, scratch):
    day = lambda n: dt.datetime(2024, 3, n, 12)
    rows = [("a", "SSH", "x", n, n % 2 == 0) for n in range(1, 7) for _ in range(9 * n)] + [("b", "SSH", "x", 2, True)]
    events = spark.createDataFrame([(*r[:3], day(r[3]), r[4]) for r in rows], "source_ip string, log_source string, "
                                   "attack_type string, event_time timestamp_ntz, is_suspicious boolean")
    late = spark.createDataFrame([("a", "SSH", "x", day(1), True)] * 5 + [("c", "SSH", "x", day(1), True)], events.schema)
    mart = _table(spark, scratch, schemas.CANDIDATE_KEY)
    update_risk_history(daily_candidates(events.where("event_time < '2024-03-04'")), mart)
    update_risk_history(daily_candidates(events), mart)
    show = lambda: sorted((r["source_ip"], r["valid_from"].day, r["total_events"]) for r in risk_periods(mart.read()).collect())
    assert show() == [("a", 1, 9), ("a", 2, 27), ("a", 5, 135), ("b", 2, 1)]
    update_risk_history(daily_candidates(events.unionByName(late)), mart, again=(dt.date(2024, 3, 1),))
    assert show() == [("a", 1, 14), ("a", 2, 32), ("a", 5, 140), ("b", 2, 1), ("c", 1, 1)]
    totals = candidate_activity(events.unionByName(late)).select("source_ip", "total_events", "suspicious_events").collect()
    assert sorted(map(tuple, mart.read().select("source_ip", "total_events", "suspicious_events").collect())) == sorted(map(tuple, totals))
