"""Sessions, unusual hours, exposure and attacking networks against plain Python over the same parsed rows."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict
from statistics import median

import pytest

from loglens.functions import rules
from loglens.operators import exposure, hours, sessions
from loglens.queries import attacks, patterns
from tests.conftest import data_root

FOLDERS = ["sf0.01", "odd"]
HOUR, DAY = dt.timedelta(hours=1), dt.timedelta(days=1)


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    return str(data_root() / request.param)


def _sessions(rows):
    by_ip, out = defaultdict(list), []
    for r in rows:
        if r["source_ip"] and r["event_time"]:
            by_ip[r["source_ip"]].append((r["event_time"], r["is_suspicious"], r["hostname"]))
    for ip, events in by_ip.items():
        events.sort()
        cuts = [0, *(i for i in range(1, len(events)) if events[i][0] - events[i - 1][0] > HOUR / 2), len(events)]
        for part in (events[a:b] for a, b in zip(cuts, cuts[1:])):
            if bad := sum(e[1] for e in part):
                out.append((ip, part[0][0], part[-1][0], len(part), bad, len({e[2] for e in part})))
    return sorted(out)


def test_attack_sessions(spark, folder):
    expected = _sessions(attacks._events(spark, folder).collect())
    assert expected and sorted(map(tuple, attacks.attack_sessions(spark, folder).collect())) == expected


def test_sessions_end_after_more_than_the_pause(spark):
    at = lambda minutes, seconds=0: dt.datetime(2024, 3, 1, 10, 0, 0) + dt.timedelta(minutes=minutes, seconds=seconds)
    rows = [("a", "h", at(0), True), ("a", "g", at(30), False), ("a", "h", at(60, 1), False), ("b", "h", at(5), True),
            ("b", "h", at(80), True), ("b", "h", at(45), False), ("b", "h", at(20), False), (None, "h", at(0), True), ("c", "h", None, True)]
    table = spark.createDataFrame(rows, "source_ip string, hostname string, event_time timestamp_ntz, is_suspicious boolean")
    found = sorted(map(tuple, sessions.attack_sessions(sessions.activity_slots(table)).collect()))
    assert found == [("a", at(0), at(30), 2, 1, 2), ("b", at(5), at(45), 3, 1, 1), ("b", at(80), at(80), 1, 1, 1)]


def _unusual(events):
    """``events``: {(log_source, program, hour): n}"""
    out = []
    for source in {k[0] for k in events}:
        times = [k[2] for k in events if k[0] == source]
        every = [min(times) + i * HOUR for i in range(int((max(times) - min(times)) / HOUR) + 1)]
        for program in {k[1] for k in events if k[0] == source}:
            for hour in every:
                others = [events.get((source, program, h), 0) for h in every if h.hour == hour.hour and h != hour]
                if others:
                    n, expected = events.get((source, program, hour), 0), median(others)
                    spread = max(1, median(abs(x - expected) for x in others))
                    if abs(n - expected) > 5 * spread:
                        out.append((source, program, hour, n, float(expected), float(spread)))
    return sorted(out)


def test_unusual_hours(spark, folder):
    events = {}
    for source, program in ((rules.SSH_SOURCE, "process"), (rules.LINUX_SOURCE, "process"), (rules.HDFS_SOURCE, "component")):
        for r in patterns._timed(spark, folder, source, ("file", "line_no")).collect():
            if r["event_time"]:
                events[source, r["file"], r["line_no"]] = (source, r[program], r["event_time"].replace(minute=0, second=0))
    assert sorted(map(tuple, attacks.unusual_hours(spark, folder).collect())) == _unusual(Counter(events.values()))


def test_silent_and_busy_hours_are_unusual(spark):
    start = dt.datetime(2024, 3, 1, 7, 20)
    counts = {start + d * DAY: n for d, n in enumerate([10, 12, 0, 11, 40, 9, 10])} | {start + 6 * DAY + HOUR: 3}
    rows = [("S", "p", t) for t, n in counts.items() for _ in range(n)] + [("S", "rare", start), ("S", "p", None)]
    found = hours.unusual_hours(spark.createDataFrame(rows, "log_source string, program string, event_time timestamp_ntz")).collect()
    day = lambda d: dt.datetime(2024, 3, 1 + d, 7)
    assert sorted(map(tuple, found)) == [("S", "p", day(2), 0, 10.5, 1.0), ("S", "p", day(4), 40, 10.0, 1.0)]


def test_rolling_addresses_stay_near_exact_counts(spark, folder):
    seen, days = defaultdict(set), set()
    for r in attacks._events(spark, folder).collect():
        if r["event_time"]:
            days.add(r["event_time"].date())
            seen[r["hostname"]] |= {(r["event_time"].date(), r["source_ip"])} if r["source_ip"] else set()
    found = {tuple(r[:2]): tuple(r[2:]) for r in attacks.rolling_host_addresses(spark, folder).collect()}
    assert len(found) == len(seen) * ((max(days) - min(days)).days + 1)
    for (host, day), counts in found.items():
        for n, count in zip((7, 30), counts):
            exact = len({ip for d, ip in seen[host] if 0 <= (day - d).days < n})
            assert count == pytest.approx(exact, rel=0.05)


def test_sketches_stay_near_exact_counts_of_many_addresses(spark):
    events = spark.range(120_000).selectExpr("'h' AS hostname", "concat('10.', id % 40000) AS source_ip",
                                             "timestamp_ntz'2024-03-01 00:00:00' + make_interval(0, 0, 0, cast(id % 12 as int)) AS event_time")
    found = exposure.rolling_host_addresses(exposure.daily_addresses(events)).where("day = '2024-03-12'").first()
    assert found["addresses_30_days"] == pytest.approx(40_000, rel=0.05)


def _networks(addresses):
    """``addresses``: {address as a number: suspicious events}"""
    total, left, out = sum(addresses.values()), dict(addresses), []
    for n in range(32, 7, -1):
        groups = defaultdict(list)
        for a in left:
            groups[a >> (32 - n)].append(a)
        for prefix, members in groups.items():
            events = sum(left[a] for a in members)
            if 100 * events >= total:
                low = prefix << (32 - n)
                text = ".".join(str(low >> s & 255) for s in (24, 16, 8, 0))
                out.append((f"{text}/{n}", events, len(members), sum(c for a, c in addresses.items() if a >> (32 - n) == prefix)))
                for a in members:
                    del left[a]
    return sorted(out)


def test_attacking_networks(spark, folder):
    counts: Counter = Counter()
    for r in attacks._events(spark, folder).select("source_ip", "is_suspicious").collect():
        if r["is_suspicious"] and r["source_ip"]:
            parts = [int(x) for x in re.split(r"\.", r["source_ip"])]
            if max(parts) <= 255:
                counts[sum(x << s for x, s in zip(parts, (24, 16, 8, 0)))] += 1
    found = sorted(map(tuple, attacks.attacking_networks(spark, folder).collect()))
    assert found == _networks(counts) and 0 < len(found) <= 100


def test_no_attacks_give_no_networks(spark):
    table = spark.createDataFrame([("10.0.0.1", False), (None, True), ("999.0.0.1", True)], "source_ip string, is_suspicious boolean")
    assert exposure.attacking_networks(table).count() == 0
