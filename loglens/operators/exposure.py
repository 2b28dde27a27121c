"""How many addresses contact a host, and which networks attacks come from."""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.session import checkpointed

PERIODS = (7, 30)
#: Sketches with 2^14 cells are off by less than 1 % as a rule; small numbers are exact.
SKETCH_CELLS = 14

#: A network is listed if it sends at least one in so many suspicious events.
SHARE = 100
#: The largest networks have so many bits in common.
WIDEST = 8


def daily_addresses(events: DataFrame) -> DataFrame:
    """A mergeable sketch of the source addresses per ``hostname`` and ``day``."""
    return events.where("event_time is not null").groupBy("hostname", F.to_date("event_time").alias("day")).agg(
        F.hll_sketch_agg("source_ip", SKETCH_CELLS).alias("addresses"))


def rolling_host_addresses(daily: DataFrame, periods: tuple[int, ...] = PERIODS) -> DataFrame:
    """About how many different addresses contacted each host in the days up to each day.

    ``daily`` holds the sketches of ``daily_addresses``; log lines are not read
    again.  Every day between the first and the last one has a row for every host.
    """
    span = daily.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    days = F.explode(F.sequence("first", "last"))
    # The range is a single row.
    hosts = daily.select("hostname").distinct().join(F.broadcast(span)).select("hostname", days.alias("day"))
    later = F.explode(F.sequence(F.lit(0), F.lit(max(periods) - 1))).alias("age")
    counted = daily.select("hostname", "day", "addresses", later).groupBy("hostname", F.date_add("day", F.col("age")).alias("day")).agg(
        *[F.hll_union_agg(F.when(F.col("age") < n, F.col("addresses"))).alias(f"_{n}") for n in periods])
    estimate = lambda n: F.coalesce(F.hll_sketch_estimate(f"_{n}").cast("double"), F.lit(0.0)).alias(f"addresses_{n}_days")
    return hosts.join(counted, ["hostname", "day"], "left").select("hostname", "day", *map(estimate, periods))


_NETWORKS = "listed long, prefix long, events long, addresses long, all_events long"


def _merged(rows: pa.Table, bits: int, least: int) -> pa.Table:
    """Up to 256 neighbouring networks of ``bits`` bits, merged bit by bit into one that is an octet larger.

    A network with ``least`` events that no smaller listed one accounts for is
    listed, and what it sends no longer counts in larger ones.  The last row,
    listed with 0 bits, is what remains.
    """
    nodes = {r["prefix"]: (r["events"], r["addresses"], r["all_events"]) for r in rows.to_pylist()}
    listed = []
    for n in range(bits, bits - 8, -1):
        for prefix, (events, addresses, total) in nodes.items():
            if events >= least and n >= WIDEST:
                listed.append((n, prefix, events, addresses, total))
                nodes[prefix] = (0, 0, total)
        larger: dict = {}
        for prefix, values in nodes.items():
            larger[prefix >> 1] = tuple(map(sum, zip(larger.get(prefix >> 1, (0, 0, 0)), values)))
        nodes = larger
    (prefix, values), = nodes.items()
    names = ("listed", "prefix", "events", "addresses", "all_events")
    return pa.table({name: pa.array(column, pa.int64()) for name, column in zip(names, zip(*listed, (0, prefix, *values)))})


def _merge(bits: int, least: int):
    return lambda rows: _merged(rows, bits, least)


def attacking_networks(events: DataFrame) -> DataFrame:
    """The smallest networks that each send at least 1 % of the suspicious events.

    Addresses are counted once.  An octet at a time, up to 256 neighbours are then
    merged bit by bit in one task, so no task holds more than these.
    """
    octets = F.transform(F.split("source_ip", r"\."), lambda x: x.cast("int"))
    parts = events.where("is_suspicious and source_ip is not null").select(octets.alias("o"), F.lit(1).alias("one")).where(
        F.forall("o", lambda x: x <= 255))
    address = sum(F.get("o", F.lit(i)).cast("long") * (1 << (24 - 8 * i)) for i in range(4))
    nodes = checkpointed(parts.groupBy(address.alias("prefix")).agg(F.count(F.lit(1)).alias("events")).select(
        "prefix", "events", F.lit(1).cast("long").alias("addresses"), F.col("events").alias("all_events")), "addresses")
    total = nodes.agg(F.sum("events")).first()[0] or 0
    least, found = max(1, -(-total // SHARE)), []
    for bits in (32, 24, 16, 8):
        level = checkpointed(nodes.groupBy(F.shiftright("prefix", 8)).applyInArrow(_merge(bits, least), _NETWORKS), "networks")
        found.append(level.where("listed > 0"))
        nodes = level.where("listed = 0").drop("listed")
    networks = reduce(DataFrame.unionByName, found)
    lowest = F.expr("shiftleft(prefix, cast(32 - listed as int))")
    text = F.concat_ws(".", *[F.shiftright(lowest, 24 - 8 * i).bitwiseAND(F.lit(255).cast("long")) for i in range(4)])
    return networks.select(F.concat_ws("/", text, "listed").alias("network"), F.col("events").alias("suspicious_events"), "addresses",
                           F.col("all_events").alias("all_suspicious_events"))
