"""Which datanodes hold which HDFS blocks, worked out from the log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.text import flagged
from loglens.operators.ordered import with_preceding
from loglens.session import checkpointed

_BLOCK = r"blk_-?\d+"
_ADDED = rf"blockMap updated: (\S+) is added to ({_BLOCK})"
_INVALID = rf"({_BLOCK}) is added to invalidSet of (\S+)"
_DELETED = r"(?s)ask (\S+) to delete (.*)"
_LOST = r"lost heartbeat from (\S+)"

_AT = ["event_time", "file", "line_no"]


def replica_changes(events: DataFrame) -> DataFrame:
    """``node``, ``block_id`` and ``change`` (added, removed or lost) beside the position of each event.

    A node whose heartbeat is lost loses all its blocks: such a row has no block.
    """
    part = lambda pattern, group: F.regexp_extract("message", flagged(pattern), group)
    change = lambda node, block, kind: F.struct(node.alias("node"), block.alias("block_id"), F.lit(kind).alias("change"))
    deleted = F.regexp_extract_all(part(_DELETED, 2), F.lit(flagged(_BLOCK)), F.lit(0))
    changes = F.concat(
        F.array(change(part(_ADDED, 1), part(_ADDED, 2), "added"), change(part(_INVALID, 2), part(_INVALID, 1), "removed"),
                change(part(_LOST, 1), F.lit(None).cast("string"), "lost")),
        F.transform(deleted, lambda block: change(part(_DELETED, 1), block, "removed")))
    told = events.where("event_time is not null").where(
        "message like '%blockMap updated: %' or message like '%invalidSet%' or message like '%to delete %' or message like '%lost heartbeat%'")
    return told.select(*_AT, F.explode(changes).alias("c")).select(*_AT, "c.*").where("node != ''")


def block_replicas(events: DataFrame) -> DataFrame:
    """Per block ever added to a node: the nodes that hold it after the last event.

    ``events``: parsed HDFS rows with ``file``, ``line_no``, ``message`` and
    ``event_time``; repeated rows don't matter.  A node holds a block unless it was
    removed, or the node lost, after the block was last added there; in one and
    the same row, additions come first.  ``lost_time`` is when the last copy went.

    Only the latest addition of a block to a node counts.  The loss that follows it
    is the one with as many losses of the node before it, counted along each node,
    whose rows may fill many partitions.
    """
    changes = checkpointed(replica_changes(events).distinct(), "replica-changes")
    at, pair = F.struct(*_AT), ["node", "block_id"]
    added = checkpointed(changes.where("change = 'added'").groupBy(*pair).agg(F.max(at).alias("added")), "replicas")
    removed = added.join(changes.where("change = 'removed'").select(*pair, at.alias("removed")), pair).where(
        "removed >= added").groupBy(*pair).agg(F.min("removed").alias("removed"))

    losses = changes.where("change = 'lost'").select("node", *_AT, "block_id", F.lit(True).alias("lost"))
    rows = with_preceding(added.select("node", "added.*", "block_id", F.lit(False).alias("lost")).unionByName(losses),
                          ["node"], [*_AT, "lost"], counts={"losses_before": F.col("lost")})
    next_loss = rows.where("lost").select("node", "losses_before", at.alias("lost_at"))
    copies = rows.where("not lost").select(*pair, "losses_before").join(next_loss, ["node", "losses_before"], "left").join(
        removed, pair, "left").select(*pair, F.least("lost_at", "removed").alias("gone"))
    held = copies.groupBy("block_id").agg(
        F.array_sort(F.collect_list(F.when(F.col("gone").isNull(), F.col("node")))).alias("datanodes"), F.max("gone").alias("gone"))
    replicas = F.size("datanodes").cast("long")
    return held.select("block_id", replicas.alias("replicas"), "datanodes",
                       F.when(replicas == 0, F.col("gone.event_time")).alias("lost_time"))
