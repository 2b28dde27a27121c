"""How unusual the order of a group's events is among all groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.operators.ordered import with_preceding
from loglens.session import checkpointed


def sequence_surprise(events: DataFrame, key: str, order: list[str], kind: str = "kind") -> DataFrame:
    """Per ``key``: ``events``, and the mean and largest surprise of the steps between them.

    A step leads from the start to the first event's kind, from each event's kind
    to the next one's, and from the last to the end.  Its surprise is -ln p, where
    p is its share of all steps that start from the same kind.  NULL stands for
    start and end, so kinds must not be NULL.
    """
    rows = with_preceding(events, [key], order, latest={"_previous": F.col(kind)})
    inner = rows.groupBy(key, F.col("_previous").alias("a"), F.col(kind).alias("b")).agg(F.count(F.lit(1)).alias("n"))
    last = rows.groupBy(key).agg(F.max_by(kind, F.struct(*order)).alias("a"))
    none = F.lit(None).cast(events.schema[kind].dataType)
    # A group's equal steps are one row from here on.
    steps = checkpointed(inner.unionByName(last.select(key, "a", none.alias("b"), F.lit(1).cast("long").alias("n"))), "steps")
    pairs = steps.groupBy("a", "b").agg(F.sum("n").alias("times"))
    totals = pairs.groupBy(F.col("a").alias("_from")).agg(F.sum("times").alias("total"))
    rated = checkpointed(pairs.join(totals, F.col("a").eqNullSafe(F.col("_from"))).select(
        F.col("a").alias("_a"), F.col("b").alias("_b"), F.ln(F.col("total") / F.col("times")).alias("surprise")), "step-surprise")
    met = steps.join(rated, F.col("a").eqNullSafe(F.col("_a")) & F.col("b").eqNullSafe(F.col("_b")))
    mean, largest = F.sum(F.col("n") * F.col("surprise")) / F.sum("n"), F.max("surprise")
    return met.groupBy(key).agg((F.sum("n") - 1).alias("events"), F.least(mean, largest).alias("surprise"),
                                largest.alias("max_surprise"))
