"""Ground-truth block labels: de-duplication and lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions import rules
from loglens.functions.classify import is_exact_label
from loglens.session import checkpointed


def dedupe_labels(labels: DataFrame) -> DataFrame:
    """One row per block id (exact text; NULL ids form one group): the label
    of the block's row with the largest ``row_no``, NULL if that cell is.

    A hash aggregate with a map-side partial stage, so a block listed many
    times is reduced before the shuffle.
    """
    return labels.groupBy("block_id").agg(F.max_by("label", "row_no").alias("label"))


def attach_labels(events: DataFrame, labels: DataFrame, unique: bool = False) -> DataFrame:
    """Add ``true_label`` and ``is_anomaly`` to events by their ``block_id``.

    A many-to-one left join on the de-duplicated labels, so no event is lost
    or repeated.  Events without a block, or with an unlisted one, are
    Normal; a listed block whose label cell is empty gives NULL.  Only the
    exact text Anomaly sets the flag.

    The de-duplicated labels are stored first.  Read from a table, they get an
    exchange of their own in the join, which lets adaptive execution split a
    block that holds much of the log, or broadcast the labels if they are
    small.  ``unique=True`` takes ``labels`` as such a stored lookup with one
    row per block.
    """
    winners = (labels if unique else checkpointed(dedupe_labels(labels), "labels")).where(F.col("block_id").isNotNull()).select(
        F.col("block_id").alias("_label_block"), F.col("label").alias("_label"),
        F.lit(True).alias("_listed"))
    joined = events.join(winners, events["block_id"] == winners["_label_block"], "left")
    true_label = F.when(F.col("_listed"), F.col("_label")).otherwise(F.lit(rules.NORMAL_LABEL))
    return (joined.withColumn("true_label", true_label)
                  .withColumn("is_anomaly", is_exact_label("true_label"))
                  .drop("_label_block", "_label", "_listed"))


def keep_anomalous(events: DataFrame, labels: DataFrame) -> DataFrame:
    """Events of blocks whose winning label is exactly Anomaly, with
    ``true_label`` and ``is_anomaly`` set.

    An inner join with only the anomalous blocks: the small side is the
    anomalous share of the label file, which adaptive execution can
    broadcast, and on large inputs Spark's runtime Bloom filter can drop
    events of other blocks before the shuffle.
    """
    anomalous = (checkpointed(dedupe_labels(labels), "labels").where(is_exact_label("label"))
                 .select(F.col("block_id").alias("_label_block")))
    joined = events.join(anomalous, events["block_id"] == anomalous["_label_block"], "inner").drop("_label_block")
    return joined.withColumns({"true_label": F.lit(rules.ANOMALY_LABEL), "is_anomaly": F.lit(True)})
