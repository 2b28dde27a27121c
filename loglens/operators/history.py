"""Changes between stored results of consecutive runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def tier_changes(runs: DataFrame) -> DataFrame:
    """Mart rows whose tier differs from that of the run before.

    ``runs`` holds the results of all detection runs, ``run_date`` naming the run.
    If a run holds a mart row more than once, as after a retry, the one with the
    largest ``row_no`` counts.  Rows missing from either of two consecutive runs
    are no change; two NULL tiers are equal.
    """
    key = ["source_ip", "log_source", "attack_type"]
    values = ["anomaly_label", "total_events", "suspicious_events", "suspicion_rate", "risk_level"]
    latest = runs.groupBy(*key, "run_date").agg(F.max_by(F.struct(*values), "row_no").alias("v")).select(*key, "run_date", "v.*")
    # One row for each day with a run.
    dates = runs.select("run_date").distinct().select(
        "run_date", F.lag("run_date").over(Window.orderBy("run_date")).alias("previous_run_date"))
    # A mart row has at most one row for each run here.
    before = Window.partitionBy(*key).orderBy("run_date")
    paired = latest.withColumns({"_seen": F.lag("run_date").over(before), "previous_label": F.lag("anomaly_label").over(before)})
    return paired.join(F.broadcast(dates), "run_date").where(
        (F.col("_seen") == F.col("previous_run_date")) & ~F.col("previous_label").eqNullSafe(F.col("anomaly_label"))).select(
        "run_date", "previous_run_date", *key, "previous_label", *values)
