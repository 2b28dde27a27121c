"""What came before a row in its group, also for groups that no single task can hold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.session import checkpointed


def with_preceding(rows: DataFrame, key: list[str], order: list[str], latest: dict[str, Column] | None = None,
                   counts: dict[str, Column] | None = None) -> DataFrame:
    """Add values from the earlier rows with the same ``key``, in the total order ``order``.

    Each entry of ``latest`` gives a column with its value at the closest earlier
    row where it is not NULL, each entry of ``counts`` the number of earlier rows
    where its condition holds.  Keys must not be NULL.  The result is stored.

    Rows are range-partitioned on key and order, which spreads a group that holds
    much of the input over many partitions.  Windows run inside each partition,
    and a summary with one row per partition and key carries the values over.
    """
    latest, counts = latest or {}, counts or {}
    marked = rows.withColumns({**{f"_{n}": c for n, c in latest.items()}, **{f"_{n}": c.cast("int") for n, c in counts.items()}})
    placed = checkpointed(marked.repartitionByRange(*key, *order).withColumn("_part", F.spark_partition_id()), "ordered")
    at = F.struct(*order)
    summary = placed.groupBy("_part", *key).agg(
        *[F.max_by(f"_{n}", F.when(F.col(f"_{n}").isNotNull(), at)).alias(f"_{n}") for n in latest],
        *[F.sum(f"_{n}").alias(f"_{n}") for n in counts])
    before = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    parts, inside = before(Window.partitionBy(*key).orderBy("_part")), before(Window.partitionBy("_part", *key).orderBy(*order))
    carried = summary.select("_part", *key, *[F.last(f"_{n}", ignorenulls=True).over(parts).alias(f"_carried_{n}") for n in latest],
                             *[F.sum(f"_{n}").over(parts).alias(f"_carried_{n}") for n in counts])
    seen = placed.withColumns({**{f"_{n}": F.last(f"_{n}", ignorenulls=True).over(inside) for n in latest},
                               **{f"_{n}": F.sum(f"_{n}").over(inside) for n in counts}})
    none = F.lit(0).cast("long")
    found = seen.join(carried, ["_part", *key]).select(
        *rows.columns, *[F.coalesce(f"_{n}", f"_carried_{n}").alias(n) for n in latest],
        *[(F.coalesce(f"_{n}", none) + F.coalesce(f"_carried_{n}", none)).alias(n) for n in counts])
    return checkpointed(found, "ordered")
