"""Attacks spread over many machines: addresses that try nearly the same user names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.operators.graph import connected_components
from loglens.operators.ordered import with_preceding
from loglens.session import checkpointed


def _alike_lists(names: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of different lists of which at least two thirds of all names are in both.

    ``names``: ``list``, ``n`` (its length) and ``user_name``.  With the rarest names
    first, alike lists share a name among the first third of each, so only those
    are joined.  A pair goes on only where the names left after a shared one, and
    the lengths, still allow enough in common.
    """
    rarity = names.groupBy("user_name").agg(F.count(F.lit(1)).alias("lists"))
    placed = with_preceding(names.join(rarity, "user_name"), ["list"], ["lists", "user_name"], counts={"position": F.lit(True)})
    first = placed.where("3 * position <= n")
    side = lambda x: first.select("user_name", F.col("list").alias(x), F.col("n").alias(f"n_{x}"), F.col("position").alias(f"at_{x}"))
    common = "least(n_a - at_a, n_b - at_b, if(n_a = n_b, n_a - 1, n_a))"
    pairs = side("a").join(side("b"), "user_name").where(f"a < b and 5 * {common} >= 2 * (n_a + n_b)").select(
        "a", "b", "n_a", "n_b").distinct()
    of = lambda x: names.select(F.col("list").alias(x), "user_name")
    return pairs.join(of("a"), "a").join(of("b"), ["b", "user_name"]).groupBy("a", "b", "n_a", "n_b").agg(
        F.count(F.lit(1)).alias("common")).where("5 * common >= 2 * (n_a + n_b)").select("a", "b")


def attack_campaigns(failures: DataFrame) -> DataFrame:
    """Addresses in groups of two or more that are linked by alike lists of tried user names.

    ``failures``: ``source_ip`` and ``user_name`` of refused logins.  Addresses that
    tried a single name are left out.  Addresses with equal lists are linked
    through one of them, so a large group with the same list costs one row each.
    """
    tried = checkpointed(failures.where("source_ip is not null").select("source_ip", "user_name").distinct(), "tried-names")
    total = lambda seed: F.sum(F.xxhash64("user_name", F.lit(seed)).cast("decimal(20,0)"))
    same = ["n", "sum_1", "sum_2"]
    addresses = checkpointed(tried.groupBy("source_ip").agg(
        F.count(F.lit(1)).alias("n"), total(1).alias("sum_1"), total(2).alias("sum_2")).where("n > 1"), "name-lists")
    lists = checkpointed(addresses.groupBy(*same).agg(F.min("source_ip").alias("list"), F.count(F.lit(1)).alias("members")), "name-lists")
    names = checkpointed(tried.join(lists.select(F.col("list").alias("source_ip"), "n"), "source_ip")
                         .withColumnRenamed("source_ip", "list"), "name-lists")
    linked = connected_components(_alike_lists(names)).select(F.col("node").alias("list"), "component")
    grouped = checkpointed(lists.join(linked, "list", "left").withColumn("campaign", F.coalesce("component", "list")), "campaigns")
    sizes = grouped.groupBy("campaign").agg(F.sum("members").alias("addresses")).where("addresses > 1")
    together = names.join(grouped.select("list", "campaign"), "list").select("campaign", "user_name").distinct().groupBy(
        "campaign").agg(F.count(F.lit(1)).alias("user_names"))
    found = checkpointed(grouped.select(*same, "campaign").join(sizes.join(together, "campaign"), "campaign"), "campaigns")
    return addresses.join(found, same).select("source_ip", "campaign", "addresses", "user_names")
