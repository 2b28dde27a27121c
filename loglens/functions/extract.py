"""Entities named inside a message: addresses and HDFS blocks."""

from __future__ import annotations

from pyspark.sql import Column

from loglens.functions import rules
from loglens.functions.text import first_group, first_match


def first_ipv4(message: Column | str = "message") -> Column:
    """Leftmost dotted quad in the message, octets unchecked; NULL if none."""
    return first_match(message, rules.IPV4_PATTERN)


def slash_ipv4(message: Column | str = "message") -> Column:
    """Leftmost dotted quad directly after a '/', without the slash."""
    return first_group(message, rules.HDFS_IP_PATTERN, 1)


def block_id(message: Column | str = "message") -> Column:
    """Leftmost HDFS block id (``blk_`` and an optionally signed number)."""
    return first_match(message, rules.BLOCK_ID_PATTERN)
