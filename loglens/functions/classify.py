"""Keyword classifiers for syslog events and count-based risk levels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loglens.functions import rules
from loglens.functions.text import contains_any


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def log_level(message: Column | str = "message", level_rules=rules.LOG_LEVEL_RULES,
              default: str = rules.DEFAULT_LOG_LEVEL) -> Column:
    """Severity from keywords in the lower-cased message; first rule wins."""
    lowered = F.lower(_col(message))
    expr = None
    for level, words in level_rules:
        cond = contains_any(lowered, words)
        expr = F.when(cond, level) if expr is None else expr.when(cond, level)
    return F.lit(default) if expr is None else expr.otherwise(default)


def is_suspicious(message: Column | str = "message", phrases=rules.SUSPICIOUS_PHRASES) -> Column:
    """True when the message holds any intrusion phrase, ignoring case.

    A NULL message gives false, so the flag itself is never NULL.
    """
    return F.coalesce(contains_any(F.lower(_col(message)), phrases), F.lit(False))


def attack_type(message: Column | str = "message", attack_rules=rules.SSH_ATTACK_RULES,
                other: str = rules.OTHER_ATTACK_TYPE) -> Column:
    """First attack type whose phrase occurs in the message, ignoring case."""
    lowered = F.lower(_col(message))
    expr = None
    for phrase, name in attack_rules:
        cond = lowered.contains(phrase)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return F.lit(other) if expr is None else expr.otherwise(other)


def ssh_attack_type(message: Column | str = "message") -> Column:
    return attack_type(message, rules.SSH_ATTACK_RULES)


def linux_attack_type(message: Column | str = "message") -> Column:
    return attack_type(message, rules.LINUX_ATTACK_RULES)


def risk_level(total_events: Column | str = "total_events", thresholds=rules.RISK_THRESHOLDS,
               levels=rules.RISK_LEVELS) -> Column:
    """Level by event count: the first band whose upper bound is not passed."""
    if len(levels) != len(thresholds) + 1:
        raise ValueError("need one more level than thresholds")
    total = _col(total_events)
    expr = None
    for bound, level in zip(thresholds, levels):
        cond = total <= bound
        expr = F.when(cond, level) if expr is None else expr.when(cond, level)
    return expr.otherwise(levels[-1])


def time_of_day(timestamp_raw: Column | str = "timestamp_raw") -> Column:
    """Third field of the raw timestamp split on single spaces.

    Empty fields count, so a space-padded day gives the day itself; a missing
    third field gives ''.
    """
    return F.split_part(_col(timestamp_raw), F.lit(" "), F.lit(3))


def is_exact_label(label: Column | str, value: str = rules.ANOMALY_LABEL) -> Column:
    """True only for exactly ``value``; other spellings and NULL are false."""
    return _col(label).eqNullSafe(F.lit(value))
