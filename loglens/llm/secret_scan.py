"""Find credentials in texts, with column functions only.

Three kinds are reported wherever they occur: values assigned to a name such
as ``password``, access identifiers, and long hexadecimal strings.  Unnamed
keys and endpoints are weak candidates: on their own they are mostly harmless,
so they are reported only when the parts that complete a credential lie near
them.  Nearness is an interval join inside each row: the text is covered by
overlapping scopes, every part is put into the scopes that hold its start, and
parts are joined on their scopes.  No row leaves its task, however many
credentials one source or one text holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_ID = "AKIA[A-Z0-9]+"
HEX = "[0-9a-f]+"
KEY = "(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40,}={0,2}"
ENDPOINT = r"""https?://[^\x20\x09-\x0D"'<>|]+"""

#: In the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "key", "endpoint")
BASE_KINDS = KINDS[:3]
#: Parts belong together if their starts are at most this many characters apart.
SCOPE = 200
REDACTED = "[redacted]"

_SPAN = "struct<start:int,kind:int,end:int>"


def _spans(text: Column, kind: str, pattern: str, least: int, group: int = 0) -> Column:
    """Spans of all leftmost matches of ``pattern`` whose ``group`` has ``least`` characters.

    The text between matches and the matches themselves add up to every
    position.
    """
    between = F.split(text, pattern, -1)
    matches, measured = (F.regexp_extract_all(text, F.lit(pattern), F.lit(g)) for g in (0, group))
    steps = F.arrays_zip(between.alias("between"), matches.alias("match"), measured.alias("measured"))

    def step(done: Column, x: Column) -> Column:
        start = done["at"] + F.length(x["between"])
        end = start + F.coalesce(F.length(x["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"))
        keep = F.coalesce(F.length(x["measured"]) >= least, F.lit(False))
        return F.struct(end.alias("at"), F.when(keep, F.array_append(done["spans"], span)).otherwise(done["spans"])
                        .alias("spans"))

    none = F.array().cast(f"array<{_SPAN}>")
    found = F.aggregate(steps, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda x: x["spans"])
    return F.when(text.rlike(pattern), found).otherwise(none)


def _beside(spans: Column, others: Column) -> Column:
    """The ``spans`` whose scope holds one of ``others``."""
    return F.filter(spans, lambda x: F.exists(others, lambda y: F.abs(x["start"] - y["start"]) <= SCOPE))


def find_secrets(docs: DataFrame, text_col: str = "text", out_col: str = "secrets") -> DataFrame:
    """``docs`` with an array of spans (``start``, ``kind`` as index into KINDS,
    ``end``), ascending; positions count characters, ends are exclusive.

    A null text has no spans.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    step = docs.withColumn(out_col, F.struct(
        _spans(text, "assign", ASSIGNMENT, 6, 2).alias("assign"), _spans(text, "access", ACCESS_ID, 20).alias("access"),
        # Shorter runs of digits and letters fail as a whole, so the length may as well be in the pattern.
        _spans(text, "hex", "[0-9a-f]{24,}", 24).alias("hex")))
    found = F.col(out_col)
    # Weak parts count only beside an access identifier, so other texts are not searched for them.
    beside = lambda spans: F.when(F.size(found["access"]) > 0, spans).otherwise(F.array().cast(f"array<{_SPAN}>"))
    step = step.withColumn(out_col, F.struct(
        found["assign"].alias("assign"), found["access"].alias("access"), found["hex"].alias("hex"),
        beside(_spans(text, "key", KEY, 40)).alias("key"), beside(_spans(text, "endpoint", ENDPOINT, 10)).alias("endpoint")))
    secrets = F.concat(found["assign"], found["key"])
    return step.withColumn(out_col, F.array_sort(F.concat(
        found["assign"], found["access"], found["hex"], _beside(found["key"], found["access"]),
        _beside(_beside(found["endpoint"], found["access"]), secrets))))


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", names[x["kind"]], x["start"], x["end"])), ",")


def of_kinds(spans: Column, kinds) -> Column:
    wanted = [KINDS.index(k) for k in kinds]
    return F.filter(spans, lambda x: x["kind"].isin(wanted))


def redact(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by a mark; overlapping spans give one."""

    def step(done: Column, x: Column) -> Column:
        part = F.when(x["start"] >= done["at"],
                      F.concat(F.substring(text, done["at"] + 1, x["start"] - done["at"]), F.lit(REDACTED)))
        return F.struct(F.greatest(done["at"], x["end"]).alias("at"), F.array_append(done["parts"], part).alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    joined = F.aggregate(spans, start, step, lambda x: F.concat(
        F.array_join(x["parts"], ""), F.substring(text, x["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, joined).otherwise(text)
