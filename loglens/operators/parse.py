"""Split raw log lines into typed fields, or set them aside as rejected.

Each parser is one narrow stage over a table of lines (file, line_no, line):
strip, test the format, extract the fields.  No shuffle is involved, so it
runs in parallel over the file splits and keeps the scan's partitioning.

A format is matched through its anchored prefix (everything up to the
message).  The prefix is found once per line; the fields before the message
are then read from that short prefix and the message is the rest of the
line, so a long message is never scanned by a regular expression.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions import rules
from loglens.functions.text import flagged, strip_outer_whitespace

_POSITION = ("file", "line_no")


@dataclass(frozen=True)
class LineFormat:
    """A line format: its full pattern, the equivalent anchored prefix, and
    the names of its groups (the last one is the message).

    With ``single_separators`` every field before the message is followed by
    exactly one whitespace character and holds none, so the fields are read
    by one split of the prefix instead of one match per field.
    """

    pattern: str
    head: str
    fields: tuple
    single_separators: bool = False
    # Syslog prefix whose process holds no whitespace: read it by tokens.
    process_token: bool = False

    def matches(self, text: Column) -> Column:
        return text.rlike(flagged(self.head))

    def columns(self, text: Column) -> list[Column]:
        head = F.regexp_extract(text, flagged(self.head), 0)
        out = []
        if self.process_token:
            # "<Mon> <day> <time> <host> <process>[<pid>]: " splits into the
            # three stamp tokens, the host and the process token; the pid is
            # what follows the token's last "[" (digits hold no "[").
            parts = F.split(head, flagged(r"\s+"))
            token = parts.getItem(4)
            pid_part = F.substring_index(token, "[", -1)
            stamp = F.regexp_extract(head, flagged(r"^\w{3}\s+\d+\s+[\d:]+"), 0)
            out += [stamp.alias("timestamp_raw"), parts.getItem(3).alias("hostname"),
                    token.substr(F.lit(1), F.length(token) - F.length(pid_part) - F.lit(1)).alias("process"),
                    pid_part.substr(F.lit(1), F.length(pid_part) - F.lit(2)).try_cast("bigint").alias("pid")]
        elif self.single_separators:
            # "f1 f2 ... fn: " splits into n fields, the last with its ":".
            parts = F.split(head, flagged(r"\s"))
            for i, name in enumerate(self.fields[:-1]):
                value = parts.getItem(i)
                if i == len(self.fields) - 2:
                    value = value.substr(F.lit(1), F.length(value) - F.lit(1))
                out.append(value.alias(name))
        else:
            # The prefix pattern applied to the prefix itself, anchored at its end.
            on_head = flagged(self.head.replace("(?=.)", "$"))
            for i, name in enumerate(self.fields[:-1], start=1):
                value = F.regexp_extract(head, on_head, i)
                out.append((value.try_cast("bigint") if name == "pid" else value).alias(name))
        out.append(F.substring(text, F.length(head) + F.lit(1), F.lit(2147483647)).alias(self.fields[-1]))
        return out


SSH_FORMAT = LineFormat(rules.SSH_LINE_PATTERN, rules.SSH_HEAD_PATTERN, rules.SYSLOG_FIELDS, process_token=True)
LINUX_FORMAT = LineFormat(rules.LINUX_LINE_PATTERN, rules.LINUX_HEAD_PATTERN, rules.SYSLOG_FIELDS)
HDFS_FORMAT = LineFormat(rules.HDFS_LINE_PATTERN, rules.HDFS_HEAD_PATTERN, rules.HDFS_FIELDS, single_separators=True)

FORMATS = {
    rules.SSH_SOURCE: SSH_FORMAT,
    rules.LINUX_SOURCE: LINUX_FORMAT,
    rules.HDFS_SOURCE: HDFS_FORMAT,
}


def parse_lines(lines: DataFrame, fmt: LineFormat, keep=_POSITION) -> DataFrame:
    """Rows whose stripped line fully matches the format, one per input row,
    with the kept columns and one column per field."""
    text = strip_outer_whitespace("line")
    return lines.where(fmt.matches(text)).select(*keep, *fmt.columns(text))


def reject_lines(lines: DataFrame, fmt: LineFormat, log_source: str) -> DataFrame:
    """Rows whose stripped line does not match the format, line unchanged."""
    text = strip_outer_whitespace("line")
    return lines.where(~fmt.matches(text)).select(
        F.lit(log_source).alias("log_source"), "file", "line_no", "line")


def parse_ssh(lines: DataFrame, keep=_POSITION) -> DataFrame:
    """SSH lines: timestamp_raw, hostname, process (no spaces), pid, message."""
    return parse_lines(lines, SSH_FORMAT, keep)


def parse_linux(lines: DataFrame, keep=_POSITION) -> DataFrame:
    """Linux syslog lines; the process runs to the last ``[pid]:``."""
    return parse_lines(lines, LINUX_FORMAT, keep)


def parse_hdfs(lines: DataFrame, keep=_POSITION) -> DataFrame:
    """HDFS lines: date_raw, time_raw, thread (text), log_level, component,
    message."""
    return parse_lines(lines, HDFS_FORMAT, keep)


def rejected_lines(tables: dict[str, DataFrame]) -> DataFrame:
    """Quarantine rows of several log tables, each against its own format.

    ``tables`` maps a log source (SSH, Linux, HDFS) to its table of lines.
    """
    frames = [reject_lines(df, FORMATS[source], source) for source, df in tables.items()]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out
