"""Text cleaning and pattern helpers, as native Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loglens.functions.rules import REGEX_FLAGS, UNICODE_WHITESPACE

_REPLACEMENT_CHARACTER = "�"


def flagged(pattern: str) -> str:
    """Prefix a pattern with the flags that give it Unicode classes and a
    dot that matches any character."""
    return REGEX_FLAGS + pattern


def strip_outer_whitespace(col: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; inner text is kept.

    Plain ``trim`` removes only spaces, so the full White_Space set is
    passed as the characters to trim.
    """
    return F.trim(F.col(col) if isinstance(col, str) else col, F.lit(UNICODE_WHITESPACE))


def drop_undecodable_bytes(col: Column | str) -> Column:
    """Drop bytes that are not valid UTF-8, as a lenient text decoder does.

    Rows that are valid are left untouched.  On the others each invalid
    sequence becomes U+FFFD, which is then deleted.  A U+FFFD that the row held
    before is written as U+0001 and "1" meanwhile, and U+0001 itself with "0".
    """
    c = F.col(col) if isinstance(col, str) else col
    swap = lambda x, old, new: F.replace(x, F.lit(old), F.lit(new))
    marked = swap(swap(c, "\x01", "\x010"), _REPLACEMENT_CHARACTER, "\x011")
    decoded = swap(F.make_valid_utf8(marked), _REPLACEMENT_CHARACTER, "")
    return F.when(F.is_valid_utf8(c), c).otherwise(
        swap(swap(decoded, "\x011", _REPLACEMENT_CHARACTER), "\x010", "\x01"))


def matches(col: Column | str, pattern: str) -> Column:
    """True when the text matches ``pattern`` (anchors decide full match)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike(flagged(pattern))


def first_match(col: Column | str, pattern: str) -> Column:
    """Leftmost match of ``pattern``, or NULL when there is none."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_substr(c, F.lit(flagged(pattern)))


def first_group(col: Column | str, pattern: str, group: int = 1) -> Column:
    """A capture group of the leftmost match, or NULL when nothing matches."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nullif(F.regexp_extract(c, flagged(pattern), group), F.lit(""))


def contains_any(lowered: Column, phrases) -> Column:
    """True when the (already lower-cased) text holds any of the phrases."""
    cond = F.lit(False)
    for phrase in phrases:
        cond = cond | lowered.contains(phrase)
    return cond
