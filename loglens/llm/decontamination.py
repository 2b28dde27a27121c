"""Find passages of benchmark items in documents.

Every run of ``window`` words of an item is a search string (an item with
fewer words is one string).  Documents are searched for all strings at once by
multi-pattern skipping: a table over blocks of two words tells how far the
search window may move on, most places are never looked at, and only where a
block ends some string are the strings with that ending compared word by word.
"""

from __future__ import annotations

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.session import save_for_reuse

WINDOW = 13
#: Search tables are built from at most this many bytes of benchmark text at a time.
BLOCK_BYTES = 32 << 20

_FOUND = "struct<n_words:bigint,spans:array<array<int>>,items:array<string>>"

# Words are runs of ASCII letters and digits and of all other characters
# beyond ASCII; in UTF-8 the latter are the bytes from 0x80 on.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                    for b in range(256))


def words(text: str | None) -> list[bytes]:
    """The lower-cased words of a text."""
    return (text or "").encode().translate(_WORD_BYTES).split()


class PassageSearch:
    """Search tables over the windows of (item id, text) pairs."""

    def __init__(self, items, window: int = WINDOW):
        self.items: list = []
        self._ids: dict[bytes, int] = {}
        #: By string length: last two words -> longest allowed move.
        self._moves: dict[int, dict] = {}
        #: By string length: last two words -> {string: items that hold it}.
        self._endings: dict[int, dict] = {}
        for item, text in items:
            found = [self._ids.setdefault(w, len(self._ids)) for w in words(text)]
            if not found:
                continue
            size, number = min(window, len(found)), len(self.items)
            self.items.append(item)
            moves = self._moves.setdefault(size, {})
            endings = self._endings.setdefault(size, defaultdict(lambda: defaultdict(set)))
            for end in range(1, len(found)):
                # Within the first string a block lies some words before the end; later ones end a string.
                block, rest = (found[end - 1], found[end]), max(0, size - 1 - end)
                moves[block] = min(moves.get(block, size), rest)
            for end in range(size, len(found) + 1):
                string = tuple(found[end - size:end])
                endings[string[-2:]][string].add(number)

    def search(self, text: str | None) -> tuple[int, list[list[int]], set[int]]:
        """Number of words, [first, end) of the runs of hit words, and the items found."""
        found = [self._ids.get(w) for w in words(text)]
        spans, items = [], set()
        for size, endings in self._endings.items():
            moves, at, end = self._moves[size], size - 1, len(found)
            while at < end:
                if found[at] is None:  # no string holds this word
                    at += size
                    continue
                if size > 1:
                    move = moves.get((found[at - 1], found[at]), size - 1)
                    if move:
                        at += move
                        continue
                ending = endings.get(tuple(found[max(0, at - 1):at + 1]) if size > 1 else (found[at],))
                if ending:
                    hit = ending.get(tuple(found[at - size + 1:at + 1]))
                    if hit:
                        items |= hit
                        spans.append([at - size + 1, at + 1])
                at += 1
        return len(found), merged(spans), items


def merged(spans: list[list[int]]) -> list[list[int]]:
    """The union of [first, end) spans as separate ascending spans."""
    out: list[list[int]] = []
    for first, end in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([first, end])
    return out


def _item_blocks(items: DataFrame, block_bytes: int):
    """The items in blocks of bounded size, each small enough for a task's memory."""
    size = items.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    for n in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == n)
        yield [tuple(x) for x in part.distinct().collect()]


def find_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW, text_col: str = "text",
                  item_id_col: str = "item_id", item_text_col: str = "text", out_col: str = "passages",
                  block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with a struct column: ``n_words``, ``spans`` (runs of hit words)
    and ``items`` (ids of the items found, as text in ascending order).

    A null text has no words.  Items without words are never found, nor are
    items that have no id reported (their words still count as hit).  A
    benchmark larger than ``block_bytes`` is searched for block by block, with
    the documents written between blocks.
    """
    wanted = items.select(F.col(item_id_col).cast("string").alias("item_id"),
                          F.col(item_text_col).cast("string").alias("text")).where("text is not null")
    out, blocks = docs, 0
    for some in _item_blocks(wanted, block_bytes):
        tables = docs.sparkSession.sparkContext.broadcast(some)
        if blocks:
            out, _ = save_for_reuse(out, "passages")
        earlier = F.col(out_col) if blocks else F.lit(None).cast(_FOUND)
        out = out.withColumn(out_col, _searching(tables, window)(F.col(text_col), earlier))
        blocks += 1
    return out


def _searching(tables, window: int):
    opened: list[PassageSearch] = []

    @F.arrow_udf(returnType=_FOUND)
    def search(text: pa.Array, earlier: pa.Array) -> pa.Array:
        if not opened:
            opened.append(PassageSearch(tables.value, window))
        out = []
        for value, old in zip(text, earlier):
            n, spans, items = opened[0].search(value.as_py())
            names = {opened[0].items[i] for i in items} - {None}
            if (known := old.as_py()) is not None:
                spans, names = merged(spans + known["spans"]), names | set(known["items"])
            out.append({"n_words": n, "spans": spans, "items": sorted(names)})
        return pa.array(out, pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.list_(pa.int32()))),
                                        ("items", pa.list_(pa.string()))]))

    return search.asNondeterministic()


def hit_words(passages: str = "passages"):
    """Number of words inside found passages."""
    return F.aggregate(f"{passages}.spans", F.lit(0).cast("long"), lambda n, x: n + x[1] - x[0])


def is_contaminated(passages: str = "passages", one_in: int = 20):
    """True if found passages cover at least one in so many of a document's words."""
    hit = hit_words(passages)
    return (hit > 0) & (hit * one_in >= F.col(f"{passages}.n_words"))
