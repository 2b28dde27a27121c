"""Pack tokenized documents into as few fixed-length sequences as possible.

Documents longer than a sequence are cut; the pieces that do not fill a
sequence are dealt evenly over groups and packed best-fit decreasing.  Dual
feasible functions give a lower bound on the sequences each group needs.  A
group that meets it is certified optimal and stays closed, but for its emptiest
sequence: every group rounds up for itself, and these remainders may fit
together.  Groups above their bound open all sequences with a gap.  What is open
is exchanged between groups and packed again, until the bound over all open
pieces is met or an exchange saves nothing.
"""

from __future__ import annotations

import logging
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.token_files import END_ID
from loglens.llm.tokens import ENCODED_AT_ONCE, TextEncoder
from loglens.session import save_for_reuse

log = logging.getLogger(__name__)

CAPACITY = 2048
#: Pieces packed by one task; the number of groups follows from the input.
GROUP_PIECES = 50_000
#: Sequences with at least this share of free room are opened again.
GAP_SHARE = 1 / 256

_END = np.array([END_ID], dtype="<u4").tobytes()
_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def cut_points(length: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces; only the first may be shorter than ``capacity``."""
    first = length if length <= capacity else length % capacity or capacity
    return [(0, first)] + [(at, capacity) for at in range(first, length, capacity)]


def tokenized_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each piece of each text's ids (null text: only the end id)."""

    def pieces(batches):
        encoder = TextEncoder.of(tokenizer)
        for batch in batches:
            for at in range(0, batch.num_rows, ENCODED_AT_ONCE):
                some = batch.slice(at, ENCODED_AT_ONCE)
                found = encoder.encode([x or "" for x in some.column(1).to_pylist()])
                rows = [(i, n, start, length, zlib.crc32(ids[4 * start:4 * (start + length)]))
                        for i, ids in enumerate(x + _END for x in found)
                        for n, (start, length) in enumerate(cut_points(len(ids) // 4, capacity))]
                doc, *rest = zip(*rows)
                kinds = (pa.int32(), pa.int64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [some.column(0).take(pa.array(doc, pa.int64()))] + [pa.array(x, k) for x, k in zip(rest, kinds)],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"])

    wanted = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return wanted.mapInArrow(pieces, _PIECES)


def sequences_needed(lengths: np.ndarray, capacity: int = CAPACITY) -> int:
    """A lower bound on the sequences that pieces of these lengths need.

    Every dual feasible function turns lengths into weights of which no
    sequence can hold more than 1, so the sum of weights is a bound.  Used are
    the plain share of a sequence, the functions that round shares down to
    multiples of 1/k, and those that count long pieces fully and leave out
    short ones.
    """
    return _needed(np.bincount(lengths, minlength=capacity + 1), capacity) if len(lengths) else 0


def _needed(count: np.ndarray, capacity: int) -> int:
    """``sequences_needed`` from the number of pieces of each length."""
    size = np.arange(capacity + 1)
    best = -(-int(count @ size) // capacity)
    for k in range(1, 33):
        scaled = (k + 1) * size
        # In units of 1 / (k * capacity), so that sums stay exact.
        weight = np.where(scaled % capacity == 0, size * k, scaled // capacity * capacity)
        best = max(best, -(-int(count @ weight) // (k * capacity)))
    number, total = np.cumsum(count), np.cumsum(count * size)
    short = np.arange(1, capacity // 2 + 1)
    long = number[-1] - number[capacity - short]
    middle = total[capacity - short] - total[short - 1]
    return max(best, int((long - (-middle // capacity)).max()))


def best_fit_decreasing(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence and offset of every piece, and the free room of every sequence."""
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    free: list[int] = []
    having: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if some sequence has room for exactly r more ids
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            into = having[room].pop()
            if not having[room]:
                rooms ^= 1 << room
        else:
            into, room = len(free), capacity
            free.append(capacity)
        sequence[i], offset[i], free[into] = into, capacity - room, room - length
        if free[into]:
            having[free[into]].append(into)
            rooms |= 1 << free[into]
    return sequence, offset, np.array(free, np.int64)


def _pack_groups(pieces: DataFrame, groups: int, number: int, capacity: int) -> DataFrame:
    """Best-fit decreasing within each of ``groups`` even groups; ``open`` marks what the next exchange takes."""
    placed = ("sequence_id", "offset", "sequences", "needed")
    gap = max(1, round(capacity * GAP_SHARE))

    def pack(key, rows):
        rows = rows.sort_by("row")
        lengths = rows.column("length").to_numpy()
        sequence, offset, free = best_fit_decreasing(lengths, capacity)
        needed, used, size = sequences_needed(lengths, capacity), len(free), len(lengths)
        opened = free >= gap
        if used == needed:
            opened &= np.arange(used) == free.argmax()
        first = (number << 52) + (key[0].as_py() << 24)
        for name, values in zip(placed, (first + sequence, offset, np.full(size, used), np.full(size, needed))):
            rows = rows.append_column(name, pa.array(values, pa.int64()))
        return rows.append_column("open", pa.array(opened[sequence]))

    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("row", F.lit(number)), F.lit(groups)))
    schema = ", ".join([f"{_PIECES}, row long, group long", *(f"{x} long" for x in placed), "open boolean"])
    return dealt.groupBy("group").applyInArrow(pack, schema)


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Every piece of a stored table with its ``sequence_id`` and ``offset`` there.

    ``pieces`` has the columns of ``tokenized_pieces`` and a unique number ``row``.
    """
    result = [*pieces.columns[:-1], "sequence_id", "offset"]
    settled = [pieces.where(F.col("length") == capacity)
               .withColumns({"sequence_id": -1 - F.col("row"), "offset": F.lit(0).cast("long")}).select(result)]
    todo, before, number = pieces.where(F.col("length") < capacity), None, 0
    while groups := -(-todo.count() // group_pieces):
        number += 1
        packed, _ = save_for_reuse(_pack_groups(todo.select(*pieces.columns), groups, number, capacity), "packed")
        used, certified = packed.groupBy("group").agg(
            F.max("sequences").alias("n"), F.max("needed").alias("needed")).agg(
            F.sum("n"), F.count_if(F.col("n") == F.col("needed"))).first()
        log.info("round %d: %d sequences; %d of %d groups are certified optimal", number, used, certified, groups)
        if before is not None and used >= before:  # the exchange saved nothing: what it opened stays as it was
            settled.append(todo.select(result))
            break
        opened = packed.where("open")
        count = np.zeros(capacity + 1, np.int64)
        for length, n in opened.groupBy("length").count().collect():
            count[length] = n
        before = opened.agg(F.count_distinct("sequence_id")).first()[0]
        if groups == 1 or before == _needed(count, capacity):
            settled.append(packed.select(result))
            break
        settled.append(packed.where("not open").select(result))
        todo = opened
    out = settled[0]
    for part in settled[1:]:
        out = out.unionByName(part)
    return out


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, id_col: str = "doc_id",
                   text_col: str = "text", group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Every piece with its ``sequence_id`` and ``offset`` there.

    Rows with the same id or text are packed each for itself; an empty table
    gives no rows.
    """
    pieces, _ = save_for_reuse(tokenized_pieces(docs, tokenizer, capacity, id_col, text_col)
                               .withColumn("row", F.monotonically_increasing_id()), "pieces")
    return pack_pieces(pieces, capacity, group_pieces)
