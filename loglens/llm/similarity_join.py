"""Link documents whose sets of word n-grams have a high Jaccard similarity.

The join is exact and skips by relations between sets:

* Index lists hold the sets by parts that similar sets have in common, and are
  ordered by size.  Where sizes leave too little in common, the rest of a list is
  skipped.
* Sets that meet in a list are compared by short sketches first.  A sketch never
  makes a difference look larger than it is, so only sets that cannot be similar
  are told apart, such as unlike texts that hold one passage.
* Sets that may still be similar form a family.  Within a family, the overlaps of one
  set with all others are its answers; those of the next set are derived from
  the answers of the most similar set so far, by looking up only the n-grams in
  which the two differ.

Only connected classes are reported, so copies are never expanded into pairs.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.operators import connected_components
from loglens.session import save_for_reuse

SHINGLE = 3
PERCENT = 90
#: Sets of one family that a task compares at a time; larger families are cut.
TASK_SETS = 6000
#: Up to this many ids of family members are broadcast when their texts are read again (20 bytes each).
BROADCAST_MEMBERS = 2_000_000
#: Ways to cut a set into parts that are tried until enough parts are large.
CUTS = 4
#: Bits of the largest sketch; they tell sets of up to some 30,000 n-grams apart.
SKETCH_BITS = 1 << 14
#: Answers kept to derive others from.
KEPT_ANSWERS = 24

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_A, _B, _C = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _B
    return x ^ (x >> np.uint64(29))


def shingles(text: str | None, size: int = SHINGLE) -> np.ndarray:
    """Ascending distinct 64-bit hashes of a text's word n-grams; a shorter text is one n-gram."""
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    out, count = np.full(max(1, len(words) - size + 1), min(size, len(words)), np.uint64), max(1, len(words) - size + 1)
    for at in range(min(size, len(words))):
        out = _mixed(out * _A + hashes[at:at + count])
    return np.unique(out)


def part_hashes(elements: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """Hashes of parts of a set, at least one of which it has in common with every similar set.

    Hash ranges cut the sets of a size class, and smaller ones similar to them,
    into the same parts.  Sets that differ in ``room`` n-grams differ in no more
    parts, so the first ``room`` + 1 parts that a set has are enough.  Parts of few
    n-grams are left out, as unlike texts share them.  Sets with too few
    parts left are cut anew, at last with all parts, to meet others like them.
    """
    size, found = len(elements), []
    room = size * (100 - percent) // percent
    for size_class in range(size.bit_length(), (size * 100 // percent).bit_length() + 1) if size else ():
        largest = (1 << size_class) - 1
        count = 1 + largest * (100 - percent) // percent * 3 // 2
        least = 1 if count < 16 else -(-largest // (2 * count))
        for cut in range(CUTS):
            hashes = np.sort(_mixed(elements + np.uint64(cut) * _C)) if cut else elements
            ends = np.searchsorted((hashes >> np.uint64(32)) * np.uint64(count) >> np.uint64(32), np.arange(count + 1))
            sums = np.append(np.uint64(0), np.cumsum(_mixed(hashes * _A)))[ends]
            parts = _mixed((sums[1:] - sums[:-1]) * _A + np.arange(count, dtype=np.uint64) * _C + np.uint64(CUTS * size_class + cut))
            large = np.flatnonzero(np.diff(ends) >= least)
            if len(large) > room:
                found.append(parts[large[:room + 1]])
                break
            found.append(parts if cut == CUTS - 1 else parts[large])
    return np.concatenate([*found, np.empty(0, np.uint64)])


def sketch(elements: np.ndarray) -> np.ndarray:
    """For each of as many ranges of hashes as the set has n-grams or more, whether it holds an odd number of them."""
    bits = min(SKETCH_BITS, max(128, 1 << len(elements).bit_length()))
    odd = np.bincount((elements & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(bool), bitorder="little").view(np.uint64)


def possible_links(sizes: np.ndarray, sketches: list[np.ndarray], percent: int = PERCENT) -> list[tuple[int, int]]:
    """Pairs that tie together all sets which may be similar by their sizes and sketches.

    Sets differ in at least as many n-grams as their sketches in bits.  The
    longer of two sketches is folded to the length of the other.
    """
    lengths = np.array([len(x) for x in sketches])
    row, full, folded = np.zeros(len(sizes), np.int64), {}, {}
    for length in np.unique(lengths).tolist():
        own = np.flatnonzero(lengths == length)
        row[own], full[length] = np.arange(len(own)), np.stack([sketches[i] for i in own])
        folded[length] = full[length][:, :length // 2] ^ full[length][:, length // 2:]
    links, left = [], np.arange(len(sizes))
    while len(left):
        reached, left = [int(left[0])], left[1:]
        while reached and len(left):
            x = reached.pop()
            length, near = int(lengths[x]), np.zeros(len(left), bool)
            able = 100 * np.minimum(sizes[left], sizes[x]) >= percent * np.maximum(sizes[left], sizes[x])
            # Similar sets are of one length or of neighbouring ones.
            for other, own, theirs in ((length, full, full), (2 * length, full, folded), (length // 2, folded, full)):
                at = np.flatnonzero(able & (lengths[left] == other))
                if len(at):
                    differ = np.bitwise_count(theirs[other][row[left[at]]] ^ own[length][row[x]]).sum(1, dtype=np.int64)
                    near[at] = (100 + percent) * differ <= (100 - percent) * (sizes[left[at]] + sizes[x])
            found, left = left[near].tolist(), left[~near]
            links += [(y, x) for y in found]
            reached += found
    return links


def linked_classes(sets: list[np.ndarray], percent: int = PERCENT, known: np.ndarray | None = None) -> np.ndarray:
    """Class number of each set: the smallest index reachable over links.

    ``known`` gives classes that are linked already.
    """
    parent = list(range(len(sets)))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def join(x: int, y: int) -> None:
        x, y = sorted((root(x), root(y)))
        parent[y] = x

    if known is not None:
        first: dict = {}
        for i, k in enumerate(known.tolist()):
            join(i, first.setdefault(k, i))
    sizes = np.array([len(s) for s in sets])
    values, element = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum(sizes)
    of = [element[e - n:e] for e, n in zip(ends, sizes)]
    order = np.argsort(element, kind="stable")
    holders = np.repeat(np.arange(len(sets)), sizes)[order]
    starts = np.searchsorted(element[order], np.arange(len(values) + 1))
    lists = lambda elements: [holders[starts[e]:starts[e + 1]] for e in elements]
    answers: list[tuple[int, np.ndarray]] = []
    for x, own in enumerate(of):
        best, near = max(((a[x] / (sizes[x] + sizes[y] - a[x]), n) for n, (y, a) in enumerate(answers)), default=(0, -1))
        if best > 0.5:
            y, known_answers = answers[near]
            overlap = known_answers.copy()
            for holder in lists(np.setdiff1d(of[y], own, assume_unique=True)):
                overlap[holder] -= 1
            for holder in lists(np.setdiff1d(own, of[y], assume_unique=True)):
                overlap[holder] += 1
        else:
            overlap = np.bincount(np.concatenate(lists(own)), minlength=len(sets))
        if best < 0.85:
            answers = answers[-KEPT_ANSWERS + 1:] + [(x, overlap)]
        for y in np.flatnonzero(100 * overlap >= percent * (sizes + sizes[x] - overlap)).tolist():
            if parent[y] != parent[x]:
                join(x, y)
    return np.array([root(x) for x in range(len(sets))])


def _counted(texts: DataFrame, size: int) -> DataFrame:
    """``doc_id``, ``key``, the number of distinct n-grams and their sketch for every row."""

    @F.arrow_udf("n_shingles long, sketch binary")
    def count(text: pa.Array) -> pa.Array:
        sets = [shingles(x.as_py(), size) for x in text]
        return pa.StructArray.from_arrays([pa.array([len(x) for x in sets], pa.int64()),
                                           pa.array([sketch(x).tobytes() for x in sets], pa.binary())], names=["n_shingles", "sketch"])

    return texts.select("doc_id", "key", count("text").alias("found")).select("doc_id", "key", "found.*")


def _index(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """An entry in an index list for each of the part hashes of every text."""

    def index(batches):
        for batch in batches:
            keys, rows = np.unique(batch.column("key").to_numpy(), return_index=True)
            sets = [shingles(batch.column("text")[row].as_py(), size) for row in rows.tolist()]
            found = [part_hashes(x, percent) for x in sets]
            count = [len(x) for x in found]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([*found, np.empty(0, np.uint64)]).view(np.int64)),
                 pa.array(np.repeat(np.array([len(x) for x in sets], np.int32), count)), pa.array(np.repeat(keys, count))],
                names=["part", "size", "key"])

    return texts.select("key", "text").mapInArrow(index, "part long, size int, key long")


def _lists(index: DataFrame, percent: int, most: int) -> DataFrame:
    """``list``, ``piece`` and ``keys`` of the sets that meet in an index list, once for lists of the same sets.

    A list is ordered by size.  Where the next set is too large to be similar to
    the one before, it is too large for all before, and the list is cut.  Lists are
    read as a sorted stream, and those of more than about ``most`` sets come in pieces.
    """

    def runs(batches):
        seen, rest, name, piece = set(), [np.empty(0, np.int64)] * 3, 0, 0
        for batch in chain(batches, [None]):
            if batch is not None:
                rest = [np.concatenate([x, column.to_numpy().astype(np.int64)]) for x, column in zip(rest, batch.columns)]
            if not len(rest[0]):
                continue
            again = (rest[0][1:] == rest[0][:-1]) & (rest[2][1:] == rest[2][:-1])
            parts, sizes, keys = (x[np.append(True, ~again)] for x in rest)
            linked = (parts[1:] == parts[:-1]) & (100 * sizes[:-1] >= percent * sizes[1:])
            starts = np.flatnonzero(np.append(True, ~linked))
            ends, names = np.append(starts[1:], len(parts)), np.add.reduceat(_mixed(keys.view(np.uint64) * _A), starts).view(np.int64)
            found = []
            if batch is not None:  # the last list may go on
                start, end = int(starts[-1]), len(parts)
                going_on = piece if len(starts) == 1 else 0
            closed = len(starts) - (batch is not None)
            if piece and closed:
                found.append((name, piece, keys[:ends[0]]))
                piece, ends[0] = 0, starts[0]
            for n in np.flatnonzero(ends[:closed] - starts[:closed] > 1).tolist():
                if int(names[n]) not in seen:
                    seen.add(int(names[n]))
                    found.append((int(names[n]), 0, keys[starts[n]:ends[n]]))
            if batch is not None:
                if end - start > most:
                    name = name if going_on else int(_mixed(parts[start:start + 1].view(np.uint64) ^ keys[start:start + 1].view(np.uint64)).view(np.int64)[0])
                    found.append((name, going_on, keys[start:end - 1]))
                    piece, start = going_on + 1, end - 1
                rest = [parts[start:], sizes[start:], keys[start:]]
            if len(seen) > 1_000_000:
                seen.clear()
            if found:
                names, pieces, keys = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names, pa.int64()), pa.array(pieces, pa.int32()),
                     pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, keys)]), pa.int32()), pa.array(np.concatenate(keys)))],
                    names=["list", "piece", "keys"])

    return index.repartition("part").sortWithinPartitions("part", "size", "key").mapInArrow(
        runs, "list long, piece int, keys array<long>").dropDuplicates(["list", "piece"])


def _sharing(index: DataFrame, sketches: DataFrame, percent: int, most: int = TASK_SETS) -> DataFrame:
    """Edges that tie together all sets which share an index list and may be similar by their sketches.

    ``sketches``: key, n_shingles, sketch.  Every two pieces of a list meet.
    """
    lists, _ = save_for_reuse(_lists(index, percent, most), "lists")
    long = lists.where("piece > 0").groupBy("list").agg(F.max("piece").alias("last"))
    met = lists.join(long, "list", "left").withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce("last", F.lit(0)))))
    met = met.where("last is null or piece != other").select(
        "list", F.least("piece", "other").alias("p"), F.greatest("piece", "other").alias("q"), F.explode("keys").alias("key"))

    def edges(batches):
        rest = None
        for batch in chain(batches, [None]):
            if batch is not None:
                rest = pa.Table.from_batches([*(rest.to_batches() if rest else []), batch])
            if not rest:
                continue
            groups = np.stack([rest.column(x).to_numpy().astype(np.int64) for x in ("list", "p", "q")])
            starts = np.flatnonzero(np.append(True, (groups[:, 1:] != groups[:, :-1]).any(0)))
            ends = np.append(starts[1:], len(rest))
            closed, links = len(starts) - (batch is not None), []
            keys, sizes = rest.column("key").to_numpy(), rest.column("n_shingles").to_numpy()
            if closed:
                sketches = [np.frombuffer(x, np.uint64) for x in rest.column("sketch").slice(0, ends[closed - 1]).to_pylist()]
                for start, end in zip(starts[:closed].tolist(), ends[:closed].tolist()):
                    links += [(start + x, start + y) for x, y in possible_links(sizes[start:end], sketches[start:end], percent)]
            rest = rest.slice(starts[-1]) if batch is not None else None
            if links:
                x, y = np.array(links).T
                yield pa.RecordBatch.from_arrays([pa.array(keys[x]), pa.array(keys[y])], names=["a", "b"])

    return met.join(sketches.dropDuplicates(["key"]), "key").repartition("list", "p", "q").sortWithinPartitions("list", "p", "q").select(
        "list", "p", "q", "key", "n_shingles", "sketch").mapInArrow(edges, "a long, b long")


def _linked_in_families(members: DataFrame, size: int, percent: int) -> DataFrame:
    """(a, b) for every member and the first member of its class.

    ``members``: family, parts, key, text.  Every two parts of a family meet in
    one task.  Texts are moved, as they take less room than their n-grams.
    """

    def link(rows):
        rows = rows.sort_by("key")
        keys = rows.column("key").to_numpy()
        sets = [shingles(x.as_py(), size) for x in rows.column("text")]
        return pa.table({"a": keys, "b": keys[linked_classes(sets, percent)]})

    part = F.pmod(F.xxhash64("key"), F.col("parts")).cast("int")
    cut = members.withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    cut = cut.where("parts = 1 or part != other").select(
        "family", "key", "text", F.least("part", "other").alias("p"), F.greatest("part", "other").alias("q"))
    return cut.groupBy("family", "p", "q").applyInArrow(link, "a long, b long")


def link_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = SHINGLE,
                 percent: int = PERCENT, task_sets: int = TASK_SETS,
                 broadcast_members: int = BROADCAST_MEMBERS) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id reachable over links, for every row.

    A text without words is linked with nothing and keeps its own id; so does
    a null text.  Rows with equal texts are linked.  A null id never names a
    class that has another id.
    """
    # Texts are told apart by 64-bit hashes.
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"),
                        F.xxhash64(F.col(text_col).cast("string")).alias("key"))
    index, _ = save_for_reuse(_counted(texts, size), "shingle-counts")
    families, _ = save_for_reuse(connected_components(_sharing(
        _index(texts, size, percent), index.select("key", "n_shingles", "sketch"), percent, task_sets)).select(
        F.col("node").alias("key"), F.col("component").alias("family")), "families")
    sizes = families.groupBy("family").agg(F.count("*").alias("n"))
    parts = F.when(F.col("n") > task_sets, F.ceil(F.col("n") * 2 / task_sets)).otherwise(1).cast("int")
    wanted = families.join(sizes, "family").select("key", "family", parts.alias("parts"))
    if families.count() <= broadcast_members:
        wanted = F.broadcast(wanted)
    members = texts.select("key", "text").join(wanted, "key").groupBy("family", "parts", "key").agg(F.first("text").alias("text"))
    links, _ = save_for_reuse(_linked_in_families(members, size, percent), "links")
    if (sizes.agg(F.max("n")).first()[0] or 0) <= task_sets:
        classes = links.toDF("key", "component")
    else:
        classes = connected_components(links).withColumnRenamed("node", "key")
    placed, _ = save_for_reuse(index.select("doc_id", "key", "n_shingles").join(classes, "key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "key").alias("class")), "placed")
    named = placed.where("n_shingles > 0").groupBy("class").agg(F.min("doc_id").alias("component_id"), F.count("*").alias("n"))
    # Stored before it is joined, so that a class with very many documents is split.
    named, _ = save_for_reuse(named.where("n > 1"), "class-names")
    return placed.join(named, "class", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("component_id", "doc_id"))
        .otherwise(F.col("doc_id")).alias("component_id"))
