"""Mine hard negatives: rows of other labels that score nearly as high as a positive.

Every vector is rotated and kept as one bit a component, with its length and its
alignment, the cosine between the vector and its code.  Counting common bits
estimates an inner product.  What the code leaves out of a vector is at most as
large as its alignment says, so by the Cauchy-Schwarz inequality the true product
lies in an interval around the estimate.  Vectors whose interval cannot matter
are dropped, and only the others are scored in whole numbers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.session import save_for_reuse

POSITIVES = 5
NEGATIVES = 10
#: A negative scores between these percentages of the positive.
LEAST_PERCENT = 30
MOST_PERCENT = 90
#: Vectors and anchors that meet in one task.
PART_ROWS = 8192
BLOCK_ANCHORS = 4096
#: Bits of a query's components.
QUERY_BITS = 6

#: Number types and the largest whole numbers that are exact in them.
_EXACT = ((np.float32, 2.0 ** 23), (np.float64, 2.0 ** 52), (np.int64, np.inf))


def rotation(width: int) -> np.ndarray:
    """The same random rotation in every task."""
    return np.linalg.qr(np.random.default_rng(0).normal(size=(width, width)))[0]


def _packed(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as columns of 64-bit words."""
    whole = np.zeros((len(bits), -(-bits.shape[1] // 64) * 64), bool)
    whole[:, :bits.shape[1]] = bits
    return np.ascontiguousarray(np.packbits(whole, axis=1).view(np.uint64).T)


class Codes:
    """One-bit codes of vectors, a row each."""

    def __init__(self, vectors: np.ndarray):
        """``vectors``: whole numbers as int64."""
        self.width, self.turn = vectors.shape[1], rotation(vectors.shape[1])
        turned = vectors @ self.turn
        self.length = np.sqrt((turned ** 2).sum(1))
        self.words = _packed(turned > 0)
        self.set = self._common(np.full_like(self.words[:, 0], np.iinfo(np.uint64).max))
        with np.errstate(invalid="ignore"):
            alignment = np.abs(turned).sum(1) / (self.length * np.sqrt(self.width))
        self.alignment = np.where(self.length > 0, np.minimum(alignment, 1), 1)
        self.residual = np.sqrt(1 - self.alignment ** 2)
        self.typed = [vectors]

    def _common(self, plane: np.ndarray) -> np.ndarray:
        """How many bits each code shares with ``plane``."""
        return sum(np.bitwise_count(word & bits).astype(np.int64) for word, bits in zip(self.words, plane))

    def intervals(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bounds of the inner products of all vectors with ``query``."""
        turned = query @ self.turn
        low, top = turned.min(), (1 << QUERY_BITS) - 1
        step = (turned.max() - low) / top or 1.0
        levels = np.rint((turned - low) / step).astype(np.int64)
        planes = _packed((levels[None, :] >> np.arange(QUERY_BITS)[:, None]) & 1 == 1).T
        total = low * self.set + step * sum((1 << k) * self._common(plane) for k, plane in enumerate(planes))
        kept = low + step * levels
        product = (2 * total - kept.sum()) / np.sqrt(self.width)
        length, off = np.sqrt((turned ** 2).sum()), np.sqrt(((turned - kept) ** 2).sum())
        rest = np.sqrt(np.maximum(0, length ** 2 - np.maximum(0, np.abs(product) - off) ** 2))
        middle = self.length * self.alignment * product
        reach = self.length * (self.alignment * off + self.residual * rest + 1e-9 * length) + 1e-6
        return middle - reach, middle + reach

    def scores(self, query: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Exact inner products of ``query`` with the vectors in ``rows``, as whole numbers."""
        largest = self.length.max(initial=0) * np.sqrt((query.astype(float) ** 2).sum())
        kind = next(t for t, most in _EXACT if largest < most)
        if self.typed[-1].dtype != kind:
            self.typed = [self.typed[0], self.typed[0].astype(kind)]
        vectors, query = self.typed[-1], query.astype(kind)
        # Picking many rows costs more than multiplying all.
        found = vectors[rows] @ query if 8 * len(rows) < len(vectors) else (vectors @ query)[rows]
        return found.astype(np.int64)

    def best(self, query: np.ndarray, among: np.ndarray, ids: np.ndarray, k: int,
             ranges: list[tuple[float, float]]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each range of scores, the ``k`` rows with the highest ones in it, ties to the smaller id, and their scores.

        ``among`` marks the rows that take part.
        """
        low, high = self.intervals(query)
        wanted = np.zeros(len(among), bool)
        for least, most in ranges:
            possible = among & (high >= least) & (low <= most)
            certain = low[possible & (low >= least) & (high <= most)]
            if len(certain) > k:
                possible &= high >= np.partition(certain, -k)[-k]
            wanted |= possible
        rows = np.flatnonzero(wanted)
        scores, out = self.scores(query, rows), []
        for least, most in ranges:
            inside = np.flatnonzero((scores >= least) & (scores <= most))
            if len(inside) > k:
                inside = inside[scores[inside] >= np.partition(scores[inside], -k)[-k]]
            inside = inside[np.lexsort((ids[rows[inside]], -scores[inside]))[:k]]
            out.append((rows[inside], scores[inside]))
        return out


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; missing components at the end are 0."""
    column = column.combine_chunks()
    sizes = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(column), width), np.int64)
    starts = np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[np.repeat(np.arange(len(column)), sizes), np.arange(sizes.sum()) - starts] = column.flatten().to_numpy()
    return out


def mine_negatives(vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "vector",
                   label_col: str = "label", part_rows: int = PART_ROWS) -> DataFrame:
    """For each anchor and each of its positives, the highest scoring negatives.

    ``vector_col`` holds whole numbers; rows where it or the label is null take
    no part.  A score is the inner product with the anchor, and ties go to the
    smaller id.  Positives are the 5 best other rows of the anchor's label,
    negatives the 10 best rows of other labels that score between 30 and 90 % of
    the positive.  A shorter vector counts as filled up with zeros.  Rows that
    share an id are different rows, and those without an id come last among
    equals.

    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``.
    """
    rows, _ = save_for_reuse(vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<long>").alias("v"),
        F.col(label_col).cast("string").alias("label"), F.coalesce(is_anchor, F.lit(False)).alias("asks"),
        F.monotonically_increasing_id().alias("row")).where("v is not null and label is not null"), "vectors")
    total, asked, width = rows.agg(F.count("*"), F.count_if("asks"), F.max(F.size("v"))).first()
    parts, blocks, width = max(1, -(-total // part_rows)), max(1, -(-asked // BLOCK_ANCHORS)), max(1, width or 1)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda key, n: F.pmod(F.xxhash64(key), F.lit(n)).cast("int")
    members = rows.select("id", "v", "label", "row", dealt("row", parts).alias("part"), every(blocks).alias("block"))
    anchors, _ = save_for_reuse(rows.where("asks").select(
        F.col("id").alias("anchor_id"), F.col("v").alias("anchor"), F.col("label").alias("anchor_label"),
        F.col("row").alias("anchor_row")), "anchors")
    last = np.iinfo(np.int64).max

    def searched(members, anchors, search) -> pa.Table:
        """What ``search`` finds for each anchor: ``id`` and ``score`` beside the anchor's columns and ``place``."""
        tables = []
        if members.num_rows and anchors.num_rows:
            codes, names = Codes(_matrix(members.column("v"), width)), members.column("label").combine_chunks().dictionary_encode()
            number, kinds = names.indices.to_numpy(), {name: i for i, name in enumerate(names.dictionary.to_pylist())}
            ids, at = members.column("id").fill_null(last).to_numpy(), members.column("row").to_numpy()
            queries = _matrix(anchors.column("anchor"), width)
            for i, anchor in enumerate(anchors.drop_columns("anchor").to_pylist()):
                alike = number == kinds.get(anchor["anchor_label"], -1)
                for place, (rows, scores) in enumerate(search(codes, queries[i], ids, at, alike, anchor)):
                    tables.append((np.full(len(rows), i), np.full(len(rows), place), rows, scores))
        of, place, rows, scores = (np.concatenate([np.empty(0, np.int64), *x]) for x in (zip(*tables) if tables else [()] * 4))
        return pa.table({"anchor_row": anchors.column("anchor_row").take(pa.array(of)), "place": place,
                         "id": members.column("id").take(pa.array(rows)), "score": scores})

    def positives(members, anchors):
        def search(codes, query, ids, at, alike, anchor):
            return codes.best(query, alike & (at != anchor["anchor_row"]), ids, POSITIVES, [(-np.inf, np.inf)])

        return searched(members, anchors, search)

    def negatives(members, anchors):
        def search(codes, query, ids, at, alike, anchor):
            scores = [x["score"] for x in anchor["positives"]]
            return codes.best(query, ~alike, ids, NEGATIVES,
                              [(-(-LEAST_PERCENT * x // 100), MOST_PERCENT * x // 100) for x in scores])

        return searched(members, anchors, search)

    def met(anchors: DataFrame, find, k: int) -> DataFrame:
        """The ``k`` best rows found for each anchor and place, over all parts."""
        asked = anchors.withColumns({"block": dealt("anchor_row", blocks), "part": every(parts)})
        found = members.groupBy("part", "block").cogroup(asked.groupBy("part", "block")).applyInArrow(
            find, "anchor_row long, place long, id long, score long")
        order = Window.partitionBy("anchor_row", "place").orderBy(F.desc("score"), F.asc_nulls_last("id"))
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    # At most five for each anchor.
    best = met(anchors, positives, POSITIVES).groupBy("anchor_row").agg(
        F.array_sort(F.collect_list(F.struct("rank", "id", "score"))).alias("positives"))
    ready, _ = save_for_reuse(anchors.join(best, "anchor_row"), "anchors")
    positive = F.get("positives", F.col("place").cast("int"))
    return met(ready, negatives, NEGATIVES).join(ready.select("anchor_row", "anchor_id", "positives"), "anchor_row").select(
        "anchor_id", positive["id"].alias("positive_id"), "rank", F.col("id").alias("negative_id"),
        positive["score"].alias("positive_score"), F.col("score").alias("negative_score"))
