"""Exact links between vectors whose cosine reaches a threshold, by a metric range join.

Vectors of length 1 are near each other exactly when their cosine is high.
Pivots partition them into cells, one cell for the vectors close to a pivot and
one for the rest.  The triangle inequality tells which vectors near a border may
have partners in another cell, and only those are copied there.  Cells are cut
into blocks of bounded size, and every pair of blocks is joined on its own.

Vectors close to a pivot are so near each other that all of them are linked.
They are counted, not compared, so a large group of near copies costs no more
than its rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.operators import connected_components
from loglens.session import save_for_reuse

COSINE = 0.95
#: Vectors of one block.
BLOCK_ROWS = 8192
#: Pivots are chosen from about so many vectors, and there are at most so many.
SAMPLE_ROWS = 4096
MOST_PIVOTS = 1024

#: Room for rounding in distances and in cosines of single precision.
SLACK = 1e-5


def usable(vector: Column) -> Column:
    """Whether all components are finite and one of them is not 0."""
    odd = lambda x: x.isNull() | F.isnan(x.cast("double")) | (F.abs(x.cast("double")) == float("inf"))
    return F.coalesce(~F.exists(vector, odd) & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows divided by their lengths; the largest component comes to 1 first, so that no square overflows."""
    vectors = vectors / np.abs(vectors).max(1, initial=0, keepdims=True)
    return vectors / np.sqrt((vectors ** 2).sum(1, keepdims=True))


def matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; missing components at the end are 0."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(column), width))
    starts = np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[np.repeat(np.arange(len(column)), sizes), np.arange(sizes.sum()) - starts] = column.flatten().to_numpy()
    return out


def choose_pivots(sample: np.ndarray, count: int, near: float) -> np.ndarray:
    """``count`` pivots: the centres of the densest groups of near vectors, then single vectors.

    A group is dense if it holds a notable share of what one of ``count`` equal cells would.
    """
    left, pivots = np.arange(len(sample)), []
    close = sample @ sample.T >= 1 - near ** 2 / 2
    while len(pivots) < count and len(left):
        held = close[:, left].sum(1)
        if held.max() <= max(2, len(sample) // (4 * count)):
            break
        members = left[close[held.argmax(), left]]
        centre = sample[members].mean(0)
        pivots.append(centre / np.linalg.norm(centre))
        left = left[~close[held.argmax(), left]]
    rest = left[np.linspace(0, len(left) - 1, min(count - len(pivots), len(left))).astype(int)]
    return np.concatenate([np.reshape(pivots, (-1, sample.shape[1])), sample[rest]])


class Cells:
    """Where vectors live and which other cells they visit.

    Pivot k has the cells 2k, for vectors within half the radius of it, and
    2k + 1, for all others that it is the nearest pivot of.
    """

    def __init__(self, pivots: np.ndarray, radius: float):
        self.pivots, self.radius, self.count = pivots, radius, 2 * len(pivots)

    def measured(self, found: dict[int, tuple[int, float, float]], block_rows: int) -> None:
        """Take the (vectors, least, largest distance to the pivot) of every cell that is not empty."""
        sizes, self.least, self.most = (np.array([found.get(c, (0, np.inf, -np.inf))[k] for c in range(self.count)]) for k in range(3))
        self.blocks = -(-sizes // block_rows)
        self.first_block = np.cumsum(self.blocks) - self.blocks
        cell = np.arange(self.count)
        # Of two cells one always visits the other; who does is mixed, so that all cells have about as many visitors.
        turn = np.where((cell[:, None] + cell) % 2 == 0, cell[:, None] > cell, cell[:, None] < cell)
        apart = np.repeat(np.repeat(self.distances(self.pivots), 2, axis=0), 2, axis=1)
        #: meet[a, b]: vectors of cell a may have partners in cell b and visit it.
        self.meet = turn & (apart <= self.most[:, None] + self.most + self.radius + SLACK)

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(0, 2 - 2 * vectors @ self.pivots.T))

    def place(self, distance: np.ndarray) -> np.ndarray:
        """The cell of each vector, by its distances to all pivots."""
        return 2 * distance.argmin(1) + (distance.min(1) > self.radius / 2 - SLACK)

    def visits(self, home: np.ndarray, distance: np.ndarray) -> np.ndarray:
        """The cells that each vector has to visit (a row each).

        A partner is at most the radius away.  So the distance d from a visitor to
        the cell's pivot exceeds those of the cell's own vectors by no more than
        that, nor do they exceed d by more.  As partners are nearest to their own
        pivot, d is also at most twice the radius more than the distance to the
        visitor's.
        """
        reach, d = self.radius + SLACK, np.repeat(distance, 2, axis=1)
        return (self.meet[home] & (d <= self.most + reach) & (d >= self.least - reach)
                & (d <= distance.min(1)[:, None] + 2 * reach))

    def spread(self, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, block) for all blocks of the cells marked in each row."""
        row, cell = np.nonzero(cells)
        count = self.blocks[cell]
        step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        return np.repeat(row, count), np.repeat(self.first_block[cell], count) + step


def link_blocks(vectors: np.ndarray, weights: np.ndarray, guests: np.ndarray, guest_weights: np.ndarray,
                cosine: float, same: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The weight linked to each vector and then each guest, and the first one of its component.

    With ``same`` the guests are the vectors themselves, and results are theirs.
    """
    n = len(vectors)
    total, shift = (n, 0) if same else (n + len(guests), n)
    linked, parent = np.zeros(total, np.int64), np.arange(total)

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first, second = vectors.astype(np.float32), guests.astype(np.float32)
    for at in range(0, n, 512):
        near = first[at:at + 512] @ second.T
        found = near >= cosine + SLACK
        for i, j in np.argwhere((near >= cosine - SLACK) & ~found).tolist():  # too close for single precision
            found[i, j] = vectors[at + i] @ guests[j] >= cosine
        if same:
            found[np.arange(len(found)), np.arange(at, at + len(found))] = False
        rows = np.flatnonzero(found.any(1))
        for i in rows.tolist():
            partners = np.flatnonzero(found[i]) + shift
            linked[at + i] += guest_weights[partners - shift].sum()
            if not same:
                linked[partners] += weights[at + i]
            roots = [root(x) for x in {at + i, *np.unique(parent[partners]).tolist()}]
            parent[roots] = parent[partners] = min(roots)
    return linked, np.array([root(x) for x in range(total)], np.int64)


_LINKS = "key long, n long, other long"


def _cells(distinct: DataFrame, total: int, width: int, radius: float, block_rows: int) -> tuple[Cells, dict]:
    """Cells over all vectors, and for each the weight in it and its smallest key."""
    share = F.pmod(F.xxhash64("key", F.lit(1)), F.lit(max(1, total // SAMPLE_ROWS))) == 0
    sample = distinct.where(share).select("vector").toArrow().column("vector")
    sample = unit(matrix(sample, width)) if len(sample) else np.eye(1, width)
    cells = Cells(choose_pivots(sample, min(MOST_PIVOTS, 2 + total // block_rows), radius * 0.7), radius)

    def measure(batches):
        for batch in batches:
            distance = cells.distances(unit(matrix(batch.column("vector"), width)))
            yield pa.RecordBatch.from_arrays([pa.array(cells.place(distance).astype(np.int32)), pa.array(distance.min(1)),
                                              batch.column("key"), batch.column("weight")], names=["cell", "d", "key", "weight"])

    # One row for each cell.
    found = distinct.select("vector", "key", "weight").mapInArrow(measure, "cell int, d double, key long, weight long").groupBy(
        "cell").agg(F.count("*"), F.min("d"), F.max("d"), F.sum("weight"), F.min("key")).collect()
    cells.measured({r[0]: tuple(r[1:4]) for r in found}, block_rows)
    return cells, {r[0]: tuple(r[4:]) for r in found}


def _links(distinct: DataFrame, cells: Cells, held: dict, width: int, cosine: float) -> DataFrame:
    """For every vector and pair of blocks with links: the weight linked, and a vector of the same component."""

    def close(batches):
        for batch in batches:
            home = cells.place(cells.distances(unit(matrix(batch.column("vector"), width)))).tolist()
            rows = [(k, held[c][0] - w, held[c][1]) for c, k, w in
                    zip(home, batch.column("key").to_pylist(), batch.column("weight").to_pylist()) if c % 2 == 0]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(3)], names=["key", "n", "other"])

    def deal(batches):
        for whole in batches:
            for batch in (whole.slice(at, 1024) for at in range(0, whole.num_rows, 1024)):
                distance = cells.distances(unit(matrix(batch.column("vector"), width)))
                home = cells.place(distance)
                block = cells.first_block[home] + batch.column("key").to_numpy().view(np.uint64) % cells.blocks[home].astype(np.uint64)
                block = block.astype(np.int64)
                guest, to = cells.spread(cells.visits(home, distance))
                host, awaited = cells.spread(cells.meet.T[home])
                own, beside = cells.spread((np.arange(cells.count) == home[:, None]) & (home % 2 == 1)[:, None])
                row = np.concatenate([guest, host, own])
                hosts = np.concatenate([to, block[host], np.minimum(block[own], beside)])
                guests = np.concatenate([block[guest], awaited, np.maximum(block[own], beside)])
                copies = batch.select(["key", "weight", "vector"]).take(pa.array(row))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hosts.astype(np.int32)), pa.array(guests.astype(np.int32)), pa.array(block[row] == hosts), *copies.columns],
                    names=["host", "guest", "hosts", "key", "weight", "vector"])

    def join(key, rows):
        mine = rows.column("hosts").to_numpy()
        keys, weights = rows.column("key").to_numpy(), rows.column("weight").to_numpy()
        same = key[0].as_py() == key[1].as_py()
        order = np.concatenate([np.flatnonzero(mine), np.flatnonzero(~mine)])
        vectors, keys, weights, n = unit(matrix(rows.column("vector"), width))[order], keys[order], weights[order], int(mine.sum())
        a, b = (vectors, vectors) if same else (vectors[:n], vectors[n:])
        linked, component = link_blocks(a, weights[:n], b, weights if same else weights[n:], cosine, same)
        kept = np.flatnonzero(linked)
        return pa.table({"key": keys[kept], "n": linked[kept], "other": keys[component[kept]]})

    vectors = distinct.select("key", "weight", "vector")
    kind = distinct.schema["vector"].dataType.simpleString()
    dealt = vectors.mapInArrow(deal, f"host int, guest int, hosts boolean, key long, weight long, vector {kind}")
    return dealt.groupBy("host", "guest").applyInArrow(join, _LINKS).unionByName(vectors.mapInArrow(close, _LINKS))


def link_near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = COSINE,
                      block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``id_col``, ``n_links`` and ``component_id`` for every row.

    ``n_links`` counts the other rows whose cosine, in double precision, is at
    least ``cosine``; ``component_id`` is the smallest id reachable over links.
    Vectors that are null, empty or zero, or hold null or non-finite components,
    are linked with nothing and keep their own id.  A shorter vector counts as
    filled up with zeros.  Rows that share an id are different rows.  A null id
    never names a component that has another id.
    """
    # Equal vectors are joined once, with their number as weight.  They are told apart by 64-bit hashes.
    vector = F.when(usable(F.col(vector_col)), F.col(vector_col))
    rows, _ = save_for_reuse(vectors.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector")).withColumn(
        "key", F.when(F.col("vector").isNotNull(), F.xxhash64("vector"))), "vectors")
    distinct, _ = save_for_reuse(rows.where("key is not null").groupBy("key").agg(
        F.first("vector").alias("vector"), F.min("id").alias("id"), F.count("*").alias("weight")), "distinct-vectors")
    total, width = distinct.agg(F.count("*"), F.max(F.size("vector"))).first()
    if total:
        cells, held = _cells(distinct, total, width, (2 - 2 * cosine) ** 0.5, block_rows)
        links, _ = save_for_reuse(_links(distinct, cells, held, width, cosine), "links")
    else:
        links = vectors.sparkSession.createDataFrame([], _LINKS)
    classes = connected_components(links.select(F.col("key").alias("a"), F.col("other").alias("b")))
    counted, _ = save_for_reuse(
        distinct.select("key", "id", "weight").join(links.groupBy("key").agg(F.sum("n").alias("n")), "key", "left")
        .join(classes.withColumnRenamed("node", "key"), "key", "left")
        .select("key", "id", (F.coalesce("n", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
                F.coalesce("component", "key").alias("class")), "link-counts")
    # Stored before they are joined, so that a class or a vector with very many rows is split.
    named, _ = save_for_reuse(counted.groupBy("class").agg(F.min("id").alias("component_id")), "class-names")
    placed, _ = save_for_reuse(counted.join(named, "class").select("key", "n_links", "component_id"), "vector-classes")
    return rows.select("id", "key").join(placed, "key", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"))
