"""Exact top-k search by inner product with metric trees.

With one more component that gives all vectors the same length, the largest
inner product is the smallest distance.  Vectors are dealt to the nearest of a
bounded number of centres and cut into trees of bounded size.  A query searches a
tree near it first, and then only those trees that may hold something better.  A tree has pages of entries; each entry keeps its distance
to the page's centre and, in inner pages, the radius that covers everything
below.  The search opens pages in order of their least possible distance, and
the triangle inequality over the kept distances spares most computations.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.session import save_for_reuse

TREE_ROWS = 8192
PAGE_ENTRIES = 2048
FANOUT = 16
MOST_CENTRES = 1024
#: Queries answered by one task for one tree.
BLOCK_QUERIES = 16384


def quantized(vector: Column, scale: int = 64) -> Column:
    """Components as integers, floor(scale * x); null if a component is null or not finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x.cast("double")) | (F.abs(x.cast("double")) == float("inf")))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    return F.when(~F.coalesce(bad, F.lit(True)), whole)


def points(vectors: np.ndarray, square: float) -> np.ndarray:
    """Vectors with one more component, so that all have the squared length ``square``."""
    return np.column_stack([vectors, np.sqrt(np.maximum(0, square - (vectors ** 2).sum(1)))])


class MetricTree:
    def __init__(self, vectors: np.ndarray, square: float, page_entries: int = PAGE_ENTRIES, seed: int = 0):
        """``vectors``: integers as float64, a row each, with squared lengths of at most ``square``."""
        self.vectors, self.square, self._points = vectors, square, points(vectors, square)
        self._entries, self._draw = page_entries, np.random.default_rng(seed)
        #: (members, their vectors, their distances to the centre, covering radii or None, pages below or None)
        self.pages: list[tuple] = []
        self.root = self._page(np.arange(len(vectors)), self._points[0]) if len(vectors) else None
        self.centre = 0

    def _distances(self, members: np.ndarray, point: np.ndarray) -> np.ndarray:
        return np.sqrt(((self._points[members] - point) ** 2).sum(1))

    def _page(self, members: np.ndarray, centre: np.ndarray) -> int:
        distance = self._distances(members, centre)
        if len(members) <= self._entries:
            self.pages.append((members, self.vectors[members], distance, None, None))
            return len(self.pages) - 1
        routers = self._draw.choice(members, min(FANOUT, -(-len(members) // self._entries) + 1), replace=False)
        nearest = np.argmin(np.stack([self._distances(members, self._points[r]) for r in routers]), axis=0)
        groups = [members[nearest == k] for k in range(len(routers))]
        if max(map(len, groups)) == len(members):  # copies of one vector
            groups = np.array_split(members, len(routers))
        kept = [(r, g) for r, g in zip(routers, groups) if len(g)]
        radii = np.array([self._distances(g, self._points[r]).max() for r, g in kept])
        below = [self._page(g, self._points[r]) for r, g in kept]
        own = np.array([r for r, _ in kept])
        self.pages.append((own, self.vectors[own], self._distances(own, centre), radii, below))
        return len(self.pages) - 1

    def search(self, query: np.ndarray, k: int, ids: np.ndarray, leave_out: int = -1,
               least_score: float = -np.inf) -> tuple[np.ndarray, np.ndarray]:
        """Members with the k largest inner products, ties to the smaller id, and these products.

        Those below ``least_score`` are left out.
        """
        if self.root is None:
            return np.empty(0, np.int64), np.empty(0)
        length = float(query @ query) + self.square
        slack = 1e-6 * (1 + length ** 0.5)  # for rounding; more pages are opened, none is missed
        distance = lambda scores: np.sqrt(np.maximum(0, length - 2 * scores))
        best, scores, limit = np.empty(0, np.int64), np.empty(0), float(distance(np.maximum(least_score, -1e300)))
        queue = [(0.0, self.root, float(distance(self.vectors[self.centre] @ query)))]
        while queue:
            least, page, to_centre = heapq.heappop(queue)
            if least > limit + slack:
                break
            members, vectors, kept, radii, below = self.pages[page]
            bound = np.abs(to_centre - kept) - (0 if radii is None else radii)
            near = np.flatnonzero(bound <= limit + slack)
            # Picking out many vectors costs more than multiplying them all.
            found = vectors[near] @ query if 8 * len(near) < len(members) else (vectors @ query)[near]
            if radii is None:
                keep = np.flatnonzero(found >= least_score)
                keep = keep[members[near[keep]] != leave_out]
                best, scores = np.append(best, members[near[keep]]), np.append(scores, found[keep])
                if len(best) > k:
                    high = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
                    order = high[np.lexsort((ids[best[high]], -scores[high]))[:k]]
                    best, scores = best[order], scores[order]
                if len(best) >= k:
                    least_score = max(least_score, scores.min())
                    limit = min(limit, float(distance(least_score)))
            else:
                for i, d in zip(near.tolist(), distance(found).tolist()):
                    heapq.heappush(queue, (max(least, d - radii[i]), below[i], d))
        order = np.lexsort((ids[best], -scores))
        return best[order], scores[order]


def _matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Rows of one length; missing components are 0."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width))
    out[np.repeat(np.arange(len(column)), sizes), np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = \
        column.flatten().to_numpy()
    return out


def top_by_product(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id",
                   vector_col: str = "vector", tree_rows: int = TREE_ROWS) -> DataFrame:
    """For each query row the ``k`` other rows with the largest inner product.

    ``vector_col`` holds integers; rows where it is null take no part.
    Returns ``query_id``, ``rank`` from 1, ``id_col`` and ``score``; ties go to
    the smaller id, and a row without an id comes last among equals.  Rows that
    share an id are different rows: each is a query and a candidate.
    """
    rows, _ = save_for_reuse(vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<long>").alias("v"), is_query.alias("asks"),
        F.monotonically_increasing_id().alias("row")).where("v is not null"), "vectors")
    norm = F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    total, asked, width, square = rows.agg(F.count("*"), F.count_if("asks"), F.max(F.size("v")), F.max(norm)).first()
    blocks, width, square = max(1, -(-asked // BLOCK_QUERIES)), width or 0, square or 0.0
    centres = min(MOST_CENTRES, max(1, -(-total // tree_rows)))
    share = F.pmod(F.xxhash64("row"), F.lit(max(1, total // (4 * centres)))) == 0
    sample = _matrix(rows.where(share).select("v").toArrow().column("v"), width)
    centres = points(sample if len(sample) else np.zeros((1, width)), square)[:centres]

    def apart(found: np.ndarray) -> np.ndarray:
        """Distances of points to all centres."""
        return np.sqrt(np.maximum(0, (found ** 2).sum(1)[:, None] + (centres ** 2).sum(1) - 2 * found @ centres.T))

    def measure(batches):
        for batch in batches:
            distance = apart(points(_matrix(batch.column("v"), width), square))
            yield pa.RecordBatch.from_pydict({"centre": pa.array(distance.argmin(1), pa.int32()), "d": distance.min(1)})

    # One row for each centre.
    held = {r[0]: r[1:] for r in rows.select("v").mapInArrow(measure, "centre int, d double").groupBy("centre").agg(
        F.count("*"), F.max("d")).collect()}
    count, radius = (np.array([held.get(c, (0, 0.0))[k] for c in range(len(centres))]) for k in (0, 1))
    trees = np.maximum(1, -(-count // tree_rows)).astype(np.int64)
    first_tree = np.cumsum(trees) - trees
    slack = 1e-6 * (1 + square ** 0.5)

    @F.arrow_udf("int")
    def tree_of(v: pa.Array, row: pa.Array) -> pa.Array:
        centre = apart(points(_matrix(v, width), square)).argmin(1)
        return pa.array(first_tree[centre] + row.to_numpy() % trees[centre], pa.int32())

    @F.arrow_udf("int")
    def nearest_tree(v: pa.Array) -> pa.Array:
        asked = _matrix(v, width)
        distance = apart(np.column_stack([asked, np.zeros(len(asked))]))
        return pa.array(first_tree[np.where(count > 0, distance, np.inf).argmin(1)], pa.int32())

    @F.arrow_udf("array<int>")
    def better_trees(v: pa.Array, home: pa.Array, score: pa.Array) -> pa.Array:
        """All trees but ``home`` that may hold a vector with a higher score."""
        asked, scores = _matrix(v, width), np.nan_to_num(score.to_numpy(zero_copy_only=False).astype(float), nan=-1e300)
        limit = np.sqrt(np.maximum(0, (asked ** 2).sum(1) + square - 2 * scores))
        near = apart(np.column_stack([asked, np.zeros(len(asked))])) - radius <= (limit + slack * (1 + limit))[:, None]
        every = np.repeat(near & (count > 0), trees, axis=1)
        return pa.array([np.flatnonzero(x)[np.flatnonzero(x) != h] for x, h in zip(every, home.to_pylist())], pa.list_(pa.int32()))

    last = np.iinfo(np.int64).max

    def search(members, queries):
        if not members.num_rows or not queries.num_rows:
            return pa.table({x: pa.array([], pa.int64()) for x in ("query", "query_id", "id", "score")})
        ids = members.column("id").fill_null(last).to_numpy()
        own = {r: i for i, r in enumerate(members.column("row").to_pylist())}
        tree = MetricTree(_matrix(members.column("v"), width), square)
        rows, found, scores, sizes = queries.column("query").to_pylist(), [], [], []
        least = queries.column("least").fill_null(-last).to_pylist()
        for row, query, floor in zip(rows, _matrix(queries.column("asked"), width), least):
            best, score = tree.search(query, k, ids, own.get(row, -1), floor)
            found.append(best)
            scores.append(score)
            sizes.append(len(best))
        of = pa.array(np.repeat(np.arange(len(rows)), sizes))
        return pa.table({"query": queries.column("query").take(of), "query_id": queries.column("query_id").take(of),
                         "id": members.column("id").take(pa.array(np.concatenate(found))),
                         "score": pa.array(np.concatenate(scores).astype(np.int64))})

    members, _ = save_for_reuse(rows.select("id", "v", "row", tree_of("v", "row").alias("tree")), "tree-members")
    members = members.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    # Columns of their own, stored, so that both sides of the search stay apart when columns are pruned.
    queries, _ = save_for_reuse(rows.where("asks").select(
        F.col("id").alias("query_id"), F.col("v").alias("asked"), F.col("row").alias("query"), nearest_tree("v").alias("home")), "queries")

    def searched(queries: DataFrame) -> DataFrame:
        dealt = queries.withColumn("block", F.pmod(F.xxhash64("query"), F.lit(blocks)).cast("int"))
        return members.groupBy("tree", "block").cogroup(dealt.groupBy("tree", "block")).applyInArrow(
            search, "query long, query_id long, id long, score long")

    near, _ = save_for_reuse(searched(queries.withColumns({"tree": F.col("home"), "least": F.lit(None).cast("long")})), "near-vectors")
    limits = near.groupBy("query").agg(F.when(F.count("*") >= k, F.min("score")).alias("least"))
    rest = queries.join(limits, "query", "left").withColumn("tree", F.explode(better_trees("asked", "home", "least"))).drop("home")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return near.unionByName(searched(rest)).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_col), "score")
