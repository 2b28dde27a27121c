"""Severity tiers by k-means on standardized features (MLlib).

Standardization takes one aggregate pass for the mean and sample standard
deviation of each feature; the few resulting numbers become literals, so
the scaled columns stay plain native expressions.  Fitting uses MLlib's
k-means; assignment to a set of centres and the naming of tiers are native
expressions too, so no Python runs per row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions import rules


def z_name(feature: str) -> str:
    return f"z_{feature}"


@dataclass(frozen=True)
class Scaling:
    """Mean and sample standard deviation of each feature, and the row count."""

    features: tuple
    means: tuple
    stds: tuple
    rows: int = 0

    def columns(self) -> dict[str, Column]:
        out = {}
        for name, mean, std in zip(self.features, self.means, self.stds):
            if mean is None or std is None or std == 0 or std != std:
                out[z_name(name)] = F.lit(0.0)
            else:
                out[z_name(name)] = (F.col(name).cast("double") - F.lit(mean)) / F.lit(std)
        return out


def fit_scaling(df: DataFrame, features) -> Scaling:
    """One aggregate over all rows; returns 2 numbers per feature and the
    row count."""
    aggs = [F.count(F.lit(1))]
    for name in features:
        aggs += [F.avg(F.col(name).cast("double")), F.stddev_samp(F.col(name).cast("double"))]
    row = df.agg(*aggs).first()
    values = list(row)[1:] if row is not None else [None] * (2 * len(features))
    rows = int(row[0]) if row is not None else 0
    return Scaling(tuple(features), tuple(values[0::2]), tuple(values[1::2]), rows)


def fit_partitions(rows: int, rows_per_partition: int = 1_000_000) -> int:
    """Partitions for a k-means fit: one per million rows begun.  It depends
    only on the row count, so the same data is always laid out the same way."""
    return max(1, -(-rows // rows_per_partition))


def standardize(df: DataFrame, features, scaling: Scaling | None = None) -> DataFrame:
    """Add ``z_<feature>`` columns: value minus mean, over the sample
    standard deviation; a constant feature or a single row gives 0."""
    scaling = scaling or fit_scaling(df, features)
    return df.withColumns(scaling.columns())


@dataclass(frozen=True)
class Centres:
    """Cluster centres by cluster id, in standardized feature space, and the
    iterations the fit took (None for given centres)."""

    points: dict
    iterations: int | None = None

    def ranked(self) -> dict[int, str]:
        """Tier name per cluster id: ascending first coordinate, exact ties
        by cluster id."""
        order = sorted(self.points, key=lambda cid: (self.points[cid][0], cid))
        return {cid: rules.TIER_NAMES[rank] for rank, cid in enumerate(order) if rank < len(rules.TIER_NAMES)}


def fit_centres(df: DataFrame, features, k: int = rules.KMEANS_K, seed: int = rules.KMEANS_SEED,
                max_iter: int = rules.KMEANS_MAX_ITER, tol: float = rules.KMEANS_TOL,
                key=None, partitions: int | None = None, rows: int | None = None) -> Centres:
    """Fit k-means (k-means|| start, Euclidean) on the standardized features.

    K-means results depend on how rows fall into partitions, so when ``key``
    is given the rows are first hash-partitioned on it into a fixed number of
    partitions and sorted within them; the same data then gives the same fit.
    The assembled vectors are cached for the iterations and released after.
    """
    cols = [z_name(f) for f in features]
    data = df.select(*(key or []), *cols)
    if key:
        n = partitions or (fit_partitions(rows) if rows is not None
                           else int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        data = data.repartition(n, *key).sortWithinPartitions(*key)
    vectors = VectorAssembler(inputCols=cols, outputCol="features").transform(data).select("features")
    vectors = vectors.persist()
    try:
        model = KMeans(featuresCol="features", k=k, seed=seed, maxIter=max_iter, tol=tol).fit(vectors)
    finally:
        vectors.unpersist()
    iterations = model.summary.numIter if model.hasSummary else None
    return Centres({i: tuple(float(x) for x in c) for i, c in enumerate(model.clusterCenters())}, iterations)


def nearest_centre(features, centres: Centres) -> Column:
    """Id of the nearest centre by Euclidean distance; exact ties go to the
    lower id.  Squared distances are compared, which keeps the order."""
    cols = [F.col(z_name(f)) for f in features]
    pairs = []
    for cid in sorted(centres.points):
        point = centres.points[cid]
        dist = None
        for c, x in zip(cols, point):
            term = (c - F.lit(float(x))) * (c - F.lit(float(x)))
            dist = term if dist is None else dist + term
        pairs.append(F.struct(dist.alias("d"), F.lit(cid).alias("id")))
    return F.array_min(F.array(*pairs)).getField("id").cast("int")


def tier_name(cluster_id: Column, centres: Centres) -> Column:
    """NORMAL, SUSPECT or CRITIQUE by the centre's rank; UNKNOWN otherwise."""
    ranked = centres.ranked()
    if not ranked:
        return F.lit(rules.UNKNOWN_TIER)
    mapping = F.create_map(*[v for cid, name in sorted(ranked.items()) for v in (F.lit(cid), F.lit(name))])
    return F.coalesce(F.try_element_at(mapping, cluster_id), F.lit(rules.UNKNOWN_TIER))


def assign_tiers(df: DataFrame, features, centres: Centres) -> DataFrame:
    """Add ``cluster_id`` (nearest centre) and ``anomaly_label`` (its tier)
    to rows that carry the standardized features."""
    return (df.withColumn("cluster_id", nearest_centre(features, centres))
              .withColumn("anomaly_label", tier_name(F.col("cluster_id"), centres)))


@dataclass
class Tiering:
    """Outcome of a tier fit: the scored rows and what produced them."""

    rows: DataFrame
    scaling: Scaling | None
    centres: Centres | None


def detect_tiers(df: DataFrame, features, key, **fit_options) -> Tiering:
    """Fill missing features with 0, standardize, fit three centres, assign
    and name the tiers.  An empty input is returned typed, without a fit."""
    filled = df.na.fill(0, subset=list(features))
    scaling = fit_scaling(filled, features)
    if scaling.rows == 0:
        empty = filled.withColumns({z_name(f): F.lit(0.0) for f in features}).withColumns(
            {"cluster_id": F.lit(None).cast("int"), "anomaly_label": F.lit(None).cast("string")})
        return Tiering(empty, scaling, None)
    scaled = standardize(filled, features, scaling)
    fit_options.setdefault("rows", scaling.rows)
    centres = fit_centres(scaled, features, key=key, **fit_options)
    return Tiering(assign_tiers(scaled, features, centres), scaling, centres)


def centre_table(spark, centres: Centres, members: DataFrame | None = None) -> DataFrame:
    """One row per centre: anomaly_label, cluster_id, c1..cN and, given the
    assigned rows, ``members`` (rows nearest to it)."""
    ranked = centres.ranked()
    dims = len(next(iter(centres.points.values()))) if centres.points else 0
    rows = [(ranked.get(cid, rules.UNKNOWN_TIER), cid, *map(float, pt)) for cid, pt in sorted(centres.points.items())]
    schema = "anomaly_label string, cluster_id int, " + ", ".join(f"c{i + 1} double" for i in range(dims))
    table = spark.createDataFrame(rows, schema)
    if members is not None:
        counts = members.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("members"))
        table = table.join(F.broadcast(counts), "cluster_id", "left").withColumn(
            "members", F.coalesce(F.col("members"), F.lit(0)).cast("bigint"))
        table = table.select("anomaly_label", "cluster_id", *[f"c{i + 1}" for i in range(dims)], "members")
    return table
