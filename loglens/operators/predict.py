"""Learn from labelled blocks to tell anomalous ones by their events."""

from __future__ import annotations

import logging

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.session import checkpointed
from loglens.sources.sinks import shared_folder

log = logging.getLogger(__name__)

TERM_FEATURES = 1 << 14


def block_terms(events: DataFrame, traits: list[str]) -> DataFrame:
    """``block_id`` and ``terms``, what its events have in common and how often.

    A trait's value that n events share gives a term for each power of two up to
    n.  Events are counted before anything is gathered, so a block that holds much
    of the log has no more terms than its different events need.
    """
    counts = events.groupBy("block_id", *traits).agg(F.count(F.lit(1)).alias("n"))
    named = F.explode(F.array(F.lit("events"), *[F.concat_ws("=", F.lit(t), F.col(t)) for t in traits]))
    totals = counts.select("block_id", "n", named.alias("trait")).groupBy("block_id", "trait").agg(F.sum("n").alias("n"))
    steps = F.sequence(F.lit(0), F.floor(F.log2("n")).cast("int"))
    return totals.groupBy("block_id").agg(F.flatten(F.collect_list(
        F.transform(steps, lambda k: F.concat_ws("#", "trait", k.cast("string"))))).alias("terms"))


def predict_anomalies(blocks: DataFrame, held_out: Column) -> tuple[DataFrame, float | None]:
    """``anomaly_score`` of the held-out blocks, and the area under their ROC curve.

    ``blocks``: ``block_id``, ``terms`` and ``is_truly_anomaly``, which is read only
    of blocks that are not held out, and to judge the scores.  A logistic regression
    weighs both classes alike.  Without blocks of both to learn from, all scores
    are 0.5; without held-out blocks of both, there is no area.
    """
    hashed = HashingTF(inputCol="terms", outputCol="features", numFeatures=TERM_FEATURES, binary=True)
    rows = checkpointed(blocks.withColumn("held_out", held_out), "block-terms")
    learned, asked = rows.where(~F.col("held_out")), rows.where("held_out")
    sizes = dict(learned.groupBy("is_truly_anomaly").count().collect())
    if len(sizes) < 2:
        return asked.select("block_id", "is_truly_anomaly", F.lit(0.5).alias("anomaly_score")), None
    truth = F.col("is_truly_anomaly")
    weight = F.when(truth == 1, 1.0 / sizes[1]).otherwise(1.0 / sizes[0]) * (sum(sizes.values()) / 2)
    fitted = LogisticRegression(labelCol="is_truly_anomaly", weightCol="weight", regParam=0.01).fit(
        hashed.transform(learned.withColumn("weight", weight)))
    # A fitted model holds its session, which can't be sent to tasks once it has observed a DataFrame; a loaded one doesn't.
    folder = shared_folder(blocks.sparkSession, "block-model")
    fitted.save(folder)
    model = LogisticRegressionModel.load(folder)
    scored = checkpointed(model.transform(hashed.transform(asked)).select(
        "block_id", "is_truly_anomaly", vector_to_array("probability")[1].alias("anomaly_score")), "block-scores")
    area = None
    if scored.agg(F.count_distinct("is_truly_anomaly")).first()[0] == 2:
        area = BinaryClassificationEvaluator(labelCol="is_truly_anomaly", rawPredictionCol="anomaly_score").evaluate(scored)
        log.info("anomalous blocks: area under the ROC curve %.3f", area)
    return scored, area
