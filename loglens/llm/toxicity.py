"""Toxicity of whole texts by a small convolutional network.

Words are hashed to embeddings; filters of several widths slide over them and
each keeps its largest response in the text, so one insult in a long text
counts as much as in a short one.  The network is trained on all labelled texts
by Spark tasks whose changes are averaged.  A threshold is then chosen for each
language, and scores are scaled so that it lies at 0.5.  The language is
guessed from the words themselves.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from loglens.llm.language_id import letters
from loglens.session import save_for_reuse

BUCKETS = 1 << 15
EMBEDDING = 16
WIDTHS = (1, 2, 3)
FILTERS = 16
EPOCHS = 8
#: A task trains on about so many texts or more, as averages of copies that saw few texts learn slowly.
TASK_TEXTS = 5000
#: Up to so many copies are added up at once; the sums of more are formed by tasks first.
ADDED_AT_ONCE = 16
#: Up to so many labels (16 bytes each) are sent to every task instead of moving texts.
BROADCAST_LABELS = 4_000_000
#: Words of a text that the filters pass over at once.
WORDS_AT_ONCE = 100_000
#: A language with fewer toxic texts to calibrate on uses the common threshold.
LEAST_TOXIC = 15


def word_buckets(text: str | None) -> np.ndarray:
    """Hash buckets of the words, with empty words (bucket 0) behind the last."""
    found = [crc32(w) % (BUCKETS - 1) + 1 for w in letters(text).split()]
    return np.array(found + [0] * max(WIDTHS), dtype=np.int32)


@dataclass
class ToxicityModel:
    embeddings: np.ndarray
    filters: list[np.ndarray]  # one [width, embedding, filter] array for each width
    bias: np.ndarray
    weights: np.ndarray
    base: float
    languages: list[str] = field(default_factory=list)
    language_weights: np.ndarray | None = None
    thresholds: dict[str | None, float] = field(default_factory=dict)

    def parameters(self) -> dict[str, np.ndarray]:
        """Everything that training changes, by name."""
        return {"embeddings": self.embeddings, **{f"filter{len(f)}": f for f in self.filters}, "bias": self.bias,
                "weights": self.weights, "base": np.array([self.base], np.float32)}

    def replace(self, parameters: dict[str, np.ndarray]) -> None:
        self.embeddings, self.bias, self.weights = (parameters[x] for x in ("embeddings", "bias", "weights"))
        self.filters, self.base = [parameters[f"filter{w}"] for w in WIDTHS], float(parameters["base"][0])

    def tables(self) -> np.ndarray:
        """Response of every filter position to every bucket."""
        return np.concatenate([self.embeddings @ f[j] for f in self.filters for j in range(len(f))], axis=1)

    def probability(self, words: np.ndarray, tables: np.ndarray) -> float:
        response, at, largest = tables[words], 0, []
        for width in WIDTHS:
            n = len(words) - width + 1
            total = response[:n, at:at + FILTERS]
            for j in range(1, width):
                total = total + response[j:n + j, at + j * FILTERS:at + (j + 1) * FILTERS]
            largest.append(total.max(0))
            at += width * FILTERS
        pooled = np.maximum(0, np.concatenate(largest) + self.bias)
        return float(1 / (1 + np.exp(-np.clip(pooled @ self.weights + self.base, -30, 30))))

    def language(self, words: np.ndarray) -> str | None:
        if not self.languages:
            return None
        return self.languages[int(self.language_weights[words].sum(0).argmax())]

    def score(self, words: np.ndarray, tables: np.ndarray) -> float:
        """Probability, scaled so that the threshold of the text's language lies at 0.5."""
        p = self.probability(words, tables)
        limit = self.thresholds.get(self.language(words), self.thresholds.get(None, 0.5))
        return 0.5 * p / limit if p < limit else 0.5 + 0.5 * (p - limit) / (1 - limit)


class _Learner:
    """Moves its own copy of a model along batches of texts."""

    def __init__(self, model: ToxicityModel, rate: float):
        self.weights = {name: value.copy() for name, value in model.parameters().items()}
        self._moments = {name: (np.zeros_like(x), np.zeros_like(x)) for name, x in self.weights.items()}
        self._rate, self._step = rate, 0
        #: How many texts moved each embedding.
        self.moved = np.zeros(BUCKETS, np.float32)

    def _adam(self, name: str, grad: np.ndarray, rows=slice(None)) -> None:
        m, v = self._moments[name]
        m[rows] = 0.9 * m[rows] + 0.1 * grad
        v[rows] = 0.99 * v[rows] + 0.01 * grad ** 2
        self.weights[name][rows] -= self._rate * m[rows] / (1 - 0.9 ** self._step) / (
            np.sqrt(v[rows] / (1 - 0.99 ** self._step)) + 1e-6)

    def learn(self, texts: list[np.ndarray], labels: np.ndarray) -> None:
        """One step; only the words that a filter responds to most take part in the gradient."""
        w = self.weights
        parts = np.concatenate([f.T for n in WIDTHS for f in w[f"filter{n}"]])
        found = [_strongest(x, w["embeddings"], parts) for x in texts]
        pooled = np.stack([top for top, _ in found]) + w["bias"]
        active = np.maximum(0, pooled)
        p = 1 / (1 + np.exp(-np.clip(active @ w["weights"] + w["base"], -30, 30)))
        error = ((p - labels) / len(texts)).astype(np.float32)
        back = error[:, None] * w["weights"] * (pooled > 0)
        grads, words, changes = {}, [], []
        for n, width in enumerate(WIDTHS):
            own, f = back[:, n * FILTERS:(n + 1) * FILTERS], w[f"filter{width}"]
            hit = np.stack([x[places[n * FILTERS:(n + 1) * FILTERS, None] + np.arange(width)] for x, (_, places) in zip(texts, found)])
            grads[f"filter{width}"] = np.einsum("bf,bfje->jef", own, w["embeddings"][hit])
            words.append(hit.ravel())
            changes.append(np.einsum("bf,jef->bfje", own, f).reshape(-1, EMBEDDING))
        rows, place = np.unique(np.concatenate(words), return_inverse=True)
        total = np.zeros((len(rows), EMBEDDING), np.float32)
        np.add.at(total, place, np.concatenate(changes))
        moved = (np.abs(total).max(1) > 0) & (rows > 0)
        self._step += 1
        self._adam("embeddings", total[moved], rows[moved])
        self.moved[rows[moved]] += 1
        for name, grad in grads.items():
            self._adam(name, grad)
        self._adam("bias", back.sum(0))
        self._adam("weights", active.T @ error + 1e-4 * w["weights"])
        self._adam("base", error.sum(keepdims=True))


def _strongest(words: np.ndarray, embeddings: np.ndarray, filters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every filter's largest response in a text and where it is; long texts are passed over in parts.

    ``filters`` holds, for each width, the filters' weights for the first word, then for the next.
    """
    tops, places = np.full(len(WIDTHS) * FILTERS, -np.inf, np.float32), np.zeros(len(WIDTHS) * FILTERS, np.int64)
    for start in range(0, len(words) - max(WIDTHS) + 1, WORDS_AT_ONCE):
        single = filters @ embeddings[words[start:start + WORDS_AT_ONCE + max(WIDTHS) - 1]].T
        size, row = single.shape[1] - max(WIDTHS) + 1, 0
        response = np.empty((len(tops), size), np.float32)
        for n, width in enumerate(WIDTHS):
            own = response[n * FILTERS:(n + 1) * FILTERS]
            own[:] = single[row:row + FILTERS, :size]
            for j in range(1, width):
                own += single[row + j * FILTERS:row + (j + 1) * FILTERS, j:j + size]
            row += width * FILTERS
        at = response.argmax(1)
        top = response[np.arange(len(at)), at]
        places = np.where(top > tops, at + start, places)
        tops = np.maximum(tops, top)
    return tops, places


def _texts(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [np.frombuffer(x.as_py(), "<u2") for x in batch.column("words")]


def train(rows: DataFrame, epochs: int = EPOCHS, seed: int = 0) -> ToxicityModel:
    """Fit on all ``rows`` of ``words``, ``label``, ``lang`` and ``hash``; every sixth text only calibrates.

    In each epoch every task trains a copy of the model on its texts, and the
    copies' changes are averaged.  There are no more copies than tasks that run at
    once, so what they exchange does not grow with the texts.
    """
    draw = np.random.default_rng(seed)
    model = ToxicityModel(
        draw.normal(0, 0.03, (BUCKETS, EMBEDDING)).astype(np.float32),
        [draw.normal(0, 0.3, (w, EMBEDDING, FILTERS)).astype(np.float32) for w in WIDTHS],
        np.zeros(len(WIDTHS) * FILTERS, np.float32), draw.normal(0, 0.3, len(WIDTHS) * FILTERS).astype(np.float32), 0.0)
    model.embeddings[0] = 0
    sizes = dict(rows.groupBy("label").count().collect())
    if not sizes:
        return model
    _learn_languages(model, rows)
    if len(sizes) < 2:
        model.base = 5.0 if 1 in sizes else -5.0
        return model
    model.base = float(np.log(sizes[1] / sizes[0]))
    calibrates = F.pmod("hash", F.lit(6)) == 0
    copies = min(sum(sizes.values()) // TASK_TEXTS, rows.sparkSession.sparkContext.defaultParallelism)
    fitted = rows.where(~calibrates).select("words", "label").coalesce(max(1, copies))
    for epoch in range(epochs):
        _learn_epoch(fitted, model, 0.01 * (1 - epoch / epochs), seed + epoch)
    _calibrate(model, rows.where(calibrates))
    return model


def _learn_epoch(fitted: DataFrame, model: ToxicityModel, rate: float, seed: int) -> None:
    """An embedding changes by the mean over the texts that moved it, so rare words learn as fast as frequent ones."""
    sent = fitted.sparkSession.sparkContext.broadcast(model)

    def learn(batches):
        own, draw, learned = _Learner(sent.value, rate), np.random.default_rng(seed), 0
        for batch in batches:
            texts, labels = _texts(batch), batch.column("label").to_numpy()
            for some in np.array_split(draw.permutation(len(texts)), -(-len(texts) // 48)):
                own.learn([texts[i] for i in some], labels[some])
            learned += len(texts)
        if learned:
            changes = []
            for name, old in sent.value.parameters().items():
                share = own.moved[:, None] if name == "embeddings" else np.float32(learned)
                changes.append(((own.weights[name] - old) * share).ravel())
            values = np.concatenate([[learned], own.moved, *changes]).astype(np.float32)
            yield pa.RecordBatch.from_arrays([pa.array([values.tobytes()], pa.binary())], names=["changes"])

    changes = fitted.mapInArrow(learn, "changes binary").rdd
    total = changes.treeAggregate(0.0, lambda total, row: total + np.frombuffer(row[0], np.float32),
                                  lambda a, b: np.add(a, b, dtype=float), 1 if changes.getNumPartitions() <= ADDED_AT_ONCE else 2)
    total = np.asarray(total, dtype=float)
    sent.unpersist()
    if np.ndim(total):
        learned, moved, at = total[0], np.maximum(1, total[1:1 + BUCKETS]), 1 + BUCKETS
        changed = {}
        for name, old in model.parameters().items():
            change = total[at:at + old.size].reshape(old.shape) / (moved[:, None] if name == "embeddings" else learned)
            changed[name], at = (old + change).astype(np.float32), at + old.size
        model.replace(changed)


def _learn_languages(model: ToxicityModel, rows: DataFrame) -> None:
    """Log frequency of every bucket in each language, by the number of texts that hold it."""

    def count(batches):
        for batch in batches:
            texts, langs = _texts(batch), np.array(batch.column("lang").to_pylist(), dtype=object)
            for lang in set(langs):
                found = np.bincount(np.concatenate([np.unique(texts[i]) for i in np.flatnonzero(langs == lang)]), minlength=BUCKETS)
                word = np.flatnonzero(found)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(word), pa.string()), pa.array(word, pa.int32()),
                                                  pa.array(found[word], pa.int64())], names=["lang", "word", "n"])

    found = rows.where("lang is not null").select("words", "lang").mapInArrow(count, "lang string, word int, n long").groupBy(
        "lang", "word").agg(F.sum("n").alias("n")).toArrow()
    langs = found.column("lang").to_pylist()
    model.languages = sorted(set(langs))
    number = {x: i for i, x in enumerate(model.languages)}
    counts = np.full((BUCKETS, max(1, len(number))), 0.1)
    counts[found.column("word").to_numpy(), [number[x] for x in langs]] += found.column("n").to_numpy()
    model.language_weights = np.log(counts / counts.sum(0)).astype(np.float32)
    model.language_weights[0] = 0


def _best_threshold(scores: np.ndarray, toxic: np.ndarray, others: np.ndarray) -> float:
    """The middle of the widest gap between scores that gives the best F1, from the texts of each kind at every score."""
    order = np.argsort(-scores)
    right = np.cumsum(toxic[order])
    f1 = 2 * right / (np.cumsum((toxic + others)[order]) + toxic.sum())
    best = int(np.flatnonzero(f1 >= f1.max() - 1e-9)[0])
    following = scores[order[best + 1]] if best + 1 < len(order) else 0.0
    return float(np.clip((scores[order[best]] + following) / 2, 0.02, 0.98))


def _calibrate(model: ToxicityModel, rows: DataFrame) -> None:
    """Choose thresholds from the scores of all ``rows``, counted by four digits."""
    sent = rows.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        tables = sent.value.tables()
        for batch in batches:
            texts = _texts(batch)
            yield pa.RecordBatch.from_arrays(
                [pa.array([sent.value.language(x) for x in texts], pa.string()), batch.column("label"),
                 pa.array([round(sent.value.probability(x, tables), 4) for x in texts], pa.float64())], names=["lang", "label", "score"])

    found = rows.select("words", "label").mapInArrow(score, "lang string, label int, score double").groupBy("lang", "score").agg(
        F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("others")).toPandas()
    for lang, some in [(None, found.groupby("score", as_index=False)[["toxic", "others"]].sum()), *found.groupby("lang")]:
        if some["toxic"].sum() >= LEAST_TOXIC:
            model.thresholds[lang] = _best_threshold(*(some[x].to_numpy() for x in ("score", "toxic", "others")))


def text_words(text_col: str = "text") -> Column:
    """The hash buckets of a text's words, two bytes each: a third of the text's size. Null for a null text."""
    return F.pandas_udf(lambda x: x.map(lambda t: None if t is None else word_buckets(t).astype("<u2").tobytes()),
                        "binary").asNondeterministic()(text_col)


def draw_labelled(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
                  lang_col: str = "lang") -> DataFrame:
    """All texts with a label of 0 or 1: ``text_col``, ``toxic`` and ``lang``.

    ``text_col`` may also hold the texts' words (``text_words``), which are
    smaller to move to their labels.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).select(id_col, F.col(label_col).alias("_label"))
    if known.count() <= BROADCAST_LABELS:
        known = F.broadcast(known)
    return docs.where(F.col(text_col).isNotNull()).select(id_col, text_col, F.col(lang_col).alias("_lang")).join(known, id_col).select(
        text_col, F.col("_label").alias("toxic"), F.col("_lang").alias("lang"))


def learn_toxicity(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic", lang_col: str = "lang") -> ToxicityModel:
    """Train on all different texts in full; ``text_col`` holds texts or their words (``text_words``).

    Texts of the same words with the same label and language count as one.
    Rows with a null text or label are not used; a null language is allowed.
    """
    words = F.col(text_col) if labelled.schema[text_col].dataType == BinaryType() else text_words(text_col)
    rows = labelled.where(F.col(text_col).isNotNull() & F.col(label_col).isin(0, 1)).select(
        words.alias("words"), F.col(label_col).cast("int").alias("label"), F.col(lang_col).alias("lang"))
    different = rows.withColumn("hash", F.xxhash64("words")).dropDuplicates(["hash", "label", "lang"]).sortWithinPartitions("hash", "label", "lang")
    return train(save_for_reuse(different, "labelled-words")[0])


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", out_col: str = "toxicity") -> DataFrame:
    """``docs`` with a score from 0 to 1; from 0.5 on a text counts as toxic.

    Null and empty texts get the score of a text without words.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    opened: list[np.ndarray] = []

    def score(texts: pd.Series) -> pd.Series:
        if not opened:
            opened.append(sent.value.tables())
        return pd.Series([sent.value.score(word_buckets(x), opened[0]) for x in texts], dtype="float64")

    return docs.withColumn(out_col, F.pandas_udf(score, "double").asNondeterministic()(text_col))
