"""Score whole texts with a language model learned from the same corpus.

Two scores are given.  The base score is the text's probability under word
frequencies counted over all training texts.  The model score comes from a
causal self-attention model over subword ids, trained on all training texts: it
spells every word in its context.  As spelling makes frequent words look rarer
than they are, a word's probability is a weighted mean of the spelled one and
its corpus frequency.  Both scores see lower-cased words; what separates them does
not count.
"""

from __future__ import annotations

from collections import Counter
from copy import deepcopy
from itertools import repeat
from math import log10

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from loglens.llm.attention_lm import BLOCK, AttentionModel
from loglens.llm.tokens import ENCODED_AT_ONCE, TextEncoder
from loglens.session import save_for_reuse

#: A pass over the training texts takes so many rounds; every text is learned in one of them.
ROUNDS = 2
#: Step size of the first round; it falls from round to round.
FIRST_RATE = 0.06
#: A small corpus is learned again until so many windows were, in at most so many passes.
LEAST_WINDOWS = 300_000
MOST_PASSES = 3
#: A task learns about so many windows or more, as means of copies that saw few texts learn slowly.
TASK_WINDOWS = 50_000
#: The most frequent words, whose counts every task holds; those of other words are joined.
FREQUENT_WORDS = 50_000

#: Weight of a word's spelled probability; the rest goes to its frequency.
SPELLED = 0.9

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def words(text: str | None) -> list[bytes]:
    """Lower-cased runs of characters other than ASCII white space."""
    return (text or "").encode().translate(_LOWER).split()


def word_counts(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """``word`` and ``count`` over all texts, added up within each batch before the shuffle."""

    def count(batches):
        for batch in batches:
            found: Counter = Counter()
            for text in batch.column(0):
                found.update(words(text.as_py()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.keys(), pa.binary()).cast(pa.string()), pa.array(found.values(), pa.int64())],
                names=["word", "count"])

    counted = texts.select(F.col(text_col).cast("string")).mapInArrow(count, "word string, count long")
    return counted.groupBy("word").agg(F.sum("count").alias("count"))


def spelled_words(logs: np.ndarray, opens_word: np.ndarray) -> np.ndarray:
    """The spelled probability of each word of a text and of its end.

    ``logs``: natural logarithms of each subword's probability and the end's, and
    of a word ending before it; ``opens_word``: which subwords begin a word.  A word
    is spelled only if it ends after its last subword, and what follows is given
    that it does, so the next words and the end add up to 1.
    """
    starts = np.concatenate([np.flatnonzero(opens_word), [logs.shape[1] - 1]])
    ended = logs[1, starts]
    ended[0] = 0  # nothing comes before the first word
    return np.exp(np.clip(np.add.reduceat(logs[0], starts) - ended + np.append(ended[1:], 0), -700, 0))


def with_subwords(rows: DataFrame, tokenizer: str) -> DataFrame:
    """``rows`` with ``ids``, the subword ids of the words in ``text`` (stored), so no text is tokenized twice."""

    def encode(batches):
        # Not the worker's lasting encoder: what it remembers would take memory while the model is trained.
        encoder = TextEncoder(tokenizer)
        for batch in batches:
            texts = batch.column("text")
            ids = [x for at in range(0, len(texts), ENCODED_AT_ONCE) for x in encoder.encode(
                [b" ".join(words(x.as_py())).decode() for x in texts[at:at + ENCODED_AT_ONCE]])]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ids, pa.binary())], names=[*batch.schema.names, "ids"])

    schema = StructType([*rows.schema.fields, StructField("ids", BinaryType())])
    return save_for_reuse(rows.mapInArrow(encode, schema), "subwords", compression="zstd")[0]


def _ids(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(x.as_py(), "<u4") for x in column]


def learn_model(texts: DataFrame, tokenizer: str, text_col: str = "text") -> AttentionModel:
    """Train on all texts in full."""
    known = with_subwords(texts.select(F.col(text_col).cast("string").alias("text")), tokenizer)
    return _learn_subwords(known, TextEncoder.of(tokenizer).opens_word)


def _learn_subwords(texts: DataFrame, opens_word: np.ndarray) -> AttentionModel:
    """The model of all ``ids``; every id that occurs in them has an entry of its own."""

    def count(batches):
        found = np.zeros(len(opens_word), np.int64)
        for batch in batches:
            for ids in _ids(batch.column("ids")):
                np.add.at(found, ids, 1)
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int64()), pa.array(found[at], pa.int64())], names=["id", "n"])

    known = texts.select("ids").where(F.length("ids") > 0)
    counts = known.mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).orderBy("id").toArrow()
    model = AttentionModel(counts.column("id").to_numpy(), opens_word, counts=counts.column("n").to_numpy())
    windows = known.agg(F.sum(F.floor(F.length("ids") / (4 * BLOCK)) + 1)).first()[0] or 0
    if windows:
        rounds = ROUNDS * min(MOST_PASSES, -(-LEAST_WINDOWS // windows))
        known = known.coalesce(max(1, windows // TASK_WINDOWS))
        # About 200 steps a task and round: a step costs time for every entry, however few windows it learns.
        batch = min(1024, max(128, windows // known.rdd.getNumPartitions() // ROUNDS // 200))
        for number in range(rounds):
            _learn_round(known, model, number % ROUNDS, FIRST_RATE * (1 - 0.95 * number / rounds), batch)
    return model


def _learn_round(known: DataFrame, model: AttentionModel, number: int, rate: float, batch: int) -> None:
    """Every task trains a copy of the model on its texts of this round; the copies' mean weights are kept."""
    sent = known.sparkSession.sparkContext.broadcast(model)

    def learn(batches):
        own = deepcopy(sent.value)

        def parts():
            for part in batches:
                texts = part.column("ids")[number::ROUNDS]
                for at in range(0, len(texts), 500):
                    yield _ids(texts[at:at + 500])

        learned = own.train_through(parts(), rate, batch)
        weights = np.concatenate([x.ravel() for x in own.weights.values()]).astype(np.float32)
        yield pa.RecordBatch.from_arrays([pa.array([learned], pa.int64()), pa.array([weights.tobytes()], pa.binary())],
                                         names=["windows", "weights"])

    learned, total = known.mapInArrow(learn, "windows long, weights binary").rdd.treeAggregate(
        (0, 0.0), lambda sums, row: (sums[0] + row[0], sums[1] + row[0] * np.frombuffer(row[1], np.float32).astype(float)),
        lambda a, b: (a[0] + b[0], a[1] + b[1]))
    sent.unpersist()
    if learned:
        cuts = np.cumsum([x.size for x in model.weights.values()])[:-1]
        for (name, old), new in zip(list(model.weights.items()), np.split(total / learned, cuts)):
            model.weights[name] = new.reshape(old.shape).astype(np.float32)


def score_texts(docs: DataFrame, is_training: Column, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row ``doc_id``, ``training``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score``.

    Tokens are the words and one end for each text; a null text has only the
    end.  ``n_known`` counts tokens that occur in training texts,
    ``train_tokens`` all tokens there.  With c occurrences of a token among N
    and V different ones, the base score sums log10((c + 1) / (N + V + 1)).
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), is_training.alias("training"),
                       F.col(text_col).cast("string").alias("text"))
    rows, opens_word = with_subwords(rows, tokenizer), TextEncoder.of(tokenizer).opens_word
    model = _learn_subwords(rows.where("training"), opens_word)
    counts, _ = save_for_reuse(word_counts(rows.where("training")), "word-counts")
    ends = rows.where("training").count()
    total, different = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    total, different = total + ends, different + (ends > 0)
    frequent = {r[0].encode(): r[1] + 1 for r in
                counts.orderBy(F.desc("count"), "word").limit(FREQUENT_WORDS).collect()}
    sent, everything = spark.sparkContext.broadcast((model, frequent, opens_word)), total + different + 1

    def score(batches):
        model, frequent, opens_word = sent.value

        def spelled(ids):
            for logs, found in zip(model.log_probabilities(ids), ids):
                opens = opens_word[found]
                opens[:1] = True
                yield spelled_words(logs, opens)

        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                some = batch.slice(at, 500)
                texts = [words(x.as_py()) for x in some.column("text")]
                counts = [np.fromiter(map(frequent.get, text, repeat(0)), np.float64, len(text)) for text in texts]
                known = [np.log10(count[count > 0]) for count in counts]
                chances = list(spelled(_ids(some.column("ids"))))
                scores = [np.log10(SPELLED * chance + (1 - SPELLED) * np.append(count, ends + 1) / everything).sum()
                          for chance, count in zip(chances, counts)]
                places = [np.flatnonzero(count == 0) for count in counts]
                rare = pa.StructArray.from_arrays(
                    [pa.array([text[i] for text, at in zip(texts, places) for i in at], pa.binary()).cast(pa.string()),
                     pa.array(np.concatenate([chance[at] for chance, at in zip(chances, places)]), pa.float64())],
                    names=["word", "spelled"])
                yield pa.RecordBatch.from_arrays(
                    [some.column("doc_id"), some.column("training"), pa.array([len(x) + 1 for x in texts], pa.int64()),
                     pa.array([len(x) for x in known], pa.int64()), pa.array([x.sum() for x in known], pa.float64()),
                     pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, places)]), pa.int32()), rare),
                     pa.array(scores, pa.float64())],
                    names=["doc_id", "training", "n_tokens", "n_frequent", "logs", "rare", "score"])

    kinds = ("doc_id long, training boolean, n_tokens long, n_frequent long, logs double, "
             "rare array<struct<word string, spelled double>>, score double")
    scored, _ = save_for_reuse(rows.mapInArrow(score, kinds).withColumn("row", F.monotonically_increasing_id()), "scores")
    # The score so far takes these words as never seen; those that were seen gain by their frequency.
    gain = F.log10(1 + (1 - SPELLED) / SPELLED * (F.col("count") + 1) / everything / F.col("spelled"))
    rare = scored.select("row", F.inline("rare")).join(counts, "word").groupBy("row").agg(
        F.count("*").alias("n_rare"), F.sum(F.log10(F.col("count") + 1)).alias("rare_logs"), F.sum(gain).alias("gain"))
    base = (F.col("logs") + F.coalesce("rare_logs", F.lit(0.0)) + log10(ends + 1)
            - F.col("n_tokens") * log10(everything))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "training", "n_tokens",
        (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0)) + int(ends > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"),
        (F.col("score") + F.coalesce("gain", F.lit(0.0))).alias("score"))
