"""Operators on texts against brute force; credentials in here are made up for the tests."""

import re
from collections import Counter
from math import log10

import numpy as np
from pyspark.sql import functions as F

from loglens.llm import decontamination, language_id, lm_scoring, secret_scan, similarity_join, toxicity
from loglens.llm.attention_lm import AttentionModel
from loglens.llm.tokens import TextEncoder, default_tokenizer
from tests.llm.conftest import prose

_key = lambda x: tuple((v is not None, v if v is not None else 0) for v in x)


def _classes(rows, size, percent):
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    own = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b):
                own = [own[j] if x == own[i] else x for x in own]
    least = lambda c: min((r[0] for r, x in zip(rows, own) if x == c and r[0] is not None), default=None)
    return sorted(((r[0], len(s), least(c)) for r, s, c in zip(rows, sets, own)), key=_key)


def test_similar_texts_are_linked(docs, rows, no_docs):
    for size, percent, task_sets in ((3, 90, 1000), (5, 80, 2)):
        found = similarity_join.link_similar(docs, size=size, percent=percent, task_sets=task_sets)
        assert sorted(map(tuple, found.collect()), key=_key) == _classes(rows, size, percent)
    assert similarity_join.link_similar(no_docs).count() == 0


def test_similar_sets_share_a_part_and_unlike_ones_do_not():
    draw = np.random.default_rng(5)
    hashes = lambda n: draw.integers(0, 1 << 64, n, np.uint64, endpoint=False)
    for percent in (90, 80):
        for size in (*range(1, 40), 64, 127, 128, 500, 2000):
            # As many n-grams are left out, and then others added, as the threshold allows.
            for gone in {0, min(1, size * (100 - percent) // 100), size * (100 - percent) // 200, size * (100 - percent) // 100}:
                base = hashes(size)
                for added in {0, 100 * (size - gone) // percent - size}:
                    other = np.concatenate([base[gone:], hashes(added)])
                    assert np.intersect1d(*(similarity_join.part_hashes(np.unique(x), percent) for x in (base, other))).size
        common = hashes(6)  # a line that all texts hold
        found = [similarity_join.part_hashes(np.unique(np.concatenate([common, hashes(494)])), percent) for _ in range(400)]
        assert np.unique(np.concatenate([np.unique(x) for x in found]), return_counts=True)[1].max() < 20


def test_a_common_passage_does_not_tie_unlike_texts_together(spark):
    passage, copied = prose(900, 120), prose(901, 200)
    texts = [f"{prose(n, 100)} {passage} {prose(1000 + n, 100)}" for n in range(300)] + [copied, copied + " more"]
    rows = spark.createDataFrame(list(enumerate(texts)), "key long, text string")
    index = similarity_join._index(rows, 5, 80)
    counts = similarity_join._counted(rows.withColumn("doc_id", F.col("key")), 5)
    for most in (6000, 7):  # lists as a whole, and in pieces
        assert {tuple(sorted(x)) for x in similarity_join._sharing(index, counts, 80, most).collect()} == {(300, 301)}


def test_passages_are_found_word_by_word(spark, rows, docs):
    long = rows[0][1].split()
    items = [(1, " ".join(long[20:50])), (2, "One, TWO"), (3, None), (4, "..."), (5, " ".join(long[40:60])), (6, "same")]
    table = spark.createDataFrame(items, "item_id long, text string")
    for block_bytes in (1 << 20, 200):  # at once, and in several blocks
        found = decontamination.find_passages(docs, table, block_bytes=block_bytes).select(
            "doc_id", "passages.n_words", decontamination.hit_words(), "passages.items").collect()
        by_id = {r[0]: r for r in found if r[0] is not None}
        assert by_id[1][1:] == (300, 40, ["1", "5"]) and by_id[9][1:] == (2, 2, ["2"]) and by_id[12][1:] == (2, 1, ["6"])
        assert by_id[4][1:] == (0, 0, []) and len(found) == len(rows)


def test_languages_are_told_apart(spark, no_docs):
    draw = np.random.default_rng(0)
    text = lambda parts: " ".join("".join(draw.choice(parts, 3)) for _ in range(80))
    kinds = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ung", "ein", "ver"]}
    known = spark.createDataFrame([(text(p), k) for k, p in kinds.items() for _ in range(30)], "text string, lang string")
    samples = language_id.language_samples(known)
    asked = [(text(kinds["aa"]),), (text(kinds["bb"]),), (None,), ("",), ("12 %% ½ ² Ⅷ",)]
    found = language_id.identify_language(spark.createDataFrame(asked, "text string"), samples).select("language.*").collect()
    assert [r["lang"] for r in found] == ["aa", "bb", "und", "und", "und"]
    assert [r["accepted"] for r in found] == [True, True, False, False, False]
    assert language_id.language_samples(no_docs) == {}


def test_base_score_counts_all_training_words(docs, rows):
    found = lm_scoring.score_texts(docs, F.coalesce(F.col("doc_id") % 2 == 0, F.lit(True)), default_tokenizer())
    split = [(i, re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())) for i, t in rows]
    training = [w for i, w in split if i is None or i % 2 == 0]
    count = Counter(x for w in training for x in w)
    total, kinds = sum(count.values()) + len(training), len(count) + 1
    expected = sorted(((i, len(w) + 1, sum(count[x] > 0 for x in w) + 1, total,
                        sum(log10((c + 1) / (total + kinds + 1)) for c in [*(count[x] for x in w), len(training)]))
                       for i, w in split), key=_key)
    rows_found = sorted(((r["doc_id"], r["n_tokens"], r["n_known"], r["train_tokens"], r["base_score"])
                         for r in found.collect()), key=_key)
    assert [r[:4] for r in rows_found] == [r[:4] for r in expected]
    assert np.allclose([r[4] for r in rows_found], [r[4] for r in expected])


def test_model_score_uses_the_counts_of_infrequent_words(docs, monkeypatch):
    def scores():
        found = lm_scoring.score_texts(docs, F.lit(True), default_tokenizer()).collect()
        return sorted((r["doc_id"] or 0, r["n_tokens"], r["score"]) for r in found)

    all_held = scores()
    monkeypatch.setattr(lm_scoring, "FREQUENT_WORDS", 5)
    assert np.allclose(scores(), all_held)


def test_next_words_add_up_to_one():
    # Ids 0 and 1 open a word, 2 and 3 continue one.
    opens, draw = np.array([True, True, False, False]), np.random.default_rng(0)
    model = AttentionModel(np.arange(4), opens)
    model.train([draw.integers(0, 4, 40) for _ in range(30)], 60)
    spellings = [[]]
    for size in range(8):
        spellings += [[*x, i] for x in spellings if len(x) == size for i in ([0, 1] if not x else [2, 3])]
    for before in ([0], [1, 2, 0, 3]):
        total = 0
        for word in spellings:  # the empty one stands for the end
            # Another word follows, so that the last one has an end; it takes no part in the sum.
            ids = np.array(before + word + ([0] if word else []))
            starts = np.concatenate([[True], opens[ids[1:]]])
            chances = lm_scoring.spelled_words(model.log_probabilities([ids])[0], starts)
            total += chances[int(opens[before].sum())]
        assert 0.6 < total <= 1 + 1e-6  # longer words and unused entries hold the rest


def test_model_learns_from_the_later_parts_of_long_texts(spark):
    texts = spark.createDataFrame([(prose(i, 3000) + " the of and" * 30_000,) for i in range(20)], "text string").repartition(2)
    encoder = TextEncoder(default_tokenizer())
    asked = [np.frombuffer(encoder.encode([" the of and" * 100])[0], "<u4")]
    before = AttentionModel(np.empty(0, np.int64), encoder.opens_word).log_probabilities(asked)[0][0].mean()
    learned = lm_scoring.learn_model(texts, default_tokenizer())
    assert learned.log_probabilities(asked)[0][0].mean() > before + 1


def test_model_knows_the_ids_of_every_training_text(spark):
    # Each of these words stands in one text of 6,000.
    rare = "zebra quartz violin harbor copper lantern meadow pepper saddle tunnel walnut zipper orchid magnet kettle".split()
    texts = spark.createDataFrame([(x,) for x in rare + ["of the"] * 6000], "text string").repartition(3)
    learned = lm_scoring.learn_model(texts, default_tokenizer())
    assert all((learned.entry[np.frombuffer(x, "<u4")] > 0).all() for x in TextEncoder(default_tokenizer()).encode(rare))


def test_secrets_and_their_weak_parts(spark):
    access, key = "AKIA" + "Q7" * 8, "Zz9" * 14
    texts = [f'x password: "abcdef" {access}', f"{access} {key} https://api.example.org/v1", key, "password=abc", None, "",
             "token=ab token = abcdefg", "f" * 30 + "\U0001f600" + "0" * 24, f"{access} " + "y " * 500 + key]
    found = secret_scan.find_secrets(spark.createDataFrame([(t,) for t in texts], "text string"))
    listed = [r[0] for r in found.select(secret_scan.listed(F.col("secrets"))).collect()]
    assert listed == ["assign:2:19,access:21:41", "access:0:20,key:21:63,endpoint:64:90", "", "", "", "", "assign:9:24",
                      "hex:0:30,hex:31:55", "access:0:20"]
    clean = [r[0] for r in found.select(secret_scan.redact(F.col("text"), F.col("secrets"))).collect()]
    assert clean[:6] == ['x [redacted]" [redacted]', "[redacted] [redacted] [redacted]", key, "password=abc", None, ""]


def test_weak_parts_are_linked_by_their_distance(spark):
    access, key, url = "AKIA" + "Q7" * 8, "Zz9" * 14, "https://api.example.org"
    texts = []
    for offset in (0, 150, 199):  # scopes do not depend on where in the text the parts are
        for gap in (180, 181):
            texts.append("." * offset + access + " " * gap + key)
    texts += [access + " " * 100 + url, access + " " * 50 + url + " " * 20 + key]
    found = secret_scan.find_secrets(spark.createDataFrame([(n, t) for n, t in enumerate(texts)], "n int, text string"))
    kinds = {r[0]: [s.split(":")[0] for s in r[1].split(",")] for r in found.select("n", secret_scan.listed(F.col("secrets"))).collect()}
    assert [kinds[n] for n in range(6)] == [["access", "key"], ["access"]] * 3
    assert kinds[6] == ["access"] and kinds[7] == ["access", "endpoint", "key"]


def test_long_texts_teach_the_classifiers(spark):
    text = "schlange " * 20_000
    assert language_id.language_samples(spark.createDataFrame([(text, "xx")], "text string, lang string"))["xx"].count(b"schlange") > 1000
    rows = [(i, f"{prose(i, 8000)} {'blockhead ' * 900 if i % 2 else ''}", "aa") for i in range(8)]
    docs = spark.createDataFrame(rows + [(8, None, "aa"), (9, "unlabelled", "aa")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(9)], "doc_id long, toxic int")
    drawn = toxicity.draw_labelled(docs, labels)
    assert sorted((len(r["text"]), r["toxic"]) for r in drawn.collect()) == sorted((len(t), i % 2) for i, t, _ in rows)


def test_labels_move_instead_of_texts(spark, docs, monkeypatch):
    labels = spark.createDataFrame([(i, i % 2) for i in range(9)], "doc_id long, toxic int")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = lambda: toxicity.draw_labelled(docs, labels)._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan()
        monkeypatch.setattr(toxicity, "BROADCAST_LABELS", 3)
        assert "SortMergeJoin" in plan()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_toxicity_learns_insults(spark):
    text = lambda i: prose(i, 60) + (" blockhead " if i % 4 == 0 else " ") + prose(i + 5000, 20)
    rows = [(text(i), int(i % 4 == 0), "aa" if i % 3 else None) for i in range(900)]
    model = toxicity.learn_toxicity(spark.createDataFrame(rows, "text string, toxic int, lang string"))
    asked = [(text(i),) for i in range(2000, 2100)] + [(None,), ("",)]
    found = [r[0] for r in toxicity.score_toxicity(spark.createDataFrame(asked, "text string"), model).select("toxicity").collect()]
    assert np.mean([(p >= 0.5) == (i % 4 == 0) for i, p in enumerate(found[:100])]) > 0.9
    assert found[100] == found[101] and all(0 <= p <= 1 for p in found)


def test_toxicity_sample_holds_each_text_once(spark, monkeypatch):
    rows = [(prose(i, 20), i % 2, "aa") for i in range(300)] + [(prose(0, 20), 0, "aa")] * 600
    monkeypatch.setattr(toxicity, "train", lambda rows: [r["words"] for r in rows.collect()])
    drawn = toxicity.learn_toxicity(spark.createDataFrame(rows, "text string, toxic int, lang string"))
    assert len(drawn) == 300 and {bytes(x) for x in drawn} == {toxicity.word_buckets(prose(i, 20)).astype("<u2").tobytes() for i in range(300)}


def test_toxicity_learns_from_more_texts_than_a_task_takes(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "TASK_TEXTS", 300)
    # The insult stands behind more words than the filters pass over at once.
    monkeypatch.setattr(toxicity, "WORDS_AT_ONCE", 40)
    text = lambda i: prose(i, 60) + (" blockhead " if i % 4 == 0 else " ") + prose(i + 5000, 20)
    rows = spark.createDataFrame([(text(i), int(i % 4 == 0), "aa") for i in range(1200)], "text string, toxic int, lang string").repartition(4)
    model = toxicity.learn_toxicity(rows)
    tables = model.tables()
    found = [model.score(toxicity.word_buckets(text(i)), tables) >= 0.5 for i in range(2000, 2100)]
    assert np.mean([x == (i % 4 == 0) for i, x in enumerate(found)]) > 0.9
