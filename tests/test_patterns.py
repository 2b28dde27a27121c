"""Message templates, block sequences, logins and predictions against plain Python over the same parsed rows."""

from __future__ import annotations

import logging
import re
from collections import Counter, defaultdict
from math import log

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from loglens.functions import rules
from loglens.operators import logins, predict, sequences, templates
from loglens.operators.ordered import with_preceding
from loglens.queries import patterns
from tests.conftest import data_root

FOLDERS = ["sf0.001", "odd"]
SOURCES = (rules.SSH_SOURCE, rules.LINUX_SOURCE, rules.HDFS_SOURCE)
_SPACE = re.compile("[" + re.escape(rules.UNICODE_WHITESPACE) + "]+")


def _parsed(spark, folder, source):
    return patterns._timed(spark, str(data_root() / folder), source, ("file", "line_no"))


def _templates(messages):
    """The template of every message of one source."""
    split = [[w for w in _SPACE.split(m) if w] for m in messages]
    seen = Counter((i, w) for words in split for i, w in enumerate(words))
    out = []
    for words in split:
        shown = []
        for i, w in enumerate(words):
            word = "*" if re.search(r"\d", w) or 1000 * seen[i, w] < len(split) else w
            if word != "*" or shown[-1:] != ["*"]:
                shown.append(word)
        out.append(" ".join(shown))
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_templates_of_all_logs(spark, folder):
    expected = {}
    for source in SOURCES:
        rows = _parsed(spark, folder, source).select("message", "event_time").collect()
        for template, (_, time) in zip(_templates([r[0] for r in rows]), rows):
            expected.setdefault((source, template), []).append(time)
    found = patterns.log_templates(spark, str(data_root() / folder)).collect()
    times = {k: [t for t in v if t] for k, v in expected.items()}
    assert {tuple(r[:2]): tuple(r[2:]) for r in found} == {
        k: (len(v), min(times[k], default=None), max(times[k], default=None)) for k, v in expected.items()}
    assert len(found) == len(expected)


def test_rare_and_variable_words(spark):
    messages = ["opened  file a1 now"] * 1500 + ["opened file x now", "* 7 * end", "tail " + "z" * 20_000, "one"] + ["٣ end"] * 2
    rows = spark.createDataFrame([("S", m) for m in messages], "log_source string, message string").withColumn(
        "event_time", F.lit(None).cast("timestamp_ntz"))
    found = {r["template"]: r["events"] for r in templates.log_templates(rows).collect()}
    assert found == dict(Counter(_templates(messages))) and found["opened file * now"] == 1501


@pytest.mark.parametrize("folder", FOLDERS)
def test_surprise_of_block_sequences(spark, folder):
    rows = _parsed(spark, folder, rules.HDFS_SOURCE).collect()
    events = {}
    for template, r in zip(_templates([r["message"] for r in rows]), rows):
        block = re.search(r"blk_-?\d+", r["message"])
        if block and r["event_time"]:
            events[r["file"], r["line_no"]] = (block[0], (r["event_time"], r["file"], r["line_no"]), template)
    blocks = defaultdict(list)
    for block, at, template in sorted(events.values()):
        blocks[block].append(template)
    steps = {b: list(zip([None, *k], [*k, None])) for b, k in blocks.items()}
    pairs = Counter(s for x in steps.values() for s in x)
    starts = Counter(a for x in steps.values() for a, _ in x)
    found = {r["block_id"]: r for r in patterns.block_sequence_surprise(spark, str(data_root() / folder)).collect()}
    assert found.keys() == blocks.keys()
    for block, x in steps.items():
        rare = [log(starts[a] / pairs[a, b]) for a, b in x]
        row = found[block]
        assert row["events"] == len(x) - 1 and 0 <= row["surprise"] <= row["max_surprise"]
        assert row["surprise"] == pytest.approx(sum(rare) / len(x), abs=1e-9) and row["max_surprise"] == pytest.approx(max(rare), abs=1e-9)


def test_a_group_spread_over_partitions_keeps_its_order(spark):
    rows = [("hot", i * 7 % 1000, i * 7 % 1000 % 10 == 0) for i in range(1000)] + [("b", 3, True), ("b", 5, False)]
    table = spark.createDataFrame(rows, "k string, t int, mark boolean").repartition(4)
    found = with_preceding(table, ["k"], ["t"], {"last": F.when(F.col("mark"), F.col("t"))}, {"marks": F.col("mark")})
    assert sorted((r["t"], r["last"], r["marks"]) for r in found.where("k = 'hot'").collect()) == sorted(
        ((t, (t - 1) // 10 * 10 if t else None, -(-t // 10)) for t in range(1000)))
    assert sorted((r["t"], r["last"], r["marks"]) for r in found.where("k = 'b'").collect()) == [(3, None, 0), (5, 3, 1)]
    alike = sequences.sequence_surprise(table.where("k = 'hot'").withColumn("kind", F.lit("x")), "k", ["t"]).first()
    assert alike["events"] == 1000 and alike["max_surprise"] == pytest.approx(log(1000))


def _logins(rows):
    events = {}
    for r in rows:
        found = re.search("accepted password for |accepted publickey for |failed password for ", r["message"], re.I)
        if not found or not r["event_time"]:
            continue
        rest = r["message"][found.end():]
        rest = rest[13:] if rest[:13].lower() == "invalid user " else rest
        name, mark, _ = rest.rpartition(" from ")
        if mark:
            ip = re.search(r"\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}", r["message"])
            events[r["file"], r["line_no"]] = (r["event_time"], r["file"], r["line_no"], r["hostname"], name,
                                               ip and ip[0], found[0][0] in "aA")
    out, since = [], defaultdict(lambda: [None, []])
    for time, file, line, host, name, ip, accepted in sorted(events.values(), key=lambda e: e[:3]):
        state = since[host, name]
        if accepted:
            out.append((file, line, host, name, time, ip, state[0], len(state[1]), len({x for x in state[1] if x})))
            since[host, name] = [time, []]
        else:
            state[1].append(ip)
    return out


@pytest.mark.parametrize("folder", [*FOLDERS, "sf0.01"])
def test_logins_after_failures(spark, folder):
    expected = _logins(_parsed(spark, folder, rules.SSH_SOURCE).collect())
    found = [tuple(r) for r in patterns.logins_after_failures(spark, str(data_root() / folder)).collect()]
    assert expected and sorted(found, key=lambda r: r[:2]) == sorted(expected, key=lambda r: r[:2])


def test_names_of_accounts(spark):
    # Made-up lines: empty names, names that hold the phrase that ends them, and phrases inside other text.
    messages = ["Failed password for invalid user  from 10.0.0.1 port 1", "FAILED password for a from b from 10.0.0.2", "Accepted publickey for x",
                "Failed password for invalid user from 10.0.0.3", "x accepted Password for Failed password for y from 10.0.0.4"]
    rows = spark.createDataFrame([(i, m) for i, m in enumerate(messages)], "i int, message string")
    found = logins.login_attempts(rows, ("i",)).select("i", "user_name", "accepted").collect()
    assert sorted(map(tuple, found)) == [(0, "", False), (1, "a from b", False), (4, "Failed password for y", True)]


def test_predictions_do_not_use_the_labels_of_held_out_blocks(spark, caplog):
    rows = [(f"blk_{i}", ["events#0", "level=ERROR#0" if i % 3 == 0 and i % 7 else "level=INFO#0"], int(i % 3 == 0)) for i in range(600)]
    score = lambda rows: predict.predict_anomalies(spark.createDataFrame(rows, "block_id string, terms array<string>, is_truly_anomaly int"),
                                                   F.col("block_id").rlike("[05]$"))
    with caplog.at_level(logging.INFO, logger="loglens"):
        found, area = score(rows)
    assert area > 0.9 and "area under the ROC curve 0.9" in caplog.text
    swapped, other = score([(b, t, 1 - y if b[-1] in "05" else y) for b, t, y in rows])
    scores = lambda df: {r["block_id"]: round(r["anomaly_score"], 9) for r in df.collect()}
    assert scores(found) == scores(swapped) and other == pytest.approx(1 - area) and len(scores(found)) == 120
    same, none = score([(b, t, 0) for b, t, _ in rows])
    assert set(scores(same).values()) == {0.5} and none is None


def test_predictions_work_in_a_session_that_observed_a_dataframe(spark):
    counted = Observation()
    spark.range(3).observe(counted, F.count(F.lit(1)).alias("n")).collect()
    blocks = spark.createDataFrame([(f"blk_{i}", [f"level={i % 2}#0"], i % 2) for i in range(40)],
                                   "block_id string, terms array<string>, is_truly_anomaly int")
    found, area = predict.predict_anomalies(blocks, F.col("block_id").rlike("[05]$"))
    assert counted.get == {"n": 3} and found.count() == 8 and area == 1.0


def test_predictions_tell_blocks_apart(spark):
    found = patterns.predict_block_anomalies(spark, str(data_root() / "sf0.1")).collect()
    by_truth = {t: [r["anomaly_score"] for r in found if r["is_truly_anomaly"] == t] for t in (0, 1)}
    wins = sum((a > b) + (a == b) / 2 for a in by_truth[1] for b in by_truth[0])
    assert min(map(len, by_truth.values())) >= 50 and wins / len(by_truth[0]) / len(by_truth[1]) >= 0.7
