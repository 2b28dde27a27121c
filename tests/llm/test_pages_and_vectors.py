"""Archives by round trip, vector search by brute force."""

import hashlib

import numpy as np
from pyspark.sql import functions as F

from loglens.llm import vector_search, warc
from loglens.sources.sinks import shared_folder


def test_pages_come_back_from_every_split(spark):
    same = "<p>" + "copied page " * 200
    pages = [(i, f"http://example.org/{i} é", f"<p>{i}" + "x" * (i * 37 % 4000)) for i in range(60)]
    pages += [(100, None, same), (101, "u\r\nv", same), (102, "w", same), (102, "w", same), (103, "w", None), (None, "n", same),
              (104, "w", "short"), (105, "w", "short")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    archives = warc.write_archives(warc.with_revisits(table), shared_folder(spark, "warc"))
    key = lambda x: tuple((v is not None, v if v is not None else 0) for v in x)
    expected = []
    for n, (i, _, html) in enumerate(pages):
        data = (html or "").encode()
        revisit = html == same and (i != 102 or n == 63)
        expected.append((i, "revisit" if revisit else "response", 102 if revisit else None, len(data), hashlib.sha1(data).hexdigest()))
    for split in (700, 1 << 20):
        found = warc.read_archives(archives, split_bytes=split).select(
            "page_id", "record_type", "refers_to", "payload_bytes", "payload_digest").collect()
        assert sorted(map(tuple, found), key=key) == sorted(expected, key=key)


def test_search_equals_brute_force(spark):
    draw = np.random.default_rng(0)
    vectors = draw.normal(0, 1, (600, 12))
    vectors[100:160] = vectors[100]  # many ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5, vectors[7].tolist()), (None, vectors[9].tolist()),
            (700, None), (701, [None] * 12), (702, [float("nan")] * 12), (703, [float("inf")] * 12)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").select(
        "vec_id", vector_search.quantized(F.col("embedding")).alias("vector"))
    found = vector_search.top_by_product(table, F.coalesce(F.col("vec_id") % 20 == 0, F.lit(False)), k=9, tree_rows=200)
    whole = np.floor(64 * np.array([v for _, v in rows[:602]])).astype(int)
    last = 1 << 40
    ids = [last if i is None else i for i, _ in rows[:602]]
    expected = []
    for q in range(0, 600, 20):
        best = sorted((-int(s), ids[n]) for n, s in enumerate(whole @ whole[q]) if n != q)[:9]
        expected += [(q, r + 1, i, -s) for r, (s, i) in enumerate(best)]
    assert sorted((a, b, last if c is None else c, d) for a, b, c, d in found.collect()) == sorted(expected)
    assert found.count() == len(expected)
    assert found.where("rank = 1").count() == 30 and found.select("score").where("score > 0").count() == sum(r[3] > 0 for r in expected)


def test_search_of_nothing(spark):
    none = spark.createDataFrame([], "vec_id long, vector array<long>")
    assert vector_search.top_by_product(none, F.col("vec_id") == 0).count() == 0
    lone = spark.createDataFrame([(0, [1, 2])], "vec_id long, vector array<long>")
    assert vector_search.top_by_product(lone, F.col("vec_id") == 0).count() == 0


def test_damaged_records_are_left_out():
    import io
    import random

    draw = random.Random(0)
    records = []
    for i in range(30):
        payload = bytes(draw.choices(range(256), k=200_000 if i == 10 else 500))  # spans several blocks of the reader
        records.append(warc.record_bytes(i, None, payload, hashlib.sha1(payload).hexdigest(), False, None))
    broken = bytearray(records[10])
    broken[150_000:150_400] = bytes(400)  # corrupted on purpose
    data = b"".join([*records[:10], bytes(broken), *records[11:]])
    found = [warc.parse_record(x)["page_id"] for x in warc.RangeReader(io.BytesIO(data), 0, len(data))]
    assert found == [i for i in range(30) if i != 10]
    wrong = warc.record_bytes(1, None, b"text", hashlib.sha1(b"other").hexdigest(), False, None)
    assert [warc.parse_record(x) for x in warc.RangeReader(io.BytesIO(wrong), 0, len(wrong))] == [None]
