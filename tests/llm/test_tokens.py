"""Token ids, shards and packing against the tokenizer itself."""

import gc
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from loglens.llm import packing, token_files
from loglens.llm.tokens import TextEncoder, default_tokenizer
from loglens.llm.wavelet import WaveletMatrix
from loglens.sources.sinks import shared_folder


@pytest.fixture(scope="module")
def expected(rows):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return [(i, tokenizer.encode(t or "", add_special_tokens=False).ids + [0]) for i, t in rows]


def _crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_white_space_and_punctuation_encode_like_the_tokenizer():
    texts = ["", " ", "a  b", "a   b", " a", "a b ", "a\n b", "a \nb", "a\n \nb", "don't 's", "x.Y,z .. a.b!! 12,3",
             "<|endoftext|> a <|endoftext|>b", "a\x1c b\x1d", "1st 2nd_ _x_", "\t"]
    encoder, tokenizer = TextEncoder(default_tokenizer()), Tokenizer.from_file(default_tokenizer())
    for _ in range(2):
        found = [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(texts)]
        assert found == [tokenizer.encode(x, add_special_tokens=False).ids for x in texts]


def test_new_parts_are_given_to_the_tokenizer_together_and_remembered_when_they_come_back():
    encoder, given = TextEncoder(default_tokenizer()), []
    tokenizer = encoder._tokenizer

    class Counting:
        def encode_batch_fast(self, texts, **options):
            given.extend(texts)
            return tokenizer.encode_batch_fast(texts, **options)

    encoder._tokenizer = Counting()
    texts = [f"a x{n}.\nThen 3.{n} it's_{n}, y" for n in range(50)]
    found = [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(texts)]
    assert found == [tokenizer.encode(x, add_special_tokens=False).ids for x in texts]
    # The first part of each text, the one text of all other parts, and what ends the texts.
    assert len(given) == 50 + 1 + 1
    assert len(encoder._parts) < 5
    again = encoder.encode(texts)
    assert len(given) == 2 * 52 and len(encoder._parts) == 50 * 3 + 2
    assert encoder.encode(texts) == again
    assert len(given) == 2 * 52 + 50 + 1


def test_encoding_sets_off_no_garbage_collection():
    encoder, started = TextEncoder(default_tokenizer()), []
    count = lambda phase, info: started.append(phase)
    texts = [" ".join(f"w{n}x{k}" for k in range(50)) for n in range(1000)]
    gc.callbacks.append(count)
    try:
        encoder.encode(texts)
        seen = len(started)
    finally:
        gc.callbacks.remove(count)
    assert seen == 0 and gc.isenabled()


def test_wavelet_matrix_answers_like_the_plain_sequence():
    ids = np.random.default_rng(0).integers(0, 40, 3001)
    matrix = WaveletMatrix(WaveletMatrix.build(ids), len(ids))
    assert (matrix.decode() == ids).all()
    assert (matrix.access(range(0, 3001, 7)) == ids[::7]).all()
    for value in (0, 1, 17, 39, 40, 1000):
        assert matrix.count(value, 100, 2500) == (ids[100:2500] == value).sum()
        assert (matrix.occurrences(value) == np.flatnonzero(ids == value)).all()


def test_shards_give_every_document_back(spark, docs, expected):
    folder = shared_folder(spark, "shards")
    token_files.write_token_shards(docs, folder, default_tokenizer(), shard_tokens=2000)
    shards = token_files.read_token_shards(spark, folder)
    assert shards.count() > 2
    found = sorted(token_files.document_digests(shards).collect(), key=lambda r: r["start"])
    order = [-1 if r["doc_id"] is None else r["doc_id"] for r in found]
    assert order == sorted(order)
    assert [r["start"] for r in found] == list(np.cumsum([0] + [r["n_tokens"] for r in found[:-1]]))
    assert sorted((r["n_tokens"], r["ids_crc32"]) for r in found) == sorted((len(x), _crc(x)) for _, x in expected)


def test_packing_places_every_piece_once(docs, expected):
    found = packing.pack_documents(docs, default_tokenizer(), group_pieces=20).collect()
    pieces = [(i, n, a, size, _crc(ids[a:a + size])) for i, ids in expected
              for n, (a, size) in enumerate(packing.cut_points(len(ids), 2048))]
    key = lambda x: tuple(-1 if v is None else v for v in x)
    assert sorted((tuple(r[:5]) for r in found), key=key) == sorted(pieces, key=key)
    places = defaultdict(list)
    for r in found:
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    for own in places.values():
        ends = np.cumsum([n for _, n in sorted(own)])
        assert [a for a, _ in sorted(own)] == [0, *ends[:-1]] and ends[-1] <= 2048
    assert len(places) <= packing.sequences_needed(np.array([r["length"] for r in found])) + 1


def _made_up_pieces(spark, lengths):
    return spark.createDataFrame([(i, 0, 0, int(n), 0, i) for i, n in enumerate(lengths)],
                                 "doc_id long, piece int, start long, length long, ids_crc32 long, row long")


def test_certified_groups_stay_closed_and_others_exchange(spark):
    draw = np.random.default_rng(5)
    pieces = _made_up_pieces(spark, draw.integers(15, 55, 600))
    first = packing._pack_groups(pieces, 12, 1, 100).toPandas()
    certified = first[first.sequences == first.needed]
    assert 0 < certified.group.nunique() < 12
    assert (certified[certified.open].groupby("group").sequence_id.nunique() <= 1).all()
    found = packing.pack_pieces(pieces, 100, group_pieces=50).toPandas()
    assert sorted(found.doc_id) == list(range(600)) and found.groupby("sequence_id").length.sum().max() <= 100
    closed = certified[~certified.open].set_index("doc_id").sequence_id
    assert (found.set_index("doc_id").sequence_id[closed.index] == closed).all()
    assert found.sequence_id.nunique() < first.sequence_id.nunique()


def test_remainders_of_certified_groups_are_put_together(spark):
    found = packing.pack_pieces(_made_up_pieces(spark, [1] * 1000), 100, group_pieces=130).toPandas()
    assert found.sequence_id.nunique() == 10


def test_bound_never_exceeds_a_packing():
    draw = np.random.default_rng(1)
    for top in (60, 100):
        for _ in range(50):
            lengths = draw.integers(1, top + 1, 60)
            used = len(packing.best_fit_decreasing(lengths, 100)[2])
            assert packing.sequences_needed(lengths, 100) <= used
    assert packing.sequences_needed(np.array([60] * 5), 100) == 5  # no two fit together


def test_empty_tables(spark, no_docs):
    assert packing.pack_documents(no_docs, default_tokenizer()).count() == 0
    folder = shared_folder(spark, "shards")
    token_files.write_token_shards(no_docs, folder, default_tokenizer())
    assert token_files.document_digests(token_files.read_token_shards(spark, folder)).count() == 0
