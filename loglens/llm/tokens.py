"""Subword ids of whole texts, from a public tokenizer file.

A byte-level BPE vocabulary never merges across the space in front of a word,
so a text's ids are the ids of its space-separated parts in order.  Parts
repeat all over a corpus; a worker remembers those that came back and looks them
up instead of giving them to the tokenizer again.  Texts where a space sits inside a longer run of white space
are encoded as a whole, because such runs are split by another rule.
"""

from __future__ import annotations

import gc
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts given to an encoder in one call.
ENCODED_AT_ONCE = 3000
#: A worker forgets its looked-up parts beyond this many.
REMEMBERED_PARTS = 700_000
#: Longer parts would take much memory and are not remembered.
LONGEST_REMEMBERED = 64
#: Marks for parts that were seen, by hash: most parts never come back and need no more than that.
SEEN_MARKS = 1 << 23
#: Parts given to the tokenizer as one text.
JOINED_PARTS = 500

#: Stands for a part next to more white space, whose text is encoded as a whole.
IN_RUN = b"-"

_SPACES = " \t\r\n"


def default_tokenizer(name: str = "byte_bpe_50k.json") -> str:
    """Path of a tokenizer file in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Ids of texts as bytes of little-endian unsigned 32-bit numbers."""

    _open: dict[str, "TextEncoder"] = {}

    def __init__(self, path: str):
        # The tokenizer's own threads would compete with Spark's tasks.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._parts: dict[str, bytes] = {}
        self._seen = bytearray(SEEN_MARKS)
        self.id_count = max(self._tokenizer.get_vocab().values()) + 1
        self.opens_word = np.zeros(self.id_count, dtype=bool)
        for token, number in self._tokenizer.get_vocab().items():
            self.opens_word[number] = token.startswith("\u0120")  # how the vocabulary writes a space

    @classmethod
    def of(cls, path: str) -> "TextEncoder":
        """The encoder of this worker process, kept between tasks."""
        if path not in cls._open:
            cls._open[path] = cls(path)
        return cls._open[path]

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, dtype="<u4").tobytes() for x in found]

    def _encode_joined(self, parts: list[str]) -> list[bytes]:
        """Ids of parts without spaces, each with a space in front, encoded as one text."""
        if not parts:
            return []
        ids = np.array(self._tokenizer.encode_batch_fast([" " + " ".join(parts)], add_special_tokens=False)[0].ids,
                       dtype="<u4")
        cuts = (4 * np.flatnonzero(self.opens_word[ids])).tolist() + [4 * len(ids)]
        if len(cuts) != len(parts) + 1:  # a special token may swallow the space in front
            return self._encode([" " + x for x in parts])
        data = ids.tobytes()
        return [data[a:b] for a, b in zip(cuts, cuts[1:])]

    def _look_up(self, parts: list[str]) -> list[bytes]:
        """Ids of different parts of texts, each with a space in front."""
        known, seen, out = self._parts, self._seen, []
        # Few at a time, so that they stay in the processor's cache.
        for at in range(0, len(parts), JOINED_PARTS):
            some = parts[at:at + JOINED_PARTS]
            ids = list(map(known.get, some))
            new = [k for k, x in enumerate(ids) if x is None]
            apart = [k for k in new if some[k] and not some[k][0].isspace() and not some[k][-1].isspace()]
            for k in new:
                ids[k] = IN_RUN
            for k, found in zip(apart, self._encode_joined([some[k] for k in apart])):
                ids[k] = found
            for k in new:
                mark = hash(some[k]) % SEEN_MARKS
                if seen[mark] and len(some[k]) <= LONGEST_REMEMBERED:
                    known[some[k]] = ids[k]
                seen[mark] = 1
            out += ids
        return out

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        # Millions of short-lived parts, none in a cycle, would set off a search for cycles again and again.
        collects = gc.isenabled()
        gc.disable()
        try:
            return self._encode_parts(texts)
        finally:
            if collects:
                gc.enable()

    def _encode_parts(self, texts: list[str]) -> list[bytes]:
        if not texts:
            return []
        if len(self._parts) > REMEMBERED_PARTS:
            self._parts.clear()
            self._seen = bytearray(SEEN_MARKS)
        bodies = [text.rstrip(_SPACES) for text in texts]
        # Arrow numbers the different parts, so each is looked up once however often it occurs here.
        split = pc.split_pattern(pa.array(bodies, pa.large_string()), " ")
        coded = split.flatten().dictionary_encode()
        different = pa.ListArray.from_arrays([0, len(coded.dictionary)], coded.dictionary)
        ids = self._look_up(pc.binary_join(different, pa.scalar(" ", pa.large_string()))[0].as_py().split(" "))
        # The first part of a text has no space in front.
        firsts = self._encode([body.split(" ", 1)[0] for body in bodies])
        starts = split.offsets.to_numpy()[:-1]
        places = coded.indices.to_numpy().copy()
        places[starts] = np.arange(len(ids), len(ids) + len(texts))
        found = pa.array(ids + firsts, pa.large_binary())
        in_run = pc.binary_length(found).to_numpy() == len(IN_RUN)
        whole = np.logical_or.reduceat(in_run[places], starts)
        joined = found.take(pa.array(places))
        _, offsets, data = joined.buffers()
        cuts = np.frombuffer(offsets, np.int64)[np.append(starts, len(places))].tolist()
        data = memoryview(data or b"")
        tails = [text[len(body):] for text, body in zip(texts, bodies)]
        ends = list(set(tails))
        tail_ids = dict(zip(ends, self._encode(ends)))
        return [self._encode([text])[0] if run else bytes(data[a:b]) + tail_ids[tail]
                for text, run, a, b, tail in zip(texts, whole.tolist(), cuts, cuts[1:], tails)]
