"""Language of whole texts by compression.

For each language a bounded sample of known texts becomes the raw-content
dictionary of a zstandard compressor.  A text is cut into short pieces, every
piece is compressed with every dictionary, and the language whose dictionary
leaves the fewest bytes wins.  If the next language is about as good, the
decision is marked as rejected.
"""

from __future__ import annotations


import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes of known text behind each language's dictionary.
DICTIONARY_BYTES = 96 << 10
#: Of longer texts, a window of so many characters is used in the dictionaries.
LONGEST_SAMPLE = 50_000
#: Short pieces keep a long text from becoming its own dictionary.
PIECE_BYTES = 1536
#: The winner must be smaller than the next by this share of the next.
LEAST_MARGIN = 0.002
#: Higher levels find more matches and take longer; far higher ones judge worse.
LEVEL = 6
UNKNOWN = "und"

_ASCII_LETTERS = bytes(b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def letters(text: str | None) -> bytes:
    """Lower-cased words without ASCII digits and punctuation; empty if the text has no letter."""
    if not text or not any(map(str.isalpha, text)):
        return b""
    return b" ".join(text.lower().encode().translate(_ASCII_LETTERS).split())


def text_window(text: Column, size: int) -> Column:
    """``size`` characters of a text from a place that its hash gives; a shorter text as a whole."""
    return F.substring(text, F.lit(1) + F.pmod(F.xxhash64(text), F.greatest(F.lit(1), F.length(text) - size + 1)).cast("int"), F.lit(size))


def language_samples(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                     dictionary_bytes: int = DICTIONARY_BYTES) -> dict[str, bytes]:
    """Up to ``dictionary_bytes`` of known text for each language.

    Texts are chosen by a hash of their content at a rate that follows from
    the language's size, so what reaches the driver is bounded at any size of
    the corpus.  Rows with a null text or language are not used.
    """
    size = F.octet_length("text")
    known = docs.select(text_window(F.col(text_col), LONGEST_SAMPLE).alias("text"), F.col(lang_col).alias("lang")).where(
        "text is not null and lang is not null")
    sizes = {r[0]: r[1] for r in known.groupBy("lang").agg(F.sum(size)).collect() if r[1]}
    if not sizes:
        return {}
    rates = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, 3 * dictionary_bytes / n))])
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 40)) / float(1 << 40)
    found: dict[str, list[bytes]] = {}
    for text, lang in sorted(known.where(draw < rates[F.col("lang")]).distinct().collect()):
        found.setdefault(lang, []).append(letters(text))
    return {k: x for k, v in sorted(found.items()) if (x := _evenly(v, dictionary_bytes))}


def _evenly(texts: list[bytes], size: int) -> bytes:
    """The texts in one, shortened in the same proportion if they exceed ``size``."""
    share = min(1.0, size / max(1, sum(map(len, texts))))
    return b" ".join(x[:round(len(x) * share)] for x in texts if x)[:size]


class CompressionClassifier:
    def __init__(self, samples: dict[str, bytes], least_margin: float = LEAST_MARGIN):
        self.langs, self.least_margin = list(samples), least_margin
        self._compressors = []
        for sample in samples.values():
            known = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level=LEVEL)
            self._compressors.append(zstandard.ZstdCompressor(
                level=LEVEL, dict_data=known, write_content_size=False, write_dict_id=False))

    def classify(self, text: str | None) -> tuple[str, float, bool]:
        """Language, share of bytes by which it beats the next one, and whether to accept it."""
        data = letters(text)
        if not data or not self.langs:
            return UNKNOWN, 0.0, False
        pieces = [data[at:at + PIECE_BYTES] for at in range(0, len(data), PIECE_BYTES)]
        # Magic number, frame header and block header are the same for all.
        sizes = [sum(len(c.compress(x)) - 9 for x in pieces) for c in self._compressors]
        if len(sizes) == 1:
            return self.langs[0], 1.0, True
        best = min(range(len(sizes)), key=sizes.__getitem__)
        following = min(s for i, s in enumerate(sizes) if i != best)
        margin = 1 - sizes[best] / max(1, following)
        return self.langs[best], min(1.0, max(0.0, margin)), margin >= self.least_margin


def identify_language(docs: DataFrame, samples: dict[str, bytes], text_col: str = "text",
                      out_col: str = "language", least_margin: float = LEAST_MARGIN) -> DataFrame:
    """``docs`` with a struct column of ``lang``, ``score`` (0 to 1) and ``accepted``.

    A null text and one without letters give ``und`` and are not accepted.
    ``samples`` comes from ``language_samples``; its size is bounded.
    """
    sent = docs.sparkSession.sparkContext.broadcast(samples)
    opened: list[CompressionClassifier] = []

    @F.pandas_udf("lang string, score double, accepted boolean")
    def classify(texts: pd.Series) -> pd.DataFrame:
        if not opened:
            opened.append(CompressionClassifier(sent.value, least_margin))
        return pd.DataFrame([opened[0].classify(x) for x in texts], columns=["lang", "score", "accepted"])

    return docs.withColumn(out_col, classify.asNondeterministic()(text_col))
