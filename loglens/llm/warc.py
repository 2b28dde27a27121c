"""Write pages to WARC archives and read archives in splits.

Every record is a gzip member of its own.  A page whose payload another page
already carries is written as a revisit record without the payload.  The
reader cuts archives into byte ranges: a task looks for gzip magic bytes in its
range, takes a candidate for a record only if a WARC header decodes there, and
reads all records that start inside the range, beyond its end if needed.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.session import save_for_reuse

#: Smaller payloads are always written out.
LEAST_SHARED_BYTES = 1000
SPLIT_BYTES = 16 << 20
#: A payload's copies are spread over this many tasks when their response is looked up.
SALTS = 32

_MAGIC = b"\x1f\x8b\x08"
_PAGE = "urn:page:"
_DATE = "2024-01-01T00:00:00Z"
_RECORD = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
           "payload_digest string, payload binary")


def with_revisits(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                  html_col: str = "html") -> DataFrame:
    """Pages with payload, SHA-1 and ``refers_to``, the page that carries an equal payload.

    Of equal payloads the one with the largest id is written out; of rows that
    share that id too, one.  A null page has an empty payload, a null id is
    the smallest.
    """
    payload = F.coalesce(F.col(html_col).cast("string"), F.lit("")).cast("binary")
    sized = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"),
                         payload.alias("payload"), F.sha1(payload).alias("digest"),
                         F.monotonically_increasing_id().alias("row"))
    # Stored once, so that both sides of the join see the same row numbers.
    sized, _ = save_for_reuse(sized, "pages", compression="zstd")
    sized = sized.withColumn("salt", F.pmod("row", F.lit(SALTS)).cast("int"))
    shared = sized.where(F.octet_length("payload") >= LEAST_SHARED_BYTES).groupBy("digest").agg(
        F.max(F.struct("page_id", "row")).alias("best"), F.count("*").alias("n")).where("n > 1")
    shared = shared.select("digest", "best", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    revisit = F.coalesce(F.col("best.row") != F.col("row"), F.lit(False))
    return sized.join(shared, ["digest", "salt"], "left").select(
        "page_id", "url", "payload", "digest", revisit.alias("revisit"),
        F.when(revisit, F.col("best.page_id")).alias("refers_to"))


def record_bytes(page_id, url, payload: bytes, digest: str, revisit: bool, refers_to) -> bytes:
    """One gzip member.  The HTTP header states the payload's length also where the payload is left out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    name = f"{_PAGE}{page_id}" if page_id is not None else f"urn:uuid:{uuid.uuid4()}"
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <{name}>",
             f"WARC-Date: {_DATE}", "Content-Type: application/http; msgtype=response",
             "WARC-Payload-Digest: sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
             f"Content-Length: {len(block)}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + quote(url, safe="%/:=&?~#+!$,;'@()*[]"))
    if revisit:
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        if refers_to is not None:
            lines.append(f"WARC-Refers-To: <{_PAGE}{refers_to}>")
    deflate = zlib.compressobj(6, zlib.DEFLATED, 31)
    return deflate.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + deflate.flush()


def _open(path: str):
    return pafs.FileSystem.from_uri(path)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write the pages of ``with_revisits`` below ``folder``; one row for each archive: ``path``, ``size``.

    Every attempt of a task writes a file of its own, and only files of
    finished tasks are listed.
    """

    def write(batches):
        path, out, size = f"{folder}/{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            for page in batch.to_pylist():
                if out is None:
                    system, local = _open(path)
                    system.create_dir(local.rsplit("/", 1)[0], recursive=True)
                    out = system.open_output_stream(local, compression=None)
                data = record_bytes(page["page_id"], page["url"], page["payload"], page["digest"], page["revisit"],
                                    page["refers_to"])
                out.write(data)
                size += len(data)
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "size": pa.array([size], pa.int64())})

    return save_for_reuse(pages.mapInArrow(write, "path string, size long"), "archives")[0]


class RangeReader:
    """Records of an archive that start in [start, end)."""

    BLOCK = 1 << 16

    def __init__(self, file, start: int, end: int):
        self._file, self.end, self._at = file, end, start
        file.seek(start)
        self._data = b""

    def _bytes(self, at: int, size: int) -> bytes:
        """Up to ``size`` bytes from ``at``; what lies before is forgotten."""
        self._data, self._at = self._data[at - self._at:], at
        while len(self._data) < size and (more := self._file.read(max(self.BLOCK, size - len(self._data)))):
            self._data += more
        return self._data[:size]

    def _starts(self, at: int) -> bool:
        """Whether a record's header decodes at ``at``."""
        try:
            return zlib.decompressobj(31).decompress(self._bytes(at, 1024), 16).startswith(b"WARC/")
        except zlib.error:
            return False

    def _next(self, at: int) -> int | None:
        while at < self.end:
            data = self._bytes(at, self.BLOCK)
            found = data.find(_MAGIC)
            if found < 0:
                if len(data) < self.BLOCK:
                    return None
                at += len(data) - len(_MAGIC) + 1
            elif at + found < self.end and self._starts(at + found):
                return at + found
            else:
                at += found + 1
        return None

    def __iter__(self):
        at = self._next(self._at)
        while at is not None:
            decoder, parts, position = zlib.decompressobj(31), [], at
            try:
                while not decoder.eof and (data := self._bytes(position, self.BLOCK)):
                    parts.append(decoder.decompress(data))
                    position += len(data) - len(decoder.unused_data)
            except zlib.error:
                # What was read on the way lies behind; start over right after the damaged record's first byte.
                decoder, position = None, at + 1
                self._file.seek(position)
                self._data, self._at = b"", position
            if decoder is not None and decoder.eof:
                yield b"".join(parts)
            at = self._next(position)


def parse_record(data: bytes) -> dict | None:
    """The fields of a response or revisit record; None if a payload does not have its digest."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode().split("\r\n")[1:])}
    block = rest[:int(fields["content-length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    length = next(int(x.partition(b":")[2]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:"))
    digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex()
    if fields["warc-type"] != "revisit" and hashlib.sha1(payload).hexdigest() != digest:
        return None
    page = lambda name: int(x[len(_PAGE):]) if (x := fields.get(name, "").strip("<>")).startswith(_PAGE) else None
    return {"page_id": page("warc-record-id"), "url": fields.get("warc-target-uri"), "record_type": fields["warc-type"],
            "refers_to": page("warc-refers-to"), "payload_bytes": length,
            "payload_digest": digest,
            "payload": None if fields["warc-type"] == "revisit" else payload}


def read_archives(archives: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """All response and revisit records of the archives listed as ``path`` and ``size``.

    Records that are truncated or damaged, or whose payload does not have its
    digest, are left out.
    """
    splits = archives.where("size > 0").select("path", F.explode(
        F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(split_bytes).cast("long"))).alias("start"))
    kinds = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                       ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                       ("payload", pa.binary())])

    def read(batches):
        for batch in batches:
            for split in batch.to_pylist():
                system, local = _open(split["path"])
                with system.open_input_file(local) as file:
                    rows, size = [], 0
                    for data in RangeReader(file, split["start"], split["start"] + split_bytes):
                        if record := parse_record(data):
                            rows.append(record)
                            size += len(data)
                        if size > 4 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema=kinds)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema=kinds)

    return splits.repartition("path", "start").mapInArrow(read, _RECORD)
