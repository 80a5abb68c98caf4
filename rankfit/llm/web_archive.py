"""Web pages as WARC archives compressed with Zstandard, one frame for each record.

An archive begins with a skippable frame that holds the dictionary its records share; each
record is a frame of its own, so a reader can start at any of them.  Of pages with equal
content one is a `response` record and the others `revisit` it: they keep their headers but
not the content.

Spark's text writer writes the archives, one for each task, so they can go wherever Spark
writes, and a lost or repeated task leaves no half archive.  Its line ending is an empty
skippable frame, which every reader of Zstandard passes over.  The reader takes archives of
any origin that follow the same layout, and checks each record: its headers, the lengths
they state and the digest of its content.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankfit.operators.skew import join_unique
from rankfit.session import checkpointed

# First bytes of frames: of one with data, of the one with the dictionary, of a dictionary.
_FRAME, _DICTIONARY_FRAME, _DICTIONARY = b"\x28\xb5\x2f\xfd", b"\x5d\x2a\x4d\x18", b"\x37\xa4\x30\xec"
_SKIPPABLE = re.compile(rb"[\x50-\x5f]\x2a\x4d\x18")
# An empty skippable frame. All of its bytes are ASCII characters.
_BETWEEN = "P*M\x18\0\0\0\0"
# Pages that the dictionary is learned from, the most bytes of each, and the dictionary's size.
SAMPLE_PAGES, SAMPLE_BYTES, DICTIONARY_BYTES = 1000, 1 << 16, 1 << 16
# Content that goes into one archive, roughly; an archive is read by one task.
ARCHIVE_BYTES = 1 << 26
_READ = 1 << 16

RECORD = (
    "archive string, record_id string, record_type string, target_uri string, refers_to string, "
    "payload_bytes long, payload_digest string, payload binary, problem string"
)
_ARROW_RECORD = pa.schema(
    [(c.split()[0], {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[c.split()[1]]) for c in RECORD.split(", ")]
)


def digest(payload: bytes) -> str:
    """SHA-1 in base 32, as archives state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def train_dictionary(pages: DataFrame, column: str = "html") -> bytes:
    """A dictionary learned from at most `SAMPLE_PAGES` pages; empty if they are too few or too alike."""
    n = pages.count()
    some = pages.where(F.pmod(F.xxhash64(column), F.lit(1 << 30)) <= (SAMPLE_PAGES << 30) // max(n, 1)).limit(SAMPLE_PAGES)
    texts = [bytes(r[0]) for r in some.select(F.substring(F.encode(F.col(column), "UTF-8"), 1, SAMPLE_BYTES)).toLocalIterator() if r[0]]
    try:
        return zstandard.train_dictionary(min(DICTIONARY_BYTES, sum(map(len, texts)) // 8), texts).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def _record(page: dict, date: str) -> bytes:
    payload = page["payload"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if page["refers_to"] else http + payload
    headers = {
        "WARC-Type": "revisit" if page["refers_to"] else "response",
        "WARC-Record-ID": f"<{page['record_id']}>",
        "WARC-Date": date,
        # A URI has no white space or control characters; they would end the header.
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", page["url"] or page["record_id"]),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if page["refers_to"]:
        headers["WARC-Refers-To"] = f"<{page['refers_to']}>"
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def write_archives(
    pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", least_revisit: int = 0, archive_bytes: int = ARCHIVE_BYTES
) -> None:
    """Write one record for each row ``(record_id, order, url, html)`` of ``pages`` to archives in a new folder.

    ``record_id`` is a URI.  Of pages with equal content of at least ``least_revisit`` bytes, the
    one of greatest ``order`` (if several, each of them) is the response.  A NULL page is an empty one,
    a NULL address the record's own URI.  An empty table gives archives without records.
    """
    dictionary = train_dictionary(pages)
    lead = _DICTIONARY_FRAME + len(dictionary).to_bytes(4, "little") + dictionary if dictionary else b""

    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    pages = pages.select("record_id", "order", "url", payload.alias("payload")).withColumn("sha", F.sha1("payload"))
    # Copies are found among digests; the pages themselves are shuffled once, into archives.
    digests = checkpointed(pages.select("record_id", "order", "sha", F.length("payload").alias("size")))
    latest = digests.where(F.col("size") >= least_revisit).groupBy("sha").agg(
        F.count("*").alias("copies"), F.max(F.struct("order", "record_id")).alias("latest")
    )
    linked = join_unique(digests, latest.where("copies > 1").select("sha", "latest"), "sha")
    earlier = linked.where(F.col("latest").isNotNull() & ~F.col("order").eqNullSafe(F.col("latest.order")))
    revisits = earlier.select("record_id", "sha", F.col("latest.record_id").alias("refers_to")).distinct()
    archives = 1 + (digests.agg(F.sum("size")).first()[0] or 0) // archive_bytes

    def compressed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(dict_data=shared, write_checksum=True)
        if lead:
            yield pa.record_batch([pa.array([lead])], ["frame"])
        for batch in batches:
            for i in range(len(batch)):
                frame = compressor.compress(_record(batch.slice(i, 1).to_pylist()[0], date))
                yield pa.record_batch([pa.array([frame])], ["frame"])

    key = ["record_id", "sha"]
    records = pages.repartition(archives, *key).join(revisits.repartition(archives, *key).hint("shuffle_hash"), key, "left")
    frames = records.select("record_id", "url", "payload", "refers_to").mapInArrow(compressed, "frame binary")
    frames.select(F.col("frame").cast("string")).write.option("lineSep", _BETWEEN).text(path)


def _frames(data: memoryview) -> Iterator[tuple[bytes | None, str | None]]:
    """The content of each frame of an archive, or what is wrong with it."""
    decompressor, at = zstandard.ZstdDecompressor(), 0
    while at < len(data):
        start = bytes(data[at : at + 4])
        if _SKIPPABLE.fullmatch(start):
            size = int.from_bytes(data[at + 4 : at + 8], "little")
            if at == 0 and start == _DICTIONARY_FRAME:
                shared = bytes(data[8 : 8 + size])
                # The dictionary may itself be compressed.
                shared = zstandard.ZstdDecompressor().decompressobj().decompress(shared) if shared[:4] == _FRAME else shared
                decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(shared))
            at += 8 + size
            if at > len(data):
                yield None, "cut short"
            continue
        frame, parts, begin = decompressor.decompressobj(), [], at
        try:
            while not frame.eof and at < len(data):
                parts.append(frame.decompress(data[at : at + _READ]))
                at = min(len(data), at + _READ) - len(frame.unused_data)
            yield (b"".join(parts), None) if frame.eof else (None, "cut short")
        except zstandard.ZstdError:
            yield None, "not a Zstandard frame"
            # Go on at the next place that looks like a frame.
            at = begin + 1
            while at < len(data):
                found = bytes(data[at : at + _READ + 3]).find(_FRAME)
                at = min(len(data), at + (_READ if found < 0 else found))
                if found >= 0:
                    break


def _headers(text: bytes) -> dict[str, str]:
    """Header lines by lower-cased name; lines that begin with white space continue the one before."""
    lines = re.sub(r"\r\n[ \t]+", " ", text.decode("utf-8", "replace")).split("\r\n")
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def _number(text: str | None) -> int | None:
    return int(text) if text and re.fullmatch("[0-9]{1,18}", text) else None


def parse_record(data: bytes) -> dict:
    """The fields of one record; ``problem`` says what is wrong with it, if anything."""
    head, blank, rest = data.partition(b"\r\n\r\n")
    version, _, lines = head.partition(b"\r\n")
    if not blank or not version.startswith(b"WARC/1."):
        return {"problem": "no WARC header"}
    headers = _headers(lines)
    uri = {name: (headers.get(name) or "").strip("<>") or None for name in ("warc-record-id", "warc-target-uri", "warc-refers-to")}
    record = {
        "record_id": uri["warc-record-id"],
        "record_type": headers.get("warc-type"),
        "target_uri": uri["warc-target-uri"],
        "refers_to": uri["warc-refers-to"],
    }
    missing = [name for name in ("warc-type", "warc-record-id", "warc-date", "content-length") if not headers.get(name)]
    if missing:
        return record | {"problem": f"no {missing[0]}"}
    length = _number(headers["content-length"])
    if length is None or len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        return record | {"problem": "wrong content-length"}
    payload, stated = rest[:length], length
    if headers.get("content-type", "").startswith("application/http"):
        http, blank, payload = payload.partition(b"\r\n\r\n")
        stated = _number(_headers(http).get("content-length"))
    found = headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
    record |= {"payload_bytes": stated, "payload_digest": found}
    if record["record_type"] == "revisit":
        return record | {"problem": None if record["refers_to"] or found else "revisits nothing"}
    record |= {"payload": payload, "payload_bytes": len(payload)}
    if stated is not None and stated != len(payload):
        return record | {"problem": "wrong length of the page"}
    if found and len(found) == 32 and digest(payload) != found:
        return record | {"problem": "wrong digest"}
    return record | {"payload_digest": found or digest(payload), "problem": None}


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row for each record of the archives under ``path``, with the columns `RECORD`.

    ``problem`` is NULL for sound records.  Damaged ones keep what could be read, and the reader
    goes on behind them.  A revisit has no ``payload``; its bytes and digest are those of the page
    it refers to.  Without ``payloads`` that column is NULL throughout.
    """

    def parsed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"]):
                for data, problem in _frames(memoryview(content.as_buffer())):
                    record = {"archive": name.as_py()} | ({"problem": problem} if data is None else parse_record(data))
                    yield pa.RecordBatch.from_pylist([record if payloads else record | {"payload": None}], _ARROW_RECORD)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(parsed, RECORD)
