import base64
import hashlib
import os

import pytest
import zstandard

from rankfit.llm import web_archive as wa

SCHEMA = "record_id string, order long, url string, html string"
TEXTS = ["<p>one</p>", "<p>two é</p>", "<p>one</p>", "", None, "x" * 3_000_000, "\r\n\r\nWARC/1.1\r\n\r\n", "(µ/ý"]


def pages(spark, texts, urls=None):
    rows = [(f"urn:page:{i}", i, urls[i] if urls else f"http://host/{i}", t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def by_id(frame):
    return {int(r["record_id"].rsplit(":", 1)[1]): r for r in frame.collect()}


def test_pages_come_back_unchanged(spark, scratch):
    wa.write_archives(pages(spark, TEXTS), f"{scratch}/a")
    found = by_id(wa.read_archives(spark, f"{scratch}/a"))
    assert sorted(found) == list(range(len(TEXTS)))
    latest = {t or "": i for i, t in enumerate(TEXTS)}
    for i, text in enumerate(TEXTS):
        raw, row = (text or "").encode(), found[i]
        assert row["problem"] is None and row["target_uri"] == f"http://host/{i}"
        assert row["payload_bytes"] == len(raw)
        assert row["payload_digest"] == base64.b32encode(hashlib.sha1(raw).digest()).decode()
        if latest[text or ""] == i:
            assert (row["record_type"], row["refers_to"], row["payload"]) == ("response", None, raw)
        else:
            assert (row["record_type"], row["refers_to"], row["payload"]) == ("revisit", f"urn:page:{latest[text or '']}", None)


def test_small_pages_are_never_revisits(spark, scratch):
    wa.write_archives(pages(spark, ["ab", "ab", "abc", "abc"]), f"{scratch}/a", least_revisit=3)
    found = by_id(wa.read_archives(spark, f"{scratch}/a", payloads=False))
    assert [found[i]["record_type"] for i in range(4)] == ["response", "response", "revisit", "response"]
    assert all(r["payload"] is None for r in found.values())


def test_archives_share_a_dictionary_that_any_reader_can_use(spark, scratch):
    texts = [f"<html><head><title>Page {i}</title></head><body><p>Text {i * i} of the same site</p></body></html>" for i in range(400)]
    wa.write_archives(pages(spark, texts), f"{scratch}/a", archive_bytes=10_000)
    files = [open(f"{scratch}/a/{name}", "rb").read() for name in os.listdir(f"{scratch}/a") if name.startswith("part")]
    assert len(files) > 1
    for data in files:
        assert data[:4] == b"\x5d\x2a\x4d\x18"
        size = int.from_bytes(data[4:8], "little")
        shared = zstandard.ZstdCompressionDict(data[8 : 8 + size])
        with zstandard.ZstdDecompressor(dict_data=shared).stream_reader(data[8 + size :], read_across_frames=True) as reader:
            assert reader.read().startswith(b"WARC/1.1\r\n")
    assert {r["payload"].decode() for r in wa.read_archives(spark, f"{scratch}/a").collect()} == set(texts)


def test_addresses_cannot_break_the_headers(spark, scratch):
    wa.write_archives(pages(spark, ["a", "b"], ["http://h/\r\nWARC-Type: x y", None]), f"{scratch}/a")
    found = by_id(wa.read_archives(spark, f"{scratch}/a"))
    assert found[0]["target_uri"] == "http://h/%0D%0AWARC-Type:%20x%20y"
    assert found[1]["target_uri"] == "urn:page:1"


def test_an_empty_table_gives_no_records(spark, scratch):
    wa.write_archives(pages(spark, []), f"{scratch}/a")
    assert wa.read_archives(spark, f"{scratch}/a").isEmpty()


def record(body=b"text", **changes):
    """A record made up for these tests, with some headers changed or left out."""
    headers = {"WARC-Type": "resource", "WARC-Record-ID": "<urn:x:1>", "WARC-Date": "2031-01-01T00:00:00Z", "Content-Length": len(body)}
    headers |= {name.replace("_", "-"): value for name, value in changes.items()}
    lines = "".join(f"{n}: {v}\r\n" for n, v in headers.items() if v is not None)
    return f"WARC/1.0\r\n{lines}\r\n".encode() + body + b"\r\n\r\n"


@pytest.mark.parametrize(
    "data, problem",
    [
        (record(), None),
        (record(WARC_Payload_Digest=f"sha1:{wa.digest(b'text')}"), None),
        (record(WARC_Payload_Digest=f"sha1:{wa.digest(b'test')}"), "wrong digest"),
        (record(Content_Length=3), "wrong content-length"),
        (record(Content_Length="four"), "wrong content-length"),
        (record(WARC_Date=None), "no warc-date"),
        (record(WARC_Type="revisit"), "revisits nothing"),
        (record(b"HTTP/1.1 200 OK\r\nContent-Length: 9\r\n\r\ntext", Content_Type="application/http"), "wrong length of the page"),
        (b"plain text", "no WARC header"),
        (b"", "no WARC header"),
    ],
)
def test_headers_and_lengths_are_checked(data, problem):
    assert wa.parse_record(data)["problem"] == problem


def test_the_reader_goes_on_behind_damaged_frames(spark, scratch):
    frames = [zstandard.compress(record(b"%d" % i * 5000, WARC_Record_ID=f"<urn:x:{i}>")) for i in range(4)]
    broken = frames[1][:4] + b"\xff" * 12 + frames[1][16:]
    with open(f"{scratch}/x.warc.zst", "wb") as out:
        # A compressed dictionary frame is absent here, so the first frame is a record.
        out.write(frames[0] + broken + frames[2] + b"\x50\x2a\x4d\x18\x02\0\0\0ab" + frames[3][:-3])
    rows = wa.read_archives(spark, f"{scratch}/x.warc.zst").collect()
    assert [r["record_id"] for r in rows if r["problem"] is None] == ["urn:x:0", "urn:x:2"]
    assert [r["problem"] for r in rows if r["problem"]] == ["not a Zstandard frame", "cut short"]


def test_the_dictionary_may_be_compressed(spark, scratch):
    texts = [b"the same words in every text, number %d" % i for i in range(500)]
    shared = zstandard.train_dictionary(1000, texts)
    packed = zstandard.compress(shared.as_bytes())
    with open(f"{scratch}/x.warc.zst", "wb") as out:
        out.write(b"\x5d\x2a\x4d\x18" + len(packed).to_bytes(4, "little") + packed)
        out.write(zstandard.ZstdCompressor(dict_data=shared).compress(record(texts[0])))
    assert [bytes(r["payload"]) for r in wa.read_archives(spark, f"{scratch}/x.warc.zst").collect()] == [texts[0]]
