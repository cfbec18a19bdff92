import base64
import gzip
import hashlib
import io

import pytest

from tidings.llm.warc import arrow_uri, inflated, normalise_archives, read_archives, split_records, write_archives

DATE = "2026-01-01T00:00:00Z"


def test_round_trip(spark, tmp_path):
    pages = [(i, f"http://a.example/{i}", f"<p>page {i % 7} é</p>" * (i % 7)) for i in range(50)]
    pages += [(60, None, None), (61, "http://a b\r\n.example/", ""), (62, "u", "WARC/1.1\r\n\r\n" * 9), (62, "u", "x" * 3_000_000), (None, "n", "none")]
    frame = spark.createDataFrame([(*p, "odd") for p in pages], "page_id long, url string, html string, digest string").repartition(3)
    written = write_archives(frame, f"{tmp_path}/streams", DATE, min_bytes=1)
    normal = normalise_archives(written, f"{tmp_path}/archives")
    found = [tuple(r) for r in read_archives(normal).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()]
    newest = {}
    for i, _, html in pages:
        if html and i is not None:
            newest[html] = max(i, newest.get(html, i))
    expected = []
    for i, _, html in pages:
        data = (html or "").encode()
        other = newest.get(html) if newest.get(html) != i else None
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        expected.append((i, len(data), digest, "revisit" if other is not None else "response", other))
    assert sorted(found, key=str) == sorted(expected, key=str)
    payloads = {r.payload_digest: r.payload for r in read_archives(normal).filter("record_type = 'response'").collect()}
    assert all(base64.b32encode(hashlib.sha1(p).digest()).decode() == d for d, p in payloads.items())

    for row in normal.collect():  # each record is a gzip member that can be read alone, and together they are the stream
        data = open(row.archive, "rb").read()
        members = [line.split() for line in open(row["index"])]
        assert len(members) == row.records
        parts = [gzip.decompress(data[int(o) : int(o) + int(n)]) for o, n, *_ in members]
        assert b"".join(parts) == gzip.decompress(data) and all(p.startswith(b"WARC/1.1\r\n") for p in parts)


def test_no_pages_make_no_archives(spark, tmp_path):
    frame = spark.createDataFrame([], "page_id long, url string, html string")
    written = write_archives(frame, f"{tmp_path}/a", DATE)
    assert written.count() == 0
    assert read_archives(normalise_archives(written, f"{tmp_path}/b")).count() == 0


def test_cut_off_archive_is_an_error():
    record = b"WARC/1.1\r\nContent-Length: 10\r\n\r\n12345"
    with pytest.raises(ValueError, match="cut off"):
        list(split_records(inflated(io.BytesIO(gzip.compress(record)))))


@pytest.mark.parametrize(
    ("folder", "uri"),
    [
        ("/data/warc", "/data/warc"),
        ("file:///data/warc", "/data/warc"),
        ("file:/data/warc", "/data/warc"),
        ("hdfs://names:8020/warc", "hdfs://names:8020/warc"),
        ("s3a://pages/warc/a@b", "s3://pages/warc/a@b"),
        ("wasbs://pages@store.blob.core.windows.net/warc", "abfss://pages@store.dfs.core.windows.net/warc"),
        ("wasb://pages@store.blob.core.windows.net", "abfs://pages@store.dfs.core.windows.net"),
        ("abfss://pages@store.dfs.core.windows.net/warc", "abfss://pages@store.dfs.core.windows.net/warc"),
    ],
)
def test_folders_of_cluster_storage(folder, uri):
    assert arrow_uri(folder) == uri
