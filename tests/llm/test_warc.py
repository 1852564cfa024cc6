"""Archives written and read back; the pages are made up for the tests."""

import gzip
import hashlib
from pathlib import Path

from pyspark.sql import functions as F

from ledgerline.llm.warc import read_archives, write_archives

SCHEMA = "page_id long, url string, html string, shard string"
LONG = "<p>same page ü</p>" * 20


def pages():
    rows = [(i, f"http://a.org/{i}?q=a b\r\nX: 1", LONG if i % 3 == 0 else f"page {i} " * (i % 40)) for i in range(200)]
    rows += [(500, None, None), (501, "", ""), (502, "u", "short"), (503, "u", "short"), (7, "again", LONG), (None, "x", LONG)]
    return [(*r, "extra") for r in rows]


def expected(rows):
    first = {}
    for page_id, _, html, _ in rows:
        if page_id is not None:
            first[html] = min(first.get(html, page_id), page_id)
    out = []
    for page_id, _, html, _ in rows:
        payload = (html or "").encode()
        shared = len(payload) >= 100 and page_id is not None and first[html] != page_id
        out.append((page_id, len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if shared else "response", first[html] if shared else None))
    return sorted(out, key=str)


def test_round_trip_and_equal_reruns(spark, tmp_path):
    frame = spark.createDataFrame(pages(), SCHEMA)
    manifests = []
    for run, parts in (("one", 3), ("two", 7)):
        folder = str(tmp_path / run)
        manifest = write_archives(frame.repartition(parts), folder, shard_bytes=8_000, file_bytes=700)
        manifests.append(sorted(map(tuple, manifest.collect())))
        records = read_archives(spark, folder)
        got = records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()
        assert sorted(map(tuple, got), key=str) == expected(pages())
        texts = {r.page_id: r.payload.decode() for r in records.filter("record_type = 'response' and page_id < 500").collect()}
        assert all(texts[i] == html for i, _, html, _ in pages()[1:200] if i in texts) and len(texts) > 100
    assert manifests[0] == manifests[1] and len({m[1] for m in manifests[0]}) > 3 and len(manifests[0]) > 20
    names = {p.name for p in (tmp_path / "one").iterdir()}
    assert names == {m[0] for m in manifests[0]} | {"manifest"}
    first = gzip.decompress((Path(tmp_path) / "one" / manifests[0][0][0]).read_bytes())
    assert first.startswith(b"WARC/1.1\r\n") and first.endswith(b"\r\n\r\n")


def test_empty_table(spark, tmp_path):
    frame = spark.createDataFrame(pages(), SCHEMA).filter(F.lit(False))
    assert write_archives(frame, str(tmp_path / "none")).count() == 0
    assert read_archives(spark, str(tmp_path / "none")).count() == 0
