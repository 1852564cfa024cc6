"""WARC archives: a deterministic sharded writer that stores equal payloads once, and a reader."""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.tables import even_cuts, stored, utf8, with_range

#: A shard is a run of pages in id order with so many payload bytes; it is written by one task.
SHARD_BYTES = 128 << 20
#: A file is closed once it holds so many compressed bytes; its last record may pass this.
FILE_BYTES = 32 << 20
#: Payloads below this size are stored each time.
MIN_SHARED_BYTES = 100
#: Capture date of pages that come without one; a fixed value keeps reruns equal byte for byte.
DATE = "1970-01-01T00:00:00Z"

_URN = "urn:page:"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ROWS_IN_RANGE = 10_000
_BATCH_BYTES = 16 << 20
MANIFEST_TYPE = "file string, shard long, records long, bytes long, sha256 string"
RECORD_TYPE = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
               "payload binary")


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One record with newly made headers and digests; a revisit holds the HTTP headers only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    headers = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{_URN}{'' if page_id is None else page_id}>", f"WARC-Date: {DATE}",
        *([f"WARC-Target-URI: {quote(url, safe=''.join(map(chr, range(33, 127))))}"] if url else []),
        f"WARC-Payload-Digest: sha256:{digest}", f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}",
        *([f"WARC-Refers-To: <{_URN}{refers_to}>", f"WARC-Profile: {_REVISIT_PROFILE}"] if refers_to is not None else []),
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", "",
    ]
    return "\r\n".join(headers).encode() + block + b"\r\n\r\n"


class _RollingFile:
    """Archive files of one shard. A file is written under a temporary name and takes its own name when complete."""

    def __init__(self, folder: str, shard: int, file_bytes: int):
        self.store, self.folder = fs.FileSystem.from_uri(folder)
        self.shard, self.file_bytes, self.number, self.sink = shard, file_bytes, 0, None

    def write(self, record: bytes) -> dict | None:
        """Append a record as a gzip member; returns the file's manifest row if that filled it."""
        if self.sink is None:
            self.temporary = f"{self.folder}/_temporary-{uuid.uuid4().hex}"
            self.sink, self.records, self.size, self.digest = self.store.open_output_stream(self.temporary), 0, 0, hashlib.sha256()
        member = zlib.compressobj(wbits=31)
        data = member.compress(record) + member.flush()
        self.sink.write(data)
        self.digest.update(data)
        self.records, self.size = self.records + 1, self.size + len(data)
        return self.close() if self.size >= self.file_bytes else None

    def close(self) -> dict | None:
        if self.sink is None:
            return None
        self.sink.close()
        name = f"pages-{self.shard:08d}-{self.number:05d}.warc.gz"
        self.store.move(self.temporary, f"{self.folder}/{name}")
        self.sink, self.number = None, self.number + 1
        return {"file": name, "shard": self.shard, "records": self.records, "bytes": self.size, "sha256": self.digest.hexdigest()}


def _shard_starts(sizes: DataFrame, shard_bytes: int) -> list[float]:
    """First id of each shard but the first: where the running total of payload bytes in id order passes a multiple."""
    ranged = with_range(sizes, "id", even_cuts(sizes, "id", _ROWS_IN_RANGE))
    totals = ranged.groupBy("range").agg(F.sum("size").alias("total"))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("range", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))
    in_range = Window.partitionBy("range").orderBy("id", "size").rowsBetween(Window.unboundedPreceding, -1)
    running = ranged.withColumn("running", F.coalesce(F.sum("size").over(in_range), F.lit(0))).join(totals, "range")
    shards = running.groupBy(F.floor((F.col("before") + F.col("running")) / shard_bytes).alias("shard")).agg(F.min("id").alias("start"))
    return [float(row["start"]) for row in shards.filter("shard > 0 and start is not null").collect()]


def write_archives(pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url", payload_column: str = "html",
                   shard_bytes: int = SHARD_BYTES, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write a record for each row of ``pages`` to gzip archives in ``folder`` and return the manifest of complete files.

    ``folder`` is a new folder that all executors share, by a path or URI that pyarrow opens. Pages are sorted by id
    (long) and cut into shards by payload size, and shards into files by compressed size, so reruns write equal files. Of equal
    payloads of at least ``MIN_SHARED_BYTES`` the one with the smallest id is stored and the others revisit it. NULL
    payloads are stored as empty ones, NULL ids and URLs are left out of the headers, repeated rows are written each
    time, and an empty table gives an empty manifest.

    A task writes each file under a temporary name and renames it when complete, so a repeated or lost task never
    leaves half a file under a final name. The manifest (``folder``/manifest, Parquet) is written last; files that it
    does not list do not count. Payloads are shuffled once: rows that name a revisit are sorted in just before the page.
    """
    rows = pages.select(F.col(id_column).cast("long").alias("id"), F.col(url_column).alias("url"), utf8(payload_column).alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    sizes = stored(rows.select("id", "digest", F.octet_length("payload").cast("long").alias("size")), "warc")
    shared = (sizes.filter((F.col("size") >= MIN_SHARED_BYTES) & F.col("id").isNotNull())
              .groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).filter("n > 1"))
    revisits = sizes.join(shared, "digest").filter("id > first").select("id", "digest", F.col("first").alias("refers_to")).distinct()

    everything = rows.withColumn("refers_to", F.lit(None).cast("long")).unionByName(revisits, allowMissingColumns=True)
    starts = _shard_starts(sizes, shard_bytes)
    sharded = with_range(everything, "id", starts, "shard").withColumn("shard", F.col("shard").cast("long"))
    fs.FileSystem.from_uri(folder)[0].create_dir(fs.FileSystem.from_uri(folder)[1])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, revisit, done = None, None, []
        for batch in batches:
            for shard, page_id, url, payload, digest, refers_to in zip(*(batch.column(c) for c in columns)):
                if files is None or files.shard != shard.as_py():
                    done += [files.close()] if files else []
                    files = _RollingFile(folder, shard.as_py(), file_bytes)
                key = page_id.as_py(), digest.as_py()
                if refers_to.is_valid:
                    revisit = key, refers_to.as_py()
                    continue
                target = revisit[1] if revisit and revisit[0] == key else None
                done.append(files.write(_record(key[0], url.as_py(), payload.as_py(), key[1], target)))
        done += [files.close()] if files else []
        yield pa.RecordBatch.from_pylist([row for row in done if row], schema)

    columns = ["shard", "id", "url", "payload", "digest", "refers_to"]
    schema = pa.schema([("file", pa.string()), ("shard", pa.int64()), ("records", pa.int64()), ("bytes", pa.int64()), ("sha256", pa.string())])
    written = (sharded.select(*columns).repartition(4 * (len(starts) + 1), "shard")
               .sortWithinPartitions("shard", "id", "digest", F.col("refers_to").isNull(), "url").mapInArrow(write, MANIFEST_TYPE))
    written.write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.schema(MANIFEST_TYPE).parquet(f"{folder}/manifest")


def _headers(file: gzip.GzipFile) -> dict[str, str]:
    """Header fields up to the empty line, by lower-case name."""
    fields = {}
    while line := file.readline().strip():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.lower()] = value.strip()
    return fields


def _records(file: gzip.GzipFile) -> Iterator[dict]:
    """Page records of an archive; a payload that does not match its digest is an error."""
    number = lambda urn: int(text) if (text := urn.strip("<>").removeprefix(_URN)) else None
    while version := file.readline():
        if not version.strip():
            continue
        fields = _headers(file)
        left = int(fields["content-length"])
        http_start = file.tell()
        http = _headers(file)
        payload = file.read(left - (file.tell() - http_start))
        digest, revisit = fields["warc-payload-digest"].removeprefix("sha256:"), fields["warc-type"] == "revisit"
        if not revisit and hashlib.sha256(payload).hexdigest() != digest:
            raise ValueError(f"{fields['warc-record-id']}: payload does not match its digest")
        yield {"page_id": number(fields["warc-record-id"]), "url": fields.get("warc-target-uri"), "record_type": fields["warc-type"],
               "refers_to": number(fields["warc-refers-to"]) if revisit else None, "payload_bytes": int(http["content-length"]),
               "payload_digest": digest, "payload": None if revisit else payload}


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """Read the archives that the manifest in ``folder`` lists: one row for each record, in columns of ``RECORD_TYPE``.

    Size and digest are those of the full payload for revisits too; their ``payload`` is NULL, as are all payloads if
    ``with_payload`` is false. Each file is read as a stream, one record at a time, and payloads are checked.
    """
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        for name in (name for batch in batches for name in batch.column(0).to_pylist()):
            rows, size = [], 0
            with store.open_input_stream(f"{path}/{name}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as file:
                for row in _records(file):
                    rows.append(row if with_payload else row | {"payload": None})
                    size += 500 + len(rows[-1]["payload"] or b"")
                    if size >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.schema(MANIFEST_TYPE).parquet(f"{folder}/manifest").select("file")
    return files.repartition(max(1, files.count()), "file").mapInArrow(read, RECORD_TYPE)
