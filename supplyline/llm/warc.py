"""Web pages written to WARC archives and read back.

The same pages give the same files, byte for byte, however Spark has partitioned them: pages are sorted by id and cut
into ranges of about equal size, each range is written by one task into gzip files, and a new file begins once the
compressed size is reached. Of pages with the same payload one holds it and the others refer to it.

Files are written under temporary names. Only when all are complete do they get their own, and only then does the
manifest list them. Readers go by the manifest, so a lost executor or a stopped job never shows them half an archive.
"""

from __future__ import annotations

import base64
import functools
import gzip
import hashlib
import os
import re
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyline.operators.ranking import running_total

# Shorter payloads are repeated, as a reference would take about as much room.
MIN_SHARED_BYTES = 1000
# Payload bytes of a range, and the most ranges there are: larger archives have larger ranges.
RANGE_BYTES = 64 << 20
MAX_RANGES = 10_000
# Compressed bytes after which a new file begins.
FILE_BYTES = 256 << 20
# Payload bytes handed back to Spark at a time.
BATCH_BYTES = 16 << 20

DATE = "1970-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
WRITTEN = "file string, temporary string, records long, bytes long, first_page_id long, last_page_id long"
RECORD = ("page_id long, url string, record_type string, refers_to long, payload binary, payload_bytes long, payload_digest string, file string")


def _record_id(page_id: int) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}').urn}>"


def _record(fields: list[tuple[str, str]], block: bytes) -> bytes:
    """One record as a gzip member of its own, so that archives can be read from any record on."""
    head = "".join(f"{name}: {value}\r\n" for name, value in [*fields, ("Content-Length", str(len(block)))])
    return gzip.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def _page_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    answer = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = answer + payload if refers_to is None else answer
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", _record_id(page_id)), ("WARC-Date", date),
              ("Content-Type", "application/http; msgtype=response"), ("WARC-Payload-Digest", f"sha1:{digest}"),
              ("WARC-Block-Digest", f"sha1:{base64.b32encode(hashlib.sha1(block).digest()).decode()}"), ("Page-ID", str(page_id))]
    if url is not None:
        # White space and control characters would end the header early.
        fields.append(("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url)))
    if refers_to is not None:
        fields += [("WARC-Profile", PROFILE), ("WARC-Refers-To", _record_id(refers_to)), ("Refers-To-Page-ID", str(refers_to))]
    return _record(fields, block)


class _Roll:
    """The files of one range. ``done`` gathers the manifest's rows."""

    def __init__(self, folder: str, number: int, file_bytes: int, date: str):
        self.store, self.folder = fs.FileSystem.from_uri(folder)
        self.number, self.file_bytes, self.date, self.files, self.out, self.done = number, file_bytes, date, 0, None, []

    def add(self, page_id: int, record: bytes) -> None:
        if self.out and self.size >= self.file_bytes:
            self.close()
        if not self.out:
            self.name = f"pages-{self.number:05d}-{self.files:05d}.warc.gz"
            self.temporary = f"_temporary/{uuid.uuid4().hex}-{self.name}"
            self.store.create_dir(f"{self.folder}/_temporary")
            self.out = self.store.open_output_stream(f"{self.folder}/{self.temporary}", compression=None)
            self.size, self.records, self.first = 0, 0, page_id
            self.files += 1
            self._write(_record([("WARC-Type", "warcinfo"), ("WARC-Record-ID", f"<{uuid.uuid5(uuid.NAMESPACE_URL, self.name).urn}>"), ("WARC-Date", self.date),
                                 ("WARC-Filename", self.name), ("Content-Type", "application/warc-fields")], b"format: WARC File Format 1.1\r\n"))
        self._write(record)
        self.records, self.last = self.records + 1, page_id

    def _write(self, data: bytes) -> None:
        self.out.write(data)
        self.size += len(data)

    def close(self) -> None:
        if self.out:
            self.out.close()
            self.done.append((self.name, self.temporary, self.records, self.size, self.first, self.last))
            self.out = None


def _table(rows: list[tuple], shape: str) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    names, types = zip(*(field.split() for field in shape.split(", ")))
    columns = list(zip(*rows)) or [[] for _ in names]
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, t in zip(columns, types)], names=list(names))


def _write(batches: Iterator[pa.RecordBatch], folder: str, file_bytes: int, date: str) -> Iterator[pa.RecordBatch]:
    """Write sorted rows; a row with ``refers_to`` precedes its page and says that its payload is held elsewhere."""
    roll, page, known = None, None, {}
    for batch in batches:
        for number, page_id, refers_to, digest, url, html in zip(*(batch[i].to_pylist() if i < 5 else batch[i] for i in range(6))):
            if roll is None or roll.number != number:
                if roll:
                    roll.close()
                    yield _table(roll.done, WRITTEN)
                roll = _Roll(folder, number, file_bytes, date)
            if page != page_id:
                page, known = page_id, {}
            if refers_to is not None:
                known[digest] = refers_to
            else:
                roll.add(page_id, _page_record(page_id, url, (html.as_py() or "").encode(), known.get(digest), date))
    if roll:
        roll.close()
        yield _table(roll.done, WRITTEN)


def _rename(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """Give files their own names. One that a lost task has renamed already is left as it is."""
    store, place = fs.FileSystem.from_uri(folder)
    for batch in batches:
        for row in batch.to_pylist():
            if store.get_file_info(f"{place}/{row['temporary']}").type != fs.FileType.NotFound:
                store.move(f"{place}/{row['temporary']}", f"{place}/{row['file']}")
        yield batch


def _range_starts(sizes: DataFrame, range_bytes: int) -> np.ndarray:
    """The first page id of every range but the first: at most ``MAX_RANGES`` numbers, whatever the archive's size."""
    total = sizes.agg(F.sum("bytes")).first()[0] or 0
    room = max(range_bytes, -(-total // MAX_RANGES))
    placed = running_total(sizes, [F.col("page_id").asc()], "bytes")
    starts = placed.groupBy(F.floor((F.col("_running") - F.col("bytes")) / room).alias("range")).agg(F.min("page_id").alias("start"))
    return np.array(sorted(row.start for row in starts.collect())[1:], np.int64)


def write_archives(pages: DataFrame, folder: str, range_bytes: int = RANGE_BYTES, file_bytes: int = FILE_BYTES, date: str = DATE) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as WARC files to a new folder that all machines share; returns its
    manifest, a row per file.

    A null ``html`` is an empty payload, a null ``url`` leaves out the target. Of pages with the same payload of at least
    ``MIN_SHARED_BYTES`` bytes, the one with the largest id is written as a response and the others as revisits of it. Rows
    without an id are left out; repeated rows are all written. An empty table gives a manifest without rows. ``date`` is
    the date of every record.
    """
    spark = pages.sparkSession
    pages = pages.where("page_id is not null").select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    payload = F.coalesce("html", F.lit(""))
    known = pages.select("page_id", F.octet_length(payload).cast("long").alias("bytes"), F.sha1(payload.cast("binary")).alias("digest"))
    starts = _range_starts(known.groupBy("page_id").agg(F.sum("bytes").alias("bytes")), range_bytes)

    @F.pandas_udf("int")
    def range_of(page_id: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(starts, page_id.to_numpy(), "right"), dtype="int32")

    shared = known.where(F.col("bytes") >= MIN_SHARED_BYTES)
    holders = shared.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    revisits = shared.join(holders, "digest").where("page_id < refers_to").select("page_id", "refers_to", "digest").distinct()
    # What a page refers to travels with the pages, so their payloads are shuffled once and joined to nothing.
    nothing = F.lit(None)
    rows = revisits.select("page_id", "refers_to", "digest", nothing.cast("string").alias("url"), nothing.cast("string").alias("html")).unionByName(
        pages.select("page_id", nothing.cast("long").alias("refers_to"), F.sha1(payload.cast("binary")).alias("digest"), "url", "html"))
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), len(starts) + 1)
    written = (rows.select(range_of("page_id").alias("range"), "*").repartition(tasks, "range")
               .sortWithinPartitions("range", "page_id", F.col("refers_to").desc_nulls_last(), "digest", "url")
               .mapInArrow(functools.partial(_write, folder=folder, file_bytes=file_bytes, date=date), WRITTEN))
    written.write.parquet(os.path.join(folder, "_written"))
    renamed = spark.read.parquet(os.path.join(folder, "_written")).mapInArrow(functools.partial(_rename, folder=folder), WRITTEN)
    renamed.drop("temporary").write.parquet(os.path.join(folder, "manifest"))
    return spark.read.parquet(os.path.join(folder, "manifest"))


def _fields(archive: BinaryIO) -> dict[str, str]:
    """The header lines up to the next empty one."""
    fields = {}
    while line := archive.readline().rstrip(b"\r\n"):
        name, _, value = line.decode().partition(":")
        fields[name.lower()] = value.strip()
    return fields


def _records(archive: BinaryIO, file: str, payloads: bool) -> Iterator[tuple]:
    while archive.readline():
        fields = _fields(archive)
        end = int(fields["content-length"])
        if fields["warc-type"] == "warcinfo":
            archive.read(end + 4)
            continue
        start = archive.tell()
        archive.readline()
        answer = _fields(archive)
        payload = archive.read(end - (archive.tell() - start))
        archive.read(4)
        digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:"))
        held = fields["warc-type"] == "response"
        if held and hashlib.sha1(payload).digest() != digest:
            raise ValueError(f"{file}: the payload of page {fields['page-id']} does not match its digest")
        refers_to = fields.get("refers-to-page-id")
        yield (int(fields["page-id"]), fields.get("warc-target-uri"), fields["warc-type"], refers_to and int(refers_to),
               payload if held and payloads else None, int(answer["content-length"]), digest.hex(), file)


def _read(batches: Iterator[pa.RecordBatch], folder: str, payloads: bool) -> Iterator[pa.RecordBatch]:
    store, place = fs.FileSystem.from_uri(folder)
    for batch in batches:
        for file in batch["file"].to_pylist():
            held, size = [], 0
            with store.open_input_file(f"{place}/{file}") as raw, gzip.GzipFile(fileobj=raw) as archive:
                for record in _records(archive, file, payloads):
                    held.append(record)
                    size += 200 + len(record[4] or b"")
                    if size >= BATCH_BYTES:
                        yield _table(held, RECORD)
                        held, size = [], 0
            yield _table(held, RECORD)


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """The page records of the files in the folder's manifest, one task per file.

    ``payload`` is null for revisits, whose payload is that of page ``refers_to``, and for all if ``payloads`` is false.
    ``payload_bytes`` and ``payload_digest`` (SHA-1 in hex) are those of the full payload. Raises if a payload is damaged.
    """
    manifest = spark.read.parquet(os.path.join(folder, "manifest"))
    tasks = max(1, manifest.count())
    return manifest.select("file").repartition(tasks, "file").mapInArrow(functools.partial(_read, folder=folder, payloads=payloads), RECORD)
