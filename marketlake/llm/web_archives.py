"""Web archives (WARC): writing pages to them, and reading even damaged ones.

``write_archives`` stores each page as a record in a gzip member of its own. A page whose
payload equals that of another becomes a short revisit record that refers to it.

``read_archives`` is a salvage reader. It checks each record as it goes: the
member's checksum, the version line, the headers, the stated length, the end
of the record and its digests. When a check fails, it looks for the next place where a
valid record starts, goes on from there and reports the bytes in between
as a gap with the reason. So a damaged record costs itself alone, and no lost byte goes unmentioned.

Archives are read and written through pyarrow's file systems, which reach local
and shared folders, HDFS, S3 and Google Cloud Storage.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.joins import splittable_join
from marketlake.session import run_folder

#: Smaller payloads are stored each time, as a reference would take as much room.
LEAST_SHARED = 100
#: Compressed size after which a task begins another file.
FILE_BYTES = 256 << 20

_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CHUNK, _STEP = 1 << 20, 1 << 16
_MEMBER = b"\x1f\x8b\x08"
_VERSION = re.compile(rb"WARC/\d+\.\d+\r?\n")
_MOST_HEADER = 1 << 20


def _storage(location: str) -> tuple[pa.fs.FileSystem, str]:
    location = re.sub(r"^s3[an]://", "s3://", location)
    if "://" not in location and not location.startswith("file:"):
        return pa.fs.LocalFileSystem(), location
    return pa.fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", location))


def record_bytes(page_id: int | None, url: str | None, payload: bytes, size: int, digest: str, date: str,
                 refers_to: int | None = None) -> bytes:
    """One uncompressed record; a revisit, without the payload, if ``refers_to`` is given.

    Characters that would end a header line are percent-encoded in the address.
    """
    def name(page):
        return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, f'page {page} {digest}')}>"

    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {size}\r\n\r\n").encode()
    block = http + (payload if refers_to is None else b"")
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": name(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url) if url else None,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "WARC-Profile": None if refers_to is None else _REVISIT,
        "WARC-Refers-To": None if refers_to is None else name(refers_to),
        "Page-ID": page_id,
        "Refers-To-Page-ID": refers_to,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", payload: str = "html",
                   date: str | None = None) -> DataFrame:
    """Writes one record per row into new ``.warc.gz`` files in ``folder``; returns ``file`` and ``records``.

    Of rows with equal payloads of at least ``LEAST_SHARED`` bytes, the one with the least key
    holds the payload and the others refer to it. A missing payload counts as empty. Rows
    without a key always hold their payload; rows that repeat a key are one page, so
    equal payloads under the least key are all stored. ``date`` is
    the capture time of all records, now if not given.

    Each attempt of a task writes files with names of its own, and only files of
    attempts that succeeded are returned. Read these files, not the whole folder.
    """
    spark = pages.sparkSession
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    body = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(key).cast("bigint").alias("page"), F.col(url).alias("url"), body.alias("payload"))
    rows = (rows.withColumn("digest", F.sha2("payload", 256))
            .withColumn("size", F.length("payload").cast("bigint")))

    known = rows.where(f"size >= {LEAST_SHARED} AND page IS NOT NULL").select("page", "digest")
    shared = known.groupBy("digest").agg(F.min("page").alias("first"), F.max("page").alias("last"))
    repeats = (splittable_join(known, shared.where("first < last"), ["digest"]).where("page > first")
               .select("page", F.col("digest").alias("same"), "first").distinct())
    # Stored first: Spark then knows its size and needn't move the payloads when it is small.
    repeats_at = run_folder(spark, "repeated-pages")
    repeats.write.parquet(repeats_at)
    repeats = spark.read.schema(repeats.schema).parquet(repeats_at).withColumnRenamed("page", "again")
    rows = (rows.join(repeats, (F.col("page") == F.col("again")) & (F.col("digest") == F.col("same")), "left")
            .withColumn("payload", F.when(F.col("first").isNull(), F.col("payload")))
            .select("page", "url", "payload", "size", "digest", "first"))

    def store(batches):
        system, base = _storage(folder)
        system.create_dir(base, recursive=True)
        out, name, records, written = None, None, 0, 0

        def finished():
            out.close()
            return pa.RecordBatch.from_pydict({"file": [f"{folder}/{name}"], "records": [records]})

        for batch in batches:
            for at in range(len(batch)):
                page, address, content, size, digest, first = (c[at].as_py() for c in batch.columns)
                if out is None:
                    name, records, written = f"pages-{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = system.open_output_stream(f"{base}/{name}", compression=None)
                packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                member = packer.compress(record_bytes(page, address, content or b"", size, digest, date, first))
                member += packer.flush()
                out.write(member)
                records, written = records + 1, written + len(member)
                if written >= FILE_BYTES:
                    yield finished()
                    out = None
        if out is not None:
            yield finished()

    manifest = run_folder(spark, "archive-files")
    rows.mapInArrow(store, "file string, records bigint").write.parquet(manifest)
    return spark.read.schema("file string, records bigint").parquet(manifest)


class Damaged(ValueError):
    """A record that fails one of the checks; the text says which."""


class Incomplete(EOFError):
    """More bytes are needed to judge a record: ``length`` in all, if that is known."""

    def __init__(self, reason: str, length: int = 0):
        super().__init__(reason)
        self.length = length


def _digest_fits(stated: str, content: bytes) -> bool:
    """Whether a digest header holds for the content; unknown algorithms pass."""
    name, _, value = stated.partition(":")
    name = name.lower().replace("-", "")
    if name not in ("md5", "sha1", "sha256", "sha512"):
        return True
    found = hashlib.new(name, content)
    return value.lower() == found.hexdigest() or value.rstrip("=") == base64.b32encode(found.digest()).decode().rstrip("=")


def _http_body(headers: dict[str, str], block: bytes) -> bytes:
    """What a record's block holds after the HTTP headers, or the whole block if it has none."""
    if "application/http" in headers.get("content-type", ""):
        return block.partition(b"\r\n\r\n")[2]
    return block


def parse_record(data: bytes, whole: bool = False) -> tuple[dict[str, str], bytes, int]:
    """Headers (lower-case names), block and length of the record at the start of ``data``.

    Raises ``Damaged`` if a check fails, and ``Incomplete`` if ``data`` ends within the record
    and isn't ``whole``.
    """
    def ends(reason, length=0):
        return Damaged(reason) if whole else Incomplete(reason, length)

    version = _VERSION.match(data)
    if not version:
        raise ends("no version line") if len(data) < 16 else Damaged("no version line")
    end = re.compile(rb"\r?\n\r?\n").search(data, version.end() - 2)
    if not end:
        raise ends("headers without an end") if len(data) < _MOST_HEADER else Damaged("headers without an end")
    headers: dict[str, str] = {}
    last = None
    for line in data[version.end():end.start()].decode("utf-8", "replace").splitlines():
        if line[:1] in " \t" and last:
            headers[last] += " " + line.strip()
            continue
        last, colon, value = line.partition(":")
        last = last.strip().lower()
        if not colon:
            raise Damaged("a header line without a colon")
        headers[last] = value.strip()
    length = headers.get("content-length", "")
    if not re.fullmatch(r"\d{1,15}", length):
        raise Damaged("no valid content length")
    start, upto = end.end(), end.end() + int(length)
    if len(data) < upto + 4:
        raise ends("shorter than its stated length", upto + 4)
    if data[upto:upto + 4] != b"\r\n\r\n":
        raise Damaged("no record end after its stated length")
    block = data[start:upto]
    if not _digest_fits(headers.get("warc-block-digest", ""), block):
        raise Damaged("block digest differs")
    if headers.get("warc-type") != "revisit" and not _digest_fits(
            headers.get("warc-payload-digest", ""), _http_body(headers, block)):
        raise Damaged("payload digest differs")
    return headers, block, upto + 4


class _Archive:
    """A file read in chunks, of which only the bytes since ``start`` are held."""

    def __init__(self, file):
        self.file, self.size, self.start, self.held = file, file.size(), 0, b""
        self.ahead, self.ahead_at = b"", 0

    def more(self) -> bool:
        """Doubles what is held; False at the end of the file."""
        at = self.start + len(self.held)
        if not self.ahead_at <= at < self.ahead_at + len(self.ahead):
            self.ahead, self.ahead_at = self.peek(len(self.held), _CHUNK), at
        within = at - self.ahead_at
        found = self.ahead[within:within + max(_STEP, len(self.held))]
        self.held += found
        return bool(found)

    def peek(self, offset: int, count: int) -> bytes:
        """Up to ``count`` bytes from an offset after ``start``, without holding them."""
        at = self.start + offset
        return self.file.read_at(min(count, self.size - at), at) if at < self.size else b""

    def skip(self, count: int) -> None:
        self.start, self.held = self.start + count, self.held[count:]


def _member(archive: _Archive) -> tuple[bytes, int]:
    """Content and compressed length of the gzip member at the archive's start."""
    unpack, out, at = zlib.decompressobj(31), [], 0
    judged = False
    while not unpack.eof:
        if at >= len(archive.held) and not archive.more():
            raise Damaged("the file ends within a compressed member")
        try:
            out.append(unpack.decompress(archive.held[at:at + _CHUNK]))
        except zlib.error as wrong:
            raise Damaged(f"compressed member: {wrong}") from None
        at = min(at + _CHUNK, len(archive.held))
        if not judged and sum(map(len, out)) >= 5:
            judged = b"".join(out).startswith(b"WARC/")
            if not judged:
                raise Damaged("a compressed member without a version line")
    return b"".join(out), at - len(unpack.unused_data)


def _next_records(archive: _Archive) -> tuple[list[tuple[dict[str, str], bytes]], int]:
    """The valid records at the archive's start (all those of a gzip member) and the bytes they take."""
    while len(archive.held) < 16 and archive.more():
        pass
    if archive.held.startswith(_MEMBER):
        content, length = _member(archive)
        found, at = [], 0
        while at < len(content):
            headers, block, taken = parse_record(content[at:] if at else content, whole=True)
            found.append((headers, block))
            at += taken
        return found, length
    while True:
        try:
            headers, block, length = parse_record(archive.held)
            return [(headers, block)], length
        except Incomplete as short:
            # A wrong length must not draw the rest of the file into memory.
            if short.length and archive.peek(short.length - 4, 4) != b"\r\n\r\n":
                raise Damaged("no record end after its stated length") from None
            if not archive.more():
                raise Damaged(str(short)) from None


def _to_candidate(archive: _Archive) -> None:
    """Moves past the archive's first byte to the next that may start a record, or to the end."""
    archive.skip(1)
    start = re.compile(rb"\x1f\x8b\x08|WARC/\d+\.\d+\r?\n")
    while True:
        found = start.search(archive.held)
        if found:
            return archive.skip(found.start())
        archive.skip(max(0, len(archive.held) - 15))
        if not archive.more():
            return archive.skip(len(archive.held))


def salvage(file) -> Iterator[tuple[int, int, dict[str, str] | None, bytes | None, str | None]]:
    """All valid records of an open archive, and the gaps between them.

    Yields start, end, headers, block and None for a record; start, end, None, None and the
    first failed check for a gap. Records of one gzip member share its bounds.
    Together, the ranges cover the whole file.
    """
    archive = _Archive(file)
    lost, reason = None, None
    while archive.start < archive.size:
        start = archive.start
        try:
            found, length = _next_records(archive)
        except Damaged as wrong:
            if lost is None:
                lost, reason = start, str(wrong)
            _to_candidate(archive)
            continue
        if lost is not None:
            yield lost, start, None, None, reason
            lost = None
        for headers, block in found:
            yield start, start + length, headers, block, None
        archive.skip(length)
    if lost is not None:
        yield lost, archive.size, None, None, reason


def read_archives(files: DataFrame, file: str = "file") -> DataFrame:
    """All records and gaps of the archives that ``files`` names, compressed or not.

    Returns ``file``, ``start``, ``end`` (byte range), ``headers`` (a map with lower-case names),
    ``payload`` (the block without its HTTP headers) and ``http_length`` (the body's length that those
    headers state), or for damaged ranges only ``gap``: the check that failed first. Each file is
    read by one task, a record at a time. A NULL name is ignored; an empty file has no rows.
    """
    def read(batches):
        for batch in batches:
            for location in batch.column(0).to_pylist():
                system, path = _storage(location)
                with system.open_input_file(path) as opened:
                    held, size = [], 0
                    for start, end, headers, block, gap in salvage(opened):
                        body = _http_body(headers, block) if headers else None
                        stated = re.search(rb"(?im)^content-length:\s*(\d{1,15})\s*$",
                                           block[:len(block) - len(body)]) if headers else None
                        held.append((location, start, end, headers and list(headers.items()), body,
                                     stated and int(stated[1]), gap))
                        size += len(body or b"") + 500
                        if size > _CHUNK:
                            yield packed(held)
                            held, size = [], 0
                    if held:
                        yield packed(held)

    types = [pa.string(), pa.int64(), pa.int64(), pa.map_(pa.string(), pa.string()), pa.binary(), pa.int64(), pa.string()]
    names = ["file", "start", "end", "headers", "payload", "http_length", "gap"]

    def packed(rows):
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    named = files.where(F.col(file).isNotNull()).select(file)
    # A stated number of partitions stays; otherwise short names would all land in one task.
    return (named.repartitionByRange(max(1, named.count()), file)
            .mapInArrow(read, "file string, start bigint, end bigint, headers map<string,string>, payload binary, "
                              "http_length bigint, gap string"))


def archived_pages(records: DataFrame) -> DataFrame:
    """The pages among records that ``write_archives`` wrote, with size and digest of their full payloads.

    A revisit's size and digest are those its record states; other ones are worked out from the payload.
    """
    header = lambda name: F.col("headers")[name]
    again = header("warc-type") == "revisit"
    return records.where("gap IS NULL").select(
        header("page-id").cast("bigint").alias("page_id"),
        F.when(again, F.col("http_length")).otherwise(F.length("payload")).cast("bigint").alias("payload_bytes"),
        F.when(again, F.substring_index(header("warc-payload-digest"), ":", -1))
        .otherwise(F.sha2("payload", 256)).alias("payload_digest"),
        header("warc-type").alias("record_type"),
        header("refers-to-page-id").cast("bigint").alias("refers_to"),
        header("warc-target-uri").alias("url"))
