"""Web archives (WARC 1.1, one gzip member a record): written from a table of pages, and read in splits.

Readers get byte ranges. A task looks for the bytes that begin a gzip member, decodes there, and takes the
place for a record only if a WARC header follows. From then on it goes from member to member. It owns the
records that begin in its range and reads the last of them to its end, so each record is read once however
the archive is cut.

Pages with equal payloads are stored once: the one with the smallest id as a response, the others as records
that revisit it.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.words import bound_batches
from sluice.session import RunFolder

MAGIC = b"\x1f\x8b\x08"
HEAD = 2048  # compressed bytes decoded to see whether a record begins
READ = 1 << 16
LOOK = 1 << 20
SPLIT = 32 << 20
ARCHIVE = 1 << 30  # bytes after which a task begins another archive
ID = "urn:page:"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FILES = "path string, size long, records long"
RECORDS = (
    "path string, offset long, record_id string, record_type string, target_uri string, date string, "
    "refers_to string, payload_digest string, payload_bytes long, payload binary"
)


def open_folder(uri: str) -> tuple[FileSystem, str]:
    """The file system and path of a URI as Spark writes it, such as ``file:/data`` or ``s3://bucket/key``."""
    scheme, colon, rest = uri.partition(":")
    if not colon or "/" in scheme:
        return FileSystem.from_uri("file://" + quote(uri))
    return FileSystem.from_uri(uri if rest.startswith("//") else f"{scheme}://{rest}")


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def member(fields: dict, block: bytes) -> bytes:
    """A record as one gzip member; fields without a value are left out."""
    lines = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    packer = zlib.compressobj(6, wbits=31)
    head = f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode()
    return packer.compress(head) + packer.compress(block) + packer.compress(b"\r\n\r\n") + packer.flush()


def record_of(page_id: str | None, url: str | None, date: str, digest: str, size: int, html: str | None, refers_to: str | None) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    name = lambda x: f"<{ID}{quote(x, safe='')}>"
    return member({
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": name(page_id or ""),
        "WARC-Target-URI": url and quote(url, safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": refers_to and name(refers_to),
        "WARC-Profile": refers_to and SAME_PAYLOAD,
        "Content-Type": "application/http;msgtype=response",
    }, http + (html or "").encode() if refers_to is None else http)


def with_originals(pages: DataFrame, least_bytes: int, run: RunFolder) -> DataFrame:
    """``pages(id, url, html)`` with ``digest``, ``size`` and, for a page to store as a revisit, ``refers_to``."""
    text = F.coalesce("html", F.lit(""))
    known = pages.select("*", F.sha1(text.cast("binary")).alias("digest"), F.xxhash64(text).alias("check"), F.octet_length(text).cast("long").alias("size"))
    same = known.filter(F.col("size") >= least_bytes).groupBy("digest", "check").agg(F.min("id").alias("original"), F.count("*").alias("copies"))
    same = run.keep(same.filter("copies > 1 and original is not null"))
    # At most a thousand payloads have over a thousandth of all pages each; these need no shuffle.
    common = same.filter(F.col("copies") * 1000 > pages.count()).select("digest", "check", F.col("original").alias("common"))
    first = known.join(F.broadcast(common), ["digest", "check"], "left")
    spread = F.when(F.col("common").isNull(), F.col("digest")).otherwise(F.xxhash64("id", "url").cast("string"))
    second = first.withColumn("key", spread).join(
        same.select(F.col("digest").alias("key"), "check", "original"), ["key", "check"], "left")
    original = F.coalesce("common", "original")
    refers_to = F.when(~F.col("id").eqNullSafe(original), original)
    return second.select("id", "url", F.when(refers_to.isNull(), F.col("html")).alias("html"), "digest", "size", refers_to.alias("refers_to"))


def write_archives(
    pages: DataFrame, folder: str, *, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
    least_bytes: int = 0, run: RunFolder | None = None,
) -> DataFrame:
    """Write every page as a record into archives in ``folder``; ``(path, size, records)`` of each archive.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the smallest id is stored and the
    others revisit it; a page that repeats that id is stored again, and pages without an id revisit it too. A
    null html is empty. Files that a lost task left behind are in no row of the result. Other columns are
    ignored. An empty table gives no archives.
    """
    bound_batches(pages.sparkSession)
    run = run or RunFolder(pages.sparkSession, "warc")
    own = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches):
        system, root = open_folder(folder)
        path = out = None
        records = 0
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if out is None:
                    system.create_dir(root, recursive=True)
                    path, records = f"{root}/{uuid.uuid4().hex}.warc.gz", 0
                    out = system.open_output_stream(path, compression=None)
                page_id, url, html, digest, size, refers_to = row
                out.write(record_of(page_id, url, date, base64.b32encode(bytes.fromhex(digest)).decode(), size, html, refers_to))
                records += 1
                if out.tell() >= ARCHIVE:
                    yield closed(out, path, records)
                    out = None
        if out is not None:
            yield closed(out, path, records)

    def closed(out, path, records):
        size = out.tell()
        out.close()
        return pa.RecordBatch.from_pydict({"path": [f"{folder}/{path.rsplit('/', 1)[1]}"], "size": [size], "records": [records]})

    rows = with_originals(own, least_bytes, run).withColumns({"id": F.col("id").cast("string"), "refers_to": F.col("refers_to").cast("string")})
    return run.keep(rows.mapInArrow(write, FILES))


def archives_in(spark: SparkSession, folder: str) -> DataFrame:
    """``(path, size)`` of all archives below ``folder``; their content is not read."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").option("recursiveFileLookup", "true").load(folder)
    return files.select("path", F.col("length").alias("size"))


def begins_record(file, at: int) -> bool:
    file.seek(at)
    try:
        return zlib.decompressobj(wbits=31).decompress(file.read(HEAD), 64).startswith(b"WARC/")
    except zlib.error:
        return False


def next_record(file, at: int, end: int) -> int | None:
    """Where the first record at or after ``at`` and before ``end`` begins."""
    while at < end:
        file.seek(at)
        window = file.read(min(LOOK, end - at) + len(MAGIC) - 1)
        found = window.find(MAGIC)
        while found >= 0:
            if begins_record(file, at + found):
                return at + found
            found = window.find(MAGIC, found + 1)
        at += LOOK
    return None


def members(file, start: int, end: int) -> Iterator[tuple[int, bytes]]:
    """Offset and content of the records that begin in ``start .. end``."""
    at = next_record(file, start, end)
    while at is not None:
        file.seek(at)
        unpacker, parts, taken = zlib.decompressobj(wbits=31), [], 0
        while not unpacker.eof:
            chunk = file.read(READ)
            if not chunk:
                raise ValueError(f"record at byte {at} ends early")
            try:
                parts.append(unpacker.decompress(chunk))
            except zlib.error as error:
                raise ValueError(f"record at byte {at} is damaged") from error
            taken += len(chunk)
        yield at, b"".join(parts)
        at = next_record(file, at + taken - len(unpacker.unused_data), end)


def parsed(content: bytes) -> dict:
    """The header fields of a record and its payload, whose digest is checked."""
    head, _, rest = content.partition(b"\r\n\r\n")
    fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])}
    payload, size = rest[: int(fields["content-length"])], None
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        lengths = [line.partition(b":")[2] for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")]
        size = int(lengths[0]) if lengths else None
    digest = fields.get("warc-payload-digest", "").rpartition(":")[2] or None
    if fields["warc-type"] == "revisit":
        payload = None
    else:
        size = len(payload)
        own = base32_sha1(payload)
        if fields.get("warc-payload-digest", "").startswith("sha1:") and digest != own:
            raise ValueError(f"payload of {fields.get('warc-record-id')} does not match its digest")
        digest = own
    name = lambda key: (fields.get(key) or "").strip("<>") or None
    return {
        "record_id": name("warc-record-id"), "record_type": fields["warc-type"], "target_uri": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"), "refers_to": name("warc-refers-to"),
        "payload_digest": digest, "payload_bytes": size, "payload": payload,
    }


def read_records(files: DataFrame, *, split: int = SPLIT, payloads: bool = True) -> DataFrame:
    """One row per record of the archives in ``files(path, size)``, each read in ranges of ``split`` bytes.

    ``payload`` is what follows the HTTP header, as stored; a revisit has none, and its ``payload_bytes`` and
    ``payload_digest`` are those of the response it refers to. Without ``payloads`` that column is null. A
    record that ends early or does not match its digest stops the read with an error.
    """
    ranges = files.filter("size > 0").select("path", "size", F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(split).cast("long"))).alias("start"))
    schema = pa.schema([(n, {"long": pa.int64(), "binary": pa.binary()}.get(t, pa.string())) for n, t in (c.split() for c in RECORDS.split(", "))])

    def read(batches):
        for batch in batches:
            for row in batch.to_pylist():
                system, path = open_folder(row["path"])
                rows, held = [], 0
                with system.open_input_file(path) as raw, io.BufferedReader(raw, LOOK) as file:
                    for offset, content in members(file, row["start"], min(row["start"] + split, row["size"])):
                        rows.append({"path": row["path"], "offset": offset, **parsed(content)})
                        if not payloads:
                            rows[-1]["payload"] = None
                        held += len(rows[-1]["payload"] or b"") + 500
                        if held > 4 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    tasks = max(1, ranges.count())
    return ranges.repartition(tasks, "path", "start").mapInArrow(read, RECORDS)


def archived_pages(pages: DataFrame, *, id_col: str = "page_id", run: RunFolder | None = None) -> DataFrame:
    """``(id_col, payload_bytes, payload_digest, record_type, refers_to)``, read back from archives of ``pages``."""
    run = run or RunFolder(pages.sparkSession, "warc")
    files = write_archives(pages, f"{run.path}/archives", id_col=id_col, run=run)
    kind = pages.schema[id_col].dataType
    page = lambda name: F.nullif(F.url_decode(F.regexp_replace(name, f"^{ID}", "")), F.lit("")).cast(kind)
    return read_records(files, payloads=False).select(
        page("record_id").alias(id_col), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))
