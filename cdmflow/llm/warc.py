"""Write web pages to WARC archives and read archives in parallel, also within a file."""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdmflow.llm.shared import same, stage

MAGIC = b"\x1f\x8b\x08"
CHUNK = 1 << 20
RECORD = "path string, offset long, type string, id string, uri string, refers_to string, payload_digest string, payload_bytes long, payload binary"


def _lines(pairs: list[tuple[str, object]]) -> bytes:
    return "".join(f"{k}: {v}\r\n" for k, v in pairs if v is not None).encode()


def record(name: str, uri: str | None, sha: bytes, size: int, payload: bytes | None, original: str | None = None) -> bytes:
    """One gzip member: a response, or without ``payload`` a revisit of the record ``original``."""
    http = b"HTTP/1.1 200 OK\r\n" + _lines([("Content-Type", "text/html; charset=utf-8"), ("Content-Length", size)]) + b"\r\n"
    block = http + (payload or b"")
    head = [("WARC-Type", "revisit" if original else "response"), ("WARC-Record-ID", f"<{name}>"), ("WARC-Date", "1970-01-01T00:00:00Z")]
    head += [("WARC-Target-URI", uri and "".join(c for c in uri if c >= " ")), ("WARC-Payload-Digest", "sha1:" + base64.b32encode(sha).decode())]
    if original:
        head += [("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"), ("WARC-Refers-To", f"<{original}>")]
    head += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(block))]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(b"WARC/1.1\r\n" + _lines(head) + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def write(pages: DataFrame, folder: str, revisit_from: int = 0, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", prefix: str = "urn:page:") -> DataFrame:
    """Write a record per page to ``folder`` and return the finished files (path, length).

    Of pages with equal payloads of at least ``revisit_from`` bytes, the one with
    the smallest id is a response and the others revisit it; rows that repeat
    that id are responses too. Null pages count as empty, a null url is left
    out, rows without an id get the id "none" and are responses. Records are
    packed before pages are dealt out by payload, so few bytes move. A task
    writes one file under a name of its own, so a lost task leaves at most a
    file that isn't listed.
    """
    url, html = F.col(url_col), F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).cast("long").alias("id"), url.cast("string").alias("url"), html.alias("html"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 256):
                ids, urls, pages = (c.to_pylist() for c in batch.slice(k, 256).columns)
                name = [f"{prefix}{'none' if i is None else i}" for i in ids]
                shas = [hashlib.sha1(p).digest() for p in pages]
                made = [record(n, u, s, len(p), p) for n, u, s, p in zip(name, urls, shas, pages)]
                keys = [int.from_bytes(s[:8], "big", signed=True) for s in shas]
                columns = [pa.array(ids, pa.int64()), pa.array(urls, pa.string()), pa.array(made), pa.array(shas), pa.array(map(len, pages), pa.int64()), pa.array(keys, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["id", "url", "record", "sha", "size", "key"])

    packed = stage(rows.mapInArrow(pack, "id long, url string, record binary, sha binary, size long, key long"), "records")
    groups = packed.where(F.col("size") >= revisit_from).groupBy("key", "sha").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    groups = stage(groups.select(F.col("key").alias("of"), F.col("sha").alias("of_sha"), "first"), "equal-pages")
    ready = packed.join(groups, same("key", "of") & (F.col("sha") == F.col("of_sha")), "left").select("id", "url", "record", "sha", "size", F.when(F.col("first") < F.col("id"), F.col("first")).alias("first"))

    def save(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = FileSystem.from_uri(folder)
        fs.create_dir(base, recursive=True)
        name, out, size = f"pages-{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            out = out or fs.open_output_stream(f"{base}/{name}", compression=None)
            for i, url, packed, sha, n, first in zip(*(c.to_pylist() for c in batch.columns)):
                data = packed if first is None else record(f"{prefix}{i}", url, sha, n, None, f"{prefix}{first}")
                out.write(data)
                size += len(data)
        if out:
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"]), pa.array([size])], ["path", "length"])

    return stage(ready.mapInArrow(save, "path string, length long"), "archives")


class Window:
    """Random reads of a remote file through one buffer."""

    def __init__(self, file):
        self.file, self.start, self.held = file, 0, b""

    def read(self, at: int, size: int) -> bytes:
        if not self.start <= at <= at + size <= self.start + len(self.held):
            self.file.seek(at)
            self.start, self.held = at, self.file.read(max(size, CHUNK))
        return self.held[at - self.start : at - self.start + size]


def _member(source: Window, at: int) -> tuple[bytes, int] | None:
    """The content of the gzip member at an offset and where it ends, if it holds a whole WARC record."""
    inflate, out, step, checked = zlib.decompressobj(31), [], 1 << 14, False
    try:
        while not inflate.eof:
            data = source.read(at, step)
            if not data:
                return None
            out.append(inflate.decompress(data))
            at += len(data)
            if not checked:
                head = b"".join(out)
                if not head.startswith(b"WARC/"[: len(head)]):
                    return None
                checked = b"\r\n\r\n" in head
            step = CHUNK
    except zlib.error:
        return None
    return (b"".join(out), at - len(inflate.unused_data)) if checked else None


def _headers(lines: bytes) -> dict[str, str]:
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines.decode("utf-8", "replace").split("\r\n")[1:])}


def records_between(file, start: int, end: int) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset, headers and block of each record whose member starts in [``start``, ``end``).

    Any place with a gzip magic may be chance bytes inside a member, so it
    counts only if a record's header comes out of it. After a record the next
    one is expected right behind; damaged or cut-off members are skipped.
    """
    source, at = Window(file), start
    while at < end:
        data = source.read(at, 1 << 14)
        if len(data) < len(MAGIC):
            return
        found = data.find(MAGIC)
        if found < 0:
            at += len(data) - len(MAGIC) + 1
            continue
        at += found
        if at < end and (member := _member(source, at)):
            head, _, rest = member[0].partition(b"\r\n\r\n")
            headers = _headers(head)
            yield at, headers, rest[: int(headers.get("content-length") or 0)]
            at = member[1]
        else:
            at += 1


def _row(path: str, at: int, head: dict[str, str], block: bytes) -> dict:
    http, payload = {}, block
    if head.get("content-type", "").startswith("application/http"):
        lines, _, payload = block.partition(b"\r\n\r\n")
        http = _headers(lines)
    revisit = head.get("warc-type") == "revisit"
    bare = lambda k: head[k].strip("<>") if k in head else None
    sha = (head.get("warc-payload-digest") or "").removeprefix("sha1:") if revisit else base64.b32encode(hashlib.sha1(payload).digest()).decode()
    size = int(http.get("content-length") or 0) if revisit else len(payload)
    return {"path": path, "offset": at, "type": head.get("warc-type"), "id": bare("warc-record-id"), "uri": bare("warc-target-uri"), "refers_to": bare("warc-refers-to"), "payload_digest": sha, "payload_bytes": size, "payload": None if revisit else payload}


def read(files: DataFrame, split_bytes: int = 32 << 20) -> DataFrame:
    """Read gzipped WARC files (path, length), each cut into ranges of ``split_bytes``.

    A task finds the first record that starts in its range and reads on to the
    last one that does, past the end if need be, so each record is read once.
    Digest and size are those of the payload that was read; a revisit has no
    payload, and its record's headers tell both. Empty files give no rows.
    """
    ranges = files.where("length > 0").select("path", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(split_bytes).cast("long"))).alias("start"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["path", "offset", "type", "id", "uri", "refers_to", "payload_digest", "payload_bytes", "payload"]
        kinds = [pa.string(), pa.int64(), *[pa.string()] * 5, pa.int64(), pa.binary()]
        schema, rows, size = pa.schema(list(zip(names, kinds))), [], 0
        for batch in batches:
            for path, start in zip(*(c.to_pylist() for c in batch.columns)):
                fs, name = FileSystem.from_uri(path)
                with fs.open_input_file(name) as file:
                    for at, head, block in records_between(file, start, start + split_bytes):
                        rows.append(_row(path, at, head, block))
                        size += len(block)
                        if size > 4 * CHUNK or len(rows) == 4096:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    # A fixed number of tasks: adaptive execution would merge these few bytes, and so all reading, into one.
    return ranges.repartition(max(1, ranges.count())).mapInArrow(scan, RECORD)


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Files under a path or glob (path, length), listed by Spark without reading them."""
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path", "length")
