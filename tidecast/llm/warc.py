"""WARC archives of web pages that can be read record by record.

Spark's text writer gives archives that are one gzip stream from end to end, as many crawlers do:
to reach a record, everything before it has to be inflated. ``normalise`` inflates such a file once,
writes every record again as a gzip member of its own, and keeps an index of the members' offsets
beside the archives. ``read_records`` then fetches only the members it is asked for.

Archives are written under names that no other attempt of a task uses, and only the index says which
of them count, so that a lost executor leaves nothing behind but an unused file.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import posixpath
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.llm.text import map_arrow

#: Rows of a payload's first copy, so that its other copies meet in as many tasks.
SPREAD = 16
COPY_BYTES = 1 << 20
#: Compressed bytes of archives that one task reads.
TASK_BYTES = 32 << 20
#: What ends a record.
END = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ID = "urn:x-page:"


def sha1_base32(data: Column) -> Column:
    """SHA-1 in upper-case base32, as WARC headers write it: eight letters for ten hex digits."""
    parts = [F.lpad(F.conv(F.substring(F.sha1(data), k, 10), 16, 32), 8, "0") for k in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def with_first_copies(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``page_id``, ``url``, ``html`` (null as empty), its size and digest, and ``refers_to``: the
    smallest page_id with the same payload where that is another page, else null.

    Payloads under ``least_bytes`` bytes refer to nothing.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html")).select(
        "*", F.octet_length("html").cast("long").alias("payload_bytes"), sha1_base32(F.col("html")).alias("payload_digest"),
        F.xxhash64("html").alias("same"), F.pmod(F.xxhash64("page_id", "url"), F.lit(SPREAD)).alias("part"),
    )
    key = ["payload_digest", "payload_bytes", "same"]
    first = rows.where(F.col("payload_bytes") >= least_bytes).groupBy(*key).agg(
        F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")
    )
    first = first.where("n > 1").select(*key, "first", F.explode(F.expr(f"sequence(0L, {SPREAD - 1}L)")).alias("part"))
    other = F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.col("first"))
    return rows.join(first, [*key, "part"], "left").select(
        "page_id", "url", "html", "payload_bytes", "payload_digest", other.alias("refers_to")
    )


def record_text(captured_at: str) -> Column:
    """A row of ``with_first_copies`` as a WARC record without its end; a revisit has no payload."""
    revisit = F.col("refers_to").isNotNull()

    def line(name: str, value: Column | str) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value if isinstance(value, Column) else F.lit(value), F.lit("\r\n")), F.lit(""))

    def name(page_id: str) -> Column:
        return F.concat(F.lit(f"<{ID}"), F.coalesce(F.col(page_id).cast("string"), F.lit("")), F.lit(">"))

    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\n"), line("Content-Type", "text/html; charset=utf-8"),
        line("Content-Length", F.col("payload_bytes").cast("string")), F.lit("\r\n"),
    )
    size = F.octet_length(http) + F.when(revisit, F.lit(0)).otherwise(F.col("payload_bytes"))
    return F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", name("page_id")), line("WARC-Date", captured_at),
        line("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20]", "")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        line("WARC-Refers-To", F.when(revisit, name("refers_to"))), line("WARC-Profile", F.when(revisit, REVISIT_PROFILE)),
        line("Content-Type", "application/http; msgtype=response"), line("Content-Length", size.cast("string")),
        F.lit("\r\n"), http, F.when(revisit, F.lit("")).otherwise(F.col("html")),
    )


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, captured_at: str = "1970-01-01T00:00:00Z") -> None:
    """Write ``pages`` (page_id, url, html) as WARC files, each one gzip stream, into the new ``folder``.

    Of pages with the same payload of at least ``least_bytes`` bytes, the one with the smallest page_id
    is written as response and the others as revisits of it. A null html is an empty payload. Pages
    without an id get an empty one; rows that repeat an id and a payload are written as they are.
    Spaces and control characters are left out of addresses.
    """
    rows = with_first_copies(pages, least_bytes).select(record_text(captured_at).alias("value"))
    rows.write.option("compression", "gzip").option("lineSep", END).text(folder)


def read_head(stream) -> tuple[bytes, dict[str, str]] | None:
    """Header lines up to the next empty one as they stand, and their values by lower-case name.

    Empty lines before them are skipped; None at the end of the stream.
    """
    line = stream.readline()
    while line in (b"\r\n", b"\n"):
        line = stream.readline()
    raw, values = [], {}
    while line.strip():
        raw.append(line)
        name, _, value = line.decode("utf-8", "replace").partition(":")
        values[name.strip().lower()] = value.strip()
        line = stream.readline()
    return (b"".join(raw), values) if raw else None


def _copied(stream, size: int, source: str) -> Iterator[bytes]:
    while size:
        piece = stream.read(min(size, COPY_BYTES))
        if not piece:
            raise ValueError(f"{source} ends inside a record")
        size -= len(piece)
        yield piece


def normalise(spark: SparkSession, source: str, folder: str) -> DataFrame:
    """Rewrite the gzip-compressed WARC files under ``source`` with one gzip member for each record.

    The new archives and the table ``index`` go into the new ``folder``. Returns the index: ``file``,
    ``offset`` and ``length`` of the member, ``record_id`` and ``record_type``. A file is inflated by one
    task, piece by piece; compressed, it has to fit in that task. A file that breaks off fails the job.
    """
    files = spark.read.format("binaryFile").load(source).select("path", "content")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        system.create_dir(root)
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                name = f"{posixpath.basename(path).split('.')[0]}-{uuid.uuid4().hex[:12]}.warc.gz"
                rows = []
                with system.open_output_stream(f"{root}/{name}", compression=None) as out, \
                        gzip.GzipFile(fileobj=pa.BufferReader(content.as_buffer())) as stream:
                    while found := read_head(stream):
                        raw, head = found
                        start, member = out.tell(), zlib.compressobj(6, zlib.DEFLATED, 31)
                        out.write(member.compress(raw + b"\r\n"))
                        for piece in _copied(stream, int(head.get("content-length", 0)), path):
                            out.write(member.compress(piece))
                        out.write(member.compress(END.encode()) + member.flush())
                        rows.append((name, start, out.tell() - start, head.get("warc-record-id"), head.get("warc-type")))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["file", "offset", "length", "record_id", "record_type"])

    index = map_arrow(files, run, "file string, offset long, length long, record_id string, record_type string")
    index.write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


def _page(record_id: str | None) -> int | None:
    number = (record_id or "").strip("<>").removeprefix(ID)
    return int(number) if number else None


def read_records(index: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """The records that the rows of ``index`` name, from the archives in ``folder``.

    Returns ``page_id``, ``record_type``, ``refers_to`` (page_id of the response that a revisit stands
    for), ``payload_bytes`` and ``payload_digest`` (both of the full payload: measured on a response,
    from the headers of a revisit) and, if asked for, ``payload`` (null for a revisit).
    """
    total = index.agg(F.sum("length")).first()[0] or 0
    tasks = max(index.sparkSession.sparkContext.defaultParallelism, total // TASK_BYTES + 1)
    spread = index.select("file", "offset", "length").repartitionByRange(int(tasks), "file", "offset").sortWithinPartitions("file", "offset")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            rows, held, opened, archive = [], 0, None, None
            for file, offset, length in zip(*(c.to_pylist() for c in batch.columns)):
                if file != opened:
                    opened, archive = file, system.open_input_file(f"{root}/{file}")
                archive.seek(offset)
                stream = gzip.GzipFile(fileobj=pa.BufferReader(archive.read(length)))
                _, head = read_head(stream)
                http = read_head(stream)[1] if head.get("content-type", "").startswith("application/http") else {}
                if head["warc-type"] == "revisit":
                    payload, size = None, int(http["content-length"])
                    digest = head["warc-payload-digest"].removeprefix("sha1:")
                else:
                    payload = stream.read()[:-len(END)]
                    size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
                rows.append((_page(head["warc-record-id"]), head["warc-type"], _page(head.get("warc-refers-to")), size, digest,
                             payload if payloads else None))
                held += size
                if held > 16 * COPY_BYTES:
                    yield _batch(rows)
                    rows, held = [], 0
            if rows:
                yield _batch(rows)

    found = map_arrow(
        spread, run, "page_id long, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
    )
    return found if payloads else found.drop("payload")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
    names = ["page_id", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
