"""Writing pages to WARC archives and reading archives as a table of payload chunks.

Archives are gzip files with one member a record.  Both ways stream: a writer
compresses a payload piece by piece, and a reader turns each record into rows of at most
``CHUNK`` payload bytes, each with the digest of the payload so far, so no
record is ever held whole once it is larger than that.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.session import job_folder, materialize, ship_package

#: Payload bytes a chunk row, and bytes read from an archive at a time.
CHUNK = 1 << 20
#: Payloads from this size on are stored once.
REVISIT_BYTES = 1000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNKS = ("record_id string, page_id long, url string, record_type string, refers_to long, chunk_no long, "
          "chunk_bytes long, payload_bytes long, payload_digest string, last boolean, data binary")


def plan_records(pages: DataFrame) -> DataFrame:
    """Pages with their payload's digest and the page that holds the same payload, if another does.

    Of equal payloads of at least REVISIT_BYTES bytes, that of the largest
    page id is stored.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), "html").withColumns(
        {"digest": F.sha1(payload), "size": F.octet_length(payload).cast("long")})
    stored = (pages.where(F.col("size") >= REVISIT_BYTES).groupBy("digest")
              .agg(F.max("page_id").alias("stored_in"), F.count("*").alias("copies")).where("copies > 1").drop("copies"))
    return (pages.join(stored, "digest", "left")
            .withColumn("refers_to", F.expr("if(stored_in is not null and not (page_id <=> stored_in), stored_in, null)"))
            .withColumn("html", F.expr("if(refers_to is null, html, null)"))
            .select("page_id", "url", "html", "digest", "size", "refers_to"))


def _field(value: object) -> str:
    """A header value on one line."""
    return " ".join(str(value).split())


def _head(row: dict) -> tuple[bytes, int]:
    """WARC and HTTP headers of a record, and the payload bytes that follow them."""
    revisit = row["refers_to"] is not None
    follows = 0 if revisit else row["size"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {row['size']}\r\n\r\n".encode()
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, str((row['page_id'], row['url'], row['digest'])))}>",
        "WARC-Date": datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"),
        "WARC-Target-URI": row["url"],
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(row["digest"])).decode(),
        "WARC-Profile": PROFILE if revisit else None,
        "X-Page-ID": row["page_id"],
        "X-Refers-To-Page-ID": row["refers_to"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http) + follows,
    }
    lines = "".join(f"{k}: {_field(v)}\r\n" for k, v in fields.items() if v is not None)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + http, follows


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write planned records to one archive a partition in ``folder``; one row (``archive``, ``records``) each.

    ``folder`` is a URI that all workers reach.  An archive has a name of its own for
    each attempt, so a repeated task leaves no half-written file among those listed.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        name, count = f"{base}/{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(name, compression=None) as out:
            for batch in batches:
                columns = {c: batch.column(c) for c in batch.schema.names}
                for i in range(len(batch)):
                    head, follows = _head({c: v[i].as_py() for c, v in columns.items() if c != "html"})
                    member = zlib.compressobj(1, wbits=31)
                    out.write(member.compress(head))
                    if follows:
                        payload = memoryview(columns["html"][i].as_buffer())
                        for at in range(0, follows, CHUNK):
                            out.write(member.compress(payload[at:at + CHUNK]))
                    out.write(member.compress(b"\r\n\r\n") + member.flush())
                    count += 1
        if count:
            yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([count], pa.int64())], ["archive", "records"])
        else:
            store.delete_file(name)

    return records.mapInArrow(run, "archive string, records long")


class _Stream:
    """The decompressed bytes of an archive, a little at a time."""

    def __init__(self, source):
        self.source, self.member, self.ready, self.rest = source, zlib.decompressobj(wbits=31), b"", b""

    def more(self) -> bool:
        """Decompress up to CHUNK further bytes; false at the end."""
        while True:
            data = self.rest or self.source.read(CHUNK)
            if not data:
                return False
            out = self.member.decompress(data, CHUNK)
            self.rest = self.member.unconsumed_tail
            if self.member.eof:
                self.rest, self.member = self.member.unused_data, zlib.decompressobj(wbits=31)
            if out:
                self.ready += out
                return True

    def until(self, mark: bytes, within: int | None = None) -> bytes | None:
        """Bytes up to ``mark``, which is skipped; None if the archive or the next ``within`` bytes end first."""
        while (at := self.ready.find(mark, 0, within)) < 0:
            if within is not None and len(self.ready) >= within or not self.more():
                return None
        found, self.ready = self.ready[:at], self.ready[at + len(mark):]
        return found

    def take(self, count: int) -> Iterator[bytes]:
        """The next ``count`` bytes in pieces of at most CHUNK."""
        while count:
            if not self.ready and not self.more():
                raise EOFError("an archive ends inside a record")
            piece = self.ready[:min(count, CHUNK)]
            self.ready, count = self.ready[len(piece):], count - len(piece)
            yield piece


def _fields(head: bytes) -> dict[str, str]:
    """Header lines by lower-case name; the first line is no field, odd ones are skipped."""
    lines = (line.split(":", 1) for line in head.decode(errors="replace").lstrip().split("\r\n")[1:])
    return {line[0].strip().lower(): line[1].strip() for line in lines if len(line) == 2}


def _number(text: str | None) -> int | None:
    return int(text) if text and text.isdecimal() else None


def _hex_digest(text: str | None) -> str | None:
    """A SHA-1 header value in hex, whether it was in base 32 or hex; None for other digests."""
    kind, _, value = (text or "").partition(":")
    if kind.lower() != "sha1" or len(value) not in (32, 40):
        return None
    return base64.b32decode(value.upper()).hex() if len(value) == 32 else value.lower()


def _record_chunks(stream: _Stream) -> Iterator[tuple]:
    """Rows of all records.  The payload of an HTTP message is its body, that of other records their whole block."""
    while (head := stream.until(b"\r\n\r\n")) is not None:
        if not head.strip():
            continue
        fields = _fields(head)
        follows = int(fields["content-length"])
        http = None
        if fields.get("content-type", "").lower().startswith("application/http"):
            http = stream.until(b"\r\n\r\n", within=follows)
            follows -= len(http) + 4 if http is not None else 0
        known = (fields.get("warc-record-id", "").strip("<>"), _number(fields.get("x-page-id")), fields.get("warc-target-uri"),
                 fields["warc-type"], _number(fields.get("x-refers-to-page-id")))
        if fields["warc-type"] == "revisit":
            for _ in stream.take(follows):
                pass
            size = _number(_fields(http or b"").get("content-length"))
            yield (*known, 0, 0, size, _hex_digest(fields.get("warc-payload-digest")), True, b"")
        elif not follows:
            yield (*known, 0, 0, 0, hashlib.sha1().hexdigest(), True, b"")
        else:
            digest, done = hashlib.sha1(), 0
            for number, piece in enumerate(stream.take(follows)):
                digest.update(piece)
                done += len(piece)
                yield (*known, number, len(piece), done, digest.hexdigest(), done == follows, piece)
        stream.until(b"\r\n\r\n")


def read_archives(archives: DataFrame, folder: str, with_data: bool = True) -> DataFrame:
    """Payload chunks of the records in ``archives`` (column ``archive``, paths in the store of ``folder``).

    A record has one row a chunk, numbered from 0.  ``payload_bytes`` and
    ``payload_digest`` cover the payload up to that chunk's end, so the row marked
    ``last`` has those of the whole; a revisit has one row with what its headers say.  ``data`` is
    null unless asked for.  Archives from elsewhere, with records of any type, are read too; ``page_id``
    and ``refers_to`` are null there.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        schema = pa.schema([(n, {"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_(), "binary": pa.binary()}[t])
                            for n, t in (c.split() for c in CHUNKS.split(", "))])

        def table(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

        for batch in batches:
            for name in batch.column("archive").to_pylist():
                with store.open_input_stream(name, compression=None) as source:
                    rows, held = [], 0
                    for row in _record_chunks(_Stream(source)):
                        rows.append(row if with_data else (*row[:-1], None))
                        held += row[6]
                        if held >= 8 * CHUNK or len(rows) >= 10_000:
                            yield table(rows)
                            rows, held = [], 0
                    if rows:
                        yield table(rows)

    return archives.select("archive").mapInArrow(run, CHUNKS)


def archive_pages(pages: DataFrame, folder: str | None = None) -> tuple[DataFrame, str]:
    """Write every page (``page_id``, ``url``, ``html``) to archives; returns their list and their folder.

    The folder defaults to a new one below the session's checkpoint folder.  Null
    payloads are empty.  Repeated rows are records of their own; those that share
    the stored page's id are stored too.  Other columns are ignored.
    """
    spark = pages.sparkSession
    ship_package(spark)
    folder = folder or job_folder(spark, "archives")
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    return materialize(write_archives(plan_records(pages), folder), "archive-list"), folder
