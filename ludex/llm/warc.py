"""Web pages as WARC archives, and archives made readable at any record.

Many tools compress a whole archive as one gzip stream, which has to be inflated from its start
to reach any record. The normaliser inflates such a stream once, writes every record as a gzip
member of its own, and keeps an index of their offsets beside them. Archives travel as tables of
numbered chunks, so they can lie in any store that Spark reads and no task holds one whole.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.sources.intermediate import saved

CHUNK_BYTES = 1 << 20
_LEVEL = 3
_CHUNKS = "archive string, chunk int, data binary"
_MEMBERS = "archive string, offset long, length long, record_id string, record_type string, uri string, member binary"


def _record_id(page: int) -> str:
    digits = f"{page & (1 << 64) - 1:016x}"
    return f"<urn:uuid:00000000-0000-0000-{digits[:4]}-{digits[4:]}>"


def _page_id(record_id: str) -> int:
    number = int(record_id.strip("<>").rpartition(":")[2].replace("-", ""), 16)
    return number - (1 << 64) if number >> 63 else number


def _record(page: int, url: str | None, payload: bytes | None, size: int, digest: str, refers_to: int | None) -> bytes:
    """One record; a revisit repeats the HTTP header of its page and leaves out the payload."""
    block = f"HTTP/1.1 200 OK\r\nContent-Length: {size}\r\n\r\n".encode() + (payload or b"")
    uri = "".join(c if c > " " else f"%{ord(c):02X}" for c in url or "")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page),
        "WARC-Target-URI": uri,
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        fields["WARC-Refers-To"] = _record_id(refers_to)
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines if x)}


def _write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The records of a partition as one gzip stream."""
    name, stream, number, held = f"pages-{TaskContext.get().partitionId():05d}.warc.gz", None, 0, []

    def chunk(data: bytes) -> pa.RecordBatch:
        return pa.record_batch([[name], pa.array([number], pa.int32()), pa.array([data], pa.binary())], names=["archive", "chunk", "data"])

    for batch in batches:
        for row in range(batch.num_rows):
            page, url, html, sha1, source = (c[row].as_py() for c in batch.columns)
            payload = (html or "").encode()
            again = None if source == page else source
            digest = base64.b32encode(bytes.fromhex(sha1)).decode()
            stream = stream or zlib.compressobj(_LEVEL, wbits=31)
            held.append(stream.compress(_record(page, url, payload if again is None else None, len(payload), digest, again)))
            if sum(map(len, held)) >= CHUNK_BYTES:
                yield chunk(b"".join(held))
                number, held = number + 1, []
    if stream:
        yield chunk(b"".join(held) + stream.flush())


def write_archives(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The pages as WARC archives, each one gzip stream, in columns archive, chunk and data.

    Of pages with equal payloads (the HTML in UTF-8, null as empty) the one with the largest id
    is a response, and the others are revisits of it. Ids are unique 64-bit numbers, and pages
    without one are left out. An empty table gives no archive; other columns are ignored.
    """
    rows = pages.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"), F.sha1(F.coalesce(html_col, F.lit(""))).alias("sha1")
    )
    sources = rows.groupBy("sha1").agg(F.max("id").alias("source"))
    return rows.join(sources, "sha1").select("id", "url", "html", "sha1", "source").mapInArrow(_write, _CHUNKS)


def _records(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """The records of a gzip stream, or of a row of gzip members, as they are inflated."""
    stream, held = zlib.decompressobj(31), bytearray()
    size = None
    for data in chunks:
        while data:
            held += stream.decompress(data)
            data = stream.unused_data
            if stream.eof:
                stream = zlib.decompressobj(31)
            while True:
                if size is None and (end := held.find(b"\r\n\r\n")) >= 0:
                    size = end + 4 + int(_fields(bytes(held[:end]))["content-length"]) + 4
                if size is None or len(held) < size:
                    break
                yield bytes(held[:size])
                del held[:size]
                size = None


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = ((b.column("archive")[k].as_py(), b.column("data")[k].as_py()) for b in batches for k in range(b.num_rows))
    row = next(rows, None)
    while row:
        archive, offset, found, size = row[0], 0, [], 0

        def chunks() -> Iterator[bytes]:
            nonlocal row
            while row and row[0] == archive:
                yield row[1]
                row = next(rows, None)

        for record in _records(chunks()):
            fields = _fields(record[: record.index(b"\r\n\r\n")])
            member = gzip.compress(record, _LEVEL, mtime=0)
            found.append((archive, offset, len(member), fields["warc-record-id"], fields["warc-type"], fields.get("warc-target-uri"), member))
            offset, size = offset + len(member), size + len(member)
            if size >= CHUNK_BYTES:
                yield _batch(found)
                found, size = [], 0
        yield _batch(found)


def _batch(found: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.binary()]
    names = [x.split()[0] for x in _MEMBERS.split(", ")]
    return pa.record_batch([pa.array([f[k] for f in found], kind) for k, kind in enumerate(kinds)], names=names)


def normalise_archives(archives: DataFrame) -> DataFrame:
    """Every record of the archives as a gzip member of its own, with its place in the new archive.

    Input rows are the numbered chunks of the archives, as write_archives() gives them. The
    members of an archive, joined by offset, are the normalised file; the other columns are its
    index. Archives that already have a member for each record come out the same way.
    """
    ordered = archives.repartition("archive").sortWithinPartitions("archive", "chunk")
    return ordered.mapInArrow(_members, _MEMBERS)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pages, sizes, digests, kinds, sources = [], [], [], [], []
        for member in batch.column("member"):
            head, _, rest = gzip.decompress(member.as_py()).partition(b"\r\n\r\n")
            fields = _fields(head)
            http, _, payload = rest[: int(fields["content-length"])].partition(b"\r\n\r\n")
            source = fields.get("warc-refers-to")
            pages.append(_page_id(fields["warc-record-id"]))
            kinds.append(fields["warc-type"])
            sources.append(source and _page_id(source))
            sizes.append(len(payload) if source is None else int(_fields(http)["content-length"]))
            named = fields["warc-payload-digest"].removeprefix("sha1:")
            digests.append(named if source else base64.b32encode(hashlib.sha1(payload).digest()).decode())
        yield pa.record_batch(
            [pa.array(pages, pa.int64()), pa.array(sizes, pa.int64()), pa.array(digests, pa.string()), pa.array(kinds, pa.string()), pa.array(sources, pa.int64())],
            names=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"],
        )


def read_records(members: DataFrame) -> DataFrame:
    """What each record of normalised archives says: page_id, payload_bytes, payload_digest,
    record_type and refers_to. Digest and size of a response are taken from its payload."""
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    return members.select("member").mapInArrow(_read, schema)


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Write pages to archives, normalise these, and read every record back."""
    return read_records(saved(normalise_archives(saved(write_archives(pages)))))
