"""Web archives (WARC 1.1): writing pages as records and reading records back.

Large records are split into segments: the first holds a response's beginning, continuation
records the rest.  The reader puts segments together again wherever they lie, checks the
total length and takes the chunked transfer framing off.  Pages with equal payloads are
stored once; the others become revisit records that refer to the stored one.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator
from urllib.parse import quote, unquote
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.store import written
from tessera.session import scratch_path
from tessera.sources.tables import load

SEGMENT_BYTES = 1 << 15
# With records bounded by the segment size this bounds a file at 64 MB, a few MB as a rule.
RECORDS_PER_FILE = 2048
_CHUNK = 1 << 13
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
# Extension fields: a page's own id and, for revisits, the id of the page with the payload.
_PAGE, _REFERS_TO = "Page-ID", "Refers-To-Page-ID"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes) -> bytes:
    """The payload in chunked transfer framing."""
    parts = [payload[k:k + _CHUNK] for k in range(0, len(payload), _CHUNK)]
    return b"".join(b"%x\r\n%s\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes | None:
    """The payload without chunked framing; None if the framing is broken."""
    out, at = [], 0
    while True:
        end = body.find(b"\r\n", at)
        try:
            size = int(body[at:end].split(b";")[0], 16)
        except ValueError:
            return None
        if end < 0 or size < 0 or len(body) < end + 2 + size:
            return None
        if not size:
            return b"".join(out)
        out.append(body[end + 2:end + 2 + size])
        at = end + 4 + size


def _record(fields: list[tuple[str, str]], block: bytes) -> bytes:
    head = "".join(f"{name}: {value}\r\n" for name, value in fields)
    # The text writer ends each record with the last line feed.
    return b"WARC/1.1\r\n%sContent-Length: %d\r\n\r\n%s\r\n\r" % (head.encode(), len(block), block)


def _page_records(page_id: str | None, url: str | None, payload: bytes, refers_to: str | None, date: str,
                  segment_bytes: int) -> Iterator[bytes]:
    own = f"<urn:uuid:{uuid4()}>"
    common = [("WARC-Date", date)]
    if page_id is not None:
        common.append((_PAGE, quote(page_id)))
    if url is not None:
        common.append(("WARC-Target-URI", quote(url, safe="%/:?#[]@!$&'()*+,;=~")))
    response = [*common, ("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}"),
                ("Content-Type", "application/http; msgtype=response")]
    if refers_to is not None:
        yield _record([("WARC-Type", "revisit"), ("WARC-Record-ID", own), *response, ("WARC-Profile", _PROFILE),
                       (_REFERS_TO, quote(refers_to))], _HTTP + b"\r\n")
        return
    block = _HTTP + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    if len(block) <= segment_bytes:
        yield _record([("WARC-Type", "response"), ("WARC-Record-ID", own), *response], block)
        return
    starts = range(0, len(block), segment_bytes)
    for number, start in enumerate(starts, 1):
        part = block[start:start + segment_bytes]
        if number == 1:
            fields = [("WARC-Type", "response"), ("WARC-Record-ID", own), *response]
        else:
            fields = [("WARC-Type", "continuation"), ("WARC-Record-ID", f"<urn:uuid:{uuid4()}>"),
                      *common, ("WARC-Segment-Origin-ID", own)]
        fields.append(("WARC-Segment-Number", str(number)))
        if number == len(starts):
            fields.append(("WARC-Segment-Total-Length", str(len(block))))
        yield _record(fields, part)


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z",
                   segment_bytes: int = SEGMENT_BYTES, revisit_min_bytes: int = 0) -> None:
    """Write page_id, url and html as gzipped WARC files into a new folder.

    Of pages with equal payloads of ``revisit_min_bytes`` or more, the one with the largest
    page_id is stored and the others refer to it.  A null html is an empty payload, a null
    url leaves the target out.  Rows that repeat the largest page_id are all stored.  Every
    record has an id of its own, so rows may share a page_id.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id"), F.col("url").cast("string").alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    stored = (rows.where(F.length("payload") >= revisit_min_bytes).groupBy("digest")
              .agg(F.max("page_id").alias("stored_id"), F.count(F.lit(1)).alias("n")).where("n > 1"))
    rows = rows.join(stored.select("digest", "stored_id"), "digest", "left").select(
        F.col("page_id").cast("string").alias("page_id"), "url", "payload",
        F.when(~F.col("page_id").eqNullSafe(F.col("stored_id")), F.col("stored_id").cast("string")).alias("refers_to"))

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 256):
                out = [r for row in batch.slice(first, 256).to_pylist()
                       for r in _page_records(**row, date=date, segment_bytes=segment_bytes)]
                yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["record"])

    (rows.mapInArrow(records, "record binary").select(F.col("record").cast("string"))
     .write.option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder))


def _records_of(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (lower-case names) and block of each record of one archive file."""
    raw = gzip.GzipFile(fileobj=io.BytesIO(content)) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)
    file = io.BufferedReader(raw) if isinstance(raw, gzip.GzipFile) else raw
    while line := file.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := file.readline().rstrip(b"\r\n")):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.lower()] = value.strip()
        yield fields, file.read(int(fields.get("content-length", 0)))


_BLOCKS = ("record_id string, target_uri string, record_type string, refers_to string, digest string, "
           "page_id string, refers_to_page string, "
           "number int, total bigint, block binary")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Responses and revisits of all archives in a folder: record_id, target_uri,
    record_type, refers_to, digest (as the record states it), page_id and refers_to_page
    (null in archives that ``write_archives`` did not write) and payload.

    Segments are grouped by the record they continue, whatever file they are in.  The
    payload is null for revisits, and for records with missing segments, a wrong total
    length or broken chunked framing.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("record_id", pa.string()), ("target_uri", pa.string()), ("record_type", pa.string()),
                            ("refers_to", pa.string()), ("digest", pa.string()), ("page_id", pa.string()),
                            ("refers_to_page", pa.string()), ("number", pa.int32()), ("total", pa.int64()),
                            ("block", pa.binary())])
        for batch in batches:
            for content in batch.column("content"):
                out, size = [], 0
                for fields, block in _records_of(content.as_py()):
                    kind = fields.get("warc-type")
                    if kind not in ("response", "revisit", "continuation"):
                        continue
                    get = lambda name, f=fields: f[name].strip("<>") if name in f else None
                    page = lambda name, f=fields: unquote(f[name.lower()]) if name.lower() in f else None
                    total = get("warc-segment-total-length")
                    out.append((get("warc-segment-origin-id") or get("warc-record-id"), get("warc-target-uri"), kind,
                                get("warc-refers-to"), get("warc-payload-digest"), page(_PAGE), page(_REFERS_TO),
                                int(get("warc-segment-number") or 0), int(total) if total else None, block))
                    size += len(block)
                    if size > 4 << 20:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)],
                                                         schema=schema)
                        out, size = [], 0
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)],
                                                     schema=schema)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            payloads = []
            for kind, total, parts in zip(*(batch.column(c) for c in ("record_type", "total", "parts"))):
                parts = parts.as_py()
                block = b"".join(p["block"] for p in parts)
                numbers = [p["number"] for p in parts]
                whole = numbers == [0] or numbers == list(range(1, len(parts) + 1)) and total.as_py() == len(block)
                head, _, body = block.partition(b"\r\n\r\n")
                if kind.as_py() != "response" or not whole:
                    payloads.append(None)
                else:
                    payloads.append(unchunked(body) if b"transfer-encoding: chunked" in head.lower() else body)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(payloads, pa.binary())],
                                             [*kept, "payload"])

    kept = ["record_id", "target_uri", "record_type", "refers_to", "digest", "page_id", "refers_to_page"]
    blocks = (spark.read.format("binaryFile").load(folder).select("content").mapInArrow(parse, _BLOCKS))
    part = F.struct("number", "block")
    single = blocks.where("number = 0").select(*kept, "total", F.array(part).alias("parts"))
    first = lambda c: F.max(F.when(F.col("number") == 1, F.col(c))).alias(c)
    joined = (blocks.where("number > 0").groupBy("record_id")
              .agg(*(first(c) for c in kept[1:]), F.max("total").alias("total"),
                   F.array_sort(F.collect_list(part)).alias("parts")))
    return single.union(joined.select(*single.columns)).mapInArrow(
        decode, "record_id string, target_uri string, record_type string, refers_to string, digest string, "
                "page_id string, refers_to_page string, payload binary")


def archived_pages(pages: DataFrame, folder: str, revisit_min_bytes: int = 0) -> DataFrame:
    """Archive pages into ``folder`` and report on what can be read back: page_id,
    payload_bytes, payload_digest, record_type and refers_to.  For a revisit the first two
    are those of the response it refers to."""
    write_archives(pages, folder, revisit_min_bytes=revisit_min_bytes)
    own = ["page_id", "refers_to_page", "record_type", "digest", "payload_bytes"]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [payload_digest(p.as_py()) if p.is_valid else None for p in batch.column("payload")]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in own), pa.array(found, pa.string())],
                                             [*own, "payload_digest"])

    found = read_archives(pages.sparkSession, folder).withColumn("payload_bytes", F.length("payload").cast("long"))
    found = written(found.mapInArrow(
        measure, "page_id string, refers_to_page string, record_type string, digest string, payload_bytes bigint, "
                 "payload_digest string"), "archived-pages")
    # Pages may share an id, so the digest that both records state decides as well.
    stored = (found.where("record_type = 'response'")
              .select(F.col("page_id").alias("refers_to_page"), "digest", "payload_bytes", "payload_digest")
              .dropDuplicates(["refers_to_page", "digest"]))
    revisits = (found.where("record_type = 'revisit'").select("page_id", "record_type", "refers_to_page", "digest")
                .join(stored, ["refers_to_page", "digest"], "left"))
    kind = pages.schema["page_id"].dataType
    return (found.where("record_type = 'response'").unionByName(revisits)
            .select(F.col("page_id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                    F.col("refers_to_page").cast(kind).alias("refers_to")))


def archived_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages in the shared folder and report on each record read back."""
    return archived_pages(load(spark, data_dir, "pages"), scratch_path(spark, "llm/archives"))
