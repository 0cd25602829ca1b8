"""Web archives (WARC 1.1): write page captures, read them back, and join their records into captures.

A capture is three records: the request, the response (or a revisit record
if an equal payload is archived under a smaller page id) and a metadata
record.  Request and metadata name the response in ``WARC-Concurrent-To``.
Records end in two line breaks, which is what Spark's text writer puts
between rows, so archives are written by it with its commit protocol and to
any file system.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from latewatch.llm.stored import stored

PAGES_PER_FILE = 5_000
_CRLF = "\r\n"
_HTTP_OK = f"HTTP/1.1 200 OK{_CRLF}Content-Type: text/html; charset=utf-8{_CRLF * 2}"
_RECORDS = pa.schema([
    ("record_type", pa.string()), ("record_id", pa.string()), ("concurrent_to", pa.string()),
    ("refers_to", pa.string()), ("url", pa.string()), ("date", pa.string()), ("digest", pa.string()),
    ("content_bytes", pa.int64()), ("content", pa.binary())])
_RECORD_COLUMNS = (
    "record_type string, record_id string, concurrent_to string, refers_to string, url string, date string, "
    "digest string, content_bytes long, content binary")


def sha1_base32(text: Column) -> Column:
    """SHA-1 of a text's bytes in upper-case base32: every 5 hexadecimal digits become 4 base32 ones."""
    digest = F.sha1(text.cast("binary"))
    parts = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record_id(kind: str, *parts: Column) -> Column:
    code = F.md5(F.concat_ws("|", F.lit(kind), *[F.coalesce(part.cast("string"), F.lit("?")) for part in parts]))
    return F.regexp_replace(code, "(.{8})(.{4})(.{4})(.{4})(.{12})", "<urn:uuid:$1-$2-$3-$4-$5>")


def _record(kind: str | Column, content: Column, **headers: Column) -> Column:
    """One record as text; headers that are null are left out."""
    fields = {"WARC-Type": F.lit(kind) if isinstance(kind, str) else kind} | {
        name.replace("_", "-"): value for name, value in headers.items()}
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()]
    length = F.concat(F.lit("Content-Length: "), F.octet_length(content).cast("string"))
    return F.concat(F.concat_ws(_CRLF, F.lit("WARC/1.1"), *lines, length), F.lit(_CRLF * 2), content)


def write_archive(pages: DataFrame, path: str, *, least_revisit_bytes: int = 0, date: str = "2026-01-01T00:00:00Z") -> None:
    """Archive every row of ``pages`` (``page_id, url, html``) under ``path``, gzipped.

    The payload is the html in UTF-8; null counts as empty.  Of pages with
    equal payloads of at least ``least_revisit_bytes`` bytes, the one with
    the smallest id is stored in full and the others as revisits of it.  A
    page without an id is a capture as well but nothing refers to it.  Rows
    that share an id are captures of their own; of several with the smallest
    id and equal payloads, all are stored in full.  Only rows equal in every
    column have equal record ids.  Line breaks in a url are encoded, so that
    no header can be forged.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select(
        "page_id", F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A").alias("url"),
        payload.alias("payload"), sha1_base32(payload).alias("digest"))
    firsts = stored(
        rows.filter(F.octet_length("payload") >= least_revisit_bytes)
        .groupBy("digest").agg(
            F.min(F.when(F.col("page_id").isNotNull(), F.struct("page_id", "url"))).alias("first"), F.count("*").alias("pages"))
        .filter("pages > 1 and first is not null")
        .select("digest", F.col("first.page_id").alias("first"), F.col("first.url").alias("first_url")),
        "first_captures",
    )
    page, date_header = F.col("page_id").cast("string"), F.lit(date)
    captures = rows.join(firsts, "digest", "left").withColumn(
        "first", F.when(F.octet_length("payload") >= least_revisit_bytes, F.col("first"))).withColumn(
        "revisit", F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("page_id"))).withColumn(
        "main", _record_id("page", page, F.col("url"), F.col("digest")))
    revisit = F.col("revisit")
    fields = F.concat_ws(
        _CRLF, F.concat(F.lit("page-id: "), page),
        F.concat(F.lit("payload-bytes: "), F.octet_length("payload").cast("string")),
        F.when(revisit, F.concat(F.lit("first-page-id: "), F.col("first").cast("string"))))
    common = {"WARC_Target_URI": F.col("url"), "WARC_Date": date_header}
    records = F.array(
        _record("request", F.lit(f"GET / HTTP/1.1{_CRLF * 2}"), WARC_Record_ID=_record_id("request", F.col("main")),
                WARC_Concurrent_To=F.col("main"), Content_Type=F.lit("application/http; msgtype=request"), **common),
        _record(F.when(revisit, "revisit").otherwise("response"),
                F.concat(F.lit(_HTTP_OK), F.when(revisit, "").otherwise(F.col("payload"))),
                WARC_Record_ID=F.col("main"), WARC_Payload_Digest=F.concat(F.lit("sha1:"), F.col("digest")),
                WARC_Profile=F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                WARC_Refers_To=F.when(revisit, _record_id("page", F.col("first"), F.col("first_url"), F.col("digest"))),
                Content_Type=F.lit("application/http; msgtype=response"), **common),
        _record("metadata", fields, WARC_Record_ID=_record_id("metadata", F.col("main")),
                WARC_Concurrent_To=F.col("main"), Content_Type=F.lit("application/warc-fields"), **common))
    (
        captures.select(F.explode(records).alias("value"))
        .write.option("lineSep", _CRLF * 2).option("compression", "gzip")
        .option("maxRecordsPerFile", 3 * PAGES_PER_FILE).text(path)
    )


def records_of(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and content of each record of a gzipped archive file."""
    rest = b""
    while data:  # a file may hold one gzip member or one per record
        member = zlib.decompressobj(wbits=31)
        rest += member.decompress(data) + member.flush()
        data = member.unused_data
        at = 0
        while (end := rest.find(b"\r\n\r\n", at)) >= 0:
            lines = rest[at:end].decode("utf-8", "replace").split(_CRLF)
            headers = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:])}
            start = end + 4
            stop = start + int(headers["content-length"])
            if stop > len(rest):
                break
            yield headers, rest[start:stop]
            at = stop + 4
        rest = rest[at:]
    if rest.strip():
        raise ValueError("the archive ends within a record")


def _read(batches: Iterator[pa.RecordBatch], with_content: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for data in batch.column(0):
            rows = []
            for headers, content in records_of(data.as_py()):
                kind, digest = headers["warc-type"], headers.get("warc-payload-digest", "").removeprefix("sha1:")
                if kind == "response":
                    content = content.partition(b"\r\n\r\n")[2]
                    found = base64.b32encode(hashlib.sha1(content).digest()).decode()
                    if digest and found != digest:
                        raise ValueError(f"payload of {headers['warc-record-id']} doesn't match its digest")
                    digest = found
                rows.append({
                    "record_type": kind, "record_id": headers.get("warc-record-id"),
                    "concurrent_to": headers.get("warc-concurrent-to"), "refers_to": headers.get("warc-refers-to"),
                    "url": headers.get("warc-target-uri"), "date": headers.get("warc-date"), "digest": digest or None,
                    "content_bytes": len(content), "content": content if with_content or kind == "metadata" else None})
                if len(rows) == 500:
                    yield pa.RecordBatch.from_pylist(rows, _RECORDS)
                    rows = []
            yield pa.RecordBatch.from_pylist(rows, _RECORDS)


def read_captures(spark: SparkSession, path: str, *, with_payload: bool = True) -> DataFrame:
    """One nested row per capture archived under ``path``.

    Returns ``page_id``, ``url``, ``response`` (record type and id, the
    record it refers to, payload digest, payload; a revisit has no payload of
    its own), ``request`` and ``metadata``.  Request and metadata are joined
    to the response through the record id they are concurrent to, and are
    null if missing.  Each stored payload is checked against its digest.
    ``with_payload=False`` leaves payloads out of the result and the shuffle.
    """
    records = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
        .mapInArrow(lambda batches: _read(batches, with_payload), _RECORD_COLUMNS)
    )
    records = stored(records, "records")
    requests = records.filter("record_type = 'request'").select(
        F.col("concurrent_to").alias("record_id"), F.struct(F.col("record_id").alias("id"), "url", "date").alias("request")
    ).dropDuplicates(["record_id"])

    def noted(name: str) -> Column:
        value = F.regexp_extract(F.col("content").cast("string"), f"(?m)^{name}: ([0-9-]+)", 1)
        return F.when(value != "", value).cast("long")

    metadata = records.filter("record_type = 'metadata'").select(
        F.col("concurrent_to").alias("record_id"),
        F.struct(
            F.col("record_id").alias("id"), noted("page-id").alias("page_id"),
            noted("payload-bytes").alias("payload_bytes"), noted("first-page-id").alias("first_page_id")).alias("metadata")
    ).dropDuplicates(["record_id"])
    main = records.filter("record_type in ('response', 'revisit')").select(
        "record_id", "url",
        F.struct(
            "record_type", F.col("record_id").alias("id"), "refers_to", "digest", "content_bytes",
            F.when(F.col("record_type") == "response", F.col("content")).alias("payload")).alias("response"))
    return (
        main.join(requests, "record_id", "left").join(metadata, "record_id", "left")
        .select(F.col("metadata.page_id").alias("page_id"), "url", "response", "request", "metadata")
    )
