"""Web pages as WARC archives, written and read by Spark.

Each page is a ``response`` record: an HTTP response whose body, the page's html in UTF-8,
comes in chunked transfer framing.  Equal payloads are stored once: the row with the smallest
page_id is the response, the others are ``revisit`` records that refer to it.
A record of more than ``SEGMENT_BYTES`` goes on in ``continuation`` records.  Reading groups
these by the record they continue, orders them by segment number, checks their number and
total length and undoes the framing, wherever the segments lie.

A null html is an empty payload.  Every row has a record of its own, also a repeated one or one
without page_id: its name has the page_id, the digests of payload and url, and a number among
equal rows.
"""

from __future__ import annotations

from base64 import b32encode
from collections.abc import Iterator
from datetime import UTC, datetime
from hashlib import sha1

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkeep.llm.common import read_binary, shared_path, staged, write_binary

SEGMENT_BYTES = 32 << 10
CHUNK_BYTES = 8 << 10
RECORDS_PER_FILE = 4096
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD = (
    "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
    "segment int, origin string, total_length long, block binary"
)


def chunked(body: bytes) -> bytes:
    """A body in HTTP's chunked transfer framing."""
    parts = [body[i : i + CHUNK_BYTES] for i in range(0, len(body), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%s\r\n" % (len(part), part) for part in (*parts, b""))


def unchunked(framed: bytes) -> bytes:
    """The body back; chunk extensions and trailers are skipped."""
    parts, at = [], 0
    while True:
        end = framed.index(b"\r\n", at)
        size = int(framed[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(framed[end + 2 : end + 2 + size])
        if len(parts[-1]) < size:
            raise ValueError("a chunk ends early")
        at = end + 4 + size


def payload_digest(payload: bytes) -> str:
    """The SHA-1 of a payload as WARC headers give it."""
    return f"sha1:{b32encode(sha1(payload).digest()).decode()}"


def record(kind: str, record_id: str, block: bytes, **fields: str | int | None) -> bytes:
    """One WARC record without its last newline, which the file writer adds."""
    head = {"WARC-Type": kind, "WARC-Record-ID": f"<{record_id}>", **fields, "Content-Length": len(block)}
    lines = [f"{name.replace('_', '-')}: {value}" for name, value in head.items() if value is not None]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r"


def page_records(
    name: str, url: str | None, digest: str, html: bytes | None, refers_to: str | None, date: str
) -> Iterator[bytes]:
    """The records of one page; digest is its payload's SHA-1 in hexadecimal digits."""
    uri = None if url is None else " ".join(url.split())
    fields = {"WARC_Date": date, "WARC_Target_URI": uri, "WARC_Payload_Digest": f"sha1:{b32encode(bytes.fromhex(digest)).decode()}"}
    if refers_to is not None:
        yield record("revisit", name, b"", **fields, WARC_Profile=SAME_PAYLOAD, WARC_Refers_To=f"<{refers_to}>")
        return
    block = HTTP_HEAD + chunked(html)
    parts = [block[i : i + SEGMENT_BYTES] for i in range(0, len(block), SEGMENT_BYTES)]
    yield record("response", name, parts[0], **fields, WARC_Segment_Number=1 if len(parts) > 1 else None)
    for number, part in enumerate(parts[1:], 2):
        total = len(block) if number == len(parts) else None
        yield record(
            "continuation", f"{name}:{number}", part, WARC_Date=date, WARC_Target_URI=uri,
            WARC_Segment_Origin_ID=f"<{name}>", WARC_Segment_Number=number, WARC_Segment_Total_Length=total,
        )


def parse(archive: memoryview, segmented: bool) -> Iterator[dict]:
    """The fields of the records of a WARC file that are segments of a larger one, or of
    those that aren't."""
    data, at = bytes(archive), 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        version, *lines = data[at:end].decode().split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        head = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        start, size = end + 4, int(head["content-length"])
        at = start + size + 4
        if ("warc-segment-number" in head) == segmented:
            ref = lambda name: head[name].strip("<>") if name in head else None
            number = lambda name: int(head[name]) if name in head else None
            yield {
                "record_id": ref("warc-record-id"), "record_type": head["warc-type"],
                "target_uri": head.get("warc-target-uri"), "refers_to": ref("warc-refers-to"),
                "payload_digest": head.get("warc-payload-digest"), "segment": number("warc-segment-number"),
                "origin": ref("warc-segment-origin-id") or ref("warc-record-id"),
                "total_length": number("warc-segment-total-length"), "block": data[start : start + size],
            }


def page_name(page: str, number) -> F.Column:
    """The record id of a row, from a struct of page_id, url and digest and its number among equal rows."""
    page_id = F.coalesce(F.col(f"{page}.page_id").cast("string"), F.lit(""))
    return F.concat_ws(":", F.lit("urn:page"), page_id, f"{page}.digest", F.hex(F.xxhash64(f"{page}.url")), number)


def write_archives(pages: DataFrame, path: str) -> None:
    """Writes all pages (page_id, url, html) as WARC files into a new folder."""
    html = F.coalesce("html", F.lit("")).cast("binary")
    page = F.struct(F.isnull("page_id").alias("unnamed"), "page_id", "url", F.sha1(html).alias("digest"))
    pages = pages.select(page.alias("page"), F.sha1(html).alias("digest"), html.alias("html"))
    repeated = pages.groupBy("digest").agg(F.min("page").alias("first"), F.count("page").alias("n"))
    repeated = staged(repeated.where("n > 1").drop("n"), "repeated-pages")
    one, no_html, no_name = F.lit(1), F.lit(None).cast("binary"), F.lit(None).cast("string")
    row = lambda name, html, refers_to: [
        name.alias("name"), F.col("page.url").alias("url"), "digest", html.alias("html"), refers_to.alias("refers_to")
    ]
    single = pages.join(repeated, "digest", "left_anti").select(*row(page_name("page", one), F.col("html"), no_name))
    again = pages.join(repeated, "digest").where("page <=> first").groupBy("digest").agg(
        F.first("page").alias("page"), F.first("html").alias("html")
    ).select(*row(page_name("page", one), F.col("html"), no_name))
    copies = pages.groupBy("digest", "page").agg(F.count("page").alias("n")).join(repeated, "digest")
    copies = copies.select("digest", "page", "first", F.explode(F.sequence(F.lit(1).cast("long"), "n")).alias("number"))
    copies = copies.where("number > 1 or not page <=> first")
    revisits = copies.select(*row(page_name("page", F.col("number")), no_html, page_name("first", one)))
    pages = single.union(again).union(revisits)
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                out = []
                for row in batch.slice(start, 256).to_pylist():
                    out += page_records(**row, date=date)
                yield pa.record_batch({"record": pa.array(out, pa.binary())})

    write_binary(pages.mapInArrow(build, "record binary"), "record", path, RECORDS_PER_FILE)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per whole record of a folder of WARC files: record_id, record_type, target_uri,
    refers_to, payload_digest and the payload with HTTP head and framing removed."""

    def records(segmented: bool) -> DataFrame:
        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            schema = pa.schema([
                (name, {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}.get(kind, pa.string()))
                for name, kind in (field.split() for field in RECORD.split(", "))
            ])
            for batch in batches:
                for archive in batch["content"]:
                    rows = []
                    for row in parse(memoryview(archive.as_buffer()), segmented):
                        rows.append(row)
                        if len(rows) == 256:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows = []
                    yield pa.RecordBatch.from_pylist(rows, schema)

        return read_binary(spark, path).mapInArrow(read, RECORD)

    whole = ["record_id", "record_type", "target_uri", "refers_to", "payload_digest", "block"]
    part = F.struct("segment", "total_length", *whole)
    groups = records(True).groupBy("origin").agg(F.array_sort(F.collect_set(part)).alias("parts"))
    joined = F.expr("aggregate(parts, cast('' as binary), (all, part) -> concat(all, part.block))")
    groups = groups.withColumn("all", joined).withColumn("last", F.element_at("parts", -1))
    complete = (F.col("last.segment") == F.size("parts")) & (F.col("last.total_length") == F.length("all"))
    problem = F.raise_error(F.concat(F.lit("segments are missing of "), "origin")).cast("binary")
    merged = groups.select(
        *[F.col("parts")[0][name].alias(name) for name in whole[:-1]],
        F.when(F.coalesce(complete, F.lit(False)), F.col("all")).otherwise(problem).alias("block"),
    )

    @F.arrow_udf("binary")
    def payload(kinds: pa.Array, digests: pa.Array, blocks: pa.Array) -> pa.Array:
        out = []
        for kind, digest, block in zip(kinds.to_pylist(), digests.to_pylist(), blocks):
            head, _, body = block.as_py().partition(b"\r\n\r\n")
            out.append(unchunked(body) if b"transfer-encoding: chunked" in head.lower() else body)
            if kind == "response" and digest not in (None, payload_digest(out[-1])):
                raise ValueError(f"the payload of {digest} has changed")
        return pa.array(out, pa.binary())

    records = records(False).select(whole).union(merged)
    return records.withColumn("payload", payload("record_type", "payload_digest", "block")).drop("block")


def archive_report(records: DataFrame) -> DataFrame:
    """One row per record of a page as read from the archives.  A revisit has the length of the
    response that it refers to."""

    def page(name: str) -> F.Column:
        number = F.regexp_extract(name, r"^urn:page:(-?\d{1,19}):", 1)
        return F.when(number != "", number).cast("long")

    found = staged(records.select(
        "record_id", "refers_to", F.length("payload").cast("long").alias("payload_bytes"),
        F.substring("payload_digest", 6, 32).alias("payload_digest"), "record_type",
    ), "archive-report")
    responses = found.where("record_type = 'response'")
    full = staged(responses.select(F.col("record_id").alias("refers_to"), "payload_bytes"), "payload-lengths")
    revisits = found.where("record_type = 'revisit'").drop("payload_bytes").join(full, "refers_to")
    return responses.unionByName(revisits).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives every row of ``pages`` and reports what the archives hold."""
    path = shared_path(spark, "warc")
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), path)
    return archive_report(read_archives(spark, path))
