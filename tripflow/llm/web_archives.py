"""Convert legacy ARC web archives to WARC, and read WARC archives.

ARC files start with a record that names their version and its header fields.
``read_arc`` reads the fields of either version and takes each record's body by
its declared length. ``to_warc`` gives the records what WARC asks for beyond
that: an identifier derived from URL, time and content, an ISO timestamp, a
record type from the content, and digests. Of records with equal payloads one
is a response and the others are revisits that refer to it and hold no payload.
``write_warc`` writes the archives with Spark's text writer, whose line
separator is the blank line pair that ends a WARC record.

Archives are read a file at a time, so writers should keep a file within what
a task can hold (``write_warc`` takes the number of files).

Defined cases: an empty payload is a payload like any other; a body without an
HTTP header is all payload; text after the last declared length is ignored; a
record whose declared length runs past the end of the file is cut there; a page
archived twice with the same URL, time, header and content gives two records
with one identifier, so look identifiers up in distinct records.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Header fields by the version number in the second line of an ARC file.
ARC_FIELDS = {
    "1": ("url", "ip", "date", "type", "length"),
    "2": ("url", "ip", "date", "type", "status", "checksum", "location", "offset", "filename", "length"),
}
RECORD = "archive string, url string, ip string, date string, type string, headers string, payload binary, digest string"
WARC_END = "\r\n\r\n"


def _unpacked(content: bytes) -> bytes:
    """The content of a gzip file with one or more members, or a plain file's own."""
    out = []
    while content[:2] == b"\x1f\x8b":
        member = zlib.decompressobj(31)
        out.append(member.decompress(content))
        content = member.unused_data
    return b"".join(out) or content


def digest_of(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def split_http(body: bytes) -> tuple[str, bytes]:
    """The HTTP header of a body, without its blank line, and the payload."""
    if body.startswith(b"HTTP/"):
        header, blank, payload = body.partition(b"\r\n\r\n")
        if blank:
            return header.decode("utf-8", "replace"), payload
    return "", body


def parse_arc(content: bytes) -> Iterator[dict[str, str | bytes]]:
    """The records of an ARC file but the first, which describes the file."""
    at, fields = 0, None
    while at < len(content):
        end = content.find(b"\n", at)
        line = content[at : end if end >= 0 else len(content)].decode("utf-8", "replace").strip("\r")
        at = end + 1 if end >= 0 else len(content)
        if not line:
            continue
        if line.startswith("filedesc:"):
            version = content[at : content.find(b"\n", at)].split(b" ")[0].decode()
            fields = ARC_FIELDS[version]
            at += int(line.rsplit(" ", 1)[1])
            continue
        if fields is None:
            raise ValueError("an ARC file starts with a filedesc record")
        values = line.rsplit(" ", len(fields) - 1)
        record = dict(zip(fields, values))
        size = int(record["length"])
        record["headers"], record["payload"] = split_http(content[at : at + size])
        at += size
        yield record


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """One row per archived page, with the payload's SHA-1 in base 32."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                held, size = [], 0
                for r in parse_arc(_unpacked(content.as_py())):
                    held.append((name, r["url"], r["ip"], r["date"], r["type"], r["headers"], r["payload"], digest_of(r["payload"])))
                    size += len(r["payload"])
                    if size > 4 << 20:
                        yield _rows(held)
                        held, size = [], 0
                if held:
                    yield _rows(held)

    return _files(spark, path).mapInArrow(parse, RECORD)


def _rows(held: list[tuple]) -> pa.RecordBatch:
    names = [part.split()[0] for part in RECORD.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if n == "payload" else pa.string()) for n, c in zip(names, zip(*held))], names=names)


def _files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path", "content")


def name_uuid(name: Column) -> Column:
    """The version 5 UUID of a name in the URL namespace."""
    h = F.sha1(F.concat(F.lit(uuid.NAMESPACE_URL.bytes), name.cast("binary")))
    variant = F.translate(h.substr(17, 1), "0123456789abcdef", "89ab" * 4)
    return F.concat(h.substr(1, 8), F.lit("-"), h.substr(9, 4), F.lit("-5"), h.substr(14, 3), F.lit("-"), variant, h.substr(18, 3), F.lit("-"), h.substr(21, 12))


def to_warc(records: DataFrame) -> DataFrame:
    """The text of each record as WARC: ``record``, with the header fields of
    the archived page kept in its block."""
    parts = [F.coalesce(c, F.lit("")) for c in ("url", "date", "headers", "digest")]
    records = records.withColumn("id", F.concat(F.lit("<urn:uuid:"), name_uuid(F.concat_ws(" ", *parts)), F.lit(">")))
    order = F.struct(F.coalesce(F.regexp_extract("headers", r"(?im)^X-Sequence: *([0-9]{1,18})\r?$", 1).try_cast("long"), F.lit(-1)).alias("sequence"), "date", "id")
    latest = records.groupBy("digest").agg(F.max(order)["id"].alias("response"))
    records = records.join(latest, "digest")
    revisit = F.col("id") != F.col("response")
    when = F.regexp_replace(F.rpad("date", 14, "0"), r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d).*$", "$1-$2-$3T$4:$5:$6Z")
    http = F.when(F.col("headers") != "", F.concat("headers", F.lit("\r\n\r\n"))).otherwise("").cast("binary")
    body = F.when(revisit, http).otherwise(F.concat(http, "payload"))
    plain = F.when(F.col("headers") == "", "resource").otherwise("response")
    line = lambda field, value: F.concat(F.lit(f"{field}: "), value, F.lit("\r\n"))
    header = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(revisit, "revisit").otherwise(plain)), line("WARC-Record-ID", F.col("id")),
        line("WARC-Date", when), line("WARC-Target-URI", F.col("url")), line("WARC-IP-Address", F.col("ip")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(revisit, F.concat(line("WARC-Refers-To", F.col("response")), line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")))).otherwise(""),
        line("Content-Type", F.when(F.col("headers") == "", F.col("type")).otherwise("application/http; msgtype=response")),
        line("Content-Length", F.octet_length(body).cast("string")), F.lit("\r\n"),
    )
    return records.select(F.concat(header.cast("binary"), body).alias("record"))


def write_warc(records: DataFrame, path: str, files: int | None = None) -> None:
    """Write ``record`` as gzip-compressed archives, by default one for each
    partition that the records come in."""
    text = records.select(F.col("record").cast("string"))
    text = text.repartition(files) if files else text
    text.write.option("lineSep", WARC_END).option("compression", "gzip").text(path)


def parse_warc(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields, by name in lower case, and block of each record."""
    at = 0
    while (at := content.find(b"WARC/", at)) >= 0:
        end = content.index(b"\r\n\r\n", at)
        lines = content[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        at = end + 4 + int(fields["content-length"])
        yield fields, content[end + 4 : at]


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """One row per record: ``fields``, the HTTP header, and the payload's size and SHA-1."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows = []
                for fields, block in parse_warc(_unpacked(content.as_py())):
                    http, payload = split_http(block)
                    rows.append((fields, http, len(payload), digest_of(payload)))
                if rows:
                    fields, http, size, digest = zip(*rows)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([list(f.items()) for f in fields], pa.map_(pa.string(), pa.string())), pa.array(http), pa.array(size, pa.int64()), pa.array(digest)],
                        names=["fields", "headers", "payload_bytes", "digest"],
                    )

    return _files(spark, path).mapInArrow(parse, "fields map<string,string>, headers string, payload_bytes long, digest string")
