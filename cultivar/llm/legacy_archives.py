"""Convert legacy ARC archives to WARC.

An ARC file opens with a version block that names the fields of its record
lines; each record is such a line and as many bytes as it declares. A WARC
record needs more than that: an identifier, made here from the archive's name
and the record's offset, a timestamp in ISO form, a type, and a digest of the
payload, which is what follows the HTTP header. Of several records with the same
payload, one is written in full as a response and the others as revisits that
refer to it.

Files are read and written by Spark, so they can lie in any store it knows. An
archive is handled as one row and has to fit a task, as archives of the usual
size (some 100 MB) do.

Defined cases: a record that declares more bytes than the file has left ends with
the file; an empty file or folder gives no records; a record without an HTTP
header is all payload; a record line that does not fit the version is skipped.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Record fields by version, for archives whose version block does not list them.
ARC_FIELDS = {
    b"1": ("URL", "IP-address", "Archive-date", "Content-type", "Archive-length"),
    b"2": ("URL", "IP-address", "Archive-date", "Content-type", "Result-code", "Checksum", "Location", "Offset", "Filename", "Archive-length"),
}
ARC_SCHEMA = "record_id string, url string, ip string, date string, http string, payload binary, payload_digest string"
WARC_SCHEMA = "record_id string, record_type string, url string, date string, refers_to string, payload_digest string, http string, payload binary"
WARC_END = "\r\n\r\n"
BATCH_BYTES = 8 << 20
# Page text shrinks almost as well at the fastest level, for a third of the time.
GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """HTTP header, with the empty line that ends it, and payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    end = re.search(rb"\r?\n\r?\n", block)
    return (block[: end.end()], block[end.end() :]) if end else (block, b"")


def arc_records(name: str, data: bytes) -> Iterator[tuple]:
    """The records of one ARC file as rows of ARC_SCHEMA."""
    at, fields = 0, ARC_FIELDS[b"1"]
    while at < len(data):
        end = data.find(b"\n", at)
        end = len(data) if end < 0 else end
        line, offset, at = data[at:end].rstrip(b"\r"), at, end + 1
        opens = line.startswith(b"filedesc://")
        parts = line.rsplit(b" ", 4 if opens else len(fields) - 1)
        if len(parts) != (5 if opens else len(fields)) or not parts[-1].isdigit():
            continue  # the line end between two records, or a broken line
        block = data[at : at + int(parts[-1])]
        at += len(block)
        if opens:
            version, _, names = block.partition(b"\n")
            listed = tuple(names.split(b"\n")[0].decode("ascii", "replace").split())
            fields = listed if listed[:1] == ("URL",) else ARC_FIELDS.get(version[:1], ARC_FIELDS[b"1"])
            continue
        row = dict(zip(fields, (p.decode("utf-8", "replace") for p in parts)))
        http, payload = split_http(block)
        key = hashlib.sha1(f"{name}:{offset}".encode()).hexdigest()
        identifier = f"urn:uuid:{key[:8]}-{key[8:12]}-5{key[13:16]}-a{key[17:20]}-{key[20:32]}"
        yield identifier, row["URL"], row.get("IP-address", ""), row.get("Archive-date", ""), http.decode("utf-8", "replace"), payload, digest(payload)


def warc_records(name: str, data: bytes) -> Iterator[tuple]:
    """The records of one WARC file as rows of WARC_SCHEMA; the digest is taken from the payload where there is one."""
    at = 0
    while (at := data.find(b"WARC/1.", at)) >= 0:
        end = data.index(b"\r\n\r\n", at)
        fields = dict(line.split(": ", 1) for line in data[at:end].decode().split("\r\n")[1:])
        at = end + 4 + int(fields["Content-Length"])
        http, payload = split_http(data[end + 4 : at])
        revisit = fields["WARC-Type"] == "revisit"
        said = fields.get("WARC-Payload-Digest", "").removeprefix("sha1:")
        yield (fields["WARC-Record-ID"].strip("<>"), fields["WARC-Type"], fields.get("WARC-Target-URI"), fields["WARC-Date"], fields.get("WARC-Refers-To", "").strip("<>") or None, said if revisit else digest(payload), http.decode("utf-8", "replace"), None if revisit else payload)


def read_records(spark: SparkSession, path: str, parse: Callable[[str, bytes], Iterator[tuple]], schema: str) -> DataFrame:
    """The records of all files under path, compressed or not."""
    names = [field.split()[0] for field in schema.split(", ")]
    types = [pa.binary() if field.endswith(" binary") else pa.string() for field in schema.split(", ")]

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"]):
                data = content.as_py()
                rows, size = [], 0
                for row in parse(name.as_py().rsplit("/", 1)[-1], gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data):
                    rows.append(row)
                    size += len(row[names.index("payload")] or b"")
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select("path", "content").mapInArrow(parsed, schema)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    return read_records(spark, path, arc_records, ARC_SCHEMA)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    return read_records(spark, path, warc_records, WARC_SCHEMA)


def warc_date(date: Column) -> Column:
    """Fourteen digits as an ISO timestamp; missing digits stand for the start of the period."""
    full = F.concat(date, F.substring(F.lit("00000101000000"), F.length(date) + 1, 14))
    return F.regexp_replace(full, r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d).*$", "$1-$2-$3T$4:$5:$6Z")


def convert(spark: SparkSession, arc_path: str, warc_path: str, newest: Column, least_bytes: int = 0) -> None:
    """Write the records of all ARC files under arc_path as WARC files to warc_path.

    newest orders records with equal payloads: the largest is the response. Payloads
    under least_bytes are always written in full.
    """
    records = read_arc(spark, arc_path).withColumn("newest", newest)
    whole = F.length("payload") >= least_bytes
    first = records.where(whole).groupBy("payload_digest").agg(F.max(F.struct("newest", "record_id", "url", "date")).alias("response"))
    records = records.join(first, "payload_digest", "left")
    revisit = F.coalesce(whole & (F.col("response.record_id") != F.col("record_id")), F.lit(False))
    http, body = F.col("http").cast("binary"), F.when(revisit, F.lit(b"")).otherwise(F.col("payload"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    header = F.concat(
        F.lit("WARC/1.0\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").when(F.col("http") != "", "response").otherwise("resource")),
        line("WARC-Record-ID", F.concat(F.lit("<"), F.col("record_id"), F.lit(">"))),
        line("WARC-Date", warc_date(F.col("date"))),
        line("WARC-Target-URI", F.col("url")),
        F.when(F.col("ip") != "", line("WARC-IP-Address", F.col("ip"))).otherwise(""),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        F.when(
            revisit,
            F.concat(
                line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")),
                line("WARC-Refers-To", F.concat(F.lit("<"), F.col("response.record_id"), F.lit(">"))),
                line("WARC-Refers-To-Target-URI", F.col("response.url")),
                line("WARC-Refers-To-Date", warc_date(F.col("response.date"))),
            ),
        ).otherwise(""),
        line("Content-Type", F.when(F.col("http") != "", "application/http; msgtype=response").otherwise("application/octet-stream")),
        line("Content-Length", (F.length(http) + F.length(body)).cast("string")),
        F.lit("\r\n"),
    )
    # The text writer puts out the bytes as they are, and ends each record as WARC does.
    record = F.concat(header.cast("binary"), http, body).cast("string")
    records.select(record.alias("value")).write.options(lineSep=WARC_END, **GZIP).text(warc_path)


def resolved(records: DataFrame) -> DataFrame:
    """Rows of read_warc with payload_bytes, and response_http, the HTTP header of the record that a revisit refers to."""
    records = records.withColumn("payload_bytes", F.length("payload").cast("long")).drop("payload")
    full = records.where(F.col("record_type") != "revisit").select(F.col("record_id").alias("refers_to"), F.col("http").alias("response_http"), F.col("payload_bytes").alias("response_bytes"))
    return records.join(full, "refers_to", "left").withColumn("payload_bytes", F.coalesce("payload_bytes", "response_bytes")).drop("response_bytes")
