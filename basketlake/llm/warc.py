"""Web archives: write them, give every record its own gzip member with an index, and read them back."""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlake.session import materialize, scratch_location

BLOCK = 1 << 20
INDEX_SCHEMA = "archive string, offset long, length long, record_id string"
RECORD_SCHEMA = ("archive string, offset long, record_id string, record_type string, refers_to string, "
                 "payload_bytes long, payload_digest string, payload binary")


def record_text(page_id: Column, url: Column, payload: Column, digest: Column, refers_to: Column, date: str) -> Column:
    """One WARC record as text, but for its last line feed. A revisit keeps the HTTP header and leaves out the payload."""
    def header(name: str, value: Column) -> Column:
        return F.when(value.isNull(), "").otherwise(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")))

    def name(identity: Column) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(identity.cast("string"), F.lit("")), F.lit(">"))

    revisit = refers_to.isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length(payload).cast("string"), F.lit("\r\n\r\n"))
    body = F.concat(http, F.when(revisit, "").otherwise(payload))
    return F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"), F.lit("\r\n"),
        header("WARC-Record-ID", name(page_id)), header("WARC-Target-URI", F.regexp_replace(url, r"[\x00-\x20]", "%20")),
        F.lit(f"WARC-Date: {date}\r\nContent-Type: application/http; msgtype=response\r\n"),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), digest)),
        F.when(revisit, header("WARC-Refers-To", name(refers_to))).otherwise(""),
        header("Content-Length", F.octet_length(body).cast("string")), F.lit("\r\n"), body, F.lit("\r\n\r"))


def write_archives(pages: DataFrame, location: str, smallest: int = 1000, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write a record for each page, one gzip stream per file, as a plain export would.

    Of pages with equal payloads of at least ``smallest`` bytes, the one with the greatest page_id is a
    response; the others are revisits that refer to it. A null page counts as empty. Rows that share that
    greatest page_id are all responses, and so are rows without a page_id if no copy has one.
    """
    payload = F.coalesce("html", F.lit(""))
    digested = pages.select("page_id", "url", payload.alias("_payload")).withColumn("_digest", F.sha1("_payload"))
    # Only payloads held more than once are looked up; their list is stored, so that its size is known.
    shared = materialize(
        digested.filter(F.octet_length("_payload") >= smallest).groupBy("_digest")
        .agg(F.max("page_id").alias("_first"), F.count("*").alias("_n")).filter("_n > 1").select("_digest", "_first"),
        "warc-shared")
    refers_to = F.when(F.col("_first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("_first")), F.col("_first"))
    (digested.join(shared, "_digest", "left")
     .select(record_text(F.col("page_id"), F.col("url"), F.col("_payload"), F.col("_digest"), refers_to, date))
     .write.option("compression", "gzip").option("lineSep", "\n").text(location))


def inflated(source) -> Iterator[bytes]:
    """The content of a gzip file of one or more members, block by block."""
    stream = zlib.decompressobj(31)
    while block := source.read(BLOCK):
        while block:
            if stream.eof:
                stream = zlib.decompressobj(31)
            yield stream.decompress(block, BLOCK)
            while stream.unconsumed_tail:
                yield stream.decompress(stream.unconsumed_tail, BLOCK)
            block = stream.unused_data


def records(blocks: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes, bytes]]:
    """Headers, head as written, and content of each record of an inflated archive."""
    held = bytearray()
    while True:
        while (end := held.find(b"\r\n\r\n")) < 0:
            if not (block := next(blocks, None)) and block is None:
                if held.strip():
                    raise ValueError("an archive ends within a record")
                return
            held += block
        head = bytes(held[:end + 4])
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if line)
        size = end + 4 + int(fields["Content-Length"])
        while len(held) < size + 4:
            if (block := next(blocks, None)) is None:
                raise ValueError("an archive ends within a record")
            held += block
        yield fields, head, bytes(held[end + 4:size])
        del held[:size + 4]


def opened(path: str) -> tuple[fs.FileSystem, str]:
    """The store a path names and the path within it; Spark writes ``file:/x`` and ``s3a://``, Arrow reads neither."""
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        path = "file:///" + rest.lstrip("/")
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def archive_paths(spark: SparkSession, location: str) -> DataFrame:
    """Paths of the gzip files below a location, one in each task."""
    found = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(location).select("path", "length")
    return found.repartitionByRange(max(found.count(), 1), "path").select("path")


def normalise_archives(spark: SparkSession, location: str, target: str) -> DataFrame:
    """Rewrite archives so that each record is a gzip member of its own, and return the index of the records.

    Every file is inflated once from start to end, whether it is one stream or many, and rewritten below
    ``target`` under its own name. A task holds one record and a block at a time. A file appears under its
    name only when complete, so a task that is run again replaces it by the same content. The index names
    each record's archive, offset and length, and is stored beside the archives in ``index``.
    """
    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, source = opened(path)
                out, folder = opened(target)
                name = f"{folder}/{source.rsplit('/', 1)[1]}"
                part = f"{name}.{TaskContext.get().taskAttemptId()}.part"
                rows, offset = [], 0
                with store.open_input_stream(source, compression=None) as reader, \
                        out.open_output_stream(part, compression=None) as writer:
                    for fields, head, content in records(inflated(reader)):
                        packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                        member = packer.compress(head + content + b"\r\n\r\n") + packer.flush()
                        writer.write(member)
                        rows.append((target + "/" + name.rsplit("/", 1)[1], offset, len(member), fields["WARC-Record-ID"]))
                        offset += len(member)
                out.move(part, name)
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)] if rows else
                                                 [pa.array([], kind) for kind in ("string", "int64", "int64", "string")],
                                                 ["archive", "offset", "length", "record_id"])

    store, folder = opened(target)
    store.create_dir(folder, recursive=True)
    archive_paths(spark, location).mapInArrow(rewrite, INDEX_SCHEMA).write.parquet(f"{target}/index")
    return spark.read.parquet(f"{target}/index")


def read_records(index: DataFrame) -> DataFrame:
    """Read the records an index names, each from its own place in its archive.

    The payload is what follows the HTTP header; its size and digest are those of the full payload, also
    for revisits, which don't hold it.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, name, reader = [], None, None
            for archive, offset, length in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if archive != name:
                    store, path = opened(archive)
                    name, reader = archive, store.open_input_file(path)
                reader.seek(offset)
                fields, _, content = next(records(iter([zlib.decompress(reader.read(length), 31)])))
                http, _, payload = content.partition(b"\r\n\r\n")
                size = int(http.rsplit(b"Content-Length: ", 1)[1])
                digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                if fields["WARC-Type"] == "response" and hashlib.sha1(payload).hexdigest() != digest:
                    raise ValueError(f"a record of {archive} at {offset} doesn't match its digest")
                rows.append((archive, offset, fields["WARC-Record-ID"], fields["WARC-Type"], fields.get("WARC-Refers-To"),
                             size, digest, payload))
                if len(rows) == 500:
                    yield from packed(rows)
                    rows = []
            yield from packed(rows)

    def packed(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
        if rows:
            kinds = (pa.string(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)],
                                             [field.split(" ")[0] for field in RECORD_SCHEMA.split(", ")])

    return index.select("archive", "offset", "length").mapInArrow(read, RECORD_SCHEMA)


def archived_pages(spark: SparkSession, location: str) -> DataFrame:
    """Archive every page, normalise the archives, and report each record as read back."""
    pages = spark.read.parquet(f"{location}/pages.parquet")
    plain = scratch_location(spark, "warc-plain")
    write_archives(pages, plain)
    found = read_records(normalise_archives(spark, plain, scratch_location(spark, "warc-members")))

    def number(name: Column) -> Column:
        return F.nullif(F.regexp_extract(name, r"^<urn:page:(-?\d*)>$", 1), F.lit("")).cast("long")

    return found.select(number(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                        number(F.col("refers_to")).alias("refers_to"))
