"""Write WARC archives, make them seekable, and read them in parallel.

An archive stored as a single gzip stream is not splittable, so one task must read it from the
start. Normalising it compresses each record as a separate gzip member and writes the offsets to a
sidecar index, after which any number of tasks can read it.

Tasks open files through Arrow, so folders must be on a file system that all executors share and
Arrow supports: a shared mount, HDFS, S3 or GCS. Output folders must not already exist. Each gets a
`manifest` table, written last through Spark's committer, that lists the committed archives.
"""

import gzip
import io
import json
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    length,
    sha2,
    struct,
    substring_index,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from gaugecast.llm import warc_records as records
from gaugecast.llm.partitioning import broadcast_if_small, get_shuffle_partitions
from gaugecast.llm.texts import map_texts, null_to_empty, split_batches, encode_utf8
from gaugecast.sinks.folders import exists, qualify_path
from gaugecast.sinks.outputs import Outputs
from gaugecast.sinks.scratch import materialize

INDEX_SUFFIX = ".index.json"
INDEX_SCHEMA = (
    "archive string, offset long, length long, type string, id string, url string"
)

# The standard WARC profile for a revisit whose payload is identical to an earlier one.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
# Some servers use bare LF line endings, and archives store responses verbatim.
_HTTP_HEADER_END_PATTERN = re.compile(rb"\n\r?\n")

_BATCH_BYTES = 4 << 20

_CAPTURES_SCHEMA = pa.schema(
    {
        "page_id": pa.string(),
        "url": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 1 << 30,
    compression_level: int = 6,
) -> DataFrame:
    """Write `pages` (`page_id`, `url`, `html`) to gzipped WARCs of about `archive_bytes` each.

    Each row becomes one record, with its UTF-8 encoded HTML as the payload. Payloads of at least
    `min_revisit_bytes` are deduplicated: the largest page id is written as the response and the
    rest as revisits. Only digests are shuffled to find duplicates. Returns the manifest: `archive`
    and `records`.

    Null HTML becomes an empty payload, and a null URL is written as `about:blank`. Duplicate rows
    produce identical records. A row with a null id is a response only if no row with an id has the
    same payload.
    """
    folder = _prepare_output_dir(pages.sparkSession, folder)
    payloads = pages.select("page_id", "url", encode_utf8("html").alias("payload"))
    meets_min_size = length("payload") >= min_revisit_bytes
    payloads = payloads.withColumn("content", unhex(sha2("payload", 256)))
    duplicates = materialize(
        payloads.where(meets_min_size)
        .groupBy("content")
        .agg(F.max("page_id").alias("response_id"), count("*").alias("pages"))
        .where("pages > 1")
        .drop("pages")
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            batch.to_pylist() for batch in split_batches(batches, "payload")
        )
        record_iter = (_format_page_record(date=date, **row) for row in rows)
        task = TaskContext.get()
        for file_index, first_record in enumerate(record_iter):
            # A retry may split files differently, so it must not overwrite another attempt's files.
            name = f"pages-{task.partitionId():06d}-{task.taskAttemptId()}-{file_index:03d}.warc.gz"
            path = posixpath.join(folder, name)
            record_count = _write_stream(
                path,
                chain([first_record], record_iter),
                archive_bytes,
                compression_level,
            )
            yield pa.record_batch({"archive": [path], "records": [record_count]})

    with_response_ids = payloads.join(
        broadcast_if_small(duplicates), "content", "left"
    ).drop("content")
    manifest = map_texts(
        with_response_ids, write_partition, "archive string, records long"
    )
    return Outputs(pages.sparkSession, folder).table("manifest", manifest)


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List the `archive` paths of non-empty `.warc.gz` files in a folder that has no manifest."""
    files = spark.read.format("binaryFile").load(folder, pathGlobFilter="*.warc.gz")
    return files.select(col("path").alias("archive"))


def normalize_archives(
    archives: DataFrame, folder: str, compression_level: int = 6
) -> DataFrame:
    """Rewrite each `archive` with one gzip member per record and a sidecar index.

    Each archive is decompressed in one streaming pass, so neither it nor any record has to fit in
    memory. The input may have any number of gzip members with arbitrary boundaries. Headers and
    blocks are copied byte for byte. The index has one JSON line per record, with the fields of
    `INDEX_SCHEMA`.

    Returns the manifest: `source`, `archive`, `records` and `error`. For a corrupt archive, the
    records before the corruption are kept and `error` describes the failure. Null paths are
    skipped, and duplicate paths are processed once.
    """
    spark = archives.sparkSession
    folder = _prepare_output_dir(spark, folder)
    schema = pa.schema(
        {
            "source": pa.string(),
            "archive": pa.string(),
            "records": pa.int64(),
            "error": pa.string(),
        }
    )

    def normalize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [
                _normalize_archive(path, folder, compression_level)
                for path in batch["archive"].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(results, schema)

    sources = _repartition_work(archives.select("archive").dropna().distinct())
    manifest = sources.mapInArrow(normalize_partition, from_arrow_schema(schema))
    return Outputs(spark, folder).table("manifest", manifest)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the indexes of the archives in a normalised folder's manifest, one row per record."""
    manifest = spark.read.parquet(posixpath.join(folder, "manifest"))
    archive_names = manifest.select(
        substring_index("archive", "/", -1).alias("archive")
    )
    entries = spark.read.schema(INDEX_SCHEMA).json(
        folder,
        mode="FAILFAST",
        pathGlobFilter=f"*{INDEX_SUFFIX}",
        recursiveFileLookup=True,
    )
    return entries.join(archive_names, "archive", "left_semi")


def read_captures(
    spark: SparkSession, folder: str, split_bytes: int = 16 << 20
) -> DataFrame:
    """Read the response and revisit records of a normalised folder in splits of `split_bytes`.

    Returns `page_id` (a string; null in third-party archives), `url`, `record_type`, `record_id`,
    `refers_to` (a record id), `payload_digest` and `payload`, the body as it was transferred. A
    response's digest is computed from the bytes read. A revisit has its declared digest and a null
    payload. If a response has no HTTP header, its whole block is the payload; if the header is
    unterminated, the payload is empty.
    """
    splits = (
        read_index(spark, folder)
        .where(col("type").isin("response", "revisit"))
        .groupBy("archive", expr(f"offset div {split_bytes}"))
        .agg(
            F.min("offset").alias("start"),
            F.max(col("offset") + col("length")).alias("end"),
        )
        .select("archive", "start", "end")
    )
    read_partition = partial(_read_splits, qualify_path(spark, folder))
    return _repartition_work(splits).mapInArrow(
        read_partition, from_arrow_schema(_CAPTURES_SCHEMA)
    )


def resolve_revisits(captures: DataFrame, *columns: str) -> DataFrame:
    """Add `response`, a struct of `columns` from the response that holds each capture's payload.

    `captures` comes from `read_captures`. It is materialised once, so drop `payload` first unless
    it is needed. Only revisits are joined, and adaptive query execution handles the skew from
    frequently revisited pages.

    Returns one row per capture, including duplicates. A response resolves to itself. `response` is
    null for a revisit with no matching response in `captures`, and for any other record type. If
    several responses share a record id, revisits resolve to the one with the largest values.
    """
    captures = materialize(captures.drop("response"))
    record_type = null_to_empty("record_type")
    responses = captures.where(record_type == "response").withColumn(
        "response", struct(*columns)
    )
    by_record_id = responses.groupBy(col("record_id").alias("refers_to"))
    response_lookup = materialize(by_record_id.agg(F.max("response").alias("response")))
    revisits = captures.where(record_type == "revisit").join(
        response_lookup, "refers_to", "left"
    )
    other_records = captures.where(~record_type.isin("response", "revisit"))
    return responses.unionByName(revisits).unionByName(
        other_records, allowMissingColumns=True
    )


def _prepare_output_dir(spark: SparkSession, folder: str) -> str:
    if exists(spark, folder):
        raise FileExistsError(f"{folder} already exists")
    return qualify_path(spark, folder)


def _repartition_work(work_items: DataFrame) -> DataFrame:
    """Repartition small but expensive rows, which adaptive query execution would coalesce."""
    return work_items.repartition(get_shuffle_partitions(work_items.sparkSession))


def _format_page_record(
    page_id, url: str | None, payload: bytes, response_id, date: str
) -> bytes:
    digest = records.payload_digest(payload)
    is_revisit = response_id not in (None, page_id)

    def make_record_id(target_page_id) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{target_page_id}/{digest}').urn}>"

    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": url or "about:blank",
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE if is_revisit else None,
        "WARC-Refers-To": make_record_id(response_id) if is_revisit else None,
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    return records.format_record(
        fields, _HTTP_HEADER_TEMPLATE % len(payload) + (b"" if is_revisit else payload)
    )


def _write_stream(
    path: str, record_iter: Iterator[bytes], target_bytes: int, compression_level: int
) -> int:
    """Write records to one gzip stream until it reaches `target_bytes`, and return their count."""
    record_count = 0
    with (
        records.create_file(path) as file,
        gzip.GzipFile("", "wb", compression_level, file, 0) as stream,
    ):
        for record in record_iter:
            stream.write(record)
            record_count += 1
            if file.tell() >= target_bytes:
                break
    return record_count


def _normalize_archive(source: str, folder: str, compression_level: int) -> dict:
    # Archives from different folders may share a file name, so append a hash of the source path.
    stem = posixpath.basename(source).removesuffix(".warc.gz").lstrip("._")
    name = f"{stem}-{uuid.uuid5(uuid.NAMESPACE_URL, source).hex[:16]}.warc.gz"
    result = {"source": source, "archive": posixpath.join(folder, name), "records": 0}
    with (
        records.open_file(source) as file,
        records.create_file(result["archive"] + INDEX_SUFFIX) as index,
        records.create_file(result["archive"]) as archive,
    ):
        try:
            for record in records.scan_records(gzip.GzipFile(fileobj=file, mode="rb")):
                offset = archive.tell()
                _write_gzip_member(archive, record, compression_level)
                entry = {
                    "archive": name,
                    "offset": offset,
                    "length": archive.tell() - offset,
                    "type": record.fields.get("warc-type"),
                    "id": record.fields.get("warc-record-id"),
                    "url": record.url,
                }
                index.write(json.dumps(entry).encode() + b"\n")
                result["records"] += 1
        except (EOFError, ValueError, gzip.BadGzipFile, zlib.error) as error:
            result["error"] = str(error)
    return result


def _write_gzip_member(
    archive: BinaryIO, record: records.Record, compression_level: int
) -> None:
    """Write a record as one gzip member, closing it even if truncated to keep the gzip valid."""
    compressor = zlib.compressobj(compression_level, wbits=16 + zlib.MAX_WBITS)
    try:
        for chunk in chain([record.head], record.block, [records.END_OF_RECORD]):
            archive.write(compressor.compress(chunk))
    finally:
        archive.write(compressor.flush())


def _read_splits(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for split in chain.from_iterable(batch.to_pylist() for batch in batches):
        with records.open_file(posixpath.join(folder, split["archive"])) as file:
            gzip_members = file.read_at(split["end"] - split["start"], split["start"])
        captures, buffered_bytes = [], 0
        for record in records.scan_records(
            gzip.GzipFile(fileobj=io.BytesIO(gzip_members))
        ):
            if record.fields.get("warc-type") in ("response", "revisit"):
                captures.append(_parse_capture(record))
                buffered_bytes += len(record.head) + int(
                    record.fields["content-length"]
                )
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(captures, _CAPTURES_SCHEMA)
                captures, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(captures, _CAPTURES_SCHEMA)


def _parse_capture(record: records.Record) -> dict:
    fields = record.fields
    capture = {
        "page_id": fields.get("page-id"),
        "url": record.url,
        "record_type": fields["warc-type"],
        "record_id": fields.get("warc-record-id"),
        "refers_to": fields.get("warc-refers-to"),
        "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:")
        or None,
    }
    if fields["warc-type"] == "response":
        payload = b"".join(record.block)
        if fields.get("content-type", "").lower().startswith("application/http"):
            payload = _extract_http_body(payload)
        capture |= {
            "payload": payload,
            "payload_digest": records.payload_digest(payload),
        }
    return capture


def _extract_http_body(message: bytes) -> bytes:
    if not message.startswith(b"HTTP/"):
        return message
    header_end = _HTTP_HEADER_END_PATTERN.search(message)
    return message[header_end.end() :] if header_end else b""
