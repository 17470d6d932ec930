"""Write pages as WARC, make single-stream gzip archives splittable, and read them by index.

A WARC file compressed as a single gzip stream can only be read sequentially, by one task.
Normalisation decompresses it once and rewrites each record as a separate gzip member, with a
sidecar index of offsets. Records can then be read in parallel with random access.

Tasks stream the files through Arrow file systems, so locations may be local or shared paths,
HDFS, S3 or GCS. Each write step returns a materialised manifest. Failed tasks are safe to retry
because only files listed in the manifest are part of the output.
"""

import gzip
import hashlib
import itertools
import json
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from typing import Any, BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, length
from pyspark.sql.pandas.types import from_arrow_schema

from holdfast.llm import warc_format
from holdfast.llm.arrays import byte_lengths, iter_batch_slices
from holdfast.llm.documents import null_to_empty
from holdfast.llm.scratch import materialise
from holdfast.llm.warc_format import RECORD_END, MalformedRecordError
from holdfast.operators.skew import lookup_join

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BATCH_BYTES = 4 << 20

_ARCHIVE_SCHEMA = pa.schema({"path": pa.string(), "n_records": pa.int64()})
_NORMALISED_SCHEMA = pa.schema(
    {
        "original": pa.string(),
        "path": pa.string(),
        "index": pa.string(),
        "n_records": pa.int64(),
        "n_bytes": pa.int64(),
        "error": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def find_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively list the ``path`` of every ``.warc.gz`` file under ``input_dir``."""
    files = spark.read.load(
        input_dir, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    return files.select("path")


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 1 << 30,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html``, and return the manifest.

    Each file is a single gzip stream (fastest level) holding about ``archive_bytes`` of
    uncompressed records. Identical payloads of at least ``min_revisit_bytes`` are deduplicated:
    pages with the largest id (nulls rank lowest) become response records, and the rest become
    revisit records without a payload. Null html is written as an empty payload and a null URL as
    ``about:blank``. Duplicate rows are not dropped.
    """
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    payload = null_to_empty("html").cast("binary")
    rows = pages.select(
        col("page_id").cast("long"),
        "url",
        payload.alias("payload"),
        F.sha1(payload).alias("sha1"),
    )
    duplicates = materialise(
        rows.where(length("payload") >= min_revisit_bytes)
        .groupBy("sha1")
        .agg(F.max("page_id").alias("original"), count("*").alias("n"))
        .where("n > 1")
    )
    rows = lookup_join(
        rows, duplicates, "sha1", spread_by="page_id", how="left"
    ).selectExpr(
        "page_id",
        "url",
        "payload",
        "sha1",
        "if(original <=> page_id, NULL, original) AS refers_to",
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _build_page_record(page, date)
            for batch in batches
            for batch_slice in iter_batch_slices(
                byte_lengths(batch["payload"]), _BATCH_BYTES
            )
            for page in batch[batch_slice].to_pylist()
        )
        for first in records:
            path = f"{output_dir}/{uuid.uuid4().hex}.warc.gz"
            n_records = _write_stream(
                path, itertools.chain([first], records), archive_bytes
            )
            yield pa.record_batch([[path], [n_records]], _ARCHIVE_SCHEMA)

    return materialise(
        rows.mapInArrow(write_partition, from_arrow_schema(_ARCHIVE_SCHEMA))
    )


def normalise_archives(
    archives: DataFrame, output_dir: str, compression_level: int = 6
) -> DataFrame:
    """Rewrite each distinct non-null ``path`` into ``output_dir`` with one gzip member per record.

    Returns one row per file: the ``original`` path, the new ``path``, the ``index``, ``n_records``,
    ``n_bytes`` and ``error``. Record bytes are unchanged. The index has one JSON line per record
    with its ``offset``, ``length``, ``type``, ``id`` and ``url``. For a corrupt file, records up to
    the corruption are kept and ``error`` describes the failure. Each task buffers one compressed
    record at a time.
    """
    paths = materialise(archives.select("path").dropna().distinct())

    def normalise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [
                _normalise_archive(path, output_dir, compression_level)
                for path in batch["path"].tolist()
            ]
            yield pa.RecordBatch.from_pylist(results, _NORMALISED_SCHEMA)

    partitioned = paths.repartitionByRange(max(paths.count(), 1), "path")
    return materialise(
        partitioned.mapInArrow(
            normalise_partition, from_arrow_schema(_NORMALISED_SCHEMA)
        )
    )


def read_records(
    manifest: DataFrame, with_payload: bool = True, split_bytes: int = 64 << 20
) -> DataFrame:
    """Read records from normalised archives by index, in input splits of ``split_bytes``.

    ``payload`` is the undecoded body after the HTTP header; ``payload_bytes`` and the base32 SHA-1
    ``payload_digest`` are computed from it. A revisit record has a null payload and reports the
    size and digest of the page it ``refers_to``. Page ids are null in archives from other writers.
    """
    splits = manifest.where("n_bytes > 0").select(
        "path",
        "index",
        expr(f"explode(sequence(0L, n_bytes - 1, {split_bytes}L)) AS start"),
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for split in (split for batch in batches for split in batch.to_pylist()):
            offsets = range(split["start"], split["start"] + split_bytes)
            for offset, raw in _iter_indexed_records(
                split["path"], split["index"], offsets
            ):
                record = {"path": split["path"], "offset": offset, **_parse_record(raw)}
                buffer.append(record if with_payload else record | {"payload": None})
                buffered_bytes += len(raw)
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
                    buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)

    partitioned = splits.repartitionByRange(max(splits.count(), 1), "path", "start")
    return partitioned.mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))


def _build_page_record(page: dict[str, Any], date: str) -> bytes:
    is_revisit = page["refers_to"] is not None
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(page["payload"]),
    }
    payload = b"" if is_revisit else page["payload"]
    block = warc_format.format_header("HTTP/1.1 200 OK", http_fields) + payload
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(page["page_id"], page["sha1"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", _URI_PUNCTUATION),
        "WARC-Payload-Digest": f"sha1:{warc_format.encode_base32(bytes.fromhex(page['sha1']))}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": (
            _make_record_id(page["refers_to"], page["sha1"]) if is_revisit else None
        ),
        "Page-ID": page["page_id"],
        "Refers-To-Page-ID": page["refers_to"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return warc_format.format_header("WARC/1.1", fields) + block + RECORD_END


def _make_record_id(page_id: int | None, sha1: str) -> str:
    """Build a deterministic id, so a revisit can reference a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}:{sha1}').urn}>"


def _write_stream(path: str, records: Iterable[bytes], max_bytes: int) -> int:
    n_records = 0
    with (
        warc_format.create_file(path) as file,
        gzip.GzipFile("", "wb", 1, file, mtime=0) as stream,
    ):
        for n_records, record in enumerate(records, 1):
            max_bytes -= stream.write(record)
            if max_bytes <= 0:
                break
    return n_records


def _normalise_archive(source_path: str, output_dir: str, level: int) -> dict[str, Any]:
    # The hash prefix avoids collisions between same-named files from different directories.
    prefix = hashlib.sha256(source_path.encode()).hexdigest()[:16]
    path = f"{output_dir}/{prefix}-{source_path.rpartition('/')[2]}"
    result = {
        "original": source_path,
        "path": path,
        "index": f"{path}.idx",
        "n_records": 0,
        "n_bytes": 0,
    }
    with (
        warc_format.open_file(source_path) as source,
        warc_format.create_file(result["index"]) as index,
        warc_format.create_file(path) as archive,
    ):
        try:
            for fields, member in _iter_gzip_members(
                gzip.GzipFile(fileobj=source, mode="rb"), level
            ):
                entry = {
                    "offset": result["n_bytes"],
                    "length": len(member),
                    "type": fields.get("warc-type"),
                    "id": fields.get("warc-record-id"),
                    "url": fields.get("warc-target-uri"),
                }
                index.write(f"{json.dumps(entry)}\n".encode())
                result["n_bytes"] += archive.write(member)
                result["n_records"] += 1
        except (MalformedRecordError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            result["error"] = str(error)
    return result


def _iter_gzip_members(
    stream: BinaryIO, level: int
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields and the record compressed as a gzip member."""
    while header := warc_format.read_header(stream):
        fields = warc_format.parse_header_fields(header)
        chunks = itertools.chain(
            [header], warc_format.read_block(stream, fields), [RECORD_END]
        )
        compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
        yield fields, b"".join(map(compressor.compress, chunks)) + compressor.flush()


def _iter_indexed_records(
    path: str, index_path: str, offsets: range
) -> Iterator[tuple[int, bytes]]:
    with (
        warc_format.open_file(index_path) as lines,
        warc_format.open_file(path) as archive,
    ):
        for entry in map(json.loads, lines):
            if entry["offset"] >= offsets.stop:
                return
            if entry["offset"] >= offsets.start:
                archive.seek(entry["offset"])
                yield entry["offset"], zlib.decompress(
                    archive.read(entry["length"]), _GZIP_WBITS
                )


def _parse_record(record: bytes) -> dict[str, Any]:
    header, payload = warc_format.split_header(record[: -len(RECORD_END)])
    fields = warc_format.parse_header_fields(header)
    http_fields = {}
    if fields.get("content-type", "").startswith("application/http"):
        header, payload = warc_format.split_header(payload)
        http_fields = warc_format.parse_header_fields(header)
    if fields.get("warc-type") == "revisit":
        digest = fields.get("warc-payload-digest", "").partition("sha1:")[2] or None
        payload = None
        size = _parse_int(http_fields.get("content-length"))
    else:
        digest = warc_format.encode_base32(hashlib.sha1(payload).digest())
        size = len(payload)
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "url": fields.get("warc-target-uri"),
        "page_id": _parse_int(fields.get("page-id")),
        "refers_to": _parse_int(fields.get("refers-to-page-id")),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and text.removeprefix("-").isdecimal() else None
