"""Write pages as compressed WARC archives, and read such archives in parallel by byte range.

Spark treats gzip files as unsplittable. A WARC file is a sequence of gzip members, however, so each task here takes
a byte range, finds the first member in it, and reads the records that start in that range. No index is needed.

Tasks open files with PyArrow, so the directory must be on a shared file system that PyArrow supports.
"""

import io
import os
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from millcast.llm.batches import CHUNK_BYTES, iter_chunks, configure_udf_execution
from millcast.llm.tables import store
from millcast.llm.warc_format import WarcReader, WarcRecord, encode_member
from millcast.operators.joins import join_lookup
from millcast.sources import storage

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BUFFER_BYTES = 1 << 20

_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "url": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.string(),
        "payload": pa.binary(),
    }
)


def write_warc(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    level: int = 3,
) -> int:
    """Write one record per row (``page_id``, ``url``, ``html``) to a new directory and return the record count.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is written as
    a response, and the others as revisit records that refer to it and have no payload. The id is stored in the
    ``Page-ID`` field.

    Null html becomes an empty payload, and a null url becomes ``about:blank``. Null ids rank last. Duplicate rows
    produce duplicate records. Empty input produces a directory with no archives. Each task writes one temporary file
    and renames it on completion, so a retried task overwrites its output instead of adding another file.
    """
    configure_udf_execution()
    spark = pages.sparkSession
    if storage.list_dir(spark, output_dir):
        raise FileExistsError(f"{output_dir} isn't empty")
    output_dir = storage.qualify_path(spark, output_dir)
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for chunk in iter_chunks(batch["payload"])
            for row in batch[chunk].to_pylist()
        )
        if (first_row := next(rows, None)) is None:
            return
        file_system, location = _resolve_filesystem(output_dir)
        file_system.create_dir(location)
        temp_path = f"{location}/.{uuid.uuid4().hex}.open"
        records_written = 0
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=_BUFFER_BYTES
        ) as stream:
            for row in chain([first_row], rows):
                stream.write(encode_member(*_build_record(row, warc_date), level))
                records_written += 1
        file_system.move(
            temp_path, f"{location}/part-{TaskContext.get().partitionId():05d}.warc.gz"
        )
        yield pa.record_batch({"records": [records_written]})

    record_counts_df = _with_original_ids(pages, min_revisit_bytes).mapInArrow(
        write_partition, "records long"
    )
    total_records = record_counts_df.agg(F.sum("records")).first()[0] or 0
    storage.touch(spark, f"{output_dir}/_SUCCESS")
    return total_records


def read_warc(
    spark: SparkSession,
    path: str,
    split_bytes: int = 32 << 20,
    skip_damaged: bool = False,
) -> DataFrame:
    """Read the ``*.warc.gz`` files at a path or glob into one row per record, using one task per ``split_bytes``.

    The columns are the ``path`` and ``offset`` of the record's gzip member, ``record_type``, ``record_id``,
    ``refers_to``, ``url``, all ``fields`` keyed by lowercase name, ``http_headers`` and ``payload``. Missing values
    are null. A corrupt or truncated member fails the job, or is skipped if ``skip_damaged`` is set.
    """
    if split_bytes < 1:
        raise ValueError("split_bytes must be at least 1")
    configure_udf_execution()
    files_df = (
        spark.read.load(path, "binaryFile", pathGlobFilter="*.warc.gz")
        .select("path", "length")
        .where("length > 0")
    )
    ranges_df = files_df.withColumn(
        "start",
        F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))),
    )

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            stop = min(row["start"] + split_bytes, row["length"])
            yield from _to_record_batches(
                _read_range(**row, stop=stop, skip_damaged=skip_damaged)
            )

    return ranges_df.repartition(max(ranges_df.count(), 1)).mapInArrow(
        read_ranges, from_arrow_schema(_RECORD_SCHEMA)
    )


def _with_original_ids(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return pages with ``payload``, ``digest`` and ``original``, the id of the first page if this one duplicates it."""
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    hashed_df = pages.select(
        "page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest")
    )
    eligible_df = hashed_df.where(F.octet_length("payload") >= min_revisit_bytes)
    originals_df = (
        eligible_df.groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
        .where("n > 1")
    )
    original_id = F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.col("first"))
    return join_lookup(hashed_df, store(originals_df, "payloads"), ["digest"]).select(
        *hashed_df.columns, original_id.alias("original")
    )


def _build_record(page: dict, warc_date: str) -> tuple[dict, bytes]:
    """Return the header fields and content block of a page's WARC record."""

    def make_record_id(page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}:{page['digest']}').urn}>"

    is_revisit = page["original"] is not None
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]",
            lambda match: quote(match[0]),
            page["url"] or "about:blank",
        ),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": make_record_id(page["original"]) if is_revisit else None,
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_header_template = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    return fields, http_header_template % len(page["payload"]) + (
        b"" if is_revisit else page["payload"]
    )


def _read_range(
    path: str, length: int, start: int, stop: int, skip_damaged: bool
) -> Iterator[tuple]:
    file_system, location = _resolve_filesystem(path)
    with io.BufferedReader(
        file_system.open_input_file(location), _BUFFER_BYTES
    ) as stream:
        try:
            for member in WarcReader(stream, length).members(start, stop, skip_damaged):
                yield from (
                    (path, member.offset, *_record_to_row(record))
                    for record in member.records
                )
        except ValueError as error:
            raise ValueError(f"{path}: {error}") from error


def _record_to_row(record: WarcRecord) -> tuple:
    header_values = map(
        record.fields.get,
        ("warc-type", "warc-record-id", "warc-refers-to", "warc-target-uri"),
    )
    return *header_values, record.fields, *record.http_parts()


def _to_record_batches(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    """Group rows into batches of about ``CHUNK_BYTES``, estimating each row as its payload size plus 1 KiB."""
    while True:
        batch, size = [], 0
        while size < CHUNK_BYTES and (row := next(rows, None)):
            batch.append(row)
            size += len(row[-1]) + 1024
        if not batch:
            return
        yield pa.RecordBatch.from_struct_array(
            pa.array(batch, pa.struct(_RECORD_SCHEMA))
        )


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow file system and path for a Hadoop-style path (with a scheme, not percent-encoded)."""
    scheme, rest = path.split(":", 1)
    if scheme == "file":
        return fs.LocalFileSystem(), os.path.normpath(rest)
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )
