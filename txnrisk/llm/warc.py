"""Write web pages to WARC archives and read them back, recovering valid records from corrupt files.

Tasks stream archives through `pyarrow.fs`, so they can be stored on a shared filesystem, HDFS, S3 or GCS.
"""

import logging
import re
import uuid
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txnrisk.errors import JobError
from txnrisk.llm.arrays import SLICE_BYTES, slice_by_weight
from txnrisk.llm.corpus import deduplicate_by_id
from txnrisk.llm.warc_records import (
    CorruptRange,
    Record,
    format_record,
    compress_gzip_member,
    salvage,
)
from txnrisk.operators.lookup import LookupTable
from txnrisk.sources.files import exists, make_folder, qualify_path, require_input
from txnrisk.sources.scratch import checkpoint
from txnrisk.sources.tables import write_table

log = logging.getLogger(__name__)

PAGE_ID_FIELD = "page-id"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"

# Maximum record size in bytes. Limits the reader's memory use on corrupt or malicious archives.
LARGEST_RECORD = 256 << 20

# Size of the byte range each task reads, as a multiple of the maximum record size.
RECORDS_PER_RANGE = 8

ARCHIVE_CONTENTS_SCHEMA = """archive string, offset bigint, length bigint, damage string, record_type string, record_id string,
    url string, refers_to string, fields map<string, string>, payload binary"""


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    compress: bool = True,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per row of `page_id`, `url` and `html` to a new or empty folder.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the lowest id is the response, and
    the others are revisit records that refer to it. Each task writes one archive to a temporary file and renames
    it on completion, so task retries are idempotent. Returns `archive`, `records`, `bytes` and
    `largest_record`, the uncompressed record size that `read_warc` must allow to read the whole archive.

    A null html becomes an empty payload, and payloads are never truncated. A null or empty url becomes
    about:blank, and spaces and control characters in a url are percent-encoded. Rows with a null id are
    dropped, rows are deduplicated by id, and other columns are ignored. Empty input leaves the folder empty.
    """
    spark = pages.sparkSession
    if exists(spark, f"{folder}/*"):
        raise JobError(f"{folder} is not empty")
    make_folder(spark, folder)

    df = deduplicate_by_id(
        pages.select(
            F.col("page_id").cast("bigint"), F.col("url").cast("string"), "html"
        ),
        "page_id",
    )
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    payload_columns = {
        "payload": payload,
        "size": F.length(payload),
        "digest": F.sha2(payload, 256),
    }
    df = df.withColumns({**payload_columns, "url": F.make_valid_utf8("url")}).drop(
        "html"
    )
    by_digest = df.where(F.col("size") >= min_revisit_bytes).groupBy("digest")
    originals = (
        by_digest.agg(F.min("page_id").alias("original"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    records = LookupTable.of(originals, ["digest"]).join(df, "left")

    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write = partial(_write_archive, qualify_path(spark, folder), date, compress)
    return checkpoint(
        records.mapInArrow(
            write, "archive string, records bigint, bytes bigint, largest_record bigint"
        )
    )


def read_warc(
    spark: SparkSession, source: str, largest_record: int = LARGEST_RECORD
) -> DataFrame:
    """Read the archives in a folder, file or glob, returning one row per valid record or corrupt byte range.

    Every row has `archive`, `offset` and `length`. Corrupt ranges add only `damage`, the failure
    reason. Valid records add `record_type`, `record_id`, `url`, `refers_to`, all header `fields`, and `payload`.

    Archives may be uncompressed or gzipped per record. Each record's gzip checksum, header, length and block
    digest are validated, and a failure does not affect later records. Records over `largest_record` bytes are
    also reported as corrupt. Archives many times that size are split across several tasks.

    An empty file or folder returns no rows. Records are not deduplicated.
    """
    require_input(spark, source)
    archives = spark.read.format("binaryFile").load(source)
    starts = F.sequence(
        F.lit(0), F.col("length") - 1, F.lit(RECORDS_PER_RANGE * largest_record)
    )
    ranges = archives.where("length > 0").select(
        "path", F.explode(starts).alias("start")
    )
    schema = StructType.fromDDL(ARCHIVE_CONTENTS_SCHEMA)
    read = partial(_read_archives, to_arrow_schema(schema), largest_record)
    return ranges.repartitionByRange(
        max(ranges.count(), 1), "path", "start"
    ).mapInArrow(read, schema)


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit record's `columns` from the record it refers to, or with nulls if that record is missing."""
    is_revisit = F.col("record_type") == "revisit"
    referenced_ids = (
        records.where(is_revisit)
        .select(F.col("refers_to").alias("record_id"))
        .distinct()
    )
    referenced = (
        records.where(~is_revisit)
        .join(referenced_ids, "record_id", "left_semi")
        .dropDuplicates(["record_id"])
    )
    originals = referenced.select(
        F.col("record_id").alias("refers_to"), F.struct(*columns).alias("_original")
    )
    joined = LookupTable.of(originals, ["refers_to"]).join(records, "left")
    resolved = {
        name: F.when(is_revisit, F.col("_original")[name]).otherwise(F.col(name))
        for name in columns
    }
    return joined.withColumns(resolved).drop("_original")


def load_warc(
    spark: SparkSession, source: str, table: str, quarantine: str
) -> DataFrame:
    """Load archives into a Parquet table in one pass, list corrupt ranges in `quarantine`, and return valid records."""
    contents = write_table(read_warc(spark, source), table)
    corrupt_ranges = contents.where(F.col("damage").isNotNull()).select(
        "archive", "offset", "length", "damage"
    )
    count, corrupt_bytes = (
        write_table(corrupt_ranges, quarantine)
        .agg(F.count("*"), F.sum("length"))
        .first()
    )
    if count:
        log.warning(
            "%d gaps of %d bytes in all are listed in %s",
            count,
            corrupt_bytes,
            quarantine,
        )
    return contents.where(F.col("damage").isNull()).drop("damage")


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    """Return the PyArrow filesystem and path for a Hadoop-style URI, which is not percent-encoded."""
    uri_prefix, path = re.fullmatch(
        r"(\w+:(?://[^/]*)?)(.*)", location, re.DOTALL
    ).groups()
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri_prefix) + quote(path))


def _write_archive(
    folder: str, date: str, compress: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = (
        chunk
        for batch in batches
        for chunk in slice_by_weight(batch, batch["size"].to_numpy(), SLICE_BYTES)
    )
    pages = (page for chunk in chunks for page in chunk.to_pylist())
    if (first_page := next(pages, None)) is None:
        return
    task = TaskContext.get()
    name = f"part-{task.partitionId():05}.warc{'.gz' * compress}"
    fs, path = _resolve_filesystem(folder)
    temp_path = f"{path}/_{name}.attempt-{task.taskAttemptId()}"
    record_count = size = max_record_size = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=SLICE_BYTES
    ) as archive:
        for page in chain([first_page], pages):
            record = _format_page_record(page, folder, date)
            record_count, max_record_size = record_count + 1, max(
                max_record_size, len(record)
            )
            size += archive.write(compress_gzip_member(record) if compress else record)
    fs.move(temp_path, f"{path}/{name}")
    yield pa.record_batch(
        {
            "archive": [f"{folder}/{name}"],
            "records": [record_count],
            "bytes": [size],
            "largest_record": [max_record_size],
        }
    )


def _format_page_record(page: dict, folder: str, date: str) -> bytes:
    def make_record_id(page_id: int) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{folder}#{page_id}').urn}>"

    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7F]",
            lambda match: quote(match[0]),
            page["url"] or "about:blank",
        ),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
        PAGE_ID_FIELD.title(): page["page_id"],
    }
    http_header = HTTP_HEADER_TEMPLATE.format(page["size"]).encode()
    if page["original"] in (None, page["page_id"]):
        return format_record(fields, http_header + page["payload"], compress=False)
    fields |= {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(page["original"]),
    }
    return format_record(fields, http_header, compress=False)


def _read_archives(
    schema: pa.Schema, largest_record: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for split in (split for batch in batches for split in batch.to_pylist()):
        rows, buffered_bytes = [], 0
        for entry in _read_records_in_range(
            split["path"], split["start"], largest_record
        ):
            rows.append({"archive": split["path"], **_record_to_row(entry)})
            buffered_bytes += entry.length + len(rows[-1].get("payload", b""))
            if buffered_bytes >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)


def _read_records_in_range(
    location: str, start: int, largest_record: int
) -> Iterator[Record | CorruptRange]:
    """Yield the records and corrupt ranges that start within one task's byte range.

    Scanning begins well before the range, so a record embedded in a payload is not mistaken for a real one.
    """
    fs, path = _resolve_filesystem(location)
    with fs.open_input_file(path) as archive:
        for entry in salvage(
            archive, largest_record, max(start - 2 * largest_record, 0)
        ):
            if entry.offset >= start + RECORDS_PER_RANGE * largest_record:
                return
            if entry.offset >= start:
                yield entry


def _record_to_row(entry: Record | CorruptRange) -> dict:
    if isinstance(entry, CorruptRange):
        return entry._asdict()
    return {
        "offset": entry.offset,
        "length": entry.length,
        "record_type": entry.fields["warc-type"],
        "record_id": entry.fields["warc-record-id"],
        "url": entry.fields.get("warc-target-uri"),
        "refers_to": entry.fields.get("warc-refers-to"),
        "fields": list(entry.fields.items()),
        "payload": entry.payload,
    }
