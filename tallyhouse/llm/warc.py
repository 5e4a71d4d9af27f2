"""Write pages to WARC archives and read them back, one task per file.

Tasks open files through Arrow filesystems, so the folder can be on a shared mount, HDFS or an object store.
"""

from __future__ import annotations

import itertools
import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, struct
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.steps import checkpoint_step
from tallyhouse.llm.warc_format import (
    WarcRecord,
    WarcError,
    read_records,
    encode_record,
)
from tallyhouse.sinks.folders import Folder, ManagedFolder

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_BUFFER_BYTES = 4 << 20

_ARCHIVE_SCHEMA = pa.schema(
    {"archive": pa.string(), "records": pa.int64(), "bytes": pa.int64()}
)
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "refers_to_record": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 1 << 30,
    compression_level: int = 3,
    date: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new or empty folder.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest ``page_id`` gets a response
    record and the other pages get revisit records that reference it and omit the payload. Null HTML is treated as
    empty, a null ``url`` becomes ``about:blank``, and whitespace and control characters in URLs are percent-encoded.
    A null ``page_id`` sorts last. Duplicate rows each get their own record of the same type. Other columns are
    ignored, and empty input produces no archives.

    Archives roll over at roughly ``archive_bytes``. They are written to a staging folder, and only the output of
    task attempts that Spark accepts is moved into place. Returns one row per ``archive`` with its ``records`` and
    ``bytes``.
    """
    target = Folder(pages.sparkSession, folder)
    if target.names():
        raise FileExistsError(f"{folder} is not empty")
    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    records = _plan_records(pages, min_revisit_bytes)
    staging = ManagedFolder(target, "_drafts").create()
    staging_uri, target_uri = staging.uri, target.uri

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = _members(_rows(batches), timestamp, compression_level)
        yield pa.RecordBatch.from_pylist(
            list(_write_archives(members, staging_uri, archive_bytes)), _ARCHIVE_SCHEMA
        )

    def commit_archives(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (fs, source), (_, destination) = FileSystem.from_uri(
            staging_uri
        ), FileSystem.from_uri(target_uri)
        for batch in batches:
            for name in batch["archive"].to_pylist():
                if (
                    fs.get_file_info(
                        final_path := posixpath.join(destination, name)
                    ).type
                    == FileType.NotFound
                ):
                    fs.move(posixpath.join(source, name), final_path)
            yield batch

    try:
        staged_archives = checkpoint_step(
            records.mapInArrow(write_partition, from_arrow_schema(_ARCHIVE_SCHEMA))
        )
        return checkpoint_step(
            staged_archives.mapInArrow(commit_archives, staged_archives.schema)
        )
    finally:
        staging.remove()


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read every record from the ``*.warc.gz`` files in a folder, with its main headers and ``payload``.

    Framing and digests are verified; a corrupt archive fails the job, reporting its name and the record's offset.
    Revisit records have an empty payload and reference their response in ``refers_to_record``. ``page_id`` is null
    for archives written by other tools. A folder with no archives returns an empty DataFrame.
    """
    archives = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(folder)
    )
    return archives.select("_metadata.file_path").mapInArrow(
        _read_archives, from_arrow_schema(_RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame, **measures: Column) -> DataFrame:
    """Join revisit records to their responses and return measures of each record's full payload.

    Returns ``page_id``, the measures, ``record_type`` and ``refers_to`` (the response's page id). Measures are
    expressions over ``payload``, evaluated before the join to avoid shuffling payloads. A revisit whose response is
    missing or has a different digest gets nulls.
    """
    measure_cols = [measure.alias(name) for name, measure in measures.items()]
    key_cols = ["record_id", "refers_to_record", col("payload_digest").alias("digest")]
    records = checkpoint_step(
        records.select(
            "page_id", "record_type", *key_cols, struct(*measure_cols).alias("measures")
        )
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    originals = records.where(~is_revisit)
    targets = originals.selectExpr(
        "record_id as refers_to_record", "digest", "page_id as refers_to", "measures"
    )
    revisits = (
        records.where(is_revisit)
        .drop("measures")
        .join(targets, ["refers_to_record", "digest"], "left")
    )
    resolved = originals.unionByName(revisits, allowMissingColumns=True)
    return resolved.select("page_id", "measures.*", "record_type", "refers_to")


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Annotate each page with the ``response`` it revisits, if any, and sort so that duplicate rows are adjacent."""
    df = pages.selectExpr(
        "cast(page_id as long) as page_id",
        "make_valid_utf8(coalesce(url, 'about:blank')) as url",
        "cast(coalesce(html, '') as binary) as payload",
    ).selectExpr("*", "sha2(payload, 256) as digest", "length(payload) as size")
    first_page = F.min(struct(isnull("page_id"), "page_id", "url")).alias("response")
    payloads = (
        df.where(col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(first_page, count("*").alias("pages"))
    )
    df = df.join(
        checkpoint_step(payloads.where("pages > 1").drop("pages")), "digest", "left"
    )
    is_revisit = "response is not null and not (page_id <=> response.page_id)"
    return df.selectExpr(
        "page_id",
        "url",
        "digest",
        "size",
        f"if({is_revisit}, response, null) as response",
        f"if({is_revisit}, x'', payload) as payload",
    ).sortWithinPartitions("digest", "page_id", "url")


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from batch.slice(start, 256).to_pylist()


def _members(rows: Iterable[dict], timestamp: str, level: int) -> Iterator[bytes]:
    """Encode each row as a WARC record in its own gzip member.

    Record ids are derived from the page and payload so that a revisit can reference a response written elsewhere.
    """

    def make_record_id(page: dict, digest: str) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page["url"]} {page["page_id"]} {timestamp} {digest}').urn}>"

    previous_id = None
    for row in rows:
        record_id = make_record_id(row, row["digest"])
        response = row["response"]
        headers = {
            "WARC-Type": "revisit" if response else "response",
            "WARC-Record-ID": (
                f"<{uuid.uuid4().urn}>" if record_id == previous_id else record_id
            ),
            "WARC-Date": timestamp,
            "WARC-Target-URI": _escape_header_url(row["url"]),
            "WARC-Payload-Digest": f"sha256:{row['digest']}",
            "Content-Type": "application/http; msgtype=response",
            "Page-ID": row["page_id"],
        }
        if response:
            headers |= {
                "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
                "WARC-Refers-To": make_record_id(response, row["digest"]),
                "WARC-Refers-To-Target-URI": _escape_header_url(response["url"]),
                "WARC-Refers-To-Date": timestamp,
            }
        previous_id = record_id
        yield encode_record(
            headers,
            _HTTP_HEADER_TEMPLATE.format(row["size"]).encode() + row["payload"],
            level,
        )


def _escape_header_url(url: str) -> str:
    return re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)


def _write_archives(
    members: Iterator[bytes], folder_uri: str, archive_bytes: int
) -> Iterator[dict]:
    fs, folder = FileSystem.from_uri(folder_uri)
    for first_member in members:
        name = f"{uuid.uuid4().hex}.warc.gz"
        record_count = 0
        size = 0
        with fs.open_output_stream(
            posixpath.join(folder, name), None, _BUFFER_BYTES
        ) as archive:
            for member in itertools.chain([first_member], members):
                record_count, size = record_count + 1, size + archive.write(member)
                if size >= archive_bytes:
                    break
        yield {"archive": name, "records": record_count, "bytes": size}


def _read_archives(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for uri in (row["file_path"] for row in _rows(batches)):
        fs, path = FileSystem.from_uri(uri)
        with fs.open_input_stream(path, None, _BUFFER_BYTES) as archive:
            try:
                for record in read_records(archive):
                    rows.append(_record_to_row(uri, record))
                    if (
                        buffered_bytes := buffered_bytes + len(record.block) + 1000
                    ) >= _BUFFER_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                        rows, buffered_bytes = [], 0
            except WarcError as error:
                raise WarcError(f"{uri}: {error}") from error
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _record_to_row(archive_uri: str, record: WarcRecord) -> dict:
    get_header = record.headers.get
    return {
        "archive": archive_uri,
        "offset": record.offset,
        "record_id": get_header("warc-record-id"),
        "record_type": get_header("warc-type"),
        "page_id": int(get_header("page-id")) if get_header("page-id") else None,
        "url": get_header("warc-target-uri"),
        "date": get_header("warc-date"),
        "refers_to_record": get_header("warc-refers-to"),
        "payload_digest": get_header("warc-payload-digest"),
        "payload": record.payload,
    }
