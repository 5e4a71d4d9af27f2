"""Tests for WARC read/write round trips. The corrupt archives are synthetic."""

import base64
import gzip
import hashlib
import io
import random

import pytest
from pyspark.sql.functions import col, length

from tallyhouse.llm.queries import WARC_ROUND_TRIP_SQL, warc_round_trip
from tallyhouse.llm.warc import read_warc, resolve_revisits, write_warc
from tallyhouse.llm.warc_format import WarcError, read_records, encode_record
from tests.llm.corpus import connect_duckdb, with_clashing_columns
from tests.support import assert_same_rows, collect_sorted_rows

MEMBER = encode_record({"WARC-Type": "resource"}, b"hello", 6)


def pages(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(2)
    )


def replace_in_member(old, new):
    return gzip.compress(gzip.decompress(MEMBER).replace(old, new))


class ShortReadStream(io.BytesIO):
    def read(self, size):
        return super().read(min(size, 7))


@pytest.mark.parametrize("stream", [io.BytesIO, ShortReadStream])
def test_records_are_length_delimited_and_readable_by_offset(stream):
    blocks = [
        b"",
        b"\r\n\r\nWARC/1.1\r\n\r\n",
        MEMBER,
        random.Random(1).randbytes(100_000),
        bytes(3_000_000),
    ]
    archive = b"".join(
        encode_record({"WARC-Type": "resource"}, block, 6) for block in blocks
    )
    records = list(read_records(stream(archive)))
    assert [record.payload for record in records] == blocks
    assert [
        next(read_records(io.BytesIO(archive[record.offset :]))).block
        for record in records
    ] == blocks


def test_reads_records_from_third_party_writers():
    digest = base64.b32encode(hashlib.sha1(b"body").digest())
    record = b"WARC/1.0\r\nwarc-type: response\r\nContent-Type:\r\n application/http\r\nWARC-Payload-Digest: sha1:"
    record += (
        digest + b"\r\nContent-Length: 23\r\n\r\nHTTP/1.1 200 OK\r\n\r\nbody\r\n\r\n"
    )
    assert [
        parsed.payload for parsed in read_records(io.BytesIO(gzip.compress(record)))
    ] == [b"body"]


@pytest.mark.parametrize(
    "damaged, complaint",
    [
        (MEMBER[:-3], "cut off"),
        (MEMBER[:-8] + bytes(8), "incorrect data check"),
        (b"trailing junk", "incorrect header"),
        (replace_in_member(b"hello", b"jello"), "block-digest does not match"),
        (
            replace_in_member(b"WARC-Type: resource", b"WARC-Payload-Digest: sha1:AA"),
            "payload-digest does not match",
        ),
        (replace_in_member(b"Length: 5", b"Length: 4"), "does not end where"),
        (replace_in_member(b"Length: 5", b"Length: 50"), "shorter than"),
        (replace_in_member(b"Length: 5", b"Length: -5"), "no valid Content-Length"),
        (gzip.compress(gzip.decompress(MEMBER * 2)), "does not end where"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_corrupt_record_error_includes_byte_offset(damaged, complaint):
    with pytest.raises(WarcError, match=f"byte {len(MEMBER)}: .*{complaint}"):
        list(read_records(io.BytesIO(MEMBER + damaged)))


def test_round_trips_edge_case_rows(spark, tmp_path):
    large_html = "é" * 50
    small_html = "x" * 99
    long_html = "<p>long</p>\r\n\r\n" * 400_000
    rows = [
        (5, "a", large_html),
        (3, None, large_html),
        (3, None, large_html),
        (None, "c", large_html),
    ]
    rows += [(9, "d e\r\nContent-Length: 1", large_html)]
    rows += [
        (10, "f", small_html),
        (11, "g", small_html),
        (12, "h", None),
        (13, "i", ""),
        (14, "j", long_html),
        (15, "k", long_html),
    ]
    output_dir = tmp_path / "with space"
    archives = write_warc(
        pages(spark, rows), str(output_dir), archive_bytes=900
    ).collect()
    records_df = read_warc(spark, str(output_dir))

    refers_to = {5: 3, None: 3, 9: 3, 15: 14}
    record_types = {
        page_id: "revisit" if page_id in refers_to else "response"
        for page_id, _, _ in rows
    }
    expected = [
        (page_id, html or "", record_types[page_id], refers_to.get(page_id))
        for page_id, _, html in rows
    ]
    assert_same_rows(
        resolve_revisits(records_df, html=col("payload").cast("string")).collect(),
        expected,
    )
    assert {path.name for path in output_dir.iterdir()} == {
        row.archive for row in archives
    } and len(archives) > 2
    assert len(set(collect_sorted_rows(records_df, "record_id"))) == len(rows)
    assert {(3, "about:blank", 100), (9, "d%20e%0D%0AContent-Length:%201", 0)} < set(
        collect_sorted_rows(records_df, "page_id", "url", "length(payload)")
    )
    with pytest.raises(FileExistsError):
        write_warc(pages(spark, rows), str(output_dir))


def test_empty_input(spark, tmp_path):
    assert write_warc(pages(spark, []), str(tmp_path / "warc")).collect() == []
    assert (
        resolve_revisits(
            read_warc(spark, str(tmp_path / "warc")), size=length("payload")
        ).collect()
        == []
    )


def test_warc_round_trip_matches_reference_sql(spark, sample_dir):
    data_dir = sample_dir("sf0.01")
    assert_same_rows(
        warc_round_trip(spark, data_dir).collect(),
        connect_duckdb(data_dir).sql(WARC_ROUND_TRIP_SQL).fetchall(),
    )
