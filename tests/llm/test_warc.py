"""Test writing WARC archives and recovering records from corrupt ones. All pages and corruption are synthetic."""

import base64
import gzip
import hashlib
import random
from datetime import UTC, datetime
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.llm.corpora import EDGE_CASE_TEXTS, make_random_text, add_dirty_data, table
from txnrisk.errors import JobError
from txnrisk.llm import queries
from txnrisk.llm.warc import load_warc, read_warc, resolve_revisits, write_warc
from txnrisk.llm.warc_records import CorruptRange, Record, format_record, salvage

WARC_HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:test>",
    "WARC-Date": "2024-01-01T00:00:00Z",
}
BLOCKS = [make_random_text(random.Random(seed), 30).encode() for seed in range(6)]


def recover_records(data, largest_record=1 << 24):
    entries = list(salvage(pa.BufferReader(data), largest_record))
    byte_ranges = sorted({(entry.offset, entry.length) for entry in entries})
    assert [0, *(offset + length for offset, length in byte_ranges)] == [
        *(offset for offset, _ in byte_ranges),
        len(data),
    ]
    return entries


def make_pages_df(spark, htmls, urls=None):
    urls = urls or [f"https://example.com/{page_id}" for page_id in range(len(htmls))]
    ids = pa.array(range(len(htmls)), pa.int64())
    return table(
        spark,
        page_id=ids,
        url=pa.array(urls, pa.string()),
        html=pa.array(htmls, pa.string()),
    )


@settings(
    deadline=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.too_slow],
    max_examples=300,
)
@given(
    st.booleans(),
    st.floats(0, 1),
    st.integers(0, 700),
    st.binary(max_size=20) | st.just(b"WARC/1.1\r\n\x1f\x8b\x08"),
)
def test_recovers_all_records_outside_corrupt_range(
    compress, start_fraction, num_deleted, inserted_bytes
):
    records = [format_record(WARC_HEADERS, block, compress) for block in BLOCKS]
    data = b"".join(records)
    end_offsets = list(accumulate(map(len, records)))
    start = int(start_fraction * len(data))
    intact_blocks = [
        block
        for block, end, record in zip(BLOCKS, end_offsets, records)
        if end <= start or end - len(record) >= start + num_deleted
    ]
    recovered_blocks = [
        entry.block
        for entry in recover_records(
            data[:start] + inserted_bytes + data[start + num_deleted :]
        )
        if isinstance(entry, Record)
    ]
    assert set(intact_blocks) <= set(recovered_blocks) and recovered_blocks == [
        block for block in BLOCKS if block in recovered_blocks
    ]


@pytest.mark.parametrize(
    ("spoil", "damage"),
    [
        (lambda record: record.replace(b"WARC/1.1", b"WARC/9.9"), "no version line"),
        (lambda record: record.replace(b"WARC-Date:", b"WARC-Date "), "bad header"),
        (lambda record: record[:40], "bad header"),
        (
            lambda record: record.replace(b"Content-Length: 4", b"Content-Length: 44"),
            "wrong length",
        ),
        (
            lambda record: record.replace(
                b"Content-Length: 4", b"Content-Length: 444444"
            ),
            "cut off",
        ),
        (lambda record: record.replace(b"body", b"b0dy"), "wrong digest"),
        (lambda record: gzip.compress(record)[:-8] + bytes(8), "bad gzip member"),
        (lambda record: gzip.compress(record * 100), "too large"),
        (lambda record: bytes(3 << 20), "no version line"),
    ],
)
def test_corrupt_range_reports_failure_reason(spoil, damage):
    record = format_record(WARC_HEADERS, b"body", compress=False)
    before, corrupt_range, after = recover_records(
        record + spoil(record) + record, largest_record=5000
    )
    assert (before.block, after.block) == (
        b"body",
        b"body",
    ) and corrupt_range == CorruptRange(len(record), len(spoil(record)), damage)


def test_reads_records_from_third_party_writers():
    digest = base64.b32encode(hashlib.sha1(b"body").digest())
    header = b"WARC/1.0\r\nwarc-type:resource\r\nWARC-Record-ID: <urn:a>\r\nWARC-Date: 2024\r\nNote: two\r\n lines\r\n"
    record = (
        header
        + b"WARC-Block-Digest: sha1:"
        + digest
        + b"\r\nContent-Length: 4\r\n\r\nbody\r\n\r\n"
    )
    assert [
        (entry.payload, entry.fields["note"])
        for entry in recover_records(gzip.compress(record * 2))
    ] == [(b"body", "two lines")] * 2
    assert recover_records(b"") == []


@pytest.mark.parametrize(
    ("compress", "plans"), [(True, "many_tasks"), (False, "no_broadcasts")]
)
def test_pages_round_trip_and_payloads_are_deduplicated(
    spark, tmp_path, request, compress, plans
):
    request.getfixturevalue(plans)
    nested_record = format_record(
        WARC_HEADERS, b"a record inside a page", compress=False
    ).decode()
    htmls = [
        "é" * 50,
        "é" * 50,
        "y" * 99,
        "y" * 99,
        *EDGE_CASE_TEXTS,
        nested_record,
        "\r\n\r\n",
        "long " * 500_000,
        *["é" * 50] * 20,
    ]
    urls = [
        None,
        "",
        "https://example.com/a b\r\nWARC-Type: x",
        "https://example.com/" + "ü" * 5000,
    ]
    pages_df = add_dirty_data(
        make_pages_df(spark, htmls, urls + urls[:1] * (len(htmls) - 4)),
        "digest",
        "original",
        key="page_id",
    )
    folder = f"{tmp_path}/odd name %20"
    write_stats = write_warc(
        pages_df,
        folder,
        compress=compress,
        captured_at=datetime(2024, 5, 6, tzinfo=UTC),
    ).collect()
    assert sum(row["records"] for row in write_stats) == len(htmls)
    assert sum(row["bytes"] for row in write_stats) == sum(
        file.stat().st_size for file in tmp_path.glob("*/*")
    )

    rows = sorted(
        resolve_revisits(read_warc(spark, folder)).collect(),
        key=lambda row: int(row["fields"]["page-id"]),
    )
    assert [row["payload"].decode() for row in rows] == [html or "" for html in htmls]
    assert [row["url"] for row in rows[:4]] == ["about:blank"] * 2 + [
        "https://example.com/a%20b%0D%0AWARC-Type:%20x",
        urls[3],
    ]
    for page_id, (row, html) in enumerate(zip(rows, htmls)):
        expected = (
            ("revisit", rows[0]["record_id"])
            if page_id and html == htmls[0]
            else ("response", None)
        )
        assert (row["record_type"], row["refers_to"]) == expected and row["fields"][
            "warc-date"
        ] == "2024-05-06T00:00:00Z"
    with pytest.raises(JobError, match="not empty"):
        write_warc(pages_df, folder)


def test_load_reports_corrupt_ranges_and_keeps_subsequent_records(
    spark, tmp_path, reports
):
    htmls = ["lost " * 40, "second", "lost " * 40, "cut off"]
    pages_df = spark.createDataFrame(
        pa.table({"page_id": range(4), "url": [""] * 4, "html": htmls})
    )
    write_warc(pages_df.coalesce(1), f"{tmp_path}/in")
    (archive,) = (tmp_path / "in").iterdir()
    data = archive.read_bytes()
    archive.write_bytes(data[:60] + bytes(9) + data[69:-3])

    records_df = resolve_revisits(
        load_warc(spark, f"{tmp_path}/in", f"{tmp_path}/table", f"{tmp_path}/gaps")
    )
    assert sorted(records_df.select("record_type", "payload").collect()) == [
        ("response", b"second"),
        ("revisit", None),
    ]
    first, last = spark.read.parquet(f"{tmp_path}/gaps").orderBy("offset").collect()
    assert (first["offset"], last["offset"] + last["length"], last["damage"]) == (
        0,
        len(data) - 3,
        "cut off",
    )
    assert f"2 gaps of {first['length'] + last['length']} bytes" in reports.text


def test_parallel_read_of_large_archive_matches_sequential_read(spark, tmp_path):
    rng = random.Random(1)
    nested_record = format_record(WARC_HEADERS, b"quoted", compress=False)
    records = [
        format_record(WARC_HEADERS, block, compress)
        for block in (nested_record * 3, BLOCKS[0])
        for compress in (False, True)
    ]
    data = b"".join(
        rng.choices(
            [*records, records[1][:50], bytes(20_000)],
            weights=[9, 9, 9, 9, 3, 1],
            k=300,
        )
    )
    (tmp_path / "large.warc").write_bytes(data)
    rows = (
        read_warc(spark, str(tmp_path), largest_record=1000)
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    assert sorted((row["offset"], row["length"]) for row in rows) == [
        entry[:2] for entry in recover_records(data, 1000)
    ]
    assert len({row["task"] for row in rows}) > 5


def test_empty_input_writes_no_archives(spark, tmp_path):
    assert (
        write_warc(make_pages_df(spark, []), f"{tmp_path}/out").collect()
        == read_warc(spark, f"{tmp_path}/out").collect()
        == []
    )


# These HTTP responses are synthetic.
@pytest.mark.parametrize(
    ("after_status", "payload"),
    [
        (
            b"\r\nTransfer-Encoding: chunked\r\n\r\n3\r\n<p>\r\nA;x=1\r\nten\r\nbytes\r\n0\r\n\r\n",
            b"<p>ten\r\nbytes",
        ),
        (
            b"\r\ntransfer-encoding: Chunked\r\nAge: 1\r\n\r\n1\r\na\r\n0\r\nExpires: 0\r\n\r\n",
            b"a",
        ),
        (
            b"\r\nTransfer-Encoding: chunked\r\n\r\n<p>stored decoded",
            b"<p>stored decoded",
        ),
        (b"\r\nTransfer-Encoding: chunked\r\n\r\nff\r\ncut off", b"ff\r\ncut off"),
        (b"\r\nX-Old-Transfer-Encoding: chunked\r\n\r\n0\r\n\r\n", b"0\r\n\r\n"),
        (b"\nServer: old\n\nfirst\r\n\r\nsecond", b"first\r\n\r\nsecond"),
        (b"\r\n\r\n\n\nleading lines", b"\n\nleading lines"),
        (b"\r\nServer: no body", b""),
    ],
)
def test_payload_is_http_body_regardless_of_framing(after_status, payload):
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": "<a>",
        "WARC-Date": "2024",
        "Content-Type": "application/http",
    }
    archive = format_record(headers, b"HTTP/1.1 200 OK" + after_status, compress=False)
    assert [record.payload for record in salvage(pa.BufferReader(archive), 1000)] == [
        payload
    ]


def test_page_over_default_record_size_limit_round_trips_with_revisit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(read_warc, "__defaults__", (2000,))
    monkeypatch.setattr(queries, "LARGEST_RECORD", 2000, raising=False)
    make_pages_df(spark, ["x" * 5000, "x" * 5000, "small"]).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    rows = queries.archived_pages(spark, str(tmp_path)).drop("payload_digest").collect()
    assert sorted(rows) == [
        (0, 5000, "response", None),
        (1, 5000, "revisit", 0),
        (2, 5, "response", None),
    ]


@pytest.mark.parametrize("kept_bytes", [0, 50])
def test_query_fails_when_page_cannot_be_read_back(
    spark, tmp_path, monkeypatch, kept_bytes
):
    def write_and_truncate(pages, folder):
        write_stats_df = write_warc(pages, folder)
        # Simulate corruption by truncating each archive.
        for archive in Path(folder).glob("*.gz"):
            archive.write_bytes(archive.read_bytes()[:kept_bytes])
        return write_stats_df

    monkeypatch.setattr(queries, "scratch_path", lambda *_: f"{tmp_path}/archives")
    monkeypatch.setattr(queries, "write_warc", write_and_truncate)
    make_pages_df(spark, ["page"]).write.parquet(f"{tmp_path}/pages.parquet")
    with pytest.raises(JobError, match="read back"):
        queries.archived_pages(spark, str(tmp_path))
