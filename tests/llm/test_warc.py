"""Tests for WARC reading and writing. All records, including the corrupt ones, are synthetic."""

import gzip
import io
import uuid
from base64 import b32encode
from datetime import UTC, datetime
from hashlib import sha1
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import datasource
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructType

from caretally.llm import warc_source
from caretally.llm.page_archive import archive_pages, read_payload_digests, read_pages
from caretally.llm.queries import archived_pages
from caretally.llm.warc_records import WarcError, as_member, encode, scan_records
from caretally.llm.warc_source import WarcReader, WarcWriter, read_warc, write_warc
from tests.llm.corpora import make_docs_df, sort_rows, make_edge_case_rows, prose

PAYLOAD_SCHEMA = (
    StructType().add("record_type", StringType()).add("payload", BinaryType())
)
HTTP_CONTENT_TYPE_HEADER = b"content-type: application/http;msgtype=response"


def make_raw_warc_record(block, *headers):
    lines = [
        b"WARC/1.0",
        *headers,
        b"content-length:%d" % len(block),
        b"",
        block,
        b"",
        b"",
    ]
    return b"\r\n".join(lines)


CRAWL_RECORDS = [
    make_raw_warc_record(b"software: none", b"WARC-Type: warcinfo", b"WARC-Date: 2024"),
    make_raw_warc_record(
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nTransfer-Encoding: chunked\r\n\r\n"
        b"3\r\n<p>\r\nA;x=y\r\nhello\r\n0\r\n\r\n0\r\n\r\n",
        b"warc-type: response",
        b"WARC-Target-URI: https://example.org/a",
        b"WARC-Date: 2024-05-06T07:08:09Z",
        b"WARC-Concurrent-To: <a>",
        b"WARC-Concurrent-To: <b>",
        b"Note: folded\r\n\tline",
        HTTP_CONTENT_TYPE_HEADER,
    ),
    make_raw_warc_record(
        b"HTTP/1.0 404 Not Found\nTransfer-Encoding: chunked\n\ngone",
        b"WARC-Type: response",
        b"WARC-Target-URI: http://example.net/b",
        b"WARC-Date: 2025-01-01T00:00:00.5Z",
        HTTP_CONTENT_TYPE_HEADER,
    ),
    make_raw_warc_record(
        b"", b"WARC-Type: metadata", b"WARC-Target-URI: https://example.org/a"
    ),
]
CRAWL_PAYLOADS = [b"software: none", b"<p>hello\r\n0\r\n", b"gone", b""]
ARCHIVE_ENCODERS = {
    "plain": b"".join,
    "members": lambda records: b"".join(map(gzip.compress, records)),
    "skippable": lambda records: b"".join(map(as_member, records)),
    "one member": lambda records: gzip.compress(b"".join(records)),
}


def records_in(data):
    return scan_records(io.BufferedReader(io.BytesIO(data)), "file", 0, len(data))


def read_all(reader):
    batches = (
        batch for partition in reader.partitions() for batch in reader.read(partition)
    )
    return [tuple(row.values()) for batch in batches for row in batch.to_pylist()]


def expected_payloads(pages):
    payloads = sort_rows((page_id, (html or "").encode()) for page_id, html in pages)
    max_id_by_payload = {
        payload: page_id for page_id, payload in payloads if len(payload) >= 1000
    }
    rows = []
    for page_id, payload in payloads:
        original_id = max_id_by_payload.get(payload, page_id)
        dedup_fields = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        rows.append((page_id, len(payload), sha1(payload).hexdigest(), *dedup_fields))
    return sort_rows(rows)


def make_pages_df(spark, rows):
    url = F.when(
        F.col("page_id") % 3 != 0, F.concat(F.lit("http://x.test/é \r\n"), "page_id")
    )
    return make_docs_df(spark, rows, "html", "page_id").withColumns(
        {"url": url, "payload": F.lit(1), "content": F.lit(1), "original": F.lit(1)}
    )


@pytest.mark.parametrize("packing", ARCHIVE_ENCODERS)
def test_reads_records_from_third_party_writers(packing):
    data = ARCHIVE_ENCODERS[packing](CRAWL_RECORDS)
    assert [record.payload for record in records_in(data)] == CRAWL_PAYLOADS
    assert [record.http_status for record in records_in(data)] == [None, 200, 404, None]
    headers = [record.headers for record in records_in(data)][1]
    assert (headers.get("warc-concurrent-to"), headers.get("Note")) == (
        "<a>, <b>",
        "folded line",
    )


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(
            st.binary() | st.sampled_from([*CRAWL_RECORDS, b"\r\n" * 3000]),
            st.booleans(),
        )
    ),
    st.sampled_from(list(ARCHIVE_ENCODERS)),
)
def test_arbitrary_blocks_round_trip_when_others_are_skipped(blocks, packing):
    headers = [("WARC-Type", "response"), ("Content-Type", "application/http")]
    data = ARCHIVE_ENCODERS[packing]([encode(headers, block) for block, _ in blocks])
    for record, (block, should_read) in zip(records_in(data), blocks, strict=True):
        assert not should_read or record.block == block


@pytest.mark.parametrize("packing", ARCHIVE_ENCODERS)
@pytest.mark.parametrize("columns", [PAYLOAD_SCHEMA, PAYLOAD_SCHEMA[:1]])
def test_truncated_file_raises_error_with_file_name(tmp_path, packing, columns):
    data = ARCHIVE_ENCODERS[packing]([encode([], Random(0).randbytes(5000))] * 2)
    (tmp_path / "cut.warc").write_bytes(data[:-50])
    with pytest.raises(WarcError, match="cut.warc"):
        read_all(WarcReader(str(tmp_path), columns, 1 << 20))


def test_encode_rejects_header_injection():
    with pytest.raises(WarcError, match="line break"):
        encode([("WARC-Target-URI", "x\r\nWARC-Type: revisit")], b"")


def test_filtered_out_payload_is_not_decompressed(tmp_path):
    corrupt_member = bytearray(
        as_member(encode([("WARC-Type", "resource")], Random(0).randbytes(99_999)))
    )
    corrupt_member[50_000] ^= 0xFF
    valid_member = as_member(encode([("WARC-Type", "response")], b"wanted"))
    (tmp_path / "a.warc.gz").write_bytes(corrupt_member + valid_member)
    reader = WarcReader(str(tmp_path), PAYLOAD_SCHEMA, 1 << 20)
    with pytest.raises(WarcError, match="damaged"):
        read_all(reader)
    payload_filter = datasource.IsNotNull(("payload",))
    type_filter = datasource.EqualTo(("record_type",), "response")
    assert reader.pushFilters([payload_filter, type_filter]) == [payload_filter]
    assert read_all(reader) == [("response", b"wanted")]


def test_pushed_filters_match_spark_and_do_not_leak_into_other_queries(spark, tmp_path):
    (tmp_path / "crawl.warc.gz").write_bytes(ARCHIVE_ENCODERS["members"](CRAWL_RECORDS))
    predicates = [
        "record_type = 'response' AND http_status != 404 AND length(payload) > 1",
        "NOT target_uri LIKE 'https:%'",
        "record_type IN ('metadata', 'warcinfo') AND content_length < 5",
        "date >= TIMESTAMP '2024-05-06 07:08:10Z' AND http_content_type IS NULL",
        "NOT http_status <=> 200 AND target_uri LIKE '%example%'",
    ]
    unfiltered_df = read_warc(spark, str(tmp_path))
    predicate_results = unfiltered_df.select(
        "offset", *map(F.expr, predicates)
    ).collect()
    for i, predicate in enumerate(predicates, start=1):
        offsets = [
            row.offset
            for row in read_warc(spark, str(tmp_path), where=predicate).collect()
        ]
        assert offsets == [row.offset for row in predicate_results if row[i]] != []
    responses_df, non_responses_df = (
        unfiltered_df.filter(f"record_type {op} 'response'") for op in ("=", "!=")
    )
    payloads = [row.payload for row in responses_df.union(non_responses_df).collect()]
    assert sorted(payloads) == sorted(CRAWL_PAYLOADS)
    assert unfiltered_df.count() == len(CRAWL_RECORDS)


def test_header_predicates_are_pushed_down_to_scan(spark, tmp_path, capsys):
    predicate = "record_type = 'response' AND `WARC-IP-Address` LIKE '10.%'"
    read_warc(
        spark, str(tmp_path), ["record_type", "`WARC-IP-Address` string"], predicate
    ).explain()
    plan_above_scan, _, _ = capsys.readouterr().out.partition("BatchScan")
    assert "response" not in plan_above_scan and "10." not in plan_above_scan


@pytest.mark.parametrize("compress", [True, False])
def test_large_file_is_split_only_at_top_level_record_boundaries(
    spark, tmp_path, compress
):
    blocks = [b"".join(CRAWL_RECORDS) + b"%d" % i for i in range(200)]
    table = pa.table({"block": blocks})
    records_df = spark.createDataFrame(table).coalesce(1)
    records_df = records_df.withColumn(
        "headers", F.expr("map('WARC-Type', 'resource')")
    )
    write_warc(
        records_df,
        str(tmp_path),
        compress=compress,
        file_bytes=50_000,
        split_bytes=2000,
    )
    reader = WarcReader(str(tmp_path), PAYLOAD_SCHEMA, partition_bytes=5000)
    assert len(reader.partitions()) > 4 * len(list(tmp_path.glob("part-*"))) > 4
    assert sorted(read_all(reader)) == sorted(("resource", block) for block in blocks)


@pytest.fixture
def batch(monkeypatch):
    """Return a single-record batch and stub TaskContext so the writer can run outside a Spark task."""
    task_context = type("Context", (), {"partitionId": lambda: 0})
    monkeypatch.setattr(warc_source.TaskContext, "get", lambda: task_context)
    headers = pa.array([[("WARC-Type", "resource")]], pa.map_(pa.string(), pa.string()))
    return pa.record_batch({"headers": headers, "block": [b"once"]})


def test_only_committed_task_attempt_is_visible(tmp_path, batch):
    writer = WarcWriter(
        str(tmp_path), compress=True, file_bytes=1 << 20, split_bytes=1 << 20
    )
    reader = WarcReader(str(tmp_path), PAYLOAD_SCHEMA, 1 << 20)
    attempts = [writer.write(iter([batch])) for _ in range(2)]
    assert read_all(reader) == []
    writer.commit(attempts[1:])
    assert read_all(reader) == [("resource", b"once")]


def test_reader_rejects_partially_committed_output(tmp_path, batch):
    crawl_dir = tmp_path / "crawl"
    writer = WarcWriter(
        str(crawl_dir), compress=True, file_bytes=1 << 20, split_bytes=1 << 20
    )
    commit_messages = [
        writer.write(iter([batch])),
        warc_source.WarcCommitMessage(["lost.warc.gz"]),
    ]
    with pytest.raises(FileNotFoundError):
        writer.commit(commit_messages)
    writer.abort(commit_messages)
    assert len(list(crawl_dir.glob("*.warc.gz"))) == 1
    for directory in (crawl_dir, tmp_path):
        with pytest.raises(WarcError, match="crawl lacks archives"):
            read_all(WarcReader(str(directory), PAYLOAD_SCHEMA, 1 << 20))


def test_sample_page_payloads_round_trip(spark, sample_dir):
    pages = pq.read_table(f"{sample_dir}/pages.parquet").to_pylist()
    actual = archived_pages(spark, sample_dir).drop("url").collect()
    assert sort_rows(actual) == expected_payloads(
        (page["page_id"], page["html"]) for page in pages
    )


@pytest.mark.usefixtures("no_broadcasts", "low_hot_key_threshold")
def test_edge_case_and_duplicate_pages_round_trip(spark, tmp_path):
    hot_html = prose(Random(1), 400)
    at_limit = "é" * 500
    below_limit = "é" * 499 + "e"
    pages = [
        *make_edge_case_rows(),
        *((page_id, hot_html) for page_id in range(1000, 1100)),
    ]
    pages += [
        (None, hot_html),
        (1099, hot_html),
        (200, at_limit),
        (201, at_limit),
        (202, below_limit),
        (203, below_limit),
    ]
    archived_at = datetime(2025, 1, 2, tzinfo=UTC)
    archive_pages(make_pages_df(spark, pages), str(tmp_path), archived_at)

    digest_rows = read_payload_digests(spark, str(tmp_path)).collect()
    assert sort_rows(row[:-1] for row in digest_rows) == expected_payloads(pages)
    urls = {row.page_id: row.url for row in digest_rows}
    assert (urls[200], urls[201]) == ("http://x.test/é%20%0D%0A200", "about:blank")
    restored_rows = read_pages(spark, str(tmp_path)).select("page_id", "html").collect()
    assert sort_rows(restored_rows) == sort_rows(
        (page_id, html or "") for page_id, html in pages
    )

    warc_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*.warc.gz")
    )
    assert warc_bytes.count(at_limit.encode()) == 1
    assert (
        warc_bytes.count(b"sha1:" + b32encode(sha1(hot_html.encode()).digest())) == 102
    )
    for record in records_in(warc_bytes):
        assert uuid.UUID(record.headers.get("WARC-Record-ID").strip("<>")).version == 8
        assert record.headers.get("WARC-Date") == "2025-01-02T00:00:00Z"
    with pytest.raises(Exception, match="already holds archives"):
        archive_pages(make_pages_df(spark, []), str(tmp_path))


def test_empty_input_writes_no_records(spark, tmp_path):
    archive_pages(make_pages_df(spark, []), str(tmp_path / "new"))
    assert read_payload_digests(spark, str(tmp_path / "new")).collect() == []
