"""Reads and writes web pages as WARC archives, deduplicating payloads with revisit records."""

from collections.abc import Mapping
from datetime import UTC, datetime
from string import ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caretally.columns import ROW_SEQ
from caretally.llm.expressions import clean_text
from caretally.llm.lookups import lookup_join
from caretally.llm.warc_source import read_warc, write_warc
from caretally.operators.hot_keys import find_hot_keys
from caretally.operators.joins import union_all
from caretally.sources.parquet import stage

RESPONSE = "response"
REVISIT = "revisit"
PAGE_ID_HEADER = "Page-ID"

# Values defined by the WARC specification.
HTTP_RESPONSE_CONTENT_TYPE = "application/http; msgtype=response"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def archive_pages(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 1000,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new directory.

    Among pages with an identical payload of at least ``min_revisit_bytes``, the one with the
    largest id is written as the response and the rest as revisit records. Payloads are compared by
    SHA-256 because SHA-1 is vulnerable to collision attacks. Only digests are shuffled, provided
    the set of duplicate digests is small enough to broadcast.

    The payload is the full, untruncated html, with null treated as empty. Null ids rank lowest.
    Rows that tie for the largest id are all written as responses with the same record id.
    Whitespace in URLs is percent-encoded, and a missing URL becomes ``about:blank``. Other columns
    are ignored, and empty input produces a directory with no archives. ``captured_at`` defaults to
    the current time.
    """
    warc_date = (
        f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )
    page_id = F.col("page_id")
    payload = F.col("payload")
    hashed_pages = pages.select(
        page_id.cast("long").alias("page_id"),
        F.col("url").cast("string").alias("url"),
        clean_text("html").cast("binary").alias("payload"),
    ).withColumn("content", F.unhex(F.sha2(payload, 256)))
    duplicate_digests = stage(
        hashed_pages.filter(F.length(payload) >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max(page_id).alias("original"), F.count("*").alias("pages"))
        .filter("pages > 1")
        .drop("pages")
    )

    original_id = F.col("original")
    is_revisit = original_id.isNotNull() & ~original_id.eqNullSafe(page_id)
    headers = {
        "WARC-Type": F.when(is_revisit, REVISIT).otherwise(RESPONSE),
        "WARC-Record-ID": _record_id(warc_date, page_id),
        "WARC-Date": F.lit(warc_date),
        "WARC-Target-URI": _target_uri(),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), _hex_to_base32("sha1")),
        "WARC-Profile": F.when(is_revisit, IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id(warc_date, original_id)),
        "WARC-Refers-To-Date": F.when(is_revisit, warc_date),
        PAGE_ID_HEADER: page_id.cast("string"),
        "Content-Type": F.lit(HTTP_RESPONSE_CONTENT_TYPE),
    }
    http_headers = F.concat(
        F.lit(
            "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
        ),
        F.length(payload).cast("string"),
        F.lit("\r\n\r\n"),
    ).cast("binary")
    records = lookup_join(
        hashed_pages, duplicate_digests, "content", "left"
    ).withColumn("sha1", F.sha1(payload))
    write_warc(
        records.select(
            F.map_from_arrays(F.lit(list(headers)), F.array(*headers.values())).alias(
                "headers"
            ),
            F.when(is_revisit, http_headers)
            .otherwise(F.concat(http_headers, payload))
            .alias("block"),
        ),
        path,
    )


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read archived pages with their ``html``, resolving revisits to the referenced response."""
    return _resolve_revisits(spark, path, {"html": F.col("payload").cast("string")})


def read_payload_digests(spark: SparkSession, path: str) -> DataFrame:
    """Read archived pages with the size and SHA-1 computed from each resolved payload."""
    size = F.length("payload").cast("long")
    return _resolve_revisits(
        spark, path, {"payload_bytes": size, "payload_digest": F.sha1("payload")}
    )


def _resolve_revisits(
    spark: SparkSession, path: str, payload_cols: Mapping[str, Column]
) -> DataFrame:
    """Return ``page_id``, ``url``, ``record_type``, ``refers_to`` and ``payload_cols`` per record.

    If a revisit's response is missing from the archives, ``refers_to`` and the payload columns
    are null.
    """

    def read_records(record_type: str, *columns: str) -> DataFrame:
        columns = (f"`{PAGE_ID_HEADER}` long", "target_uri", "record_type", *columns)
        records = read_warc(
            spark, path, columns, where=F.col("record_type") == record_type
        )
        return records.withColumnsRenamed(
            {PAGE_ID_HEADER: "page_id", "target_uri": "url"}
        )

    responses = read_records(RESPONSE, "record_id", "payload").withColumns(
        dict(payload_cols)
    )
    responses = stage(responses.drop("payload"))
    revisits = stage(
        read_records(REVISIT, "refers_to").withColumnRenamed("refers_to", "record_id")
    )
    referenced_ids = stage(revisits.select("record_id").distinct())
    originals = (
        lookup_join(responses, referenced_ids, "record_id", "left_semi")
        .select("record_id", F.col("page_id").alias("refers_to"), *payload_cols)
        .distinct()
    )
    # An original row may hold a full page, so salt the hot keys instead of broadcasting.
    hot_keys = find_hot_keys(revisits, "record_id")["record_id"]
    resolved = hot_keys.join(
        revisits.withColumn(ROW_SEQ, F.col("page_id")), originals, "left"
    )
    return union_all([responses, resolved]).select(
        "page_id", *payload_cols, "record_type", "refers_to", "url"
    )


def _record_id(warc_date: str, page_id: Column) -> Column:
    """Build a deterministic, name-based UUID so a revisit can derive its response's record id."""
    name = F.concat_ws(" ", F.lit(warc_date), F.hex("content"), page_id.cast("string"))
    uuid_pattern = r"(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"
    return F.regexp_replace(
        F.sha2(name, 256), uuid_pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )


def _target_uri() -> Column:
    url = F.coalesce(F.nullif("url", F.lit("")), F.lit("about:blank"))
    for char in " \t\r\n":
        url = F.replace(url, F.lit(char), F.lit(f"%{ord(char):02X}"))
    return url


def _hex_to_base32(sha1_col: str) -> Column:
    """Convert a hex SHA-1 to the Base32 used in WARC. Every 10 hex digits map to 8 characters."""
    groups = [
        F.conv(F.substring(sha1_col, start, 10), 16, 32) for start in range(1, 40, 10)
    ]
    base32hex = F.concat(*(F.lpad(group, 8, "0") for group in groups))
    return F.translate(
        base32hex, (digits + ascii_uppercase)[:32], ascii_uppercase + "234567"
    )
