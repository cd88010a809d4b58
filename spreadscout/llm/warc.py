"""A content-addressed archive of WARC records (ISO 28500).

A record consists of its `header`, its `payload` and two CRLFs. The header is every byte before the
payload: the WARC fields and any HTTP headers. An archive is a directory with two Parquet tables.
`payloads` stores each distinct payload once, keyed by its SHA-256 hash (`address`). `headers`
stores each record's exact header and address. Joining them restores the records byte for byte.

Addresses are verified on both write and read. On write, payloads are deduplicated by their bytes,
and a hash collision fails the job. On read, every payload is rehashed and checked.

`warc_files` reads and writes the same records as standard WARC files.
"""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadscout.llm.expressions import digest, let, null_to_empty
from spreadscout.llm.scratch import keep, temporary_tables, write_table
from spreadscout.operators.skew import salted_join

RECORD_END = b"\r\n\r\n"
# The standard WARC profile for a revisit record with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
# The base-32 alphabets used by Spark's `conv` and by RFC 4648.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def archive_pages(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
) -> None:
    """Write a new archive with one record per row of `pages` (`page_id`, `url`, `html`).

    The payload is the UTF-8 encoded HTML, with null treated as empty. Among pages with the same
    payload, the one with the smallest ID becomes a `response` and the others become `revisit`
    records that refer to it. Null IDs sort last, ties are broken by URL, and duplicate rows yield
    exactly one response. Payloads smaller than `min_revisit_bytes` are always responses.

    A null URL is written as empty, and line breaks in a URL are percent-encoded. Payloads are never
    truncated, extra columns are ignored, and empty input produces an empty archive. `captured_at`
    is the records' UTC timestamp and defaults to the current time.
    """
    captured_at = captured_at or datetime.now(UTC)
    payload = null_to_empty("html").cast("binary")
    with temporary_tables(pages.sparkSession) as write_temp_table:
        # Materialize, because re-evaluating `uuid()` would generate different record IDs.
        captures = write_temp_table(
            pages.select(
                "page_id",
                "url",
                F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">")).alias("record_id"),
                digest(payload).alias("address"),
                payload_digest(payload).alias("payload_digest"),
                F.octet_length(payload).alias("size"),
            )
        )
        sort_key = F.struct(
            F.isnull("page_id").alias("last"), "page_id", "url", "record_id"
        )
        originals = captures.groupBy("address").agg(F.min(sort_key).alias("original"))
        is_revisit = (F.col("record_id") != F.col("original.record_id")) & (
            F.col("size") >= min_revisit_bytes
        )
        headers = salted_join(captures, originals, ["address"]).select(
            _build_page_header(is_revisit, captured_at).alias("header"),
            F.when(is_revisit, digest(F.lit("")))
            .otherwise(F.col("address"))
            .alias("address"),
        )
        empty_payload = pages.sparkSession.range(1).select(F.lit(b""))
        _write_archive(
            headers, pages.select(payload.alias("payload")).union(empty_payload), path
        )


def archive_records(records: DataFrame, path: str) -> None:
    """Write `records` (`header`, `payload`) to a new archive, treating null payloads as empty."""
    payload = F.coalesce("payload", F.lit(b""))
    headers = records.select("header", digest(payload).alias("address"))
    _write_archive(headers, records.select(payload.alias("payload")), path)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read an archive's records as `header`, `payload` and the full `record`.

    Reading fails if a payload is missing or its hash does not match its address.
    """
    headers = spark.read.schema("header binary, address binary").parquet(
        f"{path}/headers"
    )
    payloads = spark.read.schema("address binary, payload binary").parquet(
        f"{path}/payloads"
    )
    error = F.raise_error(
        F.concat(F.lit("Missing or damaged payload "), F.hex("address"))
    )
    payload = F.when(digest("payload") == F.col("address"), F.col("payload")).otherwise(
        error
    )
    return (
        salted_join(headers, payloads, ["address"], "left")
        .select("header", payload.alias("payload"))
        .withColumn("record", F.concat("header", "payload", F.lit(RECORD_END)))
    )


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read the `page_id`, `url` and `html` of archived pages, including revisits."""
    pages = _resolve_revisits(
        read_records(spark, path), {"html": F.col("payload").cast("string")}
    )
    return pages.select("page_id", "url", "html")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per archived page, with the size and digest of its own or referenced payload.

    The columns are `page_id`, `payload_bytes`, `payload_digest`, `record_type`, `refers_to` and
    `url`. For a revisit, `refers_to` is the page ID of the original response.
    """
    payload_columns = {
        "payload_bytes": F.octet_length("payload").cast("long"),
        "payload_digest": payload_digest(F.col("payload")),
    }
    index = _resolve_revisits(read_records(spark, path), payload_columns)
    return index.select("page_id", *payload_columns, "record_type", "refers_to", "url")


def payload_digest(payload: Column) -> Column:
    """Return the payload's SHA-1 in uppercase base 32, the digest format used by WARC tools."""

    def hex_to_base32(hex_digest: Column) -> Column:
        chunks = (
            F.conv(F.substring(hex_digest, pos, 10), 16, 32) for pos in range(1, 41, 10)
        )
        return F.concat(*(F.lpad(chunk, 8, "0") for chunk in chunks))

    return F.translate(
        let(F.sha1(payload), hex_to_base32), _CONV_DIGITS, _BASE32_DIGITS
    )


def field(header: Column, name: str) -> Column:
    """Return the value of a WARC field, or null. HTTP headers with the same name are ignored."""
    pattern = rf"(?i)\A(?:[^\r\n]++\r\n)*?{name}:[ \t]*([^\r\n]*)"
    return F.nullif(F.regexp_extract(header.cast("string"), pattern, 1), F.lit(""))


def _write_archive(headers: DataFrame, payloads: DataFrame, path: str) -> None:
    """Write both archive tables. Headers are written last, so they mark the archive as complete."""
    unique_payloads = payloads.distinct().select(
        digest("payload").alias("address"), "payload"
    )
    stored_payloads = write_table(unique_payloads, f"{path}/payloads")
    if (
        not stored_payloads.groupBy("address")
        .count()
        .filter(F.col("count") > 1)
        .isEmpty()
    ):
        raise ValueError(f"Different payloads have the same address in {path}")
    write_table(headers, f"{path}/headers")


def _build_page_header(is_revisit: Column, captured_at: datetime) -> Column:
    warc_date = F.lit(captured_at.strftime("%Y-%m-%dT%H:%M:%SZ"))
    http_header = F.format_string(_HTTP_HEADER, "size")
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _escape_newlines(F.col("url")),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "payload_digest"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, F.col("original.record_id")),
        "WARC-Refers-To-Target-URI": F.when(
            is_revisit, _escape_newlines(F.col("original.url"))
        ),
        "WARC-Refers-To-Date": F.when(is_revisit, warc_date),
        "Page-ID": F.col("page_id"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(http_header)
        + F.when(is_revisit, 0).otherwise(F.col("size")),
    }
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    return _join_lines([F.lit("WARC/1.1"), *lines, F.lit(""), http_header]).cast(
        "binary"
    )


def _join_lines(lines: Sequence[Column]) -> Column:
    """Join `lines` with CRLF, skipping nulls."""
    return F.concat_ws("\r\n", *lines)


def _escape_newlines(url: Column) -> Column:
    return F.regexp_replace(
        F.regexp_replace(null_to_empty(url), "\r", "%0D"), "\n", "%0A"
    )


def _resolve_revisits(
    records: DataFrame, payload_columns: dict[str, Column]
) -> DataFrame:
    """Parse each record's fields. Revisits take `payload_columns` from the referenced response."""
    header = F.col("header")
    parsed = keep(
        records.select(
            field(header, "Page-ID").cast("long").alias("page_id"),
            field(header, "WARC-Target-URI").alias("url"),
            field(header, "WARC-Type").alias("record_type"),
            field(header, "WARC-Record-ID").alias("record_id"),
            field(header, "WARC-Refers-To").alias("response_id"),
            *(column.alias(name) for name, column in payload_columns.items()),
        )
    )
    responses = parsed.filter(F.col("record_type") == "response")
    revisits = parsed.filter(F.col("record_type") == "revisit").drop(*payload_columns)
    response_lookup = responses.select(
        F.col("record_id").alias("response_id"),
        F.col("page_id").alias("refers_to"),
        *payload_columns,
    )
    resolved = salted_join(revisits, response_lookup, ["response_id"], "left")
    return responses.unionByName(resolved, allowMissingColumns=True)
