"""Read and write standard WARC files, to ingest crawls and export records to other tools."""

import gzip
import io
import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadscout.llm.warc import RECORD_END

_BATCH_BYTES = 8 << 20
_CONTENT_LENGTH = re.compile(
    rb"\r\ncontent-length:[ \t]*(\d+)[ \t]*\r\n", re.IGNORECASE
)
_HTTP_CONTENT_TYPE = re.compile(
    rb"\r\ncontent-type:[ \t]*application/http", re.IGNORECASE
)


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the `header` and `payload` of every record in the plain or gzipped files at `path`.

    Each file is loaded whole by one task, so it must be smaller than 2 GB. A truncated or non-WARC
    file fails the job.
    """

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                yield from _batch_records(_parse_records(_open_stream(content.as_py())))

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(parse_files, "header binary, payload binary")


def write_warc_files(
    records: DataFrame, path: str, records_per_file: int = 10_000
) -> None:
    """Write `records` (`header`, `payload`) to a new directory of uncompressed WARC files.

    Spark's text writer preserves the raw bytes and commits each task's files only once.
    """
    unterminated_record = F.concat("header", F.coalesce("payload", F.lit(b""))).cast(
        "string"
    )
    writer = records.select(unterminated_record).write.option(
        "maxRecordsPerFile", records_per_file
    )
    writer.text(path, lineSep=RECORD_END.decode())


def _open_stream(content: bytes) -> BinaryIO:
    stream = io.BytesIO(content)
    return gzip.GzipFile(fileobj=stream) if content.startswith(b"\x1f\x8b") else stream


def _parse_records(stream: BinaryIO) -> Iterator[tuple[bytes, bytes]]:
    while header := stream.readline():
        while not header.endswith(RECORD_END) and (line := stream.readline()):
            header += line
        length_match = _CONTENT_LENGTH.search(header)
        if not header.startswith(b"WARC/") or not length_match:
            raise ValueError(f"Not a WARC record: {header[:80]!r}")
        block = stream.read(int(length_match[1]))
        if stream.read(len(RECORD_END)) != RECORD_END:
            raise ValueError(
                f"A WARC record is cut off or has a wrong length: {header[:200]!r}"
            )
        http_header, separator, _ = block.partition(RECORD_END)
        payload_offset = (
            len(http_header + separator) if _HTTP_CONTENT_TYPE.search(header) else 0
        )
        yield header + block[:payload_offset], block[payload_offset:]


def _batch_records(records: Iterator[tuple[bytes, bytes]]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for header, payload in records:
        buffer.append({"header": header, "payload": payload})
        buffered_bytes += len(header) + len(payload)
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer)
