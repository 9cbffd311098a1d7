"""Read and write web archive (WARC, ISO 28500) files, with one record per row."""

import gzip
import hashlib
import io
import zlib
from base64 import b32encode
from collections.abc import Iterable, Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewtide.llm.arrays import SLICE_BYTES

RECORD_END = b"\r\n\r\n"
GZIP_MAGIC = b"\x1f\x8b"
DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class Message(NamedTuple):
    """A WARC record or an HTTP message: a start line, ordered headers and a body."""

    first_line: str
    headers: list[tuple[str, str]]
    body: bytes

    @classmethod
    def parse(cls, data: bytes) -> "Message":
        """Parse ``data`` leniently, unfolding folded headers and preserving duplicate ones."""
        head, _, body = data.partition(RECORD_END)
        if b"\n\n" in head:
            head, _, body = data.partition(b"\n\n")
        first_line, *lines = head.decode(errors="backslashreplace").split("\n")
        headers: list[tuple[str, str]] = []
        for line in lines:
            if line[:1] in (" ", "\t") and headers:
                headers[-1] = headers[-1][0], f"{headers[-1][1]} {line.strip()}"
            else:
                name, _, value = line.partition(":")
                headers.append((name.strip(), value.strip()))
        return cls(first_line.strip(), headers, body)

    def fields(self) -> dict[str, str]:
        """Return the first value of each header, keyed by lowercase name."""
        return {name.lower(): value for name, value in reversed(self.headers)}

    def to_record(self) -> bytes:
        """Serialize the message as a complete WARC record, adding ``Content-Length``."""
        lines = "".join([f"{name}: {value}\r\n" for name, value in self.headers])
        head = f"{self.first_line}\r\n{lines}Content-Length: {len(self.body)}\r\n\r\n"
        return b"".join([head.encode(), self.body, RECORD_END])


def parse_content_length(fields: dict[str, str]) -> int | None:
    value = fields.get("content-length", "")
    return int(value) if value.isdecimal() and len(value) < 19 else None


def compute_digest(data: bytes) -> str:
    return "sha1:" + b32encode(hashlib.sha1(data).digest()).decode()


def verify_digest(declared_digest: str | None, data: bytes) -> bool | None:
    """Check a hex or base32 digest against ``data``. Return None if missing or unsupported."""
    algorithm, _, value = (
        (declared_digest or "").lower().replace("-", "").partition(":")
    )
    if algorithm not in DIGEST_ALGORITHMS:
        return None
    digest = hashlib.new(algorithm, data).digest()
    if value == digest.hex():
        return True
    return value.rstrip("=") == b32encode(digest).decode().lower().rstrip("=")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped archives at ``path`` into ``file``, ``number`` and ``record`` columns.

    A task holds one raw file in memory and decompresses it record by record. Bytes outside any
    record and truncated records are also emitted as rows, so corruption is not silently dropped.
    """

    def split_into_records(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, content in zip(batch["path"], batch["content"]):
                n_emitted = 0
                for records in _batch_records(_iter_records(content.as_buffer())):
                    record_numbers = pa.array(
                        range(n_emitted, n_emitted + len(records)), pa.int64()
                    )
                    columns = [
                        pa.repeat(file_path, len(records)),
                        record_numbers,
                        records,
                    ]
                    yield pa.record_batch(columns, names=["file", "number", "record"])
                    n_emitted += len(records)

    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files_df["path", "content"].mapInArrow(
        split_into_records, "file string, number long, record binary"
    )


def write_warc(records: DataFrame, path: str, by: Iterable[str] = ()) -> None:
    """Write each ``record`` to gzipped archives at a new ``path``, partitioned on ``by``."""
    # The text writer does not validate the bytes, and lineSep restores the stripped terminator.
    unterminated_record = F.substr(
        "record", F.lit(1), F.length("record") - len(RECORD_END)
    )
    output_df = records.select(unterminated_record.cast("string"), *by)
    output_df.write.partitionBy(*by).text(
        path, compression="gzip", lineSep=RECORD_END.decode()
    )


def _iter_records(content: pa.Buffer) -> Iterator[bytes]:
    stream: BinaryIO = io.BufferedReader(pa.BufferReader(content))
    if stream.peek(2)[:2] == GZIP_MAGIC:
        stream = gzip.GzipFile(fileobj=stream)
    pending, in_header = bytearray(), False
    try:
        for line in stream:
            if line.startswith(b"WARC/"):
                if pending.strip():
                    yield bytes(pending)
                pending, in_header = bytearray(), True
            pending += line
            if in_header and not line.strip():
                in_header = False
                remaining = (
                    parse_content_length(Message.parse(bytes(pending)).fields()) or 0
                )
                while remaining and (
                    chunk := stream.read1(min(remaining, SLICE_BYTES))
                ):
                    pending += chunk
                    remaining -= len(chunk)
    except (EOFError, gzip.BadGzipFile, zlib.error) as error:
        if pending.strip():
            yield bytes(pending)
        pending = bytearray(
            f"the rest of the file cannot be unpacked: {error}".encode()
        )
    if pending.strip():
        yield bytes(pending)


def _batch_records(records: Iterable[bytes]) -> Iterator[list[bytes]]:
    batch, size = [], 0
    for record in records:
        batch.append(record)
        size += len(record)
        if size >= SLICE_BYTES:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch
