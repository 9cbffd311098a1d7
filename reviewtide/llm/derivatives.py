"""Builds metadata (WAT) and plain-text (WET) records from WARC responses.

Each response is processed in the partition that reads it, with no shuffle. Derived record ids are
computed from the source record, so a retried task writes byte-identical output.
"""

import json
import uuid
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_128_hexdigest

from reviewtide.cluster import materialize_as_parquet
from reviewtide.llm.arrays import split_batches_by_size
from reviewtide.llm.responses import (
    PayloadContent,
    UnreadablePayloadError,
    parse_payload,
)
from reviewtide.llm.warc import (
    Message,
    parse_content_length,
    verify_digest,
    compute_digest,
    read_warc,
    write_warc,
)

DERIVATIVES_SCHEMA = (
    "warc_type string, record_id string, refers_to string, target_uri string, warc_date string, "
    "source_digest string, block_digest string, content_length long, problem string, record binary"
)
MAX_DECOMPRESSED_BYTES = 128 * 1024 * 1024


class Derivative(NamedTuple):
    warc_type: str | None = None
    record_id: str | None = None
    refers_to: str | None = None
    target_uri: str | None = None
    warc_date: str | None = None
    source_digest: str | None = None
    block_digest: str | None = None
    content_length: int | None = None
    problem: str | None = None
    record: bytes | None = None


def derive_records(
    records: DataFrame, max_unpacked_bytes: int = MAX_DECOMPRESSED_BYTES
) -> DataFrame:
    """Derive a ``metadata`` record from each response ``record``, plus a ``conversion`` for text.

    Both reference the response by id, URI and date, carry its payload digest, and link to each
    other. The metadata is JSON with all of the response's WARC and HTTP headers, and the page's
    title, meta tags and links. The conversion contains all visible text, one line per block.

    ``problem`` is null, ``truncated``, ``digest_mismatch``, or the reason a payload has no
    conversion: ``unknown_encoding``, ``broken_encoding``, or ``unpacks_too_large`` if it exceeds
    ``max_unpacked_bytes``, which guards against decompression bombs. A null or unparseable record
    produces one row with only ``problem`` set, to ``malformed``. Non-response records are skipped,
    and duplicate responses produce duplicate rows. Other columns are ignored.
    """
    schema = StructType.fromDDL(DERIVATIVES_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def derive_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "record"):
            raw_records = batch["record"].to_numpy(zero_copy_only=False)
            rows = [
                row
                for data in raw_records
                for row in _derive_from_record(data or b"", max_unpacked_bytes)
            ]
            if rows:
                yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)

    return records.select(F.col("record").cast("binary")).mapInArrow(
        derive_batches, schema
    )


def build_derivatives(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Write WAT and WET records to a new ``output_path``, split by type, and return their index."""
    derivatives = materialize_as_parquet(
        derive_records(read_warc(spark, input_path)), "derivatives"
    )
    write_warc(
        derivatives.where(F.col("record").isNotNull()), output_path, by=["warc_type"]
    )
    return derivatives.drop("record")


def _derive_from_record(data: bytes, max_unpacked_bytes: int) -> list[Derivative]:
    source = Message.parse(data)
    fields = source.fields()
    content_length = parse_content_length(fields)
    if not source.first_line.startswith("WARC/") or content_length is None:
        return [Derivative(problem="malformed")]
    if fields.get("warc-type", "").lower() != "response":
        return []

    block = source.body[:content_length]
    http = Message.parse(block) if block.startswith(b"HTTP/") else None
    payload = http.body if http else block
    digest_checks = (
        verify_digest(fields.get("warc-block-digest"), block),
        verify_digest(fields.get("warc-payload-digest"), payload),
    )
    problem = "digest_mismatch" if False in digest_checks else None
    if len(block) < content_length or "warc-truncated" in fields:
        problem = "truncated"
    try:
        content = parse_payload(
            http.fields() if http else fields, payload, max_unpacked_bytes
        )
    except UnreadablePayloadError as error:
        content, problem = None, str(error)

    envelope = _build_envelope(source, http, content, len(payload), problem)
    blocks = {
        "metadata": ("application/json", json.dumps({"Envelope": envelope}).encode())
    }
    if content:
        blocks["conversion"] = "text/plain; charset=utf-8", content.text.encode(
            errors="replace"
        )
    base_row = Derivative(
        refers_to=fields.get("warc-record-id"),
        target_uri=fields.get("warc-target-uri"),
        warc_date=fields.get("warc-date"),
        source_digest=fields.get("warc-payload-digest") or compute_digest(payload),
        problem=problem,
    )
    return list(_build_linked_records(base_row, xxh3_128_hexdigest(data), blocks))


def _build_envelope(
    source: Message,
    http: Message | None,
    content: PayloadContent | None,
    size: int,
    problem: str | None,
) -> dict:
    response: dict = {"Entity-Length": size}
    if http:
        status_line = zip(
            ("Version", "Status", "Reason"), http.first_line.split(None, 2)
        )
        response |= {
            "Response-Message": dict(status_line),
            "Headers": _headers_to_dict(http.headers),
        }
    if content:
        head = {
            "Title": content.title,
            "Language": content.language,
            "Metas": content.metas,
        }
        response["HTML-Metadata"] = {"Head": head, "Links": content.links}
    return {
        "Format": source.first_line,
        "WARC-Header-Metadata": _headers_to_dict(source.headers),
        "Payload-Metadata": {"HTTP-Response-Metadata": response, "Problem": problem},
    }


def _headers_to_dict(headers: list[tuple[str, str]]) -> dict[str, str | list[str]]:
    """Convert headers to a dict, collecting the values of a repeated header into a list."""
    values_by_name: dict[str, list[str]] = {}
    for name, value in headers:
        values_by_name.setdefault(name, []).append(value)
    return {
        name: values if len(values) > 1 else values[0]
        for name, values in values_by_name.items()
    }


def _build_linked_records(
    base_row: Derivative, fingerprint: str, blocks: dict[str, tuple[str, bytes]]
) -> Iterator[Derivative]:
    record_ids = {
        warc_type: f"<{uuid.uuid5(uuid.NAMESPACE_OID, warc_type + fingerprint).urn}>"
        for warc_type in blocks
    }
    for warc_type, (content_type, block) in blocks.items():
        digest = compute_digest(block)
        headers = [
            ("WARC-Type", warc_type),
            ("WARC-Record-ID", record_ids[warc_type]),
            ("WARC-Date", base_row.warc_date),
            ("WARC-Target-URI", base_row.target_uri),
            ("WARC-Refers-To", base_row.refers_to),
            ("WARC-Source-Payload-Digest", base_row.source_digest),
            *(
                ("WARC-Derived-With", record_ids[other_type])
                for other_type in record_ids
                if other_type != warc_type
            ),
            ("WARC-Block-Digest", digest),
            ("Content-Type", content_type),
        ]
        record = Message("WARC/1.1", [header for header in headers if header[1]], block)
        yield base_row._replace(
            warc_type=warc_type,
            record_id=record_ids[warc_type],
            block_digest=digest,
            content_length=len(block),
            record=record.to_record(),
        )
