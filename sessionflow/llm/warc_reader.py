"""Read WARC files: reassemble segments, decode HTTP chunks, and verify lengths and digests.

Corrupt data never fails a read. It is reported in the `problem` column as one of:

    unreadable_file   the rest of the file is not valid WARC; earlier records are still returned
    missing_segments  the segment numbers are not 1, 2, ... up to one that declares the total length
    wrong_length      the segment lengths do not sum to the declared total
    bad_http          the block is not an HTTP response, or its chunk framing is malformed
    wrong_digest      the payload's SHA-1 does not match the declared digest
    missing_original  a revisit does not refer to a valid response in the input
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from sessionflow.llm import warc_format
from sessionflow.llm.batches import BATCH_BYTES
from sessionflow.operators.joins import skew_join
from sessionflow.runtime import materialize, ship_package

_TEXT_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "refers_to_id": "warc-refers-to",
    "declared_digest": "warc-payload-digest",
    "origin_id": "warc-segment-origin-id",
}
_NUMBER_FIELDS = {
    "page_id": "page-id",
    "segment": "warc-segment-number",
    "total_length": "warc-segment-total-length",
}
_INTEGER = re.compile(r"-?[0-9]{1,19}")
_RECORD_SCHEMA = pa.schema(
    dict.fromkeys([*_TEXT_FIELDS, "file", "problem"], pa.string())
    | dict.fromkeys(_NUMBER_FIELDS, pa.int64())
    | {"block": pa.binary()}
)
_HEADER_COLUMNS = [
    "record_type",
    "page_id",
    "url",
    "date",
    "refers_to_id",
    "declared_digest",
    "file",
]


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per response or revisit under `path`, and one per corrupt record or file.

    Valid responses include `payload`, `payload_bytes` and `payload_digest`. Each file is read by
    one task and must fit in its memory. Segments may be out of order or in different files, and
    are deduplicated. A segment without an origin or record id is reported as a separate corrupt
    record. Empty files produce no rows.
    """
    records = read_records(spark, path)
    is_segment = F.col("segment").isNotNull()
    can_reassemble = is_segment & F.coalesce("origin_id", "record_id").isNotNull()
    problem = F.coalesce("problem", F.when(is_segment, "missing_segments")).alias(
        "problem"
    )
    standalone = records.where(~can_reassemble).select(
        "record_id", *_HEADER_COLUMNS, problem, F.array("block").alias("blocks")
    )
    assembled = standalone.unionByName(
        reassemble_segments(records.where(can_reassemble))
    )
    record_type = F.col("record_type")
    pages = assembled.where(
        record_type.isin("response", "revisit") | F.col("problem").isNotNull()
    )
    schema = (
        f"{pages.drop('blocks').schema.toDDL()}, payload binary, payload_digest string"
    )
    decoded = pages.mapInArrow(lambda batches: map(_decode_batch, batches), schema)
    return decoded.withColumn("payload_bytes", F.length("payload").cast("long"))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw records of every type, with their main header fields and `block`."""

    def parse_files(file_batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in file_batches:
            for file_path, content in zip(batch["path"], batch["content"], strict=True):
                for row in _parse_archive_rows(file_path.as_py(), content.as_py()):
                    rows.append(row)
                    buffered_bytes += len(row["block"]) + 1024
                    if buffered_bytes > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    ship_package(spark)
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(parse_files, from_arrow_schema(_RECORD_SCHEMA))


def reassemble_segments(segments: DataFrame) -> DataFrame:
    """Group segments by origin record and collect their `blocks` in segment order.

    Segments are deduplicated before the shuffle, so a group holds only one record's data.
    """
    segment_numbers = F.col("parts.segment")
    actual_length = F.aggregate(
        "blocks", F.lit(0).cast("long"), lambda acc, block: acc + F.length(block)
    )
    is_contiguous = segment_numbers == F.sequence(
        F.lit(1), F.size(segment_numbers).cast("long")
    )
    problem = F.when(
        ~is_contiguous | F.col("total_length").isNull(), "missing_segments"
    ).when(actual_length != F.col("total_length"), "wrong_length")
    return (
        segments.groupBy(F.coalesce("origin_id", "record_id").alias("record_id"))
        .agg(
            F.min_by(F.struct(*_HEADER_COLUMNS), "segment").alias("head"),
            F.sort_array(F.collect_set(F.struct("segment", "block"))).alias("parts"),
            F.max("total_length").alias("total_length"),
        )
        .withColumn("blocks", F.col("parts.block"))
        .select("record_id", "head.*", problem.alias("problem"), "blocks")
    )


def resolve_revisits(pages: DataFrame) -> DataFrame:
    """Drop the payloads from the output of `read_archives` and add `refers_to` to each revisit.

    `refers_to` is the original response's `page_id`. The revisit also inherits that response's
    payload size and digest.
    """
    archive_index = materialize(pages.drop("payload"), "archive-index")
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    originals = (
        archive_index.where(F.col("payload_digest").isNotNull())
        .groupBy(F.col("record_id").alias("refers_to_id"))
        .agg(
            F.max(F.struct("page_id", "payload_bytes", "payload_digest")).alias(
                "original"
            )
        )
    )
    revisits = skew_join(
        archive_index.where(is_revisit), originals, "refers_to_id", "left"
    ).withColumns(
        {
            "refers_to": F.col("original.page_id"),
            "payload_bytes": F.col("original.payload_bytes"),
            "payload_digest": F.col("original.payload_digest"),
            "problem": F.coalesce(
                "problem", F.when(F.isnull("original"), "missing_original")
            ),
        }
    )
    non_revisits = archive_index.where(~is_revisit)
    return non_revisits.unionByName(revisits.drop("original"), allowMissingColumns=True)


def _parse_archive_rows(file_path: str, content: bytes) -> Iterator[dict]:
    try:
        for fields, block in warc_format.parse_records(content):
            text_values = {
                column: fields.get(name) for column, name in _TEXT_FIELDS.items()
            }
            numeric_values = {
                column: _parse_long(fields.get(name))
                for column, name in _NUMBER_FIELDS.items()
            }
            yield text_values | numeric_values | {"file": file_path, "block": block}
    except warc_format.FormatError:
        yield {"file": file_path, "problem": "unreadable_file", "block": b""}


def _parse_long(text: str | None) -> int | None:
    is_valid = text and _INTEGER.fullmatch(text) and -(1 << 63) <= int(text) < 1 << 63
    return int(text) if is_valid else None


def _decode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    records = batch.select(
        ["record_type", "declared_digest", "blocks", "problem"]
    ).to_pylist()
    schema = pa.schema(
        {"problem": "string", "payload": "binary", "payload_digest": "string"}
    )
    decoded = pa.RecordBatch.from_pylist(
        [_extract_payload(**record) for record in records], schema
    )
    passthrough = batch.drop_columns(["problem", "blocks"])
    return pa.record_batch(
        passthrough.columns + decoded.columns, passthrough.schema.names + schema.names
    )


def _extract_payload(
    record_type: str | None,
    declared_digest: str | None,
    blocks: list[bytes],
    problem: str | None,
) -> dict:
    if problem or record_type != "response":
        return {"problem": problem}
    try:
        payload = warc_format.response_payload(b"".join(blocks))
    except warc_format.FormatError:
        return {"problem": "bad_http"}
    algorithm, _, expected = (declared_digest or "").upper().partition(":")
    digest = warc_format.digest(payload)
    if algorithm == "SHA1" and len(expected) == len(digest) and expected != digest:
        return {"problem": "wrong_digest"}
    return {"payload": payload, "payload_digest": digest}
