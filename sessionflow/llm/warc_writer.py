"""Write web pages as WARC files with deduplicated payloads."""

from __future__ import annotations

import base64
import gzip
import uuid
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionflow.llm import warc_format
from sessionflow.llm.corpus import MIB
from sessionflow.operators.barrier import with_pushdown_barrier
from sessionflow.operators.copies import count_duplicates, expand_duplicates
from sessionflow.operators.joins import skew_join
from sessionflow.runtime import ship_package
from sessionflow.sources.files import FileSystem

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_COPIES_PER_TASK = 100_000


@dataclass(frozen=True)
class ArchiveLayout:
    """Size thresholds for WARC output.

    Only payloads of at least `min_revisit_bytes` are deduplicated. Payloads over `chunk_bytes` use
    HTTP chunked encoding, and responses over `segment_bytes` are split into continuation records.
    The total block size of a file never exceeds `file_bytes`.
    """

    min_revisit_bytes: int = 0
    chunk_bytes: int = 8 * 1024
    segment_bytes: int = 16 * 1024
    file_bytes: int = 128 * MIB

    def __post_init__(self) -> None:
        if self.chunk_bytes < 1 or not 0 < self.segment_bytes <= self.file_bytes:
            raise ValueError(
                "chunks and segments need a byte, and a file needs a segment"
            )


def write_archives(
    pages: DataFrame, output_dir: str, layout: ArchiveLayout = ArchiveLayout()
) -> None:
    """Write a record per row of `page_id`, `url` and `html` to `.warc.gz` files in a new directory.

    The payload is the UTF-8 encoded html, or empty if that is null. Among rows with the same
    payload, the one with the largest (id, url) becomes the response. The rest become revisits,
    including exact duplicates of that row. Null ids sort lowest, a null url is written as
    about:blank, and empty input produces no records. Each record is a separate gzip member, so
    readers can seek to it.
    """
    ship_package(pages.sparkSession)
    run_id = uuid.uuid4()
    date = f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def encode_gzip_members(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = (
                r
                for page in batch.to_pylist()
                for r in _records(page, run_id, date, layout)
            )
            yield pa.record_batch(
                {"member": pa.array(map(_truncated_gzip_member, records), pa.binary())}
            )

    # Spark's text writer commits each task's files exactly once on any file system. It appends a
    # line separator to each row, which here supplies the last byte of the gzip member.
    members = _deduplicate_payloads(pages, layout).mapInArrow(
        encode_gzip_members, "member binary"
    )
    writer = members.select(F.col("member").cast("string")).write
    writer.option("maxRecordsPerFile", layout.file_bytes // layout.segment_bytes)
    writer.text(output_dir, compression="none", lineSep="\0")

    fs = FileSystem(pages.sparkSession, output_dir)
    part_paths = [
        f"{output_dir}/{name}"
        for name in fs.names(output_dir)
        if name.startswith("part-")
    ]
    warc_paths = [path.removesuffix(".txt") + ".warc.gz" for path in part_paths]
    with ThreadPoolExecutor() as pool:
        list(pool.map(fs.move, part_paths, warc_paths))


def _deduplicate_payloads(pages: DataFrame, layout: ArchiveLayout) -> DataFrame:
    """Return `page_id`, `url`, `payload` (responses only) and `sha1` (deduplicated payloads only).

    Identical payloads are deduplicated before the shuffle, and revisits are computed without the
    payload column.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    normalized = pages.select(
        F.col("page_id").cast("long"), F.make_valid_utf8("url"), payload
    )
    normalized = normalized.toDF("page_id", "url", "payload")
    should_dedup = F.length("payload") >= layout.min_revisit_bytes
    hashed = normalized.filter(should_dedup).withColumn("sha1", F.sha1("payload"))
    page_key = F.struct("page_id", "url")

    responses = hashed.groupBy("sha1").agg(
        F.max(page_key).alias("page"), F.first("payload").alias("payload")
    )
    page_counts = with_pushdown_barrier(count_duplicates(hashed.drop("payload")))
    originals = page_counts.groupBy("sha1").agg(F.max(page_key).alias("original"))
    revisits = (
        skew_join(page_counts, originals, "sha1")
        .withColumn(
            "copies", F.col("copies") - (page_key == F.col("original")).cast("long")
        )
        .filter(F.col("copies") > 0)
        .drop("original")
    )
    captures = responses.select("page.*", "payload", "sha1").unionByName(
        expand_duplicates(revisits, _COPIES_PER_TASK).drop("copy_no"),
        allowMissingColumns=True,
    )
    if layout.min_revisit_bytes > 0:
        captures = captures.unionByName(
            normalized.filter(~should_dedup), allowMissingColumns=True
        )
    return captures


def _records(
    page: dict, run_id: uuid.UUID, date: str, layout: ArchiveLayout
) -> Iterator[bytes]:
    """Yield a page's serialized records: a revisit, or a response and its continuations.

    A deduplicated payload's record id is derived from its digest, so revisits need no lookup.
    """
    origin_id = (
        f"<{uuid.uuid5(run_id, page['sha1']).urn}>"
        if page["sha1"]
        else _new_record_id()
    )
    common_fields = {
        "WARC-Date": date,
        "WARC-Target-URI": warc_format.target_uri(page["url"]),
    }
    if page["sha1"]:
        digest = base64.b32encode(bytes.fromhex(page["sha1"])).decode()
    else:
        digest = warc_format.digest(page["payload"])
    page_fields = common_fields | {
        "Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http;msgtype=response",
    }
    if page["payload"] is None:
        fields = {
            "WARC-Type": "revisit",
            "WARC-Record-ID": _new_record_id(),
            **page_fields,
        }
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": origin_id,
        }
        yield warc_format.format_record(fields, warc_format.http_head())
        return

    response = warc_format.format_response(page["payload"], layout.chunk_bytes)
    segments = warc_format.split(response, layout.segment_bytes)
    for segment_number, segment in enumerate(segments, start=1):
        if segment_number == 1:
            fields = {
                "WARC-Type": "response",
                "WARC-Record-ID": origin_id,
                **page_fields,
            }
        else:
            fields = {
                "WARC-Type": "continuation",
                "WARC-Record-ID": _new_record_id(),
                **common_fields,
            }
            fields["WARC-Segment-Origin-ID"] = origin_id
        if len(segments) > 1:
            fields["WARC-Segment-Number"] = segment_number
            fields["WARC-Segment-Total-Length"] = (
                len(response) if segment_number == len(segments) else None
            )
        yield warc_format.format_record(fields, segment)


def _new_record_id() -> str:
    return f"<{uuid.uuid4().urn}>"


def _truncated_gzip_member(record: bytes) -> bytes:
    """Gzip a record and drop the last byte, which the writer's NUL line separator restores.

    That byte is the high byte of the uncompressed length, so it is zero below 16 MiB. For larger
    records, an empty member is appended so that the dropped byte is still zero.
    """
    member = gzip.compress(record, compresslevel=4, mtime=0)
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]
