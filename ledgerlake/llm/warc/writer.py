"""Write web pages as WARC records, deduplicating identical payloads."""

from __future__ import annotations

import gzip
import string
from collections.abc import Iterator, Mapping
from datetime import datetime
from functools import partial
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.common.footprint import low_footprint_settings
from ledgerlake.llm.common.texts import chunk_slices, utf8
from ledgerlake.llm.warc import records
from ledgerlake.operators.joins import lookup_join
from ledgerlake.sources.files import qualify_path, list_names
from ledgerlake.sources.scratch import materialize

PAGE_ID_PATTERN = r"^<urn:page:(-?[0-9]+):"
# Standard WARC profile URI for a revisit record whose payload is unchanged.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def write_pages(
    pages: DataFrame,
    folder: str,
    fetched_at: datetime,
    min_revisit_bytes: int = 0,
    level: int = 1,
) -> DataFrame:
    """Write each row's ``html`` as a WARC record and return the ``records`` count per archive.

    Each task writes one archive as a single gzip stream. Identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the largest ``page_id`` becomes a response record, and the others become revisit
    records that refer to it and omit the payload. The folder must be new or empty. ``fetched_at`` is in UTC.

    Null html is written as an empty payload and a null ``url`` as ``about:blank``. Characters that are invalid in a
    header are percent-encoded. Null ids sort first. Duplicate rows produce identical records. Other columns are
    ignored.
    """
    spark = pages.sparkSession
    if list_names(spark, folder):
        raise ValueError(f"{folder} is not empty")
    df = pages.select("page_id", "url", utf8("html").alias("payload")).withColumn(
        "content", F.sha2("payload", 256)
    )
    by_hash = df.filter(F.length("payload") >= min_revisit_bytes).groupBy("content")
    duplicates = by_hash.agg(
        F.max("page_id").alias("stored_under"), F.count("*").alias("count")
    ).filter("count > 1")
    write_partition = partial(
        _write_archive,
        folder=qualify_path(spark, folder),
        fetched_at=fetched_at,
        level=level,
    )
    with low_footprint_settings(spark):
        joined = lookup_join(df, duplicates.drop("count"), ["content"]).drop("content")
        return materialize(
            joined.mapInArrow(write_partition, "archive string, records long")
        )


def _write_archive(
    batches: Iterator[pa.RecordBatch], folder: str, fetched_at: datetime, level: int
) -> Iterator[pa.RecordBatch]:
    name = f"pages-{TaskContext.get().partitionId():05d}{records.ARCHIVE_SUFFIX}"
    record_count = 0
    with records.new_file(f"{folder}/{name}") as file, gzip.GzipFile(
        "", "wb", level, file, mtime=0
    ) as stream:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in chunk_slices(batch["payload"])
        ):
            stream.write(
                b"".join(
                    _format_page_record(page, fetched_at) for page in chunk.to_pylist()
                )
            )
            record_count += len(chunk)
    yield pa.record_batch({"archive": [name], "records": [record_count]})


def _format_page_record(page: Mapping[str, Any], fetched_at: datetime) -> bytes:
    payload = page["payload"]
    digest = records.payload_digest(page["payload"])
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    warc_headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page["page_id"], digest),
        "WARC-Date": f"{fetched_at:%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["stored_under"] in (None, page["page_id"]):
        return records.format_record(warc_headers, http_headers.encode() + payload)
    refers_to = _record_id(page["stored_under"], digest)
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": refers_to,
    }
    return records.format_record(warc_headers | revisit_headers, http_headers.encode())


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:page:{'unknown' if page_id is None else page_id}:{digest}>"
