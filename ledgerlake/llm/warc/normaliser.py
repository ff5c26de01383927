"""Recompress single-stream gzip archives into archives with one gzip member per record.

A single-stream archive is not splittable: one task must read it from the start. This module decompresses each archive
in one streaming pass and writes every record as a separate member, with a sidecar index of member offsets. Records can
then be fetched individually, and multiple tasks can read one archive in parallel.
"""

from __future__ import annotations

import gzip
import json
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerlake.llm.warc import records
from ledgerlake.llm.warc.records import (
    ARCHIVE_SUFFIX,
    BLANK_LINE,
    INDEX_SUFFIX,
    CorruptArchiveError,
    Header,
)
from ledgerlake.sources.files import qualify_path, require_path
from ledgerlake.sources.scratch import materialize

GZIP_FORMAT = 16 + zlib.MAX_WBITS
REPORT_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "records": pa.int64(),
        "size": pa.int64(),
        "damage": pa.string(),
    }
)


def normalise_archives(
    spark: SparkSession, source_dir: str, target_dir: str, level: int = 6
) -> DataFrame:
    """Rewrite every ``.warc.gz`` under ``source_dir`` to the same relative path under ``target_dir``, and index it.

    Each ``.idx`` has one JSON line per record: ``archive``, ``offset``, ``length``, ``record_type``, ``record_id`` and
    ``url``. Headers and blocks are copied byte for byte, in order, regardless of the input's member boundaries. A task
    buffers one compressed record at a time, and reruns and task retries are idempotent.

    Returns one row per ``archive`` with its number of ``records``, new ``size`` and error message (``damage``), if any.
    A truncated or corrupt archive keeps the complete records before the error and does not affect other archives.
    An empty directory returns no rows.
    """
    source = qualify_path(spark, require_path(spark, source_dir))
    target = qualify_path(spark, target_dir)
    if f"{target}/".startswith(f"{source}/"):
        raise ValueError("the target folder must lie outside the source folder")
    source_files = spark.read.load(
        source,
        "binaryFile",
        pathGlobFilter=f"*{ARCHIVE_SUFFIX}",
        recursiveFileLookup=True,
    )
    normalise_fn = partial(
        _normalise_archives, source=source, target=target, level=level
    )
    return materialize(
        source_files.select("path").mapInArrow(
            normalise_fn, from_arrow_schema(REPORT_SCHEMA)
        )
    )


def _normalise_archives(
    batches: Iterator[pa.RecordBatch], source: str, target: str, level: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names = (path.removeprefix(f"{source}/") for path in batch["path"].to_pylist())
        yield pa.RecordBatch.from_pylist(
            [_normalise_archive(name, source, target, level) for name in names],
            REPORT_SCHEMA,
        )


def _normalise_archive(
    name: str, source: str, target: str, level: int
) -> dict[str, object]:
    record_count, offset, error_message = 0, 0, None
    # Open the index first so that it is committed last: an archive that has an index is complete.
    with (
        records.new_file(f"{target}/{name}{INDEX_SUFFIX}") as index,
        records.new_file(f"{target}/{name}") as archive,
        records.open_file(f"{source}/{name}") as compressed,
    ):
        try:
            for header, member in _members(
                gzip.GzipFile(fileobj=compressed, mode="rb"), level
            ):
                archive.write(member)
                index.write(_index_line(name, offset, len(member), header))
                record_count, offset = record_count + 1, offset + len(member)
        except (CorruptArchiveError, gzip.BadGzipFile, zlib.error, EOFError) as error:
            error_message = str(error)
    return {
        "archive": name,
        "records": record_count,
        "size": offset,
        "damage": error_message,
    }


def _members(decompressed: BinaryIO, level: int) -> Iterator[tuple[Header, bytes]]:
    while header := records.read_header(decompressed):
        compressor = zlib.compressobj(level, wbits=GZIP_FORMAT)
        parts = chain(
            [header.raw], records.read_block(decompressed, header), [BLANK_LINE]
        )
        yield header, b"".join(map(compressor.compress, parts)) + compressor.flush()


def _index_line(archive: str, offset: int, length: int, header: Header) -> bytes:
    field_mapping = {
        "record_type": "warc-type",
        "record_id": "warc-record-id",
        "url": "warc-target-uri",
    }
    entry = {"archive": archive, "offset": offset, "length": length}
    return (
        json.dumps(
            entry
            | {name: header.fields.get(field) for name, field in field_mapping.items()}
        ).encode()
        + b"\n"
    )
