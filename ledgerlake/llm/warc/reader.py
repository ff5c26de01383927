"""Read normalised archives using their sidecar indexes."""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.common.texts import values
from ledgerlake.llm.warc import records
from ledgerlake.llm.warc.records import CHUNK_BYTES, INDEX_SUFFIX
from ledgerlake.llm.warc.writer import PAGE_ID_PATTERN
from ledgerlake.operators.joins import lookup_join
from ledgerlake.sources.files import exists, qualify_path
from ledgerlake.sources.literals import create_local_df
from ledgerlake.sources.scratch import materialize
from ledgerlake.sources.sizing import get_shuffle_partitions

INDEX_COLUMNS = "archive string, offset long, length long, record_type string, record_id string, url string"
# Archives are split into byte ranges of this size; one task reads each range's gzip members in order.
READ_RANGE_BYTES = 4 * 1024 * 1024
CONTENT_SCHEMA = pa.schema(
    {
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "digest": pa.string(),
    }
)
RECORD_COLUMNS = (
    f"{INDEX_COLUMNS}, headers map<string, string>, payload binary, digest string"
)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read all index entries under ``folder``, returning an empty DataFrame if nothing was written there."""
    if not exists(spark, folder):
        return create_local_df(spark, [], INDEX_COLUMNS)
    return spark.read.json(
        folder,
        INDEX_COLUMNS,
        pathGlobFilter=f"*{INDEX_SUFFIX}",
        recursiveFileLookup=True,
    )


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Fetch the records for the given index entries, reading only their byte ranges.

    Adds the WARC ``headers`` keyed by lowercase name, the ``payload`` (the block without any HTTP header), and the
    ``digest`` computed from that payload.
    """
    spark = index.sparkSession
    partitioned = index.repartition(
        get_shuffle_partitions(spark),
        "archive",
        F.floor(F.col("offset") / READ_RANGE_BYTES),
    )
    fetch_fn = partial(_fetch_records, folder=qualify_path(spark, folder))
    return partitioned.sortWithinPartitions("archive", "offset").mapInArrow(
        fetch_fn, RECORD_COLUMNS
    )


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read page metadata from archives written by ``write_pages``, resolving each revisit to its original response.

    Returns ``page_id``, the ``payload_bytes`` and ``payload_digest`` of the full payload, the ``record_type``, and for a
    revisit the page it ``refers_to``. A revisit whose response is missing has a null size and digest.
    """
    warc_df = read_records(read_index(spark, folder), folder)
    original_id = F.coalesce(F.col("headers")["warc-refers-to"], "record_id").alias(
        "original"
    )
    warc_df = materialize(
        warc_df.select(
            "record_id",
            "record_type",
            original_id,
            F.length("payload").alias("size"),
            "digest",
        )
    )
    responses = warc_df.filter("record_type = 'response'")
    revisits = warc_df.filter("record_type = 'revisit'")
    payloads = responses.select("original", "size", "digest").distinct()
    resolved = responses.unionByName(
        lookup_join(revisits.drop("size", "digest"), payloads, ["original"])
    )
    return resolved.select(
        _extract_page_id("record_id").alias("page_id"),
        F.col("size").cast("long").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"),
        "record_type",
        F.when(F.col("record_type") == "revisit", _extract_page_id("original")).alias(
            "refers_to"
        ),
    )


def _extract_page_id(record_id_col: str) -> Column:
    return F.regexp_extract(record_id_col, PAGE_ID_PATTERN, 1).try_cast("long")


def _fetch_records(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    """Yield the indexed records in batches of about 1 MB of compressed data."""
    for batch in batches:
        archives, offsets, lengths = (
            values(batch[name]) for name in ("archive", "offset", "length")
        )
        chunk_keys = zip(archives, np.cumsum(lengths) // CHUNK_BYTES, strict=True)
        for (archive, _), group in groupby(enumerate(chunk_keys), itemgetter(1)):
            indices = [i for i, _ in group]
            with records.open_file(f"{folder}/{archive}") as file:
                parsed_records = [
                    _parse_member(file.read_at(lengths[i], offsets[i])) for i in indices
                ]
            content = pa.RecordBatch.from_pylist(parsed_records, CONTENT_SCHEMA)
            yield pa.record_batch(
                batch.take(indices).columns + content.columns,
                batch.schema.names + CONTENT_SCHEMA.names,
            )


def _parse_member(member: bytes) -> dict[str, object]:
    stream = io.BytesIO(gzip.decompress(member))
    header = records.read_header(stream)
    payload = b"".join(records.read_block(stream, header))
    if header.fields.get("content-type", "").startswith("application/http"):
        payload = b"".join(re.split(rb"\r?\n\r?\n", payload, maxsplit=1)[1:])
    return {
        "headers": header.fields,
        "payload": payload,
        "digest": records.payload_digest(payload),
    }
