import base64
import gzip
import hashlib
import json
import zlib
from datetime import datetime

import pytest

from ledgerlake.llm.warc import (
    normalise_archives,
    read_index,
    read_pages,
    read_records,
    write_pages,
)
from ledgerlake.llm.warc.records import format_record
from ledgerlake.sources.literals import create_local_df
from tests.llm.corpus import generate_text, add_conflicting_columns
from tests.support import collect_as_dict, sort_rows, rows

NOON = datetime(2024, 3, 1, 12)
# Synthetic records. The second block mimics a WARC record; the last record has lowercase headers, one of them folded.
BLOCKS = [
    b"",
    b"\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n",
    bytes(range(256)) * 9000,
]
RECORDS = [
    format_record({"WARC-Record-ID": f"<urn:{n}>"}, block)
    for n, block in enumerate(BLOCKS)
]
RECORDS += [
    b"WARC/1.0\r\nwarc-type: metadata\r\nwarc-record-id:\r\n <urn:3>\r\ncontent-length:  2\r\n\r\nok\r\n\r\n"
]


def pages(spark, records):
    return add_conflicting_columns(
        create_local_df(spark, records, "page_id long, url string, html string")
    )


def digest(html):
    return base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()


@pytest.fixture
def folders(tmp_path):
    (tmp_path / "raw crawl" / "day=1").mkdir(parents=True)
    return tmp_path / "raw crawl", tmp_path / "seekable 100%"


def test_writes_each_record_as_gzip_member_at_indexed_offset(spark, folders):
    source, target = folders
    stream = b"".join(RECORDS)
    (source / "day=1/whole.warc.gz").write_bytes(gzip.compress(stream))
    (source / "halves.warc.gz").write_bytes(
        gzip.compress(stream[:150]) + gzip.compress(stream[150:])
    )
    for _ in range(2):
        report = normalise_archives(spark, str(source), str(target))
    assert rows(report.drop("size")) == [
        ("day=1/whole.warc.gz", 4, None),
        ("halves.warc.gz", 4, None),
    ]

    archive = (target / "halves.warc.gz").read_bytes()
    assert archive == (target / "day=1/whole.warc.gz").read_bytes()
    assert gzip.decompress(archive) == stream
    entries = map(json.loads, (target / "halves.warc.gz.idx").read_text().splitlines())
    assert [
        zlib.decompress(archive[entry["offset"] :][: entry["length"]], 31)
        for entry in entries
    ] == RECORDS

    index_df = read_index(spark, str(target)).filter(
        "archive = 'halves.warc.gz' AND record_id != '<urn:2>'"
    )
    payloads = collect_as_dict(
        read_records(index_df, str(target)), "record_id", "payload"
    )
    assert payloads == {"<urn:0>": b"", "<urn:1>": BLOCKS[1], "<urn:3>": b"ok"}


def test_recovers_complete_records_from_corrupt_archives_without_failing(
    spark, folders
):
    source, target = folders
    # Deliberately corrupted archives.
    contents = {
        "cut": gzip.compress(b"".join(RECORDS))[:-3000],
        "short": gzip.compress(RECORDS[0] + RECORDS[2][:999]),
        "junk": gzip.compress(RECORDS[0] + b"junk"),
        "sizeless": gzip.compress(b"WARC/1.1\r\nWARC-Type: resource\r\n\r\n"),
        "plain": b"not gzip",
        "empty": b"",
    }
    for name, content in contents.items():
        (source / f"{name}.warc.gz").write_bytes(content)
    report = (
        normalise_archives(spark, str(source), str(target))
        .filter("damage IS NOT NULL")
        .collect()
    )
    counts = {row.archive.removesuffix(".warc.gz"): row.records for row in report}
    assert counts == {"cut": 2, "short": 1, "junk": 1, "sizeless": 0, "plain": 0}
    assert read_index(spark, str(target)).count() == 4


@pytest.mark.parametrize("min_revisit_bytes", [0, 1])
def test_pages_round_trip_with_duplicates_as_revisit_records(
    spark, folders, as_if_huge, min_revisit_bytes
):
    source, target = map(str, folders)
    long_page = generate_text("page", 300_000)
    records = [(n, f"http://a.org/{n}", "é\r\n\r\nx") for n in (-1, 1, 1, 2, 3, None)]
    records += [
        (4, None, None),
        (5, "http://a.org/é \r\nWARC-Type: x", ""),
        (6, "", long_page),
        *[(7, "u", "y")] * 2,
    ]
    write_pages(pages(spark, records), f"{source}/day=1", NOON, min_revisit_bytes)
    normalise_archives(spark, source, target)
    assert rows(read_pages(spark, target)) == sort_rows(
        [
            *((n, 7, digest("é\r\n\r\nx"), "revisit", 3) for n in (-1, 1, 1, 2, None)),
            (3, 7, digest("é\r\n\r\nx"), "response", None),
            (
                4,
                0,
                digest(""),
                *(("response", None) if min_revisit_bytes else ("revisit", 5)),
            ),
            (5, 0, digest(""), "response", None),
            (6, len(long_page.encode()), digest(long_page), "response", None),
            *[(7, 1, digest("y"), "response", None)] * 2,
        ]
    )


def test_empty_input_produces_no_pages(spark, folders):
    source, target = map(str, folders)
    write_pages(pages(spark, []), f"{source}/day=1", NOON)
    normalise_archives(spark, source, target)
    assert rows(read_pages(spark, target)) == []


def test_rejects_non_empty_or_nested_output_directory(spark, folders):
    source = str(folders[0])
    with pytest.raises(ValueError, match="not empty"):
        write_pages(pages(spark, []), source, NOON)
    with pytest.raises(ValueError, match="outside"):
        normalise_archives(spark, source, f"{source}/day=1")
