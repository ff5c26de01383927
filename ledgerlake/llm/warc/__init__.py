"""Write web archives (WARC 1.1, ISO 28500), make single-stream archives seekable, and read records by index."""

from ledgerlake.llm.warc.normaliser import normalise_archives
from ledgerlake.llm.warc.reader import read_index, read_pages, read_records
from ledgerlake.llm.warc.writer import write_pages

__all__ = [
    "normalise_archives",
    "read_index",
    "read_pages",
    "read_records",
    "write_pages",
]
