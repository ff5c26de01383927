"""Lossless CSV reading and writing, and JSON report output."""

from __future__ import annotations

import csv
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerlake.functions.columns import as_column

# RFC 4180: quotes are escaped by doubling, backslashes are literal and quoted fields may span lines.
CSV_DIALECT = {"header": True, "escape": '"', "charToEscapeQuoteEscaping": '"'}
CSV_READ_OPTIONS = {**CSV_DIALECT, "multiLine": True, "enforceSchema": False}
CORRUPT_RECORD_COLUMN = "malformed_text"
# Disable column pruning so that records with the wrong field count are detected whichever columns are selected.
CSV_PERMISSIVE_OPTIONS = {
    **CSV_DIALECT,
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
    "columnPruning": False,
}
# After escaped quotes are removed, these match quotes that can only open a field, only close one, or do either.
QUOTE_PATTERNS = {
    "opening": '(?<![^,])"(?=[^,])',
    "closing": '(?<=[^,])"(?![^,])',
    "either": '(?<![^,])"(?![^,])',
}
# By default, Spark truncates timestamps to milliseconds when writing text formats.
TIMESTAMP_FORMAT_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
CSV_WRITE_OPTIONS = {
    **CSV_DIALECT,
    **TIMESTAMP_FORMAT_OPTIONS,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    # Multiline CSV files are not splittable across tasks, so cap their size.
    "maxRecordsPerFile": 1_000_000,
}


def build_string_schema(columns: Sequence[str]) -> StructType:
    """Build a schema in which every column is a string."""
    return StructType([StructField(name, StringType()) for name in columns])


def read_raw_csv(
    spark: SparkSession,
    paths: str | list[str],
    columns: Sequence[str] | None = None,
    single_line: bool = False,
    file_column: str | None = None,
    **options: str,
) -> DataFrame:
    """Read CSV files with headers into string columns, treating empty fields as null and keeping malformed records.

    If ``columns`` is given, it defines the schema, and a header mismatch fails the read rather than shifting values
    into the wrong columns. Otherwise, each file is read with its own header and missing columns are filled with null.

    A record with the wrong field count keeps its raw text in ``malformed_text``, which is otherwise null. A file with
    an unclosed quote cannot be split into records, so each of its lines becomes a malformed row with null fields.

    Each file is read by one task because fields may span lines. Set ``single_line`` if none do: Spark can then split
    large files, and an unclosed quote corrupts only its own line. ``file_column`` names an optional struct column
    holding each row's ``file_path``, ``file_name`` and ``file_modification_time``.
    """
    lines = spark.read.options(**options).text(paths)
    all_files = _inspect_csv_files(lines)
    files_by_header = defaultdict(list)
    unclosed_quote_files = []
    for file in all_files:
        if file.unclosed and not single_line:
            unclosed_quote_files.append(file)
        else:
            files_by_header[tuple(columns or _parse_header(file.header))].append(file)

    def select_from_files(rows: DataFrame, files: Sequence[Row]) -> DataFrame:
        metadata = F.struct(
            *[
                f"_metadata.{name}"
                for name in ("file_path", "file_name", "file_modification_time")
            ]
        )
        if not files or files != all_files:
            rows = rows.filter(
                F.col("_metadata.file_path").isin([file.file_path for file in files])
            )
        return rows.withColumn(file_column, metadata) if file_column else rows

    def parse_files(header: Sequence[str], files: Sequence[Row]) -> DataFrame:
        if not header:
            return select_from_files(lines, []).withColumnRenamed(
                "value", CORRUPT_RECORD_COLUMN
            )
        reader = spark.read.options(
            **CSV_PERMISSIVE_OPTIONS,
            multiLine=not single_line,
            enforceSchema=not columns,
            **options,
        )
        records = select_from_files(
            reader.csv(paths, build_string_schema([*header, CORRUPT_RECORD_COLUMN])),
            files,
        )
        # Spark disallows querying only the corrupt record column, so append an empty substring of the first field.
        return records.withColumn(
            CORRUPT_RECORD_COLUMN,
            F.concat(
                CORRUPT_RECORD_COLUMN,
                F.concat_ws("", as_column(header[0]).substr(1, 0)),
            ),
        )

    dfs = [
        parse_files(*group)
        for group in (files_by_header or {tuple(columns or ()): []}).items()
    ]
    if unclosed_quote_files:
        unparsed = select_from_files(lines, unclosed_quote_files).filter(
            ~F.col("value").isin([file.header for file in unclosed_quote_files])
        )
        dfs.append(unparsed.withColumnRenamed("value", CORRUPT_RECORD_COLUMN))
    return reduce(
        lambda rows, other: rows.unionByName(other, allowMissingColumns=True), dfs
    )


def nullify_malformed_values(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Set the given columns to null in malformed records, whose values may be in the wrong columns."""
    return rows.withColumns(
        {
            name: F.when(F.col(CORRUPT_RECORD_COLUMN).isNull(), as_column(name))
            for name in columns
        }
    )


def write_csv(rows: DataFrame, path: str, *partition_by: str) -> None:
    """Overwrite ``path`` with CSV files that include a header row."""
    rows.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).partitionBy(
        *partition_by
    ).csv(path)


def write_json_report(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite a JSON Lines report and read it back."""
    rows.write.mode("overwrite").options(
        ignoreNullFields=False, **TIMESTAMP_FORMAT_OPTIONS
    ).json(path)
    return rows.sparkSession.read.schema(rows.schema).json(path)


def _inspect_csv_files(lines: DataFrame) -> list[Row]:
    """Collect one row per file with its ``file_path``, ``header`` line and ``unclosed`` quote flag."""
    stripped_line = F.replace("value", F.lit('""'))

    def count_quotes(kind: str) -> Column:
        return F.sum(
            F.when(
                stripped_line.contains('"'),
                F.regexp_count(stripped_line, F.lit(QUOTE_PATTERNS[kind])),
            ).otherwise(0)
        )

    quote_balance = count_quotes("opening") - count_quotes("closing")
    ambiguous_count = count_quotes("either")
    has_unclosed_quote = (quote_balance > ambiguous_count) | (
        (quote_balance + ambiguous_count) % 2 == 1
    )
    indexed_lines = lines.withColumn(
        "place", F.struct("_metadata.file_block_start", F.monotonically_increasing_id())
    )
    by_file = indexed_lines.filter(F.trim("value") != "").groupBy(
        F.col("_metadata.file_path").alias("file_path")
    )
    return sorted(
        by_file.agg(
            F.min_by("value", "place").alias("header"),
            has_unclosed_quote.alias("unclosed"),
        ).collect()
    )


def _parse_header(header: str) -> list[str]:
    """Parse column names from a header line, adding the position to empty or duplicate names as Spark does."""
    names: dict[str, str] = {CORRUPT_RECORD_COLUMN: CORRUPT_RECORD_COLUMN}
    for position, name in enumerate(next(csv.reader([header]))):
        name = (
            name if name and name.lower() not in names else f"{name or '_c'}{position}"
        )
        names[name.lower()] = name
    return list(names.values())[1:]
