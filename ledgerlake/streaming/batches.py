"""Streaming file sources and ``foreachBatch`` sink helpers."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.sources.scratch import scratch_scope
from ledgerlake.sources.tables import SCHEMAS
from ledgerlake.sources.text_files import CSV_READ_OPTIONS, build_string_schema


def read_table_stream(
    spark: SparkSession, inbox: str, table: str, **options: str
) -> DataFrame:
    """Stream Parquet files from ``inbox`` using the raw table's declared schema."""
    return (
        spark.readStream.schema(SCHEMAS[table])
        .options(recursiveFileLookup=True, **options)
        .parquet(inbox)
    )


def read_csv_stream(
    spark: SparkSession, inbox: str, header: Sequence[str], **options: str
) -> DataFrame:
    """Stream CSV files from ``inbox`` as string columns, adding ``source_file`` if it is not in the header."""
    reader = spark.readStream.schema(build_string_schema(header)).options(
        **CSV_READ_OPTIONS, recursiveFileLookup=True, **options
    )
    df = reader.csv(inbox)
    return (
        df
        if "source_file" in header
        else df.withColumn("source_file", F.col("_metadata.file_path"))
    )


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    every: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a ``foreachBatch`` query, checkpointed under ``output_dir`` so that it resumes after a restart.

    ``every`` is the processing-time trigger interval. If None, the query processes all available input and stops.
    """

    def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            process_batch(batch_df, batch_id)

    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    writer = stream_df.writeStream.outputMode(mode).option(
        "checkpointLocation", f"{output_dir}/progress"
    )
    return writer.trigger(**trigger).foreachBatch(process_batch_with_cleanup).start()
