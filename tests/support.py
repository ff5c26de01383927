"""Shared test helpers."""

from __future__ import annotations

import json
import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from typing import Any

import duckdb
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerlake.sources.literals import create_local_df
from ledgerlake.sources.tables import SCHEMAS

# Force the large-table code paths on small inputs: disable broadcast joins and treat every repeated key as a hot key.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.ledgerlake.hotKeyRows": "3",
}


def get_sample_data_dir(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def table(spark: SparkSession, name: str, *records: Mapping[str, object]) -> DataFrame:
    """Create a DataFrame from records using the named raw table's schema. Omitted columns are null."""
    columns = StructType.fromDDL(SCHEMAS[name]).names
    assert all(set(record) <= set(columns) for record in records)
    return create_local_df(
        spark,
        [[record.get(column) for column in columns] for record in records],
        SCHEMAS[name],
    )


def make_raw_transactions(
    spark: SparkSession, *records: Mapping[str, object]
) -> DataFrame:
    """Create raw transactions in the given order. Each defaults to a completed payment of 100 with a unique ID."""
    defaults = {
        "merchant_id": "M1",
        "customer_id": "C1",
        "amount": Decimal(100),
        "status": "COMPLETED",
        "payment_method": "UPI",
        "transaction_date": march(1),
        "ingestion_timestamp": datetime(2024, 3, 1),
    }
    txns = [
        {"ingest_seq": n, "transaction_id": f"T{n}", **defaults, **record}
        for n, record in enumerate(records)
    ]
    return table(spark, "raw_transactions", *txns)


def march(day: int) -> date:
    """Return the date for the given day in March 2024."""
    return date(2024, 3, day)


def evaluate_expression(
    spark: SparkSession,
    expression: Column,
    values: Sequence[object],
    data_type: str = "string",
) -> list:
    """Evaluate an expression over the ``value`` column and return the results in input order."""
    input_df = create_local_df(
        spark, enumerate(values), f"position int, value {data_type}"
    )
    return [
        result
        for _, result in sorted(input_df.select("position", expression).collect())
    ]


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the selected columns (all by default) as tuples in a deterministic order."""
    return sort_rows(map(tuple, df.select(*columns or ["*"]).collect()))


def collect_as_dict(df: DataFrame, key_column: str, value_column: str) -> dict:
    """Collect two columns into a dict, asserting that the keys are unique."""
    pairs = df.select(key_column, value_column).collect()
    assert len(dict(pairs)) == len(pairs)
    return dict(pairs)


def sort_rows(records: Iterable[Sequence]) -> list[tuple]:
    """Sort rows by their non-float values first so that floating-point error does not affect the order."""

    def sort_key(row: Sequence) -> tuple:
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [
            f"{value:.6e}" for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, records), key=sort_key)


def read_json_records(folder: Path) -> list[dict]:
    """Read all records from the JSON Lines files under a directory."""
    return [
        json.loads(line)
        for file in sorted(folder.rglob("*.json"))
        for line in file.read_bytes().splitlines()
    ]


def list_parquet_files(folder: Path) -> set[Path]:
    """List the Parquet files under a directory. Spark generates unique file names, so a rewrite changes the paths."""
    return set(folder.rglob("*.parquet"))


def write_input_tables(folder: Path, **tables: DataFrame) -> str:
    """Write the given tables to a data directory as Parquet and return its path."""
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return str(folder)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the data directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame's columns and rows match the DuckDB query result, within floating-point tolerance."""
    with connect_duckdb(data_dir) as connection:
        result = connection.sql(sql)
        assert df.columns == result.columns
        expected = sort_rows(result.fetchall())
    actual = rows(df)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def submit_parametrized_checks(
    request: pytest.FixtureRequest, argname: str, check: Callable[[Any], None]
) -> dict[Any, Future]:
    """Run a check concurrently for each parametrized value of ``argname`` in the module's selected tests.

    Jobs on small inputs are dominated by Spark scheduling overhead, so this is several times faster than running
    them sequentially. Each test then calls ``result`` on its own future.
    """
    selected = (
        item
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    )
    values = dict.fromkeys(
        item.callspec.params[argname]
        for item in selected
        if argname in item.callspec.params
    )
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {value: pool.submit(check, value) for value in values}


def auc(predictions: Iterable[tuple[bool, float]]) -> float:
    """Compute the area under the ROC curve by pairwise comparison of positive and negative scores."""
    predictions = list(predictions)
    positives, negatives = (
        [score for label, score in predictions if label is target]
        for target in (True, False)
    )
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return u_statistic / (len(positives) * len(negatives))


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@contextmanager
def written_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the pre-write physical plan of every DataFrame written within the block."""
    df_class, plans = type(spark.range(0)), []
    get_writer = df_class.write.fget

    def capture_plan(df: DataFrame) -> object:
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return get_writer(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(df_class, "write", property(capture_plan))
        yield plans


def _values_match(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(ours) and math.isnan(theirs)
        )
    return type(ours) is type(theirs) and ours == theirs
