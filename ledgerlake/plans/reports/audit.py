"""Audit logging and rejection handling for ad hoc requests."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.sources.files import write_json
from ledgerlake.sources.scratch import materialize_with_count


class RequestRejectedError(ValueError):
    """Raised when a request is rejected before any data is accessed."""


def run_with_audit(
    spark: SparkSession,
    audit_dir: str,
    request: Mapping[str, object],
    build_query: Callable[[], DataFrame],
) -> DataFrame:
    """Run a query and write an audit record of the request and its outcome, including rejections and failures."""
    requested_at = datetime.now(UTC)
    outcome: dict[str, object] = {"outcome": "CANCELLED"}
    try:
        result_df, row_count = materialize_with_count(build_query())
        outcome = {
            "outcome": "ANSWERED",
            "columns": result_df.columns,
            "row_count": row_count,
        }
        return result_df
    except Exception as error:
        outcome = {
            "outcome": (
                "REFUSED" if isinstance(error, RequestRejectedError) else "FAILED"
            ),
            "error": str(error),
        }
        raise
    finally:
        metadata = {
            "asked_at": requested_at,
            "asked_by": spark.sparkContext.sparkUser(),
        }
        write_json(
            spark, f"{audit_dir}/{uuid4().hex}.json", {**metadata, **request, **outcome}
        )
