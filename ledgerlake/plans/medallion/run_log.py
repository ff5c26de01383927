"""Run history for the daily load, and the progress checkpoint of its latest attempt."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import UTC, date, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators.ranking import dedup_latest
from ledgerlake.plans.medallion.silver_load import DayLoad
from ledgerlake.sources.files import exists, read_json, write_json
from ledgerlake.sources.literals import create_local_df

RECORD_SCHEMA = """
    run_date date, run_status string, input_rows bigint, after_filter bigint, after_dedup bigint,
    unmatched_rows bigint, output_rows bigint, silver_rows bigint, run_id string, started_at timestamp,
    completed_at timestamp, error string"""


@dataclass(frozen=True)
class RunLog:
    """JSON run log in ``<output_dir>/runs/``. Writes do not trigger a Spark job, so logging works even when jobs fail."""

    spark: SparkSession
    output_dir: str

    def record(
        self,
        run_id: str,
        started_at: datetime,
        loads: Sequence[DayLoad],
        error: str | None = None,
    ) -> None:
        """Write a log file for an attempt that has just ended, with one record per run date."""
        run_metadata = {
            "run_id": run_id,
            "started_at": started_at,
            "completed_at": datetime.now(UTC),
            "error": error,
        }
        path = f"{self.output_dir}/runs/{started_at:%Y%m%dT%H%M%S}-{uuid4().hex}.json"
        write_json(
            self.spark, path, *[{**asdict(load), **run_metadata} for load in loads]
        )

    def attempts(self) -> DataFrame:
        """Return one row per attempt and run date, including failed attempts."""
        if not exists(self.spark, f"{self.output_dir}/runs"):
            return create_local_df(self.spark, [], RECORD_SCHEMA)
        return self.spark.read.schema(RECORD_SCHEMA).json(f"{self.output_dir}/runs")

    def latest_attempts(self) -> DataFrame:
        """Return the latest attempt for each run date."""
        return dedup_latest(self.attempts(), ["run_date"], ["started_at"])

    def note_awaiting_gold(self, loads: Sequence[DayLoad]) -> None:
        """Overwrite the checkpoint with the loads that are in Silver but pending a Gold refresh."""
        write_json(
            self.spark,
            self._progress_path,
            {"awaiting_gold": [asdict(load) for load in loads]},
        )

    def awaiting_gold(self) -> list[DayLoad]:
        """Read the loads pending a Gold refresh from the checkpoint."""
        pending_loads = (read_json(self.spark, self._progress_path) or {}).get(
            "awaiting_gold", []
        )
        return [
            DayLoad(**{**load, "run_date": date.fromisoformat(load["run_date"])})
            for load in pending_loads
        ]

    @property
    def _progress_path(self) -> str:
        return f"{self.output_dir}/runs/_progress.json"
