from decimal import Decimal

import pytest

from ledgerlake.plans.medallion.bronze import ingest_bronze, read_bronze
from ledgerlake.plans.medallion.daily_run import run_daily, run_days
from ledgerlake.plans.medallion.run_log import RunLog
from ledgerlake.plans.medallion.silver_load import DayLoad
from tests.support import collect_as_dict, march, rows

HEADER = (
    "transaction_id",
    "amount",
    "transaction_date",
    "merchant_id",
    "status",
    "landed_at",
)
TABLES = (
    "silver",
    "gold/merchant_performance",
    "gold/daily_summary",
    "gold/customer_ltv",
)

# Synthetic input: day 1 succeeds, day 2 has no files, day 3 halts, day 4 has a late-arriving row and a correction.
DELIVERIES = {
    1: [
        "A,10,2024-03-01,M1",
        "A,11,2024-03-01,M1",
        "B, 20 ,2024-02-28,M9",
        "C,0,someday,",
    ],
    3: ["D,oops,2024-03-03,M1", "E,50,2024-03-03,M1"],
    4: ["B,25,2024-03-04,M1", "F,5,2024-03-01,M1"],
}
ALL_DAYS = [march(day) for day in (1, 2, 3, 4)]
EXPECTED_LOADS = [
    DayLoad(march(1), "SUCCESS", 4, 4, 3, 2, 3, 3),
    DayLoad(march(2), "SKIPPED", 0, 0, 0, 0, 0, 3),
    DayLoad(march(3), "HALTED", 2, 1, 1, 0, 0, 3),
    DayLoad(march(4), "SUCCESS", 2, 2, 2, 0, 2, 4),
]


class LakeFixture:
    """A test data lake with an input directory seeded from DELIVERIES and an output directory to load into."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.input = folder / "input"
        self.output = str(folder / "output")
        (self.input / "merchants").mkdir(parents=True)
        (self.input / "merchants" / "master.csv").write_text(
            "merchant_id,merchant_name,category,city\nM1,,Dining,\n"
        )
        for day, lines in DELIVERIES.items():
            self.deliver(day, lines)

    def deliver(self, day, lines):
        partition_dir = self.input / "transactions" / f"run_date={march(day)}"
        partition_dir.mkdir(parents=True, exist_ok=True)
        csv_lines = [f"{line},completed,{march(day)} 09:00:00" for line in lines]
        (partition_dir / "am.csv").write_text("\n".join([",".join(HEADER), *csv_lines]))

    def run(self, days, run_id="test", **options):
        return run_days(
            self.spark, str(self.input), self.output, days, run_id, HEADER, **options
        )

    def read(self, table):
        return self.spark.read.parquet(f"{self.output}/{table}")

    def contents(self):
        return {table: rows(self.read(table).drop("line_id")) for table in TABLES}


@pytest.fixture
def lake(spark, tmp_path):
    return LakeFixture(spark, tmp_path)


@pytest.fixture(scope="module")
def day_by_day(spark, tmp_path_factory):
    lake = LakeFixture(spark, tmp_path_factory.mktemp("day_by_day"))
    for day in ALL_DAYS:
        run_daily(spark, str(lake.input), lake.output, day, f"run_{day}", header=HEADER)
    return lake


def test_run_log_records_status_and_row_counts_per_day(spark, day_by_day):
    log_df = (
        RunLog(spark, day_by_day.output)
        .latest_attempts()
        .drop("run_id", "started_at", "completed_at", "error")
    )
    assert [DayLoad(*record) for record in rows(log_df)] == EXPECTED_LOADS


def test_bronze_preserves_raw_rows_even_when_load_halts(spark, day_by_day):
    bronze_path = f"{day_by_day.output}/bronze"
    assert read_bronze(spark, bronze_path).count() == 8
    assert rows(
        read_bronze(spark, bronze_path, march(3)), "amount", "source_file", "run_id"
    ) == [
        ("50", "am.csv", "run_2024-03-03"),
        ("oops", "am.csv", "run_2024-03-03"),
    ]


def test_silver_keeps_latest_version_and_flags_unmatched_merchants(day_by_day):
    assert rows(
        day_by_day.read("silver"),
        "transaction_id",
        "amount",
        "transaction_date",
        "quality_flag",
    ) == [
        ("A", 11, march(1), "CLEAN"),
        ("B", 25, march(4), "CLEAN"),
        ("C", 0, None, "UNMATCHED"),
        ("F", 5, march(1), "CLEAN"),
    ]


def test_gold_includes_late_arriving_rows_and_drops_dates_emptied_by_corrections(
    day_by_day,
):
    revenue = collect_as_dict(
        day_by_day.read("gold/daily_summary"), "transaction_date", "total_revenue"
    )
    assert revenue == {march(1): Decimal(16), march(4): Decimal(25), None: Decimal(0)}


def test_backfill_matches_daily_loads_and_reruns_are_idempotent(lake, day_by_day):
    assert lake.run(ALL_DAYS) == EXPECTED_LOADS
    assert lake.contents() == day_by_day.contents()
    assert lake.run([march(1)]) == EXPECTED_LOADS[:1]
    assert lake.run(ALL_DAYS) == EXPECTED_LOADS
    assert lake.contents() == day_by_day.contents()


def test_malformed_lines_are_kept_in_bronze_and_count_towards_halt_threshold(
    spark, lake
):
    lake.deliver(5, ["G,1,200.50,2024-03-05,M1", "H,1,2024-03-05,M1"])
    lake.deliver(6, ['I,1,"2024-03-06,M1', "J,1,2024-03-06,M1", "K,1,2024-03-06,M1"])
    counts = [
        (load.run_status, load.input_rows, load.after_filter)
        for load in lake.run([march(5), march(6)])
    ]
    assert counts == [("HALTED", 2, 1), ("HALTED", 3, 0)]
    malformed_df = read_bronze(spark, f"{lake.output}/bronze").dropna(
        subset="malformed_text"
    )
    assert [text[:7] for (text,) in rows(malformed_df, "malformed_text")] == [
        "G,1,200",
        'I,1,"20',
        "J,1,202",
        "K,1,202",
    ]


@pytest.mark.parametrize(
    ("stop_after", "resume"), [("bronze", True), ("silver", True), ("silver", False)]
)
def test_restart_after_failure_matches_uninterrupted_load(
    spark, lake, day_by_day, stop_after, resume
):
    def inject_failure(stage):
        if stage == stop_after:
            raise RuntimeError("power cut")

    lake.run(ALL_DAYS[:3])
    with pytest.raises(RuntimeError):
        lake.run([march(4)], "stopped", after_stage=inject_failure)
    assert lake.run([march(4)], "restarted", resume=resume) == EXPECTED_LOADS[3:]
    assert lake.contents() == day_by_day.contents()
    attempts_df = RunLog(spark, lake.output).attempts().filter("run_id != 'test'")
    assert rows(attempts_df, "run_id", "run_status", "error") == [
        ("restarted", "SUCCESS", None),
        ("stopped", "FAILED", "RuntimeError: power cut"),
    ]


def test_reloading_corrected_file_deletes_stale_rows_and_restores_earlier_versions(
    lake,
):
    lake.run(ALL_DAYS)
    lake.deliver(4, ["G,1,2024-03-04,M1"])
    lake.run([march(4)])
    assert collect_as_dict(lake.read("silver"), "transaction_id", "amount") == {
        "A": 11,
        "B": 20,
        "C": 0,
        "G": 1,
    }


def test_load_halts_only_when_reject_rate_exceeds_five_percent(lake):
    valid_lines = [f"T{i},1,2024-03-01,M1" for i in range(19)]
    lake.deliver(5, [*valid_lines, ",1,2024-03-01,M1"])
    lake.deliver(6, [*valid_lines[1:], "T0,-1,2024-03-01,M1"])
    assert [load.run_status for load in lake.run([march(5), march(6)])] == [
        "SUCCESS",
        "HALTED",
    ]


def test_missing_day_raises_before_writing_when_skip_missing_is_false(
    spark, lake, tmp_path
):
    with pytest.raises(FileNotFoundError, match="2024-03-02"):
        ingest_bronze(
            spark,
            f"{lake.input}/transactions",
            f"{tmp_path}/bronze",
            ALL_DAYS,
            "test",
            HEADER,
            skip_missing=False,
        )
    assert not (tmp_path / "bronze").exists()
