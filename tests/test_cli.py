import pytest

from ledgerlake.cli import discover_jobs, build_parser, main
from tests.support import march, rows


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in discover_jobs())


def test_parser_converts_option_types_and_omits_unset_options():
    options = vars(
        build_parser().parse_args(["top_merchants", "tables", "--as-of", "2024-03-15"])
    )
    assert options["as_of"] == march(15)
    assert "since" not in options


def test_secret_can_be_read_from_argument_file(tmp_path):
    # Dummy salt for testing only.
    (tmp_path / "salts").write_text('--salts\n{"P1": "test salt"}\n')
    options = build_parser().parse_args(
        ["partner_feed_export", "tables", f"@{tmp_path}/salts"]
    )
    assert options.salts == {"P1": "test salt"}


def test_job_writes_output_table_and_prints_result(
    spark, awkward_dir, tmp_path, capsys
):
    args = [
        "customer_segments",
        awkward_dir,
        "--output-dir",
        str(tmp_path),
        "--as-of",
        "2024-03-08",
    ]
    assert main([*args, "--save", f"{tmp_path}/copy"]) == 0
    assert "segment_updated_date" in capsys.readouterr().out
    segments_df = spark.read.parquet(f"{tmp_path}/customer_segments")
    assert set(rows(segments_df, "segment_updated_date")) == {(march(8),)}
    assert rows(spark.read.parquet(f"{tmp_path}/copy")) == rows(segments_df)


def test_failed_checks_and_missing_input_return_nonzero_exit_code(
    spark, awkward_dir, tmp_path, capsys
):
    assert main(["silver_table_checks", awkward_dir, "--strict"]) == 1
    assert main(["headcount", str(tmp_path)]) == 1
    stderr = capsys.readouterr().err
    assert "invalid_status" in stderr and "workforce.parquet" in stderr


def test_daily_load_reads_column_names_from_csv_headers(spark, tmp_path):
    csv_by_folder = {
        "merchants": "merchant_id,merchant_name,category,city\nM1,One,Dining,Velmora\n",
        "transactions/run_date=2024-03-18": "amount,status,transaction_id\r\n10,COMPLETED,A\r\n5.5,FAILED,B\r\n",
    }
    for folder, content in csv_by_folder.items():
        (tmp_path / folder).mkdir(parents=True)
        (tmp_path / folder / "delivery.csv").write_text(content)
    options = [
        "--output-dir",
        f"{tmp_path}/lake",
        "--run-date",
        "2024-03-18",
        "--run-id",
        "nightly",
        "--header",
    ]
    assert main(["daily_load", str(tmp_path), *options]) == 0
    summary_df = spark.read.parquet(f"{tmp_path}/lake/gold/daily_summary")
    assert rows(summary_df, "total_revenue", "failure_rate_pct") == [(10, 50.0)]
