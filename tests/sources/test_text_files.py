import itertools

import pytest
from pyspark.sql import functions as F

from ledgerlake.session import overridden
from ledgerlake.sources import files
from ledgerlake.sources.literals import create_local_df
from ledgerlake.sources.text_files import CORRUPT_RECORD_COLUMN, read_raw_csv, write_csv
from tests.support import sort_rows, rows


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    fragments = ['"', ",", "\\", "\n", "\r", " ", "\t", "#", "é😀", "\x00"]
    texts = [
        "".join(parts)
        for length in (1, 2, 3)
        for parts in itertools.product(fragments, repeat=length)
    ]
    texts += ["NULL", "x" * 50_000, None]
    df = create_local_df(
        spark,
        [(str(index), text, text) for index, text in enumerate(texts)],
        "id string, a string, b string",
    )
    write_csv(df, str(tmp_path / "csv"))
    assert rows(read_raw_csv(spark, str(tmp_path / "csv"), df.columns)) == [
        (*row, None) for row in rows(df)
    ]


def test_reads_fields_as_strings_and_empty_fields_as_null(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b'id,amount\r\n007,\r\n"", 1.50\r\n')
    assert set(rows(read_raw_csv(spark, str(tmp_path)))) == {
        ("007", None, None),
        (None, " 1.50", None),
    }


def test_read_fails_on_header_mismatch(spark, tmp_path):
    (tmp_path / "a.csv").write_text("amount,id\n5,T1\n")
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_raw_csv(spark, str(tmp_path), ["id", "amount"]).collect()


# The malformed lines below are synthetic test data.
def test_row_with_wrong_field_count_is_captured_as_corrupt_record(spark, tmp_path):
    (tmp_path / "a b.csv").write_text(
        'id,amount,note\nT1,1,200.50,keep\nT2,5\nT3,7,a 5" pipe\n'
    )
    actual = {
        key: text and text.strip()
        for key, text in rows(
            read_raw_csv(spark, str(tmp_path)), "id", CORRUPT_RECORD_COLUMN
        )
    }
    assert actual == {"T1": "T1,1,200.50,keep", "T2": "T2,5", "T3": None}


@pytest.mark.parametrize(
    "lines", [['T1,"open', "T2,x"], ['T1,"open', "T2,x", 'T3,"again'], ['T1,"', "T2,x"]]
)
def test_unclosed_quote_marks_every_line_in_file_as_corrupt(spark, tmp_path, lines):
    (tmp_path / "bad.csv").write_text("\n".join(["id,note", *lines]))
    (tmp_path / "good.csv").write_text('id,note\nG1,"two\nlines"\n')
    expected = [("G1", "two\nlines", None), *((None, None, line) for line in lines)]
    assert rows(read_raw_csv(spark, str(tmp_path), ["id", "note"])) == sort_rows(
        expected
    )


def test_single_line_mode_splits_files_and_unclosed_quote_corrupts_only_its_line(
    spark, tmp_path
):
    (tmp_path / "a.csv").write_text(
        "\n".join(["id,note", '"T0,x', *(f"T{n},x" for n in range(1, 200))])
    )
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "400"}):
        df = read_raw_csv(spark, str(tmp_path), single_line=True).withColumn(
            "task", F.spark_partition_id()
        )
        counts_df = df.agg(
            F.count("*"), F.count(CORRUPT_RECORD_COLUMN), F.count_distinct("task") > 1
        )
        assert rows(counts_df) == [(200, 1, True)]


def test_files_with_different_headers_are_merged_by_column_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text("\ufeffid,amount\nT1,5\n")
    (tmp_path / "b.csv").write_text("extra,amount,id\nx,6,T2\n")
    assert rows(read_raw_csv(spark, str(tmp_path)), "id", "amount", "extra") == [
        ("T1", "5", None),
        ("T2", "6", "x"),
    ]


def test_write_json_overwrites_document_and_leaves_no_temp_file(spark, tmp_path):
    path = f"{tmp_path}/notes/note.json"
    assert files.read_json(spark, path) is None
    files.write_json(spark, path, {"state": "a long first version"})
    files.write_json(spark, path, {"state": "é"})
    assert files.read_json(spark, path) == {"state": "é"}
    assert files.list_names(spark, f"{tmp_path}/notes") == ["note.json"]
