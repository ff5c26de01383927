from pyspark.sql import functions as F

from ledgerlake.operators import repair
from ledgerlake.sources.literals import create_local_df
from tests.support import collect_as_dict, rows

# The dirty values below are synthetic test data.


def texts(spark, *values):
    return create_local_df(spark, enumerate(values), "line int, text string")


def collect_in_line_order(df, column="text"):
    return [value for _, value in sorted(collect_as_dict(df, "line", column).items())]


def test_clean_text_normalizes_only_well_formed_values_and_is_idempotent(spark):
    formats = {"amount": "amount", "day": "date", "status": "lower"}
    dirty_rows = [
        (0, " 1,23,456.50\t", "2024/02/30", "PAID\n"),
        (1, "1,2", "1/2/2024", None),
    ]
    cleaned_df = repair.clean_text(
        create_local_df(
            spark, dirty_rows, "line int, amount string, day string, status string"
        ),
        formats,
        "changed",
    )
    assert rows(cleaned_df) == [
        (0, "123456.50", "2024-02-30", "paid", True),
        (1, "1,2", "1/2/2024", None, False),
    ]
    assert collect_in_line_order(
        repair.clean_text(cleaned_df, formats, "changed"), "changed"
    ) == [False, False]


def test_imputes_only_blanks_with_per_batch_median(any_size, spark):
    amounts = [
        ("a", text) for text in ("-10", "1", "\t2\n", "900", None, " ", "n/a")
    ] + [("b", None)]
    df = create_local_df(
        spark,
        [(line, *row) for line, row in enumerate(amounts)],
        "line int, file string, text string",
    )
    assert collect_in_line_order(repair.impute_median(df, "text", ["file"])) == [
        -10,
        1,
        2,
        900,
        1.5,
        1.5,
        None,
        None,
    ]


def test_marks_invalid_dates_and_preserves_nulls(spark):
    marked_df = repair.mark_invalid_dates(
        texts(spark, "2024-02-29", "2023-02-29", " 2024-02-29", None), "text"
    )
    assert collect_in_line_order(marked_df) == [
        "2024-02-29",
        "INVALID_DATE",
        "INVALID_DATE",
        None,
    ]


def test_defaults_fill_nulls_but_not_empty_strings(spark):
    assert collect_in_line_order(
        repair.fill_defaults(texts(spark, None, ""), {"text": "GUEST"})
    ) == ["GUEST", ""]


def test_drop_bad_rows_keeps_rows_where_condition_is_false_or_null(spark):
    filtered_df = repair.drop_bad_rows(
        texts(spark, "bad", "good", None), F.col("text") == "bad"
    )
    assert collect_in_line_order(filtered_df) == ["good", None]


def test_canonicalizes_names_by_brand_prefix(spark):
    names = texts(spark, " BRIXOLO inc", "The Brixolo ", None)
    assert collect_in_line_order(
        repair.canonicalize_names(names, "text", ["Brixolo"])
    ) == ["Brixolo", "The Brixolo", None]


def test_lists_spelling_variant_under_every_matching_brand(spark):
    names = texts(spark, "brixolo x Kavundi", "brixolo x Kavundi", "Corner Shop", None)
    variants = repair.spelling_variants(
        names, "text", ["Brixolo", "Kavundi", "Melvaro"]
    )
    assert rows(variants) == [
        ("Brixolo", "brixolo x Kavundi", 2),
        ("Kavundi", "brixolo x Kavundi", 2),
    ]
