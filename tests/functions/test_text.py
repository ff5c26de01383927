from pyspark.sql import functions as F

from ledgerlake.functions import text
from ledgerlake.functions.columns import (
    all_matching_labels,
    as_column,
    first_matching_label,
    map_code,
)
from ledgerlake.sources.literals import create_local_df
from tests.support import evaluate_expression


def test_strip_trims_tabs_and_newlines_but_not_non_breaking_spaces(spark):
    assert evaluate_expression(
        spark, text.strip("value"), [" \ta b\r\n", " a", None]
    ) == ["a b", " a", None]


def test_is_blank_matches_null_empty_and_whitespace(spark):
    assert evaluate_expression(
        spark, text.is_blank("value"), [None, "", " \t\r\n", "0"]
    ) == [True, True, True, False]


def test_full_match_rejects_trailing_newline_and_partial_match(spark):
    matches = evaluate_expression(
        spark, text.full_match("value", "a|b"), ["a", "a\n", "ab", None]
    )
    assert matches == [True, False, False, None]


def test_ascii_words_extracts_only_ascii_letters(spark):
    kelvin_sign = "K"
    words = evaluate_expression(
        spark, text.ascii_words("value"), ["Not_FRESH, café2go", "", f"o{kelvin_sign}"]
    )
    assert words == [["not", "fresh", "caf", "go"], [], ["o"]]


def test_word_bigrams_joins_adjacent_words(spark):
    bigrams = evaluate_expression(
        spark, text.word_bigrams("value"), [["a", "b", "c"], ["a"], []], "array<string>"
    )
    assert bigrams == [["a b", "b c"], [], []]


def test_labels_follow_rule_order_and_treat_null_conditions_as_false(spark):
    rules = {"large": F.col("value") > 10, "positive": F.col("value") > 0}
    values = [11, 1, 0, None]
    assert evaluate_expression(spark, all_matching_labels(rules), values, "int") == [
        ["large", "positive"],
        ["positive"],
        [],
        [],
    ]
    assert evaluate_expression(
        spark, first_matching_label(rules, "none"), values, "int"
    ) == ["large", "positive", "none", "none"]
    assert evaluate_expression(spark, all_matching_labels({}), [1], "int") == [[]]


def test_map_code_returns_default_for_unmapped_codes(spark):
    assert evaluate_expression(
        spark, map_code("value", {"a": 1}, otherwise=0), ["a", "A", None]
    ) == [1, 0, 0]


def test_as_column_supports_names_with_dots(spark):
    assert (
        create_local_df(spark, [[1]], "`txn.amount` int")
        .select(as_column("txn.amount"))
        .first()[0]
        == 1
    )
