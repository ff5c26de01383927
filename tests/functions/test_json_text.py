import pytest

from ledgerlake.functions.json_text import (
    json_number,
    json_string,
    extract_json_object_text,
    parse_strict_json_object,
)
from tests.support import evaluate_expression

# The model replies below, including the malformed ones, are synthetic test data.


@pytest.fixture
def answer(spark):
    return parse_strict_json_object(
        extract_json_object_text("value"), ["decision", "confidence"]
    )


def test_extracts_json_object_from_prose_and_code_fences(spark, answer):
    replies = [
        'Sure:\n```json\n{"decision": "A",\n "more": {"decision": "B"}}\n``` Done.',
        '{"decision": "caf\\u00e9"}',
    ]
    assert evaluate_expression(spark, json_string(answer["decision"]), replies) == [
        "A",
        "café",
    ]


def test_accepts_only_strict_json(spark, answer):
    invalid_replies = [
        None,
        "no braces",
        "} {",
        "{'decision': 'A'}",
        '{decision: "A"}',
        '{"decision": "A",}',
        '{"confidence": NaN}',
        '{"confidence": 01}',
        '{"decision": "line\nbreak"}',
        '{"decision": "A"} {"decision": "B"}',
        '{"decision": "A"}, {"decision": "B"}',
        '{"decision": "A"}] [{"decision": "B"}',
        '{"decision": "A" /* sure */}',
    ]
    assert evaluate_expression(spark, answer.isNull(), ["{}", *invalid_replies]) == [
        False
    ] + [True] * len(invalid_replies)


def test_duplicate_keys_use_last_value(spark, answer):
    replies = [
        '{"decision": "A", "decision": "B"}',
        '{"decision": "A", "decision": null}',
        '{"Decision": "A"}',
    ]
    assert evaluate_expression(spark, json_string(answer["decision"]), replies) == [
        "B",
        None,
        None,
    ]


def test_type_mismatch_returns_null(spark, answer):
    replies = [
        '{"decision": 5, "confidence": "0.5"}',
        '{"decision": ["A"], "confidence": true}',
    ]
    assert evaluate_expression(spark, json_string(answer["decision"]), replies) == [
        None,
        None,
    ]
    assert evaluate_expression(spark, json_number(answer["confidence"]), replies) == [
        None,
        None,
    ]


def test_json_number_parses_all_number_formats(spark, answer):
    replies = [
        f'{{"confidence": {number}}}' for number in ("1", "0.95", "9.5e-1", "-0.0")
    ]
    assert evaluate_expression(spark, json_number(answer["confidence"]), replies) == [
        1.0,
        0.95,
        0.95,
        0.0,
    ]
