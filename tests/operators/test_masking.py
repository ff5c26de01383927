import hmac
import re

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators.masking import STRATEGIES, keyed_hash, mask_columns
from ledgerlake.sources.literals import create_local_df
from tests.support import collect_as_dict, evaluate_expression

# The secrets and identifiers below are synthetic test data.
SECRET = "test-secret"


def mask_values(spark, strategy, values, secret=SECRET, identity=None):
    df = create_local_df(spark, enumerate(values), "id int, value string")
    result = collect_as_dict(
        mask_columns(df, {"value": strategy}, secret, identity), "id", "value"
    )
    return [result[row_id] for row_id in range(len(values))]


@pytest.mark.parametrize("secret", [SECRET, "é" * 100])
def test_keyed_hash_matches_hmac_sha256(spark, secret):
    messages = ["0000-0001", "", "😀"]
    expected = [
        hmac.new(secret.encode(), message.encode(), "sha256").hexdigest()
        for message in messages
    ]
    assert (
        evaluate_expression(spark, keyed_hash(spark, secret)(F.col("value")), messages)
        == expected
    )


@pytest.mark.parametrize("strategy", STRATEGIES)
def test_masking_preserves_nulls(spark, strategy):
    assert mask_values(spark, strategy, [None], identity="id") == [None]


def test_tokens_are_deterministic_distinct_and_secret_dependent(spark):
    first, duplicate, other = mask_values(spark, "token", ["0001", "0001", "0001 "])
    assert first == duplicate != other
    assert (
        mask_values(spark, "token", ["0001"])
        == [first]
        != mask_values(spark, "token", ["0001"], "another-secret")
    )


def test_same_shape_token_preserves_format(spark):
    pan, non_ascii, empty = mask_values(
        spark, "same_shape_token", ["AAAAA0000A", "aÉ-9 😀", ""]
    )
    assert re.fullmatch("[A-Z]{5}[0-9]{4}[A-Z]", pan) and pan != "AAAAA0000A"
    assert re.fullmatch("[a-z][A-Z]-[0-9] 😀", non_ascii)
    assert empty == ""


def test_masks_all_but_last_four_digits(spark):
    assert mask_values(
        spark, "covered_last_four", ["+91 70000-000 12", "x7", "none"]
    ) == ["XXXXXX0012", "XXXXXX7", "XXXXXX"]


def test_email_masking_preserves_only_domain(spark):
    standard, multiple_at_signs, no_domain = mask_values(
        spark, "keep_domain", ["ada@example.com", "a@b@Example.org", "ada"]
    )
    assert standard == f"{no_domain}@example.com"
    assert re.fullmatch("[0-9a-f]{32}@Example.org", multiple_at_signs)


def test_pseudonym_depends_on_identity_column_not_name(spark):
    pseudonyms = mask_values(
        spark, "pseudonym", ["Ada Example", "Ada Example"], identity="id"
    )
    assert pseudonyms[0] != pseudonyms[1]
    assert (
        mask_values(spark, "pseudonym", ["Ada Renamed"], identity="id")
        == pseudonyms[:1]
    )
    assert re.fullmatch("[A-Z][a-z]{5} [A-Z][a-z]{5}", pseudonyms[0])


def test_secret_does_not_leak_into_query_plans(spark):
    masked_df = mask_columns(spark.range(3), {"id": "token"}, SECRET)
    masked_df.collect()
    plans = masked_df._jdf.queryExecution().toString().lower()
    padded_keys = [
        bytes(byte ^ pad for byte in SECRET.encode()).hex() for pad in (0, 0x36, 0x5C)
    ]
    assert not any(key in plans for key in (SECRET, *padded_keys))


@pytest.mark.parametrize(("strategy", "secret"), [("scramble", SECRET), ("token", "")])
def test_rejects_unknown_strategy_or_empty_secret(spark, strategy, secret):
    with pytest.raises(ValueError):
        mask_values(spark, strategy, ["0001"], secret)
