import pytest
from pyspark.sql.types import StructType

from ledgerlake.operators import schema_change
from ledgerlake.sources.literals import create_local_df
from tests.support import rows


def detect_drift_from_ddl(expected_ddl, incoming_ddl):
    return schema_change.detect_drift(
        StructType.fromDDL(incoming_ddl), StructType.fromDDL(expected_ddl)
    )


@pytest.mark.parametrize(
    ("expected", "arriving", "actions", "severity"),
    [
        ("a int, b string", "b string, a int", [], "NONE"),
        (
            "a int",
            "a int, b string, c boolean",
            ["ADD_TO_SCHEMA", "ADD_TO_SCHEMA"],
            "LOW",
        ),
        ("a int", "a int, b float", ["FLAG_ANOMALY"], "LOW"),
        ("a int", "a double", ["ADD_TO_SCHEMA"], "HIGH"),
        ("a int", "a decimal(12,2)", ["ADD_TO_SCHEMA"], "HIGH"),
        ("a decimal(18,2)", "a decimal(28,4)", ["ADD_TO_SCHEMA"], "HIGH"),
        ("a decimal(18,2)", "a decimal(18,4)", ["FLAG_ANOMALY"], "BREAKING"),
        ("a string", "a int, b string", ["FLAG_ANOMALY", "ADD_TO_SCHEMA"], "BREAKING"),
        ("a int, b int", "a int", ["HALT"], "BREAKING"),
    ],
)
def test_detect_drift_assigns_action_and_severity(
    spark, expected, arriving, actions, severity
):
    drift = detect_drift_from_ddl(expected, arriving)
    assert [change.action for change in drift] == actions
    assert schema_change.overall_severity(drift) == severity


def test_evolve_schema_adds_anomaly_flags_and_raises_on_removed_columns(spark):
    incoming_df = create_local_df(
        spark, [(1, None), (2, 0.5)], "a int, discount double"
    )
    evolved_df = schema_change.evolve_schema(
        incoming_df, detect_drift_from_ddl("a int", "a int, discount double")
    )
    assert rows(evolved_df, "a", "discount_anomaly") == [(1, True), (2, False)]
    with pytest.raises(schema_change.SchemaHalt, match="gone"):
        schema_change.evolve_schema(
            incoming_df, detect_drift_from_ddl("a int, gone int", "a int")
        )


def test_conform_versions_unions_by_name_regardless_of_column_order(spark):
    batches = {
        1: create_local_df(spark, [["7"]], "id string"),
        2: create_local_df(
            spark, [("extra", "C1", "seven")], "other string, user_id string, id string"
        ),
    }
    target_schema = StructType.fromDDL("id int, customer_id string")
    conformed_df = schema_change.conform_versions(
        batches, target_schema, {2: {"user_id": "customer_id"}}
    )
    assert rows(conformed_df) == [(1, 7, None), (2, None, "C1")]


def test_migration_loss_applies_renames_and_treats_dropped_columns_as_null(spark):
    before = [
        (1, "a", "x", "m"),
        (2, "b", None, "m"),
        (3, "c", "x", None),
        (4, "d", "x", "m"),
    ]
    after = [(1, "a", "y"), (2, "b", "y"), (3, "c", None), (5, "e", "y")]
    loss_df = schema_change.measure_migration_loss(
        create_local_df(
            spark, before, "id int, renamed string, edited string, dropped string"
        ),
        create_local_df(spark, after, "id int, new_name string, edited string"),
        "id",
        {"renamed": "new_name"},
    )
    assert rows(loss_df) == [
        ("dropped", 1, 3, 2, 0, 0),
        ("edited", 1, 3, 1, 1, 1),
        ("renamed", 1, 3, 0, 0, 0),
    ]
