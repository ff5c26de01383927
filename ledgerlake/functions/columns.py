"""Shared helpers for building column expressions."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Return a Column unchanged, or resolve a string as an exact top-level column name, even if it contains dots."""
    if isinstance(value, Column):
        return value
    return F.col("`" + value.replace("`", "``") + "`")


def is_true(condition: Column) -> Column:
    """Evaluate the condition, treating null as false."""
    return condition.eqNullSafe(True)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR; return false if there are none."""
    return reduce(operator.or_, list(conditions) or [F.lit(False)])


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND; return true if there are none."""
    return reduce(operator.and_, list(conditions) or [F.lit(True)])


def first_matching_label(
    rules: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first matching rule, or ``otherwise`` if none match."""
    return F.coalesce(
        *[F.when(rule, label) for label, rule in rules.items()],
        F.lit(otherwise).cast("string"),
    )


def all_matching_labels(rules: Mapping[str, Column]) -> Column:
    """Return the labels of all matching rules, in rule order. A rule that evaluates to null does not match."""
    labels = F.array(
        *[F.when(rule, label).otherwise("") for label, rule in rules.items()]
    )
    # Dropping nulls with array_compact would disable whole-stage codegen for the entire projection.
    return F.array_remove(labels.cast("array<string>"), "")


def map_code(
    code: ColumnOrName, mapping: Mapping[str, object], otherwise: object = None
) -> Column:
    """Look up a code in a small mapping of literals; return ``otherwise`` for null or unmapped codes."""
    code = as_column(code)
    return F.coalesce(
        *[F.when(code == key, F.lit(value)) for key, value in mapping.items()],
        F.lit(otherwise),
    )


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Explode each input row into one row per record. Field values can be columns or literals."""
    structs = [
        F.struct(*[F.lit(value).alias(name) for name, value in record.items()])
        for record in records
    ]
    return F.inline(F.array(*structs))
