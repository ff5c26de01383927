"""Latest and as-of lookups on arrays of dated structs, such as pay changes, ratings or promotions.

Lookups run within each row, with no explode or shuffle, so a long history never causes row fan-out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.functions.columns import ColumnOrName, as_column


def latest_entry(entries: ColumnOrName, order_by: str) -> Column:
    """Return the non-null entry with the greatest ``order_by`` field.

    Null field values sort as oldest. On a tie, the entry later in the array is returned.
    """
    sortable_entries = F.transform(
        as_column(entries),
        lambda entry, position: F.when(
            entry.isNotNull(),
            F.struct(
                entry[order_by].alias("at"),
                position.alias("position"),
                entry.alias("entry"),
            ),
        ),
    )
    return F.array_max(sortable_entries)["entry"]


def entry_as_of(entries: ColumnOrName, order_by: str, as_of: ColumnOrName) -> Column:
    """Return the latest entry dated on or before ``as_of``, or null if there is none. Null dates are excluded."""
    as_of = as_column(as_of)
    return latest_entry(
        F.filter(as_column(entries), lambda entry: entry[order_by] <= as_of), order_by
    )
