"""Mergeable HyperLogLog sketches for approximate distinct counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.functions.columns import ColumnOrName, as_column

# 2^14 registers give a standard error of 0.8% in at most 16 KB, so a 5% error is about six standard errors.
SKETCH_BITS = 14


def value_hash(value: ColumnOrName) -> Column:
    """Compute a null-preserving 64-bit hash. Sketches support few types natively and ignore empty strings."""
    value = as_column(value)
    return F.when(value.isNotNull(), F.xxhash64(value))


def distinct_sketch(hashes: ColumnOrName) -> Column:
    """Aggregate: build a HyperLogLog sketch from the non-null ``value_hash`` values."""
    return F.hll_sketch_agg(as_column(hashes), SKETCH_BITS)
