"""Salt skewed buckets with a grid of tiles to distribute their pairwise comparisons across tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TILE_COLUMNS = ["tile_row", "tile_column"]
TILE_SIZE = 1_000


def replicate_to_tiles(
    df: DataFrame, member_col: str, side: int, tile_size: int
) -> DataFrame:
    """Replicate one side of a join across its bucket's tiles; ``bucket_size`` is null for small buckets.

    Each bucket is split into a square grid with about ``tile_size`` records per side in each tile. Side 0 records are
    replicated across one grid row and side 1 records across one grid column, so a join on the bucket and
    ``TILE_COLUMNS`` produces each pair exactly once.
    """
    grid_size = F.coalesce(F.ceil(F.col("bucket_size") / tile_size), F.lit(1)).cast(
        "int"
    )
    salted_df = df.withColumn(TILE_COLUMNS[side], F.pmod(F.hash(member_col), grid_size))
    return salted_df.withColumn(
        TILE_COLUMNS[1 - side], F.explode(F.sequence(F.lit(0), grid_size - 1))
    ).drop("bucket_size")
