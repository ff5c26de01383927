"""Upserts into a date-partitioned Parquet table with one row per key.

The table remains plain Parquet that any reader can open. A merge first computes the rows to delete and insert, and
stages only those. It then rewrites each partition with deletes once, and appends to the others. Until the merge
commits, a small metadata file next to the table points to the staged changes so that they can be rolled back: an
interrupted merge is treated as never having run. Only one writer at a time is supported.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlake.functions.columns import all_of, as_column, is_true
from ledgerlake.operators.ranking import dedup_latest
from ledgerlake.operators.reshape import union_labelled
from ledgerlake.sources import files
from ledgerlake.sources.parallel import run_in_parallel
from ledgerlake.sources.parquet import (
    DateLike,
    collect_distinct_dates,
    measured,
    build_date_filter,
    read_parquet,
    replace_dates,
    overwrite_table,
)
from ledgerlake.sources.sizing import rebalance_for_write


@dataclass
class KeyedTable:
    """A table at ``path`` with one row per ``keys``, partitioned by the date column ``partition_by``.

    Tracks the date partitions that merges modify, and the values of the ``tracked`` columns in changed rows.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    partition_by: str
    tracked: Sequence[str] = ()
    _listed: tuple[str, DataFrame] | None = field(
        default=None, init=False, repr=False, compare=False
    )

    def exists(self) -> bool:
        """Return whether the initial load has completed."""
        return "schema" in self._note()

    def read(self) -> DataFrame:
        """Read the table as of the last committed merge. The file listing is cached until the table changes."""
        metadata = self._note()
        if "schema" not in metadata:
            raise FileNotFoundError(self.path)
        schema = StructType.fromJson(metadata["schema"])
        if (
            self._listed is None
            or self._listed[0] != metadata["version"]
            or metadata.get("unfinished")
        ):
            self._listed = metadata["version"], read_parquet(
                self.spark, self.path, schema
            )
        target = self._listed[1]
        if not metadata.get("unfinished"):
            return target
        changes = read_parquet(
            self.spark, metadata["unfinished"], schema.add("_incoming", "boolean")
        )
        return self._with_keys_replaced(
            target, changes, changes.filter(~F.col("_incoming"))
        )

    def upsert(
        self,
        batch: DataFrame,
        order_by: Sequence[str],
        withdraw: Column | None = None,
        keep: Column | None = None,
        replace_ties: bool = True,
        add_columns: bool = False,
    ) -> None:
        """Upsert a batch, keeping the latest row per key by ``order_by``. The batch is evaluated once.

        Existing rows matching ``withdraw`` are deleted before the merge, and merged rows failing ``keep`` after it.
        Ties go to the incoming row unless ``replace_ties`` is false, in which case a repeated merge modifies no files.
        ``add_columns`` enables schema evolution: new columns are added, and those missing from either side are null.
        """
        watermark_col = order_by[0] if withdraw is None and keep is None else None
        keep = F.lit(True) if keep is None else is_true(keep)
        latest = dedup_latest(batch, self.keys, order_by)
        if not self.exists():
            self._create(latest.filter(keep))
            return

        self._roll_back_unfinished()
        target = self.read()
        if add_columns:
            target = target.unionByName(batch.limit(0), allowMissingColumns=True)
            latest = latest.unionByName(target.limit(0), allowMissingColumns=True)
        should_delete = F.lit(False) if withdraw is None else is_true(withdraw)
        with files.new_folder_until_done(self.spark, self._merge_folder) as staging_dir:
            incoming, in_key_range = self._staged(latest, f"{staging_dir}/incoming")
            candidates = target.filter(~should_delete & in_key_range)
            deletes, inserts = self._contest(
                candidates, incoming, order_by, keep, replace_ties, staging_dir
            )
            deletes = target.filter(should_delete).unionByName(deletes)
            changes = union_labelled(
                {False: deletes, True: inserts.filter(keep)}, "_incoming"
            )
            self._apply(target, changes, f"{staging_dir}/changes", watermark_col)

    def newer_than_stored(
        self, column: str, source_column: str | None = None, or_equal: bool = False
    ) -> Column:
        """Return a filter for source rows above the table's high-water mark. On the initial load it matches all rows.

        The column is scanned once. After that, merges ordered by it maintain the watermark in the metadata file.
        """
        metadata = self._note()
        if "schema" not in metadata:
            return F.lit(True)
        watermarks = metadata.get("marks", {})
        if column not in watermarks:
            watermarks = {
                column: self.read().agg(F.max(column).cast("string")).first()[0]
            }
            self._update_note(marks=watermarks, version=metadata["version"])
        if watermarks[column] is None:
            return F.lit(True)
        source = F.col(source_column or column)
        watermark = self._typed(watermarks[column], column)
        return source >= watermark if or_equal else source > watermark

    def changed_dates(self) -> set[DateLike]:
        """Return the dates changed since ``acknowledge_changes``, for incremental refresh of downstream tables."""
        return set(self._note().get("changed_dates", ()))

    def changed_values(self) -> DataFrame | None:
        """Return the distinct ``tracked`` values in unacknowledged changes, or None if any value may have changed."""
        if (
            not self.tracked
            or not self.changed_dates()
            or self._note().get("tracked") != list(self.tracked)
        ):
            return None
        return read_parquet(
            self.spark,
            self._changed_values_path,
            self.read().select(*self.tracked).schema,
        ).distinct()

    def acknowledge_changes(self) -> None:
        """Record that all downstream tables are up to date with the changed rows."""
        self._update_note(
            changed_dates=[],
            tracked=list(self.tracked),
            version=self._note().get("version"),
        )

    def _create(self, df: DataFrame) -> None:
        if not self._note() and files.list_names(self.spark, self.path):
            raise FileExistsError(f"{self.path} already holds other data")
        self._update_note(keys=list(self.keys))
        written_dates = replace_dates(df, self.path, self.partition_by)
        self._update_note(
            schema=df.schema.jsonValue(),
            changed_dates=list(written_dates),
            tracked=None,
        )

    def _staged(self, batch: DataFrame, path: str) -> tuple[DataFrame, Column]:
        """Stage the batch and return it with a filter on its key range, used to prune the target table scan."""
        min_max = F.array(
            *[
                agg_fn(key).cast("string")
                for key in self.keys
                for agg_fn in (F.min, F.max)
            ]
        )
        batch, get_key_bounds = measured(batch, min_max)
        incoming = overwrite_table(batch, path)
        bounds = get_key_bounds() or [None] * 2 * len(self.keys)
        return incoming, all_of(
            F.col(key).between(self._typed(low, key), self._typed(high, key))
            for key, low, high in zip(self.keys, bounds[::2], bounds[1::2], strict=True)
        )

    def _contest(
        self,
        target: DataFrame,
        incoming: DataFrame,
        order: Sequence[str],
        keep: Column,
        replace_ties: bool,
        folder: str,
    ) -> tuple[DataFrame, DataFrame]:
        """Resolve key conflicts and return the target rows to delete and the incoming rows to insert.

        Ties go to the incoming row if ``replace_ties`` is set. The comparison shuffles only the key and ``order``
        columns. Full rows are shuffled only if the keys to remove from their side are too many to broadcast.
        """
        keys, version = list(self.keys), F.struct(*order)
        target_versions = target.select(
            *keys, version.alias("_stored"), keep.alias("_kept")
        )
        matched = target_versions.join(
            incoming.select(*keys, version.alias("_offered")), keys
        )
        is_stale = (
            F.col("_offered") < F.col("_stored")
            if replace_ties
            else F.col("_offered") <= F.col("_stored")
        )
        actions = matched.select(
            *keys,
            is_stale.alias("_loses"),
            (~is_stale | ~F.col("_kept")).alias("_leaves"),
        )
        actions, get_counts = measured(
            actions, F.array(F.count_if("_leaves"), F.count_if("_loses"))
        )
        actions, (delete_count, stale_count) = overwrite_table(
            actions, f"{folder}/verdicts"
        ), get_counts() or (0, 0)
        return (
            (
                target.join(actions.filter("_leaves"), keys, "left_semi")
                if delete_count
                else target.limit(0)
            ),
            (
                incoming.join(actions.filter("_loses"), keys, "left_anti")
                if stale_count
                else incoming
            ),
        )

    def _apply(
        self, target: DataFrame, changes: DataFrame, path: str, mark: str | None
    ) -> None:
        """Stage the deletes and the inserts (flagged ``_incoming``), then apply them to the table."""
        metadata = self._note()
        date_col = self.partition_by
        is_insert = F.col("_incoming")
        metrics = {
            "rewritten": collect_distinct_dates(date_col, ~is_insert),
            "entered": collect_distinct_dates(date_col, is_insert),
        }
        if mark in metadata.get("marks", {}):
            metrics["mark"] = F.greatest(
                F.max(mark), self._typed(metadata["marks"][mark], mark)
            ).cast("string")
        changes, get_metrics = measured(
            changes, F.struct(*[metric.alias(name) for name, metric in metrics.items()])
        )
        changes, observed = overwrite_table(changes, path), get_metrics()
        rewrite_dates, insert_dates = (
            {day for (day,) in dates}
            for dates in (observed[:2] if observed else ((), ()))
        )
        if not rewrite_dates | insert_dates:
            self._update_note(schema=target.schema.jsonValue())
            return

        def rewrite_partitions() -> None:
            if rewrite_dates:
                # Stage the few deleted keys separately from the many new ones so that they can be broadcast.
                deleted_keys = overwrite_table(
                    changes.filter(~is_insert).select(*self.keys), f"{path}_leaving"
                )
                merged = self._with_keys_replaced(
                    target, deleted_keys, changes.filter(is_insert)
                )
                replace_dates(merged, self.path, date_col, rewrite_dates)

        def append_inserts() -> None:
            if insert_dates - rewrite_dates:
                inserts = changes.filter(
                    build_date_filter(date_col, insert_dates - rewrite_dates)
                ).drop("_incoming")
                rebalance_for_write(inserts, date_col).write.mode("append").partitionBy(
                    date_col
                ).parquet(self.path)

        def write_changed_values() -> None:
            if self.tracked:
                mode = "append" if metadata.get("changed_dates") else "overwrite"
                changes.select(*self.tracked).write.mode(mode).parquet(
                    self._changed_values_path
                )

        self._update_note(
            unfinished=path, unfinished_dates=list(rewrite_dates | insert_dates)
        )
        run_in_parallel(
            self.spark, rewrite_partitions, append_inserts, write_changed_values
        )
        self._update_note(
            unfinished=None,
            schema=target.schema.jsonValue(),
            marks={mark: observed.mark} if "mark" in metrics else {},
            changed_dates=list(self.changed_dates() | rewrite_dates | insert_dates),
            tracked=(
                list(self.tracked)
                if metadata.get("tracked") == list(self.tracked)
                else None
            ),
        )

    def _roll_back_unfinished(self) -> None:
        metadata = self._note()
        if metadata.get("unfinished"):
            replace_dates(
                self.read(), self.path, self.partition_by, metadata["unfinished_dates"]
            )
            self._update_note(unfinished=None)

    def _with_keys_replaced(
        self, target: DataFrame, removed: DataFrame, added: DataFrame
    ) -> DataFrame:
        unchanged = target.join(
            removed.select(*self.keys), list(self.keys), "left_anti"
        )
        return unchanged.unionByName(added.drop("_incoming")).select(
            *map(as_column, target.columns)
        )

    def _typed(self, text: str | None, column: str) -> Column:
        return F.lit(text).cast(
            StructType.fromJson(self._note()["schema"])[column].dataType
        )

    @property
    def _merge_folder(self) -> str:
        return f"{self.path.rstrip('/')}_merge"

    @property
    def _changed_values_path(self) -> str:
        return f"{self._merge_folder}/changed_values"

    def _note(self) -> dict[str, Any]:
        return files.read_json(self.spark, f"{self._merge_folder}/note.json") or {}

    def _update_note(self, **updates: Any) -> None:
        metadata = {**self._note(), "version": uuid4().hex, **updates}
        files.write_json(self.spark, f"{self._merge_folder}/note.json", metadata)


def append_new_keys(
    batch: DataFrame, path: str, keys: Sequence[str], partition_by: str
) -> int:
    """Append rows whose key is not yet in the table and return their count. ``batch`` must have one row per key.

    Existing rows are never updated, and retrying an interrupted append inserts only the missing rows.
    """
    spark = batch.sparkSession
    if files.exists(spark, path):
        batch = batch.join(
            read_parquet(spark, path, batch.schema).select(*keys),
            list(keys),
            "left_anti",
        )
    new_rows, get_insert_count = measured(
        rebalance_for_write(batch, partition_by), F.count("*")
    )
    new_rows.write.mode("append").partitionBy(partition_by).parquet(path)
    return get_insert_count() or 0
