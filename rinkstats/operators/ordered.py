"""Window functions over ordered groups that may be too large for one task.

A standard window sends each group to a single task. Here the rows are range-partitioned into
equal-sized slices, so a large group spans many slices. Windows are evaluated within each slice,
and the small amount of state needed from preceding slices is passed in separately.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from rinkstats.session import materialize

_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``key`` and sorted by ascending ``order``, which is unique within a group."""

    sliced: DataFrame
    key: Sequence[str]
    order: Sequence[str]
    slices: int
    # Whether the query plan already partitions the rows by slice.
    placed: bool = False

    @classmethod
    def of(cls, df: DataFrame, key: Sequence[str], order_by: Sequence[str]) -> Self:
        """Range-partition ``df`` into slices, checkpointing to keep the sampled boundaries stable."""
        partitioned_df = df.repartitionByRange(*key, *order_by)
        sliced_df = materialize(
            partitioned_df.withColumn(_SLICE_COLUMN, spark_partition_id())
        )
        return cls(sliced_df, key, order_by, sliced_df.rdd.getNumPartitions())

    @property
    def rows(self) -> DataFrame:
        """The rows with all added columns, excluding the internal slice id."""
        return self.sliced.drop(_SLICE_COLUMN)

    def with_lookback(
        self, lookback: int, build_columns: Callable[[WindowSpec], Mapping[str, Column]]
    ) -> Self:
        """Add window columns that read at most ``lookback`` preceding rows of their group."""
        df = self.sliced.withColumn("_borrowed", lit(False))
        if self.slices > 1:
            df = df.unionByName(
                self._slice_ends(lookback).withColumn("_borrowed", lit(True))
            )
        df = self._task_per_slice(df).withColumns(
            dict(build_columns(self._within_slice()))
        )
        return replace(
            self, sliced=df.filter("NOT _borrowed").drop("_borrowed"), placed=True
        )

    def with_running_sums(self, **values: Column) -> Self:
        """Add a running sum, including the current row, for each named non-null expression."""
        running_window = self._within_slice().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        df = self.sliced if self.placed else self._task_per_slice(self.sliced)
        df = df.withColumns(
            {name: F.sum(value).over(running_window) for name, value in values.items()}
        )
        if self.slices > 1:
            # Only a slice's first group can start earlier, so at most one row per slice is broadcast.
            df = df.join(broadcast(self._carried_sums(values)), _SLICE_COLUMN, "left")
            continues_group = col("_carried_key") == struct(*self.key)
            df = df.withColumns(
                {
                    name: col(name)
                    + when(continues_group, col(f"_carried.{name}")).otherwise(0)
                    for name in values
                }
            ).drop("_carried_key", "_carried")
        return replace(self, sliced=df, placed=True)

    def _task_per_slice(self, df: DataFrame) -> DataFrame:
        """Partition directly by slice id, as hashing could put several of a group's slices in one task."""
        return df.repartitionById(self.slices, _SLICE_COLUMN) if self.slices > 1 else df

    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.key, _SLICE_COLUMN).orderBy(*self.order)

    def _slice_ends(self, lookback: int) -> DataFrame:
        """Replicate each slice's last ``lookback`` rows to the next ``lookback`` slices.

        This is sufficient because every boundary is an existing row, so no interior slice is empty.
        """
        descending_window = Window.partitionBy(_SLICE_COLUMN).orderBy(
            *map(desc, [*self.key, *self.order])
        )
        return (
            self.sliced.withColumn("_from_end", row_number().over(descending_window))
            .filter(col("_from_end") <= lookback)
            .drop("_from_end")
            .withColumn(
                _SLICE_COLUMN,
                explode(
                    sequence(col(_SLICE_COLUMN) + 1, col(_SLICE_COLUMN) + lookback)
                ),
            )
        )

    def _carried_sums(self, values: Mapping[str, Column]) -> DataFrame:
        """For each slice that continues a group, return the group's sums over preceding slices."""
        group_window = Window.partitionBy(*self.key).orderBy(_SLICE_COLUMN)
        preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
        return (
            self.sliced.groupBy(*self.key, _SLICE_COLUMN)
            .agg(*[F.sum(value).alias(name) for name, value in values.items()])
            .select(
                _SLICE_COLUMN,
                struct(*self.key).alias("_carried_key"),
                struct(
                    *[F.sum(n).over(preceding_window).alias(n) for n in values]
                ).alias("_carried"),
                row_number().over(group_window).alias("_part"),
            )
            .filter("_part > 1")
            .drop("_part")
        )


def with_row_number(
    df: DataFrame, order_by: Sequence[str], output_column: str
) -> DataFrame:
    """Add a global 1-based row number by ascending ``order_by``, avoiding a single-partition sort."""
    global_group = OrderedGroups.of(df.withColumn("_all", lit(0)), ["_all"], order_by)
    return global_group.with_running_sums(**{output_column: lit(1)}).rows.drop("_all")
