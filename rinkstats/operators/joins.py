"""Join helpers that handle skewed keys and avoid broadcasting DataFrames of unknown size."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, shiftright

from rinkstats.session import materialize

# Row limit for broadcasting a narrow DataFrame, which gives a hash table of tens of megabytes.
MAX_BROADCAST_ROWS = 500_000


def never_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for the next join of ``df``, regardless of Spark's size estimate.

    The estimate is based on compressed size and assumes one element per array, so data derived
    from nested documents can be hundreds of times larger than estimated.
    """
    return df.hint("merge")


def broadcast_if_small(df: DataFrame, max_row_count: float) -> DataFrame:
    """Broadcast ``df`` in the next join only if its measured row count bound is within the limit."""
    return broadcast(df) if max_row_count <= MAX_BROADCAST_ROWS else never_broadcast(df)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, whose join key may be skewed, to a ``lookup_df`` with one row per key.

    Adaptive query execution broadcasts ``lookup_df`` if it is small and otherwise splits the skewed
    partition across tasks. Skew handling requires a dedicated shuffle on both sides, so ``lookup_df``
    is rebalanced to discard any partitioning left by an aggregation on the same key.
    """
    return df.join(lookup_df.hint("rebalance"), list(key), how)


def join_unnested(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join rows derived from nested documents without broadcasting; see :func:`never_broadcast`."""
    return left.join(never_broadcast(right), list(key), how)


def lookup_within_document(
    df: DataFrame, lookup_df: DataFrame, document_key: str, key: str
) -> DataFrame:
    """Left-join on ``document_key`` and ``key`` to a ``lookup_df`` unnested from the same documents.

    ``lookup_df`` is aggregated into one map per document, no larger than the document itself, and
    joined on ``document_key`` alone. Both sides are usually still partitioned by that column, which
    avoids a shuffle; joining on both columns would reshuffle both sides.
    """
    value_columns_sql = ", ".join(
        name for name in lookup_df.columns if name not in (document_key, key)
    )
    map_df = lookup_df.groupBy(document_key).agg(
        expr(
            f"map_from_entries(collect_list(struct({key}, struct({value_columns_sql})))) AS _by_key"
        )
    )
    joined_df = join_unnested(df, map_df, [document_key]).selectExpr(
        "* EXCEPT (_by_key)", f"try_element_at(_by_key, {key}) AS _found"
    )
    return joined_df.selectExpr("* EXCEPT (_found)", "_found.*")


@dataclass(frozen=True)
class IdSet:
    """Distinct ids with a known count and range, used to filter large scans."""

    ids: DataFrame
    size: int
    least: int | None
    greatest: int | None

    @classmethod
    def of(cls, ids: DataFrame) -> Self:
        """Build an id set by deduplicating and materializing a single-column DataFrame."""
        (id_set,) = cls.per_column(materialize(ids.distinct()))
        return id_set

    @classmethod
    def per_column(cls, ids: DataFrame) -> list[Self]:
        """Build an id set per column, in one pass, from materialized ids that are distinct or null."""
        stats_df = ids.selectExpr(
            *[f"struct(count({n}), min({n}), max({n}))" for n in ids.columns]
        )
        return [
            cls(ids.select(name), *stats)
            for name, stats in zip(ids.columns, stats_df.first(), strict=True)
        ]

    def narrowed_to(self, subset: DataFrame) -> Self:
        """Return an id set for ``subset``, reusing the current count and range as bounds."""
        return replace(self, ids=subset)

    def prefilter(self, df: DataFrame, column: str) -> DataFrame:
        """Filter ``df`` to rows whose ``column`` may match one of the ids, without shuffling it.

        The id range is pushed down to the scan. Up to ``MAX_BROADCAST_ROWS`` ids are broadcast
        directly. Larger sets are grouped into about that many blocks of adjacent ids, which allows
        false positives that :meth:`finish` removes.
        """
        if self.size == 0:
            return df.limit(0)
        bits = self._block_bits()
        blocks = self.ids.select(shiftright(self.ids.columns[0], bits).alias("_block"))
        return df.filter(col(column).between(self.least, self.greatest)).join(
            broadcast(blocks.distinct() if bits else blocks),
            shiftright(column, bits) == col("_block"),
            "left_semi",
        )

    def finish(self, df: DataFrame) -> DataFrame:
        """Remove :meth:`prefilter` false positives once ``df`` is reduced to a few rows per id."""
        return (
            df.join(self.ids, self.ids.columns, "left_semi")
            if self._block_bits()
            else df
        )

    def _block_bits(self) -> int:
        if self.size <= MAX_BROADCAST_ROWS:
            return 0
        return ((self.greatest - self.least) // MAX_BROADCAST_ROWS).bit_length()
