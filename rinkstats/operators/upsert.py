"""Last-write-wins reductions and merges."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from rinkstats.operators.joins import never_broadcast


def get_latest_records(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """The row with the greatest ``order`` for each ``key``, taken whole, nulls included.

    Each task reduces its own rows before the shuffle, so a key with a million versions sends one
    row per task. Columns are aggregated one by one, so those nobody selects are never read.
    """
    rank = order[0] if len(order) == 1 else f"struct({', '.join(order)})"
    values = [name for name in rows.columns if name not in key]
    return rows.groupBy(*key).agg(
        *[expr(f"max_by(`{name}`, {rank}) AS `{name}`") for name in values]
    )


def upsert_replace(
    current: DataFrame, incoming: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Insert new keys and replace the whole row of known ones.

    ``incoming`` has one row per key. Columns that it lacks become null in its rows.
    """
    kept = current.join(never_broadcast(incoming.select(*key)), list(key), "left_anti")
    return kept.unionByName(incoming, allowMissingColumns=True).select(*current.columns)


def upsert_update(
    current: DataFrame, incoming: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Insert new keys and overwrite, in known ones, only the columns that ``incoming`` has.

    ``incoming`` has one row per key. Its nulls overwrite stored values like any other value.
    """
    updated = [name for name in incoming.columns if name not in key]
    changes = incoming.select(*key, struct(*updated).alias("_change"))
    merged = current.join(changes, list(key), "full")
    return merged.withColumns(
        {
            name: expr(f"if(_change IS NULL, `{name}`, _change.`{name}`)")
            for name in updated
        }
    ).select(*current.columns)
