"""Column expressions for arrays within a document. Null arrays are treated as empty."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnull, size


def concat_arrays(*array_cols: str, field: str | None = None) -> Column:
    """Concatenate ``array_cols`` in order, optionally selecting one ``field`` of each element.

    Selecting the field before concatenating lets the scan prune the other nested fields.
    """
    suffix = f".{field}" if field else ""
    concat_args = ", ".join(f"coalesce({path}{suffix}, array())" for path in array_cols)
    return expr(f"concat({concat_args})")


def entry_count(*array_cols: str) -> Column:
    """Count the elements across ``array_cols``, including null elements."""
    return expr(
        " + ".join(["0", *(f"coalesce(array_size({path}), 0)" for path in array_cols)])
    )


def null_count(array_col: Column) -> Column:
    """Count the null elements in ``array_col``."""
    return size(F.filter(array_col, isnull))


def deduplicate_by_key(array_col: str, key: str) -> Column:
    """Deduplicate the elements of ``array_col`` by ``key``, keeping the last occurrence."""
    return expr(f"""
        CASE WHEN size(array_distinct({array_col}.{key})) = size({array_col}) THEN {array_col}
        ELSE filter({array_col}, (item, place) ->
            array_position(reverse({array_col}.{key}), item.{key}) = size({array_col}) - place)
        END""")
