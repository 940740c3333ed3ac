"""Size-balanced sharding that clusters similar metadata, using the leaves of a k-d tree as shards.

Each cell of the tree is split along its widest dimension at the byte-weighted median. Exact medians
for a whole level are computed with one distributed sort and running sums. Only narrow rows are
shuffled to build the tree; texts are shuffled once, when the shards are written.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_max,
    array_position,
    coalesce,
    col,
    crc32,
    expr,
    lit,
    octet_length,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType, StructField

from rinkstats.llm.documents import (
    pack_doc_columns,
    text_bytes,
    text_digest,
    unpack_doc_columns,
)
from rinkstats.llm.workspace import workspace
from rinkstats.operators.joins import broadcast_if_small, lookup_join
from rinkstats.operators.ordered import OrderedGroups
from rinkstats.session import stage

# A group of duplicate texts may be split across shards once it exceeds this fraction of a shard.
_MAX_UNSPLIT_GROUP_FRACTION = 0.05


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    target_bytes: int = 1 << 30,
    shards: int | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, ``digest``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    Cells are split until they hold about ``target_bytes``, or into ``shards`` leaves if specified.
    A row's size is the UTF-8 byte length of its text plus one, and its slot is its zero-based
    position in the shard, ordered by id. A dimension's width is its range if numeric and its
    cardinality otherwise, relative to the whole table. Duplicate texts use the dimension values of
    their first occurrence and share a shard. A split can only separate them if their total size
    exceeds both the largest document and 5% of a shard.

    Null texts are treated as empty, null dimension values sort first, and ties are broken by text
    digest. Duplicate rows share a shard but get separate slots. Shards can be empty if there are
    few rows. Columns that are not dimensions are ignored.
    """
    if not dimensions or target_bytes < 1 or (shards is not None and shards < 1):
        raise ValueError(
            "sharding needs a dimension, and a positive target or number of shards"
        )
    point = struct(*[col(name).alias(f"axis{i}") for i, name in enumerate(dimensions)])
    with workspace(docs.sparkSession) as keep:
        rows = stage(
            docs.select(
                "doc_id",
                text_digest(),
                (octet_length(text_bytes()) + lit(1).cast("bigint")).alias("size"),
                crc32(text_bytes()).alias("text_crc32"),
                point.alias("point"),
            )
        )
        axes = rows.schema["point"].dataType.fields
        global_stats = rows.agg(F.sum("size"), F.max("size"), *map(_axis_extent, axes))
        total_bytes, max_doc_bytes, *extents = global_stats.first()
        shards = shards or math.ceil((total_bytes or 1) / target_bytes)
        max_unsplit_bytes = max(
            (total_bytes or 0) / shards * _MAX_UNSPLIT_GROUP_FRACTION,
            max_doc_bytes or 0,
        )
        rows = _with_shard_units(
            rows, max_unsplit_bytes, most_divided=shards / _MAX_UNSPLIT_GROUP_FRACTION
        )

        units = rows.groupBy("unit").agg(F.sum("size").alias("bytes"), _first_point())
        units = stage(units.withColumns({"shard": lit(0), "leaves": lit(shards)}))
        for _ in range((shards - 1).bit_length()):
            units = stage(_split_cells(units, axes, extents, shards))

        assigned = lookup_join(rows, units.select("unit", "shard"), ["unit"]).drop(
            "unit", "point"
        )
        ordered_groups = OrderedGroups.of(assigned, ["shard"], ["doc_id", "digest"])
        numbered = ordered_groups.with_running_sums(slot=lit(1)).rows
        return keep(numbered.withColumn("slot", col("slot") - 1))


def write_shards(docs: DataFrame, assignment: DataFrame, output_dir: str) -> None:
    """Write ``docs`` to a new directory, one Parquet file per ``shard=<n>``, sorted by slot.

    An existing ``shard`` column in ``docs`` is overwritten.
    """
    shard_lookup = assignment.groupBy(struct("doc_id", "digest").alias("identity")).agg(
        F.min("shard").alias("shard"), F.min("slot").alias("slot")
    )
    rows = docs.select(
        struct("doc_id", text_digest()).alias("identity"),
        "text",
        pack_doc_columns(docs),
    )
    ordered = lookup_join(rows, shard_lookup, ["identity"]).repartition("shard")
    ordered = ordered.sortWithinPartitions("shard", "slot")
    ordered = ordered.select(*unpack_doc_columns(docs.drop("shard")), "shard")
    ordered.write.partitionBy("shard").parquet(output_dir)


def _axis_extent(axis: StructField) -> Column:
    value = col("point")[axis.name]
    if not isinstance(axis.dataType, NumericType):
        return approx_count_distinct(xxhash64(value)) - 1
    finite_value = when(F.abs(value.cast("double")) < math.inf, value.cast("double"))
    return coalesce(F.max(finite_value) - F.min(finite_value), lit(0))


def _first_point() -> Column:
    return expr("min(struct(doc_id, point)).point AS point")


def _with_shard_units(
    rows: DataFrame, max_unsplit_bytes: float, most_divided: float
) -> DataFrame:
    """Add ``unit``, the key of rows that stay together: the digest, plus the id in oversized groups."""
    groups = rows.groupBy("digest").agg(F.sum("size").alias("bytes"), _first_point())
    oversized = stage(
        groups.filter(col("bytes") > max_unsplit_bytes).selectExpr(
            "digest", "point AS first"
        )
    )
    return rows.join(
        broadcast_if_small(oversized, most_divided), "digest", "left"
    ).selectExpr(
        *[name for name in rows.columns if name != "point"],
        "nvl(first, point) AS point",
        "struct(digest, if(first IS NULL, NULL, doc_id) AS member) AS unit",
    )


def _split_cells(
    units: DataFrame, axes: Sequence[StructField], extents: Sequence[float], shards: int
) -> DataFrame:
    """Split every cell in two. A cell is defined by its first ``shard`` and its number of ``leaves``.

    For an odd number of leaves, the split is offset from the median so each leaf gets equal bytes.
    """
    widths = array(
        *[_axis_extent(axis) / (extent or 1) for axis, extent in zip(axes, extents)]
    )
    cell_stats = units.groupBy("shard").agg(
        F.sum("bytes").alias("total"),
        (array_position(widths, array_max(widths)) - 1).alias("widest"),
    )
    sort_exprs = [
        f"if(widest = {i}, point.{axis.name}, NULL)" for i, axis in enumerate(axes)
    ]
    keyed_units = units.join(
        broadcast_if_small(cell_stats, shards), "shard"
    ).selectExpr(
        "*",
        f"struct({', '.join(sort_exprs)}) AS along",
        "int(leaves DIV 2) AS lower_leaves",
    )
    ordered_groups = OrderedGroups.of(keyed_units, ["shard"], ["along", "unit"])
    is_upper = "(so_far - bytes / 2) / total * leaves >= lower_leaves"
    return ordered_groups.with_running_sums(so_far=col("bytes")).rows.selectExpr(
        "unit",
        "bytes",
        "point",
        f"if({is_upper}, shard + lower_leaves, shard) AS shard",
        f"if({is_upper}, leaves - lower_leaves, lower_leaves) AS leaves",
    )
