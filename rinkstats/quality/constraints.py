"""Validation of declared table constraints, which Parquet does not enforce."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import concat_ws, count, expr, inline, lit, xxhash64

from rinkstats.operators.stack import union_by_name
from rinkstats.sources.table_schemas import GAME_TABLES, PLAYERS, TEAMS, TableSpec
from rinkstats.tables import Tables


def get_tables_by_spec(tables: Tables) -> dict[TableSpec, DataFrame]:
    """Return the seven hockey tables, keyed by table spec."""
    return {spec: getattr(tables, spec.name) for spec in (TEAMS, PLAYERS, *GAME_TABLES)}


def _any_null(columns: Sequence[str]) -> str:
    return " OR ".join(f"{name} IS NULL" for name in columns)


def _find_candidate_violations(
    df: DataFrame, key: Sequence[str], required: Sequence[str] = ()
) -> DataFrame:
    """Return rows with a null in a key or required column, or with a duplicate key hash.

    Nearly all keys are valid and unique, so aggregating every row would hold them all in memory
    without reducing the data. Sorting hashes is cheaper, and its shuffle sizes tasks by the
    exploded rows rather than the much smaller arrays they may come from. Hash collisions only add
    false positives.
    """
    # Salt incomplete keys to avoid skew; those rows are candidates regardless of their hash.
    salt = expr(f"if({_any_null(key)}, spark_partition_id(), NULL)")
    columns = list(dict.fromkeys([*key, *required]))
    return (
        df.select(*columns, xxhash64(*key, salt).alias("_hash"))
        .withColumn("_alike", count("*").over(Window.partitionBy("_hash")))
        .filter(f"_alike > 1 OR {_any_null(columns)}")
        .select(*columns)
    )


def duplicate_keys(tables: Mapping[TableSpec, DataFrame]) -> DataFrame:
    """Return each table's duplicate keys as ``|``-delimited strings."""
    return union_by_name(
        _find_candidate_violations(df, spec.key)
        .groupBy(*spec.key)
        .agg(count("*").alias("entries"))
        .filter("entries > 1")
        .select(
            lit(spec.name).alias("table_name"),
            concat_ws("|", *spec.key).alias("row_key"),
            "entries",
        )
        for spec, df in tables.items()
    )


def check_constraints(tables: Mapping[TableSpec, DataFrame]) -> DataFrame:
    """Return the keys whose rows violate a uniqueness or not-null constraint.

    ``row_key`` is ``|``-delimited, with nulls as empty strings. ``entries`` counts the key's rows,
    ``incomplete_rows`` counts those with a null key or required value, and ``missing`` lists the
    affected columns.
    """

    def find_violations(spec: TableSpec, df: DataFrame) -> DataFrame:
        candidates = _find_candidate_violations(df, spec.key, spec.required)
        is_incomplete = _any_null(spec.never_null)
        missing_sql = ", ".join(
            f"if(any({c} IS NULL), '{c}', NULL)" for c in spec.never_null
        )
        key_values_sql = ", ".join(f"coalesce(string({name}), '')" for name in spec.key)
        by_key = candidates.groupBy(*spec.key).agg(
            expr(f"'{spec.name}' AS table_name"),
            expr(f"concat_ws('|', {key_values_sql}) AS row_key"),
            expr("count(*) AS entries"),
            expr(f"count_if({is_incomplete}) AS incomplete_rows"),
            expr(f"concat_ws(', ', {missing_sql}) AS missing"),
        )
        return by_key.filter("entries > 1 OR incomplete_rows > 0").drop(*spec.key)

    return union_by_name(find_violations(spec, df) for spec, df in tables.items())


def check_foreign_keys(tables: Mapping[TableSpec, DataFrame]) -> DataFrame:
    """Count the non-null and orphaned references for each declared foreign key.

    Each table is scanned once for both its foreign keys and its primary key. A single aggregation
    by value replaces all joins, so a hot team or player key shuffles only one row per task.
    """
    foreign_keys = [(spec, *key) for spec in tables for key in spec.foreign_keys]
    parents = {parent for _, _, parent in foreign_keys}

    def unpivot_keys(spec: TableSpec, df: DataFrame) -> DataFrame:
        exprs = [
            f"{fk_index}, '{parent.name}', string({column})"
            for fk_index, (child, column, parent) in enumerate(foreign_keys)
            if child == spec
        ]
        exprs += [f"int(NULL), '{spec.name}', string({spec.key[0]})"] * (
            spec in parents
        )
        return df.selectExpr(
            f"stack({len(exprs)}, {', '.join(exprs)}) AS (link, parent, value)"
        )

    fk_indices = range(len(foreign_keys))
    by_value = (
        union_by_name(unpivot_keys(spec, df) for spec, df in tables.items())
        .filter("value IS NOT NULL")
        .groupBy("parent", "value")
        .agg(
            expr("every(link IS NOT NULL) AS orphan"),
            *[
                expr(f"count_if(link = {fk_index}) AS uses{fk_index}")
                for fk_index in fk_indices
            ],
        )
    )
    totals_sql = ", ".join(
        f"""struct('{spec.name}' AS child_table, '{column}' AS child_column,
            coalesce(sum(uses{fk_index}), 0) AS checked_rows,
            coalesce(sum(if(orphan, uses{fk_index}, 0)), 0) AS orphan_rows,
            count_if(orphan AND uses{fk_index} > 0) AS orphan_values)"""
        for fk_index, (spec, column, _) in enumerate(foreign_keys)
    )
    return by_value.selectExpr(f"array({totals_sql}) AS totals").selectExpr(
        "inline(totals)"
    )


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the data type, row count and null count for every column of each table."""

    def profile_table(name: str, df: DataFrame) -> DataFrame:
        stats_sql = ", ".join(
            f"struct('{column}' AS column_name, '{data_type}' AS data_type, "
            f"count(*) AS row_count, count_if(`{column}` IS NULL) AS null_count)"
            for column, data_type in df.dtypes
        )
        stats = df.selectExpr(f"array({stats_sql}) AS columns")
        return stats.select(lit(name).alias("table_name"), inline("columns"))

    return union_by_name(profile_table(name, df) for name, df in tables.items())
