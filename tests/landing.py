"""Helpers for creating test DataFrames and writing test rows to a data folder."""

import uuid
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rinkstats.queries.inputs import SEED_TABLES
from rinkstats.sources.feed_schemas import DOCUMENT_FEEDS, RAW_BOXSCORE_FEED
from rinkstats.sources.manifests import MANIFEST_SCHEMA

SCHEMAS = {
    **{feed.name: feed.schema for feed in (*DOCUMENT_FEEDS, RAW_BOXSCORE_FEED)},
    **{name: spec.ddl for spec, name in SEED_TABLES.items()},
    "game_manifest": MANIFEST_SCHEMA,
}


def _to_arrow_table(rows: list, ddl: str) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [
        r if isinstance(r, dict) else dict(zip(schema.names, r, strict=True))
        for r in rows
    ]
    return pa.Table.from_pylist(records, schema)


def create_df(spark: SparkSession, rows: list, ddl: str) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Missing dict keys become nulls."""
    return spark.createDataFrame(
        _to_arrow_table(list(rows), ddl), StructType.fromDDL(ddl)
    )


def append_table_file(data_dir: Path | str, table_name: str, rows: list[dict]) -> None:
    """Append ``rows`` to a table in ``data_dir`` as a new Parquet file."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(rows, SCHEMAS[table_name]),
        table_dir / f"{uuid.uuid4().hex}.parquet",
    )


def write_data_folder(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all tables to ``data_dir`` and return its path. Tables not in ``tables`` are empty."""
    for table_name in SCHEMAS:
        append_table_file(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)
