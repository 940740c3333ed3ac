"""Copy-on-write Parquet tables with primary keys and atomic multi-table commits.

A *commit* is a small numbered manifest of each table's Parquet files. A write puts its rows in new
files, rewrites only the existing files that contain its keys to drop those keys, and then publishes
the next manifest. Inserting new keys therefore needs no rewrites, every read is a plain scan, and
readers see all tables as of a single commit. Files are never overwritten or deleted.
"""

import json
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rinkstats.operators import joins
from rinkstats.operators.joins import IdSet, broadcast_if_small
from rinkstats.operators.stack import union_by_name
from rinkstats.operators.upsert import get_latest_records, upsert_update
from rinkstats.session import materialize, create_empty_df, run_concurrently
from rinkstats.sources import folders
from rinkstats.sources.table_schemas import CORE_TABLES, TableSpec

# Small files are compacted once this many share a compaction level (merge count), so a row is
# rewritten a logarithmic number of times until its file is no longer small.
COMPACTION_FAN_IN = 16
SMALL_FILE_BYTES = 32 << 20
_NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}

# A DataFrame, or a callable that builds one concurrently with the other tables' writes.
DataFrameSource = DataFrame | Callable[[], DataFrame]


class SchemaMismatchError(RuntimeError):
    """Raised when a table's stored schema or key differs from its current spec."""


class DataFile(NamedTuple):
    name: str
    size: int
    merges: int = 0


@dataclass(frozen=True)
class Snapshot:
    """All tables as of commit ``number``. A table that was never written is empty."""

    spark: SparkSession
    folder: str
    number: int
    tables: Mapping[str, Sequence]

    def files(self, spec: TableSpec) -> list[DataFile]:
        return [DataFile(*file) for file in self.tables.get(spec.name, [])]

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the table, with one row per key."""
        return _scan(self.spark, self.folder, spec, self.files(spec))


class Warehouse:
    """A directory of keyed tables, one subdirectory each, on a file system with atomic renames."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._scan = partial(_scan, spark, self.folder)

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest commit. Later commits do not affect it."""
        return self._load(max(self._commit_numbers(last_only=True), default=0))

    def read(self, spec: TableSpec) -> DataFrame:
        return self.snapshot().read(spec)

    def read_for(self, spec: TableSpec, ids_df: DataFrame) -> DataFrame:
        """Read the rows matching the single-column ``ids_df``, without shuffling the rest."""
        if not self.snapshot().files(spec):
            return self.read(spec)
        id_set = IdSet.of(ids_df)
        return id_set.finish(id_set.prefilter(self.read(spec), *ids_df.columns))

    def upsert(self, spec: TableSpec, df: DataFrame) -> None:
        self.commit({spec: df})

    def commit(
        self,
        upserts: Mapping[TableSpec, DataFrameSource],
        deletes: Mapping[TableSpec, DataFrame] | None = None,
    ) -> None:
        """Atomically delete the keys in ``deletes`` and insert or replace the rows in ``upserts``.

        Upserted rows must have unique keys. A null in a key or required column fails the commit.
        """
        deletes = deletes or {}

        @cache
        def stage_upserts(spec: TableSpec) -> list[DataFile]:
            data = upserts.get(spec)
            return (
                []
                if data is None
                else self.write(spec, data() if callable(data) else data)
            )

        def apply_changes(
            spec: TableSpec, existing_files: list[DataFile]
        ) -> list[DataFile]:
            new_files = stage_upserts(spec)
            return self._merge(
                spec, self._tidy(spec, existing_files), new_files, deletes.get(spec)
            )

        self._publish({*upserts, *deletes}, apply_changes)

    def update(self, changes: Mapping[TableSpec, DataFrame]) -> None:
        """Like :meth:`commit`, but keep existing values for columns missing from ``changes``."""

        def fill_missing_columns(spec: TableSpec) -> DataFrame:
            key = list(spec.key)
            df = materialize(changes[spec])
            return upsert_update(self.read(spec).join(df, key, "left_semi"), df, key)

        self.commit({spec: partial(fill_missing_columns, spec) for spec in changes})

    def rewrite(
        self, spec: TableSpec, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Replace a whole table by applying ``transform`` to it. Intended for small tables."""
        self._publish(
            {spec},
            lambda _, files: self.write(spec, transform(self._scan(spec, files))),
        )

    def write(self, spec: TableSpec, df: DataFrame, merges: int = 0) -> list[DataFile]:
        """Write ``df`` to new data files, which are invisible to readers until committed."""
        columns = []
        for field in spec.schema:
            expr = f"CAST({field.name} AS {field.dataType.simpleString()})"
            if field.name in spec.never_null:
                expr = (
                    f"coalesce({expr}, raise_error('{spec.name}.{field.name} is null'))"
                )
            columns.append(f"{expr} AS {field.name}")
        batch = folders.attempt_name(f"{spec.name}/batch")
        df.selectExpr(*columns).write.options(**_NO_SUCCESS_MARKER_OPTIONS).parquet(
            f"{self.folder}/{batch}"
        )
        sizes = folders.sizes(self.spark, f"{self.folder}/{batch}/*.parquet")
        return [
            DataFile(f"{batch}/{name}", size, merges) for name, size in sizes.items()
        ]

    def superseded(self) -> list[str]:
        """List files and commits unused by the latest snapshot, for a retention policy to expire."""
        current = self.snapshot()
        old_commits = [
            number for number in self._commit_numbers() if number < current.number
        ]

        def get_file_paths(state: Snapshot) -> set[str]:
            return {
                f"{self.folder}/{file[0]}"
                for files in state.tables.values()
                for file in files
            }

        unused = set().union(
            *(get_file_paths(self._load(number)) for number in old_commits)
        ) - get_file_paths(current)
        return [*sorted(unused), *map(self._commit_folder, old_commits)]

    def create_tables(self, specs: Iterable[TableSpec] = CORE_TABLES) -> None:
        """Record the schemas and keys of new tables, and validate those of existing tables."""
        for spec in specs:
            folder = f"{self.folder}/{spec.name}/_schema"
            declared = f"{spec.schema.simpleString()}\nkey: {', '.join(spec.key)}\n"
            if not folders.publish(self.spark, folder, declared):
                recorded = folders.read_published_text(self.spark, folder)
                raise SchemaMismatchError(
                    f"{spec.name} was created as\n{recorded}not\n{declared}"
                )

    def register_views(self, specs: Iterable[TableSpec] = CORE_TABLES) -> None:
        """Register each table's current snapshot as a temp view of the same name."""
        snapshot = self.snapshot()
        for spec in specs:
            snapshot.read(spec).createOrReplaceTempView(spec.name)

    def stream_checkpoint(self, name: str) -> str:
        """Return a stream's checkpoint location, next to the tables it must stay in sync with."""
        return f"{self.folder}/stream_checkpoints/{name}"

    def _commit_folder(self, number: int) -> str:
        return f"{self.folder}/_commits/{number:012d}"

    def _commit_numbers(self, last_only: bool = False) -> list[int]:
        paths = folders.glob_paths(
            self.spark, f"{self.folder}/_commits/{'[0-9]' * 12}", last_only
        )
        return [int(path.rpartition("/")[2]) for path in paths]

    def _load(self, number: int) -> Snapshot:
        manifest = (
            folders.read_published_text(self.spark, self._commit_folder(number))
            if number
            else "{}"
        )
        return Snapshot(self.spark, self.folder, number, json.loads(manifest))

    def _publish(self, specs: set[TableSpec], apply_changes: Callable) -> None:
        """Commit ``apply_changes(spec, files)`` per table, retrying any modified concurrently."""
        before, after = {}, {}

        def stage_table(spec: TableSpec, existing_files: list[DataFile]) -> None:
            before[spec], after[spec.name] = existing_files, apply_changes(
                spec, existing_files
            )

        while True:
            snapshot = self.snapshot()
            if stale := [
                spec for spec in specs if before.get(spec) != snapshot.files(spec)
            ]:
                run_concurrently(
                    self.spark,
                    *[partial(stage_table, s, snapshot.files(s)) for s in stale],
                )
            elif all(
                before[spec] == after[spec.name] for spec in specs
            ) or folders.publish(
                self.spark,
                self._commit_folder(snapshot.number + 1),
                json.dumps(snapshot.tables | after),
            ):
                return

    def _merge(
        self,
        spec: TableSpec,
        existing_files: list[DataFile],
        new_files: list[DataFile],
        deletes_df: DataFrame | None,
    ) -> list[DataFile]:
        """Delete the keys in ``deletes_df``, upsert ``new_files`` and return the table's files."""
        if not existing_files:
            return new_files
        key = list(spec.key)
        new_df = self._scan(spec, new_files)
        keys_df = new_df.selectExpr(*key, "true AS _new")
        keys_df = (
            keys_df
            if deletes_df is None
            else union_by_name([keys_df, deletes_df.select(key)])
        )
        bounds = [f"struct(min({name}), max({name}))" for name in key]
        key_count, upsert_count, *bounds = keys_df.selectExpr(
            "count(*)", "count(_new)", *bounds
        ).first()
        keys_df = broadcast_if_small(keys_df.select(key), key_count)
        new_files = new_files if upsert_count else []

        matched_files = (
            self._holders(spec, existing_files, keys_df, key_count, bounds)
            if key_count
            else []
        )
        if not matched_files:
            return existing_files + new_files
        untouched = sorted(set(existing_files) - set(matched_files))
        old_df = self._scan(spec, matched_files)
        if spec.version:
            old_df = (
                old_df
                if deletes_df is None
                else old_df.join(deletes_df, key, "left_anti")
            )
            combined_df = union_by_name([old_df, new_df.withColumn("_new", lit(True))])
            return untouched + self.write(
                spec, get_latest_records(combined_df, key, [spec.version, "_new"])
            )
        merges = max(file.merges for file in matched_files)
        return (
            untouched
            + self.write(spec, old_df.join(keys_df, key, "left_anti"), merges)
            + new_files
        )

    def _holders(
        self,
        spec: TableSpec,
        existing_files: list[DataFile],
        keys_df: DataFrame,
        size: int,
        bounds: Sequence,
    ) -> list[DataFile]:
        """Find files containing any key in ``keys_df``, pruning the scan by min/max ``bounds``."""
        df = self._scan(spec, existing_files).selectExpr(
            *spec.key, "substring_index(_metadata.file_path, '/', -3) AS _file"
        )
        for name, (lower, upper) in zip(spec.key, bounds, strict=True):
            df = df.filter(col(name).between(lower, upper))
        if size > joins.MAX_BROADCAST_ROWS and spec.game:
            game_ids = IdSet.of(keys_df.selectExpr(f"{spec.game} AS _game"))
            df = game_ids.prefilter(
                df.selectExpr("*", f"{spec.game} AS _game"), "_game"
            )
        matches = (
            df.join(keys_df, list(spec.key), "left_semi")
            .select("_file")
            .distinct()
            .collect()
        )
        matched_names = {name for (name,) in matches}
        return [file for file in existing_files if file.name in matched_names]

    def _tidy(self, spec: TableSpec, files: list[DataFile]) -> list[DataFile]:
        """Compact one level of small files if it reaches the fan-in, and return the file list."""
        small_file_counts = Counter(
            file.merges for file in files if file.size < SMALL_FILE_BYTES
        )
        for merges, count in small_file_counts.most_common(1):
            if count >= COMPACTION_FAN_IN:
                to_compact = {
                    f for f in files if f.size < SMALL_FILE_BYTES and f.merges == merges
                }
                num_partitions = (
                    sum(file.size for file in to_compact) // (4 * SMALL_FILE_BYTES) + 1
                )
                compacted = self.write(
                    spec,
                    self._scan(spec, to_compact).coalesce(num_partitions),
                    merges + 1,
                )
                return [file for file in files if file not in to_compact] + compacted
        return files


def _scan(
    spark: SparkSession, root: str, spec: TableSpec, files: Iterable[DataFile]
) -> DataFrame:
    paths = [f"{root}/{file.name}" for file in files]
    return (
        spark.read.schema(spec.ddl).parquet(*paths)
        if paths
        else create_empty_df(spark, spec.ddl)
    )
