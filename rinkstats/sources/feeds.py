"""Readers for the raw feeds in the landing folder."""

from dataclasses import dataclass, replace
from datetime import date
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rinkstats.functions.labels import DEFAULT_LABELS, Labels
from rinkstats.sources.feed_schemas import Feed
from rinkstats.sources.json_lines import parse_lines, read_json_lines
from rinkstats.sources.manifests import MANIFEST_SCHEMA, read_manifests
from rinkstats.sources.table_schemas import TableSpec

FILE_FORMATS = ("parquet", "json")


@dataclass(frozen=True)
class Feeds:
    """Batch and streaming reader for raw feeds that always applies their declared schemas.

    A Parquet feed is the file or folder ``<folder>/<name>.parquet``; a JSON Lines feed is the
    folder ``<folder>/<name>``. ``labels`` holds the provider-specific label values.
    """

    spark: SparkSession
    folder: str
    file_format: str = "parquet"
    labels: Labels = DEFAULT_LABELS
    cutoff: date | None = None

    def __post_init__(self) -> None:
        if self.file_format not in FILE_FORMATS:
            raise ValueError(
                f"file_format must be one of {FILE_FORMATS}: {self.file_format!r}"
            )

    def as_of(self, day: date) -> Self:
        """Return the feeds as of the start of ``day`` (UTC), to reproduce an earlier run."""
        return replace(self, cutoff=day)

    def path(self, name: str) -> str:
        return f"{self.folder}/{self._file_name(name)}"

    def read(self, feed: Feed) -> DataFrame:
        """Read a feed as a batch, including superseded and duplicate documents."""
        if self.file_format == "json":
            return self._cut_off(
                read_json_lines(self.spark, feed, self.path(feed.name))
            )
        return self._cut_off(
            self.spark.read.schema(feed.schema).parquet(self.path(feed.name))
        )

    def stream(self, feed: Feed, files_per_batch: int) -> DataFrame:
        """Read a feed as a stream of incoming files."""
        reader = self.spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        # The streaming file source accepts a single file only through a glob pattern.
        pattern = f"{self.folder}/{{{self._file_name(feed.name)}}}"
        if self.file_format == "json":
            return self._cut_off(parse_lines(reader.text(pattern), feed))
        return self._cut_off(reader.schema(feed.schema).parquet(pattern))

    def manifest(self) -> DataFrame:
        """Read the ``(game_id, season)`` manifest entries for all seasons, including duplicates."""
        path = self.path("game_manifest")
        if self.file_format == "json":
            return read_manifests(self.spark, path)
        return self.spark.read.schema(MANIFEST_SCHEMA).parquet(path)

    def _file_name(self, name: str) -> str:
        return name if self.file_format == "json" else f"{name}.parquet"

    def _cut_off(self, documents: DataFrame) -> DataFrame:
        return (
            documents
            if self.cutoff is None
            else documents.filter(is_fetched_before(self.cutoff))
        )


def is_fetched_before(day: date) -> Column:
    """Build a filter for documents fetched before ``day`` (UTC) that allows predicate pushdown."""
    return col("fetched_at") < lit(day.isoformat()).cast("timestamp_ntz")


def read_table(spark: SparkSession, spec: TableSpec, path: str) -> DataFrame:
    """Read a plain Parquet copy of a table, such as an export from another system."""
    return spark.read.schema(spec.ddl).parquet(path)
