"""Season manifests: files that each hold one bare JSON array of game ids.

A season's files lie in ``<folder>/season=<season>/``. One task parses one file, so a long season
is spread over many files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    from_json,
    lit,
    raise_error,
    to_json,
    when,
)

from rinkstats.session import create_empty_df

MANIFEST_SCHEMA = "game_id bigint, season string"
IDS_PER_FILE = 100_000

_ID_ARRAY_PATTERN = r"^\s*\[[-0-9,\s]*\]\s*\z"


def write_manifests(
    manifest: DataFrame, folder: str, ids_per_file: int = IDS_PER_FILE
) -> None:
    """Append ``(season, game_id)`` entries, including duplicates, as JSON arrays of bounded length.

    Entries are assigned to files by a hash of the game ID and the chunk offset within its
    duplicates. This avoids skew from heavily duplicated IDs and keeps task retries deterministic.
    """
    num_files = manifest.count() // ids_per_file + 1
    chunk_size = max(1, ids_per_file // 100)
    (
        manifest.groupBy("season", "game_id")
        .agg(count("*").alias("entries"))
        .selectExpr("*", f"explode(sequence(0, entries - 1, {chunk_size})) AS dealt")
        .selectExpr(
            "season",
            f"pmod(xxhash64(game_id, dealt), {num_files}) AS file",
            f"array_repeat(game_id, int(least({chunk_size}, entries - dealt))) AS ids",
        )
        .groupBy("season", "file")
        .agg(to_json(flatten(collect_list("ids"))).alias("value"))
        .drop("file")
        .write.partitionBy("season")
        .option("maxRecordsPerFile", 1)
        .mode("append")
        .text(folder)
    )


def read_manifests(spark: SparkSession, folder: str) -> DataFrame:
    """Read one ``(game_id, season)`` row per entry, failing if a file is not an array of IDs."""
    files = spark.read.schema("value string, season string").text(
        folder, wholetext=True
    )
    if not files.inputFiles():
        return create_empty_df(spark, MANIFEST_SCHEMA)
    # The regex rejects nulls and trailing text, both of which from_json would accept.
    parsed_ids = when(
        col("value").rlike(_ID_ARRAY_PATTERN), from_json("value", "array<bigint>")
    )
    error_message = concat(
        "_metadata.file_path", lit(" is not one JSON array of game ids")
    )
    validated_ids = coalesce(parsed_ids, raise_error(error_message))
    # Empty partition values are read back as null. A season is never null, so restore them.
    return files.select(explode(validated_ids).alias("game_id"), "season").fillna(
        "", "season"
    )


def deduplicate_manifest(manifest: DataFrame) -> DataFrame:
    """Deduplicate by season and game, recording the occurrence count in ``entries``."""
    return manifest.groupBy("season", "game_id").agg(count("*").alias("entries"))
