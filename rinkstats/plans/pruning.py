"""Prune the landed feeds to the documents that load jobs still need."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, array_distinct, col, lit, when

from rinkstats.operators.joins import never_broadcast
from rinkstats.session import materialize, run_concurrently, scratch
from rinkstats.sources import folders
from rinkstats.sources.feed_schemas import DOCUMENT_FEEDS, PROFILE_FEED, TEAM_FEED, Feed
from rinkstats.sources.feeds import Feeds
from rinkstats.transforms import required

# For these feeds, load jobs fall back to the latest valid document.
_REQUIRED_FIELDS_BY_FEED = {
    TEAM_FEED: required.in_team,
    PROFILE_FEED: required.in_profile,
}


def prune_feeds(feeds: Feeds, live_folder: str, archive_folder: str) -> None:
    """Deduplicate documents and write each one, unchanged, to a live Parquet feed or the archive.

    Live feeds keep the latest document per request key and, for teams and profiles, the latest valid
    one. The manifest is copied too, so loads give the same results as they do from the full feeds.
    A rerun overwrites the live feeds and appends only unarchived documents. The input is not modified.
    """
    spark = feeds.spark
    live = Feeds(spark, live_folder)
    archive = Feeds(spark, archive_folder)
    with scratch(spark):
        run_concurrently(
            spark,
            *[partial(_prune_feed, f, feeds, live, archive) for f in DOCUMENT_FEEDS]
        )
    with folders.replacing(spark, live.path("game_manifest")) as staging_path:
        feeds.manifest().distinct().write.parquet(staging_path)


def _prune_feed(feed: Feed, landed: Feeds, live: Feeds, archive: Feeds) -> None:
    documents = landed.read(feed)
    live_sequences = never_broadcast(_select_live_sequences(feed, documents))
    deduplicated_df = documents.dropDuplicates(["ingest_seq"])
    flagged_df = materialize(deduplicated_df.join(live_sequences, "ingest_seq", "left"))

    superseded_df = flagged_df.filter("needed IS NULL")
    if folders.glob_paths(landed.spark, archive.path(feed.name)):
        superseded_df = superseded_df.join(
            archive.read(feed), "ingest_seq", "left_anti"
        )
    # Write the archive first so that a failure never leaves a document missing from both outputs.
    superseded_df.drop("needed").write.parquet(archive.path(feed.name), mode="append")
    with folders.replacing(landed.spark, live.path(feed.name)) as staging_path:
        flagged_df.filter("needed").drop("needed").write.parquet(staging_path)


def _select_live_sequences(feed: Feed, documents: DataFrame) -> DataFrame:
    is_valid = (
        _REQUIRED_FIELDS_BY_FEED[feed]().present()
        if feed in _REQUIRED_FIELDS_BY_FEED
        else lit(True)
    )
    latest_sequences = array(
        F.max("ingest_seq"), F.max(when(is_valid, col("ingest_seq")))
    )
    return (
        documents.dropna(subset=feed.request_key)
        .groupBy(*feed.request_key)
        .agg(array_distinct(array_compact(latest_sequences)).alias("newest"))
        .selectExpr("explode(newest) AS ingest_seq", "true AS needed")
    )
