"""Transform team documents into rows of the teams table."""

from pyspark.sql import DataFrame

from rinkstats.operators.upsert import get_latest_records
from rinkstats.sources.feed_schemas import TEAM_FEED
from rinkstats.transforms import required


def get_latest_teams(team_feed: DataFrame) -> DataFrame:
    """Return the latest valid record for each team, ignoring invalid documents."""
    valid_df = team_feed.filter(required.in_team().present()).selectExpr(
        "abbr AS team_abbrev",
        "name AS team_name",
        "conference.name AS conference",
        "division.name AS division",
        "logo AS logo_url",
        "ingest_seq",
    )
    return get_latest_records(valid_df, ["team_abbrev"], ["ingest_seq"]).drop(
        "ingest_seq"
    )


def get_rejected_teams(team_feed: DataFrame) -> DataFrame:
    """Return one quarantine row per team document that is missing a required field."""
    requirements = required.in_team()
    invalid_df = team_feed.filter(~requirements.present())
    return invalid_df.select(
        *required.build_quarantine_columns(TEAM_FEED, requirements)
    ).distinct()
