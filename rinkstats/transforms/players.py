"""Transform rosters and player profiles into rows of the players table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, posexplode

from rinkstats.functions.lists import concat_arrays
from rinkstats.functions.parsing import parse_iso_date
from rinkstats.operators.upsert import get_latest_records
from rinkstats.sources.feed_schemas import ROSTER_FEED, ROSTER_LISTS
from rinkstats.transforms import required


def _build_player_columns(
    player_id_col: str, position_col: str, team_col: str
) -> list[Column]:
    """Build the players table columns. Rosters and profiles differ only in the three given columns."""
    return [
        expr(f"{player_id_col} AS player_id"),
        expr(f"{position_col} AS position_code"),
        expr("firstName.default AS first_name"),
        expr("lastName.default AS last_name"),
        expr("shootsCatches AS shoots_catches"),
        expr(f"{team_col} AS current_team_abbrev"),
        parse_iso_date("birthDate").alias("birthdate"),
        expr("heightInInches AS height_inches"),
        expr("weightInPounds AS weight_lbs"),
        expr("sweaterNumber AS sweater_number"),
        expr("birthCountry AS birth_country"),
        expr("headshot AS headshot_url"),
    ]


def build_profile_columns() -> list[Column]:
    """Build the players table columns from a profile document."""
    return _build_player_columns("player_id", "position", "currentTeamAbbrev")


def extract_valid_profiles(profile_feed: DataFrame) -> DataFrame:
    """Return a player row with ingestion metadata for each profile that has a first and last name."""
    valid_df = profile_feed.filter(required.in_profile().present())
    return valid_df.select(*build_profile_columns(), "ingest_seq", "fetched_at")


def get_latest_profiles(profile_feed: DataFrame) -> DataFrame:
    """Return the latest valid profile per player. Nulls are not backfilled from older profiles."""
    latest_df = get_latest_records(
        extract_valid_profiles(profile_feed), ["player_id"], ["ingest_seq"]
    )
    return latest_df.drop("ingest_seq", "fetched_at")


def get_latest_rosters(
    roster_feed: DataFrame, team_feed: DataFrame, season: str
) -> DataFrame:
    """Return the season's latest roster for each team that has ever appeared in the team feed."""
    rosters = get_latest_records(
        roster_feed.filter(col("season") == season), ["team_abbrev"], ["ingest_seq"]
    )
    known_teams = team_feed.selectExpr("abbr AS team_abbrev").distinct()
    return rosters.join(known_teams, "team_abbrev", "left_semi")


def explode_roster_entries(rosters: DataFrame) -> DataFrame:
    """Explode rosters into one row per entry; ``entry`` is the index across all three arrays."""
    exploded_col = posexplode(concat_arrays(*ROSTER_LISTS)).alias("entry", "person")
    return rosters.select("ingest_seq", "team_abbrev", exploded_col).select(
        "ingest_seq", "team_abbrev", "entry", "person.*"
    )


def get_valid_roster_entries(rosters: DataFrame) -> DataFrame:
    """Return a player row for each entry with all required fields. Players are not deduplicated."""
    valid_df = explode_roster_entries(rosters).filter(
        required.get_roster_entry_requirements().present()
    )
    columns = _build_player_columns("id", "positionCode", "team_abbrev")
    return valid_df.select(*columns, "ingest_seq", "entry")


def extract_roster_players(rosters: DataFrame) -> DataFrame:
    """Return one row per rostered player, keeping their last entry in the most recent roster."""
    order_cols = ["ingest_seq", "entry"]
    return get_latest_records(
        get_valid_roster_entries(rosters), ["player_id"], order_cols
    ).drop(*order_cols)


def get_rejected_roster_entries(rosters: DataFrame) -> DataFrame:
    """Return one quarantine row per roster entry that is missing a required field."""
    requirements = required.get_roster_entry_requirements()
    invalid_df = explode_roster_entries(rosters).filter(~requirements.present())
    return invalid_df.select(
        *required.build_quarantine_columns(ROSTER_FEED, requirements, col("entry"))
    )
