"""Schemas, keys and constraints for all stored tables."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql.types import StructType

from rinkstats.sources.feed_schemas import (
    BOXSCORE_FEED,
    RAW_BOXSCORE_FEED,
    SCHEDULE_FEED,
)


@dataclass(frozen=True)
class TableSpec:
    """Schema and constraints of a table.

    ``key`` is the primary key. Key and ``required`` columns are non-nullable. Foreign keys pair a
    column with its parent table; they are audited but not enforced. If ``version`` names a column,
    the row with the highest version is kept for each key, regardless of write order.
    ``game`` is a SQL expression that derives the game ID from the key, for rows tied to a game.
    """

    name: str
    ddl: str
    key: tuple[str, ...]
    required: tuple[str, ...] = ()
    foreign_keys: tuple[tuple[str, "TableSpec"], ...] = ()
    version: str | None = None
    game: str | None = None

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def never_null(self) -> tuple[str, ...]:
        return self.key + self.required


# Goal IDs are prefixed with the game ID.
_GAME_ID_FROM_GOAL_ID_EXPR = "try_cast(substring_index(goal_id, '_', 1) AS bigint)"

TEAMS = TableSpec(
    "teams",
    "team_abbrev string, team_name string, conference string, division string, logo_url string",
    key=("team_abbrev",),
    required=("team_name",),
)
PLAYERS = TableSpec(
    "players",
    "player_id bigint, position_code string, first_name string, last_name string, "
    "shoots_catches string, current_team_abbrev string, birthdate date, height_inches int, "
    "weight_lbs int, sweater_number int, birth_country string, headshot_url string",
    key=("player_id",),
    required=("first_name", "last_name"),
    foreign_keys=(("current_team_abbrev", TEAMS),),
)
GAMES = TableSpec(
    "games",
    "game_id bigint, game_date date, home_team_abbrev string, away_team_abbrev string, "
    "home_score int, away_score int, ot boolean, shootout boolean",
    key=("game_id",),
    required=("game_date", "home_team_abbrev", "away_team_abbrev"),
    foreign_keys=(("home_team_abbrev", TEAMS), ("away_team_abbrev", TEAMS)),
    game="game_id",
)
GOALS = TableSpec(
    "goals",
    "goal_id string, game_id bigint, player_id bigint, period int, time_in_period string, "
    "goal_type string, goalie_id bigint, video_link string",
    key=("goal_id",),
    required=("game_id", "player_id"),
    foreign_keys=(("game_id", GAMES), ("player_id", PLAYERS), ("goalie_id", PLAYERS)),
    game=_GAME_ID_FROM_GOAL_ID_EXPR,
)
ASSISTS = TableSpec(
    "assists",
    "player_id bigint, goal_id string, assist_type string",
    key=("player_id", "goal_id"),
    foreign_keys=(("player_id", PLAYERS), ("goal_id", GOALS)),
    game=_GAME_ID_FROM_GOAL_ID_EXPR,
)
SKATER_GAME_STATS = TableSpec(
    "skater_game_stats",
    "player_id bigint, game_id bigint, toi int, faceoff_wins int, faceoff_losses int, hits int, "
    "blocks int, penalty_minutes int, shots int, plus_minus int, team_abbrev string",
    key=("player_id", "game_id"),
    foreign_keys=(("player_id", PLAYERS), ("game_id", GAMES), ("team_abbrev", TEAMS)),
    game="game_id",
)
GOALIE_GAME_STATS = TableSpec(
    "goalie_game_stats",
    "player_id bigint, game_id bigint, started boolean, saves int, goals_allowed int, "
    "shots_against int, team_abbrev string",
    key=("player_id", "game_id"),
    foreign_keys=(("player_id", PLAYERS), ("game_id", GAMES), ("team_abbrev", TEAMS)),
    game="game_id",
)
LAST_UPDATE = TableSpec(
    "last_update", "update_type string, last_date date", key=("update_type",)
)

GAME_TABLES = (GAMES, GOALS, ASSISTS, SKATER_GAME_STATS, GOALIE_GAME_STATS)
CORE_TABLES = (TEAMS, PLAYERS, *GAME_TABLES, LAST_UPDATE)

# Lineage: the source documents each stored game was built from.
LOADED_GAMES = TableSpec(
    "loaded_games",
    "game_id bigint, box_seq bigint, play_seq bigint, story_seq bigint",
    key=("game_id",),
    required=("box_seq", "play_seq", "story_seq"),
)
# Box scores parsed from raw responses; game_id is the requested game.
PARSED_BOXSCORES = TableSpec(
    "parsed_boxscores", f"{BOXSCORE_FEED.schema}, game_id bigint", key=("ingest_seq",)
)

# Quarantine tables. These also have primary keys, so rerunning a job creates no duplicates.
REJECTED_DOCUMENTS = TableSpec(
    "rejected_documents",
    "feed string, ingest_seq bigint, entry int, reason string, content string",
    key=("feed", "ingest_seq", "entry"),
    required=("reason",),
)
REJECTED_GAMES = TableSpec(
    "rejected_games",
    f"{LOADED_GAMES.ddl}, status string, reason string",
    key=("game_id",),
    required=("status", "reason"),
)
REJECTED_RESPONSES = TableSpec(
    "rejected_responses",
    f"{RAW_BOXSCORE_FEED.schema}, status string",
    key=("ingest_seq",),
)

# Running totals, and each game's contribution to them.
PLAYER_TOTALS = TableSpec(
    "player_totals",
    "player_id bigint, games bigint, goals bigint, assists bigint",
    key=("player_id",),
)
_SHARES_DDL = "array<struct<player_id bigint, games int, goals int, assists int>>"
GAME_SHARES = TableSpec(
    "game_shares",
    f"source string, game_id bigint, ingest_seq bigint, shares {_SHARES_DDL}",
    key=("source", "game_id"),
    game="game_id",
)

# Tables maintained by the streaming jobs.
STREAM_ORIGIN = TableSpec("stream_origin", LAST_UPDATE.ddl, key=LAST_UPDATE.key)
UPCOMING_DAYS = TableSpec("upcoming_days", SCHEDULE_FEED.schema, key=("ingest_seq",))
APPLIED_PROFILES = TableSpec(
    "applied_profiles", "player_id bigint, applied_seq bigint", key=("player_id",)
)
LIVE_COUNTERS = TableSpec(
    "live_counters",
    "game_id bigint, play_seq bigint, players array<struct<player_id bigint, faceoff_wins int, "
    "faceoff_losses int, hits int, blocks int, penalty_minutes int>>",
    key=("game_id",),
    version="play_seq",
    game="game_id",
)
READY_GAMES = TableSpec(
    "ready_games", f"{LOADED_GAMES.ddl}, ready_at timestamp_ntz", key=("game_id",)
)
FETCH_LOG = TableSpec(
    "fetch_log",
    "fetch_date date, ingest_seq bigint, micro_batch bigint, game_id bigint, deliveries bigint",
    key=("fetch_date", "ingest_seq", "micro_batch"),
)
FETCH_VOLUME = TableSpec(
    "fetch_volume",
    "fetch_date date, deliveries bigint, documents bigint, games bigint, max_per_game bigint",
    key=("fetch_date",),
)

ALL_TABLES = (
    *CORE_TABLES,
    LOADED_GAMES,
    PARSED_BOXSCORES,
    REJECTED_DOCUMENTS,
    REJECTED_GAMES,
    REJECTED_RESPONSES,
    PLAYER_TOTALS,
    GAME_SHARES,
    STREAM_ORIGIN,
    UPCOMING_DAYS,
    APPLIED_PROFILES,
    LIVE_COUNTERS,
    READY_GAMES,
    FETCH_LOG,
    FETCH_VOLUME,
)
