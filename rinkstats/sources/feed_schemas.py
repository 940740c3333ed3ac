"""Schema definitions for the raw feeds.

A feed has one row per ingested document. ``ingest_seq`` gives the fetch order, and rows that share
it are duplicates of one document. The *current* document for a request key is the one with the
highest ``ingest_seq``. All fields outside the envelope are nullable, including nested fields.
"""

from dataclasses import dataclass


@dataclass(frozen=True)
class Feed:
    """A feed's name, request key columns and document body schema."""

    name: str
    request: tuple[tuple[str, str], ...]
    body: str
    # True if the key comes from the response rather than the request, and so may be missing.
    nullable_key: bool = False

    @property
    def request_key(self) -> list[str]:
        return [name for name, _ in self.request]

    @property
    def envelope(self) -> list[str]:
        """The non-nullable columns."""
        return [
            "ingest_seq",
            "fetched_at",
            *([] if self.nullable_key else self.request_key),
        ]

    @property
    def schema(self) -> str:
        request_fields = [f"{name} {data_type}" for name, data_type in self.request]
        return ", ".join(
            [
                "ingest_seq bigint",
                "fetched_at timestamp_ntz",
                *request_fields,
                self.body,
            ]
        )


_PERSON_FIELDS_DDL = (
    "firstName struct<default string>, lastName struct<default string>, shootsCatches string, "
    "birthDate string, heightInInches int, weightInPounds int, sweaterNumber int, "
    "birthCountry string, headshot string"
)
_ROSTER_LIST_DDL = (
    f"array<struct<id bigint, positionCode string, {_PERSON_FIELDS_DDL}>>"
)
_SKATERS_DDL = "array<struct<playerId bigint, toi string, sog int, plusMinus int>>"
_GOALIES_DDL = "array<struct<playerId bigint, starter boolean, saves int, goalsAgainst int, shotsAgainst int>>"
_TEAM_LINEUP_DDL = (
    f"struct<forwards {_SKATERS_DDL}, defense {_SKATERS_DDL}, goalies {_GOALIES_DDL}>"
)
_PLAY_DETAILS_DDL = (
    "struct<winningPlayerId bigint, losingPlayerId bigint, hittingPlayerId bigint, "
    "blockingPlayerId bigint, committedByPlayerId bigint, duration int, shootingPlayerId bigint>"
)
_PLAY_DDL = (
    "struct<eventId bigint, periodDescriptor struct<number int>, timeInPeriod string, "
    f"typeDescKey string, details {_PLAY_DETAILS_DDL}>"
)
_GOAL_DDL = (
    "struct<eventId bigint, playerId bigint, timeInPeriod string, strength string, "
    "highlightClipSharingUrl string, assists array<struct<playerId bigint>>>"
)
_PERIOD_DDL = f"struct<periodDescriptor struct<number int>, goals array<{_GOAL_DDL}>>"

TEAM_FEED = Feed(
    "team_feed",
    (("abbr", "string"),),
    "name string, conference struct<name string>, division struct<name string>, logo string",
    nullable_key=True,
)
ROSTER_FEED = Feed(
    "roster_feed",
    (("team_abbrev", "string"), ("season", "string")),
    f"forwards {_ROSTER_LIST_DDL}, defensemen {_ROSTER_LIST_DDL}, goalies {_ROSTER_LIST_DDL}",
)
PROFILE_FEED = Feed(
    "profile_feed",
    (("player_id", "bigint"),),
    f"position string, {_PERSON_FIELDS_DDL}, currentTeamAbbrev string",
)
BOXSCORE_FEED = Feed(
    "boxscore_feed",
    (("id", "bigint"),),
    "gameDate string, homeTeam struct<abbrev string>, awayTeam struct<abbrev string>, "
    "gameOutcome struct<lastPeriodType string>, "
    f"playerByGameStats struct<awayTeam {_TEAM_LINEUP_DDL}, homeTeam {_TEAM_LINEUP_DDL}>",
)
PLAY_FEED = Feed(
    "play_feed",
    (("game_id", "bigint"),),
    f"plays array<{_PLAY_DDL}>, rosterSpots array<struct<playerId bigint>>",
)
STORY_FEED = Feed(
    "story_feed",
    (("game_id", "bigint"),),
    f"summary struct<scoring array<{_PERIOD_DDL}>>",
)
SCHEDULE_FEED = Feed(
    "schedule_feed",
    (("league_id", "bigint"), ("sched_date", "date")),
    "games array<struct<id bigint>>",
)
RAW_BOXSCORE_FEED = Feed("boxscore_json", (("game_id", "bigint"),), "body string")

GAME_FEEDS = (BOXSCORE_FEED, PLAY_FEED, STORY_FEED)
DOCUMENT_FEEDS = (TEAM_FEED, ROSTER_FEED, PROFILE_FEED, *GAME_FEEDS, SCHEDULE_FEED)

# Paths to the documents' nested arrays. For duplicate players, the later array takes precedence.
ROSTER_LISTS = ("forwards", "defensemen", "goalies")
AWAY_SKATERS = (
    "playerByGameStats.awayTeam.forwards",
    "playerByGameStats.awayTeam.defense",
)
HOME_SKATERS = (
    "playerByGameStats.homeTeam.forwards",
    "playerByGameStats.homeTeam.defense",
)
AWAY_GOALIES = ("playerByGameStats.awayTeam.goalies",)
HOME_GOALIES = ("playerByGameStats.homeTeam.goalies",)
SKATER_LISTS = AWAY_SKATERS + HOME_SKATERS
GOALIE_LISTS = AWAY_GOALIES + HOME_GOALIES
STORY_GOALS = "flatten(array_compact(summary.scoring.goals))"
STORY_ASSISTS = f"flatten(array_compact({STORY_GOALS}.assists))"
