"""Synthetic test data with two teams and three games, small enough to verify results by hand."""

from datetime import date, datetime

SEASON = "20252026"
TODAY = date(2025, 10, 4)


def make_document(seq: int, **fields) -> dict:
    return {"ingest_seq": seq, "fetched_at": datetime(2025, 10, 3, 23), **fields}


def names(first_name: str | None, last_name: str | None) -> dict:
    return {"firstName": {"default": first_name}, "lastName": {"default": last_name}}


def team(seq: int, abbr: str, name: str | None) -> dict:
    league_fields = {"conference": {"name": "East"}, "division": {"name": "North"}}
    return make_document(seq, abbr=abbr, name=name, logo=f"{abbr}.svg", **league_fields)


def make_roster_entry(
    player_id: int | None, position: str, first_name: str, last_name: str, **fields
) -> dict:
    return {
        "id": player_id,
        "positionCode": position,
        **names(first_name, last_name),
        **fields,
    }


def skater(
    player_id: int | None, toi: str | None = None, shots: int | None = None
) -> dict:
    return {"playerId": player_id, "toi": toi, "sog": shots}


def goalie(player_id: int, saves: int, goals_against: int) -> dict:
    stats = {
        "saves": saves,
        "goalsAgainst": goals_against,
        "shotsAgainst": saves + goals_against,
    }
    return {"playerId": player_id, "starter": True, **stats}


def boxscore(
    seq: int, game: int, game_date: str, last_period_type: str | None, **lineups: dict
) -> dict:
    """Build a boxscore document from two ``lineups`` keyed by team abbreviation, home team first."""
    home, away = lineups
    return make_document(
        seq,
        id=game,
        gameDate=game_date,
        homeTeam={"abbrev": home},
        awayTeam={"abbrev": away},
        gameOutcome={"lastPeriodType": last_period_type},
        playerByGameStats={"homeTeam": lineups[home], "awayTeam": lineups[away]},
    )


def make_play(play_type: str, **details) -> dict:
    return {"typeDescKey": play_type, "details": details or None}


def make_goal(
    event_id: int | None,
    scorer_id: int,
    strength: str | None = None,
    *assister_ids: int | None,
) -> dict:
    assists = [{"playerId": player_id} for player_id in assister_ids]
    return {
        "eventId": event_id,
        "playerId": scorer_id,
        "strength": strength,
        "assists": assists or None,
    }


def story(seq: int, game: int, *periods: list[dict] | None) -> dict:
    scoring = [
        {"periodDescriptor": {"number": number}, "goals": goals}
        for number, goals in enumerate(periods, start=1)
    ]
    return make_document(
        seq, game_id=game, summary={"scoring": scoring} if periods else None
    )


TABLES = {
    "team_feed": [
        team(1, "AAA", "Alpha"),
        team(2, "BBB", "Beta"),
        team(3, "BBB", None),
    ],
    # Egan is on both rosters and never plays. One entry has a null id.
    "roster_feed": [
        make_document(
            1,
            team_abbrev="AAA",
            season=SEASON,
            forwards=[
                make_roster_entry(1, "C", "Al", "Ames"),
                make_roster_entry(5, "L", "Ed", "Egan"),
            ],
            defensemen=[
                make_roster_entry(
                    2, "D", "Bo", "Berg", weightInPounds=200, heightInInches=74
                )
            ],
            goalies=[
                make_roster_entry(3, "G", "Cy", "Cole"),
                make_roster_entry(None, "G", "No", "Body"),
            ],
        ),
        make_document(
            2,
            team_abbrev="BBB",
            season=SEASON,
            forwards=[
                make_roster_entry(
                    4, "C", "Di", "Dunn", weightInPounds=180, heightInInches=70
                ),
                make_roster_entry(5, "L", "Ed", "Egan"),
            ],
            goalies=[make_roster_entry(6, "G", "Flo", "Ford")],
        ),
    ],
    # Berg's profile updates weight and overwrites height with null. Gray is new and has no team.
    "profile_feed": [
        make_document(
            1,
            player_id=2,
            position="D",
            weightInPounds=205,
            currentTeamAbbrev="AAA",
            **names("Bo", "Berg"),
        ),
        make_document(2, player_id=7, position="R", **names("Gil", "Gray")),
    ],
    # Game 103 was played the day before TODAY.
    "boxscore_feed": [
        boxscore(
            1,
            101,
            "2025-10-01",
            "REG",
            AAA={
                "forwards": [skater(1, "18:42", 5)],
                "defense": [skater(2, "22:00", 1)],
                "goalies": [goalie(3, 20, 1)],
            },
            BBB={
                "forwards": [skater(4, "15:30", 3), skater(7)],
                "goalies": [goalie(6, 25, 3)],
            },
        ),
        boxscore(
            2,
            102,
            "2025-10-02",
            "SHO",
            BBB={"forwards": [skater(4, "960", 4)]},
            AAA={"forwards": [skater(1, "20:00", 2)], "goalies": [{"playerId": 3}]},
        ),
        boxscore(
            3,
            103,
            "2025-10-03",
            "OT",
            AAA={"forwards": [skater(1, "10:00", 1)]},
            BBB={},
        ),
    ],
    # Edge cases: an unknown hitter, a goalie's penalty, and penalties missing a player or duration.
    "play_feed": [
        make_document(
            1,
            game_id=101,
            plays=[
                make_play("faceoff", winningPlayerId=1, losingPlayerId=4),
                make_play("faceoff", winningPlayerId=1, losingPlayerId=4),
                make_play("faceoff", winningPlayerId=4, losingPlayerId=1),
                make_play("hit", hittingPlayerId=2),
                make_play("hit", hittingPlayerId=99),
                make_play("blocked-shot", blockingPlayerId=2),
                make_play("penalty", committedByPlayerId=4, duration=2),
                make_play("penalty", committedByPlayerId=4),
                make_play("penalty", committedByPlayerId=3, duration=2),
                make_play("penalty", duration=2),
                make_play("shot-on-goal", shootingPlayerId=1),
                make_play("stoppage"),
            ],
        ),
        make_document(
            2,
            game_id=102,
            plays=[
                make_play("hit", hittingPlayerId=1),
                make_play("penalty", committedByPlayerId=1, duration=5),
            ],
        ),
        make_document(3, game_id=103),
    ],
    # Event 10 occurs in two games. One goal has a third assist, by an unknown player.
    "story_feed": [
        story(
            1,
            101,
            [make_goal(10, 1, "PowerPlay", 2), make_goal(11, 4, "Short Handed", 7)],
            [make_goal(20, 1, "Even Strength", 2, 3), make_goal(21, 1)],
            None,
        ),
        story(
            2,
            102,
            [make_goal(10, 1, "PowerPlay", 2, 3, 8), make_goal(12, 4, "Even Strength")],
        ),
        story(3, 103),
    ],
    "schedule_feed": [
        make_document(
            day, league_id=1, sched_date=date(2025, 10, day), games=[{"id": 100 + day}]
        )
        for day in (1, 2, 3)
    ],
    "game_manifest": [
        {"game_id": game, "season": SEASON} for game in (101, 102, 101, 103)
    ],
}

# Expected player summary after the team, roster and backfill loads, which exclude game 103.
SUMMARY_AFTER_BACKFILL = [
    ("Al", "Ames", "Alpha", "C", None, None, 2, 4, 0, 2, 0, 0, 0, 5, 2, 1, 1, 7, 1, 0),
    ("Di", "Dunn", "Beta", "C", 180, 70, 2, 2, 0, 0, 1, 0, 0, 2, 1, 2, 0, 7, 0, 0),
    ("Bo", "Berg", "Alpha", "D", 205, None, 1, 0, 3, 0, 0, 2, 0, 0, 0, 0, 0, 1, 1, 1),
    (
        "Ed",
        "Egan",
        "Beta",
        "L",
        None,
        None,
        *[0] * 7,
        None,
        None,
        None,
        0,
        None,
        None,
        None,
    ),
    ("Gil", "Gray", None, "R", None, None, 1, 0, 1, 0, 0, 0, 1, 0, 0, 0, 0, 0, 0, 0),
]
