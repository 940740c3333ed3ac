"""Generate a random season of feed data with frequent data quality issues.

All names and corrupted values are synthetic. The data is skewed: one player, one game and one team
each account for about a third of their feeds' rows.
"""

import copy
import json
import random
from datetime import date, datetime, time, timedelta

SEASON = "20252026"
TEAMS = ["HOT", "AAA", "BBB", "CCC", "DDD", "EEE", "hot", ""]
FIRST_PLAYER_ID = 5_100_001
FIRST_GAME_ID = 20_250_200_000_000
GAME_COUNT = 130

_NAMES = [
    "Al",
    "Ann",
    "Émile",
    " Lee ",
    'Jo "Ace"',
    "Roy, Jr.",
    "a\\b",
    "x\ny",
    "x\r\ny",
    "#1",
    "",
]
_BAD_DATES = [
    "2026-02-30",
    "2026-1-05",
    "2026-01-05\n",
    "2026-01-05T10:00",
    "0000-01-01",
    "TBD",
]
_EDGE_CASE_TOI = [
    "",
    " 14:02",
    "12:75",
    "1:02:03",
    "-45",
    "17.5",
    "1234567",
    "10:00\n",
    "١٢",
    "007",
    "0",
]
_STRENGTHS = [
    "Even Strength",
    "PowerPlay",
    "POWERPLAY",
    "Short Handed",
    " PowerPlay",
    "ÉGALITÉ",
]
_PLAY_TYPES = ["faceoff"] * 2 + [
    "hit",
    "blocked-shot",
    "penalty",
    "Hit",
    "hit ",
    "shot-on-goal",
]
_LAST_PERIOD_TYPES = ["REG", "REG", "OT", "SHO"] * 3 + ["reg", None]
_PLAY_ROLES = ["winning", "losing", "hitting", "blocking", "committedBy", "shooting"]


def generate_messy_league(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every table in a data folder, keyed by table name."""
    return _LeagueGenerator(seed).tables()


class _LeagueGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.squads = {
            team: [
                FIRST_PLAYER_ID + 2**33 * (team_idx % 2) + 8 * team_idx + n
                for n in range(8)
            ]
            for team_idx, team in enumerate(TEAMS)
        }
        self.players = [
            player_id for roster in self.squads.values() for player_id in roster
        ]
        self.games = [
            (
                FIRST_GAME_ID + n,
                self.day(),
                self.mostly(TEAMS),
                self.random.choice(TEAMS),
            )
            for n in range(GAME_COUNT)
        ]

    def tables(self) -> dict[str, list[dict]]:
        boxscores = self.feed(self.game_documents("id", self.boxscore), 0.004)
        manifest_game_ids = [
            *(game_id for game_id, *_ in self.games),
            FIRST_GAME_ID - 1,
        ]
        return {
            "team_feed": self.feed([({}, self.team()) for _ in range(16)], 0.05),
            "roster_feed": self.feed([self.roster() for _ in range(50)], 0.03),
            "profile_feed": self.feed([self.profile() for _ in range(260)], 0.04),
            "boxscore_feed": boxscores,
            "play_feed": self.feed(
                self.game_documents("game_id", self.play_list), 0.04
            ),
            "story_feed": self.feed(self.game_documents("game_id", self.story), 0.006),
            "schedule_feed": self.feed([self.schedule() for _ in range(150)], 0.05),
            "boxscore_json": [self.response(row) for row in boxscores],
            "game_manifest": [
                {"game_id": game_id, "season": self.season()}
                for game_id in self.random.choices(manifest_game_ids, k=2 * GAME_COUNT)
            ],
            "stored_teams": [
                {"team_abbrev": team, "team_name": f"Old {team}", "logo_url": "old.svg"}
                for team in ["AAA", "EEE", "GONE"]
            ],
            "stored_players": [
                {
                    "player_id": p,
                    "position_code": "C",
                    "first_name": "Old",
                    "last_name": "Timer",
                }
                for p in [*self.players[::3], 7]
            ],
            "last_update": [
                {"update_type": "game_update", "last_date": date(2026, 1, 14)},
                {"update_type": "team_update", "last_date": date(2024, 9, 16)},
            ],
        }

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def mostly(self, values: list):
        """Sample with skew: return the first value with probability 1/3, otherwise a random one."""
        return values[0] if self.chance(1 / 3) else self.random.choice(values)

    def day(self) -> date:
        """Return a random date near one of the jobs' cutoff dates."""
        cutoffs = [
            date(2026, 1, 8),
            date(2026, 1, 14),
            date(2026, 1, 31),
            date(2026, 2, 14),
        ]
        cutoff = self.random.choice([*cutoffs, date(2026, 2, 28), date(2026, 3, 31)])
        return cutoff + timedelta(days=self.random.randint(-3, 2))

    def season(self) -> str:
        return SEASON if self.chance(0.85) else "20242025"

    def player_of(self, *teams: str) -> int:
        if self.chance(0.004):
            return self.random.choice([0, -5, *self.players[:24]])
        return self.mostly(self.squads[self.random.choice(teams)])

    def several(self, max_count: int, factory) -> list:
        return [factory() for _ in range(self.random.randint(0, max_count))]

    def damage(self, value, null_rate: float):
        """Recursively replace values with null, each with probability ``null_rate``."""
        if self.chance(null_rate):
            return None
        if isinstance(value, dict):
            return {
                name: self.damage(child, null_rate) for name, child in value.items()
            }
        return (
            [self.damage(child, null_rate) for child in value]
            if isinstance(value, list)
            else value
        )

    def feed(self, documents: list[tuple[dict, dict]], null_rate: float) -> list[dict]:
        """Convert ``(request, body)`` pairs to shuffled rows with injected nulls and duplicates."""
        rows = []
        for index, (request, body) in enumerate(documents):
            body = {name: self.damage(value, null_rate) for name, value in body.items()}
            row = {"ingest_seq": 2**31 * index, "fetched_at": self.moment(self.day())}
            rows += [copy.deepcopy(row | request | body)] * (
                2 if self.chance(0.15) else 1
            )
        self.random.shuffle(rows)
        return rows

    def moment(self, day: date) -> datetime:
        return datetime.combine(day, self.random.choice([time.min, time(12), time.max]))

    def game_documents(self, key_col: str, make_body) -> list[tuple[dict, dict]]:
        fetched_games = [game for game in self.games if self.chance(0.93)]
        fetched_games += [self.games[0]] * 90 + self.random.choices(self.games, k=60)
        self.random.shuffle(fetched_games)
        return [
            (
                {
                    key_col: game_id,
                    "fetched_at": self.moment(
                        day + timedelta(self.random.randint(-1, 3))
                    ),
                },
                make_body(day, home, away),
            )
            for game_id, day, home, away in fetched_games
        ]

    def team(self) -> dict:
        return {
            "abbr": self.random.choice(TEAMS),
            "name": self.random.choice(_NAMES),
            "conference": {"name": self.random.choice(["East", "West"])},
            "division": {"name": self.random.choice(["North", "South"])},
            "logo": "new.svg",
        }

    def person(self) -> dict:
        return {
            "firstName": {"default": self.random.choice(_NAMES)},
            "lastName": {"default": self.random.choice(_NAMES)},
            "shootsCatches": self.random.choice("LR"),
            "birthDate": self.random.choice(["2000-02-29", "1999-12-31", *_BAD_DATES]),
            "heightInInches": self.random.randint(66, 80),
            "weightInPounds": self.random.randint(160, 240),
            "sweaterNumber": 9 if self.chance(0.9) else 19,
            "birthCountry": "SWE",
            "headshot": "face.png",
        }

    def roster(self) -> tuple[dict, dict]:
        team = self.mostly(TEAMS)

        def make_entry() -> dict:
            position = self.random.choice("CDG")
            player_id = self.player_of(team, team, "AAA")
            return {"id": player_id, "positionCode": position} | self.person()

        body = {
            group: self.several(3, make_entry)
            for group in ("forwards", "defensemen", "goalies")
        }
        return {"team_abbrev": team, "season": self.season()}, body

    def profile(self) -> tuple[dict, dict]:
        player_id = self.mostly(self.players)
        position = (
            self.random.choice(["g", "F", ""])
            if self.chance(0.1)
            else "CLRDDG"[player_id % 6]
        )
        team = self.random.choice([*TEAMS, "TBD"]) if self.chance(0.4) else "HOT"
        body = {"position": position, "currentTeamAbbrev": team} | self.person()
        return {"player_id": player_id}, body

    def boxscore(self, day: date, home: str, away: str) -> dict:
        def make_lineup(team: str) -> dict:
            def make_defenseman() -> dict:
                return self.skater(team if self.chance(0.99) else home)

            return {
                "forwards": self.several(6, lambda: self.skater(team)),
                "defense": self.several(5, make_defenseman),
                "goalies": self.several(2, lambda: self.goalie(team)),
            }

        return {
            "gameDate": (
                self.random.choice(_BAD_DATES) if self.chance(0.06) else day.isoformat()
            ),
            "homeTeam": {"abbrev": home},
            "awayTeam": {"abbrev": None if self.chance(0.03) else away},
            "gameOutcome": {"lastPeriodType": self.random.choice(_LAST_PERIOD_TYPES)},
            "playerByGameStats": {
                "awayTeam": make_lineup(away),
                "homeTeam": make_lineup(home),
            },
        }

    def skater(self, team: str) -> dict:
        toi = f"{self.random.randint(0, 25)}:{self.random.randint(0, 59):02}"
        return {
            "playerId": self.player_of(team),
            "toi": (
                self.random.choice([*_EDGE_CASE_TOI, None]) if self.chance(0.2) else toi
            ),
            "sog": self.random.choice([0, 1, 2, None]),
            "plusMinus": self.random.choice([-2, 0, 1, None]),
        }

    def goalie(self, team: str) -> dict:
        stat_fields = ("saves", "goalsAgainst", "shotsAgainst")
        return {
            "playerId": self.player_of(team),
            "starter": self.random.choice([True, False, None]),
            **{name: self.random.choice([0, 1, 2, None]) for name in stat_fields},
        }

    def play_list(self, _: date, home: str, away: str) -> dict:
        def make_play() -> dict:
            details = {
                f"{role}PlayerId": self.player_of(home, away) for role in _PLAY_ROLES
            }
            return {
                "eventId": self.random.randint(1, 50),
                "periodDescriptor": {"number": self.random.randint(1, 4)},
                "timeInPeriod": "10:00",
                "typeDescKey": self.random.choice(_PLAY_TYPES),
                "details": details | {"duration": self.random.choice([0, 2, 5, None])},
            }

        return {"plays": self.several(25, make_play)}

    def story(self, _: date, home: str, away: str) -> dict:
        def make_goal() -> dict:
            team = self.random.choice([home, away])
            return {
                "eventId": self.random.randint(5, 19),
                "playerId": self.player_of(team),
                "timeInPeriod": self.random.choice(["04:10", "4:10", "19:59", None]),
                "strength": self.random.choice([*_STRENGTHS, None]),
                "highlightClipSharingUrl": self.random.choice(["clip.mp4", None]),
                "assists": self.several(3, lambda: {"playerId": self.player_of(team)}),
            }

        periods = [
            {
                "periodDescriptor": {"number": number},
                "goals": self.several(4, make_goal),
            }
            for number in self.random.sample(range(1, 6), self.random.randint(0, 5))
        ]
        return {"summary": {"scoring": periods}}

    def schedule(self) -> tuple[dict, dict]:
        day = self.day()
        ids = [
            game_id
            for game_id, game_date, *_ in self.games
            if self.chance(0.7 if game_date == day else 0.005)
        ]
        unfetched_ids = self.several(1, lambda: FIRST_GAME_ID - 2)
        games = [{"id": game_id} for game_id in [*ids, *ids[:1], *unfetched_ids]]
        return {"league_id": self.random.randint(1, 2), "sched_date": day}, {
            "games": games
        }

    def response(self, boxscore: dict) -> dict:
        envelope = {name: boxscore[name] for name in ("ingest_seq", "fetched_at")}
        body = json.dumps(
            {name: value for name, value in boxscore.items() if name not in envelope}
        )
        is_truncated = boxscore["ingest_seq"] % 7 == 0
        return envelope | {
            "game_id": boxscore["id"],
            "body": body[:-1] if is_truncated else body,
        }
