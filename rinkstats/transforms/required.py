"""Required-field validation, and quarantine rows for documents that fail it.

A value is missing if it is null or nested under a null struct or array element. Empty or malformed
strings count as present, and a null array passes element checks because it has no elements.
"""

import operator
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat_ws,
    exists,
    expr,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from rinkstats.functions.lists import concat_arrays, null_count
from rinkstats.sources.feed_schemas import (
    GOALIE_LISTS,
    ROSTER_LISTS,
    SKATER_LISTS,
    STORY_ASSISTS,
    STORY_GOALS,
    Feed,
)

_NAME_FIELDS = ("firstName.default", "lastName.default")


@dataclass(frozen=True)
class RequiredFields:
    """Not-null constraints on a row's ``fields`` and on every element of the arrays in ``lists``."""

    fields: tuple[str, ...] = ()
    lists: Mapping[str, Column] = field(default_factory=dict)

    def present(self) -> Column:
        """Return a predicate that is true when all required values are present."""
        checks = [expr(f"{path} IS NOT NULL") for path in self.fields]
        checks += [null_count(array_col) == 0 for array_col in self.lists.values()]
        return reduce(operator.and_, checks)

    def missing_values(self) -> Column:
        """Return the number of missing values, counting each null array element separately."""
        counts = [expr(f"bigint({path} IS NULL)") for path in self.fields]
        counts += [
            null_count(array_col).cast("bigint") for array_col in self.lists.values()
        ]
        return reduce(operator.add, counts)

    def reason(self) -> Column:
        """Return a message listing the missing fields, or an empty string if there are none."""
        errors = [
            expr(f"if({path} IS NULL, 'missing {path}', NULL)") for path in self.fields
        ]
        errors += [
            when(exists(array_col, isnull), f"missing {name}")
            for name, array_col in self.lists.items()
        ]
        return concat_ws("; ", *errors)


def in_team() -> RequiredFields:
    return RequiredFields(("abbr", "name", "conference.name", "division.name", "logo"))


def get_roster_entry_requirements() -> RequiredFields:
    return RequiredFields(("id", "positionCode", *_NAME_FIELDS))


def get_roster_requirements() -> RequiredFields:
    paths = get_roster_entry_requirements().fields
    return RequiredFields(
        lists={path: concat_arrays(*ROSTER_LISTS, field=path) for path in paths}
    )


def in_profile() -> RequiredFields:
    return RequiredFields(_NAME_FIELDS)


def get_boxscore_requirements() -> RequiredFields:
    return RequiredFields(
        (
            "gameDate",
            "homeTeam.abbrev",
            "awayTeam.abbrev",
            "gameOutcome.lastPeriodType",
            "playerByGameStats.homeTeam",
            "playerByGameStats.awayTeam",
        ),
        {
            "lineup playerId": concat_arrays(
                *SKATER_LISTS, *GOALIE_LISTS, field="playerId"
            )
        },
    )


def get_story_requirements() -> RequiredFields:
    return RequiredFields(
        lists={
            "period number": concat_arrays(
                "summary.scoring", field="periodDescriptor.number"
            ),
            "goal eventId": concat_arrays(STORY_GOALS, field="eventId"),
            "goal playerId": concat_arrays(STORY_GOALS, field="playerId"),
            "assist playerId": concat_arrays(STORY_ASSISTS, field="playerId"),
        }
    )


def get_schedule_requirements() -> RequiredFields:
    return RequiredFields(("games",), {"game id": concat_arrays("games", field="id")})


def build_quarantine_columns(
    feed: Feed, requirements: RequiredFields, entry_index: Column | None = None
) -> list[Column]:
    """Build a row's quarantine columns: its source, rejection reason and full content as JSON.

    ``entry_index`` is the row's index in its document's arrays; omit it for a whole document.
    """
    return [
        lit(feed.name).alias("feed"),
        col("ingest_seq"),
        (lit(0) if entry_index is None else entry_index).alias("entry"),
        requirements.reason().alias("reason"),
        to_json(struct("*")).alias("content"),
    ]
