"""Tests that each query with a reference SQL statement returns the same rows as that statement."""

import inspect

import pytest

from rinkstats.queries import (
    audits,
    extracts,
    loads,
    models,
    reports,
    sql,
    streams,
    summary_parts,
)
from tests.comparing import assert_matches_sql

QUERIES = {
    name: query
    for module in (audits, extracts, loads, models, reports, streams, summary_parts)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__
    and "data_dir" in inspect.signature(query).parameters
}
QUERIES_WITH_SQL = sorted(QUERIES.keys() & sql.names())


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_realistic_season(spark, season_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, season_dir), season_dir, sql.statement(name)
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_messy_feeds_with_many_partitions(
    spark, messy_dir, as_if_large, name
):
    assert_matches_sql(QUERIES[name](spark, messy_dir), messy_dir, sql.statement(name))


@pytest.mark.parametrize("name", ["refresh_games", "sync_players"])
def test_matches_sql_when_ids_exceed_broadcast_limit(
    spark, messy_dir, monkeypatch, name
):
    monkeypatch.setattr("rinkstats.operators.joins.MAX_BROADCAST_ROWS", 4)
    assert_matches_sql(QUERIES[name](spark, messy_dir), messy_dir, sql.statement(name))


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_handles_empty_feeds(spark, empty_dir, name):
    result_df = QUERIES[name](spark, empty_dir)
    if name in QUERIES_WITH_SQL:
        assert_matches_sql(result_df, empty_dir, sql.statement(name))
    else:
        assert result_df.collect() == []
