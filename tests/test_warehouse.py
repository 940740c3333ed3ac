"""Tests for keyed warehouse tables: upserts, deletes, commits and write amplification."""

import shutil
from dataclasses import replace
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rinkstats import Warehouse
from rinkstats.plans.imports import ConstraintError, import_table
from rinkstats.session import run_concurrently
from rinkstats.sources import folders
from rinkstats.sources.table_schemas import TableSpec
from rinkstats.sources.warehouse import COMPACTION_FAN_IN, SchemaMismatchError
from tests.comparing import assert_rows_equal, plan
from tests.landing import create_df

PUCKS = TableSpec(
    "pucks", "id int, maker string, grams int", key=("id",), required=("maker",)
)
SPARES = replace(PUCKS, name="spares")


def create_pucks_df(warehouse, *rows):
    return create_df(warehouse.spark, rows, PUCKS.ddl).coalesce(1)


def upsert(warehouse, *rows, spec=PUCKS):
    warehouse.upsert(spec, create_pucks_df(warehouse, *rows))


def get_file_path(df) -> str:
    return df.select("_metadata.file_path").first()[0]


def test_unwritten_table_is_empty_with_declared_schema(warehouse):
    assert warehouse.read(PUCKS).dtypes == [
        ("id", "int"),
        ("maker", "string"),
        ("grams", "int"),
    ]
    assert warehouse.read(PUCKS).collect() == []


def test_upsert_overwrites_existing_values_even_with_nulls(warehouse):
    upsert(warehouse, (1, "a", 160), (2, "a", 160), (3, "a", 160))
    snapshot_df = warehouse.read(PUCKS)
    upsert(warehouse, (2, "b", 170), (4, "b", 170))
    upsert(warehouse, (2, "c", None))
    upsert(warehouse)
    current_df = warehouse.read(PUCKS)
    assert_rows_equal(
        current_df, [(1, "a", 160), (2, "c", None), (3, "a", 160), (4, "b", 170)]
    )
    assert "Exchange" not in plan(current_df)
    assert_rows_equal(snapshot_df, [(1, "a", 160), (2, "a", 160), (3, "a", 160)])


@pytest.mark.parametrize("limit", [1, 2])
@pytest.mark.parametrize("spec", [PUCKS, replace(PUCKS, game="bigint(id DIV 2)")])
def test_upsert_rewrites_only_files_with_changed_keys(
    warehouse, monkeypatch, spec, limit
):
    monkeypatch.setattr("rinkstats.operators.joins.MAX_BROADCAST_ROWS", limit)
    upsert(warehouse, (1, "a", 160), (3, "a", 160), spec=spec)
    upsert(warehouse, (2, "a", 160), (5, "a", 160), spec=spec)
    unchanged_path = get_file_path(warehouse.read(spec).filter("id = 3"))
    original_contents = {
        path: path.read_bytes() for path in Path(warehouse.folder).rglob("*.parquet")
    }
    upsert(warehouse, (2, "b", 170), (4, "b", 170), spec=spec)
    assert_rows_equal(warehouse.read(spec).drop("grams"), enumerate("ababa", start=1))
    assert get_file_path(warehouse.read(spec).filter("id = 3")) == unchanged_path
    assert all(
        path.read_bytes() == content for path, content in original_contents.items()
    )


def test_upserting_new_keys_has_bounded_write_amplification(warehouse):
    rows = [(number, "own", number) for number in range(100)]
    for row in rows:
        upsert(warehouse, row)
    files = Path(warehouse.folder).rglob("*.parquet")
    assert sum(pq.read_metadata(file).num_rows for file in files) <= 2 * len(rows)
    assert len(warehouse.read(PUCKS).inputFiles()) <= COMPACTION_FAN_IN
    assert_rows_equal(warehouse.read(PUCKS), rows)


def test_partial_update_preserves_other_columns(spark, warehouse):
    upsert(warehouse, (1, "a", 160), (2, "b", 160))
    warehouse.update({PUCKS: create_df(spark, [(2, None)], "id int, grams int")})
    assert_rows_equal(warehouse.read(PUCKS), [(1, "a", 160), (2, "b", None)])


def test_single_commit_applies_deletes_and_upserts(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "rink ä 1"))
    upsert(warehouse, (1, "a", 160), (2, "a", 160), (3, "a", 160))
    deletes_df = create_df(spark, [(1,), (1,), (9,), (None,)], "id int")
    warehouse.commit(
        {PUCKS: create_pucks_df(warehouse, (2, "b", 170))},
        {PUCKS: deletes_df, SPARES: deletes_df},
    )
    assert_rows_equal(warehouse.read(PUCKS), [(2, "b", 170), (3, "a", 160)])


def test_failed_commit_leaves_all_tables_unchanged(warehouse):
    upsert(warehouse, (1, "a", 160))
    invalid_df = create_pucks_df(
        warehouse, *[(n, "b", 170) for n in range(50)], (50, None, 170)
    )
    with pytest.raises(Exception, match="pucks.maker is null"):
        warehouse.commit(
            {SPARES: create_pucks_df(warehouse, (1, "b", 170)), PUCKS: invalid_df}
        )
    assert_rows_equal(warehouse.read(PUCKS), [(1, "a", 160)])
    assert warehouse.read(SPARES).collect() == []
    upsert(warehouse, (2, "c", 150), spec=SPARES)
    assert_rows_equal(warehouse.read(SPARES), [(2, "c", 150)])


def test_concurrent_upserts_do_not_lose_rows(spark, warehouse):
    writer_rows = [(n, "own", n) for n in range(1, 9)]
    writers = [
        partial(upsert, Warehouse(spark, warehouse.folder), (0, "all", 0), r)
        for r in writer_rows
    ]
    run_concurrently(spark, *writers)
    assert_rows_equal(warehouse.read(PUCKS), [(0, "all", 0), *writer_rows])


def test_upserts_with_conflicting_commit_numbers_are_both_applied(
    spark, warehouse, monkeypatch
):
    original_attempt_name = folders.attempt_name

    def inject_commit_conflict(prefix):
        if "_commits" in prefix:
            monkeypatch.undo()
            upsert(Warehouse(spark, warehouse.folder), (2, "fast", 0), (3, "fast", 0))
        return original_attempt_name(prefix)

    upsert(warehouse, (1, "first", 0))
    monkeypatch.setattr(folders, "attempt_name", inject_commit_conflict)
    upsert(warehouse, (2, "slow", 0))
    assert_rows_equal(
        warehouse.read(PUCKS), [(1, "first", 0), (2, "slow", 0), (3, "fast", 0)]
    )


def test_expiring_superseded_paths_preserves_current_rows(spark, warehouse, tmp_path):
    upsert(warehouse, (1, "a", 160), (2, "a", 160))
    upsert(warehouse, (2, "b", 170))
    expired_names = [Path(path).name for path in warehouse.superseded()]
    assert len(expired_names) == 2
    shutil.copytree(
        warehouse.folder,
        tmp_path / "kept",
        ignore=shutil.ignore_patterns(*expired_names),
    )
    vacuumed_warehouse = Warehouse(spark, str(tmp_path / "kept"))
    upsert(vacuumed_warehouse, (3, "c", 150))
    assert_rows_equal(
        vacuumed_warehouse.read(PUCKS), [(1, "a", 160), (2, "b", 170), (3, "c", 150)]
    )


def test_version_column_takes_precedence_over_write_order(warehouse):
    versioned_spec = replace(PUCKS, version="grams")
    upsert(warehouse, (1, "a", 170), (2, "a", 150), (3, "a", 150), spec=versioned_spec)
    upsert(warehouse, (1, "b", 160), (2, "b", 160), (3, "b", 150), spec=versioned_spec)
    upsert(warehouse, (2, "c", 155), spec=versioned_spec)
    assert_rows_equal(
        warehouse.read(versioned_spec), [(1, "a", 170), (2, "b", 160), (3, "b", 150)]
    )


def test_create_tables_rejects_schema_mismatch(warehouse):
    warehouse.create_tables([PUCKS])
    warehouse.create_tables([PUCKS])
    with pytest.raises(SchemaMismatchError):
        warehouse.create_tables(
            [replace(PUCKS, ddl="id bigint, maker string, grams int")]
        )


def test_import_rejects_duplicate_keys_and_missing_required_values(spark, warehouse):
    invalid_df = create_df(
        spark, [(1, "a", 160), (1, "b", 160), (2, None, 160)], PUCKS.ddl
    )
    with pytest.raises(
        ConstraintError, match="1 rows lack a required value and 1 keys"
    ):
        import_table(warehouse, PUCKS, invalid_df)
    assert warehouse.read(PUCKS).collect() == []
