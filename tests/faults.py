"""Fault injection helpers for failing a job at a specific write."""

from pyspark.sql import DataFrame

from rinkstats import Warehouse
from rinkstats.sources.table_schemas import TableSpec
from rinkstats.sources.warehouse import DataFile


class InjectedFailure(RuntimeError):
    """An error raised deliberately by a test."""


def inject_write_failure(warehouse: Warehouse, failing_table: TableSpec) -> Warehouse:
    """Return a warehouse on the same folder whose writes to ``failing_table`` always fail."""

    class FailingWarehouse(Warehouse):
        def write(
            self, spec: TableSpec, rows: DataFrame, merges: int = 0
        ) -> list[DataFile]:
            if spec == failing_table:
                raise InjectedFailure(f"cannot write {spec.name}")
            return super().write(spec, rows, merges)

    return FailingWarehouse(warehouse.spark, warehouse.folder)
