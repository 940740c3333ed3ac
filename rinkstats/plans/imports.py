"""Import tables from an external system."""

from pyspark.sql import DataFrame

from rinkstats.quality.constraints import check_constraints
from rinkstats.sources.table_schemas import TableSpec
from rinkstats.sources.warehouse import Warehouse


class ConstraintError(ValueError):
    """Raised when incoming rows violate a table's constraints."""


def import_table(warehouse: Warehouse, spec: TableSpec, df: DataFrame) -> None:
    """Validate and upsert ``df``. Duplicate keys are an error, as there is no way to resolve them."""
    incomplete_row_count, duplicate_key_count = (
        check_constraints({spec: df})
        .selectExpr("coalesce(sum(incomplete_rows), 0)", "count_if(entries > 1)")
        .first()
    )
    if incomplete_row_count or duplicate_key_count:
        raise ConstraintError(
            f"{spec.name}: {incomplete_row_count} rows lack a required value and {duplicate_key_count} keys are repeated"
        )
    warehouse.create_tables([spec])
    warehouse.upsert(spec, df)
