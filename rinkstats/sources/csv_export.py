"""CSV exports for tools that cannot read Parquet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rinkstats.sources import folders

# RFC 4180 quoting. Spark would otherwise escape with backslashes and trim surrounding whitespace.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Write a _SUCCESS marker on job commit, regardless of the cluster's default.
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def export_csv(df: DataFrame, folder: str) -> None:
    """Write ``df`` as CSV files to ``folder``, which must be new, empty or a previous export.

    Every file has a header. Sort order is preserved when the files are read in name order. Existing
    files are replaced only once the new ones are complete, so a failed write leaves them intact.
    """
    with folders.replacing(df.sparkSession, folder) as staging_dir:
        df.write.options(**_CSV_OPTIONS, **_SUCCESS_MARKER_OPTIONS).csv(staging_dir)


def read_csv_export(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read a CSV export. Empty fields are read as null."""
    read_options = {"multiLine": "true", "mode": "FAILFAST", "enforceSchema": "false"}
    return spark.read.schema(schema).options(**_CSV_OPTIONS, **read_options).csv(folder)
