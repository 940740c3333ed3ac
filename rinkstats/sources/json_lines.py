"""JSON Lines feeds: one document per line, always read with the declared schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from rinkstats.functions.strict_json import with_parsed_object
from rinkstats.sources.feed_schemas import Feed

_MAX_EXCERPT_CHARS = 500


def write_json_lines(
    documents: DataFrame,
    folder: str,
    compression: str = "gzip",
    lines_per_file: int = 10_000,
) -> None:
    """Append documents to ``folder`` as JSON Lines files with microsecond timestamps.

    JSON repeats the field names in every array element, so plain text (``compression="none"``) is
    about twenty times the size of Parquet. Gzip files are not splittable, so each file is capped
    at ``lines_per_file`` documents to keep reads parallel, regardless of the number of write tasks.
    """
    documents.write.options(
        timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        compression=compression,
        maxRecordsPerFile=lines_per_file,
    ).json(folder, mode="append")


def read_json_lines(spark: SparkSession, feed: Feed, folder: str) -> DataFrame:
    """Read a feed's documents from JSON Lines files; see :func:`parse_lines`."""
    return parse_lines(spark.read.text(folder), feed)


def parse_lines(text_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse one document per line from a batch or streaming text DataFrame.

    Undeclared fields and blank lines are ignored. Any other line that is not exactly one document
    raises an error with its file path and text, regardless of the selected columns. Spark's JSON
    reader would ignore content after a line's first document and validate only selected columns.
    """
    error_message_expr = f"concat('malformed line of {feed.name} in ', file, ': ', left(line, {_MAX_EXCERPT_CHARS}))"
    # Validate inside a generator so the optimizer cannot prune the check or repeat it per field.
    validated_expr = f"inline(if({_build_malformed_predicate(feed)}, raise_error({error_message_expr}), array(document)))"
    return _with_parsed_documents(text_df, feed).selectExpr(validated_expr)


def malformed_lines(spark: SparkSession, feed: Feed, folder: str) -> DataFrame:
    """Return the ``file`` path and ``line`` text of every line that would fail a read."""
    malformed_expr = f"inline(if({_build_malformed_predicate(feed)}, array(struct(file, line)), NULL))"
    return _with_parsed_documents(spark.read.text(folder), feed).selectExpr(
        malformed_expr
    )


def _with_parsed_documents(text_df: DataFrame, feed: Feed) -> DataFrame:
    lines = text_df.selectExpr("_metadata.file_path AS file", "value AS line")
    non_blank_lines = lines.filter(col("line").rlike(r"\S"))
    return with_parsed_object(
        non_blank_lines, "line", StructType.fromDDL(feed.schema), "document"
    )


def _build_malformed_predicate(feed: Feed) -> str:
    return " OR ".join(f"document.{name} IS NULL" for name in feed.envelope)
