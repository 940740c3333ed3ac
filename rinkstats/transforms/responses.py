"""Parse raw box score responses into typed documents."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from rinkstats.functions.strict_json import with_parsed_object
from rinkstats.sources.feed_schemas import BOXSCORE_FEED
from rinkstats.transforms import required


def parse_boxscores(responses: DataFrame) -> DataFrame:
    """Deduplicate responses and parse each into box score fields and a ``status``.

    The status is ``malformed`` if the body is not a single JSON object matching the schema,
    ``incomplete`` if a header field or either team's lineup is missing, and ``ok`` otherwise.
    """
    schema = StructType.fromDDL(f"id bigint, {BOXSCORE_FEED.body}")
    requirements = required.RequiredFields(
        ("id", *required.get_boxscore_requirements().fields)
    )
    status = (
        when(col("document").isNull(), "malformed")
        .when(requirements.present(), "ok")
        .otherwise("incomplete")
    )
    deduplicated_df = responses.dropDuplicates(["ingest_seq"])
    parsed_df = with_parsed_object(deduplicated_df, "body", schema, "document")
    return (
        parsed_df.select("*", "document.*")
        .withColumn("status", status)
        .drop("document")
    )
