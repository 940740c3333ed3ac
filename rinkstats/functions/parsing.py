"""Strict parsers for feed string columns. Malformed input returns null instead of raising."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# The patterns end in \z because $ would also match before a trailing newline.
_ISO_DATE = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_MINUTES_AND_SECONDS = r"^[0-9]{1,4}:[0-5][0-9]\z"
_SECONDS = r"^[0-9]{1,6}\z"


def parse_iso_date(col_name: str) -> Column:
    """Parse a string column as a date, accepting only the ``YYYY-MM-DD`` format."""
    return expr(
        f"CASE WHEN {col_name} RLIKE r'{_ISO_DATE}' THEN try_cast({col_name} AS date) END"
    )


def parse_ice_time_seconds(col_name: str) -> Column:
    """Parse time on ice into seconds from ``MM:SS`` or plain seconds. Null input returns 0."""
    return expr(f"""
        CASE
            WHEN {col_name} IS NULL THEN 0
            WHEN {col_name} RLIKE r'{_MINUTES_AND_SECONDS}'
                THEN 60 * int(substring_index({col_name}, ':', 1)) + int(right({col_name}, 2))
            WHEN {col_name} RLIKE r'{_SECONDS}' THEN int({col_name})
        END""")
