"""Column expressions shared by the document operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, sha2, struct, unhex


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes, treating null as empty."""
    return coalesce("text", lit("")).cast("binary")


def text_digest() -> Column:
    """Return the SHA-256 ``digest`` of ``text``, used as a key to group or join identical texts."""
    return unhex(sha2(text_bytes(), 256)).alias("digest")


def pack_doc_columns(docs: DataFrame) -> Column:
    """Pack all columns except ``text`` into a ``doc`` struct to avoid column name collisions."""
    escaped_names = [name.replace("`", "``") for name in docs.columns if name != "text"]
    return struct(*[f"`{name}`" for name in escaped_names]).alias("doc")


def unpack_doc_columns(docs: DataFrame, **overrides: Column) -> list[Column]:
    """Restore the columns of ``docs`` from ``text`` and the :func:`pack_doc_columns` struct.

    Expressions in ``overrides`` replace the columns of the same name.
    """
    top_level_columns = {"text": col("text"), **overrides}
    return [
        top_level_columns.get(name, col("doc")[name]).alias(name)
        for name in docs.columns
    ]
