"""Strict JSON parsing that accepts only a single complete object matching the schema.

On its own, ``from_json`` ignores trailing content after the first value, coerces any JSON value
(including objects) into a string field, and reformats numbers read into string fields.
"""

import operator
import re
from collections.abc import Callable, Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    exists,
    from_json,
    get,
    lit,
    regexp_replace,
    schema_of_variant,
    size,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

_OPTIONS = {
    "columnNameOfCorruptRecord": "_broken",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
_JSON_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?"


def with_parsed_object(
    df: DataFrame, json_col: str, schema: StructType, output_col: str
) -> DataFrame:
    """Parse ``json_col`` with ``schema`` into ``output_col``, which is null for malformed input.

    Missing fields are null and fields outside the schema are ignored. String fields accept numbers
    and preserve their original formatting.
    """
    # Parse the input as the first element of a two-element array. The second is a sentinel holding
    # the input's own hash, which the input cannot forge, so it lands at index 1 only if there is no
    # trailing content. Its string field accepts any value, so documents may use the same field name.
    checksum = xxhash64(json_col).cast("string")
    quoted_json = _quote_numbers(json_col, schema)
    wrapped_json = concat(
        lit('{"pair":['), quoted_json, lit(',{"_seal":'), checksum, lit("}]}")
    )
    element_schema = StructType(list(schema)).add("_seal", "string")
    envelope_schema = (
        StructType().add("pair", ArrayType(element_schema)).add("_broken", "string")
    )
    parsed_df = df.select(
        "*", from_json(wrapped_json, envelope_schema, _OPTIONS).alias("_parsed")
    )

    payload = get("_parsed.pair", 0)
    is_well_formed = (
        col("_parsed._broken").isNull()
        & (size("_parsed.pair") == 2)
        & (get("_parsed.pair", 1)["_seal"] == checksum)
    )
    # Reparse only when a string value looks like another JSON type, to check whether it was quoted.
    needs_type_check = _any_string_field_matches(
        payload, schema, lambda value: value.rlike(r"^([\[{]|true\z|false\z)")
    )
    has_type_mismatch = exists(
        array(
            from_json(
                json_col,
                _replace_strings_with_variant(schema).add("_broken", "string"),
                _OPTIONS,
            )
        ),
        lambda reparsed: reparsed["_broken"].isNotNull()
        | _any_string_field_matches(reparsed, schema, _is_non_text),
    )
    document = when(
        is_well_formed,
        when(~needs_type_check | ~has_type_mismatch, payload.dropFields("_seal")),
    )
    return parsed_df.withColumn(output_col, document).drop("_parsed")


def _quote_numbers(json_col: str, schema: StructType) -> Column:
    """Quote numeric values of fields whose names are only declared as strings in ``schema``."""
    fields = list(_fields(schema))
    non_string_names = {
        field.name for field in fields if not isinstance(field.dataType, StringType)
    }
    name_pattern = "|".join(
        sorted(
            re.escape(name)
            for name in {field.name for field in fields} - non_string_names
        )
    )
    return regexp_replace(
        json_col,
        rf'("(?:{name_pattern})"\s*:\s*)({_JSON_NUMBER})(?=\s*[,}}])',
        '$1"$2"',
    )


def _fields(data_type: DataType) -> Iterator[StructField]:
    if isinstance(data_type, ArrayType):
        yield from _fields(data_type.elementType)
    elif isinstance(data_type, StructType):
        for field in data_type:
            yield field
            yield from _fields(field.dataType)


def _is_non_text(value: Column) -> Column:
    return schema_of_variant(value).rlike("^(OBJECT|ARRAY|BOOLEAN)")


def _replace_strings_with_variant(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(f.name, _replace_strings_with_variant(f.dataType))
                for f in data_type
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_replace_strings_with_variant(data_type.elementType))
    return VariantType() if isinstance(data_type, StringType) else data_type


def _any_string_field_matches(
    value: Column, data_type: DataType, predicate: Callable[[Column], Column]
) -> Column:
    """Check if any string field in ``value``, at any depth, satisfies ``predicate``. Never null."""
    if isinstance(data_type, StructType):
        fields_with_strings = [
            f
            for f in data_type
            if _replace_strings_with_variant(f.dataType) != f.dataType
        ]
        matches = [
            _any_string_field_matches(value[f.name], f.dataType, predicate)
            for f in fields_with_strings
        ]
        return reduce(operator.or_, matches, lit(False))
    if isinstance(data_type, ArrayType):
        matches = exists(
            value,
            lambda element: _any_string_field_matches(
                element, data_type.elementType, predicate
            ),
        )
    else:
        matches = predicate(value)
    return matches.eqNullSafe(True)
