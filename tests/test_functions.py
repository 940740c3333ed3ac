"""Tests for strict parsing and array functions. All malformed values are synthetic."""

from datetime import date

from pyspark.sql.types import StructType

from rinkstats.functions.lists import concat_arrays, entry_count, deduplicate_by_key
from rinkstats.functions.parsing import parse_ice_time_seconds, parse_iso_date
from rinkstats.functions.strict_json import with_parsed_object
from tests.landing import create_df


def texts(spark, values):
    return create_df(spark, [(value,) for value in values], "text string")


def test_parse_iso_date_accepts_only_valid_dates_in_exact_format(spark):
    rejected = [
        "2025-02-29",
        "2025-1-05",
        "2025",
        "2025-01-05 ",
        "2025-01-05\n",
        "0000-01-01",
        "",
    ]
    expected = {"2024-02-29": date(2024, 2, 29), **dict.fromkeys([*rejected, None])}
    assert (
        dict(texts(spark, expected).select("text", parse_iso_date("text")).collect())
        == expected
    )


def test_parse_ice_time_accepts_mm_ss_or_seconds(spark):
    accepted = {
        "18:42": 1122,
        "0:00": 0,
        "9999:59": 599999,
        "960": 960,
        "000007": 7,
        None: 0,
    }
    rejected = [
        "",
        " 1:00",
        "1:00\n",
        "1:60",
        "1:5",
        "10000:00",
        "1234567",
        "-45",
        "1.5",
        "١٢",
    ]
    expected = accepted | dict.fromkeys(rejected)
    parsed_df = texts(spark, expected).select("text", parse_ice_time_seconds("text"))
    assert dict(parsed_df.collect()) == expected


def test_null_arrays_are_treated_as_empty(spark):
    schema = "a array<struct<id int>>, b array<struct<id int>>"
    arrays_df = create_df(spark, [(None, [{"id": 1}, None])], schema)
    ids, count = arrays_df.select(
        concat_arrays("a", "b", field="id"), entry_count("a", "b")
    ).first()
    assert (ids, count) == ([1, None], 2)


def test_deduplicate_by_key_keeps_last_entry(spark):
    items = [{"key": key, "value": value} for value, key in enumerate([7, 8, 7, 9, 7])]
    df = create_df(
        spark, [(items,), ([],), (None,)], "items array<struct<key int, value int>>"
    )
    deduplicated_rows = df.select(deduplicate_by_key("items", "key")["value"]).collect()
    assert [values for (values,) in deduplicated_rows] == [[1, 3, 4], [], None]


def test_json_must_be_single_complete_object_matching_schema(spark):
    schema = StructType.fromDDL(
        "id bigint, day string, lines array<struct<toi string, sog int>>"
    )
    accepted = {
        "{}": (None, None, None),
        ' {"id": 9007199254740993, "extra": {"a": [1]}}\n': (
            9007199254740993,
            None,
            None,
        ),
        '{"day": 20251001}': (None, "20251001", None),
        '{"lines": [{"toi": 960}, null]}': (None, None, [("960", None), None]),
        '{"day": "true", "lines": [{"toi": "{x}", "sog": null}]}': (
            None,
            "true",
            [("{x}", None)],
        ),
        '{"day": "[", "lines": [{"toi": 17.50}]}': (None, "[", [("17.50", None)]),
        '{"day" : 2025.10 , "lines": [{"toi": -1E3}]}': (
            None,
            "2025.10",
            [("-1E3", None)],
        ),
        r'{"day": "\"day\": 1.50,", "_seal": "x", "_broken": 1}': (
            None,
            '"day": 1.50,',
            None,
        ),
    }
    malformed = [
        *[
            None,
            "",
            " ",
            "null",
            "5",
            '"text"',
            '""',
            "[]",
            '[{"id": 1}]',
            "<html>Busy</html>",
        ],
        *[
            '{"id": 1',
            '{"id": 1}}',
            '{"id": 1} x',
            '{"id": 1}{"id": 2}',
            '{"id": 1},{"id": 2}',
        ],
        *['{"id": 1}]}', '{"id": 1},{}]}', "{'id': 1}", '{"id": 1,}', '{"extra": NaN}'],
        *['{"id": "1"}', '{"id": ""}', '{"id": 1.5}', '{"id": true}', '{"lines": {}}'],
        *[
            '{"lines": [{"sog": "two"}]}',
            '{"lines": [{"sog": 3000000000}]}',
            '{"lines": [5]}',
        ],
        *[
            '{"day": {}}',
            '{"day": [1]}',
            '{"day": false}',
            '{"lines": [{"toi": {"m": 1}}]}',
        ],
        *['{"day": {"a": 1, "a": 2}}', '{"day": 01.5}', '{"day": 1.}'],
    ]
    expected = accepted | dict.fromkeys(malformed)
    parsed_df = with_parsed_object(texts(spark, expected), "text", schema, "parsed")
    assert dict(parsed_df.collect()) == expected
