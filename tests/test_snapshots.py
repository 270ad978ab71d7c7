"""Tests for snapshot parsing. All response bodies, valid or not, are synthetic."""

from datetime import datetime

import pytest

from pricelake import schemas
from pricelake.monitoring import provider
from tests.made_up import make_df, collect_sorted

# Falls in the DST gap of the session time zone.
FETCHED_AT = datetime(2024, 3, 10, 2, 11)

VALID_BODY_QUOTES = {
    "{}": [],
    ' \n{"a": {}}\t': [("a", 0, 0, 0, 0)],
    '{"a": {"usd": "2.5", "last_updated_at": 17.9}}': [("a", 2.5, 0, 0, 17)],
    '{"a": {"usd": -1E-3, "last_updated_at": "-17.9"}}': [("a", -0.001, 0, 0, -17)],
    '{"a": {"usd_market_cap": 100000000000000000000000, "usd_24h_vol": 7}}': [
        ("a", 0, 1e23, 7, 0)
    ],
    '{"a": {"last_updated_at": 1e30}}': [("a", 0, 0, 0, None)],
    '{"a": {"usd": 1}, "a": {"usd": 2}}': [("a", 2, 0, 0, 0)],
    '{"a": {"usd": null, "usd": 3}}': [("a", 3, 0, 0, 0)],
    '{"a": {"usd": "n/a", "usd": 3}}': [("a", 3, 0, 0, 0)],
    '{"a": 5, "a": {"usd": "4"}}': [("a", 4, 0, 0, 0)],
    '{"a-b": null, "a\\u002db": {"\\u0075sd": "\\u0035"}}': [("a-b", 5, 0, 0, 0)],
    '{"a": {"usd": 1}, "A": {"USD": null}}': [("A", 0, 0, 0, 0), ("a", 1, 0, 0, 0)],
    '{"a": {"x": {"usd": null, "usd": 1}, "y": [null], "z": "\\""}}': [
        ("a", 0, 0, 0, 0)
    ],
    '{"a": {"usd": 1, "x": 1e999, "y": null}}': [("a", 1, 0, 0, 0)],
    '{"\\"\'\\\\": {"usd": "1"}, "": {}}': [("", 0, 0, 0, 0), ("\"'\\", 1, 0, 0, 0)],
}
INVALID_JSON = [
    *(
        None,
        "",
        " ",
        "null",
        "5",
        '"{}"',
        "[]",
        '[{"a": {}}]',
        "<html></html>",
        '{"a": {"usd": 1}',
    ),
    *(
        "{} x",
        "{}{}",
        "{},{}",
        '{},"b":{}',
        "{}}}",
        "{'a': {}}",
        "{a: {}}",
        '{"a": {},}',
    ),
    *(
        '{"a": {"usd": NaN}}',
        '{"a": {"usd": 01}}',
        '{"a": {"x": "\t"}}',
        '{"a": {}} // note',
    ),
]
INVALID_VALUES = [
    *(
        "null",
        "true",
        "[1]",
        "{}",
        "1e999",
        '""',
        '"n/a"',
        '"1,234.5"',
        '" 1"',
        '"1\\n"',
        '"+1"',
    ),
    *(
        '"01"',
        '".5"',
        '"1."',
        '"1d"',
        '"NaN"',
        '"Infinity"',
        '"1e999"',
        '1, "usd": null',
    ),
]
INVALID_QUOTES = [
    *(f'{{"b": {{"usd": 1}}, "a": {{"usd": {value}}}}}' for value in INVALID_VALUES),
    *(
        '{"a": null}',
        '{"a": 5}',
        '{"a": []}',
        '{"a": ""}',
        '{"a": "{}"}',
        '{"a": {}, "a": 1}',
    ),
]
BODIES = [*VALID_BODY_QUOTES, *INVALID_JSON, *INVALID_QUOTES]


def make_snapshot_responses(spark, *responses):
    rows = [
        (payload_id, FETCHED_AT, *response)
        for payload_id, response in enumerate(responses)
    ]
    return make_df(spark, schemas.SNAPSHOT_RESPONSES, rows + rows)


def test_field_drift_reports_quoted_values_as_strings(spark):
    body = """{"a": {"usd": "1", "n": 1e999, "s": "true", "b": false, "o": {"deep": 1, "deep": 2}},
               "b": {"usd": 2, "usd": "3", "l": [], "z": null}, "c": "{\\"usd\\": 1}", "d": 4}"""
    drift_df = provider.field_drift(
        make_snapshot_responses(spark, (200, body), (503, body))
    ).drop("fetch_date")
    assert collect_sorted(drift_df) == [
        ("b", "boolean", 1, 1, False),
        ("l", "array", 1, 1, False),
        ("n", "number", 1, 1, False),
        ("o", "object", 1, 1, False),
        ("s", "string", 1, 1, False),
        ("usd", "string", 2, 1, True),
        ("z", "null", 1, 1, False),
    ]
