"""Tests for JSON field parsing. The malformed payloads are synthetic."""

from decimal import Decimal

import pyarrow as pa
import pytest

from tallyhouse.functions import json_fields
from tallyhouse.functions.json_fields import (
    StructArrayField,
    PresenceField,
    MapField,
    amount,
    decode,
    epoch_seconds,
    integer,
    parse_json_members,
    may_contain_any,
    text,
)

INVALID_RECORDS = [
    None,
    "",
    " ",
    "null",
    "17",
    "[]",
    '[{"a":1}]',
    '""',
    '{"a":1',
    '{"a":{"b":1}',
    '{"a":1,}',
    "{'a':1}",
]
INVALID_RECORDS += [
    '{"a":1} x',
    '{"a":1}{"a":2}',
    '{"a":1},{"a":2}',
    '{"a":1}]}',
    '{"a":NaN}',
    '{"a":01}',
    '{"z":tru,"a":1}',
]

# Field type -> (field definition, {raw JSON value of "a": expected parsed value}).
CASES = {
    "text": (
        text("a"),
        {
            "7": "7",
            '"7"': "7",
            "12.50": "12.50",
            "1e3": "1e3",
            "12345678.9": "12345678.9",
            "0.00001": "0.00001",
            "true": "true",
            '"\\u0041\\n"': "A\n",
            '"{\\"b\\":1.50}"': '{"b":1.50}',
            '{"b":1}': None,
            "[1]": None,
            "null": None,
        },
    ),
    "nested text": (
        text("a.b"),
        {'{"b":1}': "1", '{"b":{}}': None, '"b"': None, '[{"b":1}]': None},
    ),
    "integer": (
        integer("a"),
        {
            "-4": -4,
            '"007"': 7,
            "2.0": None,
            '"+5"': None,
            '" 5"': None,
            '"5\\n"': None,
            str(2**63 - 1): 2**63 - 1,
            str(2**63): None,
        },
    ),
    "amount": (
        amount("a"),
        {
            "1.005": Decimal("1.01"),
            '"-1.005"': Decimal("-1.01"),
            "99999999999999.99": Decimal("99999999999999.99"),
            "1e3": None,
            '".5"': None,
        },
    ),
    "time": (
        epoch_seconds("a"),
        {"0": 0, "-1": None, '"4102444799"': 4102444799, "4102444800": None},
    ),
    "presence": (
        PresenceField("a"),
        {"{}": True, '""': False, '"{}"': False, "[{}]": False},
    ),
    "section": (
        MapField("a"),
        {
            '{"b":2.10,"c":[1],"d":null}': {"b": "2.10", "c": None, "d": None},
            "{}": {},
            "7": None,
        },
    ),
    "list": (
        StructArrayField("a", names=("b",)),
        {'[{"b":1},7,{"b":[]}]': [("1",), (None,), (None,)], '{"b":1}': None, "[]": []},
    ),
}


def _messages(spark, payloads):
    return spark.createDataFrame(pa.table({"payload": pa.array(payloads, pa.string())}))


@pytest.mark.parametrize("kind", CASES)
def test_decode_parses_each_field_type(spark, kind):
    field, expected = CASES[kind]
    messages_df = _messages(
        spark, [f' {{"z": [1.0], "a" : {value}, "after": 1}}\n' for value in expected]
    )
    decoded = decode(messages_df, {"a": field, "after": integer("after")}).collect()
    assert [(row.is_record, row.a, row.after) for row in decoded] == [
        (True, value, 1) for value in expected.values()
    ]


def test_decode_requires_single_well_formed_object(spark):
    decoded = decode(_messages(spark, INVALID_RECORDS), {"a": text("a")}).collect()
    assert [tuple(row) for row in decoded] == [
        (payload, False, None) for payload in INVALID_RECORDS
    ]


def test_payload_prefilter_handles_unicode_escapes(spark):
    payloads = [
        '{"table":"cart_info"}',
        '{"table":"c\\u0061rt_info"}',
        '{"table":"user_info"}',
    ]
    assert [
        row.payload
        for row in _messages(spark, payloads)
        .where(may_contain_any("cart_info"))
        .collect()
    ] == payloads[:2]


def _members(spark, container_type, payloads):
    return [
        row[0]
        for row in _messages(spark, payloads)
        .selectExpr(parse_json_members("payload", container_type))
        .collect()
    ]


def test_parse_json_members_preserves_number_formatting(spark):
    expected = {
        '{"a":{"b":1.50},"c":1e3}': {"a": '{"b":1.50}', "c": "1e3"},
        '{"a":1.5}': {"a": "1.5"},
        '{"a": [2.10], "b": "x", "c": null}': {"a": "[2.10]", "b": "x", "c": None},
        None: None,
    }
    assert _members(spark, "map", list(expected)) == list(expected.values())
    assert _members(spark, "array", ['[{"b":1.50},"x",null]', "[]"]) == [
        ['{"b":1.50}', "x", None],
        [],
    ]


def test_parse_json_members_skips_number_scan_when_json_round_trips(spark, monkeypatch):
    # These patterns corrupt any text they are applied to, which exposes an unnecessary scan.
    monkeypatch.setattr(json_fields, "_FRAGILE_NUMBER", ".")
    monkeypatch.setattr(json_fields, "_NEXT_FRACTION", "(.)(.)")
    assert _members(spark, "map", ['{"a":{"b":"v1.0"},"ts":7}']) == [
        {"a": '{"b":"v1.0"}', "ts": "7"}
    ]
    assert _members(spark, "array", ['[{"b":1.5},2]']) == [['{"b":1.5}', "2"]]
