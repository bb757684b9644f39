"""Tests for payload decoding. All malformed payloads are synthetic."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st

from moneytrail.operators.decode import decode
from moneytrail.operators.outcomes import filter_valid
from moneytrail.schemas import DELIVERY_SCHEMA, DOUBLE, INT, STRING, TRANSFER
from tests.builders import make_delivery, make_df

VALID_PAYLOAD_CASES = [
    (b"{}", "id", 0),
    (b"{}", "type", None),
    (b'{"amount":null}', "amount", 0.0),
    (b'{"amount":""}', "amount", 0.0),
    (b'{"amount":"7.25"}', "amount", 7.25),
    (b'{"amount":1.25E2}', "amount", 125.0),
    (b'{"amount":"-Infinity"}', "amount", -math.inf),
    (b'{"amount":1e400}', "amount", math.inf),
    (b'{"id":"7"}', "id", 7),
    (b'{"step":-7.9}', "step", -7),
    (b'{"id":2147483647.5}', "id", 2**31 - 1),
    (b'{"id":0.99999999999999999999}', "id", 0),
    (b'{"amount":1.5, "id" : 2147483647.9999999999 }', "id", 2**31 - 1),
    (b'{"id":1.25e2}', "id", 125),
    (b'{"type":"a\\":1.5,", "amount":2.5}', "type", 'a":1.5,'),
    (b'{"type":"' + b"\\n:" * 20_000 + b'", "amount":2.5}', "amount", 2.5),
    (b'{"id":-2147483648}', "id", -(2**31)),
    (b'{"id":1,"id":2}', "id", 2),
    (b'{"id":1,"id":null}', "id", 0),
    (b'{"id":1} and more', "id", 1),
    (b" \t\r\n" * 10_000 + b'{"id":1}', "id", 1),
    (b'{"\\u0069d":3}', "id", 3),
    (b'{"type":""}', "type", ""),
    (b'{"type":" null "}', "type", " null "),
    (b'{"type":"PAY\xffMENT"}', "type", "PAY�MENT"),
    (b'{"nameOrig":"\\u0041\\\\1"}', "nameOrig", "A\\1"),
]
INVALID_PAYLOADS_BY_REASON = {
    "malformed_json": [
        None,
        b"",
        b"null",
        b"[]",
        b'[{"id":1}]',
        b'{"id":1',
        b"{'id':1}",
        b'{"id":1,}',
        b'{"id":01}',
        b'{"id":01.5}',
        b'{"id":1.}',
        b'{"amount":NaN}',
        b'{"memo":1',
    ],
    "unknown_field": [
        b'{"ID":1}',
        b'{"memo":null}',
        b'{"id":true,"memo":1}',
        b'{"":1}',
    ],
    "bad_value": [
        b'{"id":true}',
        b'{"id":2147483648}',
        b'{"id":"NaN"}',
        b'{"id":1e400}',
        b'{"step":"soon"}',
        b'{"amount":"12,50"}',
        b'{"amount":"1d"}',
        b'{"amount":"0x1p3"}',
        b'{"amount":"inf"}',
        b'{"amount":"\\"Infinity\\""}',
        b'{"amount":"nan"}',
        b'{"amount":"null"}',
        b'{"amount":[1]}',
        b'{"amount":{"units":1}}',
    ],
}


def decoded(spark, payloads):
    deliveries = make_df(
        spark,
        [make_delivery(i, None, payload) for i, payload in enumerate(payloads)],
        DELIVERY_SCHEMA,
    )
    return sorted(decode(deliveries).collect(), key=lambda row: row.delivery_id)


def test_defaults_and_coercions(spark):
    for row, (payload, field, expected) in zip(
        decoded(spark, [case[0] for case in VALID_PAYLOAD_CASES]),
        VALID_PAYLOAD_CASES,
        strict=True,
    ):
        assert (row.reason, row[field]) == (None, expected), payload[-60:]


def test_rejected_payloads_have_first_failure_reason_and_null_fields(spark):
    for reason, payloads in INVALID_PAYLOADS_BY_REASON.items():
        for row in decoded(spark, payloads):
            assert row.reason == reason, row.payload
            assert [row[name] for name in TRANSFER.names] == [None] * 12


VALUE_STRATEGIES = {
    INT: st.integers(-(2**31), 2**31 - 1),
    DOUBLE: st.floats(allow_nan=False, allow_infinity=False),
    STRING: st.none() | st.text(),
}
TRANSFER_STRATEGY = st.fixed_dictionaries(
    {field.name: VALUE_STRATEGIES[field.dataType] for field in TRANSFER}
)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(transfers=st.lists(TRANSFER_STRATEGY, min_size=10, max_size=20))
def test_transfer_encode_decode_round_trip(spark, transfers):
    assert [
        {name: row[name] for name in TRANSFER.names}
        for row in decoded(spark, transfers)
    ] == transfers


def test_filter_does_not_duplicate_json_parsing(spark, sample_dataset):
    valid_df = filter_valid(
        decode(spark.read.parquet(f"{sample_dataset}/transfer_messages.parquet"))
    )
    plan = (
        valid_df.filter("amount > 0")._jdf.queryExecution().optimizedPlan().toString()
    )
    assert plan.count("from_json") == 1
