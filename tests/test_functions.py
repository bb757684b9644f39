import math
import random
import struct
from datetime import UTC, datetime
from decimal import ROUND_HALF_UP, Context, Decimal

import pyarrow as pa
from pyspark.sql import functions as F

from moneytrail.functions import amounts, clock, cypher

BOUNDARY_AMOUNTS = [
    0.0,
    10.5,
    0.0078125,
    -0.0078125,
    10.5000005,
    5e-7,
    4.999999e-7,
    -3e-7,
    1e7,
    0.001,
    2e23,
    2.0**60,
]


def apply(spark, column_fn, values):
    return [
        row[0]
        for row in spark.createDataFrame(pa.table({"x": values}))
        .select(column_fn(F.col("x")))
        .collect()
    ]


def sample_amounts():
    rng = random.Random(3)
    return BOUNDARY_AMOUNTS + [
        round(rng.uniform(-1, 1) * 10 ** rng.randint(-3, 20), 7) + 0.0
        for _ in range(3000)
    ]


def round_to_six_decimals(amount):
    return Decimal(repr(amount)).quantize(
        Decimal("0.000001"), ROUND_HALF_UP, Context(prec=60)
    )


def test_graph_amount_rounds_half_away_from_zero(spark):
    values = sample_amounts()
    assert apply(spark, amounts.graph_amount, values) == [
        float(round_to_six_decimals(value)) for value in values
    ]


def test_graph_amount_normalizes_negative_zero(spark):
    assert [
        repr(zero) for zero in apply(spark, amounts.graph_amount, [-0.0, -3e-7])
    ] == ["0.0", "0.0"]


def test_fixed_text(spark):
    values = [*sample_amounts(), -0.0]
    assert apply(spark, amounts.fixed_text, values) == [
        f"{round_to_six_decimals(value):f}" for value in values
    ]


def test_shortest_text_formats(spark):
    values = [20.0, 0.001, 4e-4, 1.25e7, 9999999.0, 2e23, math.nan, -math.inf]
    expected = [
        "20.0",
        "0.001",
        "4.0E-4",
        "1.25E7",
        "9999999.0",
        "2.0E23",
        "NaN",
        "-Infinity",
    ]
    assert apply(spark, amounts.shortest_text, values) == expected


def test_shortest_text_round_trips_doubles_with_fewest_digits(spark):
    rng = random.Random(4)
    random_doubles = [struct.unpack("d", rng.randbytes(8))[0] for _ in range(3000)]
    values = sample_amounts() + [
        value for value in random_doubles if math.isfinite(value)
    ]
    for value, text in zip(
        values, apply(spark, amounts.shortest_text, values), strict=True
    ):
        digit_counts = [
            len(Decimal(formatted).normalize().as_tuple().digits)
            for formatted in (text, repr(value))
        ]
        assert float(text) == value and digit_counts[0] == digit_counts[1], (
            value,
            text,
        )


def test_cents_rounds_half_up(spark):
    assert apply(spark, amounts.cents, [0.01, 1.005, 1.0049999, 2.675, 1e12]) == [
        1,
        101,
        100,
        268,
        10**14,
    ]


def test_cents_matches_decimal_rounding(spark):
    values = [
        abs(round(value, places))
        for value in sample_amounts()
        if abs(value) <= 1e12
        for places in (2, 3, 7)
    ]
    expected = [
        int(Decimal(repr(value)).quantize(Decimal("0.01"), ROUND_HALF_UP) * 100)
        for value in values
    ]
    assert apply(spark, amounts.cents, values) == expected


def test_step_number_accepts_only_plain_positive_integers(spark):
    invalid_steps = ["0", "-1", "+5", " 5", "5\n", "5.0", "", "٥", "2147483648"]
    assert (
        apply(spark, clock.step_number, ["1", "007", "2147483647", *invalid_steps])
        == [1, 7, 2**31 - 1] + [None] * 9
    )


def test_day_number(spark):
    assert apply(spark, clock.day_number, [1, 24, 25, 2**31 - 1]) == [1, 1, 2, 89478486]


def test_floor_div_matches_integer_division(spark):
    values = [-1001, -1, 0, 999, 2**62 + 1]
    assert apply(spark, lambda x: clock.floor_div(x, 1000), values) == [
        value // 1000 for value in values
    ]


def test_hour_labels_are_utc(spark):
    timestamps = [
        datetime(2024, 1, 29, 7, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 999999, tzinfo=UTC),
    ]
    assert apply(spark, clock.utc_hour_label, timestamps) == [
        "2024-01-29T07",
        "1969-12-31T23",
    ]


def test_cypher_literal_escapes_quotes_backslashes_and_newlines(spark):
    texts = ["O'Neil", "ends in \\", "two\r\nlines", "100%s"]
    assert apply(spark, cypher.string_literal, texts) == [
        r"'O\'Neil'",
        r"'ends in \\'",
        r"'two\r\nlines'",
        "'100%s'",
    ]
