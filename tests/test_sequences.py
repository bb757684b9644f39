import math
import random
from collections import Counter
from itertools import pairwise

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from moneytrail.operators import sequences
from moneytrail.storage.scratch import ScratchSpace
from tests.compare import assert_rows

BLOCK_SIZE = 2**sequences.BLOCK_BITS


def table(spark, rows, *columns):
    return spark.createDataFrame(pa.table(dict(zip(columns, zip(*rows)))))


def test_finds_gaps_across_all_block_levels(spark):
    boundary_ids = [
        base + offset
        for base in (BLOCK_SIZE, 2 * BLOCK_SIZE, BLOCK_SIZE**2, 5 * BLOCK_SIZE**2)
        for offset in (-3, -1, 0, 2)
    ]
    ids = [1, 1, 2, 5, *boundary_ids, 2**63 - 1]
    expected = [
        (low + 1, high - 1, high - low - 1)
        for low, high in pairwise(sorted(ids))
        if high - low > 1
    ]
    assert_rows(sequences.find_gaps(table(spark, [(n,) for n in ids], "id")), expected)


def test_exact_percentiles(spark):
    rng = random.Random(1)
    values = {
        key: sorted(rng.randint(-9, 9) * BLOCK_SIZE // 3 for _ in range(key))
        for key in (1, 2, 100, 101)
    }
    df = table(
        spark, [(key, value) for key in values for value in values[key]], "key", "value"
    )
    expected = [
        (key, *[values[key][math.ceil(key * p / 100) - 1] for p in (50, 99)])
        for key in values
    ]
    assert_rows(
        sequences.exact_percentiles(df, "key", "value", {"p50": 50, "p99": 99}),
        expected,
    )


def test_repeat_rows(spark):
    counts = {"a": 1, "b": 4, "c": 5, "d": 13}
    repeated_df = sequences.repeat_rows(
        table(spark, counts.items(), "name", "copies"), "copies", piece=4
    )
    assert Counter(row.name for row in repeated_df.collect()) == counts


def test_asof_join_matches_across_empty_blocks(spark):
    rng = random.Random(2)
    events = [
        (rng.choice("ab"), rng.randint(-60, 60), rng.randint(0, 99)) for _ in range(50)
    ]
    probes = [(key, position) for key in "abc" for position in range(-62, 62)]

    def get_latest_value_before(key, position):
        earlier_events = [
            (-event_pos, value)
            for event_key, event_pos, value in events
            if event_key == key and event_pos < position
        ]
        return min(earlier_events, default=(None, None))[1]

    joined_df = sequences.asof_join(
        table(spark, probes, "key", "position"),
        table(spark, events, "key", "position", "value"),
        "key",
        F.shiftright("position", 2),
    )
    assert_rows(
        joined_df, [(*probe, get_latest_value_before(*probe)) for probe in probes]
    )


@pytest.mark.parametrize(
    "max_folded_rows", [0, 50, 10_000], ids=["doubling", "mixed", "folding"]
)
def test_throttle_matches_sequential_scan_in_time_order(spark, max_folded_rows):
    rng, unit = random.Random(3), BLOCK_SIZE // 8
    times_by_key = {
        key: sorted(unit * n for n in rng.sample(range(-200, 200), key))
        for key in (1, 2, 30, 300)
    }
    expected = []
    for key, timestamps in times_by_key.items():
        next_allowed_ts = -math.inf
        for ts in timestamps:
            if ts >= next_allowed_ts:
                expected.append((key, ts, -ts))
                next_allowed_ts = ts + 10 * unit
    df = table(
        spark,
        [(key, ts, -ts) for key in times_by_key for ts in times_by_key[key]],
        "key",
        "at",
        "cargo",
    )
    with ScratchSpace(spark) as scratch:
        assert_rows(
            sequences.throttle(df, "key", "at", 10 * unit, scratch, max_folded_rows),
            expected,
        )
