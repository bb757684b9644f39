import re

from moneytrail.reports.money import build_volume_rollup
from moneytrail.schemas import WAREHOUSE_SCHEMA
from tests.builders import make_df, make_warehouse_row
from tests.compare import assert_rows


def test_counts_distinct_payers_exactly_without_expanding_rows_per_grain(spark):
    transfers = [
        ("A1", 1, "X"),
        ("A1", 2, "X"),
        ("A1", 1, None),
        ("A1", 25, None),
        ("A2", 25, None),
        ("A3", 1, "X"),
    ]
    history = [
        make_warehouse_row(payer, "B", step=step, type=transfer_type)
        for payer, step, transfer_type in transfers
    ]
    rollup_df = build_volume_rollup(make_df(spark, history, WAREHOUSE_SCHEMA))
    expected = [
        *[("day_type", 1, "X", 2), ("day_type", 1, None, 1), ("day_type", 2, None, 2)],
        *[
            ("day", 1, None, 2),
            ("day", 2, None, 2),
            ("type", None, "X", 2),
            ("type", None, None, 2),
        ],
        ("all", None, None, 3),
    ]
    assert_rows(rollup_df.select("grain", "day_no", "type", "payers"), expected)
    assert not re.search(
        "Expand .*nameOrig", rollup_df._jdf.queryExecution().optimizedPlan().toString()
    )
