from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from moneytrail.plans.reports import jobs
from moneytrail.plans.sql import load_sql
from tests.compare import run_sql


@pytest.fixture(params=["large", "awkward"])
def dataset(request, data_root, awkward_dataset):
    return awkward_dataset if request.param == "awkward" else str(data_root / "sf0.1")


def history(dataset, columns, condition):
    return run_sql(
        f"SELECT {columns} FROM ({load_sql('measured_history')}) WHERE {condition}",
        dataset,
    ).fetchall()


def test_active_accounts(spark, dataset):
    transfer_counts = Counter()
    accounts_by_day = defaultdict(set)
    for day, *accounts in history(
        dataset, "day_no, nameOrig, nameDest", "day_no IS NOT NULL"
    ):
        transfer_counts[day] += 1
        accounts_by_day[day] |= set(accounts) - {None}
    rows = jobs.approx_active_accounts(spark, dataset).collect()
    assert sorted((row.day_no, row.transfers) for row in rows) == sorted(
        transfer_counts.items()
    )
    for row in rows:
        week_accounts = set().union(
            *(accounts_by_day[row.day_no - offset] for offset in range(7))
        )
        assert row.day_accounts == pytest.approx(
            len(accounts_by_day[row.day_no]), rel=0.02
        )
        assert row.week_accounts == pytest.approx(len(week_accounts), rel=0.02)


def test_amount_quantiles(spark, dataset):
    amounts_by_type = defaultdict(list)
    for transfer_type, amount in history(
        dataset, "type, amount", "positive_amount > 0 ORDER BY amount"
    ):
        amounts_by_type[transfer_type].append(amount)
    rows = jobs.approx_amount_quantiles(spark, dataset).collect()
    assert len(rows) == len(amounts_by_type)
    for row in rows:
        values = amounts_by_type[row.type]
        n = len(amounts_by_type[row.type])
        assert (row.transfers, row.amount_min, row.amount_max) == (
            n,
            values[0],
            values[-1],
        )
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            tolerance = 0.001 * n + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * n <= max_rank + tolerance
            )
