import math

import pytest

from moneytrail.operators import enrich
from moneytrail.plans.workspace import Workspace
from moneytrail.sinks import repairs
from tests import scenario
from tests.builders import make_warehouse_row, write_dataset
from tests.compare import assert_rows

pytestmark = pytest.mark.usefixtures("no_broadcasts")

INVALID_ROWS_BY_REASON = {
    "unknown_src_account": make_warehouse_row(None, "A1"),
    "unknown_dst_account": make_warehouse_row("A1", "A9"),
    "unknown_src_customer": make_warehouse_row("A4", "A1"),
    "unknown_dst_customer": make_warehouse_row("A1", "A4"),
    "non_finite_amount": make_warehouse_row("A1", "A2", math.nan),
}
HISTORY = [make_warehouse_row()] * 20 + [*INVALID_ROWS_BY_REASON.values()] * 2


@pytest.fixture
def work(spark, tmp_path):
    lookups = {
        "customer_lines": scenario.CUSTOMER_LINES,
        "account_lines": scenario.ACCOUNT_LINES,
    }
    return Workspace(
        spark, write_dataset(tmp_path, transfer_history=HISTORY, **lookups)
    )


def test_full_row_enrichment_runs_only_on_rejected_rows(work, monkeypatch):
    enriched_row_counts = []

    def enrich_spy(transfers_df, directory):
        enriched_row_counts.append(transfers_df.count())
        return enrich.enrich(transfers_df, directory)

    monkeypatch.setattr(repairs, "enrich", enrich_spy)
    paths_df = repairs.rebuild_graph(
        work.data.history(), work.data.directory(), work.graph, work.quarantine
    )
    assert_rows(paths_df.select("transfers"), [(20,)])
    assert_rows(
        work.quarantine.table.read().select("reason"),
        [(reason,) for reason in INVALID_ROWS_BY_REASON] * 2,
    )
    assert enriched_row_counts == [2 * len(INVALID_ROWS_BY_REASON)]


def test_all_transfers_are_flagged_when_unmatched_accounts_exceed_broadcast_limit(
    work, monkeypatch
):
    monkeypatch.setattr(enrich, "MAX_BROADCAST_FINGERPRINTS", 2)
    with enrich.with_doubts(work.data.history(), work.data.directory()) as flagged_df:
        assert flagged_df.filter("in_doubt").count() == len(HISTORY)
