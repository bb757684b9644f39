"""Tests for customer data erasure. All customers and accounts are synthetic."""

import pyarrow.parquet as pq
import pytest

from moneytrail.operators.lookups import ACCOUNTS, CUSTOMERS, to_lookup
from moneytrail.schemas import PATH, WAREHOUSE_SCHEMA
from moneytrail.sinks.erasure import (
    CustomerStores,
    find_removed_customers,
    erase_customers,
)
from moneytrail.sinks.graph_store import GraphStore
from moneytrail.sinks.warehouse import Warehouse
from moneytrail.storage.tables import Table
from tests.builders import LINE_SCHEMA, make_df, make_warehouse_row
from tests.compare import assert_rows


def path(**overrides):
    return dict.fromkeys(PATH.names, "other") | {"amount": 1.0} | overrides


@pytest.fixture
def stores(spark, tmp_path):
    lookups = [
        Table(spark, str(tmp_path / export.stage), export.schema)
        for export in (CUSTOMERS, ACCOUNTS)
    ]
    customer_stores = CustomerStores(
        *lookups,
        GraphStore(spark, str(tmp_path / "graph")),
        Warehouse(spark, str(tmp_path / "w")),
    )
    customer_stores.customers.append(
        to_lookup(
            make_df(spark, ["C1,Ada", "C2,Bo", "gone,gone"], LINE_SCHEMA), CUSTOMERS
        )
    )
    customer_stores.accounts.append(
        to_lookup(
            make_df(spark, ["A1,C1,1,01/25", "A-gone,gone,2,01/25"], LINE_SCHEMA),
            ACCOUNTS,
        )
    )
    customer_stores.graph.append(
        make_df(
            spark,
            [path(), path(dst_customer_id="gone"), path(src_account="A-gone")],
            PATH,
        )
    )
    transfers = [make_warehouse_row("A1", "A-gone"), make_warehouse_row("A-gone", None)]
    customer_stores.warehouse.append(make_df(spark, transfers, WAREHOUSE_SCHEMA), "a")
    return customer_stores


def run_erasure(spark, stores):
    return erase_customers(
        stores,
        find_removed_customers(
            stores.customers.read(), make_df(spark, ["C1,Ada", "C2"], LINE_SCHEMA)
        ),
    )


@pytest.mark.parametrize("stopped", ["graph", "accounts", "customers"])
def test_rerun_completes_interrupted_erasure_in_all_files(
    spark, tmp_path, stores, monkeypatch, stopped
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(getattr(stores, stopped), "rewrite", lambda _: 1 / 0)
        run_erasure(spark, stores)
    assert all(table.read().count() for table in vars(stores).values())

    assert run_erasure(spark, stores) == []
    assert [table.read().count() for table in vars(stores).values()] == [2, 1, 1, 2]
    assert_rows(
        stores.warehouse.read().select("nameOrig", "nameDest"),
        [("A1", None), (None, None)],
    )
    assert not any(
        "gone" in str(pq.ParquetFile(file).read().to_pylist())
        for file in tmp_path.rglob("part-*")
    )


def test_replayed_batch_does_not_restore_erased_account_numbers(spark, stores):
    run_erasure(spark, stores)
    stores.warehouse.append(
        make_df(spark, [make_warehouse_row("A-gone")], WAREHOUSE_SCHEMA), "a"
    )
    assert stores.warehouse.read().count() == 2


def test_versions_from_other_runs_are_reported_and_retained(spark, stores):
    reopened = CustomerStores(
        stores.customers,
        stores.accounts,
        GraphStore(spark, stores.graph.path),
        stores.warehouse,
    )
    assert run_erasure(spark, reopened) == [f"{stores.graph.path}/version=000001"]
