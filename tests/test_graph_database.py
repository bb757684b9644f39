"""Tests for the graph database sink. All credentials are fake."""

import subprocess
import sys
import traceback
from unittest.mock import MagicMock

import pytest
from pyspark import cloudpickle
from pyspark.sql import Row

from moneytrail.plans.ingest import jobs
from moneytrail.plans.sql import load_sql
from moneytrail.sinks.graph_database import (
    MERGE_PATHS_QUERY,
    GraphDatabase,
    GraphWriteError,
)
from moneytrail.sinks.journal import Journal
from tests.compare import assert_matches_sql

PASSWORD = "not-a-real-password"
ROWS = [Row(src_customer_name=f"O'Neil {i}") for i in range(5)]


class FlakyDatabase:
    """Fake connection and transaction that fails the commit attempts listed in `failing` (1-based)."""

    def __init__(self, failing=()):
        self.failing = failing
        self.commits = self.opened = self.closed = 0
        self.committed = []
        self.statements = set()
        self.pending = []

    def settings(self):
        return GraphDatabase(
            "bolt://db",
            "tester",
            PASSWORD,
            self.connect,
            rows_per_transaction=2,
            first_retry_seconds=0,
        )

    def connect(self, address, user, password):
        assert (address, user, password) == ("bolt://db", "tester", PASSWORD)
        self.opened += 1
        return self

    def begin_transaction(self):
        return self

    def run(self, statement, parameters):
        self.statements.add(statement)
        self.pending = parameters["rows"]

    def commit(self):
        self.commits += 1
        if self.commits in self.failing:
            raise ConnectionError(f"could not log in with {PASSWORD}")
        self.committed += self.pending

    def close(self):
        self.closed += 1


def test_failed_transactions_are_retried_on_a_new_connection():
    database = FlakyDatabase(failing={2, 3})
    database.settings().send(MERGE_PATHS_QUERY, ROWS)
    assert database.committed == [row.asDict() for row in ROWS]
    assert database.opened == database.closed == 3
    assert (
        database.statements == {MERGE_PATHS_QUERY}
        and "name:row.src_customer_name" in MERGE_PATHS_QUERY
    )


def test_exhausted_retries_raise_without_leaking_password():
    database = FlakyDatabase(failing=range(100))
    with pytest.raises(GraphWriteError, match="5 times") as exc_info:
        database.settings().send(MERGE_PATHS_QUERY, ROWS)
    assert database.opened == database.closed == 5
    assert PASSWORD not in "".join(traceback.format_exception(exc_info.value)) + repr(
        database.settings()
    )


def test_row_iterator_error_propagates():
    def failing_rows():
        yield from ROWS[:3]
        raise OSError("executor lost")

    database = FlakyDatabase()
    with pytest.raises(OSError, match="executor lost"):
        database.settings().send(MERGE_PATHS_QUERY, failing_rows())
    assert database.opened == database.closed == 1


def test_empty_partition_does_not_open_connection():
    database = FlakyDatabase()
    database.settings().send(MERGE_PATHS_QUERY, [])
    assert database.opened == 0


def test_bolt_connection_commits_and_closes_session_and_driver(monkeypatch):
    mock_neo4j = MagicMock()
    monkeypatch.setitem(sys.modules, "neo4j", mock_neo4j)
    GraphDatabase("bolt://db", "tester", PASSWORD).send(MERGE_PATHS_QUERY, ROWS)
    (_, *driver_args), *driver_calls = mock_neo4j.GraphDatabase.mock_calls
    assert driver_args == [("bolt://db",), {"auth": ("tester", PASSWORD)}]
    transaction = "session().begin_transaction"
    expected_calls = [
        "session",
        transaction,
        f"{transaction}().run",
        f"{transaction}().commit",
        "session().close",
        "close",
    ]
    assert [name.partition("().")[2] for name, _, _ in driver_calls] == expected_calls
    assert driver_calls[2].args == (
        MERGE_PATHS_QUERY,
        {"rows": [row.asDict() for row in ROWS]},
    )


def test_sink_unpickles_without_moneytrail_installed(tmp_path):
    pickled_sink = cloudpickle.dumps(
        GraphDatabase("file:///journal", "tester", PASSWORD, Journal())
    )
    unpickle_script = "import pickle, sys; sys.modules['moneytrail'] = None; pickle.loads(sys.stdin.buffer.read())"
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=pickled_sink,
        cwd=tmp_path,
        check=True,
    )


def test_paths_are_committed_exactly_once_despite_failed_transactions(
    spark, awkward_dataset
):
    expected_sql = f"SELECT * EXCLUDE (transfers), 1::BIGINT AS times_committed FROM ({load_sql('transfer_paths')})"
    assert_matches_sql(
        jobs.graph_database_write(spark, awkward_dataset), expected_sql, awkward_dataset
    )


def test_stream_recovers_from_crash_and_outage_without_losing_paths(
    spark, awkward_dataset, monkeypatch
):
    failures = []
    original_fails_with = jobs.fails_with
    monkeypatch.setattr(
        jobs,
        "fails_with",
        lambda *args: failures.append(original_fails_with(*args)) or failures[-1],
    )
    committed_df = jobs.graph_database_stream(spark, awkward_dataset)
    expected_sql = f"SELECT * EXCLUDE (transfers), 1::BIGINT AS copies, transfers FROM ({load_sql('transfer_paths')})"
    assert_matches_sql(
        committed_df.drop("times_committed"), expected_sql, awkward_dataset
    )
    assert failures == [True, True]


def test_merge_shuffles_paths_once(spark, monkeypatch):
    captured_dfs = []
    paths_df = spark.range(100).selectExpr(
        "string(id % 10) AS src_account", "0D + id % 2 AS amount"
    )
    monkeypatch.setattr(
        type(paths_df), "foreachPartition", lambda df, _: captured_dfs.append(df)
    )
    GraphDatabase("bolt://db", "tester", PASSWORD, connections=3).merge(paths_df)
    assert (
        captured_dfs[0]
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange")
        == 1
    )
    assert captured_dfs[0].count() == 10 and captured_dfs[0].rdd.getNumPartitions() <= 3
