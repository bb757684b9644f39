"""Write paths to an external graph database in batched transactions with retries."""

import sys
import time
from collections.abc import Callable, Iterable
from contextlib import closing, suppress
from dataclasses import dataclass, field
from itertools import islice
from typing import Any, Protocol

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row

from moneytrail.functions.cypher import PATH_MERGE, render_with_parameters

# Pickle this module by value so executors do not need the package installed. For this
# to work, its classes must not call into other modules of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MERGE_PATHS_QUERY = render_with_parameters(PATH_MERGE)


class Transaction(Protocol):
    """A group of statements applied atomically on ``commit``."""

    def run(self, statement: str, parameters: dict[str, Any]) -> object:
        """Execute a parameterized statement."""

    def commit(self) -> None:
        """Commit the transaction."""


class Connection(Protocol):
    """An open database session."""

    def begin_transaction(self) -> Transaction:
        """Start a transaction."""

    def close(self) -> None:
        """Roll back any uncommitted transaction and release the connection."""


class BoltConnection:
    """A connection over the Bolt protocol. Requires the ``neo4j`` package on the executors."""

    def __init__(self, address: str, user: str, password: str):
        try:
            import neo4j
        except ImportError as error:
            raise ImportError(
                "install moneytrail[bolt] to write to a Bolt address"
            ) from error
        self._client = neo4j.GraphDatabase.driver(address, auth=(user, password))
        self._session = self._client.session()

    def begin_transaction(self) -> Transaction:
        """Start a transaction."""
        return self._session.begin_transaction()

    def close(self) -> None:
        """Roll back any uncommitted transaction and release the connection."""
        with closing(self._client):
            self._session.close()


class GraphWriteError(RuntimeError):
    """Raised when a transaction fails on every attempt."""


@dataclass(frozen=True)
class GraphDatabase:
    """A graph database writer. ``connect`` is called on the executors with address, user and password."""

    address: str
    user: str
    password: str = field(repr=False)
    connect: Callable[[str, str, str], Connection] = BoltConnection
    connections: int = 8
    rows_per_transaction: int = 1_000
    attempts: int = 5
    first_retry_seconds: float = 0.5

    def __post_init__(self) -> None:
        if not self.address or not self.user:
            raise ValueError("a graph database needs an address and a user")
        if min(self.connections, self.rows_per_transaction, self.attempts) < 1:
            raise ValueError(
                "connections, rows_per_transaction and attempts must be at least 1"
            )

    def merge(self, df: DataFrame, statement: str = MERGE_PATHS_QUERY) -> None:
        """Merge all distinct rows into the database, failing if any cannot be written.

        Rows are deduplicated in a single shuffle, so no two connections race to create the same path.
        Merges are idempotent, so task retries are safe.
        """
        deduplicated = df.distinct().coalesce(self.connections)
        deduplicated.foreachPartition(lambda partition: self.send(statement, partition))

    def send(self, statement: str, rows: Iterable[Row]) -> None:
        """Write a partition's rows in batches, one transaction per batch."""
        row_iterator = iter(rows)
        with closing(_RetryingConnection(self)) as connection:
            while batch := [
                row.asDict() for row in islice(row_iterator, self.rows_per_transaction)
            ]:
                connection.commit(statement, batch)


class _RetryingConnection:
    """A connection that opens lazily and reconnects after each failure."""

    def __init__(self, database: GraphDatabase):
        self._database = database
        self._open: Connection | None = None

    def commit(self, statement: str, rows: list[dict[str, Any]]) -> None:
        database = self._database
        for attempt in range(database.attempts):
            if attempt:
                time.sleep(database.first_retry_seconds * 2 ** (attempt - 1))
            try:
                if self._open is None:
                    self._open = database.connect(
                        database.address, database.user, database.password
                    )
                transaction = self._open.begin_transaction()
                transaction.run(statement, {"rows": rows})
                transaction.commit()
                return
            except Exception as error:
                last_error = f"{type(error).__name__}: {error}"
                with suppress(Exception):
                    self.close()
        # Client errors may contain credentials, so mask the password and do not chain the exception.
        last_error = (
            last_error.replace(database.password, "***")
            if database.password
            else last_error
        )
        raise GraphWriteError(
            f"a transaction failed {database.attempts} times, last with {last_error}"
        )

    def close(self) -> None:
        connection, self._open = self._open, None
        if connection is not None:
            connection.close()
