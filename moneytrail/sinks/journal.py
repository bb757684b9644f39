"""A file-backed fake graph database for dry runs and fault injection without a server."""

import sys
import uuid
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass
class Journal:
    """A ``connect`` callable that records each committed transaction as a Parquet file.

    The address must be an existing shared folder. The first ``failures`` commits of each task
    raise a simulated connection error before anything is written.
    """

    failures: int = 0

    def __call__(self, address: str, user: str, password: str) -> "JournalConnection":
        return JournalConnection(self, address)


class JournalConnection:
    """A connection to a ``Journal`` that also acts as its single active transaction."""

    def __init__(self, journal: Journal, address: str):
        self._journal = journal
        self._system, self._folder = FileSystem.from_uri(address)
        self._pending: list[dict[str, Any]] = []

    def begin_transaction(self) -> "JournalConnection":
        """Start a transaction with an empty row buffer."""
        self._pending = []
        return self

    def run(self, statement: str, parameters: dict[str, Any]) -> None:
        """Buffer the statement's rows until commit."""
        self._pending += parameters["rows"]

    def commit(self) -> None:
        """Write the buffered rows. Spark ignores the underscore-prefixed file until it is renamed."""
        if self._journal.failures:
            self._journal.failures -= 1
            raise ConnectionError("the connection was lost before the commit")
        name = f"{uuid.uuid4().hex}.parquet"
        pq.write_table(
            pa.Table.from_pylist(self._pending),
            f"{self._folder}/_{name}",
            filesystem=self._system,
        )
        self._system.move(f"{self._folder}/_{name}", f"{self._folder}/{name}")

    def close(self) -> None:
        """Discard any uncommitted rows."""
        self._pending = []
