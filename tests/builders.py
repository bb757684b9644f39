"""Test data builders. All names, accounts and card numbers are synthetic."""

import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from moneytrail.schemas import (
    DELIVERY_SCHEMA,
    PATH,
    STRING,
    WAREHOUSE_SCHEMA,
    build_schema,
)

START = datetime(2024, 1, 31, 22, tzinfo=UTC)
START_MS = int(START.timestamp() * 1000)
MINUTE_MS = 60_000

LINE_SCHEMA = build_schema(line=STRING)
TABLE_SCHEMAS = {
    "transfer_messages": DELIVERY_SCHEMA,
    "transfer_history": WAREHOUSE_SCHEMA,
    "stored_paths": PATH,
    "customer_lines": LINE_SCHEMA,
    "account_lines": LINE_SCHEMA,
    "customer_lines_next": LINE_SCHEMA,
    "account_lines_next": LINE_SCHEMA,
}


def make_transfer(
    origin: str | None = "A1",
    destination: str | None = "A2",
    amount: float = 10.5,
    **fields,
) -> dict:
    """Build a transfer record in the producer's format."""
    return {
        "id": 1,
        "step": 1,
        "type": "TRANSFER",
        "amount": amount,
        "nameOrig": origin,
        "oldbalanceOrg": 0.0,
        "newbalanceOrig": 0.0,
        "nameDest": destination,
        "oldbalanceDest": 0.0,
        "newbalanceDest": 0.0,
        "isFraud": 0,
        "isFlaggedFraud": 0,
    } | fields


def make_warehouse_row(*transfer_args, **fields) -> dict:
    """Build a transfer record in the warehouse format, where ``step`` is a string."""
    row = make_transfer(*transfer_args, **fields)
    return row | {"step": str(row["step"])}


def make_delivery(
    delivery_id: int,
    message_id: str | None,
    payload: dict | bytes | None,
    published_ms: float = 0,
    received_ms: float | None = None,
) -> dict:
    """Build a delivery record. Times are given as millisecond offsets from ``START``."""
    return {
        "delivery_id": delivery_id,
        "payload": (
            json.dumps(payload).encode() if isinstance(payload, dict) else payload
        ),
        "attributes": {} if message_id is None else {"id": message_id},
        "publish_time": START + timedelta(milliseconds=published_ms),
        "received_time": START
        + timedelta(milliseconds=published_ms if received_ms is None else received_ms),
    }


def make_arrow_table(rows: Iterable[dict | str], schema: StructType) -> pa.Table:
    """Build an Arrow table from dicts, or from plain strings that populate the ``line`` column."""
    records = [{"line": row} if isinstance(row, str) else row for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[dict | str], schema: StructType
) -> DataFrame:
    """Build a DataFrame from ``rows`` with the given schema."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_dataset(folder: Path, **tables: Iterable[dict | str]) -> str:
    """Write one Parquet file per table to ``folder`` and return its path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)
