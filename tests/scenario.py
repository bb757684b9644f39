"""Test scenario with hand-computed expected results. The customers, cards and truncated payload are synthetic."""

from pathlib import Path

import pyarrow.parquet as pq

from moneytrail.schemas import DELIVERY_SCHEMA
from moneytrail.sources.exports import ExportFiles
from tests.builders import make_arrow_table, make_delivery, make_transfer

CUSTOMER_LINES = ["C1,Ada,1 Main St,1980-01-01,50000,GB", "C2,Bo", "C3,O'Neil", "C4,"]
ACCOUNT_LINES = [
    "A1,C1,0001,01/25",
    "A2,C2,0002,02/26",
    "A3,C3,0003,03/27",
    "A4,C9,0004,04/28",
]

EARLY_DELIVERIES = [
    make_delivery(1, "m1", make_transfer("A1", "A2", 10.5, id=1), 0),
    make_delivery(2, "m1", make_transfer("A1", "A2", 10.5, id=1), 200),
    make_delivery(3, "m2", make_transfer("A1", "A2", 10.5000001, id=2), 499),
    make_delivery(4, "m3", make_transfer("A1", "A2", 20.0, id=3), 500),
]
LATER_DELIVERIES = [
    make_delivery(5, "m4", make_transfer("A1", "A1", 5.0, id=4), 600),
    make_delivery(6, "m5", make_transfer("A2", "A3", 7.0, id=5), 700),
    make_delivery(7, "m6", make_transfer("A1", "A9", 1.0, id=6), 800),
    make_delivery(8, "m7", make_transfer("A4", "A1", 2.0, id=7), 900),
    make_delivery(9, "m8", make_transfer("A1", "A2", 10.5, id=1), 1000),
    make_delivery(10, "m9", b'{"id":9', 1100),
    make_delivery(11, "m3", make_transfer("A2", "A1", 99.0, id=3), 1200),
]

EXPECTED_WAREHOUSE_IDS = [(1,), (1,), (2,), (3,), (4,), (5,), (6,), (7,)]
EXPECTED_PATH_ENDPOINTS = [
    ("Ada", 10.5, "Bo"),
    ("Ada", 20.0, "Bo"),
    ("Ada", 5.0, "Ada"),
    ("Bo", 7.0, "O'Neil"),
]
PATH_ENDPOINT_COLUMNS = ("src_customer_name", "amount", "dst_customer_name")
EXPECTED_REJECTS = [
    ("customers", "short_line", None),
    ("enrich", "unknown_dst_account", "m6"),
    ("enrich", "unknown_src_customer", "m7"),
    ("decode", "malformed_json", "m9"),
]


def write_exports(
    folder: Path, customers=CUSTOMER_LINES, accounts=ACCOUNT_LINES
) -> ExportFiles:
    """Write the customer and account lookup CSV files."""
    paths = folder / "customers.csv", folder / "accounts.csv"
    for path, lines in zip(paths, (customers, accounts)):
        path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    return ExportFiles(*map(str, paths))


def write_deliveries(input_dir: Path, deliveries: list[dict]) -> None:
    """Write the deliveries to a new Parquet file in the message input directory."""
    input_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(deliveries, DELIVERY_SCHEMA),
        input_dir / f"{len(list(input_dir.iterdir())):04d}.parquet",
    )
