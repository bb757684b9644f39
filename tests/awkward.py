"""A small edge-case dataset with ties, boundary values, nulls, duplicates and one hot key per table.

All data is synthetic, including the malformed payloads and lines.
"""

import json
import math
import random
from pathlib import Path

from moneytrail.schemas import PATH
from tests.builders import (
    MINUTE_MS,
    make_delivery,
    make_warehouse_row,
    make_transfer,
    write_dataset,
)

ACCOUNTS = [f"A{number}" for number in range(24)]
EDGE_CASE_ACCOUNTS = [
    None,
    "",
    "a1",
    "A1 ",
    " A2",
    "A'3",
    "A\\4",
    "C1",
    "A:5",
    "Ä6",
    "😀",
    "￮",
]
NAMES = [
    "Ada",
    "ADA",
    " ada ",
    "O'Neil",
    "back\\slash",
    "100%s",
    "É",
    "é",
    "é",
    "",
    "😀",
]
AMOUNTS = [
    100.0,
    100.0,
    100.0,
    90.0,
    95.0,
    89.99,
    10.0,
    10.5,
    10.5000001,
    10.5000005,
    1.005,
    2500.0,
]
EDGE_CASE_AMOUNTS = [
    0.0,
    -0.0,
    -5.0,
    3e-7,
    -3e-7,
    0.0078125,
    0.01,
    4e-4,
    1e7,
    1e12,
    2e23,
    math.nan,
    math.inf,
    -math.inf,
]
TYPES = [
    "TRANSFER",
    "TRANSFER",
    "TRANSFER",
    "CASH_OUT",
    "CASH_OUT",
    "PAYMENT",
    "transfer",
    "",
    None,
]
EDGE_CASE_STEPS = [
    "0",
    "-1",
    "007",
    "+5",
    " 5",
    "5\n",
    "5.0",
    "",
    "soon",
    "٥",
    "2147483647",
    "2147483648",
]
LAGS_MS = [
    0,
    0,
    0,
    20,
    99.999,
    100,
    599.999,
    600,
    -40,
    -700,
    -1500,
    60 * MINUTE_MS,
    60 * MINUTE_MS + 0.001,
]


def _pick_value(
    rng: random.Random,
    common_values: list,
    edge_cases: list,
    edge_case_rate: float = 0.15,
):
    return rng.choice(edge_cases if rng.random() < edge_case_rate else common_values)


def _account(rng: random.Random) -> str | None:
    return (
        "A0" if rng.random() < 0.3 else _pick_value(rng, ACCOUNTS, EDGE_CASE_ACCOUNTS)
    )


def _random_transfer(rng: random.Random) -> dict:
    balance_cols = (
        "oldbalanceOrg",
        "newbalanceOrig",
        "oldbalanceDest",
        "newbalanceDest",
    )
    return make_transfer(
        _account(rng),
        _account(rng),
        _pick_value(rng, AMOUNTS, EDGE_CASE_AMOUNTS),
        id=_pick_value(rng, list(range(0, 40, 3)), [-4, 2**21 - 1, 2**21, 2**31 - 1]),
        type=rng.choice(TYPES),
        isFraud=_pick_value(rng, [0], [1, 2], 0.08),
        isFlaggedFraud=_pick_value(rng, [0], [1, -1]),
        **{
            name: _pick_value(
                rng, [0.0, 100.0, 200.0, 200.004], [-1.0, math.nan, math.inf]
            )
            for name in balance_cols
        },
    )


def _random_payload(rng: random.Random) -> bytes | None:
    fields = {
        name: (
            json.dumps(value)
            if isinstance(value, float) and not math.isfinite(value)
            else value
        )
        for name, value in _random_transfer(rng).items()
    }
    payload = json.dumps(fields, ensure_ascii=rng.random() < 0.5).encode()
    extra_fields = [
        b'"memo":1',
        b'"id":"7"',
        b'"id":3000000000',
        b'"step":7.9',
        b'"amount":true',
        b'"type":"X\xff"',
    ]
    malformed = [
        None,
        b"",
        payload[:40],
        b"[" + payload + b"]",
        payload + b" #again",
        b"{}",
    ]
    return _pick_value(
        rng,
        [payload],
        malformed + [payload[:-1] + b"," + field + b"}" for field in extra_fields],
    )


def _generate_messages(rng: random.Random) -> list[dict]:
    rows = []
    for delivery_id in rng.sample(range(-50, 2**40, 2**28), 700):
        published_ms = rng.randrange(40) * 10 * MINUTE_MS + rng.choice(
            [0, 0, 0, 0.001, 250, 499.999, 500]
        )
        received_ms = published_ms + rng.choice(LAGS_MS)
        message_id = (
            "stuck"
            if rng.random() < 0.25
            else _pick_value(rng, [f"m{rng.randrange(900)}"], [None, "", "STUCK"])
        )
        rows.append(
            make_delivery(
                delivery_id, message_id, _random_payload(rng), published_ms, received_ms
            )
        )
    future_delivery = make_delivery(
        2**62, "from the future", make_transfer(), 400 * 24 * 60 * MINUTE_MS, 0
    )
    for row, attributes in zip(rows, [None, {"ID": "m1"}, {"id": None}]):
        row["attributes"] = attributes
    return [*rows, future_delivery]


def _generate_history(rng: random.Random) -> list[dict]:
    steps = [1, 2, 24, 25, 26, 169, 170, 400, 504, 505, 666, 667]
    rows = [
        _random_transfer(rng) | {"step": str(_pick_value(rng, steps, EDGE_CASE_STEPS))}
        for _ in range(500)
    ]
    chain = [
        make_warehouse_row(
            f"K{n:02d}", f"K{n + 1:02d}", step=n + 1, isFraud=int(n == 0)
        )
        for n in range(12)
    ]
    max_id_row = make_warehouse_row(id=2**63 - 1)
    return rows + rng.choices(rows, k=40) + chain + [max_id_row]


def _generate_customer_lines(rng: random.Random) -> list[str]:
    birth_dates = ["1980-01-01", "1990-02-02", "01/01/1980"]
    countries = ["XA", "xb", "XAB", "É1", ""]
    lines = [
        f"C{number},{rng.choice(NAMES)},1 Row,{rng.choice(birth_dates)},100,{rng.choice(countries)}"
        for number in rng.sample(range(18), 16)
    ]
    return [
        *lines,
        lines[-1],
        "",
        ",,,",
        "C70,",
        "C71,,x",
        ",Nobody",
        'C72,"Doe, J",x',
        "C73,Eve\r",
        "id,name",
    ]


def _generate_account_lines(rng: random.Random) -> list[str]:
    expirations = ["12/23", "01/24", "02/24", "00/24", "13/25", "1/24", "n/a"]
    accounts = ["A0", *rng.sample(ACCOUNTS[1:] + EDGE_CASE_ACCOUNTS[1:], 31)]
    lines = [
        f"{account},{_pick_value(rng, [f'C{rng.randrange(18)}'], ['', 'C71', 'C72'])},"
        f"{_pick_value(rng, [f'{rng.randrange(90):016d}'], [''])},{rng.choice(expirations)}"
        for account in accounts
    ]
    return [
        *lines,
        lines[-1] + ",again",
        "A80,C1,0001",
        "A81,C1,0001,,,",
        "A82,C1,0001,,x",
        "",
    ]


def _generate_paths(rng: random.Random) -> list[dict]:
    def random_endpoint() -> list[str]:
        account = _pick_value(
            rng,
            [*ACCOUNTS, *[f"Z{number}" for number in range(60)]],
            EDGE_CASE_ACCOUNTS[1:],
        )
        return [
            f"C{rng.randrange(90)}",
            rng.choice(NAMES),
            account,
            rng.choice(["01", "02"]),
            "01/25",
        ]

    rows = []
    for _ in range(40):
        payee = random_endpoint()
        rows.append(
            dict(
                zip(
                    PATH.names,
                    [*random_endpoint(), rng.choice(AMOUNTS), *payee[2:], *payee[:2]],
                )
            )
        )
    return rows + rng.choices(rows, k=8)


def write_edge_case_dataset(folder: Path, seed: int = 1) -> str:
    """Write the edge-case dataset to ``folder`` and return its path."""
    rng = random.Random(seed)
    return write_dataset(
        folder,
        transfer_messages=_generate_messages(rng),
        transfer_history=_generate_history(rng),
        stored_paths=_generate_paths(rng),
        customer_lines=_generate_customer_lines(rng),
        account_lines=_generate_account_lines(rng),
        customer_lines_next=_generate_customer_lines(rng),
        account_lines_next=_generate_account_lines(rng),
    )
