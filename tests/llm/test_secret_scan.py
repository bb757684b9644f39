"""Secret scanning tests. All keys, passwords and digests are synthetic."""

import random
import string

import pytest

from moneytrail.llm.secret_scan import (
    find_candidates,
    scan_secrets,
    train_secret_filter,
)
from tests.llm.corpora import make_documents_df, table

LABELLED_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)
HEX_TOKEN = "3f9a1c07be52d8e46a0b7c91f5d23e68a4b1c0d9"


def make_findings(seed, count):
    """Yield six kinds of labelled finding, so that value, preceding context and path each determine some labels."""
    rng = random.Random(seed)
    for i in range(count):
        key = "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randrange(20, 44))
        )
        digest = f"{rng.getrandbits(160):040x}"
        placeholder = "_".join(
            rng.sample(["your", "api", "key", "example", "token", "here", "value"], 4)
        )
        value, name, path, is_secret = [
            (key, "password", "app/settings.py", True),
            (digest, "token", "app/settings.py", True),
            (key, "token", None, True),
            (digest, "commit", "app/settings.py", False),
            (placeholder, "password", "app/settings.py", False),
            (key, "token", "tests/fixtures.py", False),
        ][i % 6]
        yield value, f'{rng.choice(["set", "the", "and"])} {name} = "', '" is used', path, is_secret


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [("no label", "", "", "", None), (None, None, None, None, False)]
    return train_secret_filter(
        table(spark, [*make_findings(0, 900), *invalid_rows], LABELLED_SCHEMA),
        max_findings=600,
        trees=15,
    )


def test_classifies_held_out_findings_accurately(spark, model):
    scored = model.score(table(spark, make_findings(1, 600), LABELLED_SCHEMA)).collect()
    assert sum((row.score >= 0.5) == row.is_secret for row in scored) >= 0.98 * 600


def test_prediction_depends_on_context_and_path(spark, model):
    key = "q7Zk2LmX9vB4nR8tY1cW5hJ3"
    rows = [
        (1, f'the token = "{HEX_TOKEN}" is used', None, "app/settings.py"),
        (2, f'the commit = "{HEX_TOKEN}" is used', None, "app/settings.py"),
        (3, f'the token = "{key}" is used', None, "app/settings.py"),
        (4, f'the token = "{key}" is used', None, "tests/fixtures.py"),
        (5, 'the password = "your_token_value_here" is used', None, "app/settings.py"),
    ]
    predictions = {
        row.doc_id: row.is_secret
        for row in scan_secrets(make_documents_df(spark, rows), model).collect()
    }
    assert predictions == {1: True, 2: False, 3: True, 4: False, 5: False}


def test_rules_match_each_value_once_and_ignore_prose(spark):
    pem = "-----BEGIN {0}-----\n{1}\n-----END {0}-----".format(
        "RSA PRIVATE KEY", HEX_TOKEN
    )
    text = f"é {pem} db://me:hunter22@host PASS=s3cr3t!pw x: 'quoted-value' ({HEX_TOKEN}) counterrevolutionaries: plain"
    candidates = find_candidates(make_documents_df(spark, [(1, text)])).collect()
    assert [(row.rule, row.value) for row in candidates] == [
        ("private_key", pem),
        ("url_password", "hunter22"),
        ("assignment", "s3cr3t!pw"),
        ("assignment", "quoted-value"),
        ("long_token", HEX_TOKEN),
    ]
    assert all(
        text[row.start : row.end] == row.value
        and text[: row.start].endswith(row.before)
        for row in candidates
    )


def test_handles_edge_cases(spark, model):
    leak = f'the token = "{HEX_TOKEN}"'
    rows = [
        (1, None),
        (2, ""),
        (None, leak),
        (3, leak),
        (3, leak),
        (4, "word " * 300_000 + leak),
        (5, "a1" * 50_000),
    ]
    findings = scan_secrets(make_documents_df(spark, rows), model).collect()
    assert [(row.doc_id, row.start) for row in findings] == [
        (None, 13),
        (3, 13),
        (3, 13),
        (4, 1_500_013),
        (5, 0),
    ]
    assert all(row.is_secret for row in findings[:4])


def test_handles_empty_input(spark, model):
    assert scan_secrets(make_documents_df(spark, []), model).collect() == []


@pytest.mark.parametrize("rows", [[], [("value", "", "", "", True)]])
def test_training_requires_both_classes(spark, rows):
    with pytest.raises(ValueError, match="both"):
        train_secret_filter(table(spark, rows, LABELLED_SCHEMA))
