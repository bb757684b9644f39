"""All customer and card data in these tests is synthetic."""

import pytest

from moneytrail.operators.lookups import ACCOUNTS, CUSTOMERS, validate_lines
from moneytrail.operators.outcomes import filter_valid
from moneytrail.plans.ingest.jobs import customer_snapshot_load
from moneytrail.session import configured
from moneytrail.sinks.quarantine import Quarantine, RejectedInputError
from moneytrail.sinks.repairs import sync_lookup
from moneytrail.sources.datasets import Dataset
from moneytrail.sources.exports import read_lines, snapshot_export
from moneytrail.storage.tables import Table
from tests.builders import LINE_SCHEMA, make_df, write_dataset
from tests.compare import assert_rows


def test_customer_lines_are_split_without_quoting_or_trimming(spark):
    expected = [
        ("customer_id,customer_name", "customer_id", "customer_name", None),
        ('C4,"Doe, J",x', "C4", '"Doe', None),
        ("C5,,x", "C5", "", None),
        ("C6, Eve", "C6", " Eve", None),
        ("C6,", None, None, "short_line"),
        ("", None, None, "short_line"),
        ("", None, None, "short_line"),
        ("C1,Ada", "C1", "Ada", "duplicate_key"),
        ("C1,Ada", "C1", "Ada", "duplicate_key"),
        ("c1,Ada", "c1", "Ada", None),
    ]
    assert_rows(
        validate_lines(
            make_df(spark, [row[0] for row in expected], LINE_SCHEMA), CUSTOMERS
        ),
        expected,
    )


@pytest.mark.parametrize(("limit", "is_shuffled"), [("8k", False), (-1, True)])
def test_large_export_is_shuffled_only_if_duplicate_keys_cannot_be_broadcast(
    spark, tmp_path, limit, is_shuffled
):
    invalid_rows = [("C1,Ada", "duplicate_key")] * 2 + [
        (line, "short_line") for line in ("C2", "", None, None)
    ]
    valid_rows = [(f"C{i},Bo", None) for i in range(2, 5_000)]
    dataset = write_dataset(
        tmp_path,
        customer_lines=[{"line": line} for line, _ in invalid_rows + valid_rows],
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        validated_df = validate_lines(
            Dataset(spark, dataset).lines(CUSTOMERS), CUSTOMERS
        )
        assert (
            "hashpartitioning"
            in validated_df._jdf.queryExecution().executedPlan().toString()
        ) == is_shuffled
        assert_rows(validated_df.select("line", "reason"), invalid_rows + valid_rows)
        assert validate_lines(
            Dataset(spark, dataset).lines(ACCOUNTS), ACCOUNTS
        ).isEmpty()


@pytest.mark.parametrize(
    "export", [CUSTOMERS, ACCOUNTS], ids=lambda export: export.stage
)
class TestBothExports:
    def test_lookup_contains_exactly_the_valid_lines(
        self, spark, awkward_dataset, export
    ):
        dataset = Dataset(spark, awkward_dataset)
        valid_df = filter_valid(validate_lines(dataset.lines(export), export)).drop(
            "line"
        )
        assert_rows(dataset.lookup(export).select(*export.columns), valid_df)

    def test_sync_lookup_matches_next_export_and_is_idempotent(
        self, spark, awkward_dataset, tmp_path, export
    ):
        dataset = Dataset(spark, awkward_dataset)
        lookup_table = Table(spark, str(tmp_path), export.schema)
        lookup_table.replace(dataset.lookup(export))
        next_export_df = dataset.lookup(export, next_export=True)
        assert sync_lookup(lookup_table, next_export_df, export).count() > 0
        assert_rows(lookup_table.read(), next_export_df.select(*export.columns))
        assert sync_lookup(lookup_table, next_export_df, export).count() == 0


def test_snapshot_of_crlf_file_ignores_later_changes(spark, tmp_path):
    csv_path = tmp_path / "customers.csv"
    csv_path.write_bytes(b"C1,Ada\r\nC2,B\xffo\r\n")
    quarantine = Quarantine(spark, str(tmp_path / "rejects"))
    snapshot_df = snapshot_export(
        read_lines(spark, str(csv_path)),
        CUSTOMERS,
        str(tmp_path / "lookups"),
        quarantine,
    )
    csv_path.write_text("C3,Cy\n")
    assert_rows(snapshot_df.select(*CUSTOMERS.columns), [("C1", "Ada"), ("C2", "B�o")])


def test_strict_load_fails_without_exposing_card_numbers(spark, tmp_path):
    lines_df = make_df(spark, ["A1,C1,0000111122223333"], LINE_SCHEMA)
    strict_quarantine = Quarantine(spark, str(tmp_path / "rejects"), strict=True)
    with pytest.raises(RejectedInputError) as exc_info:
        snapshot_export(
            lines_df, ACCOUNTS, str(tmp_path / "lookups"), strict_quarantine
        )
    assert str(exc_info.value) == "accounts: 1 x short_line"


@pytest.mark.parametrize("order", [1, -1])
def test_leading_byte_order_mark_is_preserved_regardless_of_line_order(
    spark, tmp_path, order
):
    lines = ["\N{BYTE ORDER MARK}C1,Ada", "C1,Bo"][::order]
    loaded_df = customer_snapshot_load(
        spark, write_dataset(tmp_path, customer_lines=lines)
    )
    assert_rows(loaded_df.select("line", "reason"), [(line, None) for line in lines])
