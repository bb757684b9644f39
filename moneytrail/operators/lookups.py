"""Parse the customer and account exports into lookup tables with unique keys.

The files are comma-delimited with no quoting, trimming or header, which is why Spark's
CSV reader is not used. Trailing empty fields are ignored.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moneytrail.operators.joins import can_broadcast, join_lookup
from moneytrail.schemas import STRING, build_schema
from moneytrail.storage.scratch import materialize


@dataclass(frozen=True)
class Export:
    """Layout of an export file: a key, followed by required fields and then optional ones."""

    entity: str
    stage: str
    key: str
    fields: tuple[str, ...]
    optional_cells: Mapping[str, int] = field(default_factory=dict)

    @property
    def columns(self) -> tuple[str, ...]:
        """The key and the required fields, in file order."""
        return (self.key, *self.fields)

    @property
    def schema(self) -> StructType:
        """The schema of the lookup table."""
        return build_schema(**dict.fromkeys(self.columns, STRING))


CUSTOMERS = Export(
    entity="customer",
    stage="customers",
    key="customer_id",
    fields=("customer_name",),
    optional_cells={"address": 2, "birthday": 3, "yearly_income": 4, "country": 5},
)
ACCOUNTS = Export(
    entity="account",
    stage="accounts",
    key="account_number",
    fields=("customer_id", "card_number", "expiration"),
)


def _split(lines: DataFrame, spec: Export) -> DataFrame:
    """Split each line into named columns, all null if the line has too few fields."""
    positions = {name: index for index, name in enumerate(spec.columns)} | dict(
        spec.optional_cells
    )
    is_complete = F.size("_cells") >= len(spec.columns)
    return lines.selectExpr(
        "line", "split(trim(TRAILING ',' FROM line), ',') AS _cells"
    ).select(
        "line",
        *[
            F.when(is_complete, F.get("_cells", index)).alias(name)
            for name, index in positions.items()
        ]
    )


def validate_lines(lines: DataFrame, spec: Export) -> DataFrame:
    """Parse each line's required fields and add a rejection ``reason``: ``short_line``, ``duplicate_key`` or null.

    All lines with a duplicate key are rejected, since there is no way to tell which one is correct.
    """
    parsed = _split(lines, spec).select("line", *spec.columns)
    duplicate_keys = (
        parsed.groupBy(spec.key)
        .agg(F.count("*").alias("_lines"))
        .filter(F.col("_lines") > 1)
    )
    if not can_broadcast(duplicate_keys):
        # Materialize for an accurate size estimate. A small result can be broadcast to avoid shuffling the lines.
        duplicate_keys = materialize(duplicate_keys)
    reason = F.when(F.col(spec.key).isNull(), "short_line").when(
        F.col("_lines") > 1, "duplicate_key"
    )
    flagged = join_lookup(parsed, duplicate_keys, spec.key, "left")
    return flagged.select("line", *spec.columns, reason.alias("reason"))


def to_lookup(lines: DataFrame, spec: Export) -> DataFrame:
    """Build a lookup from the lines ``validate_lines`` accepts, including optional fields, in a single shuffle."""
    by_key = _split(lines, spec).groupBy(spec.key)
    key_counts = by_key.agg(
        F.count(spec.key).alias("_lines"), F.min("line").alias("line")
    )
    return _split(key_counts.filter(F.col("_lines") == 1), spec).drop("line")


def build_account_directory(accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Return each account with its card and owner; ``customer_name`` is null if the owner is unknown.

    Pre-joining the two lookups reduces the joins per transfer from four to two.
    """
    cards = accounts.select(
        F.col("account_number").alias("account"),
        F.col("card_number").alias("card"),
        "expiration",
        "customer_id",
    )
    return join_lookup(
        cards, customers.select(*CUSTOMERS.columns), "customer_id", "left"
    )
