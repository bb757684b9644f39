"""Human-readable audit trail linking each transfer to its source message."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moneytrail.functions.amounts import shortest_text

# Existing log searches depend on this exact wording. Placeholders: origin, destination, amount.
AUDIT_MESSAGE_TEMPLATE = "Transaction happened from %s to %s, with amount :%s"


def build_audit_entries(transfers: DataFrame) -> DataFrame:
    """Build one audit entry per transfer. A null account is rendered as the string "null"."""
    audit_message = F.format_string(
        AUDIT_MESSAGE_TEMPLATE, "nameOrig", "nameDest", shortest_text(F.col("amount"))
    )
    return transfers.select(
        "delivery_id",
        "message_id",
        F.col("id").cast("long"),
        audit_message.alias("sentence"),
    )
