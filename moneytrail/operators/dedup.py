"""Batch deduplication of redelivered messages. ``streaming.firsts`` applies the same rule to a stream."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moneytrail.operators.decode import decode
from moneytrail.operators.outcomes import filter_valid

MESSAGE_ID_ATTRIBUTE = "id"
MESSAGE_KEY = ("message_id",)
RECEIPT_ORDER = ("received_time", "delivery_id")


def message_id() -> Column:
    """Return the id the message was published with, or null if it has none."""
    return F.try_element_at("attributes", F.lit(MESSAGE_ID_ATTRIBUTE))


def extract_message_id(deliveries: DataFrame) -> DataFrame:
    """Replace ``attributes`` with ``message_id``, the only attribute the pipeline uses."""
    return deliveries.withColumn("message_id", message_id()).drop("attributes")


def deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Keep the first delivery received for each message id, plus all deliveries without an id.

    Uses an aggregation instead of a ranking window so that duplicates of a repeatedly redelivered
    message are combined before the shuffle. Each delivery without an id forms its own group.
    """
    df = extract_message_id(deliveries)
    fallback_key = F.when(F.col("message_id").isNull(), F.col("delivery_id")).alias(
        "_own_group"
    )
    sort_key = F.struct(*RECEIPT_ORDER)
    first_values = [
        F.min_by(name, sort_key).alias(name)
        for name in df.columns
        if name != "message_id"
    ]
    return df.groupBy("message_id", fallback_key).agg(*first_values).select(*df.columns)


def accepted_transfers(deliveries: DataFrame) -> DataFrame:
    """Deduplicate and decode deliveries, returning only the valid transfers."""
    return filter_valid(decode(deduplicate_deliveries(deliveries)))
