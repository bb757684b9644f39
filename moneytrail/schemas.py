"""Explicit schemas for all inputs and stored tables. Schema inference is never used."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def build_schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases``, followed by ``columns`` as nullable fields."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


# One delivery of a message. The message id is the attribute "id"; the id inside the payload is unrelated.
DELIVERY_SCHEMA = build_schema(
    delivery_id=LONG,
    payload=BinaryType(),
    attributes=MapType(STRING, STRING),
    publish_time=TIMESTAMP,
    received_time=TIMESTAMP,
)

# The JSON wire format, using the producer's field names. nameOrig and nameDest are account numbers.
TRANSFER = build_schema(
    id=INT,
    step=INT,
    type=STRING,
    amount=DOUBLE,
    nameOrig=STRING,
    oldbalanceOrg=DOUBLE,
    newbalanceOrig=DOUBLE,
    nameDest=STRING,
    oldbalanceDest=DOUBLE,
    newbalanceDest=DOUBLE,
    isFraud=INT,
    isFlaggedFraud=INT,
)

# Same fields as the wire format, but with 64-bit integers and step stored as a string.
WAREHOUSE_SCHEMA = build_schema(
    id=LONG,
    step=STRING,
    type=STRING,
    amount=DOUBLE,
    nameOrig=STRING,
    oldbalanceOrg=DOUBLE,
    newbalanceOrig=DOUBLE,
    nameDest=STRING,
    oldbalanceDest=DOUBLE,
    newbalanceDest=DOUBLE,
    isFraud=LONG,
    isFlaggedFraud=LONG,
)

# customer -OWNS-> account -TRANSFER_TO-> account <-OWNS- customer
PATH = build_schema(
    src_customer_id=STRING,
    src_customer_name=STRING,
    src_account=STRING,
    src_card=STRING,
    src_expiration=STRING,
    amount=DOUBLE,
    dst_account=STRING,
    dst_card=STRING,
    dst_expiration=STRING,
    dst_customer_id=STRING,
    dst_customer_name=STRING,
)

# account -TRANSFER_TO-> account
ACCOUNT_EDGE_SCHEMA = build_schema(
    src_account=STRING, dst_account=STRING, amount=DOUBLE
)

REJECT_SCHEMA = build_schema(
    stage=STRING, reason=STRING, message_id=STRING, raw=STRING, delivery_id=LONG
)

AUDIT_ENTRY_SCHEMA = build_schema(
    delivery_id=LONG, message_id=STRING, id=LONG, sentence=STRING
)
