"""Message sources. All return deliveries with the same schema, for both streaming and batch reads."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol, runtime_checkable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moneytrail.schemas import DELIVERY_SCHEMA

_KAFKA_PARTITION_BITS = 16


@runtime_checkable
class MessageSource(Protocol):
    """Interface for reading a topic of transfer messages."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream deliveries as they arrive."""

    def batch(self, spark: SparkSession) -> DataFrame:
        """Read all retained deliveries as a batch."""


@dataclass(frozen=True)
class FolderSource:
    """Source for Parquet files of deliveries, written under ``path`` by a subscriber or the message archive."""

    path: str
    max_bytes_per_trigger: int | None = None

    def __post_init__(self) -> None:
        if not self.path:
            raise ValueError("the message folder must not be empty")

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream deliveries as their files arrive, oldest file first."""
        reader = spark.readStream.schema(DELIVERY_SCHEMA).option(
            "recursiveFileLookup", True
        )
        if self.max_bytes_per_trigger:
            reader = reader.option("maxBytesPerTrigger", self.max_bytes_per_trigger)
        return reader.parquet(self.path)

    def batch(self, spark: SparkSession) -> DataFrame:
        """Read all deliveries under ``path`` as a batch."""
        return (
            spark.read.schema(DELIVERY_SCHEMA)
            .option("recursiveFileLookup", True)
            .parquet(self.path)
        )


@dataclass(frozen=True)
class KafkaSource:
    """Source for one Kafka topic, with record headers mapped to attributes. Requires Spark's Kafka connector."""

    servers: str
    topic: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        if not self.servers or not self.topic or "," in self.topic:
            raise ValueError("a Kafka source needs servers and exactly one topic")

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream deliveries, starting from the earliest offset by default."""
        return from_kafka(
            spark.readStream.format("kafka").options(**self._options()).load()
        )

    def batch(self, spark: SparkSession) -> DataFrame:
        """Read all retained records as a batch."""
        return from_kafka(spark.read.format("kafka").options(**self._options()).load())

    def _options(self) -> dict[str, str]:
        required = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "includeHeaders": "true",
        }
        return {"startingOffsets": "earliest", **self.options, **required}


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka records to deliveries stamped with the batch time. Duplicate headers keep their last value."""

    def get_last_header_value(key: Column) -> Column:
        last_header = F.element_at(
            F.filter("headers", lambda header: header["key"] == key), -1
        )
        return last_header["value"].cast("string")

    header_keys = F.array_distinct("headers.key")
    return records.select(
        (F.shiftleft("offset", _KAFKA_PARTITION_BITS) + F.col("partition")).alias(
            "delivery_id"
        ),
        F.col("value").alias("payload"),
        F.map_from_arrays(
            header_keys, F.transform(header_keys, get_last_header_value)
        ).alias("attributes"),
        F.col("timestamp").alias("publish_time"),
        F.current_timestamp().alias("received_time"),
    )
