"""Raw message archive for replaying any time range of the topic."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moneytrail.functions.clock import utc_hour_label
from moneytrail.streaming.runner import build_trigger_kwargs


def start_archive(
    deliveries: DataFrame, path: str, trigger: timedelta | None = timedelta(minutes=1)
) -> StreamingQuery:
    """Stream raw deliveries to Parquet, partitioned by UTC ``publish_hour``.

    The file sink's metadata log gives exactly-once output across restarts. The log is only valid
    with its matching checkpoint, so the checkpoint is stored inside the archive directory.
    """
    return (
        deliveries.withColumn("publish_hour", utc_hour_label(F.col("publish_time")))
        .writeStream.partitionBy("publish_hour")
        .option("checkpointLocation", f"{path}/_progress")
        .trigger(**build_trigger_kwargs(trigger))
        .start(path, format="parquet")
    )
