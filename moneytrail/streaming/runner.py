"""Helpers for starting and stopping streaming queries."""

import logging
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from moneytrail.functions.clock import to_interval_string
from moneytrail.session import configured

log = logging.getLogger(__name__)

DEFAULT_TRIGGER = timedelta(milliseconds=500)
# Start each micro-batch as soon as input is available.
CONTINUAL_BATCH_TRIGGER = timedelta(0)

# Default to RocksDB because state such as seen message ids outgrows the heap. Session settings take precedence.
_DEFAULT_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Stateful streams disable adaptive query execution, but the batch jobs in the handler need it to
# split skewed joins and to avoid writing one small file per shuffle partition.
_BATCH_HANDLER_CONF = {"spark.sql.adaptive.enabled": "true"}


def build_trigger_kwargs(trigger: timedelta | None) -> dict[str, object]:
    """Return kwargs for a processing-time trigger, or for ``availableNow`` if ``trigger`` is None."""
    return (
        {"availableNow": True}
        if trigger is None
        else {"processingTime": to_interval_string(trigger)}
    )


def start_stream(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint_path: str,
    trigger: timedelta | None = DEFAULT_TRIGGER,
    output_mode: str = "update",
) -> StreamingQuery:
    """Start a query that passes each micro-batch and its id to ``handler``, checkpointing to ``checkpoint_path``.

    The last batch may be replayed after a restart, so handlers must be idempotent.
    """
    spark = stream.sparkSession
    missing_conf = {
        key: value
        for key, value in _DEFAULT_STATE_STORE_CONF.items()
        if spark.conf.get(key, None) is None
    }

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        start_time = time.monotonic()
        with configured(batch.sparkSession, _BATCH_HANDLER_CONF):
            handler(batch, batch_id)
        log.info(
            "wrote batch %d of %s in %.1f s",
            batch_id,
            checkpoint_path,
            time.monotonic() - start_time,
        )

    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint_path
    )
    # A query copies the session config on start, so the caller's config can be restored afterwards.
    with configured(spark, missing_conf):
        return (
            writer.trigger(**build_trigger_kwargs(trigger))
            .foreachBatch(process_batch)
            .start()
        )


def get_batch_label(batch: DataFrame, batch_id: int) -> str:
    """Return a micro-batch label that is stable across restarts and unique across checkpoints."""
    query_id = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    if query_id is None:
        raise RuntimeError(
            "batch labels exist only inside the handler of a streaming query"
        )
    return f"{query_id}-{batch_id:010d}"


@contextmanager
def running(query: StreamingQuery) -> Iterator[StreamingQuery]:
    """Yield ``query`` and drain its remaining input on normal exit. The query is always stopped."""
    try:
        yield query
        query.processAllAvailable()
    finally:
        query.stop()
