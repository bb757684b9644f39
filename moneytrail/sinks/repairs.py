"""Table repair jobs. Each publishes a new version, so an interrupted job leaves the previous one intact."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moneytrail.operators.changes import apply_changes, diff_lookups
from moneytrail.operators.decode import decode
from moneytrail.operators.enrich import LOOKUP_FAILURES, enrich, with_doubts
from moneytrail.operators.lookups import Export
from moneytrail.operators.outcomes import filter_valid
from moneytrail.operators.paths import build_expected_paths, refresh_paths, to_paths
from moneytrail.sinks.graph_store import GraphStore
from moneytrail.sinks.quarantine import (
    ENRICH_STAGE,
    REBUILD_STAGE,
    Quarantine,
    build_message_rejects,
    build_warehouse_rejects,
)
from moneytrail.storage.scratch import materialize
from moneytrail.storage.tables import Table, store


def rebuild_graph(
    history: DataFrame, directory: DataFrame, graph: GraphStore, quarantine: Quarantine
) -> DataFrame:
    """Rebuild the graph from the warehouse and return its paths with their ``transfers``.

    Rows that produce no path are quarantined, replacing the rejects from any previous rebuild.
    """
    with with_doubts(history, directory) as flagged_df:
        rejects_df = build_warehouse_rejects(
            enrich(flagged_df.filter("in_doubt"), directory), REBUILD_STAGE
        )
        quarantine.exchange(F.col("stage") == REBUILD_STAGE, rejects_df)
    return store(build_expected_paths(history, directory), graph.path)


def refresh_graph(graph: GraphStore, directory: DataFrame) -> DataFrame:
    """Update names, owners and cards across the graph. See ``refresh_paths`` for details."""
    return store(refresh_paths(graph.read(), directory), graph.path)


def replay_rejects(
    quarantine: Quarantine, directory: DataFrame, graph: GraphStore
) -> DataFrame:
    """Retry the transfers whose lookups failed, and return them with ``old_reason`` and the new ``reason``.

    The graph is written before the quarantine, so a failure between the two writes loses no data.
    """
    is_retryable = (F.col("stage") == ENRICH_STAGE) & F.col("reason").isin(
        *LOOKUP_FAILURES
    )
    retryable_df = quarantine.table.read().filter(is_retryable)
    messages_df = retryable_df.selectExpr(
        "delivery_id", "message_id", "reason AS old_reason", "binary(raw) AS payload"
    )
    retried_df = materialize(enrich(filter_valid(decode(messages_df)), directory))
    graph.merge(to_paths(retried_df))
    quarantine.exchange(is_retryable, build_message_rejects(retried_df, ENRICH_STAGE))
    return retried_df


def sync_lookup(table: Table, source_df: DataFrame, spec: Export) -> DataFrame:
    """Apply inserts, updates and deletes so the lookup table matches ``source_df``, and return the changes."""
    changes_df = materialize(diff_lookups(table.read(), source_df, spec))
    table.replace(apply_changes(table.read(), changes_df, spec))
    return changes_df
