"""Cypher script exports for loading a graph database that the cluster cannot reach."""

from pyspark.sql import DataFrame

from moneytrail.functions.cypher import ACCOUNT_MERGE, PATH_MERGE, render_with_literals
from moneytrail.operators.enrich import validate_accounts, enrich
from moneytrail.operators.outcomes import filter_valid
from moneytrail.session import cached
from moneytrail.sinks.quarantine import (
    ACCOUNT_GRAPH_STAGE,
    ENRICH_STAGE,
    Quarantine,
    build_message_rejects,
)


def export_path_statements(
    transfers: DataFrame, directory: DataFrame, path: str, quarantine: Quarantine
) -> DataFrame:
    """Write one full-path MERGE statement per transfer to new text files, and return the written lines."""
    with cached(transfers):
        return _export_statements(
            enrich(transfers, directory), PATH_MERGE, path, quarantine, ENRICH_STAGE
        )


def export_account_statements(
    transfers: DataFrame, path: str, quarantine: Quarantine
) -> DataFrame:
    """Write one account-to-account MERGE statement per transfer to new text files, and return the written lines."""
    with cached(transfers):
        return _export_statements(
            validate_accounts(transfers),
            ACCOUNT_MERGE,
            path,
            quarantine,
            ACCOUNT_GRAPH_STAGE,
        )


def _export_statements(
    df: DataFrame, template: str, path: str, quarantine: Quarantine, stage: str
) -> DataFrame:
    quarantine.add(build_message_rejects(df, stage))
    filter_valid(df).select(render_with_literals(template)).write.text(
        path, lineSep="\n"
    )
    return df.sparkSession.read.text(path, lineSep="\n").toDF("statement")
