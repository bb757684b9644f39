"""Money transfers on Spark: streaming ingest, ownership graph, warehouse and fraud analytics."""

from moneytrail.session import build_session
from moneytrail.sinks.graph_database import GraphDatabase
from moneytrail.sinks.graph_store import GraphStore
from moneytrail.sinks.quarantine import Quarantine
from moneytrail.sinks.warehouse import Warehouse
from moneytrail.sources.exports import ExportFiles
from moneytrail.sources.messages import FolderSource, KafkaSource
from moneytrail.streaming.ingest import Ingest, IngestSettings

__all__ = [
    "ExportFiles",
    "FolderSource",
    "GraphDatabase",
    "GraphStore",
    "Ingest",
    "IngestSettings",
    "KafkaSource",
    "Quarantine",
    "Warehouse",
    "build_session",
]
__version__ = "0.1.0"
