"""Incremental connected components of customers and accounts, updated as paths are merged."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moneytrail.graph.adjacency import get_vertices
from moneytrail.graph.components import scoped_connected_components, relabel_edges
from moneytrail.graph.entities import (
    build_entity_links,
    get_entity_key,
    get_vertex_label,
)
from moneytrail.operators.enrich import enrich, filter_to_batch_accounts
from moneytrail.operators.joins import join_lookup, prefilter_by_batch
from moneytrail.operators.outcomes import filter_valid
from moneytrail.operators.paths import to_paths
from moneytrail.schemas import STRING, build_schema
from moneytrail.sinks.graph_store import GraphStore
from moneytrail.storage.scratch import ScratchSpace
from moneytrail.storage.tables import KeyedTable, Table
from moneytrail.streaming.monitor import Monitor
from moneytrail.streaming.runner import get_batch_label

_BOOTSTRAP_BATCH_ID = -1


class GraphComponents(Monitor):
    """Merges each batch's paths into ``graph`` and incrementally updates its connected components.

    Components merge but never split, so each batch only processes the small contracted graph of the
    components it affects. Each vertex is written to ``members`` once, with its component id at that
    time. The ``output`` table maps each superseded id to its current one, so merging two large
    components writes a single row.
    """

    output_mode = "append"

    def __init__(
        self, spark: SparkSession, folder: str, graph: GraphStore, directory: DataFrame
    ):
        super().__init__(spark, folder)
        self.graph = graph
        self.directory = directory
        self.members = Table(
            spark,
            f"{folder}/members",
            build_schema(vertex=STRING, component=STRING, old_component=STRING),
        )
        self.output = KeyedTable(
            spark,
            f"{folder}/renames",
            build_schema(component=STRING, name=STRING),
            ["component"],
        )
        if not self.members.has(_BOOTSTRAP_BATCH_ID):
            with ScratchSpace(spark) as scratch:
                initial_members = scoped_connected_components(
                    scratch, build_entity_links(graph.read())
                )
                self.members.append(
                    initial_members.withColumn("old_component", F.col("component")),
                    _BOOTSTRAP_BATCH_ID,
                )

    def plan(self, stream: DataFrame) -> DataFrame:
        return filter_valid(stream).select(
            "delivery_id", "nameOrig", "nameDest", "amount"
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with ScratchSpace(self.spark) as scratch:
            paths = scratch.save(
                to_paths(
                    enrich(batch, filter_to_batch_accounts(batch, self.directory))
                ).distinct()
            )
            self.graph.merge(paths, get_batch_label(batch, batch_id))

            edges = build_entity_links(paths)
            existing_renames = scratch.save(self.output.read())
            batch_vertices = get_vertices(edges)
            stored_members = prefilter_by_batch(
                self.members.read(), batch_vertices, ["vertex"]
            )
            existing_members = scratch.save(
                _apply_component_renames(stored_members, existing_renames)
            )
            contracted_edges = relabel_edges(
                edges, existing_members.select("vertex", "component")
            ).filter("src != dst")
            merged_components = scoped_connected_components(
                scratch, contracted_edges
            ).filter("vertex != component")
            batch_renames = scratch.save(
                merged_components.selectExpr("vertex AS component", "component AS name")
            )

            new_members = batch_vertices.join(existing_members, "vertex", "left_anti")
            new_members = new_members.selectExpr(
                "vertex", "vertex AS component", "NULL AS old_component"
            )
            self.members.append(
                _apply_component_renames(new_members, batch_renames), batch_id
            )
            new_renames = batch_renames.join(
                existing_members.select("component").distinct(),
                "component",
                "left_semi",
            )
            updated_renames = join_lookup(
                existing_renames, batch_renames.toDF("name", "new_name"), "name"
            ).select("component", "new_name")
            self.output.upsert(new_renames.union(updated_renames), batch_id)

    def result(self) -> DataFrame:
        return _apply_component_renames(self.members.read(), self.output.read()).select(
            get_vertex_label("vertex").alias("label"),
            get_entity_key("vertex").alias("entity_key"),
            get_entity_key("component").alias("component"),
            get_entity_key("old_component").alias("old_component"),
        )


def _apply_component_renames(members: DataFrame, renames: DataFrame) -> DataFrame:
    joined = join_lookup(members, renames, "component", "left")
    return joined.withColumn("component", F.coalesce("name", "component")).drop("name")
