"""The stored graph, one row per ownership path, and the vertex and edge tables derived from it.

The merge key is the entire path: identical payments between the same endpoints share one path. Any
difference, even in the amount alone, creates a separate path with its own four vertices.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moneytrail.functions.amounts import graph_amount, is_finite
from moneytrail.operators.enrich import ENDPOINTS, join_on_endpoints, with_endpoints
from moneytrail.operators.outcomes import filter_valid
from moneytrail.schemas import ACCOUNT_EDGE_SCHEMA, PATH

# Vertex labels and relationship types of the graph.
CUSTOMER = "Customer"
ACCOUNT = "Account"
OWNS = "OWNS"
TRANSFER_TO = "TRANSFER_TO"

_ENDPOINT_PROPERTIES = ("card", "expiration", "customer_id", "customer_name")


def _round_amounts(df: DataFrame) -> DataFrame:
    return df.withColumn("amount", graph_amount(F.col("amount")))


def _filter_resolved_accounts(directory: DataFrame) -> DataFrame:
    return directory.filter(F.col("customer_name").isNotNull())


def to_paths(enriched: DataFrame) -> DataFrame:
    """Return one path per valid transfer from ``enrich``, without deduplicating."""
    return _round_amounts(filter_valid(enriched)).select(*PATH.names)


def to_account_edges(validated: DataFrame) -> DataFrame:
    """Return one edge per valid transfer from ``validate_accounts``, without deduplicating."""
    return _round_amounts(filter_valid(validated)).select(*ACCOUNT_EDGE_SCHEMA.names)


def build_expected_paths(transfers: DataFrame, directory: DataFrame) -> DataFrame:
    """Return the distinct paths of ``transfers``, each with its transfer count in ``transfers``.

    The accounts determine the other path columns, so rows are aggregated before the join widens them.
    """
    finite_transfers = with_endpoints(transfers).filter(is_finite(F.col("amount")))
    edge_counts = (
        _round_amounts(finite_transfers)
        .groupBy(*ACCOUNT_EDGE_SCHEMA.names)
        .agg(F.count("*").alias("transfers"))
    )
    return join_on_endpoints(
        edge_counts,
        _filter_resolved_accounts(directory),
        "inner",
        frequencies_from=finite_transfers,
    ).select(*PATH.names, "transfers")


def compare_paths(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the paths that are ``missing``, ``unexpected`` or ``repeated`` in the stored graph."""
    combined = expected.withColumn("copies", F.lit(0)).unionByName(
        stored.withColumns({"transfers": F.lit(0), "copies": F.lit(1)})
    )
    totals = combined.groupBy(*PATH.names).agg(
        F.sum("transfers").alias("transfers"), F.sum("copies").alias("copies")
    )
    status = (
        F.when(F.col("copies") == 0, "missing")
        .when(F.col("transfers") == 0, "unexpected")
        .when(F.col("copies") > 1, "repeated")
    )
    return totals.select(
        *PATH.names, status.alias("status"), "transfers", "copies"
    ).dropna(subset="status")


def refresh_paths(paths: DataFrame, directory: DataFrame) -> DataFrame:
    """Update each endpoint with its current card and owner, then deduplicate the paths.

    Endpoints that the directory cannot fully resolve are left unchanged. ``source_rows`` counts the
    stored rows merged into each path, and ``changed_rows`` counts how many of those were updated.
    """
    current_properties = _filter_resolved_accounts(directory).select(
        "account", F.struct(*_ENDPOINT_PROPERTIES).alias("now")
    )
    updates = {
        f"{endpoint}_{name}": F.coalesce(f"{endpoint}_now.{name}", f"{endpoint}_{name}")
        for endpoint in ENDPOINTS
        for name in _ENDPOINT_PROPERTIES
    }
    has_changed = F.array(*updates.values()) != F.array(*updates)
    return (
        join_on_endpoints(paths, current_properties)
        .withColumns({**updates, "changed": has_changed})
        .groupBy(*PATH.names)
        .agg(
            F.count("*").alias("source_rows"),
            F.count_if("changed").alias("changed_rows"),
        )
    )


def _vertex_struct(label: str, key_col: str, **properties: str) -> Column:
    property_cols = [
        (
            F.col(properties[name])
            if name in properties
            else F.lit(None).cast("string")
        ).alias(name)
        for name in ("name", "card_number", "expiration")
    ]
    return F.struct(
        F.lit(label).alias("label"), F.col(key_col).alias("entity_key"), *property_cols
    )


def _vertices_by_role() -> dict[str, Column]:
    vertices = {}
    for endpoint in ENDPOINTS:
        vertices[f"{endpoint}_customer"] = _vertex_struct(
            CUSTOMER, f"{endpoint}_customer_id", name=f"{endpoint}_customer_name"
        )
        vertices[f"{endpoint}_account"] = _vertex_struct(
            ACCOUNT,
            f"{endpoint}_account",
            card_number=f"{endpoint}_card",
            expiration=f"{endpoint}_expiration",
        )
    return vertices


def _edges(vertices: dict[str, Column]) -> Column:
    """Explode a path into three edge rows of ``relationship``, ``amount``, ``start`` and ``end``."""

    def edge_struct(relationship: str, start_role: str, end_role: str) -> Column:
        amount = (
            F.col("amount")
            if relationship == TRANSFER_TO
            else F.lit(None).cast("double")
        )
        return F.struct(
            F.lit(relationship).alias("relationship"),
            amount.alias("amount"),
            vertices[start_role].alias("start"),
            vertices[end_role].alias("end"),
        )

    return F.inline(
        F.array(
            edge_struct(OWNS, "src_customer", "src_account"),
            edge_struct(TRANSFER_TO, "src_account", "dst_account"),
            edge_struct(OWNS, "dst_customer", "dst_account"),
        )
    )


def assign_path_ids(paths: DataFrame) -> DataFrame:
    """Deduplicate paths and add a deterministic ``path_id`` hashed from the path columns."""
    return paths.distinct().withColumn(
        "path_id", F.sha2(F.to_json(F.struct(*PATH.names)), 256)
    )


def _path_scoped_vertices() -> dict[str, Column]:
    return {
        role: vertex.withField("vertex", F.concat("path_id", F.lit(f":{role}")))
        for role, vertex in _vertices_by_role().items()
    }


def build_path_vertices(paths_with_ids: DataFrame) -> DataFrame:
    """Return four vertices per path from ``assign_path_ids``. Paths never share vertices."""
    return paths_with_ids.select(F.inline(F.array(*_path_scoped_vertices().values())))


def build_path_edges(paths_with_ids: DataFrame) -> DataFrame:
    """Return three edges per path from ``assign_path_ids``, with the ids and properties of both vertices."""
    return paths_with_ids.select(_edges(_path_scoped_vertices())).selectExpr(
        "start.vertex AS from_vertex",
        "end.vertex AS to_vertex",
        "relationship",
        "amount",
        "start.label AS from_label",
        "start.entity_key AS from_key",
        "start.name AS from_name",
        "start.card_number AS from_card",
        "start.expiration AS from_expiration",
        "end.entity_key AS to_account",
        "end.card_number AS to_card",
        "end.expiration AS to_expiration",
    )


def build_entity_vertices(paths: DataFrame) -> DataFrame:
    """Return one vertex per customer and account, using its most frequent property set across path endpoints."""
    path_vertices = paths.distinct().select(
        F.inline(F.array(*_vertices_by_role().values()))
    )
    versions = path_vertices.groupBy(*path_vertices.columns).agg(
        F.count("*").alias("ends")
    )
    sort_key = F.struct(-F.col("ends"), "name", "card_number", "expiration")
    return (
        versions.groupBy("label", "entity_key")
        .agg(
            F.min(sort_key).alias("best"),
            F.count("*").alias("versions"),
            F.sum("ends").alias("path_ends"),
        )
        .select(
            "label",
            "entity_key",
            "best.name",
            "best.card_number",
            "best.expiration",
            "versions",
            "path_ends",
        )
    )


def build_entity_edges(paths: DataFrame) -> DataFrame:
    """Return the distinct edges between entity vertices, with the number of path edges merged into each."""
    return (
        paths.distinct()
        .select(_edges(_vertices_by_role()))
        .groupBy(
            "relationship",
            F.col("start.entity_key").alias("from_key"),
            F.col("end.entity_key").alias("to_key"),
            "amount",
        )
        .agg(F.count("*").alias("merged_edges"))
    )
