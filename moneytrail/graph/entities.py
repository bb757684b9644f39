"""Connected components of customers and accounts in the stored graph.

A vertex id combines a label and a key, such as ``Account:A17``. Accounts sort before
customers, so the smallest vertex of a component is its smallest account.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moneytrail.graph.components import connected_components
from moneytrail.operators.paths import ACCOUNT, CUSTOMER


def build_entity_links(paths: DataFrame) -> DataFrame:
    """Explode each path into two ownership edges and one transfer edge."""

    def build_edge(src_label: str, src_col: str, dst_col: str) -> Column:
        return F.struct(
            F.concat(F.lit(f"{src_label}:"), src_col).alias("src"),
            F.concat(F.lit(f"{ACCOUNT}:"), dst_col).alias("dst"),
        )

    edges = F.array(
        build_edge(CUSTOMER, "src_customer_id", "src_account"),
        build_edge(CUSTOMER, "dst_customer_id", "dst_account"),
        build_edge(ACCOUNT, "src_account", "dst_account"),
    )
    return paths.select(F.inline(edges))


def get_vertex_label(vertex_col: str) -> Column:
    """Extract the label from a vertex id column."""
    return F.substring_index(vertex_col, ":", 1)


def get_entity_key(vertex_col: str) -> Column:
    """Extract the customer id or account number from a vertex id column."""
    return F.substr(vertex_col, F.instr(vertex_col, ":") + 1)


def find_entity_components(paths: DataFrame) -> DataFrame:
    """Return each customer and account with its ``component`` and that component's vertex count per label."""
    count_exprs = [
        F.count_if(get_vertex_label("vertex") == label).alias(name)
        for label, name in ((CUSTOMER, "customers"), (ACCOUNT, "accounts"))
    ]
    return connected_components(build_entity_links(paths), *count_exprs).select(
        get_vertex_label("vertex").alias("label"),
        get_entity_key("vertex").alias("entity_key"),
        get_entity_key("component").alias("component"),
        "customers",
        "accounts",
    )
