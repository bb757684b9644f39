"""Entity resolution for customer ids that may belong to the same person."""

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moneytrail.graph.components import connected_components
from moneytrail.operators.joins import join_lookup
from moneytrail.storage.scratch import materialize


def find_identity_clusters(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Assign every customer to a cluster based on shared cards or a shared name and birthday.

    Customers are linked only to the smallest customer id for each match key, so a card shared by a
    million customers produces a million edges instead of one per pair.
    """
    customer_ids = customers.select("customer_id")
    normalized_name = F.translate(
        F.trim("customer_name"), string.ascii_uppercase, string.ascii_lowercase
    )
    matchable_customers = customers.filter(
        (normalized_name != "")
        & F.col("birthday").rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
    )
    cards = accounts.filter(F.col("card_number") != "").select(
        "customer_id", "card_number"
    )
    match_keys = matchable_customers.select(
        "customer_id",
        F.concat(F.lit("born "), "birthday", normalized_name).alias("trait"),
    ).union(
        join_lookup(cards, customer_ids, "customer_id").select(
            "customer_id", F.concat(F.lit("card "), "card_number")
        )
    )
    shared_keys = (
        match_keys.groupBy("trait")
        .agg(F.min("customer_id").alias("dst"), F.max("customer_id").alias("largest"))
        .filter("dst < largest")
    )
    edges = join_lookup(match_keys, materialize(shared_keys), "trait").selectExpr(
        "customer_id AS src", "dst"
    )
    clusters = connected_components(
        edges, F.count("*").alias("size")
    ).withColumnRenamed("vertex", "customer_id")
    return customer_ids.join(clusters, "customer_id", "left").selectExpr(
        "customer_id",
        "coalesce(component, customer_id) AS cluster_id",
        "coalesce(size, 1) AS cluster_size",
    )
