"""Link prediction for an account's next new payees.

Accounts tend to pay within their communities. A candidate's score is the fraction of the account's
community that already pays it, plus a reciprocity bonus if it has paid the account. Global
popularity is used to fill out short candidate lists.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moneytrail.functions.clock import floor_div
from moneytrail.graph.adjacency import reverse_edges
from moneytrail.graph.communities import propagate_damped_labels
from moneytrail.learning.features import deterministic_sum
from moneytrail.operators.joins import join_lookup
from moneytrail.operators.sequences import rank_by_count
from moneytrail.storage.scratch import ScratchSpace, materialize

RECIPROCITY_BONUS = 0.05
GLOBAL_POPULARITY_WEIGHT = 0.01
# A peer group's ranking is joined to its members in pages of this many rows.
_PAGE_SIZE = 16


def predict_payees(known_edges: DataFrame, top_k: int = 10) -> DataFrame:
    """Return each payer's ``top_k`` new payees, ranked by ``candidate_rank``. ``known_edges`` must be distinct."""
    with ScratchSpace(known_edges.sparkSession) as scratch:
        known_edges = scratch.save(known_edges)
        communities = propagate_damped_labels(known_edges, scratch).toDF(
            "src", "circle"
        )
        memberships = (
            known_edges.groupBy("src")
            .count()
            .join(communities, "src")
            .selectExpr(
                "src",
                f"count + 1 + {top_k} AS places",
                f"stack(2, concat('circle ', circle), 1D, 'everyone', {GLOBAL_POPULARITY_WEIGHT}D) AS (peers, weight)",
            )
        )
        payers = known_edges.select("src").distinct()
        reciprocal_edges = join_lookup(
            reverse_edges(known_edges), payers, "src"
        ).withColumn("evidence", F.lit(RECIPROCITY_BONUS))
        candidates = _find_peer_payees(
            known_edges, scratch.save(memberships), scratch
        ).unionByName(reciprocal_edges)
        rank = F.row_number().over(
            Window.partitionBy("src").orderBy(F.desc("score"), "dst")
        )
        return materialize(
            candidates.filter("src != dst")
            .groupBy("src", "dst")
            .agg(deterministic_sum(F.col("evidence"), decimals=15).alias("score"))
            .join(known_edges, ["src", "dst"], "left_anti")
            .withColumn("candidate_rank", rank)
            .filter(F.col("candidate_rank") <= top_k)
            .selectExpr("src AS account", "candidate_rank", "dst AS candidate", "score")
        )


def _find_peer_payees(
    known_edges: DataFrame, memberships: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Join each member to its peer group's top payees, scored by the weighted fraction of the group paying them.

    ``places`` limits the candidates per member, leaving enough for a full list after excluding the
    member itself and its known payees. Lower-ranked payees could not make the list, so members are
    never cross-joined with their whole group.
    """
    payer_counts = (
        join_lookup(known_edges, memberships.select("src", "peers"), "src")
        .groupBy("peers", "dst")
        .count()
    )
    ranking = scratch.save(
        rank_by_count(payer_counts, "peers", "dst", "count", scratch).withColumn(
            "page", floor_div(F.col("ahead"), _PAGE_SIZE)
        )
    )
    group_sizes = memberships.groupBy("peers").agg(F.count("*").alias("members"))
    pages = F.explode(F.sequence(F.lit(0), floor_div(F.col("places") - 1, _PAGE_SIZE)))
    member_pages = join_lookup(memberships, group_sizes, "peers").withColumn(
        "page", pages
    )
    return (
        join_lookup(
            member_pages,
            ranking,
            ["peers", "page"],
            frequencies_from=memberships.withColumn("page", pages),
        )
        .filter("ahead < places")
        .selectExpr("src", "dst", "weight * count / members AS evidence")
    )


def evaluate_predictions(
    predictions: DataFrame, known_edges: DataFrame, future_edges: DataFrame
) -> DataFrame:
    """Return one row with the number of new ``future_edges`` from known payers, the number predicted, and recall."""
    new_edges = join_lookup(
        future_edges.join(known_edges, ["src", "dst"], "left_anti"),
        known_edges.select("src").distinct(),
        "src",
    )
    predicted_edges = predictions.selectExpr(
        "account AS src", "candidate AS dst", "candidate_rank"
    )
    return new_edges.join(predicted_edges, ["src", "dst"], "left").selectExpr(
        "count(*) AS new_pairs",
        "count(candidate_rank) AS found",
        "try_divide(count(candidate_rank), count(*)) AS share_found",
    )
