"""Exact set-similarity join to find pairs of vertices with similar sets of targets.

Uses prefix filtering: each vertex's targets are sorted by ascending frequency, and two similar
sets must share a target in their prefixes. Only the prefixes are joined, so frequent targets,
which sort last, generate no candidate pairs. See Xiao, Wang, Lin and Yu, "Efficient similarity
joins for near duplicate detection" (WWW 2008).
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moneytrail.operators.joins import join_lookup
from moneytrail.operators.sequences import rank_by_count
from moneytrail.storage.scratch import ScratchSpace, materialize


def find_similar_pairs(
    edges: DataFrame, min_targets: int = 5, threshold: Fraction = Fraction(1, 2)
) -> DataFrame:
    """Return all vertex pairs ``a < b`` whose Jaccard ``similarity`` is at least ``threshold``.

    Only vertices with at least ``min_targets`` targets are considered. ``edges`` must be distinct.
    The ``shared`` column counts the common targets.
    """

    def meets_ratio(
        numerator: Column, denominator: Column, min_ratio: Fraction
    ) -> Column:
        return numerator * min_ratio.denominator >= denominator * min_ratio.numerator

    # Minimum intersection size of two similar sets, as a fraction of the sum of their sizes.
    min_overlap = threshold / (1 + threshold)
    with ScratchSpace(edges.sparkSession) as scratch:
        members = scratch.save(
            _rank_set_members(scratch.save(edges), min_targets, scratch)
        )
        suffix_len, size = F.col("room"), F.col("size")
        prefixes = members.filter(
            suffix_len >= math.ceil(2 * min_targets * min_overlap)
        ).select("dst", "src", "size", "room")
        smaller = prefixes.filter(meets_ratio(suffix_len, 2 * size, min_overlap)).toDF(
            "dst", "small", "small_size", "small_room"
        )
        larger = prefixes.filter(meets_ratio(suffix_len, size, threshold)).toDF(
            "dst", "large", "large_size", "large_room"
        )

        combined_size = F.col("small_size") + F.col("large_size")
        candidates = scratch.save(
            join_lookup(larger, smaller, "dst")
            .filter(F.struct("small_size", "small") < F.struct("large_size", "large"))
            .filter(
                meets_ratio(
                    F.least("small_room", "large_room"), combined_size, min_overlap
                )
            )
            .select("small", "large", combined_size.alias("sizes"))
            .distinct()
        )
        targets = members.select("src", "dst")
        verified_pairs = (
            join_lookup(candidates, targets.toDF("small", "dst"), "small")
            .join(targets.toDF("large", "dst"), ["large", "dst"], "left_semi")
            .groupBy("small", "large", "sizes")
            .agg(F.count("*").alias("shared"))
            .filter(meets_ratio(F.col("shared"), F.col("sizes"), min_overlap))
        )
        return materialize(
            verified_pairs.selectExpr(
                "least(small, large) AS a",
                "greatest(small, large) AS b",
                "shared",
                "shared / (sizes - shared) AS similarity",
            )
        )


def _rank_set_members(
    edges: DataFrame, min_targets: int, scratch: ScratchSpace
) -> DataFrame:
    """Return each edge with the ``size`` of its target set and its suffix length, ``room``.

    ``room`` counts the set members that are at least as frequent as this target. Ties can only
    overestimate it, which just sends more candidate pairs to exact verification.
    """
    popularity = edges.groupBy("dst").agg(F.count("*").alias("popularity"))
    ranked = rank_by_count(
        join_lookup(edges, popularity, "dst"), "src", "dst", "popularity", scratch
    )
    return ranked.filter(F.col("size") >= min_targets).selectExpr(
        "src", "dst", "size", "ahead + tied AS room"
    )
