"""Mix data sources according to target weights that change over the course of training.

A schedule gives a source's weight at evenly spaced points from the start to the end of training,
with linear interpolation in between. Its integral determines how many words the source contributes.
Each document is scheduled where the source's cumulative demand (the running integral) reaches its offset.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moneytrail.llm.corpus import (
    annotate,
    doc_key,
    evaluate_once,
    quoted,
    text_or_empty,
    working_tables,
)
from moneytrail.llm.ordering import add_running_totals
from moneytrail.operators.joins import join_lookup
from moneytrail.storage.scratch import ScratchSpace, materialize


def schedule_by_name(
    schedules: Mapping[str | None, Sequence[float]],
    default_schedule: Sequence[float] = (0,),
) -> Column:
    """Assign schedules by source name. Unlisted sources use ``default_schedule``, which excludes them by default."""
    cases = [
        F.when(F.col("source").eqNullSafe(name), _schedule_knots(weights))
        for name, weights in schedules.items()
    ]
    return F.coalesce(*cases, _schedule_knots(default_schedule))


def schedule_round_robin(schedules: Sequence[Sequence[float]]) -> Column:
    """Assign schedules round-robin to the sources, sorted by code point with nulls last."""
    return F.array(*map(_schedule_knots, schedules))[
        (F.col("source_rank") % len(schedules)).cast("int")
    ]


def plan_mix(
    docs: DataFrame,
    schedule: Column,
    volume: float = 1.0,
    max_epochs: int = 2,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how often and when each row is sampled during training.

    ``schedule`` comes from ``schedule_by_name`` or ``schedule_round_robin``.

    A budget of ``volume`` times the corpus size is split across sources by mean weight. Each source is capped
    at ``max_epochs`` times its size; the excess is redistributed, or dropped once all sources are capped.
    Every epoch iterates over a source in the same seeded order, and a document is sampled if its midpoint
    is below the target, so the target is met to within half a document.

    Adds ``size`` (in words by default), ``source_size``, the source's ``target``, ``positions`` (one per
    copy, between 0 and 1) and ``taken`` (total sampled size). A null ``source`` is treated as its own
    source. Rows of size 0, such as null texts, are never sampled. Duplicate rows are sampled individually.
    """
    if volume < 0 or max_epochs < 1:
        raise ValueError("volume must not be negative, and max_epochs must be positive")
    key_fields = [F.col("source"), doc_key().alias("doc")] + (
        [] if size is None else [size.alias("given_size")]
    )
    key = F.struct(*key_fields)
    size = F.greatest(
        F.regexp_count(text_or_empty(), F.lit(r"\S+")) if size is None else size,
        F.lit(0),
    ).cast("long")

    with working_tables(docs.sparkSession) as scratch:
        doc_groups = (
            docs.select(key.alias("key"), size.alias("size"))
            .groupBy("key", "size")
            .count()
        )
        # Wrap the source in a struct so a null source matches in joins and sorts last.
        source_key = F.struct(
            F.col("key.source").isNull().alias("is_null"), "key.source"
        )
        doc_groups = scratch.save(
            doc_groups.withColumns(
                {"origin": source_key, "amount": F.col("size") * F.col("count")}
            )
        )
        sources = scratch.save(
            _compute_source_targets(doc_groups, schedule, volume, max_epochs, scratch)
        )
        sort_hash = F.xxhash64(F.lit(seed), "key.doc")
        cumulative, _ = add_running_totals(
            doc_groups,
            ["origin", sort_hash, "key"],
            {"amount": F.col("amount")},
            scratch,
        )
        offset_in_source = (F.col("amount_before") - F.col("source_size_before")).alias(
            "ahead"
        )
        joined = join_lookup(cumulative, sources, "origin", frequencies_from=doc_groups)
        annotations = materialize(
            joined.select(
                "key",
                "count",
                "size",
                offset_in_source,
                "source_size",
                "target",
                "knots",
            )
        )

    def derive_columns(annotation: Column, row_index: Column) -> dict[str, Column]:
        midpoint = annotation["ahead"] + (row_index + 0.5) * annotation["size"]
        epoch_offsets = F.array(
            *[
                midpoint + epoch * annotation["source_size"]
                for epoch in range(max_epochs)
            ]
        )
        sampled_offsets = F.filter(
            epoch_offsets,
            lambda offset: (offset < annotation["target"]) & (annotation["size"] > 0),
        )
        return {
            **{name: annotation[name] for name in ("size", "source_size", "target")},
            "positions": F.transform(
                sampled_offsets,
                lambda offset: _inverse_cdf(
                    offset / annotation["target"], annotation["knots"]
                ),
            ),
            "taken": F.size(sampled_offsets) * annotation["size"],
        }

    return annotate(docs, annotations, derive_columns, key, counted_in="count")


def mix_sources(
    docs: DataFrame,
    schedule: Column,
    volume: float = 1.0,
    max_epochs: int = 2,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Build the training sequence, emitting each row unchanged once per position assigned by ``plan_mix``.

    Rows are range-partitioned and sorted by position, so the output files preserve training order.
    """
    metadata_columns = [F.col(quoted(name)) for name in docs.columns if name != "text"]
    size_columns = [] if size is None else [size.alias("given_size")]
    packed = docs.select(
        "doc_id",
        "text",
        "source",
        F.struct(*metadata_columns).alias("row"),
        *size_columns
    )
    planned = plan_mix(
        packed,
        schedule,
        volume,
        max_epochs,
        F.col("given_size") if size_columns else None,
        seed,
    )
    # Use explode_outer so the optimizer does not infer a filter that recomputes the positions.
    exploded = planned.withColumn("position", F.explode_outer("positions")).filter(
        F.col("position").isNotNull()
    )
    return (
        exploded.orderBy("position", "source")
        .select("text", "row.*")
        .select(*map(quoted, docs.columns))
    )


def _schedule_knots(weights: Sequence[float]) -> Column:
    if not weights or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError(
            "a schedule needs at least one weight, and all must be finite and not negative"
        )
    return F.array(
        *[
            F.lit(float(weight))
            for weight in list(weights) * (2 if len(weights) == 1 else 1)
        ]
    )


def _cumulative_areas(knots: Column) -> Column:
    """Return the cumulative integral of a schedule at each knot, assuming unit spacing between knots."""

    def append_area(areas: Column, index: Column) -> Column:
        return F.array_append(
            areas, areas[index - 1] + (knots[index - 1] + knots[index]) / 2
        )

    return F.aggregate(
        F.sequence(F.lit(1), F.size(knots) - 1), F.array(F.lit(0.0)), append_area
    )


def _inverse_cdf(fraction: Column, knots: Column) -> Column:
    """Return the position, between 0 and 1, where a schedule's integral reaches ``fraction`` of its total."""

    def solve(areas: Column) -> Column:
        target_area = fraction * F.element_at(areas, -1)
        n_segments = F.size(knots) - 1
        segment = (
            F.least(
                F.size(F.filter(areas, lambda area: area <= target_area)), n_segments
            )
            - 1
        )
        remainder = target_area - areas[segment]
        weight = knots[segment]
        slope = knots[segment + 1] - knots[segment]
        # Solve weight * x + slope * x**2 / 2 = remainder, in a form that also works when the slope is zero.
        offset = F.try_divide(
            2 * remainder,
            weight
            + F.sqrt(F.greatest(weight * weight + 2 * slope * remainder, F.lit(0.0))),
        )
        return (segment + F.coalesce(offset, F.lit(0.0))) / n_segments

    return evaluate_once(_cumulative_areas(knots), solve)


def _compute_source_targets(
    doc_groups: DataFrame,
    schedule: Column,
    volume: float,
    max_epochs: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Compute each source's schedule and ``target`` without collecting the sources to the driver."""
    source_sizes = doc_groups.groupBy("origin").agg(
        F.sum("amount").alias("source_size")
    )
    ranked, corpus_totals = add_running_totals(
        source_sizes,
        ["origin"],
        {"rank": F.lit(1), "source_size": F.col("source_size")},
        scratch,
    )
    weighted = (
        ranked.withColumns(
            {"source": F.col("origin.source"), "source_rank": F.col("rank_before")}
        )
        .withColumn("knots", schedule)
        .withColumn(
            "weight",
            (
                F.element_at(_cumulative_areas(F.col("knots")), -1)
                / (F.size("knots") - 1)
            ).cast("decimal(27,15)"),
        )
        .withColumn("most", F.col("source_size") * max_epochs)
    )
    # Water-filling: sources hit their caps in order of cap / weight. Assuming only the preceding sources are
    # capped gives each source a candidate level (size per unit weight). None is too high, and one is exact.
    weight = F.col("weight").cast("double")
    amounts = {"most": F.col("most"), "weight": F.col("weight")}
    order_by = [F.try_divide("most", weight).asc_nulls_last(), "origin"]
    sources, totals = add_running_totals(weighted, order_by, amounts, scratch)
    remaining_weight = (F.lit(totals["weight"]) - F.col("weight_before")).cast("double")
    candidate_level = F.try_divide(
        F.lit(float(volume)) * corpus_totals["source_size"] - F.col("most_before"),
        remaining_weight,
    )
    sources, level = scratch.save_and_measure(sources, F.max(candidate_level))
    target = F.least(F.col("most").cast("double"), weight * (level or 0.0))
    return sources.select(
        "origin", "source_size", "source_size_before", "knots", target.alias("target")
    )
