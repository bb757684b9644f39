"""Utilities for zero-based, half-open spans ``[start, end)`` over a document's words or lines."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moneytrail.llm.corpus import evaluate_once


def merge_spans(spans: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Merge overlapping or adjacent spans and return a sorted ``spans`` array for each ``doc``.

    ``agg_exprs`` aggregate over the distinct input spans of each merged span. Identical spans are
    deduplicated map-side before the only shuffle. Every column is shuffled, so do not include text.
    """
    distinct_spans = spans.groupBy("doc").agg(
        F.collect_set(F.struct(*spans.drop("doc").columns)).alias("parts")
    )
    doc_window = Window.partitionBy("doc").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged_df = (
        distinct_spans.select("doc", F.inline("parts"))
        .withColumn("after_gap", F.col("start") > prev_max_end)
        .withColumn("island", F.count_if("after_gap").over(doc_window))
        .groupBy("doc", "island")
        .agg(
            F.struct(
                F.min("start").alias("start"), F.max("end").alias("end"), *agg_exprs
            ).alias("span")
        )
    )
    return merged_df.groupBy("doc").agg(
        F.sort_array(F.collect_list("span")).alias("spans")
    )


def array_or_empty(spans: Column) -> Column:
    """Return the array, or an empty array if it is null."""
    return F.coalesce(spans, F.array())


def covered_length(spans: Column) -> Column:
    """Return the total length of the merged ``spans``, or 0 for null."""
    return F.aggregate(
        array_or_empty(spans),
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )


def remove_spans(items: Column, spans: Column) -> Column:
    """Return the elements of the array ``items`` that fall outside the merged ``spans``."""

    def extract_gaps(elements: Column) -> Column:
        gap_starts = F.array_prepend(spans["end"], 0)
        gap_ends = F.array_append(spans["start"], F.size(elements))
        return F.flatten(
            F.zip_with(
                gap_starts,
                gap_ends,
                lambda start, end: F.slice(elements, start + 1, end - start),
            )
        )

    return evaluate_once(items, extract_gaps)
