"""Remove long passages that also occur in an earlier document, using seed-and-extend matching.

Winnowing selects the word n-gram with the minimum hash as each window's anchor, so identical windows
have identical anchors. Each occurrence of a shared anchor is joined only to the earliest one, and the
match is extended word by word in both directions. Occurrences with identical context are extended once.
This takes at most one comparison per occurrence, regardless of how many documents share the passage.

Windows that differ from the earliest occurrence may still match each other. They are reseeded with
full-window anchors until none remain, so the result is exact even with hash collisions.
See Schleimer, Wilkerson and Aiken, "Winnowing: local algorithms for document fingerprinting" (SIGMOD 2003).
"""

from functools import partial, reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from moneytrail.llm.bloom import split_by_bloom_filter
from moneytrail.llm.corpus import (
    annotate,
    doc_key,
    text_or_empty,
    words,
    working_tables,
)
from moneytrail.llm.spans import (
    covered_length,
    merge_spans,
    array_or_empty,
    remove_spans,
)
from moneytrail.llm.workers import apply_text_udf
from moneytrail.operators.joins import join_lookup
from moneytrail.storage.scratch import ScratchSpace, materialize

_ANCHORS_SCHEMA = "array<struct<anchor: long, first: int, windows: int, offset: int>>"
_HASH_BASE = 0x9E3779B97F4A7C15


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, anchor_words: int = 20
) -> DataFrame:
    """Remove from ``text`` every run of ``min_words`` words that also occurs in a document with a smaller id.

    Words are compared without normalisation, always against the original input. Duplicates within a
    document, or between rows with the same id, are kept. ``anchor_words`` affects only performance.

    Adds ``n_removed`` and ``repeats``: the maximal removed word spans, each with the smallest
    ``source_id`` that it matched. Retained words keep their trailing whitespace. Null texts and texts
    without duplicate passages are unchanged.
    """
    if min(min_words, anchor_words) < 1:
        raise ValueError("min_words and anchor_words must be positive")
    passages = docs.select(
        doc_key().alias("doc"),
        F.lit(0).alias("start"),
        text_or_empty().alias("passage"),
    )
    match_dfs, pending = [], True
    with working_tables(docs.sparkSession) as scratch:
        while pending:
            seeds = _find_seeds(
                passages,
                min_words,
                min_words if match_dfs else min(anchor_words, min_words),
                scratch,
            )
            seeds, context_matches = _deduplicate_seeds(seeds, scratch)
            extended_df, pending = scratch.save_and_measure(
                _extend(seeds, min_words, scratch), F.sum(F.size("rest"))
            )
            match_dfs += [context_matches, extended_df.select("doc", "match.*")]
            passages = extended_df.select("doc", F.inline("rest"))
        duplicate_spans = reduce(DataFrame.unionByName, match_dfs).filter(
            F.col("source_id") < F.col("doc.id")
        )
        annotations = materialize(
            merge_spans(duplicate_spans, F.min("source_id").alias("source_id"))
        )

    def build_output_columns(annotation: Column, _: Column) -> dict[str, Column]:
        spans = annotation["spans"]
        deduplicated_text = F.array_join(
            remove_spans(F.regexp_extract_all("text", F.lit(r"\S+\s*"), 0), spans), ""
        )
        return {
            "text": F.when(spans.isNull(), F.col("text")).otherwise(deduplicated_text),
            "n_removed": covered_length(spans),
            "repeats": array_or_empty(spans),
        }

    return annotate(docs, annotations, build_output_columns, sparse=True)


def winnow(
    text: bytes, min_words: int, anchor_words: int
) -> list[tuple[int, int, int, int]]:
    """Return the anchors of all windows of ``min_words`` words, breaking hash ties by leftmost position.

    Each tuple holds the anchor's hash, its first window, its window count, and its offset in the first window.
    """
    tokens = text.split()
    if len(tokens) < min_words:
        return []
    weights = np.full(anchor_words, _HASH_BASE, np.uint64).cumprod()
    hashes = np.correlate(
        np.fromiter(map(xxh3_64_intdigest, tokens), np.uint64, len(tokens)), weights
    )
    # Pack the position into the low 32 bits so that each window's minimum also gives its argmin.
    window_mins = (hashes >> 32 << 32) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    ngrams_per_window = min_words - anchor_words + 1
    while width < ngrams_per_window:
        step = min(width, ngrams_per_window - width)
        window_mins = np.minimum(window_mins[:-step], window_mins[step:])
        width += step
    positions, first_windows, window_counts = np.unique(
        window_mins.astype(np.uint32), return_index=True, return_counts=True
    )
    columns = (
        hashes[positions].view(np.int64),
        first_windows,
        window_counts,
        positions - first_windows,
    )
    return list(zip(*[column.tolist() for column in columns]))


def _find_seeds(
    passages: DataFrame, min_words: int, anchor_words: int, scratch: ScratchSpace
) -> DataFrame:
    """Return occurrences of anchors shared by multiple document ids, each with the ``context`` its windows span."""
    anchors_expr = apply_text_udf(
        partial(winnow, min_words=min_words, anchor_words=anchor_words),
        _ANCHORS_SCHEMA,
        F.col("passage"),
    )
    winnowed_df = passages.select("doc", "start", anchors_expr.alias("anchors"))
    anchors = scratch.save(winnowed_df.select("doc", "start", F.inline("anchors")))
    anchor_flags = anchors.groupBy("anchor").agg(
        (F.min("doc.id") < F.max("doc.id")).alias("is_shared")
    )
    shared_anchors = scratch.save(anchor_flags.filter("is_shared").select("anchor"))
    candidate_anchors, _ = split_by_bloom_filter(anchors, "anchor", shared_anchors)
    anchors_by_passage = scratch.save(
        join_lookup(candidate_anchors, shared_anchors, "anchor", "left_semi")
        .groupBy("doc", "start")
        .agg(
            F.collect_set(F.struct("anchor", "first", "windows", "offset")).alias(
                "anchors"
            )
        )
    )
    start = F.col("start") + F.col("first")
    length = F.col("windows") + min_words - 1
    context = F.array_join(F.slice("words", F.col("first") + 1, length), " ")
    candidate_passages, _ = split_by_bloom_filter(passages, "doc", anchors_by_passage)
    return scratch.save(
        candidate_passages.join(anchors_by_passage, ["doc", "start"])
        .select("doc", "start", "anchors", words(F.col("passage")).alias("words"))
        .select("doc", "start", "words", F.inline_outer("anchors"))
        .withColumns({"start": start, "end": start + length, "context": context})
        .select(
            "anchor",
            "doc",
            "start",
            "end",
            "offset",
            "context",
            F.unhex(F.sha2("context", 256)).alias("digest"),
        )
    )


def _deduplicate_seeds(
    seeds: DataFrame, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Return the earliest seed per context for extension, and each seed's match to the earliest with its context.

    These matches fully resolve an anchor with only one context, as in a copied text, so its words are
    excluded from later shuffles. A Bloom filter false positive is harmless: the seed only matches itself.
    """
    context_sources = scratch.save(
        seeds.groupBy("digest", "anchor").agg(F.min("doc.id").alias("source_id"))
    )
    multi_context_seeds, _ = split_by_bloom_filter(
        seeds,
        "anchor",
        context_sources.groupBy("anchor").count().filter(F.col("count") > 1),
    )
    earliest_seed = F.min(
        F.struct("doc", "start", "anchor", "offset", "context")
    ).alias("first")
    distinct_seeds = scratch.save(
        multi_context_seeds.groupBy("digest").agg(earliest_seed).select("first.*")
    )
    context_matches = join_lookup(
        seeds.select("digest", "doc", "start", "end"),
        context_sources.drop("anchor"),
        "digest",
    )
    return distinct_seeds, context_matches.drop("digest")


def _extend(seeds: DataFrame, min_words: int, scratch: ScratchSpace) -> DataFrame:
    """Return each seed's ``match`` to its anchor's earliest seed, if long enough, and unmatched windows as ``rest``."""
    earliest_seeds = seeds.groupBy("anchor").agg(
        F.min(F.struct("doc", "start", "offset", "context")).alias("earliest")
    )
    pairs = join_lookup(seeds, scratch.save(earliest_seeds), "anchor").select(
        "doc",
        "start",
        "offset",
        F.split("context", " ").alias("own"),
        F.split("earliest.context", " ").alias("other"),
        F.col("earliest.offset").alias("other_offset"),
        F.col("earliest.doc.id").alias("source_id"),
    )
    sides = [(F.col("own"), F.col("offset")), (F.col("other"), F.col("other_offset"))]
    left_length = _common_prefix_length(
        *[F.reverse(F.slice(context, 1, offset)) for context, offset in sides]
    )
    right_length = _common_prefix_length(
        *[F.slice(context, offset + 1, F.size(context)) for context, offset in sides]
    )
    extended_df = pairs.withColumns(
        {"left": F.col("offset") - left_length, "right": F.col("offset") + right_length}
    )

    start = F.col("start")
    left = F.col("left")
    right = F.col("right")
    length = F.size("own")
    is_duplicate = right - left >= min_words

    def slice_passage(slice_start: Column, slice_end: Column) -> Column:
        passage = F.array_join(
            F.slice("own", slice_start + 1, slice_end - slice_start), " "
        )
        return F.when(
            slice_end - slice_start >= min_words,
            F.struct((start + slice_start).alias("start"), passage.alias("passage")),
        )

    flanking_passages = F.array(
        slice_passage(F.lit(0), left + min_words - 1),
        slice_passage(right - min_words + 1, length),
    )
    unmatched_passages = F.array_compact(
        F.when(is_duplicate, flanking_passages).otherwise(
            F.array(slice_passage(F.lit(0), length))
        )
    )
    match = F.struct(
        (start + left).alias("start"), (start + right).alias("end"), "source_id"
    )
    return extended_df.select(
        "doc",
        F.when(is_duplicate, match).alias("match"),
        unmatched_passages.alias("rest"),
    )


def _common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the longest common prefix of two word arrays."""
    is_equal = F.zip_with(left, right, lambda x, y: x.eqNullSafe(y))
    return (F.array_position(F.array_append(is_equal, False), False) - 1).cast("int")
