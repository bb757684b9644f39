"""Deduplicate blocks of lines across the corpus using content-defined chunking.

A rolling hash is computed over a text's line hashes, and chunks end at its local minima.
Each boundary depends only on nearby lines, so a shared block is chunked the same way wherever it
appears. See Bjoerner, Blass and Gurevich, "Content-dependent chunking for differential compression,
the local maximum approach" (JCSS 2010).
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moneytrail.llm.bloom import split_by_bloom_filter
from moneytrail.llm.corpus import (
    annotate,
    doc_key,
    evaluate_once,
    text_or_empty,
    working_tables,
)
from moneytrail.llm.spans import (
    covered_length,
    merge_spans,
    array_or_empty,
    remove_spans,
)
from moneytrail.operators.joins import join_lookup
from moneytrail.storage.scratch import materialize


def remove_repeated_chunks(
    docs: DataFrame, window: int = 2, radius: int = 1, min_lines: int = 2
) -> DataFrame:
    """Remove chunks from ``text`` that are exact duplicates of an earlier chunk in the corpus.

    The first occurrence in the document with the smallest ``doc_id`` is kept. The rolling hash covers
    ``window`` lines. A chunk has more than ``radius`` lines, and ``2 * radius + 1`` on average. Chunks
    with fewer than ``min_lines`` non-blank lines are never removed.

    Adds ``n_lines`` (input line count), ``n_removed_lines`` and ``removed`` (line spans). Text is split on line
    feeds. Null text stays null, empty text has zero lines, and fully removed text becomes an empty string.
    Rows with the same id and text count as one document and are not deduplicated against each other.
    """
    if min(window, radius, min_lines) < 1:
        raise ValueError("window, radius and min_lines must be positive")
    lines = F.split(text_or_empty(), "\n")
    chunks = (
        docs.select(
            doc_key().alias("doc"),
            evaluate_once(lines, lambda x: _split_into_chunks(x, window, radius)).alias(
                "chunks"
            ),
        )
        .select("doc", F.inline_outer("chunks"))
        .filter(F.col("filled_lines") >= min_lines)
        .select(
            "doc",
            "start",
            "end",
            "content",
            _fingerprint(F.col("content")).alias("fingerprint"),
        )
    )

    with working_tables(docs.sparkSession) as scratch:
        fingerprints = scratch.save(chunks.select("fingerprint"))
        duplicate_fingerprints = scratch.save(
            fingerprints.groupBy("fingerprint")
            .count()
            .filter(F.col("count") > 1)
            .drop("count")
        )
        prefiltered, _ = split_by_bloom_filter(
            chunks, "fingerprint", duplicate_fingerprints
        )
        candidates = scratch.save(
            join_lookup(
                prefiltered,
                duplicate_fingerprints,
                "fingerprint",
                "left_semi",
                frequencies_from=fingerprints,
            )
        )
        # Group by content for an exact comparison, so fingerprint collisions do not remove distinct chunks.
        first_occurrences = (
            candidates.groupBy("content")
            .agg(F.min(F.struct("doc", "start")).alias("first"))
            .select("first.*")
        )
        duplicates = candidates.select("doc", "start", "end").join(
            first_occurrences, ["doc", "start"], "left_anti"
        )
        duplicate_spans = materialize(merge_spans(duplicates))

    def derive_columns(annotation: Column, _: Column) -> dict[str, Column]:
        spans = annotation["spans"]
        return {
            "text": F.when(spans.isNull(), F.col("text")).otherwise(
                F.array_join(remove_spans(lines, spans), "\n")
            ),
            "n_lines": F.when(text_or_empty() == "", 0)
            .otherwise(F.size(lines))
            .cast("long"),
            "n_removed_lines": covered_length(spans),
            "removed": array_or_empty(spans),
        }

    return annotate(docs, duplicate_spans, derive_columns, sparse=True)


def _fingerprint(content: Column) -> Column:
    return F.xxhash64(content)


def _split_into_chunks(lines: Column, window: int, radius: int) -> Column:
    """Split an array of lines into content-defined chunks."""

    def build_chunk(start: Column, end: Column) -> Column:
        chunk_lines = F.slice(lines, start + 1, end - start)
        return F.struct(
            start.alias("start"),
            end.alias("end"),
            F.array_join(chunk_lines, "\n").alias("content"),
            F.size(F.filter(chunk_lines, lambda line: line.rlike(r"\S"))).alias(
                "filled_lines"
            ),
        )

    def split_at(boundaries: Column) -> Column:
        return F.transform(
            F.slice(boundaries, 1, F.size(boundaries) - 1),
            lambda start, index: build_chunk(start, boundaries[index + 1]),
        )

    line_hashes = F.transform(lines, lambda line: F.xxhash64(line))
    rolling_hashes = evaluate_once(line_hashes, lambda x: _rolling_hashes(x, window))
    return evaluate_once(
        evaluate_once(rolling_hashes, lambda x: _edges(x, radius)), split_at
    )


def _rolling_hashes(line_hashes: Column, window: int) -> Column:
    """Compute a cyclic polynomial hash per line: the XOR of the last ``window`` line hashes, each rotated by its lag."""

    def rotate_hash(index: Column, lag: int) -> Column:
        value = F.coalesce(F.get(line_hashes, index - lag), F.lit(0))
        return F.shiftleft(value, lag).bitwiseOR(F.shiftrightunsigned(value, 64 - lag))

    def hash_window(current_hash: Column, index: Column) -> Column:
        return reduce(
            lambda acc, lag: acc.bitwiseXOR(rotate_hash(index, lag)),
            range(1, window),
            current_hash,
        )

    return F.transform(line_hashes, hash_window)


def _edges(rolling_hashes: Column, radius: int) -> Column:
    """Return chunk boundaries: both ends of the text, and after each strict hash minimum within ``radius`` lines."""

    def is_boundary(position: Column) -> Column:
        neighbours = [
            F.get(rolling_hashes, position - 1 + offset)
            for offset in range(-radius, radius + 1)
            if offset
        ]
        is_minimum = reduce(
            and_,
            [
                F.get(rolling_hashes, position - 1) < neighbour
                for neighbour in neighbours
            ],
        )
        return (position == 0) | (position == F.size(rolling_hashes)) | is_minimum

    return F.filter(F.sequence(F.lit(0), F.size(rolling_hashes)), is_boundary)
