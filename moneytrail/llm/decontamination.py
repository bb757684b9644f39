"""Detect benchmark contamination in a corpus with a prefix-filtered set similarity join.

Each window of a benchmark item is represented as a set of word shingles with offsets. A document
passage containing all but k of them must contain one of any k + 1, so only the k + 1 shingles that
are rarest in the corpus are joined. See Chaudhuri, Ganti and Kaushik, "A primitive operator for
similarity joins in data cleaning" (ICDE 2006), and Xiao et al., "Efficient similarity joins for
near duplicate detection" (WWW 2008).
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moneytrail.llm.bloom import split_by_bloom_filter
from moneytrail.llm.corpus import (
    annotate,
    doc_key,
    filter_by_annotations,
    evaluate_once,
    text_or_empty,
    working_tables,
)
from moneytrail.llm.spans import covered_length, merge_spans, array_or_empty
from moneytrail.operators.joins import join_lookup
from moneytrail.storage.scratch import ScratchSpace, materialize

_SEPARATORS = "".join(chr(code) for code in range(128) if not chr(code).isalnum())


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 3,
    containment: float = 1.0,
) -> DataFrame:
    """Annotate each document with the word spans that match a window of ``benchmark`` (item_id, text).

    Text is split on non-alphanumeric ASCII characters, and A to Z are lowercased. A window is
    ``window_words`` consecutive words of an item, or the whole item if shorter. It matches an equally long
    passage with at least the fraction ``containment`` of its shingles at the same offsets; 1.0 is an exact match.

    Adds ``n_words``, ``hits`` (matched word spans), ``n_hit`` (matched word count), the sorted ``item_ids``
    and ``contaminated``. Null and empty texts have no words, so they never match. Item ids are
    deduplicated; an item with a null id still matches but is not listed.
    """
    with working_tables(docs.sparkSession) as scratch:
        item_windows = scratch.save(_item_windows(benchmark, window_words))
        matches = scratch.save(
            _find_occurrences(
                docs, item_windows, window_words, shingle_words, containment, scratch
            )
        )
        matched_items = join_lookup(
            matches.select("doc", "window").distinct(),
            item_windows,
            "window",
            frequencies_from=matches,
        )
        item_ids_by_doc = matched_items.groupBy("doc").agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids")
        )
        annotations = materialize(
            merge_spans(matches.drop("window")).join(item_ids_by_doc, "doc")
        )

    def derive_columns(annotation: Column, _: Column) -> dict[str, Column]:
        return {
            "hits": array_or_empty(annotation["spans"]),
            "n_hit": covered_length(annotation["spans"]),
            "item_ids": array_or_empty(annotation["item_ids"]),
            "contaminated": annotation.isNotNull(),
        }

    return annotate(
        docs.withColumn("n_words", F.size(_normalized_words()).cast("long")),
        annotations,
        derive_columns,
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 3,
    containment: float = 1.0,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag, leaving the rest unchanged."""
    with working_tables(docs.sparkSession) as scratch:
        item_windows = _item_windows(benchmark, window_words)
        matches = _find_occurrences(
            docs, item_windows, window_words, shingle_words, containment, scratch
        )
        contaminated = materialize(matches.select("doc").distinct())
    return filter_by_annotations(
        docs, contaminated, lambda annotation, _: annotation.isNull()
    )


def _normalized_words() -> Column:
    replacements = string.ascii_lowercase + " " * len(_SEPARATORS)
    return F.array_remove(
        F.split(
            F.translate(
                text_or_empty(), string.ascii_uppercase + _SEPARATORS, replacements
            ),
            " ",
        ),
        "",
    )


def _item_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return one row per benchmark item and distinct window, with the window's words joined by spaces."""
    words = F.col("words")
    starts = F.sequence(
        F.lit(1), F.greatest(F.size(words) - window_words + 1, F.lit(1))
    )
    return (
        benchmark.select("item_id", _normalized_words().alias("words"))
        .filter(F.size(words) > 0)
        .withColumn("start", F.explode(starts))
        .select(
            "item_id",
            F.array_join(F.slice(words, F.col("start"), window_words), " ").alias(
                "window"
            ),
        )
        .distinct()
    )


def _find_occurrences(
    docs: DataFrame,
    item_windows: DataFrame,
    window_words: int,
    shingle_words: int,
    containment: float,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return all verified window matches, with columns ``doc``, ``start``, ``end`` and ``window``."""
    if min(window_words, shingle_words) < 1 or not 0 < containment <= 1:
        raise ValueError(
            "window_words and shingle_words must be positive, and containment above 0 and at most 1"
        )
    shingles = _window_shingles(item_windows, shingle_words, containment)
    shingles, widths = scratch.save_and_measure(shingles, F.collect_set("width"))
    doc_shingles = _document_shingles(docs, sorted(widths) or [shingle_words])

    prefiltered, _ = split_by_bloom_filter(
        doc_shingles, "shingle", shingles.select("shingle")
    )
    frequencies = prefiltered.groupBy("shingle").agg(F.count("*").alias("frequency"))
    rarest_first = Window.partitionBy("window").orderBy(
        F.asc_nulls_first("frequency"), "shingle", "offset"
    )
    ranked = shingles.join(frequencies, "shingle", "left").withColumn(
        "rank", F.row_number().over(rarest_first)
    )
    prefixes = scratch.save(ranked.filter(F.col("rank") <= F.col("spare") + 1))

    # For each position, keep only the words that a window containing it could cover.
    context_start = F.greatest(F.col("position") - window_words + 1, F.lit(0))
    context_words = F.slice("words", context_start + 1, 2 * window_words - 1).alias(
        "nearby"
    )
    probes, _ = split_by_bloom_filter(
        doc_shingles, "shingle", prefixes.select("shingle")
    )
    probes = probes.select(
        "shingle",
        "doc",
        "position",
        context_start.alias("first"),
        context_words,
        F.size("words").alias("n_words"),
    )

    start = F.col("position") - F.col("offset")
    candidates = (
        join_lookup(
            probes,
            prefixes,
            "shingle",
            frequencies_from=prefixes,
            weight=F.max("frequency"),
        )
        .filter(F.col("n_words") >= F.col("length"))
        .filter((start >= 0) & (start + F.col("length") <= F.col("n_words")))
    )
    passage = F.slice("nearby", start - F.col("first") + 1, F.col("length"))
    # Repeat the bounds check as a guard, since the optimizer may reorder predicates.
    missing_count = F.when(
        start >= 0,
        _count_missing_shingles(passage, F.split("window", " "), F.col("width")),
    )
    return candidates.filter(missing_count <= F.col("spare")).select(
        "doc", start.alias("start"), (start + F.col("length")).alias("end"), "window"
    )


def _window_shingles(
    item_windows: DataFrame, shingle_words: int, containment: float
) -> DataFrame:
    """Return the hashed shingles of each distinct window.

    ``length`` is the window's word count and ``spare`` is the number of shingles a match may be missing.
    """
    words = F.split("window", " ")
    shingle_count = F.col("length") - F.col("width") + 1
    return (
        item_windows.select("window")
        .distinct()
        .withColumns(
            {
                "length": F.size(words),
                "width": F.least(F.size(words), F.lit(shingle_words)),
            }
        )
        .withColumn(
            "spare",
            (shingle_count - F.ceil(F.round(shingle_count * containment, 9))).cast(
                "int"
            ),
        )
        .withColumn("offset", F.explode(F.sequence(F.lit(0), shingle_count - 1)))
        .withColumn(
            "shingle", F.xxhash64(F.slice(words, F.col("offset") + 1, F.col("width")))
        )
    )


def _document_shingles(docs: DataFrame, widths: list[int]) -> DataFrame:
    """Return one row per word position and shingle width.

    Relies on ``xxhash64`` giving the same hash for separate arguments as for an array of them.
    """
    positions = docs.select(
        doc_key().alias("doc"), _normalized_words().alias("words")
    ).select("doc", "words", F.posexplode_outer("words").alias("position", "word"))
    next_words = [
        F.get("words", F.col("position") + offset) for offset in range(1, max(widths))
    ]
    hashes = [F.xxhash64("word", *next_words[: width - 1]) for width in widths]
    return positions.withColumn(
        "shingle", F.explode(F.array(*hashes)) if len(hashes) > 1 else hashes[0]
    )


def _count_missing_shingles(passage: Column, window: Column, width: Column) -> Column:
    """Count the shingles of ``window`` not found at the same offset in ``passage``. Compares words, not hashes."""

    def count_mismatches(word_matches: Column) -> Column:
        offsets = F.sequence(F.lit(1), F.size(word_matches) - width + 1)
        return F.size(
            F.filter(
                offsets,
                lambda offset: F.array_contains(
                    F.slice(word_matches, offset, width), False
                ),
            )
        )

    return evaluate_once(
        F.zip_with(
            passage, window, lambda actual, expected: actual.eqNullSafe(expected)
        ),
        count_mismatches,
    )
