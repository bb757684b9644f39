"""Secret detection: broad regexes extract candidates, and a random forest filters out false positives.

Regexes cannot distinguish a key from a checksum, a placeholder or a long identifier. The classifier is
trained on manually labelled findings. Its features are the candidate's length, character transitions,
dictionary word coverage, document path and context words.
"""

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moneytrail.llm.corpus import (
    constant_array,
    evaluate_once,
    text_or_empty,
    working_tables,
)
from moneytrail.llm.workers import apply_text_udf

# Candidate secret patterns, most specific first. The last matched capture group is the value.
RULES = {
    "private_key": r"(-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]{0,20}PRIVATE KEY-----)",
    "url_password": r"://[^\s:/@]+:([^\s/@]{6,})@",
    "assignment": r"""[=:](?:\s{0,3}["']([^\s"']{8,})["']|(?<=\w=)([^\s"'&;,<>]{8,}))""",
    "long_token": r"(?a)(?<![\w+/-])(?=[\w+/-]{16})((?=[\w+/-]*\d|[A-Z]{20}\b)[\w+/-]+(?:\.[\w-]{16,})*={0,2})",
}
# Words that are common in identifiers and placeholders, and rare in random strings.
DICTIONARY = """
    access account admin api application auth backup build cache change check client cloud cluster code config
    connection content create customer data database default demo deploy development document dummy element
    enter error event example export factory fake field file final form goes handler header here hidden image
    index insert instance internal item key latest library list local login manager message model name network
    number object order output package page password path placeholder private process product project public
    query record redacted release replace report request resource response result sample secret server service
    session setting storage string system table test text this time token type update user value version with your
""".split()
CONTEXT_CHARS = 48
CONTEXT_WORDS = 3
# Maximum number of context and path words in the model; each must occur in at least MIN_WORD_FINDINGS findings.
MAX_VOCABULARY_SIZE = 500
MIN_WORD_FINDINGS = 5

_PATTERNS = {rule: re.compile(pattern) for rule, pattern in RULES.items()}
_CANDIDATES_SCHEMA = "array<struct<start: long, end: long, rule: string, value: string, before: string, after: string>>"
_EVIDENCE_COLUMNS = ("value", "before", "after", "path")


@dataclass(frozen=True)
class SecretFilter:
    """A trained random forest, with word weights (``leanings``) that measure association with true secrets."""

    forest: RandomForestClassificationModel
    leanings: dict[str, float]
    dictionary: Sequence[str]

    def score(self, candidates: DataFrame) -> DataFrame:
        """Add a ``score`` from 0 to 1 to rows with ``value``, ``before``, ``after`` and ``path`` columns."""
        features_df = candidates.select(
            F.struct("*").alias("row"), _feature_vector(self.leanings, self.dictionary)
        )
        scored_row = F.col("row").withField("score", vector_to_array("probability")[1])
        return (
            self.forest.transform(features_df)
            .select(scored_row.alias("row"))
            .select("row.*")
        )


def find_candidates(docs: DataFrame, path_col: str = "source") -> DataFrame:
    """Return one row per candidate: ``doc_id``, ``path`` (from ``path_col``), ``start`` and ``end`` character
    offsets, ``rule``, ``value``, and the ``before`` and ``after`` context. Label these rows to train a filter.
    """
    candidates = apply_text_udf(
        _extract_candidates, _CANDIDATES_SCHEMA, text_or_empty()
    ).alias("found")
    return docs.select("doc_id", F.col(path_col).alias("path"), candidates).select(
        "doc_id", "path", F.inline("found")
    )


def train_secret_filter(
    labelled_df: DataFrame,
    dictionary: Sequence[str] = DICTIONARY,
    max_findings: int = 200_000,
    trees: int = 40,
    max_depth: int = 8,
    seed: int = 0,
) -> SecretFilter:
    """Train a filter on findings with ``value``, ``before``, ``after``, ``path`` and the label ``is_secret``.

    At most ``max_findings`` rows are sampled by hash. Null strings are treated as empty, and
    unlabelled rows are ignored. Both positive and negative examples are required.
    """
    input_cols = [F.coalesce(name, F.lit("")).alias(name) for name in _EVIDENCE_COLUMNS]
    training_df = labelled_df.select(
        *input_cols, F.col("is_secret").cast("double").alias("label")
    ).dropna()
    with working_tables(labelled_df.sparkSession) as scratch:
        sample_df = training_df.orderBy(
            F.xxhash64(F.lit(seed), *training_df.columns)
        ).limit(max_findings)
        sample_df, positive_rate = scratch.save_and_measure(sample_df, F.avg("label"))
        if positive_rate in (None, 0, 1):
            raise ValueError("training needs both true and false findings")
        word_weights = _fit_word_weights(sample_df, positive_rate)
        features_df = scratch.save(
            sample_df.select("label", _feature_vector(word_weights, dictionary))
        )
        classifier = RandomForestClassifier(
            numTrees=trees,
            maxDepth=max_depth,
            featureSubsetStrategy="onethird",
            seed=seed,
        )
        # A fitted model references the SparkSession, which tasks cannot serialise. Save and reload it to drop the reference.
        model_path = scratch.new_path()
        classifier.fit(features_df).save(model_path)
        return SecretFilter(
            RandomForestClassificationModel.load(model_path),
            word_weights,
            tuple(dictionary),
        )


def scan_secrets(
    docs: DataFrame,
    model: SecretFilter,
    path_col: str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Return the ``find_candidates`` rows with a ``score`` and an ``is_secret`` flag (``score >= threshold``).

    The result has one row per finding rather than per document, so other input columns are dropped. A
    null or empty text produces no rows, a null path is treated as empty, and duplicate rows produce
    duplicate findings. Values are returned in plaintext. No shuffle is required.
    """
    return model.score(find_candidates(docs, path_col)).withColumn(
        "is_secret", F.col("score") >= threshold
    )


def _extract_candidates(content: bytes) -> list[tuple]:
    """Extract candidate secrets, resolving overlaps by earliest start and then by rule order."""
    text = content.decode(errors="replace")
    candidates = []
    last_end = 0
    spans = [
        (*match.span(match.lastindex), rule)
        for rule, pattern in _PATTERNS.items()
        for match in pattern.finditer(text)
    ]
    for start, end, rule in sorted(spans, key=lambda span: span[0]):
        if start >= last_end:
            before = text[max(0, start - CONTEXT_CHARS) : start]
            after = text[end : end + CONTEXT_CHARS]
            candidates.append((start, end, rule, text[start:end], before, after))
            last_end = end
    return candidates


def _context_words() -> list[Column]:
    """Return the words before the value (nearest first), after it and in the path, prefixed by source column."""

    def extract_words(col_name: str) -> Column:
        normalised = F.lower(
            F.regexp_replace(F.coalesce(col_name, F.lit("")), "([a-z])([A-Z])", "$1 $2")
        )
        return F.transform(
            F.regexp_extract_all(normalised, F.lit(r"\p{L}+"), 0),
            lambda w: F.concat(F.lit(f"{col_name}:"), w),
        )

    nearest_words = [
        F.slice(words, 1, CONTEXT_WORDS)
        for words in (F.reverse(extract_words("before")), extract_words("after"))
    ]
    return [*nearest_words, extract_words("path")]


def _fit_word_weights(sample_df: DataFrame, positive_rate: float) -> dict[str, float]:
    """Compute each context word's positive rate minus the overall rate, smoothed towards 0 for rare words."""
    words_df = sample_df.select(
        "label", F.explode(F.array_distinct(F.concat(*_context_words()))).alias("word")
    )
    excess_positives = F.sum(F.col("label")) - F.count("*") * positive_rate
    weights_df = words_df.groupBy("word").agg(
        F.count("*").alias("findings"),
        (excess_positives / (F.count("*") + 4 * MIN_WORD_FINDINGS)).alias("leaning"),
    )
    ranked_df = weights_df.filter(F.col("findings") >= MIN_WORD_FINDINGS).orderBy(
        F.abs("leaning").desc(), "word"
    )
    return dict(
        ranked_df.select("word", "leaning").limit(MAX_VOCABULARY_SIZE).collect()
    )


def _feature_vector(
    word_weights: dict[str, float], dictionary: Sequence[str]
) -> Column:
    value = F.coalesce("value", F.lit(""))
    length = F.greatest(F.length(value), F.lit(1))
    char_classes = F.translate(
        value, string.ascii_letters + string.digits, "a" * 26 + "A" * 26 + "0" * 10
    )

    def build_transition_features(shape: Column) -> Column:
        return F.array(
            *[
                F.regexp_count(shape, F.lit(f"{a}(?={b})")) / length
                for a, b in product("aA0_", repeat=2)
            ]
        )

    def build_regularity_features(char_codes: Column) -> Column:
        sequential_codes = F.filter(
            char_codes,
            lambda code, index: (code - F.get(char_codes, index - 1)).between(0, 1),
        )
        return F.array(
            F.size(sequential_codes) / length,
            F.size(F.array_distinct(char_codes)) / length,
        )

    dictionary_pattern = "|".join(
        map(re.escape, sorted(dictionary, key=len, reverse=True))
    )
    coverage = (
        1 - F.length(F.regexp_replace(F.lower(value), dictionary_pattern, "")) / length
    )

    # The empty-string sentinel keeps the map non-empty and never matches a word.
    keys = constant_array(["", *word_weights], "string")
    values = constant_array([0, *word_weights.values()], "double")
    weight_map = F.map_from_arrays(keys, values)

    def build_context_features(words: Column) -> Column:
        context_weights = F.array_append(
            F.transform(words, lambda word: F.coalesce(weight_map[word], F.lit(0.0))),
            0.0,
        )
        return evaluate_once(
            context_weights,
            lambda weights: F.array(
                weights[0], F.array_min(weights), F.array_max(weights)
            ),
        )

    features = F.concat(
        F.array(F.length(value).cast("double"), coverage),
        evaluate_once(
            F.regexp_replace(char_classes, "[^aA0]", "_"), build_transition_features
        ),
        evaluate_once(
            F.transform(F.split(value, ""), F.ascii), build_regularity_features
        ),
        *map(build_context_features, _context_words()),
    )
    return array_to_vector(features).alias("features")
