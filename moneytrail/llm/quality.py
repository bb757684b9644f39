"""Text quality filters based on tokeniser fertility.

A public tokeniser vocabulary reflects the distribution of ordinary text. Text with unusually short or
long tokens, a high byte-fallback rate, or low token diversity is rarely useful as training data.
Typical values depend on the writing system, so thresholds are set per language or script.
"""

import base64
import re
import unicodedata
from array import array
from collections import Counter
from collections.abc import Callable, Mapping
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from moneytrail.llm.corpus import unique_column_name, text_or_empty
from moneytrail.llm.workers import WordCache, apply_text_udf, broadcast_vocabulary

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOLS = b"#*$%&|<>"
# Entropy is normalised by its maximum (all tokens distinct), with the token count capped at this value.
ENTROPY_TOKENS = 128


class QualityThresholds(NamedTuple):
    """Metric thresholds that a text must satisfy to pass the quality filter."""

    min_chars_per_token: float
    max_chars_per_token: float
    max_fallback_share: float
    min_relative_entropy: float
    max_mark_share: float = 0.15


# Scripts are identified by the first word of their letters' Unicode names; None is the default entry.
VOCABULARIES = {"LATIN": "piece_bpe_32k.model", None: "byte_bpe_multi_50k.tiktoken"}
_ALPHABETIC_THRESHOLDS = QualityThresholds(0.9, 6.0, 0.5, 0.55)
_EAST_ASIAN_THRESHOLDS = QualityThresholds(0.5, 4.0, 0.8, 0.55)
SCRIPT_THRESHOLDS = {
    "LATIN": QualityThresholds(0.95, 7.0, 0.2, 0.6),
    **dict.fromkeys(["ARABIC", "CYRILLIC", "GREEK", "HEBREW"], _ALPHABETIC_THRESHOLDS),
    **dict.fromkeys(["CJK", "HANGUL", "HIRAGANA", "KATAKANA"], _EAST_ASIAN_THRESHOLDS),
    # A vocabulary may cover a script only through byte fallback, which does not indicate low quality.
    None: QualityThresholds(0.2, 7.0, 1.0, 0.4),
}
# Languages with good vocabulary coverage get stricter thresholds when written in their usual script.
LANGUAGE_THRESHOLDS = {
    (lang, "LATIN"): QualityThresholds(1.05, 7.0, 0.15, 0.65)
    for lang in ("de", "en", "es", "fr", "it", "pt")
}

BASE_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_COUNT_METRICS = (*BASE_METRICS, "n_tokens", "n_fallback", "n_marks")
_METRICS_SCHEMA = ", ".join(
    [
        *[f"{name} long" for name in _COUNT_METRICS],
        "token_entropy double",
        "script string",
    ]
)
_BEYOND_LATIN = re.compile(r"[^\x00-\u024f\u1e00-\u1eff\u2000-\u206f]")
_PROSE_PUNCTUATION = set(".,;:?'\"()-‘’“”„«»–—¿、。，،।")


def evaluate_quality(
    docs: DataFrame,
    vocabularies: Mapping[str | None, str] = VOCABULARIES,
    script_bands: Mapping[str | None, QualityThresholds] = SCRIPT_THRESHOLDS,
    language_bands: Mapping[tuple[str, str], QualityThresholds] = LANGUAGE_THRESHOLDS,
) -> DataFrame:
    """Add quality metrics, the first rejection ``reason`` (null if none) and a ``kept`` flag to each row.

    The base metrics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words``; ``base_failed`` flags a text that is too short or too repetitive to evaluate.
    Words are then tokenised with the vocabulary for the dominant ``script`` to compute
    ``chars_per_token``, ``fallback_share`` (the fraction of byte-fallback tokens), ``mark_share`` (the
    fraction that are neither words nor prose punctuation) and ``token_entropy`` in bits. These are
    checked against the thresholds for the row's ``lang`` and script, falling back to those for its script.

    A null or empty text has zero counts and null ratios, and is rejected as too short. A null or unknown
    ``lang`` uses the script thresholds. Invalid bytes are decoded as U+FFFD. Rows are evaluated
    independently, with no shuffle.
    """
    metrics_col = unique_column_name(docs, "measures")
    metrics_df = docs.withColumn(metrics_col, _metrics_column(docs, vocabularies))
    return metrics_df.withColumns(
        _quality_result_columns(F.col(metrics_col), script_bands, language_bands)
    ).drop(metrics_col)


def drop_low_quality(
    docs: DataFrame,
    vocabularies: Mapping[str | None, str] = VOCABULARIES,
    script_bands: Mapping[str | None, QualityThresholds] = SCRIPT_THRESHOLDS,
    language_bands: Mapping[tuple[str, str], QualityThresholds] = LANGUAGE_THRESHOLDS,
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, unchanged."""
    packed_df = docs.select("text", "lang", F.struct("*").alias("row"))
    return (
        evaluate_quality(packed_df, vocabularies, script_bands, language_bands)
        .filter("kept")
        .select("row.*")
    )


def _quality_result_columns(
    metrics: Column,
    script_bands: Mapping[str | None, QualityThresholds],
    language_bands: Mapping[tuple[str, str], QualityThresholds],
) -> dict[str, Column]:
    def to_struct(limits: QualityThresholds) -> Column:
        return F.struct(
            *[
                F.lit(float(value)).alias(name)
                for name, value in limits._asdict().items()
            ]
        )

    thresholds = F.coalesce(
        *[
            F.when(
                (F.col("lang") == lang) & (metrics["script"] == script),
                to_struct(limits),
            )
            for (lang, script), limits in language_bands.items()
        ],
        *[
            F.when(metrics["script"] == script, to_struct(limits))
            for script, limits in script_bands.items()
            if script
        ],
        to_struct(script_bands[None]),
    )
    n_tokens = metrics["n_tokens"]
    chars_per_token, fallback_share, mark_share = (
        F.try_divide(metrics[name], n_tokens)
        for name in ("word_chars", "n_fallback", "n_marks")
    )
    relative_entropy = F.try_divide(
        metrics["token_entropy"], F.log2(F.least(n_tokens, F.lit(ENTROPY_TOKENS)))
    )
    is_too_short = metrics["n_words"] < MIN_WORDS
    is_repetitive = (
        100 * metrics["n_repeat_words"] > MAX_REPEAT_PERCENT * metrics["n_words"]
    )
    reason = (
        F.when(is_too_short, "too_short")
        .when(is_repetitive, "repetitive")
        .when(fallback_share > thresholds["max_fallback_share"], "byte_fallback")
        .when(
            ~chars_per_token.between(
                thresholds["min_chars_per_token"], thresholds["max_chars_per_token"]
            ),
            "chars_per_token",
        )
        .when(relative_entropy < thresholds["min_relative_entropy"], "low_entropy")
        .when(mark_share > thresholds["max_mark_share"], "marks")
    )
    return {
        **{name: metrics[name] for name in BASE_METRICS},
        "base_failed": is_too_short | is_repetitive,
        "kept": reason.isNull(),
        "reason": reason,
        "script": metrics["script"],
        "chars_per_token": chars_per_token,
        "fallback_share": fallback_share,
        "mark_share": mark_share,
        "token_entropy": metrics["token_entropy"],
    }


def _metrics_column(docs: DataFrame, vocabularies: Mapping[str | None, str]) -> Column:
    broadcasts_by_file = {
        file: broadcast_vocabulary(
            docs.sparkSession,
            file,
            _load_sentencepiece if file.endswith(".model") else _load_tiktoken,
        )
        for file in set(vocabularies.values())
    }
    broadcasts_by_script = {
        script: broadcasts_by_file[file] for script, file in vocabularies.items()
    }
    return apply_text_udf(
        partial(_compute_text_metrics, vocabularies=broadcasts_by_script),
        _METRICS_SCHEMA,
        text_or_empty(),
    )


def _compute_text_metrics(
    text: bytes, vocabularies: Mapping[str | None, Callable[[], "_Vocabulary"]]
) -> tuple:
    words = text.split()
    decoded = text.decode(errors="replace")
    lines = [line for line in text.split(b"\n") if line.strip()]
    n_spaces, n_symbols = (
        len(text) - len(text.translate(None, chars))
        for chars in (b" \t\n\v\f\r", SYMBOLS)
    )
    base_metrics = (
        len(words),
        len(decoded) - n_spaces,
        n_symbols,
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
    )
    script = _detect_script(decoded)
    return (
        *base_metrics,
        *vocabularies.get(script, vocabularies[None])().measure(words),
        script,
    )


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = list(
        zip(*[islice(words, offset, None) for offset in range(REPEAT_WINDOW)])
    )
    counts = Counter(ngrams)
    if len(counts) == len(ngrams):
        return 0
    starts = [start for start, ngram in enumerate(ngrams) if counts[ngram] > 1]
    return REPEAT_WINDOW + int(np.minimum(np.diff(starts), REPEAT_WINDOW).sum())


def _detect_script(text: str) -> str:
    """Return the most common script among the text's letters, or Latin if it has no letters."""
    script_counts = Counter({"LATIN": 0})
    if _BEYOND_LATIN.search(text):
        for character, count in Counter(text).items():
            if character.isalpha():
                script_counts[
                    unicodedata.name(character, "UNNAMED").split()[0]
                ] += count
    return script_counts.most_common(1)[0][0]


class _Vocabulary:
    """A per-worker tokeniser. ``token_texts`` holds each token's text, or None for a byte-fallback token."""

    def __init__(
        self, encode: Callable[[str], list[int]], token_texts: list[str | None]
    ):
        self._tokens_of = WordCache(
            lambda word: array("i", encode(word.decode(errors="replace"))).tobytes()
        )
        self._is_fallback = np.array([token_text is None for token_text in token_texts])
        self._is_mark = np.array(
            [
                bool(token_text) and not any(map(_is_prose_char, token_text))
                for token_text in token_texts
            ]
        )

    def measure(self, words: list[bytes]) -> tuple[int, int, int, float]:
        """Return the total, byte-fallback and mark token counts, and the token entropy."""
        tokens = np.frombuffer(
            b"".join(map(self._tokens_of.__getitem__, words)), np.intc
        )
        unique_tokens, counts = np.unique(tokens, return_counts=True)
        entropy = float((counts / len(tokens) * np.log2(len(tokens) / counts)).sum())
        return (
            len(tokens),
            int(counts @ self._is_fallback[unique_tokens]),
            int(counts @ self._is_mark[unique_tokens]),
            entropy,
        )


def _is_prose_char(character: str) -> bool:
    return (
        unicodedata.category(character)[0] in "LMN" or character in _PROSE_PUNCTUATION
    )


def _load_sentencepiece(content: bytes) -> _Vocabulary:
    """Load a SentencePiece model with byte fallback."""
    model = SentencePieceProcessor(model_proto=content)
    token_texts = [
        None if model.is_byte(token_id) else model.id_to_piece(token_id).lstrip("▁")
        for token_id in range(len(model))
    ]
    return _Vocabulary(model.encode, token_texts)


def _load_tiktoken(content: bytes) -> _Vocabulary:
    """Load a byte-level BPE rank file. Tokens with incomplete characters count as byte fallback."""
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }
    encoding = tiktoken.Encoding(
        "words",
        pat_str=r" ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+",
        mergeable_ranks=ranks,
        special_tokens={},
    )
    text_by_rank = {
        rank: token.decode(errors="replace").strip() for token, rank in ranks.items()
    }
    token_texts = [
        None if "\ufffd" in (text := text_by_rank.get(rank, "")) else text
        for rank in range(max(text_by_rank) + 1)
    ]
    return _Vocabulary(lambda word: encoding.encode_ordinary(f" {word}"), token_texts)
