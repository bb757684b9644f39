import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from moneytrail.llm import jobs
from moneytrail.llm.quality import (
    BASE_METRICS,
    QualityThresholds,
    drop_low_quality,
    evaluate_quality,
)
from moneytrail.llm.workers import resolve_vocabulary_path
from tests.llm.corpora import make_documents_df, intact, split_words, read_table_rows

CLEAN_TEXTS = {
    "en": "The ferry leaves the harbour every morning at seven, and most of its passengers work on the mainland.",
    "de": "Die Fähre verlässt den Hafen jeden Morgen um sieben, und die meisten Fahrgäste arbeiten auf dem Festland.",
    "ru": "Паром выходит из гавани каждое утро в семь часов, и большинство пассажиров работает на материке.",
    "el": "Το πλοίο φεύγει από το λιμάνι κάθε πρωί στις επτά και οι περισσότεροι επιβάτες δουλεύουν στην πόλη.",
    "ko": "배는 매일 아침 일곱 시에 항구를 떠나고 승객 대부분은 바다 건너 도시에서 일한다.",
    "hi": "नाव हर सुबह सात बजे बंदरगाह से निकलती है और ज़्यादातर यात्री शहर में काम करते हैं।",
}


def reference_base_measures(text):
    text, words = text or "", split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated = len(
        {
            start + i
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for i in range(5)
        }
    )
    metrics = (
        len(words),
        len("".join(words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        repeated,
    )
    return *metrics, len(words) < 10 or 100 * repeated > 20 * len(words)


def get_base_measures(row):
    return tuple(row[name] for name in (*BASE_METRICS, "base_failed"))


def test_sample_report_matches_reference_and_labels(spark, sample_dataset):
    rows_by_id = {
        row.doc_id: row
        for row in jobs.quality_verdicts(spark, sample_dataset).collect()
    }
    assert {doc_id: get_base_measures(row) for doc_id, row in rows_by_id.items()} == {
        row["doc_id"]: reference_base_measures(row["text"])
        for row in read_table_rows(sample_dataset)
    }
    labelled = [
        (label["quality"], rows_by_id[label["doc_id"]])
        for label in read_table_rows(sample_dataset, "labels")
    ]
    good_kept = [
        row.kept for quality, row in labelled if quality and not row.base_failed
    ]
    bad_kept = [row.kept for quality, row in labelled if not quality]
    assert sum(good_kept) >= 0.99 * len(good_kept) and sum(bad_kept) <= 0.05 * len(
        bad_kept
    )


def test_token_metrics_match_sentencepiece(spark):
    text = f"{CLEAN_TEXTS['en']} ꙮ {CLEAN_TEXTS['de']}"
    model = SentencePieceProcessor(
        model_file=str(resolve_vocabulary_path("piece_bpe_32k.model"))
    )
    tokens = model.encode(text)
    probabilities = [count / len(tokens) for count in Counter(tokens).values()]
    row = evaluate_quality(make_documents_df(spark, [(1, text)])).first()
    assert row.chars_per_token == pytest.approx(
        len(text.replace(" ", "")) / len(tokens)
    )
    assert (
        0
        < row.fallback_share
        == pytest.approx(sum(map(model.is_byte, tokens)) / len(tokens))
    )
    assert row.token_entropy == pytest.approx(
        -sum(p * math.log2(p) for p in probabilities)
    )


def test_keeps_prose_in_every_script_regardless_of_language_label(spark):
    rows = [
        (1, text, label)
        for lang, text in CLEAN_TEXTS.items()
        for label in (lang, "en", None)
    ]
    results = evaluate_quality(make_documents_df(spark, rows)).collect()
    assert [row.text for row in results if not row.kept] == []
    assert {row.script for row in results} == {
        "LATIN",
        "CYRILLIC",
        "GREEK",
        "HANGUL",
        "DEVANAGARI",
    }


def test_reports_rejection_reason_for_each_rule(spark):
    # The texts are corrupted on purpose.
    rng = random.Random(0)
    words = CLEAN_TEXTS["en"].split()
    bad_texts = {
        "too_short": "Only nine words are not enough to be judged",
        "repetitive": "buy our cheap watches today " * 5,
        "byte_fallback": " ".join(
            word + chr(0xE100 + i) for i, word in enumerate(words)
        ),
        "chars_per_token": " ".join(str(rng.getrandbits(30)) for _ in range(30)),
        "low_entropy": " ".join(
            rng.choices(["yes", "no", "well", "maybe", "never", "sure", "fine"], k=150)
        ),
        "marks": " | ".join(words),
    }
    results = evaluate_quality(
        make_documents_df(spark, [(1, text, "en") for text in bad_texts.values()])
    ).collect()
    assert {row.reason: row.text for row in results if not row.kept} == bad_texts


def test_language_thresholds_override_script_thresholds(spark):
    docs = make_documents_df(
        spark, [(1, CLEAN_TEXTS["en"], "en"), (2, CLEAN_TEXTS["en"], "xx")]
    )
    strict_thresholds = {("xx", "LATIN"): QualityThresholds(6.0, 7.0, 0.1, 0.5)}
    assert [
        row.doc_id
        for row in drop_low_quality(docs, language_bands=strict_thresholds).collect()
    ] == [1]


def test_handles_edge_cases(spark):
    long_text = " ".join(
        random.Random(0).choices(" ".join(CLEAN_TEXTS.values()).split(), k=200_000)
    )
    texts = [
        None,
        "",
        " \n\v",
        "a\n \n \na\na \r\n#<\xa0é\x1c",
        "a " * 6,
        "x" * 50_000,
        long_text,
        CLEAN_TEXTS["en"],
        CLEAN_TEXTS["en"],
    ]
    rows = intact(
        evaluate_quality(make_documents_df(spark, [(None, text) for text in texts]))
    )
    assert [get_base_measures(row) for row in rows] == [
        reference_base_measures(text) for text in texts
    ]
    assert (
        not any(row.kept for row in rows if row.base_failed)
        and rows[0].chars_per_token is None
    )


def test_filter_preserves_input_column_with_conflicting_name(spark):
    docs = make_documents_df(spark, [(1, CLEAN_TEXTS["en"]), (2, None)]).withColumn(
        "kept", F.lit("mine")
    )
    assert intact(drop_low_quality(docs)) == docs.filter("doc_id = 1").collect()


def test_handles_empty_input(spark):
    assert evaluate_quality(make_documents_df(spark, [])).collect() == []
