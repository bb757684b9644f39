import random

import duckdb
import pytest

from moneytrail.llm import jobs, substring_dedup
from moneytrail.llm.statements import DEDUPLICATED_PASSAGES_SQL
from moneytrail.llm.substring_dedup import remove_repeated_passages, winnow
from tests.compare import assert_rows
from tests.llm.corpora import (
    make_documents_df,
    intact,
    random_text,
    doc_id_sort_key,
    split_words,
)


def assert_matches_brute_force(spark, rows, window_size, anchor_words):
    def get_ngrams(words):
        return [
            tuple(words[start : start + window_size])
            for start in range(len(words) - window_size + 1)
        ]

    first_seen = {}
    for doc_id, text in sorted(rows, key=lambda row: -doc_id_sort_key(row[0])):
        first_seen.update(
            dict.fromkeys(get_ngrams(split_words(text)), doc_id_sort_key(doc_id))
        )
    expected = []
    for doc_id, text in rows:
        words = split_words(text)
        starts = [
            start
            for start, ngram in enumerate(get_ngrams(words))
            if first_seen[ngram] < doc_id_sort_key(doc_id)
        ]
        removed = {i for start in starts for i in range(start, start + window_size)}
        expected.append(
            (
                doc_id_sort_key(doc_id),
                [word for i, word in enumerate(words) if i not in removed],
                len(removed),
            )
        )

    results = intact(
        remove_repeated_passages(
            make_documents_df(spark, rows), window_size, anchor_words
        )
    )
    assert sorted(
        (doc_id_sort_key(r.doc_id), split_words(r.text), r.n_removed) for r in results
    ) == sorted(expected)
    return results


def test_sample_report_matches_duckdb(spark, data_root):
    data_dir = data_root / "sf0.001"
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
    expected = connection.execute(DEDUPLICATED_PASSAGES_SQL).fetchall()
    assert_rows(jobs.deduplicated_passages(spark, str(data_dir)), expected)
    assert any(0 < num_removed < num_words for _, num_words, num_removed, _ in expected)


def test_removes_maximal_repeats_that_meet_minimum_length(spark):
    shared = random_text(1, 130)
    short = random_text(2, 49)
    rows = [
        (1, f"{random_text(3, 7)} {shared} x {short}"),
        (2, f"kept\n\nstart {shared}\n y  {short}"),
    ]
    first, second = sorted(
        assert_matches_brute_force(spark, rows, 50, 20), key=lambda row: row.doc_id
    )
    assert first.text == rows[0][1] and first.repeats == []
    assert second.text == f"kept\n\nstart y  {short}" and list(
        map(tuple, second.repeats)
    ) == [(2, 132, 1)]


@pytest.mark.usefixtures("no_broadcasts")
def test_handles_near_duplicates_sharing_passages_absent_from_first_document(spark):
    rng = random.Random(0)
    base = split_words(random_text(0, 80))
    rows = [
        (
            n,
            " ".join(
                rng.choice("xy") if rng.random() < 0.08 else word for word in base
            ),
        )
        for n in range(80)
    ]
    assert_matches_brute_force(spark, rows, 16, 4)


def test_exact_duplicates_need_no_seed_extension(spark, monkeypatch):
    original_extend = substring_dedup._extend
    seed_counts = []

    def extend_spy(seeds, *args):
        seed_counts.append(seeds.count())
        return original_extend(seeds, *args)

    monkeypatch.setattr(substring_dedup, "_extend", extend_spy)
    assert_matches_brute_force(
        spark, [(n, random_text(n % 2, 400)) for n in range(6)], 50, 20
    )
    assert seed_counts == [0]


def test_handles_two_word_vocabulary(spark):
    assert_matches_brute_force(
        spark, [(n, random_text(n, n, vocabulary=2)) for n in range(50)], 9, 3
    )


def test_hash_collisions_do_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "xxh3_64_intdigest", len)
    assert_matches_brute_force(
        spark, [(1, "a b c"), (2, "d e f"), (3, "g h i"), (4, "g h i")], 3, 2
    )


def test_handles_edge_cases(spark):
    passage = random_text(1, 60)
    long_text = random_text(2, 50_000)
    rows = [
        (1, None),
        (2, ""),
        (3, f"{passage} {passage}"),
        (3, f"{passage} {passage}"),
        (3, f"same id {passage}"),
    ]
    rows += [
        (None, passage),
        (4, passage.upper()),
        (5, "ha " * 300),
        (6, "ha " * 50),
        (8, long_text),
        (7, f"new {long_text}"),
    ]
    results = assert_matches_brute_force(spark, rows, 50, 20)
    assert [row.text for row in results if row.doc_id == 1] == [None]


def test_handles_empty_input(spark):
    assert_matches_brute_force(spark, [], 50, 20)


def test_winnow_covers_each_window_once_with_sparse_anchors():
    anchors = winnow(random_text(0, 5_000).encode(), 50, 20)
    assert [
        start + i for _, start, num_windows, _ in anchors for i in range(num_windows)
    ] == list(range(4_951))
    assert all(num_windows - 1 <= offset <= 30 for _, _, num_windows, offset in anchors)
    assert len(anchors) < 5_000 / 12
