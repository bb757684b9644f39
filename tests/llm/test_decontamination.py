import math
import re

import duckdb
import pytest

from moneytrail.llm import bloom, jobs
from moneytrail.llm.decontamination import drop_contaminated, find_contamination
from moneytrail.llm.statements import BENCHMARK_OVERLAP_SQL
from tests.compare import assert_rows
from tests.llm.corpora import (
    make_documents_df,
    intact,
    random_text,
    has_python_operator,
    table,
)

BENCHMARK_ITEM = "one two three four five six seven eight nine ten eleven twelve"


def reference_tokenize(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def brute_force_contamination(text, items, window_size=10, containment=1.0):
    words = reference_tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = reference_tokenize(item)
        length = min(window_size, len(item))
        ngram_size = min(3, length)
        for window in (
            [item[start : start + length] for start in range(len(item) - length + 1)]
            if item
            else []
        ):
            offsets = range(length - ngram_size + 1)
            for start in range(len(words) - length + 1):
                matches = sum(
                    words[start + n : start + n + ngram_size]
                    == window[n : n + ngram_size]
                    for n in offsets
                )
                if matches >= math.ceil(containment * len(offsets)):
                    hit_positions.update(range(start, start + length))
                    matched_ids.add(item_id)
    return (
        len(words),
        sorted(hit_positions),
        len(hit_positions),
        sorted(matched_ids - {None}),
        bool(hit_positions),
    )


def assert_matches_brute_force(spark, rows, items, window_size=10, containment=1.0):
    benchmark = table(spark, items, "item_id long, text string")
    result_rows = intact(
        find_contamination(
            make_documents_df(spark, rows),
            benchmark,
            window_size,
            containment=containment,
        )
    )
    assert len(result_rows) == len(rows)
    for row in result_rows:
        hit_positions = [
            position
            for span in row.hits
            for position in range(span["start"], span["end"])
        ]
        actual = row.n_words, hit_positions, row.n_hit, row.item_ids, row.contaminated
        assert actual == brute_force_contamination(
            row.text, items, window_size, containment
        )
    return result_rows


def test_benchmark_overlap_matches_sql_on_sample_dataset(spark, sample_dataset):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.read_parquet(f"{sample_dataset}/{name}.parquet").create_view(name)
    expected = connection.execute(BENCHMARK_OVERLAP_SQL).fetchall()
    report = jobs.benchmark_overlap(spark, sample_dataset)
    assert_rows(report, expected)
    assert 0 < sum(row[-1] for row in expected) < len(expected) / 2
    assert not has_python_operator(report)


def test_handles_edge_case_rows_and_short_benchmark_items(spark):
    items = [
        (10, BENCHMARK_ITEM),
        (9, BENCHMARK_ITEM),
        (9, BENCHMARK_ITEM),
        (2, "Solo"),
        (3, "a pair"),
        (4, None),
        (5, "?!"),
        (None, "no id here"),
    ]
    items += [(6, "Été x1 y z")]
    texts = [
        None,
        "",
        "...",
        BENCHMARK_ITEM.upper().replace(" ", "_\x00-\n"),
        BENCHMARK_ITEM.rsplit(" ", 3)[0],
        "solo SOLO solos",
    ]
    texts += ["pair a", "a a pair", "there is no id here", "été x1 y z", "Été X1, y/z"]
    texts += [f"{random_text(1, 20_000)} {BENCHMARK_ITEM[4:]}"]
    rows = [*enumerate(texts), (3, texts[3]), (3, "same id"), (None, BENCHMARK_ITEM)]
    assert_matches_brute_force(spark, rows, items)


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize(("containment", "filter_words"), [(1.0, 1), (0.5, 1024)])
def test_matches_brute_force_with_small_vocabulary(
    spark, monkeypatch, containment, filter_words
):
    monkeypatch.setattr(bloom, "FILTER_WORDS", filter_words)
    rows = [(n, random_text(n, n, vocabulary=4)) for n in range(60)]
    items = [(n, random_text(-n - 100, 4 + n, vocabulary=4)) for n in range(8)]
    result_rows = assert_matches_brute_force(spark, rows, items, 6, containment)
    assert {row.contaminated for row in result_rows} == {True, False}


def test_only_contaminated_rows_are_dropped(spark):
    docs = make_documents_df(
        spark,
        [
            (1, f"see {BENCHMARK_ITEM}"),
            (1, "same id"),
            (2, None),
            (None, "clean"),
            (None, "clean"),
        ],
    )
    clean_docs = drop_contaminated(
        docs, table(spark, [(1, BENCHMARK_ITEM)], "item_id long, text string")
    )
    assert clean_docs.columns == docs.columns
    assert sorted(row.text or "" for row in intact(clean_docs)) == [
        "",
        "clean",
        "clean",
        "same id",
    ]


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, BENCHMARK_ITEM)]), ([(1, BENCHMARK_ITEM)], [])]
)
def test_handles_empty_input(spark, rows, items):
    assert_matches_brute_force(spark, rows, items)
