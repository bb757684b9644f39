import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from moneytrail.llm import jobs, line_dedup
from moneytrail.llm.line_dedup import remove_repeated_chunks
from tests.llm.corpora import (
    make_documents_df,
    intact,
    doc_id_sort_key,
    has_python_operator,
    read_table_rows,
)

SHARED_LINES = [f"shared line {n}" for n in range(40)]


def split_into_chunks(text, window, radius):
    lines = text.split("\n")
    hashes = [xxh64_intdigest(line.encode(), 42) for line in lines]
    rolling_hashes = []
    for index in range(len(lines)):
        state = 0
        for lag in range(min(window, index + 1)):
            state ^= (
                hashes[index - lag] << lag | hashes[index - lag] >> (64 - lag)
            ) % 2**64
        rolling_hashes.append(state - (state >> 63 << 64))
    cut_points = [
        index + 1
        for index in range(radius, len(lines) - radius)
        if all(
            rolling_hashes[index] < rolling_hashes[index + offset]
            for offset in range(-radius, radius + 1)
            if offset
        )
    ]
    boundaries = [0, *cut_points, len(lines)]
    return [tuple(lines[start:end]) for start, end in zip(boundaries, boundaries[1:])]


def brute_force_dedup(rows, window=2, radius=1):
    seen, deduped_texts = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: doc_id_sort_key(row[0])):
        output_lines = []
        for chunk in split_into_chunks(text or "", window, radius):
            if (
                chunk not in seen
                or sum(bool(line.encode().strip()) for line in chunk) < 2
            ):
                output_lines += chunk
            seen.add(chunk)
        deduped_texts[doc_id, text] = None if text is None else "\n".join(output_lines)
    return Counter((row[0], deduped_texts[row]) for row in rows)


def run_line_dedup(spark, rows, **options):
    result = remove_repeated_chunks(make_documents_df(spark, rows), **options)
    return Counter((row.doc_id, row.text) for row in intact(result))


def random_rows(seed):
    rng = random.Random(seed)
    return [
        (n, "\n".join(rng.choices(["a", "b", "c", "A", "", " "], k=rng.randrange(30))))
        for n in range(60)
    ]


def test_deduplicated_lines_matches_brute_force_on_sample_dataset(
    spark, sample_dataset
):
    rows = [(row["doc_id"], row["text"]) for row in read_table_rows(sample_dataset)]
    report = jobs.deduplicated_lines(spark, sample_dataset)
    result_rows = report.collect()
    assert Counter((row.doc_id, row.text) for row in result_rows) == brute_force_dedup(
        rows
    )
    assert all(
        row.n_lines - row.n_removed_lines == len(row.text.splitlines())
        for row in result_rows
    )
    assert sum(row.n_removed_lines for row in result_rows) > 0
    assert not has_python_operator(report)


def test_removes_duplicate_block_at_any_line_offset(spark):
    rows = [
        (n, "\n".join([*(f"own {n} {k}" for k in range(n)), *SHARED_LINES, f"end {n}"]))
        for n in range(8)
    ]
    rows_by_id = {
        row.doc_id: row
        for row in remove_repeated_chunks(make_documents_df(spark, rows)).collect()
    }
    assert rows_by_id[0].text == rows[0][1]
    assert all(
        rows_by_id[n].n_removed_lines >= 30 and rows_by_id[n].text.count("own") == n
        for n in range(1, 8)
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_custom_chunk_sizes_without_broadcast_joins(spark):
    assert run_line_dedup(
        spark, random_rows(1), window=3, radius=2
    ) == brute_force_dedup(random_rows(1), 3, 2)


def test_fingerprint_collisions_are_resolved_by_comparing_bytes(spark, monkeypatch):
    monkeypatch.setattr(
        line_dedup, "_fingerprint", lambda content: F.length(content) % 2
    )
    assert run_line_dedup(spark, random_rows(2)) == brute_force_dedup(random_rows(2))


def test_handles_edge_case_rows(spark):
    block = "\n".join(SHARED_LINES)
    long_text = "\n".join(f"line {n % 20_000}" for n in range(60_000))
    rows = [
        (1, None),
        (2, ""),
        (3, "\n\n\n"),
        (4, "\n\n\n"),
        (None, block),
        (5, block),
        (5, block),
        (6, long_text),
    ]
    rows += [(7, "one line"), (8, "one line")]
    actual = run_line_dedup(spark, rows)
    assert actual == brute_force_dedup(rows)
    assert (
        actual[5, block] == 2 and actual[None, ""] == 1 and actual[8, "one line"] == 1
    )


def test_handles_empty_input(spark):
    assert run_line_dedup(spark, []) == Counter()
