import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from moneytrail.llm import jobs, sharding
from moneytrail.llm.sharding import assign_shards, write_shards
from moneytrail.session import configured
from tests.llm.corpora import (
    make_documents_df,
    intact,
    has_python_operator,
    read_table_rows,
)


def brute_force_min_capacity(sizes, num_shards):
    """Return the minimum feasible shard capacity by trying every split point."""
    offsets = [0, *accumulate(sizes)]

    @cache
    def solve(start, remaining):
        if remaining == 1:
            return offsets[-1] - offsets[start]
        return min(
            max(offsets[end] - offsets[start], solve(end, remaining - 1))
            for end in range(start, len(offsets))
        )

    return solve(0, num_shards)


def count_required_shards(sizes, capacity):
    count, remaining = 0, 0
    for size in sizes:
        count, remaining = (
            (count, remaining - size)
            if size <= remaining
            else (count + 1, capacity - size)
        )
    return count


def get_shard_sizes(rows):
    """Return the size of each shard, after asserting that its slots are contiguous from zero."""
    slots_by_shard = defaultdict(list)
    shard_sizes = Counter()
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        shard_sizes[row.shard] += row["size"]
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return [shard_sizes[shard] for shard in range(len(shard_sizes))]


def search(sizes, num_shards):
    """Run the minimax boundary search and return the shard sizes and the number of boundaries fetched."""
    offsets = [0, *accumulate(sizes)]
    fetched = {0, len(sizes)}
    while True:
        boundaries = sharding._GroupBoundaries(
            {index: offsets[index] for index in fetched}
        )
        splits = sharding._minimax_boundaries(boundaries, num_shards)
        if not boundaries.guessed:
            assert set(splits) <= set(offsets)
            return [
                end - start for start, end in zip(splits, [*splits[1:], offsets[-1]])
            ], len(fetched)
        fetched |= {
            index for index in boundaries.worth_fetching() if 0 <= index < len(sizes)
        }


def test_sample_report_has_balanced_shards(spark, sample_dataset):
    texts = {
        row["doc_id"]: row["text"].encode() for row in read_table_rows(sample_dataset)
    }
    report_df = jobs.balanced_shards(spark, sample_dataset)
    rows = sorted(report_df.collect())
    assert [row[:4] for row in rows] == [
        (n, len(t) + 1, zlib.crc32(t), "bytes") for n, t in sorted(texts.items())
    ]
    group_sizes, shard_by_text = Counter(), {}
    for row in rows:
        group_sizes[texts[row.doc_id]] += row["size"]
        assert (
            shard_by_text.setdefault(texts[row.doc_id], row.shard) == row.shard
            and row.grown_shard is None
        )
    shard_sizes = get_shard_sizes(rows)
    assert list(shard_by_text.values()) == sorted(shard_by_text.values())
    assert (
        len(shard_sizes) == 16
        and count_required_shards(group_sizes.values(), max(shard_sizes) - 1) > 16
    )
    assert max(shard_sizes) - min(shard_sizes) <= max(group_sizes.values())
    assert not has_python_operator(report_df)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from([1, 2, 3, 5, 8, 40, 300]), max_size=25), st.integers(1, 8)
)
def test_search_matches_brute_force_optimum(sizes, shards):
    shard_sizes, _ = search(sizes, shards)
    assert max(shard_sizes) == brute_force_min_capacity(tuple(sizes), shards)
    assert sum(map(bool, shard_sizes)) == min(shards, len(sizes))


def test_search_fetches_small_fraction_of_boundaries():
    sizes = [1 + i * 7919 % 5000 for i in range(1_000_000)]
    shard_sizes, num_fetched = search(sizes, 16)
    assert (
        count_required_shards(sizes, max(shard_sizes) - 1) > 16 and num_fetched < 60_000
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_skewed_group_gets_dedicated_shard(spark, monkeypatch):
    monkeypatch.setattr(sharding, "BOUNDARIES_PER_ROUND", 256)
    docs = spark.range(6_000).selectExpr(
        "id AS doc_id", "IF(id % 3 = 0, 'copy', lpad(id, 4, '0')) AS text"
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert (
            get_shard_sizes(assign_shards(docs, 9).collect()) == [10_000] + [2_500] * 8
        )


def test_handles_edge_cases(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "é"),
        (3, "é"),
        (3, "same id"),
        (4, "x" * 1_000_000),
    ]
    results = intact(
        assign_shards(
            make_documents_df(spark, rows).withColumn("shard", F.lit("old")), 8
        )
    )
    assert sorted(get_shard_sizes(results)) == [2, 6, 6, 8, 1_000_001]
    assert [row.shard for row in results if row.doc_id is None] == [0]


def test_writes_shards_with_custom_order_group_and_size(spark, tmp_path):
    docs = make_documents_df(spark, [(n, "same") for n in range(12)]).select(
        "doc_id", "text"
    )
    sharded_df = assign_shards(
        docs,
        3,
        order=-F.col("doc_id"),
        group=F.floor(F.col("doc_id") / 2),
        size=F.lit(None),
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert [
        row.doc_id
        for row in spark.read.parquet(str(tmp_path / "shards/shard=1")).collect()
    ] == [7, 6, 5, 4]


def test_handles_empty_input(spark):
    assert assign_shards(make_documents_df(spark, []), 4).collect() == []
