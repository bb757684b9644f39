import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpora import make_documents_df, intact, table

WORDS = """
    the a of to in and river bridge winter market village teacher garden letter morning harbour station window
    carried opened followed painted crossed waited small quiet early yellow narrow distant slowly again before after
""".split()


def random_story(seed, length=150):
    return " ".join(random.Random(seed).choices(WORDS, k=length))


def write_corpus(spark, folder, rows):
    make_documents_df(spark, rows).write.parquet(str(folder / "documents.parquet"))
    table(
        spark, [(1, random_story("item", 15))], "item_id long, text string"
    ).write.parquet(str(folder / "benchmark.parquet"))
    return str(folder)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    """Return each stage's output rows in file order, plus the end-to-end result under "run"."""
    rows = [(n, random_story(n), "en", f"source {n % 3}") for n in range(60)]
    rows += [
        (60, random_story(60, 30_000), None, None),
        (None, random_story(61), "en", "source 1"),
    ]
    rows += [
        (70, None),
        (71, ""),
        (72, "again " * 99),
        (73, random_story(73).replace(" ", " | ")),
    ]
    rows += [
        rows[1],
        (80, random_story(2), "en", "other"),
        (81, random_story(60, 30_000) + " again"),
    ]
    rows += [
        (90, f"{random_story(90)} {random_story('item', 15).title()}", "en", "source 0")
    ]
    data_dir = write_corpus(spark, tmp_path_factory.mktemp("corpus"), rows)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    rows_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        result_df = stage(spark, docs, data_dir)
        assert result_df.dtypes[: len(docs.columns)] == docs.dtypes
        assert result_df.columns == docs.columns or name == "sharding"
        result_df.write.parquet(f"{data_dir}/{name}")
        docs = spark.read.parquet(f"{data_dir}/{name}")
        rows_by_stage[name] = intact(
            docs.orderBy("_metadata.file_name", "_metadata.row_index")
        )
    return rows_by_stage | {"run": intact(corpus_pipeline.run(spark, data_dir))}


def ids(rows):
    return Counter(row.doc_id for row in rows)


def test_each_filter_drops_only_expected_rows(outputs):
    clean_ids = [*range(61), None]
    assert ids(outputs["quality_rules"]) == Counter([*clean_ids, 1, 80, 81, 90])
    assert ids(outputs["near_duplicates"]) == Counter([*clean_ids, 90])
    assert ids(outputs["decontamination"]) == Counter(clean_ids)


def test_mixing_samples_each_row_at_most_twice(outputs):
    id_counts = ids(outputs["mixing"])
    assert (
        set(id_counts) <= set(ids(outputs["decontamination"]))
        and max(id_counts.values()) == 2
    )


@pytest.mark.parametrize("result", ["sharding", "run"])
def test_sharding_preserves_curriculum_order(outputs, result):
    sorted_rows = sorted(outputs[result], key=lambda row: (row.shard, row.slot))
    assert [row.doc_id for row in sorted_rows] == [
        row.doc_id for row in outputs["mixing"]
    ]
    assert {row.shard for row in sorted_rows} == set(range(16))


def test_sharding_preserves_order_with_six_digit_part_numbers(spark, tmp_path):
    part_ids = [7, 20_000, 99_999, 100_000, 100_001]
    for part_id in part_ids:
        pq.write_table(
            pa.table({"doc_id": [-part_id], "text": ["a"]}),
            tmp_path / f"part-{part_id:05}-c000.parquet",
        )
    sharded_df = corpus_pipeline.shard(spark, spark.read.parquet(str(tmp_path)), "")
    assert [
        -row.doc_id for row in sharded_df.orderBy("shard", "slot").collect()
    ] == part_ids


def test_in_memory_rows_are_sharded_by_id(spark):
    sharded_df = corpus_pipeline.shard(
        spark, make_documents_df(spark, [(2, "b"), (1, None), (1, None)]), ""
    )
    assert sorted((r.doc_id, r.shard, r.slot) for r in sharded_df.collect()) == [
        (1, 0, 0),
        (1, 0, 1),
        (2, 1, 0),
    ]


def test_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []
