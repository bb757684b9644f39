import re
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from moneytrail.llm import bloom
from moneytrail.llm.corpus import annotate, doc_key
from moneytrail.llm.ordering import add_running_totals
from moneytrail.session import configured
from moneytrail.storage.scratch import ScratchSpace, materialize


@pytest.mark.usefixtures("no_broadcasts")
def test_annotate_joins_and_numbers_duplicates_with_one_document_shuffle(spark):
    docs = materialize(spark.range(4).selectExpr("id % 2 AS doc_id", "'same' AS text"))
    annotations = materialize(docs.select(doc_key().alias("doc")).distinct())
    annotated = annotate(
        docs,
        annotations,
        lambda annotation, dup_index: {
            "known": annotation.isNotNull(),
            "repeat": dup_index,
        },
    )
    plan = annotated._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall("Exchange hashpartitioning", plan)) == 2, plan
    assert sorted((row.doc_id, row.repeat) for row in annotated.collect()) == [
        (0, 0),
        (0, 1),
        (1, 0),
        (1, 1),
    ]


@pytest.mark.parametrize(
    ("filter_words", "most_passing"), [(bloom.FILTER_WORDS, 1_010), (1, 100_000)]
)
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, filter_words, most_passing
):
    monkeypatch.setattr(bloom, "FILTER_WORDS", filter_words)
    candidates, non_matches = bloom.split_by_bloom_filter(
        spark.range(100_000), "id", spark.range(1_000)
    )
    assert candidates.filter("id < 1000").count() == 1_000
    assert 100_000 - non_matches.count() == candidates.count() <= most_passing


def test_running_totals_accumulate_across_range_partitions(spark):
    df = spark.range(500).selectExpr("id", "id % 7 AS amount")
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}), ScratchSpace(
        spark
    ) as scratch:
        result, totals = add_running_totals(
            df, [F.desc("id")], {"amount": F.col("amount")}, scratch
        )
        actual = [row.amount_before for row in result.orderBy(F.desc("id")).collect()]
    assert [*actual, totals["amount"]] == list(
        accumulate((n % 7 for n in reversed(range(500))), initial=0)
    )
