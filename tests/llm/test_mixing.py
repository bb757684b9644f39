from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from moneytrail.llm import jobs
from moneytrail.llm.mixing import (
    schedule_by_name,
    schedule_round_robin,
    mix_sources,
    plan_mix,
)
from moneytrail.session import configured
from tests.llm.corpora import make_documents_df, intact, split_words, read_table_rows


def reference_targets(sizes, weights, volume=1.5, max_epochs=2):
    targets, budget = {}, volume * sum(sizes.values())
    while pending := [source for source in sizes if source not in targets]:
        shares = {
            s: (budget - sum(targets.values()))
            * weights[s]
            / sum(weights[p] for p in pending)
            for s in pending
        }
        capped = {
            s: max_epochs * sizes[s]
            for s in pending
            if shares[s] > max_epochs * sizes[s]
        }
        targets |= capped or shares
    return targets


def assert_meets_targets(rows, get_source, targets):
    by_source = defaultdict(list)
    for row in rows:
        by_source[get_source(row)].append(row)
        assert row.target == pytest.approx(targets[get_source(row)], rel=1e-12)
        assert row.taken in (0, row["size"], 2 * row["size"])
    for source, group in by_source.items():
        assert {row.source_size for row in group} == {sum(row["size"] for row in group)}
        assert (
            abs(sum(row.taken for row in group) - targets[source])
            <= max(row["size"] for row in group) / 2 + 1e-6
        )


def make_uniform_corpus(spark, num_rows, sources):
    source = F.array(*map(F.lit, sources))[(F.col("id") % len(sources)).cast("int")]
    return spark.range(num_rows).select(
        F.col("id").alias("doc_id"), F.lit("a b").alias("text"), source.alias("source")
    )


def test_sample_report_matches_reference(spark, sample_dataset):
    docs = {row["doc_id"]: row for row in read_table_rows(sample_dataset)}
    sizes = Counter()
    for doc in docs.values():
        sizes[doc["source"]] += len(split_words(doc["text"]))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted(sizes))}
    rows = jobs.curriculum_mix(spark, sample_dataset).collect()
    assert sorted(row[:2] for row in rows) == [
        (n, len(split_words(docs[n]["text"]))) for n in sorted(docs)
    ]
    assert_meets_targets(
        rows, lambda row: docs[row.doc_id]["source"], reference_targets(sizes, weights)
    )

    shuffle_join_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with configured(spark, shuffle_join_conf):
        assert jobs.curriculum_mix(spark, sample_dataset).collect() == rows


def test_positions_match_schedule_cdf(spark):
    schedules = {"fades": (2, 0), "pauses": (1, 0, 0, 5), "steady": (1,)}
    rows = plan_mix(
        make_uniform_corpus(spark, 3_000, [*schedules, "left out"]),
        schedule_by_name(schedules),
    ).collect()
    grid = np.linspace(0, 1, 3_001)
    for source, knots in schedules.items():
        positions = np.array(
            [
                position
                for row in rows
                if row.source == source
                for position in row.positions
            ]
        )
        cum_weights = np.interp(grid, np.linspace(0, 1, len(knots)), knots).cumsum()
        assert len(positions) == 1_000
        assert (
            np.abs(
                (positions <= grid[:, None]).mean(axis=1)
                - cum_weights / cum_weights[-1]
            ).max()
            < 0.003
        )
    assert not any(row.taken for row in rows if row.source == "left out")


def test_mix_shifts_linearly_between_sources(spark):
    docs = make_uniform_corpus(spark, 2_000, ["early", "late"])
    rows = mix_sources(
        docs, schedule_by_name({"early": (1, 0), "late": (0, 1)}), size=F.lit(7)
    ).collect()
    late_fractions = (
        np.array([row.source == "late" for row in rows]).reshape(4, 500).mean(axis=1)
    )
    assert late_fractions == pytest.approx([0.125, 0.375, 0.625, 0.875], abs=0.005)


class TestEdgeCases:
    ROWS = [
        (1, None, None, "Z"),
        (2, "", None, "Z"),
        (None, "a b c", None, None),
        (3, "word " * 200_000, None, "é"),
    ]
    ROWS += [(4, "one two", None, "a")] * 50 + [(4, "same id", None, "é")]

    def test_plan_meets_targets(self, spark):
        rows = intact(
            plan_mix(
                make_documents_df(spark, self.ROWS),
                schedule_round_robin([(3,), (1,), (2,)]),
                volume=0.001,
            )
        )
        sizes = {"Z": 0, "a": 100, "é": 200_002, None: 3}
        weights = {"Z": 3, "a": 1, "é": 2, None: 3}
        assert len(rows) == len(self.ROWS)
        assert_meets_targets(
            rows,
            lambda row: row.source,
            reference_targets(sizes, weights, volume=0.001),
        )

    def test_excess_volume_is_capped_at_max_epochs(self, spark):
        docs = make_documents_df(spark, self.ROWS).withColumn("size", F.lit("mine"))
        mixed_df = mix_sources(
            docs, schedule_round_robin([(1,)]), volume=9, max_epochs=3
        )
        assert mixed_df.dtypes == docs.dtypes
        assert Counter(tuple(row[:4]) for row in intact(mixed_df)) == Counter(
            self.ROWS[2:] * 3
        )


def test_handles_empty_input(spark):
    assert (
        plan_mix(make_documents_df(spark, []), schedule_round_robin([(1,)])).collect()
        == []
    )


@pytest.mark.parametrize("weights", [(), (-1, 2), (float("nan"),)])
def test_rejects_invalid_schedule(spark, weights):
    with pytest.raises(ValueError):
        schedule_round_robin([weights])
