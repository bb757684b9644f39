import threading

import pytest

from moneytrail.session import cached, configured, run_concurrently


def test_spark_conf_is_restored_on_error(spark):
    with pytest.raises(KeyError), configured(
        spark, {"spark.sql.shuffle.partitions": 3, "moneytrail.example": 1}
    ):
        raise KeyError
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("moneytrail.example", None) is None


def test_cached_dataframe_is_unpersisted_on_error(spark):
    with pytest.raises(KeyError), cached(spark.range(3)) as df:
        assert df.storageLevel.useDisk
        raise KeyError
    assert not df.storageLevel.useDisk


def test_steps_run_concurrently_and_return_results_in_order(spark):
    start_barrier = threading.Barrier(2, timeout=60)

    def count_rows(num_rows):
        start_barrier.wait()
        return spark.range(num_rows).count()

    assert run_concurrently(spark, lambda: count_rows(5), lambda: count_rows(2)) == [
        5,
        2,
    ]


def test_failed_step_does_not_cancel_other_steps(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(3).count())
        )
    assert counts == [3]
