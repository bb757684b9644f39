import time

import numpy as np
import pytest
from moneytrail.session import SHUFFLE_CLEANUP_CONF, configured
from moneytrail.storage.scratch import ScratchSpace


def test_shuffle_files_are_removed_after_scratch_save(spark):
    disk_block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )

    def get_shuffle_files():
        return {
            path
            for path in disk_block_manager.getAllFiles().mkString("\n").splitlines()
            if "/shuffle_" in path
        }

    files_before = get_shuffle_files()
    deadline = time.monotonic() + 30
    with ScratchSpace(spark) as scratch, configured(spark, SHUFFLE_CLEANUP_CONF):
        scratch.save(spark.range(100).repartition("id"))
        while get_shuffle_files() - files_before:
            assert time.monotonic() < deadline
            time.sleep(0.1)
